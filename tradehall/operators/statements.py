"""Atomic statements: requests with the same operation and target table commit or roll back together.

Inserts run first and updates next, both parents first. Deletes run last, children first. An update
or delete that matches no row is a no-op, not a rejection.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tradehall.concurrency import map_concurrently, map_with_dependencies
from tradehall.functions.text import match_key
from tradehall.marketplace import Changes, Marketplace
from tradehall.operators.deletes import delete, free_keys, judge_deletes
from tradehall.operators.inserts import insert
from tradehall.operators.joins import aggregate, empty, with_columns, lookup, union
from tradehall.operators.updates import Merge, update
from tradehall.rules import Limits
from tradehall.schema import SHOPPERS, TABLES, OnDelete, Table, foreign_keys_to
from tradehall.sources.feed import select_requests
from tradehall.sources.scratch import scratch_table

OPS = ("insert", "update", "delete")

# Updates never change keys, so only these tables depend on updates to other tables.
_UPDATE_DEPENDENCIES = {"shop_orders": ("shoppers",), "shipments": ("shop_orders",)}
_RESULT_SCHEMA = {
    "seq": "bigint",
    "op": "string",
    "target_table": "string",
    "reason": "string",
    "growth": "bigint",
}


@dataclass(frozen=True)
class StatementResults:
    """A `report` with one row per statement, each request's `seq` and `reason`, and the committed changes."""

    report: DataFrame
    verdicts: DataFrame
    changes: Changes


def run_statements(
    market: Marketplace, requests: DataFrame, as_of: datetime, limits: Limits
) -> StatementResults:
    """Run `requests` as 42 statements, each against the state left by previously committed statements."""
    requests = scratch_table(requests, "op")
    tables_by_op = dict(
        aggregate(requests, "op", tables="collect_set(target_table)").collect()
    )

    insertion = insert(
        market,
        requests,
        tables_by_op.get("insert", ()),
        as_of,
        strict=True,
        limits=limits,
    )
    inserts = [
        rows.selectExpr(
            "seq", "'insert' as op", "target_table", "reason", "1 as growth"
        )
        for rows in insertion.judged.values()
    ]
    state = market.apply(insertion.changes)
    updates, patches = _run_updates(
        state, requests, tables_by_op.get("update", ()), limits
    )
    for patch in patches:
        state = state.apply(patch)
    deletes, delete_changes = _run_deletes(
        state, requests, tables_by_op.get("delete", ())
    )
    state = state.apply(delete_changes)

    verdicts = scratch_table(
        union([empty(market.spark, _RESULT_SCHEMA), *inserts, *updates, *deletes])
    )
    rewritten = {
        *delete_changes.replaced,
        *(name for patch in patches for name in patch.patched),
    }
    changes = Changes(
        {name: state.rows(name) for name in rewritten},
        {
            name: rows
            for name, rows in insertion.changes.appended.items()
            if name not in rewritten
        },
        {
            name: rows
            for name, rows in insertion.changes.patched.items()
            if name not in rewritten
        },
    )
    return StatementResults(_build_report(market, state, verdicts), verdicts, changes)


def _can_commit(verdicts: DataFrame) -> bool:
    return verdicts.where("reason is not null").isEmpty()


def _run_updates(
    market: Marketplace, requests: DataFrame, tables: Collection[str], limits: Limits
) -> tuple[list[DataFrame], list[Changes]]:
    """Return the update statements' validation results, and their changes in the order to apply them."""

    def run_update(
        name: str, upstream: Mapping[str, tuple[DataFrame, Changes]]
    ) -> tuple[DataFrame, Changes]:
        state = market
        for _, changes in upstream.values():
            state = state.apply(changes)
        merge = update(state, requests, name, limits=limits)
        verdicts = merge.judged.selectExpr(
            "seq",
            "'update' as op",
            f"'{name}' as target_table",
            "nullif(reason, 'NOT_FOUND') as reason",
        )
        if not _can_commit(verdicts):
            return verdicts, Changes()
        cascaded_patches = (
            {"shop_orders": _cascade_country_to_orders(merge)}
            if merge.table is SHOPPERS
            else {}
        )
        return verdicts, Changes(patched={name: merge.patch, **cascaded_patches})

    dependencies = {
        name: _UPDATE_DEPENDENCIES.get(name, ()) for name in TABLES if name in tables
    }
    results = map_with_dependencies(market.spark, run_update, dependencies).values()
    return [verdicts for verdicts, _ in results], [changes for _, changes in results]


def _cascade_country_to_orders(merge: Merge) -> DataFrame:
    """Build a patch that sets the shopper's final country on orders addressed to any country they moved from."""
    country_changes = merge.steps.where("country_name != old_country_name")
    previous = country_changes.selectExpr(
        "shopper_key", f"{match_key('old_country_name')} as country_key"
    ).distinct()
    previous = lookup(previous, merge.rows, "shopper_key", home="country_name")
    orders = lookup(
        merge.market["shop_orders"],
        previous,
        ["shopper_key", "country_key"],
        "inner",
        home="home",
    )
    return scratch_table(
        orders.selectExpr("order_key", "home as shipping_country_name")
    )


def _run_deletes(
    market: Marketplace, requests: DataFrame, tables: Collection[str]
) -> tuple[list[DataFrame], Changes]:
    """Return the delete statements' validation results and the combined changes of those that commit.

    Statements are validated against a copy of just the match keys, so tables are rewritten only once.
    """
    if not tables:
        return [], Changes()
    dependencies = {
        name: _delete_dependencies(TABLES[name])
        for name in reversed(TABLES)
        if name in tables
    }

    def materialize_keys(name: str) -> DataFrame:
        return scratch_table(market[name].drop(*TABLES[name].columns))

    keys = map_concurrently(
        market.spark, materialize_keys, set(dependencies).union(*dependencies.values())
    )

    def run_delete(
        name: str, upstream: Mapping[str, tuple[DataFrame, bool]]
    ) -> tuple[DataFrame, bool]:
        remaining = dict(keys)
        for table, verdicts in (
            (TABLES[dep], df)
            for dep, (df, can_commit) in upstream.items()
            if can_commit
        ):
            # Direct children are enough: deeper rows in an unblocked cascade cannot block other deletes.
            for affected in (
                table,
                *(fk.child for fk in foreign_keys_to(table, OnDelete.CASCADE)),
            ):
                rows = remaining[affected.name]
                remaining[affected.name] = rows.join(
                    free_keys(verdicts, table), table.row_keys, "left_anti"
                )
        classified = judge_deletes(
            remaining, select_requests(requests, "delete", [name]), [name]
        )
        verdicts = scratch_table(
            with_columns(
                classified, op="'delete'", reason="if(status = 'BLOCKED', status, null)"
            )
        )
        return verdicts, _can_commit(verdicts)

    results = map_with_dependencies(market.spark, run_delete, dependencies)
    committed = [name for name, (_, can_commit) in results.items() if can_commit]
    deletes = scratch_table(union(verdicts for verdicts, _ in results.values()))
    deleted_keys = (
        deletes.where("status = 'FREE'")
        .select("op", "target_table", "key", "key2")
        .distinct()
    )
    deltas = deleted_keys.selectExpr("op", "target_table", "-1 as growth")
    return [deletes.select("seq", "op", "target_table", "reason"), deltas], delete(
        market, deletes, committed
    ).changes


def _delete_dependencies(table: Table) -> set[str]:
    """Return the tables whose deletes can unblock `table`: its descendants, plus orders for order lines."""
    deps = {
        name
        for fk in foreign_keys_to(table)
        if fk.child is not table
        for name in _delete_dependencies(fk.child)
    }
    deps |= {fk.child.name for fk in foreign_keys_to(table)}
    return deps | ({"shop_orders"} if "order_items" in deps else set())


def _build_report(
    before: Marketplace, after: Marketplace, verdicts: DataFrame
) -> DataFrame:
    def count_rows(market: Marketplace) -> DataFrame:
        rows = union(
            market.rows(name).selectExpr(f"'{name}' as target_table") for name in TABLES
        )
        return aggregate(rows, "target_table", rows="count(*)")

    ops, names = (", ".join(f"'{name}'" for name in names) for names in (OPS, TABLES))
    all_statements = before.spark.sql(f"select posexplode(array({ops})) as (phase, op)")
    all_statements = all_statements.selectExpr(
        "*", f"explode(array({names})) as target_table"
    )
    totals = aggregate(
        verdicts,
        ["op", "target_table"],
        offered="count(seq)",
        refusal="min(struct(seq, reason)) filter (where reason is not null)",
        growth="if(count(reason) = 0, sum(growth), 0)",
    )
    statements = all_statements.join(totals, ["op", "target_table"], "left")
    statements = lookup(statements, count_rows(before), "target_table", stored="rows")
    statements = lookup(
        statements, count_rows(after), "target_table", final_rows="rows"
    )
    return statements.fillna(
        0, ["offered", "growth", "stored", "final_rows"]
    ).selectExpr(
        "op",
        "target_table",
        "offered",
        "refusal is null as committed",
        "refusal.seq as first_bad_seq",
        "refusal.reason as reason",
        "stored + sum(growth) over (partition by target_table order by phase) as rows_after",
        "final_rows",
    )
