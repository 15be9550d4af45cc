"""Set-based insert validation, equivalent to inserting rows one at a time in `seq` order.

Every table goes through the same steps: parse the requests, look up related data, apply row-level
rules, resolve key and stock conflicts among the remaining requests, and report the first rule that
each request violates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame

from tradehall.concurrency import map_with_dependencies, run_concurrently
from tradehall.functions.times import timestamp_literal
from tradehall.marketplace import Changes, Marketplace
from tradehall.operators import pricing, related
from tradehall.operators.batch import MaterializedBatch, is_large
from tradehall.operators.claims import flag_duplicate_keys, grant_claims
from tradehall.operators.counters import build_counter_patches
from tradehall.operators.joins import aggregate, with_columns, lookup, union
from tradehall.operators.related import ARRIVED, Facts
from tradehall.operators.requests import deduplicate_requests, parse_inserts
from tradehall.operators.stock import allocate_stock
from tradehall.rules import INSERT_RULES, TABLE_DEPENDENCIES, Limits, first_violation
from tradehall.schema import (
    ORDER_ITEMS,
    REVIEW_PAIR,
    REVIEWS,
    TABLES,
    Table,
    foreign_keys_of,
)
from tradehall.settings import DEFAULT_AS_OF
from tradehall.sources.feed import select_requests
from tradehall.sources.scratch import checkpoint, scratch_table

# Per target table: the join key, followed by the large tables that its rules look up by that key.
_LARGE_TABLES_READ = {
    "shop_orders": ("order_key", "shop_orders"),
    "order_items": ("order_key", "shop_orders", "order_items"),
    "payments": ("order_key", "shop_orders", "order_items", "payments"),
    "shipments": ("order_key", "shop_orders"),
    "reviews": ("shopper_key", "shop_orders", "reviews"),
}


class VisibilityOrder(Enum):
    """Controls which rows accepted for other tables are visible to a request."""

    PARENTS_FIRST = "all of them, so a child may arrive before its parent"
    ARRIVAL = "those with a lower seq, as in a live database"
    APART = "none"


@dataclass(frozen=True)
class InsertResult:
    """The validated requests for each table, and the changes made by the accepted ones.

    A validated request has `seq`, `target_table`, `reason` (null if accepted), `new_id`, and the
    table's columns with defaults and derived values filled in.
    """

    judged: Mapping[str, DataFrame]
    changes: Changes

    def verdicts(self) -> DataFrame:
        columns = ("seq", "target_table", "reason", "new_id")
        return union(df.selectExpr(*columns) for df in self.judged.values())

    def accepted(self, table_name: str) -> DataFrame:
        return self.judged[table_name].where("reason is null")


def insert(
    market: Marketplace,
    requests: DataFrame,
    tables: Collection[str] = tuple(TABLES),
    as_of: datetime = DEFAULT_AS_OF,
    order: VisibilityOrder = VisibilityOrder.PARENTS_FIRST,
    strict: bool = False,
    limits: Limits = Limits(),
) -> InsertResult:
    """Validate the inserts in `requests` that target `tables`, accepting the valid ones.

    If `strict`, each table's inserts are atomic: a single rejection rolls back all of them.
    """
    max_requests = requests.count() if order is VisibilityOrder.ARRIVAL else math.inf

    def validate_table(
        name: str, parents: Mapping[str, _ValidatedInserts]
    ) -> _ValidatedInserts:
        visible_changes = Changes()
        for parent in parents.values():
            visible_changes |= parent.as_seen(order)
        validated = _validate_inserts(
            market.apply(visible_changes),
            requests,
            TABLES[name],
            as_of,
            max_requests,
            limits,
        )
        rolled_back = (
            strict and not validated.rows.where("reason is not null").isEmpty()
        )
        return replace(validated, committed=not rolled_back)

    dependencies = {
        name: upstream
        for name, upstream in TABLE_DEPENDENCIES.items()
        if name in tables
    }
    if order is VisibilityOrder.APART:
        dependencies = dict.fromkeys(dependencies, ())
    results, offsets = run_concurrently(
        market.spark,
        lambda: map_with_dependencies(market.spark, validate_table, dependencies),
        lambda: id_offsets(market, requests, tables),
    )
    validated, changes = {}, Changes()
    for name, result in results.items():
        new_id = f"if(reason is null and {result.committed}, seq + {offsets.get(name, 'null')}, null)"
        validated[name] = with_columns(
            result.rows, target_table=f"'{name}'", new_id=new_id
        )
        if result.committed:
            columns = (
                f"new_id as {c}" if c == result.table.id else c
                for c in result.table.columns
            )
            accepted = validated[name].where("reason is null").selectExpr(*columns)
            changes |= Changes(appended={name: accepted}, patched=result.counters)
    return InsertResult(validated, changes)


@dataclass(frozen=True)
class _ValidatedInserts:
    """One table's requests with their rejection `reason`, and the resulting counter patches."""

    table: Table
    rows: DataFrame
    counters: Mapping[str, DataFrame]
    committed: bool = True

    def as_seen(self, order: VisibilityOrder) -> Changes:
        """Return the changes that are visible when validating other tables."""
        if not self.committed:
            return Changes()
        accepted = self.rows.where("reason is null")
        columns = [field.name for field in self.table.fields]
        if order is VisibilityOrder.ARRIVAL:
            return Changes(
                appended={
                    self.table.name: accepted.selectExpr(*columns, f"seq as {ARRIVED}")
                }
            )
        return Changes(
            appended={self.table.name: accepted.selectExpr(*columns)},
            patched=self.counters,
        )


def id_offsets(
    market: Marketplace, requests: DataFrame, tables: Collection[str]
) -> dict[str, int]:
    """Return per-table offsets that shift every `seq` above the existing ids, avoiding a global ranking."""
    id_columns = {TABLES[name].id for name in tables} - {None}
    if not id_columns:
        return {}
    existing_ids = (
        market.rows(name).selectExpr(
            f"'{table.id}' as counter", f"{table.id} as number"
        )
        for name, table in TABLES.items()
        if table.id in id_columns
    )
    counter_values = union(
        [requests.selectExpr("'seq' as counter", "-seq as number"), *existing_ids]
    )
    max_values = defaultdict(
        int, aggregate(counter_values, "counter", number="max(number)").collect()
    )
    return {
        name: max(max_values[TABLES[name].id] + max_values["seq"] + 1, 0)
        for name in tables
        if TABLES[name].id
    }


def _validate_inserts(
    market: Marketplace,
    requests: DataFrame,
    table: Table,
    as_of: datetime,
    max_requests: float,
    limits: Limits,
) -> _ValidatedInserts:
    df = parse_inserts(select_requests(requests, "insert", [table.name]), table)
    batch = None
    filtered_market = market
    long_text_columns = []
    input_tables = (table.name, *TABLE_DEPENDENCIES[table.name])
    if table.name in _LARGE_TABLES_READ or any(
        is_large(market, name) for name in input_tables
    ):
        batch = MaterializedBatch(df)
        # No rule reads these columns, so exclude them from the joins and conflict resolution.
        long_text_columns = [
            f.name
            for f in table.fields
            if f.type == "string" and f.nullable and not f.length
        ]
        df = batch.rows.drop(*long_text_columns)
        filtered_market = _prefilter_marketplace(market, table, batch)

    df = with_eligibility(
        Facts(filtered_market, max_requests, limits), table, df, as_of
    )
    df = _with_conflict_flags(filtered_market[table.name], table, df, batch)
    df = scratch_table(
        df.withColumn("reason", first_violation(INSERT_RULES[table.name]))
    )
    if long_text_columns:
        # Deduplication tells Spark that `seq` is unique, so it prunes this join if the text columns are unused.
        df = df.join(
            deduplicate_requests(batch.rows.select("seq", *long_text_columns)),
            "seq",
            "left",
        )
    counter_patches = (
        build_counter_patches(market, batch, df.where("reason is null"))
        if table is ORDER_ITEMS
        else {}
    )
    return _ValidatedInserts(table, df, counter_patches)


def _prefilter_marketplace(
    market: Marketplace, table: Table, batch: MaterializedBatch
) -> Marketplace:
    """Filter `market` to the rows that may be needed to validate a batch of inserts."""
    market = batch.narrow_ancestors(market, table)
    market = batch.narrow_tables(
        market, *_LARGE_TABLES_READ.get(table.name, (table.row_keys[0], table.name))
    )
    if table is REVIEWS:
        market = batch.narrow_tables(market, "product_key", "product_variants")
        orders = MaterializedBatch(market["shop_orders"].select("order_key"))
        market = orders.narrow_tables(market, "order_key", "order_items", "shipments")
    return market


def with_eligibility(
    facts: Facts, table: Table, df: DataFrame, as_of: datetime
) -> DataFrame:
    """Add derived values, related facts and an `eligible` flag, set if all row-level rules pass."""
    row_violation = first_violation(
        rule for rule in INSERT_RULES[table.name] if not rule.contested
    )
    df = facts.with_limits(_with_related_facts(facts, table, df, as_of))
    return df.withColumn("eligible", row_violation.isNull())


def _with_related_facts(
    facts: Facts, table: Table, df: DataFrame, as_of: datetime
) -> DataFrame:
    match table.name:
        case "shoppers":
            df = related.with_phones(df)
        case "reviews":
            df = related.with_purchases(facts, df)
        case "product_variants":
            return pricing.with_base_currency(facts, df)
        case "order_items":
            return related.with_product_and_seller(
                facts, pricing.price_lines(facts, df)
            )
        case "payments":
            return pricing.charge_payments(facts, df)
        case "shop_orders":
            return with_columns(
                related.with_buyer(facts, df),
                as_of=timestamp_literal(as_of),
                orphan="buyer_country_key is distinct from country_key",
            )
        case "shipments":
            df = related.with_order(facts, df)
            df = facts.fetch(df, "carriers", "carrier_key", carrier="name")
            return with_columns(df, orphan="ordered_at is null or carrier is null")
    return related.with_parents(facts, df, foreign_keys_of(table))


def _with_conflict_flags(
    existing: DataFrame, table: Table, df: DataFrame, batch: MaterializedBatch | None
) -> DataFrame:
    """Add the flags used by the conflict rules: `taken`, plus `short` or `orphan` where applicable."""
    match table.name:
        case "order_items":
            return _flag_stock_conflicts(existing, df, batch)
        case "shipments":
            return _flag_two_key_conflicts(
                existing, df, batch, ("order_key", "tracking_key")
            )
        case "categories":
            return _flag_name_and_parent_conflicts(existing, df)
    return flag_duplicate_keys(
        checkpoint(df), existing, table.match_keys or REVIEW_PAIR
    )


def _flag_stock_conflicts(
    existing: DataFrame, lines: DataFrame, batch: MaterializedBatch
) -> DataFrame:
    lines = lookup(lines, existing, ["order_key", "variant_key"], stored="true")
    lines = allocate_stock(
        with_columns(lines, eligible="eligible and stored is null"), batch.size
    )
    return with_columns(lines, taken="stored or repeated")


def _flag_two_key_conflicts(
    existing: DataFrame, df: DataFrame, batch: MaterializedBatch, keys: tuple[str, str]
) -> DataFrame:
    for key in keys:
        existing_keys = batch.narrow(existing, key).select(key).distinct()
        df = lookup(df, existing_keys, key, **{f"stored_{key}": "true"})
    df = checkpoint(
        with_columns(df, stored=" or ".join(f"stored_{key}" for key in keys))
    )

    claims_sql = ", ".join(f"concat('{key}:', {key})" for key in keys)
    granted = grant_claims(
        df.where("eligible and stored is null").selectExpr(
            "seq", *keys, f"array({claims_sql}) as claims", "string(null) as needs"
        )
    )
    for key in keys:
        df = lookup(df, granted, key, **{f"holder_{key}": "seq"})
    return with_columns(
        df, taken=" or ".join(["stored", *(f"holder_{key} < seq" for key in keys)])
    )


def _flag_name_and_parent_conflicts(existing: DataFrame, df: DataFrame) -> DataFrame:
    """Flag duplicate names and missing parents. A parent may be an earlier accepted request in the batch."""
    df = checkpoint(lookup(df, existing, "category_key", stored="true"))
    granted = grant_claims(
        df.where("eligible and stored is null").selectExpr(
            "seq",
            "category_key",
            "array(category_key) as claims",
            "if(orphan, parent_key, null) as needs",
        )
    )
    df = lookup(df, granted, "category_key", holder="seq")
    df = lookup(df, granted, {"parent_key": "category_key"}, parent_since="seq")
    return with_columns(
        df,
        taken="stored or holder < seq",
        orphan="orphan and not coalesce(parent_since < seq, false)",
    )
