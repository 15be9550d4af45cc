"""Remove rows with dangling foreign keys and cascade the deletes to dependent rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tradehall.concurrency import map_with_dependencies
from tradehall.marketplace import Changes, Marketplace
from tradehall.operators.joins import with_columns, lookup, union
from tradehall.operators.keys import row_label
from tradehall.schema import TABLES, OnDelete, Table, foreign_keys_of
from tradehall.sources.scratch import scratch_table


@dataclass(frozen=True)
class RepairResult:
    """The result of a referential integrity repair.

    `affected` has the label, `action` and `direct` flag of each affected row, `removed` has the
    deleted rows in full, and `changes` replaces each checked table with its remaining rows.
    """

    affected: DataFrame
    removed: DataFrame
    changes: Changes


def remove_orphans(market: Marketplace) -> RepairResult:
    """Restore referential integrity, processing parent tables first.

    A dangling foreign key is set to null if it is nullable. Otherwise the row is deleted.
    """

    def repair_table(name: str, parents: Mapping[str, DataFrame]) -> DataFrame:
        return scratch_table(
            _with_repair_action(market, TABLES[name], parents), "action"
        )

    foreign_keys = {name: foreign_keys_of(table) for name, table in TABLES.items()}
    dependencies = {
        name: [fk.parent.name for fk in fks]
        for name, fks in foreign_keys.items()
        if fks
    }
    affected, removed, remaining = [], [], {}
    for name, df in map_with_dependencies(
        market.spark, repair_table, dependencies
    ).items():
        table = TABLES[name]
        affected.append(
            df.where("action != 'kept'").selectExpr(
                *row_label(table), "action", "direct"
            )
        )
        removed.append(
            df.where("action = 'removed'").selectExpr(
                row_label(table)[0], "direct", *table.columns
            )
        )
        remaining[name] = df.where("action != 'removed'").select(table.columns)
    return RepairResult(union(affected), union(removed), Changes(replaced=remaining))


def _with_repair_action(
    market: Marketplace, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the repaired rows with their `action`. `direct` is false for rows deleted only by cascade."""
    df = market[table.name]
    orphan_conditions = ["false"]
    cascade_conditions = ["false"]
    set_null_conditions = {}
    for fk in foreign_keys_of(table):
        # Whether the parent row is retained, or null if it does not exist.
        parent_retained = f"{fk.column}_stays"
        if fk.on_delete is not OnDelete.SET_NULL and fk.parent.name in parents:
            df = lookup(
                df,
                parents[fk.parent.name],
                fk.keys,
                **{parent_retained: "action != 'removed'"},
            )
        else:
            df = lookup(
                df, market[fk.parent.name], fk.keys, **{parent_retained: "true"}
            )
        if fk.on_delete is OnDelete.SET_NULL:
            set_null_conditions[fk.column] = (
                f"{fk.column} is not null and {parent_retained} is null"
            )
        else:
            orphan_conditions.append(f"{parent_retained} is null")
            cascade_conditions.append(f"not {parent_retained}")

    is_orphan = " or ".join(orphan_conditions)
    is_parent_removed = " or ".join(cascade_conditions)
    return with_columns(
        df,
        action=f"""case when {is_orphan} or {is_parent_removed} then 'removed'
                        when {" or ".join(["false", *set_null_conditions.values()])} then 'nulled' else 'kept' end""",
        direct=f"{is_orphan} or not ({is_parent_removed})",
        **{
            column: f"if({condition}, null, {column})"
            for column, condition in set_null_conditions.items()
        },
    )
