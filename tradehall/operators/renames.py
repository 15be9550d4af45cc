"""Rename natural keys and cascade the changes to referencing rows.

Accepted renames are applied simultaneously and never chained. Business rules are not checked.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tradehall.functions.text import match_key
from tradehall.marketplace import Changes, Marketplace
from tradehall.operators.joins import aggregate, with_columns, lookup, union
from tradehall.operators.keys import address, children, stored_addresses
from tradehall.operators.requests import (
    is_readable_sql,
    deduplicate_requests,
    with_fields,
)
from tradehall.schema import (
    FOREIGN_KEYS,
    TABLES,
    ForeignKey,
    foreign_keys_of,
    foreign_keys_to,
)
from tradehall.sources.scratch import checkpoint

RENAMEABLE_TABLES = [name for name, table in TABLES.items() if foreign_keys_to(table)]

_OLD_KEY_COLUMNS = ["target_table", "key"]
_NEW_KEY_COLUMNS = ["target_table", "new_key"]


def validate_renames(market: Marketplace, requests: DataFrame) -> DataFrame:
    """Return `seq`, `target_table`, the old match `key`, `new_name` and `reason` for each request.

    The last rename of each row wins; among those, the first to claim each new key wins. A key held
    by another stored row is a conflict, even if that row is also being renamed.
    """
    key_columns = ", ".join(
        f"'{name}', '{TABLES[name].key[0]}'" for name in RENAMEABLE_TABLES
    )
    new_name = f"if({is_readable_sql(RENAMEABLE_TABLES)}, fields[map({key_columns})[target_table]], null)"
    renames = deduplicate_requests(
        with_fields(requests).selectExpr(
            "seq", "target_table", "row_key", f"{new_name} as new_name"
        )
    )
    renames = checkpoint(
        with_columns(renames, key=match_key("row_key"), new_key=match_key("new_name"))
    )

    requested_keys = renames.selectExpr(
        "target_table", "explode(array(key, new_key)) as key"
    ).distinct()
    existing_keys = checkpoint(
        stored_addresses(market, RENAMEABLE_TABLES).join(
            requested_keys, _OLD_KEY_COLUMNS
        )
    )
    valid_renames = renames.where("new_key is not null").join(
        existing_keys, _OLD_KEY_COLUMNS, "left_semi"
    )
    latest_per_row = aggregate(
        valid_renames, _OLD_KEY_COLUMNS, seq="max(seq)", new_key="max_by(new_key, seq)"
    )
    first_per_key = aggregate(latest_per_row, _NEW_KEY_COLUMNS, seq="min(seq)")

    renames = lookup(renames, latest_per_row, _OLD_KEY_COLUMNS, last_for_row="seq")
    renames = lookup(renames, first_per_key, _NEW_KEY_COLUMNS, first_for_key="seq")
    renames = lookup(
        renames,
        existing_keys,
        dict(zip(_NEW_KEY_COLUMNS, _OLD_KEY_COLUMNS)),
        occupied="true",
    )
    reason = """
        case when new_key is null then 'UNREADABLE'
             when last_for_row is null then 'NOT_FOUND'
             when last_for_row > seq then 'SUPERSEDED'
             when (occupied and new_key != key) or first_for_key < seq then 'KEY_TAKEN'
        end"""
    return renames.selectExpr(
        "seq", *_OLD_KEY_COLUMNS, "new_name", f"{reason} as reason"
    )


def with_child_counts(market: Marketplace, verdicts: DataFrame) -> DataFrame:
    """Add `children`, the number of stored rows an accepted rename cascades to, directly or transitively."""
    counts = []
    for fk in FOREIGN_KEYS:
        child_counts = children(market, fk)
        ancestor_keys = {fk.parent.name: fk.parent.match_keys[0]}
        ancestor_keys |= {
            ref.parent.name: fk.parent[ref.column].key
            for ref in _upstream_foreign_keys(fk)
        }
        counts += [
            child_counts.selectExpr(*address(name, key), "children")
            for name, key in ancestor_keys.items()
        ]
    affected = union(counts).join(verdicts.where("reason is null"), _OLD_KEY_COLUMNS)
    totals = aggregate(affected, "seq", children="sum(children)")
    return with_columns(
        verdicts.join(totals, "seq", "left"), children="coalesce(children, 0)"
    )


def _upstream_foreign_keys(fk: ForeignKey) -> list[ForeignKey]:
    """Return the parent's foreign keys on columns that `fk` references, such as a shopper's country."""
    return [
        ref for ref in foreign_keys_of(fk.parent) if ref.column in fk.columns.values()
    ]


def rename(
    market: Marketplace, verdicts: DataFrame, tables: Collection[str]
) -> Changes:
    """Apply the accepted renames for `tables`, parents first."""
    accepted = verdicts.where("reason is null")
    # Each table's rows with their old match keys, and `new_<column>` set where a value changes.
    staged: dict[str, DataFrame] = {}

    def get_new_names(table: str) -> DataFrame:
        [key], [column] = TABLES[table].match_keys, TABLES[table].key
        rows = accepted.where(f"target_table = '{table}'")
        return rows.selectExpr(f"key as {key}", f"new_name as new_{column}")

    def get_parent_changes(fk: ForeignKey) -> DataFrame | None:
        if _upstream_foreign_keys(fk):
            return staged.get(fk.parent.name)
        return get_new_names(fk.parent.name) if fk.parent.name in tables else None

    replaced = {}
    for name, table in TABLES.items():
        rows = market[name]
        if name in tables:
            rows = rows.join(get_new_names(name), table.match_keys, "left")
        for fk in foreign_keys_of(table):
            if (parents := get_parent_changes(fk)) is not None:
                cascaded_columns = {
                    f"new_{child_column}": f"new_{parent_column}"
                    for child_column, parent_column in fk.columns.items()
                    if f"new_{parent_column}" in parents.columns
                }
                changed_parents = parents.dropna(
                    how="all", subset=list(cascaded_columns.values())
                )
                rows = lookup(rows, changed_parents, fk.keys, **cascaded_columns)
        column_updates = {
            c: f"coalesce(new_{c}, {c})"
            for c in table.columns
            if f"new_{c}" in rows.columns
        }
        if column_updates:
            staged[name] = rows
            replaced[name] = with_columns(rows, **column_updates).selectExpr(
                *table.columns
            )
    return Changes(replaced=replaced)
