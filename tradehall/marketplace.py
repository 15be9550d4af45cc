"""Immutable marketplace snapshots and the change sets applied to them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tradehall.functions.text import match_key, required_match_key
from tradehall.operators.joins import empty, apply_patch
from tradehall.schema import TABLES, Table

# Filters out rows a reader does not need. A no-op if the input lacks the match key it filters on.
RowFilter = Callable[[DataFrame], DataFrame]


def everything(rows: DataFrame) -> DataFrame:
    return rows


def with_match_keys(rows: DataFrame, table: Table) -> DataFrame:
    """Add the table's match-key columns. Spark prunes any that a query does not use."""
    key_exprs = [
        f"{(match_key if column.nullable else required_match_key)(column.name)} as {column.key}"
        for column in table.fields
        if column.key
    ]
    if not table.key:
        key_exprs.append(f"string({table.id}) as {table.row_keys[0]}")
    return rows.selectExpr("*", *key_exprs)


def patch_rows(rows: DataFrame, table: Table, patch_df: DataFrame) -> DataFrame:
    """Update rows with the non-key columns of `patch_df`, joining on their match keys."""
    return apply_patch(
        with_match_keys(rows, table), patch_df, table.row_keys
    ).selectExpr(*rows.columns)


@dataclass(frozen=True)
class Changes:
    """The change set of a write, keyed by table name and applied in order: replaced, appended, patched.

    A patch holds a table's match keys and new values for some of its columns, one row per key.
    `upserted` is for job-owned tables and uses the first column as the upsert key.
    """

    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    appended: Mapping[str, DataFrame] = field(default_factory=dict)
    patched: Mapping[str, DataFrame] = field(default_factory=dict)
    upserted: Mapping[str, DataFrame] = field(default_factory=dict)

    def __or__(self, other: Changes) -> Changes:
        """Merge two change sets. They must not apply the same type of change to the same table."""
        return Changes(
            dict(**self.replaced, **other.replaced),
            dict(**self.appended, **other.appended),
            dict(**self.patched, **other.patched),
            dict(**self.upserted, **other.upserted),
        )

    def in_full(self, market: Marketplace, table_names: Iterable[str]) -> Changes:
        """Return an equivalent change set for `market` that fully overwrites the given tables."""
        updated_market = market.apply(self)
        overwrites = {name: updated_market.rows(name) for name in table_names}
        return Changes(
            {**self.replaced, **overwrites},
            {name: df for name, df in self.appended.items() if name not in overwrites},
            {name: df for name, df in self.patched.items() if name not in overwrites},
            self.upserted,
        )


class Marketplace:
    """A snapshot of the 14 marketplace tables, each loaded lazily.

    `market.rows(name)` returns a table as stored. `market[name]` adds the match keys used as
    join keys: `market["order_items"].join(market["shop_orders"], "order_key")`.
    """

    def __init__(
        self, spark: SparkSession, read_table: Callable[[str, RowFilter], DataFrame]
    ):
        self.spark = spark
        self._read = read_table
        self._rows: dict[str, DataFrame] = {}
        self._keyed: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> Marketplace:
        """Create a marketplace from the given DataFrames. Omitted tables are empty."""

        def read_table(name: str, row_filter: RowFilter) -> DataFrame:
            if name in tables:
                return tables[name].select(TABLES[name].columns)
            return empty(spark, TABLES[name].types)

        return cls(spark, read_table)

    def rows(self, name: str) -> DataFrame:
        if name not in self._rows:
            self._rows[name] = self._read(name, everything)
        return self._rows[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._keyed:
            self._keyed[name] = with_match_keys(self.rows(name), TABLES[name])
        return self._keyed[name]

    def narrowed(self, row_filter: RowFilter, *table_names: str) -> Marketplace:
        """Return a view where `market[name]` applies `row_filter` to the given tables and their patches."""
        view = Marketplace(self.spark, self._read)
        view._rows = self._rows
        view._keyed = self._keyed | {
            name: row_filter(
                with_match_keys(self._read(name, row_filter), TABLES[name])
            )
            for name in table_names
        }
        return view

    def apply(self, changes: Changes) -> Marketplace:
        """Return a new snapshot with `changes` applied lazily. Nothing is computed or written."""

        def read_table(name: str, row_filter: RowFilter) -> DataFrame:
            if name in changes.replaced:
                df = changes.replaced[name]
            else:
                df = (
                    self.rows(name)
                    if row_filter is everything
                    else self._read(name, row_filter)
                )
            if name in changes.appended:
                df = df.unionByName(changes.appended[name], allowMissingColumns=True)
            if name in changes.patched:
                df = patch_rows(df, TABLES[name], changes.patched[name])
            return df

        return Marketplace(self.spark, read_table)

    def create_views(self, prefix: str = "") -> None:
        """Register every table, as stored, as a temporary view named `prefix` plus the table name."""
        for name in TABLES:
            self.rows(name).createOrReplaceTempView(prefix + name)


# Tables indexed by name, each containing at least its match-key columns.
KeyedTables = Marketplace | Mapping[str, DataFrame]
