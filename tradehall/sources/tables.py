"""Load marketplace tables from a database export or a snapshot store.

An export is a directory with one `NAME.parquet` per table, except that countries, brands, categories
and carriers share `lookups.parquet`. A *combined* export is a single Parquet table with the columns
of all eleven exported tables, a `table_name` and a unique `export_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradehall.concurrency import map_concurrently
from tradehall.marketplace import Marketplace
from tradehall.operators.joins import with_columns, union
from tradehall.schema import (
    EXPORTED_TABLES,
    LOOKUP_KINDS,
    LOOKUPS,
    MONEY_TOTAL,
    TABLES,
    TIME,
)
from tradehall.sources.snapshots import TableFiles, Snapshot, SnapshotStore

# The path to an export or snapshot store, or a marketplace that is already open.
Source = str | Marketplace

# Counters can overflow their declared types, so jobs that recompute them write these wider types.
WIDENED_TYPES = {
    "stock_number": "bigint",
    "total_sold": "bigint",
    "total_amount": MONEY_TOTAL,
    "amount": MONEY_TOTAL,
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from the stored files or has a different type."""


def open_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Open the latest snapshot in `folder`, falling back to reading it as an export."""
    store = SnapshotStore(spark, folder)
    return store.latest() or _read_export(spark, store.root.uri)


def open_marketplace(spark: SparkSession, source: Source) -> Marketplace:
    """Open the marketplace in `source` using its declared schemas."""
    if isinstance(source, Marketplace):
        return source
    return open_snapshot(spark, source).marketplace()


def _read_export(spark: SparkSession, folder: str) -> Snapshot:
    def get_table_files(name: str) -> TableFiles:
        if name in LOOKUP_KINDS:
            return TableFiles(
                TABLES[name].ddl, [f"{folder}/lookups.parquet"], kind=name
            )
        return TableFiles(TABLES[name].ddl, [f"{folder}/{name}.parquet"])

    return Snapshot(spark, {name: get_table_files(name) for name in TABLES})


def read_exported_tables(
    spark: SparkSession, path: str
) -> tuple[dict[str, DataFrame], set[str]]:
    """Return the eleven exported tables and their paths from a store, export or combined `NAME.parquet`."""
    if str(path).rstrip("/").endswith(".parquet"):
        readers = {
            table.name: spark.read.schema(
                f"export_id bigint, table_name string, {table.ddl}"
            )
            for table in EXPORTED_TABLES
        }
        return {
            name: reader.parquet(path).where(f"table_name = '{name}'")
            for name, reader in readers.items()
        }, {path}

    snapshot = open_snapshot(spark, path)
    tables = {name: snapshot.read(name) for name in TABLES}
    lookups_df = union(
        with_columns(tables.pop(kind), kind=f"'{kind}'") for kind in LOOKUP_KINDS
    )
    if not snapshot.commits:
        lookups_df = spark.read.schema(LOOKUPS.ddl).parquet(f"{path}/lookups.parquet")
    return tables | {LOOKUPS.name: lookups_df}, snapshot.folders


def read_rate_history(spark: SparkSession, path: str) -> DataFrame:
    """Read exchange rate history. A correction has the same pair and `valid_from` but a higher `quote_id`."""
    pair_ddl = "from_currency string, to_currency string"
    return spark.read.schema(
        f"quote_id bigint, {pair_ddl}, rate decimal(18,6), valid_from {TIME}"
    ).parquet(path)


def verify_schemas(snapshot: Snapshot) -> None:
    """Validate file schemas against the declared ones, raising `SchemaMismatch` with all mismatches.

    Reading with an explicit schema would otherwise silently fill a missing column with nulls.
    """
    spark = snapshot.spark
    folders = {folder for name in TABLES for folder in snapshot.tables[name].folders}
    actual_schemas = map_concurrently(
        spark, lambda folder: dict(spark.read.parquet(folder).dtypes), folders
    )

    mismatches = []
    for name, table in TABLES.items():
        files = snapshot.tables[name]
        for index, folder in enumerate(files.folders):
            is_shared_file = files.kind is not None and index == 0
            for column, expected_type in (
                table.types | ({"kind": "string"} if is_shared_file else {})
            ).items():
                actual_type = actual_schemas[folder].get(column, "missing")
                if actual_type not in (expected_type, WIDENED_TYPES.get(column)):
                    mismatches.append(
                        f"{name}.{column} should be {expected_type} but is {actual_type}"
                    )
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))
