"""The change feed of raw, unvalidated write requests.

`seq` is the arrival order, and a redelivered request is an exact duplicate row. `op` is insert,
update, upsert, rename or delete. `row_key` and `row_key2` identify the target row of an update,
rename or delete. `payload` is a JSON object mapping column names to strings or null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradehall.functions.text import literal
from tradehall.functions.times import timestamp_literal
from tradehall.functions.values import format_as_string
from tradehall.schema import TABLES
from tradehall.settings import DEFAULT_AS_OF

FEED_SCHEMA = (
    "seq bigint, sent_at timestamp_ntz, target_table string, op string, "
    "row_key string, row_key2 string, payload string"
)


def feed_path(source: str, feed: str | None = None) -> str:
    """Return `feed`, defaulting to the storefront feed exported with the tables in `source`."""
    return str(feed or f"{source}/change_feed.parquet")


def backoffice_path(source: str, feed: str | None = None) -> str:
    """Return `feed`, defaulting to the back-office feed of bulk loads and corrections in `source`."""
    return str(feed or f"{source}/backoffice_feed.parquet")


def read_feed(
    spark: SparkSession, path: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read the feed at `path`, optionally restricted to the given `files`."""
    reader = spark.read.schema(FEED_SCHEMA)
    if files is None:
        return reader.parquet(path)
    return (
        reader.option("basePath", path).parquet(*files)
        if files
        else reader.parquet(path).limit(0)
    )


def select_requests(
    feed_df: DataFrame, op: str, tables: Iterable[str] | None = None
) -> DataFrame:
    """Filter requests by operation and, optionally, target table. Redeliveries are not deduplicated."""
    table_filter = (
        "true"
        if tables is None
        else f"target_table in ({', '.join(map(literal, tables))})"
    )
    return feed_df.where(f"op = {literal(op)} and {table_filter}")


def as_requests(
    df: DataFrame, op: str, table: str, sent_at: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Convert typed rows to feed requests, so that any DataFrame can be validated and written.

    `df` must have a unique `seq` and may have any of the table's columns; missing columns are
    treated as omitted. For updates and deletes, the key columns identify the target row.
    """
    dtypes = dict(df.dtypes)
    key_columns = TABLES[table].key if op in ("update", "delete") else ()
    row_key, row_key2, *_ = (*key_columns, "null", "null")
    payload_entries = ", ".join(
        f"'{field.name}', {format_as_string(field.name, dtypes[field.name])}"
        for field in TABLES[table].fields
        if field.name in dtypes and field.name not in key_columns
    )
    return df.selectExpr(
        "bigint(seq) as seq",
        f"{timestamp_literal(sent_at)} as sent_at",
        f"{literal(table)} as target_table",
        f"{literal(op)} as op",
        f"string({row_key}) as row_key",
        f"string({row_key2}) as row_key2",
        f"to_json(cast(map({payload_entries}) as map<string,string>)) as payload",
    )
