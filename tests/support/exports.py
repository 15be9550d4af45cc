"""Helpers to read and write small Parquet exports without Spark."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tradehall.schema import EXPORTED_TABLES, LOOKUP_KINDS, LOOKUPS, TABLES
from tradehall.sources.feed import FEED_SCHEMA

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

FEEDS = ("change_feed", "backoffice_feed")
FILE_TYPES = {
    "lookups": LOOKUPS.types,
    **dict.fromkeys(FEEDS, dict(column.split() for column in FEED_SCHEMA.split(", "))),
    "fx_rate_history": {
        "quote_id": "bigint",
        **TABLES["fx_rates"].types,
        "valid_from": "timestamp_ntz",
    },
    **{name: table.types for name, table in TABLES.items() if name not in LOOKUP_KINDS},
}
COMBINED_TYPES = {"export_id": "bigint", "table_name": "string"} | {
    column: type_ for table in EXPORTED_TABLES for column, type_ in table.types.items()
}


def _arrow_type(type_: str) -> pa.DataType:
    return _ARROW_TYPES.get(type_) or pa.decimal128(
        *map(int, re.findall(r"\d+", type_))
    )


def write_table(path: str, column_types: dict[str, str], rows: list[dict]) -> None:
    schema = pa.schema(
        {column: _arrow_type(type_) for column, type_ in column_types.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_export(export_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables and feeds. Any that are omitted are written with no rows."""
    Path(export_dir).mkdir(exist_ok=True)
    tables["lookups"] = [
        row | {"kind": kind} for kind in LOOKUP_KINDS for row in tables.get(kind, [])
    ]
    for name, column_types in (FILE_TYPES | {"next_snapshot": COMBINED_TYPES}).items():
        write_table(f"{export_dir}/{name}.parquet", column_types, tables.get(name, []))
    return str(export_dir)


def read_export(export_dir: str) -> dict[str, list[dict]]:
    """Read the 14 tables, the feeds and the FX rate history as lists of rows."""
    tables = {
        name: pq.read_table(f"{export_dir}/{name}.parquet").to_pylist()
        for name in FILE_TYPES
    }
    lookups = tables.pop("lookups")
    for kind in LOOKUP_KINDS:
        columns = TABLES[kind].columns
        tables[kind] = [
            {c: row[c] for c in columns} for row in lookups if row["kind"] == kind
        ]
    return tables
