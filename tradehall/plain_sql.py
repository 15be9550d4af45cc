"""Reference SQL for cross-checking query results on DuckDB.

Each statement is stored in a `sql` folder next to the query's code and runs over views of an export's
files. The SQL is written in its most direct form, without the optimizations used in the Spark code.
The `match_key(column)` macro lowercases text and strips accents and trailing spaces.
"""

from __future__ import annotations

import re
from pathlib import Path

from tradehall.schema import LOOKUP_KINDS

_MATCH_KEY = re.compile(r"match_key\(([^()]+)\)")
_LOOKUP_TABLE = re.compile(rf"\b(FROM|JOIN) ({'|'.join(LOOKUP_KINDS)})\b")


def all_plain_sql() -> dict[str, str]:
    """Return runnable DuckDB SQL, keyed by query name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: _expand(file.read_text(encoding="utf-8")) for file in files}


def _expand(sql: str) -> str:
    sql = _LOOKUP_TABLE.sub(r"\1 (SELECT * FROM lookups WHERE kind = '\2')", sql)
    return _MATCH_KEY.sub(r"rtrim(lower(strip_accents(\1)), ' ')", sql)
