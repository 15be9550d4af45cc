"""Strict parsing of request strings into typed values.

Spark's casts are lenient and accept likely mistakes (` 7`, `1e3`, `2025-1`, `yes`), so each string
is validated against its type's exact format before it is cast.
"""

from __future__ import annotations

from tradehall.functions.text import full_match

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The only accepted string format for each type.
_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "decimal": r"-?[0-9]+(\.[0-9]+)?",
    "boolean": "[01]",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def parse_as_type(
    value: str, data_type: str, max_length: int | str | None = None
) -> str:
    """Parse the string as `data_type`. Malformed or out-of-range input yields null.

    Decimals are rounded half away from zero to their scale. `max_length` limits string length in
    code points and may itself be an expression.
    """
    if data_type == "string":
        return (
            value
            if max_length is None
            else f"if(length({value}) > {max_length}, null, {value})"
        )
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    return f"if({full_match(value, pattern)}, try_cast({value} as {data_type}), null)"


def format_as_string(value: str, data_type: str) -> str:
    """Format a value as a string that `parse_as_type` accepts. Timestamps are truncated to seconds."""
    if data_type == "boolean":
        return f"string(int({value}))"
    if data_type.startswith("timestamp"):
        return f"substring_index(string({value}), '.', 1)"
    return f"string({value})"
