"""Strict JSON parsing.

Spark's JSON functions stop after the first value, so `999 555` and `{"a": "1"} oops` both parse.
To reject trailing content, the input is wrapped in a two-element array whose second element is a
sentinel holding the input's hash. The sentinel matches only if the input is exactly one value.
"""

from __future__ import annotations

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _parse_wrapped_json(
    value: str, element_type: str, sentinel_prefix: str, sentinel_suffix: str
) -> str:
    wrapped = f"concat('[', {value}, ',{sentinel_prefix}', xxhash64({value}), '{sentinel_suffix}]')"
    return f"from_json({wrapped}, 'array<{element_type}>', {_STRICT_JSON_OPTIONS})"


def is_json(value: str) -> str:
    """Check whether the string is exactly one JSON value. Null input yields false."""
    parsed = _parse_wrapped_json(value, "string", '"', '"')
    sentinel_matches = f"size(parts) = 2 and get(parts, 1) = string(xxhash64({value}))"
    return f"coalesce(exists(array({parsed}), parts -> {sentinel_matches}), false)"


def parse_json_object(value: str) -> str:
    """Parse a JSON object as `map<string,string>`. Any other input yields null."""
    parsed = _parse_wrapped_json(value, "map<string,string>", '{"seal":"', '"}')
    sentinel_matches = (
        f"size(parts) = 2 and get(parts, 1)['seal'] = string(xxhash64({value}))"
    )
    return f"transform(array({parsed}), parts -> if({sentinel_matches}, get(parts, 0), null))[0]"


def parse_json_array(value: str) -> str:
    """Parse a JSON array as `array<string>`. Any other input yields null."""
    # The parser normalizes -0 to 0, so append an exponent to preserve the sign.
    sign_preserved = rf"regexp_replace({value}, r'(?<=[\[,\s]-0)(?=[\],\s])', 'e0')"
    return f"if({is_json(value)}, from_json({sign_preserved}, 'array<string>', {_STRICT_JSON_OPTIONS}), null)"
