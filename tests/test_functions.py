"""Test text matching, strict JSON and type parsing on synthetic and deliberately malformed input."""

from __future__ import annotations

import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from tests.support.row_by_row import key
from tradehall.functions import json_text, money, text, times, values


def evaluate_expr(spark, sql: str, inputs: list) -> list:
    df = spark.createDataFrame(pa.table({"v": inputs}))
    return [row[0] for row in df.selectExpr(sql).collect()]


@pytest.mark.parametrize(
    ("one", "other", "match"),
    [
        ("Türkiye", "TURKIYE  ", True),
        ("Türkiye", "TÜRKİYE", True),
        ("São", unicodedata.normalize("NFD", "SÃO"), True),
        ("Việt", "viet", True),
        ("Йошкар", "иошкар", True),
        ("ΟΔΌΣ", "οδοσ", True),
        ("", "  ", True),
        ("a", " a", False),
        ("a", "a\t", False),
        ("a", "a\n", False),
        ("9", "٩", False),
        ("ø", "o", False),
    ],
)
def test_match_key_ignores_case_accents_and_trailing_spaces(spark, one, other, match):
    left_key, right_key = evaluate_expr(spark, text.match_key("v"), [one, other])
    assert (left_key == right_key) is match


def test_match_key_follows_unicode_normalization_for_latin_and_cyrillic(spark):
    blocks = (
        range(0xC0, 0x17F),
        range(0x180, 0x250),
        range(0x400, 0x482),
        range(0x1E00, 0x1E9B),
    )
    letters = [chr(code_point) for block in blocks for code_point in block]
    assert evaluate_expr(spark, text.match_key("v"), [*letters, None]) == [
        *map(key, letters),
        None,
    ]


def test_literal_escapes_quotes_backslashes_and_variables(spark):
    raw_text = "it's \\ ${spark.app.name} \n é"
    assert spark.sql(f"select {text.literal(raw_text)}").first()[0] == raw_text


def test_strict_json(spark):
    valid = ["1", "null", ' {"a": 1, "a": [2]} ', '"x"', "[]", "-0.5e3"]
    invalid = [
        None,
        "",
        " ",
        "1 2",
        "[1] x",
        "1,2",
        '1,"0"]',
        "['a']",
        "[NaN]",
        "[01]",
        "[1,]",
        '"\t"',
    ]
    assert evaluate_expr(spark, json_text.is_json("v"), valid + invalid) == [
        True
    ] * 6 + [False] * len(invalid)


def test_parse_json_object_distinguishes_null_from_missing_fields(spark):
    inputs = [
        '{"a": null, "b": "\\u00e9"}',
        "{}",
        "[]",
        "null",
        '[{"a": "1"}]',
        '{"a": "1"},{}',
        None,
    ]
    expected = [{"a": None, "b": "é"}, {}, None, None, None, None, None]
    assert evaluate_expr(spark, json_text.parse_json_object("v"), inputs) == expected


@pytest.mark.parametrize(
    ("type_", "fitting", "unfit"),
    [
        (
            "int",
            {"-2147483648": -(2**31), "007": 7},
            ["2147483648", "+1", " 1", "1\n", "1.0", "١", ""],
        ),
        (
            "decimal(5,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "999.994": Decimal("999.99"),
            },
            ["999.995", "1e2", ".5", "5.", "NaN"],
        ),
        ("boolean", {"0": False, "1": True}, ["true", "2", "01"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "0000-01-01", "2024"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-03-10",
                "2024-03-10T02:30:00",
                "2024-03-10 24:00:00",
                "2024-03-10 02:30:00.5",
            ],
        ),
    ],
)
def test_parse_as_type_requires_exact_format(spark, type_, fitting, unfit):
    parsed = evaluate_expr(spark, values.parse_as_type("v", type_), [*fitting, *unfit])
    assert parsed == [*fitting.values(), *[None] * len(unfit)]


def test_string_length_counts_code_points(spark):
    assert evaluate_expr(
        spark, values.parse_as_type("v", "string", 2), ["🙂🙂", "ab ", ""]
    ) == ["🙂🙂", None, ""]


def test_convert_currency_rounds_half_away_from_zero(spark):
    conversion_expr = money.convert_currency("cast(v as decimal(12,2))", "0.500000")
    assert evaluate_expr(spark, conversion_expr, ["0.25", "-0.25"]) == [
        Decimal("0.13"),
        Decimal("-0.13"),
    ]


def test_transit_time_ignores_daylight_saving(spark):
    shipment_df = spark.sql(
        "select timestamp_ntz'2024-03-09 23:00' as shipped_at,"
        " timestamp_ntz'2024-03-10 02:30' as delivered_at"
    )
    result_df = shipment_df.selectExpr(
        times.TRANSIT_DAYS, times.TRANSIT_SECONDS, times.hour_start("delivered_at")
    )
    assert tuple(result_df.first()) == (1, 12_600, datetime(2024, 3, 10, 2))
