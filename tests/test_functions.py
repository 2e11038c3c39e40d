"""Tests for field splitting, type parsing and missing values. Malformed inputs are synthetic."""

from __future__ import annotations

import itertools
from datetime import date
from decimal import Decimal

import pytest

from coursehouse.functions.csv_fields import parse_fields, parse_header
from coursehouse.functions.missing import NULL_MARKERS, default_if_missing
from coursehouse.functions.typed_text import is_bigint, parse_as
from tests.helpers import make_df


def evaluate(spark, expression: str, texts) -> dict:
    df = make_df(spark, [[text] for text in texts], text="string")
    return dict(df.selectExpr("text", expression).collect())


def reference_split_fields(line: str) -> list[str] | None:
    fields, rest = [], line + ","
    while rest:
        if not rest.startswith('"'):
            field, _, rest = rest.partition(",")
        else:
            end = rest[1:].replace('""', "__").find('"') + 1
            if end == 0 or rest[end + 1] != ",":
                return None
            field = rest[1:end].replace('""', '"')
            rest = rest[end + 2 :]
        fields.append(field)
    return fields


def test_parse_fields_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a,"\\', repeat=n)
    ]
    assert evaluate(spark, parse_fields("text"), lines) == {
        x: reference_split_fields(x) for x in lines
    }


def test_parse_fields_handles_very_long_quoted_field(spark):
    line = '"' + 'x"",' * 200_000 + '",end'
    assert evaluate(spark, parse_fields("text"), [line]) == {
        line: ['x",' * 200_000, "end"]
    }


def test_parse_header_strips_one_byte_order_mark(spark):
    headers = {
        '\ufeff"a",b': ["a", "b"],
        "\ufeff\ufeffa": ["\ufeffa"],
        "\ufeff": [],
        "": [],
        '"broken': [],
        "a,": ["a", ""],
    }
    assert evaluate(spark, parse_header("text"), headers) == headers


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "int",
            {"31": 31, "31.00": 31, " -5 ": -5, "+007": 7, "2147483647": 2**31 - 1},
            [
                "18.5",
                "31.",
                ".0",
                "2147483648",
                "1e3",
                "45%",
                "1 2",
                "\t1",
                "1\t",
                "1\n",
                "\u0661",
            ],
        ),
        (
            "bigint",
            {"9007199254740993.0": 9007199254740993, "-9223372036854775808": -(2**63)},
            ["9223372036854775808", "12L", "0x10", "--1"],
        ),
        (
            "double",
            {"4.5": 4.5, " 47 ": 47.0},
            ["4,5", "1e3", "Infinity", "4.5d", "9" * 400],
        ),
        (
            "decimal(18,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0." + "4" * 60: Decimal(".44"),
            },
            ["1,299.00", "$5", "9999999999999999.995", "1" * 50],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), " 0001-01-01 ": date(1, 1, 1)},
            [
                "2025-02-30",
                "2025-1-7",
                "0000-01-01",
                "2025-01-07T10:00",
                "2025",
                "07/01/2025",
            ],
        ),
    ],
)
def test_parse_as_casts_valid_values_and_returns_null_otherwise(
    spark, kind, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, *NULL_MARKERS, None])
    assert evaluate(spark, parse_as("text", kind), expected) == expected


def test_is_bigint_rejects_decimal_point_and_overflow(spark):
    expected = {"12": True, " -12 ": True, "12.0": False, "9223372036854775808": False}
    assert evaluate(spark, is_bigint("text"), expected) == expected


def test_null_markers_require_exact_case_sensitive_match(spark):
    non_markers = {text: text for text in ["none", "Null", "N/A ", " ", "-", "NAN"]}
    expected = non_markers | dict.fromkeys([*NULL_MARKERS, None], "it's absent")
    fill_expr = default_if_missing("text", "string", "it's absent")
    assert evaluate(spark, fill_expr, expected) == expected
