"""Tests for scalar SQL expressions."""

import math
from datetime import UTC, date, datetime

import pytest

from lakeferry.functions import dates, values
from lakeferry.functions.sql import literal, quote
from tests.odd_tables import INVALID_DATES
from tests.support import make_dataframe


def evaluate_expression(spark, sql, data_type, inputs):
    df = make_dataframe(spark, {"x": data_type}, [(value,) for value in inputs])
    return df.selectExpr(sql).toArrow().column(0).to_pylist()


def test_parse_date_matches_python_date(spark):
    def expected_date(text):
        try:
            return date(int(text[:4]), int(text[4:6]), int(text[6:]))
        except ValueError:
            return None

    years = (0, 1, 1582, 1900, 2000, 2023, 2024, 9999)
    inputs = [
        f"{y:04d}{m:02d}{d:02d}" for y in years for m in range(14) for d in range(33)
    ]
    assert evaluate_expression(spark, dates.parse_date("x"), "string", inputs) == list(
        map(expected_date, inputs)
    )


def test_parse_date_returns_null_for_invalid_formats(spark):
    assert set(
        evaluate_expression(
            spark, dates.parse_date("x"), "string", [*INVALID_DATES, "2023011T"]
        )
    ) == {None}


def test_parse_date_rejects_non_digits_at_any_position(spark):
    characters = "01 T-+\n"
    char_template = (
        f"substr({literal(characters)}, int(id DIV {{}} % {len(characters)}) + 1, 1)"
    )
    candidate_sql = f"concat({', '.join(char_template.format(len(characters) ** position) for position in range(8))})"
    candidates_df = spark.range(len(characters) ** 8).selectExpr(
        f"explode(array({candidate_sql})) AS x"
    )
    accepted = [
        row.x
        for row in candidates_df.filter(
            f"{dates.parse_date('x')} IS NOT NULL"
        ).collect()
    ]
    assert all(text.isdigit() for text in accepted) and len(accepted) == 15 * 3 * 3


def test_normalize_date_format_accepts_only_supported_formats(spark):
    valid = ["20230131", "  20230131 ", "2023/01/31", "2023-01-31", " 31-01-2023"]
    invalid = [
        "2023/01-31",
        "2023-1-31",
        "01-31-2023",
        "31/01/2023",
        "\t20230131",
        "30-02-2023",
    ]
    parsed = evaluate_expression(
        spark,
        dates.parse_date(dates.normalize_date_format("x")),
        "string",
        valid + invalid,
    )
    assert parsed == [date(2023, 1, 31)] * len(valid) + [None] * len(invalid)


def test_utc_day_ignores_session_time_zone(cluster_like):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, 59, 999_999, UTC),
        datetime(2024, 3, 2, tzinfo=UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    days = evaluate_expression(
        cluster_like, dates.utc_day("x"), "timestamp", timestamps
    )
    assert days == [timestamp.date() for timestamp in timestamps]


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash",
        "two\nlines",
        "${env:HOME}",
        "%_",
        -0.1,
        math.inf,
        2**62,
        date(1, 2, 3),
    ],
)
def test_literal_round_trips(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_quote_escapes_special_characters(spark):
    assert spark.sql(f"SELECT 1 AS {quote('a `b`.c')}").columns == ["a `b`.c"]


def test_map_value_returns_null_for_unmapped_values(spark):
    mapped = evaluate_expression(
        spark, values.map_value("x", {1: "one", 2: "two"}), "int", [1, 2, 9, None]
    )
    assert mapped == ["one", "two", None, None]


def test_is_positive_rejects_nan_and_infinity(spark):
    numbers = [0.01, 0.0, -1.0, math.nan, math.inf]
    assert (
        evaluate_expression(spark, values.is_positive("x"), "double", numbers)
        == [True] + [False] * 4
    )


def test_row_hash_distinguishes_value_and_null_positions(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        (None, None),
        ("", ""),
        ("ab", "c"),
        ("a", "bc"),
    ]
    hashed_df = make_dataframe(spark, {"p": "string", "q": "string"}, rows).selectExpr(
        values.row_hash("pq")
    )
    assert hashed_df.distinct().count() == len(rows)
