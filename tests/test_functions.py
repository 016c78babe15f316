"""Tests for column expressions: strict casts, text validation, identifiers and timestamps."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tests.comparison import collect_sorted_rows
from tests.rows import frame
from tonearm.functions.casts import safe_cast
from tonearm.functions.names import column, validate_identifier
from tonearm.functions.text import band, duration_flag, valid_email_rule
from tonearm.functions.times import from_instant, moment, to_instant


def evaluate_expression(spark, dtype, values, expression) -> dict:
    df = frame(spark, f"value {dtype}", *((value,) for value in values))
    return dict(collect_sorted_rows(df.select("value", expression.alias("result"))))


@pytest.mark.parametrize(
    ("source", "target", "truncate", "expected"),
    [
        (
            "string",
            "int",
            True,
            {" +7 ": 7, "-7.9": -7, "7.": None, "\t7": None, "1e3": None},
        ),
        (
            "string",
            "int",
            False,
            {"007": 7, "7.0": None, "2147483648": None, "٣": None, "": None},
        ),
        ("string", "date", True, {"2024-02-29": date(2024, 2, 29), "2023-02-29": None}),
        (
            "string",
            "date",
            True,
            {"2024": None, "0000-01-01": None, "2024-01-01\n": None},
        ),
        (
            "string",
            "timestamp_ntz",
            True,
            {
                "2024-01-02 03:04:05.6": datetime(2024, 1, 2, 3, 4, 5, 600000),
                "2024-01-02": None,
            },
        ),
        ("string", "varchar(2)", True, {"\U0001f3b5éx": "\U0001f3b5é", None: None}),
        ("string", "varchar(2)", False, {"abc": None, "ab": "ab"}),
        ("double", "int", True, {1.9: 1, 1e12: None}),
        ("double", "int", False, {1.9: None, 2.0: 2}),
        ("boolean", "int", True, {True: None}),
        ("int", "boolean", True, {1: None}),
    ],
)
def test_safe_cast(spark, source, target, truncate, expected):
    types = map(DataType.fromDDL, (source, target))
    assert (
        evaluate_expression(
            spark, source, expected, safe_cast(F.col("value"), *types, truncate)
        )
        == expected
    )


def test_duration_flag_buckets_values_and_maps_null_to_high(spark):
    expected = {
        -1: "low",
        149: "low",
        150: "medium",
        299: "medium",
        300: "high",
        None: "high",
    }
    assert (
        evaluate_expression(spark, "int", expected, duration_flag(F.col("value")))
        == expected
    )


def test_band_requires_one_more_label_than_edges(spark):
    with pytest.raises(ValueError):
        band(F.lit(1), [1, 2], ["a", "b"])


def test_email_rule(spark):
    # All addresses are synthetic.
    expected = {
        "First.Last+tag@mail.example.ORG": True,
        "a@example.org\n": True,
        "a@example.org\n\n": False,
        "a@example.org\r\n": False,
        " a@example.org": False,
        "ä@example.org": False,
        "a@example.o": False,
        "": False,
        None: False,
    }
    assert (
        evaluate_expression(
            spark, "string", expected, F.expr(valid_email_rule("value"))
        )
        == expected
    )


def test_column_escapes_special_characters(spark):
    df = spark.range(1).toDF("a.b `c`")
    assert collect_sorted_rows(df.select(column("a.b `c`"))) == [(0,)]


@pytest.mark.parametrize("name", ["", "../up", "a b", "a;drop", "_hidden", "plays\n"])
def test_rejects_identifiers_unsafe_for_paths_or_sql(name):
    with pytest.raises(ValueError):
        validate_identifier(name)


def test_timestamps_are_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    dst_gap_time = datetime(2024, 3, 31, 2, 30, 0, 1)
    instant = to_instant(moment(dst_gap_time))

    result_df = spark.range(1).select(F.unix_micros(instant), from_instant(instant))

    assert collect_sorted_rows(result_df) == [(1_711_852_200_000_001, dst_gap_time)]
