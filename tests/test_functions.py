from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from chronomart.functions.amounts import rounded_mean
from chronomart.functions.hashing import hash_diff, hub_hash_key
from chronomart.functions.parsing import parse_typed_value
from chronomart.functions.times import (
    hour_start,
    hours_between,
    month_range,
    timestamp_literal,
)


def evaluate_expression(spark, expression):
    return spark.range(1, numPartitions=1).select(expression).first()[0]


@pytest.mark.parametrize(
    ("key", "hashed_text"),
    [(" déc-1 ", "DÉC-1"), ("straße", "STRASSE"), ("\ta", "\tA"), (-7, "-7")],
)
def test_hub_hash_key_ignores_only_case_and_surrounding_spaces(spark, key, hashed_text):
    assert (
        evaluate_expression(spark, hub_hash_key(F.lit(key)))
        == md5(hashed_text.encode()).hexdigest()
    )


def test_hash_diff_casts_values_to_string_and_treats_null_as_empty(spark):
    df = spark.sql(
        "SELECT CAST(-0.5 AS decimal(10,2)) a, CAST(NULL AS string) b, true c, DATE '2024-02-29' d"
    )
    assert (
        df.select(hash_diff("abcd")).first()[0]
        == md5(b"-0.50||true|2024-02-29").hexdigest()
    )


@pytest.mark.parametrize(
    ("seconds", "hours"),
    [(18, "0.01"), (17.999999, "0.00"), (-18, "-0.01"), (3600, "1.00")],
)
def test_hours_between_rounds_half_away_from_zero_and_ignores_dst(
    spark, seconds, hours
):
    start = datetime(2024, 3, 10, 1, 30)
    elapsed = hours_between(
        timestamp_literal(start), timestamp_literal(start + timedelta(seconds=seconds))
    )
    assert evaluate_expression(spark, elapsed) == Decimal(hours)


def test_hour_start_preserves_hour_in_dst_gap(spark):
    assert evaluate_expression(
        spark, hour_start(timestamp_literal(datetime(2024, 3, 10, 2, 30)))
    ) == datetime(2024, 3, 10, 2)


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("0.01", 3, "0.00"),
        ("4999999999.99", 10**12, "0.00"),
    ],
)
def test_rounded_mean_is_exact_for_any_count(spark, total, count, mean):
    assert evaluate_expression(
        spark, rounded_mean(F.lit(total).cast("decimal(28,2)"), F.lit(count))
    ) == Decimal(mean)


def test_month_range_crosses_year_boundary_and_is_empty_when_reversed(spark):
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    assert evaluate_expression(spark, month_range(F.lit(december), F.lit(january))) == [
        december,
        january,
    ]
    assert (
        evaluate_expression(spark, month_range(F.lit(january), F.lit(december))) == []
    )


@pytest.mark.parametrize(
    ("text", "sql_type", "expected"),
    [
        ("-007", "int", -7),
        ("0" * 40 + "1", "bigint", 1),
        ("2147483648", "int", None),
        ("1\n", "int", None),
        ("+1", "int", None),
        ("١", "int", None),
        ("-0.005", "decimal(10,2)", Decimal("-0.01")),
        ("0.004" + "9" * 50, "decimal(10,2)", Decimal("0.00")),
        ("0" * 50 + "1.005", "decimal(10,2)", Decimal("1.01")),
        ("99999999.995", "decimal(10,2)", None),
        ("9" * 60, "decimal(10,2)", None),
        ("1e2", "decimal(10,2)", None),
        ("TRUE", "boolean", None),
        ("0001-01-01", "date", date.min),
        ("0000-01-01", "date", None),
        ("2023-02-29", "date", None),
        (
            "2024-03-10 02:30:00.5",
            "timestamp_ntz",
            datetime(2024, 3, 10, 2, 30, 0, 500_000),
        ),
        ("2024-03-10 02:30:60", "timestamp_ntz", None),
        ("2024-03-10T02:30:00", "timestamp_ntz", None),
    ],
)
def test_parse_typed_value_enforces_strict_format(spark, text, sql_type, expected):
    assert (
        evaluate_expression(spark, parse_typed_value(F.lit(text), sql_type)) == expected
    )
