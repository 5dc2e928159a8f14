"""Edge cases of the column expressions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pitwall.functions import racing as R


def _one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_outcome_buckets(spark):
    got = _one_col(spark, [None, "", "DNS", "Excluded", "+2 Laps", "finished", "nan", "Lapped", "Did not start",
                           "Finished"], "string", R.outcome_bucket)
    assert got == [None, None, "dns", "dsq", "finished", "dnf", "dnf", "dnf", "dns", "finished"]


def test_sentinel_and_exact_seconds(spark):
    got = _one_col(spark, [R.MISSING_NANOS, 89179000001, 0], "bigint", R.nanos_to_seconds)
    assert got == [None, Decimal("89.179000001"), Decimal("0E-9")]


def test_positions_round_half_to_even(spark):
    got = _one_col(spark, [float("nan"), 2.5, 2.7, 3.5, None], "double", R.round_to_smallint)
    assert got == [None, 2, 3, 4, None]


def test_points_round_half_away_from_zero(spark):
    got = _one_col(spark, [2.675, 0.125, float("nan"), None, 25.0], "double", R.round_points)
    assert got == [Decimal("2.68"), Decimal("0.13"), None, None, Decimal("25.00")]


def test_car_numbers(spark):
    got = _one_col(spark, [" 7", "7 ", "+7", "-3", "", "nan", "None", "99999", "1.0", None], "string",
                   R.parse_car_number)
    assert got == [7, 7, 7, -3, None, None, None, None, None, None]


def test_value_tier_and_ratio(spark):
    df = spark.createDataFrame([(Decimal("100.00"), Decimal("10.00")), (Decimal("100.00"), Decimal("0.00")),
                                (Decimal("200.01"), Decimal("10.00")), (Decimal("150.00"), None)],
                               "points decimal(15,2), price decimal(5,2)")
    rows = df.select(R.value_tier("points", "price"), R.guarded_ratio("points", "price")).collect()
    assert [tuple(r) for r in rows] == [("Overvalued", Decimal("10.00")), ("No price", None),
                                        ("Undervalued", Decimal("20.00")), ("No price", None)]


def test_date_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 5, 5),)], "d date")
    (row,) = df.select(R.date_key("d"), R.padded_day_name("d"), R.padded_month_name("d"),
                       R.is_weekend_day("d")).collect()
    assert tuple(row) == (20240505, "Sunday   ", "May      ", True)


def test_names(spark):
    df = spark.createDataFrame([("Ana", "Alpha"), (None, "Beta"), ("x" * 60, None)], "a string, b string")
    rows = df.select(R.full_name("a", "b"), R.short_text("a")).collect()
    assert [tuple(r) for r in rows] == [("Ana Alpha", "Ana"), (None, None), (None, "x" * 50)]
