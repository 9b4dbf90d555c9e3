"""Boundary rows for the column expressions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions import categories, dates, numeric, text


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_price_category_edges(spark):
    got = _one(spark, [None, -1, 0, 10, 11, 99, 100, 299, 300], "v bigint", categories.price_category("v"))
    assert got == [None, "Low", "Low", "Low", "Low", "Low", "Medium", "Medium", "High"]


def test_price_tier_edges(spark):
    got = _one(spark, [None, -1, 0, 10, 11, 99, 100, 299, 300], "v bigint", categories.price_tier("v"))
    assert got == [None, "budget", "budget", "budget", "mid-range", "mid-range", "luxury", "luxury", "luxury"]


def test_stay_category_edges(spark):
    got = _one(spark, [None, -1, 0, 3, 4, 14, 15], "v bigint", categories.stay_category("v"))
    assert got == [None, None, "short-term", "short-term", "medium-term", "medium-term", "long-term"]


def test_availability_and_age_edges(spark):
    got = _one(spark, [None, 49, 50, 200, 201], "v bigint", categories.availability_status("v"))
    assert got == [None, "Rarely Available", "Occasionally Available", "Occasionally Available", "Highly Available"]
    got = _one(spark, [None, 17.9, 18.0, 24.5, 25.0, 59.5, 60.0], "v double", categories.age_group("v"))
    assert got == [None, "Child", "Young Adult", "Young Adult", "Adult", "Adult", "Senior"]


def test_iso_date_accepts_only_real_days(spark):
    values = ["2019-02-28", "2019-02-30", "2020-02-29", "31/12/2022", "N/A", "yesterday", " 2019-01-01", "2019-1-01", "2019-01-01\n", None]
    got = _one(spark, values, "v string", dates.iso_date("v"))
    assert got == [dt.date(2019, 2, 28), None, dt.date(2020, 2, 29)] + [None] * 7
    flags = _one(spark, values, "v string", dates.is_malformed_date("v"))
    assert flags == [False, True, False, True, True, True, True, True, True, False]


def test_day_bounds_keep_the_whole_last_day(spark):
    rows = [(dt.datetime(2024, 1, 1, 0, 0),), (dt.datetime(2024, 1, 31, 23, 59, 59, 500000),), (dt.datetime(2024, 2, 1, 0, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    lo, hi = dates.day_bounds("2024-01-01", "2024-01-31")
    assert df.filter((F.col("ts") >= lo) & (F.col("ts") < hi)).count() == 2


def test_cents_and_truncation(spark):
    got = spark.createDataFrame([(19.99,), (0.29,), (-1.239,)], "v double").select(
        numeric.to_cents("v").alias("plain"), numeric.to_cents("v", exact=True).alias("exact"),
        numeric.truncate_places("v", 2).alias("cut"),
    ).collect()
    assert [r.plain for r in got] == [1998, 28, -123]
    assert [r.exact for r in got] == [1999, 29, -124]
    assert [r.cut for r in got] == [19.99, 0.29, -1.23]


def test_round_money_half_away_from_zero(spark):
    got = _one(spark, [Decimal("1.005"), Decimal("-1.005"), Decimal("2.004")], "v decimal(10,3)", numeric.round_money("v"))
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("2.00")]


def test_composite_label_and_changed(spark):
    df = spark.createDataFrame([(1, "female"), (3, None)], "a bigint, b string")
    assert [r[0] for r in df.select(text.composite_label(["a", "b"])).collect()] == ["1-female", None]
    df = spark.createDataFrame([("x", "x"), ("x", "X"), (None, None), (None, "x"), ("x ", "x")], "a string, b string")
    assert [r[0] for r in df.select(text.changed("a", "b")).collect()] == [False, True, False, True, True]


def test_truncation_extremes(spark):
    values = [1e-7, 47.360839999, 1e20, 1.5e300, float("nan"), None, -0.0000019]
    got = _one(spark, values, "v double", numeric.truncate_places("v", 6))
    assert got[0] == 0.0 and got[1] == 47.360839 and got[2] == 1e20 and got[3] == 1.5e300
    assert got[4] != got[4] and got[5] is None and got[6] == -0.000001
