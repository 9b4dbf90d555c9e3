"""Estimates from other rows: against plain Python, free of the row's own value, and good enough on whole tables."""

import math
import re

from pyspark.sql import functions as F

from quarry.operators.estimates import estimate_from_others
from quarry.plans import listings, passengers

ROWS = [(1, "a", "x", 10.0), (1, "a", "x", 30.0), (2, "a", "x", 20.0), (3, "a", "y", 5.0), (3, None, "y", 7.5), (4, None, None, None), (None, "b", "x", 1.25)]


def estimates(spark, rows, inertia=2.0):
    df = spark.createDataFrame(rows, "id long, area string, room string, v double")
    found = estimate_from_others(df, F.col("v"), "id", [[F.col("area")], [F.col("room")]], "e", inertia)
    return sorted((tuple(r) for r in found.collect()), key=repr)


def test_estimates_match_leaving_out_each_key(spark):
    want = []
    for key, *like, value in ROWS:
        others = [r for r in ROWS if r[0] != key and r[3] is not None]
        expected = sum(r[3] for r in others) / len(others)
        for depth in (1, 2):
            same = [r[3] for r in others if list(r[1 : 1 + depth]) == like[:depth]]
            expected = (sum(same) + 2 * expected) / (len(same) + 2)
        want.append((key, *like, value, expected))
    for got, row in zip(estimates(spark, ROWS), sorted(want, key=repr), strict=True):
        assert got[:4] == row[:4] and math.isclose(got[4], row[4], abs_tol=1e-5)


def test_own_values_leave_an_estimate_as_it_is(spark):
    changed = [(k, a, r, 987654.321 if k == 1 else v) for k, a, r, v in ROWS]
    own = lambda rows: [r[4] for r in estimates(spark, rows) if r[0] == 1]
    assert own(ROWS) == own(changed)
    assert [r[4] for r in estimates(spark, ROWS[:2])] == [None, None]  # nobody else to learn from


def test_listing_prices_are_estimated_better_than_by_the_median(spark, sf001):
    found = listings.listing_price_estimates(spark, sf001)
    assert found.filter("estimated_price is null or estimated_price <= 0 or isnan(estimated_price)").count() == 0
    priced = found.filter("price > 0")
    median = priced.agg(F.median("price")).first()[0]
    error = lambda guess: F.avg(F.abs(F.ln(guess / F.col("price"))))
    own, plain = priced.agg(error(F.col("estimated_price")), error(F.lit(median))).first()
    assert own <= 0.9 * plain


def test_survival_is_predicted_without_the_passengers_own_fate(spark, scratch, sf001):
    table = spark.read.parquet(f"{sf001}/passengers.parquet")
    table.withColumn("survived", F.when(F.col("passenger_id") == 5, 1 - F.col("survived")).otherwise(F.col("survived"))).write.parquet(f"{scratch}/passengers.parquet")
    before, after = ({r.passenger_id: r for r in passengers.survival_prediction(spark, t).collect()} for t in (sf001, scratch))
    assert before[5].survived != after[5].survived and before[5].survival_probability == after[5].survival_probability
    rate = sum(r.survived for r in before.values()) / len(before)
    error = sum((r.survival_probability - r.survived) ** 2 for r in before.values()) / len(before)
    assert len(before) == table.count() and error <= 0.95 * rate * (1 - rate)


def test_rows_of_a_key_are_brought_together_once(spark):
    df = spark.createDataFrame(ROWS, "id long, area string, room string, v double")
    found = estimate_from_others(df, F.col("v"), "id", [[F.col("area")], [F.col("room")]], "e")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == 3
    assert len(re.findall(r"Exchange hashpartitioning\((?:key|_w\d+)#", plan)) == 1
