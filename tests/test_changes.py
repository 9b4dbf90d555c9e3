"""Table changes and time series on boundary rows built by the tests (names and emails are made up)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.operators import changes, timeseries

D = dt.date
T = dt.datetime


def test_backdate_edges(spark):
    customers = spark.createDataFrame(
        [(1, D(2020, 5, 1)), (2, None), (3, D(2020, 5, 1)), (4, D(2020, 5, 1))], "customer_id bigint, join_date date"
    )
    sales = spark.createDataFrame(
        [(1, D(2020, 4, 30)), (1, D(2021, 1, 1)), (2, D(2019, 1, 1)), (4, D(2020, 5, 1)), (4, None)],
        "customer_id bigint, sale_date date",
    )
    got = {r.customer_id: (r.join_date, r.changed) for r in changes.backdate_join_dates(customers, sales).collect()}
    assert got == {1: (D(2020, 4, 30), True), 2: (None, False), 3: (D(2020, 5, 1), False), 4: (D(2020, 5, 1), False)}
    after = changes.backdate_join_dates(customers, sales)
    assert changes.sales_before_joining(sales.withColumn("sale_id", F.monotonically_increasing_id()), after).count() == 0


def test_archive_cutoff_edges(spark):
    sales = spark.createDataFrame([(1, D(2024, 1, 1)), (2, D(2023, 12, 31)), (3, None)], "sale_id bigint, sale_date date")
    got = {r.sale_id: r.archived for r in changes.flag_before(sales, "sale_date", "2024-01-01", "archived").collect()}
    assert got == {1: False, 2: True, 3: False}
    live = changes.flag_before(sales, "sale_date", "2024-01-01", "archived").filter(~F.col("archived")).drop("archived")
    again = changes.flag_before(live, "sale_date", "2024-01-01", "archived")
    assert again.filter("archived").count() == 0


def test_audit_edges(spark):
    before = spark.createDataFrame(
        [(1, "Ann", "Lee", None), (2, "Bo", "Kim", "bo@example.com")], "customer_id bigint, first_name string, last_name string, email string"
    )
    edits = spark.createDataFrame(
        [
            (10, 1, "Ann", "Lee", "ann@example.com", T(2024, 1, 1, 9), "crm"),  # NULL -> value
            (11, 1, "Ann", "Lee", None, T(2024, 1, 2, 9), "crm"),  # value -> NULL
            (12, 1, "ann", "Lee", None, T(2024, 1, 2, 9), "self"),  # same second, later edit id: case change
            (12, 1, "ann", "Lee", None, T(2024, 1, 2, 9), "self"),  # delivered twice
            (20, 2, "Bo", "Kim", "bo@example.com", T(2024, 1, 3), "crm"),  # no change
            (30, 3, "Cy", None, None, T(2024, 1, 4), "crm"),  # no earlier record
        ],
        "edit_id bigint, customer_id bigint, first_name string, last_name string, email string, changed_at timestamp_ntz, changed_by string",
    )
    log = changes.audit_changes(before, edits, "customer_id", ["first_name", "last_name", "email"], "edit_id", "changed_at", "changed_by")
    got = sorted((r.edit_id, r.column_name, r.old_value, r.new_value) for r in log.collect())
    assert got == [
        (10, "email", None, "ann@example.com"),
        (11, "email", "ann@example.com", None),
        (12, "first_name", "Ann", "ann"),
        (30, "first_name", None, "Cy"),
    ]


def test_update_prices_rounds_half_away_from_zero(spark):
    books = spark.createDataFrame(
        [(1, 3, Decimal("10.05")), (2, 3, None), (3, 1, Decimal("10.05")), (4, 3, Decimal("-0.10"))],
        "book_id bigint, genre_id bigint, price decimal(10,2)",
    )
    got = {r.book_id: (r.price, r.updated) for r in changes.update_prices(books, 3, "5.00").collect()}
    assert got == {1: (Decimal("10.55"), True), 2: (None, False), 3: (Decimal("10.05"), False), 4: (Decimal("-0.11"), True)}


def test_monthly_resample_keeps_empty_months_and_leap_february(spark):
    df = spark.createDataFrame([(D(2024, 1, 15), 10.0), (D(2024, 3, 1), 30.0), (D(2024, 3, 31), 50.0)], "d date, v double")
    got = {r.month_end: r.mean for r in timeseries.resample_monthly(df, "d", [F.avg("v").alias("mean")]).collect()}
    assert got == {D(2024, 1, 31): 10.0, D(2024, 2, 29): None, D(2024, 3, 31): 40.0}
    empty = spark.createDataFrame([], "d date, v double")
    assert timeseries.resample_monthly(empty, "d", [F.avg("v").alias("mean")]).count() == 0


def test_mean_money_is_exact_for_large_sums(spark):
    rows = spark.createDataFrame([(5, 2), (-5, 2), (9007199254740993, 9007199), (1, 0)], "s long, n long")
    got = [r[0] for r in rows.select(changes.rounded_mean_money(F.col("s"), F.col("n"))).collect()]
    assert [None if g is None else str(g) for g in got] == ["0.03", "-0.03", "10000000.28", None]
