"""Shop transaction jobs: revenue, buyers, product rankings, price conversions and row selections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import numeric
from quarry.operators import aggregates, filters, topk
from quarry.sources.tables import read_table

TRANSACTION_COLUMNS = ["transaction_id", "user_id", "product_id", "quantity", "price", "ts"]


def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transactions")


def transaction_total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of quantity times price over all lines (0 for none), and the line count."""
    return aggregates.total_revenue(_tx(spark, tables_dir))


TRANSACTION_TOTAL_REVENUE_SQL = """
select coalesce(sum(quantity * price), 0)::double as total_revenue, count(*) as line_count from transactions
"""


def unique_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct users."""
    return aggregates.count_unique(_tx(spark, tables_dir), "user_id", "unique_users")


UNIQUE_BUYERS_SQL = "select count(distinct user_id) as unique_users from transactions"


def most_purchased_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product with the largest total quantity; ties go to the smallest id in byte order."""
    return topk.most_purchased(_tx(spark, tables_dir), "product_id", "quantity")


MOST_PURCHASED_PRODUCT_SQL = """
select product_id, sum(quantity)::bigint as total_quantity from transactions group by 1
order by total_quantity desc, encode(product_id) limit 1
"""


def transactions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per user, most active first."""
    return aggregates.count_by(_tx(spark, tables_dir), ["user_id"], name="transaction_count")


TRANSACTIONS_PER_USER_SQL = "select user_id, count(*) as transaction_count from transactions group by 1"


def price_in_cents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's price in whole cents, by float truncation and exactly."""
    return _tx(spark, tables_dir).select(
        "transaction_id", "product_id", "ts", "price",
        numeric.to_cents("price").alias("price_cents"),
        numeric.to_cents("price", exact=True).alias("price_cents_exact"),
    )


PRICE_IN_CENTS_SQL = """
select transaction_id, product_id, ts, price, trunc(price * 100)::bigint as price_cents,
  (price::decimal(20,2) * 100)::bigint as price_cents_exact from transactions
"""


def split_by_quantity(spark: SparkSession, tables_dir: str, threshold: int = 1) -> DataFrame:
    """Label lines 'above' when quantity exceeds the threshold, else 'rest'; the parts sum to the input."""
    return filters.label_by_predicate(_tx(spark, tables_dir), F.col("quantity") > threshold, "part", "above", "rest")


SPLIT_BY_QUANTITY_SQL = """
select *, case when quantity > 1 then 'above' else 'rest' end as part from transactions
"""


def mask_zero_quantity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hide zero-quantity lines without removing them."""
    return filters.mask_rows(_tx(spark, tables_dir), F.col("quantity") == 0)


MASK_ZERO_QUANTITY_ROWS_SQL = """
select case when m then null else transaction_id end as transaction_id, case when m then null else user_id end as user_id,
  case when m then null else product_id end as product_id, case when m then null else quantity end as quantity,
  case when m then null else price end as price, case when m then null else ts end as ts, m as masked
from (select *, coalesce(quantity = 0, false) as m from transactions)
"""


def raise_all_prices(spark: SparkSession, tables_dir: str, percent: float = 5) -> DataFrame:
    """Every line's price increased by a percentage, unrounded."""
    return _tx(spark, tables_dir).withColumn("price", numeric.scale_percent("price", percent))


RAISE_ALL_PRICES_SQL = """
select transaction_id, user_id, product_id, quantity, price * (1 + 5 / 100) as price, ts from transactions
"""

DEFAULT_PERIODS = (
    ("2023-03-01 00:00:00", "2023-08-31 23:59:59.999999"),
    ("2023-09-01 00:00:00", "2024-02-29 23:59:59.999999"),
)


def revenue_period_comparison(
    spark: SparkSession, tables_dir: str, period1=DEFAULT_PERIODS[0], period2=DEFAULT_PERIODS[1]
) -> DataFrame:
    """Revenue of the first period minus the second; bounds included, periods may overlap."""
    return aggregates.compare_revenue(_tx(spark, tables_dir), "ts", period1, period2)


REVENUE_PERIOD_COMPARISON_SQL = """
select coalesce(sum(quantity * price) filter (where ts between '2023-03-01 00:00:00' and '2023-08-31 23:59:59.999999'), 0)::double as revenue_1,
  coalesce(sum(quantity * price) filter (where ts between '2023-09-01 00:00:00' and '2024-02-29 23:59:59.999999'), 0)::double as revenue_2,
  revenue_1 - revenue_2 as difference
from transactions
"""


def user_transactions(spark: SparkSession, tables_dir: str, user_id: str = "user-500001") -> DataFrame:
    """All lines of one user."""
    return filters.filter_equals(_tx(spark, tables_dir), {"user_id": user_id})


USER_TRANSACTIONS_SQL = "select * from transactions where user_id = 'user-500001'"


def transactions_in_date_range(
    spark: SparkSession, tables_dir: str, start_date: dt.date | str = "2023-06-01", end_date: dt.date | str = "2023-06-30"
) -> DataFrame:
    """Lines between two calendar days, both days included in full."""
    return filters.filter_date_range(_tx(spark, tables_dir), "ts", start_date, end_date)


TRANSACTIONS_IN_DATE_RANGE_SQL = """
select * from transactions where ts >= date '2023-06-01' and ts < date '2023-06-30' + interval 1 day
"""


def top_product_transactions(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Every line of the top ``n`` products by revenue (ties to the largest id in byte order), with ranks."""
    rows = topk.rows_of_top_groups(_tx(spark, tables_dir), "product_id", F.col("quantity") * F.col("price"), n)
    return rows.select(
        *TRANSACTION_COLUMNS,
        F.col("group_rank").alias("product_rank"),
        F.col("group_total").alias("product_revenue"),
    )


TOP_PRODUCT_TRANSACTIONS_SQL = """
with r as (select product_id, sum(quantity * price) as product_revenue from transactions group by 1),
k as (select *, row_number() over (order by product_revenue desc, encode(product_id) desc) as product_rank from r)
select t.*, product_rank, product_revenue from transactions t join k using (product_id) where product_rank <= 5
"""


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share a basket: how many baskets, how often one comes with the other, and the lift
    over chance. Lines without a quantity don't put a product into a basket."""
    bought = _tx(spark, tables_dir).filter(F.col("quantity") > 0).select("transaction_id", "product_id").distinct()
    other = bought.select("transaction_id", F.col("product_id").alias("product_b"))
    pairs = bought.withColumnRenamed("product_id", "product_a").join(other, on="transaction_id").filter("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets_together"))
    for side in "ab":
        counts = bought.groupBy(F.col("product_id").alias(f"product_{side}")).agg(F.count(F.lit(1)).alias(f"baskets_{side}"))
        together = together.join(counts, on=f"product_{side}")
    a, b, both = F.col("baskets_a"), F.col("baskets_b"), F.col("baskets_together")
    baskets = bought.select(F.count_distinct("transaction_id")).scalar()
    lift = both.cast("double") * baskets / (a.cast("double") * b)
    shares = [(both / a).alias("confidence_a_to_b"), (both / b).alias("confidence_b_to_a"), lift.alias("lift")]
    return together.select("product_a", "product_b", "baskets_a", "baskets_b", "baskets_together", *shares)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
with l as (select distinct transaction_id, product_id from transactions where quantity > 0),
n as (select product_id, count(*) as baskets from l group by 1),
p as (select a.product_id as product_a, b.product_id as product_b, count(*) as baskets_together
      from l a join l b on a.transaction_id = b.transaction_id and a.product_id < b.product_id group by 1, 2)
select product_a, product_b, a.baskets as baskets_a, b.baskets as baskets_b, baskets_together,
  baskets_together / a.baskets as confidence_a_to_b, baskets_together / b.baskets as confidence_b_to_a,
  baskets_together::double * (select count(distinct transaction_id) from l) / (a.baskets::double * b.baskets) as lift
from p join n a on a.product_id = product_a join n b on b.product_id = product_b
"""


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first purchase, how many of its users are active in each later month, idle months included."""
    number = F.year("ts") * 12 + F.month("ts") - 1  # of the month, so that months can be subtracted
    active = _tx(spark, tables_dir).select("user_id", number.alias("month")).distinct()
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    later = (F.col("month") - F.col("cohort")).cast("bigint").alias("months_later")
    counts = active.join(first, on="user_id").groupBy("cohort", later).agg(F.count(F.lit(1)).alias("active_users"))
    cohorts = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    months = F.sequence(F.lit(0).cast("bigint"), (active.select(F.max("month")).scalar() - F.col("cohort")).cast("bigint"))
    grid = cohorts.select("*", F.explode(months).alias("months_later"))
    users = F.coalesce("active_users", F.lit(0)).cast("bigint")
    start = F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1))
    return grid.join(counts, on=["cohort", "months_later"], how="left").select(
        start.alias("cohort_month"), "months_later", "cohort_users", users.alias("active_users"), (users / F.col("cohort_users")).alias("retention_rate")
    )


USER_RETENTION_SQL = """
with a as (select distinct user_id, date_trunc('month', ts)::date as m from transactions),
f as (select user_id, min(m) as cohort_month from a group by 1),
c as (select cohort_month, count(*) as cohort_users from f group by 1),
g as (select c.*, unnest(range(0, date_diff('month', cohort_month, (select max(m) from a)) + 1)) as months_later from c),
n as (select cohort_month, date_diff('month', cohort_month, m) as months_later, count(*) as active_users
      from a join f using (user_id) group by 1, 2)
select cohort_month, months_later, cohort_users, coalesce(active_users, 0) as active_users,
  coalesce(active_users, 0) / cohort_users as retention_rate
from g left join n using (cohort_month, months_later)
"""
