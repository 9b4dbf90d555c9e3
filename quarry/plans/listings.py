"""Listing analysis jobs: preparation, profiling, grouped statistics, pivots, time series and chart data.

All of them read ``raw_listings`` (every row, repeats included) and aggregate in one or two passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import categories, dates
from quarry.operators import aggregates, cleaning, reshape, timeseries, windows
from quarry.operators.estimates import estimate_from_others
from quarry.plans.sql import ISO_DATE, PRICE0
from quarry.session import run_dir
from quarry.sources import files
from quarry.sources.tables import conform, read_table

ROOM_TYPES = {"Entire home/apt": "entire_home_apt", "Private room": "private_room", "Shared room": "shared_room"}

PREPARED_COLUMNS = (
    "id bigint, name string, host_id bigint, host_name string, neighbourhood_group string, neighbourhood string, "
    "latitude double, longitude double, room_type string, price bigint, minimum_nights bigint, "
    "number_of_reviews bigint, last_review string, reviews_per_month double, calculated_host_listings_count bigint, "
    "availability_365 bigint, file_name string, price_category string, length_of_stay_category string"
)


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_listings")


def _analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.analysis_prices(_listings(spark, tables_dir))


def prepared_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared listing rows (names filled, categories added, zero prices blanked), without saving them."""
    return conform(cleaning.prepare_listings(_listings(spark, tables_dir)), PREPARED_COLUMNS)


def prepare_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill names, add price and length-of-stay categories, blank zero prices; save the rows as CSV."""
    df = prepared_listings(spark, tables_dir)
    files.write_csv(df, out_dir or run_dir(spark, "prepare_listings"))
    return df


PREPARE_LISTINGS_SQL = """
select id, coalesce(name, 'Unknown') as name, host_id, coalesce(host_name, 'Unknown') as host_name,
  neighbourhood_group, neighbourhood, latitude, longitude, room_type,
  case when price <> 0 then price end as price, minimum_nights, number_of_reviews, last_review,
  case when isnan(reviews_per_month) then null else reviews_per_month end as reviews_per_month,
  calculated_host_listings_count, availability_365, file_name,
  case when price < 100 then 'Low' when price < 300 then 'Medium' when price >= 300 then 'High' end as price_category,
  case when minimum_nights between 0 and 3 then 'short-term' when minimum_nights > 3 and minimum_nights <= 14
       then 'medium-term' when minimum_nights > 14 then 'long-term' end as length_of_stay_category
from raw_listings
"""


def segment_ranking(
    spark: SparkSession,
    tables_dir: str,
    areas: Sequence[str] = ("Harbourside", "Kingsbridge"),
    min_price: int = 100,
    min_reviews: int = 10,
) -> DataFrame:
    """Rank market segments (area by price category) of well-reviewed, higher-priced listings.

    Filter, one grouped aggregate, then two ranks over the handful of segments.
    """
    raw = _listings(spark, tables_dir)
    # for a threshold of at least 0 the price filter gives the same rows on the raw price (blanking only
    # touches 0), and on the raw column it reaches the Parquet scan
    price_ok = F.col("price") > min_price
    if min_price < 0:
        price_ok = price_ok & (F.col("price") != 0)
    kept = raw.filter(F.col("neighbourhood_group").isin(list(areas)) & price_ok & (F.col("number_of_reviews") > min_reviews))
    df = conform(cleaning.prepare_listings(kept), PREPARED_COLUMNS)
    seg = (
        df.groupBy("neighbourhood_group", "price_category")
        .agg(
            F.avg("price").alias("mean_price"),
            F.avg("minimum_nights").alias("mean_minimum_nights"),
            F.avg("number_of_reviews").alias("mean_number_of_reviews"),
            F.avg("availability_365").alias("mean_availability_365"),
            F.count("price").alias("listing_count"),
        )
    )
    seg = windows.rank_overall(seg, "listing_count", "rank_listings")
    seg = windows.rank_overall(seg, "mean_price", "rank_price")
    return seg.orderBy(F.desc_nulls_last("mean_price"), F.asc_nulls_last("mean_number_of_reviews")).select(
        "neighbourhood_group", "price_category",
        *[F.col(c).cast("double").alias(c) for c in ("mean_price", "mean_minimum_nights", "mean_number_of_reviews", "mean_availability_365")],
        F.col("listing_count").cast("bigint").alias("listing_count"),
        "rank_listings", "rank_price",
    )


SEGMENT_RANKING_SQL = """
with p as (
  select neighbourhood_group, case when price <> 0 then price end as price, minimum_nights, number_of_reviews,
    availability_365,
    case when price < 100 then 'Low' when price < 300 then 'Medium' when price >= 300 then 'High' end as price_category
  from raw_listings
), s as (
  select neighbourhood_group, price_category, avg(price) as mean_price, avg(minimum_nights) as mean_minimum_nights,
    avg(number_of_reviews) as mean_number_of_reviews, avg(availability_365) as mean_availability_365,
    count(price) as listing_count
  from p where neighbourhood_group in ('Harbourside', 'Kingsbridge') and price > 100 and number_of_reviews > 10
  group by all
)
select *, rank() over (order by listing_count desc) as rank_listings, rank() over (order by mean_price desc) as rank_price
from s
"""


def listing_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per listing column, largest first (NaN counts as missing)."""
    return aggregates.null_counts(_listings(spark, tables_dir))


LISTING_NULL_COUNTS_SQL = " union all ".join(
    f"select '{c}' as column_name, count(*) filter (where {c} is null{nan}) as missing_count from raw_listings"
    for c, nan in [
        ("id", ""), ("name", ""), ("host_id", ""), ("host_name", ""), ("neighbourhood_group", ""),
        ("neighbourhood", ""), ("latitude", " or isnan(latitude)"), ("longitude", " or isnan(longitude)"),
        ("room_type", ""), ("price", ""), ("minimum_nights", ""), ("number_of_reviews", ""), ("last_review", ""),
        ("reviews_per_month", " or isnan(reviews_per_month)"), ("calculated_host_listings_count", ""),
        ("availability_365", ""), ("file_name", ""), ("file_time", ""),
    ]
)


def listing_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type, present values and row count of every listing column."""
    return aggregates.profile_columns(_listings(spark, tables_dir))


def listing_describe_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, exact median and sample deviation of price, minimum nights and review count."""
    return aggregates.describe_columns(_analysis(spark, tables_dir), ["price", "minimum_nights", "number_of_reviews"])


LISTING_DESCRIBE_STATS_SQL = f"""
with p as (select {PRICE0}::double as price, minimum_nights::double as minimum_nights,
                  number_of_reviews::double as number_of_reviews from raw_listings)
select 'mean' as statistic, avg(price) as price, avg(minimum_nights) as minimum_nights, avg(number_of_reviews) as number_of_reviews from p
union all
select 'median', median(price), median(minimum_nights), median(number_of_reviews) from p
union all
select 'std', stddev_samp(price), stddev_samp(minimum_nights), stddev_samp(number_of_reviews) from p
"""


def price_range_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, mean and maximum price per area."""
    df = _analysis(spark, tables_dir).filter(F.col("neighbourhood_group").isNotNull())
    return aggregates.range_by(df, ["neighbourhood_group"], "price")


PRICE_RANGE_BY_AREA_SQL = f"""
select neighbourhood_group, min({PRICE0}) as min_price, avg({PRICE0}) as mean_price, max({PRICE0}) as max_price
from raw_listings where neighbourhood_group is not null group by 1
"""


def price_box_stats_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of price per area."""
    df = _analysis(spark, tables_dir).filter(F.col("neighbourhood_group").isNotNull())
    box = aggregates.box_stats(df.select("neighbourhood_group", "price"), ["neighbourhood_group"], "price")
    return conform(
        box,
        "neighbourhood_group string, q1 double, median double, q3 double, lower_whisker bigint, "
        "upper_whisker bigint, outlier_count bigint, price_count bigint",
    )


PRICE_BOX_STATS_BY_AREA_SQL = f"""
with p as (select neighbourhood_group, {PRICE0} as price from raw_listings
           where neighbourhood_group is not null and price <> 0),
q as (select neighbourhood_group, quantile_cont(price, 0.25) as q1, quantile_cont(price, 0.5) as median,
        quantile_cont(price, 0.75) as q3, count(*) as price_count from p group by 1),
f as (select *, q1 - 1.5 * (q3 - q1) as lo, q3 + 1.5 * (q3 - q1) as hi from q)
select f.neighbourhood_group, q1, median, q3, min(price) filter (where price >= lo) as lower_whisker,
  max(price) filter (where price <= hi) as upper_whisker, count(*) filter (where price < lo or price > hi) as outlier_count,
  price_count
from f join p using (neighbourhood_group) group by f.neighbourhood_group, q1, median, q3, price_count
"""


def availability_by_area_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of availability per area and room type."""
    df = _listings(spark, tables_dir).filter(F.col("neighbourhood_group").isNotNull() & F.col("room_type").isNotNull())
    out = aggregates.mean_std_by(df, ["neighbourhood_group", "room_type"], "availability_365")
    return out.withColumnsRenamed({"mean_availability_365": "mean_availability", "std_availability_365": "std_availability"})


AVAILABILITY_BY_AREA_ROOM_SQL = """
select neighbourhood_group, room_type, avg(availability_365) as mean_availability,
  stddev_samp(availability_365) as std_availability
from raw_listings where neighbourhood_group is not null and room_type is not null group by 1, 2
"""


def availability_spread_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability mean and deviation per area, one column pair per room type."""
    df = _listings(spark, tables_dir).filter(F.col("neighbourhood_group").isNotNull())
    return reshape.pivot_fixed(
        df,
        ["neighbourhood_group"],
        "room_type",
        ROOM_TYPES,
        {"mean": reshape.when_avg("availability_365"), "std": reshape.when_std("availability_365")},
    )


AVAILABILITY_SPREAD_PIVOT_SQL = "select neighbourhood_group, " + ", ".join(
    f"avg(availability_365) filter (where room_type = '{v}') as {s}_mean, "
    f"stddev_samp(availability_365) filter (where room_type = '{v}') as {s}_std"
    for v, s in ROOM_TYPES.items()
) + " from raw_listings where neighbourhood_group is not null group by 1"


def mean_price_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price, areas as rows and room types as columns; empty cells are 0."""
    df = _analysis(spark, tables_dir).filter(F.col("neighbourhood_group").isNotNull())
    out = reshape.pivot_fixed(df, ["neighbourhood_group"], "room_type", ROOM_TYPES, {"": reshape.when_avg("price")}, fill=0.0)
    return conform(out, "neighbourhood_group string, entire_home_apt double, private_room double, shared_room double")


MEAN_PRICE_PIVOT_SQL = "select neighbourhood_group, " + ", ".join(
    f"coalesce(avg({PRICE0}) filter (where room_type = '{v}'), 0)::double as {s}" for v, s in ROOM_TYPES.items()
) + " from raw_listings where neighbourhood_group is not null group by 1"


def reviews_by_area_room_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total reviews per area, unstacked by room type; empty cells stay NULL."""
    df = _listings(spark, tables_dir).filter(F.col("neighbourhood_group").isNotNull())
    out = reshape.pivot_fixed(df, ["neighbourhood_group"], "room_type", ROOM_TYPES, {"": reshape.when_sum("number_of_reviews")})
    return conform(out, "neighbourhood_group string, entire_home_apt bigint, private_room bigint, shared_room bigint")


REVIEWS_BY_AREA_ROOM_PIVOT_SQL = "select neighbourhood_group, " + ", ".join(
    f"sum(number_of_reviews) filter (where room_type = '{v}')::bigint as {s}" for v, s in ROOM_TYPES.items()
) + " from raw_listings where neighbourhood_group is not null group by 1"


def price_availability_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price and mean availability per area (heatmap data)."""
    df = _analysis(spark, tables_dir).filter(F.col("neighbourhood_group").isNotNull())
    return aggregates.mean_by(df, ["neighbourhood_group"], ["price", "availability_365"]).select(
        "neighbourhood_group", F.col("mean_price").cast("double"), F.col("mean_availability_365").cast("double")
    )


PRICE_AVAILABILITY_BY_AREA_SQL = f"""
select neighbourhood_group, avg({PRICE0}) as mean_price, avg(availability_365) as mean_availability_365
from raw_listings where neighbourhood_group is not null group by 1
"""


def listing_point_density(spark: SparkSession, tables_dir: str, cells_per_degree: int = 100) -> DataFrame:
    """Listing rows per map cell and room type."""
    df = _listings(spark, tables_dir).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~F.isnan("latitude") & ~F.isnan("longitude")
    )
    cells = aggregates.grid_cells(df, "latitude", "longitude", cells_per_degree)
    return cells.groupBy("lat_cell", "lon_cell", "room_type").agg(F.count(F.lit(1)).alias("listings"))


LISTING_POINT_DENSITY_SQL = """
select floor(round(latitude * 1000000)::bigint * 100 / 1000000)::bigint as lat_cell,
  floor(round(longitude * 1000000)::bigint * 100 / 1000000)::bigint as lon_cell, room_type, count(*) as listings
from raw_listings where latitude is not null and longitude is not null and not isnan(latitude) and not isnan(longitude)
group by all
"""


def reviews_price_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of review count on price per room type."""
    df = _analysis(spark, tables_dir).filter(F.col("room_type").isNotNull())
    return aggregates.fit_line_by(df, ["room_type"], "price", "number_of_reviews")


REVIEWS_PRICE_FIT_SQL = f"""
with t as (select room_type, {PRICE0}::double as x, number_of_reviews::double as y from raw_listings
           where room_type is not null and price <> 0 and number_of_reviews is not null)
select room_type, coalesce(regr_slope(y, x), 0) as slope,
  case when regr_slope(y, x) is null then avg(y) else regr_intercept(y, x) end as intercept, count(*) as training_rows
from t group by 1
"""


def reviews_price_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted review count for every training row from its room type's line (the line table is tiny)."""
    df = _analysis(spark, tables_dir).filter(
        F.col("room_type").isNotNull() & F.col("price").isNotNull() & F.col("number_of_reviews").isNotNull()
    )
    fit = aggregates.fit_line_by(df, ["room_type"], "price", "number_of_reviews")
    pred = aggregates.predict_line_by(df, fit, ["room_type"], "price", "predicted_reviews")
    return pred.select("id", "file_name", "room_type", "price", "number_of_reviews", "predicted_reviews")


REVIEWS_PRICE_PREDICTION_SQL = f"""
with t as (select id, file_name, room_type, price, number_of_reviews from raw_listings
           where room_type is not null and price is not null and price <> 0 and number_of_reviews is not null),
f as (select room_type, coalesce(regr_slope(number_of_reviews::double, price::double), 0) as slope,
        case when regr_slope(number_of_reviews::double, price::double) is null then avg(number_of_reviews::double)
             else regr_intercept(number_of_reviews::double, price::double) end as intercept from t group by 1)
select id, file_name, room_type, price, number_of_reviews, intercept + slope * price as predicted_reviews
from t join f using (room_type)
"""


def listing_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per host, position, room type and price across all files (earliest file wins)."""
    return cleaning.dedupe_listings(_listings(spark, tables_dir))


LISTING_DEDUPE_SQL = """
select * exclude (rn) from (
  select *, row_number() over (partition by host_id, latitude, longitude, room_type, price
    order by file_time, file_name, id, name nulls first, host_name nulls first, neighbourhood_group nulls first,
      neighbourhood nulls first, minimum_nights nulls first, number_of_reviews nulls first, last_review nulls first,
      reviews_per_month nulls first, calculated_host_listings_count nulls first, availability_365 nulls first) as rn
  from raw_listings) where rn = 1
"""


def malformed_review_dates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine rows whose last review date cannot be read; the rows are written to their own table."""
    df = _listings(spark, tables_dir)
    bad = df.filter(dates.is_malformed_date("last_review")).select("id", "file_name", "file_time", "last_review")
    path = out_dir or run_dir(spark, "malformed_review_dates")
    bad.write.mode("errorifexists").parquet(path)
    return files.read_back(spark, path, bad)


MALFORMED_REVIEW_DATES_SQL = f"""
select id, file_name, file_time, last_review from raw_listings where last_review is not null and {ISO_DATE} is null
"""


def listing_category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of the category columns with their row counts."""
    return aggregates.distinct_values(_listings(spark, tables_dir), ["neighbourhood_group", "neighbourhood", "room_type"])


LISTING_CATEGORY_VALUES_SQL = " union all ".join(
    f"select '{c}' as column_name, {c} as value, count(*) as rows from raw_listings group by {c}"
    for c in ("neighbourhood_group", "neighbourhood", "room_type")
)


def price_nights_long_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price and minimum nights in long form, missing values kept."""
    df = _analysis(spark, tables_dir)
    return reshape.melt(
        df.select("neighbourhood_group", "room_type", "price", "minimum_nights"),
        ["neighbourhood_group", "room_type"],
        ["price", "minimum_nights"],
        "trends",
        "value_name",
    )


PRICE_NIGHTS_LONG_FORM_SQL = f"""
select neighbourhood_group, room_type, 'price' as trends, {PRICE0} as value_name from raw_listings
union all
select neighbourhood_group, room_type, 'minimum_nights', minimum_nights from raw_listings
"""


def availability_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every listing row by days available per year."""
    df = _listings(spark, tables_dir)
    return df.select("id", "file_name", "availability_365", categories.availability_status("availability_365").alias("availability_status"))


AVAILABILITY_STATUS_SQL = """
select id, file_name, availability_365, case when availability_365 < 50 then 'Rarely Available'
  when availability_365 > 200 then 'Highly Available' when availability_365 is not null then 'Occasionally Available' end
  as availability_status from raw_listings
"""


def _dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _analysis(spark, tables_dir).withColumn("review_date", dates.iso_date("last_review"))


def monthly_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per month of last review, every month in the range present, labelled by month end."""
    return timeseries.resample_monthly(_dated(spark, tables_dir), "review_date", [F.avg("price").alias("mean_price")])


MONTHLY_PRICE_TREND_SQL = f"""
with d as (select {ISO_DATE} as d, {PRICE0} as price from raw_listings),
m as (select last_day(d) as month_end, avg(price) as mean_price from d where d is not null group by 1),
c as (select last_day(x::date) as month_end from (select min(d) as lo, max(d) as hi from d where d is not null) b,
        unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), interval 1 month)) as t(x)
      where lo is not null)
select c.month_end, m.mean_price from c left join m using (month_end)
"""


def seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price and mean review count per month of the year of the last review."""
    return timeseries.seasonal_profile(
        _dated(spark, tables_dir),
        "review_date",
        [F.avg("price").alias("mean_price"), F.avg("number_of_reviews").alias("mean_number_of_reviews")],
    )


SEASONAL_PROFILE_SQL = f"""
select month({ISO_DATE})::bigint as month, avg({PRICE0}) as mean_price, avg(number_of_reviews) as mean_number_of_reviews
from raw_listings where {ISO_DATE} is not null group by 1
"""


def review_trend(spark: SparkSession, tables_dir: str, grain: str = "month") -> DataFrame:
    """Review activity per week, month, quarter or year of the last review date."""
    df = _listings(spark, tables_dir).withColumn("review_date", dates.iso_date("last_review"))
    rate = F.when(~F.isnan("reviews_per_month"), F.col("reviews_per_month"))
    return timeseries.over_time(
        df,
        "review_date",
        grain,
        [
            F.sum("number_of_reviews").alias("total_reviews"),
            F.avg(rate).alias("mean_reviews_per_month"),
            F.count(F.lit(1)).alias("listing_rows"),
        ],
    )


REVIEW_TREND_SQL = f"""
select date_trunc('month', {ISO_DATE})::date as period_start, sum(number_of_reviews)::bigint as total_reviews,
  avg(case when isnan(reviews_per_month) then null else reviews_per_month end) as mean_reviews_per_month,
  count(*) as listing_rows
from raw_listings where {ISO_DATE} is not null group by 1
"""


def rolling_reviews_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-row rolling mean of review counts per area in order of last review date."""
    df = (
        _listings(spark, tables_dir)
        .withColumn("review_date", dates.iso_date("last_review"))
        .filter(F.col("neighbourhood_group").isNotNull() & F.col("review_date").isNotNull())
        .select("neighbourhood_group", "review_date", "id", "file_time", "file_name", "number_of_reviews")
    )
    out = windows.rolling_mean(
        df,
        ["neighbourhood_group"],
        ["review_date", "id", "file_time", "file_name", "number_of_reviews"],
        "number_of_reviews",
        "rolling_avg",
    )
    return out.select(
        "neighbourhood_group", F.col("review_date").alias("last_review"), "id", "number_of_reviews", "rolling_avg"
    )


ROLLING_REVIEWS_BY_AREA_SQL = f"""
with d as (select neighbourhood_group, {ISO_DATE} as last_review, id, file_time, file_name, number_of_reviews
           from raw_listings where neighbourhood_group is not null and {ISO_DATE} is not null)
select neighbourhood_group, last_review, id, number_of_reviews,
  (number_of_reviews + lag(number_of_reviews) over w) / 2.0 as rolling_avg
from d window w as (partition by neighbourhood_group
                    order by last_review, id, file_time, file_name, number_of_reviews nulls first)
"""


def neighbourhood_totals_on_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each neighbourhood's mean price, total availability and total reviews on every listing row."""
    df = _analysis(spark, tables_dir).select(
        "id", "file_name", "neighbourhood", "price", "availability_365", "number_of_reviews"
    )
    out = windows.with_group_totals(
        df,
        ["neighbourhood"],
        [
            F.avg("price").alias("neighbourhood_mean_price"),
            F.sum("availability_365").alias("neighbourhood_total_availability"),
            F.sum("number_of_reviews").alias("neighbourhood_total_reviews"),
        ],
    )
    return out.select(
        "id", "file_name", "neighbourhood", "price", "neighbourhood_mean_price",
        "neighbourhood_total_availability", "neighbourhood_total_reviews",
    )


NEIGHBOURHOOD_TOTALS_ON_ROWS_SQL = f"""
select id, file_name, neighbourhood, {PRICE0} as price,
  case when neighbourhood is not null then avg({PRICE0}) over w end as neighbourhood_mean_price,
  case when neighbourhood is not null then sum(availability_365) over w end::bigint as neighbourhood_total_availability,
  case when neighbourhood is not null then sum(number_of_reviews) over w end::bigint as neighbourhood_total_reviews
from raw_listings window w as (partition by neighbourhood)
"""


def price_drill_down(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price overall, by area, by area and room type, and by neighbourhood (a rollup)."""
    df = _analysis(spark, tables_dir)
    out = aggregates.drill_down(
        df,
        ["neighbourhood_group", "room_type", "neighbourhood"],
        [F.avg("price").alias("mean_price"), F.count("price").alias("priced_rows"), F.count(F.lit(1)).alias("listing_rows")],
    )
    return out.select("level", "neighbourhood_group", "room_type", "neighbourhood", "mean_price", "priced_rows", "listing_rows")


PRICE_DRILL_DOWN_SQL = f"""
select (grouping(neighbourhood_group) = 0)::bigint + (grouping(room_type) = 0)::bigint
       + (grouping(neighbourhood) = 0)::bigint as level,
  neighbourhood_group, room_type, neighbourhood, avg({PRICE0}) as mean_price, count({PRICE0}) as priced_rows,
  count(*) as listing_rows
from raw_listings group by rollup (neighbourhood_group, room_type, neighbourhood)
"""


def neighbourhood_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per neighbourhood: total reviews, mean price and availability split by room type."""
    df = _analysis(spark, tables_dir).filter(F.col("neighbourhood").isNotNull())
    return df.groupBy("neighbourhood").agg(
        F.sum("number_of_reviews").alias("total_reviews"),
        F.avg("price").alias("mean_price"),
        *[
            F.sum(F.when(F.col("room_type") == v, F.col("availability_365"))).alias(f"availability_{s}")
            for v, s in ROOM_TYPES.items()
        ],
    )


NEIGHBOURHOOD_SUMMARY_SQL = f"""
select neighbourhood, sum(number_of_reviews)::bigint as total_reviews, avg({PRICE0}) as mean_price,
""" + ", ".join(
    f"sum(availability_365) filter (where room_type = '{v}')::bigint as availability_{s}" for v, s in ROOM_TYPES.items()
) + " from raw_listings where neighbourhood is not null group by 1"


def running_earliest_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest valid review date per area over this file and every earlier-arriving one."""
    df = (
        _listings(spark, tables_dir)
        .filter(F.col("neighbourhood_group").isNotNull())
        .select("neighbourhood_group", "id", "file_name", "file_time", dates.iso_date("last_review").alias("_d"))
    )
    out = windows.running_min_by_arrival(df, ["neighbourhood_group"], ["file_time", "file_name"], "_d", "running_earliest_review")
    return out.select("neighbourhood_group", "id", "file_name", "file_time", "running_earliest_review")


RUNNING_EARLIEST_REVIEW_SQL = f"""
with r as (select neighbourhood_group, id, file_name, file_time, {ISO_DATE} as d from raw_listings
           where neighbourhood_group is not null),
f as (select neighbourhood_group, file_time, file_name, min(d) as fmin from r group by all),
g as (select *, min(fmin) over (partition by neighbourhood_group order by file_time, file_name
        rows between unbounded preceding and current row) as running_earliest_review from f)
select r.neighbourhood_group, r.id, r.file_name, r.file_time, g.running_earliest_review
from r join g using (neighbourhood_group, file_time, file_name)
"""


def approx_price_quartiles_by_area(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per area, rank error about 1/accuracy, bounded memory per area."""
    df = _analysis(spark, tables_dir).filter(F.col("neighbourhood_group").isNotNull() & F.col("price").isNotNull())
    q = aggregates.approx_quantiles_by(df, ["neighbourhood_group"], "price", [0.25, 0.5, 0.75], accuracy)
    return q.select(
        "neighbourhood_group",
        F.col("_q")[0].cast("bigint").alias("q1"),
        F.col("_q")[1].cast("bigint").alias("median"),
        F.col("_q")[2].cast("bigint").alias("q3"),
        F.col("price_count").cast("bigint"),
    )


def neighbourhood_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows priced outside the 1.5 interquartile-range fences of their neighbourhood, with the fences.

    Quartiles are exact per neighbourhood (one aggregate pass), as in the box-plot figures; the fence table
    (one row per neighbourhood) is joined back to the rows. A price of 0 counts as missing and is never an
    outlier.
    """
    df = _analysis(spark, tables_dir).filter(F.col("neighbourhood").isNotNull() & F.col("price").isNotNull())
    q = df.groupBy("neighbourhood").agg(
        F.percentile(F.col("price").cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias("_q")
    )
    fences = q.select(
        "neighbourhood",
        (F.col("_q")[0] - 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("lower_fence"),
        (F.col("_q")[1] + 1.5 * (F.col("_q")[1] - F.col("_q")[0])).alias("upper_fence"),
    )
    rows = df.select("id", "file_name", "neighbourhood", "price").join(fences, on="neighbourhood", how="inner")
    out = rows.filter((F.col("price") < F.col("lower_fence")) | (F.col("price") > F.col("upper_fence")))
    return out.select("id", "file_name", "neighbourhood", "price", "lower_fence", "upper_fence")


NEIGHBOURHOOD_PRICE_OUTLIERS_SQL = f"""
with p as (select id, file_name, neighbourhood, {PRICE0} as price from raw_listings
           where neighbourhood is not null and price is not null and price <> 0),
q as (select neighbourhood, quantile_cont(price, 0.25) as q1, quantile_cont(price, 0.75) as q3 from p group by 1),
f as (select neighbourhood, q1 - 1.5 * (q3 - q1) as lower_fence, q3 + 1.5 * (q3 - q1) as upper_fence from q)
select id, file_name, neighbourhood, price, lower_fence, upper_fence from p join f using (neighbourhood)
where price < lower_fence or price > upper_fence
"""


def listing_price_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A nightly price for every listing row, by what other listings with the same attributes cost.

    Room type, area, neighbourhood and host each correct the estimate where enough other listings share them. Prices
    are averaged as logarithms, so a few very high ones don't decide, and estimates are above 0.
    """
    levels = [[F.col("room_type")], [F.col("neighbourhood_group")], [F.col("neighbourhood")], [F.col("host_id")]]
    price = F.when(F.col("price") > 0, F.ln(F.col("price").cast("double")))
    found = estimate_from_others(_listings(spark, tables_dir), price, "id", levels, "_estimate")
    return found.select("id", "file_name", "price", F.exp("_estimate").alias("estimated_price"))
