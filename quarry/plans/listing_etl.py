"""Listing load pipelines in batch form: each states the pipeline's final result over the whole table.

The streaming runners in :mod:`quarry.streaming` apply the same per-batch steps to files as they arrive; the
functions here read ``raw_listings`` (files already landed, tagged with ``file_name`` and ``file_time``) and
compute what those runs produce once every file is in.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import categories, dates, numeric
from quarry.operators import changes, cleaning, quality, topk
from quarry.plans.sql import ISO_DATE
from quarry.session import run_dir
from quarry.sources import files, jdbc
from quarry.sources.tables import LISTING_COLUMNS, RAW_LISTINGS, conform, read_parquet, read_table
from quarry.streaming import runner

log = logging.getLogger(__name__)

ARRIVAL = ["file_time", "file_name"]
CRITICAL = ["price", "minimum_nights", "availability_365"]

PROCESSED_COLUMNS = (
    "id bigint, name string, host_id bigint, host_name string, neighbourhood_group string, neighbourhood string, "
    "latitude double, longitude double, room_type string, price bigint, minimum_nights bigint, "
    "number_of_reviews bigint, reviews_per_month double, calculated_host_listings_count bigint, "
    "availability_365 bigint, last_review_date date, price_category string, price_per_review double, file_name string"
)
CLEAN_COLUMNS = LISTING_COLUMNS.replace("last_review string", "last_review date")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_listings")


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_ledger")


# ---------------------------------------------------------------------------------------------------------
# Incremental ingest: skip handled files, clean, enrich, keep one row per listing key across history


def skip_handled_files(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows whose ``file_name`` is not in the ledger (exact text). The decision is per row.

    The ledger has one short row per file, so it is broadcast and the rows stay where they are.
    """
    return rows.join(F.broadcast(ledger.select("file_name").distinct()), on="file_name", how="left_anti")


def enrich_listings(cleaned: DataFrame) -> DataFrame:
    """Add the price tier and price per review to cleaned listing rows."""
    return cleaned.withColumns(
        {
            "price_category": categories.price_tier("price"),
            "price_per_review": numeric.safe_ratio("price", "number_of_reviews"),
        }
    )


def process_listing_rows(rows: DataFrame) -> DataFrame:
    """Clean and enrich arriving rows (the per-batch step of the incremental ingest), before dedupe."""
    cleaned = cleaning.clean_listings(rows, cleaning.PRESETS["incremental"])
    return enrich_listings(cleaned).select(*[c.split(" ")[0] for c in PROCESSED_COLUMNS.split(", ")], "file_time")


def new_keys(rows: DataFrame, stored: DataFrame, max_broadcast_keys: int | None = None) -> DataFrame:
    """Rows whose listing key (NULLs matching) no stored row has; ``rows`` holds one row per key.

    ``max_broadcast_keys`` enables the bounded form for a small ``rows`` (a micro-batch against all history):
    see :func:`quarry.operators.setops.new_keys_against_history`.
    """
    from quarry.operators.setops import new_keys_against_history, new_keys_only

    if max_broadcast_keys is None:
        return new_keys_only(rows, stored, cleaning.LISTING_KEY)
    return new_keys_against_history(rows, stored, cleaning.LISTING_KEY, max_broadcast_keys, keys_distinct=True)


def winner_order(df: DataFrame):
    """Earliest-arriving file first, then smallest id, then the other output columns left to right."""
    return cleaning.order_columns(df, [*ARRIVAL, "id"], exclude=cleaning.LISTING_KEY)


def processed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental ingest's result over all files: one row per listing key, earliest file winning."""
    rows = process_listing_rows(skip_handled_files(_raw(spark, tables_dir), _ledger(spark, tables_dir)))
    winners = cleaning.keep_first(rows, cleaning.LISTING_KEY, winner_order(rows))
    return conform(winners, PROCESSED_COLUMNS)


PROCESSED_LISTINGS_SQL = f"""
with r as (select * from raw_listings where file_name not in (select file_name from file_ledger where file_name is not null)),
c as (select id, name, host_id, host_name, neighbourhood_group, neighbourhood, latitude, longitude, room_type, price,
        minimum_nights, number_of_reviews,
        case when reviews_per_month is null or isnan(reviews_per_month) then 0 else reviews_per_month end as reviews_per_month,
        calculated_host_listings_count, coalesce(availability_365, 0) as availability_365,
        coalesce({ISO_DATE}, date '1970-01-01') as last_review_date,
        case when price <= 10 then 'budget' when price >= 100 then 'luxury' else 'mid-range' end as price_category,
        case when number_of_reviews > 0 then price / number_of_reviews end as price_per_review, file_name, file_time
      from r where price > 0 and latitude is not null and longitude is not null)
select * exclude (rn, file_time) from (
  select *, row_number() over (partition by host_id, latitude, longitude, room_type, price
    order by file_time, file_name, id, name nulls first, host_name nulls first, neighbourhood_group nulls first,
      neighbourhood nulls first, minimum_nights nulls first, number_of_reviews nulls first, reviews_per_month nulls first,
      calculated_host_listings_count nulls first, availability_365 nulls first, last_review_date nulls first,
      price_category nulls first, price_per_review nulls first) as rn from c) where rn = 1
"""

INCREMENTAL_LISTING_INGEST_SQL = PROCESSED_LISTINGS_SQL


def listings_per_area_report(processed: DataFrame) -> DataFrame:
    return topk.sort_rows(
        processed.groupBy("neighbourhood_group").agg(F.count("id").alias("listing_count")),
        [F.desc("listing_count"), F.asc_nulls_first("neighbourhood_group")],
    )


def top_priced_report(processed: DataFrame, n: int = 10) -> DataFrame:
    order = [F.desc("price"), *[F.asc(c) for c in ("id", "host_id", "latitude", "longitude", "room_type")]]
    top = topk.top_n(processed, order, n, "rank")
    return top.select("rank", "id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "price")


def mean_price_by_area_room_report(processed: DataFrame) -> DataFrame:
    return processed.groupBy("neighbourhood_group", "room_type").agg(F.avg("price").alias("avg_price"))


def _report(spark, df, job, order, out_dir):
    path = out_dir or run_dir(spark, job)
    files.write_report(df, path, order)
    return files.read_back(spark, path, df)


def listings_per_area(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Processed listings per area, largest first, written as one sorted Parquet file."""
    rep = listings_per_area_report(processed_listings(spark, tables_dir))
    return _report(spark, rep, "listings_per_area", [F.desc("listing_count"), F.asc_nulls_first("neighbourhood_group")], out_dir)


LISTINGS_PER_AREA_SQL = f"select neighbourhood_group, count(id) as listing_count from ({PROCESSED_LISTINGS_SQL}) group by 1"


def top_priced_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten most expensive processed listings, written as one sorted Parquet file."""
    rep = top_priced_report(processed_listings(spark, tables_dir))
    return _report(spark, rep, "top_priced_listings", [F.asc("rank")], out_dir)


TOP_PRICED_LISTINGS_SQL = f"""
select row_number() over (order by price desc, id, host_id, latitude, longitude, room_type) as rank, id, name, host_id,
  host_name, neighbourhood_group, neighbourhood, price
from ({PROCESSED_LISTINGS_SQL}) order by price desc, id, host_id, latitude, longitude, room_type limit 10
"""


def mean_price_by_area_room(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean price per area and room type of processed listings, written as one Parquet file."""
    rep = mean_price_by_area_room_report(processed_listings(spark, tables_dir))
    return _report(spark, rep, "mean_price_by_area_room", None, out_dir)


MEAN_PRICE_BY_AREA_ROOM_SQL = (
    f"select neighbourhood_group, room_type, avg(price) as avg_price from ({PROCESSED_LISTINGS_SQL}) group by 1, 2"
)


def skip_processed_files(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Rows of files in neither ledger: the given table, and the names that earlier runs left in ``ledger_dir``.

    The newly handled names are appended there. The ledger is read as it was before this run, so the result stays
    the same when it is evaluated again.
    """
    path = ledger_dir or run_dir(spark, "file_ledger")
    handled = _ledger(spark, tables_dir).select("file_name").unionByName(read_parquet(spark, path, "file_name string"))
    fresh = skip_handled_files(_raw(spark, tables_dir), handled)
    fresh.select("file_name").distinct().write.mode("append").parquet(path)
    return fresh.select(*[c.split(" ")[0] for c in RAW_LISTINGS.split(", ")])


SKIP_PROCESSED_FILES_SQL = """
select * from raw_listings where file_name not in (select file_name from file_ledger where file_name is not null)
"""


# ---------------------------------------------------------------------------------------------------------
# Scheduled per-file batch load with a keyed target table


def file_positions(rows: DataFrame) -> DataFrame:
    """One row per file with its 1-based arrival position (file_time, then file_name).

    The window runs over the per-file summary (one row per file), never over the rows themselves.
    """
    per_file = rows.groupBy(*ARRIVAL).agg(F.count(F.lit(1)).alias("row_count"))
    return per_file.withColumn("batch_no", F.row_number().over(Window.orderBy(*ARRIVAL)).cast("bigint"))


def _truncate_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "latitude": numeric.truncate_places("latitude", 6),
            "longitude": numeric.truncate_places("longitude", 6),
            "reviews_per_month": numeric.truncate_places("reviews_per_month", 2),
        }
    )


def batch_load_runs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned rows of the runs that can load, failed runs) of the scheduled per-file load.

    A run (file) fails whole when a priced row has an unreadable date.
    """
    priced = raw.filter(F.col("price") > 0)
    failed = (
        priced.groupBy("file_name")
        .agg(F.count_if(dates.is_malformed_date("last_review")).alias("malformed_dates"))
        .filter(F.col("malformed_dates") > 0)
    )
    ok = raw.join(F.broadcast(failed.select("file_name")), on="file_name", how="left_anti")
    cleaned = _truncate_coordinates(cleaning.clean_listings(ok, cleaning.PRESETS["batch"]))
    return conform(cleaned, CLEAN_COLUMNS + ", file_name string, file_time timestamp_ntz"), failed


def batch_load_outcome(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with a ``loaded`` flag: the keyed table keeps one row per id, the earliest run winning and,
    inside a run, the smallest row in output column order."""
    out_cols = [c.split(" ")[0] for c in CLEAN_COLUMNS.split(", ")]
    first = cleaned.groupBy("id").agg(
        F.min(F.struct(*ARRIVAL, *[F.col(c) for c in out_cols if c != "id"])).alias("_first")
    )
    flagged = cleaned.join(first, on="id", how="left").withColumn(
        "loaded", F.struct(*ARRIVAL, *[F.col(c) for c in out_cols if c != "id"]).eqNullSafe(F.col("_first"))
    ).drop("_first")
    return one_copy_wins(flagged, "id", "loaded")


def one_copy_wins(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Where several identical rows of a key are flagged as the winner, keep the flag on exactly one.

    Rows that a join has just brought together by ``key`` are numbered in place, without another pass or shuffle.
    """
    w = Window.partitionBy(key, flag).orderBy(F.lit(1))
    return df.withColumn("_copy", F.row_number().over(w)).withColumn(flag, F.col(flag) & (F.col("_copy") == 1)).drop("_copy")


LOADED_ROWS = CLEAN_COLUMNS + ", file_name string, file_time timestamp_ntz, loaded boolean"
FILE_RUNS = "file_name string, cleaned_rows bigint, loaded_rows bigint, null_critical_rows bigint, status string"


def load_listing_rows(raw: DataFrame, root: str) -> DataFrame:
    """Clean each file, export it as CSV, load it into an id-keyed table rejecting duplicates, reconcile counts.

    Each file is one run. Loading into the same ``root`` again (a daily schedule) handles only files with no
    recorded run, and an id already in the keyed table rejects the new row as a duplicate. The check against
    the keyed table broadcasts this load's ids behind a size bound, so the table is scanned but not shuffled.
    Load N writes ``rows/batch_id=N`` (all cleaned rows, by whether they were ``loaded``), ``export/batch_id=N``
    (CSV with a header) and, last, ``runs/batch_id=N`` (counts and status per file). A load that was stopped before
    that is replaced by the next one. Returns the keyed table.
    """
    from quarry.operators.setops import new_keys_against_history

    spark = raw.sparkSession
    load = runner.next_batch(spark, f"{root}/runs", FILE_RUNS)
    raw = skip_handled_files(raw, runner.earlier_batches(spark, f"{root}/runs", load, FILE_RUNS))
    cleaned, failed = batch_load_runs(raw)
    cleaned = cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    outcome = batch_load_outcome(cleaned)
    if runner.has_earlier_batches(spark, f"{root}/rows", load):
        keyed = runner.earlier_batches(spark, f"{root}/rows", load, LOADED_ROWS).filter("loaded")
        fresh = new_keys_against_history(cleaned.select("id").distinct(), keyed, ["id"], keys_distinct=True)
        outcome = outcome.join(fresh.withColumn("_fresh", F.lit(True)), on="id", how="left")
        outcome = outcome.withColumn("loaded", F.col("loaded") & F.col("_fresh").isNotNull())
    rows = runner.batch_folder(f"{root}/rows", load)
    conform(outcome, LOADED_ROWS).write.mode("overwrite").partitionBy("loaded").parquet(rows)
    cleaned.unpersist()
    rows = files.read_back(spark, rows, LOADED_ROWS)
    files.write_csv(rows.drop("file_time", "loaded"), runner.batch_folder(f"{root}/export", load), mode="overwrite")
    critical_null = F.col("price").isNull() | F.col("minimum_nights").isNull() | F.col("availability_365").isNull()
    counts = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("cleaned_rows"),
        F.count_if(F.col("loaded")).alias("loaded_rows"),
        F.count_if(F.col("loaded") & critical_null).alias("null_critical_rows"),
    )
    # files without a row that can be loaded have a run too, or they would come up again every time
    runs = raw.select("file_name").distinct().join(counts, on="file_name", how="left").join(failed, on="file_name", how="left")
    unreadable = F.col("malformed_dates").isNotNull()
    measures = ["cleaned_rows", "loaded_rows", "null_critical_rows"]
    runs = runs.withColumns({c: F.when(~unreadable, F.coalesce(c, F.lit(0))) for c in measures})
    good = (F.col("cleaned_rows") == F.col("loaded_rows")) & (F.col("null_critical_rows") == 0)
    status = F.when(unreadable, "failed_unreadable_date").when(good, "passed").otherwise("failed")
    files.write_report(
        conform(runs.withColumn("status", status), FILE_RUNS), runner.batch_folder(f"{root}/runs", load), mode="overwrite"
    )
    loaded = runner.read_batches(spark, f"{root}/rows", LOADED_ROWS).filter("loaded")
    return conform(loaded, CLEAN_COLUMNS)


def listing_batch_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """:func:`load_listing_rows` for the raw listings of a folder of tables."""
    return load_listing_rows(_raw(spark, tables_dir), out_dir or run_dir(spark, "listing_batch_load"))


def load_listing_files(spark: SparkSession, path: str, root: str) -> DataFrame:
    """:func:`load_listing_rows` for a CSV file or a folder of them. A missing, an unreadable and an unparsable file
    raise an error each (see :func:`quarry.sources.files.read_csv_checked`), before anything is loaded."""
    rows = files.read_csv_checked(spark, path, LISTING_COLUMNS)
    changed = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return load_listing_rows(rows.withColumns({"file_name": F.col("_metadata.file_path"), "file_time": changed}), root)


LISTING_BATCH_LOAD_SQL = f"""
with p as (select * from raw_listings where price > 0),
bad as (select distinct file_name from p where last_review is not null and {ISO_DATE} is null),
k as (select * from p where file_name not in (select file_name from bad)),
m as (select file_name, min({ISO_DATE}) as m from k group by 1),
c as (select id, name, host_id, host_name, neighbourhood_group, neighbourhood,
        (sign(latitude) * floor(abs(latitude::varchar::decimal(38, 18)) * 1000000) / 1000000)::double as latitude,
        (sign(longitude) * floor(abs(longitude::varchar::decimal(38, 18)) * 1000000) / 1000000)::double as longitude,
        room_type, price, minimum_nights, number_of_reviews, coalesce({ISO_DATE}, m.m) as last_review,
        case when reviews_per_month is null or isnan(reviews_per_month) then 0
             else (sign(reviews_per_month) * floor(abs(reviews_per_month::varchar::decimal(38, 18)) * 100) / 100)::double
        end as reviews_per_month,
        calculated_host_listings_count, availability_365, file_time, file_name
      from k join m using (file_name) where latitude is not null and longitude is not null)
select * exclude (rn, file_time, file_name) from (
  select *, row_number() over (partition by id order by file_time, file_name, name nulls first, host_id nulls first,
    host_name nulls first, neighbourhood_group nulls first, neighbourhood nulls first, latitude nulls first,
    longitude nulls first, room_type nulls first, price nulls first, minimum_nights nulls first,
    number_of_reviews nulls first, last_review nulls first, reviews_per_month nulls first,
    calculated_host_listings_count nulls first, availability_365 nulls first) as rn from c) where rn = 1
"""


# ---------------------------------------------------------------------------------------------------------
# Per-file load into a raw table and a constrained cleaned table

PER_FILE_REQUIRED = ["id", "latitude", "longitude", "price", "last_review", "reviews_per_month"]


def per_file_outcome(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned rows of accepted files, refused files with their violation counts)."""
    cleaned = cleaning.clean_listings(raw, cleaning.PRESETS["per_file"])
    broken = F.lit(False)
    for c in PER_FILE_REQUIRED:
        broken = broken | F.col(c).isNull()
    refused = cleaned.groupBy("file_name").agg(F.count_if(broken).alias("violating_rows")).filter(F.col("violating_rows") > 0)
    accepted = cleaned.join(F.broadcast(refused.select("file_name")), on="file_name", how="left_anti")
    return conform(accepted, CLEAN_COLUMNS + ", file_name string"), refused


def per_file_listing_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append each file unchanged to a raw table and its cleaned rows to a constrained table (dates per file)."""
    root = out_dir or run_dir(spark, "per_file_listing_load")
    raw = _raw(spark, tables_dir)
    raw.write.mode("append").parquet(f"{root}/raw")
    accepted, refused = per_file_outcome(files.read_back(spark, f"{root}/raw", RAW_LISTINGS))
    refused.write.mode("append").parquet(f"{root}/refused_files")
    accepted.write.mode("append").parquet(f"{root}/clean")
    return files.read_back(spark, f"{root}/clean", CLEAN_COLUMNS + ", file_name string")


PER_FILE_LISTING_LOAD_SQL = f"""
with c as (select * exclude (last_review), {ISO_DATE} as last_review from raw_listings
           where price > 0 and latitude is not null and longitude is not null),
m as (select file_name, min(last_review) as m from c group by 1),
f as (select c.* exclude (last_review, reviews_per_month), coalesce(c.last_review, m.m) as last_review,
        case when reviews_per_month is null or isnan(reviews_per_month) then 0 else reviews_per_month end as reviews_per_month
      from c join m using (file_name)),
bad as (select distinct file_name from f where id is null or latitude is null or longitude is null or price is null
        or last_review is null or reviews_per_month is null)
select id, name, host_id, host_name, neighbourhood_group, neighbourhood, latitude, longitude, room_type, price,
  minimum_nights, number_of_reviews, last_review, reviews_per_month, calculated_host_listings_count, availability_365, file_name
from f where file_name not in (select file_name from bad)
"""


# ---------------------------------------------------------------------------------------------------------
# Layered bronze / silver tables


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Silver over all of bronze: kept rows, dates filled with the earliest silver date, imputed rows flagged."""
    silver = cleaning.clean_listings(bronze, cleaning.PRESETS["layered"])
    return conform(silver, CLEAN_COLUMNS + ", date_imputed boolean")


def silver_constraints() -> dict:
    return {f"{c}_not_null": quality.not_null(c) for c in CRITICAL}


def publish_if_valid(df: DataFrame, path: str, constraints: dict, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` only when no row breaks a constraint; otherwise raise and write nothing."""
    counts = quality.constraint_counts(df, constraints)
    quality.enforce(counts)
    df.write.mode(mode).parquet(path)
    return files.read_back(df.sparkSession, path, df)


def layered_listing_etl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bronze holds every row; silver is rebuilt from it and published only if its constraints hold."""
    root = out_dir or run_dir(spark, "layered_listing_etl")
    _raw(spark, tables_dir).write.mode("errorifexists").parquet(f"{root}/bronze")
    bronze = files.read_back(spark, f"{root}/bronze", RAW_LISTINGS)
    return publish_if_valid(silver_rows(bronze), f"{root}/silver", silver_constraints())


# ---------------------------------------------------------------------------------------------------------
# Declared tables with expectations

def silver_expectations() -> dict:
    return {
        "valid_price": F.col("price") > 0,
        "valid_latitude_longitude": F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
    }


def constrained_expectations() -> dict:
    return {
        "non_null_minimum_nights": F.col("minimum_nights").isNotNull(),
        "non_null_availability_365": F.col("availability_365").isNotNull(),
    }


def expectation_tables(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(silver, constrained silver): each drops rows failing its named expectations."""
    silver = conform(cleaning.clean_listings(bronze, cleaning.PRESETS["expectations"]), CLEAN_COLUMNS)
    return silver, quality.expect_or_drop(silver, constrained_expectations())


def listing_expectations_etl(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write bronze, silver and constrained silver, and the rows dropped per named rule."""
    root = out_dir or run_dir(spark, "listing_expectations_etl")
    _raw(spark, tables_dir).write.mode("errorifexists").parquet(f"{root}/bronze")
    bronze = files.read_back(spark, f"{root}/bronze", RAW_LISTINGS)
    silver, constrained = expectation_tables(bronze)
    silver.write.parquet(f"{root}/silver")
    silver = files.read_back(spark, f"{root}/silver", CLEAN_COLUMNS)
    constrained = quality.expect_or_drop(silver, constrained_expectations())
    constrained.write.parquet(f"{root}/silver_constrained")
    dropped = quality.rule_counts(bronze, silver_expectations()).withColumn("table", F.lit("silver")).unionByName(
        quality.rule_counts(silver, constrained_expectations()).withColumn("table", F.lit("silver_constrained"))
    )
    dropped.filter(F.col("rule_name") != "any").write.parquet(f"{root}/dropped_per_rule")
    return files.read_back(spark, f"{root}/silver_constrained", CLEAN_COLUMNS)


LISTING_EXPECTATIONS_ETL_SQL = f"""
with m as (select min({ISO_DATE}) as m from raw_listings)
select id, name, host_id, host_name, neighbourhood_group, neighbourhood, latitude, longitude, room_type, price,
  minimum_nights, number_of_reviews, coalesce({ISO_DATE}, m.m) as last_review,
  case when reviews_per_month is null or isnan(reviews_per_month) then 0 else reviews_per_month end as reviews_per_month,
  calculated_host_listings_count, availability_365
from raw_listings, m
where price > 0 and latitude is not null and longitude is not null and minimum_nights is not null
  and availability_365 is not null
"""


def listing_expectation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each named expectation (evaluated independently) and rows failing any."""
    return quality.rule_counts(_raw(spark, tables_dir), {**silver_expectations(), **constrained_expectations()})


LISTING_EXPECTATION_COUNTS_SQL = """
with f as (select coalesce(not (price > 0), true) as a, latitude is null or longitude is null as b,
             minimum_nights is null as c, availability_365 is null as d from raw_listings)
select 'valid_price' as rule_name, count(*) filter (where a) as failed_rows, count(*) filter (where not a) as passed_rows from f
union all select 'valid_latitude_longitude', count(*) filter (where b), count(*) filter (where not b) from f
union all select 'non_null_minimum_nights', count(*) filter (where c), count(*) filter (where not c) from f
union all select 'non_null_availability_365', count(*) filter (where d), count(*) filter (where not d) from f
union all select 'any', count(*) filter (where a or b or c or d), count(*) filter (where not (a or b or c or d)) from f
"""


# ---------------------------------------------------------------------------------------------------------
# Staged warehouse load with a validation log


def staged_outcome(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(history rows from successful batches, failed batches). A batch is one file; it fails whole when a
    surviving row has an unreadable date, and then stays pending."""
    survivors = staging.filter(~F.coalesce(F.col("price") <= 0, F.lit(False))).filter(cleaning.has_coordinates(staging))
    failed = (
        survivors.groupBy("file_name")
        .agg(F.count_if(dates.is_malformed_date("last_review")).alias("malformed_dates"))
        .filter(F.col("malformed_dates") > 0)
    )
    ok = staging.join(F.broadcast(failed.select("file_name")), on="file_name", how="left_anti")
    history = conform(cleaning.clean_listings(ok, cleaning.PRESETS["staged"]), CLEAN_COLUMNS + ", file_name string")
    return history, failed


STAGED_ROWS = RAW_LISTINGS + ", batch_no bigint"
HISTORY_ROWS = CLEAN_COLUMNS + ", file_name string, batch_no bigint"
STAGED_FILES = "file_name string, batch_no bigint, loaded boolean"


def staged_listing_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_at=None) -> DataFrame:
    """One scheduled run of the staged load: give new files a batch number, move successful batches to history,
    leave failed ones in staging, and log the run.

    Running again on the same ``out_dir`` (a daily schedule) takes new files, numbered after the earlier ones, and
    what is still in staging. Run N writes ``history/batch_id=N``, ``staging/batch_id=N`` (all rows that are pending
    after it; the last such folder counts) and, last, ``files/batch_id=N``. A run that was stopped before that is
    replaced by the next one. ``validation_log`` has a row per attempt.
    """
    root = out_dir or run_dir(spark, "staged_listing_load")
    run = runner.next_batch(spark, f"{root}/files", STAGED_FILES)
    before = runner.earlier_batches(spark, f"{root}/files", run, STAGED_FILES)
    new = skip_handled_files(_raw(spark, tables_dir), before).persist(StorageLevel.MEMORY_AND_DISK)
    last = before.agg(F.coalesce(F.max("batch_no"), F.lit(0))).first()[0]
    positions = file_positions(new).select(*ARRIVAL, (F.col("batch_no") + last).alias("batch_no")).persist()
    pending = runner.read_batches(spark, f"{root}/staging", STAGED_ROWS).filter(F.col("batch_id") == run - 1)
    pending = conform(pending, STAGED_ROWS).persist(StorageLevel.MEMORY_AND_DISK)
    # a row without a file name or time belongs to no batch
    history, failed = staged_outcome(conform(new.dropna(subset=ARRIVAL), RAW_LISTINGS).unionByName(conform(pending, RAW_LISTINGS)))
    failed = failed.persist()
    # These two counts are the first to need the new and the pending rows, one job each, so both are read once. In a
    # job that uses rows in several places before they are kept, each place would read them again.
    log.info("%s new files; %s staged files can't be loaded", positions.count(), failed.count())
    numbers = positions.dropna().unionByName(pending.select(*positions.columns).distinct()).select("file_name", "batch_no")
    staging = conform(new.join(F.broadcast(positions), on=ARRIVAL), STAGED_ROWS).unionByName(pending)
    runner.write_batch(conform(history.join(F.broadcast(numbers), on="file_name"), HISTORY_ROWS), f"{root}/history", run)
    runner.write_batch(conform(staging.join(F.broadcast(failed), on="file_name", how="left_semi"), STAGED_ROWS), f"{root}/staging", run)
    stored = runner.read_batches(spark, f"{root}/history", HISTORY_ROWS)
    at = F.lit(str(run_at)).cast("timestamp_ntz") if run_at else F.localtimestamp()
    quality.validation_status(stored, CRITICAL, at).write.mode("append").parquet(f"{root}/validation_log")
    handled = numbers.join(failed, on="file_name", how="left").withColumn("loaded", F.col("malformed_dates").isNull())
    files.write_report(conform(handled, STAGED_FILES), runner.batch_folder(f"{root}/files", run), mode="overwrite")
    for kept in (failed, pending, positions, new):
        kept.unpersist()
    return conform(stored, CLEAN_COLUMNS + ", file_name string")


STAGED_LISTING_LOAD_SQL = f"""
with s as (select * from raw_listings where not coalesce(price <= 0, false) and latitude is not null and longitude is not null),
bad as (select distinct file_name from s where last_review is not null and {ISO_DATE} is null)
select id, name, host_id, host_name, neighbourhood_group, neighbourhood, latitude, longitude, room_type, price,
  minimum_nights, number_of_reviews, coalesce({ISO_DATE}, date '1970-01-01') as last_review,
  case when reviews_per_month is null or isnan(reviews_per_month) then 0 else reviews_per_month end as reviews_per_month,
  calculated_host_listings_count, availability_365, file_name
from s where file_name not in (select file_name from bad)
"""


# ---------------------------------------------------------------------------------------------------------
# Row-by-row tolerant load, expressed as one set operation


def tolerant_outcome(raw: DataFrame) -> DataFrame:
    """Outcome of loading rows one by one into an id-keyed table, in arrival order.

    The first applicable reason rejects a row; among valid rows, the first of each id in load order is loaded
    and later ones are duplicates. The first row per id is a partial aggregate (``min`` of the order struct),
    so a frequent id is combined map-side; identical copies of it are told apart on the few tied rows only.
    """
    reason = (
        F.when(~F.coalesce(F.col("price") > 0, F.lit(False)), F.lit("bad_price"))
        .when(~cleaning.has_coordinates(raw), F.lit("no_coordinates"))
        .when(dates.is_malformed_date("last_review"), F.lit("bad_date"))
    )
    rows = raw.withColumn("reason", reason)
    rest = [c for c in raw.columns if c not in ("id", "file_time", "file_name")]
    order = F.struct(*[F.col(c) for c in (*ARRIVAL, *rest)])
    valid = rows.filter(F.col("reason").isNull())
    first = valid.groupBy("id").agg(F.min(order).alias("_first"))
    valid = valid.join(first, on="id", how="inner").withColumn("_tie", order.eqNullSafe(F.col("_first")))
    valid = one_copy_wins(valid.drop("_first"), "id", "_tie")
    valid = valid.withColumn("reason", F.when(F.col("_tie"), F.lit(None)).otherwise(F.lit("duplicate_id"))).drop("_tie")
    out = rows.filter(F.col("reason").isNotNull()).unionByName(valid)
    return out.withColumn("status", F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")))


def tolerant_listing_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load rows into an id-keyed table; failing rows are rejected with a reason and the load continues.

    One write partitioned by status gives the keyed table (``status=loaded``) and the reject table.
    """
    root = out_dir or run_dir(spark, "tolerant_listing_load")
    tolerant_outcome(_raw(spark, tables_dir)).write.mode("errorifexists").partitionBy("status").parquet(root)
    return files.read_back(spark, root, RAW_LISTINGS + ", reason string, status string").select("id", "file_name", "status", "reason")


TOLERANT_LISTING_LOAD_SQL = f"""
with r as (select *, case when not coalesce(price > 0, false) then 'bad_price'
                          when latitude is null or longitude is null then 'no_coordinates'
                          when last_review is not null and {ISO_DATE} is null then 'bad_date' end as reason
           from raw_listings),
v as (select *, row_number() over (partition by id order by file_time, file_name, name nulls first, host_id nulls first,
        host_name nulls first, neighbourhood_group nulls first, neighbourhood nulls first, latitude nulls first,
        longitude nulls first, room_type nulls first, price nulls first, minimum_nights nulls first,
        number_of_reviews nulls first, last_review nulls first, reviews_per_month nulls first,
        calculated_host_listings_count nulls first, availability_365 nulls first) as rn from r where reason is null)
select id, file_name, 'rejected' as status, reason from r where reason is not null
union all
select id, file_name, case when rn = 1 then 'loaded' else 'rejected' end, case when rn = 1 then null else 'duplicate_id' end from v
"""


# ---------------------------------------------------------------------------------------------------------
# CSV and database round trips, checks and history reads


def listing_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export all listing columns as CSV with a header and read them back under the declared schema."""
    path = out_dir or run_dir(spark, "listing_csv_roundtrip")
    files.write_csv(_raw(spark, tables_dir), path)
    return files.read_csv(spark, path, RAW_LISTINGS)


LISTING_CSV_ROUNDTRIP_SQL = "select * replace (nullif(name, '') as name, nullif(host_name, '') as host_name, nullif(neighbourhood_group, '') as neighbourhood_group, nullif(neighbourhood, '') as neighbourhood, nullif(room_type, '') as room_type, nullif(last_review, '') as last_review) from raw_listings"


def cleaned_for_load(raw: DataFrame) -> DataFrame:
    return raw.filter((F.col("price") > 0) & cleaning.has_coordinates(raw))


def listing_database_load(spark: SparkSession, tables_dir: str, url: str | None = None, table: str = "listings") -> DataFrame:
    """Bulk-append cleaned listing rows to a database table over JDBC and read counts back by query.

    Without ``url`` the rows go to an in-memory embedded database that only this process sees.
    """
    rows = cleaned_for_load(_raw(spark, tables_dir))
    # databases hold no NaN: a NaN double is stored as NULL
    rows = rows.withColumns({c: numeric.nan_to_null(c) for c in ("latitude", "longitude", "reviews_per_month")})
    embedded = None if url else f"quarry_{run_dir(spark, 'db').rsplit('/', 1)[-1]}"
    url = url or jdbc.embedded_url(embedded)
    # the JDBC writer runs outside SQL metrics, so rows sent are counted by a column-pruned scan
    written = rows.count()
    jdbc.write_jdbc(rows, url, table)
    counts = jdbc.read_jdbc(
        spark,
        url,
        # the writer creates quoted lower-case column names
        'select count(*) as loaded_rows, sum(case when "price" is null or "minimum_nights" is null '
        f'or "availability_365" is null then 1 else 0 end) as null_critical_rows from {table}',
    ).collect()[0]
    if embedded:
        jdbc.drop_embedded(spark, embedded)
    return spark.createDataFrame(
        [(int(written), int(counts[0]), int(counts[1] or 0))], "written_rows bigint, loaded_rows bigint, null_critical_rows bigint"
    )


LISTING_DATABASE_LOAD_SQL = """
select count(*) as written_rows, count(*) as loaded_rows,
  count(*) filter (where price is null or minimum_nights is null or availability_365 is null) as null_critical_rows
from raw_listings where price > 0 and latitude is not null and longitude is not null
"""


def listing_quality_checks(spark: SparkSession, tables_dir: str, expected_rows: int | None = None) -> DataFrame:
    """Row-count and not-null checks with expected and actual values and a pass flag.

    Without ``expected_rows`` the row count is checked against the row count the Parquet footers report.
    """
    raw = _raw(spark, tables_dir)
    if expected_rows is None:
        expected_rows = spark.read.parquet(f"{tables_dir.rstrip('/')}/raw_listings.parquet").count()
    return quality.check_results(raw, expected_rows, CRITICAL)


LISTING_QUALITY_CHECKS_SQL = """
select 'row_count' as check_name, count(*) as expected, count(*) as actual, true as passed from raw_listings
union all select 'null_price', 0, count(*) filter (where price is null), count(*) filter (where price is null) = 0 from raw_listings
union all select 'null_minimum_nights', 0, count(*) filter (where minimum_nights is null), count(*) filter (where minimum_nights is null) = 0 from raw_listings
union all select 'null_availability_365', 0, count(*) filter (where availability_365 is null), count(*) filter (where availability_365 is null) = 0 from raw_listings
"""

def gate_constraints() -> dict:
    return {f"{c}_not_null": quality.not_null(c) for c in CRITICAL}


def listing_constraint_gate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Constraint counts of a cleaned-listing load; the load is written only when every constraint holds.

    A closed gate writes nothing downstream; :func:`publish_if_valid` raises a
    :class:`~quarry.operators.quality.ConstraintViolation` naming the failed constraints, which is logged here
    and returned as the report.
    """
    rows = cleaned_for_load(_raw(spark, tables_dir))
    counts = quality.constraint_counts(rows, gate_constraints())
    try:
        publish_if_valid(rows, out_dir or run_dir(spark, "listing_constraint_gate"), gate_constraints())
    except quality.ConstraintViolation as closed:
        log.warning("gate closed, nothing written: %s", closed)
    return counts


LISTING_CONSTRAINT_GATE_SQL = """
with r as (select * from raw_listings where price > 0 and latitude is not null and longitude is not null)
select 'price_not_null' as constraint_name, count(*) filter (where price is null) as violating_rows,
  count(*) filter (where price is null) = 0 as passed from r
union all select 'minimum_nights_not_null', count(*) filter (where minimum_nights is null), count(*) filter (where minimum_nights is null) = 0 from r
union all select 'availability_365_not_null', count(*) filter (where availability_365 is null), count(*) filter (where availability_365 is null) = 0 from r
union all select 'all', count(*) filter (where price is null or minimum_nights is null or availability_365 is null),
  count(*) filter (where price is null or minimum_nights is null or availability_365 is null) = 0 from r
"""


def listing_validation_log(spark: SparkSession, tables_dir: str, run_at=None, log_dir: str | None = None) -> DataFrame:
    """Append a timestamped 'Success' / 'Validation failed' row for the listing table to a log table."""
    at = F.lit(str(run_at)).cast("timestamp_ntz") if run_at else F.localtimestamp()
    row = quality.validation_status(_raw(spark, tables_dir), CRITICAL, at)
    path = log_dir or run_dir(spark, "listing_validation_log")
    row.write.mode("append").parquet(path)
    return files.read_back(spark, path, "logged_at timestamp_ntz, error_rows bigint, status string")


DEFAULT_AS_OF = "2024-01-01 00:00:00"


def listing_table_as_of(spark: SparkSession, tables_dir: str, at=DEFAULT_AS_OF) -> DataFrame:
    """The appended listing history as of ``at`` (rows loaded at or before it)."""
    return changes.table_as_of(_raw(spark, tables_dir), "file_time", at)


LISTING_TABLE_AS_OF_SQL = f"select * from raw_listings where file_time <= timestamp '{DEFAULT_AS_OF}'"


def changes_since_offset(spark: SparkSession, tables_dir: str, since=DEFAULT_AS_OF, offset_dir: str | None = None) -> DataFrame:
    """Rows appended after the consumer's offset: the newest one stored in ``offset_dir``, else ``since``.

    The rows are written out first and the new offset (their newest load time) is stored after that, so a run
    that stops in between is repeated and loses nothing.
    """
    offset_dir = offset_dir or run_dir(spark, "offsets")
    stored = read_parquet(spark, offset_dir, "offset timestamp_ntz").agg(F.max("offset")).first()[0]
    out = run_dir(spark, "changes_since_offset")
    changes.changes_since(_raw(spark, tables_dir), "file_time", stored or since).write.parquet(out)
    fresh = files.read_back(spark, out, RAW_LISTINGS)
    fresh.agg(F.max("file_time").alias("offset")).filter("offset is not null").write.mode("append").parquet(offset_dir)
    return fresh


CHANGES_SINCE_OFFSET_SQL = f"select * from raw_listings where file_time > timestamp '{DEFAULT_AS_OF}'"
