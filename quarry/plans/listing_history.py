"""The history of every listing: which version was valid from which day to which.

Files can arrive late. A row therefore counts for its own day, not for the day it arrived, and a late file is spliced
into the versions that are already stored. The store keeps the row that counts for every listing and day (``days``) and
the versions that follow from them (``versions``), one folder per run. A run writes only the listings whose days it
changed; for each listing the versions of the last run that touched it are the current ones, so nothing is rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.cleaning import keep_first
from quarry.plans.listing_files import CONTENT, PATH_DATE
from quarry.session import run_dir
from quarry.sources import files
from quarry.sources.tables import LISTING_COLUMNS, conform, read_table
from quarry.streaming import runner

STATE = CONTENT[1:]  # all listing columns but the id
DAYS = f"{LISTING_COLUMNS}, day date, file_time timestamp_ntz, file_name string"
VERSIONS = f"{LISTING_COLUMNS}, version bigint, valid_from date, valid_to date"
RUNS = "versions bigint"
ARRIVED = ["file_time", "file_name"]


def listing_day() -> Column:
    """The date in the file's path, or else the day the file arrived."""
    return F.coalesce(F.try_to_date(F.regexp_extract("file_name", PATH_DATE, 1), "yyyy/MM/dd"), F.to_date("file_time"))


def counted_rows(rows: DataFrame) -> DataFrame:
    """The row that counts for every listing and day: of the latest-arriving file, the one with the smallest values.

    Each task drops what can't count before the one shuffle, so repeated lines and busy listings stay cheap.
    """
    order = [*[F.desc(c) for c in ARRIVED], *[F.asc_nulls_first(c) for c in STATE]]
    found = keep_first(rows.withColumn("day", listing_day()), ["id", "day"], order)
    return found.select("id", "day", F.struct(*ARRIVED).alias("arrived"), F.struct(*STATE).alias("state"))


def last_stored(days: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the row that counts per listing and day: the last run's, as a run stores only what counts for more
    than the rows before it."""
    found = days.groupBy("id", "day").agg(F.max_by(F.struct(*columns), "batch_id").alias("last"))
    return found.select("id", "day", "last.*")


def versions_of(days: DataFrame) -> DataFrame:
    """A version starts on each day on which a listing differs from its day before. A listing has one row a day, so its
    days fit one window. ``state`` stays one column until then, or the rows would be shuffled with every value twice."""
    in_order = Window.partitionBy("id").orderBy("day")
    # NULL equals NULL and NaN equals NaN within structs; the lag of the first day is a NULL struct
    changed = days.withColumn("_before", F.lag("state").over(in_order)).filter(~F.col("state").eqNullSafe(F.col("_before")))
    dated = {"version": F.row_number().over(in_order), "valid_from": F.col("day"), "valid_to": F.lead("day").over(in_order)}
    return conform(changed.withColumns(dated).select("id", "state.*", *dated), VERSIONS)


def stored_days(spark: SparkSession, root: str, upto: int) -> DataFrame:
    """The days of all runs up to ``upto``."""
    days = runner.read_batches(spark, f"{root}/days", DAYS).filter(F.col("batch_id") <= upto)
    return days.select("id", "day", "batch_id", F.struct(*ARRIVED).alias("arrived"), F.struct(*STATE).alias("state"))


def update_history(rows: DataFrame, root: str) -> DataFrame:
    """Bring listing rows, in whatever order their files arrive, into the history stored under ``root``; return all of it.

    Rows that the history knows change nothing, and a run without any news adds nothing. A run counts once its line
    in ``runs``, a single file, is written. One that stops before leaves the history as it was, and the next one takes
    its place.
    """
    spark = rows.sparkSession
    run = runner.next_batch(spark, f"{root}/runs", RUNS)
    known = last_stored(stored_days(spark, root, run - 1), "arrived", "state").withColumnsRenamed({"arrived": "_arrived", "state": "_state"})
    # a file that is delivered again may hold rows it lacked before
    smaller = (F.col("arrived") == F.col("_arrived")) & (F.col("state") < F.col("_state"))
    news = counted_rows(rows).join(known, ["id", "day"], "left").filter(F.col("_arrived").isNull() | (F.col("arrived") > F.col("_arrived")) | smaller)
    runner.write_batch(conform(news.select("id", "day", "arrived.*", "state.*"), DAYS), f"{root}/days", run)

    days = stored_days(spark, root, run).filter(F.col("id").isNotNull())
    if run > 0:  # the first run has one row per listing and day, and all of them are news
        touched = days.filter(F.col("batch_id") == run).select("id").distinct()
        days = last_stored(days.join(touched, "id", "left_semi"), "state")
    runner.write_batch(versions_of(days), f"{root}/versions", run)
    counts = runner.read_batches(spark, f"{root}/versions", VERSIONS).filter(F.col("batch_id") == run).agg(F.count("*").alias("versions"))
    files.write_report(counts.filter("versions > 0"), runner.batch_folder(f"{root}/runs", run), mode="overwrite")
    return read_history(spark, root)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of all listings, as the last run that touched each listing left them.

    What the newest run wrote is current as it is; only the versions of earlier runs are looked up.
    """
    newest = runner.next_batch(spark, f"{root}/runs", RUNS) - 1
    stored = runner.read_batches(spark, f"{root}/versions", VERSIONS).filter(F.col("batch_id") <= newest)
    current = stored.filter(F.col("batch_id") == newest)
    if newest > 0:
        last = stored.groupBy("id").agg(F.max("batch_id").alias("batch_id"))
        current = current.unionByName(stored.filter(F.col("batch_id") < newest).join(last, ["id", "batch_id"], "left_semi").select(current.columns))
    return conform(current, VERSIONS)


def listings_on(history: DataFrame, day: str) -> DataFrame:
    """The listings as they were on ``day``."""
    on = F.lit(day).cast("date")
    return history.filter((F.col("valid_from") <= on) & (F.col("valid_to").isNull() | (F.col("valid_to") > on)))


def listing_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every listing with the days it was valid, kept in a table that later runs correct and extend."""
    return update_history(read_table(spark, tables_dir, "raw_listings"), out_dir or run_dir(spark, "listing_history"))


LISTING_HISTORY_SQL = rf"""
with d as (select *, coalesce(try_strptime(regexp_extract(file_name, '{PATH_DATE}', 1), '%Y/%m/%d')::date, file_time::date) as day from raw_listings),
c as (select * from d qualify row_number() over (partition by id, day order by file_time desc, file_name desc,
        {", ".join(f"{c} nulls first" for c in STATE)}) = 1),
v as (select *, lag(day) over w is null {" ".join(f"or {c} is distinct from lag({c}) over w" for c in STATE)} as starts
      from c window w as (partition by id order by day))
select {", ".join(CONTENT)}, row_number() over w as version, day as valid_from, lead(day) over w as valid_to
from v where starts window w as (partition by id order by day)
"""
