"""Audits of the arriving listing files themselves: re-sent copies and late arrivals.

Both work on a per-file summary (one aggregate pass over the rows), so the work on rows is a partial
aggregate and only the summary, one row per file, is ordered or grouped further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import LISTING_COLUMNS, read_table

CONTENT = [c.split(" ")[0] for c in LISTING_COLUMNS.split(", ")]


def file_fingerprints(rows: DataFrame) -> DataFrame:
    """Per file: row count and two order-independent sums of row hashes over the listing columns.

    Each row hash covers the values and which of them are NULL, so rows differing only in where a NULL sits
    hash apart. Equal fingerprints mean equal bags of lines except for hash collisions (two 64-bit sums).
    """
    cols = [F.col(c) for c in CONTENT]
    nulls = [F.isnull(c) for c in CONTENT]
    h1 = F.xxhash64(*cols, *nulls).cast("decimal(38,0)")
    h2 = F.xxhash64(*reversed(nulls), *reversed(cols)).cast("decimal(38,0)")
    return rows.groupBy("file_name", "file_time").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )


def resent_listing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose lines equal, as a bag, those of an earlier-arriving file under another name.

    One row per re-sent file with the original (the earliest-arriving file with the same content).
    """
    prints = file_fingerprints(read_table(spark, tables_dir, "raw_listings"))
    same = Window.partitionBy("row_count", "_h1", "_h2").orderBy("file_time", "file_name")
    ranked = prints.withColumns(
        {
            "_pos": F.row_number().over(same),
            "original_file_name": F.first("file_name").over(same),
            "original_file_time": F.first("file_time").over(same),
        }
    )
    return ranked.filter(F.col("_pos") > 1).select(
        "file_name", "file_time", "original_file_name", "original_file_time", "row_count"
    )


RESENT_LISTING_FILES_SQL = """
with r as (select file_name, file_time, md5(string_agg(t, chr(30) order by t)) as content, count(*) as row_count
           from (select file_name, file_time, concat_ws(chr(31), """ + ", ".join(
    f"coalesce({c}::varchar, chr(0))" for c in CONTENT
) + """) as t from raw_listings) group by 1, 2),
o as (select *, row_number() over (partition by content order by file_time, file_name) as pos,
        first_value(file_name) over (partition by content order by file_time, file_name) as original_file_name,
        first_value(file_time) over (partition by content order by file_time, file_name) as original_file_time from r)
select file_name, file_time, original_file_name, original_file_time, row_count from o where pos > 1
"""

PATH_DATE = r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/"


def late_listing_files(spark: SparkSession, tables_dir: str, max_delay_days: int = 0) -> DataFrame:
    """Files that arrived more than ``max_delay_days`` after the date in their path, or after a file that comes
    later in path order (so arrival order differs from path order). Files without a dated path are left out.
    """
    files = (
        read_table(spark, tables_dir, "raw_listings")
        .select("file_name", "file_time")
        .distinct()
        .withColumn("path_date", F.try_to_date(F.regexp_extract("file_name", PATH_DATE, 1), "yyyy/MM/dd"))
        .filter(F.col("path_date").isNotNull())
    )
    after = Window.orderBy("path_date", "file_name").rowsBetween(1, Window.unboundedFollowing)
    out = files.withColumns(
        {
            "delay_days": F.datediff(F.to_date("file_time"), F.col("path_date")).cast("bigint"),
            "overtaken": F.coalesce(F.col("file_time") > F.min("file_time").over(after), F.lit(False)),
        }
    )
    return out.filter((F.col("delay_days") > max_delay_days) | F.col("overtaken")).select(
        "file_name", "path_date", "file_time", "delay_days", "overtaken"
    )


LATE_LISTING_FILES_SQL = r"""
with f as (select distinct file_name, file_time from raw_listings),
p as (select *, try_strptime(regexp_extract(file_name, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d')::date as path_date from f),
d as (select *, datediff('day', path_date, file_time::date) as delay_days,
        coalesce(file_time > min(file_time) over (order by path_date, file_name rows between 1 following and unbounded following), false) as overtaken
      from p where path_date is not null)
select file_name, path_date, file_time, delay_days, overtaken from d where delay_days > 0 or overtaken
"""


def double_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings posted again under a new id: same host, position, room type and price as another id.

    For each listing key with more than one id, every id other than the key's first (earliest-arriving file,
    then smallest id) is reported once with the id it duplicates. Ids are first reduced to one row per
    (key, id) by a partial aggregate, so repeated snapshots of a listing never travel row by row.
    """
    from quarry.operators import cleaning
    from quarry.operators.joins import join_null_safe

    key = list(cleaning.LISTING_KEY)
    rows = read_table(spark, tables_dir, "raw_listings")
    ids = rows.groupBy(*key, "id").agg(F.min(F.struct("file_time", "file_name")).alias("_first"))
    ids = ids.select(*key, "id", F.col("_first.file_time").alias("first_seen"), F.col("_first.file_name").alias("first_file"))
    kept = cleaning.keep_first(ids, key, [F.col("first_seen"), F.col("first_file"), F.col("id")]).select(
        *key, F.col("id").alias("kept_id")
    )
    out = join_null_safe(ids, kept, key, how="inner").filter(F.col("id") != F.col("kept_id"))
    return out.select(*key, "id", "kept_id", "first_seen", "first_file")


DOUBLE_POSTINGS_SQL = """
with i as (select host_id, latitude, longitude, room_type, price, id, min(file_time) as first_seen,
             arg_min(file_name, (file_time, file_name)) as first_file
           from raw_listings group by all),
k as (select *, row_number() over (partition by host_id, latitude, longitude, room_type, price
        order by first_seen, first_file, id) as rn from i),
w as (select host_id, latitude, longitude, room_type, price, id as kept_id from k where rn = 1)
select i.host_id, i.latitude, i.longitude, i.room_type, i.price, i.id, w.kept_id, i.first_seen, i.first_file
from i join w on i.host_id is not distinct from w.host_id and i.latitude is not distinct from w.latitude
  and i.longitude is not distinct from w.longitude and i.room_type is not distinct from w.room_type
  and i.price is not distinct from w.price
where i.id <> w.kept_id
"""


def listing_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a listing's price between consecutive snapshots, in file arrival order.

    A listing's snapshots are its rows ordered by file_time, file_name, then the price itself (two rows of one
    listing in one file count as two snapshots). A row whose price differs from the previous snapshot's,
    NULL included, gives one change row. The previous price comes from :func:`windows.ordered_lag`, which
    stays balanced when one listing recurs in very many files.
    """
    from quarry.operators import windows

    rows = read_table(spark, tables_dir, "raw_listings").select("id", "file_time", "file_name", "price")
    # the lagged struct is NULL only for a listing's first snapshot, even where the previous price is NULL
    snap = rows.withColumn("_snap", F.struct(F.col("price").alias("price")))
    lagged = windows.ordered_lag(snap, ["id"], ["file_time", "file_name", "price"], "_snap", "_prev")
    changed = lagged.filter(F.col("_prev").isNotNull() & ~F.col("_prev.price").eqNullSafe(F.col("price")))
    return changed.select("id", "file_name", "file_time", F.col("_prev.price").alias("old_price"), F.col("price").alias("new_price"))


LISTING_PRICE_CHANGES_SQL = """
with l as (select id, file_name, file_time, price,
             lag(price) over w as old_price, lag(true) over w as has_prev
           from raw_listings window w as (partition by id order by file_time, file_name, price nulls first))
select id, file_name, file_time, old_price, price as new_price from l
where has_prev and old_price is distinct from price
"""


def host_listing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: the listing count the source last reported, the distinct listings received, and the gap.

    ``reported_listings`` is calculated_host_listings_count on the host's latest-arriving row that reports one
    (file_time, then file_name, then largest id; NULL if no row does); ``distinct_listings`` counts the host's
    distinct ids over all files. Both are partial aggregates, so a host owning a large share of the rows is
    combined map-side.
    """
    rows = read_table(spark, tables_dir, "raw_listings")
    reported = F.col("calculated_host_listings_count")
    latest = F.when(reported.isNotNull(), F.struct("file_time", "file_name", "id"))
    per_host = rows.groupBy("host_id").agg(
        F.max_by(reported, latest).alias("reported_listings"),
        F.count_distinct("id").alias("distinct_listings"),
    )
    return per_host.withColumn("difference", F.col("distinct_listings") - F.col("reported_listings"))


HOST_LISTING_COUNTS_SQL = """
select host_id, arg_max(calculated_host_listings_count, (file_time, file_name, id)) as reported_listings,
  count(distinct id) as distinct_listings,
  count(distinct id) - arg_max(calculated_host_listings_count, (file_time, file_name, id)) as difference
from raw_listings group by 1
"""
