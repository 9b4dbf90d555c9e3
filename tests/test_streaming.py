"""Stream runners: restarts, replays, re-sent files, ledger skips and restated imputed dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tests.listing_rows import at, row


def _ledger(spark, names):
    return spark.createDataFrame([(n,) for n in names], "file_name string")


def test_staged_load_reruns_append_each_batch_once(spark, scratch, sf001):
    from quarry.plans import listing_etl

    out = f"{scratch}/staged"
    first = listing_etl.staged_listing_load(spark, sf001, out_dir=out, run_at="2024-01-01 00:00:00").count()
    second = listing_etl.staged_listing_load(spark, sf001, out_dir=out, run_at="2024-01-02 00:00:00").count()
    assert first == second > 0
    log = spark.read.parquet(f"{out}/validation_log").collect()
    assert len(log) == 2
    staged_files = spark.read.parquet(f"{out}/staging").select("file_name", "batch_no").distinct()
    assert staged_files.count() == staged_files.select("batch_no").distinct().count()


def test_batch_load_in_two_scheduled_runs_equals_one(spark, scratch, sf001):
    import os

    from quarry.plans import listing_etl
    from quarry.sources.tables import read_table

    raw = read_table(spark, sf001, "raw_listings")
    cut = sorted(r.file_time for r in raw.select("file_time").distinct().collect())[20]
    early = f"{scratch}/early"
    os.makedirs(early)
    raw.filter(F.col("file_time") < cut).write.parquet(f"{early}/raw_listings.parquet")
    listing_etl.listing_batch_load(spark, early, out_dir=f"{scratch}/two")
    twice = listing_etl.listing_batch_load(spark, sf001, out_dir=f"{scratch}/two")
    once = listing_etl.listing_batch_load(spark, sf001, out_dir=f"{scratch}/one")
    assert twice.count() == once.count() > 0
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0
    again = listing_etl.listing_batch_load(spark, sf001, out_dir=f"{scratch}/one")
    assert again.count() == once.count()
