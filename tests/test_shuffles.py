"""Loads send listing rows between tasks no more often than their steps need."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import listing_etl, listing_history
from quarry.sources.tables import RAW_LISTINGS


@pytest.fixture()
def rows(spark):
    """Listing rows, made up for the tests, that no join may take for a small table by their size."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    at = dt.datetime(2024, 1, 1)
    values = [
        (i % 3, "a", 1, "b", "c", "d", 1.5, 2.5, "e", 10, 1, 1, "2024-01-01", 0.5, 1, 1, f"{i % 2}.csv", at) for i in range(8)
    ]
    yield spark.createDataFrame(values, RAW_LISTINGS)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count(df, node: str) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count(node)


def test_files_are_skipped_and_filled_where_their_rows_are(rows):
    ledger = rows.select("file_name").filter("file_name = '1.csv'")
    cleaned, _ = listing_etl.batch_load_runs(listing_etl.skip_handled_files(rows, ledger))
    assert count(cleaned, "SortMergeJoin") == 0
    assert cleaned.select("file_name").distinct().collect() == [("0.csv",)] and cleaned.count() == 4


def test_history_finds_the_counted_rows_in_one_shuffle(rows):
    counted = listing_history.counted_rows(rows)
    assert count(counted, "Exchange hashpartitioning") == 1
    assert counted.select("id", "arrived.file_name").orderBy("id").collect() == [(0, "1.csv"), (1, "1.csv"), (2, "1.csv")]


def test_a_first_history_is_read_as_it_was_written(rows, scratch):
    history = listing_history.update_history(rows, scratch)
    assert count(history, "Exchange") == 0 and history.count() == 3


def test_duplicates_are_told_apart_in_one_pass(rows):
    outcome = listing_etl.tolerant_outcome(rows)
    assert count(outcome, "SortMergeJoin") == 1
    found = outcome.groupBy("id").agg(F.count_if(F.col("status") == "loaded"), F.count("*")).orderBy("id").collect()
    assert found == [(0, 1, 3), (1, 1, 3), (2, 1, 2)]


def test_staged_files_are_judged_where_their_rows_are(rows):
    history, _ = listing_etl.staged_outcome(rows)
    assert count(history, "SortMergeJoin") == 0 and history.count() == 8


def test_refused_files_are_left_out_where_their_rows_are(rows):
    accepted, _ = listing_etl.per_file_outcome(rows)
    assert count(accepted, "SortMergeJoin") == 0 and accepted.count() == 8
