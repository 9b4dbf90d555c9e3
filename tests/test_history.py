"""Listing histories: late files are spliced in, reruns add nothing, and a stopped run leaves the history whole."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import listing_history
from quarry.sources.tables import RAW_LISTINGS, read_table
from tests.listing_rows import at, row


def rows(spark, *listed):
    return spark.createDataFrame([tuple(r.values()) for r in listed], RAW_LISTINGS)


def name(day, k=0):
    return f"file:/landing/2023/01/{day:02d}/part-{k}.csv"


def dated(history):
    return sorted((r.id, r.version, r.price, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect())


def test_a_late_file_splits_a_version(spark, scratch):
    first = rows(spark, row(1, name(1), at(1)), row(1, name(5), at(5)), row(1, name(9), at(9), price=200), row(2, name(1), at(1), rate=float("nan")),
                 row(2, name(5), at(5), rate=float("nan")))
    assert dated(listing_history.update_history(first, scratch)) == [(1, 1, 120, 1, 9), (1, 2, 200, 9, None), (2, 1, 120, 1, None)]
    # day 3 had another price, which holds until day 5; and a later file corrects day 9
    late = rows(spark, row(1, name(3), at(20), price=90), row(1, name(9, 1), at(21), price=120))
    want = [(1, 1, 120, 1, 3), (1, 2, 90, 3, 5), (1, 3, 120, 5, None), (2, 1, 120, 1, None)]
    assert dated(listing_history.update_history(late, scratch)) == want
    assert dated(listing_history.update_history(first.unionByName(late), scratch)) == want
    on = listing_history.listings_on(listing_history.read_history(spark, scratch), "2023-01-04")
    assert sorted((r.id, r.price) for r in on.collect()) == [(1, 90), (2, 120)]


def test_undated_names_count_for_the_day_they_arrive(spark, scratch):
    found = listing_history.update_history(rows(spark, row(1, "x.csv", at(4)), row(1, "file:/2023/02/30/x.csv", at(6), price=1)), scratch)
    assert [(r.valid_from, r.valid_to) for r in found.orderBy("version").collect()] == [(dt.date(2023, 1, 4), dt.date(2023, 1, 6)), (dt.date(2023, 1, 6), None)]


def test_a_file_that_comes_again_corrects_its_day(spark, scratch):
    listing_history.update_history(rows(spark, row(1, name(1), at(1), price=50), row(1, name(2), at(2), price=60)), scratch)
    # of rows from one file the smallest counts, whichever delivery held it
    again = rows(spark, row(1, name(1), at(1), price=40), row(1, name(2), at(2), price=70))
    assert dated(listing_history.update_history(again, scratch)) == [(1, 1, 40, 1, 2), (1, 2, 60, 2, None)]
    assert dated(listing_history.update_history(again, scratch)) == [(1, 1, 40, 1, 2), (1, 2, 60, 2, None)]


def test_rows_without_an_id_have_no_history(spark, scratch):
    for day in (1, 2):
        found = listing_history.update_history(rows(spark, row(None, name(day), at(day)), row(day, name(day), at(day))), scratch)
    assert dated(found) == [(1, 1, 120, 1, None), (2, 1, 120, 2, None)]


def test_history_in_parts_equals_one_built_anew(spark, scratch, sf001):
    raw = read_table(spark, sf001, "raw_listings")
    part = F.pmod(F.xxhash64("file_name"), 3)
    for k in (2, 0, 1):
        found = listing_history.update_history(raw.filter(part == k), f"{scratch}/parts")
    anew = listing_history.update_history(raw, f"{scratch}/anew")
    assert found.exceptAll(anew).isEmpty() and anew.exceptAll(found).isEmpty()


def test_a_stopped_run_changes_nothing_and_is_replaced(spark, scratch, monkeypatch):
    first, more = rows(spark, row(1, name(1), at(1))), rows(spark, row(1, name(2), at(2), price=5))
    listing_history.update_history(first, scratch)

    def stop(*args, **more):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(listing_history.files, "write_report", stop)
        listing_history.update_history(more, scratch)
    assert dated(listing_history.read_history(spark, scratch)) == [(1, 1, 120, 1, None)]
    assert dated(listing_history.update_history(more, scratch)) == [(1, 1, 120, 1, 2), (1, 2, 5, 2, None)]
