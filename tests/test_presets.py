"""Each pair of listing cleaning presets gives a different result on rows built to tell them apart."""

import datetime as dt
import itertools

import pytest

from quarry.operators import cleaning
from quarry.sources.tables import RAW_LISTINGS
from tests.listing_rows import at, row

ROWS = [
    # file a: the earliest date sits on a zero-price row, the next on a row without coordinates
    row(1, "a.csv", at(1), price=0, last="2010-01-01"),
    row(2, "a.csv", at(1), lat=None, last="2011-01-01", host=2),
    row(3, "a.csv", at(1), last="2015-06-01", host=3),
    row(4, "a.csv", at(1), last=None, host=4, avail=None),
    # file b: a different minimum, a NULL price and an unreadable date
    row(5, "b.csv", at(2), last="2013-03-03", host=5),
    row(6, "b.csv", at(2), last=None, host=6),
    row(7, "b.csv", at(2), price=None, last="2014-04-04", host=7),
    row(8, "b.csv", at(2), last="2019-02-30", host=8, rate=float("nan")),
    # file c: every date missing
    row(9, "c.csv", at(3), last=None, host=9),
]


def _result(spark, preset):
    df = spark.createDataFrame([tuple(r.values()) for r in ROWS], RAW_LISTINGS)
    out = cleaning.clean_listings(df, cleaning.PRESETS[preset])
    date_col = cleaning.PRESETS[preset].date_column
    return sorted((r.id, r[date_col], r.availability_365, r.reviews_per_month) for r in out.collect())


def test_presets_differ_pairwise(spark):
    results = {p: _result(spark, p) for p in cleaning.PRESETS}
    for a, b in itertools.combinations(results, 2):
        assert results[a] != results[b], (a, b)


@pytest.mark.parametrize(
    "preset,expected_dates",
    [
        ("batch", {3: "2015-06-01", 4: "2011-01-01", 5: "2013-03-03", 6: "2013-03-03", 8: "2013-03-03", 9: None}),
        ("per_file", {3: "2015-06-01", 4: "2015-06-01", 5: "2013-03-03", 6: "2013-03-03", 8: "2013-03-03", 9: None}),
        ("layered", {3: "2015-06-01", 4: "2013-03-03", 5: "2013-03-03", 6: "2013-03-03", 8: "2013-03-03", 9: "2013-03-03"}),
        ("expectations", {3: "2015-06-01", 4: "2010-01-01", 5: "2013-03-03", 6: "2010-01-01", 8: "2010-01-01", 9: "2010-01-01"}),
        ("incremental", {3: "2015-06-01", 4: "1970-01-01", 5: "2013-03-03", 6: "1970-01-01", 8: "1970-01-01", 9: "1970-01-01"}),
        ("stream", {3: "2015-06-01", 4: None, 5: "2013-03-03", 6: None, 8: None, 9: None}),
    ],
)
def test_preset_dates(spark, preset, expected_dates):
    got = {i: d for i, d, _, _ in _result(spark, preset)}
    assert {i: (d.isoformat() if d else None) for i, d in got.items()} == expected_dates


def test_staged_keeps_null_price_and_incremental_fills_availability(spark):
    staged = {i for i, *_ in _result(spark, "staged")}
    assert 7 in staged and 1 not in staged and 2 not in staged
    incremental = {i: a for i, _, a, _ in _result(spark, "incremental")}
    assert incremental[4] == 0
    assert all(rate == 0.0 for i, _, _, rate in _result(spark, "layered") if i == 8)
    assert dt.date(1970, 1, 1) == {i: d for i, d, _, _ in _result(spark, "staged")}[6]
