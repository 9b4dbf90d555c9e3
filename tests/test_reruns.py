"""Jobs that are run again on the folder an earlier run left, and ordinary listing files."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from quarry.operators import changes
from quarry.plans import bookstore, listing_etl
from quarry.sources import files
from quarry.sources.tables import LISTING_COLUMNS, RAW_LISTINGS, read_table
from tests.listing_rows import at, row


@pytest.mark.parametrize("factor", ["1.05", "1.01", "1.10", "1.00", "0.90"])
def test_any_number_of_raises_matches_step_by_step_rounding(spark, factor):
    cases = [(p, n) for p in ("10.00", "0.49", "0.50", "0.05", "99999999.99", "-3.33") for n in (0, 1, 299, 400, 5000)]
    rows = spark.createDataFrame([(Decimal(p), n) for p, n in cases], "price decimal(10,2), n long")
    got = rows.select("price", "n", changes.compound_raises(F.col("price"), F.col("n"), factor).alias("new")).collect()
    for r in got:
        price = r.price
        for _ in range(r.n):
            price = (price * Decimal(factor)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(price) > Decimal(changes.PRICE_CAP):
                price = None
                break
        assert r.new == price, r


def test_second_run_skips_the_files_of_the_first(spark, sf001, scratch):
    first = listing_etl.skip_processed_files(spark, sf001, f"{scratch}/ledger")
    again = listing_etl.skip_processed_files(spark, sf001, f"{scratch}/ledger")
    assert first.count() > 0 == again.count()
    names = spark.read.parquet(f"{scratch}/ledger")
    assert names.count() == names.distinct().count() == first.select("file_name").distinct().count()


def test_second_read_starts_from_the_stored_offset(spark, sf001, scratch):
    everything = read_table(spark, sf001, "raw_listings").filter("file_time > timestamp_ntz '2024-01-01'").count()
    assert listing_etl.changes_since_offset(spark, sf001, offset_dir=f"{scratch}/offset").count() == everything
    assert listing_etl.changes_since_offset(spark, sf001, offset_dir=f"{scratch}/offset").count() == 0


def test_archiving_again_archives_only_what_is_left(spark, sf001, scratch):
    first = bookstore.archive_old_sales(spark, sf001, "2018-01-01", scratch)
    live = first.filter("not archived").count()
    again = bookstore.archive_old_sales(spark, sf001, "2018-01-01", scratch)
    assert again.count() == live and again.filter("archived").count() == 0
    later = bookstore.archive_old_sales(spark, sf001, "2020-01-01", scratch)
    assert later.count() == live and later.filter("archived").count() > 0


@pytest.mark.parametrize("job", [listing_etl.listing_batch_load, listing_etl.staged_listing_load])
def test_a_load_stopped_before_its_last_write_is_done_again(spark, sf001, scratch, monkeypatch, job):
    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(listing_etl.files, "write_report", stop)
        job(spark, sf001, out_dir=f"{scratch}/stopped")
    again, clean = job(spark, sf001, out_dir=f"{scratch}/stopped"), job(spark, sf001, out_dir=f"{scratch}/clean")
    assert again.count() == clean.count() > 0
    assert again.exceptAll(clean).isEmpty() and clean.exceptAll(again).isEmpty()


def test_only_failed_batches_stay_in_staging(spark, sf001, scratch):
    for _ in range(2):
        listing_etl.staged_listing_load(spark, sf001, out_dir=scratch)
    batches = spark.read.parquet(f"{scratch}/files")
    last = spark.read.parquet(f"{scratch}/staging").selectExpr("max(batch_id)").first()[0]
    staged = spark.read.parquet(f"{scratch}/staging").filter(F.col("batch_id") == (last or 0))
    failed = {r.file_name for r in batches.filter("not loaded").collect()}
    assert {r.file_name for r in staged.select("file_name").distinct().collect()} == failed


def test_staged_rows_are_read_once(spark, scratch, monkeypatch):
    values = [tuple(row(i, name, at(day), last=last).values()) for i, (name, day, last) in enumerate(
        # an unreadable date, made up for the test, and rows without a file name or time, which belong to no batch
        [("a.csv", 1, "2020-05-01"), ("a.csv", 1, "2020-05-01"), ("b.csv", 2, "05/2020"), (None, 3, None), ("c.csv", 4, None)])]
    values[4] = (*values[4][:-1], None)
    rows, seen = spark.createDataFrame(values, RAW_LISTINGS), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(listing_etl, "_raw", lambda *_: rows.mapInArrow(counted, RAW_LISTINGS))
    for _ in range(2):
        history = listing_etl.staged_listing_load(spark, "", out_dir=scratch)
        assert sorted((r.id, r.file_name) for r in history.collect()) == [(0, "a.csv"), (1, "a.csv")]
    staged = spark.read.parquet(f"{scratch}/staging").select("id", "batch_no", "batch_id").collect()
    assert sorted(staged) == [(2, 3, 0), (2, 3, 1)]
    assert seen.value == 2 * len(values)


def test_each_kind_of_bad_file_has_its_own_error(spark, scratch):
    columns = [c.split()[0] for c in LISTING_COLUMNS.split(", ")]
    header = ",".join(columns) + "\n"
    good = "1,Loft,2,Host,Area,Quay,1.5,2.5,Private room,{},1,1,2020-01-01,0.5,1,100\n"  # made up for the test
    with open(f"{scratch}/good.csv", "w") as out:
        out.write(header + good.format(120))
    with open(f"{scratch}/bad.csv", "w") as out:
        out.write(header + good.format("n/a"))
    assert listing_etl.load_listing_files(spark, f"{scratch}/good.csv", f"{scratch}/out").count() == 1
    with pytest.raises(files.UnparsableInputError):
        listing_etl.load_listing_files(spark, f"{scratch}/bad.csv", f"{scratch}/out")
    with pytest.raises(files.MissingInputError):
        listing_etl.load_listing_files(spark, f"{scratch}/none.csv", f"{scratch}/out")
