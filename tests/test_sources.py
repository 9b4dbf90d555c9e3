"""File and database sources: lossless CSV round trips, distinct read errors, JDBC append and read-back."""

import datetime as dt
import gzip
import os

import pytest

from quarry.sources import files
from quarry.sources.tables import RAW_LISTINGS


def test_csv_roundtrip_keeps_awkward_text(spark, scratch):
    # made-up listing text with commas, quotes, line breaks, outer blanks, non-Latin letters, NaN and microseconds
    names = ['  padded  ', 'comma, "quoted"', "two\nlines", "Straße 東京 Ωmega", "NA", "#hash", "\ttab"]
    rows = [
        (i, n, i, None, "Area", "Hood", 47.123456789, -0.1, "Shared room", 5, None, 1, "2019-02-30",
         float("nan") if i == 0 else 0.29, 1, 365, "file:/landing/x.csv", dt.datetime(2023, 5, 1, 1, 2, 3, 456789))
        for i, n in enumerate(names)
    ]
    df = spark.createDataFrame(rows, RAW_LISTINGS)
    files.write_csv(df, f"{scratch}/csv")
    back = files.read_csv(spark, f"{scratch}/csv", RAW_LISTINGS)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_large_export_is_split_into_files_of_bounded_size(spark, scratch):
    files.write_csv(spark.range(files.CSV_FILE_ROWS + 1).coalesce(1), f"{scratch}/large")
    back = files.read_csv(spark, f"{scratch}/large", "id bigint")
    per_file = back.groupBy("_metadata.file_path").count().collect()
    assert sorted(r["count"] for r in per_file) == [1, files.CSV_FILE_ROWS]


def test_header_only_file_gives_no_rows(spark, scratch):
    os.makedirs(f"{scratch}/h")
    with open(f"{scratch}/h/empty.csv", "w") as fh:
        fh.write(",".join(c.split(" ")[0] for c in RAW_LISTINGS.split(", ")) + "\n")
    assert files.read_csv(spark, f"{scratch}/h", RAW_LISTINGS).count() == 0


def test_checked_reader_raises_distinct_errors(spark, scratch):
    with pytest.raises(files.MissingInputError):
        files.read_csv_checked(spark, f"{scratch}/nothing-here.csv", "a bigint, b string")
    # made-up lines; the second does not fit the declared bigint column
    with open(f"{scratch}/bad.csv", "w") as fh:
        fh.write("a,b\n1,x\nnot-a-number,y\n")
    with pytest.raises(files.UnparsableInputError):
        files.read_csv_checked(spark, f"{scratch}/bad.csv", "a bigint, b string")
    # a deliberately corrupted gzip file, made up for the test
    with open(f"{scratch}/broken.csv.gz", "wb") as fh:
        fh.write(b"\x1f\x8b\x08\x00 definitely not gzip data")
    with pytest.raises(files.UnreadableInputError):
        files.read_csv_checked(spark, f"{scratch}/broken.csv.gz", "a bigint, b string")
    with open(f"{scratch}/good.csv", "w") as fh:
        fh.write("a,b\n1,x\n2,\n")
    assert files.read_csv_checked(spark, f"{scratch}/good.csv", "a bigint, b string").count() == 2
