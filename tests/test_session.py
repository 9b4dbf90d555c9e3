"""Session sizing and clustered writes."""

import glob

import pyarrow.parquet as pq

from quarry.session import scaled_conf
from quarry.sources import files


def test_scaled_conf_grows_with_input():
    small = scaled_conf(10 * 1024**2, total_cores=8)
    big = scaled_conf(100 * 1024**4, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.coalescePartitions.parallelismFirst"] == "false"


def test_clustered_write_spreads_a_dominant_key(spark, scratch):
    # most rows belong to one area; range partitioning on area plus row columns splits it over several files
    rows = [("Hot", i, f"n{i}") for i in range(3000)] + [("Cold", i, f"c{i}") for i in range(50)]
    df = spark.createDataFrame(rows, "neighbourhood_group string, id bigint, name string")
    # adaptive execution would merge partitions this small into one file; large data is not merged
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        files.write_clustered(df, f"{scratch}/out", ["neighbourhood_group"])
    finally:
        spark.conf.set(key, before)
    parts = sorted(glob.glob(f"{scratch}/out/part-*.parquet"))
    areas = [pq.read_table(p).column("neighbourhood_group").to_pylist() for p in parts]
    assert sum(len(a) for a in areas) == 3050
    assert sum(1 for a in areas if "Hot" in a) > 1
    assert all(a == sorted(a) for a in areas)
