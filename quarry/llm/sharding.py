"""Contiguous shards of near-equal bytes from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import spare_name
from quarry.session import work_root


def contiguous_shards(rows: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, .. within the shard) to narrow ``rows``.

    Rows are range-partitioned by ``order`` and summed up per partition. The running sum of those totals, one
    row per partition, gives each partition its global start; a running sum inside each partition gives every
    row its own. A row belongs to the shard in which the middle of its bytes falls when the total is cut into
    equal parts, so shards hold consecutive rows and miss the equal share by at most one row at either end.

    Nulls sort first; rows that tie in all of ``order`` may swap slots; with fewer rows than shards some shards
    stay empty. The partitioned rows are checkpointed, because range bounds are sampled anew in each execution.
    """
    work_root(rows.sparkSession)
    parts = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = parts.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_first_byte"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first_row"),
        F.sum("_bytes").over(Window.partitionBy(F.lit(0))).alias("_total"),
    )
    inside = Window.partitionBy("_part").orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        parts.withColumn("_upto", F.sum(size).over(running))
        .withColumn("_nth", F.row_number().over(inside))
        .join(F.broadcast(starts), "_part")  # one row per partition
        .withColumn("_row", F.col("_first_row") + F.col("_nth") - 1)
        # twice the middle of the row's bytes, against twice the total: whole numbers throughout
        .withColumn("_middle", 2 * (F.col("_first_byte") + F.col("_upto")) - F.col(size))
        .withColumn("shard", F.least(F.lit(shards - 1), F.expr(f"_middle * {shards} div greatest(1, 2 * _total)")).cast("int"))
    )
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_shard_row"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row per shard
        *[F.col(c) for c in rows.columns], "shard", (F.col("_row") - F.col("_shard_row")).alias("slot")
    )


def stored_bytes(text: Column, overhead: int = 8) -> Column:
    """UTF-8 bytes of a text plus a fixed overhead per record; null texts have no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long")


def shard_documents(docs: DataFrame, shards: int = 24, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, size, text_crc32, shard, slot`` for every document, in order of key. A null text counts as empty."""
    rows = docs.select(
        F.col(key), stored_bytes(F.col(text)).alias("size"), F.coalesce(F.crc32(F.col(text)), F.lit(0)).alias("text_crc32")
    )
    return contiguous_shards(rows, [key, "text_crc32", "size"], "size", shards)


def with_shards(docs: DataFrame, shards: int = 24, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, which replace columns of these names.

    Rows are placed by key and size alone, so texts are moved only once, to their places. Rows that share a key are told
    apart by their texts' checksums; the n-th of them takes the key's n-th place.
    """
    docs = docs.drop("shard", "slot")
    crc, nth = spare_name(docs, "crc"), spare_name(docs, "nth")
    numbered = docs.withColumn(crc, F.coalesce(F.crc32(text), F.lit(0))).withColumn(nth, F.row_number().over(Window.partitionBy(key).orderBy(crc)))
    among = Window.partitionBy(key).orderBy("text_crc32", "shard", "slot")
    places = shard_documents(docs, shards, key, text).select(F.col(key).alias("key"), F.row_number().over(among).alias("nth"), "shard", "slot")
    joined = numbered.alias("d").join(places.alias("p"), F.col(f"d.{key}").eqNullSafe(F.col("p.key")) & (F.col(f"d.{nth}") == F.col("p.nth")))
    return joined.select(*[F.col(f"d.{c}") for c in docs.columns], "p.shard", "p.slot")
