"""Ranks, running values and rolling means that stay balanced when one partition key holds much of the data.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. The operators here instead work on a
small per-key summary (distinct values, per-file minima, per-slice boundaries) and join it back, or range-
partition the rows so that a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import join_null_safe


def rank_within(
    df: DataFrame, keys: Sequence[str], col: str, out: str, descending: bool = True, nulls_first: bool = True
) -> DataFrame:
    """SQL ``rank()`` of ``col`` within ``keys``: ties share a rank and leave a gap.

    Computed from the distinct ``(keys, col)`` counts: a value's rank is one plus the number of rows ordered
    before it. The window runs over distinct values only, and the result is joined back on the value.
    """
    counts = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    if descending:
        order = F.col(col).desc_nulls_first() if nulls_first else F.col(col).desc_nulls_last()
    else:
        order = F.col(col).asc_nulls_first() if nulls_first else F.col(col).asc_nulls_last()
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn(out, (F.lit(1) + F.coalesce(F.sum("_n").over(before), F.lit(0))).cast("bigint")).drop("_n")
    return join_null_safe(df, ranks, [*keys, col])


def rank_overall(df: DataFrame, col: str, out: str, descending: bool = True) -> DataFrame:
    """``rank()`` over a whole frame that is already aggregated (bounded size); NULL gets no rank."""
    order = F.col(col).desc() if descending else F.col(col).asc()
    w = Window.orderBy(F.col(col).isNull(), order)
    return df.withColumn(out, F.when(F.col(col).isNotNull(), F.rank().over(w)).cast("bigint"))


def ordered_lag(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, out: str, slices: int | None = None):
    """The previous row's ``col`` within ``keys`` in ``order`` (NULL for the first row of a key).

    Rows are range-partitioned on ``keys + order`` so that a hot key spans many slices. Inside a slice the lag
    is a window over ``(keys, slice)``; the first row of each slice takes the last value of the key's previous
    slice from a per-slice summary (one row per key and slice). The tagged rows are checkpointed to the shared
    checkpoint folder first: range bounds are sampled per execution, so both branches must read one
    materialised copy for their slice numbers to agree, and the copy also cuts the lineage.
    """
    from quarry.session import work_root

    work_root(df.sparkSession)
    sort_cols = [*keys, *order]
    spread = df.repartitionByRange(slices, *sort_cols) if slices else df.repartitionByRange(*sort_cols)
    tagged = spread.sortWithinPartitions(*sort_cols).withColumns(
        {"_slice": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}
    ).checkpoint(eager=True)
    in_slice = Window.partitionBy(*keys, "_slice").orderBy("_pos")
    rows = tagged.withColumn(out, F.lag(col).over(in_slice)).withColumn("_first", F.row_number().over(in_slice) == 1)
    summary = tagged.groupBy(*keys, "_slice").agg(F.max_by(F.col(col), F.col("_pos")).alias("_last"))
    prev = summary.withColumn("_prev_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_slice"))).drop(
        "_last"
    )
    joined = join_null_safe(rows, prev, [*keys, "_slice"])
    filled = F.when(F.col("_first"), F.col("_prev_last")).otherwise(F.col(out))
    return joined.select(*[F.col(c) for c in df.columns], filled.alias(out))


def ordered_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """The place of every row within ``keys`` in ``order``, from 1. A hot key spans many slices, as in :func:`ordered_lag`:
    rows are numbered inside their slice, and the rows of the key's earlier slices are added."""
    from quarry.session import work_root

    work_root(df.sparkSession)
    sort_cols = [*keys, *order]
    tagged = df.repartitionByRange(*sort_cols).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    rows = tagged.withColumn("_nth", F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order)))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = tagged.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    joined = join_null_safe(rows, counts, [*keys, "_slice"])
    return joined.select(*[F.col(c) for c in df.columns], (F.col("_before") + F.col("_nth")).cast("bigint").alias(out))


def rolling_mean(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, out: str) -> DataFrame:
    """Mean of the current and previous row per key; NULL for a key's first row or when either is NULL."""
    lagged = ordered_lag(df, keys, order, col, "_prev")
    return lagged.withColumn(out, (F.col(col) + F.col("_prev")) / F.lit(2.0)).drop("_prev")


def running_min_by_arrival(
    df: DataFrame, keys: Sequence[str], arrival: Sequence[str], col: str, out: str
) -> DataFrame:
    """Per key, the minimum of ``col`` over rows of this arrival unit (a file) and every earlier one.

    The running minimum is taken over the per-(key, file) minima, one row per file, and joined back.
    """
    per_file = df.groupBy(*keys, *arrival).agg(F.min(col).alias("_file_min"))
    w = Window.partitionBy(*keys).orderBy(*arrival).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_file.withColumn(out, F.min("_file_min").over(w)).drop("_file_min")
    return join_null_safe(df, running, [*keys, *arrival])


def with_group_totals(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Put group aggregates on every row: aggregate once, then join the per-group table back.

    Adaptive execution broadcasts the group table when it is small and splits skewed join partitions otherwise.
    Rows with a NULL key get NULL figures.
    """
    totals = df.filter(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(*aggs)
    return join_null_safe(df, totals, keys)
