"""Dense matrices stored as cell tables ``(matrix_id, row_idx, col_idx, value)``.

Every operator works on cells with column arithmetic, grouped aggregates and small per-matrix shape tables;
no matrix is collected to the driver. Indexes start at 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import join_null_safe
from quarry.session import work_root

CELL_KEYS = ["matrix_id", "row_idx", "col_idx"]


def matrix_range(spark, rows: int, cols: int, start: float = 0.0, step: float = 1.0, matrix_id: int = 0) -> DataFrame:
    """A ``rows x cols`` matrix filled by row with ``start, start + step, ...`` (``step = 0`` gives a constant)."""
    k = F.col("id")
    return spark.range(rows * cols).select(
        F.lit(matrix_id).cast("bigint").alias("matrix_id"),
        (k / cols).cast("bigint").alias("row_idx"),
        (k % cols).alias("col_idx"),
        (F.lit(float(start)) + k.cast("double") * F.lit(float(step))).alias("value"),
    )


def shapes(cells: DataFrame) -> DataFrame:
    """Rows, columns and cell count per matrix (one small aggregate)."""
    return cells.groupBy("matrix_id").agg(
        (F.max("row_idx") + 1).alias("n_rows"), (F.max("col_idx") + 1).alias("n_cols"), F.count(F.lit(1)).alias("n_cells")
    )


def transpose(cells: DataFrame) -> DataFrame:
    return cells.select("matrix_id", F.col("col_idx").alias("row_idx"), F.col("row_idx").alias("col_idx"), "value")


def reshape(cells: DataFrame, cols: int) -> tuple[DataFrame, DataFrame]:
    """Row-major reshape to ``cols`` columns. Returns (reshaped cells, matrices whose size does not fit)."""
    shp = shapes(cells)
    fits = shp.filter(F.col("n_cells") % cols == 0)
    misfits = shp.filter(F.col("n_cells") % cols != 0)
    flat = cells.join(fits.select("matrix_id", "n_cols"), on="matrix_id", how="inner").withColumn(
        "_p", F.col("row_idx") * F.col("n_cols") + F.col("col_idx")
    )
    out = flat.select(
        "matrix_id", F.floor(F.col("_p") / cols).cast("bigint").alias("row_idx"), (F.col("_p") % cols).alias("col_idx"), "value"
    )
    return out, misfits


def split(cells: DataFrame, sections: int, axis: int = 0) -> tuple[DataFrame, DataFrame]:
    """Split into ``sections`` equal parts along rows (axis 0) or columns (axis 1), renumbering within a part.

    Returns (parts, matrices whose axis length the sections do not divide).
    """
    idx = "row_idx" if axis == 0 else "col_idx"
    length = "n_rows" if axis == 0 else "n_cols"
    shp = shapes(cells)
    ok = shp.filter(F.col(length) % sections == 0).select("matrix_id", (F.col(length) / sections).cast("bigint").alias("_size"))
    bad = shp.filter(F.col(length) % sections != 0)
    parts = cells.join(ok, on="matrix_id", how="inner").select(
        "matrix_id",
        F.floor(F.col(idx) / F.col("_size")).cast("bigint").alias("part"),
        *[
            ((F.col(c) % F.col("_size")) if c == idx else F.col(c)).alias(c)
            for c in ("row_idx", "col_idx")
        ],
        "value",
    )
    return parts, bad


def concat_rows(cells: DataFrame) -> DataFrame:
    """Stack matrices of equal width in ``matrix_id`` order; each cell's row is offset by the rows before it.

    Offsets come from a window over the per-matrix shape table (one row per matrix), joined back to the cells.
    """
    shp = shapes(cells)
    w = Window.partitionBy("n_cols").orderBy("matrix_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shp.select("matrix_id", "n_cols", F.coalesce(F.sum("n_rows").over(w), F.lit(0)).alias("_offset"))
    return cells.join(offsets, on="matrix_id", how="inner").select(
        F.col("n_cols").alias("width"),
        F.col("matrix_id").alias("source_matrix_id"),
        (F.col("row_idx") + F.col("_offset")).alias("row_idx"),
        "col_idx",
        "value",
    )


def slice_block(cells: DataFrame, row_start: int, row_end: int, col_start: int, col_end: int) -> DataFrame:
    """Cells in the half-open block, renumbered from (0, 0)."""
    inside = (
        (F.col("row_idx") >= row_start) & (F.col("row_idx") < row_end) & (F.col("col_idx") >= col_start) & (F.col("col_idx") < col_end)
    )
    return cells.filter(inside).select(
        "matrix_id", (F.col("row_idx") - row_start).alias("row_idx"), (F.col("col_idx") - col_start).alias("col_idx"), "value"
    )


def scalar_op(cells: DataFrame, op: str, scalar: float) -> DataFrame:
    if op == "add":
        value = F.col("value") + F.lit(float(scalar))
    elif op == "multiply":
        value = F.col("value") * F.lit(float(scalar))
    else:
        raise ValueError(f"unknown op {op!r}")
    return cells.withColumn("value", value)


def medians(cells: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, median``: the exact median of each group's values, without gathering a group in one task.

    Distinct values with their counts are cut into slices in order of value. Counts per slice tell which slices hold
    the middle, and only those are ranked.
    """
    work_root(cells.sparkSession)
    counts = cells.filter("value is not null").groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_n"))
    # slices are sampled anew per execution, so they are stored once for both uses
    placed = counts.repartitionByRange(*keys, "value").withColumn("_slice", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*keys)
    slices = placed.groupBy(*keys, "_slice").agg(F.sum("_n").alias("_in"))
    slices = slices.withColumns({"_upto": F.sum("_in").over(group.orderBy("_slice")), "_all": F.sum("_in").over(group)})
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    slices = slices.filter((F.col("_upto") >= low) & (F.col("_upto") - F.col("_in") < high))
    within = F.sum("_n").over(Window.partitionBy(*keys, "_slice").orderBy("value"))
    ranked = join_null_safe(placed, slices, [*keys, "_slice"], how="inner").withColumn("_end", F.col("_upto") - F.col("_in") + within)
    at = [F.max(F.when((F.col("_end") - F.col("_n") < rank) & (F.col("_end") >= rank), F.col("value"))) for rank in (low, high)]
    return ranked.groupBy(*keys).agg((at[0] / 2 + at[1] / 2).alias("median"))


def _stats(cells: DataFrame, keys: list[str]) -> DataFrame:
    sums = cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("cell_count"), F.sum("value").alias("total"), F.avg("value").alias("mean"))
    return join_null_safe(sums, medians(cells, keys), keys, how="left").select(*keys, "cell_count", "total", "mean", "median")


def totals(cells: DataFrame) -> DataFrame:
    """Count, sum, mean and exact median over all cells of each matrix."""
    return _stats(cells, ["matrix_id"])


def axis_stats(cells: DataFrame) -> DataFrame:
    """Per column (axis 0) and per row (axis 1) statistics in one pass: each cell is emitted for both axes."""
    both = cells.select(
        "matrix_id",
        "value",
        F.explode(
            F.array(
                F.struct(F.lit(0).cast("bigint").alias("axis"), F.col("col_idx").alias("idx")),
                F.struct(F.lit(1).cast("bigint").alias("axis"), F.col("row_idx").alias("idx")),
            )
        ).alias("_a"),
    ).select("matrix_id", "_a.axis", "_a.idx", "value")
    return _stats(both, ["matrix_id", "axis", "idx"])


def axis_std(cells: DataFrame, axis: int = 0, ddof: int = 0) -> DataFrame:
    """Standard deviation per column (axis 0) or row (axis 1) with ``ddof`` delta degrees of freedom."""
    idx = "col_idx" if axis == 0 else "row_idx"
    g = cells.groupBy("matrix_id", F.col(idx).alias("idx")).agg(
        F.var_pop("value").alias("_var"), F.count(F.lit(1)).alias("_n")
    )
    denom = F.col("_n") - F.lit(ddof)
    return g.select("matrix_id", "idx", F.when(denom > 0, F.sqrt(F.col("_var") * F.col("_n") / denom)).alias("std"))


def approx_column_medians(cells: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median per column at rank error about 1/accuracy, in bounded memory per column."""
    return cells.groupBy("matrix_id", "col_idx").agg(
        F.count(F.lit(1)).alias("cell_count"), F.percentile_approx("value", 0.5, accuracy).alias("median")
    )


def to_lines(cells: DataFrame, sep: str) -> DataFrame:
    """One text line per matrix row: ``matrix_id<sep>row_idx<sep>v0<sep>v1...`` in column order.

    Doubles are written with their shortest round-trip text, so they read back to the same value.
    """
    rows = cells.groupBy("matrix_id", "row_idx").agg(F.array_sort(F.collect_list(F.struct("col_idx", "value"))).alias("_cells"))
    values = F.array_join(F.transform("_cells", lambda c: c["value"].cast("string")), sep)
    return rows.select(F.concat_ws(sep, F.col("matrix_id").cast("string"), F.col("row_idx").cast("string"), values).alias("value"))


def from_lines(lines: DataFrame, sep: str) -> DataFrame:
    """Parse lines written by :func:`to_lines` back into cells."""
    parts = lines.select(F.split("value", sep).alias("_f"))
    return parts.select(
        F.col("_f")[0].cast("bigint").alias("matrix_id"),
        F.col("_f")[1].cast("bigint").alias("row_idx"),
        F.posexplode(F.slice("_f", 3, F.size("_f") - 2)).alias("col_idx", "_v"),
    ).select("matrix_id", "row_idx", F.col("col_idx").cast("bigint").alias("col_idx"), F.col("_v").cast("double").alias("value"))
