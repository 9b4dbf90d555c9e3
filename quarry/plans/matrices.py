"""Matrix jobs over ``matrix_cells``: reshaping, splitting, stacking, statistics and text round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import matrices
from quarry.session import run_dir
from quarry.sources.tables import read_table


class RoundTripError(AssertionError):
    """Cells read back from a text form differ from the input."""


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "matrix_cells")


def matrix_transpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transpose every matrix."""
    return matrices.transpose(_cells(spark, tables_dir))


MATRIX_TRANSPOSE_SQL = "select matrix_id, col_idx as row_idx, row_idx as col_idx, value from matrix_cells"


def matrix_reshape(spark: SparkSession, tables_dir: str, cols: int = 2, report_dir: str | None = None) -> DataFrame:
    """Row-major reshape of every matrix to ``cols`` columns; matrices that do not fit are reported."""
    out, misfits = matrices.reshape(_cells(spark, tables_dir), cols)
    misfits.write.mode("errorifexists").parquet(report_dir or run_dir(spark, "matrix_reshape_misfits"))
    return out


MATRIX_RESHAPE_SQL = """
with s as (select matrix_id, max(col_idx) + 1 as c, count(*) as n from matrix_cells group by 1)
select matrix_id, (row_idx * c + col_idx) // 2 as row_idx, (row_idx * c + col_idx) % 2 as col_idx, value
from matrix_cells join s using (matrix_id) where n % 2 = 0
"""


def matrix_split(
    spark: SparkSession, tables_dir: str, sections: int = 2, axis: int = 0, report_dir: str | None = None
) -> DataFrame:
    """Split every matrix into equal parts along an axis; matrices the sections do not divide are reported."""
    parts, bad = matrices.split(_cells(spark, tables_dir), sections, axis)
    bad.write.mode("errorifexists").parquet(report_dir or run_dir(spark, "matrix_split_misfits"))
    return parts


MATRIX_SPLIT_SQL = """
with s as (select matrix_id, (max(row_idx) + 1) // 2 as size, (max(row_idx) + 1) % 2 as r from matrix_cells group by 1)
select matrix_id, row_idx // size as part, row_idx % size as row_idx, col_idx, value
from matrix_cells join s using (matrix_id) where r = 0
"""


def matrix_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack matrices of equal width in matrix_id order."""
    return matrices.concat_rows(_cells(spark, tables_dir))


MATRIX_CONCAT_SQL = """
with s as (select matrix_id, max(row_idx) + 1 as r, max(col_idx) + 1 as c from matrix_cells group by 1),
o as (select matrix_id, c, coalesce(sum(r) over (partition by c order by matrix_id
        rows between unbounded preceding and 1 preceding), 0) as off from s)
select c as width, matrix_id as source_matrix_id, row_idx + off as row_idx, col_idx, value
from matrix_cells join o using (matrix_id)
"""


def matrix_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum, mean and exact median over all cells of each matrix."""
    return matrices.totals(_cells(spark, tables_dir))


MATRIX_TOTALS_SQL = """
select matrix_id, count(*) as cell_count, sum(value) as total, avg(value) as mean, median(value) as median
from matrix_cells group by 1
"""


def matrix_axis_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum, mean and exact median per column (axis 0) and per row (axis 1)."""
    return matrices.axis_stats(_cells(spark, tables_dir))


MATRIX_AXIS_STATS_SQL = """
select matrix_id, 0::bigint as axis, col_idx as idx, count(*) as cell_count, sum(value) as total, avg(value) as mean,
  median(value) as median from matrix_cells group by 1, 3
union all
select matrix_id, 1::bigint, row_idx, count(*), sum(value), avg(value), median(value) from matrix_cells group by 1, 3
"""


def matrix_axis_std(spark: SparkSession, tables_dir: str, axis: int = 0, ddof: int = 0) -> DataFrame:
    """Standard deviation per column (default) or row, population by default."""
    return matrices.axis_std(_cells(spark, tables_dir), axis, ddof)


MATRIX_AXIS_STD_SQL = "select matrix_id, col_idx as idx, stddev_pop(value) as std from matrix_cells group by 1, 2"


def matrix_slice(
    spark: SparkSession, tables_dir: str, row_start: int = 1, row_end: int = 3, col_start: int = 0, col_end: int = 2
) -> DataFrame:
    """A half-open block of rows and columns of every matrix, renumbered from (0, 0)."""
    return matrices.slice_block(_cells(spark, tables_dir), row_start, row_end, col_start, col_end)


MATRIX_SLICE_SQL = """
select matrix_id, row_idx - 1 as row_idx, col_idx as col_idx, value from matrix_cells
where row_idx >= 1 and row_idx < 3 and col_idx >= 0 and col_idx < 2
"""


def matrix_scalar_arithmetic(spark: SparkSession, tables_dir: str, op: str = "multiply", scalar: float = 2.5) -> DataFrame:
    """Add a scalar to, or multiply by a scalar, every element."""
    return matrices.scalar_op(_cells(spark, tables_dir), op, scalar)


MATRIX_SCALAR_ARITHMETIC_SQL = "select matrix_id, row_idx, col_idx, value * 2.5 as value from matrix_cells"


def matrix_text_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every matrix as space- and comma-separated text, read both back and check them against the input."""
    cells = _cells(spark, tables_dir)
    root = out_dir or run_dir(spark, "matrix_text_roundtrip")
    forms = {}
    for name, sep in (("space", " "), ("comma", ",")):
        path = f"{root}/{name}"
        matrices.to_lines(cells, sep).write.mode("errorifexists").text(path)
        forms[name] = matrices.from_lines(spark.read.text(path), sep)
    for name, back in forms.items():
        extra = back.exceptAll(cells).limit(1).count()
        lost = cells.exceptAll(back).limit(1).count()
        if extra or lost:
            raise RoundTripError(f"{name}-separated form does not read back to the input")
    return forms["space"]


MATRIX_TEXT_ROUNDTRIP_SQL = "select * from matrix_cells"


def approx_matrix_medians(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of each matrix column at bounded rank error."""
    return matrices.approx_column_medians(_cells(spark, tables_dir), accuracy)
