"""Row filters. A predicate that evaluates to NULL never keeps a row unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import dates


def filter_equals(df: DataFrame, selections: dict) -> DataFrame:
    cond = F.lit(True)
    for col, value in selections.items():
        cond = cond & (F.col(col) == F.lit(value))
    return df.filter(cond)


def split_by_predicate(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Rows where ``cond`` is true, and all the others (NULL included): the two sizes sum to the input."""
    yes = F.coalesce(cond, F.lit(False))
    return df.filter(yes), df.filter(~yes)


def label_by_predicate(df: DataFrame, cond: Column, col: str, yes: str, no: str) -> DataFrame:
    """The one-pass form of :func:`split_by_predicate`: a label column instead of two frames."""
    return df.withColumn(col, F.when(F.coalesce(cond, F.lit(False)), F.lit(yes)).otherwise(F.lit(no)))


def filter_date_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Both days included in full, fractions of a second in the last day too."""
    lo, hi = dates.day_bounds(start, end)
    return df.filter((F.col(col) >= lo) & (F.col(col) < hi))


def mask_rows(df: DataFrame, cond: Column, flag: str = "masked") -> DataFrame:
    """Hide rows where ``cond`` holds: every column becomes NULL and ``flag`` is true; the row count is unchanged."""
    masked = F.coalesce(cond, F.lit(False))
    return df.select(*[F.when(~masked, F.col(c)).alias(c) for c in df.columns], masked.alias(flag))
