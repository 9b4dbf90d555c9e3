"""Pivots and long form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_fixed(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    values: dict[str, str],
    measures: dict[str, object],
    fill=None,
) -> DataFrame:
    """Spread ``column`` into one output column per listed value.

    ``values`` maps each pivot value to its output name stem and ``measures`` maps a suffix to an aggregate
    factory taking the value column expression. The values are given explicitly, so there is no discovery job
    and the pivot is a single conditional aggregate. Unlisted values are ignored.
    """
    aggs = []
    for value, stem in values.items():
        hit = F.col(column) == F.lit(value)
        for suffix, make in measures.items():
            name = f"{stem}_{suffix}" if suffix else stem
            agg = make(hit)
            if fill is not None:
                agg = F.coalesce(agg, F.lit(fill))
            aggs.append(agg.alias(name))
    return df.groupBy(*index).agg(*aggs)


def when_avg(col: str):
    return lambda hit: F.avg(F.when(hit, F.col(col)))


def when_sum(col: str):
    return lambda hit: F.sum(F.when(hit, F.col(col)))


def when_std(col: str):
    return lambda hit: F.stddev_samp(F.when(hit, F.col(col)))


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var_name: str, value_name: str) -> DataFrame:
    """Long form, one row per input row and value column; NULL values are kept (``DataFrame.unpivot``)."""
    return df.unpivot(list(ids), list(values), var_name, value_name)
