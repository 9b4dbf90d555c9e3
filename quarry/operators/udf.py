"""Applying a caller's function to a column.

A function from ``Column`` to ``Column`` stays JVM-side and inside whole-stage code generation. An opaque
Python function on plain values is run as a vectorised pandas UDF: Arrow batches of values, one Python call
per value inside the batch, never a row-at-a-time Python UDF.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def value_function(fn: Callable[[object], object], return_type: DataType | str) -> Callable[[Column], Column]:
    """Wrap a plain Python function of one value as a column function (a pandas UDF; NULL in gives NULL out).

    Functions from this package are shipped by value, so executors need not have the package installed.
    """
    module = sys.modules.get(getattr(fn, "__module__", ""), None)
    if module is not None and module.__name__.split(".")[0] == __name__.split(".")[0]:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(module)

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or (isinstance(v, float) and v != v) else fn(v))

    return apply


def map_elements(df: DataFrame, col: str, fn: Callable[[Column], Column], out: str) -> DataFrame:
    """Add ``out`` = the caller's function applied to each value of ``col``."""
    return df.withColumn(out, fn(F.col(col)))
