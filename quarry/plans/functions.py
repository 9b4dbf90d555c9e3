"""Caller-supplied functions over listing and passenger columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import udf
from quarry.sources.tables import read_table


def stay_band(nights: float) -> str:
    """Example caller function on plain values: a listing's minimum stay or a passenger's age as a band."""
    if nights < 7:
        return "under a week"
    if nights < 30:
        return "under a month"
    return "a month or more"


def apply_caller_function(
    spark: SparkSession,
    tables_dir: str,
    listing_fn: Callable[[Column], Column] | None = None,
    passenger_fn: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Apply caller functions to listing minimum nights and passenger ages, one output row per input row.

    Each function maps a column to a column; plain Python functions are wrapped with
    :func:`quarry.operators.udf.value_function`. By default both apply :func:`stay_band` through a pandas UDF.
    """
    default = udf.value_function(stay_band, "string")
    listings = read_table(spark, tables_dir, "raw_listings").select(
        F.lit("raw_listings").alias("source"), F.col("id").alias("row_key"), F.col("minimum_nights").cast("double").alias("input")
    )
    passengers = read_table(spark, tables_dir, "passengers").select(
        F.lit("passengers").alias("source"), F.col("passenger_id").alias("row_key"), F.col("age").alias("input")
    )
    out_l = udf.map_elements(listings, "input", listing_fn or default, "result")
    out_p = udf.map_elements(passengers, "input", passenger_fn or default, "result")
    return out_l.unionByName(out_p)


APPLY_CALLER_FUNCTION_SQL = """
select 'raw_listings' as source, id as row_key, minimum_nights::double as input,
  case when minimum_nights is null then null when minimum_nights < 7 then 'under a week'
       when minimum_nights < 30 then 'under a month' else 'a month or more' end as result from raw_listings
union all
select 'passengers', passenger_id, age, case when age is null or isnan(age) then null when age < 7 then 'under a week'
       when age < 30 then 'under a month' else 'a month or more' end from passengers
"""
