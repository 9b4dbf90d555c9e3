"""Time series over a date column: monthly resampling with empty months, seasonal profiles, trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import dates


def resample_monthly(df: DataFrame, date: str, aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per calendar month labelled by month end, every month between the first and last present.

    The calendar is generated from the one-row min/max aggregate (a few hundred months at most) and the
    grouped result is left-joined onto it; the data itself is aggregated once.
    """
    rows = df.filter(F.col(date).isNotNull())
    monthly = rows.groupBy(F.last_day(F.col(date)).alias("month_end")).agg(*aggs)
    bounds = rows.agg(F.min(date).alias("_lo"), F.max(date).alias("_hi")).filter(F.col("_lo").isNotNull())
    calendar = bounds.select(
        F.explode(
            F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("interval 1 month"))
        ).alias("_m")
    ).select(F.last_day("_m").alias("month_end"))
    return calendar.join(monthly, on="month_end", how="left")


def seasonal_profile(df: DataFrame, date: str, aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per month of the year (1 to 12); rows without a date form no group."""
    return df.filter(F.col(date).isNotNull()).groupBy(F.month(date).cast("bigint").alias("month")).agg(*aggs)


def over_time(df: DataFrame, date: str, grain: str, aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per week (from Monday), month, quarter or year; only periods with rows appear."""
    return (
        df.filter(F.col(date).isNotNull())
        .groupBy(dates.period_start(F.col(date), grain).alias("period_start"))
        .agg(*aggs)
    )
