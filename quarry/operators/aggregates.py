"""Grouped statistics. Every operator is a ``groupBy``/``agg`` (partial then final aggregate), so a hot group is
combined map-side; results that need per-row context are joined back rather than computed with windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _is_floating(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, col: str) -> Column:
    """NULL, or NaN for floating columns."""
    c = F.col(col)
    return (c.isNull() | F.isnan(c)) if _is_floating(df, col) else c.isNull()


def count_by(df: DataFrame, keys: Sequence[str], col: str | None = None, name: str = "count") -> DataFrame:
    """Rows (or non-NULL ``col`` values) per group, largest first, then keys ascending."""
    counted = F.count(F.col(col)) if col else F.count(F.lit(1))
    return df.groupBy(*keys).agg(counted.alias(name)).orderBy(F.desc(name), *[F.asc_nulls_first(k) for k in keys])


def mean_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str], prefix: str = "mean_") -> DataFrame:
    return df.groupBy(*keys).agg(*[F.avg(c).alias(prefix + c) for c in cols])


def null_counts(df: DataFrame, name_col: str = "column_name", count_col: str = "missing_count") -> DataFrame:
    """Missing values per column (NaN counts as missing in floating columns), largest first.

    One aggregate pass over the data; the one-row result is turned into one row per column.
    """
    one_row = df.agg(*[F.count_if(missing(df, c)).alias(c) for c in df.columns])
    long = one_row.unpivot([], df.columns, name_col, count_col)
    return long.orderBy(F.desc(count_col), F.asc(name_col))


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type, present values and row count per column, from one aggregate pass."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(~missing(df, c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i).cast("bigint").alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_nn{i}").alias("non_null_count"),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        )
    ).alias("p")
    return counts.select(stacked, F.col("_rows").alias("row_count")).select("p.*", "row_count")


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean, exact median and sample standard deviation per column, one row per statistic.

    ``median`` is the exact percentile; its buffer holds one count per distinct value, which stays small for
    whole-number measures.
    """
    aggs = []
    for c in cols:
        v = F.when(~missing(df, c), F.col(c)).cast("double")
        aggs += [F.avg(v).alias(f"mean__{c}"), F.median(v).alias(f"median__{c}"), F.stddev_samp(v).alias(f"std__{c}")]
    one_row = df.agg(*aggs)
    rows = [
        F.struct(F.lit(stat).alias("statistic"), *[F.col(f"{stat}__{c}").alias(c) for c in cols])
        for stat in ("mean", "median", "std")
    ]
    return one_row.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def range_by(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min(col).alias(f"min_{col}"), F.avg(col).alias(f"mean_{col}"), F.max(col).alias(f"max_{col}")
    )


def mean_std_by(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Mean and sample deviation (NULL for fewer than two values) per group."""
    return df.groupBy(*keys).agg(F.avg(col).alias(f"mean_{col}"), F.stddev_samp(col).alias(f"std_{col}"))


def box_stats(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Quartiles (linear interpolation between order statistics), 1.5 IQR whiskers and outliers per group.

    Two aggregate passes: exact quartiles per group, then whiskers and outliers from the rows against the
    group's fences (the per-group fence table is small and joined back).
    """
    vals = df.filter(F.col(col).isNotNull())
    quart = vals.groupBy(*keys).agg(
        F.percentile(F.col(col).cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.count(F.lit(1)).alias(f"{col}_count"),
    )
    quart = quart.select(
        *keys,
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        f"{col}_count",
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = quart.select(
        *keys, (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo"), (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi")
    )
    x = F.col(col)
    whiskers = (
        vals.join(fences, on=list(keys), how="inner")
        .groupBy(*keys)
        .agg(
            F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
            F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
            F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("outlier_count"),
        )
    )
    return quart.join(whiskers, on=list(keys), how="inner")


def approx_quantiles_by(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float], accuracy: int = 10000):
    """Approximate quantiles per group with rank error about 1/accuracy, in bounded memory per group."""
    return df.groupBy(*keys).agg(
        F.percentile_approx(col, list(probs), accuracy).alias("_q"), F.count(F.lit(1)).alias(f"{col}_count")
    )


def fit_line_by(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per group; a constant ``x`` gives slope 0 and mean y."""
    rows = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    fit = rows.groupBy(*keys).agg(
        F.regr_slope(ys, xs).alias("_slope"),
        F.regr_intercept(ys, xs).alias("_intercept"),
        F.avg(ys).alias("_mean_y"),
        F.count(F.lit(1)).alias("training_rows"),
    )
    return fit.select(
        *keys,
        F.coalesce(F.col("_slope"), F.lit(0.0)).alias("slope"),
        F.when(F.col("_slope").isNull(), F.col("_mean_y")).otherwise(F.col("_intercept")).alias("intercept"),
        "training_rows",
    )


def predict_line_by(df: DataFrame, fit: DataFrame, keys: Sequence[str], x: str, out: str) -> DataFrame:
    """Fitted value for every row whose group has a line (the fit table is one row per group)."""
    return df.join(fit, on=list(keys), how="inner").withColumn(
        out, F.col("intercept") + F.col("slope") * F.col(x).cast("double")
    )


def total_revenue(df: DataFrame, qty: str = "quantity", price: str = "price") -> DataFrame:
    return df.agg(
        F.coalesce(F.sum(F.col(qty) * F.col(price)), F.lit(0.0)).alias("total_revenue"),
        F.count(F.lit(1)).alias("line_count"),
    )


def count_unique(df: DataFrame, col: str, name: str) -> DataFrame:
    """Exact distinct count (Spark plans it as a two-level aggregate, so no single task sees every value)."""
    return df.agg(F.count_distinct(col).alias(name))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each category column's values with their row counts, NULL being a value of its own."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("s")
    ).select("s.*")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def compare_revenue(df: DataFrame, ts: str, period1, period2, qty: str = "quantity", price: str = "price"):
    """Revenue in two inclusive periods, in one pass; each is 0 when empty."""
    rev = F.col(qty) * F.col(price)

    def in_period(p):
        lo, hi = (F.lit(str(v)).cast("timestamp_ntz") for v in p)
        return (F.col(ts) >= lo) & (F.col(ts) <= hi)

    r = df.agg(
        F.coalesce(F.sum(F.when(in_period(period1), rev)), F.lit(0.0)).alias("revenue_1"),
        F.coalesce(F.sum(F.when(in_period(period2), rev)), F.lit(0.0)).alias("revenue_2"),
    )
    return r.withColumn("difference", F.col("revenue_1") - F.col("revenue_2"))


def drill_down(df: DataFrame, levels: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Aggregates at every prefix of ``levels`` (a rollup, one Expand and one partial aggregate);
    ``level`` is how many of the columns are grouped, so a NULL inside a grouped column stays a real group."""
    level = sum((1 - F.grouping(c) for c in levels), F.lit(0))
    return df.rollup(*levels).agg(*aggs, level.cast("bigint").alias("level"))


def grid_cells(df: DataFrame, lat: str, lon: str, cells_per_degree: int) -> DataFrame:
    """Exact map cell of each coordinate: floor(round(v * 1e6) * cells / 1e6) in whole-number arithmetic."""

    def cell(c):
        micro = F.round(F.col(c) * F.lit(1_000_000.0)).cast("bigint") * F.lit(int(cells_per_degree))
        return F.floor(micro / F.lit(1_000_000)).cast("bigint")

    # micro * cells stays far below 2**53, so the double quotient's floor is exact
    return df.withColumn("lat_cell", cell(lat)).withColumn("lon_cell", cell(lon))
