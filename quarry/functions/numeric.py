"""Arithmetic expressions: ratios, percentages, cents, truncation and money rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, so it must not reach comparisons."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def safe_ratio(a, b) -> Column:
    """``a / b`` as a double when ``b > 0``, else NULL."""
    a, b = _col(a), _col(b)
    return F.when(b > 0, a.cast("double") / b.cast("double"))


def scale_percent(c, pct: float) -> Column:
    """Increase by ``pct`` percent in double arithmetic, without rounding."""
    return _col(c).cast("double") * F.lit(1.0 + float(pct) / 100.0)


def to_cents(c, exact: bool = False) -> Column:
    """Price to whole cents. The plain form multiplies the double by 100 and truncates (19.99 gives 1998);
    ``exact`` reads the price as a two-decimal amount first (19.99 gives 1999)."""
    c = _col(c)
    if exact:
        return (c.cast("decimal(20,2)") * F.lit(100)).cast("bigint")
    return (c * F.lit(100.0)).try_cast("bigint")


def truncate_places(c, places: int) -> Column:
    """Cut toward zero to ``places`` decimals, working on the double's shortest decimal text (0.29 stays 0.29)."""
    c = _col(c)
    # beyond 20 integer digits (or for infinities and NaN) there is nothing to cut, so the value is kept
    exact = c.cast("string").try_cast("decimal(38,18)")
    cut = F.when(exact >= 0, F.floor(exact, places)).otherwise(F.ceil(exact, places))
    return F.when(exact.isNull(), c).otherwise(cut.cast("double"))


def round_money(c, scale: int = 2, precision: int = 10) -> Column:
    """Round half away from zero into ``decimal(precision, scale)``; NULL if it does not fit."""
    return F.round(_col(c), scale).try_cast(f"decimal({precision},{scale})")
