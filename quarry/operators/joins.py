"""Joins on keys where NULL matches NULL, safe when both sides derive from the same frame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with NULL-safe equality; the result keeps the left key columns once.

    The right side's keys are renamed first, so the join is unambiguous even when ``right`` is an aggregate
    of ``left``. Adaptive execution chooses broadcast or sort-merge from the right side's runtime size.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    out = left.join(renamed, on=cond, how=how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys_df`` (membership in a computed key set)."""
    return df.join(keys_df.select(*on), on=list(on), how="left_semi")


def align_aggregates(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Put two per-key aggregates side by side; a key absent on one side gets NULLs there."""
    return left.join(right, on=list(keys), how="full_outer")


def with_related_count(df: DataFrame, other: DataFrame, key: str, name: str) -> DataFrame:
    """Add the number of ``other`` rows sharing the key (0 when none): a pre-aggregate joined back, not a
    correlated subquery per row."""
    counts = other.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, on=key, how="left").fillna({name: 0})
