"""Bucketing of numbers into labels.

All classifiers are built by :func:`bucketize`, whose edges are individually open or closed. A NULL input
always gives a NULL label; a value outside every bucket also gives NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucketize(c, buckets: Sequence[tuple[str, object, bool, object, bool]]) -> Column:
    """Label a value by the first bucket ``(label, low, low_closed, high, high_closed)`` holding it.

    ``None`` as a bound means unbounded on that side.
    """
    c = _col(c)
    expr = None
    for label, low, low_closed, high, high_closed in buckets:
        cond = F.lit(True)
        if low is not None:
            cond = cond & ((c >= low) if low_closed else (c > low))
        if high is not None:
            cond = cond & ((c <= high) if high_closed else (c < high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(c.isNotNull(), expr)


def price_category(c) -> Column:
    """'Low' below 100 (negatives included), 'Medium' from 100 to below 300, 'High' from 300."""
    return bucketize(c, [("Low", None, False, 100, False), ("Medium", 100, True, 300, False), ("High", 300, True, None, False)])


def stay_category(c) -> Column:
    """'short-term' 0 to 3, 'medium-term' above 3 to 14, 'long-term' above 14; negatives get no label."""
    return bucketize(
        c,
        [
            ("short-term", 0, True, 3, True),
            ("medium-term", 3, False, 14, True),
            ("long-term", 14, False, None, False),
        ],
    )


def price_tier(c) -> Column:
    """'budget' up to 10, 'luxury' from 100, otherwise 'mid-range' (the ingest pipeline's price_category)."""
    return bucketize(
        c, [("budget", None, False, 10, True), ("luxury", 100, True, None, False), ("mid-range", 10, False, 100, False)]
    )


def availability_status(c) -> Column:
    """'Rarely Available' below 50, 'Highly Available' above 200, else 'Occasionally Available'."""
    return bucketize(
        c,
        [
            ("Rarely Available", None, False, 50, False),
            ("Occasionally Available", 50, True, 200, True),
            ("Highly Available", 200, False, None, False),
        ],
    )


def age_group(c) -> Column:
    """'Child' below 18, 'Young Adult' below 25, 'Adult' below 60, otherwise 'Senior'."""
    return bucketize(
        c,
        [
            ("Child", None, False, 18, False),
            ("Young Adult", 18, True, 25, False),
            ("Adult", 25, True, 60, False),
            ("Senior", 60, True, None, False),
        ],
    )
