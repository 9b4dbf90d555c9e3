"""Estimate a value for every row from the other rows that are like it.

An estimate never depends on the row's own value, nor on other rows of the same key. So it can be set against what is
known: the difference tells how unusual a value is, and the mean difference how good the estimates are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def estimate_from_others(
    df: DataFrame, value: Column, key: str, levels: Sequence[Sequence[Column]], out: str, inertia: float = 10.0, digits: int = 5
) -> DataFrame:
    """``df`` with ``out``: the ``value`` to expect by the rows of other keys.

    ``levels`` list attributes from the most to the least telling ones; each level adds to those before. The mean over
    all other rows is corrected level by level by the mean of those that share all attributes so far, which counts by
    its number of rows against ``inertia`` rows of the level before. NULL is an attribute value like any other. Rows with
    a NULL ``value`` teach nothing but get an estimate, which is NULL only if no other key has a value.

    Values are counted in units of 10 to the minus ``digits``. Sums of whole numbers are exact, so taking a key's own part
    off a total leaves precisely what the others add up to. Rows are first combined per key and attributes; groups,
    however large, are sums over these.
    """
    attributes = [column for level in levels for column in level]
    depths = [sum(map(len, levels[:i])) for i in range(1, len(levels) + 1)]
    units = F.round(value * 10**digits).cast("long")
    # structs compare NULL fields as equal
    like = F.struct(F.col(key).alias("key"), *[column.alias(f"a{i}") for i, column in enumerate(attributes)])
    rows = df.withColumn("_like", like)
    own = rows.groupBy("_like").agg(F.coalesce(F.sum(units), F.lit(0)).alias("_sum"), F.count(units).alias("_n"))

    # A key's own part of every group is taken first. Its rows travel and are sorted once, in an order that has the rows of
    # each level together.
    names = [f"a{i}" for i in range(len(attributes))]
    found = own.select("_like.*", "_sum", "_n").repartition("key").sortWithinPartitions("key", *names)
    mine = Window.partitionBy("key")
    others = own.agg(F.sum("_sum")).scalar() - F.sum("_sum").over(mine)
    n = own.agg(F.sum("_n")).scalar() - F.sum("_n").over(mine)
    found = found.withColumn("_expected", F.when(n > 0, others / n))
    for depth in depths:
        mine = Window.partitionBy("key", *names[:depth])  # a row per combination of attributes that the key has had
        found = found.withColumns({f"_own{depth}": F.sum("_sum").over(mine), f"_own_n{depth}": F.sum("_n").over(mine)})
    found = found.drop("_sum", "_n")
    for depth in depths:
        shared = F.struct(*[F.col(f"_like.{a}") for a in names[:depth]])
        group = own.groupBy(shared.alias("_group")).agg(F.sum("_sum").alias("_all"), F.sum("_n").alias("_all_n"))
        found = found.withColumn("_group", F.struct(*names[:depth])).join(group, "_group")
        others, n = F.col("_all") - F.col(f"_own{depth}"), F.col("_all_n") - F.col(f"_own_n{depth}")
        found = found.withColumn("_expected", (others + inertia * F.col("_expected")) / (n + inertia))
        found = found.drop("_group", "_all", "_all_n", f"_own{depth}", f"_own_n{depth}")
    found = found.select(F.struct("key", *names).alias("_like"), (F.col("_expected") / 10**digits).alias(out))
    return rows.join(found, "_like").drop("_like")
