"""Connected components of a table of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import work_root


def few_tasks(rows: DataFrame, n: int, each: int = 250_000) -> DataFrame:
    """``rows``, of which there are about ``n``, in no more tasks than narrow rows of that number need."""
    return rows.coalesce(8 + n // each)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); a component is named by its smallest node.

    Rounds of two steps turn every component into a star around its smallest node: each node's larger
    neighbours are linked to the smallest one, then its smaller neighbours and itself are. The number of rounds
    grows with the logarithm of a component's width. Each step aggregates one minimum per node, so a node with
    very many links is combined before the shuffle.
    """
    work_root(links.sparkSession)
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = _state(edges)
    while True:
        n = state[0]
        both = few_tasks(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))), n)
        least = few_tasks(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), n)
        # larger neighbours: v > u is linked to the smallest of u's neighbourhood
        large = few_tasks(both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), n)
        least = few_tasks(large.groupBy("u").agg(F.min("v").alias("m")), n)
        # smaller neighbours: v < u and u itself are
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).filter("u <> v").distinct()
        edges, before = few_tasks(small, n).checkpoint(), state
        state = _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Number of edges and two sums over their hashes: equal only if the edges are."""
    sums = [F.sum(F.xxhash64(*order).cast("decimal(38,0)")) for order in (("u", "v"), ("v", "u"))]
    return tuple(edges.agg(F.count("*"), *sums).first())
