"""What each filter of a cleaning pipeline does in every order that the filters could be applied in.

A filter that comes early removes documents that a later one would have removed too. Which filter earns its place
shows only over all orders. Documents are first counted by the set of filters they fail (a mask of one bit each).
There are few such cells however many documents there are, and every cell is then folded along every order.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: too short, too repetitive, too many capitals, or with characters of markup and code."""
    words = F.array_remove(F.split(text, SPACES), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": F.rlike(text, F.lit("[#$%&*|]")),
    }


def failed_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang", copies: str = "E") -> DataFrame:
    """Documents counted by what they fail: ``part, mask, n, good, toxic``.

    Bit i of ``mask`` is the i-th filter: those of :func:`text_failures`, then ``copies``, which a text fails if a smaller
    key of the whole table has the same one. A null text counts as empty and a null part as an empty string. A null
    key is neither smaller nor larger than another one. Rows that share a key are judged each for itself, and a key that
    ``labels`` (``doc_id, quality, toxic``) lists repeatedly is good or toxic if any of its lines says so.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(body).values())), F.lit(0))
    rows = docs.select(
        F.col(key).alias("key"), F.unhex(F.md5(body)).alias("digest"), mask.alias("mask"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")
    )
    known = labels.filter("doc_id is not null").groupBy(F.col("doc_id").alias("key"))
    known = known.agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = rows.join(known, "key", "left").checkpoint()  # a few bytes per document, from here on
    # a text with very many copies is reduced before the shuffle, and only the first of them meets its row again
    first = rows.filter("key is not null").groupBy("digest").agg(F.min("key").alias("key")).withColumn("first", F.lit(True))
    copy = F.col("key").isNotNull() & F.col("first").isNull()
    judged = rows.join(first, ["digest", "key"], "left").withColumn("mask", F.col("mask") + F.when(copy, 1 << len(text_failures(body))).otherwise(0))
    sums = [F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]]
    return judged.groupBy("part", "mask").agg(*sums)


def audit_orders(cells: DataFrame, filters: Sequence[str]) -> DataFrame:
    """``part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley``.

    ``cells`` holds ``part, mask, n, good, toxic``; ``filters`` names the bits of ``mask`` by one letter each. One row for every
    part, order of the filters and step. ``removed``, ``good_lost`` and ``toxic_lost`` count what goes at this step, ``redundant``
    what fails this filter but went before, ``unique_fails`` what fails no other filter, ``kept`` what is left. ``shapley``
    adds up what the step's filter removes in all orders. No cells, no rows.
    """
    orders = ["".join(order) for order in permutations(filters)]
    bits = F.array(*[F.array(*[F.lit(1 << filters.index(f)) for f in order]) for order in orders])
    zero = F.struct(F.lit(0).alias("seen"), F.expr("cast(array() as array<struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">>)").alias("steps"))

    def step(state: Column, bit: Column) -> Column:
        """``seen`` holds the filters applied so far; a document is left if it failed none of them."""
        mask, n = F.col("mask"), F.col("n")
        left, fails = mask.bitwiseAND(state["seen"]) == 0, mask.bitwiseAND(bit) != 0
        counts = {
            "kept": (left & ~fails, n), "removed": (left & fails, n), "redundant": (~left & fails, n),
            "unique_fails": (mask == bit, n), "good_lost": (left & fails, F.col("good")), "toxic_lost": (left & fails, F.col("toxic")),
        }
        found = F.struct(*[F.when(holds, weight).otherwise(F.lit(0)).cast("long").alias(c) for c, (holds, weight) in counts.items()])
        return F.struct(state["seen"].bitwiseOR(bit).alias("seen"), F.concat(state["steps"], F.array(found)).alias("steps"))

    folded = F.flatten(F.transform(bits, lambda order: F.aggregate(order, zero, step, lambda s: s["steps"])))
    steps = cells.select("part", F.posexplode(folded).alias("at", "counts"))
    merged = steps.groupBy("part", "at").agg(*[F.sum(f"counts.{c}").alias(c) for c in COUNTS])
    order = F.get(F.array(*map(F.lit, orders)), F.expr(f"cast(at div {len(filters)} as int)"))
    named = merged.select("part", order.alias("filter_order"), (F.col("at") % len(filters) + 1).alias("step"), *COUNTS)
    named = named.withColumn("_filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    shares = named.groupBy("part", "_filter").agg(F.sum("removed").alias("shapley"))
    return named.join(shares, ["part", "_filter"]).drop("_filter")
