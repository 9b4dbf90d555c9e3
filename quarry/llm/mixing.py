"""Mix sources to target weights by hash thresholds.

Every document has a fixed pseudo-random place in its source (a hash of its key). A source that should give
2.4 times its words is taken twice whole, and once more for the documents placed below a threshold. The
threshold is found from histograms: words per source and hash bucket, then a finer histogram of the one bucket
in which the budget runs out. No document is sorted or moved, thresholds of a larger budget keep all that a
smaller one keeps, and a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import spare_name
from quarry.session import work_root

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
PLACE_BITS = 2 * BUCKET_BITS


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(sizes: DataFrame, cycle: int = 3, limit: int = 3) -> DataFrame:
    """Words each source should give: ``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order (null last) weigh 1, 2, .. ``cycle``, repeating, and share the sum of all sizes.
    No target exceeds ``limit`` times its source; what that cuts off is shared again by weight. The shares are
    found in closed form: with sources sorted by limit per weight, the first that needs no cut fixes the share
    per unit of weight for all after it. One row per source, so a single window holds them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    before = Window.orderBy("per_weight", "place").rowsBetween(Window.unboundedPreceding, -1)
    rows = (
        sizes.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", (F.col("place") - 1) % cycle + 1)
        .withColumn("most", F.lit(limit) * F.col("source_size"))
        .withColumn("per_weight", F.col("most") / F.col("weight"))
        .withColumn("budget_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("share", F.col("budget_left") / F.col("weight_left"))
    )
    uncut = F.when(F.col("per_weight") >= F.col("share"), F.struct("per_weight", "place", "share"))
    return rows.withColumn("level", F.min(uncut).over(everything)["share"]).select(
        "source",
        "source_size",
        F.least(F.col("most").cast("double"), F.coalesce(F.col("weight") * F.col("level"), F.col("most").cast("double"))).alias("target"),
    )


def few_rows(table: DataFrame, most: int = 100_000) -> DataFrame:
    """The table marked for broadcast if it has at most ``most`` narrow rows, else as it is."""
    return F.broadcast(table) if table.limit(most + 1).count() <= most else table


def placed_documents(docs: DataFrame, key: str = "doc_id") -> tuple[Column, Column]:
    """The place of a document in its source (``PLACE_BITS`` bits) and the whole hash it comes from."""
    hashed = F.xxhash64(docs[key])
    return F.shiftrightunsigned(hashed, 64 - PLACE_BITS), hashed


def source_cuts(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", limit: int = 3, fillers: int = 2) -> DataFrame:
    """One row per source: ``source, source_size, target, whole, cut, extra``.

    A document is taken ``whole`` times, and once more if its place is below ``cut`` or its hash is in ``extra``.
    The threshold leaves a source short of its target by less than one document; ``extra`` names up to
    ``fillers`` documents above it that fit the gap best.
    """
    work_root(docs.sparkSession)
    place, hashed = placed_documents(docs, key)
    # counting words is the only pass over the texts
    rows = docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), place.alias("place"), hashed.alias("hash")).checkpoint()

    coarse = rows.groupBy("source", F.shiftright("place", BUCKET_BITS).alias("bucket")).agg(F.sum("size").alias("words"))
    targets = source_targets(coarse.groupBy("source").agg(F.sum("words").alias("source_size")), limit=limit)
    targets = targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    targets = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    # the bucket in which the rest of the budget runs out, and the words before it
    upto = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = coarse.withColumn("before", F.sum("words").over(upto) - F.col("words"))
    edges = (
        targets.alias("t")
        .join(reached.alias("r"), F.expr("t.source <=> r.source and r.before <= t.rest"))
        .groupBy("t.source", "source_size", "target", "whole", "rest")
        .agg(F.max(F.struct("bucket", "before")).alias("edge"))
        .checkpoint()
    )

    # a finer histogram of that bucket alone
    inside = F.expr(f"d.source <=> e.source and shiftright(d.place, {BUCKET_BITS}) = e.edge.bucket")
    fine = rows.alias("d").join(few_rows(edges).alias("e"), inside, "left_semi").groupBy("source", "place").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fine = fine.withColumn("upto", F.sum("words").over(upto))
    cuts = (
        edges.alias("e")
        .join(fine.alias("f"), F.expr("e.source <=> f.source and e.edge.before + f.upto <= e.rest"), "left")
        .groupBy("e.source", "source_size", "target", "whole", "rest", "edge")
        .agg(F.max("place").alias("last"), F.coalesce(F.max("upto"), F.lit(0)).alias("upto"))
        .select(
            "source", "source_size", "target", "whole",
            F.coalesce(F.col("last") + 1, F.shiftleft(F.col("edge.bucket"), BUCKET_BITS)).alias("cut"),
            (F.col("rest") - F.col("edge.before") - F.col("upto")).alias("gap"),
            F.expr("cast(array() as array<long>)").alias("extra"),
        )
        .checkpoint()
    )
    for _ in range(fillers):
        cuts = _with_best_filler(rows, cuts, limit).checkpoint()
    return cuts.drop("gap")


def _with_best_filler(rows: DataFrame, cuts: DataFrame, limit: int) -> DataFrame:
    """Add to each source's ``extra`` the document left out so far that brings it nearest to its target."""
    misfit = F.expr("abs(d.size - c.gap)")
    free = F.expr(f"d.place >= c.cut and c.whole < {limit} and not array_contains(c.extra, d.hash)")
    best = (
        rows.alias("d")
        .join(few_rows(cuts).alias("c"), F.expr("d.source <=> c.source"))
        .filter(free & (misfit < F.expr("abs(c.gap)")))
        .groupBy("d.source")
        .agg(F.min(F.struct(misfit.alias("misfit"), "hash", "size")).alias("best"))
    )
    return cuts.alias("c").join(best.alias("b"), F.expr("c.source <=> b.source"), "left").select(
        "c.source", "source_size", "target", "whole", "cut",
        (F.col("gap") - F.coalesce(F.col("best.size"), F.lit(0))).alias("gap"),
        F.when(F.col("best").isNull(), F.col("extra")).otherwise(F.concat("extra", F.array("best.hash"))).alias("extra"),
    )


def mix_sources(docs: DataFrame, into: str = "mix", key: str = "doc_id", source: str = "source", text: str = "text", limit: int = 3) -> DataFrame:
    """The documents with a column ``into`` of ``size, source_size, target, copies``: how often each enters the mix.

    Documents stay where they are: they only look up their source's row, which is broadcast. Null texts have size
    0, null sources form one source, rows with equal keys are taken alike, an empty table gives an empty result. A
    column that is already called ``into`` is replaced; all others stay.
    """
    name = spare_name(docs, "cuts")
    cuts = source_cuts(docs, key, source, text, limit).select(F.struct("*").alias(name))
    place, hashed = placed_documents(docs, key)
    own = cuts[name]
    again = (place < own["cut"]) | F.array_contains(own["extra"], hashed)
    copies = F.least(F.lit(limit), own["whole"] + again.cast("int")).cast("int")
    joined = docs.join(few_rows(cuts), docs[source].eqNullSafe(own["source"]))
    found = F.struct(word_count(docs[text]).alias("size"), own["source_size"].alias("source_size"), own["target"].alias("target"), copies.alias("copies"))
    return joined.withColumn(into, found).drop(name)
