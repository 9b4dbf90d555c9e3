"""Near-duplicate documents by order MinHash and banded alignment.

A text is seen as its runs of five words, each labelled with how often it has occurred before. For each of
several hash functions the runs with the smallest hashes are put in text order; texts that agree in such a sketch
are candidates. Unlike a plain MinHash, sketches tell apart texts with the same sentences in another order.
Sorting them by an outline, bits that each depend on a few runs, puts the likeliest ones side by side. Parity bits,
of which every run that only one of two texts has flips one, rule out most pairs that are too different. What is
left is verified by aligning the runs within the band that the required similarity allows. Where a sketch has too many
texts for all to meet, those still apart are looked up by their rarest runs at the end.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, few_tasks
from quarry.llm.words import Words, mix, pieces
from quarry.session import work_root

RUN = 5  # words
SKETCHES = 16
SAMPLED = 3  # runs in a sketch
FIRST_TURN, LATER_TURNS = (1, 3), (6, 24)  # orders of a sketch's texts, and texts before it that each one meets there
PARITIES = [f"parity_{i}" for i in range(4)]
FEATURES = ["outline", *PARITIES, "size"]  # of a text: whole numbers
BLOCK = 512  # texts with a common rare run that meet another block of them at once
WIDE = 4096  # parity bits that texts with a common rare run are compared by
SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def labelled_runs(texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Hashes of the runs of each text in text order: all, labelled by occurrence, and the first occurrences alone.

    A text of fewer words, but not none, is one run.
    """
    words = Words(texts)
    counts = np.diff(words.first)
    padded = np.concatenate([words.hash, np.zeros(RUN, np.uint64)])
    runs = np.zeros(len(words.hash), np.uint64)
    left = np.repeat(words.first[1:], counts) - np.arange(len(runs))  # words of the text from here on
    for i in range(RUN):
        runs = mix(runs * np.uint64(31) + np.where(left > i, padded[i : i + len(runs)], np.uint64(i)))
    keep = (left >= RUN) | (np.arange(len(runs)) == words.first[:-1][words.text])
    runs, owner = runs[keep], words.text[keep]
    own = runs ^ mix(owner.astype(np.uint64))
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    fresh = np.ones(len(ranked), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    at = np.arange(len(ranked))
    nth = np.empty(len(ranked), np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(fresh, at, 0))
    new, ends = nth == 0, np.arange(1, len(texts))
    labelled = np.where(new, runs, mix(runs + nth))
    return np.split(labelled, np.searchsorted(owner, ends)), np.split(runs[new], np.searchsorted(owner[new], ends))


def sketches_of(runs: np.ndarray) -> np.ndarray:
    """One hash per sketch: the runs with the smallest hashes, in text order."""
    places = mix(runs[None, :] * SEEDS[:, None])
    if len(runs) > SAMPLED:
        least = np.sort(np.argpartition(places, SAMPLED - 1, axis=1)[:, :SAMPLED], axis=1)
    else:
        least = np.tile(np.arange(len(runs)), (SKETCHES, 1))
    out = np.arange(SKETCHES, dtype=np.uint64)
    for i in range(least.shape[1]):
        out = mix(out * np.uint64(31) + runs[least[:, i]])
    return out


def features_of(runs: np.ndarray) -> np.ndarray:
    """Outline, parities and number of different runs.

    A run's hash says which of the 64 outline bits it belongs to, and the smallest hash there sets the bit. Each of
    the 256 parity bits tells whether an odd number of runs belong to it.
    """
    ranked = np.sort(runs)
    places = (ranked >> np.uint64(58)).astype(np.int64)
    fresh = np.ones(len(places), bool)
    fresh[1:] = places[1:] != places[:-1]
    bits = np.zeros(64, np.uint8)
    bits[places[fresh]] = ranked[fresh] & np.uint64(1)
    odd = np.bincount((runs >> np.uint64(8) & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.concatenate([np.packbits(bits).view(np.int64), np.packbits(odd.astype(np.uint8)).view(np.int64), [len(runs)]])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in pieces(batch.column(1)):
            labelled, distinct = labelled_runs(texts)
            worded = [i for i, runs in enumerate(distinct) if len(runs)]
            sketches = np.array([sketches_of(labelled[i]) for i in worded], np.uint64).reshape(-1).view(np.int64)
            features = np.array([features_of(distinct[i]) for i in worded], np.int64).reshape(-1, len(FEATURES))
            keys = batch.column(0).take(pa.array(np.repeat(np.array(worded, np.int64) + at, SKETCHES)))
            columns = [keys, pa.array(sketches), *map(pa.array, np.repeat(features, SKETCHES, axis=0).T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "sketch", *FEATURES])


def aligned_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Aligned runs over all distinct runs of two texts, or 0 if that is below ``least``.

    If m of the runs align, len(a) + len(b) - 2 m do not, and no aligned pair can be shifted by more than that.
    Shared runs outside this band are left out; the longest chain that rises in both texts is the alignment.
    """
    most = len(a) + len(b)
    needed = least * most / (1 + least)
    if min(len(a), len(b)) < needed:
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = most - 2 * needed
    near = np.abs(in_a - in_b) <= band
    if near.sum() < needed:
        return 0.0
    chain = in_b[near][np.argsort(in_a[near])]
    aligned = len(chain)
    if (np.diff(chain) < 0).any():
        ends: list[int] = []  # smallest last place of a rising chain of each length
        for place in chain.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        aligned = len(ends)
    share = aligned / (most - aligned)
    return share if share >= least else 0.0


def _verify(least: float):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in pieces(batch.column(2)):
                other = batch.column(3).slice(at, len(texts))
                good = [aligned_share(a, b, least) > 0 for a, b in zip(labelled_runs(texts)[1], labelled_runs(other)[1])]
                yield pa.RecordBatch.from_arrays([c.slice(at, len(texts)) for c in batch.columns[:2]], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    return check


def most_flipped(apart: np.ndarray, bits: int) -> np.ndarray:
    """Parity bits that may differ between texts with ``apart`` runs in one of them alone.

    Each such run flips one bit, and may flip one back, which becomes frequent as they fill the bits. The allowance for
    chance is six standard deviations.
    """
    return np.minimum(apart, bits / 2 * (1 - np.exp(-2 * apart / bits)) + 3 * bits**0.5)


def _neighbours(least: float, most: int):
    """Pairs of rows with one ``sketch``, different ``home`` and features that allow for the required similarity.

    Rows may also have wider parities (``wide``), and a ``side`` from 0 on if only those of different sides shall meet.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if before is None else [before, batch]).combine_chunks()
            before = rows.slice(max(0, len(rows) - most)).combine_chunks().to_batches()[0] if len(rows) else None
            sketch, home, size = (rows[c].to_numpy() for c in ("sketch", "home", "size"))
            parity = np.stack([rows[c].to_numpy() for c in PARITIES]).view(np.uint64)
            side, wide = (rows[c].combine_chunks() if c in rows.column_names else None for c in ("side", "wide"))
            if wide is not None and len(rows):
                side, wide = side.to_numpy(), np.frombuffer(b"".join(wide.to_pylist()), np.uint64).reshape(len(rows), -1)
            for step in range(1, min(most, len(rows) - 1) + 1):
                x, y = slice(step, None), slice(None, -step)
                # so many runs may be in one text alone
                apart = (size[x] + size[y]) * (1 - least) / (1 + least) + 1e-6
                flipped = np.bitwise_count(parity[:, x] ^ parity[:, y]).sum(axis=0, dtype=np.int64)
                if not (sketch[x] == sketch[y]).any():
                    break  # sorted by sketch, so none is wider
                fits = (np.abs(size[x] - size[y]) <= apart) & (flipped <= most_flipped(apart, 64 * len(PARITIES)))
                at = np.flatnonzero(fits & (sketch[x] == sketch[y]) & (home[x] != home[y]))
                if wide is not None:
                    at = at[(side[at] != side[at + step]) | (side[at] < 0)]
                    at = at[np.bitwise_count(wide[at] ^ wide[at + step]).sum(axis=1, dtype=np.int64) <= most_flipped(apart[at], WIDE)]
                yield pa.RecordBatch.from_arrays([rows["node"].take(pa.array(i)).combine_chunks() for i in (at, at + step)], ["a", "b"])

    return pairs


def candidate_pairs(shared: DataFrame, turn: int, least: float) -> DataFrame:
    """Pairs ``a, b`` of nodes that share a sketch but no component yet.

    ``shared`` holds ``sketch, node, component`` and the texts' features. In several orders, others in each ``turn``, the
    texts of a sketch are sorted by their outlines, from another bit on, and each meets a few before it. So pairs grow
    with the rows, however many texts are alike, and a sketch that very many texts have is sorted by many tasks.
    """
    orders, neighbours = LATER_TURNS if turn else FIRST_TURN
    sketch = F.explode(F.array(*[F.xxhash64("sketch", F.lit(turn), F.lit(i)) for i in range(orders)]))
    placed = shared.select("node", sketch.alias("sketch"), *FEATURES, F.xxhash64("component").alias("home"))
    from_bit = F.expr("shiftleft(outline, cast(pmod(sketch, 48) as int))")
    order = ["sketch", from_bit, "outline", "node"]
    pairs = placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours(least, neighbours), "a binary, b binary")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _distinct_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, run, wide``: a row per run, and one more per text with its parities."""
    for batch in batches:
        for at, texts in pieces(batch.column(1)):
            runs = labelled_runs(texts)[1]
            keys = batch.column(0).take(pa.array(np.repeat(np.arange(len(runs)) + at, [len(r) for r in runs])))
            run = pa.array(np.concatenate(runs).view(np.int64))
            yield pa.RecordBatch.from_arrays([keys, run, pa.nulls(len(run), pa.binary())], ["node", "run", "wide"])
            odd = [np.bincount((r >> np.uint64(20) & np.uint64(WIDE - 1)).astype(np.int64), minlength=WIDE) & 1 for r in runs]
            wide = pa.array([np.packbits(o.astype(np.uint8)).tobytes() for o in odd], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(runs)), pa.nulls(len(runs), pa.int64()), wide], ["node", "run", "wide"])


def rare_run_pairs(placed: DataFrame, bodies: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` of nodes in different components that may be alike, from sketches in which not all texts met.

    With all runs in one order, rarest first, two texts that share enough runs share one among the first few of each.
    Texts with such a run in common meet in blocks, so that a frequent run is dealt out to many tasks.
    """
    wide = placed.groupBy("sketch").agg(F.count("*").alias("n")).filter(F.col("n") > LATER_TURNS[1] + 1).select("sketch").checkpoint()
    texts = placed.join(wide, "sketch", "left_semi").select("node", F.xxhash64("component").alias("home"), *FEATURES).distinct().checkpoint()
    found = bodies.join(texts, "node", "left_semi").select("node", "text").mapInArrow(_distinct_runs, "node binary, run long, wide binary").checkpoint()
    runs = found.filter("run is not null").drop("wide")
    known = runs.join(runs.groupBy("run").agg(F.count("*").alias("n")).checkpoint(), "run")
    nth = F.row_number().over(Window.partitionBy("node").orderBy("n", "run"))
    first = known.withColumn("nth", nth).join(texts, "node").filter(F.col("nth") <= F.col("size") - F.ceil(F.col("size") * least - 1e-6) + 1).checkpoint()
    apart = first.groupBy("run").agg(F.count("*").alias("m"), F.min("home").alias("low"), F.max("home").alias("high")).filter("low <> high")
    blocks = F.expr(f"cast(ceil(m / {BLOCK}) as int)")
    met = first.join(apart.select("run", blocks.alias("blocks")).checkpoint(), "run").withColumn("own", F.expr("pmod(xxhash64(node), blocks)"))
    met = met.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    # where two blocks meet, texts of one block don't meet each other again
    side = F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own"))
    met = met.select("node", F.xxhash64("run", F.least("own", "other"), F.greatest("own", "other")).alias("sketch"), *FEATURES, "home", side.alias("side"))
    met = met.join(found.filter("wide is not null").select("node", "wide"), "node")
    pairs = met.repartition("sketch").sortWithinPartitions("sketch").mapInArrow(_neighbours(least, 3 * BLOCK), "a binary, b binary")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_groups(sketches: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``node, component`` for all texts linked to another one.

    Comparing everyone with a few others joins most of a group at once. Those still apart meet more members in
    each further turn, until a turn finds no new link. One more turn then compares by rare runs what never met.
    """
    counts = sketches.groupBy("sketch").agg(F.count("*").alias("n")).filter("n > 1").select("sketch")
    shared = sketches.join(counts, "sketch").checkpoint()
    rows = shared.count()
    shared = few_tasks(shared, rows)
    bodies = texts.join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")).checkpoint()
    groups = tried = None
    last = False
    for turn in count():
        if groups is None:
            placed = shared.withColumn("component", F.col("node"))
        else:
            placed = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        pairs = rare_run_pairs(placed, bodies, least) if last else candidate_pairs(placed, turn, least)
        pairs = few_tasks(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), rows).checkpoint()
        sides = pairs.join(bodies.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        sides = sides.join(bodies.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")
        links = sides.mapInArrow(_verify(least), "a binary, b binary").checkpoint()
        ended, last = last, groups is not None and links.isEmpty()
        if ended and last:
            break
        tried = pairs if tried is None else tried.unionByName(pairs)
        known = links if groups is None else links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
        if not last:
            groups = connected_components(known)
        if ended:
            break
    return groups


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """``key, class_id`` for every document: the smallest key among the documents it is linked to, directly or not.

    Exact copies are one text from the start and are never compared with each other. Two texts are linked if
    their aligned runs of five words make up at least ``least`` of all their runs. Null texts, and texts without
    words except exact copies, stay alone; rows that share a key are classed each by its own text; a null key is ignored
    in naming a class. The result has one row per input row.
    """
    work_root(docs.sparkSession)
    own = F.when(F.col(text).isNotNull(), F.unhex(F.md5(F.col(text))))
    members = docs.select(F.col(key).alias("key"), own.alias("node"))
    texts = docs.filter(F.col(text).isNotNull()).select(own.alias("node"), F.col(text).alias("text"))
    # copies have equal sketches, so one row per different text and sketch is left
    sketches = texts.mapInArrow(_sketch, ", ".join(["node binary", "sketch long", *[f"{c} long" for c in FEATURES]])).distinct()
    groups = similar_groups(sketches, texts, least)

    named = members.filter("node is not null").groupBy("node").agg(F.min("key").alias("first"))
    placed = named.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("first").alias("class_id"))
    classes = placed.join(names, "component").select("node", "class_id")
    return members.join(classes, "node", "left").select(F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"))
