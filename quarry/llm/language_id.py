"""Language identification by prediction by partial matching.

Each language has a context tree: how often each byte followed the up to three bytes before it. A text's exact
code length under the frozen counts is the sum over its bytes of minus the log of their probability, where a byte
not seen after a context escapes to the next shorter one. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.mixing import few_rows
from quarry.llm.words import pieces

UNKNOWN = "und"
ORDER = 3  # bytes of context
PREDICTION = "lang string, score double, bits_per_byte double"


class ContextTrees:
    """Code length in bits of every (context, byte) for every language, from counts of four-byte runs.

    ``rows`` maps each three-byte context to a row of ``bits``: its own, if any language saw it at least
    ``least`` times, else that of its last two bytes or its last byte. Bytes never seen share symbol 0.
    """

    def __init__(self, grams: pd.DataFrame, least: int = 4):
        self.languages = sorted(grams["lang"].unique())
        if not self.languages:
            return
        runs = grams["gram"].to_numpy(np.uint32)
        quad = np.stack([(runs >> s & 255).astype(np.int64) for s in (24, 16, 8, 0)], 1) if len(runs) else np.zeros((0, 4), np.int64)
        seen = np.unique(quad)
        self.symbol = np.zeros(256, np.int64)
        self.symbol[seen] = np.arange(1, len(seen) + 1)
        self.size = size = len(seen) + 1
        quad = self.symbol[quad]
        language = np.searchsorted(self.languages, grams["lang"]) if len(grams) else np.zeros(0, np.int64)
        times = grams["n"].to_numpy(np.float64)

        # contexts are numbered with their last byte lowest, so the shorter context is a remainder
        shape = (len(self.languages), size)
        chance = np.full((1, *shape), 1 / 256)  # no context, no counts: every byte alike
        tables, owners = [], []
        parents = np.zeros(1, np.int64)  # row of `chance` by context, for the next shorter length
        for length in range(ORDER + 1):
            context = np.zeros(len(quad), np.int64)
            for i in range(ORDER - length, ORDER):
                context = context * size + quad[:, i]
            kept, row, total = np.unique(context, return_inverse=True), None, None
            kept, row = kept
            total = np.bincount(row, times, len(kept))
            strong = np.flatnonzero(total >= (least if length == ORDER else 1))
            place = np.full(len(kept), -1)
            place[strong] = np.arange(len(strong))
            use = place[row] >= 0
            count = np.zeros((len(strong), *shape))
            np.add.at(count, (place[row][use], language[use], quad[use, ORDER]), times[use])
            met = count > 0
            every, kinds = count.sum(2, keepdims=True), met.sum(2, keepdims=True)
            # the arrays are large: the shorter context's chances are turned into this one's in place
            here = chance[parents[kept[strong] % size ** max(0, length - 1)]] if length else chance[[0] * len(strong)]
            here *= np.where(every > 0, kinds / np.maximum(every + kinds, 1), 1.0)
            np.divide(count, np.maximum(every + kinds, 1), out=here, where=met)
            del count, met
            index = np.full(size**length, -1)
            index[kept[strong]] = np.arange(len(strong))
            if length == 0:
                chance, parents = (here, np.zeros(1, np.int64)) if len(strong) else (chance, parents)
                fallback = chance
                continue
            if length == 1:  # every one-byte context gets a row, so that a lookup always ends
                table = np.repeat(fallback, size, 0)
                table[kept[strong]] = here
                here, index = table, np.arange(size)
            tables.append(here.astype(np.float32))
            owners.append(index)
            chance, parents = here, np.where(index >= 0, index, 0) if length < ORDER else index
        starts = np.cumsum([0] + [len(t) for t in tables])
        rows = np.arange(size**ORDER) % size
        for length in range(2, ORDER + 1):
            own = owners[length - 1][np.arange(size**ORDER) % size**length]
            rows = np.where(own >= 0, own + starts[length - 1], rows)
        self.rows = rows.astype(np.int32)
        del chance, here
        bits = np.concatenate(tables)
        tables.clear()
        np.negative(np.log2(bits, out=bits), out=bits)
        self.bits = bits.transpose(0, 2, 1).reshape(-1, len(self.languages))

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text in each language, and the texts' byte counts."""
        data, edges = _padded(texts)
        codes = self.symbol[data]
        size = self.size
        context = (codes[:-3] * size + codes[1:-2]) * size + codes[2:-1]
        cost = self.bits[self.rows[context].astype(np.int64) * size + codes[3:]]
        lengths = np.diff(edges) - ORDER
        sums = np.zeros((len(lengths) + 1, len(self.languages)))
        own = np.flatnonzero(lengths > 0)
        if len(own):
            # a text's first byte is predicted from the padding before it; the padding itself costs nothing
            ends = np.stack([edges[:-1][own], edges[1:][own] - ORDER], 1).ravel()
            cost = np.concatenate([cost, np.zeros((ORDER + 1, cost.shape[1]), cost.dtype)])
            sums[own] = np.add.reduceat(cost, ends, axis=0, dtype=np.float64)[::2]
        return sums[:-1], lengths


def _padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each text after ``ORDER`` zero bytes, and where each begins."""
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    edges = at + ORDER * np.arange(len(at))
    out = np.zeros(int(edges[-1]), np.uint8)
    out[np.arange(len(data)) + ORDER * np.repeat(np.arange(1, len(at)), np.diff(at))] = data
    return out, edges


def _count_runs(batches):
    for batch in batches:
        names = np.asarray(batch.column(1).to_pylist(), object)
        for at, texts in pieces(batch.column(0)):
            data, edges = _padded(texts)
            if len(data) <= ORDER:
                continue
            wide = data.astype(np.uint32)
            runs = (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]
            part = np.repeat(np.arange(len(texts)), np.diff(edges))[: len(runs)]
            inner = np.arange(len(runs)) < (edges[1:] - ORDER)[part]
            for name in np.unique(names[at : at + len(texts)]):
                gram, n = np.unique(runs[inner & (names[at : at + len(texts)][part] == name)], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(gram), pa.string()), "gram": gram.astype(np.int64), "n": n})


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_bytes: int = 2_000_000) -> ContextTrees:
    """Context trees from labelled texts; rows with a null text or label are left out.

    Languages with more than ``sample_bytes`` of text are sampled by a hash of the text down to about that size,
    so the model stays small however large the table is; whole texts are used. No rows give a model without
    languages.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes"))
    place = F.shiftrightunsigned(F.xxhash64("text"), 32) / F.lit(2.0**32)
    sample = rows.join(few_rows(sizes), "lang").filter(place * F.col("bytes") < sample_bytes).select("text", "lang")
    grams = sample.mapInArrow(_count_runs, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return ContextTrees(grams.toPandas())


def _predict(trees: ContextTrees, texts: pa.Array) -> pa.StructArray:
    bits, lengths = trees.code_lengths(texts) if trees.languages else (np.zeros((len(texts), 1)), np.zeros(len(texts)))
    best = bits.argmin(1)
    least = bits[np.arange(len(bits)), best]
    # chance of the winner if all languages are equally likely beforehand
    score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
    worded = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False) & bool(trees.languages)
    names = np.asarray([*trees.languages, UNKNOWN], object)
    return pa.StructArray.from_arrays(
        [
            pa.array(names[np.where(worded, best, len(names) - 1)], pa.string()),
            pa.array(np.where(worded, score, 0.0)),
            pa.array(np.where(worded, least / np.maximum(lengths, 1), 0.0)),
        ],
        ["lang", "score", "bits_per_byte"],
    )


def language_of(trees: ContextTrees, docs: DataFrame) -> Callable[[Column], Column]:
    """A function that maps a text column of ``docs``' session to ``lang, score, bits_per_byte``.

    ``score`` is the chance of the named language against the others. Texts without letters and null texts are
    ``und`` with score 0; ties go to the first language in code-point order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        parts = [_predict(shared.value, part) for _, part in pieces(texts)]
        return pa.concat_arrays(parts) if parts else _predict(shared.value, texts)

    return predict
