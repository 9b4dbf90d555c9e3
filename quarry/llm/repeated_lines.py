"""Remove lines, and passages inside lines, that occur in more than one place.

Every line is compared whole, however short. A passage pasted into the middle of a line is found by its sentences:
each stretch of them that just reaches a least number of words is compared too, so that many short sentences count
as one long one does. Letters are compared in lower case with blanks collapsed. Of each line or stretch the earliest
occurrence stays; all others are reported with their places in the original text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

LINE = re.compile(r"\S[^\r\n]*")
SENTENCE_END = re.compile(r"[.!?]+(?=\s)|[。！？｡]+")
# Thai to Burmese, Khmer, kana and Chinese characters: written without blanks between words
UNSPACED = re.compile(r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF]")


def count_words(normal: str) -> int:
    """Words of a text with single blanks; a character of a script without blanks counts as a word."""
    spaced = normal.count(" ") + 1
    if normal.isascii():
        return spaced
    apart, unspaced = UNSPACED.subn(" ", normal)
    return unspaced + sum(any(map(str.isalnum, word)) for word in apart.split()) if unspaced else spaced


def units_of(text: str, min_words: int) -> Iterator[tuple[int, int, int, str]]:
    """``start, end, n_words, normal text`` of every line, and of the stretches of sentences in it.

    From each sentence on, and up to each sentence, the shortest stretch of ``min_words`` words or more is taken.
    So all sentences of a repeated passage of that length stand in a stretch that is repeated as well.
    """
    for line in LINE.finditer(text):
        sentences, at = [], line.start()
        for end in [*(m.end() for m in SENTENCE_END.finditer(text, at, line.end())), line.end()]:
            piece = text[at:end]
            if normal := " ".join(piece.lower().split()):
                sentences.append((end - len(piece.lstrip()), at + len(piece.rstrip()), normal))
            at = end
        upto = [0]
        for _, _, normal in sentences:
            upto.append(upto[-1] + count_words(normal))
        n = len(sentences)
        stretches = {(0, n)}
        if n > 1:
            stretches |= {(i, j) for i in range(n) if (j := bisect_left(upto, upto[i] + min_words)) <= n}
            stretches |= {(i, j) for j in range(1, n + 1) if (i := bisect_right(upto, upto[j] - min_words) - 1) >= 0}
        for i, j in stretches:
            yield sentences[i][0], sentences[j - 1][1], upto[j] - upto[i], " ".join(s[2] for s in sentences[i:j])


def _units(min_words: int):
    def cut(batches):
        for batch in batches:
            docs, starts, ends, sizes, digests = [], [], [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for start, end, n_words, normal in units_of(text or "", min_words):
                    docs.append(key)
                    starts.append(start)
                    ends.append(end)
                    sizes.append(n_words)
                    digests.append(hashlib.blake2b(normal.encode(), digest_size=16).digest())
                    if len(docs) >= 50_000:
                        yield _batch(docs, starts, ends, sizes, digests)
                        docs, starts, ends, sizes, digests = [], [], [], [], []
            yield _batch(docs, starts, ends, sizes, digests)

    return cut


def _batch(docs, starts, ends, sizes, digests) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
    names = ("doc", "start", "end", "n_words", "digest")
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip((docs, starts, ends, sizes, digests), kinds)], names)


def repeated_units(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 8) -> DataFrame:
    """Every repeated line or stretch of sentences but the earliest: ``key, start, end, n_words, kept_<key>, kept_start``.

    Places are code points, end exclusive. Documents rank by their integer key (null last), then units by place.
    Lines count at any length, and passages inside a line from ``min_words`` words on, since single short sentences
    recur by chance. Places may overlap: a repeated line is reported, and so are the stretches in it. Null and empty
    texts have no units; rows that share a key and a place count as one occurrence.

    The earliest place of each digest is found by an aggregate that combines before the shuffle. Only digests
    that occur twice or more are joined back, and a very frequent one is split by adaptive execution.
    """
    units = docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(
        _units(min_words), "doc long, start int, end int, n_words int, digest binary"
    )
    place = F.struct(F.col("doc").isNull().alias("last"), "doc", "start")
    first = units.groupBy("digest").agg(F.min(place).alias("kept"), F.count("*").alias("n")).filter("n > 1").select("digest", "kept")
    # a computed key has the first places dealt out anew: only a join of two shuffled tables is split where it is uneven
    first = first.withColumn("digest", F.substring("digest", 1, 16))
    later = units.join(first, "digest").filter(place != F.col("kept"))
    return later.select(
        F.col("doc").alias(key), "start", "end", "n_words", F.col("kept.doc").alias(f"kept_{key}"), F.col("kept.start").alias("kept_start")
    )


@F.arrow_udf(StringType())
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the given code-point ranges, which are sorted and may overlap."""
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
        kept, at = [], 0
        for cut in cuts or ():
            kept.append(text[at : max(at, cut["start"])])
            at = max(at, cut["end"])
        out.append("".join([*kept, text[at:]]) if cuts else text)
    return pa.array(out, pa.string())


def remove_repeated_units(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 8) -> DataFrame:
    """The documents without their repeated lines and passages; other columns are unchanged."""
    spans = repeated_units(docs, key, text, min_words).groupBy(F.col(key).alias("_key"))
    cuts = spans.agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    joined = docs.join(cuts, F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.withColumn(text, _without(F.col(text), F.col("_spans"))).drop("_key", "_spans")
