"""Align the tokens of two vocabularies on the same texts, and tell which ids usually stand for each other.

Both token sequences cover the same bytes. Every token points to the token of the other sequence that holds its last
byte, the farthest one it overlaps. Following these pointers from any token leads to the next byte at which both
sequences end a token. Successors are doubled for all tokens at once (a pointer to a pointer becomes one), so after a
few rounds each token names its group by the token where the group ends.

How often two ids are linked is a count over the whole table. Texts are therefore aligned in blocks that keep the
different id pairs they contain; only these pairs, not the links of every text, are counted and joined by Spark.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.llm.words import pieces
from quarry.session import run_dir

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
BLOCK_BYTES = 1 << 20  # of text; an id pair that occurs in many texts of a block is counted once
AT_ONCE_BYTES = 1 << 18  # of text that is aligned at once, to bound working memory
# how byte-level vocabularies of this kind split texts before merging
SPLITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_GAP = re.compile(r"\s{1000}")


def byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, the others,
    in order, for those from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """Ids by a byte-level vocabulary, and the bytes of every id in ``table``.

    Where ids are numbered in the order of their merges, which the file tells, the ids follow from the vocabulary alone
    and a faster encoder gives them. It can't take very long runs of white space; these are left to the file's own one.
    """

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            parts, byte = json.load(file), byte_of()
        added = {t["content"] for t in parts["added_tokens"]}
        ids = {bytes(map(byte.__getitem__, t)): i for t, i in parts["model"]["vocab"].items() if t not in added}
        self.table = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.table[i] = token
        joined = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in parts["model"]["merges"]]
        merged = [parts["model"]["vocab"][m] for m in joined]
        before = parts.get("pre_tokenizer") or {}
        usual = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space") and not parts.get("normalizer")
        self.fast = None
        if usual and merged == sorted(merged) and len(ids) == len(merged) + 256 and min(merged, default=256) == 256:
            self.fast = tiktoken.Encoding("bytes", pat_str=SPLITS, mergeable_ranks=ids, special_tokens={})

    @cached_property
    def tokenizer(self):
        """Loaded only when a text needs it."""
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [self._ids(" " + t) for t in texts]

    def _ids(self, text: str) -> np.ndarray:
        if self.fast and not LONG_GAP.search(text):
            return self.fast.encode_to_numpy(text, disallowed_special=())
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


class PieceTokens:
    """Ids by a vocabulary of word pieces, which puts a blank before the text, and the bytes of every id in ``table``."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces_ = map(model.id_to_piece, range(model.get_piece_size()))
        self.table = [
            bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces_)
        ]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode(texts, num_threads=1)]


class Side:
    """The tokens of several texts by one vocabulary, one after the other."""

    def __init__(self, table: pa.Array, ids: list[np.ndarray]):
        self.ids = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int64)
        self.first = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int64)
        self.bytes = table.take(pa.array(self.ids))
        self.ends = np.frombuffer(self.bytes.buffers()[1], np.int64)[1 : len(self.ids) + 1]
        self.edges = np.concatenate([[0], self.ends])[self.first]  # where texts begin and end

    def spells(self, i: int, text: bytes) -> bool:
        data = self.bytes.buffers()[2]
        return data is not None and data.slice(self.edges[i], self.edges[i + 1] - self.edges[i]).equals(pa.py_buffer(text))


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of both sequences, the token of the second one with which its group ends.

    ``ends`` are the byte positions where tokens end, ``at`` the number of the token at each byte.
    """
    n = len(ends_a)
    target_b = at_a[ends_b - 1]
    closed = ends_a[target_b] == ends_b
    successor = np.concatenate([n + at_b[ends_a - 1], np.where(closed, n + np.arange(len(ends_b)), target_b)])
    while True:
        doubled = successor[successor]
        if (doubled == successor).all():
            return successor[:n] - n, successor[n:] - n
        successor = doubled


class Aligned:
    """Two token sequences over the same bytes: their groups and the links between overlapping tokens."""

    def __init__(self, a: Side, b: Side):
        at_a, at_b = (np.repeat(np.arange(len(s.ids)), np.diff(s.ends, prepend=0)) for s in (a, b))
        self.a, self.b = a, b
        self.group_a, self.group_b = group_ends(a.ends, b.ends, at_a, at_b) if len(a.ids) else (np.zeros(0, np.int64),) * 2
        low = at_b[np.concatenate([[0], a.ends[:-1]])] if len(a.ids) else np.zeros(0, np.int64)
        wide = at_b[a.ends - 1] - low + 1
        self.first = np.concatenate([[0], np.cumsum(wide)])[a.first]  # of each text's links
        at = np.arange(wide.sum())
        self.pairs = np.repeat(a.ids << 32, wide) | b.ids[at - np.repeat(np.cumsum(wide) - wide - low, wide)]

    def written(self, texts_a: pa.Array, texts_b: pa.Array) -> list[memoryview]:
        """``a1,a2|b1;a3|b2,b3`` per text: the ids of each group on both sides. The tables hold each id in decimal, followed by
        a comma, then with the other mark (``|`` or ``;``), then, for the end of a text, with none."""
        a, b = self.a, self.b
        closes = np.diff(self.group_a, append=-1) != 0
        ends = np.diff(self.group_b, append=-1) != 0
        last = np.zeros(len(b.ids), bool)
        last[b.first[1:][np.diff(b.first) > 0] - 1] = True
        ids = len(texts_a) // 3
        codes = np.empty(len(a.ids) + len(b.ids), np.int64)
        before = np.concatenate([[0], np.flatnonzero(ends) + 1])  # first token of every group
        group = np.cumsum(closes) - closes
        codes[np.arange(len(a.ids)) + before[group]] = a.ids + closes * ids
        until = np.flatnonzero(closes) + 1
        codes[np.arange(len(b.ids)) + until[np.cumsum(ends) - ends]] = len(texts_a) + b.ids + (ends.astype(np.int64) + last) * (len(texts_b) // 3)
        text = pa.concat_arrays([texts_a, texts_b]).take(pa.array(codes))
        places = np.frombuffer(text.buffers()[1], np.int64)[a.first + b.first]
        data = memoryview(text.buffers()[2] or b"")
        return [data[i:j] for i, j in zip(places, places[1:])]


class Aligner:
    def __init__(self, file_a: str, file_b: str):
        self.a, self.b = ByteTokens(file_a), PieceTokens(file_b)
        self.bytes = [pa.array(side.table, pa.large_binary()) for side in (self.a, self.b)]
        marks = (",|", ",;")
        self.texts = [
            pa.array([f"{i}{mark}" for mark in (*m, "") for i in range(len(side.table))], pa.large_string()) for side, m in zip((self.a, self.b), marks)
        ]

    def align(self, texts: list[str]) -> Aligned:
        """Texts of which either vocabulary spells other bytes than a blank and the text have no tokens."""
        ids = [[i if t else i[:0] for t, i in zip(texts, side.ids(texts))] for side in (self.a, self.b)]
        sides = [Side(table, found) for table, found in zip(self.bytes, ids)]
        good = [not t or all(s.spells(i, b" " + t.encode()) for s in sides) for i, t in enumerate(texts)]
        if not all(good):
            sides = [Side(table, [i if g else i[:0] for g, i in zip(good, found)]) for table, found in zip(self.bytes, ids)]
        return Aligned(*sides)


_aligners: dict[tuple[str, str], Aligner] = {}  # per Python process, shared by its tasks


def _packed(codes: np.ndarray, counts: list[int]) -> bytes:
    """Codes of each text in rising order, as differences, by byte plane: small once compressed."""
    owner = np.repeat(np.arange(len(counts)), counts)
    ranked = np.sort(owner << 32 | codes) & 0xFFFFFFFF
    steps = np.diff(ranked, prepend=0).astype("<i4")
    return pa.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(4, n).T).view("<i4").ravel(), dtype=np.int64)


def _align(files: tuple[str, str], digests: bool, schema: pa.Schema):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if files not in _aligners:
            _aligners[files] = Aligner(*files)
        aligner, number = _aligners[files], 0
        for batch in batches:
            for at, texts in pieces(batch.column(1), BLOCK_BYTES):
                row = {name: [] for name in ("n_a", "n_b", "n_groups", "n_links", "groups")}
                linked = []
                for _, some in pieces(texts, AT_ONCE_BYTES):
                    found = aligner.align([t or "" for t in some.to_pylist()])
                    linked.append(found.pairs)
                    closed = np.concatenate([[0], np.cumsum(np.diff(found.group_b, prepend=-1) != 0)])
                    for name, first in (("n_a", found.a.first), ("n_b", found.b.first), ("n_groups", closed[found.b.first]), ("n_links", found.first)):
                        row[name] += np.diff(first).tolist()
                    row["groups"] += [sha256(g).hexdigest() if digests and len(g) else bytes(g).decode() for g in found.written(*aligner.texts)]
                different = pa.array(np.concatenate(linked)).dictionary_encode()
                codes, pairs = different.indices.to_numpy().astype(np.int64), different.dictionary
                row |= {
                    "block": number, "keys": batch.column(0).slice(at, len(texts)).to_pylist(), "links": _packed(codes, row["n_links"]),
                    "pairs": pairs.to_numpy(), "times": np.bincount(codes, minlength=len(pairs)),
                }
                number += 1
                yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

    return align


def _score(block: pa.Table, counts: pa.Table) -> pa.Table:
    total, best = np.zeros((2, len(counts)), np.int64)
    place = counts["code"].to_numpy()
    total[place], best[place] = counts["total"].to_numpy(), counts["best"].to_numpy()
    row = block.drop_columns(["part", "block", "links"]).to_pylist()[0]
    n_links = np.array(row["n_links"], np.int64)
    codes = _unpacked(block["links"][0].as_py(), int(n_links.sum()))
    ends = np.cumsum(n_links)
    for name, values in (("n_best", best[codes]), ("count_sum", total[codes])):
        sums = np.concatenate([[0], np.cumsum(values)])
        row[name] = sums[ends] - sums[ends - n_links]
    kinds = {"key": block["keys"].type.value_type, "groups": pa.string()}
    names = ["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    return pa.table({n: pa.array(row["keys" if n == "key" else n], kinds.get(n, pa.int64())) for n in names})


def align_tokens(
    docs: DataFrame, key: str = "doc_id", text: str = "text", digests: bool = False, byte_file: str | None = None, piece_file: str | None = None
) -> DataFrame:
    """``key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` for every row of ``docs``.

    A is the encoding of a blank and the text by a byte-level vocabulary, B that of the text by one of word pieces. A
    group ends at each byte where tokens of both end. Links are pairs of overlapping tokens. An id pair's count is
    how many links of the whole table have it; ``n_best`` counts the links whose pair is the most frequent of its B id
    (or ties with it) and ``count_sum`` adds up the counts of all links. ``groups`` lists the ids, as in
    ``a1,a2|b1;a3|b2,b3``, or with ``digests`` the SHA-256 of that.

    Null and empty texts, and texts that a vocabulary changes, have no tokens: zeros and an empty ``groups``. Repeated
    rows, equal keys and null keys each give their own row. Other columns are ignored. The vocabulary files must be
    readable on every executor; they default to files in ``TOKENIZER_DIR``.
    """
    spark, folder = docs.sparkSession, os.environ.get("TOKENIZER_DIR", "")
    files = (byte_file or os.path.join(folder, FILES[0]), piece_file or os.path.join(folder, FILES[1]))
    kind = docs.select(F.col(key)).schema[0].dataType.simpleString()
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    stored = f"block int, keys array<{kind}>, {', '.join(f'{n} array<long>' for n in numbers)}, groups array<string>, links binary, pairs array<long>, times array<long>"
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = to_arrow_schema(StructType.fromDDL(stored))
    path = f"{run_dir(spark, 'token_alignment')}/blocks"
    blocks = rows.mapInArrow(_align(files, digests, schema), stored).withColumn("part", F.spark_partition_id())
    blocks.write.parquet(path)

    met = spark.read.parquet(path).select("part", "block", F.posexplode(F.arrays_zip("pairs", "times")).alias("code", "p")).select("part", "block", "code", "p.*")
    totals = met.groupBy("pairs").agg(F.sum("times").alias("total")).withColumn("b", F.expr("pairs & 4294967295"))
    most = totals.groupBy("b").agg(F.max("total").alias("most"))  # a row per id of the second vocabulary
    totals = totals.join(F.broadcast(most), "b").select("pairs", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    counts = met.join(totals, "pairs").select("part", "block", "code", "total", "best")
    texts = spark.read.parquet(path).drop("pairs", "times")
    scored = f"key {kind}, " + ", ".join(f"{n} long" for n in [*numbers, "n_best", "count_sum"]) + ", groups string"
    # blocks without any link have no counts
    done = texts.groupBy("part", "block").cogroup(counts.groupBy("part", "block")).applyInArrow(_score, scored)
    return done.withColumnRenamed("key", key)
