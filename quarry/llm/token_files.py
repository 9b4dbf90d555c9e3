"""Store the token ids of documents as compressed files, and read them back.

The files are Parquet, written and read by Spark, so they live wherever the cluster's data does and survive lost
tasks. A row holds whole documents of a few million ids: their keys and lengths, and their ids as coded by
:mod:`quarry.llm.id_coder`, whose blocks carry checksums. Rows are in order of the documents' keys.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.id_coder import Coded, decode, encode
from quarry.llm.token_alignment import LONG_GAP, ByteTokens

TOKENIZER = "byte_bpe_50k.json"
SEGMENT_IDS = 4_000_000
KINDS = {
    "segment": pa.int32(), "docs": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "n": pa.int64(), "block": pa.int32(),
    "ids": pa.binary(), "counts": pa.binary(), "digits": pa.binary(), "crc32": pa.binary(), "payload": pa.binary(),
}
STORED = (
    "segment int, docs array<long>, lengths array<long>, n long, block int, ids binary, counts binary, digits binary, "
    "crc32 binary, payload binary"
)


class IdBytes:
    """Token ids of texts as little-endian 32-bit numbers.

    Most texts go through the faster encoder of :class:`ByteTokens`, which gives the same ids. Those with a special
    token's string, or very long white space, go through the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.fast = ByteTokens(tokenizer_file).fast
        self.special = [t["content"] for t in json.loads(self.tokenizer.to_str()).get("added_tokens", [])]

    def of(self, text: str) -> bytes:
        if self.fast and not LONG_GAP.search(text) and not any(s in text for s in self.special):
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


_encoders: dict[str, IdBytes] = {}  # per Python process, so that tasks share what they have encoded


def _segment(number: int, docs: list, parts: list[bytes]) -> pa.RecordBatch:
    coded = encode(np.frombuffer(b"".join(parts), "<u4").astype(np.int64))
    row = {"segment": number, "docs": docs, "lengths": [len(p) // 4 for p in parts]} | {
        k: v.tobytes() if isinstance(v, np.ndarray) else v for k, v in vars(coded).items()
    }
    return pa.RecordBatch.from_arrays([pa.array([row[k]], kind) for k, kind in KINDS.items()], list(KINDS))


def _write(tokenizer_file: str, end: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = IdBytes(tokenizer_file)
        encoder, last = _encoders[tokenizer_file], np.array([end], "<u4").tobytes()
        docs, parts, size, number = [], [], 0, 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts.append(encoder.of(text.as_py() or "") + last)
                docs.append(key)
                size += len(parts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield _segment(number, docs, parts)
                    docs, parts, size, number = [], [], 0, number + 1
        if docs:
            yield _segment(number, docs, parts)

    return write


def write_token_ids(docs: DataFrame, path: str, end: int, tokenizer_file: str | None = None, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, each followed by the id ``end``, to ``path`` in ascending order of the integer key.

    Null keys come first, null texts count as empty, and rows with equal keys are all written. The tokenizer file
    must be readable on every executor; it defaults to a file in ``TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key")
    coded = rows.mapInArrow(_write(tokenizer_file, end), STORED).withColumn("part", F.spark_partition_id())
    coded.write.option("compression", "none").parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            arrays = {k: np.frombuffer(row[k], np.int64 if k == "crc32" else np.int32) for k in ("ids", "counts", "digits", "crc32")}
            ids = decode(Coded(n=row["n"], block=row["block"], payload=row["payload"], **arrays)).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            ids_of = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
            size = len(ids_of)
            values = ([row["part"]] * size, [row["segment"]] * size, row["docs"], starts, ids_of)
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], ["part", "segment", "key", "at", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _read(batches):
        ids = batch.column("ids").to_pylist()
        sums = [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([zlib.crc32(i) for i in ids], pa.int64())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], *sums], ["part", "segment", "key", "at", "n_tokens", "ids_crc32"])


def read_token_ids(spark: SparkSession, path: str, digests: bool = False) -> DataFrame:
    """The documents in files written by :func:`write_token_ids`: ``key, start, ids`` with ids as little-endian 32-bit numbers.

    ``start`` counts the ids of all documents before. With ``digests``, ``n_tokens`` and ``ids_crc32`` stand in
    for the ids, so that only numbers leave the readers. Damaged blocks raise an error.
    """
    stored = spark.read.parquet(path)
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)  # a row per few million ids
    offsets = stored.select("part", "segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    columns = "n_tokens long, ids_crc32 long" if digests else "ids binary"
    docs = stored.mapInArrow(_digest if digests else _read, f"part int, segment int, key long, at long, {columns}")
    names = [c.split()[0] for c in columns.split(", ")]
    return docs.join(offsets, ["part", "segment"]).select("key", (F.col("first") + F.col("at")).alias("start"), *names)
