"""Exact nearest vectors by inner product, skipping blocks that cannot hold a result.

Vectors are stored in blocks with the largest and smallest value of each component. For a query these give an
upper bound on every score in the block. A query visits the blocks from the highest bound down and stops as soon
as the bound falls below its k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256  # vectors
PACKED = "id_bytes binary, value_bytes binary, n int, size int"


def whole_components(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id, v``: components as whole numbers, floor(scale * x). Vectors that are null, or hold a null or
    non-finite component, are left out."""
    usable = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.coalesce(usable, F.lit(False)) & F.col(key).isNotNull())
    return rows.select(F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def _pack(most: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            vectors = batch.column(1)
            sizes = np.diff(vectors.offsets.to_numpy())
            values = vectors.flatten().to_numpy()
            starts = np.cumsum(np.concatenate([[0], sizes]))
            for size in np.unique(sizes):  # only vectors of one length can be multiplied
                rows = np.flatnonzero(sizes == size)
                for at in range(0, len(rows), most):
                    part = rows[at : at + most]
                    matrix = values[starts[part][:, None] + np.arange(size)]
                    row = [[ids[part].tobytes()], [matrix.astype(np.int64).tobytes()], [len(part)], [int(size)]]
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, _TYPES)], ["id_bytes", "value_bytes", "n", "size"])

    return pack


_TYPES = (pa.binary(), pa.binary(), pa.int32(), pa.int32())


def _unpack(row) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row.id_bytes, np.int64), np.frombuffer(row.value_bytes, np.int64).reshape(row.n, row.size)


def best_in_blocks(query_ids: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple]:
    """``query, vector, score`` of each query's ``k`` best other vectors; ties go to the smaller id."""
    high = np.stack([values.max(0) for _, values in blocks])
    low = np.stack([values.min(0) for _, values in blocks])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    for query, vector, bound in zip(query_ids.tolist(), queries, bounds):
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for b in np.argsort(-bound, kind="stable"):
            if len(scores) == k and bound[b] < scores[-1]:
                break
            others = blocks[b][0] != query
            ids = np.concatenate([ids, blocks[b][0][others]])
            scores = np.concatenate([scores, (blocks[b][1] @ vector)[others]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        yield from ((query, i, s) for i, s in zip(ids.tolist(), scores.tolist()))


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    scale: int = 256,
    vectors_per_task: int = 16_384,
    queries_per_task: int = 1_024,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` highest inner products with other vectors.

    Both tables are packed into blocks, vectors by ranges of their ids. Every group of blocks meets every group of
    queries in a task of its own, so a task stays small whatever the tables' sizes; the best of all groups are
    then merged. A query with fewer than ``k`` others gets them all; vectors of different lengths are not
    compared; rows with equal ids are never compared with each other; empty tables give an empty result.
    """
    stored, asked = whole_components(vectors, key, vector, scale), whole_components(queries, key, vector, scale)
    groups = max(1, -(-stored.count() // vectors_per_task))
    batches = max(1, -(-asked.count() // queries_per_task))
    part = F.spark_partition_id()
    blocks = stored.repartitionByRange(groups, "id").sortWithinPartitions("id").mapInArrow(_pack(BLOCK), PACKED)
    blocks = blocks.withColumn("part", F.pmod(part, F.lit(groups))).withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    packs = asked.repartition(batches, "id").mapInArrow(_pack(BLOCK), PACKED)
    packs = packs.withColumn("batch", F.pmod(part, F.lit(batches))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        for ask in asking.itertuples():
            alike = [_unpack(b) for b in held.itertuples() if b.size == ask.size]
            if alike:
                found += best_in_blocks(*_unpack(ask), alike, k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    together = packs.groupBy("part", "batch").cogroup(blocks.groupBy("part", "batch"))
    found = together.applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
