"""Operators that compare documents with each other, against brute force on small rows."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import near_duplicates, sharding, vector_search


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(700)]
    rows += [(700, rows[0][1]), (750, rows[0][1]), (701, None), (702, [None] * 8), (703, [float("nan")] * 8), (704, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), vectors_per_task=200, queries_per_task=5).collect()
    usable = [(i, np.floor(np.array(v, np.float32).astype(float) * 256)) for i, v in rows if i not in (701, 702, 703, 704)]
    want = set()
    for q, v in usable:
        if q % 50 == 0:
            best = sorted((-int(v @ w), i) for i, w in usable if i != q)[:5]
            want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want


def shares(sizes):
    """Shares by repeated cutting, as the rule is worded."""
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    left, free, target = float(sum(sizes.values())), set(sizes), {}
    while free:
        part = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        over = {s for s in free if part[s] > 3 * sizes[s]}
        if not over:
            return target | part
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        free -= over
    return target


def test_pipeline_stages(spark, odd):
    # columns with the names that the stages use themselves stay as they are
    clashing = ["found", "kept", "mix", "cuts", "node", "crc", "nth", "_found", "_source", "_size", "component"]
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumns({c: F.col("doc_id") for c in clashing})
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd).count() == 0, name
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns, name
        docs = kept.checkpoint()
        assert docs.filter(" or ".join(f"not {c} <=> doc_id" for c in clashing)).count() == 0, name
    placed = sharding.with_shards(docs.withColumn("shard", F.lit("clash")))
    assert placed.columns == [*docs.columns, "shard", "slot"] and placed.count() == docs.count()
    assert corpus_pipeline.run(spark, odd).groupBy("shard").agg((F.max("slot") + 1 == F.count("*")).alias("ok")).filter("not ok").count() == 0
