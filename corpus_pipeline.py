"""Prepare a training corpus from a table of documents, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents that the stage before it kept, and the
folder of tables, and returns the documents it keeps; :func:`run` writes every stage's result as Parquet and hands
it on. The last stage adds each document's shard and slot. Every stage keeps columns it doesn't know, whatever their
names, and turns an empty table into an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, language_id, mixing, near_duplicates, sharding
from quarry.llm.words import spare_name
from quarry.session import run_dir
from quarry.sources.tables import read_table

MOST_BITS = 7.0  # a byte of prose takes about 2 bits, one of random characters 6 or more


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; texts without letters, null texts and texts
    that no language explains go. Without labels nothing stays."""
    predict = language_id.language_of(language_id.fit(docs), docs)
    name = spare_name(docs, "found")
    found = docs.withColumn(name, predict(F.col("text")))
    return found.filter((F.col(name)["lang"] != language_id.UNKNOWN) & (F.col(name)["bits_per_byte"] <= MOST_BITS)).drop(name)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of every group of exact and near copies. Rows that share
    a doc_id are one document and stay together."""
    classes = near_duplicates.near_duplicates(docs)
    name = spare_name(docs, "kept")
    kept = classes.filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias(name))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept[name]), "left_semi")


def without_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is copied from benchmark items. Others stay as they are."""
    name = spare_name(docs, "found")
    found = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"), name)
    return found.filter(~decontamination.is_contaminated(F.col(name))).drop(name)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights; a document taken twice is two rows."""
    name = spare_name(docs, "mix")
    mix = mixing.mix_sources(docs, name)
    copies = F.array_repeat(F.lit(0), F.col(name)["copies"])  # empty for documents that are left out
    return mix.withColumn(name, F.explode(copies)).drop(name)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``, instead of columns of these names: 24 shards of near-equal bytes, in order of doc_id."""
    return sharding.with_shards(docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each),
    ("test items", without_test_items),
    ("source mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
