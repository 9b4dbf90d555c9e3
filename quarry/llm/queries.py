"""Each operator applied to a whole table of a folder, with its result as plain columns.

Texts, spans and ids are reported through counts and digests, so results stay small and can be compared between
runs; the operators themselves return the real thing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, filter_audit, language_id, mixing, near_duplicates, personal_data, repeated_lines, secrets
from quarry.llm import sharding, token_alignment, token_counts, token_files, vector_search
from quarry.session import run_dir
from quarry.sources.tables import read_table


def _of_kind(spans: str, kind: int | str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest tell how good it is."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    predict = language_id.language_of(language_id.fit(docs.filter(~held_out)), docs)
    found = docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_byte")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document enter a mix in which sources weigh 1, 2, 3, repeating."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    docs = read_table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_counts.token_counter()(F.col("text")).alias("c")
    )
    return counted.select("doc_id", "n_bytes", "c.n_tokens", (F.col("c.n_tokens") > 4096).alias("over_limit"), "c.n_fitting")


def stored_token_ids(spark: SparkSession, tables_dir: str, end: int = 2) -> DataFrame:
    """Write all documents' token ids to compressed files, read them back, and report each document's place and checksum."""
    path = f"{run_dir(spark, 'token_ids')}/ids"
    token_files.write_token_ids(read_table(spark, tables_dir, "documents"), path, end)
    return token_files.read_token_ids(spark, path, digests=True).withColumnRenamed("key", "doc_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of exact and near copies that every document belongs to, named by its smallest doc_id."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item, and the items concerned."""
    docs = read_table(spark, tables_dir, "documents")
    found = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"), into="found")
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("found")).alias("contaminated"),
    )


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and sentences that an earlier document already has, with their places in both."""
    return repeated_lines.repeated_units(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a slot in it for every document, in 24 shards of near-equal bytes."""
    placed = sharding.shard_documents(read_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and where they stand."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    counts = [_of_kind("strong", k).alias(f"n_{name}") for k, name in enumerate(secrets.STRONG)]
    return found.select(
        "doc_id", *counts, F.sha2(secrets.written(F.col("strong")), 256).alias("base_sha256"), secrets.written(F.col("spans")).alias("spans")
    )


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from every language's documents in each of their 120 orders."""
    cells = filter_audit.failed_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return filter_audit.audit_orders(cells, "ABCDE")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies group and link in every document, and how usual these links are."""
    found = token_alignment.align_tokens(read_table(spark, tables_dir, "documents"), digests=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    always = [name for name, kind in personal_data.KINDS.items() if kind.always]
    counts = [_of_kind("spans", k).alias(f"n_{k}") for k in always]
    base = F.filter("spans", lambda s: s["kind"].isin(always))
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.written(base), 256).alias("base_sha256"), personal_data.written(F.col("spans")).alias("spans")
    )
