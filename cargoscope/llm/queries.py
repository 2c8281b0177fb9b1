"""The corpus operators over a folder of tables: one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cargoscope.llm import (credentials, exact_dedup, impact_index, jaccard_join, mixing, packing, passages, permutation_index,
                            source_audit, token_shards, toxicity, warc, whitening)
from cargoscope.llm.storage import work_table

WORD_VOCABULARY = "word_bpe_49k.json"


def vocabulary_path() -> str:
    """The word vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return permutation_index.every_twentieth(work_table(spark, data_dir, "embeddings"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token shards, reported from the files."""
    return token_shards.token_shard_checksums(work_table(spark, data_dir, "documents"), vocabulary_path())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts; the newest of each group stays."""
    return exact_dedup.exact_duplicates(work_table(spark, data_dir, "documents"), keep="largest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    return mixing.mix_sources(work_table(spark, data_dir, "documents"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with the number that look live."""
    return credentials.secret_report(work_table(spark, data_dir, "documents"))


def capture_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages as web archives, reported from the archives in the order of their history."""
    return warc.archived_pages(work_table(spark, data_dir, "pages"))


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in batches of similar length."""
    return packing.packed_documents(work_table(spark, data_dir, "documents"), vocabulary_path())


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and the offending sentences of every document."""
    return toxicity.toxicity_report(work_table(spark, data_dir, "documents"), work_table(spark, data_dir, "labels"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return jaccard_join.similar_groups(work_table(spark, data_dir, "documents"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents, also when edited."""
    return passages.repeated_passages(work_table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the 32 leading whitened components of all vectors."""
    return whitening.whitened_embeddings(work_table(spark, data_dir, "embeddings"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each apart."""
    return source_audit.divergence(work_table(spark, data_dir, "documents"))


def best_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth vector, exactly."""
    return impact_index.every_fiftieth(work_table(spark, data_dir, "embeddings"))
