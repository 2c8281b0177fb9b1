"""From raw documents to training batches, one written table after another.

``STAGES`` lists the steps in order.  Each is a function of ``(spark, docs, data_dir)`` over
what the one before it kept; all but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoscope.llm.exact_dedup import drop_exact_duplicates
from cargoscope.llm.jaccard_join import drop_similar
from cargoscope.llm.mixing import mixed
from cargoscope.llm.packing import packed_documents
from cargoscope.llm.queries import vocabulary_path
from cargoscope.llm.storage import row_place, work_table, written
from cargoscope.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labels table, rejects."""
    return drop_toxic(docs, work_table(spark, data_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put all documents in an order that interleaves the sources by weight."""
    return mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal all documents to batches of similar length, which follow the order of the mix."""
    return packed_documents(docs, vocabulary_path(), row_place(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = work_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
