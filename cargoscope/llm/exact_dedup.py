"""Exact duplicates by sorting the content.

Sampled splitters deal normalised texts to tasks by range, each task sorts its share with
spilling, and equal texts end up next to each other, where neighbours are compared in full.
The range key ends with the document identifier, so a text with very many copies is spread
over several tasks; only the groups that touch the edge of a task are joined up afterwards.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
import pyspark.sql.functions as F

from cargoscope.llm.storage import written

# Leading characters by which splitters are drawn; ties go by digest and identifier.
SPLITTER_CHARS = 32


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours; emit each run once its size and ends are known.

    Only identifiers and digests of the open run are held, never its texts.
    """
    task = TaskContext.get().partitionId()
    held: list[tuple[np.ndarray, str]] = []
    last_text = last_sha = None
    first_run = True

    def close(edge: bool) -> pa.RecordBatch:
        ids = np.concatenate([h[0] for h in held])
        n = len(ids)
        return pa.RecordBatch.from_pydict({
            "doc_id": ids, "text_sha256": pa.array([held[0][1]] * n, pa.string()),
            "low": np.full(n, ids.min()), "high": np.full(n, ids.max()), "size": np.full(n, n, np.int64),
            "edge": np.full(n, edge), "task": np.full(n, task, np.int32)})

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, text, sha = (batch.column(k) for k in range(3))
        ids = ids.to_numpy(zero_copy_only=False)
        same = np.zeros(len(ids), bool)
        same[0] = last_sha == sha[0].as_py() and last_text == text[0].as_py()
        if len(ids) > 1:
            same[1:] = pc.equal(text.slice(1), text.slice(0, len(ids) - 1)).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(~same)
        bounds = np.concatenate([starts, [len(ids)]])
        if len(starts) == 0 or starts[0] > 0:
            held.append((ids[:bounds[0]], last_sha))
        if len(starts):
            if held:
                yield close(first_run)
                held, first_run = [], False
            inner = starts[:-1]
            if len(inner):
                sizes = np.diff(starts)
                stop = starts[-1]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids[:stop][starts[0]:], "text_sha256": sha.slice(starts[0], stop - starts[0]),
                    "low": np.repeat(np.minimum.reduceat(ids[:stop], inner), sizes),
                    "high": np.repeat(np.maximum.reduceat(ids[:stop], inner), sizes),
                    "size": np.repeat(sizes, sizes).astype(np.int64),
                    "edge": np.repeat(np.arange(len(inner)) == 0, sizes) & first_run,
                    "task": np.full(stop - starts[0], task, np.int32)})
                first_run = False
            held = [(ids[starts[-1]:], sha[int(starts[-1])].as_py())]
        last_text, last_sha = text[len(ids) - 1].as_py(), sha[len(ids) - 1].as_py()
    if held:
        yield close(True)


def _folded() -> Column:
    """The text by which documents are compared."""
    return F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Group documents whose texts are equal but for the case of the letters A to Z.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null text counts as
    empty.  Of each group the row with the ``keep`` ("smallest" or "largest") identifier
    stays.  Returns one row for each document: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  Rows without an identifier are not reported, and an empty table gives an
    empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    keyed = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), _folded().alias("text"))
             .where(F.col("doc_id").isNotNull())
             .withColumn("text_sha256", F.sha2(F.col("text").cast("binary"), 256)))
    order = [F.substring("text", 1, SPLITTER_CHARS), F.col("text_sha256"), F.col("doc_id")]
    runs = (keyed.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_groups, "doc_id long, text_sha256 string, low long, high long, size long,"
                                 " edge boolean, task int"))
    runs = written(runs, "text-runs")
    # At most two runs of each task touch its edge, so this table has two rows for a task at most.
    edges = (runs.where("edge").groupBy("text_sha256", "task")
             .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max("size").alias("size"))
             .groupBy("text_sha256")
             .agg(F.min("low").alias("all_low"), F.max("high").alias("all_high"), F.sum("size").alias("all_size")))
    own, whole = ("low", "all_low") if keep == "smallest" else ("high", "all_high")
    keep_id = F.coalesce(whole, own)
    return (runs.join(F.broadcast(edges), "text_sha256", "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("all_size", "size").alias("group_size"),
                    (F.col("doc_id") == keep_id).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` without the rows that repeat another row's text; all columns stay as they are.

    Rows without an identifier stay.  An identifier may have several rows: each is judged by its
    own text, and of rows with equal identifiers and texts one stays.
    """
    copies = written(exact_duplicates(docs, keep).groupBy("doc_id", "text_sha256")
                     .agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).where("not kept or rows > 1"),
                     "text-copies")
    # Rows travel as one column, so no column of theirs can clash with the keys.
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.sha2(_folded().cast("binary"), 256).alias("text_sha256"))
    keys = ["doc_id", "text_sha256"]
    single = keyed.join(copies, keys, "left_anti").select("row.*")
    repeated = copies.where("kept")
    if repeated.isEmpty():
        return single
    return single.union(keyed.join(repeated, keys, "left_semi").dropDuplicates(keys).select("row.*"))
