"""Batches of documents of similar length.

Padding a batch to its longest document wastes tokens.  Dynamic programming over the
histogram of all lengths picks the bucket boundaries that waste least, and each bucket is
then cut into batches that fill a token budget.  Within a bucket documents keep a given order,
such as that of a mix of sources, or are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
import pyspark.sql.functions as F

from cargoscope.llm.storage import written
from cargoscope.llm.token_shards import tokenizer
from cargoscope.operators.ordering import broadcast_if_small, seeded_rank

BUCKETS = 16
TOKEN_BUDGET = 65_536
ROWS_PER_RANK_TASK = 10_000


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, n_buckets: int) -> list[int]:
    """Upper bounds of at most ``n_buckets`` buckets with the least total padding.

    ``lengths`` ascend and are distinct.  The padded size of a bucket is its largest length
    times its rows.  Best split points never move back as the last length grows, so each
    bucket count is solved by divide and conquer.
    """
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    best = np.concatenate([[0.0], rows[1:] * lengths])
    splits = []
    for _ in range(min(n_buckets, n) - 1):
        new, at = np.zeros(n + 1), np.zeros(n + 1, np.int64)
        todo = [(1, n, 0, n - 1)]
        while todo:
            low, high, first, last = todo.pop()
            if low > high:
                continue
            mid = (low + high) // 2
            tried = np.arange(first, min(last, mid - 1) + 1)
            cost = best[tried] + (rows[mid] - rows[tried]) * lengths[mid - 1]
            at[mid] = tried[np.argmin(cost)]
            new[mid] = cost.min()
            todo += [(low, mid - 1, first, at[mid]), (mid + 1, high, at[mid], last)]
        splits.append(at)
        best = new
    bounds, end = [], n
    for at in reversed(splits):
        bounds.append(int(lengths[end - 1]))
        end = int(at[end])
        if end == 0:
            break
    if end:
        bounds.append(int(lengths[end - 1]))
    return sorted(bounds)


def token_lengths(docs: DataFrame, tokenizer_path: str, position: Column | None = None) -> DataFrame:
    """Number of tokens of each text with its end token: ``doc_id, n_tokens``; null counts as empty.

    With a ``position``, a column of that name is added.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = tokenizer(tokenizer_path).lengths(batch.text.tolist())
            yield batch.drop(columns="text").assign(n_tokens=[n + 1 for n in sizes])

    more = [] if position is None else [position.alias("position")]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *more).where(
        F.col("doc_id").isNotNull()).mapInPandas(measure, "doc_id long, n_tokens long" + ", position long" * len(more))


def _ranked_by_position(rows: DataFrame) -> DataFrame:
    """Add ``rank``, the 1-based place of each row within its ``bucket_tokens`` by ``position``."""
    rows = rows.withColumn("stretch", F.floor(F.col("position") / ROWS_PER_RANK_TASK))
    before = Window.partitionBy("bucket_tokens").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each bucket and stretch of the order.
    offsets = (rows.groupBy("bucket_tokens", "stretch").count()
               .select("bucket_tokens", "stretch", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("bucket_tokens", "stretch").orderBy("position")
    return (rows.join(broadcast_if_small(offsets), ["bucket_tokens", "stretch"])
            .withColumn("rank", F.col("offset") + F.row_number().over(within)))


def pack_by_length(lengths: DataFrame, n_buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET,
                   seed: int = 29) -> DataFrame:
    """Deal ``lengths(doc_id, n_tokens)`` to batches of at most ``token_budget`` padded tokens.

    Returns one row for each document: ``doc_id, n_tokens, bucket_tokens`` (the padded
    length), ``batch`` (numbered within the bucket) and ``place`` in the batch.  A document
    longer than the budget has a batch of its own.  If ``lengths`` has a ``position``, the
    documents of a bucket fill its batches in that order, else in one shuffled by ``seed``.  An
    empty table gives an empty result.
    """
    # One row for each distinct length, however many documents there are.
    histogram = lengths.groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    if histogram.empty:
        return lengths.select("doc_id", "n_tokens", *[F.lit(0).cast("long").alias(c) for c in ("bucket_tokens", "batch", "place")])
    bounds = bucket_bounds(histogram.n_tokens.to_numpy(), histogram["count"].to_numpy(), n_buckets)
    bucket = F.lit(bounds[-1])
    for bound in reversed(bounds[:-1]):
        bucket = F.when(F.col("n_tokens") <= bound, bound).otherwise(bucket)
    placed = lengths.withColumn("bucket_tokens", bucket.cast("long"))
    if "position" in lengths.columns:
        placed = _ranked_by_position(placed)
    else:
        placed = seeded_rank(placed, ["doc_id"], seed, strata=["bucket_tokens"], salt="pack", rank_col="rank",
                             rows_per_bucket=ROWS_PER_RANK_TASK)
    room = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(F.lit(1), "bucket_tokens")))
    return placed.select("doc_id", "n_tokens", "bucket_tokens", F.floor((F.col("rank") - 1) / room).alias("batch"),
                         ((F.col("rank") - 1) % room).alias("place"))


def packed_documents(docs: DataFrame, tokenizer_path: str, position: Column | None = None) -> DataFrame:
    """Measure every text and deal all documents to batches, in the order of ``position`` if given."""
    return pack_by_length(written(token_lengths(docs, tokenizer_path, position), "token-lengths"))
