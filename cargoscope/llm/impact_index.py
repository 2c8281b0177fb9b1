"""Exact nearest vectors from an impact-ordered index.

The inner product of a query and a vector is half the sum of their squared lengths, less half
the squared difference in every dimension.  Posting segments hold the vectors whose component
in one dimension lies in one range, so a segment's impact on a query is the least that this
dimension takes off the score.  Segments are read in descending impact; what a vector has lost
so far bounds its score from above.  Reading stops once the bounds prove that few vectors can
still be among the best, and only these are scored, exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
import pyspark.sql.functions as F

from cargoscope.llm.vectors import whole_vectors

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4096
# Ranges of equally many vectors in each dimension.
SEGMENTS = 16
# Segments are read in this many steps.  After the listed ones, the likeliest vectors are scored to
# learn what the best reach.
STEPS, PROBED, PROBES = 16, (3, 5, 8), 64
# Scoring this share of a block costs less than reading on.
FEW = 0.2
FOUND_SCHEMA = "query_id long, vec_id long, score long"
TOP_SCHEMA = "query_id long, rank int, vec_id long, score long"


class ImpactIndex:
    """Posting segments over one block of whole-number vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Doubles hold these sums of whole numbers exactly.
        if float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1] >= 2 ** 51:
            raise ValueError("vector components are too large for exact scores")
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.energy = (self.vectors ** 2).sum(axis=1)
        order = np.argsort(vectors, axis=0, kind="stable").T
        ranked = np.take_along_axis(vectors.T, order, axis=1)
        width = math.ceil(len(ids) / SEGMENTS)
        starts = np.arange(0, len(ids), width)
        self.low, self.high = ranked[:, starts], ranked[:, np.minimum(starts + width, len(ids)) - 1]
        # The last segment of a dimension is filled up with a row that doesn't exist.
        filled = np.full((vectors.shape[1], len(starts) * width), len(ids))
        filled[:, :len(ids)] = order
        self.segments = filled.reshape(-1, width)

    def possible(self, query: np.ndarray, k: int, own: np.ndarray) -> np.ndarray:
        """Every vector but ``own`` that can be among the ``k`` best, and perhaps some more."""
        impact = np.maximum(np.maximum(self.low - query[:, None], query[:, None] - self.high), 0).ravel() ** 2
        reading = np.argsort(-impact, kind="stable")[:np.count_nonzero(impact)]
        # Twice the most that each vector can still score.
        bound = self.energy + query @ query
        bound[own] = -np.inf
        least = -np.inf
        for at, step in enumerate(np.array_split(reading, STEPS), 1):
            rows = self.segments[step]
            bound -= np.bincount(rows.ravel(), np.repeat(impact[step], rows.shape[1]), len(bound) + 1)[:-1]
            if at in PROBED:
                likely = np.argpartition(-bound, PROBES)[:PROBES] if len(bound) > PROBES else np.arange(len(bound))
                reached = np.sort(self.vectors[likely[bound[likely] > -np.inf]] @ query)
                least = max(least, 2 * reached[-k]) if len(reached) >= k else least
            if np.count_nonzero(bound >= least) <= FEW * len(bound):
                break
        return np.flatnonzero((bound >= least) & (bound > -np.inf))

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Identifiers and scores of the ``k`` best vectors that are not the query's own."""
        query = query.astype(np.float64)
        near = self.possible(query, k, np.flatnonzero(self.ids == query_id))
        score = self.vectors[near] @ query
        if len(near) > k:
            enough = score >= np.partition(score, -k)[-k]
            near, score = near[enough], score[enough]
        best = np.lexsort((self.ids[near], -score))[:k]
        return self.ids[near[best]], score[best].astype(np.int64)


def highest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of every row where ``is_query`` holds with all other rows.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Components are
    first turned into whole numbers by ``scale`` (see ``whole_vectors``, which also says which
    rows take no part); rows without ``vec_id`` take no part either.  Returns ``query_id, rank,
    vec_id, score``, ties going to the smaller ``vec_id``, and all candidates if there are
    fewer than ``k``.  Rows that repeat an identifier are one candidate each; as queries they
    give one answer, from the first of their vectors in ascending order.  An empty table gives
    an empty result.  Raises ``ValueError`` for components too large for exact scores.
    Queries and vectors meet block by block, so a task holds one block of each.
    """
    rows, n, size = whole_vectors(vectors.where(F.col("vec_id").isNotNull()), scale)
    asked = rows.where(is_query).groupBy("vec_id").agg(F.min("x").alias("x"))
    n_queries = asked.count() if n else 0
    if not n_queries:
        return vectors.sparkSession.createDataFrame([], TOP_SCHEMA)
    n_blocks, n_query_blocks = math.ceil(n / BLOCK_VECTORS), math.ceil(n_queries / BLOCK_QUERIES)

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.select("vec_id", "x", F.pmod(F.xxhash64("vec_id", "x"), F.lit(blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def search(stored: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(stored) and len(queries):
            index = ImpactIndex(stored.vec_id.to_numpy(), np.stack(stored.x.to_numpy()))
            for query_id, query in zip(queries.vec_id, queries.x):
                ids, scores = index.best(query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["block", "query_block"]
    found = (dealt(rows, *("block", n_blocks), *("query_block", n_query_blocks)).groupBy(*keys)
             .cogroup(dealt(asked, *("query_block", n_query_blocks), *("block", n_blocks)).groupBy(*keys))
             .applyInPandas(search, FOUND_SCHEMA))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def every_fiftieth(vectors: DataFrame) -> DataFrame:
    """The best partners of each vector whose identifier is divisible by 50."""
    return highest_products(vectors, F.col("vec_id") % 50 == 0)
