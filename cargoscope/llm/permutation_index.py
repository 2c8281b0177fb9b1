"""Approximate nearest neighbours by permutations of pivots.

A vector is represented by its nearest pivots in order.  Each block of vectors keeps an
inverted file for every pivot: which of its vectors list the pivot, and at which place.  A
query reads the files of its own pivots, which gives the footrule distance between the two
orders, and the best-ranked share of the block is then scored on the original vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
import pyspark.sql.functions as F

from cargoscope.llm.storage import written

# Pivots are a bounded sample: these many vectors, the first in a seeded hash order.
PIVOTS = 256
# Pivots listed for each vector.
PREFIX = 64
# Share of each block that is scored exactly.
RERANK_SHARE = 0.4
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 16_384
NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """True for a vector that is not null or zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :prefix]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 pivots: np.ndarray, k: int, prefix: int, share: float) -> pd.DataFrame:
    """The ``k`` best vectors of one block for each query, its own row left out."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    listed = _nearest_pivots(vectors, pivots, prefix)
    prefix = listed.shape[1]
    owner = np.argsort(listed, axis=None, kind="stable")
    files = np.split(owner, np.searchsorted(listed.ravel()[owner], np.arange(1, len(pivots))))
    files = [(f // prefix, f % prefix) for f in files]
    wanted = min(len(ids), max(math.ceil(share * len(ids)), 4 * k))
    out = []
    for query_id, query, own in zip(query_ids, queries, _nearest_pivots(queries, pivots, prefix)):
        # Agreement is the footrule distance turned round: the more, the nearer.
        agreement = np.zeros(len(ids), np.int32)
        for place, pivot in enumerate(own):
            rows, places = files[pivot]
            agreement[rows] += prefix - np.abs(places - place)
        near = (np.arange(len(ids)) if wanted == len(ids)
                else np.argpartition(-agreement, wanted - 1)[:wanted])
        near = near[ids[near] != query_id]
        rough = vectors[near] @ query
        if len(near) > k:
            near = near[rough >= np.partition(rough, -k)[-k] - 1e-9]
        # Equal vectors must get equal scores, which a plain sum of products ensures.
        score = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -score))[:k]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, n_pivots: int = PIVOTS,
                       prefix: int = PREFIX, share: float = RERANK_SHARE) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``is_query`` holds.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Rows that are null, zero or not finite
    take no part, nor do rows of another length than the most common one, or without an
    identifier.  Returns ``query_id, rank, vec_id, score``, ties going to the smaller
    ``vec_id``; an empty table gives an empty result.  All vectors are indexed.  Queries and
    vectors meet block by block, so a task holds one block of each.
    """
    spark = vectors.sparkSession
    rows = written(vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                   .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding",
                           F.coalesce(is_query, F.lit(False)).alias("is_query")), "vectors")
    sizes = (rows.groupBy(F.size("embedding").alias("n")).agg(F.count(F.lit(1)).alias("rows"),
                                                             F.sum(F.col("is_query").cast("long")).alias("queries"))
             .orderBy(F.desc("rows"), "n").first())
    if sizes is None or not sizes.queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == sizes.n)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).select("embedding").toPandas()
    pivots = _matrix(sample.embedding)
    n_blocks = math.ceil(sizes.rows / BLOCK_VECTORS)
    n_query_blocks = math.ceil(sizes.queries / BLOCK_QUERIES)

    def block(n: int, salt: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")

    stored = rows.select("vec_id", "embedding", block(n_blocks, "stored").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1))).alias("query_block"))
    asked = rows.where("is_query").select(
        "vec_id", "embedding", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
        block(n_query_blocks, "asked").alias("query_block"))

    def search(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if own.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(own.vec_id.to_numpy(), _matrix(own.embedding), queries.vec_id.to_numpy(),
                            _matrix(queries.embedding), pivots, k, prefix, share)

    found = (stored.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block"))
             .applyInPandas(search, NEIGHBOUR_SCHEMA))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def every_twentieth(vectors: DataFrame) -> DataFrame:
    """Neighbours of each vector whose identifier is divisible by 20."""
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
