"""Whole-number vectors from embeddings, and values merged over all tasks of a table."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
import pyspark.sql.functions as F

from cargoscope.llm.storage import written

# Values merged at once, so that neither a task nor the driver holds those of all tasks.
FAN_IN = 16
STATE_SCHEMA = "node int, state binary"


def whole_vectors(vectors: DataFrame, scale: int, offset: int = 0) -> tuple[DataFrame, int, int]:
    """``vec_id`` and ``x``, which is ``floor(scale * component) + offset`` for each component.

    Rows whose ``embedding`` is null or holds null or non-finite components are left out, and
    so are empty vectors and those of another length than the most common one (the shorter of
    two equally common).  Returns the written table, its number of rows and the length of its
    vectors, both 0 if nothing is left.
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(math.inf)))
    rows = written(vectors.where(sound & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long")).alias("x")),
        "whole-vectors")
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (rows.where(F.size("x") == common["size"]), common["count"], common["size"]) if common else (rows, 0, 0)


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column without nulls as a matrix with one row for each list."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def over_all_tasks(rows: DataFrame, size: int, summarise: Callable[[Iterator[np.ndarray]], Any],
                   merge: Callable[[list[Any]], Any]) -> Any:
    """``summarise`` the vectors ``x`` of each task, then ``merge`` a few summaries at a time."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = summarise(matrix(b.column(0), size) for b in batches if b.num_rows)
        yield pa.RecordBatch.from_pydict({"state": [pickle.dumps(found)]})

    def together(some: pd.DataFrame) -> pd.DataFrame:
        states = [pickle.loads(s) for s in some.sort_values("node").state]
        return pd.DataFrame({"node": [some.node.min() // FAN_IN], "state": [pickle.dumps(merge(states))]})

    level = written(rows.select("x").mapInArrow(each, "state binary").select(
        F.spark_partition_id().alias("node"), "state"), "summaries")
    while level.count() > FAN_IN:
        level = written(level.groupBy(F.floor(F.col("node") / FAN_IN)).applyInPandas(together, STATE_SCHEMA), "summaries")
    return merge([pickle.loads(r.state) for r in level.orderBy("node").collect()])
