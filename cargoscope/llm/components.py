"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
import pyspark.sql.functions as F

from cargoscope.llm.storage import written


def _kept(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as a written table, and their number and the sum of their hashes, taken by the write."""
    seen = Observation()
    table = written(edges.distinct().observe(seen, F.count(F.lit(1)).alias("n"),
                                             F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hashes")), "links")
    return table, (seen.get.get("n") or 0, seen.get.get("hashes"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges(a, b)``: ``node, component``.

    Alternates two steps until nothing changes: every node passes its smallest neighbour to the
    larger ones, then to the smaller ones.  Both keep components whole, and the number of edges
    never grows.  Minima are combined before the shuffle, so a node with very many neighbours is
    no hot key.  Self-links are ignored.
    """
    edges, state = _kept(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        before = state
        edges, state = _kept(smaller.union(least.select("a", "m")).where("a != b"))
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
