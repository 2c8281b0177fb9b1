"""Global order without a single partition.

Ranks, running sums and exact quantiles need a total order over rows.  A plain
``Window.orderBy`` without ``partitionBy`` moves every row into one task, which does
not survive large inputs.  The helpers here keep the work spread out:

* :func:`seeded_rank` orders rows by a seeded hash.  Rows are spread over hash
  buckets whose count grows with the input; a window numbers rows inside each
  bucket and a small table of bucket offsets (one row per stratum and bucket)
  turns that into a rank within the stratum.
* :func:`running_totals` computes cumulative sums along a value order.  One range sort
  deals the rows to ranges of similar size; a window runs inside each range, and the sums
  of all earlier ranges (one row per group and range) are added.
* :func:`exact_quantiles` gives exact quantiles with linear interpolation: it reduces
  each group to value counts, and ranks only the ranges that hold a wanted position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
import pyspark.sql.functions as F

from cargoscope.session import published

# Largest small table that may be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000
# Target rows per window partition.
ROWS_PER_BUCKET = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking its size; otherwise return it for a shuffle join.

    The frame is cached first, so the count and the later join read the same rows.
    """
    df = df.cache()
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def seeded_hash(seed: int, key_cols: Sequence[str | Column], salt: str = "") -> Column:
    """A 64-bit hash of the key columns mixed with a seed and a purpose-specific salt."""
    cols = [F.col(c) if isinstance(c, str) else c for c in key_cols]
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *cols)


def seeded_rank(df: DataFrame, key_cols: Sequence[str], seed: int, strata: Sequence[str] = (),
                salt: str = "rank", rank_col: str = "_rank",
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row within its stratum, in seeded-hash order.

    The order depends only on the key values and the seed, never on partitioning.
    Rows with equal keys tie; when equal keys mean identical rows (exact copies), any
    order among them gives the same result rows.
    """
    strata = list(strata)
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    h = seeded_hash(seed, key_cols, salt)
    tagged = df.withColumn("_h", h).withColumn("_bucket", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = tagged.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    w_off = Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*strata, "_bucket",
                            F.coalesce(F.sum("_bn").over(w_off), F.lit(0)).alias("_offset"))
    offsets = broadcast_if_small(offsets)
    w_in = Window.partitionBy(*strata, "_bucket").orderBy("_h", *key_cols)
    ranked = (tagged.join(offsets, on=[*strata, "_bucket"], how="inner")
              .withColumn(rank_col, F.col("_offset") + F.row_number().over(w_in)))
    return ranked.drop("_h", "_bucket", "_offset")


def _in_ranges(df: DataFrame, key: Column, groups: Sequence[str], value_cols: Sequence[str],
               ranges: int | None) -> tuple[DataFrame, DataFrame]:
    """One range sort: the rows with ``_key`` and the ``_range`` they fell into, and a table of ranges.

    The rows are written once, since bounds sampled anew would deal them differently.  The
    table has, for each group and range, the sum ``_before_<v>`` of each value over all earlier
    ranges and the sum ``_all_<v>`` over the whole group.
    """
    keyed = df.withColumn("_key", key)
    order = [*groups, "_key"]
    dealt = keyed.repartitionByRange(ranges, *order) if ranges else keyed.repartitionByRange(*order)
    rows = published(dealt.withColumn("_range", F.spark_partition_id()), "ranges")
    sums = rows.groupBy(*groups, "_range").agg(*[F.sum(v).alias(f"_sum_{v}") for v in value_cols])
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    table = sums.select(*[F.col(g).alias(f"_of_{g}") for g in groups], F.col("_range").alias("_of_range"),
                        *[F.coalesce(F.sum(f"_sum_{v}").over(earlier), F.lit(0)).alias(f"_before_{v}") for v in value_cols],
                        *[F.sum(f"_sum_{v}").over(group).alias(f"_all_{v}") for v in value_cols],
                        *[f"_sum_{v}" for v in value_cols])
    return rows, table


def _with_ranges(rows: DataFrame, table: DataFrame, groups: Sequence[str]) -> DataFrame:
    same = F.col("_range") == F.col("_of_range")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return rows.join(table, same).drop("_of_range", *[f"_of_{g}" for g in groups])


def running_totals(df: DataFrame, order_col: str, value_cols: Sequence[str],
                   groups: Sequence[str] = (), descending: bool = False,
                   prefix: str = "cum_", ranges: int | None = None) -> DataFrame:
    """Add ``cum_<v>`` = sum of ``v`` over rows at or before this row's position in the order.

    ``df`` should hold one row per group and distinct ``order_col`` value (aggregate
    first); rows with equal order values are otherwise summed in arbitrary order.
    The number of ranges follows the size of the rows unless it is given.
    """
    key = F.col(order_col).cast("double")
    rows, table = _in_ranges(df, -key if descending else key, groups, value_cols, ranges)
    so_far = (Window.partitionBy(*groups, "_range").orderBy("_key")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return _with_ranges(rows, table, groups).select(*df.columns, *[
        (F.col(f"_before_{v}") + F.sum(v).over(so_far)).alias(f"{prefix}{v}") for v in value_cols])


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float], groups: Sequence[str] = (),
                    ranges: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Position p(n - 1) counted from 0, over non-null values.  Returns one row per
    group and probability: ``(*groups, prob, value)``.  No task holds all values of a group,
    and only ranges that hold a wanted position are ranked.
    """
    groups = list(groups)
    counts = (df.select(*groups, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
              .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c")))
    rows, table = _in_ranges(counts, F.col("_v"), groups, ["_c"], ranges)

    def wanted(p: Column) -> Column:
        place = p * (F.col("_all__c") - 1)
        low = F.floor(place) + 1
        return F.struct(p.alias("prob"), low.alias("low"), F.least(low + 1, F.col("_all__c")).alias("high"),
                        (place - F.floor(place)).alias("part"))

    def within(start: Column, end: Column) -> Column:
        return F.filter("_wanted", lambda w: ((w["low"] > start) & (w["low"] <= end)) | ((w["high"] > start) & (w["high"] <= end)))

    table = (table.withColumn("_wanted", F.transform(F.array(*[F.lit(float(p)) for p in probs]), wanted))
             .withColumn("_wanted", within(F.col("_before__c"), F.col("_before__c") + F.col("_sum__c")))
             .where(F.size("_wanted") > 0))
    so_far = Window.partitionBy(*groups, "_range").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = _with_ranges(rows, table, groups).withColumn("_end", F.col("_before__c") + F.sum("_c").over(so_far))
    start = F.col("_end") - F.col("_c")
    hit = ranked.select(*groups, "_v", start.alias("_start"), "_end", F.explode(within(start, F.col("_end"))).alias("_w"))

    def at(place: str) -> Column:
        return F.min(F.when((F.col(f"_w.{place}") > F.col("_start")) & (F.col(f"_w.{place}") <= F.col("_end")), F.col("_v")))

    picked = hit.groupBy(*groups, F.col("_w.prob").alias("prob"), F.col("_w.part").alias("_part")).agg(
        at("low").alias("_low"), at("high").alias("_high"))
    return picked.select(*groups, "prob", (F.col("_low") + F.col("_part") * (F.col("_high") - F.col("_low"))).alias("value"))


def multi_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of several columns in one job: long table ``(column_name, prob, value)``.

    A column without values has null quantiles.
    """
    names = {f"_q{i}": c for i, c in enumerate(cols)}
    values = df.select(*[F.col(f"`{c}`").cast("double").alias(n) for n, c in names.items()])
    found = exact_quantiles(values.unpivot([], list(names), "_name", "_value"), "_value", probs, ["_name"])
    wanted = df.sparkSession.createDataFrame([(n, c, float(p)) for n, c in names.items() for p in probs],
                                             "_name string, column_name string, prob double")
    return wanted.join(found, ["_name", "prob"], "left").select("column_name", "prob", "value")
