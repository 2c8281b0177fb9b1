"""Interleave sources in proportion to target weights.

Proportionate-fair scheduling: imagine all sources served at once, each at the rate of its
weight until it runs dry, one block of rows in all for each slot.  A block may not come before
the slot in which its imagined service begins and must have come by the slot in which it ends.
Taking the released block with the earliest deadline in each slot keeps every source within one
block of its share at all times, over the whole run.
"""

from __future__ import annotations

import heapq
import math
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
import pyspark.sql.functions as F

from cargoscope.operators.ordering import broadcast_if_small, seeded_rank

BLOCK_ROWS = 64
ROWS_PER_RANK_TASK = 10_000
# Weights become whole shares of this number, which is as fine as a double.
PERIOD = 1 << 53
PLAN_ROWS = 100_000
# Default weights are proportional to the row count to this power, which favours small sources.
TEMPERATURE = 0.5


def slots_of(weights: dict[str, float], period: int = PERIOD) -> dict[str, int]:
    """Whole slots for each source in a period, by largest remainder and at least one each."""
    period = max(period, 4 * len(weights))
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    slots = {s: max(1, math.floor(x)) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (slots[s] - exact[s], s))
    for k in range(max(0, period - sum(slots.values()))):
        slots[by_rest[k % len(by_rest)]] += 1
    return slots


def pfair_schedule(slots: dict[str, int], blocks: dict[str, int] | None = None) -> dict[str, array]:
    """The slots that each source's blocks take, earliest deadline first.

    ``slots`` are the weights and ``blocks`` the number of blocks of each source, by default
    those of one period.  Once a source runs dry, the others share its slots.
    """
    blocks = blocks or slots
    by_end = sorted(slots, key=lambda s: blocks[s] / slots[s])
    ends = [blocks[s] / slots[s] for s in by_end]
    done = [0, *accumulate(blocks[s] for s in by_end)]
    active = [*accumulate(slots[s] for s in reversed(by_end))][::-1]

    def begin(source: str, block: int) -> tuple[int, int]:
        """The slot in which the service of a block begins, and the first slot after the block before it."""
        k = bisect_left(ends, block / slots[source])
        slot, rest = divmod(active[k] * block, slots[source])
        return done[k] + slot, done[k] + slot + (rest > 0)

    waiting = [(0, s, 0) for s in sorted(slots)]  # release, source, block
    ready: list[tuple[int, str, int, int]] = []  # deadline, source, block, release of the next
    taken = {s: array("q") for s in slots}
    for slot in range(done[-1]):
        while waiting and (waiting[0][0] <= slot or not ready):
            _, source, block = heapq.heappop(waiting)
            release, deadline = begin(source, block + 1)
            heapq.heappush(ready, (deadline, source, block, release))
        _, source, block, release = heapq.heappop(ready)
        taken[source].append(slot)
        if block + 1 < blocks[source]:
            heapq.heappush(waiting, (release, source, block + 1))
    return taken


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = BLOCK_ROWS,
                seed: int = 17) -> DataFrame:
    """Give every document its place in a mix of the sources: ``doc_id, source, block, mix_order``.

    Documents of a source are shuffled by ``seed`` and cut into blocks.  ``mix_order`` ascends
    through the mix (it has gaps where a block is short).  No document is left out: once a source
    runs dry, the others go on in their mutual proportions.  A null source counts as the source
    "".  Sources missing from ``weights`` get the smallest given weight; without weights, they
    follow the square root of the row counts.  Rows without an identifier are left out.
    """
    rows = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    # One row for each source.
    counts = {r.source: r["count"] for r in rows.groupBy("source").count().collect()}
    if not counts:
        return rows.select("doc_id", "source", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("mix_order"))
    if weights is None:
        weights = {s: n ** TEMPERATURE for s, n in counts.items()}
    else:
        positive = {s: w for s, w in weights.items() if w > 0}
        weights = {s: positive.get(s, min(positive.values())) for s in counts}
    slots, blocks = slots_of(weights), {s: -(-n // block_rows) for s, n in counts.items()}

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _ in range(len(batch)):
                for source, taken in pfair_schedule(slots, blocks).items():
                    for k in range(0, len(taken), PLAN_ROWS):
                        part = taken[k:k + PLAN_ROWS]
                        yield pd.DataFrame({"source": source, "block": range(k, k + len(part)), "slot": part})

    # One row for each block.
    planned = rows.sparkSession.range(0, 1, 1, 1).mapInPandas(plan, "source string, block long, slot long")
    ranked = seeded_rank(rows, ["doc_id"], seed, strata=["source"], salt="mix", rank_col="place",
                         rows_per_bucket=ROWS_PER_RANK_TASK)
    place = F.col("place") - 1
    return (ranked.withColumn("block", F.floor(place / block_rows)).join(broadcast_if_small(planned), ["source", "block"])
            .select("doc_id", "source", "block", (F.col("slot") * block_rows + place % block_rows).cast("long").alias("mix_order")))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """``docs`` in the order of the mix; all rows with an identifier and all columns stay."""
    order = mix_sources(docs, **options).select("doc_id", "mix_order").dropDuplicates(["doc_id"])
    # Rows travel as one column, so no column of theirs can clash with the order.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    return (rows.join(order, "doc_id").repartitionByRange("mix_order").sortWithinPartitions("mix_order").select("row.*"))
