"""Pairing two large tables by row key where few rows, if any, differ.

Blocks of neighbouring keys are compared by fingerprints first.  Only the rows of blocks that
differ need to be joined, so two equal tables are compared without moving their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
import pyspark.sql.functions as F

from cargoscope.operators.ordering import broadcast_if_small

# Neighbouring keys in one block: 2 to this power.
BLOCK_BITS = 12


def differing_rows(left: DataFrame, right: DataFrame, key: str, left_values: Sequence[Column],
                   right_values: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables in all blocks of keys in which keys or values differ.

    Values are compared in order and must have the same types on both sides; types that
    differ only make blocks differ that need not.
    """
    block = F.shiftright(key, BLOCK_BITS)

    def prints(df: DataFrame, values: Sequence[Column], sign: int) -> DataFrame:
        # Nulls leave a hash as it is, so their places are hashed too.
        row = F.xxhash64(key, *values, *[v.isNull() for v in values]).cast("decimal(20,0)")
        return df.select(block.alias("_block"), (row if sign > 0 else -row).alias("_print"), F.lit(sign).alias("_rows"))

    sums = prints(left, left_values, 1).unionByName(prints(right, right_values, -1)).groupBy("_block").agg(
        F.sum("_print").alias("_print"), F.sum("_rows").alias("_rows"))
    blocks = broadcast_if_small(sums.where("_print <> 0 OR _rows <> 0").select("_block"))
    return tuple(df.join(blocks, block.eqNullSafe(F.col("_block")), "left_semi") for df in (left, right))
