"""Small shared helpers for building result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
import pyspark.sql.functions as F


def q(name: str) -> Column:
    """Column reference that tolerates spaces and punctuation in the name."""
    return F.col(f"`{name}`")


def rows_from_one(agg_row_df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Turn a one-row aggregate into a long table by inlining an array of structs.

    This keeps the reshaping on the executors: no values pass through the driver.
    """
    return agg_row_df.select(F.inline(F.array(*structs)))


def unpivot_as_string(df: DataFrame, cols: Sequence[str], name_col: str = "column_name",
                      value_col: str = "value") -> DataFrame:
    """Long (column_name, value) view of the given columns with values cast to text."""
    return df.select(*[q(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), name_col, value_col)


def numeric_columns(df: DataFrame) -> list[str]:
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double", "decimal"}
    return [f.name for f in df.schema.fields if f.dataType.simpleString().split("(")[0] in numeric]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


class CheckFailed(RuntimeError):
    """Raised when a data check that guards a job does not pass."""


def _plain(v):
    """NumPy scalars to Python values; NaN to null."""
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict, str, bytes)):
        v = v.item()
    if isinstance(v, float) and v != v:
        return None
    return v


def result_frame(spark, rows, schema: str) -> DataFrame:
    """A small result table built from driver-side rows of reduced statistics."""
    return spark.createDataFrame([tuple(_plain(v) for v in r) for r in rows], schema)
