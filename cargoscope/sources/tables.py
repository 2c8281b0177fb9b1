"""Loading the order-line tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` inside a data folder.
Reads are lazy: Catalyst prunes unused columns and pushes filters into the scan, so
callers should select what they need as early as possible.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
import pyspark.sql.functions as F

ORDER_LINES = "order_lines"
PRODUCTS = "products"
SHIPPING_MODES = "shipping_modes"
ROW_KEY = "row_key"
# Room for the positions in one file; the bits above number the files.
ROW_BITS = 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into null so that NaN counts as missing everywhere.

    The projection is passed as SQL text in one call, which keeps planning cheap for
    wide tables.
    """
    exprs = []
    for field in df.schema.fields:
        ref = "`" + field.name.replace("`", "``") + "`"
        if field.dataType.typeName() in ("double", "float"):
            exprs.append(f"nanvl({ref}, CAST(NULL AS {field.dataType.simpleString()})) AS {ref}")
        else:
            exprs.append(ref)
    return df.selectExpr(*exprs)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order-line export, with NaN read as null."""
    return nan_to_null(read_table(spark, data_dir, ORDER_LINES))


def keyed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines with ``row_key``, a number made of file and position, which no two rows share.

    Line ids repeat when a line was exported twice; the row key tells such copies apart.  It
    stays the same for as long as the files do.
    """
    placed = read_table(spark, data_dir, ORDER_LINES).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"), "*")
    # One row for each file, so a single task can number them and every task can hold them.
    files = placed.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")))
    key = F.shiftleft(F.col("_number").cast("bigint"), ROW_BITS) + F.col("_row")
    return nan_to_null(placed.join(F.broadcast(files), "_file").select(key.alias(ROW_KEY), *placed.columns[2:]))


def shipping_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected scheduled shipping days per shipping mode."""
    return read_table(spark, data_dir, SHIPPING_MODES)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalogue."""
    return read_table(spark, data_dir, PRODUCTS)
