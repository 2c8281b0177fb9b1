"""The order as the unit: one row per order, and the association tests over orders.

Lateness belongs to an order, so lines of one order are not independent observations.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
import pyspark.sql.functions as F

from cargoscope.operators import hypothesis as H
from cargoscope.operators.common import result_frame
from cargoscope.plans.domain import ALPHA, KEY, LATE, ORDER_TEXT, PROFIT, checked_order_ts, distinct_lines
from cargoscope.session import new_work_dir, persist_reliably
from cargoscope.sources.tables import order_lines

# What all lines of one order must agree on.
ORDER_LEVEL = ["customer_id", ORDER_TEXT, "shipping_mode", "market", "order_region", "customer_segment", LATE]
MEASURES = ["order_item_quantity", "sales", PROFIT]

# A sum of profits below this is a loss; rounding alone never gets there.
LOSS_BELOW = -0.0001

ORDER_TESTS = [("mode_late", "shipping_mode", "late"), ("market_late", "market", "late"),
               ("segment_loss", "customer_segment", "loss")]


def split_orders(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per order whose lines agree, the distinct lines of all other orders)."""
    lines = persist_reliably(distinct_lines(df, ["order_id", *ORDER_LEVEL, *MEASURES]))
    shared = F.struct(*ORDER_LEVEL)
    orders = persist_reliably(lines.groupBy("order_id").agg(
        F.min(shared).alias("first"), F.max(shared).alias("last"), F.count(F.lit(1)).alias("lines"),
        F.sum("order_item_quantity").alias("quantity"), F.sum("sales").alias("total_sales"),
        F.sum(PROFIT).alias("total_profit")))
    agree = F.col("first").eqNullSafe(F.col("last"))
    sound = orders.where(agree).select("order_id", "first.*", "lines", "quantity", "total_sales", "total_profit")
    table = sound.select(
        "order_id", "customer_id", checked_order_ts().cast("date").alias("order_date"), "shipping_mode", "market",
        "order_region", "customer_segment", "lines", "quantity", "total_sales", "total_profit",
        F.col(LATE).alias("late"), (F.col("total_profit") < LOSS_BELOW).cast("bigint").alias("loss"))
    return table, lines.join(orders.where(~agree).select("order_id"), "order_id", "left_semi")


def order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per order, and the lines of contradictory orders to quarantine; returns the orders."""
    table, quarantine = split_orders(order_lines(spark, data_dir))
    out = new_work_dir(spark, "order_table")
    table.write.parquet(os.path.join(out, "orders"))
    quarantine.write.parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "orders"))


def order_level_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square tests of lateness and loss in which each order counts once."""
    orders = order_table(spark, data_dir)
    rows = []
    for name, row, col in ORDER_TESTS:
        t = H.chi_square(orders, F.col(row), F.col(col))
        p = t["p_value"]
        rows.append((name, t["n"], t["chi_square"], t["df"], p, t["cramers_v"], None if p is None else bool(p < ALPHA)))
    return result_frame(spark, rows, "table_name string, n bigint, chi_square double, df bigint, p_value double, "
                                     "cramers_v double, reject boolean")


# Reference SQL (DuckDB): one row per order whose lines agree.
ORDER_TABLE_SQL = f"""
WITH l AS (
  SELECT DISTINCT ON ({KEY}) * FROM order_lines
  ORDER BY {KEY}, {", ".join(f"{c} NULLS FIRST" for c in ["order_id", *ORDER_LEVEL, *MEASURES])})
SELECT order_id, any_value(customer_id) AS customer_id,
       CAST(any_value(strptime(order_date_text, '%m/%d/%Y %H:%M')) AS DATE) AS order_date,
       any_value(shipping_mode) AS shipping_mode, any_value(market) AS market, any_value(order_region) AS order_region,
       any_value(customer_segment) AS customer_segment, count(*) AS lines,
       CAST(sum(order_item_quantity) AS BIGINT) AS quantity, sum(sales) AS total_sales,
       sum(benefit_per_order) AS total_profit, any_value(late_delivery_risk) AS late,
       CAST(sum(benefit_per_order) < {LOSS_BELOW} AS BIGINT) AS loss
FROM l GROUP BY order_id HAVING count(DISTINCT row({", ".join(ORDER_LEVEL)})) = 1
"""
