"""Breakdowns of lateness and loss by week, price, discount and shipping mode.

Each table comes from one grouped pass over the lines; everything after it works on the
reduced groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
import pyspark.sql.functions as F

from cargoscope.plans.domain import KEY, LATE, PROFIT, checked_order_ts, distinct_lines
from cargoscope.session import persist_reliably
from cargoscope.sources.tables import order_lines

ADJUSTED_DIMENSIONS = ["market", "order_region", "customer_segment", "payment_type"]
CELL = ["product_name", "order_item_product_price", "order_item_quantity", "order_item_discount_rate"]


def late_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate per ISO week of the order date; weeks without lines are absent."""
    df = order_lines(spark, data_dir)
    weeks = df.select(F.date_trunc("week", checked_order_ts()).cast("date").alias("week_start"), LATE)
    counts = weeks.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col(LATE) == 1).alias("late_lines"))
    thursday = F.date_add("week_start", 3)
    return counts.select(
        F.format_string("%04d-W%02d", F.year(thursday), F.weekofyear(thursday)).alias("iso_week"),
        "week_start", "lines", "late_lines", (F.col("late_lines") / F.col("lines")).alias("late_rate"))


def product_margin_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss rate and margin by price band (cut at 50 and 200) and discount band (cut at 5 % and 15 %).

    Stored values carry single-precision noise, so both are rounded before they are compared.
    """
    price = F.round("order_item_product_price", 2)
    rate = F.round("order_item_discount_rate", 4)
    lines = order_lines(spark, data_dir).select(
        F.when(price < 50, "low").when(price < 200, "middle").when(price >= 200, "high").alias("price_band"),
        F.when(rate <= 0.05, "low").when(rate <= 0.15, "middle").when(rate > 0.15, "high").alias("discount_band"),
        "product_card_id", "sales", PROFIT)
    bands = lines.groupBy("price_band", "discount_band").agg(
        F.count_distinct("product_card_id").alias("products"), F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(PROFIT) < 0).alias("loss_lines"),
        F.sum("sales").alias("total_sales"), F.sum(PROFIT).alias("total_profit"))
    return bands.select(
        "price_band", "discount_band", "products", "lines", "loss_lines",
        (F.col("loss_lines") / F.col("lines")).alias("loss_rate"), "total_sales", "total_profit",
        F.try_divide("total_profit", "total_sales").alias("margin"))


def mode_adjusted_late_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late lines per label against what the label's mix of shipping modes would give.

    ``ratio`` above 1 means later than the modes explain.  The lines are counted once per
    combination of labels and mode; every dimension covers all lines, so totals per mode and
    overall are sums within a dimension.
    """
    combos = order_lines(spark, data_dir).groupBy(*ADJUSTED_DIMENSIONS, "shipping_mode").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col(LATE) == 1).alias("late_lines"))
    long = combos.unpivot(["shipping_mode", "lines", "late_lines"], ADJUSTED_DIMENSIONS, "dimension", "label")
    per_mode = long.groupBy("dimension", "label", "shipping_mode").agg(
        F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"))
    mode = Window.partitionBy("dimension", "shipping_mode")
    expected = F.col("lines") * (F.sum("late_lines").over(mode) / F.sum("lines").over(mode))
    labels = per_mode.withColumn("expected_late", expected).groupBy("dimension", "label").agg(
        F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"),
        F.sum("expected_late").alias("expected_late"))
    every = Window.partitionBy("dimension")
    ratio = F.try_divide("late_lines", "expected_late")
    overall = F.sum("late_lines").over(every) / F.sum("lines").over(every)
    return labels.select("dimension", "label", "lines", "late_lines",
                         (F.col("late_lines") / F.col("lines")).alias("late_rate"), "expected_late",
                         ratio.alias("ratio"), (ratio * overall).alias("adjusted_rate"))


def explainable_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of profit variance that product, price, quantity and discount can explain at most.

    Lines equal in all four form a cell; no model of the four can tell them apart, so the
    variance within cells is out of reach.  Copies of a line count once.
    """
    lines = distinct_lines(order_lines(spark, data_dir), [*CELL, PROFIT])
    cells = persist_reliably(lines.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n"), F.avg(PROFIT).alias("mean"), F.var_pop(PROFIT).alias("variance"),
        F.min(PROFIT).alias("low"), F.max(PROFIT).alias("high")))
    mean = cells.agg(F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n"))).first()[0]
    totals = cells.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("lines"), F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("n") > 1).alias("shared_cells"),
        F.count_if((F.col("low") < 0) & (F.col("high") >= 0)).alias("mixed_cells"),
        F.sum(F.col("n") * F.col("variance")).alias("within"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.lit(mean), 2)).alias("between"),
        (F.min("low") < F.max("high")).alias("varies"))
    n, k = F.col("lines"), F.col("cells")
    spread = F.when(F.col("varies"), F.col("within") + F.col("between"))
    return totals.select(
        "lines", "cells", "shared_cells", "mixed_cells", (1 - F.col("within") / spread).alias("r2_cells"),
        (1 - F.try_divide(F.col("within"), n - k) / (spread / F.nullif(n - 1, F.lit(0)))).alias("ceiling"))


# Reference SQL (DuckDB): late rate per ISO week.
LATE_BY_WEEK_SQL = """
WITH d AS (SELECT CAST(strptime(order_date_text, '%m/%d/%Y %H:%M') AS DATE) AS day, late_delivery_risk FROM order_lines)
SELECT strftime(day, '%G-W%V') AS iso_week, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS lines,
       count(*) FILTER (WHERE late_delivery_risk = 1) AS late_lines,
       count(*) FILTER (WHERE late_delivery_risk = 1) / count(*) AS late_rate
FROM d GROUP BY ALL
"""

# Reference SQL (DuckDB): loss rate and margin per price and discount band.
PRODUCT_MARGIN_BANDS_SQL = """
WITH b AS (
  SELECT *, round(order_item_product_price, 2) AS price, round(order_item_discount_rate, 4) AS rate FROM order_lines)
SELECT CASE WHEN price < 50 THEN 'low' WHEN price < 200 THEN 'middle' WHEN price >= 200 THEN 'high' END AS price_band,
       CASE WHEN rate <= 0.05 THEN 'low' WHEN rate <= 0.15 THEN 'middle' WHEN rate > 0.15 THEN 'high' END
         AS discount_band,
       count(DISTINCT product_card_id) AS products, count(*) AS lines,
       count(*) FILTER (WHERE benefit_per_order < 0) AS loss_lines,
       count(*) FILTER (WHERE benefit_per_order < 0) / count(*) AS loss_rate,
       sum(sales) AS total_sales, sum(benefit_per_order) AS total_profit,
       sum(benefit_per_order) / nullif(sum(sales), 0) AS margin
FROM b GROUP BY ALL
"""

# Reference SQL (DuckDB): late lines per label against the late rates of its shipping modes.
MODE_ADJUSTED_LATE_RATES_SQL = """
WITH l AS (SELECT *, CASE WHEN late_delivery_risk = 1 THEN 1 ELSE 0 END AS is_late FROM order_lines),
m AS (SELECT *, avg(is_late) OVER (PARTITION BY shipping_mode) AS mode_rate FROM l),
long AS (
  SELECT 'market' AS dimension, market AS label, is_late, mode_rate FROM m
  UNION ALL SELECT 'order_region', order_region, is_late, mode_rate FROM m
  UNION ALL SELECT 'customer_segment', customer_segment, is_late, mode_rate FROM m
  UNION ALL SELECT 'payment_type', payment_type, is_late, mode_rate FROM m)
SELECT dimension, label, count(*) AS lines, CAST(sum(is_late) AS BIGINT) AS late_lines, avg(is_late) AS late_rate,
       sum(mode_rate) AS expected_late, sum(is_late) / nullif(sum(mode_rate), 0) AS ratio,
       sum(is_late) / nullif(sum(mode_rate), 0) * (SELECT avg(is_late) FROM l) AS adjusted_rate
FROM long GROUP BY ALL
"""

# Reference SQL (DuckDB): profit variance within cells of equal product, price, quantity and discount.
EXPLAINABLE_PROFIT_SQL = f"""
WITH l AS (
  SELECT DISTINCT ON ({KEY}) {", ".join(CELL)}, {PROFIT} AS y FROM order_lines
  ORDER BY {KEY}, {", ".join(f"{c} NULLS FIRST" for c in [*CELL, PROFIT])}),
c AS (SELECT count(*) AS n, var_pop(y) * count(*) AS ss, min(y) < 0 AND max(y) >= 0 AS mixed
      FROM l GROUP BY {", ".join(CELL)}),
t AS (SELECT CAST(sum(n) AS BIGINT) AS n, count(*) AS k, count(*) FILTER (WHERE n > 1) AS shared,
             count(*) FILTER (WHERE mixed) AS mixed, sum(ss) AS ssw FROM c)
SELECT n AS lines, k AS cells, shared AS shared_cells, mixed AS mixed_cells, 1 - ssw / sst AS r2_cells,
       1 - (ssw / nullif(n - k, 0)) / (sst / (n - 1)) AS ceiling
FROM t, (SELECT nullif(var_pop(y) * count(*), 0) AS sst FROM l)
"""
