"""Model preparation tables of the order-line study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
import pyspark.sql.functions as F

from cargoscope.functions.columns import weekday_monday0
from cargoscope.operators import design as P
from cargoscope.operators.common import result_frame
from cargoscope.plans.domain import KEY, SEED, TEST_SHARE, loss, order_ts
from cargoscope.plans.profit import category_group
from cargoscope.sources.tables import order_lines

# Categorical columns coded for the tree probes.
ORDINAL_COLUMNS = ["shipping_mode", "market", "customer_segment", "payment_type", "department_name",
                   "category_name", "order_region", "order_country", "product_name"]


def reference_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's commonest level, the one a design matrix leaves out."""
    df = order_lines(spark, data_dir)
    groups = {g: F.col(g) for g in ["shipping_mode", "market", "order_region", "customer_segment", "payment_type"]}
    groups["category_group"] = category_group(df)
    return P.level_table(df, groups)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact seeded 80/20 split keeping the loss class shares."""
    df = order_lines(spark, data_dir).select(KEY, loss().alias("loss"))
    return P.stratified_split(df, F.col("loss"), [KEY], SEED, TEST_SHARE).select(KEY, "loss", "split")


def standardize_columns(df: DataFrame) -> dict:
    ts = order_ts()
    return {"order_item_product_price": F.col("order_item_product_price"),
            "order_item_quantity": F.col("order_item_quantity"),
            "order_item_discount_rate": F.col("order_item_discount_rate"), "sales": F.col("sales"),
            "order_month": F.month(ts), "order_weekday": weekday_monday0(ts)}


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population SD of the numeric model features (the fitted scaler)."""
    df = order_lines(spark, data_dir)
    fitted = P.fit_scaler(df, standardize_columns(df))
    return result_frame(spark, [(c, m, s) for c, (m, s) in fitted.items()],
                        "column_name string, mean double, sd_pop double")


def scaled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines with z-scored copies of the numeric model features added."""
    df = order_lines(spark, data_dir)
    cols = standardize_columns(df)
    fitted = P.fit_scaler(df, cols)
    return df.withColumns({f"{c}_z": P.scaled(cols[c], *fitted[c]) for c in cols})


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based codes of the categorical columns in code-point label order."""
    return P.ordinal_table(order_lines(spark, data_dir), ORDINAL_COLUMNS)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss class weights n / (2 * class count)."""
    return P.balanced_weights(order_lines(spark, data_dir), loss())


def weighted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its loss class weight attached."""
    df = order_lines(spark, data_dir)
    return P.with_weights(df, loss(), P.balanced_weights(df, loss()))


def oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random oversampling of the loss minority class until the classes are equal."""
    df = order_lines(spark, data_dir).select(KEY, loss().alias("loss"))
    return P.oversample(df, F.col("loss"), [KEY], SEED).select(KEY, "loss", "added")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded folds keeping the loss class shares."""
    df = order_lines(spark, data_dir).select(KEY, loss().alias("loss"))
    return P.stratified_folds(df, F.col("loss"), [KEY], SEED, 5).select(KEY, "loss", "fold")


_CATEGORY_GROUP_SQL = """CASE WHEN category_name IN (
    SELECT category_name FROM order_lines GROUP BY 1 ORDER BY count(*) DESC, category_name LIMIT 10)
  THEN category_name ELSE 'Other' END"""

# Reference SQL (DuckDB): level counts and the commonest (reference) level of each design group.
REFERENCE_LEVELS_SQL = f"""
WITH b AS (SELECT shipping_mode, market, order_region, customer_segment, payment_type,
                  {_CATEGORY_GROUP_SQL} AS category_group FROM order_lines),
long AS (UNPIVOT b ON COLUMNS(*) INTO NAME group_name VALUE level),
c AS (SELECT group_name, level, count(*) AS lines FROM long GROUP BY ALL)
SELECT group_name, level, lines,
       row_number() OVER (PARTITION BY group_name ORDER BY lines DESC, level) = 1 AS is_reference
FROM c
"""

# Reference SQL (DuckDB): zero-based codes in label order for the tree probes.
ORDINAL_CODES_SQL = f"""
WITH long AS (UNPIVOT (SELECT {", ".join(ORDINAL_COLUMNS)} FROM order_lines) ON COLUMNS(*)
              INTO NAME column_name VALUE label),
c AS (SELECT column_name, label, count(*) AS lines FROM long GROUP BY ALL)
SELECT column_name, label, CAST(row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS INTEGER) AS code,
       lines
FROM c
"""

# Reference SQL (DuckDB): mean and population SD of the numeric model features.
STANDARDIZE_SQL = """
WITH b AS (SELECT CAST(order_item_product_price AS DOUBLE) AS order_item_product_price,
                  CAST(order_item_quantity AS DOUBLE) AS order_item_quantity,
                  CAST(order_item_discount_rate AS DOUBLE) AS order_item_discount_rate,
                  CAST(sales AS DOUBLE) AS sales,
                  CAST(month(strptime(order_date_text, '%m/%d/%Y %H:%M')) AS DOUBLE) AS order_month,
                  CAST(isodow(strptime(order_date_text, '%m/%d/%Y %H:%M')) - 1 AS DOUBLE) AS order_weekday
           FROM order_lines),
long AS (UNPIVOT b ON COLUMNS(*) INTO NAME column_name VALUE x)
SELECT column_name, avg(x) AS mean, stddev_pop(x) AS sd_pop FROM long GROUP BY 1
"""

# Reference SQL (DuckDB): balanced loss class weights.
BALANCED_WEIGHTS_SQL = """
WITH c AS (SELECT CAST(CASE WHEN benefit_per_order < 0 THEN 1 ELSE 0 END AS BIGINT) AS class_value, count(*) AS lines
           FROM order_lines GROUP BY 1)
SELECT class_value, lines, (SELECT sum(lines) FROM c) / (2.0 * lines) AS weight FROM c
"""
