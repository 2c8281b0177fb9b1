"""Profiling and validation of the raw order-line export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
import pyspark.sql.functions as F

from cargoscope.operators.common import result_frame
from cargoscope.operators import profiling as P
from cargoscope.plans.domain import KEY, LATE, ORDER_TEXT, PROFIT, loss
from cargoscope.plans.policy import LABEL_COLUMNS, MODELS, TWIN_PAIRS, UNSCALED_MEASURES, feature_allowed
from cargoscope.sources.tables import order_lines, shipping_modes


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, null count and null percent of every column of the raw export."""
    return P.null_profile(order_lines(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row repeats and repeated line ids; removes nothing."""
    return P.duplicate_rows(order_lines(spark, data_dir), KEY)


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct count of every column, with and without null."""
    return P.cardinality(order_lines(spark, data_dir))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate distinct counts of every column."""
    return P.approx_cardinality(order_lines(spark, data_dir))


def column_pair_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differing rows and largest gap of each suspected twin column pair."""
    return P.column_pair_diff(order_lines(spark, data_dir), TWIN_PAIRS)


def expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known facts of the export against expected values, misses recorded."""
    return P.expectations(order_lines(spark, data_dir), ORDER_TEXT)


def padded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels with leading or trailing white space, verbatim."""
    return P.padded_labels(order_lines(spark, data_dir), LABEL_COLUMNS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and shares of late, loss and zero profit."""
    df = order_lines(spark, data_dir)
    return P.class_balance(df, {"late": F.col(LATE), "loss": loss(),
                                "zero_profit": (F.col(PROFIT) == 0).cast("bigint")})


def check_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null 0/1 check of both model targets."""
    df = order_lines(spark, data_dir)
    return P.check_binary(df, {LATE: F.col(LATE), "loss": loss()})


def check_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shipping mode maps exactly to its expected scheduled days."""
    return P.check_dependency(order_lines(spark, data_dir), shipping_modes(spark, data_dir),
                              "shipping_mode", "days_shipment_scheduled", "shipping_mode", "scheduled_days")


def check_unscaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail any measure that looks already standardised."""
    return P.check_unscaled(order_lines(spark, data_dir), UNSCALED_MEASURES)


def leakage_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each column of the export may be a feature of each model."""
    cols = order_lines(spark, data_dir).columns
    rows = [(m, c, feature_allowed(m, c)) for m in MODELS for c in cols]
    return result_frame(spark, rows, "model string, column_name string, allowed boolean")


# The raw export's columns and their Spark SQL types, in file order.
EXPORT_SCHEMA = [
    ("order_item_id", "bigint"), ("payment_type", "string"), ("days_shipping_real", "bigint"),
    ("days_shipment_scheduled", "bigint"), ("benefit_per_order", "double"), ("sales_per_customer", "double"),
    ("delivery_status", "string"), ("late_delivery_risk", "bigint"), ("category_id", "bigint"),
    ("category_name", "string"), ("customer_city", "string"), ("customer_country", "string"),
    ("customer_email", "string"), ("customer_fname", "string"), ("customer_id", "bigint"),
    ("customer_lname", "string"), ("customer_password", "string"), ("customer_segment", "string"),
    ("customer_state", "string"), ("customer_street", "string"), ("customer_zipcode", "double"),
    ("department_id", "bigint"), ("department_name", "string"), ("latitude", "double"), ("longitude", "double"),
    ("market", "string"), ("order_city", "string"), ("order_country", "string"), ("order_customer_id", "bigint"),
    ("order_date_text", "string"), ("order_id", "bigint"), ("order_item_cardprod_id", "bigint"),
    ("order_item_discount", "double"), ("order_item_discount_rate", "double"),
    ("order_item_product_price", "double"), ("order_item_profit_ratio", "double"),
    ("order_item_quantity", "bigint"), ("sales", "double"), ("order_item_total", "double"),
    ("order_profit_per_order", "double"), ("order_region", "string"), ("order_state", "string"),
    ("order_status", "string"), ("order_zipcode", "double"), ("product_card_id", "bigint"),
    ("product_category_id", "bigint"), ("product_description", "double"), ("product_image", "string"),
    ("product_name", "string"), ("product_price", "double"), ("product_status", "bigint"),
    ("shipping_date_text", "string"), ("shipping_mode", "string"),
]

_LOSS_SQL = "CASE WHEN benefit_per_order < 0 THEN 1 ELSE 0 END"


def _null_sql(name: str, kind: str) -> str:
    return f"({name} IS NULL OR isnan({name}))" if kind == "double" else f"{name} IS NULL"


# Reference SQL (DuckDB): type, null count and null percent per column.
NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {_null_sql(c, t)}) AS null_count, "
    f"100.0 * count(*) FILTER (WHERE {_null_sql(c, t)}) / count(*) AS null_pct FROM order_lines"
    for c, t in EXPORT_SCHEMA)

# Reference SQL (DuckDB): exact distinct counts with and without null.
CARDINALITY_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, bool_or({c} IS NULL) AS has_null, "
    f"count(DISTINCT {c}) + CAST(bool_or({c} IS NULL) AS BIGINT) AS distinct_with_null FROM order_lines"
    for c, _ in EXPORT_SCHEMA)

# Reference SQL (DuckDB): whole-row repeats and repeated line ids.
DUPLICATE_ROWS_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS repeated_rows,
       count(DISTINCT order_item_id) AS distinct_item_ids, count(*) - count(DISTINCT order_item_id) AS repeated_item_ids
FROM order_lines
"""

# Reference SQL (DuckDB): labels with leading or trailing white space.
PADDED_LABELS_SQL = f"""
WITH long AS (UNPIVOT (SELECT {", ".join(LABEL_COLUMNS)} FROM order_lines) ON COLUMNS(*)
              INTO NAME column_name VALUE label)
SELECT column_name, label, count(*) AS lines FROM long
WHERE regexp_matches(label, '^\\s|\\s$') GROUP BY ALL
"""

# Reference SQL (DuckDB): differing rows and largest gap of the suspected twin columns.
COLUMN_PAIR_DIFF_SQL = "\nUNION ALL ".join(
    f"SELECT '{a}' AS \"left\", '{b}' AS \"right\", "
    f"count(*) FILTER (WHERE ({a} IS NULL) <> ({b} IS NULL) OR abs(CAST({a} AS DOUBLE) - CAST({b} AS DOUBLE)) > 1e-9) "
    f"AS differing_rows, coalesce(max(abs(CAST({a} AS DOUBLE) - CAST({b} AS DOUBLE))), 0.0) AS max_abs_diff, "
    f"count(*) FILTER (WHERE ({a} IS NULL) <> ({b} IS NULL) OR abs(CAST({a} AS DOUBLE) - CAST({b} AS DOUBLE)) > 1e-9) "
    f"= 0 AS identical FROM order_lines"
    for a, b in TWIN_PAIRS)

# Reference SQL (DuckDB): class counts and shares of late, loss and zero profit.
CLASS_BALANCE_SQL = """
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE late_delivery_risk = 0) AS l0, count(*) FILTER (WHERE late_delivery_risk = 1) AS l1,
  count(*) FILTER (WHERE NOT benefit_per_order < 0) AS s0, count(*) FILTER (WHERE benefit_per_order < 0) AS s1,
  count(*) FILTER (WHERE benefit_per_order <> 0) AS z0, count(*) FILTER (WHERE benefit_per_order = 0) AS z1
  FROM order_lines)
SELECT 'late' AS target, CAST(0 AS BIGINT) AS class_value, l0 AS lines, l0 / n AS share FROM t
UNION ALL SELECT 'late', 1, l1, l1 / n FROM t
UNION ALL SELECT 'loss', 0, s0, s0 / n FROM t
UNION ALL SELECT 'loss', 1, s1, s1 / n FROM t
UNION ALL SELECT 'zero_profit', 0, z0, z0 / n FROM t
UNION ALL SELECT 'zero_profit', 1, z1, z1 / n FROM t
"""

# Reference SQL (DuckDB): non-null 0/1 check of both targets.
CHECK_BINARY_SQL = f"""
WITH b AS (SELECT late_delivery_risk AS late, CASE WHEN benefit_per_order IS NULL THEN NULL
                  WHEN benefit_per_order < 0 THEN 1 ELSE 0 END AS loss FROM order_lines),
r AS (
  SELECT 'late_delivery_risk' AS column_name, count(*) FILTER (WHERE late IS NULL OR late NOT IN (0, 1)) AS bad_rows,
         count(*) FILTER (WHERE late = 0) AS zeros, count(*) FILTER (WHERE late = 1) AS ones FROM b
  UNION ALL SELECT 'loss', count(*) FILTER (WHERE loss IS NULL OR loss NOT IN (0, 1)),
         count(*) FILTER (WHERE loss = 0), count(*) FILTER (WHERE loss = 1) FROM b)
SELECT *, bad_rows = 0 AND zeros > 0 AND ones > 0 AS passed FROM r
"""

# Reference SQL (DuckDB): measures that look already standardised.
CHECK_UNSCALED_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(CAST({c} AS DOUBLE)) AS mean, stddev_pop(CAST({c} AS DOUBLE)) AS sd_pop, "
    f"coalesce(NOT (abs(avg({c})) < 0.05 AND abs(stddev_pop({c}) - 1) < 0.05), true) AS passed FROM order_lines"
    for c in UNSCALED_MEASURES)

# Reference SQL (DuckDB): each shipping mode's observed scheduled days against the expected value.
CHECK_DEPENDENCY_SQL = """
WITH o AS (SELECT shipping_mode, list_sort(list(DISTINCT days_shipment_scheduled)
                  FILTER (WHERE days_shipment_scheduled IS NOT NULL)) AS observed_days,
                  count(*) AS lines, count(*) FILTER (WHERE days_shipment_scheduled IS NULL) AS null_days
           FROM order_lines GROUP BY 1)
SELECT e.shipping_mode, CAST(e.scheduled_days AS BIGINT) AS scheduled_days,
       coalesce(o.observed_days, CAST([] AS BIGINT[])) AS observed_days, coalesce(o.lines, 0) AS lines,
       coalesce(o.null_days, 0) AS null_days,
       coalesce(o.observed_days, CAST([] AS BIGINT[])) = [CAST(e.scheduled_days AS BIGINT)]
         AND coalesce(o.null_days, 0) = 0 AS passed
FROM shipping_modes e LEFT JOIN o ON o.shipping_mode = e.shipping_mode
"""
