"""Exploration of the order-line export: summaries, distributions, rates, correlations, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
import pyspark.sql.functions as F

from cargoscope.operators.common import result_frame
from cargoscope.functions.columns import month_label
from cargoscope.operators import describe as D
from cargoscope.operators.ordering import exact_quantiles, multi_quantiles
from cargoscope.plans.domain import (
    BAR_COLUMNS, CORR_COLUMNS, KEY, KEY_MEASURES, LATE, PROFIT, RATE_DIMENSIONS, SEED, late, loss, order_ts)
from cargoscope.session import published
from cargoscope.sources.tables import order_lines


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, SD, min, quartiles, max, adjusted skewness and kurtosis of the key measures."""
    return D.summary_stats(order_lines(spark, data_dir), KEY_MEASURES)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """1.5-IQR outlier flags for sales, profit and quantity; no row is removed."""
    return D.iqr_outliers(order_lines(spark, data_dir), ["sales", PROFIT, "order_item_quantity"])


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequencies of every level of the main categorical columns."""
    return D.value_counts(order_lines(spark, data_dir), BAR_COLUMNS)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bin equal-width histograms of the key measures, empty bins included."""
    return D.histogram(order_lines(spark, data_dir), KEY_MEASURES, 40)


def _corr(df: DataFrame) -> DataFrame:
    return D.corr_matrix(df, CORR_COLUMNS, {"late": late(), "loss": loss()})


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the analysis measures and both targets."""
    return _corr(order_lines(spark, data_dir))


# Numeric columns screened for redundancy, in table order.
REDUNDANCY_COLUMNS = ["days_shipment_scheduled", "benefit_per_order", "late_delivery_risk", "customer_zipcode",
                      "latitude", "longitude", "order_item_discount", "order_item_discount_rate",
                      "order_item_product_price", "order_item_quantity", "sales", "order_item_total"]


def high_corr_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric column pairs with |r| above 0.95, strongest first."""
    corr = D.corr_matrix(order_lines(spark, data_dir), REDUNDANCY_COLUMNS)
    return D.high_corr_pairs(corr, 0.95)


def top_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five measures most strongly correlated with each target."""
    return D.top_correlates(_corr(order_lines(spark, data_dir)), ["late", "loss"], 5)


def group_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and loss rates per level of the main grouping columns, highest first."""
    return D.group_rate(order_lines(spark, data_dir), {"late": late(), "loss": loss()}, RATE_DIMENSIONS)


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median and SD of profit per market."""
    return D.group_summary(order_lines(spark, data_dir), "market", PROFIT)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of profit overall and per shipping mode, market and segment."""
    return D.box_stats(order_lines(spark, data_dir), PROFIT, ["shipping_mode", "market", "customer_segment"])


def density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density curves behind the late and loss overlay charts."""
    df = order_lines(spark, data_dir)
    return D.density(df, [
        ("scheduled_by_late", "days_shipment_scheduled", late(), 1.2),
        ("discount_by_late", "order_item_discount_rate", late(), 1.0),
        ("discount_by_loss", "order_item_discount_rate", loss(), 1.0),
    ])


def profit_violins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the density curves of profit per shipping mode, market and segment."""
    return published(D.violins(order_lines(spark, data_dir), PROFIT, ["shipping_mode", "market", "customer_segment"]),
                     "profit_violins")


def cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means of scheduled days, discount and profit for late against on-time lines, and discount by loss."""
    df = order_lines(spark, data_dir)
    return D.cohort_means(df, [
        ("scheduled_days", "late", "days_shipment_scheduled", late()),
        ("discount_rate", "late", "order_item_discount_rate", late()),
        ("profit", "late", PROFIT, late()),
        ("discount_rate", "loss", "order_item_discount_rate", loss()),
    ])


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines, late rate and loss rate per calendar month of the order date."""
    df = order_lines(spark, data_dir)
    return D.monthly_trend(df, order_ts(), {"late_rate": late(), "loss_rate": loss()})


def extreme_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest late rates across modes, markets, regions and months; the busiest month."""
    df = order_lines(spark, data_dir).select(
        "shipping_mode", "market", "order_region", month_label(order_ts()).alias("_month"),
        F.col(LATE).cast("double").alias("_late"))
    parts = []
    for dim in ["shipping_mode", "market", "order_region"]:
        parts.append(df.groupBy(F.col(dim).alias("label")).agg(F.avg("_late").alias("value"))
                     .select(F.lit(f"late_rate_by_{dim}").alias("measure"), "label", "value"))
    months = df.groupBy(F.col("_month").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("lines"), F.avg("_late").alias("rate"))
    parts.append(months.select(F.lit("lines_by_month").alias("measure"), "label", F.col("lines").alias("value")))
    parts.append(months.select(F.lit("late_rate_by_month").alias("measure"), "label", F.col("rate").alias("value")))
    measures = parts[0]
    for p in parts[1:]:
        measures = measures.unionByName(p)
    return D.extreme_groups(measures)


def kpis_of(df: DataFrame) -> DataFrame:
    """Headline figures of a set of order lines."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.avg(F.col(LATE).cast("double")).alias("late_rate"),
        F.avg((F.col(PROFIT) < 0).cast("double")).alias("loss_rate"),
        F.sum("sales").alias("total_sales"), F.sum(PROFIT).alias("total_profit"),
        F.avg(PROFIT).alias("mean_profit"), F.avg("order_item_discount_rate").alias("mean_discount"))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, late and loss rates, total sales and profit, mean profit and mean discount rate."""
    return kpis_of(order_lines(spark, data_dir))


# Grouping sets of the dashboard pages: axes and slicers, in set-id order.
CUBE_SETS = [
    [],
    ["month", "market"],
    ["year", "market"],
    ["shipping_mode"],
    ["order_region", "shipping_mode"],
    ["month", "shipping_mode"],
    ["scheduled_days", "shipping_mode"],
    ["customer_segment"],
    ["category_name", "customer_segment"],
    ["market", "customer_segment"],
]
CUBE_AXES = ["month", "year", "market", "shipping_mode", "order_region", "scheduled_days",
             "customer_segment", "category_name"]


def dashboard_cube_of(df: DataFrame) -> DataFrame:
    """The dashboard measures at every grouping set, with sums and counts so that rates roll up."""
    ts = order_ts()
    base = df.select(month_label(ts).alias("month"), F.year(ts).cast("int").alias("year"), "market",
                     "shipping_mode", "order_region", F.col("days_shipment_scheduled").alias("scheduled_days"),
                     "customer_segment", "category_name", F.col(LATE).alias("_late"),
                     (F.col(PROFIT) < 0).cast("bigint").alias("_loss"), F.col("sales").alias("_sales"),
                     F.col(PROFIT).alias("_profit"))
    gid_to_set = {}
    for i, s in enumerate(CUBE_SETS):
        gid = 0
        for axis in CUBE_AXES:
            gid = (gid << 1) | (0 if axis in s else 1)
        gid_to_set[gid] = i
    set_map = F.create_map(*[v for g, i in gid_to_set.items() for v in (F.lit(g), F.lit(i))])
    cube = base.groupingSets([[F.col(a) for a in s] for s in CUBE_SETS], *[F.col(a) for a in CUBE_AXES]).agg(
        F.grouping_id(*[F.col(a) for a in CUBE_AXES]).alias("_gid"),
        F.count(F.lit(1)).cast("bigint").alias("lines"), F.sum("_late").cast("bigint").alias("late_lines"),
        F.sum("_loss").cast("bigint").alias("loss_lines"), F.sum("_sales").alias("total_sales"),
        F.sum("_profit").alias("total_profit"))
    return cube.select(set_map[F.col("_gid")].cast("int").alias("set_id"), "month", "year", "market", "shipping_mode",
                       "order_region", "scheduled_days", "customer_segment", "category_name", "lines",
                       "late_lines", "loss_lines", "total_sales", "total_profit",
                       (F.col("late_lines") / F.col("lines")).alias("late_rate"),
                       (F.col("loss_lines") / F.col("lines")).alias("loss_rate"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cube of lines, late and loss counts, sales and profit over the page grouping sets."""
    return published(dashboard_cube_of(order_lines(spark, data_dir)), "dashboard_cube")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of 8,000 lines as scatter data of discount rate against profit."""
    df = order_lines(spark, data_dir).select(KEY, "order_item_discount_rate", PROFIT)
    return D.sample_rows(df, 8000, [KEY, "order_item_discount_rate", PROFIT], SEED)


def rate_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of loss rates across products with at least 200 lines, against chance."""
    return D.rate_dispersion(order_lines(spark, data_dir), "product_name", loss(), 200)


def modal_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit spread of the commonest product at quantity 1 and discount rate at most 0.05."""
    df = order_lines(spark, data_dir)
    top = (df.groupBy("product_name").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("product_name")).limit(1).collect())
    schema = ("product_name string, lines bigint, distinct_prices bigint, losses bigint, profits bigint, "
              "loss_rate double, p05 double, p50 double, p95 double")
    if not top:
        return result_frame(spark, [], schema)
    name = top[0]["product_name"]
    sl = df.where((F.col("product_name") == name) & (F.col("order_item_quantity") == 1)
                  & (F.col("order_item_discount_rate") <= 0.05))
    stats = sl.agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                   F.count_distinct("order_item_product_price").cast("bigint").alias("distinct_prices"),
                   F.count_if(F.col(PROFIT) < 0).cast("bigint").alias("losses")).first()
    qs = {r["prob"]: r["value"] for r in exact_quantiles(sl, PROFIT, [0.05, 0.5, 0.95]).collect()}
    lines = stats["lines"]
    losses = stats["losses"] if lines else None
    row = (name, lines, stats["distinct_prices"] if lines else None, losses,
           lines - losses if lines else None, losses / lines if lines else None,
           qs.get(0.05), qs.get(0.5), qs.get(0.95))
    return result_frame(spark, [row], schema)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and deciles of the key measures in bounded memory (one pass)."""
    df = order_lines(spark, data_dir)
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    one = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, 10000).alias(f"q{i}")
                   for i, c in enumerate(KEY_MEASURES)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}").alias("qs")) for i, c in enumerate(KEY_MEASURES)]
    prob_arr = F.array(*[F.lit(p) for p in probs])
    return (one.select(F.inline(F.array(*structs)))
            .select("column_name", F.posexplode("qs").alias("_i", "value"))
            .select("column_name", F.element_at(prob_arr, F.col("_i") + 1).alias("prob"), "value"))


def quantile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and deciles of the key measures (distributed, no single-task sort)."""
    return multi_quantiles(order_lines(spark, data_dir), KEY_MEASURES, [0.1, 0.25, 0.5, 0.75, 0.9])


_LOSS_SQL = "CASE WHEN benefit_per_order < 0 THEN 1 ELSE 0 END"
_TS_SQL = "strptime(order_date_text, '%m/%d/%Y %H:%M')"


def _measures_long_sql(cols: list[str]) -> str:
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    return f"(UNPIVOT (SELECT {casts} FROM order_lines) ON COLUMNS(*) INTO NAME column_name VALUE x)"


# Reference SQL (DuckDB): headline figures.
KPIS_SQL = f"""
SELECT count(*) AS n_rows, avg(late_delivery_risk) AS late_rate, avg({_LOSS_SQL}) AS loss_rate,
       sum(sales) AS total_sales, sum(benefit_per_order) AS total_profit, avg(benefit_per_order) AS mean_profit,
       avg(order_item_discount_rate) AS mean_discount
FROM order_lines
"""

# Reference SQL (DuckDB): level frequencies of the bar-chart columns.
VALUE_COUNTS_SQL = f"""
WITH long AS (UNPIVOT (SELECT {", ".join(BAR_COLUMNS)} FROM order_lines) ON COLUMNS(*)
              INTO NAME column_name VALUE label),
c AS (SELECT column_name, label, count(*) AS lines FROM long GROUP BY ALL)
SELECT column_name, label, lines, lines / sum(lines) OVER (PARTITION BY column_name) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY lines DESC, label) AS INTEGER) AS rank
FROM c
"""

# Reference SQL (DuckDB): late and loss rates per label of the rate dimensions.
GROUP_RATE_SQL = f"""
WITH base AS (SELECT {", ".join(RATE_DIMENSIONS)}, late_delivery_risk AS late_f, {_LOSS_SQL} AS loss_f
              FROM order_lines),
long AS (UNPIVOT base ON {", ".join(RATE_DIMENSIONS)} INTO NAME dimension VALUE label),
agg AS (SELECT dimension, label, count(*) AS lines, sum(late_f) AS late_n, sum(loss_f) AS loss_n
        FROM long GROUP BY ALL),
f AS (SELECT 'late' AS flag, dimension, label, lines, late_n AS flagged FROM agg
      UNION ALL SELECT 'loss', dimension, label, lines, loss_n FROM agg)
SELECT flag, dimension, label, lines, CAST(flagged AS BIGINT) AS flagged, flagged / lines AS rate,
       CAST(row_number() OVER (PARTITION BY flag, dimension ORDER BY flagged / lines DESC, label) AS INTEGER)
         AS rank
FROM f
"""

# Reference SQL (DuckDB): profit moments and exact median per market.
GROUP_SUMMARY_SQL = """
SELECT market, count(benefit_per_order) AS n, avg(benefit_per_order) AS mean,
       quantile_cont(benefit_per_order, 0.5) AS median, stddev_samp(benefit_per_order) AS std
FROM order_lines GROUP BY market
"""

# Reference SQL (DuckDB): lines, late rate and loss rate per order month.
MONTHLY_TREND_SQL = f"""
SELECT strftime({_TS_SQL}, '%Y-%m') AS month, count(*) AS lines, avg(late_delivery_risk) AS late_rate,
       avg({_LOSS_SQL}) AS loss_rate
FROM order_lines GROUP BY 1
"""

# Reference SQL (DuckDB): cohort means for late against on-time and loss against profitable lines.
COHORT_MEANS_SQL = f"""
WITH b AS (SELECT days_shipment_scheduled AS sd, order_item_discount_rate AS dr, benefit_per_order AS pr,
                  late_delivery_risk AS lt, {_LOSS_SQL} AS ls FROM order_lines),
r AS (
  SELECT 'scheduled_days' AS measure, 'late' AS flag, count(sd) FILTER (WHERE lt = 1) AS n1,
         avg(sd) FILTER (WHERE lt = 1) AS mean1, count(sd) FILTER (WHERE lt = 0) AS n0,
         avg(sd) FILTER (WHERE lt = 0) AS mean0 FROM b
  UNION ALL SELECT 'discount_rate', 'late', count(dr) FILTER (WHERE lt = 1), avg(dr) FILTER (WHERE lt = 1),
         count(dr) FILTER (WHERE lt = 0), avg(dr) FILTER (WHERE lt = 0) FROM b
  UNION ALL SELECT 'profit', 'late', count(pr) FILTER (WHERE lt = 1), avg(pr) FILTER (WHERE lt = 1),
         count(pr) FILTER (WHERE lt = 0), avg(pr) FILTER (WHERE lt = 0) FROM b
  UNION ALL SELECT 'discount_rate', 'loss', count(dr) FILTER (WHERE ls = 1), avg(dr) FILTER (WHERE ls = 1),
         count(dr) FILTER (WHERE ls = 0), avg(dr) FILTER (WHERE ls = 0) FROM b)
SELECT measure, flag, n1, CAST(mean1 AS DOUBLE) AS mean1, n0, CAST(mean0 AS DOUBLE) AS mean0,
       CAST(mean1 - mean0 AS DOUBLE) AS difference FROM r
"""

# Reference SQL (DuckDB): summary statistics of the key measures (adjusted skewness and kurtosis).
SUMMARY_STATS_SQL = f"""
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS max, skewness(x) AS skewness, kurtosis(x) AS kurtosis
FROM {_measures_long_sql(KEY_MEASURES)} GROUP BY column_name
"""

# Reference SQL (DuckDB): 1.5-IQR fences and outlier counts.
IQR_OUTLIERS_SQL = f"""
WITH long AS {_measures_long_sql(["sales", "benefit_per_order", "order_item_quantity"])},
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, min(x) AS minimum,
             max(x) AS maximum, skewness(x) AS skew, count(x) AS n FROM long GROUP BY column_name),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT f.column_name, q1, q3, iqr, lower, upper,
       count(*) FILTER (WHERE x < lower OR x > upper) AS n_out,
       100.0 * count(*) FILTER (WHERE x < lower OR x > upper) / n AS pct_out,
       count(*) FILTER (WHERE (x < lower OR x > upper) AND x < 0) AS n_negative_out, minimum, maximum, skew
FROM f JOIN long USING (column_name)
GROUP BY f.column_name, q1, q3, iqr, lower, upper, n, minimum, maximum, skew
"""

# Reference SQL (DuckDB): 40-bin equal-width histograms with empty bins.
HISTOGRAM_SQL = f"""
WITH long AS (SELECT * FROM {_measures_long_sql(KEY_MEASURES)} WHERE x IS NOT NULL),
r AS (SELECT column_name, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 40 AS w FROM long GROUP BY 1),
b AS (SELECT l.column_name,
             CASE WHEN r.hi = r.lo THEN 1
                  ELSE least(40, greatest(1, CAST(floor((l.x - r.lo) / r.w) AS INTEGER) + 1)) END AS bin
      FROM long l JOIN r USING (column_name)),
grid AS (SELECT column_name, CAST(g AS INTEGER) AS bin, lo + (g - 1) * w AS bin_low, lo + g * w AS bin_high
         FROM r, range(1, 41) t(g) WHERE hi > lo
         UNION ALL SELECT column_name, 1, lo, hi FROM r WHERE hi = lo)
SELECT grid.column_name, grid.bin, bin_low, bin_high, coalesce(cnt, 0) AS lines
FROM grid LEFT JOIN (SELECT column_name, bin, count(*) AS cnt FROM b GROUP BY ALL) c USING (column_name, bin)
"""


def _corr_sql(cols: list[str], exprs: dict[str, str]) -> str:
    sel = ", ".join(f"CAST({exprs.get(c, c)} AS DOUBLE) AS {c}" for c in cols)
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            parts.append(f"SELECT '{a}' AS \"left\", '{b}' AS \"right\", count(*) FILTER (WHERE {both}) AS n, "
                         f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 THEN corr({a}, {b}) END AS r FROM base")
    return f"WITH base AS (SELECT {sel} FROM order_lines)\n" + "\nUNION ALL ".join(parts)


# Reference SQL (DuckDB): Pearson correlation of every pair of the analysis columns.
CORR_MATRIX_SQL = _corr_sql(CORR_COLUMNS, {"late": "late_delivery_risk", "loss": _LOSS_SQL})

# Reference SQL (DuckDB): numeric column pairs with |r| above 0.95.
HIGH_CORR_PAIRS_SQL = f"""
WITH c AS ({_corr_sql(REDUNDANCY_COLUMNS, {})})
SELECT "left", "right", r, CAST(row_number() OVER (ORDER BY abs(r) DESC, "left", "right") AS INTEGER) AS rank
FROM c WHERE r IS NOT NULL AND abs(r) > 0.95
"""

# Reference SQL (DuckDB): five strongest correlates of each target.
TOP_CORRELATES_SQL = f"""
WITH c AS ({_corr_sql(CORR_COLUMNS, {"late": "late_delivery_risk", "loss": _LOSS_SQL})}),
both_ways AS (SELECT "left" AS target, "right" AS column_name, r FROM c UNION ALL
              SELECT "right", "left", r FROM c),
ranked AS (SELECT target, CAST(row_number() OVER (PARTITION BY target ORDER BY abs(r) DESC, column_name)
                              AS INTEGER) AS rank, column_name, r
           FROM both_ways WHERE target IN ('late', 'loss') AND r IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 5
"""

# Reference SQL (DuckDB): box-plot figures of profit overall and per mode, market and segment.
BOX_STATS_SQL = """
WITH long AS (
  SELECT 'all' AS dimension, 'all' AS label, benefit_per_order AS v FROM order_lines
  UNION ALL SELECT 'shipping_mode', shipping_mode, benefit_per_order FROM order_lines
  UNION ALL SELECT 'market', market, benefit_per_order FROM order_lines
  UNION ALL SELECT 'customer_segment', customer_segment, benefit_per_order FROM order_lines),
q AS (SELECT dimension, label, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM long WHERE v IS NOT NULL GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.dimension, f.label, count(v) AS n, q1, median, q3,
       min(v) FILTER (WHERE v >= lf AND v <= uf) AS whisker_low,
       max(v) FILTER (WHERE v >= lf AND v <= uf) AS whisker_high,
       count(v) FILTER (WHERE v < lf OR v > uf) AS outliers
FROM f JOIN long l ON l.dimension = f.dimension AND l.label = f.label
WHERE v IS NOT NULL
GROUP BY f.dimension, f.label, q1, median, q3
"""

# Reference SQL (DuckDB): extreme late rates and the busiest months.
EXTREME_GROUPS_SQL = f"""
WITH b AS (SELECT shipping_mode, market, order_region, strftime({_TS_SQL}, '%Y-%m') AS month,
                  CAST(late_delivery_risk AS DOUBLE) AS late FROM order_lines),
m AS (
  SELECT 'late_rate_by_shipping_mode' AS measure, shipping_mode AS label, avg(late) AS value FROM b GROUP BY 2
  UNION ALL SELECT 'late_rate_by_market', market, avg(late) FROM b GROUP BY 2
  UNION ALL SELECT 'late_rate_by_order_region', order_region, avg(late) FROM b GROUP BY 2
  UNION ALL SELECT 'lines_by_month', month, CAST(count(*) AS DOUBLE) FROM b GROUP BY 2
  UNION ALL SELECT 'late_rate_by_month', month, avg(late) FROM b GROUP BY 2),
t AS (SELECT measure, label, value,
             row_number() OVER (PARTITION BY measure ORDER BY value DESC, label) AS rt,
             row_number() OVER (PARTITION BY measure ORDER BY value ASC, label) AS rb FROM m)
SELECT measure, max(label) FILTER (WHERE rt = 1) AS top_label, max(value) FILTER (WHERE rt = 1) AS top_value,
       max(label) FILTER (WHERE rb = 1) AS bottom_label, max(value) FILTER (WHERE rb = 1) AS bottom_value,
       max(value) FILTER (WHERE rt = 1) - max(value) FILTER (WHERE rb = 1) AS spread
FROM t GROUP BY measure
"""

# Reference SQL (DuckDB): spread of product loss rates against binomial chance.
RATE_DISPERSION_SQL = f"""
WITH p AS (SELECT avg({_LOSS_SQL}) AS p FROM order_lines),
g AS (SELECT product_name, count(*) AS n, avg({_LOSS_SQL}) AS r FROM order_lines GROUP BY 1 HAVING count(*) >= 200)
SELECT count(*) AS n_products, min(r) AS min_rate, max(r) AS max_rate, stddev_samp(r) AS sd_rates,
       avg(sqrt(p.p * (1 - p.p) / n)) AS chance_sd
FROM g, p
"""

# Reference SQL (DuckDB): profit spread of the commonest product at quantity 1 and low discount.
MODAL_SLICE_SQL = """
WITH top AS (SELECT product_name FROM order_lines GROUP BY 1 ORDER BY count(*) DESC, product_name LIMIT 1),
s AS (SELECT o.* FROM order_lines o JOIN top USING (product_name)
      WHERE order_item_quantity = 1 AND order_item_discount_rate <= 0.05)
SELECT (SELECT product_name FROM top) AS product_name, count(*) AS lines,
       count(DISTINCT order_item_product_price) AS distinct_prices,
       count(*) FILTER (WHERE benefit_per_order < 0) AS losses,
       count(*) FILTER (WHERE NOT benefit_per_order < 0) AS profits,
       count(*) FILTER (WHERE benefit_per_order < 0) / count(*) AS loss_rate,
       quantile_cont(benefit_per_order, 0.05) AS p05, quantile_cont(benefit_per_order, 0.5) AS p50,
       quantile_cont(benefit_per_order, 0.95) AS p95
FROM s
"""

# Reference SQL (DuckDB): the dashboard cube over its ten grouping sets.
DASHBOARD_CUBE_SQL = f"""
WITH b AS (SELECT strftime({_TS_SQL}, '%Y-%m') AS month, CAST(year({_TS_SQL}) AS INTEGER) AS year, market,
                  shipping_mode, order_region, days_shipment_scheduled AS scheduled_days, customer_segment,
                  category_name, late_delivery_risk AS lt, {_LOSS_SQL} AS ls, sales, benefit_per_order
           FROM order_lines),
c AS (
  SELECT grouping(month, year, market, shipping_mode, order_region, scheduled_days, customer_segment,
                  category_name) AS gid,
         month, year, market, shipping_mode, order_region, scheduled_days, customer_segment, category_name,
         count(*) AS lines, CAST(sum(lt) AS BIGINT) AS late_lines, CAST(sum(ls) AS BIGINT) AS loss_lines,
         sum(sales) AS total_sales, sum(benefit_per_order) AS total_profit
  FROM b
  GROUP BY GROUPING SETS ((), (month, market), (year, market), (shipping_mode), (order_region, shipping_mode),
                          (month, shipping_mode), (scheduled_days, shipping_mode), (customer_segment),
                          (category_name, customer_segment), (market, customer_segment)))
SELECT CAST(CASE gid WHEN 255 THEN 0 WHEN 95 THEN 1 WHEN 159 THEN 2 WHEN 239 THEN 3 WHEN 231 THEN 4
                     WHEN 111 THEN 5 WHEN 235 THEN 6 WHEN 253 THEN 7 WHEN 252 THEN 8 WHEN 221 THEN 9 END AS INTEGER)
         AS set_id,
       month, year, market, shipping_mode, order_region, scheduled_days, customer_segment, category_name,
       lines, late_lines, loss_lines, total_sales, total_profit, late_lines / lines AS late_rate,
       loss_lines / lines AS loss_rate
FROM c
"""

# Reference SQL (DuckDB): kernel density curves of the three overlays.
DENSITY_SQL = f"""
WITH long AS (
  SELECT 'scheduled_by_late' AS overlay, late_delivery_risk AS cohort, CAST(days_shipment_scheduled AS DOUBLE) AS x,
         1.2 AS adj FROM order_lines
  UNION ALL SELECT 'discount_by_late', late_delivery_risk, order_item_discount_rate, 1.0 FROM order_lines
  UNION ALL SELECT 'discount_by_loss', {_LOSS_SQL}, order_item_discount_rate, 1.0 FROM order_lines),
v AS (SELECT * FROM long WHERE x IS NOT NULL AND cohort IS NOT NULL),
s AS (SELECT overlay, cohort, count(x) AS n, min(x) AS lo, max(x) AS hi,
             max(adj) * stddev_samp(x) * pow(count(x), -0.2) AS h FROM v GROUP BY ALL
      HAVING count(x) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT overlay, cohort, n, h, CAST(pt AS INTEGER) AS point,
             (lo - 3 * h) + ((hi + 3 * h) - (lo - 3 * h)) * pt / 199 AS gx FROM s, range(0, 200) t(pt)),
c AS (SELECT overlay, cohort, x, count(*) AS k FROM v GROUP BY ALL)
SELECT g.overlay, CAST(g.cohort AS BIGINT) AS cohort, g.point, g.gx AS x,
       sum(c.k * exp(-0.5 * ((g.gx - c.x) / g.h) * ((g.gx - c.x) / g.h))) / (g.n * g.h * sqrt(2 * pi()))
         AS density, g.h AS bandwidth
FROM g JOIN c ON c.overlay = g.overlay AND c.cohort = g.cohort
GROUP BY g.overlay, g.cohort, g.point, g.gx, g.n, g.h
"""
