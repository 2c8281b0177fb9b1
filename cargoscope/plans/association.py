"""Association tests of the order-line study: which factors go with late delivery and loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
import pyspark.sql.functions as F

from cargoscope.operators.common import result_frame
from cargoscope.operators import hypothesis as H
from cargoscope.operators.describe import contingency as contingency_op
from cargoscope.plans.domain import ALPHA, LATE, PROFIT, late, loss
from cargoscope.sources.tables import order_lines

# The three categorical pairs tested for independence.
CHI_SQUARE_TABLES = [
    ("mode_late", "shipping_mode", LATE),
    ("market_late", "market", LATE),
    ("segment_loss", "customer_segment", "loss"),
]


def _col_expr(name: str):
    return loss() if name == "loss" else F.col(name)


def mode_late_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate per shipping mode with the mode-by-late chi-square and Cramer's V on every row."""
    df = order_lines(spark, data_dir)
    return mode_late_rates(df)


def mode_late_rates(df: DataFrame) -> DataFrame:
    """Late rate per shipping mode plus the Pearson chi-square of mode against lateness.

    The table is every mode by late = 0 and 1 (absent cells 0), with no continuity
    correction; df = modes - 1 and V = sqrt(chi2 / (n * min(modes - 1, 1))).
    """
    per_mode = df.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(late() == 1).cast("bigint").alias("late_lines")).cache()
    counts = [(r["shipping_mode"], r["lines"], r["late_lines"]) for r in per_mode.collect()]
    chi2, dfree, v = H.pearson_flag_table(counts)
    return per_mode.select(
        "shipping_mode", "lines", "late_lines", (F.col("late_lines") / F.col("lines")).alias("late_rate"),
        F.lit(chi2).cast("double").alias("chi_square"), F.lit(dfree).cast("bigint").alias("df"),
        F.lit(v).cast("double").alias("cramers_v"))


def contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way line counts behind the three chi-square tests, absent cells as zero."""
    df = order_lines(spark, data_dir)
    parts = []
    for name, row, col in CHI_SQUARE_TABLES:
        parts.append(contingency_op(df, F.col(row), _col_expr(col).cast("bigint")).select(
            F.lit(name).alias("table_name"), F.col("row_label").cast("string"),
            F.col("col_value").cast("bigint"), "lines"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence with Cramer's V and expected-count diagnostics."""
    df = order_lines(spark, data_dir)
    rows = []
    for name, row, col in CHI_SQUARE_TABLES:
        t = H.chi_square(df, F.col(row), _col_expr(col).cast("bigint"))
        rows.append((name, t["n"], t["chi_square"], t["df"], t["p_value"], t["cramers_v"],
                     t["min_expected"], t["cells_below_5"]))
    return result_frame(spark, rows, "table_name string, n bigint, chi_square double, df bigint, "
                                       "p_value double, cramers_v double, min_expected double, cells_below_5 bigint")


def anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of profit across markets with eta squared and the overall skewness."""
    df = order_lines(spark, data_dir)
    r = H.anova(df, F.col("market"), F.col(PROFIT))
    return result_frame(spark, 
        [(r["k"], r["n"], r["f"], r["df1"], r["df2"], r["p_value"], r["eta_squared"], r["skewness"])],
        "k bigint, n bigint, f double, df1 bigint, df2 bigint, p_value double, eta_squared double, skewness double")


def levene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-centred Levene test of equal profit variance across markets."""
    df = order_lines(spark, data_dir)
    r = H.levene(df, F.col("market"), F.col(PROFIT))
    return result_frame(spark, [(r["statistic"], r["df1"], r["df2"], r["p_value"])],
                                 "statistic double, df1 bigint, df2 bigint, p_value double")


def kruskal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis test of profit across markets with epsilon squared."""
    df = order_lines(spark, data_dir)
    r = H.kruskal(df, F.col("market"), F.col(PROFIT))
    return result_frame(spark, [(r["h"], r["df"], r["p_value"], r["epsilon_squared"], r["n"])],
                                 "h double, df bigint, p_value double, epsilon_squared double, n bigint")


WELCH_TESTS = [
    ("profit_by_late", PROFIT, "late"),
    ("discount_by_loss", "order_item_discount_rate", "loss"),
]


def _welch_rows(df: DataFrame) -> list:
    rows = []
    for name, value, flag in WELCH_TESTS:
        fexpr = late() if flag == "late" else loss()
        r = H.welch(df, fexpr, F.col(value))
        rows.append((name, r["n1"], r["mean1"], r["var1"], r["skew1"], r["n0"], r["mean0"], r["var0"],
                     r["skew0"], r["t"], r["df"], r["p_value"], r["cohens_d"]))
    return rows


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t tests of profit by lateness and discount rate by loss, with Cohen's d."""
    df = order_lines(spark, data_dir)
    return result_frame(spark, 
        _welch_rows(df),
        "test_name string, n1 bigint, mean1 double, var1 double, skew1 double, n0 bigint, mean0 double, "
        "var0 double, skew0 double, t double, df double, p_value double, cohens_d double")


BATTERY_SCHEMA = ("test_id string, statistic double, df1 double, df2 double, p_value double, "
                  "effect_size double, effect_label string, n bigint, reject boolean")


def battery(df: DataFrame) -> list:
    """The six association tests T1-T6 as result rows."""
    rows = []
    for tid, (name, row, col) in zip(["T1", "T2", "T3"], CHI_SQUARE_TABLES):
        t = H.chi_square(df, F.col(row), _col_expr(col).cast("bigint"))
        rows.append((tid, t["chi_square"], float(t["df"]), None, t["p_value"], t["cramers_v"],
                     H.cramers_v_label(t["cramers_v"], t["k"]), t["n"],
                     t["p_value"] is not None and t["p_value"] < ALPHA))
    a = H.anova(df, F.col("market"), F.col(PROFIT))
    rows.append(("T4", a["f"], float(a["df1"]), float(a["df2"]), a["p_value"], a["eta_squared"],
                 H.eta_squared_label(a["eta_squared"]), a["n"], a["p_value"] is not None and a["p_value"] < ALPHA))
    for tid, (name, value, flag) in zip(["T5", "T6"], WELCH_TESTS):
        fexpr = late() if flag == "late" else loss()
        w = H.welch(df, fexpr, F.col(value))
        rows.append((tid, w["t"], w["df"], None, w["p_value"], w["cohens_d"], H.cohens_d_label(w["cohens_d"]),
                     (w["n1"] or 0) + (w["n0"] or 0), w["p_value"] is not None and w["p_value"] < ALPHA))
    return rows


# Reference SQL (DuckDB): late rate per mode with the uncorrected Pearson chi-square.
MODE_LATE_ASSOCIATION_SQL = """
WITH m AS (
  SELECT shipping_mode, count(*) AS lines, count(*) FILTER (WHERE late_delivery_risk = 1) AS late_lines
  FROM order_lines GROUP BY shipping_mode),
t AS (SELECT sum(lines) AS n, sum(late_lines) AS nl, count(*) AS k FROM m),
cells AS (
  SELECT m.lines * t.nl / t.n AS e1, m.lines * (t.n - t.nl) / t.n AS e0,
         m.late_lines AS o1, m.lines - m.late_lines AS o0
  FROM m, t),
s AS (SELECT sum(CASE WHEN e1 > 0 THEN (o1 - e1) * (o1 - e1) / e1 ELSE 0 END
               + CASE WHEN e0 > 0 THEN (o0 - e0) * (o0 - e0) / e0 ELSE 0 END) AS chi2 FROM cells)
SELECT m.shipping_mode, m.lines, m.late_lines, m.late_lines / m.lines AS late_rate,
       s.chi2 AS chi_square, t.k - 1 AS df, sqrt(s.chi2 / (t.n * least(t.k - 1, 1))) AS cramers_v
FROM m, t, s
"""

# Reference SQL (DuckDB): the three two-way tables over the full grid of observed levels.
CONTINGENCY_SQL = """
WITH base AS (
  SELECT 'mode_late' AS t, shipping_mode AS a, late_delivery_risk AS b FROM order_lines
  UNION ALL SELECT 'market_late', market, late_delivery_risk FROM order_lines
  UNION ALL SELECT 'segment_loss', customer_segment, CASE WHEN benefit_per_order < 0 THEN 1 ELSE 0 END
  FROM order_lines),
c AS (SELECT t, a, b, count(*) AS n FROM base GROUP BY ALL),
r AS (SELECT DISTINCT t, a FROM c),
k AS (SELECT DISTINCT t, b FROM c)
SELECT r.t AS table_name, r.a AS row_label, CAST(k.b AS BIGINT) AS col_value, coalesce(c.n, 0) AS lines
FROM r JOIN k ON r.t = k.t
LEFT JOIN c ON c.t = r.t AND c.a IS NOT DISTINCT FROM r.a AND c.b IS NOT DISTINCT FROM k.b
"""
