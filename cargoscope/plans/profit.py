"""Profit regression of the order-line study: least squares on the order-time design.

The design holds price, quantity, discount rate, order month and weekday, and
indicators of shipping mode, market, segment, payment type and category group
(the ten commonest categories, the rest 'Other'), each group leaving out its
commonest level.  The response is profit, or its signed log.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
import pyspark.sql.functions as F

from cargoscope.operators.common import result_frame
from cargoscope.functions.columns import inverse_signed_log, signed_log, weekday_monday0
from cargoscope.operators import regression as R
from cargoscope.operators.cleaning import grouped_expr, top_levels
from cargoscope.operators.design import Design, fit_design, stratified_split
from cargoscope.plans.domain import KEY, PROFIT, SEED, TEST_SHARE, loss, order_ts
from cargoscope.plans.policy import guard_features
from cargoscope.session import new_work_dir, persist_reliably, published
from cargoscope.sources.tables import order_lines

Y = "_y"
Z = "_z"
NUMERIC = ["order_item_product_price", "order_item_quantity", "order_item_discount_rate"]
GROUPS = ["shipping_mode", "market", "customer_segment", "payment_type"]
RAW_FEATURES = NUMERIC + GROUPS + ["order_date_text", "category_name"]
QQ_PROBS = [round(i / 100, 2) for i in range(1, 100)]


def category_group(df: DataFrame):
    """category_name when among the ten commonest labels (ties by label), else 'Other'."""
    keep = top_levels(df, ["category_name"], 10)["category_name"]
    return grouped_expr("category_name", keep)


def order_time_terms(categories: list[str]) -> tuple[dict[str, Column], dict[str, Column]]:
    """What the numeric terms and the groups of the profit and loss designs are computed from."""
    ts = order_ts()
    numeric = {c: F.col(c) for c in NUMERIC} | {"order_month": F.month(ts), "order_weekday": weekday_monday0(ts)}
    return numeric, {c: F.col(c) for c in GROUPS} | {"category_group": grouped_expr("category_name", categories)}


def order_time_design(df: DataFrame, model: str = "profit") -> Design:
    """Fit the profit and loss design on the given rows; refuses columns that leak the model's target."""
    guard_features(model, RAW_FEATURES)
    return fit_design(df, *order_time_terms(top_levels(df, ["category_name"], 10)["category_name"]))


def design_frame(df: DataFrame, design: Design, extra=()) -> DataFrame:
    """const, one double column per term, profit, signed-log profit and any extra columns."""
    named = [F.col(c) if isinstance(c, str) else c for c in extra]
    return design.select(df, F.lit(1.0).alias("const"), F.col(PROFIT).cast("double").alias(Y),
                         signed_log(F.col(PROFIT).cast("double")).alias(Z), *named)


def _terms(design: Design) -> list[str]:
    return ["const", *design.terms]


def _full_fit(spark: SparkSession, data_dir: str, extra=()):
    df = order_lines(spark, data_dir)
    design = order_time_design(df)
    frame = persist_reliably(design_frame(df, design, extra))
    fit = R.fit_ols(frame, _terms(design), [Y])[0]
    return frame, fit


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit OLS coefficients with classical standard errors, t intervals and p-values."""
    _, fit = _full_fit(spark, data_dir)
    return result_frame(spark, R.classical_table(fit), "term string, coef double, std_err double, t double, "
                                                        "p_value double, ci_low double, ci_high double")


def _robust(spark: SparkSession, data_dir: str):
    frame, fit = _full_fit(spark, data_dir)
    return fit, R.robust_table(fit, R.hc3_covariance(frame, fit, Y))


def ols_robust_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit OLS with HC3 standard errors and normal-quantile intervals."""
    _, rows = _robust(spark, data_dir)
    return result_frame(spark, rows, "term string, coef double, std_err double, z double, p_value double, "
                                       "ci_low double, ci_high double")


def significant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-constant profit terms by coefficient with robust intervals and significance at 0.05."""
    _, rows = _robust(spark, data_dir)
    terms = [r for r in rows if r[0] != "const"]
    terms.sort(key=lambda r: (-r[1], r[0]))
    n_sig = sum(1 for r in terms if r[4] is not None and r[4] < 0.05)
    out = [(t, b, lo, hi, p, p is not None and p < 0.05, i + 1, n_sig)
           for i, (t, b, _, _, p, lo, hi) in enumerate(terms)]
    return result_frame(spark, out, "term string, coef double, ci_low double, ci_high double, p_value double, "
                                      "significant boolean, rank int, n_significant bigint")


def ols_signed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit regression refitted on the signed-log response."""
    df = order_lines(spark, data_dir)
    design = order_time_design(df)
    frame = design_frame(df, design)
    fit = R.fit_ols(frame, _terms(design), [Z])[0]
    return result_frame(spark, [(t, b, s, p) for t, b, s, _, p, _, _ in R.classical_table(fit)],
                                 "term string, coef double, std_err double, p_value double")


def signed_log_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line predictions in dollars of the signed-log fit, without bias correction."""
    df = order_lines(spark, data_dir)
    design = order_time_design(df)
    frame = design_frame(df, design, [F.col(KEY)])
    fit = R.fit_ols(frame, _terms(design), [Z])[0]
    return frame.select(KEY, F.col(Y).alias("actual"), inverse_signed_log(fit.prediction()).alias("predicted"))


def residual_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write actual, fitted and residual of every line under both profit fits, for the residual charts."""
    df = order_lines(spark, data_dir)
    design = order_time_design(df)
    frame = design_frame(df, design, [F.col(KEY)])
    raw, slog = R.fit_ols(frame, _terms(design), [Y, Z])
    points = [F.struct(F.lit(name).alias("model"), F.col(KEY), F.col(y).alias("actual"), fit.prediction().alias("fitted"))
              for name, y, fit in [("raw", Y, raw), ("signed_log", Z, slog)]]
    lines = frame.select(F.inline(F.array(*points)))
    return published(lines.withColumn("residual", F.col("actual") - F.col("fitted")), "residual_points")


def ols_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared, adjusted R squared, F test, log-likelihood, AIC, BIC and condition number."""
    _, fit = _full_fit(spark, data_dir)
    s = R.fit_summary(fit)
    return result_frame(spark, [(s["n"], s["p"], s["r2"], s["adj_r2"], s["f"], s["f_p"], s["log_likelihood"],
                                   s["aic"], s["bic"], s["condition_number"])],
                                 "n bigint, p bigint, r2 double, adj_r2 double, f double, f_p double, "
                                 "log_likelihood double, aic double, bic double, condition_number double")


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factor of every non-constant design term, largest first."""
    df = order_lines(spark, data_dir)
    design = order_time_design(df)
    rows = R.inflation_factors(design_frame(df, design), _terms(design))
    rows.sort(key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    return result_frame(spark, [(t, v, i + 1) for i, (t, v) in enumerate(rows)], "term string, vif double, rank int")


def residual_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness, excess kurtosis and Jarque-Bera test of the profit residuals."""
    frame, fit = _full_fit(spark, data_dir)
    r = R.residual_normality(frame, fit, Y)
    return result_frame(spark, [(r["n"], r["skewness"], r["excess_kurtosis"], r["jarque_bera"], r["jb_p"])],
                                 "n bigint, skewness double, excess_kurtosis double, jarque_bera double, jb_p double")


def omnibus_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Omnibus normality test of the residuals of both profit fits."""
    df = order_lines(spark, data_dir)
    design = order_time_design(df)
    frame = persist_reliably(design_frame(df, design))
    fits = R.fit_ols(frame, _terms(design), [Y, Z])
    tests = R.omnibus_normality(frame, [R.residual_column(fit, y) for fit, y in zip(fits, [Y, Z])])
    return result_frame(spark, [(name, *t) for name, t in zip(["raw", "signed_log"], tests)],
                        "model string, n bigint, skew_z double, kurtosis_z double, omnibus double, p_value double")


def breusch_pagan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studentised Breusch-Pagan test of the profit residuals."""
    frame, fit = _full_fit(spark, data_dir)
    r = R.breusch_pagan(frame, fit, Y)
    return result_frame(spark, [(r["statistic"], r["df"], r["p_value"])],
                                 "statistic double, df bigint, p_value double")


def durbin_watson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durbin-Watson statistic of profit residuals in order-time order."""
    frame, fit = _full_fit(spark, data_dir, [order_ts().alias("_ts"), F.col(KEY).alias("_key")])
    r = R.durbin_watson(frame, ["_ts", "_key"], R.residual_column(fit, Y))
    return result_frame(spark, [(r["n"], r["dw"])], "n bigint, dw double")


def profit_assumption_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the residual tests and the largest inflation factor of both profit fits side by side."""
    df = order_lines(spark, data_dir)
    design = order_time_design(df)
    frame = design_frame(df, design, [order_ts().alias("_ts"), F.col(KEY).alias("_key")])
    frame = persist_reliably(frame)
    rows = []
    for name, y, fit in zip(["raw", "signed_log"], [Y, Z], R.fit_ols(frame, _terms(design), [Y, Z])):
        normal, equal = R.residual_normality(frame, fit, y), R.breusch_pagan(frame, fit, y)
        serial = R.durbin_watson(frame, ["_ts", "_key"], R.residual_column(fit, y))
        factors = [v for _, v in R.vif_table(fit.terms, fit.xtx, fit.n) if v is not None]
        rows.append((name, normal["skewness"], normal["excess_kurtosis"], normal["jarque_bera"], normal["jb_p"],
                     equal["statistic"], equal["p_value"], serial["dw"], max(factors, default=None)))
    return published(result_frame(
        spark, rows, "model string, resid_skew double, resid_excess_kurtosis double, jarque_bera double, "
        "jarque_bera_p double, breusch_pagan double, breusch_pagan_p double, durbin_watson double, max_vif double"),
        "profit_assumption_tests")


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual quantiles against normal quantiles with the residuals' mean and SD."""
    frame, fit = _full_fit(spark, data_dir)
    rows = R.residual_qq(frame, R.residual_column(fit, Y), QQ_PROBS)
    return result_frame(spark, rows, "prob double, sample_q double, normal_q double")


def _split_fits(spark: SparkSession, data_dir: str):
    """Stratified split on loss, then the raw and signed-log fits on the training rows."""
    df = order_lines(spark, data_dir)
    split = stratified_split(df, loss(), [KEY], SEED, TEST_SHARE)
    design = order_time_design(df)
    frame = design_frame(split, design, [F.col(KEY), F.col("split")])
    frame = persist_reliably(frame)
    train = frame.where(F.col("split") == "train")
    raw, slog = R.fit_ols(train, _terms(design), [Y, Z])
    return frame, raw, slog


def comparison_rows(frame: DataFrame, raw: R.OlsFit, slog: R.OlsFit) -> list[tuple]:
    test = frame.where(F.col("split") == "test")
    pr = raw.prediction()
    pz = slog.prediction()
    mean_train = raw.sum_y / raw.n
    r = test.agg(
        F.count(F.lit(1)).alias("n"), F.avg(Y).alias("my"), F.avg(Z).alias("mz"),
        F.sum(F.pow(F.col(Y) - pr, 2)).alias("ssr_raw"),
        F.sum(F.pow(F.col(Z) - pz, 2)).alias("ssr_z"),
        F.sum(F.pow(F.col(Y) - inverse_signed_log(pz), 2)).alias("sse_dollars_z"),
        F.sum(F.pow(F.col(Y) - F.lit(mean_train), 2)).alias("sse_base")).first()
    sst_y = test.agg(F.sum(F.pow(F.col(Y) - F.lit(r["my"]), 2)).alias("s")).first()["s"]
    sst_z = test.agg(F.sum(F.pow(F.col(Z) - F.lit(r["mz"]), 2)).alias("s")).first()["s"]
    n = r["n"]
    sraw, sz = R.fit_summary(raw), R.fit_summary(slog)
    import math
    return [
        ("ols_raw", sraw["r2"], sraw["adj_r2"], 1 - r["ssr_raw"] / sst_y, math.sqrt(r["ssr_raw"] / n)),
        ("ols_signed_log", sz["r2"], sz["adj_r2"], 1 - r["ssr_z"] / sst_z, math.sqrt(r["sse_dollars_z"] / n)),
        ("mean_baseline", 0.0, None, 1 - r["sse_base"] / sst_y, math.sqrt(r["sse_base"] / n)),
    ]


COMPARISON_SCHEMA = "model string, r2_train double, adj_r2_train double, r2_test double, rmse_test double"


def regression_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set R squared and RMSE of the raw and signed-log fits against a training-mean baseline."""
    frame, raw, slog = _split_fits(spark, data_dir)
    return published(result_frame(spark, comparison_rows(frame, raw, slog), COMPARISON_SCHEMA), "regression_comparison")


def predictions_of(frame: DataFrame, raw: R.OlsFit, slog: R.OlsFit) -> DataFrame:
    return frame.where(F.col("split") == "test").select(
        KEY, F.col(Y).alias("actual"), raw.prediction().alias("pred_ols_raw"),
        inverse_signed_log(slog.prediction()).alias("pred_ols_signedlog"))


def ols_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual profit and both model predictions for every test row."""
    frame, raw, slog = _split_fits(spark, data_dir)
    return published(predictions_of(frame, raw, slog), "ols_predictions")


def profit_ols_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole profit-regression job; writes every result table and returns an index of them."""
    out = new_work_dir(spark, "profit_ols_report")
    frame, raw, slog = _split_fits(spark, data_dir)
    train = frame.where(F.col("split") == "train")
    tables = {
        "ols_coefficients": result_frame(spark, R.classical_table(raw), "term string, coef double, std_err double, "
                                                  "t double, p_value double, ci_low double, ci_high double"),
        "ols_robust_coefficients": result_frame(spark, 
            R.robust_table(raw, R.hc3_covariance(train, raw, Y)),
            "term string, coef double, std_err double, z double, p_value double, ci_low double, ci_high double"),
        "ols_signed_log": result_frame(spark, [(t, b, s, p) for t, b, s, _, p, _, _ in R.classical_table(slog)],
                                                "term string, coef double, std_err double, p_value double"),
        "regression_comparison": result_frame(spark, comparison_rows(frame, raw, slog), COMPARISON_SCHEMA),
        "ols_predictions": predictions_of(frame, raw, slog),
    }
    norm = R.residual_normality(train, raw, Y)
    bp = R.breusch_pagan(train, raw, Y)
    vifs = [v for _, v in R.vif_table(raw.terms, raw.xtx, raw.n) if v is not None]
    tables["ols_diagnostics"] = result_frame(spark, 
        [("ols_raw", norm["skewness"], norm["excess_kurtosis"], norm["jb_p"], bp["p_value"], max(vifs) if vifs else None)],
        "model string, resid_skew double, resid_excess_kurtosis double, jarque_bera_p double, "
        "breusch_pagan_p double, max_vif double")
    index = []
    for name, t in tables.items():
        path = os.path.join(out, name)
        t.write.parquet(path)
        index.append((name, path, spark.read.parquet(path).count()))
    return result_frame(spark, index, "table_name string, path string, rows bigint")
