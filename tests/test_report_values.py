"""Report tables recomputed in pandas and NumPy from the lines and the reported splits."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from cargoscope.functions.distributions import chi2_sf
from cargoscope.plans import exploration, jobs, late, loss, preparation, profiling, profit, signal
from tests.brute import GROUPS, NUMERIC, design, load

LATE_NUMERIC = ["order_item_quantity", "sales", "order_item_discount_rate"]
LATE_GROUPS = ["shipping_mode", "market", "order_region", "customer_segment", "payment_type", "category_group"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def raw(folder):
    return load(folder)


def lines_of(raw: pd.DataFrame, ids: pd.Series) -> pd.DataFrame:
    """The lines of a report's rows, in its order; copies of a line are equal."""
    return raw.drop_duplicates("order_item_id").set_index("order_item_id", drop=False).loc[ids].reset_index(drop=True)


def scaled_design(lines: pd.DataFrame, train: np.ndarray, numeric, groups) -> np.ndarray:
    x, names = design(lines, numeric, groups)
    for k, name in enumerate(names):
        if name in numeric:
            x[:, k] = (x[:, k] - x[train, k].mean()) / x[train, k].std()
    return x


def logistic(x, y, weight):
    penalty = np.r_[0.0, np.ones(x.shape[1] - 1)]
    b = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty),
                             x.T @ (weight * (p - y)) + penalty * b)
    return b


def balanced(y):
    return np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))


def test_late_model_and_odds(spark, folder, raw):
    rows = late.late_model(spark, folder).toPandas()
    lines, train = lines_of(raw, rows.order_item_id), (rows.split == "train").to_numpy()
    x = scaled_design(lines, train, LATE_NUMERIC, LATE_GROUPS)
    b = logistic(x[train], lines.late_delivery_risk.to_numpy()[train], 1.0)
    assert len(rows) == len(raw) and (rows.late_actual == lines.late_delivery_risk).all()
    assert np.allclose(rows.late_probability, 1 / (1 + np.exp(-x @ b)), atol=1e-6)
    odds = late.late_odds_ratios(spark, folder).toPandas().sort_values("rank")
    assert np.allclose(odds.coefficient.abs(), np.sort(np.abs(b[1:]))[::-1], atol=1e-5)
    assert np.allclose(odds.odds_ratio, np.exp(odds.coefficient))


def test_loss_predictions_comparison_and_folds(spark, folder, raw):
    rows = loss.loss_predictions(spark, folder).toPandas()
    lines, train = lines_of(raw, rows.order_item_id), (rows.split == "train").to_numpy()
    x, y = scaled_design(lines, train, NUMERIC, GROUPS), lines.loss.to_numpy()
    probability = 1 / (1 + np.exp(-x @ logistic(x[train], y[train], balanced(y[train]))))
    assert np.allclose(rows.loss_prob, probability, atol=1e-6)

    table = loss.loss_classifier_comparison(spark, folder).toPandas().set_index("model")
    test = rows[~train]
    for model, flag in (("weighted", test.loss_prob >= 0.5), ("weighted_f1max", test.loss_pred_f1max == 1),
                        ("weighted_recall50", test.loss_pred_recall50 == 1)):
        actual = test.loss_actual == 1
        counts = [(~flag & ~actual).sum(), (flag & ~actual).sum(), (~flag & actual).sum(), (flag & actual).sum()]
        assert table.loc[model, ["tn", "fp", "fn", "tp"]].tolist() == counts
        assert table.recall[model] == pytest.approx(counts[3] / actual.sum())
    plain = 1 / (1 + np.exp(-x @ logistic(x[train], y[train], 1.0)))[~train]
    assert table.tp["plain"] == ((plain >= 0.5) & (test.loss_actual == 1)).sum()
    up, down = plain[test.loss_actual == 1][:, None], plain[test.loss_actual == 0]
    assert table.roc_auc["plain"] == pytest.approx(((up > down) + 0.5 * (up == down)).mean(), abs=1e-4)
    constant = loss.constant_baseline(spark, folder).first()
    assert (constant.tn, constant.fn) == tuple(table.loc["always_profit", ["tn", "fn"]])
    assert constant.fn + constant.tn == math.ceil(0.2 * len(raw)) and abs(constant.fn - 0.2 * raw.loss.sum()) < 1

    folds = loss.out_of_fold_scores(spark, folder).toPandas()
    assert sorted(folds.order_item_id) == sorted(rows.order_item_id[train])
    lines = lines_of(raw, folds.order_item_id)
    inner, y = scaled_design(lines, np.ones(len(lines), bool), NUMERIC, GROUPS), lines.loss.to_numpy()
    other = (folds.fold != 2).to_numpy()
    b = logistic(inner[other], y[other], balanced(y[other]))
    assert np.allclose(folds.oof_probability[~other], 1 / (1 + np.exp(-inner[~other] @ b)), atol=1e-6)


def test_regression_comparison_and_predictions(spark, folder, raw):
    rows = profit.ols_predictions(spark, folder).toPandas()
    table = profit.regression_comparison(spark, folder).toPandas().set_index("model")
    left = raw.order_item_id.value_counts().sub(rows.order_item_id.value_counts(), fill_value=0).astype(int)
    ids = pd.concat([left.index.to_series().repeat(left), rows.order_item_id], ignore_index=True)
    lines, train = lines_of(raw, ids), np.arange(len(ids)) < left.sum()
    x, y = design(lines)[0], lines.benefit_per_order.to_numpy()
    z = np.sign(y) * np.log1p(np.abs(y))
    raw_fit, log_fit = (x @ np.linalg.lstsq(x[train], t[train], rcond=None)[0] for t in (y, z))
    assert np.allclose(rows.pred_ols_raw, raw_fit[~train], atol=1e-6)
    assert np.allclose(rows.pred_ols_signedlog, (np.sign(log_fit) * np.expm1(np.abs(log_fit)))[~train], atol=1e-6)
    for model, t, fit, predicted in (("ols_raw", y, raw_fit, rows.pred_ols_raw), ("ols_signed_log", z, log_fit, rows.pred_ols_signedlog)):
        for part, column in ((train, "r2_train"), (~train, "r2_test")):
            r2 = 1 - ((t - fit)[part] ** 2).sum() / ((t[part] - t[part].mean()) ** 2).sum()
            assert table[column][model] == pytest.approx(r2, abs=1e-8)
        assert table.rmse_test[model] == pytest.approx(np.sqrt(((rows.actual - predicted) ** 2).mean()))
    assert table.rmse_test["mean_baseline"] == pytest.approx(np.sqrt(((y[~train] - y[train].mean()) ** 2).mean()))


def test_boosted_probes(spark, folder, raw):
    auc, n = signal.boosted_classifier_probe(spark, folder).first()
    r2, m = signal.boosted_regressor_probe(spark, folder).first()
    assert n == m == math.ceil(0.2 * len(raw)) and 0.4 < auc <= 1
    # Never clearly worse than predicting the mean.
    assert -0.05 < r2 <= 1


def test_hypothesis_battery(spark, folder, raw):
    rows = jobs.hypothesis_battery(spark, folder).toPandas().set_index("test_id")
    for test, group, flag in (("T1", "shipping_mode", "late_delivery_risk"), ("T2", "market", "late_delivery_risk"),
                              ("T3", "customer_segment", "loss")):
        seen = pd.crosstab(raw[group], raw[flag]).to_numpy()
        expected = np.outer(seen.sum(axis=1), seen.sum(axis=0)) / seen.sum()
        chi2 = ((seen - expected) ** 2 / expected).sum()
        row = rows.loc[next(i for i in rows.index if i.startswith(test))]
        assert (row.statistic, row.effect_size) == pytest.approx((chi2, np.sqrt(chi2 / seen.sum())))
        assert row.p_value == pytest.approx(chi2_sf(chi2, len(seen) - 1)) and row.reject == (row.p_value < 0.05)
    for test, value, flag in (("T5", "benefit_per_order", "late_delivery_risk"), ("T6", "order_item_discount_rate", "loss")):
        a, b = (raw.loc[raw[flag] == k, value] for k in (1, 0))
        row = rows.loc[next(i for i in rows.index if i.startswith(test))]
        assert row.statistic == pytest.approx((a.mean() - b.mean()) / np.sqrt(a.var() / len(a) + b.var() / len(b)))
        pooled = np.sqrt(((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(a) + len(b) - 2))
        assert row.effect_size == pytest.approx((a.mean() - b.mean()) / pooled)


def test_profiles(spark, folder, raw):
    source = pd.read_parquet(os.path.join(folder, "order_lines.parquet"))
    for r in profiling.approx_cardinality(spark, folder).collect():
        exact = source[r.column_name].nunique()
        assert r.estimate == exact if exact <= 100 else abs(r.estimate - exact) <= 0.05 * exact
        assert r.has_null == source[r.column_name].isna().any()
    for r in exploration.approx_quantiles(spark, folder).collect():
        v, n = source[r.column_name].dropna().to_numpy(), source[r.column_name].count()
        low, high = (v < r.value).sum() + 1, (v <= r.value).sum()
        assert low <= high and low - 0.001 * n - 1 <= r.prob * n <= high + 0.001 * n + 1
    checks = {r.check: r for r in profiling.expectations(spark, folder).collect()}
    assert len(checks) == 8 and checks["columns"].passed and checks["columns"].actual_number == 53
    assert checks["duplicate_rows"].actual_number == source.duplicated().sum()
    assert checks["loss_pct"].actual_number == pytest.approx(100 * raw.loss.mean())
    assert checks["order_date_min"].actual_date == raw.order_ts.min().date()


def test_scaled_and_weighted_lines(spark, folder, raw):
    scaled = preparation.scaled_table(spark, folder).toPandas()
    columns = [c for c in scaled.columns if c.endswith("_z")]
    assert len(columns) == 6 and len(scaled) == len(raw)
    assert np.allclose(scaled[columns].mean(), 0, atol=1e-9) and np.allclose(scaled[columns].std(ddof=0), 1)
    weighted = preparation.weighted_lines(spark, folder).toPandas()
    by_class = weighted.groupby(weighted.benefit_per_order < 0)["weight"]
    assert np.allclose(by_class.sum(), len(raw) / 2) and (by_class.nunique() == 1).all()
