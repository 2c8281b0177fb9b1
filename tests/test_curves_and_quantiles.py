"""ROC, precision-recall, thresholds and exact quantiles against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from cargoscope.operators import classification as K
from cargoscope.operators.ordering import exact_quantiles, multi_quantiles, running_totals


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 3000)
    s = np.round(np.clip(0.3 * y + rng.normal(0.35, 0.2, 3000), 0, 1), 2)  # rounded to create ties
    rows = [(int(a), float(b)) for a, b in zip(y, s)]
    return spark.createDataFrame(rows, "label bigint, score double"), y, s


def test_auc_is_mann_whitney(scored):
    df, y, s = scored
    pos, neg = s[y == 1], s[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    auc = wins / (len(pos) * len(neg))
    assert K.roc_auc(df, "label", "score") == pytest.approx(auc, rel=1e-12)
    curve = K.roc_curve(df, "label", "score").toPandas()
    assert curve["auc"].iloc[0] == pytest.approx(auc, rel=1e-12)
    pts = curve.dropna(subset=["threshold"]).sort_values("threshold", ascending=False)
    assert pts["tpr"].is_monotonic_increasing and pts["fpr"].is_monotonic_increasing
    assert pts["tpr"].iloc[-1] == pytest.approx(1.0) and pts["fpr"].iloc[-1] == pytest.approx(1.0)


def test_average_precision_step_sum(scored):
    df, y, s = scored
    thresholds = np.unique(s)[::-1]
    prev_r, ap = 0.0, 0.0
    for t in thresholds:
        pred = s >= t
        tp = (pred & (y == 1)).sum()
        p, r = tp / pred.sum(), tp / (y == 1).sum()
        ap += (r - prev_r) * p
        prev_r = r
    assert K.average_precision(df, "label", "score") == pytest.approx(ap, rel=1e-12)


def test_threshold_choice_brute_force(scored):
    df, y, s = scored
    best, rec50 = None, None
    for t in np.unique(s):
        pred = s >= t
        tp = (pred & (y == 1)).sum()
        prec = tp / pred.sum() if pred.sum() else 0.0
        rec = tp / (y == 1).sum()
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        if best is None or f1 > best[1] + 1e-15:
            best = (t, f1)
        if rec >= 0.5:
            rec50 = t
    got = {r[0]: r for r in K.choose_thresholds(df, "label", "score")}
    assert got["f1_max"][1] == pytest.approx(best[0]) and got["f1_max"][4] == pytest.approx(best[1])
    assert got["recall_50"][1] == pytest.approx(rec50)


def test_threshold_metrics_counts_equal_as_positive(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.2), (0, 0.1)], "label bigint, score double")
    r = K.threshold_metrics(df, "label", "score", 0.5).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (1, 1, 1, 1)
    none = K.threshold_metrics(df, "label", "score", 0.9).first()
    assert none["precision"] == 0.0 and none["f1"] == 0.0


@pytest.mark.parametrize("ranges", [40, 1, None])
def test_exact_quantiles_in_many_ranges_and_one(spark, ranges):
    rng = np.random.default_rng(5)
    v = np.round(rng.standard_cauchy(4000), 2)
    g = rng.integers(0, 4, 4000)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(g, v)], "g int, v double")
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    for r in exact_quantiles(df, "v", probs, ["g"], ranges=ranges).collect():
        assert r["value"] == pytest.approx(np.quantile(v[g == r["g"]], r["prob"]), rel=1e-12, abs=1e-12)


def test_quantiles_of_several_columns(spark):
    df = spark.createDataFrame([(1.0, 7, None), (2.0, 7, None), (2.0, None, None), (10.0, None, None)],
                               "`a.b` double, c int, empty double")
    got = {(r.column_name, r.prob): r.value for r in multi_quantiles(df, ["a.b", "c", "empty"], [0.5, 0.9]).collect()}
    assert got == {("a.b", 0.5): 2.0, ("a.b", 0.9): pytest.approx(7.6), ("c", 0.5): 7.0, ("c", 0.9): 7.0,
                   ("empty", 0.5): None, ("empty", 0.9): None}


def test_running_totals_descending(spark):
    df = spark.createDataFrame([(float(i), 1) for i in range(1000)], "s double, c int")
    out = {r["s"]: r["cum_c"] for r in running_totals(df, "s", ["c"], descending=True, ranges=9).collect()}
    assert out[999.0] == 1 and out[0.0] == 1000 and out[500.0] == 500


@pytest.mark.parametrize("threshold", [0.0, 0.45, 0.5, 1.1])
def test_binary_summary_matches_separate_metrics(scored, threshold):
    df, y, s = scored
    m = K.binary_summary(df, "label", "score", threshold)
    pred = s >= threshold
    tp, fp = int((pred & (y == 1)).sum()), int((pred & (y == 0)).sum())
    fn, tn = int((~pred & (y == 1)).sum()), int((~pred & (y == 0)).sum())
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (tp, fp, fn, tn)
    cm = K.threshold_metrics(df, "label", "score", threshold).first()
    for c in ("accuracy", "precision", "recall", "f1"):
        assert m[c] == pytest.approx(cm[c], rel=1e-12, abs=1e-15)
    assert m["roc_auc"] == pytest.approx(K.roc_auc(df, "label", "score"), rel=1e-12)
    assert m["pr_auc"] == pytest.approx(K.average_precision(df, "label", "score"), rel=1e-12)


def test_a_fit_that_begins_near_takes_fewer_passes(spark):
    rows = spark.range(2000).selectExpr("sin(id) AS x1", "cos(id * 3) AS x2", "double(sin(id) + cos(id * 7) > 0.5) AS y")
    first = K.newton_logistic(rows, ["x1", "x2"], "y")
    near = K.LogisticFit(["x1", "x2"], [c * 1.001 for c in first.coef[1:]], first.coef[0] * 1.001)
    again = K.newton_logistic(rows, ["x1", "x2"], "y", near=near)
    assert again.iterations < first.iterations
    assert again.coef == pytest.approx(first.coef, rel=1e-9)


def test_one_table_of_scores_serves_several_thresholds(spark):
    scored = spark.range(100).selectExpr("id % 3 % 2 AS label", "id / 100 AS score")
    both = K.binary_summaries(scored, "label", "score", [0.2, 0.7])
    assert both == [K.binary_summary(scored, "label", "score", t) for t in (0.2, 0.7)]
    assert [m["tp"] + m["fp"] for m in both] == [80, 30]
