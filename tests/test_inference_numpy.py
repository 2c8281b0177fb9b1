"""Spark tests, regressions and logistic fits against independent NumPy computations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cargoscope.plans import association as A
from cargoscope.plans import loss as L
from cargoscope.plans import profit as R
from tests.brute import design, load, newton_logistic


@pytest.fixture(scope="module")
def raw(sf001):
    return load(sf001)


@pytest.fixture(scope="module")
def ols(raw):
    x, names = design(raw)
    y = raw["benefit_per_order"].to_numpy(float)
    b = np.linalg.solve(x.T @ x, x.T @ y)
    e = y - x @ b
    return x, names, y, b, e


def _by_term(df, col):
    return {r["term"]: r[col] for r in df.collect()}


def test_kruskal_matches_ranks(spark, sf001, raw):
    r = A.kruskal(spark, sf001).first()
    v = raw["benefit_per_order"].to_numpy()
    ranks = raw["benefit_per_order"].rank(method="average").to_numpy()
    n = len(v)
    h = 12 / (n * (n + 1)) * sum(ranks[(raw["market"] == g).to_numpy()].sum() ** 2 / (raw["market"] == g).sum()
                                 for g in raw["market"].unique()) - 3 * (n + 1)
    _, t = np.unique(v, return_counts=True)
    h /= 1 - (t ** 3 - t).sum() / (n ** 3 - n)
    assert r["h"] == pytest.approx(h, rel=1e-9)
    assert r["n"] == n


def test_levene_matches_numpy(spark, sf001, raw):
    r = A.levene(spark, sf001).first()
    z = (raw["benefit_per_order"] - raw.groupby("market")["benefit_per_order"].transform("median")).abs()
    g = raw["market"]
    k, n = g.nunique(), len(z)
    zbar = z.mean()
    ssb = sum((g == lv).sum() * (z[g == lv].mean() - zbar) ** 2 for lv in g.unique())
    ssw = sum(((z[g == lv] - z[g == lv].mean()) ** 2).sum() for lv in g.unique())
    assert r["statistic"] == pytest.approx((ssb / (k - 1)) / (ssw / (n - k)), rel=1e-9)


def test_welch_matches_numpy(spark, sf001, raw):
    rows = {r["test_name"]: r for r in A.welch_t_test(spark, sf001).collect()}
    a = raw.loc[raw["late_delivery_risk"] == 1, "benefit_per_order"]
    b = raw.loc[raw["late_delivery_risk"] == 0, "benefit_per_order"]
    t = (a.mean() - b.mean()) / math.sqrt(a.var() / len(a) + b.var() / len(b))
    assert rows["profit_by_late"]["t"] == pytest.approx(t, rel=1e-9)
    assert rows["profit_by_late"]["skew1"] == pytest.approx(a.skew(), rel=1e-9)


def test_ols_classical_and_robust(spark, sf001, ols):
    x, names, y, b, e = ols
    n, p = x.shape
    inv = np.linalg.inv(x.T @ x)
    se = np.sqrt(np.diag(inv) * (e @ e) / (n - p))
    got = R.ols_coefficients(spark, sf001)
    coef, std = _by_term(got, "coef"), _by_term(got, "std_err")
    for i, t in enumerate(names):
        assert coef[t] == pytest.approx(b[i], rel=1e-7, abs=1e-9)
        assert std[t] == pytest.approx(se[i], rel=1e-7)
    h = np.einsum("ij,jk,ik->i", x, inv, x)
    meat = (x * (e ** 2 / (1 - h) ** 2)[:, None]).T @ x
    hc3 = np.sqrt(np.diag(inv @ meat @ inv))
    rob = _by_term(R.ols_robust_coefficients(spark, sf001), "std_err")
    for i, t in enumerate(names):
        assert rob[t] == pytest.approx(hc3[i], rel=1e-7)


def test_ols_diagnostics(spark, sf001, ols, raw):
    x, names, y, b, e = ols
    n = len(e)
    m2 = ((e - e.mean()) ** 2).mean()
    skew = ((e - e.mean()) ** 3).mean() / m2 ** 1.5
    kurt = ((e - e.mean()) ** 4).mean() / m2 ** 2 - 3
    r = R.residual_normality(spark, sf001).first()
    assert r["skewness"] == pytest.approx(skew, rel=1e-7)
    assert r["excess_kurtosis"] == pytest.approx(kurt, rel=1e-7)
    u = e ** 2
    g = np.linalg.lstsq(x, u, rcond=None)[0]
    r2 = 1 - ((u - x @ g) ** 2).sum() / ((u - u.mean()) ** 2).sum()
    assert R.breusch_pagan(spark, sf001).first()["statistic"] == pytest.approx(n * r2, rel=1e-6)
    order = np.lexsort((raw["order_item_id"].to_numpy(), raw["order_ts"].to_numpy()))
    eo = e[order]
    dw = (np.diff(eo) ** 2).sum() / (eo ** 2).sum()
    assert R.durbin_watson(spark, sf001).first()["dw"] == pytest.approx(dw, rel=1e-7)
    s = R.ols_fit_summary(spark, sf001).first()
    assert s["r2"] == pytest.approx(1 - (e @ e) / ((y - y.mean()) ** 2).sum(), rel=1e-9)
    ev = np.linalg.eigvalsh(x.T @ x)
    assert s["condition_number"] == pytest.approx(math.sqrt(ev.max() / ev.min()), rel=1e-6)
    qq = {round(r["prob"], 2): r["sample_q"] for r in R.residual_qq(spark, sf001).collect()}
    assert qq[0.25] == pytest.approx(np.quantile(e, 0.25), rel=1e-7, abs=1e-7)


def test_vif_matches_auxiliary_regressions(spark, sf001, ols):
    x, names, _, _, _ = ols
    got = {r["term"]: r["vif"] for r in R.vif(spark, sf001).collect()}
    for j in [1, 2, 6]:
        others = np.delete(x, j, axis=1)
        fit = np.linalg.lstsq(others, x[:, j], rcond=None)[0]
        resid = x[:, j] - others @ fit
        r2 = 1 - (resid ** 2).sum() / ((x[:, j] - x[:, j].mean()) ** 2).sum()
        assert got[names[j]] == pytest.approx(1 / (1 - r2), rel=1e-7)


def test_penalised_logistic_matches_newton(spark, sf001, raw):
    x, names = design(raw, zscore=True)
    b, _ = newton_logistic(x, raw["loss"].to_numpy(float), l2=1.0)
    got = {r["term"]: r["coef"] for r in L.penalised_logistic(spark, sf001).collect()}
    for i, t in enumerate(names):
        assert got[t] == pytest.approx(b[i], rel=1e-6, abs=1e-8)


def test_logit_inference_matches_newton(spark, sf001, raw):
    x, names = design(raw, zscore=True)
    y = raw["loss"].to_numpy(float)
    b, h = newton_logistic(x, y)
    se = np.sqrt(np.diag(np.linalg.inv(h)))
    rows = {r["term"]: r for r in L.logit_inference(spark, sf001).collect()}
    for i, t in enumerate(names[1:], start=1):
        assert rows[t]["coef"] == pytest.approx(b[i], rel=1e-5, abs=1e-7)
        assert rows[t]["std_err"] == pytest.approx(se[i], rel=1e-5)
    p = 1 / (1 + np.exp(-(x @ b)))
    ll = (y * np.log(p) + (1 - y) * np.log(1 - p)).sum()
    any_row = next(iter(rows.values()))
    assert any_row["log_likelihood"] == pytest.approx(ll, rel=1e-8)


def test_batched_fits_equal_separate_fits(spark):
    from cargoscope.operators import classification as K
    import pyspark.sql.functions as F
    rng = np.random.default_rng(11)
    n = 2000
    x1, x2 = rng.normal(size=n), rng.integers(0, 2, n).astype(float)
    y = (rng.random(n) < 1 / (1 + np.exp(-(0.4 * x1 - 0.8 * x2 - 1.0)))).astype(int)
    fold = rng.integers(0, 3, n)
    df = spark.createDataFrame([(float(a), float(b), int(c), int(f)) for a, b, c, f in zip(x1, x2, y, fold)],
                               "x1 double, x2 double, y bigint, fold int")
    weights = [F.when(F.col("fold") == f, 0.0).otherwise(F.when(F.col("y") == 1, 2.5).otherwise(0.7))
               for f in range(3)] + [F.lit(1.0)]
    batch = K.newton_logistic_batch(df, ["x1", "x2"], "y", weights, c=1.0)
    for f in range(3):
        part = df.where(F.col("fold") != f).withColumn("w", F.when(F.col("y") == 1, 2.5).otherwise(0.7))
        one = K.newton_logistic(part, ["x1", "x2"], "y", 1.0, "w")
        assert batch[f].coef == pytest.approx(one.coef, rel=1e-8, abs=1e-10)
    whole = K.newton_logistic(df, ["x1", "x2"], "y", 1.0)
    assert batch[3].coef == pytest.approx(whole.coef, rel=1e-8, abs=1e-10)
