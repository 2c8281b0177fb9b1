"""Least squares with inference and diagnostics, computed from distributed cross-products.

The fit needs only X'X, X'y and y'y.  Each task accumulates these over its Arrow
batches with NumPy and emits them as long (i, j, value) rows; a grouped sum
merges the partials, so the merge is spread over tasks like any aggregate and
only the p x p result reaches the driver.  Diagnostics that need residuals (HC3,
Breusch-Pagan, normality, Durbin-Watson, Q-Q) make one more pass with the
coefficients applied as literal column expressions or a captured small matrix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
import pyspark.sql.functions as F

from cargoscope.functions.distributions import chi2_sf, f_sf, normal_two_sided, omnibus_z, t_quantile, t_two_sided, Z_975
from cargoscope.operators.ordering import exact_quantiles

CROSS_SCHEMA = "i int, j int, v double"


def _cross_products(df: DataFrame, xcols: Sequence[str], ycols: Sequence[str]) -> dict:
    """Sums of [X | Y]' [X | Y] and the row count, merged by a grouped sum."""
    cols = list(xcols) + list(ycols)
    k = len(cols)

    def partial(batches):
        acc = np.zeros((k, k))
        n = 0
        for pdf in batches:
            m = pdf[cols].to_numpy(dtype=np.float64)
            acc += m.T @ m
            n += m.shape[0]
        import pandas as pd
        ii, jj = np.triu_indices(k)
        yield pd.DataFrame({"i": np.append(ii, -1).astype("int32"), "j": np.append(jj, -1).astype("int32"),
                            "v": np.append(acc[ii, jj], float(n))})

    parts = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in cols]).mapInPandas(partial, CROSS_SCHEMA)
    rows = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    full = np.zeros((k, k))
    n = 0
    for r in rows:
        if r["i"] < 0:
            n = int(round(r["v"]))
        else:
            full[r["i"], r["j"]] = full[r["j"], r["i"]] = r["v"]
    p = len(xcols)
    return {"xtx": full[:p, :p], "xty": full[:p, p:], "yty": full[p:, p:], "n": n}


@dataclass
class OlsFit:
    """A least-squares fit and the sufficient statistics it came from."""

    terms: list[str]
    coef: np.ndarray
    xtx: np.ndarray
    xtx_inv: np.ndarray
    xty: np.ndarray
    yty: float
    sum_y: float
    n: int

    @property
    def p(self) -> int:
        return len(self.terms)

    @property
    def ssr(self) -> float:
        b = self.coef
        return float(self.yty - 2 * b @ self.xty + b @ self.xtx @ b)

    @property
    def sst(self) -> float:
        return float(self.yty - self.sum_y ** 2 / self.n)

    @property
    def s2(self) -> float:
        return self.ssr / (self.n - self.p)

    def prediction(self, cols: Sequence[Column] | None = None) -> Column:
        """x'b as a column expression over the term columns (named by term)."""
        cols = cols or [F.col(f"`{t}`") for t in self.terms]
        expr = F.lit(0.0)
        for c, b in zip(cols, self.coef):
            expr = expr + c * F.lit(float(b))
        return expr


def rank_deficient(xtx: np.ndarray, rel: float = 1e-11) -> bool:
    d = np.sqrt(np.clip(np.diag(xtx), 1e-300, None))
    corr = xtx / np.outer(d, d)
    ev = np.linalg.eigvalsh(corr)
    return ev.min() <= rel * ev.max()


def fit_ols(df: DataFrame, terms: Sequence[str], ycols: Sequence[str]) -> list[OlsFit]:
    """Fit y on the term columns (which include 'const') for each response column."""
    cp = _cross_products(df, terms, ycols)
    xtx = cp["xtx"]
    if rank_deficient(xtx):
        raise np.linalg.LinAlgError("the design is rank-deficient; least squares has no unique solution")
    inv = np.linalg.inv(xtx)
    ci = list(terms).index("const")
    fits = []
    for j, _ in enumerate(ycols):
        xty = cp["xty"][:, j]
        coef = np.linalg.solve(xtx, xty)
        fits.append(OlsFit(list(terms), coef, xtx, inv, xty, float(cp["yty"][j, j]), float(xty[ci]), cp["n"]))
    return fits


def classical_table(fit: OlsFit) -> list[tuple]:
    """(term, coef, std_err, t, p_value, ci_low, ci_high) with t-based intervals."""
    dfree = fit.n - fit.p
    se = np.sqrt(np.clip(np.diag(fit.xtx_inv) * fit.s2, 0, None))
    tq = t_quantile(0.975, dfree)
    rows = []
    for t, b, s in zip(fit.terms, fit.coef, se):
        tv = b / s if s > 0 else None
        rows.append((t, float(b), float(s), tv, t_two_sided(tv, dfree) if tv is not None else None,
                     float(b - tq * s), float(b + tq * s)))
    return rows


def hc3_covariance(df: DataFrame, fit: OlsFit, ycol: str) -> np.ndarray:
    """HC3 covariance B (sum x x' e^2 / (1 - h)^2) B with B = (X'X)^-1 and h = x'Bx."""
    terms = fit.terms
    k = len(terms)
    b_inv = fit.xtx_inv.copy()
    coef = fit.coef.copy()

    def partial(batches):
        import pandas as pd
        acc = np.zeros((k, k))
        for pdf in batches:
            x = pdf[terms].to_numpy(dtype=np.float64)
            y = pdf[ycol].to_numpy(dtype=np.float64)
            e = y - x @ coef
            h = ((x @ b_inv) * x).sum(axis=1)
            w = e * e / np.square(1.0 - h)
            acc += (x * w[:, None]).T @ x
        ii, jj = np.triu_indices(k)
        yield pd.DataFrame({"i": ii.astype("int32"), "j": jj.astype("int32"), "v": acc[ii, jj]})

    cols = list(terms) + [ycol]
    parts = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in cols]).mapInPandas(partial, CROSS_SCHEMA)
    meat = np.zeros((k, k))
    for r in parts.groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        meat[r["i"], r["j"]] = meat[r["j"], r["i"]] = r["v"]
    return b_inv @ meat @ b_inv


def robust_table(fit: OlsFit, cov: np.ndarray) -> list[tuple]:
    """(term, coef, std_err, z, p_value, ci_low, ci_high) with normal-quantile intervals."""
    se = np.sqrt(np.clip(np.diag(cov), 0, None))
    rows = []
    for t, b, s in zip(fit.terms, fit.coef, se):
        z = b / s if s > 0 else None
        rows.append((t, float(b), float(s), z, normal_two_sided(z) if z is not None else None,
                     float(b - Z_975 * s), float(b + Z_975 * s)))
    return rows


def fit_summary(fit: OlsFit) -> dict:
    """R squared, adjusted R squared, F test, log-likelihood, AIC, BIC and condition number."""
    n, p, ssr, sst = fit.n, fit.p, fit.ssr, fit.sst
    r2 = 1 - ssr / sst if sst > 0 else None
    adj = 1 - (1 - r2) * (n - 1) / (n - p) if r2 is not None else None
    f = ((sst - ssr) / (p - 1)) / (ssr / (n - p)) if p > 1 and ssr > 0 else None
    ll = -n / 2.0 * (math.log(2 * math.pi * ssr / n) + 1)
    ev = np.linalg.eigvalsh(fit.xtx)
    return {"n": n, "p": p, "r2": r2, "adj_r2": adj, "f": f,
            "f_p": f_sf(f, p - 1, n - p) if f is not None else None,
            "log_likelihood": ll, "aic": 2 * p - 2 * ll, "bic": p * math.log(n) - 2 * ll,
            "condition_number": float(math.sqrt(ev.max() / ev.min())) if ev.min() > 0 else None}


def vif_table(terms: Sequence[str], xtx: np.ndarray, n: int) -> list[tuple[str, float | None]]:
    """VIF of each non-constant term from the centred cross-product matrix.

    Null for a constant term and for terms that others determine exactly.
    """
    ci = list(terms).index("const")
    idx = [i for i in range(len(terms)) if i != ci]
    centred = xtx[np.ix_(idx, idx)] - np.outer(xtx[ci, idx], xtx[ci, idx]) / n
    varies = np.flatnonzero(np.diag(centred) > 1e-12 * np.diag(xtx)[idx])
    sd = np.sqrt(np.diag(centred)[varies])
    ev, vec = np.linalg.eigh(centred[np.ix_(varies, varies)] / np.outer(sd, sd))
    null = ev <= 1e-11 * ev.max(initial=0)
    vif = np.square(vec[:, ~null]) @ (1 / ev[~null])
    determined = (np.abs(vec[:, null]) > 1e-6).any(axis=1)
    found = {idx[k]: float(v) for k, v, d in zip(varies, vif, determined) if not d}
    return [(terms[i], found.get(i)) for i in idx]


def inflation_factors(df: DataFrame, terms: Sequence[str]) -> list[tuple[str, float | None]]:
    """VIF of the term columns (which include 'const'); needs no fit, so collinear terms are allowed."""
    cp = _cross_products(df, terms, [])
    return vif_table(terms, cp["xtx"], cp["n"])


def residual_column(fit: OlsFit, ycol: str) -> Column:
    return F.col(f"`{ycol}`").cast("double") - fit.prediction()


def breusch_pagan(df: DataFrame, fit: OlsFit, ycol: str) -> dict:
    """Studentised Breusch-Pagan: n R^2 of e^2 regressed on the design, df = terms other than const."""
    e = residual_column(fit, ycol)
    withe = df.withColumn("_u", e * e)
    aggs = [F.sum(F.col(f"`{t}`") * F.col("_u")).alias(f"s{i}") for i, t in enumerate(fit.terms)]
    aggs += [F.sum(F.col("_u") * F.col("_u")).alias("uu"), F.sum("_u").alias("su")]
    r = withe.agg(*aggs).first()
    xtu = np.array([r[f"s{i}"] for i in range(fit.p)])
    gamma = fit.xtx_inv @ xtu
    ssr = r["uu"] - gamma @ xtu
    sst = r["uu"] - r["su"] ** 2 / fit.n
    r2 = 1 - ssr / sst if sst > 0 else 0.0
    stat = fit.n * r2
    dfree = fit.p - 1
    return {"statistic": float(stat), "df": dfree, "p_value": chi2_sf(stat, dfree)}


def residual_normality(df: DataFrame, fit: OlsFit, ycol: str) -> dict:
    """Population skewness and excess kurtosis of residuals with the Jarque-Bera test."""
    r = df.select(residual_column(fit, ycol).alias("e")).agg(
        F.count("e").alias("n"), F.skewness("e").alias("s"), F.kurtosis("e").alias("k")).first()
    n, s, k = r["n"], r["s"], r["k"]
    jb = n / 6.0 * (s * s + k * k / 4.0) if s is not None and k is not None else None
    return {"n": n, "skewness": s, "excess_kurtosis": k, "jarque_bera": jb,
            "jb_p": math.exp(-jb / 2.0) if jb is not None else None}


def omnibus_normality(df: DataFrame, residuals: Sequence[Column]) -> list[tuple]:
    """(n, skew_z, kurtosis_z, K squared, p-value) of each residual column, in one pass.

    The omnibus test of D'Agostino and Pearson; all but n are null for fewer than 8 residuals
    or residuals without variance.
    """
    # A residual has many terms, so it is worked out before the moments, not once in each.
    found = df.select(*[e.alias(f"_e{i}") for i, e in enumerate(residuals)])
    moments = found.agg(*[f(f"_e{i}").alias(f"_{name}{i}") for i in range(len(residuals))
                          for name, f in (("n", F.count), ("s", F.skewness), ("k", F.kurtosis))]).first()
    rows = []
    for i in range(len(residuals)):
        n, skewness, kurtosis = moments[3 * i:3 * i + 3]
        if n < 8 or skewness is None or math.isnan(skewness):
            rows.append((n, None, None, None, None))
            continue
        skew_z, kurtosis_z = omnibus_z(n, skewness, kurtosis)
        k2 = skew_z ** 2 + kurtosis_z ** 2
        rows.append((n, skew_z, kurtosis_z, k2, math.exp(-k2 / 2)))
    return rows


def durbin_watson(df: DataFrame, order_cols: Sequence[str], resid: Column) -> dict:
    """Durbin-Watson statistic of residuals in the order of ``order_cols``.

    Copies (equal order key and residual) are collapsed with a count first, since
    neighbouring copies add nothing to the numerator.  The distinct rows are then
    range-partitioned by the order key; each task sums squared differences inside
    its sorted partition and reports its first and last residual, and the few
    partition boundaries are added from that small summary.
    """
    keys = [F.col(f"`{c}`").alias(f"_k{i}") for i, c in enumerate(order_cols)]
    kn = [f"_k{i}" for i in range(len(order_cols))]
    collapsed = df.select(*keys, resid.alias("_e")).groupBy(*kn, "_e").agg(F.count(F.lit(1)).alias("_c"))
    tot = collapsed.agg(F.sum(F.col("_c") * F.col("_e") * F.col("_e")).alias("den"),
                        F.sum("_c").alias("n")).first()
    ordered = collapsed.repartitionByRange(*kn, "_e").sortWithinPartitions(*kn, "_e")
    ordered = ordered.withColumn("_pid", F.spark_partition_id())

    def with_pid(batches):
        import pandas as pd
        first = last = None
        num = 0.0
        pid = None
        for b in batches:
            if len(b) == 0:
                continue
            e = b["_e"].to_numpy(dtype=np.float64)
            pid = int(b["_pid"].iloc[0])
            if last is not None:
                num += (e[0] - last) ** 2
            else:
                first = e[0]
            num += float(np.sum(np.diff(e) ** 2))
            last = e[-1]
        if pid is not None:
            yield pd.DataFrame({"pid": [pid], "first": [first], "last": [last], "num": [num]})

    summary = ordered.select("_pid", "_e").mapInPandas(
        with_pid, "pid int, first double, last double, num double").collect()
    summary.sort(key=lambda r: r["pid"])
    num = sum(r["num"] for r in summary)
    for a, b in zip(summary, summary[1:]):
        num += (b["first"] - a["last"]) ** 2
    den = tot["den"]
    return {"n": int(tot["n"] or 0), "dw": num / den if den else None}


def residual_qq(df: DataFrame, resid: Column, probs: Sequence[float]) -> list[tuple]:
    """(prob, sample quantile, normal quantile with the residuals' mean and SD)."""
    from statistics import NormalDist
    base = df.select(resid.alias("_e"))
    mom = base.agg(F.avg("_e").alias("m"), F.stddev_samp("_e").alias("s")).first()
    qs = {round(r["prob"], 10): r["value"] for r in exact_quantiles(base, "_e", probs).collect()}
    nd = NormalDist()
    return [(p, qs.get(round(p, 10)), mom["m"] + mom["s"] * nd.inv_cdf(p)) for p in probs]
