"""Hypothesis tests with effect sizes.

Each test reduces the data on Spark to counts or moments per group (a bounded
number of rows: one per level or cell), reads those back and finishes the
statistic and its p-value on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
import pyspark.sql.functions as F

from cargoscope.functions.distributions import chi2_sf, f_sf, t_two_sided
from cargoscope.functions.moments import adjusted_skewness
from cargoscope.operators.describe import contingency
from cargoscope.operators.ordering import broadcast_if_small, exact_quantiles, running_totals


def chi_square_from_cells(cells: Sequence[tuple[object, object, int]]) -> dict:
    """Pearson chi-square of a full grid of (row level, column level, count) cells.

    Yates' continuity correction applies only when df = 1.
    """
    rows = sorted({r for r, _, _ in cells}, key=lambda v: (v is None, str(v)))
    cols = sorted({c for _, c, _ in cells}, key=lambda v: (v is None, str(v)))
    count = {(r, c): n for r, c, n in cells}
    rt = {r: sum(count.get((r, c), 0) for c in cols) for r in rows}
    ct = {c: sum(count.get((r, c), 0) for r in rows) for c in cols}
    n = sum(rt.values())
    df = (len(rows) - 1) * (len(cols) - 1)
    chi2, min_exp, below5 = 0.0, math.inf, 0
    for r in rows:
        for c in cols:
            e = rt[r] * ct[c] / n if n else 0.0
            min_exp = min(min_exp, e)
            below5 += e < 5
            if e > 0:
                d = abs(count.get((r, c), 0) - e)
                if df == 1:
                    d = max(0.0, d - 0.5)
                chi2 += d * d / e
    k = min(len(rows) - 1, len(cols) - 1)
    v = math.sqrt(chi2 / (n * k)) if n and k > 0 else None
    return {"n": n, "chi_square": chi2, "df": df, "p_value": chi2_sf(chi2, df) if df > 0 else None,
            "cramers_v": v, "min_expected": None if min_exp is math.inf else min_exp,
            "cells_below_5": below5, "k": k}


def pearson_flag_table(counts: list[tuple[object, int, int]], yates_when_df1: bool = False
                       ) -> tuple[float | None, int, float | None]:
    """Chi-square, df and Cramer's V of a levels x {0, 1} table given as (level, lines, flagged).

    Both flag columns are always part of the table (absent cells count 0); df =
    levels - 1 and V = sqrt(chi2 / (n * min(levels - 1, 1))).  Yates' correction is
    applied only when asked for and df = 1.
    """
    n = sum(c[1] for c in counts)
    late_total = sum(c[2] for c in counts)
    chi2 = 0.0
    yates = yates_when_df1 and len(counts) == 2
    for _, lines, late_lines in counts:
        for observed, col_total in ((late_lines, late_total), (lines - late_lines, n - late_total)):
            expected = lines * col_total / n if n else 0.0
            if expected > 0:
                d = abs(observed - expected)
                if yates:
                    d = max(0.0, d - 0.5)
                chi2 += d * d / expected
    k = len(counts)
    denom = n * min(k - 1, 1)
    return (chi2 if n else None), k - 1, (math.sqrt(chi2 / denom) if denom > 0 else None)


def chi_square(df: DataFrame, row: Column, col: Column) -> dict:
    """Chi-square test of independence between two categorical expressions."""
    cells = [(r["row_label"], r["col_value"], r["lines"]) for r in contingency(df, row, col).collect()]
    return chi_square_from_cells(cells)


def cramers_v_label(v: float | None, k: int) -> str:
    """Negligible, small, medium or large, with cut-offs 0.1, 0.3, 0.5 divided by sqrt(k)."""
    if v is None:
        return "negligible"
    s = math.sqrt(k) if k > 0 else 1.0
    return _label(v, [0.1 / s, 0.3 / s, 0.5 / s])


def eta_squared_label(eta: float | None) -> str:
    return _label(eta or 0.0, [0.01, 0.06, 0.14])


def cohens_d_label(d: float | None) -> str:
    return _label(abs(d or 0.0), [0.2, 0.5, 0.8])


def _label(x: float, cuts: Sequence[float]) -> str:
    if x >= cuts[2]:
        return "large"
    if x >= cuts[1]:
        return "medium"
    if x >= cuts[0]:
        return "small"
    return "negligible"


def _group_moments(df: DataFrame, by: Column, x: Column) -> list:
    return (df.select(by.alias("_g"), x.cast("double").alias("_x")).where(F.col("_x").isNotNull())
            .groupBy("_g").agg(F.count("_x").alias("n"), F.avg("_x").alias("mean"),
                               F.var_samp("_x").alias("var")).collect())


def anova_from_moments(groups: Sequence[tuple[int, float, float | None]]) -> dict:
    """One-way ANOVA from (n, mean, sample variance) per group."""
    k = len(groups)
    n = sum(g[0] for g in groups)
    grand = sum(g[0] * g[1] for g in groups) / n if n else None
    ssb = sum(g[0] * (g[1] - grand) ** 2 for g in groups) if n else 0.0
    ssw = sum((g[0] - 1) * (g[2] or 0.0) for g in groups)
    sst = ssb + ssw
    df1, df2 = k - 1, n - k
    f = (ssb / df1) / (ssw / df2) if df1 > 0 and df2 > 0 and ssw > 0 else None
    return {"k": k, "n": n, "f": f, "df1": df1, "df2": df2,
            "p_value": f_sf(f, df1, df2) if f is not None else None,
            "eta_squared": ssb / sst if sst > 0 else 0.0}


def anova(df: DataFrame, by: Column, value: Column) -> dict:
    """One-way ANOVA of a value across groups, with eta squared and the overall adjusted skewness."""
    res = anova_from_moments([(r["n"], r["mean"], r["var"]) for r in _group_moments(df, by, value)])
    res["skewness"] = df.select(value.cast("double").alias("_x")).agg(adjusted_skewness(F.col("_x")).alias("g")).first()["g"]
    return res


def levene(df: DataFrame, by: Column, value: Column) -> dict:
    """Levene's test centred on group medians: ANOVA of |x - group median|."""
    base = df.select(by.alias("_g"), value.cast("double").alias("_x")).where(F.col("_x").isNotNull())
    med = exact_quantiles(base, "_x", [0.5], ["_g"]).select("_g", F.col("value").alias("_med"))
    dev = base.join(broadcast_if_small(med), on="_g", how="inner").select(
        "_g", F.abs(F.col("_x") - F.col("_med")).alias("_z"))
    groups = dev.groupBy("_g").agg(F.count("_z").alias("n"), F.avg("_z").alias("mean"),
                                   F.var_samp("_z").alias("var")).collect()
    res = anova_from_moments([(r["n"], r["mean"], r["var"]) for r in groups])
    return {"statistic": res["f"], "df1": res["df1"], "df2": res["df2"], "p_value": res["p_value"]}


def kruskal(df: DataFrame, by: Column, value: Column) -> dict:
    """Kruskal-Wallis H with mid-ranks and tie correction, and its epsilon-squared effect.

    Ranks come from counts per distinct value and a distributed running sum, so no
    task ever sorts the whole column.
    """
    base = df.select(by.alias("_g"), value.cast("double").alias("_x")).where(F.col("_x").isNotNull())
    cells = base.groupBy("_x", "_g").agg(F.count(F.lit(1)).alias("_c")).cache()
    per_value = cells.groupBy("_x").agg(F.sum("_c").alias("_t"))
    ranked = running_totals(per_value, "_x", ["_t"])
    mid = ranked.select("_x", "_t", (F.col("cum__t") - (F.col("_t") - 1) / 2.0).alias("_mid"))
    ties = mid.agg(F.sum(F.pow(F.col("_t").cast("double"), 3) - F.col("_t")).alias("tie"),
                   F.sum("_t").alias("n")).first()
    sums = (cells.join(mid.select("_x", "_mid"), on="_x", how="inner")
            .groupBy("_g").agg(F.sum(F.col("_c") * F.col("_mid")).alias("r"), F.sum("_c").alias("ng")).collect())
    n = int(ties["n"] or 0)
    k = len(sums)
    if n < 2 or k < 2:
        return {"h": None, "df": k - 1, "p_value": None, "epsilon_squared": None, "n": n}
    h = 12.0 / (n * (n + 1)) * sum(r["r"] ** 2 / r["ng"] for r in sums) - 3 * (n + 1)
    corr = 1 - ties["tie"] / (float(n) ** 3 - n)
    h = h / corr if corr > 0 else None
    return {"h": h, "df": k - 1, "p_value": chi2_sf(h, k - 1) if h is not None else None,
            "epsilon_squared": (h - k + 1) / (n - k) if h is not None and n > k else None, "n": n}


def welch(df: DataFrame, flag: Column, value: Column) -> dict:
    """Two-sided Welch t test of value for flag = 1 minus flag = 0, with Cohen's d (pooled SD)."""
    x = value.cast("double")
    aggs = []
    for v in (1, 0):
        xv = F.when(flag == v, x)
        aggs += [F.count(xv).alias(f"n{v}"), F.avg(xv).alias(f"m{v}"), F.var_samp(xv).alias(f"v{v}"),
                 adjusted_skewness(xv).alias(f"s{v}")]
    r = df.agg(*aggs).first()
    out = welch_from_moments(r["n1"], r["m1"], r["v1"], r["n0"], r["m0"], r["v0"])
    out.update(skew1=r["s1"], skew0=r["s0"])
    return out


def welch_from_moments(n1, m1, v1, n0, m0, v0) -> dict:
    """Welch t, Satterthwaite df, two-sided p and pooled-SD Cohen's d from two cohorts' moments."""
    out = {"n1": n1, "mean1": m1, "var1": v1, "skew1": None, "n0": n0, "mean0": m0, "var0": v0,
           "skew0": None, "t": None, "df": None, "p_value": None, "cohens_d": None}
    if n1 and n0 and n1 > 1 and n0 > 1 and v1 is not None and v0 is not None:
        se2 = v1 / n1 + v0 / n0
        if se2 > 0:
            t = (m1 - m0) / math.sqrt(se2)
            dfw = se2 ** 2 / ((v1 / n1) ** 2 / (n1 - 1) + (v0 / n0) ** 2 / (n0 - 1))
            out.update(t=t, df=dfw, p_value=t_two_sided(t, dfw))
        pooled = ((n1 - 1) * v1 + (n0 - 1) * v0) / (n1 + n0 - 2)
        out["cohens_d"] = (m1 - m0) / math.sqrt(pooled) if pooled > 0 else 0.0
    return out
