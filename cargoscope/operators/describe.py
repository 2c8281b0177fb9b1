"""Descriptive statistics: summaries, distributions, correlations, group rates and cubes.

All operators reduce the input on the executors; only bounded state (a few
scalars per column, fences, level lists) is read back to parameterise a second
pass.  Quantiles are exact (linear interpolation, position p(n - 1)).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
import pyspark.sql.functions as F

from cargoscope.operators.common import result_frame
from cargoscope.functions.columns import month_label
from cargoscope.functions.moments import adjusted_kurtosis, adjusted_skewness
from cargoscope.operators.common import q, rows_from_one
from cargoscope.operators.ordering import (
    broadcast_if_small, exact_quantiles, multi_quantiles, seeded_hash)

QUARTILES = [0.25, 0.5, 0.75]


def _quantile_map(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Pivot of multi_quantiles: one row per column, one field per probability."""
    long = multi_quantiles(df, cols, probs)
    return long.groupBy("column_name").agg(*[
        F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("value"))).alias(f"p{i}")
        for i, p in enumerate(probs)])


def summary_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample SD, min, quartiles, max, adjusted skewness and excess kurtosis per column."""
    aggs = []
    for i, c in enumerate(cols):
        x = q(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 adjusted_skewness(x).alias(f"g{i}"), adjusted_kurtosis(x).alias(f"k{i}")]
    one = df.agg(*aggs)
    moments = rows_from_one(one, [F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"),
        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"),
        F.col(f"hi{i}").alias("max"), F.col(f"g{i}").alias("skewness"), F.col(f"k{i}").alias("kurtosis"))
        for i, c in enumerate(cols)])
    quart = _quantile_map(df, cols, QUARTILES)
    return moments.join(quart, on="column_name", how="left").select(
        "column_name", "count", "mean", "std", "min", F.col("p0").alias("q1"), F.col("p1").alias("median"),
        F.col("p2").alias("q3"), "max", "skewness", "kurtosis")


def iqr_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, k-IQR fences and the count of values strictly outside them, per column.

    The fences are fitted state: read back as literals for one more aggregate.
    """
    quart = {r["column_name"]: (r["p0"], r["p1"]) for r in _quantile_map(df, cols, [0.25, 0.75]).collect()}
    aggs, structs = [], []
    for i, c in enumerate(cols):
        x = q(c).cast("double")
        q1, q3 = quart.get(c, (None, None))
        if q1 is None:
            lower = upper = None
            out_cond = F.lit(False)
        else:
            iqr = q3 - q1
            lower, upper = q1 - k * iqr, q3 + k * iqr
            out_cond = (x < lower) | (x > upper)
        aggs += [F.count(x).alias(f"n{i}"), F.count_if(out_cond).alias(f"o{i}"),
                 F.count_if(out_cond & (x < 0)).alias(f"neg{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}"), adjusted_skewness(x).alias(f"g{i}")]
        structs.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(q1).cast("double").alias("q1"), F.lit(q3).cast("double").alias("q3"),
            F.lit(None if q1 is None else q3 - q1).cast("double").alias("iqr"),
            F.lit(lower).cast("double").alias("lower"), F.lit(upper).cast("double").alias("upper"),
            F.col(f"o{i}").cast("bigint").alias("n_out"),
            F.when(F.col(f"n{i}") > 0, 100.0 * F.col(f"o{i}") / F.col(f"n{i}")).alias("pct_out"),
            F.col(f"neg{i}").cast("bigint").alias("n_negative_out"),
            F.col(f"lo{i}").alias("minimum"), F.col(f"hi{i}").alias("maximum"), F.col(f"g{i}").alias("skew")))
    return rows_from_one(df.agg(*aggs), structs)


def level_counts(df: DataFrame, cols: Sequence[str], dropna: bool = True) -> DataFrame:
    """(column_name, label, lines) for every distinct label of each column, labels verbatim."""
    long = df.select(*[q(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "label")
    if dropna:
        long = long.where(F.col("label").isNotNull())
    return long.groupBy("column_name", "label").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequencies of every label: lines, share of non-null rows, rank by lines then label."""
    counts = level_counts(df, cols)
    w = Window.partitionBy("column_name")
    wr = Window.partitionBy("column_name").orderBy(F.col("lines").desc(), F.col("label"))
    return counts.select("column_name", "label", "lines",
                         (F.col("lines") / F.sum("lines").over(w)).alias("share"),
                         F.row_number().over(wr).alias("rank"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 40) -> DataFrame:
    """Equal-width histograms with every bin present; the last bin is closed on the right."""
    ranges = df.agg(*[c for i, name in enumerate(cols) for c in (
        F.min(q(name).cast("double")).alias(f"lo{i}"), F.max(q(name).cast("double")).alias(f"hi{i}"))]).first()
    long = df.select(*[q(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "x").where(F.col("x").isNotNull())
    lo_map = F.create_map(*[v for i, c in enumerate(cols) for v in (F.lit(c), F.lit(ranges[f"lo{i}"]))])
    hi_map = F.create_map(*[v for i, c in enumerate(cols) for v in (F.lit(c), F.lit(ranges[f"hi{i}"]))])
    lo = lo_map[F.col("column_name")].cast("double")
    hi = hi_map[F.col("column_name")].cast("double")
    w = (hi - lo) / bins
    raw = F.floor((F.col("x") - lo) / w).cast("int") + 1
    # Nudge by one where floating division disagrees with the bin edges themselves.
    fixed = (F.when(F.col("x") < lo + (raw - 1) * w, raw - 1)
             .when(F.col("x") >= lo + raw * w, raw + 1).otherwise(raw))
    binned = long.withColumn("bin", F.when(hi == lo, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.least(F.lit(bins), fixed))))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    spark = df.sparkSession
    grid_rows = []
    for i, c in enumerate(cols):
        a, b = ranges[f"lo{i}"], ranges[f"hi{i}"]
        if a is None:
            continue
        if a == b:
            grid_rows.append((c, 1, float(a), float(b)))
            continue
        width = (b - a) / bins
        for k in range(1, bins + 1):
            grid_rows.append((c, k, a + (k - 1) * width, a + k * width))
    grid = result_frame(spark, grid_rows, "column_name string, bin int, bin_low double, bin_high double")
    return grid.join(counts, on=["column_name", "bin"], how="left").select(
        "column_name", "bin", "bin_low", "bin_high", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))


def corr_matrix(df: DataFrame, cols: Sequence[str], exprs: Mapping[str, Column] | None = None) -> DataFrame:
    """Pearson r for every unordered pair (left before right), over pairwise complete rows."""
    exprs = dict(exprs or {})
    proj = df.select(*[(exprs[c] if c in exprs else q(c)).cast("double").alias(c) for c in cols])
    aggs, structs = [], []
    k = 0
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            both = q(a).isNotNull() & q(b).isNotNull()
            # A side without variance has no correlation.
            spread = F.stddev_pop(F.when(both, q(a))) * F.stddev_pop(F.when(both, q(b)))
            aggs += [F.count_if(both).alias(f"n{k}"), F.try_divide(F.covar_pop(q(a), q(b)), spread).alias(f"r{k}")]
            structs.append(F.struct(F.lit(a).alias("left"), F.lit(b).alias("right"),
                                    F.col(f"n{k}").cast("bigint").alias("n"),
                                    F.when(F.col(f"n{k}") >= 2, F.col(f"r{k}")).alias("r")))
            k += 1
    return rows_from_one(proj.agg(*aggs), structs)


def high_corr_pairs(corr: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Pairs with |r| strictly above the threshold, strongest first, then by names."""
    w = Window.orderBy(F.abs("r").desc(), "left", "right")
    return (corr.where(F.col("r").isNotNull() & (F.abs("r") > threshold))
            .select("left", "right", "r", F.row_number().over(w).alias("rank")))


def top_correlates(corr: DataFrame, targets: Sequence[str], k: int = 5) -> DataFrame:
    """The k columns with the largest |r| against each target, sign kept, ties by name."""
    both = corr.select(F.col("left").alias("target"), F.col("right").alias("column_name"), "r").unionByName(
        corr.select(F.col("right").alias("target"), F.col("left").alias("column_name"), "r"))
    w = Window.partitionBy("target").orderBy(F.abs("r").desc(), "column_name")
    return (both.where(F.col("target").isin(*targets) & F.col("r").isNotNull())
            .select("target", F.row_number().over(w).alias("rank"), "column_name", "r")
            .where(F.col("rank") <= k))


def group_rate(df: DataFrame, flags: Mapping[str, Column], dims: Sequence[str]) -> DataFrame:
    """Rate of each 0/1 flag per label of each dimension, ranked highest first (ties by label)."""
    flag_names = list(flags)
    base = df.select(*[q(d).cast("string").alias(d) for d in dims],
                     *[flags[f].cast("bigint").alias(f"_f_{f}") for f in flag_names])
    long = base.unpivot([f"_f_{f}" for f in flag_names], list(dims), "dimension", "label")
    agg = long.groupBy("dimension", "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        *[F.sum(f"_f_{f}").cast("bigint").alias(f"_s_{f}") for f in flag_names])
    per_flag = agg.select("dimension", "label", "lines", F.inline(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f"_s_{f}").alias("flagged")) for f in flag_names])))
    w = Window.partitionBy("flag", "dimension").orderBy(F.col("rate").desc(), F.col("label"))
    return (per_flag.withColumn("rate", F.col("flagged") / F.col("lines"))
            .select("flag", "dimension", "label", "lines", "flagged", "rate",
                    F.row_number().over(w).alias("rank")))


def group_summary(df: DataFrame, by: str, value: str) -> DataFrame:
    """Count, mean, exact median and sample SD of a value per group."""
    x = q(value).cast("double")
    base = df.select(q(by).alias(by), x.alias("_v"))
    mom = base.groupBy(by).agg(F.count("_v").cast("bigint").alias("n"), F.avg("_v").alias("mean"),
                               F.stddev_samp("_v").alias("std"))
    med = exact_quantiles(base, "_v", [0.5], [by]).select(by, F.col("value").alias("median"))
    return mom.join(med, on=by, how="left").select(by, "n", "mean", "median", "std")


def box_stats(df: DataFrame, value: str, dims: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the fences) and outlier counts per group.

    Groups are 'all' plus every label of each dimension.  The per-group fences are a
    small table, joined back with a size-checked broadcast.
    """
    base = df.select(F.lit("all").alias("all"), *[q(d).cast("string").alias(d) for d in dims],
                     q(value).cast("double").alias("_v"))
    long = base.unpivot(["_v"], ["all", *dims], "dimension", "label").where(F.col("_v").isNotNull())
    quart = exact_quantiles(long, "_v", QUARTILES, ["dimension", "label"]).groupBy("dimension", "label").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(nm) for p, nm in
          zip(QUARTILES, ["q1", "median", "q3"])])
    fences = quart.select("*", (F.col("q3") - F.col("q1")).alias("iqr"))
    fences = fences.select("*", (F.col("q1") - k * F.col("iqr")).alias("_lf"),
                           (F.col("q3") + k * F.col("iqr")).alias("_uf"))
    joined = long.join(broadcast_if_small(fences), on=["dimension", "label"], how="inner")
    inside = (F.col("_v") >= F.col("_lf")) & (F.col("_v") <= F.col("_uf"))
    out = joined.groupBy("dimension", "label", "q1", "median", "q3").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
        F.count_if(~inside).cast("bigint").alias("outliers"))
    return out.select("dimension", "label", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def density(df: DataFrame, overlays: Sequence[tuple[str, str, Column, float]], points: int = 200,
            cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density curves per overlay and cohort.

    ``overlays`` holds (name, value column, cohort expression, bandwidth factor).
    Values are first reduced to counts per distinct value, so the kernel sum costs
    distinct values x grid points rather than rows x grid points.
    """
    parts = []
    for name, value, cohort, adjust in overlays:
        parts.append(df.select(F.lit(name).alias("overlay"), cohort.cast("bigint").alias("cohort"),
                               q(value).cast("double").alias("_x"), F.lit(float(adjust)).alias("_adj")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    long = long.where(F.col("_x").isNotNull() & F.col("cohort").isNotNull())
    counts = long.groupBy("overlay", "cohort", "_adj", "_x").agg(F.count(F.lit(1)).alias("_c"))
    stats = long.groupBy("overlay", "cohort", "_adj").agg(
        F.count("_x").alias("_n"), F.stddev_samp("_x").alias("_s"), F.min("_x").alias("_lo"),
        F.max("_x").alias("_hi"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).select(
        "overlay", "cohort", "_n", "_lo", "_hi",
        (F.col("_adj") * F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)).alias("bandwidth"))
    grid = stats.select("overlay", "cohort", "_n", "bandwidth",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                        "_lo", "_hi")
    start = F.col("_lo") - cut * F.col("bandwidth")
    stop = F.col("_hi") + cut * F.col("bandwidth")
    grid = grid.select("overlay", "cohort", "_n", "bandwidth", F.col("point").cast("int").alias("point"),
                       (start + (stop - start) * F.col("point") / (points - 1)).alias("x"))
    grid = broadcast_if_small(grid)
    joined = counts.drop("_adj").join(grid, on=["overlay", "cohort"], how="inner")
    kern = F.col("_c") * F.exp(-0.5 * F.pow((F.col("x") - F.col("_x")) / F.col("bandwidth"), 2))
    out = joined.groupBy("overlay", "cohort", "point", "x", "bandwidth", "_n").agg(F.sum(kern).alias("_k"))
    return out.select("overlay", "cohort", "point", "x",
                      (F.col("_k") / (F.col("_n") * F.col("bandwidth") * math.sqrt(2 * math.pi))).alias("density"),
                      "bandwidth")


# Values are summed in bins of this share of the bandwidth, and reach this many bandwidths far.
BIN_SHARE, REACH = 1 / 32, 10


def violins(df: DataFrame, value: str, dims: Sequence[str], points: int = 100) -> DataFrame:
    """Gaussian density curve of a measure for every label, from its smallest to its largest value.

    The bandwidth is s * n^(-1/5).  The values of a bin count as its mean, which changes the
    density by less than 1 % of the curve's highest point, and a bin only meets the points
    that it reaches.  Nulls are left out, and so are labels with one value or without variance.
    """
    long = df.select(*[q(d).cast("string").alias(d) for d in dims], q(value).cast("double").alias("_v")).unpivot(
        ["_v"], list(dims), "dimension", "label").where("_v is not null and label is not null")
    group = ["dimension", "label"]
    curves = long.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_s"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    curves = curves.where("_n >= 2 and _s > 0").select(
        *group, "_n", "_low", "_high", (F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)).alias("bandwidth"),
        ((F.col("_high") - F.col("_low")) / (points - 1)).alias("_step"))
    bins = (long.join(curves, group)
            .groupBy(*group, F.floor((F.col("_v") - F.col("_low")) / (F.col("bandwidth") * BIN_SHARE)).alias("_bin"))
            .agg(F.count(F.lit(1)).alias("_c"), F.avg("_v").alias("_v")))

    def x(point: Column) -> Column:
        return F.when(point == points - 1, F.col("_high")).otherwise(F.col("_low") + point * F.col("_step"))

    near = F.col("_v") - F.col("_low"), REACH * F.col("bandwidth")
    first = F.greatest(F.ceil((near[0] - near[1]) / F.col("_step")), F.lit(0))
    last = F.least(F.floor((near[0] + near[1]) / F.col("_step")), F.lit(points - 1))
    reached = bins.join(curves, group).where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("point"))
    sums = reached.groupBy(*group, "point").agg(
        F.sum(F.col("_c") * F.exp(-0.5 * F.pow((x(F.col("point")) - F.col("_v")) / F.col("bandwidth"), 2))).alias("_k"))
    grid = curves.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    density = F.coalesce(F.col("_k"), F.lit(0.0)) / (F.col("_n") * F.col("bandwidth") * math.sqrt(2 * math.pi))
    return grid.join(sums, [*group, "point"], "left").select(
        *group, "point", x(F.col("point")).alias("x"), density.alias("density"), "bandwidth")


def cohort_means(df: DataFrame, specs: Sequence[tuple[str, str, str, Column]]) -> DataFrame:
    """Means of a measure for flag = 1 against flag = 0; specs are (measure, flag, column, flag expr)."""
    aggs, structs = [], []
    for i, (measure, flag, col, fexpr) in enumerate(specs):
        x = q(col).cast("double")
        one, zero = fexpr == 1, fexpr == 0
        aggs += [F.count(F.when(one, x)).alias(f"n1_{i}"), F.avg(F.when(one, x)).alias(f"m1_{i}"),
                 F.count(F.when(zero, x)).alias(f"n0_{i}"), F.avg(F.when(zero, x)).alias(f"m0_{i}")]
        structs.append(F.struct(F.lit(measure).alias("measure"), F.lit(flag).alias("flag"),
                                F.col(f"n1_{i}").cast("bigint").alias("n1"), F.col(f"m1_{i}").alias("mean1"),
                                F.col(f"n0_{i}").cast("bigint").alias("n0"), F.col(f"m0_{i}").alias("mean0"),
                                (F.col(f"m1_{i}") - F.col(f"m0_{i}")).alias("difference")))
    return rows_from_one(df.agg(*aggs), structs)


def monthly_trend(df: DataFrame, ts: Column, flags: Mapping[str, Column]) -> DataFrame:
    """Lines and flag rates per 'yyyy-MM' month of a timestamp; empty months are absent."""
    return df.groupBy(month_label(ts).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        *[F.avg(e.cast("double")).alias(name) for name, e in flags.items()])


def extreme_groups(measures: DataFrame) -> DataFrame:
    """Highest and lowest value per measure from (measure, label, value); ties to the smallest label."""
    w_top = Window.partitionBy("measure").orderBy(F.col("value").desc(), F.col("label"))
    w_bot = Window.partitionBy("measure").orderBy(F.col("value").asc(), F.col("label"))
    ranked = measures.select("*", F.row_number().over(w_top).alias("_t"), F.row_number().over(w_bot).alias("_b"))
    out = ranked.groupBy("measure").agg(
        F.max(F.when(F.col("_t") == 1, F.col("label"))).alias("top_label"),
        F.max(F.when(F.col("_t") == 1, F.col("value"))).alias("top_value"),
        F.max(F.when(F.col("_b") == 1, F.col("label"))).alias("bottom_label"),
        F.max(F.when(F.col("_b") == 1, F.col("value"))).alias("bottom_value"))
    return out.select("measure", "top_label", "top_value", "bottom_label", "bottom_value",
                      (F.col("top_value") - F.col("bottom_value")).alias("spread"))


def sample_rows(df: DataFrame, n: int, key_cols: Sequence[str], seed: int) -> DataFrame:
    """min(n, rows) rows without replacement, chosen by seeded hash order.

    Every row has the same chance; the choice is independent of partitioning.  The
    plan is a top-k (each task keeps its n smallest hashes), so no full sort runs.
    """
    h = seeded_hash(seed, [q(c) for c in key_cols], "sample")
    return df.withColumn("_h", h).orderBy("_h", *[q(c) for c in key_cols]).limit(n).drop("_h")


def contingency(df: DataFrame, row: Column, col: Column) -> DataFrame:
    """Two-way counts over the full grid of observed levels, absent cells as 0."""
    counts = df.groupBy(row.alias("row_label"), col.alias("col_value")).agg(F.count(F.lit(1)).alias("lines"))
    levels = counts.agg(F.array_sort(F.collect_set(F.struct("col_value"))).alias("_levels"), F.lit(1).alias("_one"))
    grid = (counts.select("row_label", F.lit(1).alias("_one")).distinct().join(levels, "_one")
            .select("row_label", F.inline("_levels"), F.lit(0).cast("bigint").alias("lines")))
    return counts.unionByName(grid).groupBy("row_label", "col_value").agg(F.sum("lines").alias("lines"))


def rate_dispersion(df: DataFrame, by: str, flag: Column, min_n: int = 200) -> DataFrame:
    """Spread of a flag's rate across groups with at least min_n rows, against binomial chance."""
    p = df.agg(F.avg(flag.cast("double")).alias("p")).first()["p"]
    groups = df.groupBy(q(by)).agg(F.count(F.lit(1)).alias("_n"), F.avg(flag.cast("double")).alias("_r"))
    big = groups.where(F.col("_n") >= min_n)
    chance = F.sqrt(F.lit(p) * (1 - F.lit(p)) / F.col("_n")) if p is not None else F.lit(None).cast("double")
    return big.agg(F.count(F.lit(1)).cast("bigint").alias("n_products"), F.min("_r").alias("min_rate"),
                   F.max("_r").alias("max_rate"), F.stddev_samp("_r").alias("sd_rates"),
                   F.avg(chance).alias("chance_sd"))
