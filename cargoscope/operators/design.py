"""Model preparation: design matrices, scaling, codes, splits, folds, weights and resampling.

Fitted state (reference levels, means and SDs, class counts) is small and read
back to the driver; applying it is a projection.  Every random choice comes
from a seeded hash of the row key, so it is the same under any partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
import pyspark.sql.functions as F

from cargoscope.operators.common import q
from cargoscope.operators.ordering import broadcast_if_small, seeded_hash, seeded_rank

# Leading bits of a row's hash by which rows are counted to find where a split ends.
HASH_PART_BITS = 12


def level_table(df: DataFrame, groups: Mapping[str, Column]) -> DataFrame:
    """(group_name, level, lines, is_reference): the commonest level of each group is the reference."""
    names = list(groups)
    long = df.select(*[groups[g].cast("string").alias(g) for g in names]).unpivot([], names, "group_name", "level")
    counts = long.groupBy("group_name", "level").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    w = Window.partitionBy("group_name").orderBy(F.col("lines").desc(), F.col("level").asc_nulls_last())
    return counts.select("group_name", "level", "lines", (F.row_number().over(w) == 1).alias("is_reference"))


@dataclass
class Design:
    """A fitted design: numeric terms, indicator terms and the expressions that build them."""

    numeric: list[str]
    indicators: list[tuple[str, str]]  # (group, level), reference levels excluded
    reference: dict[str, str]
    numeric_exprs: dict[str, Column] = field(repr=False, default_factory=dict)
    group_exprs: dict[str, Column] = field(repr=False, default_factory=dict)
    scale: dict[str, tuple[float, float]] = field(default_factory=dict)

    @property
    def terms(self) -> list[str]:
        return self.numeric + [f"{g}={lvl}" for g, lvl in self.indicators]

    def columns(self) -> list[Column]:
        """Double columns, one per term, named by term."""
        out = []
        for t in self.numeric:
            e = self.numeric_exprs[t].cast("double")
            if t in self.scale:
                mean, sd = self.scale[t]
                e = F.lit(0.0) if sd == 0 else (e - F.lit(mean)) / F.lit(sd)
            out.append(e.alias(t))
        for g, lvl in self.indicators:
            out.append(self.group_exprs[g].cast("string").eqNullSafe(F.lit(lvl)).cast("double").alias(f"{g}={lvl}"))
        return out

    def select(self, df: DataFrame, *extra: str | Column) -> DataFrame:
        """The ``extra`` columns of ``df`` and those of :meth:`columns`, working out each source only once."""
        groups = {g: f"_group{i}" for i, g in enumerate(self.group_exprs)}
        numeric = {t: f"_numeric{i}" for i, t in enumerate(self.numeric)}
        kept = df.select(*extra)
        sources = df.select(*extra, *[self.numeric_exprs[t].alias(n) for t, n in numeric.items()],
                            *[self.group_exprs[g].cast("string").alias(n) for g, n in groups.items()])
        named = replace(self, numeric_exprs={t: F.col(n) for t, n in numeric.items()},
                        group_exprs={g: F.col(n) for g, n in groups.items()})
        return sources.select(*[q(c) for c in kept.columns], *named.columns())

    def scale_column(self, term: str) -> Column:
        """The already-built column named ``term``, z-scored with the fitted mean and SD."""
        mean, sd = self.scale[term]
        return scaled(F.col(f"`{term}`"), mean, sd).alias(term)


def fit_design(df: DataFrame, numeric: Mapping[str, Column], groups: Mapping[str, Column]) -> Design:
    """Levels and reference levels of each group from one grouped count."""
    rows = level_table(df, groups).collect()
    reference, levels = {}, {g: [] for g in groups}
    for r in rows:
        if r["is_reference"]:
            reference[r["group_name"]] = r["level"]
        else:
            levels[r["group_name"]].append(r["level"])
    indicators = [(g, lvl) for g in groups for lvl in sorted(levels[g], key=lambda v: (v is None, v or ""))]
    return Design(list(numeric), indicators, reference, dict(numeric), dict(groups))


def fit_scaler(df: DataFrame, cols: Mapping[str, Column]) -> dict[str, tuple[float, float]]:
    """Mean and population SD of each column over the fit rows."""
    names = list(cols)
    r = df.agg(*[x for i, n in enumerate(names) for x in (
        F.avg(cols[n].cast("double")).alias(f"m{i}"), F.stddev_pop(cols[n].cast("double")).alias(f"s{i}"))]).first()
    return {n: (r[f"m{i}"], r[f"s{i}"]) for i, n in enumerate(names)}


def scaled(x: Column, mean: float, sd: float) -> Column:
    """(x - mean) / sd, or 0 when sd is 0."""
    return F.lit(0.0) if not sd else (x.cast("double") - F.lit(mean)) / F.lit(sd)


def stratified_split(df: DataFrame, label: Column, key_cols: Sequence[str], seed: int,
                     test_share: float = 0.2, split_col: str = "split") -> DataFrame:
    """Exact stratified split: ceil(share * n) test rows, class shares kept by largest remainder.

    Per class the test count is floor(share * n * class share); the classes with the
    largest fractional parts get one more row until the total is reached.  Within a
    class, rows are taken in seeded-hash order of their key: up to a hash found from
    counts, so that no row is moved.
    """
    tagged = df.withColumn("_label", label).withColumn("_h", seeded_hash(seed, key_cols, "split"))
    part = F.shiftright("_h", 64 - HASH_PART_BITS)
    parts = tagged.groupBy("_label", part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    counts: dict = {}
    for r in parts:
        counts[r["_label"]] = counts.get(r["_label"], 0) + r["n"]
    n = sum(counts.values())
    total = math.ceil(test_share * n - 1e-9)
    exact = {c: test_share * n * (k / n) for c, k in counts.items()}
    quota = {c: math.floor(v + 1e-9) for c, v in exact.items()}
    short = total - sum(quota.values())
    for c in sorted(counts, key=lambda c: (-(exact[c] - quota[c]), str(c)))[:max(0, short)]:
        quota[c] += 1

    def of_class(c) -> Column:
        return F.col("_label").eqNullSafe(F.lit(c))

    # The last test row of each class has a hash in the part in which its quota is reached.
    room, near = {c: k for c, k in quota.items() if k}, F.lit(False)
    for c in room:
        for r in (r for r in parts if r["_label"] == c):
            if r["n"] >= room[c]:
                near |= of_class(c) & (part == r["part"])
                break
            room[c] -= r["n"]
    so_far = Window.partitionBy("_label").orderBy("_h")
    hashes = tagged.where(near).groupBy("_label", "_h").agg(F.count(F.lit(1)).alias("n")).withColumn("upto", F.sum("n").over(so_far))
    wanted = F.coalesce(F.lit(None).cast("bigint"), *[F.when(of_class(c), k) for c, k in room.items()])
    last = hashes.where(F.col("upto") >= wanted).groupBy("_label").agg(F.min(F.struct("_h", "n", "upto")).alias("at")).collect()

    is_test, is_shared, taken = F.lit(False), F.lit(False), F.lit(None).cast("bigint")
    for c, (h, n, upto) in last:
        shared = upto > room[c]
        is_test |= of_class(c) & (F.col("_h") < h if shared else F.col("_h") <= h)
        if shared:
            is_shared |= of_class(c) & (F.col("_h") == h)
            taken = F.coalesce(taken, F.when(of_class(c), room[c] - (upto - n)))
    split = tagged.withColumn(split_col, F.when(is_test, "test").otherwise("train"))
    if any(upto > room[c] for c, (_, _, upto) in last):
        # Only some copies of the last row are test rows.
        place = F.row_number().over(Window.partitionBy("_label").orderBy(*key_cols))
        copies = tagged.where(is_shared).withColumn(split_col, F.when(place <= taken, "test").otherwise("train"))
        split = split.where(~is_shared).unionByName(copies)
    return split.drop("_h", "_label")


def stratified_folds(df: DataFrame, label: Column, key_cols: Sequence[str], seed: int, k: int = 5,
                     fold_col: str = "fold") -> DataFrame:
    """k folds whose sizes differ by at most one row within each class (seeded rank modulo k)."""
    tagged = df.withColumn("_label", label)
    ranked = seeded_rank(tagged, key_cols, seed, ["_label"], salt="folds")
    return ranked.withColumn(fold_col, F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank", "_label")


def balanced_weights(df: DataFrame, label: Column) -> DataFrame:
    """(class_value, lines, weight = n / (2 * lines)) for each class present."""
    counts = df.groupBy(label.cast("bigint").alias("class_value")).agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    n = F.sum("lines").over(Window.partitionBy(F.lit(0)))
    return counts.select("class_value", "lines", (n / (2.0 * F.col("lines"))).alias("weight"))


def with_weights(df: DataFrame, label: Column, weights: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Attach each row's class weight (the weights table has one row per class)."""
    w = {r["class_value"]: r["weight"] for r in weights.collect()}
    wmap = F.create_map(*[v for c, x in w.items() for v in (F.lit(c), F.lit(x))])
    return df.withColumn(weight_col, wmap[label.cast("bigint")])


def oversample(df: DataFrame, label: Column, key_cols: Sequence[str], seed: int,
               added_col: str = "added") -> DataFrame:
    """Add minority-class copies drawn uniformly with replacement until the classes are equal.

    Draw j picks minority rank 1 + hash(seed, j) mod m; the draws are a generated
    range equi-joined to the ranked minority rows, so no row list reaches the driver.
    """
    tagged = df.withColumn("_label", label)
    counts = {r["_label"]: r["n"] for r in tagged.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    base = tagged.drop("_label").withColumn(added_col, F.lit(False))
    if len(counts) < 2:
        return base
    minority = min(counts, key=lambda c: (counts[c], str(c)))
    majority = max(counts, key=lambda c: (counts[c], str(c)))
    m, deficit = counts[minority], counts[majority] - counts[minority]
    if deficit == 0:
        return base
    spark = df.sparkSession
    ranked = seeded_rank(tagged.where(F.col("_label") == minority), key_cols, seed, salt="oversample-rank")
    draws = spark.range(deficit).select(
        (F.pmod(F.xxhash64(F.lit(f"oversample:{seed}"), F.col("id")), F.lit(m)) + 1).alias("_rank"))
    copies = draws.join(ranked, on="_rank", how="inner").drop("_rank", "_label").withColumn(added_col, F.lit(True))
    return base.unionByName(copies.select(*base.columns))


def ordinal_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, label, code, lines): zero-based codes in code-point order of the labels."""
    long = df.select(*[q(c) for c in cols]).unpivot([], list(cols), "column_name", "label").where(
        F.col("label").isNotNull())
    counts = long.groupBy("column_name", "label").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    w = Window.partitionBy("column_name").orderBy(F.col("label").cast("binary"))
    return counts.select("column_name", "label", (F.row_number().over(w) - 1).cast("int").alias("code"), "lines")


def seeded_uniform(seed: int, key: Sequence[Column], salt: str) -> Column:
    """A reproducible uniform number in [0, 1) from a seeded hash."""
    h = seeded_hash(seed, key, salt)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


__all__ = ["Design", "fit_design", "level_table", "fit_scaler", "scaled", "stratified_split",
           "stratified_folds", "balanced_weights", "with_weights", "oversample", "ordinal_table",
           "seeded_uniform", "broadcast_if_small"]
