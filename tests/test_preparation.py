"""Properties of seeded splits, folds, samples and resampling."""

from __future__ import annotations

import math

import pyspark.sql.functions as F

from cargoscope.operators import design as P
from cargoscope.operators.describe import sample_rows
from cargoscope.operators.ordering import seeded_rank
from cargoscope.plans import preparation as Prep
from cargoscope.sources.tables import order_lines


def _lines(spark, sf001):
    return order_lines(spark, sf001).select("order_item_id", (F.col("benefit_per_order") < 0).cast("bigint").alias("loss"))


def test_split_is_exact_and_stratified(spark, sf001):
    df = _lines(spark, sf001)
    out = P.stratified_split(df, F.col("loss"), ["order_item_id"], 42, 0.2)
    n = df.count()
    counts = {(r["loss"], r["split"]): r["c"] for r in out.groupBy("loss", "split").agg(F.count("*").alias("c")).collect()}
    test_total = counts[(0, "test")] + counts[(1, "test")]
    assert test_total == math.ceil(0.2 * n)
    for c in (0, 1):
        k = counts[(c, "test")] + counts[(c, "train")]
        assert abs(counts[(c, "test")] - 0.2 * k) <= 1
    assert out.count() == n


def test_split_ignores_partitioning(spark, sf001):
    df = _lines(spark, sf001)
    a = P.stratified_split(df, F.col("loss"), ["order_item_id"], 42).where("split = 'test'")
    b = P.stratified_split(df.repartition(7), F.col("loss"), ["order_item_id"], 42).where("split = 'test'")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rank_spans_buckets(spark, sf001):
    df = _lines(spark, sf001)
    ranked = seeded_rank(df, ["order_item_id"], 42, ["loss"], rows_per_bucket=500)
    got = ranked.groupBy("loss").agg(F.count("*").alias("n"), F.min("_rank").alias("lo"),
                                     F.max("_rank").alias("hi"), F.count_distinct("_rank").alias("d")).collect()
    for r in got:
        assert r["lo"] == 1 and r["hi"] == r["n"]
    full = ranked.groupBy("loss").agg(F.count_distinct("_rank", "order_item_id").alias("pairs")).collect()
    assert all(r["pairs"] >= 1 for r in full)


def test_folds_are_balanced(spark, sf001):
    df = _lines(spark, sf001)
    folds = P.stratified_folds(df, F.col("loss"), ["order_item_id"], 42, 5)
    for c in (0, 1):
        sizes = [r["n"] for r in folds.where(F.col("loss") == c).groupBy("fold").agg(F.count("*").alias("n")).collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_oversample_balances_with_copies(spark, sf001):
    df = _lines(spark, sf001)
    out = P.oversample(df, F.col("loss"), ["order_item_id"], 42)
    counts = {r["loss"]: r["n"] for r in out.groupBy("loss").agg(F.count("*").alias("n")).collect()}
    assert counts[0] == counts[1]
    added = out.where("added")
    assert added.where("loss = 0").count() == 0
    assert added.join(df.where("loss = 1"), ["order_item_id", "loss"], "left_anti").count() == 0
    again = P.oversample(df.repartition(5), F.col("loss"), ["order_item_id"], 42).where("added")
    assert added.exceptAll(again).count() == 0


def test_balanced_weights_sum_to_n(spark, sf001):
    w = Prep.balanced_weights(spark, sf001).collect()
    assert sum(r["lines"] * r["weight"] for r in w) == sum(r["lines"] for r in w)


def test_sample_is_seeded_and_bounded(spark, sf001):
    df = order_lines(spark, sf001).select("order_item_id", "benefit_per_order")
    a = sample_rows(df, 500, ["order_item_id", "benefit_per_order"], 42)
    b = sample_rows(df.repartition(3), 500, ["order_item_id", "benefit_per_order"], 42)
    assert a.count() == 500 and a.exceptAll(b).count() == 0
    assert sample_rows(df.limit(20), 500, ["order_item_id"], 42).count() == 20


def test_standardize_zero_sd_gives_zero(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,)], "x double")
    fitted = P.fit_scaler(df, {"x": F.col("x")})
    assert fitted["x"] == (1.0, 0.0)
    assert {r[0] for r in df.select(P.scaled(F.col("x"), *fitted["x"])).collect()} == {0.0}
