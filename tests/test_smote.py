"""SMOTE: exact neighbours, interpolated rows and balanced classes."""

from __future__ import annotations

import numpy as np
import pyspark.sql.functions as F

from cargoscope.operators.ordering import seeded_rank
from cargoscope.operators.smote import nearest_neighbours, smote


def _frame(spark, n0=300, n1=60, seed=9):
    rng = np.random.default_rng(seed)
    rows = [(i, int(i < n1), float(rng.normal()), float(rng.normal()), float(rng.integers(0, 2)))
            for i in range(n0 + n1)]
    return spark.createDataFrame(rows, "key bigint, y bigint, a double, b double, c double")


def test_neighbours_are_exact(spark):
    df = _frame(spark)
    ranked = seeded_rank(df.where("y = 1"), ["key"], 42).select("_rank", "a", "b", "c")
    got = {r["_rank"]: list(r["_nn"]) for r in nearest_neighbours(ranked, ["a", "b", "c"], 5).collect()}
    pts = {r["_rank"]: np.array([r["a"], r["b"], r["c"]]) for r in ranked.collect()}
    for rank, nn in got.items():
        d = sorted((float(np.sum((pts[o] - pts[rank]) ** 2)), o) for o in pts if o != rank)
        assert [o for _, o in d[:5]] == nn


def test_smote_balances_and_interpolates(spark):
    df = _frame(spark)
    out = smote(df, ["a", "b", "c"], "y", ["key"], 42, 5)
    counts = {r["y"]: r["n"] for r in out.groupBy("y").agg(F.count("*").alias("n")).collect()}
    assert counts[0] == counts[1] == 300
    synth = out.where("synthetic")
    assert synth.count() == 240 and synth.where("y = 0").count() == 0
    bounds = df.where("y = 1").agg(F.min("a"), F.max("a")).first()
    assert synth.where((F.col("a") < bounds[0]) | (F.col("a") > bounds[1])).count() == 0
    again = smote(df.repartition(4), ["a", "b", "c"], "y", ["key"], 42, 5).where("synthetic")
    assert synth.exceptAll(again).count() == 0


def _brute(pts, k):
    out = {}
    for rank, x in pts.items():
        d = []
        for o, y in pts.items():
            if o != rank:
                acc = 0.0
                for a, b in zip(x, y):
                    acc += (a - b) * (a - b)
                d.append((acc, o))
        out[rank] = [o for _, o in sorted(d)[:k]]
    return out


def test_neighbours_exact_across_partitions_with_hot_duplicates(spark, monkeypatch):
    import cargoscope.operators.smote as S
    monkeypatch.setattr(S, "VECTORS_PER_PARTITION", 15)
    monkeypatch.setattr(S, "QUERIES_PER_TASK", 10)
    rng = np.random.default_rng(3)
    rows = []
    for r in range(1, 241):
        if r % 3 == 0:  # a hot vector holding a third of the rows
            rows.append((r, 0.5, 1.0, 0.0))
        else:  # coarse values, so distances tie often
            rows.append((r, float(rng.integers(0, 6)) / 2, float(rng.integers(0, 4)), float(rng.integers(0, 2))))
    df = spark.createDataFrame(rows, "_rank long, a double, b double, c double").repartition(5)
    got = {r["_rank"]: list(r["_nn"]) for r in S.nearest_neighbours(df, ["a", "b", "c"], 5).collect()}
    exp = _brute({r[0]: r[1:] for r in rows}, 5)
    assert got == exp


def test_neighbours_of_tiny_sets(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 3.0)], "_rank long, a double")
    got = {r["_rank"]: list(r["_nn"]) for r in nearest_neighbours(df, ["a"], 5).collect()}
    assert got == {1: [2], 2: [1]}
    one = spark.createDataFrame([(1, 0.0)], "_rank long, a double")
    assert [list(r["_nn"]) for r in nearest_neighbours(one, ["a"], 5).collect()] == [[]]


def test_far_cells_are_never_compared(monkeypatch):
    import cargoscope.operators.smote as S
    rng = np.random.default_rng(5)
    levels = np.eye(8)[rng.integers(0, 8, (6000, 2))].reshape(6000, 16)
    x, ids = np.hstack([rng.normal(size=(6000, 2)) / 4, levels]), np.arange(6000)
    flat, compared = np.flatnonzero, []

    def counted(a):
        compared.append(a.size if a.ndim == 2 else 0)
        return flat(a)

    monkeypatch.setattr(S.np, "flatnonzero", counted)
    _, found, bound = S._nearest_vectors(x, ids, np.full(6000, np.inf), x, ids, 5, 0.3)
    for i in range(0, 6000, 500):
        d = ((x - x[i]) ** 2).sum(axis=1)
        d[i] = np.inf
        assert list(found[i]) == list(np.argsort(d)[:5]) and np.isclose(bound[i], np.sort(d)[4])
    assert 0 < sum(compared) < 6000 * 6000 / 5
