"""Whitening, source distances and exact top products against plain Python over made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
import pyspark.sql.functions as F

from cargoscope.llm import impact_index, source_audit, vectors, whitening

VECTORS = "vec_id long, embedding array<float>, x string"
DOCS = "doc_id long, text string, lang string, source string, n string, p int"


def made_up_vectors(n: int, size: int) -> list[tuple]:
    """Random vectors with copies, ties, zero vectors and rows that take no part."""
    r = np.random.default_rng(4)
    values = np.round(r.normal(size=(n, size)) * 0.2, 3)
    values[::9] = values[0]
    values[5] = 0
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(values)]
    odd = [None, [None] + [0.1] * (size - 1), [math.nan] * size, [math.inf] + [0.0] * (size - 1), [], [0.5]]
    return rows + [(1000 + i, v, None) for i, v in enumerate(odd)]


@pytest.fixture(scope="module")
def table(spark):
    rows = made_up_vectors(400, 12)
    return spark.createDataFrame([*rows, (7, rows[3][1], "repeated id")], VECTORS).repartition(3)


def taking_part(table, size: int) -> list[tuple[int, np.ndarray]]:
    return [(r.vec_id, np.array(r.embedding, float)) for r in table.collect()
            if r.embedding and len(r.embedding) == size and all(c is not None and math.isfinite(c) for c in r.embedding)]


@pytest.mark.parametrize("size", [1, 2, 30])
def test_rank_one_updates(size):
    r = np.random.default_rng(size)
    values, basis, total = np.zeros(size), np.eye(size), np.zeros((size, size))
    steps = [*r.normal(size=(40, size)), np.zeros(size), *np.eye(size)[:3], *np.eye(size)[:3], r.normal(size=size) * 1e-9]
    for v in steps:
        values, basis = whitening.rank_one_update(values, basis, v)
        total += np.outer(v, v)
    assert np.allclose(values, np.linalg.eigvalsh(total), atol=1e-11)
    assert np.allclose(basis.T @ basis, np.eye(size), atol=1e-12)
    assert np.allclose(basis * values @ basis.T, total, atol=1e-11)


def test_spectra_do_not_depend_on_the_split():
    x = np.random.default_rng(1).integers(-50, 50, (300, 8)) + 1_000_000
    x[:, 3] = x[:, 2]
    scatter = (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))
    one_by_one = whitening.spectrum_of(iter([x]), 8, fold=1)
    parts = whitening.joined_spectra([whitening.spectrum_of(iter([p]), 8) for p in (x[:0], x[:1], x[1:90], x[90:])])
    for found in (one_by_one, parts):
        assert found.n == 300 and (found.sums == x.sum(axis=0)).all()
        assert np.allclose(found.basis * found.values @ found.basis.T, scatter, rtol=1e-9, atol=1e-6)


def test_whitened(spark, table, monkeypatch):
    monkeypatch.setattr(vectors, "FAN_IN", 2)
    part = taking_part(table, 12)
    x = np.floor(np.stack([v for _, v in part]) * 64).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    energy, axes = np.linalg.eigh(centred.T @ centred / n)
    energy, axes = energy[::-1], axes[:, ::-1]
    got = whitening.whitened(table, components=5, offset=1_000_000).toPandas()
    assert len(got) == 5 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    expected = centred @ axes / np.sqrt(energy)
    deviations = Counter(zip((i for i, _ in part), ((x * n - x.sum(axis=0)) ** 2).sum(axis=1).tolist()))
    for c, rows in got.groupby("component"):
        assert np.allclose(rows.explained, energy[c - 1] / energy.sum(), rtol=1e-9)
        assert Counter(zip(rows.vec_id, rows.deviation)) == deviations
        own = rows.sort_values(["vec_id", "deviation"]).whitened.to_numpy()
        order = sorted(range(n), key=lambda i: (part[i][0], ((x[i] * n - x.sum(axis=0)) ** 2).sum()))
        want = expected[order, c - 1]
        assert np.allclose(own, want * np.sign(own @ want), atol=1e-8)


def test_whitening_without_variance(spark):
    alike = spark.createDataFrame([(1, [0.5, 0.5], None), (2, [0.5, 0.5], None)], VECTORS)
    flat = spark.createDataFrame([(i, [0.5, float(i)], None) for i in range(4)], VECTORS)
    assert whitening.whitened(alike).count() == whitening.whitened(alike.limit(0)).count() == 0
    assert {r.component for r in whitening.whitened(flat).collect()} == {1}


@pytest.mark.parametrize("blocks", [None, 64])
def test_highest_products(spark, table, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(impact_index, "BLOCK_VECTORS", blocks)
        monkeypatch.setattr(impact_index, "BLOCK_QUERIES", 7)
    part = [(i, np.floor(v * 256).astype(int)) for i, v in taking_part(table, 12)]
    queries = {}
    for i, v in part:
        if i % 7 == 0:
            queries[i] = min(queries.get(i, v.tolist()), v.tolist())
    want = {(q, rank, i, -s) for q, v in queries.items() for rank, (s, i) in enumerate(
        sorted((-int(np.dot(v, o)), i) for i, o in part if i != q)[:5], 1)}
    got = impact_index.highest_products(table, F.col("vec_id") % 7 == 0).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_few_and_no_candidates(spark):
    rows = [(0, [1.0, 0.0], None), (1, [0.5, 0.5], None), (None, [1.0, 1.0], None)]
    few = spark.createDataFrame(rows, VECTORS)
    assert [tuple(r) for r in impact_index.every_fiftieth(few).collect()] == [(0, 1, 1, 256 * 128)]
    assert impact_index.every_fiftieth(few.where("vec_id = 0")).count() == 0
    assert impact_index.every_fiftieth(few.limit(0)).count() == 0


def made_up_documents() -> list[tuple]:
    """Invented texts in three languages; one is long, one language has no common words."""
    r = np.random.default_rng(8)
    vocabulary = ["Alpha", "béta", "gamma-ray", "ΔELTA", "x1y", "zeta", *(f"w{chr(97 + k)}" for k in range(26))]
    rows = [(i, " ".join(r.choice(vocabulary, 1 + i % 30)), ["en", "de", None][i % 3], [None, "a", "b", "é", "Z"][i % 5], "n", 1)
            for i in range(200)]
    rows += [(500, " ".join(r.choice(vocabulary, 30_000)), "en", "a", None, None), (501, None, "en", "only empty", None, None)]
    return rows + [(600 + i, f"rare{chr(97 + i)}", "fr", f"s{i}", None, None) for i in range(3)] + rows[:20]


@pytest.mark.parametrize("columns", [1024, 3])
def test_divergence(spark, monkeypatch, columns):
    monkeypatch.setattr(source_audit, "BLOCK_COLUMNS", columns)
    rows = made_up_documents()
    n, seen, groups = Counter(), Counter(), set()
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang, source))
        n.update((lang, source, t) for t in found)
        n.update((lang, None, t) for t in found)
        seen.update((lang, t) for t in set(found))
    want = set()
    for lang in {g for g, _ in groups}:
        kept = [t for (g, t), c in seen.items() if g == lang and c >= 30]
        sources = [s for g, s in groups if g == lang]
        total = {s: sum(n[lang, s, t] for t in kept) for s in [*sources, None]}
        p = {(s, t): 1 + 10 ** 9 * (n[lang, s, t] + 5) // (total[s] + 5 * len(kept)) for s in total for t in kept}
        for s in sources:
            pairs = [(-sum(abs(p[s, t] - p[o, t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(p[None, t] - p[s, t], t.encode()) for t in kept if n[lang, s, t] and p[s, t] > p[None, t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:4])):
                want |= {(lang, s, part, i.decode(), -v, rank) for rank, (v, i) in enumerate(found, 1)}
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    got = source_audit.divergence(docs, top_terms=4).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert source_audit.divergence(docs.limit(0)).count() == 0
