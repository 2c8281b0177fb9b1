"""Whitening of embeddings by an eigendecomposition that grows vector by vector.

Each task keeps the spectrum of the vectors it has read: their number, mean, and the
eigenvalues and eigenvectors of their scatter.  A centred vector changes the scatter by a
matrix of rank one, and the new eigenvalues are the roots of a secular equation.  Spectra of
different tasks are combined by the same rank-one updates.  One more pass over all vectors
(Rayleigh-Ritz) then removes the rounding errors that the updates have gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
import pyspark.sql.functions as F

from cargoscope.llm.vectors import matrix, over_all_tasks, whole_vectors

EPS = np.finfo(float).eps
# Vectors turned into a triangle with the same scatter before the updates, which then number
# as many as the vectors have components.
FOLD = 4096
WHITENED_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
                   "identity_error double")


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - t))`` for ascending poles and positive weights.

    Root i lies between pole i and the next one.  Returns the nearer pole of each root and the
    distance from it, which keeps small distances exact.
    """
    k = len(poles)
    gap = np.append(np.diff(poles), weights.sum())
    middle = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(axis=1)
    right = middle < 0
    right[-1] = False
    near = np.arange(k) + right
    delta = poles - poles[near][:, None]
    low = np.where(right, -gap / 2, 0.0)
    high = np.where(right, 0.0, gap / 2)
    high[-1] = gap[-1]
    t = (low + high) / 2
    left_of = np.tri(k, dtype=bool)
    own, following = np.arange(k), np.minimum(np.arange(k) + 1, k - 1)
    for _ in range(100):
        away = delta - t[:, None]
        terms = weights / away
        slopes = terms / away
        value = 1 + terms.sum(axis=1)
        low, high = np.where(value < 0, t, low), np.where(value < 0, high, t)
        found = np.abs(value) <= EPS * k * (1 + np.abs(terms).sum(axis=1))
        if found.all():
            break
        # The poles on each side are replaced by one at the end of the interval.
        falling = np.where(left_of, slopes, 0).sum(axis=1)
        rising = slopes.sum(axis=1) - falling
        a, b = away[own, own], away[own, following]
        constant = value - a * falling - b * rising
        total = (a + b) * value - a * b * (falling + rising)
        root = np.sqrt(np.maximum(total * total - 4 * a * b * value * constant, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(total <= 0, (total - root) / (2 * constant), 2 * a * b * value / (total + root))
            step[-1] = a[-1] + a[-1] ** 2 * falling[-1] / (value[-1] - a[-1] * falling[-1])
        moved = t + step
        inside = (moved > low) & (moved < high)
        t = np.where(found | (moved == t), t, np.where(inside, moved, (low + high) / 2))
    return near, t


def rank_one_update(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``basis diag(values) basis' + vector vector'``."""
    z = basis.T @ vector
    length = np.linalg.norm(z)
    small = 8 * EPS * (values[-1] + length ** 2)
    if length ** 2 <= small:
        return values, basis
    # Deflation: in a run of equal eigenvalues a reflection leaves the vector in one direction only.
    close = np.flatnonzero(np.diff(values) <= small)
    if len(close):
        basis = basis.copy()
        for run in np.split(close, np.flatnonzero(np.diff(close) > 1) + 1):
            at = slice(run[0], run[-1] + 2)
            mirror = z[at].copy()
            size = np.linalg.norm(mirror)
            mirror[-1] += np.copysign(size, mirror[-1])
            if size * length > small:
                basis[:, at] -= np.outer(basis[:, at] @ mirror, mirror) * (2 / (mirror @ mirror))
                z[at.stop - 1] = -np.copysign(size, z[at.stop - 1])
            z[at.start:at.stop - 1] = 0
    # Deflation: directions that the vector does not touch keep their eigenvalue.
    live = np.flatnonzero(np.abs(z) * length > small)
    poles = values[live]
    near, t = secular_roots(poles, z[live] ** 2)
    apart = (poles - poles[near][:, None]) - t[:, None]
    # The weights for which the computed roots are exact give orthogonal eigenvectors.
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1)
    ratio = apart / between
    exact = np.sqrt(np.abs(ratio.prod(axis=0)))
    turned = np.copysign(exact, z[live]) / apart
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    values, fresh = values.copy(), basis.copy()
    values[live] = poles[near] + t
    fresh[:, live] = basis[:, live] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], fresh[:, order]


@dataclass
class Spectrum:
    """Number, mean, and eigendecomposition of the scatter of some vectors."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def of_none(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, n: int, sums: np.ndarray, mean: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors with this mean whose scatter is ``rows' rows``."""
        apart = (mean - self.mean) * np.sqrt(self.n * n / (self.n + n))
        for row in (*rows, apart):
            self.values, self.basis = rank_one_update(self.values, self.basis, row)
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n, self.sums = self.n + n, self.sums + sums


def spectrum_of(batches: Iterator[np.ndarray], size: int, fold: int = FOLD) -> Spectrum:
    """The spectrum of whole-number vectors; ``fold=1`` applies each vector by itself."""
    found = Spectrum.of_none(size)
    for batch in batches:
        for start in range(0, len(batch), fold):
            x = batch[start:start + fold]
            sums = x.sum(axis=0)
            mean = sums / len(x)
            centred = x - mean
            found.add(len(x), sums, mean, np.linalg.qr(centred, mode="r") if len(x) > 1 else centred[:0])
    return found


def joined_spectra(spectra: list[Spectrum]) -> Spectrum:
    """One spectrum for the vectors of all."""
    first, *others = spectra
    for s in others:
        if s.n and first.n:
            first.add(s.n, s.sums, s.mean, np.sqrt(np.maximum(s.values, 0))[:, None] * s.basis.T)
        elif s.n:
            first = s
    return first


def _scatter(batches: Iterator[np.ndarray], size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, mean and centred scatter of vectors."""
    return _joined_scatters([(len(b), b.mean(axis=0), (b - b.mean(axis=0)).T @ (b - b.mean(axis=0))) for b in batches]
                            or [(0, np.zeros(size), np.zeros((size, size)))])


def _joined_scatters(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    n, mean, scatter = parts[0]
    for m, other, more in parts[1:]:
        if m:
            apart = other - mean
            scatter = scatter + more + np.outer(apart, apart) * (n * m / (n + m))
            n, mean = n + m, mean + apart * (m / (n + m))
    return n, mean, scatter


def _deviation(away: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row, null where a long can't hold it."""
    if float(np.abs(away).max(initial=0)) ** 2 * away.shape[1] < 2 ** 62:
        return pa.array((away * away).sum(axis=1))
    return pa.array([s if s < 2 ** 63 else None for s in (away.astype(object) ** 2).sum(axis=1)], pa.int64())


def whitened(vectors: DataFrame, components: int = 32, scale: int = 64, offset: int = 0) -> DataFrame:
    """Each vector on the leading principal components, scaled to variance one.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Components are
    first turned into whole numbers by ``scale`` and ``offset`` (see ``whole_vectors``, which
    also says which rows take no part), so that means are exact.  Returns one row for each
    vector and component: ``whitened``, the share ``explained`` of the total variance, the
    number ``n`` of vectors, the vector's ``deviation`` (sum of squares of ``n * x`` less the
    sum of all ``x``, null if over 2^63), and the largest ``identity_error`` in the covariance
    of the result.  Directions in which the vectors do not vary have no rows, so neither a
    single vector nor an empty table gives any.  Repeated rows and identifiers count and are
    returned each time; a null ``vec_id`` stays null.
    """
    spark = vectors.sparkSession
    rows, n, size = whole_vectors(vectors, scale, offset)
    if not n:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    start = over_all_tasks(rows, size, lambda batches: spectrum_of(batches, size), joined_spectra)
    sums, basis = start.sums, np.linalg.qr(start.basis)[0]

    def refine(batches: Iterator[np.ndarray]) -> np.ndarray:
        total = np.zeros((size, size))
        for x in batches:
            placed = ((x * n - sums) / n) @ basis
            total += placed.T @ placed
        return total

    energy, turn = np.linalg.eigh(over_all_tasks(rows, size, refine, sum) / n)
    energy, turn = energy[::-1], turn[:, ::-1]
    varied = energy > size * EPS * max(energy[0], 0) * 16
    used = min(components, int(varied.sum()))
    if not used:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    explained = energy[:used] / energy.sum()
    project = (basis @ turn[:, :used]) / np.sqrt(energy[:used])
    _, _, scatter = over_all_tasks(rows, size, lambda batches: _scatter(
        (((x * n - sums) / n) @ project for x in batches), used), _joined_scatters)
    identity_error = float(np.abs(scatter / n - np.eye(used)).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            away = matrix(b.column(1), size) * n - sums
            flat = ((away / n) @ project).ravel()
            lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, used, dtype=np.int32), flat)
            yield pa.RecordBatch.from_arrays([b.column(0), _deviation(away), lists], ["vec_id", "deviation", "places"])

    return (rows.select("vec_id", "x").mapInArrow(place, "vec_id long, deviation long, places array<double>")
            .select("vec_id", "deviation", F.posexplode("places").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(F.array(*map(F.lit, explained.tolist())), F.col("at") + 1).alias("explained"),
                    F.lit(identity_error).alias("identity_error")))


def whitened_embeddings(vectors: DataFrame) -> DataFrame:
    """The 32 leading whitened components of embeddings held in steps of 1/64."""
    return whitened(vectors, offset=1_000_000)
