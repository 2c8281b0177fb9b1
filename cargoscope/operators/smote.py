"""Synthetic minority oversampling (SMOTE) on Spark.

New rows are x_i + u (x_nn - x_i), where x_i is a minority row drawn uniformly,
x_nn one of its k nearest minority neighbours (Euclidean, all features including
indicators) drawn uniformly, and u uniform on [0, 1).  Draws come from seeded
hashes of the draw number, so the result does not depend on partitioning.

Neighbour search is exact and distributed:

1. Identical feature vectors collapse to one distinct vector with its k + 1 smallest row
   ranks, so a hot vector holding a large share of the rows costs one row downstream.
2. A tree of cuts deals the distinct vectors to regions.  It is grown from a bounded, seeded
   sample; each cut is the one that leaves fewest pairs to compare when neighbours lie within
   the distance usual in these data.  Indicators and other coarse features thus come first,
   since no neighbour lies in the gap between their values.
3. Within its region every vector finds its nearest neighbours.  The members are cut once more
   into small cells, and cells whose bounding box is too far away are never compared.
4. A vector is sent to another region only if the region's bounding box is no farther than
   the k-th neighbour found so far.
5. The best candidates per vector are merged and expanded back to rows.

Distances of possible neighbours are the sum of squared feature differences taken in column
order, so the same pair gets the same value in every task and ties break by smaller rank.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
import pyspark.sql.functions as F

from cargoscope.operators.design import seeded_uniform
from cargoscope.operators.ordering import seeded_rank
from cargoscope.session import published

# Distinct vectors wanted in a region, and sampled vectors for each region.  The sample is held in
# the driver; when it is full, regions grow instead.
VECTORS_PER_PARTITION = 20_000
SAMPLE_PER_REGION = 200
MAX_SAMPLE = 50_000
# Vectors from other regions handed to one task against one region's members.
QUERIES_PER_TASK = 50_000
# Vectors in the smallest cells of a region, and rows looked at to choose a cut.
CELL = 200
ROWS_PER_CUT = 400
# Most cells compared before the bounds are looked at again.
CELLS_AT_ONCE = 8
# Vectors compared with all others to learn how far neighbours usually are.
PROBES = 128
# Relative slack on every bound, so that rounding never drops a neighbour.
SLACK = 1e-9
ROUNDING = 1e-12


def _loose(squared: np.ndarray) -> np.ndarray:
    return squared * (1 + SLACK) + SLACK


def _best_cut(x: np.ndarray, reach: float) -> tuple[int, float] | None:
    """The feature and value whose cut leaves fewest pairs to compare; None if all rows are equal.

    A row within ``reach`` of the other side must be compared with that side too.
    """
    n, best, cut = len(x), (np.inf, np.inf), None
    for j in range(x.shape[1]):
        s = np.sort(x[:, j])
        at = np.flatnonzero(s[:-1] < s[1:])
        if not len(at):
            continue
        low, high = at + 1, n - at - 1
        low_near = low - np.searchsorted(s, s[at + 1] - reach)
        high_near = np.searchsorted(s, s[at] + reach, "right") - low
        pairs = low * low + high * high + low_near * high + high_near * low
        i = np.lexsort((np.abs(low - high), pairs))[0]
        if (pairs[i], abs(low[i] - high[i])) < best:
            best, cut = (pairs[i], abs(low[i] - high[i])), (j, float(s[at[i]]))
    return cut


def _grow(x: np.ndarray, size: int, reach: float) -> tuple[list[list], list[np.ndarray]]:
    """Cut rows into cells of at most ``size``: the tree of cuts and the row numbers of each cell.

    A cut is ``[feature, value, next if at most value, next if above]``; ``~i`` stands for cell i.
    """
    cuts, cells, todo = [], [], [(np.arange(len(x)), None, 0)]
    while todo:
        rows, parent, side = todo.pop()
        cut = _best_cut(x[rows[::max(1, len(rows) // ROWS_PER_CUT)]], reach) if len(rows) > size else None
        if parent is not None:
            cuts[parent][side] = ~len(cells) if cut is None else len(cuts)
        if cut is None:
            cells.append(rows)
            continue
        low = x[rows, cut[0]] <= cut[1]
        todo += [(rows[low], len(cuts), 2), (rows[~low], len(cuts), 3)]
        cuts.append([*cut, 0, 0])
    return cuts, cells


def _cell_of(cuts: list[list], x: np.ndarray) -> np.ndarray:
    """The cell into which each row falls."""
    cell = np.zeros(len(x), np.int32)
    todo = [(0, np.arange(len(x)))] if cuts else []
    while todo:
        node, rows = todo.pop()
        if node < 0:
            cell[rows] = ~node
        elif len(rows):
            feature, value, below, above = cuts[node]
            low = x[rows, feature] <= value
            todo += [(below, rows[low]), (above, rows[~low])]
    return cell


def _box_gap(low: np.ndarray, high: np.ndarray, box_low: np.ndarray, box_high: np.ndarray) -> np.ndarray:
    """Least squared distance between a box and each of several others."""
    out = np.zeros(np.broadcast_shapes(low.shape[:-1], box_low.shape[:-1]))
    for j in range(low.shape[-1]):
        out += np.maximum(0.0, np.maximum(box_low[..., j] - high[..., j], low[..., j] - box_high[..., j])) ** 2
    return out


def _nearest_vectors(qx: np.ndarray, qv: np.ndarray, bound: np.ndarray, bx: np.ndarray, bv: np.ndarray, kk: int,
                     reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per query: squared distances and ids of the kk nearest members other than itself, and the new bound.

    Neighbours are ordered by (distance, id); only those within ``bound`` are wanted.  Missing ones have id -1.
    """
    dist, ids, bound = np.full((len(qx), kk), np.inf), np.full((len(qx), kk), -1, np.int64), bound.copy()
    cells = _grow(bx, CELL, reach)[1]
    order = np.concatenate(cells)
    bx, bv, ends = bx[order], bv[order], np.cumsum([len(c) for c in cells])
    starts = np.concatenate([[0], ends[:-1]])
    box_low, box_high = np.minimum.reduceat(bx, starts), np.maximum.reduceat(bx, starts)
    bn, width = (bx * bx).sum(axis=1), bx.shape[1]
    for block in _grow(qx, CELL, reach)[1]:
        x, v, limit = qx[block], qv[block], bound[block]
        xn = (x * x).sum(axis=1)
        rounding = ROUNDING * (xn.max() + bn.max())
        gap = _box_gap(x.min(axis=0), x.max(axis=0), box_low, box_high)
        near = np.argsort(gap, kind="stable")
        gap = gap[near]
        r, d, u = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        done = 0
        while done < len(near) and gap[done] <= _loose(limit.max()):
            live = np.flatnonzero(_loose(limit) >= gap[done])
            upto = min(2 * done + 1, done + CELLS_AT_ONCE, np.searchsorted(gap, _loose(limit.max()), "right"))
            c = np.concatenate([np.arange(starts[i], ends[i]) for i in near[done:upto]])
            done = upto
            # A matrix product finds the few members that may be near; only these are measured exactly.
            rough = x[live] @ (-2.0 * bx[c].T)
            rough += bn[c]
            most = _loose(limit[live]) - xn[live] + rounding
            if np.isinf(most).any() and len(c) > kk + 1:
                most = np.minimum(most, np.partition(rough, kk, axis=1)[:, kk] + 2 * rounding)
            row, col = np.divmod(np.flatnonzero(rough <= most[:, None]), len(c))
            row, col = live[row], c[col]
            other = bv[col] != v[row]
            row, col = row[other], col[other]
            exact = np.zeros(len(row))
            for j in range(width):
                exact += (x[row, j] - bx[col, j]) ** 2
            r, d, u = np.concatenate([r, row]), np.concatenate([d, exact]), np.concatenate([u, bv[col]])
            best = np.lexsort((u, d, r))
            r, d, u = r[best], d[best], u[best]
            place = np.arange(len(r)) - np.searchsorted(r, r)
            keep = place < kk
            r, d, u, place = r[keep], d[keep], u[keep], place[keep]
            last = place == kk - 1
            limit[r[last]] = np.minimum(limit[r[last]], d[last])
        if len(r):
            dist[block[r], place], ids[block[r], place] = d, u
        bound[block] = limit
    return dist, ids, bound


def _usual_reach(vec: DataFrame, xs: list[str], probes: np.ndarray, kk: int) -> float:
    """Median distance from some vectors to their kk-th neighbour among all."""
    shared = vec.sparkSession.sparkContext.broadcast(probes)

    def nearest(batches):
        import pandas as pd
        for pdf in batches:
            x = pdf[xs].to_numpy(dtype=np.float64)
            d = np.stack([np.sort(((x - probe) ** 2).sum(axis=1))[:kk + 1] for probe in shared.value])
            yield pd.DataFrame({"probe": np.repeat(np.arange(len(d)), d.shape[1]), "d": d.ravel()})

    found = vec.select(*xs).mapInPandas(nearest, "probe long, d double").groupBy("probe").agg(
        F.element_at(F.slice(F.array_sort(F.collect_list("d")), 1, kk + 1), -1).alias("d"))
    return math.sqrt(found.agg(F.median("d")).first()[0] or 0.0)


def nearest_neighbours(points: DataFrame, features: Sequence[str], k: int, rank_col: str = "_rank",
                       seed: int = 0) -> DataFrame:
    """(rank, k nearest other rows' ranks) for rows ranked 1..m; order by (squared distance, rank)."""
    feats = list(features)
    xs = [f"_x{i}" for i in range(len(feats))]
    x_schema = ", ".join(f"{x} double" for x in xs)
    pts = points.select(F.col(rank_col).cast("long").alias("_r"),
                        *[F.col(f"`{c}`").cast("double").alias(x) for c, x in zip(feats, xs)])
    m = pts.count()
    kk = min(k, m - 1)
    if kk <= 0:
        return pts.select(F.col("_r").alias(rank_col), F.array().cast("array<long>").alias("_nn"))

    # 1. distinct vectors: id = smallest rank, and the k + 1 smallest ranks
    vec = published(pts.withColumn("_i", F.row_number().over(Window.partitionBy(*xs).orderBy("_r")))
                    .where(F.col("_i") <= kk + 1)
                    .groupBy(*xs).agg(F.min("_r").alias("_v"), F.sort_array(F.collect_list("_r")).alias("_ranks")),
                    "distinct-vectors")
    n_d = vec.count()

    # 2. regions and their bounding boxes
    n_regions = math.ceil(n_d / VECTORS_PER_PARTITION)
    n_sample = min(MAX_SAMPLE, max(PROBES, SAMPLE_PER_REGION * n_regions))
    sample = np.array([list(r) for r in vec.orderBy(F.xxhash64(F.lit(f"smote-sample:{seed}"), "_v"), "_v")
                       .limit(n_sample).select(*xs).collect()], dtype=np.float64)
    reach = _usual_reach(vec, xs, sample[:PROBES], kk)
    cuts = _grow(sample, math.ceil(len(sample) / n_regions), reach)[0]
    sc = points.sparkSession.sparkContext
    shared_cuts = sc.broadcast(cuts)

    def assign(batches):
        for pdf in batches:
            pdf["_part"] = _cell_of(shared_cuts.value, pdf[xs].to_numpy(dtype=np.float64))
            yield pdf

    # A vector with more than kk rows has all its neighbours among them.
    members = published(vec.select("_v", (F.size("_ranks") <= kk).alias("_seeks"), *xs).mapInPandas(
        assign, f"_v long, _seeks boolean, {x_schema}, _part int"), "regions")
    boxes = members.groupBy("_part").agg(F.array(*[F.min(x) for x in xs]).alias("low"),
                                         F.array(*[F.max(x) for x in xs]).alias("high")).collect()
    parts = np.array([b["_part"] for b in boxes])
    shared_boxes = sc.broadcast((parts, np.array([b["low"] for b in boxes], dtype=np.float64),
                                 np.array([b["high"] for b in boxes], dtype=np.float64)))

    # 3. neighbours within the own region, and the other regions that may hold closer ones
    def local(pdf):
        bx, bv = pdf[xs].to_numpy(dtype=np.float64), pdf["_v"].to_numpy()
        out = pdf[pdf["_seeks"]].drop(columns="_seeks")
        x = out[xs].to_numpy(dtype=np.float64)
        dist, ids, bound = _nearest_vectors(x, out["_v"].to_numpy(), np.full(len(x), np.inf), bx, bv, kk, reach)
        numbers, low, high = shared_boxes.value
        elsewhere = []
        for s in range(0, len(x), 10_000):
            part = x[s:s + 10_000, None, :]
            may = (_box_gap(part, part, low[None], high[None]) <= _loose(bound[s:s + 10_000])[:, None])
            elsewhere += [numbers[row] for row in may & (numbers != out["_part"].iloc[0])] if len(part) else []
        return out.drop(columns="_part").assign(_bound=bound, _d=list(dist), _u=list(ids), _others=elsewhere)

    # Explicit partition counts keep adaptive execution from merging these compute-heavy groups.
    found = published(members.repartition(len(parts), "_part").groupBy("_part").applyInPandas(
        local, f"_v long, {x_schema}, _bound double, _d array<double>, _u array<long>, _others array<int>"), "neighbours")

    # 4. neighbours in those other regions
    def remote(qdf, bdf):
        import pandas as pd
        if qdf.empty or bdf.empty:
            return pd.DataFrame({"_v": [], "_d": [], "_u": []})
        dist, ids, _ = _nearest_vectors(qdf[xs].to_numpy(dtype=np.float64), qdf["_v"].to_numpy(), qdf["_bound"].to_numpy(),
                                        bdf[xs].to_numpy(dtype=np.float64), bdf["_v"].to_numpy(), kk, reach)
        some = ids[:, 0] >= 0
        return pd.DataFrame({"_v": qdf["_v"].to_numpy()[some], "_d": list(dist[some]), "_u": list(ids[some])})

    cand = found.select("_v", "_d", "_u")
    routed = found.select("_v", *xs, "_bound", F.explode("_others").alias("_part"))
    chunks = {r["_part"]: math.ceil(r["n"] / QUERIES_PER_TASK)
              for r in routed.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    if chunks:
        chunk_of = F.create_map(*[F.lit(x) for kv in sorted(chunks.items()) for x in kv])[F.col("_part")]
        queries = routed.withColumn("_chunk", F.pmod(F.xxhash64("_v"), chunk_of).cast("int"))
        targets = (members.where(F.col("_part").isin(sorted(chunks)))
                   .withColumn("_chunk", F.explode(F.sequence(F.lit(0), chunk_of - 1))))
        n_groups = sum(chunks.values())
        cand = cand.unionByName(
            queries.repartition(n_groups, "_part", "_chunk").groupBy("_part", "_chunk")
            .cogroup(targets.select("_part", "_chunk", "_v", *xs)
                     .repartition(n_groups, "_part", "_chunk").groupBy("_part", "_chunk"))
            .applyInPandas(remote, "_v long, _d array<double>, _u array<long>"))

    # 5. best kk vectors per query vector, then rows ordered by (distance, rank)
    pairs = F.filter(F.arrays_zip("_d", "_u"), lambda c: c["_u"] >= 0)
    best = (cand.groupBy(F.col("_v").alias("q"))
            .agg(F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, kk).alias("_b"))
            .select("q", F.inline("_b").alias("d", "u")))
    ranks = vec.select("_v", "_ranks")
    near_rows = (best.join(ranks.withColumnRenamed("_v", "u"), on="u")
                 .select("q", F.explode(F.transform("_ranks", lambda r: F.struct(F.col("d").alias("d"),
                                                                                 r.alias("r")))).alias("c")))
    own_rows = ranks.select(F.col("_v").alias("q"),
                            F.explode(F.transform("_ranks", lambda r: F.struct(F.lit(0.0).alias("d"),
                                                                               r.alias("r")))).alias("c"))
    per_vec = near_rows.unionByName(own_rows).groupBy("q").agg(F.collect_list("c").alias("_c"))
    row_vec = pts.join(vec.select("_v", *xs), on=xs).select("_r", F.col("_v").alias("q"))
    nn = row_vec.join(per_vec, on="q").select(
        F.col("_r").alias(rank_col),
        F.transform(F.slice(F.array_sort(F.filter("_c", lambda c: c["r"] != F.col("_r"))), 1, kk),
                    lambda c: c["r"]).alias("_nn"))
    return nn


def smote(train: DataFrame, features: Sequence[str], label: str, key_cols: Sequence[str], seed: int,
          k: int = 5) -> DataFrame:
    """Training rows plus synthetic minority rows until both classes have equal counts.

    Returns the feature columns, the label and a boolean 'synthetic' column.
    """
    feats = list(features)
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    base = train.select(*[F.col(f"`{c}`") for c in feats], F.col(label), F.lit(False).alias("synthetic"))
    if len(counts) < 2:
        return base
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], c))
    m, deficit = counts[minority], counts[majority] - counts[minority]
    if deficit == 0 or m < 2:
        return base
    ranked = seeded_rank(train.where(F.col(label) == minority), key_cols, seed, salt="smote-rank")
    ranked = ranked.select("_rank", *[F.col(f"`{c}`") for c in feats]).cache()
    nn = nearest_neighbours(ranked, feats, k, seed=seed)
    kk = min(k, m - 1)
    spark = train.sparkSession
    draws = spark.range(deficit).select(
        F.col("id"),
        F.pmod(F.xxhash64(F.lit(f"smote-draw:{seed}"), F.col("id")), F.lit(m * kk)).alias("_idx"),
        seeded_uniform(seed, [F.col("id")], "smote-step").alias("_u"))
    draws = draws.select("id", "_u", (F.floor(F.col("_idx") / kk) + 1).cast("long").alias("_rank"),
                         F.pmod(F.col("_idx"), F.lit(kk)).cast("int").alias("_j"))
    with_nn = draws.join(nn, on="_rank").select("id", "_u", "_rank",
                                                F.element_at("_nn", F.col("_j") + 1).alias("_nbr"))
    left = ranked.select("_rank", *[F.col(f"`{c}`").alias(f"_a{i}") for i, c in enumerate(feats)])
    right = ranked.select(F.col("_rank").alias("_nbr"), *[F.col(f"`{c}`").alias(f"_b{i}") for i, c in enumerate(feats)])
    synth = with_nn.join(left, on="_rank").join(right, on="_nbr").select(
        *[(F.col(f"_a{i}") + F.col("_u") * (F.col(f"_b{i}") - F.col(f"_a{i}"))).alias(c) for i, c in enumerate(feats)],
        F.lit(minority).cast(train.schema[label].dataType).alias(label), F.lit(True).alias("synthetic"))
    return base.unionByName(synth)
