"""Binary classifiers and their evaluation.

Logistic fits use Newton's method on distributed sufficient statistics: each
step is one pass in which every task sums the gradient and Hessian of its rows
(a (p + 1) x (p + 1) matrix), so a fit costs a handful of passes and only the
small matrix returns to the driver.  Boosted trees use MLlib.  Evaluation reduces scored rows to counts per distinct
score and takes cumulative sums along the score order with the bucketed running
totals of :mod:`cargoscope.operators.ordering`; no task sees all scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
import pyspark.sql.functions as F

from cargoscope.functions.columns import zero_div
from cargoscope.functions.distributions import Z_975, chi2_sf, normal_two_sided
from cargoscope.operators.ordering import running_totals
from cargoscope.operators.regression import rank_deficient

FEATURES = "_features"


def assemble(df: DataFrame, cols: Sequence[str], out: str = FEATURES) -> DataFrame:
    """Pack double columns into one MLlib feature vector."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


@dataclass
class LogisticFit:
    terms: list[str]
    coef: list[float]
    intercept: float

    def linear(self, cols: Sequence[Column] | None = None) -> Column:
        """Intercept and weighted terms as a JVM column expression of the term columns."""
        cols = cols or [F.col(f"`{t}`") for t in self.terms]
        z = F.lit(self.intercept)
        for c, b in zip(cols, self.coef):
            z = z + c * F.lit(b)
        return z

    def probability(self, cols: Sequence[Column] | None = None) -> Column:
        """P(y = 1) as a JVM column expression of the term columns."""
        return 1.0 / (1.0 + F.exp(-self.linear(cols)))


def _newton_pass(data: DataFrame, coefs: np.ndarray) -> tuple[np.ndarray, ...]:
    """One distributed pass for M models: weighted log-loss, gradient and Hessian of each at its
    coefficients (row m of ``coefs``, intercept first).

    ``data`` holds the terms, the label and one weight column per model, in this order (0 leaves a row
    out).  Each task sums over its Arrow batches with NumPy and emits long (m, i, j, value)
    rows; a grouped sum merges them, so only M small matrices reach the driver.
    """
    n_models, k = coefs.shape
    b = coefs.copy()

    def partial(batches):
        import pyarrow as pa
        hess = np.zeros((n_models, k, k))
        grad = np.zeros((n_models, k))
        extra = np.zeros((n_models, 3))
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            x, y = np.stack([np.ones(batch.num_rows), *columns[:k - 1]]), columns[k - 1]
            for m, w in enumerate(columns[k:]):
                used = w != 0
                if not used.any():
                    continue
                xm, ym, wm = (x, y, w) if used.all() else (x[:, used], y[used], w[used])
                z = b[m] @ xm
                pr = 1.0 / (1.0 + np.exp(-z))
                extra[m, 0] += float(np.sum(wm * (np.log1p(np.exp(-np.abs(z))) + np.maximum(z, 0.0) - ym * z)))
                extra[m, 1] += float(wm.sum())
                extra[m, 2] += float((wm * ym).sum())
                grad[m] += xm @ (wm * (pr - ym))
                hess[m] += (xm * (wm * pr * (1.0 - pr))) @ xm.T
        ii, jj = np.triu_indices(k)
        mm = np.arange(n_models)
        yield pa.RecordBatch.from_pydict({
            "m": np.concatenate([np.repeat(mm, len(ii)), np.repeat(mm, k), np.repeat(mm, 3)]).astype("int32"),
            "i": np.concatenate([np.tile(ii, n_models), np.tile(np.arange(k), n_models),
                                 np.tile([-1, -2, -3], n_models)]).astype("int32"),
            "j": np.concatenate([np.tile(jj, n_models), np.full(k * n_models, -1),
                                 np.tile([-1, -2, -3], n_models)]).astype("int32"),
            "v": np.concatenate([hess[:, ii, jj].ravel(), grad.ravel(), extra.ravel()])})

    rows = (data.mapInArrow(partial, "m int, i int, j int, v double")
            .groupBy("m", "i", "j").agg(F.sum("v").alias("v")).collect())
    hess, grad, extra = np.zeros((n_models, k, k)), np.zeros((n_models, k)), np.zeros((n_models, 3))
    for r in rows:
        m, i, j, v = r["m"], r["i"], r["j"], r["v"]
        if i >= 0 and j >= 0:
            hess[m, i, j] = hess[m, j, i] = v
        elif i >= 0:
            grad[m, i] = v
        else:
            extra[m, -i - 1] = v
    return extra[:, 0], grad, hess, extra[:, 1], extra[:, 2]


@dataclass
class NewtonResult:
    coef: np.ndarray
    hessian: np.ndarray
    loss: float
    weight_sum: float
    weighted_positives: float
    iterations: int


def _least_information(hess: np.ndarray, start: np.ndarray) -> float:
    """Smallest share of its information at zero coefficients that a direction of the design still has.

    It tends to 0 along a direction that separates the classes.
    """
    root = np.linalg.inv(np.linalg.cholesky(start))
    return float(np.linalg.eigvalsh(root @ hess @ root.T).min())


def newton_logistic_batch(df: DataFrame, terms: Sequence[str], label: str, weights: Sequence[Column],
                          c: float | None = 1.0, max_iter: int = 100, tol: float = 1e-10,
                          near: LogisticFit | None = None) -> list[NewtonResult]:
    """Fit one logistic model per weight column in shared passes over ``df``.

    Each model minimises 0.5 |b|^2 + C sum w_i logloss_i (intercept unpenalised; C = None for
    no penalty) by Newton's method with step halving.  Every pass evaluates all unfinished
    models, so k models (for example k cross-validation folds, each leaving its fold out with
    weight 0) cost the passes of the slowest one instead of k times as many.  The steps of penalised
    models may begin at a similar model, ``near``, which saves passes and leads to the same minimum.
    Raises when a fit does not converge, and when an unpenalised maximum does not exist or is not unique.
    """
    n_models = len(weights)
    k = len(terms) + 1
    pen = np.ones(k)
    pen[0] = 0.0
    scale = 1.0 if c is None else float(c)
    if c is None:
        pen[:] = 0.0
    data = df.select(*[F.col(f"`{t}`").cast("double").alias(t) for t in terms],
                     F.col(label).cast("double").alias("_y"),
                     *[w.cast("double").alias(f"_w{m}") for m, w in enumerate(weights)])

    def objective(loss, b):
        return scale * loss + 0.5 * np.sum(pen * b * b, axis=-1)

    b = np.zeros((n_models, k))
    if near and c is not None:
        b[:] = [near.intercept, *near.coef]
    loss, grad, hess, wsum, wy = _newton_pass(data, b)
    if c is None and any(rank_deficient(h) for h in hess):
        raise ArithmeticError("the terms are collinear; the maximum-likelihood estimate is not unique")
    start = hess.copy()
    obj = objective(loss, b)
    step = np.zeros((n_models, k))
    t = np.ones(n_models)
    done = np.zeros(n_models, dtype=bool)
    iters = np.zeros(n_models, dtype=int)

    def newton_step(m):
        g = scale * grad[m] + pen * b[m]
        h = scale * hess[m] + np.diag(pen)
        try:
            return np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            return np.linalg.lstsq(h, g, rcond=None)[0]

    def propose(m):
        # A proposed step already below the tolerance is taken without another pass.
        step[m] = newton_step(m)
        if np.max(np.abs(step[m])) < tol * max(1.0, np.max(np.abs(b[m]))):
            b[m] = b[m] - step[m]
            iters[m] += 1
            done[m] = True

    for m in range(n_models):
        propose(m)
    for _ in range(max_iter * 20):
        if done.all():
            break
        trial = b.copy()
        for m in np.nonzero(~done)[0]:
            trial[m] = b[m] - t[m] * step[m]
        nloss, ngrad, nhess, _, _ = _newton_pass(data, trial)
        nobj = objective(nloss, trial)
        for m in np.nonzero(~done)[0]:
            if not (nobj[m] <= obj[m] + 1e-12 * max(1.0, abs(obj[m])) or t[m] < 1e-6):
                t[m] /= 2.0
                continue
            moved = np.max(np.abs(trial[m] - b[m]))
            converged = (moved < tol * max(1.0, np.max(np.abs(trial[m])))
                         or abs(obj[m] - nobj[m]) < 1e-15 * max(1.0, abs(obj[m])))
            b[m], loss[m], grad[m], hess[m], obj[m] = trial[m], nloss[m], ngrad[m], nhess[m], nobj[m]
            iters[m] += 1
            t[m] = 1.0
            if c is None and _least_information(hess[m], start[m]) < 1e-10:
                raise ArithmeticError("the maximum-likelihood estimate does not exist (separated classes)")
            if converged:
                done[m] = True
            elif iters[m] >= max_iter:
                raise ArithmeticError(f"the logistic fit did not converge in {max_iter} steps")
            else:
                propose(m)
    return [NewtonResult(b[m].copy(), scale * hess[m] + np.diag(pen), float(loss[m]), float(wsum[m]), float(wy[m]),
                         int(iters[m])) for m in range(n_models)]


def newton_logistic(df: DataFrame, terms: Sequence[str], label: str, c: float | None = 1.0,
                    weight_col: str | None = None, max_iter: int = 100, tol: float = 1e-10,
                    near: LogisticFit | None = None) -> NewtonResult:
    """One model of :func:`newton_logistic_batch` (rows weighted by ``weight_col``, else 1)."""
    w = F.col(weight_col) if weight_col else F.lit(1.0)
    return newton_logistic_batch(df, terms, label, [w], c, max_iter, tol, near)[0]


def fit_logistic(df: DataFrame, terms: Sequence[str], label: str, c: float = 1.0,
                 weight_col: str | None = None, max_iter: int = 100, tol: float = 1e-10,
                 near: LogisticFit | None = None) -> LogisticFit:
    """L2-penalised logistic regression minimising 0.5 |b|^2 + C sum w_i logloss_i (intercept free)."""
    res = newton_logistic(df, terms, label, c, weight_col, max_iter, tol, near)
    return LogisticFit(list(terms), [float(v) for v in res.coef[1:]], float(res.coef[0]))


def logit_inference(df: DataFrame, terms: Sequence[str], label: str) -> dict:
    """Unpenalised maximum-likelihood logistic fit with Wald inference from the inverse Hessian.

    Returns per-term rows and the model and null (intercept-only) log-likelihoods.
    """
    res = newton_logistic(df, terms, label, None)
    cov = np.linalg.inv(res.hessian)
    se = np.sqrt(np.clip(np.diag(cov), 0, None))
    ll = -res.loss
    n, pos = res.weight_sum, res.weighted_positives
    ybar = pos / n
    null_ll = n * (ybar * math.log(ybar) + (1 - ybar) * math.log(1 - ybar)) if 0 < ybar < 1 else 0.0
    names = ["const", *terms]
    rows = []
    for name, b, e in zip(names, res.coef, se):
        b, e = float(b), float(e)
        z = b / e if e > 0 else None
        rows.append({"term": name, "coef": b, "std_err": e, "odds_ratio": math.exp(b),
                     "ci_low": math.exp(b - Z_975 * e), "ci_high": math.exp(b + Z_975 * e),
                     "p_value": normal_two_sided(z) if z is not None else None})
    lr_stat = 2 * (ll - null_ll)
    return {"rows": rows, "log_likelihood": ll, "null_log_likelihood": null_ll,
            "mcfadden_r2": 1 - ll / null_ll if null_ll else None, "lr_p": chi2_sf(lr_stat, len(terms))}


def threshold_metrics(scored: DataFrame, label: str, score: str, threshold: float) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 at a threshold (score >= t is positive)."""
    pos = F.col(score) >= F.lit(threshold)
    y = F.col(label) == 1
    one = scored.agg(F.count_if(~pos & ~y).alias("tn"), F.count_if(pos & ~y).alias("fp"),
                     F.count_if(~pos & y).alias("fn"), F.count_if(pos & y).alias("tp"))
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    prec = zero_div(tp, tp + fp)
    rec = zero_div(tp, tp + fn)
    return one.select(F.lit(float(threshold)).alias("threshold"), *[F.col(c).cast("bigint").alias(c)
                      for c in ("tn", "fp", "fn", "tp")],
                      zero_div(tp + tn, tn + fp + fn + tp).alias("accuracy"), prec.alias("precision"),
                      rec.alias("recall"), zero_div(2 * prec * rec, prec + rec).alias("f1"))


def score_counts(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Per distinct score (highest first): positives, negatives and the cumulative counts at or above it."""
    counts = scored.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    return running_totals(counts, "s", ["pos", "neg"], descending=True)


def roc_curve(scored: DataFrame, label: str, score: str) -> DataFrame:
    """ROC points per distinct score plus (0, 0), with the trapezoid AUC on every row."""
    cum = score_counts(scored, label, score).cache()
    tot = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                  F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("area")).first()
    p, n = tot["P"] or 0, tot["N"] or 0
    auc = tot["area"] / (p * n) if p and n else None
    pts = cum.select(F.col("s").alias("threshold"),
                     (F.col("cum_neg") / F.lit(float(n)) if n else F.lit(None).cast("double")).alias("fpr"),
                     (F.col("cum_pos") / F.lit(float(p)) if p else F.lit(None).cast("double")).alias("tpr"))
    origin = scored.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return (origin.unionByName(pts).withColumn("auc", F.lit(auc).cast("double"))
            .orderBy(F.col("threshold").desc_nulls_first()))


def roc_auc(scored: DataFrame, label: str, score: str) -> float | None:
    cum = score_counts(scored, label, score)
    tot = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                  F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("area")).first()
    return tot["area"] / (tot["P"] * tot["N"]) if tot["P"] and tot["N"] else None


def precision_recall(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Precision and recall per distinct score (highest first), step-wise AP and the no-skill rate."""
    cum = score_counts(scored, label, score).cache()
    tot = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    p, n = tot["P"] or 0, tot["N"] or 0
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    rec = F.col("cum_pos") / F.lit(float(p)) if p else F.lit(0.0)
    pts = cum.select(F.col("s").alias("threshold"), prec.alias("precision"), rec.alias("recall"),
                     (F.col("pos") / F.lit(float(p)) if p else F.lit(0.0)).alias("_dr"))
    ap = pts.agg(F.sum(F.col("_dr") * F.col("precision")).alias("ap")).first()["ap"]
    return pts.drop("_dr").withColumn("average_precision", F.lit(ap).cast("double")).withColumn(
        "no_skill", F.lit(p / (p + n) if p + n else None).cast("double")).orderBy(F.col("threshold").desc())


def average_precision(scored: DataFrame, label: str, score: str) -> float | None:
    return precision_recall(scored, label, score).select("average_precision").first()[0]


def binary_summary(scored: DataFrame, label: str, score: str, threshold: float) -> dict:
    """:func:`binary_summaries` at a single threshold."""
    return binary_summaries(scored, label, score, [threshold])[0]


def binary_summaries(scored: DataFrame, label: str, score: str, thresholds: Sequence[float]) -> list[dict]:
    """Confusion counts and rates at each threshold with ROC AUC and average precision, from one
    table of counts per distinct score (score >= threshold is positive).

    AUC is the trapezoid area, sum of neg * (cum_pos - pos / 2) over P * N; AP is the
    step-wise sum of (pos / P) * precision at each distinct score.
    """
    counts = scored.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")).cache()
    cum = running_totals(counts, "s", ["pos", "neg"], descending=True)
    flagged = [F.col("s") >= F.lit(float(t)) for t in thresholds]
    r = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("area"),
                F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("ap"),
                *[F.sum(F.when(f, F.col("pos")).otherwise(0)).alias(f"tp{i}") for i, f in enumerate(flagged)],
                *[F.sum(F.when(f, F.col("neg")).otherwise(0)).alias(f"fp{i}") for i, f in enumerate(flagged)]).first()
    counts.unpersist()
    p, n = int(r["P"] or 0), int(r["N"] or 0)

    def div(a, b):
        return a / b if b else 0.0

    out = []
    for i in range(len(flagged)):
        tp, fp = int(r[f"tp{i}"] or 0), int(r[f"fp{i}"] or 0)
        fn, tn = p - tp, n - fp
        prec, rec = div(tp, tp + fp), div(tp, tp + fn)
        out.append({"tn": tn, "fp": fp, "fn": fn, "tp": tp, "accuracy": div(tp + tn, p + n), "precision": prec,
                    "recall": rec, "f1": div(2 * prec * rec, prec + rec),
                    "roc_auc": r["area"] / (p * n) if p and n else None, "pr_auc": r["ap"] / p if p else None})
    return out


def choose_thresholds(scored: DataFrame, label: str, score: str, min_recall: float = 0.5) -> list[tuple]:
    """The lowest F1-maximising threshold and the largest threshold keeping recall >= min_recall.

    Returns rows (rule, threshold, precision, recall, f1, flagged_share).
    """
    cum = score_counts(scored, label, score)
    tot = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    p, n = tot["P"] or 0, tot["N"] or 0
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    rec = F.col("cum_pos") / F.lit(float(p)) if p else F.lit(0.0)
    pts = cum.select(F.col("s").alias("threshold"), prec.alias("precision"), rec.alias("recall"),
                     ((F.col("cum_pos") + F.col("cum_neg")) / F.lit(float(p + n))).alias("flagged_share"),
                     # From whole counts, so that equal F1 values are equal to the last bit.
                     (2 * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg") + F.lit(p))).alias("f1"))
    best = pts.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1).collect()
    rec50 = pts.where(F.col("recall") >= min_recall).orderBy(F.col("threshold").desc()).limit(1).collect()
    if not best:
        return []
    b = best[0]
    r = rec50[0] if rec50 else b
    cols = ("threshold", "precision", "recall", "f1", "flagged_share")
    return [("f1_max", *[b[c] for c in cols]), ("recall_50", *[r[c] for c in cols])]


def gbt_probe(train: DataFrame, test: DataFrame, features: Sequence[str], label: str, classify: bool,
              max_bins: int, seed: int = 42, rounds: int = 100, validation_col: str | None = None) -> DataFrame:
    """Fit boosted trees on the training rows and return the test rows with a '_score' column.

    With ``validation_col`` (a boolean column of the training rows) boosting stops
    early once the validation error stops improving.
    """
    common = dict(featuresCol=FEATURES, labelCol=label, maxIter=rounds, stepSize=0.1, maxDepth=5,
                  maxBins=max_bins, seed=seed, subsamplingRate=1.0, minInstancesPerNode=20)
    if validation_col:
        common.update(validationIndicatorCol=validation_col, validationTol=0.0001)
    est = GBTClassifier(**common) if classify else GBTRegressor(**common)
    model = est.fit(assemble(train, features))
    scored = model.transform(assemble(test, features))
    if classify:
        return scored.withColumn("_score", vector_to_array(F.col("probability"))[1])
    return scored.withColumn("_score", F.col("prediction"))
