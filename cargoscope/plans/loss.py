"""Loss-making lines: can a loss be predicted at order time, and at which threshold?

The design is the profit design (price, quantity, discount rate, month, weekday
and indicators of mode, market, segment, payment type and category group).
Scoring models are L2-penalised logistic fits (C = 1); inference uses the
unpenalised fit.  Every model fit sees training rows only: the split, scaling,
resampling and threshold tuning are all fitted on them.
"""

from __future__ import annotations

from collections.abc import Sequence
import os

from pyspark.sql import DataFrame, SparkSession
import pyspark.sql.functions as F

from cargoscope.operators import classification as K
from cargoscope.operators.common import result_frame
from cargoscope.operators.design import (
    Design, balanced_weights, fit_scaler, oversample, stratified_folds, stratified_split, with_weights)
from cargoscope.operators.smote import smote as smote_op
from cargoscope.plans.domain import KEY, SEED, TEST_SHARE, loss
from cargoscope.plans.profit import order_time_design
from cargoscope.session import new_work_dir, persist_reliably
from cargoscope.sources.tables import order_lines

LABEL = "loss"
SCALED = ["order_item_product_price", "order_item_quantity", "order_item_discount_rate", "order_month",
          "order_weekday"]
TUNED_NAMES = {"f1_max": "weighted_f1max", "recall_50": "weighted_recall50"}
METRIC_SCHEMA = ("model string, threshold double, split string, accuracy double, precision double, recall double, "
                 "f1 double, roc_auc double, pr_auc double, tn bigint, fp bigint, fn bigint, tp bigint")


def _design_on_all_rows(df: DataFrame) -> Design:
    design = order_time_design(df, "loss")
    design.scale = fit_scaler(df, {t: design.numeric_exprs[t] for t in SCALED})
    return design


def penalised_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-penalised logistic regression of loss on the z-scored order-time design (all rows)."""
    df = order_lines(spark, data_dir)
    design = _design_on_all_rows(df)
    frame = persist_reliably(design.select(df, loss().alias(LABEL)))
    fit = K.fit_logistic(frame, design.terms, LABEL, c=1.0)
    rows = [("const", fit.intercept)] + list(zip(fit.terms, fit.coef))
    return result_frame(spark, rows, "term string, coef double")


def logit_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic fit of loss: odds ratios, Wald intervals, p-values and fit statistics."""
    df = order_lines(spark, data_dir)
    design = _design_on_all_rows(df)
    frame = persist_reliably(design.select(df, loss().cast("double").alias(LABEL)))
    res = K.logit_inference(frame, design.terms, LABEL)
    rows = [r for r in res["rows"] if r["term"] != "const"]
    rows.sort(key=lambda r: (-abs(r["coef"]), r["term"]))
    out = [(r["term"], r["coef"], r["std_err"], r["odds_ratio"], r["ci_low"], r["ci_high"], r["p_value"], i + 1,
            res["log_likelihood"], res["null_log_likelihood"], res["mcfadden_r2"], res["lr_p"])
           for i, r in enumerate(rows)]
    return result_frame(spark, out, "term string, coef double, std_err double, odds_ratio double, ci_low double, "
                                    "ci_high double, p_value double, rank int, log_likelihood double, "
                                    "null_log_likelihood double, mcfadden_r2 double, lr_p double")


class LossStudy:
    """The split, the training-fitted design and the training frame, shared by the loss models.

    ``lines`` may replace the order lines of ``data_dir`` by the same lines with more columns;
    those named in ``carried`` stay with each row and are never features.
    """

    def __init__(self, spark: SparkSession, data_dir: str, lines: DataFrame | None = None, carried: Sequence[str] = ()):
        self.spark = spark
        df = order_lines(spark, data_dir) if lines is None else lines
        split = stratified_split(df, loss(), [KEY], SEED, TEST_SHARE)
        self.design = order_time_design(df, "loss")
        raw_frame = persist_reliably(self.design.select(split, *carried, KEY, "split", loss().alias(LABEL)))
        train = raw_frame.where(F.col("split") == "train")
        self.design.scale = fit_scaler(train, {t: F.col(f"`{t}`") for t in SCALED})
        scaled = [self.design.scale_column(t) if t in SCALED else F.col(f"`{t}`") for t in self.design.terms]
        self.frame = raw_frame.select(*carried, KEY, "split", LABEL, *scaled)
        self.train = self.frame.where(F.col("split") == "train")
        self.test = self.frame.where(F.col("split") == "test")
        self.terms = self.design.terms

    def weighted(self, rows: DataFrame) -> DataFrame:
        return with_weights(rows, F.col(LABEL), balanced_weights(rows, F.col(LABEL)), "_w")

    def _as_fit(self, res: K.NewtonResult) -> K.LogisticFit:
        return K.LogisticFit(list(self.terms), [float(v) for v in res.coef[1:]], float(res.coef[0]))

    def fit(self, rows: DataFrame, weighted: bool = False, near: K.LogisticFit | None = None) -> K.LogisticFit:
        if weighted:
            return K.fit_logistic(self.weighted(rows), self.terms, LABEL, weight_col="_w", near=near)
        return K.fit_logistic(rows, self.terms, LABEL, near=near)

    def plain_and_weighted(self) -> tuple[K.LogisticFit, K.LogisticFit]:
        """The unweighted and the balanced-weight fits on the training rows, in shared passes."""
        w = {r["class_value"]: r["weight"] for r in balanced_weights(self.train, F.col(LABEL)).collect()}
        balanced = F.when(F.col(LABEL) == 1, F.lit(w.get(1, 0.0))).otherwise(F.lit(w.get(0, 0.0)))
        plain, weighted = K.newton_logistic_batch(self.train, self.terms, LABEL, [F.lit(1.0), balanced], c=1.0)
        return self._as_fit(plain), self._as_fit(weighted)

    def out_of_fold(self, k: int = 5, near: K.LogisticFit | None = None) -> DataFrame:
        """Weighted-fit probability of every training row from the fold model that did not see it.

        The k fold models are fitted together: model f gives the rows of fold f weight 0 and
        the others the balanced class weight of the rows outside fold f.  The steps of all begin at ``near``.
        """
        folded = persist_reliably(stratified_folds(self.train, F.col(LABEL), [KEY], SEED, k))
        counts = {(r["fold"], r[LABEL]): r["n"]
                  for r in folded.groupBy("fold", LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
        weights = []
        for f in range(k):
            n1 = sum(v for (g, y), v in counts.items() if g != f and y == 1)
            n0 = sum(v for (g, y), v in counts.items() if g != f and y != 1)
            w1 = (n0 + n1) / (2.0 * n1) if n1 else 0.0
            w0 = (n0 + n1) / (2.0 * n0) if n0 else 0.0
            weights.append(F.when(F.col("fold") == f, F.lit(0.0))
                           .otherwise(F.when(F.col(LABEL) == 1, F.lit(w1)).otherwise(F.lit(w0))))
        fits = [self._as_fit(r) for r in K.newton_logistic_batch(folded, self.terms, LABEL, weights, c=1.0, near=near)]
        parts = []
        for f, fit in enumerate(fits):
            parts.append(folded.where(F.col("fold") == f).select(
                KEY, "fold", LABEL, fit.probability().alias("oof_probability")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold loss probabilities of the training rows (five stratified folds)."""
    return LossStudy(spark, data_dir).out_of_fold()


def _thresholds(study: LossStudy, near: K.LogisticFit | None = None) -> list[tuple]:
    oof = persist_reliably(study.out_of_fold(near=near))
    return K.choose_thresholds(oof, LABEL, "oof_probability", 0.5)


def choose_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1-maximising and recall-at-least-0.5 thresholds from out-of-fold scores."""
    return result_frame(spark, _thresholds(LossStudy(spark, data_dir)),
                        "rule string, threshold double, precision double, recall double, f1 double, "
                        "flagged_share double")


def _baseline_row(test: DataFrame) -> tuple:
    cm = K.threshold_metrics(test.withColumn("_p", F.lit(0.0)), LABEL, "_p", 0.5).first()
    n_test = cm["tn"] + cm["fp"] + cm["fn"] + cm["tp"]
    pos = cm["fn"] + cm["tp"]
    return ("always_profit", None, "test", cm["accuracy"], 0.0, 0.0, 0.0, 0.5, pos / n_test if n_test else None,
            cm["tn"], cm["fp"], cm["fn"], cm["tp"])


def _metrics_rows(test: DataFrame, fit: K.LogisticFit, thresholds: dict[str, float]) -> list[tuple]:
    """One row for each named threshold of a model."""
    found = K.binary_summaries(test.select(LABEL, fit.probability().alias("_p")), LABEL, "_p", list(thresholds.values()))
    return [(name, float(t), "test", *[m[c] for c in ("accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc", "tn",
                                                      "fp", "fn", "tp")]) for (name, t), m in zip(thresholds.items(), found)]


def constant_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of always predicting 'no loss' on the stratified test set."""
    df = order_lines(spark, data_dir).select(KEY, loss().alias(LABEL))
    test = stratified_split(df, F.col(LABEL), [KEY], SEED, TEST_SHARE).where(F.col("split") == "test")
    r = _baseline_row(test)
    return result_frame(spark, [(r[9], r[10], r[11], r[12], r[3], r[4], r[5], r[6], r[7], r[8])],
                        "tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, precision double, "
                        "recall double, f1 double, roc_auc double, pr_auc double")


def _compare(study: LossStudy) -> tuple[list[tuple], K.LogisticFit, list[tuple]]:
    test = study.test
    plain, weighted = study.plain_and_weighted()
    # Balanced by weights, by copies or by synthetic rows, the models differ little.
    over = oversample(study.train, F.col(LABEL), [KEY], SEED)
    over_fit = study.fit(persist_reliably(over), near=weighted)
    synth = smote_op(study.train, study.terms, LABEL, [KEY], SEED, 5)
    smote_fit = study.fit(persist_reliably(synth), near=weighted)
    chosen = _thresholds(study, near=weighted)
    tuned = {TUNED_NAMES[rule]: threshold for rule, threshold, *_ in chosen}
    at_half, *at_tuned = _metrics_rows(test, weighted, {"weighted": 0.5, **tuned})
    rows = [_baseline_row(test), *_metrics_rows(test, plain, {"plain": 0.5}), at_half,
            *_metrics_rows(test, over_fit, {"oversampled": 0.5}), *_metrics_rows(test, smote_fit, {"smote": 0.5}), *at_tuned]
    return rows, weighted, chosen


def loss_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row comparison of loss classifiers under class imbalance; also writes per-row scores."""
    study = LossStudy(spark, data_dir)
    rows, weighted, chosen = _compare(study)
    table = result_frame(spark, rows, METRIC_SCHEMA)
    out = new_work_dir(spark, "loss_classifier_comparison")
    table.write.parquet(os.path.join(out, "comparison"))
    _predictions(study, weighted, chosen).write.parquet(os.path.join(out, "predictions"))
    return spark.read.parquet(os.path.join(out, "comparison"))


def _predictions(study: LossStudy, fit: K.LogisticFit, chosen: list[tuple]) -> DataFrame:
    thr = {rule: t for rule, t, *_ in chosen}
    p = fit.probability()
    return study.frame.select(
        KEY, "split", F.col(LABEL).alias("loss_actual"), p.alias("loss_prob"),
        (p >= F.lit(thr["f1_max"])).cast("bigint").alias("loss_pred_f1max"),
        (p >= F.lit(thr["recall_50"])).cast("bigint").alias("loss_pred_recall50"))


def loss_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line scored by the balanced-weight model with both tuned thresholds; written for the dashboard."""
    study = LossStudy(spark, data_dir)
    weighted = study.fit(study.train, weighted=True)
    preds = _predictions(study, weighted, _thresholds(study, near=weighted))
    path = os.path.join(new_work_dir(spark, "loss_predictions"), "predictions")
    preds.write.parquet(path)
    return spark.read.parquet(path)


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the loss split plus synthetic loss rows from five nearest minority neighbours."""
    study = LossStudy(spark, data_dir)
    return smote_op(study.train, study.terms, LABEL, [KEY], SEED, 5)
