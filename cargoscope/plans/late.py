"""Late-delivery classifier with leakage guards.

Before any fit the job checks that the model columns have no nulls, that the
target is 0/1 with both classes, that each shipping mode maps only to its
scheduled days, and that no requested feature leaks lateness.  The design holds
z-scored quantity, sales and discount rate and indicators of mode, market,
region, segment, payment type and category group, each leaving out its
commonest level.  Region is nested in market, so the design is collinear; the
L2 penalty makes the fit unique.
"""

from __future__ import annotations

from collections.abc import Sequence
import os

from pyspark.sql import Column, DataFrame, SparkSession
import pyspark.sql.functions as F

from cargoscope.operators import classification as K
from cargoscope.operators import profiling as Q
from cargoscope.operators.cleaning import grouped_expr, top_levels
from cargoscope.operators.common import CheckFailed, result_frame
from cargoscope.operators.design import fit_design, fit_scaler, stratified_split
from cargoscope.plans.domain import KEY, LATE, SEED, TEST_SHARE
from cargoscope.plans.policy import guard_features
from cargoscope.session import new_work_dir, persist_reliably
from cargoscope.sources.tables import order_lines, shipping_modes

NUMERIC = ["order_item_quantity", "sales", "order_item_discount_rate"]
GROUPS = ["shipping_mode", "market", "order_region", "customer_segment", "payment_type"]
RAW_FEATURES = NUMERIC + GROUPS + ["category_name"]
THRESHOLD = 0.5


def late_terms(categories: list[str]) -> tuple[dict[str, Column], dict[str, Column]]:
    """What the numeric terms and the groups of the late-delivery design are computed from."""
    return ({c: F.col(c) for c in NUMERIC},
            {g: F.col(g) for g in GROUPS} | {"category_group": grouped_expr("category_name", categories)})


class LateModel:
    """Guards, split, design, fit and scores of the late-delivery model.

    ``lines`` may replace the order lines of ``data_dir`` by the same lines with more columns;
    those named in ``carried`` stay with each score and are never features.
    """

    def __init__(self, spark: SparkSession, data_dir: str, lines: DataFrame | None = None, carried: Sequence[str] = ()):
        self.spark = spark
        df = order_lines(spark, data_dir) if lines is None else lines
        guard_features("late", RAW_FEATURES)
        Q.require_complete(df, RAW_FEATURES + [LATE])
        Q.require_binary(df, LATE)
        dep = Q.check_dependency(df, shipping_modes(spark, data_dir), "shipping_mode", "days_shipment_scheduled",
                                 "shipping_mode", "scheduled_days")
        failed = dep.where(~F.col("passed")).collect()
        if failed:
            raise CheckFailed(f"shipping modes with unexpected scheduled days: {[r['shipping_mode'] for r in failed]}")
        split = stratified_split(df, F.col(LATE), [KEY], SEED, TEST_SHARE)
        self.design = fit_design(df, *late_terms(top_levels(df, ["category_name"], 10)["category_name"]))
        raw = persist_reliably(self.design.select(split, *carried, KEY, "split", F.col(LATE).cast("bigint").alias("late")))
        train = raw.where(F.col("split") == "train")
        self.design.scale = fit_scaler(train, {c: F.col(c) for c in NUMERIC})
        cols = [self.design.scale_column(t) if t in NUMERIC else F.col(f"`{t}`") for t in self.design.terms]
        self.frame = raw.select(*carried, KEY, "split", "late", *cols)
        self.fit = K.fit_logistic(self.frame.where(F.col("split") == "train"), self.design.terms, "late", c=1.0)
        self.scored = self.frame.select(*carried, KEY, "split", F.col("late").alias("late_actual"),
                                        self.fit.probability().alias("late_probability"))
        self.scored = self.scored.withColumn(
            "late_prediction", (F.col("late_probability") >= THRESHOLD).cast("bigint"))

    def test_scores(self) -> DataFrame:
        return self.scored.where(F.col("split") == "test")

    def odds_ratios(self) -> list[tuple]:
        import math
        rows = sorted(zip(self.fit.terms, self.fit.coef), key=lambda r: (-abs(r[1]), r[0]))
        return [(t, b, math.exp(b), i + 1) for i, (t, b) in enumerate(rows)]

    def metrics(self) -> DataFrame:
        m = K.binary_summary(self.test_scores(), "late_actual", "late_probability", THRESHOLD)
        row = (float(THRESHOLD), *[m[c] for c in ("tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1",
                                                   "roc_auc")])
        return result_frame(self.spark, [row], "threshold double, tn bigint, fp bigint, fn bigint, tp bigint, "
                                               "accuracy double, precision double, recall double, f1 double, "
                                               "roc_auc double")


ODDS_SCHEMA = "feature string, coefficient double, odds_ratio double, rank int"


def late_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the guarded late-delivery model; write metrics, odds ratios and predictions; return predictions."""
    model = LateModel(spark, data_dir)
    out = new_work_dir(spark, "late_model")
    model.metrics().write.parquet(os.path.join(out, "test_metrics"))
    result_frame(spark, model.odds_ratios(), ODDS_SCHEMA).write.parquet(os.path.join(out, "odds_ratios"))
    model.scored.write.parquet(os.path.join(out, "predictions"))
    return spark.read.parquet(os.path.join(out, "predictions"))


def late_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and odds ratios of the penalised late-delivery model, strongest first."""
    return result_frame(spark, LateModel(spark, data_dir).odds_ratios(), ODDS_SCHEMA)


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics of the late model's test scores at threshold 0.5."""
    test = LateModel(spark, data_dir).test_scores()
    return K.threshold_metrics(test, "late_actual", "late_probability", THRESHOLD)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the late model's test scores with trapezoid AUC."""
    return K.roc_curve(LateModel(spark, data_dir).test_scores(), "late_actual", "late_probability")


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve of the late model's test scores with average precision."""
    return K.precision_recall(LateModel(spark, data_dir).test_scores(), "late_actual", "late_probability")
