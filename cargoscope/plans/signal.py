"""How much signal is there at all? Boosted-tree ceilings on loss and profit prediction.

Trees get every order-time column: ten numbers and nine categorical columns as
zero-based codes in label order (marked nominal, so splits group levels rather
than cut an order).  The split is the stratified loss split.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
import pyspark.sql.functions as F

from cargoscope.functions.columns import weekday_monday0
from cargoscope.operators import classification as K
from cargoscope.operators.common import result_frame
from cargoscope.operators.design import seeded_uniform, stratified_split
from cargoscope.plans.domain import KEY, PROFIT, SEED, TEST_SHARE, loss, order_ts
from cargoscope.plans.preparation import ORDINAL_COLUMNS
from cargoscope.session import persist_reliably
from cargoscope.sources.tables import order_lines

# Share of training rows held out to stop boosting early.
VALIDATION_SHARE = 0.1
NUMERIC = ["order_item_product_price", "order_item_quantity", "order_item_discount_rate", "order_item_discount",
           "sales", "order_item_total", "order_month", "order_year", "order_weekday", "days_shipment_scheduled"]


def probe_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], int]:
    """Split frame with numeric and coded categorical features; returns (frame, features, max bins)."""
    df = order_lines(spark, data_dir)
    ts = order_ts()
    df = df.withColumns({"order_month": F.month(ts), "order_year": F.year(ts), "order_weekday": weekday_monday0(ts)})
    split = stratified_split(df, loss(), [KEY], SEED, TEST_SHARE).withColumn("loss", loss().cast("double"))
    indexer = StringIndexer(inputCols=ORDINAL_COLUMNS, outputCols=[f"{c}_code" for c in ORDINAL_COLUMNS],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    model = indexer.fit(split)
    coded = model.transform(split)
    max_levels = max(len(labels) for labels in model.labelsArray) + 1
    features = NUMERIC + [f"{c}_code" for c in ORDINAL_COLUMNS]
    valid = seeded_uniform(SEED, [F.col(KEY)], "probe-validation") < VALIDATION_SHARE
    frame = coded.select("split", "loss", valid.alias("_valid"), F.col(PROFIT).cast("double").alias("profit"),
                         *[F.col(c).cast("double").alias(c) if c in NUMERIC else F.col(c) for c in features])
    return persist_reliably(frame), features, max(32, max_levels)


def boosted_classifier_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ROC AUC of boosted trees predicting loss from all order-time columns."""
    frame, feats, bins = probe_frame(spark, data_dir)
    train, test = frame.where(F.col("split") == "train"), frame.where(F.col("split") == "test")
    scored = K.gbt_probe(train, test, feats, "loss", True, bins, validation_col="_valid")
    auc = K.roc_auc(scored, "loss", "_score")
    return result_frame(spark, [(auc, test.count())], "test_auc double, n_test bigint")


def boosted_regressor_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test R squared of boosted trees predicting profit from all order-time columns.

    Profit has a long tail, on which trees overshoot.  Their predictions are therefore shrunk
    towards the training mean by the share that the validation rows bear out, down to the mean itself.
    """
    frame, feats, bins = probe_frame(spark, data_dir)
    train, test = frame.where(F.col("split") == "train"), F.col("split") == "test"
    scored = persist_reliably(K.gbt_probe(train, frame.where(test | F.col("_valid")), feats, "profit", False, bins,
                                          validation_col="_valid"))
    mean = train.where(~F.col("_valid")).agg(F.avg("profit")).first()[0]
    away, moved = F.col("profit") - mean, F.col("_score") - mean
    n, centre, together, alone = scored.agg(
        F.count_if(test), F.avg(F.when(test, F.col("profit"))), F.sum(F.when(~test, away * moved)),
        F.sum(F.when(~test, moved * moved))).first()
    borne_out = min(1.0, max(0.0, together / alone)) if alone else 0.0
    ssr, sst = scored.where(test).agg(F.sum(F.pow(away - moved * borne_out, 2)), F.sum(F.pow(F.col("profit") - centre, 2))).first()
    return result_frame(spark, [(1 - ssr / sst if sst else None, n)], "test_r2 double, n_test bigint")
