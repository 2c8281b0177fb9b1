"""The cleaned lines with the predictions of both models, as the table behind the model page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
import pyspark.sql.functions as F

from cargoscope.plans.cleaning import clean_order_lines
from cargoscope.plans.domain import KEY, PROFIT
from cargoscope.plans.late import LateModel
from cargoscope.plans.loss import LossStudy
from cargoscope.session import published
from cargoscope.sources.tables import ROW_KEY, keyed_order_lines

LABELS = ["shipping_mode", "market", "order_region", "customer_segment", "category_name"]


def scored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the late-delivery and loss predictions to the cleaned lines by row key, and write the table.

    Lines exported twice stay apart: the row key goes through cleaning and both models.
    """
    cleaned = clean_order_lines(spark, data_dir).select(
        ROW_KEY, *LABELS, PROFIT, F.col("late").alias("late_actual"), F.col("loss").alias("loss_actual"))
    lines = keyed_order_lines(spark, data_dir)
    late = LateModel(spark, data_dir, lines, [ROW_KEY]).scored.select(
        ROW_KEY, KEY, F.col("split").alias("late_split"), "late_probability")
    study = LossStudy(spark, data_dir, lines, [ROW_KEY])
    loss = study.frame.select(ROW_KEY, F.col("split").alias("loss_split"),
                              study.fit(study.train, weighted=True).probability().alias("loss_probability"))
    table = cleaned.join(late, ROW_KEY).join(loss, ROW_KEY)
    return published(table.select(ROW_KEY, KEY, *LABELS, PROFIT, "late_actual", "late_split", "late_probability",
                                  "loss_actual", "loss_split", "loss_probability"), "scored_lines")
