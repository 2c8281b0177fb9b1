"""Late-delivery scores for order lines as they arrive.

The saved model is applied line by line, so a line's score never depends on what arrives with
it.  Scores go to a file sink whose log names the files of each finished batch: with the
checkpoint, a stopped or failed query resumes without losing or repeating lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
import pyspark.sql.functions as F

from cargoscope.plans.domain import KEY
from cargoscope.plans.late import THRESHOLD
from cargoscope.plans.scorers import TrainedModel, load_model
from cargoscope.sources.tables import nan_to_null
from cargoscope.streaming.aggregates import order_line_stream


def late_scores(lines: DataFrame, trained: TrainedModel) -> DataFrame:
    """Probability and prediction of late delivery for every line, repeated lines included."""
    return lines.select(KEY, trained.prediction().alias("late_probability")).withColumn(
        "late_prediction", (F.col("late_probability") >= THRESHOLD).cast("bigint"))


def score_arrivals(spark: SparkSession, source_dir: str, schema: StructType, model_path: str, result_path: str,
                   checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score every line that has arrived in ``source_dir`` since the last call; returns all scores so far."""
    lines = nan_to_null(order_line_stream(spark, source_dir, schema, max_files_per_trigger))
    scores = late_scores(lines, load_model(spark, model_path))
    query = (scores.writeStream.format("parquet").option("path", result_path)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(scores.schema).parquet(result_path)
