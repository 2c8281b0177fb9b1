"""Order-line aggregates kept current as export files arrive.

A file-source stream reads new order-line files; a stateful aggregate keeps
additive sums and counts per key (month, shipping mode, or one global row), so
rates are derived when the result is read and late or repeated lines simply add
to their own key.  No watermark is set: a line is never dropped for arriving
late, and the state holds one row per key, which grows with the number of
months or modes, not with the number of lines.

Each micro-batch writes the complete aggregate as a new version of the result table,
and readers take the last complete version, so the table is never missing and a batch
replayed after a failure only adds an equal version: with the checkpoint this gives
exactly-once results.  A stopped query resumes from its checkpoint and skips files it
has already committed.  Versions are small (one row per key); old ones may be deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
import pyspark.sql.functions as F

from cargoscope.functions.columns import month_label, parse_order_time
from cargoscope.operators.hypothesis import pearson_flag_table

# Most partitions of the state.  It has one small row per key, and every batch saves each partition.
STATE_PARTITIONS = 8
LATE = "late_delivery_risk"
PROFIT = "benefit_per_order"


def order_line_stream(spark: SparkSession, source_dir: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of order lines from Parquet files arriving in ``source_dir`` (oldest first)."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _sums(df: DataFrame, *keys) -> DataFrame:
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col(LATE).cast("bigint")).alias("late_lines"),
        F.sum((F.col(PROFIT) < 0).cast("bigint")).alias("loss_lines"),
        F.sum("sales").alias("total_sales"), F.sum(PROFIT).alias("total_profit"),
        F.sum("order_item_discount_rate").alias("sum_discount_rate"))


def monthly_sums(stream: DataFrame) -> DataFrame:
    """Running sums per 'yyyy-MM' month of the order date."""
    return _sums(stream.withColumn("month", month_label(parse_order_time(F.col("order_date_text")))), "month")


def kpi_sums(stream: DataFrame) -> DataFrame:
    """Running sums over all lines (one row)."""
    return _sums(stream)


def mode_sums(stream: DataFrame) -> DataFrame:
    """Running sums per shipping mode."""
    return _sums(stream, "shipping_mode")


def run_available(agg: DataFrame, result_path: str, checkpoint_path: str, query_name: str | None = None) -> None:
    """Process every file available now into the result table, then stop.

    Progress is kept in ``checkpoint_path``; calling again later processes only the
    files that arrived since.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        version = os.path.join(result_path, f"batch={batch_id}", f"attempt=a{uuid.uuid4().hex}")
        # An exchange, not coalesce(1), which would have one task keep the state of every key.
        batch.repartition(1).write.parquet(version)

    writer = (agg.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_path).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    # A query takes its settings when it starts; one that resumes keeps the partitions of its checkpoint.
    conf, name = agg.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(name)
    conf.set(name, str(min(int(usual), STATE_PARTITIONS)))
    try:
        q = writer.start()
    finally:
        conf.set(name, usual)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def latest(spark: SparkSession, result_path: str) -> DataFrame:
    """The last complete version of a maintained result table."""
    versions = spark.read.parquet(result_path)
    last = versions.agg(F.max(F.struct("batch", "attempt")).alias("v")).select("v.*").first()
    return versions.where((F.col("batch") == last["batch"]) & (F.col("attempt") == last["attempt"])).drop(
        "batch", "attempt")


def monthly_trend_view(spark: SparkSession, result_path: str) -> DataFrame:
    """Monthly lines, late rate and loss rate from the maintained sums."""
    s = latest(spark, result_path)
    return s.select("month", F.col("lines").cast("bigint").alias("lines"),
                    (F.col("late_lines") / F.col("lines")).alias("late_rate"),
                    (F.col("loss_lines") / F.col("lines")).alias("loss_rate"))


def kpi_view(spark: SparkSession, result_path: str) -> DataFrame:
    """Headline figures from the maintained sums."""
    s = latest(spark, result_path)
    return s.select(F.col("lines").cast("bigint").alias("n_rows"),
                    (F.col("late_lines") / F.col("lines")).alias("late_rate"),
                    (F.col("loss_lines") / F.col("lines")).alias("loss_rate"),
                    F.col("total_sales"), F.col("total_profit"),
                    (F.col("total_profit") / F.col("lines")).alias("mean_profit"),
                    (F.col("sum_discount_rate") / F.col("lines")).alias("mean_discount"))


def mode_late_view(spark: SparkSession, result_path: str) -> DataFrame:
    """Late rate per mode and the mode-by-late chi-square and Cramer's V from the maintained sums."""
    s = latest(spark, result_path).cache()
    counts = [(r["shipping_mode"], r["lines"], r["late_lines"]) for r in s.collect()]
    chi2, dfree, v = pearson_flag_table(counts, yates_when_df1=True)
    test = {"chi_square": chi2, "df": dfree, "cramers_v": v}
    return s.select("shipping_mode", F.col("lines").cast("bigint").alias("lines"),
                    F.col("late_lines").cast("bigint").alias("late_lines"),
                    (F.col("late_lines") / F.col("lines")).alias("late_rate"),
                    F.lit(test["chi_square"]).cast("double").alias("chi_square"),
                    F.lit(test["df"]).cast("bigint").alias("df"),
                    F.lit(test["cramers_v"]).cast("double").alias("cramers_v"))


def maintain(spark: SparkSession, kind: str, source_dir: str, schema: StructType, result_path: str,
             checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring one maintained aggregate up to date with the files in ``source_dir`` and return its view.

    ``kind`` is 'monthly_trend', 'kpis' or 'mode_late_rates'.
    """
    stream = order_line_stream(spark, source_dir, schema, max_files_per_trigger)
    agg = {"monthly_trend": monthly_sums, "kpis": kpi_sums, "mode_late_rates": mode_sums}[kind](stream)
    run_available(agg, result_path, checkpoint_path)
    view = {"monthly_trend": monthly_trend_view, "kpis": kpi_view, "mode_late_rates": mode_late_view}[kind]
    return view(spark, result_path)
