"""Where the state of maintained aggregates is kept."""

from __future__ import annotations

from pyspark import TaskContext
import pyspark.sql.functions as F

from cargoscope.streaming.aggregates import STATE_PARTITIONS, latest, mode_sums, order_line_stream, run_available


def test_state_is_spread_over_tasks(spark, tmp_path):
    incoming, result, state = (str(tmp_path / name) for name in ("incoming", "result", "state"))
    lines = spark.range(200).selectExpr(
        "concat('mode', id % 50) AS shipping_mode", "id % 2 AS late_delivery_risk", "double(id - 100) AS benefit_per_order",
        "double(id) AS sales", "0.1D AS order_item_discount_rate")
    lines.write.parquet(incoming)
    sums = mode_sums(order_line_stream(spark, incoming, lines.schema))
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    run_available(sums.withColumn("task", task("shipping_mode")), result, state)
    rows = latest(spark, result).collect()
    assert sorted((r.shipping_mode, r.lines) for r in rows) == sorted((f"mode{i}", 4) for i in range(50))
    assert len({r.task for r in rows}) > 1


def test_state_of_few_keys_has_few_partitions(spark, tmp_path):
    incoming, result, checkpoint = (str(tmp_path / name) for name in ("incoming", "result", "checkpoint"))
    lines = spark.range(20).selectExpr(
        "concat('mode', id % 4) AS shipping_mode", "id % 2 AS late_delivery_risk", "double(id) AS benefit_per_order",
        "double(id) AS sales", "0.1D AS order_item_discount_rate")
    lines.write.parquet(incoming)
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "20")
    try:
        run_available(mode_sums(order_line_stream(spark, incoming, lines.schema)), result, checkpoint)
        assert spark.conf.get(name) == "20"
    finally:
        spark.conf.set(name, before)
    assert latest(spark, result).count() == 4
    assert len([p for p in (tmp_path / "checkpoint" / "state" / "0").iterdir() if p.name.isdigit()]) == STATE_PARTITIONS
