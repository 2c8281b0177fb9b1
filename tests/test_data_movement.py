"""Whole rows stay where they are: only what a step needs is shuffled, and files stay of bounded size."""

from __future__ import annotations

import pytest
import pyspark.sql.functions as F

from cargoscope.operators.design import stratified_split
from cargoscope.operators.pairing import differing_rows
from cargoscope.operators.profiling import duplicate_rows
from cargoscope.session import persist_reliably
from cargoscope.sources.csv import multiset_mismatch, sink_csv
from cargoscope.sources.tables import keyed_order_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_keys_do_not_shuffle_the_export(spark, sf0001):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as for a table too large to send to every task
    try:
        plan = _plan(keyed_order_lines(spark, sf0001))
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_repeated_rows_are_found_by_fingerprint(spark):
    rows = [(1, None, "a", 0.0), (1, None, "a", -0.0), (1, "a", None, 0.0), (2, "", "a", float("nan")), (2, "", "a", float("nan"))]
    found = duplicate_rows(spark.createDataFrame(rows, "k int, a string, b string, c double"), "k")
    assert tuple(found.first()) == (5, 3, 2, 2, 3)
    shuffles = [line for line in _plan(found).splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("b#" in line or "c#" in line for line in shuffles)


def test_nulls_in_other_columns_are_a_mismatch(spark):
    schema = "a string, b string"
    assert multiset_mismatch(spark.createDataFrame([(None, "x")], schema), spark.createDataFrame([("x", None)], schema)) == 2


@pytest.mark.parametrize("rows,files", [(10, 1), (600_000, 3)])
def test_csv_files_are_of_bounded_length(spark, tmp_path, rows, files):
    sink_csv(spark.range(0, rows, 1, 1).selectExpr("id", "'' AS text"), str(tmp_path / "export"))
    assert len(list((tmp_path / "export").glob("part-*.csv"))) == files


def test_a_split_moves_no_rows(spark):
    lines = spark.range(1000).selectExpr("id", "id % 3 = 0 AS loss")
    split = stratified_split(lines, F.col("loss"), ["id"], 42)
    assert "Exchange" not in _plan(split)
    assert {(r.loss, r.n) for r in split.where("split = 'test'").groupBy("loss").agg(F.count("*").alias("n")).collect()} == {
        (False, 133), (True, 67)}


def test_a_split_may_part_copies_of_a_line(spark):
    copies = spark.range(100).selectExpr("7L AS id", "1 AS loss")
    split = stratified_split(copies, F.col("loss"), ["id"], 42)
    assert split.where("split = 'test'").count() == 20 and split.count() == 100


def test_rows_kept_for_model_fits_take_little_room(spark):
    flags = spark.range(50_000).selectExpr(*[f"double(id % 50 = {i}) AS flag{i}" for i in range(40)])
    kept = persist_reliably(flags)
    assert kept.selectExpr("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0] < 1_000_000


def test_only_blocks_that_differ_are_paired(spark):
    rows = spark.range(20_000).selectExpr("id AS row_key", "if(id % 7 = 0, NULL, id * 2) AS value")
    changed = rows.withColumn("value", F.expr("if(row_key = 5000, -1, value)"))
    value = [F.col("value")]
    assert [side.count() for side in differing_rows(rows, rows, "row_key", value, value)] == [0, 0]
    assert [side.count() for side in differing_rows(rows, changed, "row_key", value, value)] == [4096, 4096]
    assert differing_rows(rows, rows.where("row_key <> 9"), "row_key", value, value)[0].where("row_key = 9").count() == 1
