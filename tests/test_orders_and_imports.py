"""Order-level jobs, residual tables, indicator groups, imported exports and maintained results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException
import pyspark.sql.functions as F

from cargoscope.operators.common import CheckFailed
from cargoscope.plans import jobs, orders, profit
from cargoscope.plans.cleaning import indicator_summary
from cargoscope.sources.csv import import_export
from cargoscope.streaming.aggregates import latest
from tests.oracle import duckdb_result

LINE_SCHEMA = ("order_item_id long, order_id long, customer_id long, order_date_text string, shipping_mode string, "
               "market string, order_region string, customer_segment string, late_delivery_risk long, "
               "order_item_quantity long, sales double, benefit_per_order double")


def _line(key, order, mode="First Class", late=1, profit_=1.0):
    return (key, order, 7, "1/5/2016 9:03", mode, "Europe", "Western Europe", "Consumer", late, 2, 10.0, profit_)


def test_contradictory_orders_go_to_quarantine(spark):
    lines = [_line(1, 1), _line(1, 1), _line(2, 1, profit_=-3.0),          # an order with a repeated line
             _line(3, 2), _line(4, 2, mode="first class"),                  # two modes in one order
             _line(5, 3, profit_=0.1), _line(6, 3, profit_=0.2), _line(7, 3, profit_=-0.3)]
    table, quarantine = orders.split_orders(spark.createDataFrame(lines, LINE_SCHEMA))
    got = {r["order_id"]: (r["lines"], r["quantity"], r["late"], r["loss"]) for r in table.collect()}
    assert got == {1: (2, 4, 1, 1), 3: (3, 6, 1, 0)}
    assert sorted(r["order_item_id"] for r in quarantine.collect()) == [3, 4]


def test_order_tests_equal_a_plain_chi_square(spark, sf001):
    got = {r["table_name"]: r for r in orders.order_level_tests(spark, sf001).collect()}
    table = duckdb_result(sf001, orders.ORDER_TABLE_SQL)
    for name, row, col in orders.ORDER_TESTS:
        seen = table.groupby([row, col]).size().unstack(fill_value=0).to_numpy(dtype=float)
        expected = np.outer(seen.sum(axis=1), seen.sum(axis=0)) / seen.sum()
        assert got[name]["n"] == len(table)
        assert got[name]["chi_square"] == pytest.approx(((seen - expected) ** 2 / expected).sum())


def test_residuals_cancel_and_do_not_follow_the_fit(spark, sf001):
    points = profit.residual_points(spark, sf001)
    sums = points.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.sum("residual").alias("total"),
                                       F.covar_pop("residual", "fitted").alias("shared"),
                                       F.sum(F.abs("residual")).alias("size")).collect()
    assert {r["model"] for r in sums} == {"raw", "signed_log"}
    for r in sums:
        assert r["n"] * 2 == points.count()
        assert abs(r["total"]) < 1e-7 * r["size"] and abs(r["shared"]) < 1e-6 * r["size"]


def test_indicators_belong_to_the_longest_prefix(spark):
    df = spark.createDataFrame([(1, 0, 1, "x"), (0, 1, 1, "x"), (1, 1, 1, "x"), (None, 1, 1, "x")],
                               "mode_a long, mode_b long, mode_kind_c long, mode_grouped string")
    rows = [tuple(r) for r in indicator_summary(df, ["mode", "mode_kind"]).collect()]
    assert rows == [("mode", 2, 4, 2, "b"), ("mode_kind", 1, 4, 0, "c")]
    with pytest.raises(CheckFailed, match="region"):
        indicator_summary(df, ["mode", "region"])


def test_latin1_export_keeps_text_and_reads_missing_tokens_as_null(spark, tmp_path):
    path = tmp_path / "export.csv"
    body = 'name,n,x\nMálaga,1,0.1\nNA,NULL,NaN\n NA,2,\n"a ""b"", c\nd  e ",3,-1.#IND\n"",-4,1e-3\n'
    path.write_bytes(body.encode("latin-1"))
    schema = spark.createDataFrame([], "name string, n long, x double").schema
    rows = [tuple(r) for r in import_export(spark, str(path), schema).collect()]
    assert rows == [("Málaga", 1, 0.1), (None, None, None), (" NA", 2, None), ('a "b", c\nd  e ', 3, None),
                    (None, -4, 0.001)]
    path.write_bytes(b"name,n,x\na,many,1\n")
    with pytest.raises(Exception, match="n is not bigint: many"):
        import_export(spark, str(path), schema).collect()
    with pytest.raises(AnalysisException):
        import_export(spark, str(tmp_path / "absent.csv"), schema)


def test_readers_get_the_last_complete_version(spark, tmp_path):
    for batch, attempt, value in [(0, "a1", 5), (10, "a1", 7), (10, "a2", 7), (9, "a3", 6)]:
        spark.createDataFrame([(value,)], "lines long").write.parquet(
            str(tmp_path / "result" / f"batch={batch}" / f"attempt={attempt}"))
    assert [tuple(r) for r in latest(spark, str(tmp_path / "result")).collect()] == [(7,)]


def test_assumption_tests_agree_with_the_single_diagnostics(spark, sf001):
    rows = {r["model"]: r for r in profit.profit_assumption_tests(spark, sf001).collect()}
    raw = rows["raw"]
    normal = profit.residual_normality(spark, sf001).first()
    assert raw["jarque_bera"] == pytest.approx(normal["jarque_bera"])
    assert raw["breusch_pagan"] == pytest.approx(profit.breusch_pagan(spark, sf001).first()["statistic"])
    assert raw["durbin_watson"] == pytest.approx(profit.durbin_watson(spark, sf001).first()["dw"])
    assert raw["max_vif"] == rows["signed_log"]["max_vif"] == pytest.approx(profit.vif(spark, sf001).first()["vif"])
