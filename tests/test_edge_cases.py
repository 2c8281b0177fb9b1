"""Ties, constant columns and changed copies: cases with an exact answer."""

from __future__ import annotations

import pytest
import pyspark.sql.functions as F

from cargoscope.operators.classification import choose_thresholds, logit_inference, precision_recall, roc_curve
from cargoscope.operators.describe import contingency, corr_matrix
from cargoscope.operators.regression import inflation_factors
from cargoscope.sources.csv import multiset_mismatch


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, None)], "a double, b double, c double")
    r = {(x.left, x.right): x.r for x in corr_matrix(df, ["a", "b", "c"]).collect()}
    assert r["a", "b"] is None and r["b", "c"] is None and r["a", "c"] == pytest.approx(1)


def test_lowest_of_equal_f1_thresholds(spark):
    # F1 is 2/3 at 0.9 (1 hit of 1 flagged, 2 positives) and at 0.5 (2 hits of 4 flagged).
    scored = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.5), (0, 0.1)], "y int, s double")
    rows = {r[0]: r for r in choose_thresholds(scored, "y", "s")}
    assert rows["f1_max"][1] == 0.5 and rows["f1_max"][4] == pytest.approx(2 / 3)


def test_curves_start_at_the_highest_score(spark):
    scored = spark.range(400).selectExpr("cast(id % 3 = 0 as int) y", "cast(id * 37 % 101 as double) s")
    roc = [r.threshold for r in roc_curve(scored, "y", "s").collect()]
    assert roc[0] is None and roc[1:] == sorted(roc[1:], reverse=True)
    curve = [r.threshold for r in precision_recall(scored, "y", "s").collect()]
    assert curve == sorted(curve, reverse=True)


@pytest.mark.parametrize("back,unmatched", [
    ([(1, 1.0), (1, 1.0)], 0), ([(1, 1.0 + 1e-9), (1, 1.0)], 0), ([(1, 1.0 + 1e-9), (2, 1.0)], 2),
    ([(1, 1.0)], 1), ([(1, 1.0), (1, 1.1)], 2), ([(1, 1.0), (1, 1.0), (1, None)], 1)])
def test_each_row_has_one_partner(spark, back, unmatched):
    schema = "k int, v double"
    assert multiset_mismatch(spark.createDataFrame([(1, 1.0), (1, 1.0)], schema), spark.createDataFrame(back, schema)) == unmatched


def test_contingency_fills_absent_cells(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None)], "r string, c int")
    got = {tuple(x) for x in contingency(df, F.col("r"), F.col("c")).collect()}
    assert got == {("a", 1, 2), ("a", None, 0), ("b", 1, 0), ("b", None, 1)}


def test_only_collinear_terms_have_no_inflation_factor(spark):
    df = spark.range(60).selectExpr("1d const", "cast(id % 7 as double) a", "2 * (id % 7) + 1d b",
                                    "cast(id * id % 11 as double) c", "3d fixed")
    vif = dict(inflation_factors(df, ["const", "a", "b", "c", "fixed"]))
    x = df.toPandas()
    assert vif["a"] is None and vif["b"] is None and vif["fixed"] is None
    assert vif["c"] == pytest.approx(1 / (1 - x.a.corr(x.c) ** 2))


@pytest.mark.parametrize("terms,label,message", [
    (["a", "b"], "noise", "collinear"), (["a"], "apart", "separated"), (["level"], "partly", "separated")])
def test_no_estimate_for_degenerate_classes(spark, terms, label, message):
    df = spark.range(0, 200, 1, 1).selectExpr(
        "cast(id as double) a", "2d * id b", "cast(id % 5 = 0 as double) level", "cast(id * 7 % 3 = 0 as int) noise",
        "cast(id >= 100 as int) apart", "cast(id % 5 = 0 or id % 2 = 0 as int) partly")
    with pytest.raises(ArithmeticError, match=message):
        logit_inference(df, terms, label)
