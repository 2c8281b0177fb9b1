"""The omnibus normality test and the density curves against published figures and exact sums."""

from __future__ import annotations

import os

import numpy as np
import pytest
import pyspark.sql.functions as F

from cargoscope.functions.distributions import omnibus_z
from cargoscope.operators.describe import violins
from cargoscope.operators.regression import omnibus_normality
from cargoscope.plans import profit
from cargoscope.sources.tables import order_lines
from tests.brute import design, load


def test_omnibus_known_case():
    skew_z, kurtosis_z = omnibus_z(144415, -5.62977437, 87.76730931)
    assert skew_z == pytest.approx(-333.0785, abs=1e-3) and kurtosis_z == pytest.approx(233.8855, abs=1e-3)
    assert skew_z ** 2 + kurtosis_z ** 2 == pytest.approx(165643.726, abs=1e-2)


def test_omnibus_of_normal_values_is_small_and_ignores_scale(spark):
    values = np.random.default_rng(5).normal(size=5000)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    one, scaled, flat = omnibus_normality(df, [F.col("v"), F.col("v") * 1e6, F.lit(2.0)])
    assert one == pytest.approx(scaled, rel=1e-6) and one[3] < 14 and flat[1:] == (None,) * 4
    assert omnibus_normality(df.limit(5), [F.col("v")]) == [(5, None, None, None, None)]


def test_omnibus_of_both_profit_fits(spark, data_root):
    raw = load(os.path.join(data_root, "sf0.01"))
    x, _ = design(raw)
    y = raw["benefit_per_order"].to_numpy(float)
    rows = {r.model: r for r in profit.omnibus_normality(spark, os.path.join(data_root, "sf0.01")).collect()}
    for model, target in (("raw", y), ("signed_log", np.sign(y) * np.log1p(np.abs(y)))):
        e = target - x @ np.linalg.lstsq(x, target, rcond=None)[0]
        e -= e.mean()
        m2 = (e ** 2).mean()
        z = omnibus_z(len(e), (e ** 3).mean() / m2 ** 1.5, (e ** 4).mean() / m2 ** 2 - 3)
        assert (rows[model].skew_z, rows[model].kurtosis_z) == pytest.approx(z, rel=1e-6)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_violins_against_exact_sums(spark, data_root, folder):
    lines = order_lines(spark, os.path.join(data_root, folder))
    values = lines.select("market", "benefit_per_order").toPandas()
    got = violins(lines, "benefit_per_order", ["market"]).toPandas()
    assert set(got.label) == set(values.market) and len(got) == 100 * values.market.nunique()
    for label, curve in got.sort_values("point").groupby("label"):
        v = values.benefit_per_order[values.market == label].to_numpy()
        h = v.std(ddof=1) * len(v) ** -0.2
        x = np.linspace(v.min(), v.max(), 100)
        exact = np.exp(-0.5 * ((x[:, None] - v) / h) ** 2).sum(axis=1) / (len(v) * h * np.sqrt(2 * np.pi))
        assert np.allclose(curve.x, x) and np.allclose(curve.bandwidth, h)
        assert np.abs(curve.density - exact).max() <= 0.002 * exact.max()


def test_violins_leave_out_labels_without_variance(spark):
    rows = [("one", 1.0), ("flat", 2.0), ("flat", 2.0), ("two", 0.0), ("two", 1.0), (None, 5.0), ("two", None)]
    got = violins(spark.createDataFrame(rows, "g string, v double"), "v", ["g"], points=3).orderBy("point").collect()
    assert [(r.label, r.point, r.x) for r in got] == [("two", 0, 0.0), ("two", 1, 0.5), ("two", 2, 1.0)]
