"""Published statistics reproduced from saved counts and moments, without any dataset."""

from __future__ import annotations

import math

import pytest

from cargoscope.functions.distributions import chi2_sf, f_sf, normal_quantile, t_quantile, t_two_sided
from cargoscope.operators.hypothesis import (
    anova_from_moments, chi_square_from_cells, cramers_v_label, pearson_flag_table, welch_from_moments)


def _cells(rows):
    return [(label, flag, n) for label, counts in rows for flag, n in enumerate(counts)]


def test_mode_by_late_golden():
    t = chi_square_from_cells(_cells([("First Class", (1301, 26513)), ("Same Day", (5283, 4454)),
                                      ("Second Class", (8229, 26987)), ("Standard Class", (66729, 41023))]))
    assert t["df"] == 3
    assert t["chi_square"] == pytest.approx(37716.0425, abs=1e-3)
    assert t["cramers_v"] == pytest.approx(0.457090, abs=1e-6)
    assert t["min_expected"] == pytest.approx(4398.29, abs=0.01)
    assert t["p_value"] < 1e-300


def test_market_by_late_golden():
    t = chi_square_from_cells(_cells([("a", (5274, 6340)), ("b", (22509, 27743)), ("c", (23550, 28044)),
                                      ("d", (18548, 22712)), ("e", (11661, 14138))]))
    assert t["chi_square"] == pytest.approx(8.6507, abs=1e-4)
    assert t["cramers_v"] == pytest.approx(0.006923, abs=1e-6)
    assert t["p_value"] == pytest.approx(0.070448, abs=1e-6)


def test_segment_by_loss_golden():
    t = chi_square_from_cells(_cells([("a", (76108, 17396)), ("b", (44475, 10314)), ("c", (26152, 6074))]))
    assert t["chi_square"] == pytest.approx(1.5607, abs=1e-4)
    assert t["cramers_v"] == pytest.approx(0.002940, abs=1e-6)
    assert t["p_value"] == pytest.approx(0.458255, abs=1e-6)


def test_flag_table_matches_general_chi_square():
    counts = [("x", 100, 30), ("y", 80, 50), ("z", 40, 5)]
    chi2, dfree, v = pearson_flag_table(counts)
    g = chi_square_from_cells([(lbl, f, n - k if f == 0 else k) for lbl, n, k in counts for f in (0, 1)])
    assert chi2 == pytest.approx(g["chi_square"]) and dfree == 2 and v == pytest.approx(g["cramers_v"])


def test_yates_only_for_one_degree_of_freedom():
    two_by_two = [("a", 0, 10), ("a", 1, 20), ("b", 0, 30), ("b", 1, 15)]
    t = chi_square_from_cells(two_by_two)
    n, rows, cols = 75, {"a": 30, "b": 45}, {0: 40, 1: 35}
    expected = sum(max(0.0, abs(c - rows[r] * cols[f] / n) - 0.5) ** 2 / (rows[r] * cols[f] / n)
                   for r, f, c in two_by_two)
    assert t["df"] == 1 and t["chi_square"] == pytest.approx(expected)


def test_anova_profit_by_market_golden():
    groups = [(11614, 21.704079565390995, 97.16274087762457 ** 2), (50252, 23.271570504614882, 116.90147408366772 ** 2),
              (51594, 21.772330338635154, 96.88520362706991 ** 2), (41260, 20.788983061248157, 104.67516688973993 ** 2),
              (25799, 21.87347495567107, 95.63029362052168 ** 2)]
    r = anova_from_moments(groups)
    assert (r["df1"], r["df2"]) == (4, 180514)
    assert r["f"] == pytest.approx(3.3412, abs=1e-4)
    assert r["eta_squared"] == pytest.approx(0.000074, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.009626, abs=1e-6)


def test_kruskal_tail_golden():
    h, k, n = 85.339, 5, 180519
    assert chi2_sf(h, k - 1) == pytest.approx(1.285e-17, rel=1e-3)
    assert (h - k + 1) / (n - k) == pytest.approx(0.000451, abs=1e-6)


def test_welch_profit_by_late_golden():
    r = welch_from_moments(98977, 21.6217, 11123.4471, 81542, 22.4038, 10642.6568)
    assert r["t"] == pytest.approx(-1.5869, abs=2e-4)
    assert r["df"] == pytest.approx(175327.64, abs=1.0)
    assert r["p_value"] == pytest.approx(0.112539, abs=5e-5)


def test_adjusted_r2_golden():
    r2, n, p = 0.01649407975573758, 144415, 28
    assert 1 - (1 - r2) * (n - 1) / (n - p) == pytest.approx(0.0163101667, abs=1e-9)


def test_jarque_bera_golden():
    n, s, k = 144415, -5.6297743696584925, 87.76730930481776
    assert n / 6 * (s * s + k * k / 4) == pytest.approx(47114659.763, rel=1e-9)


def test_distribution_tails():
    assert f_sf(3.3412, 4, 180514) == pytest.approx(0.009626, abs=1e-6)
    assert t_two_sided(2.228138851986274, 10) == pytest.approx(0.05, abs=1e-9)
    assert t_quantile(0.975, 10) == pytest.approx(2.228138851986274, abs=1e-9)
    assert normal_quantile(0.975) == pytest.approx(1.959963984540054, abs=1e-12)
    assert chi2_sf(2.0, 2) == pytest.approx(math.exp(-1.0), rel=1e-12)
    assert chi2_sf(0.0, 3) == 1.0


def test_effect_labels():
    assert cramers_v_label(0.457090, 1) == "medium"
    assert cramers_v_label(0.006923, 1) == "negligible"
    assert cramers_v_label(0.2, 4) == "medium"
