"""Cleaning operators on small hand-built tables with dirty rows.

All values below are made up for the tests.
"""

from __future__ import annotations

import pytest
import pyspark.sql.functions as F

from cargoscope.operators import cleaning as C
from cargoscope.operators import profiling as Q
from cargoscope.operators.common import CheckFailed
from cargoscope.plans.cleaning import csv_roundtrip
from cargoscope.plans.policy import LeakageError, feature_allowed, guard_features


def test_calendar_parses_unpadded_and_fails_with_count(spark):
    good = spark.createDataFrame([("1/5/2016 9:03",), ("12/31/2017 23:59",)], "t string")
    rows = C.add_calendar(good, "t").orderBy("order_ts").collect()
    assert rows[0]["order_weekday"] == 1 and rows[0]["order_weekday_name"] == "Tuesday"
    assert rows[1]["order_year"] == 2017 and rows[1]["order_month"] == 12
    bad = spark.createDataFrame([("1/5/2016 9:03",), ("2/30/2016 1:00",), (None,), ("soon",), ("1/5/2016 9:03\n",)],
                                "t string")
    with pytest.raises(CheckFailed, match="^4 values"):
        C.add_calendar(bad, "t")


def test_code_to_text(spark):
    df = spark.createDataFrame([(725.0,), (None,), (90210.0,)], "z double")
    assert sorted((r[0] for r in C.code_to_text(df, "z").collect()), key=str) == ["725", "90210", None] or \
        set(r[0] for r in C.code_to_text(df, "z").collect()) == {"725", "90210", None}
    with pytest.raises(CheckFailed):
        C.code_to_text(spark.createDataFrame([(1.5,)], "z double"), "z")


def test_imputation_uses_exact_median_and_unknown(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, None), (10.0, "b"), (20.0, "c"), (None, "d")], "x double, s string")
    imp = C.fit_imputation(df)
    fills = {r[0]: r for r in imp.rows}
    assert fills["x"][2] == pytest.approx(6.0) and fills["s"][3] == "Unknown"
    filled = C.apply_imputation(df, imp)
    C.require_no_nulls(filled)
    assert filled.where(F.col("x") == 6.0).count() == 1


def test_twin_columns_follow_protection_rules(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0, 5.0, None, None), (2.0, 2.0, 2.0 + 1e-12, 6.0, 3.0, 3.0)],
                               "a double, b double, c double, d double, e double, f double")
    pairs = C.find_twin_columns(df, ["a", "b", "c", "d", "e", "f"], protected=["b", "e", "f"])
    got = {(p.earlier, p.later): p.dropped for p in pairs}
    assert got[("a", "b")] == "a"
    # A column that is itself dropped still finds its later copies.
    assert got[("a", "c")] == "c"
    assert ("b", "c") not in got
    assert got[("e", "f")] is None


def test_top_levels_break_ties_by_label_and_flag_real_other(spark):
    labels = ["z"] * 3 + ["y"] * 3 + ["Other"] * 2 + [chr(ord("a") + i) for i in range(9)]
    df = spark.createDataFrame([(v,) for v in labels], "c string")
    table = {r["label"]: r for r in C.top_level_table(df, ["c"], 10).collect()}
    assert table["y"]["rank"] == 1 and table["z"]["rank"] == 2
    assert table["Other"]["rank"] == 3
    assert table["g"]["kept"] and not table["h"]["kept"]
    assert all(r["other_clash"] for r in table.values())


def test_one_hot_rejects_case_clash(spark):
    df = spark.createDataFrame([("A",), ("a",)], "m string")
    with pytest.raises(CheckFailed):
        C.one_hot_plan(df, {"m": F.col("m")})
    ok = spark.createDataFrame([("x ",), ("x",)], "m string")
    plan = C.one_hot_plan(ok, {"m": F.col("m")})
    assert [p[2] for p in plan] == ["m_x", "m_x "]
    wide = C.add_one_hot(ok, {"m": F.col("m")}, plan)
    assert all(r["m_x"] + r["m_x "] == 1 for r in wide.collect())


def test_targets_must_be_binary(spark):
    df = spark.createDataFrame([(1, -2.0), (0, 0.0), (2, 1.0)], "late bigint, profit double")
    with pytest.raises(CheckFailed):
        C.derive_targets(df, "late", "profit")
    ok = C.derive_targets(df.where("late < 2"), "late", "profit").collect()
    assert {(r["late"], r["loss"]) for r in ok} == {(1, 1), (0, 0)}


def test_log_transforms_gate_and_negative_input(spark):
    df = spark.createDataFrame([(float(i), float(i - 3), 1.0 if i < 9 else 50.0) for i in range(10)],
                               "s double, p double, q double")
    out, reports = C.log_transforms(df, [("s", "s_log")], [("p", "p_slog")], [("q", "q_log")])
    added = {r.added_column: r.added for r in reports}
    assert added == {"s_log": True, "p_slog": True, "q_log": True}
    assert "q_log" in out.columns
    with pytest.raises(CheckFailed):
        C.log_transforms(df, [("p", "p_log")], [], [])


def test_padded_labels_and_dependency(spark):
    df = spark.createDataFrame([("Same Day", 0), ("Same Day ", 0), ("First  Class", 1), ("First Class", 2)],
                               "mode string, days bigint")
    padded = {r["label"] for r in Q.padded_labels(df, ["mode"]).collect()}
    assert padded == {"Same Day "}
    expected = spark.createDataFrame([("Same Day", 0), ("First Class", 1), ("Second Class", 2)],
                                     "shipping_mode string, scheduled_days bigint")
    dep = {r["shipping_mode"]: r for r in Q.check_dependency(df, expected, "mode", "days", "shipping_mode",
                                                              "scheduled_days").collect()}
    assert dep["Same Day"]["passed"] and not dep["First Class"]["passed"]
    assert dep["Second Class"]["observed_days"] == [] and not dep["Second Class"]["passed"]


def test_leakage_policy_refuses_forbidden_features():
    assert not feature_allowed("late", "days_shipping_real")
    assert not feature_allowed("loss", "sales") and feature_allowed("late", "sales")
    assert not feature_allowed("profit", "order_id")
    with pytest.raises(LeakageError):
        guard_features("late", ["order_item_quantity", "delivery_status"])


def test_csv_round_trip_keeps_labels(spark):
    # Labels made up to exercise quoting, padding, accents and empty strings.
    rows = [(1, ' padded ', 'say "hi", then', 1.0000001, None), (2, 'Zürich  Süd', '', 2.5e-10, 'x'),
            (2, 'Zürich  Süd', '', 2.5e-10, 'x')]
    df = spark.createDataFrame(rows, "k bigint, a string, b string, v double, n string")
    r = csv_roundtrip(df, "test_csv").first()
    assert r["passed"] and r["rows_read"] == 3 and r["unmatched_rows"] == 0


def test_duplicate_rows_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "k bigint, s string")
    r = Q.duplicate_rows(df, "k").first()
    assert (r["n_rows"], r["distinct_rows"], r["repeated_rows"], r["repeated_item_ids"]) == (3, 2, 1, 1)
