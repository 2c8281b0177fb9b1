"""The cleaned table: planted faults are found, and a saved plan cleans a later export alike.

All planted values are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
import pyspark.sql.functions as F

from cargoscope.operators.common import CheckFailed
from cargoscope.plans import cleaning, cleaning_plan, validation
from cargoscope.plans.policy import DROP_POLICY
from cargoscope.session import new_work_dir
from cargoscope.sources.tables import keyed_order_lines

DROPPED = {*DROP_POLICY, "sales_per_customer", "product_price"}


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return keyed_order_lines(spark, os.path.join(data_root, "odd")).cache()


@pytest.fixture(scope="module")
def cleaned(raw):
    return cleaning.clean(raw)[0].cache()


def failed(checks):
    return {c[0] for c in checks if not c[3]}


def test_sound_table_passes(raw, cleaned):
    assert failed(validation.validation_checks(raw, cleaned, DROPPED)) == set()


@pytest.mark.parametrize("column,value", [
    ("late", "1 - late"), ("loss", "null"), ("order_year", "order_year + 1"), ("order_month", "13"),
    ("order_weekday", "order_weekday + 7"), ("order_weekday_name", "'monday'"), ("sales_log", "sales_log + 1e-7"),
    ("benefit_signed_log", "-benefit_signed_log - 1"), ("category_name_grouped", "' Other'"),
    ("order_state_grouped", "''"), ("order_country_grouped", "null")])
def test_one_wrong_value_is_found(raw, cleaned, column, value):
    row = cleaned.agg(F.min("row_key")).first()[0]
    broken = cleaned.withColumn(column, F.when(F.col("row_key") == row, F.expr(value)).otherwise(F.col(column)))
    rows = {r[0]: r[1:] for r in validation.derived_columns(raw, broken)}
    lines = cleaned.count()
    assert rows.pop(column) == (lines, 1, False) and set(rows.values()) == {(lines, 0, True)}


def test_missing_column_broken_indicator_and_lost_row(raw, cleaned):
    lines = cleaned.count()
    assert ("late", lines, lines, False) in validation.derived_columns(raw, cleaned.drop("late"))
    indicator = next(c for c in cleaned.columns if c.startswith("shipping_mode_"))
    assert failed(validation.validation_checks(raw, cleaned.withColumn(indicator, F.lit(1)), DROPPED)) == {
        "one_hot:shipping_mode"}
    lost = cleaned.where(F.col("row_key") != cleaned.agg(F.max("row_key")).first()[0])
    assert failed(validation.validation_checks(raw, lost, DROPPED)) == {"row_count_equal", "measures_unchanged"}


def test_column_names(raw, cleaned):
    def found(columns):
        return {r[:3] for r in validation.column_names(raw.columns, columns, DROPPED) if not r[3]}
    assert found(cleaned.columns) == set()
    assert found([*cleaned.columns, "Shipping_Date_2"]) == {("pattern", "shipping date", 1)}
    assert found([*cleaned.columns, "LATE", "order_id"]) == {("unique", "all", 1), ("absent", "order_id", 1)}


def test_saved_plan_gives_what_cleaning_gives(spark, raw, cleaned):
    path = os.path.join(new_work_dir(spark, "plan-test"), "plan")
    cleaning_plan.fit_cleaning(raw, ("row_key",)).save(spark, path)
    again = cleaning_plan.apply_plan(raw, cleaning_plan.load_plan(spark, path), ("row_key",))
    assert again.columns == cleaned.columns and again.exceptAll(cleaned).isEmpty() and cleaned.exceptAll(again).isEmpty()


def test_later_export_with_new_labels(spark, raw):
    is_later = F.col("order_item_id") % 10 == 0
    later = raw.where(is_later).withColumns({"market": F.lit("Moon"), "order_state": F.lit("Crater"),
                                             "customer_zipcode": F.lit(None).cast("double")})
    earlier = raw.where(~is_later)
    table, labels = cleaning.clean_later(earlier, later, new_work_dir(spark, "later-test"))
    assert set(table.columns) <= set(labels.columns)  # a later line and its new labels need no join
    assert table.columns == cleaning.clean(earlier)[0].columns
    assert {r[0] for r in labels.select("new_labels").distinct().collect()} <= set(range(2, 9))
    assert labels.count() == table.count() == later.count()
    row = table.select("customer_zipcode", "order_state_grouped", *[c for c in table.columns if c.startswith("market_")])
    assert [tuple(r) for r in row.distinct().collect()] == [("Unknown", "Other", *[0] * (len(row.columns) - 2))]


@pytest.mark.parametrize("column,value,message", [
    ("customer_zipcode", 1.5, "fraction"), ("order_date_text", "soon", "order_date_text"), ("sales", -3.0, "negative"),
    ("late_delivery_risk", 2, "not 0 or 1"), ("benefit_per_order", None, "missing")])
def test_unfit_rows_fail_the_write(spark, raw, column, value, message):
    plan = cleaning_plan.fit_cleaning(raw, ("row_key",))
    kind = dict(raw.dtypes)[column]
    unfit = raw.withColumn(column, F.when(F.col("order_item_id") == 3, F.lit(value).cast(kind)).otherwise(F.col(column)))
    with pytest.raises(CheckFailed, match=message):
        cleaning_plan.write_cleaned(unfit, plan, os.path.join(new_work_dir(spark, "unfit-test"), "table"))
