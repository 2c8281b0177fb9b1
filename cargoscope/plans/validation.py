"""Checks of the cleaned table against its raw export, computed without any code of the cleaner.

Every derived column is worked out again from the raw columns by other means, so a mistake in
the cleaner's formulas cannot pass here too.  Rows pair by ``row_key``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
import pyspark.sql.functions as F

from cargoscope.operators.common import CheckFailed, q, result_frame
from cargoscope.operators.pairing import differing_rows
from cargoscope.plans.cleaning import clean_order_lines, drop_duplicate_columns
from cargoscope.plans.policy import DROP_POLICY, GROUPED_COLUMNS, ONE_HOT_COLUMNS, UNSCALED_MEASURES
from cargoscope.sources.tables import ROW_KEY, keyed_order_lines

_DAY = "make_date(int(split(order_date_text, '[/ ]')[2]), int(split(order_date_text, '[/ ]')[0]), " \
       "int(split(order_date_text, '[/ ]')[1]))"
# The right value of each derived column, in terms of the raw export.  1900 began on a Monday.
EXPECTED = {
    "late": "late_delivery_risk",
    "loss": "if(benefit_per_order < 0, 1, 0)",
    "order_year": f"extract(YEAR FROM {_DAY})",
    "order_month": f"extract(MONTH FROM {_DAY})",
    "order_weekday": f"datediff({_DAY}, DATE '1900-01-01') % 7",
    "order_weekday_name": f"date_format({_DAY}, 'EEEE')",
    "sales_log": "ln(1 + sales)",
    "benefit_signed_log": "if(benefit_per_order < 0, -ln(1 - benefit_per_order), ln(1 + benefit_per_order))",
    "order_item_quantity_log": "ln(1 + order_item_quantity)",
}
# A log that the cleaner adds only to a skewed column.
OPTIONAL = ["order_item_quantity_log"]
LOG_TOLERANCE = 1e-8
LOGGED = ["sales", "benefit_per_order", "order_item_quantity"]
GROUPED = [f"{c}_grouped" for c in GROUPED_COLUMNS]
REQUIRED = [c for c in EXPECTED if c not in OPTIONAL] + GROUPED
MEASURES = ["sales", "benefit_per_order", "order_item_quantity", "order_item_discount_rate", "late_delivery_risk"]

DERIVED_SCHEMA = "column_name string, lines bigint, bad_lines bigint, passed boolean"
NAMES_SCHEMA = "check string, subject string, found bigint, passed boolean"
CHECKS_SCHEMA = ("check string, expected string, actual string, passed boolean, total_passed bigint, "
                 "total_failed bigint")


def commonest_labels(raw: DataFrame, column: str, n: int = 10) -> list[str]:
    """The ``n`` labels with most rows, ties by code point."""
    return [r[0] for r in raw.groupBy(q(column)).count().orderBy(F.desc("count"), q(column)).limit(n).collect()]


def _doubtful_rows(raw: DataFrame, cleaned: DataFrame, right: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables among which a null or wrong derived value may be; most often none.

    Logs may be off a little, so each is held against its own row's measure, and the measures
    against the export.
    """
    types, values, expected = dict(cleaned.dtypes), [], []
    for measure in LOGGED:
        values.append(F.col(measure) if measure in types else F.lit(None))
        expected.append(F.col(measure))
    for c, want in right.items():
        if not c.endswith("_log"):
            values += [F.col(c), F.col(c).isNotNull()]
            expected += [want.cast(types[c]), F.lit(True)]
        elif set(LOGGED) <= set(types):
            values.append(F.coalesce(F.abs(F.col(c) - want) <= LOG_TOLERANCE, F.lit(False)))
            expected.append(F.lit(True))
    return differing_rows(raw, cleaned, ROW_KEY, expected, values)


def derived_columns(raw: DataFrame, cleaned: DataFrame) -> list[tuple]:
    """One row of ``DERIVED_SCHEMA`` for each derived column: how many cleaned rows hold a null or wrong value."""
    right = {c: F.expr(e) for c, e in EXPECTED.items()}
    for column, name in zip(GROUPED_COLUMNS, GROUPED):
        right[name] = F.when(q(column).isin(commonest_labels(raw, column)), q(column)).otherwise("Other")
    checked = [c for c in right if c in cleaned.columns or c not in OPTIONAL]
    there = [c for c in checked if c in cleaned.columns]
    doubtful_raw, doubtful = _doubtful_rows(raw, cleaned, {c: right[c] for c in there})
    pairs = doubtful.select(ROW_KEY, *there).join(
        doubtful_raw.select(ROW_KEY, *[right[c].alias(f"_right_{c}") for c in there]), ROW_KEY, "left")
    bad = []
    for c in there:
        have, want = F.col(c), F.col(f"_right_{c}")
        same = F.abs(have - want) <= LOG_TOLERANCE if c.endswith("_log") else have == want
        bad.append(F.count_if(~F.coalesce(same, F.lit(False))))
    lines = cleaned.count()
    found = dict(zip(there, pairs.agg(*[b.alias(f"_bad{i}") for i, b in enumerate(bad)]).first())) if bad else {}
    return [(c, lines, found.get(c, lines), c in found and found[c] == 0) for c in checked]


def column_names(raw_columns: list[str], cleaned_columns: list[str], dropped: set[str]) -> list[tuple]:
    """One row of ``NAMES_SCHEMA`` for each check of the cleaned table's column names.

    ``dropped`` names the export's columns that must be gone; the shipping date, which is known
    only afterwards, must not be there under a changed name either.
    """
    lower = [c.lower() for c in cleaned_columns]
    required = [c for c in raw_columns if c not in dropped and c != "order_date_text"] + REQUIRED
    rows = [("absent", c, cleaned_columns.count(c)) for c in raw_columns if c in dropped]
    rows += [("required", c, cleaned_columns.count(c)) for c in required]
    rows += [("pattern", "shipping date", sum("shipping date" in c or "shipping_date" in c for c in lower)),
             ("unique", "all", len(lower) - len(set(lower)))]
    return [(*r, r[2] == (r[0] == "required")) for r in rows]


def _or_fail(what: str, rows: list[tuple], name: int, passed: int) -> None:
    failed = [r[name] for r in rows if not r[passed]]
    if failed:
        raise CheckFailed(f"{len(failed)} {what} failed: {failed}")


def _dropped(spark: SparkSession, data_dir: str) -> set[str]:
    twins = drop_duplicate_columns(spark, data_dir).where("dropped IS NOT NULL").collect()
    return {*DROP_POLICY, *(r.dropped for r in twins)}


def check_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export and recompute every derived column independently; a wrong one fails the job."""
    rows = derived_columns(keyed_order_lines(spark, data_dir), clean_order_lines(spark, data_dir))
    _or_fail("derived columns", rows, 0, 3)
    return result_frame(spark, rows, DERIVED_SCHEMA)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export and check the column names of the result; a failed check fails the job."""
    raw = keyed_order_lines(spark, data_dir).drop(ROW_KEY)
    rows = column_names(raw.columns, clean_order_lines(spark, data_dir).columns, _dropped(spark, data_dir))
    _or_fail("checks of column names", rows, 1, 3)
    return result_frame(spark, rows, NAMES_SCHEMA)


def validation_checks(raw: DataFrame, cleaned: DataFrame, dropped: set[str]) -> list[tuple]:
    """All checks of a cleaned table: (check, expected, actual, passed)."""
    cols = [c for c in cleaned.columns if c != ROW_KEY]
    checks = [(f"{check}:{subject}", str(int(check == "required")), str(found), passed)
              for check, subject, found, passed in column_names([c for c in raw.columns if c != ROW_KEY], cols, dropped)]
    checks += [(f"derived:{c}", "0 bad", f"{bad} bad", passed) for c, _, bad, passed in derived_columns(raw, cleaned)]
    for column, kind in (("order_ts", "timestamp_ntz"), ("customer_zipcode", "string")):
        found = dict(cleaned.dtypes).get(column, "absent")
        checks.append((f"type:{column}", kind, found, found == kind))

    # The sum of row hashes is the same for the same rows in any order.
    totals = [F.count(F.lit(1)), F.sum(F.xxhash64(ROW_KEY, *MEASURES).cast("decimal(38,0)"))]
    groups = {c: [x for x in cols if x.startswith(f"{c}_") and x not in GROUPED] for c in ONE_HOT_COLUMNS + GROUPED_COLUMNS}
    measures = [m for m in UNSCALED_MEASURES if m in cols]
    quoted = {c: "`" + c.replace("`", "``") + "`" for c in cols}
    nulls = " + ".join(f"int({quoted[c]} IS NULL)" for c in cols)
    sound = ["count_if(NOT coalesce({} = 1 AND {}, false))".format(
        " + ".join(quoted[m] for m in members), " AND ".join(f"{quoted[m]} IN (0, 1)" for m in members)) if members
        else "count(1)" for members in groups.values()]
    moments = [f(q(m)) for m in measures for f in (F.avg, F.stddev_pop)]
    aggs = [*totals, F.expr(f"sum({nulls})"), *map(F.expr, sound), *moments]
    rows, prints, empty, *rest = cleaned.agg(*[a.alias(f"_{i}") for i, a in enumerate(aggs)]).first()
    raw_rows, raw_prints = raw.agg(*[a.alias(f"_{i}") for i, a in enumerate(totals)]).first()
    checks += [("row_count_equal", str(raw_rows), str(rows), rows == raw_rows),
               ("measures_unchanged", str(raw_prints), str(prints), prints == raw_prints),
               ("no_null_cells", "0", str(empty or 0), not empty)]
    checks += [(f"one_hot:{g}", "0 bad", f"{bad} bad", bad == 0 and bool(groups[g])) for g, bad in zip(groups, rest)]
    for m, mean, sd in zip(measures, rest[len(groups)::2], rest[len(groups) + 1::2]):
        scaled = mean is not None and abs(mean) < 0.05 and abs(sd - 1) < 0.05
        checks.append((f"unscaled:{m}", "not standardised", f"mean={mean} sd={sd}", not scaled))
    return checks


def validate_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export, then check the result independently; fail when any check fails."""
    checks = validation_checks(keyed_order_lines(spark, data_dir), clean_order_lines(spark, data_dir),
                               _dropped(spark, data_dir))
    _or_fail("validation checks", checks, 0, 3)
    return result_frame(spark, [(*c, len(checks), 0) for c in checks], CHECKS_SCHEMA)
