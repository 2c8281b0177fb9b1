"""Cleaning job of the order-line export: raw 53 columns to the analysis-ready wide table.

Steps, in order: drop by policy, parse the order date into calendar parts, drop
twin columns, turn the postal code into text and impute, add log transforms, group
high-cardinality labels, encode indicators, derive targets and order the columns.
The functions up to ``derive_targets`` report single steps; the whole job learns a
:mod:`~cargoscope.plans.cleaning_plan` and applies it in one projection.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_
import os

from pyspark.sql import DataFrame, SparkSession
import pyspark.sql.functions as F

from cargoscope.operators import cleaning as C
from cargoscope.operators.common import CheckFailed, numeric_columns, q, result_frame
from cargoscope.plans.cleaning_plan import CALENDAR, CleaningPlan, apply_plan, fit_cleaning, load_plan, write_cleaned
from cargoscope.plans.domain import KEY, LATE, ORDER_TEXT, PROFIT, checked_order_ts
from cargoscope.plans.policy import DROP_POLICY, GROUPED_COLUMNS, ONE_HOT_COLUMNS, PROTECTED
from cargoscope.session import new_work_dir
from cargoscope.sources.csv import multiset_mismatch, scan_csv, sink_csv
from cargoscope.sources.tables import ROW_KEY, keyed_order_lines, order_lines

LOG_SPECS = {"log": [("sales", "sales_log")], "signed": [(PROFIT, "benefit_signed_log")],
             "gated": [("order_item_quantity", "order_item_quantity_log")]}


def drop_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger of policy-dropped columns with their reasons."""
    _, ledger = C.drop_by_policy(order_lines(spark, data_dir), DROP_POLICY)
    return ledger


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order timestamp, year, month, weekday and weekday name of every line."""
    df = C.add_calendar(order_lines(spark, data_dir).select(KEY, ORDER_TEXT), ORDER_TEXT)
    return df.select(KEY, *CALENDAR)


def _policy_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = C.drop_by_policy(order_lines(spark, data_dir), DROP_POLICY)
    return table


def twin_pairs_of(df: DataFrame) -> list[C.TwinPair]:
    return C.find_twin_columns(df, numeric_columns(df), PROTECTED)


def drop_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical numeric column pairs and the twin dropped from each."""
    pairs = twin_pairs_of(_policy_dropped(spark, data_dir))
    return result_frame(spark, [(p.earlier, p.later, p.max_abs_diff, p.dropped) for p in pairs],
                                 "earlier string, later string, max_abs_diff double, dropped string")


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal code as text, then the fill used for each column that has nulls."""
    df = C.code_to_text(_policy_dropped(spark, data_dir), "customer_zipcode")
    imp = C.fit_imputation(df)
    C.require_no_nulls(C.apply_imputation(df, imp))
    return result_frame(spark, imp.rows, "column_name string, nulls bigint, fill_number double, fill_text string")


def log_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness before and after the log, signed-log and skew-gated log transforms."""
    df = order_lines(spark, data_dir)
    _, reports = C.log_transforms(df, LOG_SPECS["log"], LOG_SPECS["signed"], LOG_SPECS["gated"])
    return result_frame(spark, 
        [(r.source_column, r.added_column, r.skew_before, r.skew_after, r.added) for r in reports],
        "source_column string, added_column string, skew_before double, skew_after double, added boolean")


def top_level_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten commonest labels of each high-cardinality column; the rest become 'Other'."""
    return C.top_level_table(order_lines(spark, data_dir), GROUPED_COLUMNS, 10)


def _encoding_sources(df: DataFrame) -> dict:
    keep = C.top_levels(df, GROUPED_COLUMNS, 10)
    sources = {c: q(c) for c in ONE_HOT_COLUMNS}
    for c in GROUPED_COLUMNS:
        sources[c] = C.grouped_expr(c, keep[c])
    return sources


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator per level of each encoded column, with the lines behind it."""
    df = order_lines(spark, data_dir)
    plan = C.one_hot_plan(df, _encoding_sources(df))
    return result_frame(spark, plan, "source_column string, level string, indicator_name string, lines bigint")


def derive_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """late and loss targets of every line, checked binary."""
    df = C.derive_targets(order_lines(spark, data_dir).select(KEY, LATE, PROFIT), LATE, PROFIT)
    return df.select(KEY, "late", "loss")


def clean(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cleaned table as a lazy projection, without its checks, and a ledger of column changes."""
    plan = fit_cleaning(raw)
    return apply_plan(raw, plan), _ledger(raw, plan)


def _ledger(raw: DataFrame, plan: CleaningPlan) -> DataFrame:
    return result_frame(raw.sparkSession, plan.ledger(raw.columns), "column_name string, change string, reason string")


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export, write the cleaned table and its ledger, and return the table read back.

    The table carries ``row_key``, by which its rows pair with those of the export.
    """
    raw = keyed_order_lines(spark, data_dir)
    plan = fit_cleaning(raw, (ROW_KEY,))
    out = new_work_dir(spark, "clean_order_lines")
    table = write_cleaned(raw, plan, os.path.join(out, "order_lines_clean"), (ROW_KEY,))
    _ledger(raw.drop(ROW_KEY), plan).coalesce(1).write.parquet(os.path.join(out, "column_ledger"))
    return table


def clean_later(raw: DataFrame, later: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Learn from ``raw``, save the plan in ``out``, and clean ``later`` by the saved plan.

    Returns the cleaned later table as written, and the same rows with their line id and
    ``new_labels``: how many encoded columns hold a label that no row of ``raw`` has.  The id and
    the count go through the plan with their row, so no join by row is needed.
    """
    spark = raw.sparkSession
    sources = ONE_HOT_COLUMNS + GROUPED_COLUMNS
    fit_cleaning(raw, (ROW_KEY,)).save(spark, os.path.join(out, "plan"))
    raw.select(*sources).unpivot([], sources, "source", "label").distinct().write.parquet(os.path.join(out, "labels"))
    plan, labels = load_plan(spark, os.path.join(out, "plan")), spark.read.parquet(os.path.join(out, "labels"))
    table = write_cleaned(later, plan, os.path.join(out, "order_lines_clean"), (ROW_KEY,))
    marked, unseen = later, F.lit(0).cast("bigint")
    for i, c in enumerate(sources):
        known = labels.where(F.col("source") == c).select(F.col("label").alias(f"_label{i}"))
        marked = marked.join(known, q(c).eqNullSafe(F.col(f"_label{i}")), "left")
        unseen += (F.col(f"_label{i}").isNull() & q(c).isNotNull()).cast("bigint")
    carried = (ROW_KEY, KEY, "new_labels")
    return table, apply_plan(marked.select(*later.columns, unseen.alias("new_labels")), plan, carried)


LATER_FROM = "2017-01-01"


def clean_later_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the orders from 2017 on by the plan learned from the earlier ones; write the whole cleaned table."""
    raw, is_later = keyed_order_lines(spark, data_dir), checked_order_ts() >= F.lit(LATER_FROM).cast("timestamp_ntz")
    out = new_work_dir(spark, "clean_later_export")
    _, marked = clean_later(raw.where(~is_later), raw.where(is_later), out)
    return marked.select(KEY, "customer_zipcode", *[f"{c}_grouped" for c in GROUPED_COLUMNS], "new_labels")


def indicators_by_prefix(table: DataFrame, sources: list[str]) -> dict[str, list[str]]:
    """The numeric columns named ``<source>_<level>`` of each source, by the longest source that fits.

    A source without any such column is an error that names it.
    """
    found = {s: [] for s in sources}
    for name in numeric_columns(table):
        fits = [s for s in sources if name.startswith(f"{s}_")]
        if fits:
            found[max(fits, key=len)].append(name)
    empty = [s for s, names in found.items() if not names]
    if empty:
        raise CheckFailed(f"no indicator columns for {empty}")
    return found


def indicator_summary(table: DataFrame, sources: list[str]) -> DataFrame:
    """Per encoded source: its indicators, the rows that are no sound encoding, and the commonest level."""
    groups = indicators_by_prefix(table, sources)
    aggs = [F.count(F.lit(1))]
    for names in groups.values():
        binary = reduce(and_, [F.coalesce(q(c).isin(0, 1), F.lit(False)) for c in names])
        one = reduce(add, [q(c) for c in names]) == 1
        aggs += [F.count_if(~(binary & F.coalesce(one, F.lit(False)))), *[F.count_if(q(c) == 1) for c in names]]
    lines, *rest = table.agg(*[a.alias(f"_{i}") for i, a in enumerate(aggs)]).first()
    rows = []
    for source, names in groups.items():
        bad, counts, rest = rest[0], rest[1:len(names) + 1], rest[len(names) + 1:]
        commonest = min(zip(names, counts), key=lambda x: (-x[1], x[0]))[0]
        rows.append((source, len(names), lines, bad, commonest[len(source) + 1:]))
    return result_frame(table.sparkSession, rows, "source_column string, indicators bigint, lines bigint, "
                                                  "bad_lines bigint, commonest string")


def indicator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the indicators of each encoded column of the cleaned table add up to one per line."""
    return indicator_summary(clean_order_lines(spark, data_dir), ONE_HOT_COLUMNS + GROUPED_COLUMNS)


def csv_roundtrip(df: DataFrame, label: str = "csv_roundtrip") -> DataFrame:
    """Write a table as CSV, read it back with its schema and compare the two as multisets."""
    spark = df.sparkSession
    path = os.path.join(new_work_dir(spark, label), "export")
    sink_csv(df, path)
    back = scan_csv(spark, path, df.schema)
    written, read = df.count(), back.count()
    cols_match = back.columns == df.columns
    unmatched = multiset_mismatch(df, back)
    return result_frame(spark, 
        [(written, read, cols_match, unmatched, written == read and cols_match and unmatched == 0)],
        "rows_written bigint, rows_read bigint, columns_match boolean, unmatched_rows bigint, passed boolean")


def csv_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order lines as UTF-8 CSV and prove by reading back that nothing changed."""
    return csv_roundtrip(order_lines(spark, data_dir), "csv_roundtrip_check")


_TS_SQL = "strptime(order_date_text, '%m/%d/%Y %H:%M')"

# Reference SQL (DuckDB): calendar parts of every line.
CALENDAR_FEATURES_SQL = f"""
SELECT order_item_id, {_TS_SQL} AS order_ts, CAST(year({_TS_SQL}) AS BIGINT) AS order_year,
       CAST(month({_TS_SQL}) AS BIGINT) AS order_month, CAST(isodow({_TS_SQL}) - 1 AS BIGINT) AS order_weekday,
       dayname({_TS_SQL}) AS order_weekday_name
FROM order_lines
"""

# Reference SQL (DuckDB): late and loss targets of every line.
DERIVE_TARGETS_SQL = """
SELECT order_item_id, late_delivery_risk AS late, CAST(CASE WHEN benefit_per_order < 0 THEN 1 ELSE 0 END AS BIGINT) AS loss
FROM order_lines
"""

# Reference SQL (DuckDB): ten commonest labels of the high-cardinality columns.
TOP_LEVEL_GROUPING_SQL = """
WITH long AS (UNPIVOT (SELECT category_name, order_state, order_country FROM order_lines) ON COLUMNS(*)
              INTO NAME column_name VALUE label),
c AS (SELECT column_name, label, count(*) AS lines FROM long GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY lines DESC, label) AS INTEGER) AS rank
      FROM c)
SELECT column_name, label, lines, rank, rank <= 10 AS kept, CASE WHEN rank <= 10 THEN label ELSE 'Other' END
         AS grouped_label, bool_or(label = 'Other') OVER (PARTITION BY column_name) AS other_clash
FROM r
"""

# Reference SQL (DuckDB): one indicator per level of each encoded column.
ONE_HOT_LEVELS_SQL = """
WITH top AS (
  SELECT column_name, label FROM (
    SELECT column_name, label, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, label) AS rk
    FROM (SELECT column_name, label, count(*) AS n
          FROM (UNPIVOT (SELECT category_name, order_state, order_country FROM order_lines) ON COLUMNS(*)
                INTO NAME column_name VALUE label)
          GROUP BY column_name, label)) WHERE rk <= 10),
b AS (
  SELECT shipping_mode, market, customer_segment, payment_type, department_name, order_region,
    CASE WHEN category_name IN (SELECT label FROM top WHERE column_name = 'category_name') THEN category_name
         ELSE 'Other' END AS category_name,
    CASE WHEN order_state IN (SELECT label FROM top WHERE column_name = 'order_state') THEN order_state
         ELSE 'Other' END AS order_state,
    CASE WHEN order_country IN (SELECT label FROM top WHERE column_name = 'order_country') THEN order_country
         ELSE 'Other' END AS order_country
  FROM order_lines),
long AS (UNPIVOT b ON COLUMNS(*) INTO NAME source_column VALUE level)
SELECT source_column, level, source_column || '_' || level AS indicator_name, count(*) AS lines
FROM long GROUP BY ALL
"""
