"""Composite jobs: the hypothesis battery, the exploration job and the row-by-row reconciliation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
import pyspark.sql.functions as F

from cargoscope.operators.common import CheckFailed, result_frame
from cargoscope.operators.pairing import differing_rows
from cargoscope.plans import association, exploration
from cargoscope.plans.cleaning import clean_order_lines
from cargoscope.plans.domain import PROFIT
from cargoscope.session import new_work_dir
from cargoscope.sources.tables import ROW_KEY, keyed_order_lines, order_lines


def hypothesis_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six association tests with effect sizes and decisions; writes the tests and key-figure tables."""
    df = order_lines(spark, data_dir)
    tests = result_frame(spark, association.battery(df), association.BATTERY_SCHEMA)
    out = new_work_dir(spark, "hypothesis_battery")
    tests.write.parquet(os.path.join(out, "tests_results"))
    exploration.kpis_of(df).write.parquet(os.path.join(out, "kpis"))
    return spark.read.parquet(os.path.join(out, "tests_results"))


def explore_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration job: write each exploration table and return an index of what was written."""
    out = new_work_dir(spark, "explore_order_lines")
    tables = {
        "summary_stats": exploration.summary_stats, "iqr_outliers": exploration.iqr_outliers,
        "value_counts": exploration.value_counts, "histogram": exploration.histogram,
        "box_stats": exploration.box_stats, "group_rate": exploration.group_rate,
        "corr_matrix": exploration.corr_matrix, "top_correlates": exploration.top_correlates,
        "cohort_means": exploration.cohort_means, "density": exploration.density,
        "monthly_trend": exploration.monthly_trend, "extreme_groups": exploration.extreme_groups,
        "sample_rows": exploration.sample_rows,
    }
    index = []
    for name, build in tables.items():
        path = os.path.join(out, name)
        build(spark, data_dir).write.parquet(path)
        index.append((name, path, spark.read.parquet(path).count()))
    return result_frame(spark, index, "table_name string, path string, rows bigint")


RECONCILED = [PROFIT, "sales", "order_item_quantity"]


def reconcile(raw: DataFrame, cleaned: DataFrame) -> list[tuple]:
    """Per measure: lines of both sides, lines without a partner, changed values, negatives, and whether all is well.

    Rows pair by their row key, so swapped values show even when every total is unchanged.
    """
    def totals(df: DataFrame) -> list[int]:
        return list(df.agg(F.count(F.lit(1)).alias("_lines"), *[F.count_if(F.col(m) < 0).alias(f"_{m}") for m in RECONCILED]).first())

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(ROW_KEY, F.lit(True).alias(name), *[F.col(m).alias(f"{name}_{m}") for m in RECONCILED])

    measures = [F.col(m) for m in RECONCILED]
    raw_rows, cleaned_rows = differing_rows(raw, cleaned, ROW_KEY, measures, measures)
    pairs = side(raw_rows, "raw").join(side(cleaned_rows, "cleaned"), ROW_KEY, "full_outer")
    kept, arrived = F.col("cleaned").isNotNull(), F.col("raw").isNotNull()
    counts = [F.count_if(~kept), F.count_if(~arrived)]
    counts += [F.count_if(kept & arrived & ~F.col(f"raw_{m}").eqNullSafe(F.col(f"cleaned_{m}"))) for m in RECONCILED]
    missing, extra, *changes = pairs.agg(*[c.alias(f"_{i}") for i, c in enumerate(counts)]).first()
    raw_lines, *raw_negative = totals(raw)
    cleaned_lines, *cleaned_negative = totals(cleaned)
    return [(m, raw_lines, cleaned_lines, missing, extra, changed, before, after, missing == extra == changed == 0)
            for m, changed, before, after in zip(RECONCILED, changes, raw_negative, cleaned_negative)]


def reconcile_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, then prove row by row that no line is lost and no measure changed; fail otherwise."""
    rows = reconcile(keyed_order_lines(spark, data_dir), clean_order_lines(spark, data_dir))
    failed = [r for r in rows if not r[-1]]
    if failed:
        raise CheckFailed(f"the cleaned table does not match the export: {failed}")
    return result_frame(spark, rows, "measure string, raw_lines bigint, cleaned_lines bigint, missing_lines bigint, "
                                     "extra_lines bigint, changed_lines bigint, raw_negative bigint, "
                                     "cleaned_negative bigint, passed boolean")
