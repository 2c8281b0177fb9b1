"""Each query with a reference SQL statement must return the same rows as DuckDB on that SQL."""

from __future__ import annotations

import os

import pytest

from cargoscope.plans import association as A
from cargoscope.plans import breakdowns as B
from cargoscope.plans import cleaning as C
from cargoscope.plans import exploration as E
from cargoscope.plans import orders as O
from cargoscope.plans import preparation as P
from cargoscope.plans import profiling as Q
from tests.oracle import assert_same

CASES = [
    (A.mode_late_association, A.MODE_LATE_ASSOCIATION_SQL, ["shipping_mode"]),
    (A.contingency, A.CONTINGENCY_SQL, ["table_name", "row_label", "col_value"]),
    (E.kpis, E.KPIS_SQL, None),
    (E.value_counts, E.VALUE_COUNTS_SQL, ["column_name", "label"]),
    (E.group_rate, E.GROUP_RATE_SQL, ["flag", "dimension", "label"]),
    (E.group_summary, E.GROUP_SUMMARY_SQL, ["market"]),
    (E.monthly_trend, E.MONTHLY_TREND_SQL, ["month"]),
    (E.cohort_means, E.COHORT_MEANS_SQL, ["measure", "flag"]),
    (E.summary_stats, E.SUMMARY_STATS_SQL, ["column_name"]),
    (E.iqr_outliers, E.IQR_OUTLIERS_SQL, ["column_name"]),
    (E.histogram, E.HISTOGRAM_SQL, ["column_name", "bin"]),
    (E.corr_matrix, E.CORR_MATRIX_SQL, ["left", "right"]),
    (E.high_corr_pairs, E.HIGH_CORR_PAIRS_SQL, ["left", "right"]),
    (E.top_correlates, E.TOP_CORRELATES_SQL, ["target", "rank"]),
    (E.box_stats, E.BOX_STATS_SQL, ["dimension", "label"]),
    (E.extreme_groups, E.EXTREME_GROUPS_SQL, ["measure"]),
    (E.rate_dispersion, E.RATE_DISPERSION_SQL, None),
    (E.modal_slice, E.MODAL_SLICE_SQL, None),
    (E.dashboard_cube, E.DASHBOARD_CUBE_SQL, ["set_id", "month", "year", "market", "shipping_mode", "order_region",
                                              "scheduled_days", "customer_segment", "category_name"]),
    (E.density, E.DENSITY_SQL, ["overlay", "cohort", "point"]),
    (Q.null_profile, Q.NULL_PROFILE_SQL, ["column_name"]),
    (Q.cardinality, Q.CARDINALITY_SQL, ["column_name"]),
    (Q.duplicate_rows, Q.DUPLICATE_ROWS_SQL, None),
    (Q.padded_labels, Q.PADDED_LABELS_SQL, ["column_name", "label"]),
    (Q.column_pair_diff, Q.COLUMN_PAIR_DIFF_SQL, ["left", "right"]),
    (Q.class_balance, Q.CLASS_BALANCE_SQL, ["target", "class_value"]),
    (Q.check_binary, Q.CHECK_BINARY_SQL, ["column_name"]),
    (Q.check_unscaled, Q.CHECK_UNSCALED_SQL, ["column_name"]),
    (Q.check_dependency, Q.CHECK_DEPENDENCY_SQL, ["shipping_mode"]),
    (C.calendar_features, C.CALENDAR_FEATURES_SQL, None),
    (C.derive_targets, C.DERIVE_TARGETS_SQL, None),
    (C.top_level_grouping, C.TOP_LEVEL_GROUPING_SQL, ["column_name", "label"]),
    (C.one_hot_levels, C.ONE_HOT_LEVELS_SQL, ["source_column", "level"]),
    (P.reference_levels, P.REFERENCE_LEVELS_SQL, ["group_name", "level"]),
    (P.ordinal_codes, P.ORDINAL_CODES_SQL, ["column_name", "label"]),
    (P.standardize, P.STANDARDIZE_SQL, ["column_name"]),
    (P.balanced_weights, P.BALANCED_WEIGHTS_SQL, ["class_value"]),
    (B.late_by_week, B.LATE_BY_WEEK_SQL, ["iso_week"]),
    (B.product_margin_bands, B.PRODUCT_MARGIN_BANDS_SQL, ["price_band", "discount_band"]),
    (B.mode_adjusted_late_rates, B.MODE_ADJUSTED_LATE_RATES_SQL, ["dimension", "label"]),
    (B.explainable_profit, B.EXPLAINABLE_PROFIT_SQL, None),
    (O.order_table, O.ORDER_TABLE_SQL, ["order_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, sql, key):
    data_dir = os.path.join(data_root, folder)
    assert_same(query(spark, data_dir), data_dir, sql, key)
