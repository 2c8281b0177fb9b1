"""Profiling and validation of a raw table: shape, nulls, duplicates, cardinality and checks.

Every operator returns a small result DataFrame computed by one or two aggregates
over the input.  Long outputs are built on the executors from one-row aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
import pyspark.sql.functions as F

from cargoscope.operators.common import result_frame
from cargoscope.functions.columns import ROW_PRINT, loss_flag, parse_order_time, with_row_print
from cargoscope.operators.common import CheckFailed, q, rows_from_one

# A label is padded when its first or last character is Unicode white space.
PADDED_LABEL_PATTERN = r"(?U)^\s|\s$"


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: Spark SQL type, row count, null count (NaN counts as null), null percent."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(df.schema.fields):
        c = q(f.name)
        is_missing = c.isNull()
        if f.dataType.typeName() in ("double", "float"):
            is_missing = is_missing | F.isnan(c)
        aggs.append(F.count_if(is_missing).alias(f"_c{i}"))
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col("_n").alias("n_rows"),
                        F.col(f"_c{i}").alias("null_count"),
                        F.when(F.col("_n") > 0, 100.0 * F.col(f"_c{i}") / F.col("_n")).alias("null_pct"))
               for i, f in enumerate(df.schema.fields)]
    return rows_from_one(one, structs)


def duplicate_rows(df: DataFrame, key_col: str | None = None) -> DataFrame:
    """Whole-row repeats (nulls equal) and, optionally, repeated key values; removes nothing.

    Rows are compared by a 128-bit fingerprint, so that only it and the key are shuffled.
    Identical rows are combined map-side before, so a row copied many times costs no more
    than one row.
    """
    keys = [] if key_col is None else [q(key_col)]
    grouped = with_row_print(df).groupBy(*ROW_PRINT, *keys).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("distinct_rows")]
    if key_col is not None:
        aggs.append(F.count_distinct(q(key_col)).alias("distinct_keys"))
    one = grouped.agg(*aggs)
    out = [F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
           F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
           (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows")]
    if key_col is not None:
        out += [F.col("distinct_keys").cast("bigint").alias("distinct_item_ids"),
                (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("distinct_keys")).cast("bigint").alias("repeated_item_ids")]
    return one.select(*out)


def _canonical_text(df: DataFrame, name: str):
    """Text form of a value that is equal exactly when the values are equal."""
    f = df.schema[name]
    c = q(name)
    if f.dataType.typeName() in ("double", "float"):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)  # -0.0 equals 0.0
    return c.cast("string")


def cardinality(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct non-null count per column, whether it holds a null, and the count with null."""
    cols = list(cols or df.columns)
    long = df.select(*[_canonical_text(df, c).alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
    out = per_value.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("distinct_values"),
        F.max(F.col("value").isNull()).alias("has_null"))
    return out.select("column_name", "distinct_values", "has_null",
                      (F.col("distinct_values") + F.col("has_null").cast("bigint")).alias("distinct_with_null"))


def approx_cardinality(df: DataFrame, cols: Sequence[str] | None = None, log_size: int = 13) -> DataFrame:
    """Approximate distinct non-null counts of all columns in one pass.

    Each column gets a theta sketch, which keeps the ``2 ** log_size`` smallest hashes of its
    values: the count is exact up to that many values, and beyond them off by about
    ``2 ** (-log_size / 2)`` (1.1 % by default).  Sketches of different tasks merge, so each task
    sends one small row per column.
    """
    cols = list(cols or df.columns)
    long = df.select(*[_canonical_text(df, c).alias(c) for c in cols]).unpivot([], cols, "column_name", "value")
    found = long.groupBy("column_name").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("value", log_size)).alias("estimate"),
        F.max(F.col("value").isNull()).alias("has_null"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("estimate", F.lit(0)).cast("bigint").alias("estimate"),
        F.coalesce("has_null", F.lit(False)).alias("has_null"))


def column_pair_diff(df: DataFrame, pairs: Sequence[tuple[str, str]], tol: float = 1e-9) -> DataFrame:
    """For each (left, right) pair: differing rows and the largest gap, compared as doubles.

    Two nulls match, one null differs, and the gap is 0 when no row has both values.
    """
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = q(a).cast("double"), q(b).cast("double")
        differs = (x.isNull() != y.isNull()) | (x.isNotNull() & y.isNotNull() & (F.abs(x - y) > tol))
        aggs.append(F.count_if(differs).alias(f"_d{i}"))
        aggs.append(F.coalesce(F.max(F.abs(x - y)), F.lit(0.0)).alias(f"_m{i}"))
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(a).alias("left"), F.lit(b).alias("right"),
                        F.col(f"_d{i}").cast("bigint").alias("differing_rows"),
                        F.col(f"_m{i}").alias("max_abs_diff"),
                        (F.col(f"_d{i}") == 0).alias("identical"))
               for i, (a, b) in enumerate(pairs)]
    return rows_from_one(one, structs)


def padded_labels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Labels whose first or last character is white space, verbatim, with their line counts."""
    long = df.select(*[q(c) for c in cols]).unpivot([], list(cols), "column_name", "label")
    return (long.where(F.col("label").rlike(PADDED_LABEL_PATTERN))
            .groupBy("column_name", "label").agg(F.count(F.lit(1)).cast("bigint").alias("lines")))


def class_balance(df: DataFrame, targets: Mapping[str, object]) -> DataFrame:
    """Count and share of classes 0 and 1 for each named 0/1 target expression."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    names = list(targets)
    for i, t in enumerate(names):
        expr = targets[t]
        aggs += [F.count_if(expr == 0).alias(f"_z{i}"), F.count_if(expr == 1).alias(f"_o{i}")]
    one = df.agg(*aggs)
    structs = []
    for i, t in enumerate(names):
        for v, c in ((0, f"_z{i}"), (1, f"_o{i}")):
            structs.append(F.struct(F.lit(t).alias("target"), F.lit(v).cast("bigint").alias("class_value"),
                                    F.col(c).cast("bigint").alias("lines"),
                                    F.coalesce(F.try_divide(F.col(c).cast("double"), F.col("_n")),
                                               F.lit(0.0)).alias("share")))
    return rows_from_one(one, structs)


def check_binary(df: DataFrame, targets: Mapping[str, object]) -> DataFrame:
    """Non-null 0/1 check with both classes present, per named target expression."""
    aggs = []
    names = list(targets)
    for i, t in enumerate(names):
        e = targets[t]
        aggs += [F.count_if(e.isNull() | ~e.isin(0, 1)).alias(f"_b{i}"),
                 F.count_if(e == 0).alias(f"_z{i}"), F.count_if(e == 1).alias(f"_o{i}")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(t).alias("column_name"), F.col(f"_b{i}").cast("bigint").alias("bad_rows"),
                        F.col(f"_z{i}").cast("bigint").alias("zeros"), F.col(f"_o{i}").cast("bigint").alias("ones"),
                        ((F.col(f"_b{i}") == 0) & (F.col(f"_z{i}") > 0) & (F.col(f"_o{i}") > 0)).alias("passed"))
               for i, t in enumerate(names)]
    return rows_from_one(one, structs)


def check_unscaled(df: DataFrame, cols: Sequence[str], tol: float = 0.05) -> DataFrame:
    """Fail a column whose mean is within tol of 0 and population SD within tol of 1."""
    aggs = []
    for i, c in enumerate(cols):
        x = q(c).cast("double")
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_pop(x).alias(f"_s{i}")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("mean"),
                        F.col(f"_s{i}").alias("sd_pop"),
                        F.coalesce(~((F.abs(F.col(f"_m{i}")) < tol) & (F.abs(F.col(f"_s{i}") - 1) < tol)),
                                   F.lit(True)).alias("passed"))
               for i, c in enumerate(cols)]
    return rows_from_one(one, structs)


def check_dependency(df: DataFrame, expected: DataFrame, key: str, value: str,
                     expected_key: str, expected_value: str) -> DataFrame:
    """Each expected key must map to exactly its expected value and have no null values.

    Keys absent from ``expected`` are ignored.  The observed side is reduced to
    distinct (key, value) pairs before it meets the small expected table.
    """
    pairs = df.groupBy(q(key).alias("_k"), q(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    per_key = pairs.groupBy("_k").agg(
        F.array_sort(F.collect_set("_v")).alias("observed_days"),
        F.sum("_c").alias("lines"),
        F.sum(F.when(F.col("_v").isNull(), F.col("_c")).otherwise(0)).alias("null_days"))
    exp = expected.select(F.col(expected_key).alias("_k"), F.col(expected_value).alias("_ev"))
    joined = exp.join(per_key, on="_k", how="left")
    observed = F.coalesce(F.col("observed_days"), F.array().cast("array<bigint>"))
    return joined.select(
        F.col("_k").alias(expected_key), F.col("_ev").cast("bigint").alias(expected_value),
        observed.cast("array<bigint>").alias("observed_days"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("null_days"), F.lit(0)).cast("bigint").alias("null_days"),
        ((observed == F.array(F.col("_ev").cast("bigint"))) & (F.coalesce(F.col("null_days"), F.lit(0)) == 0)).alias("passed"))


def require_complete(df: DataFrame, cols: Sequence[str]) -> None:
    """Raise when any of the columns holds a null."""
    one = df.agg(*[F.count_if(q(c).isNull()).alias(c) for c in cols]).first()
    bad = {c: one[c] for c in cols if one[c]}
    if bad:
        raise CheckFailed(f"null values in model columns: {bad}")


def require_binary(df: DataFrame, col: str) -> None:
    """Raise unless the column is non-null 0/1 with both classes present."""
    r = check_binary(df, {col: q(col)}).first()
    if not r["passed"]:
        raise CheckFailed(f"{col} is not a non-null 0/1 target with both classes: "
                          f"bad={r['bad_rows']} zeros={r['zeros']} ones={r['ones']}")


def expectations(df: DataFrame, date_col: str, profit_col: str = "benefit_per_order",
                 late_col: str = "late_delivery_risk", empty_col: str = "product_description",
                 expected: Mapping[str, str] | None = None) -> DataFrame:
    """Compare known facts of the export with expected values, recording misses and carrying on.

    Two aggregates reduce the table to a handful of scalars; the check rows are
    built from those scalars.
    """
    exp = dict(EXPECTED_FACTS)
    exp.update(expected or {})
    ts = parse_order_time(q(date_col))
    one = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((q(late_col) == 1).cast("double")).alias("late"),
        F.avg((q(profit_col) < 0).cast("double")).alias("loss"),
        F.avg((q(profit_col) == 0).cast("double")).alias("zero"),
        F.count_if(q(empty_col).isNull()).alias("empty"),
        F.to_date(F.min(ts)).alias("dmin"), F.to_date(F.max(ts)).alias("dmax")).first()
    dups = duplicate_rows(df).first()["repeated_rows"]
    ncols = float(len(df.columns))

    def pct(name: str, share):
        centre, tol = (float(v) for v in exp[name].split("+/-"))
        actual = None if share is None else 100.0 * share
        ok = actual is not None and abs(actual - centre) <= tol + 1e-12
        return (name, exp[name], actual, None, ok)

    def date_check(name: str, actual):
        return (name, exp[name], None, actual, actual is not None and str(actual) == exp[name])

    rows = [
        ("columns", exp["columns"], ncols, None, ncols == float(exp["columns"])),
        ("duplicate_rows", exp["duplicate_rows"], float(dups), None, float(dups) == float(exp["duplicate_rows"])),
        pct("late_pct", one["late"]),
        pct("loss_pct", one["loss"]),
        pct("zero_profit_pct", one["zero"]),
        ("null_product_description", exp["null_product_description"], float(one["empty"]), None,
         one["empty"] == one["n"]),
        date_check("order_date_min", one["dmin"]),
        date_check("order_date_max", one["dmax"]),
    ]
    return result_frame(df.sparkSession, 
        rows, "check string, expected string, actual_number double, actual_date date, passed boolean")


# Known facts of the order-line export, as expected-value text: column count,
# duplicate rows, late, loss and zero-profit percentages with tolerance, the
# all-null description column and the first and last order dates.
EXPECTED_FACTS = {
    "columns": "53",
    "duplicate_rows": "0",
    "late_pct": "54.8 +/- 0.1",
    "loss_pct": "18.7 +/- 0.1",
    "zero_profit_pct": "0.7 +/- 0.1",
    "null_product_description": "all rows",
    "order_date_min": "2015-01-01",
    "order_date_max": "2017-09-09",
}


def loss_of(profit_col: str = "benefit_per_order"):
    return loss_flag(q(profit_col))
