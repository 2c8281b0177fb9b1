"""Cleaning operators: policy drops, date parsing, twin columns, imputation, logs and encoding.

Each operator follows a fit-then-transform shape: a fit step reads back bounded
state (counts, medians, level lists) from one aggregate, and the transform is a
lazy projection that Catalyst fuses into a single ``select``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
import pyspark.sql.functions as F

from cargoscope.operators.common import result_frame
from cargoscope.functions.columns import (
    inverse_signed_log, parse_order_time, signed_log, weekday_monday0, weekday_name)
from cargoscope.functions.moments import adjusted_skewness
from cargoscope.operators.common import CheckFailed, numeric_columns, q
from cargoscope.operators.ordering import multi_quantiles


def drop_by_policy(df: DataFrame, policy: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """Drop every listed column that exists; return the table and a ledger of reasons.

    ``policy`` maps column name to a reason category.  An absent column is logged
    with present = false instead of failing.  Rows and unlisted columns are untouched.
    """
    present = set(df.columns)
    rows = [(c, cat, c in present, c in present) for c, cat in policy.items()]
    ledger = result_frame(df.sparkSession, 
        rows, "column_name string, category string, present boolean, dropped boolean")
    kept = [q(c) for c in df.columns if c not in policy]
    return df.select(*kept), ledger


def add_calendar(df: DataFrame, text_col: str, ts_col: str = "order_ts", prefix: str = "order") -> DataFrame:
    """Parse month/day/year hour:minute text and add timestamp, year, month, weekday and name.

    Fails, reporting the count, when any value is null or does not parse.
    """
    ts = parse_order_time(q(text_col))
    bad = df.agg(F.count_if(ts.isNull()).alias("bad")).first()["bad"]
    if bad:
        raise CheckFailed(f"{bad} values of {text_col} are null or do not parse as month/day/year hour:minute")
    out = df.withColumn(ts_col, ts)
    t = F.col(ts_col)
    return out.withColumns({
        f"{prefix}_year": F.year(t).cast("bigint"),
        f"{prefix}_month": F.month(t).cast("bigint"),
        f"{prefix}_weekday": weekday_monday0(t).cast("bigint"),
        f"{prefix}_weekday_name": weekday_name(t),
    })


@dataclass(frozen=True)
class TwinPair:
    earlier: str
    later: str
    max_abs_diff: float
    dropped: str | None


def column_prints(cols: Sequence[str]) -> list[Column]:
    """Null count, minimum, maximum and mean of each column, as ``_n<k>``, ``_lo<k>``, ``_hi<k>`` and ``_mu<k>``."""
    return [F.expr(e) for k, c in enumerate(cols) for e in (
        f"count_if({_double(c)} IS NULL) AS _n{k}", f"min({_double(c)}) AS _lo{k}",
        f"max({_double(c)}) AS _hi{k}", f"avg({_double(c)}) AS _mu{k}")]


def _double(name: str) -> str:
    return "CAST(`" + name.replace("`", "``") + "` AS DOUBLE)"


def find_twin_columns(df: DataFrame, candidates: Sequence[str], protected: Sequence[str],
                      tol: float = 1e-9, prints: Row | None = None) -> list[TwinPair]:
    """Identical numeric column pairs and which twin to drop.

    Two passes.  The first takes per-column fingerprints (null count, minimum,
    maximum and mean), unless ``prints`` has the result of ``column_prints`` over the
    candidates; two columns can only agree within ``tol`` on every row when
    their fingerprints agree, so only those pairs are compared row by row in the
    second pass.  Then, in column order, each earlier column not already chosen is
    compared with every later column not yet chosen.  The later twin is dropped, or
    the earlier one if the later is protected, or neither if both are.
    """
    cands = list(candidates)
    if len(cands) < 2:
        return []
    prints = prints or df.agg(*column_prints(cands)).first()

    def may_match(i: int, j: int) -> bool:
        if prints[f"_n{i}"] != prints[f"_n{j}"]:
            return False
        for part, slack in (("_lo", 0.0), ("_hi", 0.0), ("_mu", 1e-12)):
            # The extremes are values of the columns; the mean also carries summation rounding.
            x, y = prints[f"{part}{i}"], prints[f"{part}{j}"]
            if (x is None) != (y is None) or (x is not None and abs(x - y) > tol + slack * max(abs(x), abs(y), 1.0)):
                return False
        return True

    pairs = [(a, b) for i, a in enumerate(cands) for j, b in enumerate(cands) if i < j and may_match(i, j)]
    gaps = {}
    if pairs:
        aggs = []
        for k, (a, b) in enumerate(pairs):
            x, y = _double(a), _double(b)
            aggs += [f"count_if(({x} IS NULL) <> ({y} IS NULL) OR abs({x} - {y}) > {tol!r}) AS d{k}",
                     f"coalesce(max(abs({x} - {y})), 0D) AS m{k}"]
        row = df.agg(*[F.expr(a) for a in aggs]).first()
        gaps = {pair: row[f"m{k}"] for k, pair in enumerate(pairs) if not row[f"d{k}"]}
    chosen: set[str] = set()
    out: list[TwinPair] = []
    for i, a in enumerate(cands):
        if a in chosen:
            continue
        for b in cands[i + 1:]:
            if b in chosen or (a, b) not in gaps:
                continue
            drop = b if b not in protected else a if a not in protected else None
            out.append(TwinPair(a, b, float(gaps[a, b]), drop))
            if drop is not None:
                chosen.add(drop)
    return out


def code_to_text(df: DataFrame, col: str) -> DataFrame:
    """Integral numeric code to digit text (725.0 -> '725'); null stays null; a fraction fails."""
    x = q(col).cast("double")
    bad = df.agg(F.count_if(x.isNotNull() & (x != F.floor(x))).alias("bad")).first()["bad"]
    if bad:
        raise CheckFailed(f"{bad} values of {col} are not integral")
    return df.withColumn(col, x.cast("bigint").cast("string"))


@dataclass
class Imputation:
    rows: list = field(default_factory=list)  # (column, nulls, fill_number, fill_text)

    def fills(self) -> dict:
        return {c: (num if num is not None else txt) for c, _, num, txt in self.rows}


def fit_imputation(df: DataFrame, fill_text: str = "Unknown") -> Imputation:
    """Null counts per column; exact medians for numeric columns that have nulls."""
    counts = df.agg(*[F.count_if(q(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]).first()
    with_nulls = [(c, counts[f"n{i}"]) for i, c in enumerate(df.columns) if counts[f"n{i}"]]
    numeric = set(numeric_columns(df))
    num_cols = [c for c, _ in with_nulls if c in numeric]
    medians = {}
    if num_cols:
        for r in multi_quantiles(df, num_cols, [0.5]).collect():
            medians[r["column_name"]] = r["value"]
    imp = Imputation()
    for c, n in with_nulls:
        if c in numeric:
            imp.rows.append((c, int(n), medians.get(c), None))
        else:
            imp.rows.append((c, int(n), None, fill_text))
    return imp


def apply_imputation(df: DataFrame, imp: Imputation) -> DataFrame:
    fills = imp.fills()
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    exprs = []
    for c in df.columns:
        if c in fills and fills[c] is not None:
            exprs.append(F.coalesce(q(c), F.lit(fills[c]).cast(types[c])).alias(c))
        else:
            exprs.append(q(c))
    return df.select(*exprs)


def require_no_nulls(df: DataFrame) -> None:
    counts = df.agg(*[F.count_if(q(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]).first()
    left = {c: counts[f"n{i}"] for i, c in enumerate(df.columns) if counts[f"n{i}"]}
    if left:
        raise CheckFailed(f"nulls remain after imputation: {left}")


@dataclass(frozen=True)
class LogReport:
    source_column: str
    added_column: str
    skew_before: float | None
    skew_after: float | None
    added: bool


def log_transforms(df: DataFrame, log_cols: Sequence[tuple[str, str]], signed_cols: Sequence[tuple[str, str]],
                   gated_cols: Sequence[tuple[str, str]], gate: float = 1.0) -> tuple[DataFrame, list[LogReport]]:
    """Add ln(1 + x) columns, signed-log columns, and skew-gated ln(1 + x) columns.

    Skewness (adjusted G1) before and after each transform comes from one aggregate.
    A negative input to ln(1 + x) fails the job.
    """
    plain = list(log_cols) + list(gated_cols)
    neg = df.agg(*[F.count_if(q(s) < 0).alias(f"n{i}") for i, (s, _) in enumerate(plain)]).first() if plain else {}
    for i, (s, _) in enumerate(plain):
        if neg[f"n{i}"]:
            raise CheckFailed(f"{neg[f'n{i}']} negative values of {s}; ln(1 + x) needs x >= 0")
    specs = ([(s, a, F.log1p(q(s).cast("double")), False) for s, a in log_cols]
             + [(s, a, signed_log(q(s).cast("double")), False) for s, a in signed_cols]
             + [(s, a, F.log1p(q(s).cast("double")), True) for s, a in gated_cols])
    aggs = []
    for i, (s, a, e, _) in enumerate(specs):
        aggs += [adjusted_skewness(q(s).cast("double")).alias(f"b{i}"), adjusted_skewness(e).alias(f"a{i}")]
    sk = df.agg(*aggs).first()
    reports, new_cols = [], {}
    for i, (s, a, e, gated) in enumerate(specs):
        before, after = sk[f"b{i}"], sk[f"a{i}"]
        add = (not gated) or (before is not None and abs(before) > gate)
        reports.append(LogReport(s, a, before, after, add))
        if add:
            new_cols[a] = e
    return df.withColumns(new_cols), reports


def undo_signed_log(z: Column) -> Column:
    return inverse_signed_log(z)


def top_level_table(df: DataFrame, cols: Sequence[str], n: int = 10, other: str = "Other") -> DataFrame:
    """Per column and label: lines, rank (lines desc, label asc), kept, grouped label and 'Other' clash."""
    long = df.select(*[q(c) for c in cols]).unpivot([], list(cols), "column_name", "label")
    counts = long.groupBy("column_name", "label").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    w = Window.partitionBy("column_name").orderBy(F.col("lines").desc(), F.col("label").asc_nulls_last())
    wc = Window.partitionBy("column_name")
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.select(
        "column_name", "label", "lines", "rank", (F.col("rank") <= n).alias("kept"),
        F.when(F.col("rank") <= n, F.col("label")).otherwise(F.lit(other)).alias("grouped_label"),
        F.max(F.coalesce(F.col("label") == other, F.lit(False))).over(wc).alias("other_clash"))


def top_levels(df: DataFrame, cols: Sequence[str], n: int = 10) -> dict[str, list[str]]:
    """The n most frequent labels of each column (ties by label), read back as small lists."""
    kept = top_level_table(df, cols, n).where(F.col("kept")).select("column_name", "label").collect()
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in kept:
        out[r["column_name"]].append(r["label"])
    return out


def grouped_expr(col: str, keep: Sequence[str], other: str = "Other") -> Column:
    """The label when it is one of ``keep``, else ``other``."""
    return F.when(q(col).isin(*keep), q(col)).otherwise(F.lit(other))


def one_hot_plan(df: DataFrame, sources: Mapping[str, Column]) -> list[tuple[str, str, str, int]]:
    """(source column, level, indicator name, lines) per level, levels in ascending order.

    Fails when two indicator names, or an indicator and an existing column, are equal
    ignoring case (Spark resolves column names case-insensitively).
    """
    names = list(sources)
    long = df.select(*[sources[s].cast("string").alias(s) for s in names]).unpivot(
        [], names, "source_column", "level")
    counts = long.groupBy("source_column", "level").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    rows = counts.collect()  # each becomes a column of the encoded table
    plan = sorted(((r["source_column"], r["level"], f"{r['source_column']}_{r['level']}", r["lines"]) for r in rows),
                  key=lambda t: (names.index(t[0]), t[1] is None, t[1] or ""))
    seen = {c.lower(): c for c in df.columns}
    for _, _, ind, _ in plan:
        if ind.lower() in seen:
            raise CheckFailed(f"indicator name {ind!r} clashes with column {seen[ind.lower()]!r}")
        seen[ind.lower()] = ind
    return plan


def add_one_hot(df: DataFrame, sources: Mapping[str, Column], plan: Sequence[tuple[str, str, str, int]]) -> DataFrame:
    """Add one 0/1 bigint indicator per planned level; the source columns are kept."""
    cols = {ind: (sources[src].cast("string").eqNullSafe(F.lit(level))).cast("bigint")
            for src, level, ind, _ in plan}
    return df.select("*", *[e.alias(n) for n, e in cols.items()])


def derive_targets(df: DataFrame, late_col: str, profit_col: str) -> DataFrame:
    """Add late (copied) and loss (profit < 0) and fail unless both are non-null 0/1."""
    late = q(late_col).cast("bigint")
    bad = df.agg(F.count_if(late.isNull() | ~late.isin(0, 1) | q(profit_col).isNull()).alias("b")).first()["b"]
    if bad:
        raise CheckFailed(f"{bad} rows have a late flag outside 0/1 or a null profit")
    return df.withColumns({"late": late, "loss": (q(profit_col) < 0).cast("bigint")})
