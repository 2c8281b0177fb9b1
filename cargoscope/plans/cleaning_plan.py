"""What cleaning learns from an export, kept so that a later export gets exactly the same columns.

Learning takes four reads of the raw table at most: one aggregate for null counts, column
fingerprints and skewness, one comparison of columns with equal fingerprints, one count of
labels, and the medians of columns with nulls.  Applying a plan is one projection.  Its checks
(unreadable dates, fractional codes, negative amounts, targets that are not 0 or 1, nulls that
remain) are counted while the table is written.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import reduce
import json
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
import pyspark.sql.functions as F

from cargoscope.functions.columns import parse_order_time, signed_log, weekday_monday0, weekday_name
from cargoscope.functions.moments import adjusted_skewness
from cargoscope.operators import cleaning as C
from cargoscope.operators.common import CheckFailed, numeric_columns, q, string_columns
from cargoscope.operators.ordering import multi_quantiles
from cargoscope.plans.domain import LATE, ORDER_TEXT, PROFIT
from cargoscope.plans.policy import DROP_POLICY, GROUPED_COLUMNS, ONE_HOT_COLUMNS, PROTECTED

CODE = "customer_zipcode"
CALENDAR = ["order_ts", "order_year", "order_month", "order_weekday", "order_weekday_name"]
LOGS = {"sales_log": "sales", "benefit_signed_log": PROFIT, "order_item_quantity_log": "order_item_quantity"}
SIGNED_LOGS = ["benefit_signed_log"]
# Logs added only if their source is skewed by more than the gate.
GATED_LOGS, SKEW_GATE = ["order_item_quantity_log"], 1.0
KEPT_LABELS = 10
UNKNOWN, OTHER = "Unknown", "Other"


@dataclass(frozen=True)
class CleaningPlan:
    """The outcome of fitting: everything that depends on the export it was fitted on."""

    originals: list[str]  # columns of the export that stay, in order
    twins: list[str]
    medians: dict[str, float]
    logs: list[str]
    kept: dict[str, list[str]]  # commonest labels of each grouped column
    indicators: list[tuple[str, str, str]]  # source column, level, name

    @property
    def columns(self) -> list[str]:
        """The columns of a cleaned table, in order."""
        return [*self.originals, *CALENDAR, *self.logs, *(f"{c}_grouped" for c in GROUPED_COLUMNS),
                *(name for _, _, name in self.indicators), "late", "loss"]

    def ledger(self, raw_columns: list[str]) -> list[tuple[str, str, str]]:
        """(column, 'dropped' or 'added', reason) for every change of columns."""
        return ([(c, "dropped", reason) for c, reason in DROP_POLICY.items() if c in raw_columns]
                + [(c, "dropped", "twin") for c in self.twins] + [(c, "added", "calendar") for c in CALENDAR]
                + [(c, "added", "log") for c in self.logs] + [(f"{c}_grouped", "added", "grouped") for c in GROUPED_COLUMNS]
                + [(name, "added", "indicator") for _, _, name in self.indicators]
                + [("late", "added", "target"), ("loss", "added", "target")])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the plan to a new folder, as one row of JSON text."""
        spark.createDataFrame([(json.dumps(asdict(self)),)], "plan string").coalesce(1).write.parquet(path)


def load_plan(spark: SparkSession, path: str) -> CleaningPlan:
    """A plan that ``CleaningPlan.save`` has written."""
    saved = json.loads(spark.read.parquet(path).first().plan)
    return CleaningPlan(**saved | {"indicators": [tuple(i) for i in saved["indicators"]]})


def _labels(name: str) -> Column:
    return F.coalesce(q(name).cast("string"), F.lit(UNKNOWN))


def _label_plan(raw: DataFrame) -> tuple[dict[str, list[str]], list[tuple[str, str, str]]]:
    """The commonest labels of the grouped columns, and an indicator for every level of the encoded ones."""
    sources = ONE_HOT_COLUMNS + GROUPED_COLUMNS
    counts = raw.select(*[_labels(c).alias(c) for c in sources]).unpivot([], sources, "source", "label").groupBy(
        "source", "label").agg(F.count(F.lit(1)).alias("lines"))
    commonest = Window.partitionBy("source").orderBy(F.desc("lines"), "label")
    whole = F.col("source").isin(ONE_HOT_COLUMNS) | (F.row_number().over(commonest) <= KEPT_LABELS)
    levels = counts.withColumn("whole", whole).groupBy("source", F.when(F.col("whole"), F.col("label")).otherwise(OTHER)
                                                       .alias("level")).agg(F.max("whole").alias("whole")).collect()
    levels.sort(key=lambda r: (sources.index(r.source), r.level))
    kept = {c: [r.level for r in levels if r.source == c and r.whole] for c in GROUPED_COLUMNS}
    return kept, [(r.source, r.level, f"{r.source}_{r.level}") for r in levels]


def fit_cleaning(raw: DataFrame, carried: tuple[str, ...] = ()) -> CleaningPlan:
    """Learn the plan from a raw export; ``carried`` columns are not part of the export."""
    table = raw.drop(*DROP_POLICY, *carried)
    numbers = numeric_columns(table)
    skewness = [adjusted_skewness(q(LOGS[name]).cast("double")).alias(name) for name in GATED_LOGS]
    facts = table.agg(*C.column_prints(numbers), *skewness).first()
    twins = [p.dropped for p in C.find_twin_columns(table, numbers, PROTECTED, prints=facts) if p.dropped]
    missing = [c for k, c in enumerate(numbers) if facts[f"_n{k}"] and c not in twins and c != CODE]
    medians = {r.column_name: r.value for r in multi_quantiles(table, missing, [0.5]).collect()} if missing else {}
    logs = [name for name in LOGS if name not in GATED_LOGS or abs(facts[name] or 0) > SKEW_GATE]
    kept, indicators = _label_plan(table)
    plan = CleaningPlan([c for c in table.columns if c not in twins], twins, medians, logs, kept, indicators)
    names = [c.lower() for c in plan.columns]
    clashes = sorted({c for c in plan.columns if names.count(c.lower()) > 1})
    if clashes:
        raise CheckFailed(f"column names clash, ignoring case: {clashes}")
    return plan


def apply_plan(raw: DataFrame, plan: CleaningPlan, carried: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned table: the ``carried`` columns of ``raw``, then those of the plan."""
    types, texts = dict(raw.dtypes), string_columns(raw)

    def filled(name: str) -> Column:
        if name == CODE:
            return F.coalesce(q(name).cast("bigint").cast("string"), F.lit(UNKNOWN))
        if name in texts:
            return _labels(name)
        return F.coalesce(q(name), F.lit(plan.medians[name]).cast(types[name])) if name in plan.medians else q(name)

    ts = F.col("order_ts")
    table = raw.select(*carried, *[filled(c).alias(c) for c in plan.originals],
                       parse_order_time(q(ORDER_TEXT)).alias("order_ts")).withColumns({
        "order_year": F.year(ts).cast("bigint"), "order_month": F.month(ts).cast("bigint"),
        "order_weekday": weekday_monday0(ts).cast("bigint"), "order_weekday_name": weekday_name(ts),
        **{name: (signed_log if name in SIGNED_LOGS else F.log1p)(q(LOGS[name]).cast("double")) for name in plan.logs},
        **{f"{c}_grouped": C.grouped_expr(c, plan.kept[c]) for c in GROUPED_COLUMNS},
        "late": q(LATE).cast("bigint"), "loss": (q(PROFIT) < 0).cast("bigint")})
    of = {c: q(f"{c}_grouped") if c in GROUPED_COLUMNS else q(c) for c in ONE_HOT_COLUMNS + GROUPED_COLUMNS}
    indicators = {name: (of[source] == level).cast("bigint").alias(name) for source, level, name in plan.indicators}
    return table.select(*carried, *[indicators.get(c, q(c)) for c in plan.columns])


def _faults(raw: DataFrame, plan: CleaningPlan) -> dict[str, Column]:
    """What makes a row of the export unfit for cleaning."""
    unfilled = [c for c in plan.originals if c not in plan.medians and c != CODE and c not in string_columns(raw)]
    amounts = [q(LOGS[name]) < 0 for name in LOGS if name not in SIGNED_LOGS]
    return {
        f"{ORDER_TEXT} is no month/day/year hour:minute": parse_order_time(q(ORDER_TEXT)).isNull(),
        f"{CODE} has a fraction": q(CODE) != F.floor(q(CODE)),
        "a negative amount has no logarithm": reduce(or_, amounts),
        f"{LATE} is not 0 or 1": ~F.coalesce(q(LATE).isin(0, 1), F.lit(False)),
        "a number is missing, and the plan has no median for it": ~reduce(and_, [q(c).isNotNull() for c in unfilled]),
    }


def write_cleaned(raw: DataFrame, plan: CleaningPlan, path: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """Clean ``raw`` by the plan into a new folder and read it back; an unfit row fails the job.

    The unfit rows are counted by the write itself, without another read of the export.
    """
    faults, seen = _faults(raw, plan), Observation()
    checked = raw.observe(seen, *[F.count_if(fault).alias(f"_{i}") for i, fault in enumerate(faults.values())])
    apply_plan(checked, plan, carried).write.parquet(path)
    found = {what: seen.get.get(f"_{i}") for i, what in enumerate(faults)}
    if any(found.values()):
        raise CheckFailed("; ".join(f"{n} values: {what}" for what, n in found.items() if n))
    return raw.sparkSession.read.parquet(path)
