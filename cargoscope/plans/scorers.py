"""Models of late delivery, loss and profit that are trained once, saved, and score other lines later.

A trained model holds everything learned from its training rows: the ten category labels, the
indicator levels, the scaling and the coefficients.  It is saved as one row of JSON text.  A
later category outside the ten counts as 'Other', and any other label unseen in training sets
none of its group's indicators, so a new label never stops a run.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
import json

from pyspark.sql import Column, DataFrame, SparkSession
import pyspark.sql.functions as F

from cargoscope.operators import classification as K
from cargoscope.operators import profiling as Q
from cargoscope.operators import regression as R
from cargoscope.operators.cleaning import top_levels
from cargoscope.operators.common import CheckFailed
from cargoscope.operators.design import Design, balanced_weights, fit_design, fit_scaler, with_weights
from cargoscope.plans import late, profit
from cargoscope.plans.domain import LATE, PROFIT, loss
from cargoscope.plans.loss import SCALED
from cargoscope.plans.policy import guard_features
from cargoscope.session import persist_reliably

TARGET = "_target"
WEIGHT = "_weight"
# Per model: the columns it reads, the terms it makes of them, those it scales, and its target.
RAW_FEATURES = {"late": late.RAW_FEATURES, "loss": profit.RAW_FEATURES, "profit": profit.RAW_FEATURES}
TERMS = {"late": late.late_terms, "loss": profit.order_time_terms, "profit": profit.order_time_terms}
SCALED_TERMS = {"late": late.NUMERIC, "loss": SCALED, "profit": []}


def target(model: str) -> Column:
    """The outcome that ``model`` predicts."""
    return {"late": F.col(LATE).cast("bigint"), "loss": loss(), "profit": F.col(PROFIT).cast("double")}[model]


@dataclass(frozen=True)
class TrainedModel:
    """Everything a model has learned, as plain data."""

    model: str
    categories: list[str]
    indicators: list[list[str]]
    scale: dict[str, list[float]]
    intercept: float
    coefficients: list[float]

    def _fitted(self) -> tuple[Design, K.LogisticFit]:
        numeric, groups = TERMS[self.model](self.categories)
        design = Design(list(numeric), [tuple(i) for i in self.indicators], {}, numeric, groups,
                        {t: tuple(s) for t, s in self.scale.items()})
        return design, K.LogisticFit(design.terms, self.coefficients, self.intercept)

    def prediction(self) -> Column:
        """The probability of the outcome for 'late' and 'loss', dollars for 'profit'."""
        design, fit = self._fitted()
        return fit.linear(design.columns()) if self.model == "profit" else fit.probability(design.columns())

    def score(self, lines: DataFrame, name: str) -> DataFrame:
        """The target of every line and its :meth:`prediction`, named ``name``."""
        design, fit = self._fitted()
        terms = design.select(lines, target(self.model).alias(TARGET))
        return terms.select(TARGET, (fit.linear() if self.model == "profit" else fit.probability()).alias(name))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        spark.createDataFrame([(json.dumps(asdict(self)),)], "fitted string").coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> TrainedModel:
    """A model that ``TrainedModel.save`` has written."""
    return TrainedModel(**json.loads(spark.read.parquet(path).first().fitted))


def train(lines: DataFrame, model: str) -> TrainedModel:
    """Train ``model`` ('late', 'loss' or 'profit') on all of ``lines``, and learn nothing from elsewhere.

    Late delivery and loss are penalised logistic models, loss with balanced class weights;
    profit is least squares.  Refuses leaking features, nulls in the columns it reads, and a
    target without both classes.
    """
    guard_features(model, RAW_FEATURES[model])
    Q.require_complete(lines, RAW_FEATURES[model] + [LATE if model == "late" else PROFIT])
    categories = top_levels(lines, ["category_name"], 10)["category_name"]
    numeric, groups = TERMS[model](categories)
    design = fit_design(lines, numeric, groups)
    if SCALED_TERMS[model]:
        design.scale = fit_scaler(lines, {t: numeric[t] for t in SCALED_TERMS[model]})
    frame = persist_reliably(design.select(lines, target(model).alias(TARGET), F.lit(1.0).alias("const")))
    if model == "profit":
        intercept, *coefficients = R.fit_ols(frame, ["const", *design.terms], [TARGET])[0].coef.tolist()
    else:
        Q.require_binary(frame, TARGET)
        if model == "loss":
            frame = with_weights(frame, F.col(TARGET), balanced_weights(frame, F.col(TARGET)), WEIGHT)
        fit = K.fit_logistic(frame, design.terms, TARGET, weight_col=WEIGHT if model == "loss" else None)
        intercept, coefficients = fit.intercept, fit.coef
    return TrainedModel(model, categories, [list(i) for i in design.indicators],
                        {t: list(s) for t, s in design.scale.items()}, intercept, coefficients)


def date_cutoff(lines: DataFrame, day: Column, latest_share: float = 0.2) -> object:
    """The earliest date that at most ``latest_share`` of all rows reach or pass."""
    days = lines.groupBy(day.alias("day")).count().orderBy(F.desc("day")).collect()  # one row a calendar day
    most, later, cutoff = latest_share * sum(d["count"] for d in days), 0, None
    for d in days:
        later += d["count"]
        if later > most:
            break
        cutoff = d.day
    if cutoff is None:
        raise CheckFailed(f"more than {latest_share:.0%} of the lines share the last order date")
    return cutoff
