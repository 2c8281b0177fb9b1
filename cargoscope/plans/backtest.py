"""Do the models hold on later orders?  Train them on earlier ones and test them on the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
import pyspark.sql.functions as F

from cargoscope.operators import classification as K
from cargoscope.operators.common import result_frame
from cargoscope.plans.domain import TEST_SHARE, checked_order_ts
from cargoscope.plans.scorers import TARGET, TrainedModel, date_cutoff, target, train
from cargoscope.session import published
from cargoscope.sources.tables import order_lines

PREDICTED = "_predicted"
BACKTEST_SCHEMA = "model string, cutoff date, n_train bigint, n_test bigint, score double, baseline double"


def split_by_date(lines: DataFrame, test_share: float = TEST_SHARE) -> tuple[date, DataFrame, DataFrame]:
    """The cut-off date, the lines ordered before it, and those ordered on it or later."""
    day = F.to_date(checked_order_ts())
    cutoff = date_cutoff(lines, day, test_share)
    return cutoff, lines.where(day < F.lit(cutoff)), lines.where(day >= F.lit(cutoff))


def class_scores(trained: TrainedModel, later: DataFrame) -> tuple[float | None, float]:
    """ROC area on later lines, ties worth one half, and that of any constant."""
    scored = trained.score(later, PREDICTED)
    return K.roc_auc(scored, TARGET, PREDICTED), 0.5


def profit_scores(trained: TrainedModel, later: DataFrame, mean_before: float) -> tuple[float | None, float | None]:
    """R squared about the mean of the later lines: of the model, and of the earlier lines' mean."""
    scored = published(trained.score(later, PREDICTED), "scores")
    mean = scored.agg(F.avg(TARGET)).first()[0]
    total, missed, constant = scored.agg(*(F.sum((F.col(TARGET) - c) ** 2)
                                           for c in (F.lit(mean), F.col(PREDICTED), F.lit(mean_before)))).first()
    return (1 - missed / total, 1 - constant / total) if total else (None, None)


def backtest(lines: DataFrame) -> list[tuple]:
    """One row of ``BACKTEST_SCHEMA`` for each model; all it learns comes from the earlier lines."""
    cutoff, earlier, later = split_by_date(lines)
    n_train, mean_before = earlier.agg(F.count(F.lit(1)), F.avg(target("profit"))).first()
    n_test = later.count()
    rows = []
    for model in ("late", "loss", "profit"):
        trained = train(earlier, model)
        scores = profit_scores(trained, later, mean_before) if model == "profit" else class_scores(trained, later)
        rows.append((model, cutoff, n_train, n_test, *scores))
    return rows


def time_split_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the late, loss and profit models on the latest fifth of the lines and write the comparison."""
    rows = backtest(order_lines(spark, data_dir))
    return published(result_frame(spark, rows, BACKTEST_SCHEMA), "time_split_backtest")
