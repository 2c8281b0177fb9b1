"""Models tested on later orders, saved and applied to arriving lines, and joined to the cleaned table."""

from __future__ import annotations

import os

import numpy as np
import pytest
import pyspark.sql.functions as F

from cargoscope.plans import backtest, late, scored, scorers
from cargoscope.plans.policy import LeakageError
from cargoscope.session import new_work_dir
from cargoscope.sources.tables import keyed_order_lines, order_lines
from cargoscope.streaming import scoring


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return order_lines(spark, os.path.join(data_root, "odd"))


@pytest.fixture(scope="module")
def split(lines):
    cutoff, earlier, later = backtest.split_by_date(lines)
    return cutoff, earlier.cache(), later.cache()


@pytest.fixture(scope="module")
def table(lines):
    frame = lines.toPandas()
    frame["day"] = frame.order_date_text.map(lambda t: "{2:0>4}-{0:0>2}-{1:0>2}".format(*t.split(" ")[0].split("/")))
    return frame


def test_cutoff_is_the_earliest_date_within_the_share(split, table):
    cutoff = str(split[0])
    assert (table.day >= cutoff).mean() <= 0.2
    before = max(d for d in table.day.unique() if d < cutoff)
    assert (table.day >= before).mean() > 0.2
    assert split[1].count() == (table.day < cutoff).sum() and split[2].count() == (table.day >= cutoff).sum()


def rank_area(score: np.ndarray, positive: np.ndarray) -> float:
    """ROC area by comparing every positive with every negative."""
    up, down = score[positive][:, None], score[~positive]
    return float(((up > down) + 0.5 * (up == down)).mean())


def late_terms_by_hand(frame, train):
    """The late-delivery design in NumPy, learned from ``train`` only."""
    counts = train.category_name.value_counts()
    top = sorted(counts.index, key=lambda c: (-counts[c], c))[:10]
    columns = [((frame[c] - train[c].mean()) / train[c].std(ddof=0)).to_numpy() for c in late.NUMERIC]
    for group in [*late.GROUPS, "category_group"]:
        learned, applied = (t.category_name.where(t.category_name.isin(top), "Other") if group == "category_group" else t[group]
                            for t in (train, frame))
        levels = learned.value_counts()
        commonest = min(levels.index, key=lambda v: (-levels[v], v))
        columns += [(applied == v).to_numpy(float) for v in sorted(levels.index) if v != commonest]
    return np.column_stack([np.ones(len(frame)), *columns])


def newton(x, y):
    penalty = np.r_[0.0, np.ones(x.shape[1] - 1)]
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * b)
    return b


def test_backtest_matches_numpy(lines, table, split):
    rows = {r[0]: r[1:] for r in backtest.backtest(lines)}
    assert set(rows) == {"late", "loss", "profit"} and {r[0] for r in rows.values()} == {split[0]}
    old, new = table[table.day < str(split[0])], table[table.day >= str(split[0])]
    coefficients = newton(late_terms_by_hand(old, old), old.late_delivery_risk.to_numpy(float))
    area = rank_area(late_terms_by_hand(new, old) @ coefficients, new.late_delivery_risk.to_numpy() == 1)
    assert rows["late"][3] == pytest.approx(area, abs=2e-5)
    profit = new.benefit_per_order
    constant = 1 - ((profit - old.benefit_per_order.mean()) ** 2).sum() / ((profit - profit.mean()) ** 2).sum()
    assert rows["profit"][4] == pytest.approx(constant, abs=1e-9) and rows["profit"][3] <= 1
    assert 0 <= rows["loss"][3] <= 1 and rows["loss"][4] == rows["late"][4] == 0.5


def test_training_refuses_leaks_and_nulls(split, monkeypatch):
    with pytest.raises(Exception, match="null values"):
        scorers.train(split[1].withColumn("market", F.lit(None).cast("string")), "late")
    monkeypatch.setitem(scorers.RAW_FEATURES, "late", ["delivery_status"])
    with pytest.raises(LeakageError):
        scorers.train(split[1], "late")


def test_stopped_stream_equals_one_batch(spark, split):
    """Labels marked as new are made up for the test."""
    _, earlier, later = split
    base = new_work_dir(spark, "late-scores-test")
    model, incoming, result, state = (os.path.join(base, n) for n in ("model", "incoming", "result", "state"))
    scorers.train(earlier, "late").save(spark, model)
    loaded = scorers.load_model(spark, model)
    new = later.withColumn("market", F.when(F.col("order_item_id") % 5 == 0, "a new market").otherwise(F.col("market")))
    new = new.withColumn("category_name", F.when(F.col("order_item_id") % 7 == 0, "new").otherwise(F.col("category_name")))
    for part in range(3):
        new.where(F.col("order_item_id") % 3 == part).coalesce(2).write.mode("append").parquet(incoming)
        scores = scoring.score_arrivals(spark, incoming, new.schema, model, result, state, max_files_per_trigger=1)
    again = scoring.score_arrivals(spark, incoming, new.schema, model, result, state)
    batch = sorted(map(tuple, scoring.late_scores(new, loaded).collect()))
    assert sorted(map(tuple, scores.collect())) == sorted(map(tuple, again.collect())) == batch
    assert len(batch) == later.count() and all(0 <= p <= 1 and (p >= 0.5) == bool(y) for _, p, y in batch)


def test_scored_lines_keep_every_row(spark, data_root, table):
    folder = os.path.join(data_root, "odd")
    rows = scored.scored_lines(spark, folder).toPandas()
    keys = keyed_order_lines(spark, folder).select("row_key", "order_item_id", "benefit_per_order").toPandas()
    assert len(rows) == len(table) == keys.row_key.nunique() and not rows.isna().any().any()
    both = rows.merge(keys, on="row_key")
    assert (both.order_item_id_x == both.order_item_id_y).all() and (both.benefit_per_order_x == both.benefit_per_order_y).all()
    assert (rows.loss_actual == (rows.benefit_per_order < 0)).all()
    for model in ("late", "loss"):
        assert (rows[f"{model}_split"] == "test").sum() == int(np.ceil(0.2 * len(rows)))
        assert rows.groupby("order_item_id")[f"{model}_probability"].nunique().max() == 1
