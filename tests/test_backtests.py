"""Backtests from deliveries to comparison tables, with small learners."""

import datetime as dt
import math
import os
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfolio.learners.boosting import Boosting
from panelfolio.learners.catalog import Learner
from panelfolio.learners.growing import Recipe
from panelfolio.operators.portfolio import daily_risk_free, monthly_risk_free
from panelfolio.plans import backtest
from panelfolio.sources.tables import read_index, read_panel, read_tbill
from panelfolio.store import TableStore

SMALL = {
    "tree": Learner(Recipe(min_leaf=30)),
    "extra": Learner(Recipe(trees=5, min_leaf=30, fraction=0.5, random_thresholds=True)),
    "boost": Learner(Boosting(max_iter=3, min_leaf=30)),
}


@pytest.fixture
def tables(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def recomputed(spark, tables: str, scores: list, k: int) -> tuple:
    """The comparison's columns for one model, worked out one row after the other."""
    rates = {(r.yr, r.mo): r.rf for r in monthly_risk_free(daily_risk_free(read_tbill(spark, tables))).collect()}
    index = [(r.Year, r.Month) for r in read_index(spark, tables).collect()]
    returns, excess = [], []
    for month in sorted({(r.yr, r.mo) for r in scores}):
        own = [r for r in scores if (r.yr, r.mo) == month]
        rank = lambda s, own=own: sum(o.score > s for o in own) + (sum(o.score == s for o in own) + 1) / 2
        held = [r.ret for r in own if rank(r.score) <= k and r.ret is not None]
        if held:
            times = max(1, index.count(month))
            returns += [sum(held) / len(held)] * times
            excess += [sum(held) / len(held) - rates[month]] * times if month in rates else []
    mean, middle = sum(returns) / len(returns), sum(excess) / len(excess)
    error = math.sqrt(sum((r - mean) ** 2 for r in returns)) / len(returns)
    spread = math.sqrt(sum((e - middle) ** 2 for e in excess) / (len(excess) - 1))
    return len(returns), mean, error, mean / error, len(excess), middle / spread * math.sqrt(12)


def check_comparison(spark, tables: str, store: TableStore, scores: dict, compared: list, k: int) -> None:
    assert {r.model for r in compared} == set(scores)
    for r in compared:
        expected = recomputed(spark, tables, scores[r.model], k)
        assert (r.n_months, r.mean_ret, r.std_err, r.t_stat, r.n_sharpe_months, r.sharpe) == pytest.approx(expected, rel=1e-7)


def test_comparison_follows_from_the_written_scores(spark, tables, monkeypatch):
    monkeypatch.setattr(backtest, "LEARNERS", SMALL)
    store = TableStore.for_run(spark, "test_compare")
    compared = backtest.compare_models(spark, tables, store, k=10).collect()
    scores = {name: store.read(f"scores_{name}").collect() for name in SMALL}
    check_comparison(spark, tables, store, scores, compared, 10)
    # Boosting can score records with missing features, which the others leave out.
    assert len(scores["boost"]) > len(scores["tree"]) == len(scores["extra"])


class Waiting:
    """A learner that fits only while another one does."""

    takes_missing = False

    def __init__(self, both: threading.Barrier):
        self.both = both

    def fit(self, train, features):
        self.both.wait(timeout=60)
        return SMALL["tree"].fit(train, features)


def test_learners_are_fitted_side_by_side(spark, tables, monkeypatch):
    both = threading.Barrier(2)
    monkeypatch.setattr(backtest, "LEARNERS", {"one": Waiting(both), "two": Waiting(both)})
    one, two = backtest.compare_models(spark, tables, TableStore.for_run(spark, "test_side_by_side"), k=10).orderBy("model").collect()
    assert one[1:] == pytest.approx(two[1:], rel=1e-7) and one.n_months > 0


def test_nothing_held_gives_a_row_without_months(spark, tables):
    """A hundred records that tie for first place are all left out of the top ten."""
    rows = [("m", f"{i:08d}", dt.date(2016, 1, 31), 2016, 1, 0.5, 0.1) for i in range(100)]
    scores = spark.createDataFrame(rows, "model string, gvkey string, datadate date, yr int, mo int, score double, ret double")
    store = TableStore.for_run(spark, "test_empty")
    got = backtest.evaluate_scores(spark, tables, scores, store, ["m", "other"], k=10).collect()
    assert sorted((r.model, r.n_months, r.mean_ret, r.n_sharpe_months) for r in got) == [("m", 0, None, 0), ("other", 0, None, 0)]
    assert store.read("holdings").columns[:3] == ["model", "gvkey", "datadate"] and store.read("holdings").isEmpty()


def test_dropped_inputs_are_compared_on_the_same_rows(spark, tables):
    store, some = TableStore.for_run(spark, "test_dropped"), {name: SMALL[name] for name in ("tree", "boost")}
    got = backtest.dropped_inputs(spark, tables, store, some, k=10).collect()
    assert {(r.model, r.inputs) for r in got} == {(m, i) for m in some for i in ("with", "without")}
    keys = set()
    for inputs, width in (("with", 42), ("without", 40)):
        run = TableStore(spark, store.path(inputs))
        scores = {name: run.read(f"scores_{name}").collect() for name in some}
        check_comparison(spark, tables, run, scores, [r for r in got if r.inputs == inputs], 10)
        keys |= {frozenset((r.gvkey, r.datadate) for r in rows) for rows in scores.values()}
        names = run.read("model_tree/settings").first().features
        assert len(names) == width and ({"atq", "dvpspq"} <= set(names)) == (inputs == "with") and "ret" not in names
    assert len(keys) == 1 and {r.n_test for r in got} == {len(keys.pop())}
    panel = backtest.prepared_rows(backtest.current_panel(read_panel(spark, tables))).where("yr < 2016").toPandas()
    every = [*backtest.feature_columns(), "atq", "dvpspq", "ret"]
    assert {r.n_train for r in got} == {int(panel[every].notna().all(axis=1).sum())}
    with pytest.raises(ValueError, match="label"):
        backtest.dropped_inputs(spark, tables, store, some, dropped=("ret",))


def test_linear_baseline_has_the_smallest_squared_error(spark, tables, monkeypatch):
    stores = []
    fresh = TableStore.for_run
    monkeypatch.setattr(TableStore, "for_run", lambda *a: stores.append(fresh(*a)) or stores[-1])
    assert [r.model for r in backtest.run_linear_baseline_backtest(spark, tables).collect()] == ["linear"]
    known = {r.term: r.coefficient for r in stores[0].read("model_linear").collect()}
    weights = [known[name] for name in ("constant", *backtest.feature_columns())]
    train = stores[0].read("feature_matrix").where("sample = 'train' AND complete").collect()
    x, y = np.array([[1.0, *r.features] for r in train]), np.array([r.label for r in train])
    scale = np.abs(x).max(axis=0)
    best = np.linalg.lstsq(x / scale, y, rcond=None)[0]
    errors, least = y - x @ weights, y - x / scale @ best
    assert abs(errors.mean()) < 1e-9 and (errors**2).sum() == pytest.approx((least**2).sum(), rel=1e-8)
