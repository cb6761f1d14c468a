"""Random portfolios against all possible ones."""

import datetime as dt
import itertools

import numpy as np
import pytest

from panelfolio.operators.portfolio import portfolio_returns
from panelfolio.plans.random_picks import draw_places, random_picks_test
from panelfolio.plans.scored import holdings
from panelfolio.store import TableStore


def scored_rows(model, month, returns):
    return [(model, f"{i:04d}", dt.date(2016, month, 28), 2016, month, float(-i), r) for i, r in enumerate(returns)]


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_probability_equals_that_of_all_choices(spark, block_rows):
    """Small pools, whole or cut into blocks, give what counting every choice gives."""
    rng = np.random.default_rng(4)
    pools = {1: rng.normal(0, 0.1, 8).round(3), 2: rng.normal(0, 0.1, 5).round(3), 3: np.array([0.1, 0.1, 0.1, -0.2])}
    rows = [r for month, pool in pools.items() for r in scored_rows("some", month, [None, *map(float, pool)])]
    rows += [r for month, pool in pools.items() for r in scored_rows("all", month, [float(pool[0]), float(pool[1])])]
    rows += scored_rows("nothing", 1, [None, None])
    scored = spark.createDataFrame(rows, "model string, gvkey string, datadate date, yr int, mo int, score double, ret double")
    returns = portfolio_returns(holdings(scored, 4))  # three returns of "some", both of "all"
    found, again = ({r.model: r for r in random_picks_test(TableStore.for_run(spark, "test_random"), s, returns, block_rows=block_rows).collect()}
                    for s in (scored, scored.repartition(3)))
    means = [[np.mean(c) for c in itertools.combinations(pool, 3)] for pool in pools.values()]
    real = np.mean([pool[:3].mean() for pool in pools.values()])
    expected = np.mean([np.mean(c) >= real - 1e-12 for c in itertools.product(*means)])
    assert set(found) == {"some", "all"} and found["some"].n_months == 3
    assert found["some"].mean_ret == pytest.approx(real)
    assert found["some"].pool_ret == pytest.approx(np.mean([pool.mean() for pool in pools.values()]))
    assert found["some"].p_value == pytest.approx(expected, abs=0.01) and found["some"].p_value == again["some"].p_value
    assert found["all"].p_value == 1.0 and found["all"].pool_ret == pytest.approx(found["all"].mean_ret)


def test_all_choices_are_equally_likely():
    places = draw_places(np.random.default_rng(1), 60_000, 6, 3)
    choices, times = np.unique(places, axis=0, return_counts=True)
    assert len(choices) == 20 and (choices[:, :-1] < choices[:, 1:]).all()
    assert abs(times / 60_000 - 0.05).max() < 0.005
