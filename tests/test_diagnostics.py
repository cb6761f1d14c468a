"""Diagnostics on small tables with known answers."""

import datetime as dt
import math

import numpy as np
import pytest

from panelfolio import config as C
from panelfolio.operators.correlation import distribution_distance, rank_correlation
from panelfolio.operators.versions import as_known_at, version_history
from panelfolio.plans import diagnostics
from panelfolio.plans.diagnostics_sql import MARKET_SLOPE_SQL
from panelfolio.plans.universe import current_panel
from panelfolio.sources.tables import read_panel
from panelfolio.store import TableStore
from tests.frames import compare_with_sql, duck


def test_rank_correlation_shares_ranks_and_skips_incomplete_rows(spark):
    rows = [("a", 1.0, 2.0), ("a", 1.0, 3.0), ("a", 2.0, 3.0), ("a", None, 9.0), ("a", 9.0, None)]
    rows += [("b", float(i), 5.0 * i - 2) for i in range(9)] + [("c", 1.0, 1.0)] + [("d", float(i), 4.0) for i in range(3)]
    got = {r.g: r.rank_corr for r in rank_correlation(spark.createDataFrame(rows, "g string, x double, y double"), ["g"]).collect()}
    assert got["a"] == pytest.approx(np.corrcoef([1.5, 1.5, 3], [1, 2.5, 2.5])[0, 1])
    assert got["b"] == 1.0 and got["c"] is None and got["d"] is None


def test_distribution_distance(spark):
    """Values in many ranges give what comparing both shares at every value gives."""
    rng = np.random.default_rng(5)
    values = {"example": ([1.0, 2, 3, 4], [3.0, 4, 5, 6]), "alone": ([1.0], []), "far": ([1.0] * 50, [2.0]),
              "ties": (rng.integers(0, 9, 500).astype(float), rng.integers(2, 12, 300).astype(float)),
              "normal": (rng.normal(size=900), rng.normal(0.2, 2, 700))}
    rows = [(f, side == 0, float(v)) for f, sides in values.items() for side in (0, 1) for v in sides[side]] + [("example", True, None)]
    table = spark.createDataFrame(rows, "feature string, first boolean, value double")
    got = {r.feature: r for r in distribution_distance(TableStore.for_run(spark, "test_distance"), table).collect()}
    assert got["example"].distance == 0.5 and got["example"].n_first == 4
    assert got["alone"].distance is None and got["far"].distance == 1.0
    for name in ("ties", "normal"):
        a, b = (np.sort(v) for v in values[name])
        at = np.concatenate([a, b])
        expected = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert got[name].distance == pytest.approx(expected)


def performance(spark, rows):
    return spark.createDataFrame(rows, "model string, excess_ret double, index_ret double, rf double")


def test_growth_follows_its_example_and_survives_a_total_loss(spark):
    rows = [("m", 2016, 11, 0.1), ("m", 2016, 12, -0.5), ("m", 2017, 1, 0.2), ("m", 2017, 3, None), ("m", 2017, 4, -1.0), ("m", 2017, 5, 3.0)]
    index = [(2016, 11, 0.1), (2016, 11, 0.3), (2016, 12, float("nan")), (2017, 2, 0.5), (2017, 5, 1.0)]
    got = diagnostics.portfolio_growth(
        spark.createDataFrame(rows, "model string, yr int, mo int, port_ret double"),
        spark.createDataFrame(index, "Year int, Month int, sp500_ret_m double")).orderBy("yr", "mo").collect()
    assert [r.growth for r in got] == pytest.approx([1.1, 0.55, 0.66, 0.66, 0, 0])
    assert [r.index_growth for r in got] == pytest.approx([1.2, 1.2, 1.2, 1.2, 1.2, 2.4])
    assert {round(r.peak, 9) for r in got} == {1.1}
    assert [r.drawdown for r in got] == pytest.approx([0, -0.5, -0.4, -0.4, -1, -1])


def test_stale_lagged_returns_across_a_year_and_with_ambiguous_months(spark):
    day, at = dt.date, dt.datetime(2016, 3, 1)
    rows = [("1", day(2015, 12, 31), 0.0, 0.03), ("1", day(2016, 1, 29), 0.02, 0.04), ("1", day(2016, 2, 29), 0.04, 0.01),
            ("1", day(2016, 4, 30), 0.9, 0.0), ("01", day(2016, 3, 31), 0.5, 0.0),
            ("2", day(2016, 1, 29), 0.0, 0.01), ("2", day(2016, 1, 31), 0.0, 0.01), ("2", day(2016, 2, 29), 0.5, 0.01), ("2", day(2016, 3, 31), None, 0.0),
            ("3", day(2016, 1, 31), 0.0, math.nan), ("3", day(2016, 2, 29), 0.1, 0.2), ("3", day(2016, 3, 31), math.nan, 0.2)]
    table = spark.createDataFrame([(*r, at) for r in rows], "gvkey string, datadate date, lagRet2 double, ret double, loaded_at timestamp")
    assert [tuple(r) for r in diagnostics.stale_lagged_returns(table).collect()] == [("1", day(2016, 1, 29), 0.02, 0.03, at)]


def test_market_regression_matches_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        compare_with_sql(diagnostics.run_market_alpha_beta(spark, tables).select("model", "n_months", "alpha", "beta"), duck(tables), MARKET_SLOPE_SQL)


def test_the_return_itself_stands_out_among_the_inputs(spark, data_root):
    got = {r.feature: r for r in diagnostics.run_feature_return_correlation(spark, f"{data_root}/sf0.01").collect()}
    assert len(got) == 43 and got["ret"].mean_rank_corr == 1.0 and got["ret"].t_stat is None
    assert got["VIX"].n_months == 0  # equal for all rows of a month
    assert all(abs(r.mean_rank_corr or 0) < 0.5 for f, r in got.items() if f != "ret")


def test_breakeven_cost_counts_every_change_of_weight(spark):
    held = [("m", 2016, 1, "A"), ("m", 2016, 1, "B"), ("m", 2016, 3, "A"), ("m", 2016, 3, "B"), ("m", 2016, 3, "C"), ("m", 2016, 4, "D")]
    perf = [("m", 2016, 1, 0.1), ("m", 2016, 3, 0.1), ("m", 2016, 4, 0.4), ("m", 2016, 4, None)]
    got = diagnostics.breakeven_cost(spark.createDataFrame(held, "model string, yr int, mo int, gvkey string"),
                                     spark.createDataFrame(perf, "model string, yr int, mo int, active_ret double")).first()
    assert got.n_months == 3 and got.mean_traded == pytest.approx((1 + 2 / 3 + 2) / 3)
    assert got.breakeven_cost == pytest.approx(0.2 / got.mean_traded)


@pytest.mark.parametrize("moment", [dt.datetime(2012, 1, 1), dt.datetime(2018, 6, 1), dt.datetime(2030, 1, 1)])
def test_the_history_gives_the_panel_as_it_was_known(spark, data_root, moment):
    panel = read_panel(spark, f"{data_root}/odd").where("datadate IS NOT NULL")
    history = version_history(panel, C.PANEL_KEYS, "loaded_at", C.PANEL_COLUMNS)
    then = as_known_at(history, moment).select(*C.PANEL_COLUMNS)
    expected = current_panel(panel.where(panel.loaded_at <= moment)).select(*C.PANEL_COLUMNS)
    assert then.count() == expected.count() > 100
    assert then.exceptAll(expected).isEmpty()
