"""Physical plans: pushdown to the scan, broadcast side inputs, one shuffle of the full rows."""

import os

from panelfolio.operators.panel import price_screen
from panelfolio.operators.portfolio import join_benchmark, join_risk_free, monthly_risk_free, daily_risk_free
from panelfolio.plans.universe import current_panel
from panelfolio.sources.tables import read_index, read_panel, read_tbill


def _executed(df) -> str:
    """The final adaptive plan after running ``df`` (without the initial plan)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_price_screen_reaches_the_parquet_scan(spark, data_root):
    df = price_screen(read_panel(spark, os.path.join(data_root, "sf0.01")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(lagPrice2,5.0)" in plan


def test_side_inputs_are_broadcast(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    returns = spark.createDataFrame([("m", 2016, 1, 0.01)], "model string, yr int, mo int, port_ret double")
    rates = monthly_risk_free(daily_risk_free(read_tbill(spark, tables)))
    assert "BroadcastHashJoin" in _executed(join_risk_free(returns, rates))
    assert "BroadcastHashJoin" in _executed(join_benchmark(returns, read_index(spark, tables)))


def test_version_reduction_shuffles_the_full_rows_once(spark, data_root):
    plan = _executed(current_panel(read_panel(spark, os.path.join(data_root, "sf0.01"))))
    assert "ReusedExchange" in plan
    assert plan.count("FileScan parquet") == 1
