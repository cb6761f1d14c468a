"""The panel with its derived inputs rebuilt."""

import datetime as dt
import math
import os

import numpy as np
import pytest

from panelfolio import config as C
from panelfolio.plans import rebuilding
from panelfolio.plans.diagnostics import run_stale_lagged_returns
from panelfolio.sources.tables import panel_schema, read_panel
from tests.frames import compare_with_sql, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuilt_panel_matches_sql_and_is_up_to_date(spark, data_root, folder, monkeypatch):
    stores, fresh = [], rebuilding.TableStore.for_run
    monkeypatch.setattr(rebuilding.TableStore, "for_run", lambda *a: stores.append(fresh(*a)) or stores[-1])
    tables = os.path.join(data_root, folder)
    rebuilt = rebuilding.run_rebuild_model_inputs(spark, tables)
    assert rebuilt.schema == read_panel(spark, tables).schema
    compare_with_sql(rebuilt, duck(tables), rebuilding.REBUILD_MODEL_INPUTS_SQL)
    # Other jobs read the rebuilt panel in the delivered one's place.
    assert run_stale_lagged_returns(spark, stores[0].root).isEmpty()
    assert rebuilding.run_rebuild_model_inputs(spark, stores[0].root).exceptAll(rebuilt).isEmpty()


def test_delivered_values_stay_where_nothing_can_be_worked_out(spark):
    """A full year, then the same with a month missing, doubled, or without a return."""
    def company(name, change):
        rows = [{"gvkey": name, "datadate": dt.date(2015 + i // 12, i % 12 + 1, 28), "ret": 0.01 * i, "lagRet12": 9.0, "lagRet12_std": 9.0,
                 "lagRet2": 9.0, "atq": 0.0, "dlttq": 1.0, "debt": 9.0, "logatq": 9.0, "lagMV2": math.nan, "BM": 9.0, "loglagMV2": 9.0}
                for i in range(13)]
        return change(rows)

    double = lambda rows: [*rows, rows[5] | {"datadate": dt.date(2015, 6, 1)}]
    changes = {"whole": lambda r: r, "gap": lambda r: r[:5] + r[6:], "double": double,
               "null": lambda r: r[:5] + [r[5] | {"ret": None}] + r[6:], "far": lambda r: double(r[:5] + r[6:])[:-1] + [r[4] | {"datadate": dt.date(2015, 5, 1)}]}
    rows = [r for name, change in changes.items() for r in company(name, change)]
    panel = spark.createDataFrame([tuple(r.get(c) for c in C.PANEL_COLUMNS) for r in rows], panel_schema())
    last = {r.gvkey: r for r in rebuilding.rebuild_inputs(panel).where("datadate = '2016-01-28'").collect()}
    returns = np.arange(12) * 0.01
    assert last["whole"].lagRet12 == pytest.approx(np.prod(1 + returns) - 1)
    assert last["whole"].lagRet12_std == pytest.approx(returns.std(ddof=1))
    for name in changes:
        assert last[name].lagRet2 == 0.11
        assert name == "whole" or last[name].lagRet12 == last[name].lagRet12_std == 9.0
        assert (last[name].debt, last[name].logatq, last[name].BM, last[name].loglagMV2) == (9.0,) * 4
