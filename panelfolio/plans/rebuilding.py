"""Rebuild the model inputs that follow from other panel values.

Restated returns and prices leave the delivered lagged returns, ratios and
logarithms out of date.  The rebuilt panel has the form of the delivered one, so
every job can read it in its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfolio import config as C
from panelfolio.functions.columns import nan_to_null
from panelfolio.plans.universe import current_panel
from panelfolio.plans.universe_sql import CURRENT_PANEL_CTE
from panelfolio.sources.tables import read_panel
from panelfolio.store import TableStore

RATIOS = {"debt": ("dlttq", "atq"), "cash": ("cheq", "atq"), "sale": ("saleq", "atq"), "BM": ("ceqq", "lagMV2")}
LOGARITHMS = {
    "loglagPrice2": "lagPrice2", "loglagVOL12": "lagVOL12", "loglagMV2": "lagMV2", "logatq": "atq", "loglagVOL2": "lagVOL2",
}


def past_returns() -> dict[str, Column]:
    """Return inputs from the company's own records of the month and of the twelve months before.

    Null unless each of these months has exactly one record, with a return.
    """
    company = Window.partitionBy("gvkey").orderBy(F.year("datadate") * 12 + F.month("datadate"))
    ret, one = nan_to_null(C.LABEL), F.lit(1)
    month, year = company.rangeBetween(-1, -1), company.rangeBetween(-12, -1)
    # Twelve records in twelve different calendar months are one for each.
    months = F.bit_or(F.expr("shiftleft(1, month(datadate))")).over(year)
    whole = (F.count(one).over(year) == 12) & (F.count(ret).over(year) == 12) & (F.bit_count(months) == 12)
    return {
        "lagRet2": F.when(F.count(one).over(month) == 1, F.first(ret).over(month)),
        "lagRet12": F.when(whole, F.product(1 + ret).over(year) - 1),
        "lagRet12_std": F.when(whole, F.stddev_samp(ret).over(year)),
    }


def rebuild_inputs(current: DataFrame) -> DataFrame:
    """``current`` with its derived inputs worked out anew; where that can't be done, the delivered value stays.

    It can't where a month has no record or several, a value is null or NaN, a
    divisor is zero, or a logarithm's operand isn't positive.
    """
    anew = past_returns()
    anew |= {name: F.when(F.col(under) != 0, nan_to_null(over) / nan_to_null(under)) for name, (over, under) in RATIOS.items()}
    anew |= {name: F.when(F.col(of) > 0, F.log(nan_to_null(of))) for name, of in LOGARITHMS.items()}
    return current.select(*(F.coalesce(anew[c], F.col(c)).alias(c) if c in anew else F.col(c) for c in C.PANEL_COLUMNS))


def run_rebuild_model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rebuilt panel as a table that can stand in for the delivered one."""
    rebuilt = rebuild_inputs(current_panel(read_panel(spark, tables_dir)))
    return TableStore.for_run(spark, "rebuild_model_inputs").write(rebuilt, f"{C.PANEL_TABLE}.parquet")


_REPLACED = ", ".join(
    [f"coalesce(CASE WHEN {b} <> 0 AND NOT isnan({a}) AND NOT isnan({b}) THEN {a} / {b} END, {n}) AS {n}" for n, (a, b) in RATIOS.items()]
    + [f"coalesce(CASE WHEN {a} > 0 AND NOT isnan({a}) THEN ln({a}) END, {n}) AS {n}" for n, a in LOGARITHMS.items()])

REBUILD_MODEL_INPUTS_SQL = f"""
WITH {CURRENT_PANEL_CTE},
months AS (
  SELECT gvkey, year(datadate) * 12 + month(datadate) AS m, any_value(ret) AS r FROM current_panel
  GROUP BY ALL HAVING count(*) = 1 AND count(ret) = 1 AND NOT isnan(any_value(ret))),
lagged AS (
  SELECT c.gvkey, c.datadate, max(r) FILTER (m = year(c.datadate) * 12 + month(c.datadate) - 1) AS last,
         CASE WHEN count(*) = 12 THEN product(1 + r) - 1 END AS year_ret, CASE WHEN count(*) = 12 THEN stddev_samp(r) END AS year_std
  FROM current_panel c JOIN months p ON p.gvkey = c.gvkey
   AND m BETWEEN year(c.datadate) * 12 + month(c.datadate) - 12 AND year(c.datadate) * 12 + month(c.datadate) - 1
  GROUP BY c.gvkey, c.datadate)
SELECT c.* REPLACE (coalesce(last, lagRet2) AS lagRet2, coalesce(year_ret, lagRet12) AS lagRet12,
                    coalesce(year_std, lagRet12_std) AS lagRet12_std, {_REPLACED})
FROM current_panel c LEFT JOIN lagged USING (gvkey, datadate)
"""
