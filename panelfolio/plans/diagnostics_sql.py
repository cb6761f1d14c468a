"""Reference SQL (DuckDB dialect) for the diagnostics, used as test oracles."""

from __future__ import annotations

from panelfolio import config as C
from panelfolio.plans.scored_sql import HOLDINGS_CTE, SCORED_CTE
from panelfolio.plans.universe_sql import CURRENT_PANEL_CTE, PREPARED_CTE


def _values(columns: tuple[str, ...], keep: str) -> str:
    """One row per column and prepared row, NaN as null."""
    return " UNION ALL ".join(
        f"SELECT {keep}, '{c}' AS feature, CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS v FROM prepared"
        for c in columns)


def _monthly_rank_corr(source: str, group: str, x: str, y: str) -> str:
    """Ranks as the number of smaller values and half of the equal ones."""
    rank = "rank() OVER (PARTITION BY {g}, yr, mo ORDER BY {v}) + count(*) OVER (PARTITION BY {g}, yr, mo, {v}) / 2.0"
    return f"""
pairs AS (SELECT * FROM {source} WHERE {x} IS NOT NULL AND {y} IS NOT NULL),
ranks AS (SELECT *, {rank.format(g=group, v=x)} AS rx, {rank.format(g=group, v=y)} AS ry FROM pairs),
monthly AS (SELECT {group}, yr, mo, CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr(rx, ry) END AS rc
            FROM ranks GROUP BY ALL)"""


FORECAST_ACCURACY_SQL = f"""
WITH {SCORED_CTE} {_monthly_rank_corr('scored', 'model', 'score', 'ret')},
errors AS (SELECT model, count(*) AS n_rows, avg((ret - score) ** 2) AS mse,
                  1 - sum((ret - score) ** 2) / nullif(sum(ret * ret), 0) AS r2_zero FROM pairs GROUP BY model)
SELECT e.*, count(m.rc) AS n_months, avg(m.rc) AS mean_rank_corr
FROM errors e JOIN monthly m ON e.model = m.model GROUP BY ALL
"""

_CANDIDATES = (*C.FEATURES, "atq", "dvpspq", C.LABEL)

FEATURE_RETURN_CORRELATION_SQL = f"""
WITH {PREPARED_CTE},
long AS ({_values(_CANDIDATES, 'yr, mo, CASE WHEN isnan(ret) THEN NULL ELSE ret END AS label')}),
train AS (SELECT * FROM long WHERE yr < {C.CUTOFF_YEAR}), {_monthly_rank_corr('train', 'feature', 'v', 'label')},
names AS (SELECT unnest({list(_CANDIDATES)}) AS feature)
SELECT n.feature, count(rc) AS n_months, avg(rc) AS mean_rank_corr,
       CASE WHEN count(rc) > 1 AND max(rc) - min(rc) > 1e-12 THEN avg(rc) / (stddev_pop(rc) / sqrt(count(rc))) END AS t_stat
FROM names n LEFT JOIN monthly m ON n.feature = m.feature GROUP BY n.feature
"""

FEATURE_DRIFT_SQL = f"""
WITH {PREPARED_CTE},
long AS ({_values(C.FEATURES, 'yr')}),
sizes AS (SELECT feature, count(v) FILTER (yr < {C.CUTOFF_YEAR}) AS a, count(v) FILTER (yr >= {C.CUTOFF_YEAR}) AS b FROM long GROUP BY feature),
shares AS (
  SELECT feature, count(*) FILTER (yr < {C.CUTOFF_YEAR}) OVER w AS a, count(*) FILTER (yr >= {C.CUTOFF_YEAR}) OVER w AS b
  FROM long WHERE v IS NOT NULL WINDOW w AS (PARTITION BY feature ORDER BY v))
SELECT z.feature, z.a AS n_train, z.b AS n_test, max(abs(s.a / nullif(z.a, 0) - s.b / nullif(z.b, 0))) AS distance
FROM sizes z LEFT JOIN shares s ON z.feature = s.feature GROUP BY ALL
"""

PORTFOLIO_GROWTH_SQL = f"""
WITH {HOLDINGS_CTE},
index_once AS (SELECT yr, mo, avg(index_ret) AS index_ret FROM index_m GROUP BY yr, mo),
rows AS (SELECT r.model, r.yr, r.mo, 1 + coalesce(r.port_ret, 0) AS g, 1 + coalesce(i.index_ret, 0) AS ig
         FROM returns r LEFT JOIN index_once i ON r.yr = i.yr AND r.mo = i.mo),
grown AS (SELECT model, yr, mo, product(g) OVER w AS growth, product(ig) OVER w AS index_growth
          FROM rows WINDOW w AS (PARTITION BY model ORDER BY yr, mo)),
peaks AS (SELECT *, greatest(1.0, max(growth) OVER (PARTITION BY model ORDER BY yr, mo)) AS peak FROM grown)
SELECT *, growth / peak - 1 AS drawdown FROM peaks
"""

STALE_LAGGED_RETURNS_SQL = f"""
WITH {CURRENT_PANEL_CTE},
months AS (SELECT gvkey, year(datadate) * 12 + month(datadate) AS m, count(*) AS n, min(datadate) AS datadate
           FROM current_panel GROUP BY ALL HAVING count(*) = 1)
SELECT c.gvkey, c.datadate, c.lagRet2, p.ret AS previous_ret, p.loaded_at AS previous_loaded_at
FROM months a JOIN months b ON a.gvkey = b.gvkey AND b.m = a.m - 1
JOIN current_panel c ON c.gvkey = a.gvkey AND c.datadate = a.datadate
JOIN current_panel p ON p.gvkey = b.gvkey AND p.datadate = b.datadate
WHERE NOT isnan(c.lagRet2) AND NOT isnan(p.ret) AND c.lagRet2 <> p.ret
"""

MARKET_SLOPE_SQL = f"""
WITH {HOLDINGS_CTE}
SELECT model, count(*) FILTER (excess_ret IS NOT NULL AND index_ret IS NOT NULL) AS n_months,
       regr_intercept(excess_ret, index_ret - rf) AS alpha, regr_slope(excess_ret, index_ret - rf) AS beta
FROM performance GROUP BY model
"""

PREDICTION_DECILE_RETURNS_SQL = f"""
WITH {SCORED_CTE}
sized AS (SELECT *, count(*) OVER (PARTITION BY model, yr, mo) AS n FROM ranked WHERE score IS NOT NULL),
deciles AS (SELECT model, yr, mo, CAST(ceil(10 * score_rank / n) AS INTEGER) AS d, avg(ret) AS r FROM sized GROUP BY ALL),
parts AS (
  SELECT model, CAST(d AS VARCHAR) AS portfolio, r FROM deciles
  UNION ALL SELECT a.model, 'spread', a.r - b.r FROM deciles a JOIN deciles b USING (model, yr, mo) WHERE a.d = 1 AND b.d = 10)
SELECT model, portfolio, count(r) AS n_months, avg(r) AS mean_ret, stddev_pop(r) / sqrt(count(r)) AS std_err,
       CASE WHEN count(r) > 1 AND stddev_pop(r) > 0 THEN avg(r) / (stddev_pop(r) / sqrt(count(r))) END AS t_stat
FROM parts WHERE r IS NOT NULL GROUP BY model, portfolio
"""

BREAKEVEN_TRADING_COST_SQL = f"""
WITH {HOLDINGS_CTE},
sizes AS (SELECT model, yr, mo, count(*) AS n FROM holdings GROUP BY ALL),
months AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY yr, mo) AS step FROM sizes),
weights AS (SELECT m.model, m.step, h.gvkey, count(*) / any_value(m.n) AS w FROM holdings h JOIN months m USING (model, yr, mo) GROUP BY ALL),
traded AS (
  SELECT m.model, m.yr, m.mo,
         coalesce((SELECT sum(abs(a.w - coalesce(b.w, 0))) FROM weights a
                   LEFT JOIN weights b ON b.model = a.model AND b.gvkey = a.gvkey AND b.step = a.step - 1
                   WHERE a.model = m.model AND a.step = m.step), 0)
         + coalesce((SELECT sum(b.w) FROM weights b WHERE b.model = m.model AND b.step = m.step - 1 AND NOT EXISTS (
                       SELECT 1 FROM weights a WHERE a.model = b.model AND a.gvkey = b.gvkey AND a.step = b.step + 1)), 0) AS traded
  FROM months m)
SELECT p.model, count(active_ret) AS n_months, avg(active_ret) AS mean_active_ret,
       avg(traded) FILTER (active_ret IS NOT NULL) AS mean_traded,
       avg(active_ret) / nullif(avg(traded) FILTER (active_ret IS NOT NULL), 0) AS breakeven_cost
FROM performance p JOIN traded t USING (model, yr, mo) GROUP BY p.model
"""

PANEL_VERSION_HISTORY_SQL = f"""
WITH versions AS (SELECT DISTINCT {', '.join(C.PANEL_COLUMNS)} FROM stock_panel WHERE datadate IS NOT NULL),
deliveries AS (SELECT gvkey, datadate, loaded_at, count(*) AS n FROM versions GROUP BY ALL),
ends AS (SELECT *, lead(loaded_at) OVER (PARTITION BY gvkey, datadate ORDER BY loaded_at) AS valid_to FROM deliveries)
SELECT v.*, e.valid_to FROM versions v JOIN ends e USING (gvkey, datadate, loaded_at) WHERE e.n = 1
"""
