"""Reference SQL (DuckDB dialect) for the rate and outside-score jobs, used as test oracles.

The average rank is stated differently from the Spark job: rows scoring higher
plus the mean of the positions shared by the tie group.
"""

from __future__ import annotations

from panelfolio import config as C
from panelfolio.plans.universe_sql import PREPARED_CTE

_PRED_ALL = ", ".join(C.PREDICTION_COLUMNS)

DAILY_RISK_FREE_SQL = """
SELECT Date AS rate_date, CAST(year(Date) AS INTEGER) AS yr, CAST(month(Date) AS INTEGER) AS mo,
       DGS3MO / 1200.0 AS rf
FROM tbill_daily WHERE Date IS NOT NULL AND DGS3MO IS NOT NULL AND NOT isnan(DGS3MO)
"""

MONTHLY_RISK_FREE_CTE = f"""
monthly_rf AS (
  SELECT yr, mo, avg(rf) AS rf, count(*) AS n_days FROM ({DAILY_RISK_FREE_SQL}) GROUP BY yr, mo)
"""

MONTHLY_RISK_FREE_SQL = f"WITH {MONTHLY_RISK_FREE_CTE} SELECT * FROM monthly_rf"

CURRENT_PREDICTIONS_CTE = f"""
p_latest AS (SELECT gvkey, datadate, max(scored_at) AS mx FROM test_predictions GROUP BY gvkey, datadate),
p_at_latest AS (
  SELECT DISTINCT p.{_PRED_ALL.replace(', ', ', p.')} FROM test_predictions p JOIN p_latest l
    ON p.gvkey = l.gvkey AND p.datadate = l.datadate AND p.scored_at = l.mx),
p_versions AS (SELECT gvkey, datadate, count(*) AS nv FROM p_at_latest GROUP BY gvkey, datadate),
current_predictions AS (
  SELECT a.* FROM p_at_latest a JOIN p_versions v ON a.gvkey = v.gvkey AND a.datadate = v.datadate
  WHERE v.nv = 1)
"""

SCORED_CTE = PREPARED_CTE + "," + CURRENT_PREDICTIONS_CTE + f""",
tests AS (
  SELECT gvkey, datadate, yr, mo, CASE WHEN isnan(ret) THEN NULL ELSE ret END AS ret
  FROM prepared WHERE yr >= {C.CUTOFF_YEAR}),
joined AS (SELECT t.*, p.tree_pred, p.forest_pred, p.extra_pred, p.boost_pred
           FROM current_predictions p JOIN tests t ON p.gvkey = t.gvkey AND p.datadate = t.datadate),
scored AS (""" + " UNION ALL ".join(
    f"SELECT '{m}' AS model, gvkey, datadate, yr, mo, CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS score, ret "
    "FROM joined"
    for m, c in C.MODEL_COLUMNS
) + """),
score_counts AS (
  SELECT model, yr, mo, score, count(*) AS n FROM scored WHERE score IS NOT NULL GROUP BY ALL),
score_positions AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY model, yr, mo ORDER BY score DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS higher
  FROM score_counts),
ranked AS (
  SELECT s.*, CASE WHEN s.score IS NULL THEN NULL ELSE p.higher + (p.n + 1) / 2.0 END AS score_rank
  FROM scored s LEFT JOIN score_positions p
    ON s.model = p.model AND s.yr = p.yr AND s.mo = p.mo AND s.score = p.score),
"""

HOLDINGS_CTE = SCORED_CTE + f"""
holdings AS (SELECT * FROM ranked WHERE score_rank <= {C.TOP_K}),
returns AS (
  SELECT model, yr, mo, count(*) AS n_holdings, count(ret) AS n_returns, avg(ret) AS port_ret
  FROM holdings GROUP BY model, yr, mo),
{MONTHLY_RISK_FREE_CTE},
index_m AS (SELECT Year AS yr, Month AS mo, CASE WHEN isnan(sp500_ret_m) THEN NULL ELSE sp500_ret_m END AS index_ret
            FROM index_monthly),
performance AS (
  SELECT r.model, r.yr, r.mo, r.n_holdings, r.port_ret, f.rf, i.index_ret,
         r.port_ret - f.rf AS excess_ret, r.port_ret - i.index_ret AS active_ret
  FROM returns r LEFT JOIN monthly_rf f ON r.yr = f.yr AND r.mo = f.mo
  LEFT JOIN index_m i ON r.yr = i.yr AND r.mo = i.mo)
"""

CURRENT_PREDICTIONS_SQL = f"WITH {CURRENT_PREDICTIONS_CTE} SELECT * FROM current_predictions"

UNMATCHED_PREDICTIONS_SQL = f"""
WITH {PREPARED_CTE}, {CURRENT_PREDICTIONS_CTE}
SELECT p.gvkey, p.datadate,
       CASE WHEN c.gvkey IS NULL THEN 'no_record'
            WHEN year(p.datadate) < {C.CUTOFF_YEAR} THEN 'train_year'
            ELSE 'screened_out' END AS reason
FROM current_predictions p
LEFT JOIN current_panel c ON p.gvkey = c.gvkey AND p.datadate = c.datadate
WHERE NOT EXISTS (SELECT 1 FROM prepared t WHERE t.gvkey = p.gvkey AND t.datadate = p.datadate
                  AND t.yr >= {C.CUTOFF_YEAR})
"""

ATTACH_OUTSIDE_SCORES_SQL = f"WITH {SCORED_CTE} x AS (SELECT 1) SELECT * FROM scored"

AVERAGE_RANK_BY_MONTH_SQL = f"WITH {SCORED_CTE} x AS (SELECT 1) SELECT * FROM ranked"

TOP_K_HOLDINGS_SQL = f"WITH {HOLDINGS_CTE} SELECT * FROM holdings"

HOLDINGS_PER_DATE_SQL = f"""
WITH {HOLDINGS_CTE}
SELECT model, datadate, count(*) AS n FROM holdings GROUP BY model, datadate ORDER BY n DESC, datadate
"""

MONTHLY_PORTFOLIO_RETURNS_SQL = f"WITH {HOLDINGS_CTE} SELECT * FROM returns"

JOIN_RISK_FREE_SQL = f"""
WITH {HOLDINGS_CTE}
SELECT r.model, r.yr, r.mo, r.port_ret, f.rf FROM returns r LEFT JOIN monthly_rf f ON r.yr = f.yr AND r.mo = f.mo
"""

JOIN_BENCHMARK_SQL = f"""
WITH {HOLDINGS_CTE}
SELECT r.model, r.yr, r.mo, r.port_ret, i.index_ret FROM returns r LEFT JOIN index_m i ON r.yr = i.yr AND r.mo = i.mo
"""

MONTHLY_PERFORMANCE_SQL = f"WITH {HOLDINGS_CTE} SELECT * FROM performance"

SCORE_TIE_PROFILE_SQL = f"""
WITH {HOLDINGS_CTE},
months AS (SELECT DISTINCT model, yr, mo FROM scored),
top AS (SELECT model, yr, mo, max(score) AS top_score FROM scored GROUP BY ALL)
SELECT m.model, m.yr, m.mo,
       (SELECT count(score) FROM scored s WHERE s.model = m.model AND s.yr = m.yr AND s.mo = m.mo) AS n_scored,
       (SELECT count(DISTINCT score) FROM scored s WHERE s.model = m.model AND s.yr = m.yr AND s.mo = m.mo)
         AS n_distinct,
       (SELECT count(*) FROM scored s JOIN top t ON s.model = t.model AND s.yr = t.yr AND s.mo = t.mo
          WHERE s.model = m.model AND s.yr = m.yr AND s.mo = m.mo AND s.score = t.top_score) AS top_tie,
       (SELECT count(*) FROM holdings h WHERE h.model = m.model AND h.yr = m.yr AND h.mo = m.mo) AS n_held
FROM months m
"""

HOLDINGS_SIZE_SUMMARY_SQL = f"""
WITH {HOLDINGS_CTE},
months AS (SELECT model, count(*) AS n_months_scored FROM (SELECT DISTINCT model, yr, mo FROM scored) GROUP BY model)
SELECT m.model, m.n_months_scored, count(r.model) AS n_months_held,
       min(r.n_holdings) AS min_holdings, max(r.n_holdings) AS max_holdings, avg(r.n_holdings) AS mean_holdings
FROM months m LEFT JOIN returns r ON m.model = r.model GROUP BY m.model, m.n_months_scored
"""


HOLDINGS_TURNOVER_SQL = f"""
WITH {HOLDINGS_CTE},
held AS (SELECT DISTINCT model, gvkey, yr, mo, yr * 12 + mo - 1 AS m FROM holdings),
months AS (
  SELECT h.model, h.yr, h.mo, count(*) AS n_held,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM held p WHERE p.model = h.model AND p.gvkey = h.gvkey
                                        AND p.m = h.m - 1)) AS n_kept
  FROM held h GROUP BY h.model, h.yr, h.mo),
firsts AS (SELECT model, min(yr * 12 + mo) AS f FROM months GROUP BY model)
SELECT m.model, m.yr, m.mo, m.n_held, m.n_kept,
       CASE WHEN m.yr * 12 + m.mo > f.f THEN 1.0 - m.n_kept / m.n_held END AS turnover
FROM months m JOIN firsts f ON m.model = f.model
"""

INDUSTRY_EXPOSURE_SQL = f"""
WITH {HOLDINGS_CTE},
tagged AS (SELECT h.model, h.yr, h.mo, p.sic_2 FROM holdings h
           JOIN prepared p ON h.gvkey = p.gvkey AND h.datadate = p.datadate)
SELECT model, yr, mo, sic_2, count(*) AS n_held,
       count(*) / sum(count(*)) OVER (PARTITION BY model, yr, mo) AS weight
FROM tagged GROUP BY model, yr, mo, sic_2
"""
