"""Reference SQL (DuckDB dialect) for the universe jobs, used as test oracles.

Each constant states, over views named after the input tables, what the job of
the same name returns.  They share the current-panel definition below.
"""

from __future__ import annotations

from panelfolio import config as C

_ALL = ", ".join(C.PANEL_COLUMNS)
_FEATURE_LIST = ", ".join(f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END" for c in C.FEATURES)
_FEATURE_PRESENT = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE)" for c in C.FEATURES)

# Latest delivery per key, identical copies once, conflicted keys and null dates out.
CURRENT_PANEL_CTE = f"""
keyed AS (SELECT {_ALL} FROM stock_panel WHERE datadate IS NOT NULL),
latest AS (SELECT gvkey, datadate, max(loaded_at) AS mx FROM keyed GROUP BY gvkey, datadate),
at_latest AS (
  SELECT DISTINCT k.* FROM keyed k JOIN latest l
    ON k.gvkey = l.gvkey AND k.datadate = l.datadate AND k.loaded_at = l.mx),
versions AS (SELECT gvkey, datadate, count(*) AS nv FROM at_latest GROUP BY gvkey, datadate),
current_panel AS (
  SELECT a.* FROM at_latest a JOIN versions v ON a.gvkey = v.gvkey AND a.datadate = v.datadate
  WHERE v.nv = 1)
"""

PREPARED_CTE = CURRENT_PANEL_CTE + f""",
prepared AS (
  SELECT *, CAST(year(datadate) AS INTEGER) AS yr, CAST(month(datadate) AS INTEGER) AS mo
  FROM current_panel WHERE lagPrice2 >= {C.PRICE_FLOOR} AND NOT isnan(lagPrice2)),
split AS (
  SELECT *, CASE WHEN yr < {C.CUTOFF_YEAR} THEN 'train' ELSE 'test' END AS sample FROM prepared)
"""

CURRENT_PANEL_SQL = f"WITH {CURRENT_PANEL_CTE} SELECT * FROM current_panel"

PANEL_QUARANTINE_SQL = f"""
WITH {CURRENT_PANEL_CTE},
labelled AS (
  SELECT s.gvkey, s.datadate, s.loaded_at,
         CASE WHEN s.datadate IS NULL THEN 'null_datadate'
              WHEN s.loaded_at < l.mx THEN 'superseded'
              WHEN v.nv > 1 THEN 'conflict' END AS reason
  FROM stock_panel s
  LEFT JOIN latest l ON s.gvkey = l.gvkey AND s.datadate = l.datadate
  LEFT JOIN versions v ON s.gvkey = v.gvkey AND s.datadate = v.datadate)
SELECT gvkey, datadate, loaded_at, reason FROM labelled WHERE reason IS NOT NULL
"""

PANEL_DUPLICATE_KEYS_SQL = f"""
WITH {CURRENT_PANEL_CTE},
distinct_rows AS (SELECT DISTINCT * FROM keyed)
SELECT k.gvkey, k.datadate, k.n_rows, d.n_versions, k.first_loaded_at, k.last_loaded_at, v.nv > 1 AS conflict
FROM (SELECT gvkey, datadate, count(*) AS n_rows, min(loaded_at) AS first_loaded_at,
             max(loaded_at) AS last_loaded_at
      FROM keyed GROUP BY gvkey, datadate HAVING count(*) >= 2) k
JOIN (SELECT gvkey, datadate, count(*) AS n_versions FROM distinct_rows GROUP BY gvkey, datadate) d
  ON k.gvkey = d.gvkey AND k.datadate = d.datadate
JOIN versions v ON k.gvkey = v.gvkey AND k.datadate = v.datadate
"""

NORMALISE_MISSING_SQL = "SELECT " + ", ".join(
    (f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in C.PANEL_DOUBLE_COLUMNS else c)
    for c in C.PANEL_COLUMNS
) + " FROM stock_panel"

PRICE_SCREEN_SQL = f"SELECT * FROM stock_panel WHERE lagPrice2 >= {C.PRICE_FLOOR} AND NOT isnan(lagPrice2)"

PANEL_MONTH_COVERAGE_SQL = f"""
WITH {CURRENT_PANEL_CTE}
SELECT CAST(year(datadate) AS INTEGER) AS yr, CAST(month(datadate) AS INTEGER) AS mo,
       count(*) AS n_records, count(DISTINCT gvkey) AS n_companies,
       count(*) FILTER (WHERE lagPrice2 >= {C.PRICE_FLOOR} AND NOT isnan(lagPrice2)) AS n_screened,
       count(*) FILTER (WHERE ret IS NULL OR isnan(ret)) AS n_missing_ret,
       count(DISTINCT datadate) AS n_dates
FROM current_panel GROUP BY 1, 2
"""

INDEX_DUPLICATE_MONTHS_SQL = f"""
WITH months AS (
  SELECT CAST(year(d) AS INTEGER) AS yr, CAST(month(d) AS INTEGER) AS mo
  FROM range(DATE '{C.PANEL_FIRST_MONTH[0]}-{C.PANEL_FIRST_MONTH[1]:02d}-01',
             DATE '{C.PANEL_LAST_MONTH[0]}-{C.PANEL_LAST_MONTH[1]:02d}-01' + INTERVAL 1 MONTH,
             INTERVAL 1 MONTH) t(d)),
counts AS (
  SELECT Year AS yr, Month AS mo, count(*) AS n_rows,
         count(DISTINCT sp500_ret_m) FILTER (WHERE sp500_ret_m IS NOT NULL AND NOT isnan(sp500_ret_m)) AS n_values
  FROM index_monthly GROUP BY 1, 2)
SELECT m.yr, m.mo, coalesce(c.n_rows, 0) AS n_rows, coalesce(c.n_values, 0) AS n_values
FROM months m LEFT JOIN counts c ON m.yr = c.yr AND m.mo = c.mo
WHERE coalesce(c.n_rows, 0) <> 1
"""

PREPARE_PANEL_SQL = f"WITH {PREPARED_CTE} SELECT {_ALL}, yr, mo FROM prepared"

SPLIT_TRAIN_TEST_SQL = f"WITH {PREPARED_CTE} SELECT gvkey, datadate, yr, mo, sample FROM split"

FEATURE_MATRIX_SQL = f"""
WITH {PREPARED_CTE}
SELECT gvkey, datadate, yr, mo, sample, [{_FEATURE_LIST}] AS features,
       CASE WHEN isnan(ret) THEN NULL ELSE ret END AS label,
       (ret IS NOT NULL AND NOT isnan(ret) AND {_FEATURE_PRESENT}) AS complete
FROM split
"""

TRAIN_TEST_COUNTS_SQL = f"""
WITH {PREPARED_CTE}
SELECT sample, yr, count(*) AS n_rows,
       count(*) FILTER (WHERE ret IS NOT NULL AND NOT isnan(ret) AND {_FEATURE_PRESENT}) AS n_complete,
       count(DISTINCT mo) AS n_months, count(DISTINCT gvkey) AS n_companies
FROM split GROUP BY sample, yr
"""

SORTED_PANEL_PREVIEW_SQL = f"""
WITH {PREPARED_CTE}
SELECT gvkey, datadate, yr, mo, sic_2, lagPrice2, ret FROM prepared
ORDER BY datadate, gvkey COLLATE "C" LIMIT 5
"""

FEATURE_MISSING_PROFILE_SQL = f"WITH {PREPARED_CTE} " + " UNION ALL ".join(
    f"SELECT sample, '{c}' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE isnan({c}::DOUBLE)) AS n_nan FROM split GROUP BY sample"
    for c in list(C.FEATURES) + [C.LABEL]
)
