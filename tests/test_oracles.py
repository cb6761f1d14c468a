"""Each batch job against its DuckDB reference SQL, on a regular and a dirty table set."""

import os

import pytest

from panelfolio.plans import diagnostics as D
from panelfolio.plans import diagnostics_sql as DQ
from panelfolio.plans import scored as S
from panelfolio.plans import scored_sql as SQ
from panelfolio.plans import universe as U
from panelfolio.plans import universe_sql as UQ
from tests.frames import compare_with_sql, duck

CASES = [
    ("current_panel", U.run_current_panel, UQ.CURRENT_PANEL_SQL),
    ("panel_quarantine", U.run_panel_quarantine, UQ.PANEL_QUARANTINE_SQL),
    ("panel_duplicate_keys", U.run_panel_duplicate_keys, UQ.PANEL_DUPLICATE_KEYS_SQL),
    ("normalise_missing", U.run_normalise_missing, UQ.NORMALISE_MISSING_SQL),
    ("price_screen", U.run_price_screen, UQ.PRICE_SCREEN_SQL),
    ("panel_month_coverage", U.run_panel_month_coverage, UQ.PANEL_MONTH_COVERAGE_SQL),
    ("index_duplicate_months", U.run_index_duplicate_months, UQ.INDEX_DUPLICATE_MONTHS_SQL),
    ("prepare_panel", U.run_prepare_panel, UQ.PREPARE_PANEL_SQL),
    ("split_train_test", U.run_split_train_test, UQ.SPLIT_TRAIN_TEST_SQL),
    ("feature_matrix", U.run_feature_matrix, UQ.FEATURE_MATRIX_SQL),
    ("train_test_counts", U.run_train_test_counts, UQ.TRAIN_TEST_COUNTS_SQL),
    ("sorted_panel_preview", U.run_sorted_panel_preview, UQ.SORTED_PANEL_PREVIEW_SQL),
    ("feature_missing_profile", U.run_feature_missing_profile, UQ.FEATURE_MISSING_PROFILE_SQL),
    ("daily_risk_free", S.run_daily_risk_free, SQ.DAILY_RISK_FREE_SQL),
    ("monthly_risk_free", S.run_monthly_risk_free, SQ.MONTHLY_RISK_FREE_SQL),
    ("current_predictions", S.run_current_predictions, SQ.CURRENT_PREDICTIONS_SQL),
    ("unmatched_predictions", S.run_unmatched_predictions, SQ.UNMATCHED_PREDICTIONS_SQL),
    ("attach_outside_scores", S.run_attach_outside_scores, SQ.ATTACH_OUTSIDE_SCORES_SQL),
    ("average_rank_by_month", S.run_average_rank_by_month, SQ.AVERAGE_RANK_BY_MONTH_SQL),
    ("top_k_holdings", S.run_top_k_holdings, SQ.TOP_K_HOLDINGS_SQL),
    ("holdings_per_date", S.run_holdings_per_date, SQ.HOLDINGS_PER_DATE_SQL),
    ("monthly_portfolio_returns", S.run_monthly_portfolio_returns, SQ.MONTHLY_PORTFOLIO_RETURNS_SQL),
    ("join_risk_free", S.run_join_risk_free, SQ.JOIN_RISK_FREE_SQL),
    ("join_benchmark", S.run_join_benchmark, SQ.JOIN_BENCHMARK_SQL),
    ("monthly_performance", S.run_monthly_performance, SQ.MONTHLY_PERFORMANCE_SQL),
    ("score_tie_profile", S.run_score_tie_profile, SQ.SCORE_TIE_PROFILE_SQL),
    ("holdings_size_summary", S.run_holdings_size_summary, SQ.HOLDINGS_SIZE_SUMMARY_SQL),
    ("holdings_turnover", S.run_holdings_turnover, SQ.HOLDINGS_TURNOVER_SQL),
    ("industry_exposure", S.run_industry_exposure, SQ.INDUSTRY_EXPOSURE_SQL),
    ("forecast_accuracy", D.run_forecast_accuracy, DQ.FORECAST_ACCURACY_SQL),
    ("feature_return_correlation", D.run_feature_return_correlation, DQ.FEATURE_RETURN_CORRELATION_SQL),
    ("feature_drift", D.run_feature_drift, DQ.FEATURE_DRIFT_SQL),
    ("portfolio_growth", D.run_portfolio_growth, DQ.PORTFOLIO_GROWTH_SQL),
    ("prediction_decile_returns", D.run_prediction_decile_returns, DQ.PREDICTION_DECILE_RETURNS_SQL),
    ("breakeven_trading_cost", D.run_breakeven_trading_cost, DQ.BREAKEVEN_TRADING_COST_SQL),
    ("panel_version_history", D.run_panel_version_history, DQ.PANEL_VERSION_HISTORY_SQL),
    ("stale_lagged_returns", D.run_stale_lagged_returns, DQ.STALE_LAGGED_RETURNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    tables = os.path.join(data_root, folder)
    compare_with_sql(job(spark, tables), duck(tables), sql, label=f"{name}@{folder}")
