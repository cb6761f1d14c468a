"""Column lists, table names and the defaults of the research design."""

from __future__ import annotations

# Table names of the four inputs, one Parquet file (or folder) each.
PANEL_TABLE = "stock_panel"
PREDICTIONS_TABLE = "test_predictions"
TBILL_TABLE = "tbill_daily"
INDEX_TABLE = "index_monthly"

PANEL_KEYS = ("gvkey", "datadate")

# The 48 columns of the delivered panel, in table order.
PANEL_COLUMNS = (
    "gvkey", "datadate", "sic_2", "lagdate",
    "lagRet2", "lagVOL2", "lagPrice2", "lagMV2", "lagShareturnover2", "lagRet2_sic",
    "lagRet12", "lagVOL12", "lagShareturnover12", "lagRet12_std", "lagRet12_min",
    "lagRet12_max", "lagRet12_sic", "lagdatadate",
    "atq", "ceqq", "cheq", "dlttq", "epspiq", "saleq", "dvpspq",
    "sp500_ret_d", "nasdaq_ret_d", "r2000_ret_d", "dollar_ret_d", "VIX",
    "yield_3m", "yield_10y", "gdp_growth", "Bull_ave", "Bull_Bear",
    "ret", "debt", "cash", "sale", "BM", "PE", "div_p",
    "loglagPrice2", "loglagVOL12", "loglagMV2", "logatq", "loglagVOL2",
    "loaded_at",
)

PANEL_DATE_COLUMNS = ("datadate", "lagdate", "lagdatadate")
PANEL_INT_COLUMNS = ("sic_2",)
PANEL_DOUBLE_COLUMNS = tuple(
    c for c in PANEL_COLUMNS
    if c not in ("gvkey", "loaded_at") + PANEL_DATE_COLUMNS + PANEL_INT_COLUMNS
)

LABEL = "ret"
PRICE = "lagPrice2"

# Panel columns that never enter the feature vector: the keys, the two lag
# dates, total assets and dividends (their derived ratios stay), the label and
# the delivery time.
EXCLUDED_FROM_FEATURES = ("gvkey", "datadate", "lagdate", "lagdatadate", "atq", "dvpspq", "loaded_at")

# The 40 model inputs in table order (sic_2 .. loglagVOL2 without the label).
FEATURES = tuple(
    c for c in PANEL_COLUMNS if c not in EXCLUDED_FROM_FEATURES and c != LABEL
)

# Inputs that are left out of the models because derived ones stand for them.
DROPPED_INPUTS = ("atq", "dvpspq")

# The 41 inputs when the realised return is deliberately left in, in table
# order (between Bull_Bear and debt), for hindsight comparisons.
FEATURES_WITH_LABEL = tuple(
    c for c in PANEL_COLUMNS if c not in EXCLUDED_FROM_FEATURES
)

PREDICTION_COLUMNS = (
    "gvkey", "datadate", "tree_pred", "forest_pred", "extra_pred", "boost_pred", "scored_at",
)

# Model name and the prediction column that carries its score.
MODEL_COLUMNS = (
    ("tree", "tree_pred"),
    ("forest", "forest_pred"),
    ("extra", "extra_pred"),
    ("boost", "boost_pred"),
)

PRICE_FLOOR = 5.0
CUTOFF_YEAR = 2016
TOP_K = 100
PERIODS_PER_YEAR = 12

# Panel span used by the index coverage report.
PANEL_FIRST_MONTH = (2006, 1)
PANEL_LAST_MONTH = (2021, 4)
