"""From model scores to holdings, monthly performance and the comparison table.

The scores come either from outside predictions (``test_predictions``) or from
the learners in :mod:`panelfolio.plans.backtest`; both reach this module as
``scored rows``: (model, gvkey, datadate, yr, mo, score, ret).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfolio import config as C
from panelfolio.functions.columns import nan_to_null, passes_floor, year_of
from panelfolio.operators.portfolio import (
    daily_risk_free,
    join_benchmark,
    join_risk_free,
    monthly_performance,
    monthly_risk_free,
    portfolio_returns,
)
from panelfolio.operators.ranking import average_rank_full, top_k
from panelfolio.operators.stats import mean_significance, performance_summary
from panelfolio.operators.versions import Versions, reduce_versions
from panelfolio.plans.universe import current_panel, prepared_rows
from panelfolio.sources.tables import read_index, read_panel, read_predictions, read_tbill
from panelfolio.store import TableStore

SCORED_COLUMNS = ("model", "gvkey", "datadate", "yr", "mo", "score", "ret")


def prediction_versions(predictions: DataFrame) -> Versions:
    return reduce_versions(predictions, C.PANEL_KEYS, "scored_at", C.PREDICTION_COLUMNS)


def test_rows(prepared: DataFrame, cutoff_year: int = C.CUTOFF_YEAR) -> DataFrame:
    """Prepared rows of the test years, narrowed to what scoring needs."""
    return prepared.where(F.col("yr") >= F.lit(cutoff_year)).select(
        "gvkey", "datadate", "yr", "mo", nan_to_null("ret").alias("ret")
    )


def attach_scores(current_predictions: DataFrame, tests: DataFrame) -> DataFrame:
    """Inner join on the record key, then one row per record and model."""
    joined = current_predictions.join(tests, list(C.PANEL_KEYS), "inner")
    per_model = F.explode(
        F.array(*[F.struct(F.lit(m).alias("model"), nan_to_null(c).alias("score")) for m, c in C.MODEL_COLUMNS])
    )
    return joined.select("gvkey", "datadate", "yr", "mo", "ret", per_model.alias("_m")).select(
        "_m.model", "gvkey", "datadate", "yr", "mo", "_m.score", "ret"
    )


def unmatched(current_predictions: DataFrame, current: DataFrame, cutoff_year: int = C.CUTOFF_YEAR) -> DataFrame:
    """Current predictions without a prepared test row, with the reason."""
    panel_side = current.select("gvkey", "datadate", F.lit(True).alias("_in_panel"), C.PRICE)
    joined = current_predictions.select("gvkey", "datadate").join(panel_side, list(C.PANEL_KEYS), "left")
    reason = (
        F.when(F.col("_in_panel").isNull(), F.lit("no_record"))
        .when(year_of("datadate") < F.lit(cutoff_year), F.lit("train_year"))
        .when(~passes_floor(C.PRICE, C.PRICE_FLOOR), F.lit("screened_out"))
    )
    return joined.select("gvkey", "datadate", reason.alias("reason")).where(F.col("reason").isNotNull())


def holdings(scored: DataFrame, k: int = C.TOP_K) -> DataFrame:
    return top_k(scored, k, "score", ("model", "yr", "mo"))


def holdings_per_date(held: DataFrame) -> DataFrame:
    return (
        held.groupBy("model", "datadate")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("datadate").asc(), F.col("model"))
    )


def tie_profile(scored: DataFrame, held: DataFrame) -> DataFrame:
    """Per model and month: scored rows, distinct scores, size of the top tie, holdings."""
    per_score = scored.groupBy("model", "yr", "mo", "score").agg(F.count(F.lit(1)).alias("_n"))
    month = per_score.groupBy("model", "yr", "mo").agg(
        F.sum(F.when(F.col("score").isNotNull(), F.col("_n"))).alias("n_scored"),
        F.count("score").alias("n_distinct"),
        F.max_by(F.when(F.col("score").isNotNull(), F.col("_n")), "score").alias("top_tie"),
    )
    held_n = held.groupBy("model", "yr", "mo").agg(F.count(F.lit(1)).alias("n_held"))
    return month.join(held_n, ["model", "yr", "mo"], "left").select(
        "model", "yr", "mo",
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        F.coalesce("top_tie", F.lit(0)).cast("bigint").alias("top_tie"),
        F.coalesce("n_held", F.lit(0)).cast("bigint").alias("n_held"),
    )


def holdings_size(scored: DataFrame, returns: DataFrame) -> DataFrame:
    months = scored.select("model", "yr", "mo").distinct().groupBy("model").agg(
        F.count(F.lit(1)).alias("n_months_scored")
    )
    held = returns.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_months_held"),
        F.min("n_holdings").alias("min_holdings"),
        F.max("n_holdings").alias("max_holdings"),
        F.avg("n_holdings").alias("mean_holdings"),
    )
    return months.join(held, "model", "left").select(
        "model",
        "n_months_scored",
        F.coalesce("n_months_held", F.lit(0)).cast("bigint").alias("n_months_held"),
        F.col("min_holdings").cast("bigint"),
        F.col("max_holdings").cast("bigint"),
        "mean_holdings",
    )


def holdings_turnover(held: DataFrame) -> DataFrame:
    """Per model and held month: holdings, holdings also held the month before, and turnover.

    ``turnover`` = 1 - n_kept / n_held; null for a model's first held month,
    since there is no earlier portfolio to compare with.  The month before is
    the calendar month before, so a gap month counts as a full turnover.
    """
    month_index = F.col("yr") * 12 + F.col("mo") - 1
    now = held.select("model", "gvkey", "yr", "mo", month_index.alias("_m")).distinct()
    before = now.select("model", "gvkey", (F.col("_m") + 1).alias("_m"), F.lit(1).alias("_kept"))
    flagged = now.join(before, ["model", "gvkey", "_m"], "left")
    per_month = flagged.groupBy("model", "yr", "mo").agg(
        F.count(F.lit(1)).alias("n_held"), F.count("_kept").alias("n_kept")
    )
    first = per_month.groupBy("model").agg(F.min(F.col("yr") * 12 + F.col("mo")).alias("_first"))
    out = per_month.join(first, "model").select(
        "model", "yr", "mo", "n_held", "n_kept",
        F.when(F.col("yr") * 12 + F.col("mo") > F.col("_first"),
               1.0 - F.col("n_kept") / F.col("n_held")).alias("turnover"),
    )
    return out


def industry_exposure(held: DataFrame, prepared: DataFrame) -> DataFrame:
    """Per model, month and two-digit industry: holdings and their share of the month's holdings."""
    industries = prepared.select("gvkey", "datadate", "sic_2")
    tagged = held.join(industries, ["gvkey", "datadate"], "inner")
    counts = tagged.groupBy("model", "yr", "mo", "sic_2").agg(F.count(F.lit(1)).alias("n_held"))
    totals = held.groupBy("model", "yr", "mo").agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(totals, ["model", "yr", "mo"]).select(
        "model", "yr", "mo", "sic_2", "n_held", (F.col("n_held") / F.col("_total")).alias("weight")
    )


def significance_table(perf: DataFrame, y: str) -> DataFrame:
    """Per model with performance rows: the intercept test of ``y``."""
    models = perf.select("model").distinct()
    sig = mean_significance(perf, y, ("model",))
    return models.join(sig, "model", "left").select(
        "model",
        F.coalesce("n_months", F.lit(0)).cast("bigint").alias("n_months"),
        "mean_ret", "std_err", "t_stat", "p_value", "ci_low", "ci_high",
    )


class OutsideScores:
    """The outside-prediction flow over one set of tables, each step built once."""

    def __init__(self, spark: SparkSession, tables_dir: str, k: int = C.TOP_K, cutoff_year: int = C.CUTOFF_YEAR):
        self.spark = spark
        self.tables_dir = tables_dir
        self.k = k
        self.cutoff_year = cutoff_year
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def current(self) -> DataFrame:
        return self._get("current", lambda: current_panel(read_panel(self.spark, self.tables_dir)))

    def predictions(self) -> DataFrame:
        return self._get("preds", lambda: prediction_versions(read_predictions(self.spark, self.tables_dir)).current)

    def scored(self) -> DataFrame:
        return self._get(
            "scored",
            lambda: attach_scores(self.predictions(), test_rows(prepared_rows(self.current()), self.cutoff_year)),
        )

    def holdings(self) -> DataFrame:
        return self._get("holdings", lambda: holdings(self.scored(), self.k))

    def returns(self) -> DataFrame:
        return self._get("returns", lambda: portfolio_returns(self.holdings()))

    def monthly_rf(self) -> DataFrame:
        return self._get("rf", lambda: monthly_risk_free(daily_risk_free(read_tbill(self.spark, self.tables_dir))))

    def index(self) -> DataFrame:
        return self._get("index", lambda: read_index(self.spark, self.tables_dir))

    def performance(self) -> DataFrame:
        return self._get("perf", lambda: monthly_performance(self.returns(), self.monthly_rf(), self.index()))


# Registered jobs.


def run_daily_risk_free(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_risk_free(read_tbill(spark, tables_dir))


def run_monthly_risk_free(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_risk_free(daily_risk_free(read_tbill(spark, tables_dir)))


def run_current_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current predictions and the conflicting rows; return the former."""
    store = TableStore.for_run(spark, "current_predictions")
    versions = reduce_versions(read_predictions(spark, tables_dir), C.PANEL_KEYS, "scored_at", C.PREDICTION_COLUMNS,
                               persist=True)
    store.write(versions.quarantine.where(F.col("reason") == "conflict"), "prediction_quarantine")
    current = store.write(versions.current, "current_predictions")
    versions.release()
    return current


def run_unmatched_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    flow = OutsideScores(spark, tables_dir)
    return unmatched(flow.predictions(), flow.current())


def run_attach_outside_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OutsideScores(spark, tables_dir).scored()


def run_average_rank_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored_rows = OutsideScores(spark, tables_dir).scored()
    ranked = average_rank_full(scored_rows, "score", ("model", "yr", "mo"))
    return ranked.select("model", "gvkey", "datadate", "yr", "mo", "score", "ret", "score_rank")


def run_top_k_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TableStore.for_run(spark, "top_k_holdings")
    held = store.write(OutsideScores(spark, tables_dir).holdings(), "holdings", partition_by=("model", "yr", "mo"))
    return held.select(
        "model", "gvkey", "datadate", F.col("yr").cast("int"), F.col("mo").cast("int"), "score", "ret", "score_rank"
    )


def run_holdings_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings_per_date(OutsideScores(spark, tables_dir).holdings())


def run_monthly_portfolio_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OutsideScores(spark, tables_dir).returns()


def run_join_risk_free(spark: SparkSession, tables_dir: str) -> DataFrame:
    flow = OutsideScores(spark, tables_dir)
    return join_risk_free(flow.returns(), flow.monthly_rf()).select("model", "yr", "mo", "port_ret", "rf")


def run_join_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    flow = OutsideScores(spark, tables_dir)
    return join_benchmark(flow.returns(), flow.index()).select("model", "yr", "mo", "port_ret", "index_ret")


def run_monthly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TableStore.for_run(spark, "monthly_performance")
    return store.write(OutsideScores(spark, tables_dir).performance(), "monthly_performance")


def run_score_tie_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    flow = OutsideScores(spark, tables_dir)
    return tie_profile(flow.scored(), flow.holdings())


def run_holdings_size_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    flow = OutsideScores(spark, tables_dir)
    return holdings_size(flow.scored(), flow.returns())


def run_compare_scored_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TableStore.for_run(spark, "compare_scored_models")
    perf = store.write(OutsideScores(spark, tables_dir).performance(), "monthly_performance")
    return store.write(performance_summary(perf), "model_comparison")


def run_excess_return_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return significance_table(OutsideScores(spark, tables_dir).performance(), "excess_ret")


def run_active_return_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return significance_table(OutsideScores(spark, tables_dir).performance(), "active_ret")


def run_holdings_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings_turnover(OutsideScores(spark, tables_dir).holdings())


def run_industry_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    flow = OutsideScores(spark, tables_dir)
    return industry_exposure(flow.holdings(), prepared_rows(flow.current()))
