"""How good predictions are, what drives them, and whether their inputs still hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfolio import config as C
from panelfolio.functions.columns import nan_to_null
from panelfolio.operators.correlation import distribution_distance, rank_correlation
from panelfolio.operators.panel import split_by_year
from panelfolio.operators.portfolio import index_returns
from panelfolio.operators.ranking import average_rank
from panelfolio.operators.stats import market_regression, mean_significance
from panelfolio.operators.versions import version_history
from panelfolio.plans.scored import OutsideScores
from panelfolio.plans.universe import current_panel, prepared_rows
from panelfolio.sources.tables import read_panel
from panelfolio.store import TableStore

MONTH = ["yr", "mo"]


def as_rows(panel: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row for each of ``columns`` and row of ``panel``: ``feature``, its name, and ``value``, NaN as null."""
    values = F.array(*(F.struct(F.lit(c).alias("feature"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in columns))
    return panel.select(*keep, F.explode(values).alias("one")).select(*keep, "one.*")


def forecast_accuracy(scored: DataFrame) -> DataFrame:
    """Per model: squared error, the gain over always predicting zero, and the mean monthly rank correlation."""
    usable = scored.where(F.col("score").isNotNull() & F.col("ret").isNotNull())
    error = F.pow(F.col("ret") - F.col("score"), 2)
    errors = usable.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(error).alias("mse"),
        (1 - F.try_divide(F.sum(error), F.sum(F.col("ret") * F.col("ret")))).alias("r2_zero"))
    monthly = rank_correlation(usable, ["model", *MONTH], "score", "ret").groupBy("model").agg(
        F.count("rank_corr").alias("n_months"), F.avg("rank_corr").alias("mean_rank_corr"))
    return errors.join(monthly, "model")


def feature_return_correlation(prepared: DataFrame, candidates: list[str], cutoff_year: int = C.CUTOFF_YEAR) -> DataFrame:
    """Per candidate input: its mean monthly rank correlation with the return before ``cutoff_year``, and a t statistic."""
    train = prepared.where(F.col("yr") < cutoff_year).withColumn("label", nan_to_null(C.LABEL))
    monthly = rank_correlation(as_rows(train, candidates, [*MONTH, "label"]), ["feature", *MONTH], "value", "label")
    found = monthly.groupBy("feature").agg(
        F.count("rank_corr").alias("n_months"), F.avg("rank_corr").alias("mean_rank_corr"), F.var_pop("rank_corr").alias("spread"),
        F.min("rank_corr").alias("low"), F.max("rank_corr").alias("high"))
    t = F.when(F.expr("n_months > 1 AND low < high"), F.expr("mean_rank_corr / sqrt(spread / n_months)"))
    names = prepared.sparkSession.createDataFrame([(c,) for c in candidates], "feature string")
    return names.join(found, "feature", "left").select(
        "feature", F.coalesce("n_months", F.lit(0)).alias("n_months"), "mean_rank_corr", t.alias("t_stat"))


def feature_drift(store: TableStore, prepared: DataFrame, features: list[str], cutoff_year: int = C.CUTOFF_YEAR) -> DataFrame:
    """Per feature: how far its distribution in the test years is from that in the training years."""
    rows = split_by_year(prepared, cutoff_year).withColumn("first", F.col("sample") == "train")
    found = distribution_distance(store, as_rows(rows, features, ["first"]))
    names = prepared.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return names.join(found, "feature", "left").select(
        "feature", F.coalesce("n_first", F.lit(0)).alias("n_train"), F.coalesce("n_second", F.lit(0)).alias("n_test"), "distance")


def portfolio_growth(returns: DataFrame, index: DataFrame) -> DataFrame:
    """What one dollar became in each model's portfolio and in the index, with the loss since the last peak.

    A null return leaves the dollar as it is.  Index months listed more than once
    count once, with the mean of their returns.
    """
    monthly = index_returns(index).groupBy(*MONTH).agg(F.avg("index_ret").alias("index_ret"))
    so_far = Window.partitionBy("model").orderBy(*MONTH).rowsBetween(Window.unboundedPreceding, 0)
    product = lambda column: F.product(1 + F.coalesce(column, F.lit(0.0))).over(so_far)
    grown = returns.join(monthly, MONTH, "left").select(
        "model", *MONTH, product("port_ret").alias("growth"), product("index_ret").alias("index_growth"))
    peaks = grown.withColumn("peak", F.greatest(F.lit(1.0), F.max("growth").over(so_far)))
    return peaks.withColumn("drawdown", F.col("growth") / F.col("peak") - 1)


def stale_lagged_returns(current: DataFrame) -> DataFrame:
    """Records whose lagged return is not the company's return of the calendar month before.

    Months in which a company has several records are neither checked nor used.
    """
    month = F.year("datadate") * 12 + F.month("datadate")
    rows = current.select("gvkey", "datadate", "lagRet2", "ret", "loaded_at", month.alias("month"))
    company = Window.partitionBy("gvkey").orderBy("month")
    now, before = company.rangeBetween(0, 0), company.rangeBetween(-1, -1)
    seen = rows.select(
        "gvkey", "datadate", "lagRet2", F.count(F.lit(1)).over(now).alias("n_now"), F.count(F.lit(1)).over(before).alias("n_before"),
        F.first("ret").over(before).alias("previous_ret"), F.first("loaded_at").over(before).alias("previous_loaded_at"))
    differs = nan_to_null("lagRet2") != nan_to_null("previous_ret")
    return seen.where((F.col("n_now") == 1) & (F.col("n_before") == 1) & differs).drop("n_now", "n_before")


def decile_returns(scored: DataFrame) -> DataFrame:
    """Per model: mean monthly returns of ten groups by prediction, 1 being the best, and of the first less the last.

    Tied predictions stay together, so a small month can leave groups empty.
    """
    month = ["model", *MONTH]
    usable = scored.where(F.col("score").isNotNull()).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*month)))
    decile = F.ceil(10 * F.col("score_rank") / F.col("n")).cast("int")
    monthly = average_rank(usable).groupBy(*month, decile.alias("decile")).agg(F.avg("ret").alias("ret")).where("ret IS NOT NULL")
    side = lambda d: F.max(F.when(F.col("decile") == d, F.col("ret")))
    spread = monthly.groupBy(*month).agg((side(1) - side(10)).alias("ret")).where("ret IS NOT NULL")
    portfolios = monthly.select("model", F.col("decile").cast("string").alias("portfolio"), "ret").union(
        spread.select("model", F.lit("spread"), "ret"))
    return mean_significance(portfolios, "ret", ("model", "portfolio")).select("model", "portfolio", "n_months", "mean_ret", "std_err", "t_stat")


def breakeven_cost(held: DataFrame, performance: DataFrame) -> DataFrame:
    """Per model: the cost per dollar traded at which its portfolio no longer beats the index.

    A month trades what its weights differ from those of the model's month before
    with holdings; the first month buys everything.
    """
    month = ["model", *MONTH]
    months = held.groupBy(*month).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "step", F.row_number().over(Window.partitionBy("model").orderBy(*MONTH)))
    weights = held.groupBy(*month, "gvkey").agg(F.count(F.lit(1)).alias("own")).join(months, month).select(
        "model", "gvkey", "step", (F.col("own") / F.col("n")).alias("w"))
    # Each weight counts for its month and against the next one.
    changes = weights.union(weights.select("model", "gvkey", F.col("step") + 1, -F.col("w"))).groupBy("model", "step", "gvkey").agg(F.abs(F.sum("w")).alias("w"))
    traded = months.join(changes.groupBy("model", "step").agg(F.sum("w").alias("traded")), ["model", "step"]).select(*month, "traded")
    compared = F.when(F.col("active_ret").isNotNull(), F.col("traded"))
    return performance.join(traded, month).groupBy("model").agg(
        F.count("active_ret").alias("n_months"), F.avg("active_ret").alias("mean_active_ret"), F.avg(compared).alias("mean_traded")).withColumn(
        "breakeven_cost", F.try_divide("mean_active_ret", "mean_traded"))


# Registered jobs.


def run_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_accuracy(OutsideScores(spark, tables_dir).scored())


def run_feature_return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 40 model inputs, the two that are left out of them, and the return itself as a check."""
    prepared = prepared_rows(current_panel(read_panel(spark, tables_dir)))
    return feature_return_correlation(prepared, [*C.FEATURES, "atq", "dvpspq", C.LABEL])


def run_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = prepared_rows(current_panel(read_panel(spark, tables_dir)))
    return feature_drift(TableStore.for_run(spark, "feature_drift"), prepared, list(C.FEATURES))


def run_market_alpha_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_regression(OutsideScores(spark, tables_dir).performance())


def run_portfolio_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    flow = OutsideScores(spark, tables_dir)
    return portfolio_growth(flow.returns(), flow.index())


def run_stale_lagged_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_lagged_returns(current_panel(read_panel(spark, tables_dir)))


def run_prediction_decile_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decile_returns(OutsideScores(spark, tables_dir).scored())


def run_breakeven_trading_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    flow = OutsideScores(spark, tables_dir)
    return breakeven_cost(flow.holdings(), flow.performance())


def run_panel_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every delivered version of each company-month with the time it was valid."""
    history = version_history(read_panel(spark, tables_dir), C.PANEL_KEYS, "loaded_at", C.PANEL_COLUMNS)
    return TableStore.for_run(spark, "panel_version_history").write(history, "panel_history")
