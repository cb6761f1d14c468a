"""Monthly portfolio returns and the rate and index tables they are measured against."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfolio.functions.columns import month_of, nan_to_null, year_of, yield_to_periodic

# A side input is broadcast only when a count shows it holds at most this many
# rows; otherwise the join shuffles both sides.  Monthly tables hold a dozen
# rows a year, so the bound is never close in practice.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``limit`` rows, else ``df`` as it is."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def daily_risk_free(tbill: DataFrame, date: str = "Date", rate: str = "DGS3MO") -> DataFrame:
    """Daily annual-percent yields to per-month fractions; days without a usable rate drop."""
    usable = tbill.where(F.col(date).isNotNull() & F.col(rate).isNotNull() & ~F.isnan(rate))
    return usable.select(
        F.col(date).alias("rate_date"),
        year_of(date).alias("yr"),
        month_of(date).alias("mo"),
        yield_to_periodic(rate, 12).alias("rf"),
    )


def monthly_risk_free(daily: DataFrame) -> DataFrame:
    """Mean daily rate per calendar month; a date listed twice counts twice."""
    return daily.groupBy("yr", "mo").agg(F.avg("rf").alias("rf"), F.count(F.lit(1)).alias("n_days"))


def index_returns(index: DataFrame) -> DataFrame:
    """The index table keyed by (yr, mo); NaN returns read as null, repeated months kept."""
    return index.select(
        F.col("Year").alias("yr"), F.col("Month").alias("mo"), nan_to_null("sp500_ret_m").alias("index_ret")
    )


def portfolio_returns(holdings: DataFrame, by=("model", "yr", "mo")) -> DataFrame:
    """Equal-weight, long-only mean of realised returns per model and month."""
    return holdings.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_holdings"),
        F.count("ret").alias("n_returns"),
        F.avg("ret").alias("port_ret"),
    )


def join_risk_free(returns: DataFrame, monthly_rf: DataFrame) -> DataFrame:
    """Left join on (yr, mo); a month without a rate keeps a null ``rf``."""
    rates = monthly_rf.select("yr", "mo", "rf")
    return returns.join(bounded_broadcast(rates), ["yr", "mo"], "left")


def join_benchmark(returns: DataFrame, index: DataFrame) -> DataFrame:
    """Left join to the index return; a month listed twice in the index gives two rows."""
    return returns.join(bounded_broadcast(index_returns(index)), ["yr", "mo"], "left")


def monthly_performance(returns: DataFrame, monthly_rf: DataFrame, index: DataFrame) -> DataFrame:
    """Portfolio, risk-free and index returns with excess and active returns."""
    joined = join_benchmark(join_risk_free(returns, monthly_rf), index)
    return joined.select(
        "model", "yr", "mo", "n_holdings", "port_ret", "rf", "index_ret",
        (F.col("port_ret") - F.col("rf")).alias("excess_ret"),
        (F.col("port_ret") - F.col("index_ret")).alias("active_ret"),
    )
