"""Average ranks within a period and the top-k rule built on them.

A tie group shares the mean of its positions, so a top-k cut keeps or drops a
tie group whole and a period can hold more or fewer than k rows.  ``rank()``
gives a tie group's first position and the count of rows scoring at least as
high gives its last, so one ordered window yields the average rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfolio.operators.portfolio import bounded_broadcast

# Quantile buckets of distinct scores per period for the full ranking.
RANK_BUCKETS = 64
# A period with at most this many rows is ranked by one window task.
WINDOW_ROWS_LIMIT = 2_000_000


def _window(by, score: str):
    return Window.partitionBy(*by).orderBy(F.col(score).desc_nulls_last())


def _average_rank(by, score: str) -> F.Column:
    w = _window(by, score)
    last_position = F.count(score).over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return F.when(
        F.col(score).isNotNull(), (F.rank().over(w) + last_position).cast("double") / F.lit(2.0)
    )


def average_rank(df: DataFrame, score: str = "score", by=("model", "yr", "mo"), out: str = "score_rank") -> DataFrame:
    """Rank rows within ``by`` from the highest ``score`` (1) down; ties share their mean position.

    A null score gets a null rank and takes no position.  NaN must already be
    null, since Spark orders NaN above every number.
    """
    return df.withColumn(out, _average_rank(list(by), score))


def top_k(df: DataFrame, k: int, score: str = "score", by=("model", "yr", "mo"), out: str = "score_rank") -> DataFrame:
    """Rows whose average rank is at most ``k``.

    The first filter on ``rank() <= k`` loses nothing (a first position never
    exceeds an average one) and lets Spark insert a per-partition group limit
    before the shuffle, so each period moves at most about k rows per map task
    however large the period is.  The average rank is then computed on the
    survivors, where every row scoring at least as high is still present.
    """
    by = list(by)
    w = _window(by, score)
    survivors = df.where(F.col(score).isNotNull()).withColumn("_first", F.rank().over(w)).where(
        F.col("_first") <= F.lit(k)
    )
    return average_rank(survivors.drop("_first"), score, by, out).where(F.col(out) <= F.lit(float(k)))


def average_rank_by_counts(
    df: DataFrame, score: str = "score", by=("model", "yr", "mo"), out: str = "score_rank", buckets: int = RANK_BUCKETS
) -> DataFrame:
    """The same ranks as :func:`average_rank`, computed from per-score counts.

    A row's average rank is the number of rows scoring higher plus the mean
    position of its tie group, (count + 1) / 2.  Tied rows collapse map-side
    into one count per distinct score; the distinct scores of each period are
    cut into quantile buckets, so prefix sums run per bucket in parallel
    instead of sorting a whole period in one task.  Counts are exact; the
    approximate quantiles only balance the buckets.
    """
    by = list(by)
    counts = df.where(F.col(score).isNotNull()).groupBy(*by, score).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    edges = counts.groupBy(*by).agg(F.percentile_approx(score, probs, 1000).alias("_edges"))
    bucketed = counts.join(bounded_broadcast(edges), by).withColumn(
        "_b", F.size(F.filter("_edges", lambda e: e < F.col(score)))
    ).drop("_edges")
    per_bucket = bucketed.groupBy(*by, "_b").agg(F.sum("_n").alias("_bn"))
    above = Window.partitionBy(*by).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_above", F.coalesce(F.sum("_bn").over(above), F.lit(0)))
    inside = Window.partitionBy(*by, "_b").orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    within = bucketed.withColumn("_higher", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    ranks = within.join(per_bucket.select(*by, "_b", "_above"), by + ["_b"]).select(
        *by, score, ((F.col("_above") + F.col("_higher")).cast("double") + (F.col("_n") + 1) / 2.0).alias(out)
    )
    return df.join(ranks, by + [score], "left")


def average_rank_full(
    df: DataFrame, score: str = "score", by=("model", "yr", "mo"), out: str = "score_rank",
    window_rows_limit: int = WINDOW_ROWS_LIMIT,
) -> DataFrame:
    """Average ranks of every row, choosing the plan by the size of the largest period.

    One cheap aggregation finds the largest period; when it fits in a task the
    single-window form is used, otherwise the count-and-bucket form, which
    never sorts a whole period in one task.
    """
    by = list(by)
    largest = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0
    if largest <= window_rows_limit:
        return average_rank(df, score, by, out)
    return average_rank_by_counts(df, score, by, out)
