"""Rank correlation within months, and the distance between two distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfolio.operators.ranking import average_rank
from panelfolio.store import TableStore


def rank_correlation(pairs: DataFrame, by: list[str], x: str = "x", y: str = "y") -> DataFrame:
    """Per group of ``by``, the correlation of the ranks of ``x`` and ``y`` as ``rank_corr``.

    Equal values share their mean rank.  Rows that lack either value are left
    out; NaN must already be null.  The correlation is null for a group of one row
    or with all its ``x`` or all its ``y`` equal.
    """
    complete = pairs.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*by, x, y)
    ranked = average_rank(average_rank(complete, x, by, "rx"), y, by, "ry")
    # Twice the ranks are whole numbers, so that equal rankings correlate with exactly 1.
    a, b = F.col("rx") * 2, F.col("ry") * 2
    sums = ranked.groupBy(*by).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(a).alias("a"), F.sum(b).alias("b"), F.sum(a * a).alias("aa"),
        F.sum(b * b).alias("bb"), F.sum(a * b).alias("ab"), F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1"))
    shared, own = F.expr("n * ab - a * b"), F.expr("sqrt((n * aa - a * a) * (n * bb - b * b))")
    return sums.select(*by, F.when(F.expr("x0 < x1 AND y0 < y1"), F.try_divide(shared, own)).alias("rank_corr"))


def distribution_distance(store: TableStore, values: DataFrame) -> DataFrame:
    """Per ``feature``, the two-sample Kolmogorov-Smirnov distance of its values where ``first`` and where not.

    ``values`` has ``feature``, ``first`` (boolean) and ``value``; nulls are skipped
    and NaN must already be null.  The result has ``n_first``, ``n_second`` and
    ``distance``, which is null when either side has no value.

    Equal values collapse into counts before any shuffle.  The counts are dealt
    to tasks by ranges of (feature, value), so no task sorts a whole feature, and
    each range then starts from the totals of the ranges before it.
    """
    counts = values.where(F.col("value").isNotNull()).groupBy("feature", (F.col("value") + 0.0).alias("value")).agg(
        F.count_if("first").alias("a"), F.count_if(~F.col("first")).alias("b"))
    ranges = store.write(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()), "value_counts")
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    starts = ranges.groupBy("feature", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
        "feature", "part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}0") for c in "ab"),
        *(F.sum(c).over(whole).alias(f"{c}1") for c in "ab"))
    inside = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = ranges.select("feature", "part", *(F.sum(c).over(inside).alias(c) for c in "ab")).join(starts, ["feature", "part"])
    gap = F.abs(F.try_divide(F.expr("a0 + a"), F.col("a1")) - F.try_divide(F.expr("b0 + b"), F.col("b1")))
    return running.groupBy("feature").agg(F.max("a1").alias("n_first"), F.max("b1").alias("n_second"), F.max(gap).alias("distance"))
