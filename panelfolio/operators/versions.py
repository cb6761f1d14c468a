"""Latest-version reduction of delivered records.

Records are delivered, redelivered identically and restated.  Per key, only the
rows with the latest delivery time count; identical rows count once; when
distinct rows remain at the latest time the key is in conflict and has no
current row.

The reduction is three aggregations and one join, so it stays balanced when a
single key carries a large share of all rows: identical copies collapse
map-side, per-delivery counts are narrow, and the final join is on
(key, delivery time), where a non-conflicted key holds one distinct row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Versions:
    """Lazy results of :func:`reduce_versions`."""

    current: DataFrame
    key_status: DataFrame
    quarantine: DataFrame
    distinct_rows: DataFrame

    def release(self) -> None:
        """Drop the cached distinct rows of a ``persist=True`` reduction."""
        self.distinct_rows.unpersist()


def _any_null(cols) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def reduce_versions(df: DataFrame, keys, ts: str, columns=None, persist: bool = False) -> Versions:
    """Reduce ``df`` to one current row per ``keys``.

    ``current``: the kept rows, with ``columns`` unchanged.
    ``key_status``: one row per key with ``n_rows``, ``n_versions`` (distinct
    rows, null equal to null and NaN to NaN), ``first_ts``, ``last_ts``,
    ``latest_versions`` and ``conflict``.
    ``quarantine``: one row per left-out input row (copies listed each time)
    with the keys, ``ts`` and ``reason``: ``null_<key>``, ``superseded`` or
    ``conflict``.  A row without a delivery time is treated like a row without
    a key.  With ``persist``, the distinct rows are cached so that several
    outputs of one reduction share one shuffle of the full rows.
    """
    keys = list(keys)
    columns = list(columns or df.columns)
    # Both branches below start from the same filtered rows, so Spark reuses
    # the one shuffle of the full rows instead of scanning twice.
    keyed = df.where(~_any_null(keys + [ts]))

    # Identical rows collapse; grouping treats null = null and NaN = NaN.
    distinct_rows = keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    if persist:
        distinct_rows = distinct_rows.persist()

    per_delivery = distinct_rows.groupBy(*keys, ts).agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows")
    )
    key_status = per_delivery.groupBy(*keys).agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_versions").alias("n_versions"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.max_by("_versions", ts).alias("latest_versions"),
    ).withColumn("conflict", F.col("latest_versions") > 1)

    winners = key_status.where(~F.col("conflict")).select(*keys, F.col("last_ts").alias(ts))
    current = distinct_rows.join(winners, on=[*keys, ts], how="inner").select(*columns)

    counts = keyed.groupBy(*keys, ts).agg(F.count(F.lit(1)).alias("_n"))
    reason = (
        F.when(F.col(ts) < F.col("last_ts"), F.lit("superseded"))
        .when(F.col("conflict"), F.lit("conflict"))
    )
    left_out = (
        counts.join(key_status.select(*keys, "last_ts", "conflict"), on=keys, how="inner")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))))
        .select(*keys, ts, "reason")
    )
    # A row with several null keys is listed once, under its first null key.
    null_keys = []
    required = keys + [ts]
    for i, k in enumerate(required):
        earlier = [F.col(e).isNotNull() for e in required[:i]]
        cond = reduce(lambda a, b: a & b, earlier, F.col(k).isNull())
        null_keys.append(df.where(cond).select(*keys, ts, F.lit(f"null_{k}").alias("reason")))
    quarantine = reduce(DataFrame.unionByName, null_keys, left_out)
    return Versions(current=current, key_status=key_status, quarantine=quarantine, distinct_rows=distinct_rows)


def version_history(deliveries: DataFrame, keys, loaded_at: str, columns) -> DataFrame:
    """Every delivered version of each key, valid from ``loaded_at`` until just before ``valid_to``.

    ``valid_to`` is the key's next delivery, null for its last.  A delivery whose
    rows for a key differ says nothing certain, so it ends the version before but
    has no row itself.  Rows with a null key are left out; repeated ones count once.
    """
    keys = list(keys)
    rest = F.struct(*[F.col(c) for c in columns if c not in (*keys, loaded_at)])
    known = reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in keys))
    versions = deliveries.where(known).groupBy(*keys, loaded_at).agg(F.min(rest).alias("version"), F.max(rest).alias("other"))
    valid_to = F.lead(loaded_at).over(Window.partitionBy(*keys).orderBy(loaded_at))
    return versions.withColumn("valid_to", valid_to).where("version <=> other").select(
        *[F.col(c) if c in (*keys, loaded_at) else F.col(f"version.{c}") for c in columns], "valid_to")


def as_known_at(history: DataFrame, moment, loaded_at: str = "loaded_at") -> DataFrame:
    """The rows of a :func:`version_history` that were valid at ``moment``."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col(loaded_at) <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_to")
