"""Column expressions shared by the jobs; all are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; every other value, infinities and -0.0 included, stays."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def is_missing(c: Column | str) -> Column:
    """True for null and for NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def passes_floor(c: Column | str, floor: float) -> Column:
    """``c >= floor`` where null and NaN fail (Spark orders NaN above every number).

    Never null; the null test and the comparison are pushed to Parquet scans.
    """
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (c >= F.lit(floor))


def year_of(c: Column | str) -> Column:
    return F.year(c).cast("int")


def month_of(c: Column | str) -> Column:
    return F.month(c).cast("int")


def yield_to_periodic(annual_pct: Column | str, periods: int = 12) -> Column:
    """Annual percent to a per-period fraction by plain division, no compounding."""
    c = F.col(annual_pct) if isinstance(annual_pct, str) else annual_pct
    return c / F.lit(100.0 * periods)
