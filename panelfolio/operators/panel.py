"""Row-level panel operators: NaN normalisation, the price screen, periods and the split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfolio import config as C
from panelfolio.functions.columns import month_of, nan_to_null, passes_floor, year_of


def normalise_missing(df: DataFrame) -> DataFrame:
    """NaN becomes null in every double column; nothing else changes."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in df.columns])


def price_screen(df: DataFrame, price: str = C.PRICE, floor: float = C.PRICE_FLOOR) -> DataFrame:
    """Keep rows whose price is at least ``floor``; a null or NaN price fails.

    A comparison with a literal is pushed to the Parquet scan.
    """
    return df.where(passes_floor(price, floor))


def add_period(df: DataFrame, date: str = "datadate") -> DataFrame:
    """Add calendar year ``yr`` and month ``mo`` of ``date``."""
    return df.withColumn("yr", year_of(date)).withColumn("mo", month_of(date))


def sample_label(cutoff_year: int = C.CUTOFF_YEAR) -> F.Column:
    """'train' before the cutoff year, 'test' from it on, null without a year."""
    return F.when(F.col("yr") < F.lit(cutoff_year), F.lit("train")).when(F.col("yr") >= F.lit(cutoff_year), F.lit("test"))


def split_by_year(df: DataFrame, cutoff_year: int = C.CUTOFF_YEAR) -> DataFrame:
    """Label each row with ``sample`` by its year ``yr``."""
    return df.withColumn("sample", sample_label(cutoff_year))
