"""Readers for the four input tables.

Each reader selects the documented columns by name, so Parquet column pruning
and predicate pushdown reach the scan for whatever the caller keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelfolio import config as C


def panel_schema(with_loaded_at: bool = True) -> T.StructType:
    """Schema of the delivered panel (47 columns, plus ``loaded_at``)."""
    fields = []
    for name in C.PANEL_COLUMNS:
        if name == "loaded_at":
            if with_loaded_at:
                fields.append(T.StructField(name, T.TimestampType(), True))
            continue
        if name == "gvkey":
            dtype = T.StringType()
        elif name in C.PANEL_DATE_COLUMNS:
            dtype = T.DateType()
        elif name in C.PANEL_INT_COLUMNS:
            dtype = T.IntegerType()
        else:
            dtype = T.DoubleType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


PREDICTIONS_SCHEMA = T.StructType(
    [T.StructField("gvkey", T.StringType()), T.StructField("datadate", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for _, c in C.MODEL_COLUMNS]
    + [T.StructField("scored_at", T.TimestampType())]
)

TBILL_SCHEMA = T.StructType([T.StructField("Date", T.DateType()), T.StructField("DGS3MO", T.DoubleType())])

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("sp500_ret_m", T.DoubleType()),
    ]
)


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    df = spark.read.parquet(_table_path(tables_dir, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, C.PANEL_TABLE, panel_schema())


def read_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, C.PREDICTIONS_TABLE, PREDICTIONS_SCHEMA)


def read_tbill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, C.TBILL_TABLE, TBILL_SCHEMA)


def read_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, C.INDEX_TABLE, INDEX_SCHEMA)
