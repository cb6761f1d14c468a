"""Structured Streaming jobs that keep the research tables current.

Each job reads its deliveries with ``readStream`` (files landing in a folder),
checkpoints its progress, and applies every micro-batch with ``foreachBatch``
to month-partitioned tables, so a stop and restart resumes at the first
unfinished batch and a replayed batch changes nothing.  No watermark is set:
restatements can arrive years after their month and must never be dropped;
the state lives in the keyed tables, not in the stream's state store.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfolio import config as C
from panelfolio.operators.portfolio import daily_risk_free, monthly_performance, portfolio_returns
from panelfolio.plans.scored import attach_scores, holdings
from panelfolio.sources.stata import decode_binary_files
from panelfolio.sources.tables import PREDICTIONS_SCHEMA, TBILL_SCHEMA, panel_schema
from panelfolio.streaming.keyed_table import (
    KeyedVersionTable,
    month_filter,
    read_months_table,
    replace_months,
)


# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def panel_table(spark: SparkSession, out_dir: str) -> KeyedVersionTable:
    return KeyedVersionTable(spark, os.path.join(out_dir, "panel_versions"), C.PANEL_KEYS, "loaded_at", C.PANEL_COLUMNS)


def stream_current_panel(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Merge panel deliveries (Parquet files landing in ``source_dir``) into the current panel.

    Returns the current panel after every file available now has been merged.
    """
    table = panel_table(spark, out_dir)
    stream = (
        spark.readStream.schema(panel_schema()).option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    _run(stream.writeStream.foreachBatch(merge), os.path.join(out_dir, "_checkpoint_panel"))
    if table.commits():
        table.write_quarantine(os.path.join(out_dir, "panel_quarantine"))
    return table.current()


class ScoreStream:
    """Outside predictions streamed into current predictions, holdings and performance.

    ``tests`` are the prepared test-year rows of the current panel, read as a
    table; ``monthly_rf`` and ``index`` are the rate and index tables.  When a
    batch changes predictions of some months, only those months' holdings (and
    performance rows) are recomputed and replaced.
    """

    def __init__(self, spark: SparkSession, out_dir: str, tests: DataFrame, monthly_rf: DataFrame | None = None,
                 index: DataFrame | None = None, k: int = C.TOP_K):
        self.spark = spark
        self.out_dir = out_dir
        self.tests = tests
        self.monthly_rf = monthly_rf
        self.index = index
        self.k = k
        self.predictions = KeyedVersionTable(
            spark, os.path.join(out_dir, "prediction_versions"), C.PANEL_KEYS, "scored_at", C.PREDICTION_COLUMNS
        )
        self.holdings_path = os.path.join(out_dir, "holdings")
        self.performance_path = os.path.join(out_dir, "monthly_performance")

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        months = self.predictions.merge(batch, batch_id)
        if not months:
            return
        current = self.predictions.current(months)
        tests = self.tests.where(month_filter(months))
        held = holdings(attach_scores(current, tests), self.k)
        replace_months(self.spark, held, self.holdings_path, months, ["model"])
        if self.monthly_rf is not None and self.index is not None:
            month_holdings = read_months_table(self.spark, self.holdings_path, "model").where(month_filter(months))
            perf = monthly_performance(portfolio_returns(month_holdings), self.monthly_rf, self.index)
            replace_months(self.spark, perf, self.performance_path, months, ["model"])

    def run(self, source_dir: str, max_files_per_trigger: int = 1) -> None:
        stream = (
            self.spark.readStream.schema(PREDICTIONS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir)
        )
        _run(stream.writeStream.foreachBatch(self.on_batch), os.path.join(self.out_dir, "_checkpoint_scores"))
        if self.predictions.commits():
            self.predictions.write_quarantine(os.path.join(self.out_dir, "prediction_quarantine"))

    def holdings_table(self) -> DataFrame:
        return read_months_table(self.spark, self.holdings_path, "model").select(
            "model", "gvkey", "datadate", "yr", "mo", "score", "ret", "score_rank"
        )

    def performance_table(self) -> DataFrame:
        return read_months_table(self.spark, self.performance_path, "model").select(
            "model", "yr", "mo", "n_holdings", "port_ret", "rf", "index_ret", "excess_ret", "active_ret"
        )


def stream_monthly_risk_free(spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Monthly mean risk-free rates kept current from bill yields landing as files.

    A streaming aggregation keeps per-month sums and counts in the checkpointed
    state store (bounded by the number of calendar months); every micro-batch
    writes the complete table to a new folder, and readers take the newest.
    """
    stream = (
        spark.readStream.schema(TBILL_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    )
    sums = daily_risk_free(stream).groupBy("yr", "mo").agg(F.sum("rf").alias("rf_sum"), F.count(F.lit(1)).alias("n_days"))
    results = os.path.join(out_dir, "monthly_risk_free")

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("yr", "mo", (F.col("rf_sum") / F.col("n_days")).alias("rf"), "n_days")
        out.withColumn("_batch", F.lit(int(batch_id))).write.mode("append").partitionBy("_batch").parquet(results)

    _run(sums.writeStream.outputMode("complete").foreachBatch(publish), os.path.join(out_dir, "_checkpoint_rf"))
    return latest_complete_table(spark, results)


def latest_complete_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result of a table published once per micro-batch."""
    table = spark.read.parquet(path)
    newest = table.agg(F.max("_batch")).first()[0]
    return table.where(F.col("_batch") == newest).drop("_batch").dropDuplicates(["yr", "mo"])


def stream_ingest_panel_files(
    spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int = 100
) -> DataFrame:
    """Ingest Stata panel files landing in ``landing_dir``, each file exactly once.

    ``binaryFile`` lists new files, the checkpoint records which are done, and
    the Parquet file sink commits each micro-batch once; ``loaded_at`` is the
    time the file is read.  A file whose columns or types differ fails the job.
    """
    files = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", "*.dta")
        .option("maxFilesPerTrigger", max_files_per_trigger).load(landing_dir)
    )
    rows = decode_binary_files(files, panel_schema(with_loaded_at=False)).withColumn("loaded_at", F.current_timestamp())
    target = os.path.join(out_dir, "panel")
    _run(rows.writeStream.format("parquet").option("path", target), os.path.join(out_dir, "_checkpoint_ingest"))
    return spark.read.parquet(target)
