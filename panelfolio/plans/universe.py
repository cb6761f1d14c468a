"""From delivered panel records to the prepared universe and its feature matrix.

``current panel``: one row per (gvkey, datadate), the latest delivery.
``prepared rows``: the current panel after the price screen, with yr and mo.
``feature matrix``: prepared rows with their sample, feature vector and label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfolio import config as C
from panelfolio.functions.columns import is_missing, passes_floor
from panelfolio.operators.features import assemble_features
from panelfolio.operators.panel import add_period, normalise_missing, price_screen, split_by_year
from panelfolio.operators.versions import Versions, reduce_versions
from panelfolio.sources.tables import read_index, read_panel
from panelfolio.store import TableStore


def panel_versions(panel: DataFrame, persist: bool = False) -> Versions:
    return reduce_versions(panel, C.PANEL_KEYS, "loaded_at", C.PANEL_COLUMNS, persist=persist)


def current_panel(panel: DataFrame) -> DataFrame:
    return panel_versions(panel).current


def prepared_rows(current: DataFrame, floor: float = C.PRICE_FLOOR) -> DataFrame:
    return add_period(price_screen(current, C.PRICE, floor))


def feature_matrix(
    prepared: DataFrame, cutoff_year: int = C.CUTOFF_YEAR, allow_label_feature: bool = False
) -> DataFrame:
    return assemble_features(split_by_year(prepared, cutoff_year), allow_label_feature=allow_label_feature)


def panel_quarantine(versions: Versions) -> DataFrame:
    return versions.quarantine.select("gvkey", "datadate", "loaded_at", "reason")


def duplicate_keys(versions: Versions) -> DataFrame:
    s = versions.key_status.where(F.col("n_rows") >= 2)
    return s.select(
        "gvkey", "datadate",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_versions").cast("bigint").alias("n_versions"),
        F.col("first_ts").alias("first_loaded_at"),
        F.col("last_ts").alias("last_loaded_at"),
        "conflict",
    )


def month_coverage(current: DataFrame, floor: float = C.PRICE_FLOOR) -> DataFrame:
    with_period = add_period(current)
    return with_period.groupBy("yr", "mo").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("gvkey").alias("n_companies"),
        F.count_if(passes_floor(C.PRICE, floor)).alias("n_screened"),
        F.count_if(is_missing("ret")).alias("n_missing_ret"),
        F.countDistinct("datadate").alias("n_dates"),
    )


def index_month_gaps(
    spark: SparkSession, index: DataFrame, first=C.PANEL_FIRST_MONTH, last=C.PANEL_LAST_MONTH
) -> DataFrame:
    """Months of the span that the index lacks or lists more than once."""
    n_months = (last[0] - first[0]) * 12 + (last[1] - first[1]) + 1
    start = first[0] * 12 + first[1] - 1
    months = spark.range(n_months).select(
        ((F.col("id") + start) / 12).cast("int").alias("yr"),
        ((F.col("id") + start) % 12 + 1).cast("int").alias("mo"),
    )
    usable = F.when(~is_missing("sp500_ret_m"), F.col("sp500_ret_m"))
    counts = index.groupBy(F.col("Year").alias("yr"), F.col("Month").alias("mo")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct(usable).alias("n_values")
    )
    out = months.join(F.broadcast(counts), ["yr", "mo"], "left").select(
        "yr", "mo",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
    )
    return out.where(F.col("n_rows") != 1)


def sample_counts(matrix: DataFrame) -> DataFrame:
    return matrix.groupBy("sample", "yr").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("complete").alias("n_complete"),
        F.countDistinct("mo").alias("n_months"),
        F.countDistinct("gvkey").alias("n_companies"),
    )


def missing_profile(prepared: DataFrame, cutoff_year: int = C.CUTOFF_YEAR) -> DataFrame:
    """Null and NaN counts per sample and model input, from one aggregation."""
    cols = list(C.FEATURES) + [C.LABEL]
    rows = split_by_year(prepared, cutoff_year)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null{i}"))
        aggs.append(F.count_if(F.isnan(F.col(c).cast("double"))).alias(f"_nan{i}"))
    wide = rows.groupBy("sample").agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("feature"), F.col(f"_null{i}").alias("n_null"), F.col(f"_nan{i}").alias("n_nan"))
                for i, c in enumerate(cols)
            ]
        )
    )
    return wide.select("sample", "n_rows", stacked.alias("_s")).select(
        "sample", "_s.feature", "n_rows", "_s.n_null", "_s.n_nan"
    )


def preview(prepared: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` prepared rows by date, then company id in byte order."""
    return prepared.orderBy("datadate", "gvkey").limit(n).select(
        "gvkey", "datadate", "yr", "mo", "sic_2", C.PRICE, "ret"
    )


# Registered jobs: each takes the session and the folder holding the tables.


def run_current_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current panel and its quarantine; return the current panel."""
    store = TableStore.for_run(spark, "current_panel")
    versions = panel_versions(read_panel(spark, tables_dir), persist=True)
    store.write(panel_quarantine(versions), "panel_quarantine")
    current = store.write(versions.current, "current_panel")
    versions.release()
    return current


def run_panel_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_quarantine(panel_versions(read_panel(spark, tables_dir)))


def run_panel_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_keys(panel_versions(read_panel(spark, tables_dir)))


def run_normalise_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalise_missing(read_panel(spark, tables_dir))


def run_price_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_screen(read_panel(spark, tables_dir))


def run_panel_month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_coverage(current_panel(read_panel(spark, tables_dir)))


def run_index_duplicate_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_month_gaps(spark, read_index(spark, tables_dir))


def write_prepared(store: TableStore, prepared: DataFrame, name: str = "prepared_panel") -> DataFrame:
    """Write prepared rows partitioned by yr and mo; a rerun replaces only the months it writes.

    Range partitioning by (yr, mo, gvkey) gives each task a run of consecutive
    months, so few files are written per month, and a month too large for one
    task is still split by company.
    """
    return store.write_parts(prepared.repartitionByRange("yr", "mo", "gvkey"), name, ("yr", "mo"))


def run_prepare_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TableStore.for_run(spark, "prepare_panel")
    return write_prepared(store, prepared_rows(current_panel(read_panel(spark, tables_dir)))).select(*C.PANEL_COLUMNS, "yr", "mo")


def run_split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared = prepared_rows(current_panel(read_panel(spark, tables_dir)))
    return split_by_year(prepared).select("gvkey", "datadate", "yr", "mo", "sample")


def run_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_matrix(prepared_rows(current_panel(read_panel(spark, tables_dir))))


def run_train_test_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_counts(feature_matrix(prepared_rows(current_panel(read_panel(spark, tables_dir)))))


def run_sorted_panel_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview(prepared_rows(current_panel(read_panel(spark, tables_dir))))


def run_feature_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_profile(prepared_rows(current_panel(read_panel(spark, tables_dir))))
