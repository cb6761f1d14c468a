"""A keyed table of latest versions, fed one batch at a time.

Every batch is appended as new files and becomes part of the table when its
commit marker appears, an empty file that is created in one step.  Nothing is
ever rewritten, so a stop at any point loses nothing: files without a marker are
not read, and the batch is written again.  Readers reduce the committed rows to
the latest version per key, so the table depends neither on batch sizes nor on
their order, nor on a batch being delivered twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelfolio.functions.columns import month_of, year_of
from panelfolio.operators.versions import Versions, reduce_versions


@dataclass(frozen=True)
class Commit:
    """One committed part of a batch, with the number and the checksum of its rows."""

    batch: str
    run: str
    n_rows: int
    checksum: int


def batch_sums(rows: DataFrame, columns) -> dict[str, tuple[int, int]]:
    """Number and checksum of the rows of each ``_batch``; both add up over parts of a batch."""
    checksum = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    found = rows.groupBy("_batch").agg(F.count(F.lit(1)).alias("n"), checksum.alias("checksum")).collect()
    return {r["_batch"]: (r["n"], int(r["checksum"])) for r in found}


class KeyedVersionTable:
    """Versions of keyed records; ``date`` is the key column that months are taken from."""

    def __init__(self, spark: SparkSession, path: str, keys, ts: str, columns, date: str = "datadate"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.ts = ts
        self.columns = list(columns)
        self.date = date
        self._schema: StructType | None = None

    def _file(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def commits(self) -> list[Commit]:
        files, folder = self._file("_commits")
        if not files.exists(folder):
            return []
        names = [f.getPath().getName().split(".") for f in files.listStatus(folder)]
        return [Commit(batch, run, int(n), int(checksum)) for batch, run, n, checksum in names]

    def append(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, whose column ``_batch`` names their batch, then commit batch after batch; returns what was written."""
        rows = rows.select(*self.columns, F.col("_batch").cast("string").alias("_batch"))
        self._schema = rows.schema
        run = uuid.uuid4().hex
        target = f"{self.path}/rows/_run={run}"
        rows.write.parquet(target)
        written = self.spark.read.schema(rows.schema).parquet(target)
        for batch, (n, checksum) in sorted(batch_sums(written, self.columns).items()):
            files, marker = self._file(f"_commits/{batch}.{run}.{n}.{checksum}")
            files.createNewFile(marker)
        return written

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> list[tuple[int, int]]:
        """Add ``batch`` unless one with this ``batch_id`` is committed; returns the months it touches."""
        name = uuid.uuid4().hex if batch_id is None else str(batch_id)
        if all(c.batch != name for c in self.commits()):
            batch = self.append(batch.withColumn("_batch", F.lit(name)))
        months = batch.where(F.col(self.date).isNotNull()).select(year_of(self.date).alias("y"), month_of(self.date).alias("m"))
        return [(r.y, r.m) for r in months.distinct().collect()]

    def rows(self, batches: list[str] | None = None) -> DataFrame:
        """Every committed row with its ``_batch``, optionally of some batches only."""
        commits = [(c.run, c.batch) for c in self.commits() if batches is None or c.batch in set(batches)]
        if not commits and self._schema is not None:
            return self.spark.createDataFrame([], self._schema)
        committed = self.spark.createDataFrame(commits, "_run string, _batch string")
        stored = self.spark.read.parquet(f"{self.path}/rows").withColumns({c: F.col(c).cast("string") for c in ("_run", "_batch")})
        return stored.join(committed, ["_run", "_batch"], "left_semi").select(*self.columns, "_batch")

    def versions(self, months=None) -> Versions:
        rows = self.rows()
        if months is not None:
            rows = rows.where((year_of(self.date) * 12 + month_of(self.date)).isin([12 * y + m for y, m in months]))
        return reduce_versions(rows.select(*self.columns), self.keys, self.ts, self.columns)

    def current(self, months=None) -> DataFrame:
        """One row per key whose latest rows agree, optionally of some months only."""
        return self.versions(months).current

    def write_quarantine(self, folder: str) -> DataFrame:
        """List all rows that ``current`` leaves out, with the reason, in a new table below ``folder``."""
        target = f"{folder}/{uuid.uuid4().hex}"
        self.versions().quarantine.write.parquet(target)
        return self.spark.read.parquet(target)


def overwrite_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Write ``df`` into ``path``, replacing only the partitions that ``df`` holds."""
    (
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by).parquet(path)
    )


def month_filter(months, yr: str = "yr", mo: str = "mo") -> F.Column:
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col(yr) == y) & (F.col(mo) == m))
    return cond


def replace_months(spark: SparkSession, df: DataFrame, path: str, months, marker_cols) -> None:
    """Replace the month partitions ``months`` of ``path`` with ``df``.

    Every listed month gets a marker row (null in ``marker_cols``), so a month
    whose new content is empty still replaces its old partition.
    """
    markers = spark.createDataFrame([(y, m) for y, m in months], "_yr int, _mo int")
    body = df.withColumn("_yr", F.col("yr")).withColumn("_mo", F.col("mo"))
    fill = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields]
    marker_rows = markers.select(*fill, "_yr", "_mo")
    out = body.unionByName(marker_rows).checkpoint(eager=True)
    overwrite_partitions(out, path, ("_yr", "_mo"))


def read_months_table(spark: SparkSession, path: str, marker_col: str) -> DataFrame:
    """A table written by :func:`replace_months`, without its marker rows."""
    return spark.read.parquet(path).where(F.col(marker_col).isNotNull()).drop("_yr", "_mo")

