"""Where jobs write their tables.

A :class:`TableStore` is a folder of Parquet tables.  Every write goes to a new
name or replaces only what the same store wrote before in this run, so the
library never deletes a path it did not create.  Writing a table and reading it
back is also how long plans cut their lineage: the read-back DataFrame starts
from files on shared storage instead of recomputing its inputs.
"""

from __future__ import annotations

import datetime as _dt
import functools
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelfolio.session import work_root


class TableStore:
    """A folder of named Parquet tables on storage every executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, StructType] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "TableStore":
        """A fresh folder for one run of ``job`` below the session's work root."""
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        run = f"{job}-{stamp}-{uuid.uuid4().hex[:8]}"
        return cls(spark, os.path.join(work_root(spark), run))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] | list[str] = ()) -> DataFrame:
        """Write ``df`` as table ``name`` and return the table read back."""
        target = self.path(name)
        mode = "overwrite" if name in self._written else "errorifexists"
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self._written[name] = df.schema
        return self.read(name)

    def write_parts(self, df: DataFrame, name: str, partition_by: tuple[str, ...]) -> DataFrame:
        """Write ``df`` into the partitioned table ``name``, replacing only the partitions that it holds.

        The table may come from an earlier run.  Each run writes below a folder of
        its own and readers take every partition from the latest run that wrote
        it, so nothing is deleted and a failed run leaves the table as it was.
        """
        run = f"{time.time_ns():020d}"
        df.write.partitionBy(*partition_by).parquet(f"{self.path(name)}/run={run}")
        return self.read_parts(name, df.schema, partition_by)

    def read_parts(self, name: str, schema: StructType, partition_by: tuple[str, ...]) -> DataFrame:
        """The latest partitions of a table written by :meth:`write_parts`."""
        table = self.spark.read.schema(StructType([*schema.fields, StructField("run", StringType())])).parquet(self.path(name))
        latest = table.groupBy(*partition_by).agg(F.max("run").alias("run"))
        # A null partition value must meet itself.
        same = functools.reduce(lambda a, b: a & b, (table[c].eqNullSafe(latest[c]) for c in [*partition_by, "run"]))
        return table.join(latest, same, "left_semi").select(*(f"`{c}`" for c in schema.names))

    def read(self, name: str) -> DataFrame:
        """Table ``name``; one that this store wrote keeps its columns and types, even without any rows."""
        schema = self._written.get(name)
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*(f"`{c}`" for c in schema.names))

    def subfolder(self, name: str) -> str:
        """A path inside the store for non-table artefacts such as models."""
        return self.path(name)
