"""Daily upserts of panel deliveries into a keyed table.

Deliveries form batches by the UTC calendar day of ``loaded_at``.  A run compares
the rows of every day with what is committed of it.  Days that are new, and rows
that came later for a day already committed, are written in one job and then
committed day by day, so a rerun changes nothing, a stopped run resumes at the
first uncommitted day, and late deliveries are never missed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfolio import config as C
from panelfolio.sources.tables import read_panel
from panelfolio.store import TableStore
from panelfolio.streaming.keyed_table import KeyedVersionTable, batch_sums

UNDATED = "undated"


class DailyUpsert:
    def __init__(self, spark: SparkSession, root: str, keys=C.PANEL_KEYS, ts: str = "loaded_at",
                 columns=C.PANEL_COLUMNS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = KeyedVersionTable(spark, os.path.join(self.root, "table"), keys, ts, columns)
        self.quarantine = os.path.join(self.root, "quarantine")
        self.ts = ts

    def committed(self) -> tuple[int, str | None]:
        """Number of commits and the last committed day."""
        days = [c.batch for c in self.table.commits()]
        return len(days), max((d for d in days if d != UNDATED), default=None)

    def run(self, deliveries: DataFrame) -> DataFrame:
        """Merge all rows that are not in the table yet; return the current table.

        ``deliveries`` may hold everything ever delivered or only what is new.
        """
        columns = self.table.columns
        # The UTC calendar day, whatever the session's time zone.
        day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(self.ts)) / 86400).cast("int")).cast("string")
        dated = deliveries.select(*columns).withColumn("_batch", F.coalesce(day, F.lit(UNDATED)))
        known: dict[str, tuple[int, int]] = {}
        for c in self.table.commits():
            n, checksum = known.get(c.batch, (0, 0))
            known[c.batch] = (n + c.n_rows, checksum + c.checksum)
        found = batch_sums(dated, columns)
        changed = [d for d, sums in found.items() if d in known and sums != known[d]]
        new = self._of_days(dated, [d for d in found if d not in known])
        if changed:
            new = new.unionByName(self._of_days(dated, changed).exceptAll(self.table.rows(changed)))
        if changed or not found.keys() <= known.keys() or not known:
            self.table.append(new.repartitionByRange("_batch", *self.table.keys))
            self.table.write_quarantine(self.quarantine)
        return self.table.current()

    def _of_days(self, dated: DataFrame, days: list[str]) -> DataFrame:
        return dated.join(self.spark.createDataFrame([(d,) for d in days], "_batch string"), "_batch", "left_semi").select(*dated.columns)


def run_upsert_panel_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all panel deliveries day by day into a fresh keyed table."""
    store = TableStore.for_run(spark, "upsert_panel_loads")
    return DailyUpsert(spark, store.root).run(read_panel(spark, tables_dir))
