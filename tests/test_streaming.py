"""Streaming and daily upserts on small delivery files built by the tests."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from panelfolio import config as C
from panelfolio.operators.versions import reduce_versions
from panelfolio.plans.upsert import DailyUpsert
from panelfolio.sources.tables import panel_schema
from panelfolio.streaming import jobs
from panelfolio.streaming.keyed_table import KeyedVersionTable
from tests.frames import assert_same_rows


def _deliveries(spark):
    """Made-up deliveries: restatements, copies, a conflict, a late record and a null date."""
    base = dt.datetime(2016, 2, 5, 12)
    rows = []
    for i in range(40):
        key = f"{i % 9:08d}"
        date = dt.date(2016, 1 + i % 3, 28)
        loaded = base + dt.timedelta(days=i // 4)
        rows.append((key, date, float(i % 5), loaded))
    rows.append(rows[3])
    rows.append(("00000001", dt.date(2016, 1, 28), 99.0, rows[-1][3]))
    rows.append(("00000002", dt.date(2015, 1, 28), 1.5, base + dt.timedelta(days=700)))
    rows.append(("00000003", None, 2.0, base))
    small = spark.createDataFrame(rows, "gvkey string, datadate date, ret double, loaded_at timestamp")
    fill = [F.lit(None).cast(f.dataType).alias(f.name) for f in panel_schema().fields
            if f.name not in ("gvkey", "datadate", "ret", "loaded_at")]
    return small.select("gvkey", "datadate", "ret", "loaded_at", *fill).select(*C.PANEL_COLUMNS)


def _write_files(df, folder, n):
    df.repartitionByRange(n, "loaded_at").write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def _expected(df):
    return reduce_versions(df, C.PANEL_KEYS, "loaded_at", C.PANEL_COLUMNS).current


def test_stream_survives_restart_and_ignores_batch_size(spark):
    deliveries = _deliveries(spark)
    root = tempfile.mkdtemp(prefix="stream-")
    files = _write_files(deliveries, os.path.join(root, "staged"), 6)
    expect = _expected(deliveries).collect()
    for per_trigger in (1, 4):
        landing = tempfile.mkdtemp(prefix="landing-", dir=root)
        out = tempfile.mkdtemp(prefix="out-", dir=root)
        for i, f in enumerate(files[:3]):
            os.link(f, os.path.join(landing, f"d{i}.parquet"))
        jobs.stream_current_panel(spark, landing, out, per_trigger)
        for i, f in enumerate(files[3:], start=3):
            os.link(f, os.path.join(landing, f"d{i}.parquet"))
        got = jobs.stream_current_panel(spark, landing, out, per_trigger)
        assert_same_rows(got.collect(), expect)
        rerun = jobs.stream_current_panel(spark, landing, out, per_trigger)
        assert_same_rows(rerun.collect(), expect)


def test_merge_is_idempotent_and_order_free(spark):
    deliveries = _deliveries(spark)
    root = tempfile.mkdtemp(prefix="merge-")
    a = KeyedVersionTable(spark, os.path.join(root, "a"), C.PANEL_KEYS, "loaded_at", C.PANEL_COLUMNS)
    b = KeyedVersionTable(spark, os.path.join(root, "b"), C.PANEL_KEYS, "loaded_at", C.PANEL_COLUMNS)
    late = deliveries.where(F.col("loaded_at") >= F.lit(dt.datetime(2016, 2, 10)))
    early = deliveries.where(F.col("loaded_at") < F.lit(dt.datetime(2016, 2, 10)))
    a.merge(early)
    a.merge(late)
    a.merge(late)
    b.merge(late)
    b.merge(early)
    expect = _expected(deliveries).collect()
    assert_same_rows(a.current().collect(), expect)
    assert_same_rows(b.current().collect(), expect)


def test_daily_upsert_reruns_and_resumes(spark):
    deliveries = _deliveries(spark)
    root = tempfile.mkdtemp(prefix="upsert-")
    stop = dt.datetime(2016, 2, 9)
    first = DailyUpsert(spark, root)
    first.run(deliveries.where(F.col("loaded_at") < F.lit(stop)))
    n_first, _ = first.committed()
    resumed = DailyUpsert(spark, root).run(deliveries)
    expect = _expected(deliveries).collect()
    assert_same_rows(resumed.collect(), expect)
    n_all, last = DailyUpsert(spark, root).committed()
    again = DailyUpsert(spark, root).run(deliveries)
    assert DailyUpsert(spark, root).committed() == (n_all, last)
    assert n_first < n_all
    assert_same_rows(again.collect(), expect)


def test_later_deliveries_of_a_committed_day_arrive(spark):
    deliveries = _deliveries(spark)
    root = tempfile.mkdtemp(prefix="upsert-")
    first = deliveries.where("gvkey < '00000004'")
    DailyUpsert(spark, root).run(first)
    only_new = DailyUpsert(spark, root).run(deliveries.where("gvkey >= '00000004'"))
    assert_same_rows(only_new.collect(), _expected(deliveries).collect())
    whole = DailyUpsert(spark, root)
    assert_same_rows(whole.run(deliveries).collect(), _expected(deliveries).collect())
    assert whole.table.rows().count() == deliveries.count()


def test_stop_between_commits_loses_nothing(spark):
    deliveries = _deliveries(spark)
    root = tempfile.mkdtemp(prefix="upsert-")
    stopped = DailyUpsert(spark, root)
    make = stopped.table._file
    calls = []

    def stop_at_third_marker(name):
        if "." in name:
            calls.append(name)
            if len(calls) == 3:
                raise KeyboardInterrupt
        return make(name)

    stopped.table._file = stop_at_third_marker
    try:
        stopped.run(deliveries)
    except KeyboardInterrupt:
        pass
    resumed = DailyUpsert(spark, root)
    assert resumed.committed()[0] == 2
    assert_same_rows(resumed.run(deliveries).collect(), _expected(deliveries).collect())
    assert resumed.table.rows().count() == deliveries.count()


def test_quarantine_lists_every_row_left_out(spark):
    deliveries = _deliveries(spark)
    table = KeyedVersionTable(spark, tempfile.mkdtemp(prefix="left-out-"), C.PANEL_KEYS, "loaded_at", C.PANEL_COLUMNS)
    table.merge(deliveries, 0)
    table.merge(deliveries, 0)
    got = table.write_quarantine(tempfile.mkdtemp(prefix="quarantine-"))
    expect = reduce_versions(deliveries, C.PANEL_KEYS, "loaded_at", C.PANEL_COLUMNS).quarantine
    assert_same_rows(got.collect(), expect.collect())
    assert {"superseded", "null_datadate"} <= {r.reason for r in got.collect()}
