"""Session helpers: a local session for development and the shared work folder.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir``;
jobs write their tables and checkpoints below it so that a lost executor never
loses more than the stage it was running.  Only a local session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import gc
import os
import tempfile
import threading
import zipfile

from pyspark import SparkContext
from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.panelfolio.outputDir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "panelfolio") -> SparkSession:
    """A local session with the settings the library is tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a folder on
    one machine's disk would vanish with that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage "
            "that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelfolio-ckpt-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Folder below which jobs write their tables.

    ``spark.panelfolio.outputDir`` wins when set; otherwise the tables go next to
    the checkpoints in the shared checkpoint folder.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit
    return os.path.join(ensure_checkpoint_dir(spark), "tables")


def free_shuffles(spark: SparkSession) -> None:
    """Let go of the shuffle files of finished jobs.

    Spark deletes these once the driver has collected the garbage of their
    plans, which it may otherwise put off until a long job has filled the disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``panelfolio`` importable in Python workers that run its UDFs.

    The package is zipped once per Spark application and added with
    ``addPyFile``, which copies it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _SHIPPING:  # jobs may start side by side
        if app not in _SHIPPED:
            _ship(sc)
            _SHIPPED.add(app)


def _ship(sc: SparkContext) -> None:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="panelfolio-pkg-"), "panelfolio.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
