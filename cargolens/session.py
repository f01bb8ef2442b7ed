"""Spark session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every cargolens job relies on: adaptive execution (coalescing small
# shuffles, splitting skewed join partitions), UTC session time, Arrow batches
# for the few pandas-backed steps, RocksDB for streaming state (one row per
# case in the live status), and no web UI.
SESSION_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Most bytes that one task reads from files or from a shuffle where it sorts or groups whole rows. They take
# about ten times as much memory, so four tasks fit into a small executor.
TASK_BYTES = 16 << 20
SMALL_TASKS = {
    "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
}


def build_session(master: str | None = None, app_name: str = "cargolens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the cargolens settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Jobs that run meanwhile get tasks small enough to sort their rows in memory.

    Parts of a shuffle are merged up to this size only, so large tables get
    more tasks, not larger ones that spill to disk.
    """
    before = {key: spark.conf.get(key) for key in SMALL_TASKS}
    for key, value in SMALL_TASKS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables.

    Order: the ``spark.cargolens.workDir`` setting, then the cluster's checkpoint
    folder. Only a local session, where driver and executors share one disk,
    falls back to the SQL warehouse folder.
    """
    explicit = spark.conf.get("spark.cargolens.workDir", None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/cargolens"
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.cargolens.workDir or spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cargolens"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later reads neither repeat the work nor depend on an executor that may be
    lost meanwhile, and see the same rows in the same partitions' numbering.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/{spark.sparkContext.applicationId}/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, data_dir: str) -> str:
    """Folder for this application's tables derived from ``data_dir``."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{spark.sparkContext.applicationId}/{digest}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Steps that run Python on executors (``mapInPandas``) import cargolens
    there. When the package is not installed on the executors, a zip of it
    is distributed with ``addPyFile``, as ``--py-files`` would.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or spark.conf.get("spark.cargolens.shipCode", "true") == "false":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="cargolens-code-")
    zpath = os.path.join(out_dir, "cargolens.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)
