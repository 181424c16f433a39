"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution for runtime
# re-planning (partition coalescing and skew splitting), UTC wall time
# for timestamp arithmetic, and Arrow for the Python parsing steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Defaults applied only where the session does not set them: response
# pages can be tens of kilobytes each, so Arrow batches to the Python
# parsers are kept at 1,000 rows to bound worker memory, and streaming
# state (deduplication keys, window counts) lives in RocksDB rather than
# on the JVM heap.
DEFAULT_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect (idempotent)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a fresh folder of its own, which is then recorded in the
    session so every later job of the session uses the same one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="metaharvest-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the shared folder for one job's output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Python column functions are unpickled on executors, which need the
    package on their path.  The package is zipped once per application and
    handed to ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="metaharvest-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "metaharvest"),
        "zip",
        root_dir=os.path.dirname(package_dir),
        base_dir=os.path.basename(package_dir),
    )
    if not sc.master.startswith("local"):
        # On a cluster the archive goes to the shared folder, so executors
        # fetch it from there rather than from the driver machine.
        jvm = sc._jvm
        target = jvm.org.apache.hadoop.fs.Path(new_location(spark, "package") + "/metaharvest.zip")
        fs = target.getFileSystem(sc._jsc.hadoopConfiguration())
        fs.copyFromLocalFile(jvm.org.apache.hadoop.fs.Path(archive), target)
        archive = target.toString()
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def prepare(spark: SparkSession) -> SparkSession:
    """Configure the session and ship the package; every job calls this."""
    configure(spark)
    ship_package(spark)
    return spark
