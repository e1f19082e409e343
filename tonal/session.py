"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings every job relies on.

    All stored times are naive UTC (``timestamp_ntz``); a UTC session keeps any
    zone-aware helper from shifting them.  Adaptive execution re-plans joins and
    coalesces shuffle partitions from runtime statistics.  Python workers get their rows in
    batches of a few megabytes, so that what they hold doesn't depend on how long texts are or
    how many a task reads.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """In local mode, make this package importable by the Python workers (as
    ``--py-files`` would): it is zipped once per application and added with
    ``addPyFile``.  On a cluster the package is deployed with the application
    (``--py-files`` or an installed wheel), so nothing is done.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tonal-pyfiles-")
    archive = os.path.join(folder, "tonal.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (tests, a laptop), a private
    folder is created and registered as the checkpoint directory.  On a cluster an
    unset checkpoint directory is an error: a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tonal-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for one job run's tables."""
    return f"{shared_dir(spark)}/tonal/{label}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the file system that Spark resolves the path to."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))
