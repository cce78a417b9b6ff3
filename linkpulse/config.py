"""Session settings and work folders.

Jobs never own the SparkSession; they apply the few runtime settings they rely
on with ``spark.conf.set`` and keep their intermediate files under the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job relies on.
SESSION_SETTINGS = {
    # All stored instants are UTC; parsing and formatting day-first text
    # follows the session zone.
    "spark.sql.session.timeZone": "UTC",
    # INT96 timestamps carry no usable min/max statistics, so time ranges
    # could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Streaming state (per vehicle, per instant and link, per window) lives in
# RocksDB, off the JVM heap and spilled to local disk, unless the session
# already chose another store. A query restarted from a checkpoint keeps the
# store it was started with.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
HEAP_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library relies on and return the session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get(STATE_STORE_KEY, HEAP_STATE_STORE) in (HEAP_STATE_STORE, None, ""):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh temporary folder (tests); a cluster session must name
    a shared folder, since executors cannot see one machine's disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="linkpulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/linkpulse/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(hconf).exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a single file, on any file system."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def has_data_files(spark: SparkSession, path: str, besides: str | None = None) -> bool:
    """Whether a folder holds a non-hidden file at any depth, not counting those in folders named ``besides``."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(hconf)
    if not fs.exists(jpath):
        return False
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        file = files.next().getPath()
        if not file.getName().startswith(("_", ".")) and file.getParent().getName() != besides:
            return True
    return False


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none when it does not exist."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
