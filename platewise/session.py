"""Session construction and shared scratch locations."""

from __future__ import annotations

import gc
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew splitting,
# stream state in RocksDB (off the JVM heap, so window state can outgrow executor memory;
# changelog checkpointing uploads only each batch's changes), and the Spark UI off (jobs
# run unattended).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "platewise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh private folder, so that tests and notebooks work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="platewise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root (not created yet)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/platewise/{name}-{uuid.uuid4().hex[:12]}"


def kept_path(spark: SparkSession, name: str) -> str:
    """A folder path that later sessions find again.

    Spark gives each session its own folder inside ``spark.checkpoint.dir``; this path lies
    beside those folders.
    """
    root = checkpoint_root(spark).rstrip("/").rsplit("/", 1)[0]
    return f"{root}/platewise-kept/{name}"


def new_version(folder: str) -> str:
    """A new folder path inside ``folder`` whose name sorts after the earlier ones."""
    return f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def last_version(spark: SparkSession, folder: str, mark: str = "_SUCCESS") -> str | None:
    """The newest folder inside ``folder`` that was written to its end (it holds ``mark``)."""
    for name in sorted(list_folders(spark, folder), reverse=True):
        if path_exists(spark, f"{folder}/{name}/{mark}"):
            return f"{folder}/{name}"
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it from there.

    Used where a result must not be recomputed differently (numbering) or where a plan is
    reused by several actions. The files outlive any executor, later steps read only the
    columns they use, and Spark knows their size when it chooses a join.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_unused(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files and stored blocks of data that nothing refers to any more.

    Spark does so when the JVM collects the objects behind them, which Python's own garbage may still
    hold. With ample memory both can take longer than a job, whose files then all stay on disk.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, not a folder."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, none if it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [x.getPath().getName() for x in fs.listStatus(hpath) if x.isDirectory()] if fs.exists(hpath) else []


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively through the session's Hadoop file system.

    Only for folders the caller itself wrote in the same run (staged copies).
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for the few helpers that touch the local file system."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = ["build_session", "checkpoint_root", "scratch_path", "kept_path", "new_version",
           "last_version", "materialize", "free_unused", "path_exists", "is_file", "list_folders", "remove_path",
           "local_path"]
