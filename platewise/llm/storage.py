"""Intermediate tables and files of a job, in the shared folder of the cluster."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from platewise.session import scratch_path

TEXTS_PER_BATCH = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it from there.

    Cuts the lineage with files that outlive any executor, compressed and column by column,
    so later steps read only the columns they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def for_texts(df: DataFrame) -> DataFrame:
    """``df``, with Arrow batches small enough for long texts.

    Spark sends Python tasks ten thousand rows at a time by default. A thousand documents keep
    both sides' buffers at a few MB; a smaller setting of the session stays.
    """
    key, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", df.sparkSession.conf
    if not 0 < int(conf.get(key)) <= TEXTS_PER_BATCH:
        conf.set(key, str(TEXTS_PER_BATCH))
    return df


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it, for tasks that write files."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)
