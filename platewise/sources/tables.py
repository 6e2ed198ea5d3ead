"""Loading the stored tables of a deployment by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from platewise.session import is_file

# The tables of the meal service, as stored (one Parquet dataset each).
SERVICE_TABLES = ("members", "meals", "meal_reviews", "order_history", "meal_ratings",
                  "rating_messages", "review_events", "review_forms")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType | str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of table ``name``: the files it has now, and those that are added to it.

    Spark streams from folders, or from whatever a pattern matches, so a table that is a single file is
    given as a pattern.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path)
