"""Message topics: Kafka when its connector is on the classpath, files otherwise.

Every reader returns the same four columns (log_partition, log_offset, log_time, value),
so the decoding and streaming jobs do not care where messages come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.schemas import TOPIC_SCHEMA


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").cast("int").alias("log_partition"),
                     F.col("offset").cast("bigint").alias("log_offset"),
                     F.col("timestamp").alias("log_time"),
                     F.col("value").cast("string").alias("value"))


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Bounded read of a Kafka topic from the earliest to the latest offsets."""
    raw = (spark.read.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", "earliest")
           .option("endingOffsets", "latest")
           .load())
    return _from_kafka(raw)


def stream_topic(spark: SparkSession, servers: str, topic: str, from_beginning: bool = False,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of a Kafka topic; without saved progress it starts at the latest offset."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest" if from_beginning else "latest")
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return _from_kafka(reader.load())


def stream_topic_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of topic messages landed as Parquet files in ``folder``."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def publish_text(messages: DataFrame, folder: str) -> None:
    """Write each message's ``value`` as one line of UTF-8 text (a file-based topic), in place of what ``folder`` held."""
    messages.select("value").write.mode("overwrite").text(folder)


def publish_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send each row's ``value`` unkeyed to a Kafka topic."""
    (messages.select(F.col("value").cast("string").alias("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())
