"""Live window statistics per meal from the review stream.

By arrival time every input counts, however late its part of the topic is read. Each
micro-batch therefore leaves its count and sum of ratings per meal and window in a folder of its
own, and the windows it touched are added up anew over all batches. A batch that is run again
replaces its own sums.

By event time the windows are kept as stream state with a watermark, which closes them and
drops later events.

Both ways upsert the window history table, and from the same batch the latest window per meal
into the current stats table, so a retried batch repairs both.
"""

from __future__ import annotations

import time as clock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from platewise.operators.events import WINDOW_COLUMNS, normalize_events, window_inputs
from platewise.operators.windows import hot_score, latest_window_per_meal, window_stats
from platewise.streaming.store import KeyedTable

VERSION = "_version"
CURRENT_ORDER = "_current_order"
CURRENT_ORDER_TYPE = "struct<window_end:timestamp,version:bigint>"


WINDOW_TABLE_SCHEMA = ("meal_id string, window_start timestamp, window_end timestamp, review_count bigint, "
                       f"avg_rating double, hot_score double, updated_at timestamp, {VERSION} bigint")
CURRENT_TABLE_SCHEMA = ("meal_id string, review_count_2s bigint, avg_rating_2s double, hot_score_2s double, "
                        "window_start timestamp, window_end timestamp, updated_at timestamp, "
                        f"{CURRENT_ORDER} {CURRENT_ORDER_TYPE}")


def window_store(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["meal_id", "window_start", "window_end"], VERSION, WINDOW_TABLE_SCHEMA)


def current_store(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["meal_id"], CURRENT_ORDER, CURRENT_TABLE_SCHEMA)


def event_time_window_stats(messages: DataFrame, now_epoch: int, size: str, slide: str,
                            watermark: str = "10 seconds") -> DataFrame:
    """Window stats over a message stream by the event's own time; events behind the watermark drop out."""
    inputs = window_inputs(normalize_events(messages, now_epoch, WINDOW_COLUMNS)).filter(F.col("event_epoch").isNotNull())
    inputs = inputs.withColumn("_t", F.timestamp_seconds("event_epoch"))
    return window_stats(inputs.withWatermark("_t", watermark), "_t", size, slide)


def add_batch_sums(inputs: DataFrame, batch_id: int, sums: str, size: str, slide: str) -> DataFrame:
    """Store one batch's sums per meal and window under ``sums``; return the touched windows' stats.

    Sums lie in folders by the hour in which their window starts. Only the hours touched are read.
    """
    keys = ["meal_id", "window_start", "window_end"]
    own = (inputs.groupBy("meal_id", F.window("log_time", size, slide).alias("w"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
           .select("meal_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "total",
                   F.floor(F.unix_seconds("w.start") / 3600).alias("hour"), F.lit(batch_id).alias("batch")))
    own = own.persist()
    hours = [row[0] for row in own.select("hour").distinct().collect()]
    # A batch that runs again has the same inputs, so it replaces exactly the folders it wrote before.
    own.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(sums)
    own.unpersist()
    if not hours:
        return window_stats(inputs, "log_time", size, slide)
    every = inputs.sparkSession.read.schema(own.schema).option("basePath", sums).parquet(
        *[f"{sums}/hour={hour}" for hour in hours])
    touched = every.filter(F.col("batch") == batch_id).select(*keys)
    mean = F.col("total") / F.col("review_count")
    return (every.join(touched, keys, "left_semi").groupBy(*keys)
            .agg(F.sum("n").alias("review_count"), F.sum("total").alias("total"))
            .select(*keys, "review_count", mean.alias("avg_rating"),
                    hot_score(F.col("review_count"), mean).alias("hot_score")))


def start_arrival_windows(messages: DataFrame, now_epoch: int, windows: KeyedTable, current: KeyedTable | None,
                          checkpoint: str, size: str = "2 seconds", slide: str = "1 second",
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep window stats by arrival (log_time) up to date; the batches' sums lie beside the checkpoint."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        inputs = window_inputs(normalize_events(batch, now_epoch, ("meal_id", "rating")))
        apply_window_batch(add_batch_sums(inputs, batch_id, f"{checkpoint}-sums", size, slide), batch_id, windows,
                           current)

    return _start(messages.writeStream.foreachBatch(merge), checkpoint, available_now, processing_time)


def apply_window_batch(stats: DataFrame, batch_id: int, windows: KeyedTable, current: KeyedTable | None) -> None:
    """Upsert one batch of updated windows, then the latest window per meal."""
    stats = stats.persist()
    # The time of the merge orders updates across restarts; batch ids begin anew with a checkpoint.
    version = F.lit(clock.time_ns() // 1000).cast("bigint")
    windows.upsert(stats.withColumn("updated_at", F.current_timestamp()).withColumn(VERSION, version), batch_id)
    if current is not None:
        latest = latest_window_per_meal(stats).withColumn("updated_at", F.current_timestamp()).withColumn(
            CURRENT_ORDER, F.struct(F.col("window_end"), version.alias("version")))
        current.upsert(latest, batch_id)
    stats.unpersist()


def start_window_stats(stats: DataFrame, windows: KeyedTable, current: KeyedTable | None, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Merge stateful window stats, as ``event_time_window_stats`` gives them, into the tables."""
    writer = (stats.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: apply_window_batch(df, bid, windows, current)))
    return _start(writer, checkpoint, available_now, processing_time)


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def empty_window_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "meal_id string, window_start timestamp, window_end timestamp, "
                                     "review_count bigint, avg_rating double, hot_score double, updated_at timestamp")


def empty_current_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "meal_id string, review_count_2s bigint, avg_rating_2s double, "
                                     "hot_score_2s double, window_start timestamp, window_end timestamp, "
                                     "updated_at timestamp")
