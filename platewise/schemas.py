"""Schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

# The rating export: seven columns, typed.
RATING_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("meal_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("review_time", T.LongType()),
    T.StructField("review_date", T.StringType()),
    T.StructField("review", T.StringType()),
    T.StructField("review_length", T.IntegerType()),
])

RATING_COLUMNS = [f.name for f in RATING_SCHEMA.fields]

# A rating as carried on the rating topic: every field is text.
RATING_MESSAGE_SCHEMA = T.StructType([T.StructField(f.name, T.StringType()) for f in RATING_SCHEMA.fields])

# A message of a topic, as landed from the log: position, broker time and the JSON text.
TOPIC_SCHEMA = T.StructType([
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# A review event as published on the review topic.
REVIEW_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("meal_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("review", T.StringType()),
    T.StructField("review_length", T.IntegerType()),
    T.StructField("review_date", T.StringType()),
    T.StructField("review_time", T.LongType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("created_at", T.StringType()),
])

REVIEW_EVENT_COLUMNS = [f.name for f in REVIEW_EVENT_SCHEMA.fields]

# The serving review table.
MEAL_REVIEW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("meal_id", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("review", T.StringType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("review_time", T.LongType()),
    T.StructField("source", T.StringType()),
])

MEAL_REVIEW_COLUMNS = [f.name for f in MEAL_REVIEW_SCHEMA.fields]

# The order history table.
ORDER_HISTORY_COLUMNS = ["id", "user_id", "meal_id", "rating", "review_date", "review_time"]

# Window statistics per meal.
WINDOW_STATS_COLUMNS = ["meal_id", "window_start", "window_end", "review_count", "avg_rating", "hot_score"]
CURRENT_STATS_COLUMNS = ["meal_id", "review_count_2s", "avg_rating_2s", "hot_score_2s",
                         "window_start", "window_end"]
