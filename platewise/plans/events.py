"""Event jobs: topic decoding and ETL, replayed and submitted review events, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import events as ev
from platewise.operators.ratings import latest_ratings, valid_ratings
from platewise.operators.stats import table_counts
from platewise.operators.windows import window_stats
from platewise.plans.common import load, output_dir, raw_ratings
from platewise.schemas import RATING_COLUMNS, REVIEW_EVENT_COLUMNS
from platewise.session import materialize
from platewise.sources.files import query_table, register_table, write_csv, write_parquet
from platewise.sources.topics import publish_text

# The clock of the sample deployment: 2024-01-31 00:00:00 UTC, just after the last event.
NOW_EPOCH = 1706659200

# SQL building blocks: Unicode-aware strip and strict decimal parsing.
STRIPPED_SQL = "regexp_replace({0}, '^[\\s\\p{{Z}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{85}}]+$', '', 'g')"
_DEC = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$'"


def _num(expr: str, typ: str) -> str:
    s = STRIPPED_SQL.format(expr)
    if typ == "DOUBLE":
        return (f"CASE WHEN {s} = 'NaN' THEN 'NaN'::DOUBLE WHEN regexp_matches({s}, {_DEC}) "
                f"THEN TRY_CAST({s} AS DOUBLE) END")
    return f"CASE WHEN regexp_matches({s}, {_DEC}) THEN TRY_CAST(TRY_CAST({s} AS DECIMAL(38,6)) AS {typ}) END"


def _field(f: str) -> str:
    return f"json_extract_string(j, '$.{f}')"


def _present(f: str) -> str:
    t = f"json_type(j, '$.{f}')"
    return (f"({_field(f)} IS NOT NULL AND {_field(f)} <> '' AND NOT (coalesce({t}, '') IN "
            f"('UBIGINT','BIGINT','DOUBLE','INTEGER','HUGEINT') AND TRY_CAST({_field(f)} AS DOUBLE) = 0))")


_OBJ = "(json_valid(value) AND json_type(j) = 'OBJECT')"


def _json_rows(table: str) -> str:
    """Rows of ``table`` with ``j``: the value when it is valid JSON, else an empty object."""
    return f"(SELECT *, CASE WHEN json_valid(value) THEN value ELSE '{{}}' END AS j FROM {table})"

NORMALIZED_REVIEW_EVENTS_SQL = f"""
SELECT log_partition, log_offset, log_time, {_OBJ} AS parsed,
  CASE WHEN {_OBJ} THEN {_field('event_id')} END AS event_id,
  CASE WHEN {_OBJ} THEN CASE WHEN {_present('user_id')} THEN {STRIPPED_SQL.format(_field('user_id'))} ELSE '' END END AS user_id,
  CASE WHEN {_OBJ} THEN CASE WHEN {_present('meal_id')} THEN {STRIPPED_SQL.format(_field('meal_id'))} ELSE '' END END AS meal_id,
  CASE WHEN {_OBJ} THEN CASE WHEN NOT {_present('rating')} THEN 0.0 ELSE {_num(_field('rating'), 'DOUBLE')} END END AS rating,
  CASE WHEN {_OBJ} THEN CASE WHEN {_present('review')} THEN {STRIPPED_SQL.format(_field('review'))} ELSE '' END END AS review,
  CASE WHEN {_OBJ} THEN CASE WHEN {_present('review_date')} THEN {_field('review_date')} ELSE '2024-01-31' END END
    AS review_date,
  CASE WHEN {_OBJ} THEN coalesce(CASE WHEN {_present('event_time')} THEN {_num(_field('event_time'), 'BIGINT')} END,
    CASE WHEN {_present('review_time')} THEN {_num(_field('review_time'), 'BIGINT')} END, {NOW_EPOCH}) END AS review_time,
  CASE WHEN {_OBJ} THEN CASE WHEN coalesce({STRIPPED_SQL.format(_field('source'))}, '') = '' THEN 'replay'
    ELSE {STRIPPED_SQL.format(_field('source'))} END END AS source,
  CASE WHEN {_OBJ} THEN coalesce(CASE WHEN {_present('event_time')} THEN {_num(_field('event_time'), 'BIGINT')} END,
    CASE WHEN {_present('review_time')} THEN {_num(_field('review_time'), 'BIGINT')} END) END AS event_epoch,
  value
FROM {_json_rows('review_events')}
"""

_NORMALIZED_COLS = ("log_partition, log_offset, log_time, parsed, event_id, user_id, meal_id, rating, review, "
                    "review_date, review_time, source")

_REASON_SQL = """CASE WHEN NOT parsed THEN 'malformed_json'
  WHEN user_id = '' OR meal_id = '' THEN 'missing_id'
  WHEN rating IS NULL THEN 'bad_rating'
  WHEN NOT (rating BETWEEN 1 AND 5 AND NOT isnan(rating)) THEN 'rating_out_of_range' END"""

NORMALIZED_REVIEW_EVENTS_SQL_COLUMNS = f"SELECT {_NORMALIZED_COLS} FROM ({NORMALIZED_REVIEW_EVENTS_SQL})"

STREAM_REVIEW_REJECTS_SQL = f"""
SELECT log_partition, log_offset, reason, value FROM (
  SELECT *, {_REASON_SQL} AS reason FROM ({NORMALIZED_REVIEW_EVENTS_SQL})) WHERE reason IS NOT NULL
"""

_WINDOW_INPUTS_SQL = f"""
SELECT * FROM ({NORMALIZED_REVIEW_EVENTS_SQL})
WHERE parsed AND meal_id <> '' AND rating BETWEEN 1 AND 5 AND NOT isnan(rating)
"""


def window_stats_sql(time_expr: str, size: int, slide: int, where: str = "TRUE") -> str:
    """Per meal, every epoch-aligned [start, start + size) window holding an input."""
    return f"""
WITH i AS (SELECT meal_id, rating, {time_expr} AS t FROM ({_WINDOW_INPUTS_SQL}) WHERE {where}),
w AS (
  SELECT meal_id, rating, s AS ws FROM i,
    LATERAL (SELECT unnest(range((floor(t / {slide})::BIGINT - ({size} // {slide}) + 1) * {slide},
                                 floor(t / {slide})::BIGINT * {slide} + 1, {slide})) AS s)
  WHERE s <= t AND t < s + {size}
)
SELECT meal_id, to_timestamp(ws) AS window_start, to_timestamp(ws + {size}) AS window_end,
  count(*) AS review_count, avg(rating) AS avg_rating, count(*) * 5.0 + avg(rating) * 2.0 AS hot_score
FROM w GROUP BY meal_id, ws
"""


MEAL_WINDOW_STATS_BY_EVENT_TIME_SQL = window_stats_sql("event_epoch", 7200, 3600, "event_epoch IS NOT NULL")

_ARRIVAL = "epoch_us(log_time) / 1000000.0"
STREAM_MEAL_WINDOW_STATS_SQL = window_stats_sql(_ARRIVAL, 2, 1)
STREAM_MEAL_TUMBLING_WINDOW_STATS_SQL = window_stats_sql(_ARRIVAL, 60, 60)
STREAM_MEAL_CURRENT_STATS_SQL = f"""
SELECT meal_id, arg_max(review_count, window_end) AS review_count_2s, arg_max(avg_rating, window_end) AS avg_rating_2s,
  arg_max(hot_score, window_end) AS hot_score_2s, max(window_end) - INTERVAL 2 SECOND AS window_start,
  max(window_end) AS window_end
FROM ({STREAM_MEAL_WINDOW_STATS_SQL}) GROUP BY meal_id
"""

REVIEW_FORM_ORDER_CHECK_SQL = f"""
SELECT f.request_id, f.user_id, coalesce({STRIPPED_SQL.format('f.meal_id')}, '') AS meal_id,
  EXISTS (SELECT 1 FROM order_history h WHERE h.user_id = f.user_id
          AND h.meal_id = coalesce({STRIPPED_SQL.format('f.meal_id')}, '') AND h.meal_id <> '') AS has_ordered
FROM review_forms f
"""

_FORM_RATING = ("coalesce(" + _num("translate(rating, '０１２３４５６７８９．', '0123456789.')", "DOUBLE")
                + ", 0.0)")

REVIEW_FORM_EVENTS_SQL = f"""
WITH c AS (
  SELECT r.*, {_FORM_RATING} AS rt, coalesce({STRIPPED_SQL.format('review')}, '') AS rv,
    epoch(submitted_at)::BIGINT AS t FROM review_forms r
), k AS (
  SELECT c.*, o.meal_id AS meal_clean, o.has_ordered FROM c JOIN ({REVIEW_FORM_ORDER_CHECK_SQL}) o USING (request_id)
), s AS (
  SELECT *, CASE WHEN meal_clean = '' THEN 'missing_meal_id'
    WHEN NOT (rt BETWEEN 1 AND 5 AND NOT isnan(rt)) THEN 'rating_out_of_range'
    WHEN NOT has_ordered THEN 'not_ordered' ELSE 'accepted' END AS status FROM k
)
SELECT request_id, status,
  CASE WHEN status = 'accepted' THEN 'web-' || user_id || '-' || meal_clean || '-' || t END AS event_id,
  CASE WHEN status = 'accepted' THEN 'flask_review_form' END AS source,
  user_id, meal_clean AS meal_id, rt AS rating, rv AS review,
  CASE WHEN status = 'accepted' THEN strftime(submitted_at, '%Y-%m-%d') END AS review_date,
  CASE WHEN status = 'accepted' THEN t END AS review_time,
  CASE WHEN status = 'accepted' THEN t END AS event_time
FROM s
"""

REVIEW_REPLAY_EVENTS_SQL = f"""
WITH n AS (
  SELECT *, row_number() OVER (ORDER BY review_time ASC NULLS FIRST, user_id ASC NULLS FIRST,
    meal_id ASC NULLS FIRST, rating ASC NULLS FIRST, review_date ASC NULLS FIRST, review ASC NULLS FIRST,
    review_length ASC NULLS FIRST) AS seq
  FROM meal_ratings
), e AS (
  SELECT 'replay-' || seq || '-{NOW_EPOCH}' AS event_id, 'csv_replay' AS source,
    coalesce({STRIPPED_SQL.format('user_id')}, '') AS user_id, coalesce({STRIPPED_SQL.format('meal_id')}, '') AS meal_id,
    coalesce(rating, 0.0) AS rating, coalesce({STRIPPED_SQL.format('review')}, '') AS review,
    CAST(CASE WHEN review_length IS NULL OR review_length = 0 THEN length(coalesce({STRIPPED_SQL.format('review')}, ''))
      ELSE review_length END AS INTEGER) AS review_length,
    CASE WHEN review_date IS NULL OR review_date = '' THEN '2024-01-31' ELSE review_date END AS review_date,
    CASE WHEN review_time IS NULL OR review_time = 0 THEN {NOW_EPOCH} ELSE review_time END AS review_time,
    {NOW_EPOCH}::BIGINT AS event_time, '2024-01-31T00:00:00' AS created_at
  FROM n
)
SELECT * FROM e WHERE user_id <> '' AND meal_id <> '' AND (isnan(rating) OR rating > 0)
"""

RATING_MESSAGE_DECODE_SQL = f"""
SELECT log_partition, log_offset,
  CASE WHEN {_OBJ} THEN {_field('user_id')} END AS user_id,
  CASE WHEN {_OBJ} THEN {_field('meal_id')} END AS meal_id,
  CASE WHEN {_OBJ} THEN {_num(_field('rating'), 'DOUBLE')} END AS rating,
  CASE WHEN {_OBJ} THEN {_num(_field('review_time'), 'BIGINT')} END AS review_time,
  CASE WHEN {_OBJ} THEN {_field('review_date')} END AS review_date,
  CASE WHEN {_OBJ} THEN {_field('review')} END AS review,
  CASE WHEN {_OBJ} THEN {_num(_field('review_length'), 'INTEGER')} END AS review_length
FROM {_json_rows('rating_messages')}
"""

RATING_TOPIC_ETL_SQL = f"""
WITH d AS ({RATING_MESSAGE_DECODE_SQL}),
v AS (SELECT * FROM d WHERE user_id IS NOT NULL AND meal_id IS NOT NULL AND rating BETWEEN 1 AND 5
      AND NOT isnan(rating)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, meal_id ORDER BY review_time DESC NULLS LAST,
    rating DESC NULLS LAST, review_date DESC NULLS LAST, review DESC NULLS LAST, review_length DESC NULLS LAST) AS rn
  FROM v)
SELECT user_id, meal_id, rating, review_time, review_date, review, review_length FROM r WHERE rn = 1
"""

RATING_TOPIC_ETL_COUNTS_SQL = f"""
WITH d AS ({RATING_MESSAGE_DECODE_SQL})
SELECT (SELECT count(*) FROM d) AS raw_count,
  (SELECT count(*) FROM d WHERE user_id IS NOT NULL AND meal_id IS NOT NULL AND rating BETWEEN 1 AND 5
   AND NOT isnan(rating)) AS valid_count,
  (SELECT count(*) FROM ({RATING_TOPIC_ETL_SQL})) AS clean_count
"""

_TOP_OF_CLEAN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, round(value, 9) DESC, label) AS INT) AS position,
  label, rating_count, value
FROM (SELECT {0} AS label, count(*) AS rating_count, avg(rating) AS value FROM IDENTIFIER(:table) GROUP BY {0}
      ORDER BY rating_count DESC, round(value, 9) DESC, label LIMIT 10)
"""

# The sections of the report on the registered clean ratings, asked of the catalog table in Spark SQL.
CLEAN_RATING_REPORTS = {
    "summary": """
SELECT stack(6, 1, 'rating_count', CAST(ratings AS DOUBLE), 2, 'user_count', CAST(users AS DOUBLE),
  3, 'meal_count', CAST(meals AS DOUBLE), 4, 'avg_rating', mean, 5, 'median_rating', median, 6, 'std_rating', deviation)
  AS (position, label, value), CAST(NULL AS BIGINT) AS rating_count
FROM (SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT meal_id) AS meals, avg(rating) AS mean,
  percentile_disc(0.5) WITHIN GROUP (ORDER BY rating) AS median, stddev_samp(rating) AS deviation FROM IDENTIFIER(:table))
""",
    "rating_distribution": """
SELECT CAST(row_number() OVER (ORDER BY value) AS INT) AS position, CAST(NULL AS STRING) AS label, rating_count, value
FROM (SELECT rating AS value, count(*) AS rating_count FROM IDENTIFIER(:table) GROUP BY rating)
""",
    "popular_meals": _TOP_OF_CLEAN_SQL.format("meal_id"),
    "active_users": _TOP_OF_CLEAN_SQL.format("user_id"),
}

RATING_TOPIC_REPORT_SQL = f"""
WITH c AS ({RATING_TOPIC_ETL_SQL}),
s AS (SELECT count(*) AS n, count(DISTINCT user_id) AS u, count(DISTINCT meal_id) AS m, avg(rating) AS a,
      quantile_disc(rating, 0.5) AS d, stddev_samp(rating) AS sd FROM c),
pm AS (SELECT meal_id AS id, count(*) AS n, avg(rating) AS a FROM c GROUP BY 1),
au AS (SELECT user_id AS id, count(*) AS n, avg(rating) AS a FROM c GROUP BY 1)
SELECT 'summary' AS section, 1 AS position, 'rating_count' AS label, NULL::BIGINT AS rating_count, n::DOUBLE AS value FROM s
UNION ALL SELECT 'summary', 2, 'user_count', NULL, u FROM s
UNION ALL SELECT 'summary', 3, 'meal_count', NULL, m FROM s
UNION ALL SELECT 'summary', 4, 'avg_rating', NULL, a FROM s
UNION ALL SELECT 'summary', 5, 'median_rating', NULL, d FROM s
UNION ALL SELECT 'summary', 6, 'std_rating', NULL, sd FROM s
UNION ALL SELECT 'rating_distribution', row_number() OVER (ORDER BY rating), NULL, count(*), rating FROM c GROUP BY rating
UNION ALL (SELECT 'popular_meals', row_number() OVER (ORDER BY n DESC, round(a, 9) DESC, id) AS r, id, n, a FROM pm
           QUALIFY r <= 10)
UNION ALL (SELECT 'active_users', row_number() OVER (ORDER BY n DESC, round(a, 9) DESC, id) AS r, id, n, a FROM au
           QUALIFY r <= 10)
"""


def normalized_events(spark: SparkSession, root: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    return ev.normalize_events(load(spark, root, "review_events"), NOW_EPOCH, columns)


def normalized_review_events(spark: SparkSession, root: str) -> DataFrame:
    """Every review topic message decoded and normalised as the review consumer reads it."""
    return normalized_events(spark, root).select(*ev.NORMALIZED_COLUMNS)


def review_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the review topic that cannot be stored, with the reason (batch form)."""
    _, rejected = ev.split_events(normalized_events(spark, root))
    return rejected.select("log_partition", "log_offset", "reason", "value")


def meal_window_stats_by_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Sliding 2-hour windows every hour per meal by the event's own time, every input counted."""
    inputs = ev.window_inputs(normalized_events(spark, root, ev.WINDOW_COLUMNS)).filter(F.col("event_epoch").isNotNull()) \
        .withColumn("t", F.timestamp_seconds("event_epoch"))
    return window_stats(inputs, "t", "2 hours", "1 hour")


def review_form_order_check(spark: SparkSession, root: str) -> DataFrame:
    """Per review form: has the user ordered the named meal?"""
    return ev.order_check(load(spark, root, "review_forms"), load(spark, root, "order_history")) \
        .select("request_id", "user_id", "meal_id", "has_ordered")


def review_form_events(spark: SparkSession, root: str) -> DataFrame:
    """Review forms validated against order history; accepted ones become review events."""
    return ev.submission_events(load(spark, root, "review_forms"), load(spark, root, "order_history"))


def review_replay_events(spark: SparkSession, root: str, now_epoch: int = NOW_EPOCH) -> DataFrame:
    """The rating export replayed as review events."""
    return ev.backfill_events(raw_ratings(spark, root), now_epoch)


def review_event_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replayed review events as JSON messages, also sent to a text topic folder."""
    messages = ev.event_messages(review_replay_events(spark, root), REVIEW_EVENT_COLUMNS)
    folder = out or output_dir(spark, root, "review_topic")
    publish_text(messages, folder)
    return messages


def rating_topic_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each rating export row as an all-text JSON message, also sent to a text topic folder."""
    messages = ev.rating_messages(raw_ratings(spark, root))
    folder = out or output_dir(spark, root, "rating_topic")
    publish_text(messages, folder)
    return messages


def rating_message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every rating topic message as typed rating columns, invalid ones included."""
    return ev.typed_rating_messages(load(spark, root, "rating_messages"))


CLEAN_TABLE = "clean_ratings"
LAKE = "meal_lake"


def ingest_ratings(messages: DataFrame, raw_path: str, clean_path: str, counts_path: str, table: str,
                   database: str | None = LAKE) -> dict[str, DataFrame]:
    """The rating ETL: decode, archive raw rows as CSV, keep the latest valid rating per pair,
    write it as Parquet and register it as an external table. Returns the clean rows and
    the raw, valid and clean row counts, which are also written as header CSV to ``counts_path``."""
    spark = messages.sparkSession
    typed = ev.typed_rating_messages(messages).select(*RATING_COLUMNS)
    write_csv(typed, raw_path)
    valid = valid_ratings(typed)
    write_parquet(latest_ratings(valid), clean_path)
    register_table(spark, table, clean_path, database)
    stored = spark.read.parquet(clean_path)
    counts = materialize(table_counts({"raw": typed, "valid": valid, "clean": stored}))
    write_csv(counts.coalesce(1), counts_path)
    return {"clean": stored, "counts": counts}


def _ingest_topic(spark: SparkSession, root: str, out: str | None = None) -> dict[str, DataFrame]:
    folder = out or output_dir(spark, root, "rating_etl")
    return ingest_ratings(load(spark, root, "rating_messages"), f"{folder}/raw_csv", f"{folder}/clean",
                          f"{folder}/row_counts", CLEAN_TABLE)


def rating_topic_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rating topic to the clean, registered rating table; returns the clean rows."""
    return _ingest_topic(spark, root, out)["clean"]


def rating_topic_etl_counts(spark: SparkSession, root: str) -> DataFrame:
    """Load the rating topic and return how many messages were read, were valid and were kept."""
    counts = _ingest_topic(spark, root)["counts"]
    return counts.agg(*[F.max(F.when(F.col("table_name") == name, F.col("row_count"))).alias(f"{name}_count")
                        for name in ("raw", "valid", "clean")])


def report_clean_ratings(spark: SparkSession, table: str, out: str) -> DataFrame:
    """Summary, distribution and rankings of a registered clean rating table.

    Returns (section, position, label, rating_count, value); each section is also written as a header CSV
    under ``out``.
    """
    parts = []
    for section, sql in CLEAN_RATING_REPORTS.items():
        rows = materialize(query_table(spark, table, sql).select("position", "label", "rating_count", "value"))
        write_csv(rows.coalesce(1), f"{out}/{section}")
        parts.append(rows.select(F.lit(section).alias("section"), "*"))
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3])


def rating_topic_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the rating topic, then report on the table that the load registers."""
    rating_topic_etl(spark, root)
    return report_clean_ratings(spark, f"{LAKE}.{CLEAN_TABLE}", out or output_dir(spark, root, "rating_topic_report"))
