"""Event decoding, normalising, validation and production against SQL and built cases."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from platewise.operators import events as ev
from platewise.plans import events as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("normalized_review_events", jobs.normalized_review_events,
     f"SELECT {jobs._NORMALIZED_COLS} FROM ({jobs.NORMALIZED_REVIEW_EVENTS_SQL})"),
    ("review_rejects", jobs.review_rejects, jobs.STREAM_REVIEW_REJECTS_SQL),
    ("meal_window_stats_by_event_time", jobs.meal_window_stats_by_event_time,
     jobs.MEAL_WINDOW_STATS_BY_EVENT_TIME_SQL),
    ("review_form_order_check", jobs.review_form_order_check, jobs.REVIEW_FORM_ORDER_CHECK_SQL),
    ("review_form_events", jobs.review_form_events, jobs.REVIEW_FORM_EVENTS_SQL),
    ("review_replay_events", jobs.review_replay_events, jobs.REVIEW_REPLAY_EVENTS_SQL),
    ("rating_message_decode", jobs.rating_message_decode, jobs.RATING_MESSAGE_DECODE_SQL),
    ("rating_topic_etl", jobs.rating_topic_etl, jobs.RATING_TOPIC_ETL_SQL),
    ("rating_topic_etl_counts", jobs.rating_topic_etl_counts, jobs.RATING_TOPIC_ETL_COUNTS_SQL),
    ("rating_topic_report", jobs.rating_topic_report, jobs.RATING_TOPIC_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_root, odd_root, name, job, sql, which):
    root = small_root if which == "small" else odd_root
    assert_same(job(spark, root), duck(root), sql)


def _messages(spark, values):
    rows = [(0, i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "log_partition int, log_offset bigint, log_time timestamp, value string")


def test_normalize_precedence_and_defaults(spark):
    # Made-up review messages for the test.
    values = [
        json.dumps({"user_id": "U1", "meal_id": "M1", "rating": 4, "review_time": 1493576000,
                    "event_time": 1700000000}),
        json.dumps({"user_id": "\tU2　", "meal_id": " M2 ", "rating": "NaN", "event_time": 0,
                    "review_time": 1600000000, "source": "  "}),
        json.dumps({"user_id": 0, "meal_id": "M3", "rating": "abc"}),
        '{"user_id": "U4", "meal_id": ',
        "[1, 2]",
        json.dumps({"user_id": 12, "meal_id": "M5", "rating": "5.5", "source": "flask_review_form"}),
    ]
    rows = ev.normalize_events(_messages(spark, values), 1706659200).orderBy("log_offset").collect()
    assert rows[0]["review_time"] == 1700000000 and rows[0]["rating"] == 4.0
    assert rows[1]["user_id"] == "U2" and rows[1]["meal_id"] == "M2"
    assert rows[1]["review_time"] == 1600000000 and rows[1]["source"] == "replay"
    assert rows[1]["review_date"] == "2024-01-31"
    assert rows[2]["user_id"] == "" and rows[2]["rating"] is None and rows[2]["review_time"] == 1706659200
    assert rows[3]["parsed"] is False and rows[3]["user_id"] is None
    assert rows[4]["parsed"] is False
    assert rows[5]["user_id"] == "12" and rows[5]["source"] == "flask_review_form"
    accepted, rejected = ev.split_events(ev.normalize_events(_messages(spark, values), 1706659200))
    reasons = {r["log_offset"]: r["reason"] for r in rejected.collect()}
    assert reasons == {1: "rating_out_of_range", 2: "missing_id", 3: "malformed_json", 4: "malformed_json",
                       5: "rating_out_of_range"}
    assert [r["log_offset"] for r in accepted.collect()] == [0]


def test_form_events(spark):
    forms = spark.createDataFrame(
        [(1, "U1", "M1", "4", "好吃", "2024-01-29 00:00:00"), (2, "U1", "M2", "4", "", "2024-01-29 00:00:01"),
         (3, "U1", " ", "4", None, "2024-01-29 00:00:02"), (4, "U1", "M1", "６", None, "2024-01-29 00:00:03"),
         (5, "U1", "M1", "abc", None, "2024-01-29 00:00:04")],
        "request_id bigint, user_id string, meal_id string, rating string, review string, submitted_at string"
    ).withColumn("submitted_at", F.to_timestamp("submitted_at"))
    history = spark.createDataFrame([("U1", "M1")], "user_id string, meal_id string")
    rows = {r["request_id"]: r for r in ev.submission_events(forms, history).collect()}
    assert rows[1]["status"] == "accepted" and rows[1]["rating"] == 4.0
    assert rows[1]["event_id"] == "web-U1-M1-1706486400" and rows[1]["review_date"] == "2024-01-29"
    assert rows[2]["status"] == "not_ordered" and rows[2]["event_id"] is None
    assert rows[3]["status"] == "missing_meal_id"
    assert rows[4]["status"] == "rating_out_of_range" and rows[4]["rating"] == 6.0
    assert rows[5]["status"] == "rating_out_of_range" and rows[5]["rating"] == 0.0


def test_messages_round_trip(spark, small_root):
    """Rating messages decode back to the rows; event messages keep nulls and non-ASCII text."""
    raw = jobs.raw_ratings(spark, small_root)
    msgs = ev.rating_messages(raw)
    decoded = ev.typed_rating_messages(msgs.withColumn("log_partition", F.lit(0))
                                       .withColumn("log_offset", F.lit(0).cast("bigint")))
    cols = ["user_id", "meal_id", "rating", "review_time", "review_date", "review", "review_length"]

    def canon(df):
        out = df.select([F.when(F.col(c).cast("string") == "", None).otherwise(F.col(c).cast("string")).alias(c)
                         for c in cols])
        return sorted((tuple(r) for r in out.collect()), key=repr)
    assert canon(decoded) == canon(raw)
    events = jobs.review_replay_events(spark, small_root)
    emsg = ev.event_messages(events, list(events.columns)).collect()
    sample = json.loads(emsg[0]["value"])
    assert set(sample) == set(events.columns)
    assert "\\u" not in "".join(r["value"] for r in emsg)


def test_csv_round_trip(spark, odd_root):
    from platewise.plans.io import ratings_csv_roundtrip
    back = ratings_csv_roundtrip(spark, odd_root)
    src = jobs.raw_ratings(spark, odd_root)
    cols = src.columns

    def canon(df):
        out = df.select([F.when(F.col(c).cast("string") == "", None).otherwise(F.col(c).cast("string")).alias(c)
                         for c in cols])
        return sorted((tuple(r) for r in out.collect()), key=repr)
    assert back.columns == cols
    assert canon(back) == canon(src)


def test_numbers_keep_their_spelling_and_value(spark):
    """Made-up messages with repeated keys, numeric ids, long fractions and extreme ratings."""
    from platewise.functions.numbers import decimal_text, parse_double, parse_long
    values = ['{"user_id": 7.0, "meal_id": 12.50, "rating": 4}', '{"user_id": 1e3, "meal_id": "M", "rating": "4"}',
              '{"user_id": "A", "user_id": "B \\"user_id\\": 5", "meal_id": 1, "meal_id": 20, "rating": 3}', '[1]', '{"user_id": ']
    rows = [(0, i, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "log_partition int, log_offset bigint, log_time timestamp, value string")
    got = [(r["parsed"], r["user_id"], r["meal_id"]) for r in ev.normalize_events(df, 0).orderBy("log_offset").collect()]
    assert got == [(True, "7.0", "12.50"), (True, "1e3", "M"), (True, 'B "user_id": 5', "20"), (False, None, None),
                   (False, None, None)]
    whole = spark.createDataFrame([("1.9999999",), (" -2.99999999999 ",), (".5",), ("9223372036854775808",), ("1e3",)], "s string")
    assert [r[0] for r in whole.select(parse_long("s")).collect()] == [1, -2, 0, None, None]
    doubles = [1e7, 12345678.9, 1.5, 1e-5, 5e-324, 1.7976931348623157e308, -0.00012345, 0.0, float("nan"), None]
    texts = spark.createDataFrame([(x,) for x in doubles], "x double").select("x", decimal_text("x").alias("s"))
    back = texts.select("x", parse_double("s").alias("y"), "s").collect()
    assert all(repr(r["x"]) == repr(r["y"]) and "E" not in (r["s"] or "") for r in back), back


def test_replay_in_another_order_and_in_part(spark, small_root):
    raw = jobs.raw_ratings(spark, small_root)
    whole = ev.backfill_events(raw, 0, ("rating", "meal_id")).count()
    part = ev.backfill_events(raw, 0, ("rating", "meal_id"), limit=300).collect()
    assert 0 < len(part) < 300 < whole  # ratings of 0 come first and are dropped after numbering
    numbers = {int(r["event_id"].split("-")[1]): r["rating"] for r in part}
    assert max(numbers) <= 300 and [numbers[n] for n in sorted(numbers)] == sorted(numbers.values())


def test_only_top_level_fields_are_read(spark):
    """Made-up messages with fields of the same names inside nested objects and lists, and ends that are no JSON."""
    values = ['{"rating": 4, "user_id": "U1", "meal_id": "M1", "order": {"rating": 1, "user_id": "X", "meal_id": 3}}',
              '{"order": [{"rating": 1}], "user_id": "U2", "meal_id": "M1", "event_time": 1.7e9, "x": {"event_time": 5}}',
              '{"rating": 4e0, "user_id": {"user_id": 1.50}, "meal_id": "\\"rating\\": 3"}',
              '{"rating": 4} {"rating": 5}', '{"rating": 4}, 5', '{"rating": 04}', '{4: 1}', None]
    got = ev.normalize_events(_messages(spark, values), 7).orderBy("log_offset").collect()
    assert [(r["user_id"], r["meal_id"], r["rating"], r["review_time"]) for r in got[:3]] == [
        ("U1", "M1", 4.0, 7), ("U2", "M1", 0.0, 1_700_000_000), ('{"user_id":1.50}', '"rating": 3', 4.0, 7)]
    assert [r["parsed"] for r in got] == [True] * 3 + [False] * 5
    # Made-up rating messages: numbers count by their text there.
    rows = ev.typed_rating_messages(_messages(spark, values)).orderBy("log_offset").collect()
    assert [r["rating"] for r in rows] == [4.0] + [None] * 7


def test_messages_are_read_once(spark, small_root):
    from platewise.plans import events, serving
    for job, reads in ((events.meal_window_stats_by_event_time, 5), (serving.hot_meals, 3)):
        plan = job(spark, small_root)._jdf.queryExecution().optimizedPlan().toString().lower()
        assert plan.count("parse_json") + plan.count("parsejson") == 1, plan
        # Each field that windows use, and the end of the value.
        assert plan.count("try_variant_get") + plan.count("variantget") == reads, plan
