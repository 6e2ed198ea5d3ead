"""Streaming jobs on small built topics: results equal the batch form, survive restarts,
and are unchanged when a batch of messages is delivered again."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from platewise.schemas import TOPIC_SCHEMA
from platewise.streaming import hot_windows
from platewise.sources.topics import stream_topic_files

NOW = 1706659200
BASE = dt.datetime(2024, 1, 30, 0, 0, 0)


def _msg(part, off, secs, **fields):
    return (part, off, BASE + dt.timedelta(seconds=secs), json.dumps(fields, ensure_ascii=False))


def _land(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/landed={i:03d}")


def _land_again(spark, folder, rows):
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/landed=999")


def _review_batches():
    # Made-up review messages for the test.
    return [
        [_msg(0, 0, 0, user_id="U1", meal_id="M1", rating=4, review="好", review_date="2024-01-30",
              event_time=1706572800),
         _msg(0, 1, 1, user_id="U2", meal_id="M2", rating="abc"),
         _msg(1, 0, 1, user_id="U9", meal_id="M9", rating=5, review_time=1600000000)],
        [_msg(0, 2, 3, user_id="U1", meal_id="M1", rating=2, review="late but older time", review_time=1500000000,
              source="flask_review_form"),
         _msg(1, 1, 4, user_id=" U3\t", meal_id="M1", rating=5.0)],
        [(1, 2, BASE + dt.timedelta(seconds=5), '{"user_id": "U4", "meal_id": '),
         _msg(0, 3, 6, user_id="U1", meal_id="M2", rating=6)],
    ]


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _window_events():
    t0 = 1700000000

    def mk(off, meal, rating, secs):
        at = dt.datetime.fromtimestamp(t0 + secs, dt.timezone.utc).replace(tzinfo=None)
        return (0, off, at, json.dumps({"meal_id": meal, "rating": rating}))
    return [[mk(0, "A", 5, 0), mk(1, "A", 3, 1)], [mk(2, "B", 4, 1)], [mk(3, "A", 2, 5)]]


def test_a_batch_reads_only_the_hours_it_touches(spark):
    root = tempfile.mkdtemp(prefix="store-")
    schema = "meal_id string, rating double, log_time timestamp"
    batch = lambda *rows: spark.createDataFrame([("A", r, BASE + dt.timedelta(hours=h)) for h, r in rows], schema)
    hot_windows.add_batch_sums(batch((0, 5.0), (5, 1.0)), 0, f"{root}/sums", "60 seconds", "60 seconds").collect()
    stats = hot_windows.add_batch_sums(batch((5, 3.0)), 1, f"{root}/sums", "60 seconds", "60 seconds")
    assert [(r["review_count"], r["avg_rating"]) for r in stats.collect()] == [(2, 2.0)]
    assert {path.split("hour=")[1].split("/")[0] for path in stats.inputFiles()} == \
        {str(int((BASE + dt.timedelta(hours=5)).replace(tzinfo=dt.timezone.utc).timestamp()) // 3600)}
    nothing = hot_windows.add_batch_sums(batch(), 2, f"{root}/sums", "60 seconds", "60 seconds")
    assert nothing.count() == 0 and nothing.columns == stats.columns


def test_inputs_of_a_lagging_partition_count(spark):
    """One partition of the topic is read ten minutes behind the other; all five inputs count."""
    topic, root = tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="store-")
    ahead = [_msg(0, i, 600 + i, meal_id="A", rating=4) for i in range(2)]
    behind = [_msg(1, i, i, meal_id="A", rating=2) for i in range(3)]
    _land(spark, topic, [ahead, behind[:1], behind[1:]])
    windows = hot_windows.window_store(spark, f"{root}/windows")
    windows.initialize(hot_windows.empty_window_table(spark))
    hot_windows.start_arrival_windows(stream_topic_files(spark, topic, 1), NOW, windows, None, f"{root}/ckpt",
                                      "60 seconds", "60 seconds").awaitTermination()
    assert {(r["review_count"], r["avg_rating"]) for r in windows.read().collect()} == {(2, 4.0), (3, 2.0)}


def test_event_time_windows_drop_only_what_the_watermark_has_passed(spark):
    topic, root = tempfile.mkdtemp(prefix="topic-"), tempfile.mkdtemp(prefix="store-")
    t0 = 1700000000

    def mk(off, rating, secs):
        return _msg(0, off, off, meal_id="A", rating=rating, event_time=t0 + secs)
    # A watermark drops events from the second batch after the one that moved it. The last file
    # brings one event 100 seconds late and one that is within the ten seconds allowed.
    _land(spark, topic, [[mk(0, 5, 0), mk(1, 3, 1)], [mk(2, 4, 100)], [mk(3, 4, 100)], [mk(4, 1, 0), mk(5, 2, 95)]])
    windows = hot_windows.window_store(spark, f"{root}/windows")
    windows.initialize(hot_windows.empty_window_table(spark))
    stats = hot_windows.event_time_window_stats(stream_topic_files(spark, topic, 1), NOW, "2 seconds", "1 second")
    hot_windows.start_window_stats(stats, windows, None, f"{root}/ckpt").awaitTermination()
    got = {int(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp()) - t0: (r["review_count"], r["avg_rating"])
           for r in windows.read().collect()}
    assert got == {-1: (1, 5.0), 0: (2, 4.0), 1: (1, 3.0), 94: (1, 2.0), 95: (1, 2.0), 99: (2, 4.0), 100: (2, 4.0)}
