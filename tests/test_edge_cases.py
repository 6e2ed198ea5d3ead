"""Small built cases for bounds, empty inputs, defaults and ordering rules."""

from __future__ import annotations

import json
import math

from platewise.operators import evaluation as ev
from platewise.operators import events
from platewise.operators import itemcf as cf
from platewise.operators import stats
from platewise.operators.ratings import cast_ratings, latest_ratings, valid_ratings
from platewise.schemas import RATING_SCHEMA

EMPTY_RATINGS = "user_id string, meal_id string, rating double"


def _ratings(spark, rows):
    full = [(u, m, r, t, None, None, None) for (u, m, r, t) in rows]
    return spark.createDataFrame(full, RATING_SCHEMA)


def test_summary_empty_and_single(spark):
    empty = spark.createDataFrame([], EMPTY_RATINGS)
    row = stats.rating_summary(empty).first()
    assert (row["rating_count"], row["user_count"], row["meal_count"]) == (0, 0, 0)
    assert row["avg_rating"] is None and row["median_rating"] is None and row["std_rating"] is None
    one = spark.createDataFrame([("U1", "M1", 4.0)], EMPTY_RATINGS)
    row = stats.rating_summary(one).first()
    assert row["median_rating"] == 4.0 and row["std_rating"] is None
    four = spark.createDataFrame([("U1", f"M{r}", float(r)) for r in (1, 2, 4, 5)], EMPTY_RATINGS)
    assert stats.rating_summary(four).first()["median_rating"] == 2.0   # a data value, never 3


def test_share_counts_zero_in_total(spark):
    dist = spark.createDataFrame([(0.0, 2), (4.0, 6), (5.0, 2)], "rating double, rating_count bigint")
    got = {r["rating"]: r["ratio"] for r in stats.rating_share(dist).collect()}
    assert got == {4.0: 0.6, 5.0: 0.2}
    empty = spark.createDataFrame([], "rating double, rating_count bigint")
    assert stats.rating_share(empty).count() == 0


def test_rating_text_bounds(spark):
    texts = ["0.99", "1", "4.5", "5", "5.01", "abc", "NaN", " 3 ", "1e0", None]
    raw = spark.createDataFrame([("U1", "M1", t, "1", None, None, None) for t in texts],
                                "user_id string, meal_id string, rating string, review_time string, "
                                "review_date string, review string, review_length string")
    typed = cast_ratings(raw)
    kept = sorted(r["rating"] for r in valid_ratings(typed).collect())
    assert kept == [1.0, 3.0, 4.5, 5.0]
    nulls = [r["rating"] for r in typed.collect() if r["rating"] is None]
    assert len(nulls) == 3   # abc, scientific notation and null


def test_ids_not_trimmed_for_validity(spark):
    df = _ratings(spark, [("", "M1", 3.0, 1), (" U1", "M1", 3.0, 1), (None, "M1", 3.0, 1), ("U1", None, 3.0, 1)])
    assert sorted(r["user_id"] for r in valid_ratings(df).collect()) == ["", " U1"]


def test_evaluate_empty(spark):
    empty = spark.createDataFrame([], "user_id string, meal_id string, rating double, prediction double")
    row = ev.evaluate(empty, "x").first()
    assert row["test_rows"] == 0 and row["prediction_coverage"] is None and row["rmse"] is None
    none_pred = spark.createDataFrame([("U1", "M1", 4.0, None)], "user_id string, meal_id string, rating double, "
                                                                 "prediction double")
    row = ev.evaluate(none_pred, "x").first()
    assert row["prediction_rows"] == 0 and row["prediction_coverage"] == 0.0 and row["rmse"] is None


def test_itemcf_metrics_without_scores(spark):
    test = spark.createDataFrame([("U1", "M1", 4.0)], EMPTY_RATINGS)
    scores = spark.createDataFrame([], "user_id string, meal_id string, predicted_score double")
    row = cf.itemcf_metrics(test, scores).first()
    assert row["prediction_rows"] == 0 and row["rmse"] is None and row["mae"] is None


def test_replay_gaps_and_bounds(spark):
    rows = [("U1", "M1", 6.0, 10), ("", "M1", 4.0, 20), ("U2", "M2", 0.0, 30), ("U3", "M3", None, 40),
            ("U4", "M4", 3.0, None)]
    out = {r["event_id"]: r for r in events.backfill_events(_ratings(spark, rows), 1706659200).collect()}
    # Null time sorts first; the dropped rows (empty id, rating 0, null rating) leave gaps 3 to 5.
    assert set(out) == {"replay-1-1706659200", "replay-2-1706659200"}
    by_user = {r["user_id"]: r for r in out.values()}
    assert by_user["U1"]["rating"] == 6.0 and by_user["U1"]["event_id"] == "replay-2-1706659200"
    assert by_user["U4"]["review_time"] == 1706659200 and by_user["U4"]["event_id"] == "replay-1-1706659200"
    assert by_user["U4"]["review_date"] == "2024-01-31" and by_user["U4"]["review_length"] == 0


def test_window_inputs_need_no_user(spark):
    values = [json.dumps({"meal_id": "\tM1", "rating": 3}), json.dumps({"user_id": "U1", "meal_id": "M1"}),
              json.dumps({"meal_id": "M2", "rating": "NaN"}), json.dumps({"meal_id": "", "rating": 5})]
    msgs = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                                 "log_partition int, log_offset bigint, log_time timestamp, value string")
    kept = events.window_inputs(events.normalize_events(msgs, 1706659200)).collect()
    assert [(r["meal_id"], r["rating"]) for r in kept] == [("M1", 3.0)]


def _latest_by_hand(rows):
    """The latest row per (user, meal), brute force: each tie column descending, nulls last,
    NaN above every number."""
    def key(value):
        if value is None:
            return (0, 0)
        if isinstance(value, float) and math.isnan(value):
            return (2, 0)
        return (1, value)

    best = {}
    for row in rows:
        pair = (row[0], row[1])
        rank = [key(row[i]) for i in (3, 2, 4, 5, 6)]
        if pair not in best or rank > best[pair][0]:
            best[pair] = (rank, row)
    return sorted((r for _, r in best.values()), key=repr)


def test_latest_rating_tie_order_matches_brute_force(spark):
    nan = float("nan")
    rows = [
        ("u1", "m1", 3.0, 10, "2024-01-01", "a", 1),
        ("u1", "m1", 4.0, None, "2024-01-02", "b", 2),    # a null time loses
        ("u1", "m2", 2.0, 5, "2024-01-01", "x", 1),
        ("u1", "m2", nan, 5, "2024-01-01", "x", 1),       # NaN ranks above every rating
        ("u1", "m2", 5.0, 5, "2024-01-01", "x", 1),
        ("u2", "m1", 4.0, 7, None, "r", 3),
        ("u2", "m1", 4.0, 7, "2023-12-31", "r", 3),       # then the greater date
        ("u2", "m2", 1.0, 9, "2024-01-01", None, 4),
        ("u2", "m2", 1.0, 9, "2024-01-01", "", 4),        # then the review text
        ("u2", "m3", 2.0, 1, "2024-01-01", "z", None),
        ("u2", "m3", 2.0, 1, "2024-01-01", "z", 0),       # then the review length
        ("u3", "m1", 1.0, None, None, None, None),
        ("u3", "m1", None, None, None, None, None),
        (None, "m1", 2.0, 3, "2024-01-01", "n", 1),       # null keys form their own pair
        (None, "m1", 3.0, 2, "2024-01-01", "n", 1),
        ("u4", None, 5.0, 1, "2024-01-01", "k", 1),
        ("u4", "m4", 4.0, 2, "2024-01-01", "d", 1),       # a repeated row
        ("u4", "m4", 4.0, 2, "2024-01-01", "d", 1),
    ]
    df = spark.createDataFrame(rows, RATING_SCHEMA).select(
        "user_id", "meal_id", "rating", "review_time", "review_date", "review", "review_length")
    got = latest_ratings(df).collect()
    assert latest_ratings(df).columns == df.columns
    want = _latest_by_hand(rows)
    assert len(got) == len(want) == 9
    as_tuples = sorted((tuple(r) for r in got), key=repr)
    assert repr(as_tuples) == repr(want)
