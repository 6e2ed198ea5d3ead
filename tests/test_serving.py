"""Serving tables and views against SQL, policy branches and the relational round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from platewise.plans import events as ejobs
from platewise.plans import ratings as rjobs
from platewise.plans import serving as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("meal_catalog_seed", jobs.meal_catalog_seed, jobs.MEAL_CATALOG_SEED_SQL),
    ("review_table_seed", jobs.review_table_seed, jobs.REVIEW_TABLE_SEED_SQL),
    ("order_history_seed", jobs.order_history_seed, jobs.ORDER_HISTORY_SEED_SQL),
    ("meal_reviews_migration", jobs.meal_reviews_migration, jobs.MEAL_REVIEWS_MIGRATION_SQL),
    ("recent_meal_reviews", jobs.recent_meal_reviews, jobs.RECENT_MEAL_REVIEWS_SQL),
    ("latest_reviews_feed", jobs.latest_reviews_feed, jobs.LATEST_REVIEWS_FEED_SQL),
    ("live_review_count", jobs.live_review_count, jobs.LIVE_REVIEW_COUNT_SQL),
    ("user_history", jobs.user_history, jobs.USER_HISTORY_SQL),
    ("member_profiles", jobs.member_profiles, jobs.MEMBER_PROFILES_SQL_FULL),
    ("search_meals", jobs.search_meals, jobs.SEARCH_MEALS_SQL),
    ("hot_meals", jobs.hot_meals, jobs.HOT_MEALS_SQL),
    ("meal_details", jobs.meal_details, jobs.MEAL_DETAILS_SQL),
    ("arrival_window_stats", jobs.arrival_window_stats, ejobs.STREAM_MEAL_WINDOW_STATS_SQL),
    ("current_stats", jobs.current_stats, ejobs.STREAM_MEAL_CURRENT_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_root, odd_root, name, job, sql, which):
    root = small_root if which == "small" else odd_root
    assert_same(job(spark, root), duck(root), sql)


def _lists(spark, rows, kind):
    schema = {"als": "user_id string, rank_no int, meal_id string, predicted_rating double",
              "itemcf": "user_id string, rank_no int, meal_id string, predicted_score double"}[kind]
    return spark.createDataFrame(rows, schema)
