"""Rating cleaning and reports, against SQL over the sample tables and on small built cases."""

from __future__ import annotations

import pytest

from platewise.plans import ratings as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("latest_ratings", jobs.latest_ratings, jobs.LATEST_RATINGS_SQL),
    ("valid_ratings", jobs.valid_ratings, jobs.VALID_RATINGS_SQL),
    ("raw_rating_profile", jobs.raw_rating_profile, jobs.RAW_RATING_PROFILE_SQL),
    ("rating_summary_exact", jobs.rating_summary, jobs.RATING_SUMMARY_SQL),
    ("rating_distribution", jobs.rating_distribution, jobs.RATING_DISTRIBUTION_SQL),
    ("rating_share", jobs.rating_share, jobs.RATING_SHARE_SQL),
    ("meal_rating_stats", jobs.meal_rating_stats, jobs.MEAL_RATING_STATS_SQL),
    ("user_rating_stats", jobs.user_rating_stats, jobs.USER_RATING_STATS_SQL),
    ("user_activity_levels", jobs.user_activity_levels, jobs.USER_ACTIVITY_LEVELS_SQL),
    ("popular_meals", jobs.popular_meals, jobs.POPULAR_MEALS_SQL),
    ("active_users", jobs.active_users, jobs.ACTIVE_USERS_SQL),
    ("most_rated_meals_raw", jobs.most_rated_meals_raw, jobs.MOST_RATED_MEALS_RAW_SQL),
    ("active_member_cohort", jobs.active_member_cohort, jobs.ACTIVE_MEMBER_COHORT_SQL),
    ("table_row_counts", jobs.table_row_counts, jobs.TABLE_ROW_COUNTS_SQL),
    ("most_active_users_raw", jobs.most_active_users_raw, jobs.MOST_ACTIVE_USERS_RAW_SQL),
    ("raw_data_report", jobs.raw_data_report, jobs.RAW_DATA_REPORT_SQL),
    ("rating_monthly_trend", jobs.rating_monthly_trend, jobs.RATING_MONTHLY_TREND_SQL),
    ("user_retention_cohorts", jobs.user_retention_cohorts, jobs.USER_RETENTION_COHORTS_SQL),
    ("meal_rating_shifts", jobs.meal_rating_shifts, jobs.MEAL_RATING_SHIFTS_SQL),
    ("category_preferences", jobs.category_preferences, jobs.CATEGORY_PREFERENCES_SQL),
    ("review_term_ratings", jobs.review_term_ratings, jobs.REVIEW_TERM_RATINGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_root, odd_root, name, job, sql, which):
    root = small_root if which == "small" else odd_root
    assert_same(job(spark, root), duck(root), sql)


def test_terms_of_a_review(spark):
    """Made-up reviews: Han pairs overlap, other characters end a run, and a term counts once per review."""
    from platewise.operators.trends import term_ratings
    reviews = spark.createDataFrame([("汤很鲜, Too salty TOO", 2.0), ("汤、很鲜\n\U00020000\U00020001", 4.0), ("\u212a", 1.0), (None, 5.0)],
                                    "review string, rating double")
    got = {r["term"]: (r["review_count"], r["avg_rating"]) for r in term_ratings(reviews).collect()}
    assert got == {"汤很": (1, 2.0), "很鲜": (2, 3.0), "too": (1, 2.0), "salty": (1, 2.0), "\U00020000\U00020001": (1, 4.0)}


def test_a_changed_recipe_shows(spark):
    """Made-up ratings: one meal gets worse in the last month, one stays as it was, one is new."""
    from platewise.operators.trends import rating_shifts
    rows = [(meal, date, float(rating)) for meal, date, ratings in (
        ("worse", "2020-01-05", [5, 4] * 10), ("worse", "2020/06/05", [1, 2] * 5), ("same", "2020-03-31", [5, 4] * 10),
        ("same", "2020-04-01", [4, 5] * 5), ("equal", "2020-01-01", [3]), ("equal", "2020-05-01", [3]),
        ("new", "2020-06-30", [1, 5]), ("undated", None, [1])) for rating in ratings]
    got = {r["meal_id"]: r for r in rating_shifts(
        spark.createDataFrame(rows, "meal_id string, review_date string, rating double")).collect()}
    assert {meal: r["shifted"] for meal, r in got.items()} == {"worse": True, "same": False, "equal": False}
    assert (got["worse"]["recent_count"], got["worse"]["change"], got["equal"]["z_score"]) == (10, -3.0, None)


def test_dates_written_two_ways(spark):
    """Made-up dates; only whole dates that exist are read."""
    from platewise.functions.dates import parse_date
    texts = ["2020-02-29", "2020/02/29", "2021-02-29", "2020-02/29", "2020-2-9", " 2020-02-29", "2020-02-29\n", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [str(r[0]) for r in rows.orderBy("i").select(parse_date("t")).collect()] == ["2020-02-29"] * 2 + ["None"] * 7
