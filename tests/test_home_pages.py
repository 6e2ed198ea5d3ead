"""Whole member pages: each part equals the query that gives it for all members."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from platewise.plans import ratings, serving


@pytest.mark.parametrize("which", ["small", "odd"])
def test_parts_equal_their_queries(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    pages = {r["user_id"]: r for r in serving.member_home_pages(spark, root).collect()}
    members = serving.load(spark, root, "members")
    assert len(pages) == members.count()
    profiles = {r["user_id"]: tuple(r)[1:] for r in serving.member_profiles(spark, root).collect()}
    assert {k: tuple(r["profile"]) for k, r in pages.items()} == profiles
    shown = {k: {"als": [], "itemcf": [], "popular": []} for k in pages}
    for r in serving.member_recommendations(spark, root).orderBy("rank_no").collect():
        assert pages[r["user_id"]]["strategy"] == r["strategy"]
        shown[r["user_id"]][r["list"]].append((r["rank_no"], r["meal_id"], r["score"]))
    history = {k: [] for k in pages}
    fields = ["rank_no", "meal_id", "meal_name", "rating", "review_date", "review_time", "review"]
    for r in serving.user_history(spark, root).orderBy("rank_no").collect():
        history.get(r["user_id"], []).append(tuple(r[f] for f in fields))
    top = [tuple(r) for r in ratings.popular_meals(spark, root).filter("rank_no <= 12").orderBy("rank_no").collect()]
    hot = [tuple(r)[:7] for r in serving.hot_meals(spark, root).orderBy("rank_no").collect()]
    for key, page in pages.items():
        lists = {"als": page["als"], "itemcf": page["itemcf"], "popular": page["fallback"]}
        assert {name: [tuple(x) for x in rows] for name, rows in lists.items()} == shown[key]
        assert repr([tuple(x) for x in page["history"]]) == repr(history[key])
        assert [tuple(x) for x in page["top_rated_meals"]] == top
        assert [tuple(x) for x in page["realtime_top_meals"]] == hot
        assert bool(page["fallback"]) != bool(page["itemcf"])


def test_members_without_anything_have_empty_arrays(spark, small_root):
    pages = serving.member_home_pages(spark, small_root)
    arrays = [c for c in pages.columns if pages.schema[c].dataType.typeName() == "array"]
    assert len(arrays) == 6
    assert pages.filter(F.greatest(*[F.col(c).isNull() for c in arrays])).count() == 0
