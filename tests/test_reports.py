"""Written tables and reports of the jobs, and the page bundles, read back and compared with their sources."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from platewise.plans import events, models, ratings, serving
from platewise.plans.common import clean, raw_ratings


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", [serving.meal_catalog_seed, serving.review_table_seed, serving.order_history_seed,
                                 serving.meal_reviews_migration])
def test_serving_tables_are_replaced(spark, small_root, tmp_path, job):
    folder = str(tmp_path / "table")
    spark.range(5).write.parquet(folder)
    result = job(spark, small_root, folder)
    table = spark.read.parquet(folder)
    assert rows(table.select(*result.columns)) == rows(result)
    if "id" in table.columns:
        assert table.select("id").distinct().count() == table.count() > 0
        assert table.select("user_id", "meal_id").distinct().count() == table.count()


def test_raw_profile_reports(spark, odd_root, tmp_path):
    profile = ratings.raw_rating_profile(spark, odd_root, str(tmp_path)).first()
    read = lambda name: spark.read.option("header", True).option("inferSchema", True).csv(str(tmp_path / name))
    assert tuple(read("profile").first()) == tuple(profile)
    assert read("rating_distribution").agg(F.sum("rating_count")).first()[0] == profile["rating_count"]
    raw = raw_ratings(spark, odd_root)
    for name, key in (("top_users", "user_id"), ("top_meals", "meal_id")):
        counts = sorted((r["count"] for r in raw.groupBy(key).count().collect()), reverse=True)[:10]
        assert [r["row_count"] for r in read(name).orderBy("rank_no").collect()] == counts


def test_etl_reports_its_counts(spark, small_root, tmp_path):
    kept = events.rating_topic_etl(spark, small_root, str(tmp_path)).count()
    counts = spark.read.option("header", True).csv(str(tmp_path / "row_counts")).collect()
    messages = spark.read.parquet(f"{small_root}/rating_messages.parquet").count()
    found = {r["table_name"]: int(r["row_count"]) for r in counts}
    assert found["raw"] == messages and found["clean"] == kept and kept < found["valid"] < messages


def test_results_outlive_the_next_run(spark, small_root):
    """Every run writes anew; whoever holds the last run's rows reads on."""
    for job in (events.rating_topic_etl, ratings.als_training_prep):
        first = job(spark, small_root)
        second = job(spark, small_root)
        assert first.inputFiles() != second.inputFiles() and rows(first) == rows(second)


def test_report_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "user_id string, meal_id string, rating double").write.saveAsTable("no_ratings")
    report = events.report_clean_ratings(spark, "no_ratings", str(tmp_path)).orderBy("position").collect()
    assert [(r["section"], r["value"]) for r in report] == [("summary", 0.0)] * 3 + [("summary", None)] * 3


def test_page_bundles(spark, small_root):
    sections = {}
    for r in serving.dashboard_bundle(spark, small_root).orderBy("section", "item_no").collect():
        sections.setdefault(r["section"], []).append(json.loads(r["payload"]))
    assert sections["summary"][0]["rating_count"] == clean(spark, small_root).count()
    popular = ratings.popular_meals(spark, small_root).filter("rank_no <= 10").orderBy("rank_no").collect()
    assert [x["meal_id"] for x in sections["popular_meals"]] == [r["meal_id"] for r in popular]
    hot = serving.hot_meals(spark, small_root).orderBy("rank_no").collect()
    assert [x["meal_id"] for x in sections["hot_meals"]] == [r["meal_id"] for r in hot]
    assert len(sections["model_metrics"]) == 12 + 3 + 1
    assert sections["live_review_count"][0]["review_count"] == serving.live_review_count(
        spark, small_root).first()["review_count"]
    page = {r["section"] for r in serving.visualization_bundle(spark, small_root).select("section").collect()}
    assert page == set(sections) - {"latest_reviews", "live_review_count"}


def test_approximate_median_is_within_its_rank_bound(spark, small_root):
    values = sorted(r[0] for r in clean(spark, small_root).select("rating").collect())
    median = ratings.rating_summary_approx(spark, small_root).first()["median_rating"]
    slack = len(values) / 100000 + 1
    assert sum(v < median for v in values) - slack <= len(values) / 2 <= sum(v <= median for v in values) + slack


def test_similar_meals_shows_ten_saved_neighbours_of_each_model(spark, small_root):
    shown = serving.similar_meals(spark, small_root)
    catalog = spark.read.parquet(f"{small_root}/meals.parquet").select(F.trim("meal_id").alias("meal_id")).distinct()
    for model, saved in (("als", models.saved_als_similarities), ("itemcf", models.saved_itemcf_similarities)):
        expected = (saved(spark, small_root).filter("rank_no <= 10").join(catalog, "meal_id", "left_semi")
                    .select("meal_id", "rank_no", "similar_meal_id"))
        assert rows(shown.filter(F.col("model") == model).select("meal_id", "rank_no", "similar_meal_id")) == rows(expected)


def test_live_count_filter_reaches_the_scan(spark, small_root):
    plan = serving.live_review_count(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(review_time" in plan
