"""Serving jobs: seeded tables, the review table kept by the stream, and the read views.

Live state derived from the review topic (current window stats, the review table after
every accepted message) is computed here in batch over the whole topic; the streaming
jobs in ``platewise.streaming`` keep the same tables current incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions.text import strip_or_empty
from platewise.operators import als as als_op
from platewise.operators import events as ev
from platewise.operators import itemcf as cf
from platewise.operators import policy
from platewise.operators import serving as sv
from platewise.operators import stats
from platewise.operators import tables as tb
from platewise.operators.products import number_items, top_products
from platewise.operators.windows import latest_window_per_meal, window_stats
from platewise.plans import events as events_sql
from platewise.plans import models as mj
from platewise.plans.common import MODEL_COLUMNS, clean, load, raw_ratings, serving_store
from platewise.plans.events import NOW_EPOCH, normalized_events
from platewise.plans.ratings import CLEAN_RATINGS_SQL
from platewise.session import materialize
from platewise.sources.files import write_parquet
from platewise.sources.jdbc import export_tables
from platewise.sources.releases import publish
from platewise.streaming.consumer import ARRIVAL, HISTORY_VALUES, REVIEW_VALUES, last_arrivals
from platewise.streaming.store import merge_keyed

AS_OF = "2024-01-31"
# Numbers per meal in the saved factor table.
FACTORS = 10
# Search strings of the sample report, as a user would type them.
SAMPLE_QUERIES = ("M7", "鸡", "pad thai", "CAESAR", "%", "50%", "_", "  ")

MEAL_CATALOG_SEED_SQL = """
WITH s AS (
  SELECT meal_id, count(*) AS rating_count, avg(CASE WHEN NOT isnan(rating) THEN rating END) AS avg_rating
  FROM meal_ratings WHERE meal_id IS NOT NULL AND meal_id <> '' GROUP BY meal_id
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY rating_count DESC, avg_rating DESC NULLS LAST, meal_id) AS INTEGER)
    AS popularity_rank FROM s
)
SELECT meal_id, '菜品 ' || meal_id AS meal_name,
  ['家常菜', '川湘风味', '轻食简餐', '面饭套餐', '小吃甜品', '健康餐'][((popularity_rank - 1) % 6) + 1] AS category,
  avg_rating, rating_count, popularity_rank FROM r
"""

_SEED_SQL = """
WITH k AS (SELECT * FROM meal_ratings WHERE user_id IS NOT NULL AND user_id <> '' AND meal_id IS NOT NULL
           AND meal_id <> ''),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, meal_id ORDER BY review_time DESC NULLS LAST,
    rating DESC NULLS LAST, review_date DESC NULLS LAST, review DESC NULLS LAST, review_length DESC NULLS LAST) AS rn
  FROM k) WHERE rn = 1)
"""
_SEED_DATE = ("CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
              "THEN TRY_CAST(review_date AS DATE) END")
REVIEW_TABLE_SEED_SQL = _SEED_SQL + (f"SELECT user_id, meal_id, rating, coalesce(review, '') AS review, "
                                     f"{_SEED_DATE} AS review_date, review_time, 'replay' AS source FROM l")
ORDER_HISTORY_SEED_SQL = _SEED_SQL + (f"SELECT user_id, meal_id, rating, {_SEED_DATE} AS review_date, review_time "
                                      f"FROM l")

MEAL_REVIEWS_MIGRATION_SQL = """
SELECT id, user_id, meal_id, rating, review, review_date, review_time, coalesce(source, 'replay') AS source FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, meal_id ORDER BY id DESC) AS rn FROM meal_reviews) WHERE rn = 1
"""

# The review table after every form, without ids: new pairs get any unused one.
REVIEWS_AFTER_FORMS_SQL = f"""
WITH e AS ({events_sql.REVIEW_FORM_EVENTS_SQL}),
a AS (
  SELECT * FROM (
    SELECT e.*, row_number() OVER (PARTITION BY e.user_id, e.meal_id ORDER BY f.submitted_at DESC, request_id DESC) AS rn
    FROM e JOIN review_forms f USING (request_id) WHERE status = 'accepted') WHERE rn = 1
)
SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.meal_id, b.meal_id) AS meal_id,
  CASE WHEN a.rn = 1 THEN a.rating ELSE b.rating END AS rating,
  CASE WHEN a.rn = 1 THEN a.review ELSE b.review END AS review,
  CASE WHEN a.rn = 1 THEN CAST(a.review_date AS DATE) ELSE b.review_date END AS review_date,
  CASE WHEN a.rn = 1 THEN a.review_time ELSE b.review_time END AS review_time,
  CASE WHEN a.rn = 1 THEN a.source ELSE b.source END AS source
FROM ({MEAL_REVIEWS_MIGRATION_SQL}) b FULL JOIN a ON a.user_id = b.user_id AND a.meal_id = b.meal_id
"""

RECENT_MEAL_REVIEWS_SQL = """
SELECT * FROM (
  SELECT meal_id, CAST(row_number() OVER (PARTITION BY meal_id ORDER BY review_time DESC NULLS LAST, id DESC)
    AS INTEGER) AS rank_no, id, user_id, rating, review, review_date, review_time, source FROM meal_reviews)
WHERE rank_no <= 30
"""

LATEST_REVIEWS_FEED_SQL = """
SELECT rank_no, id, user_id, r.meal_id, m.meal_name, rating, review, review_time, source FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY coalesce(source = 'flask_review_form', false) DESC,
    review_time DESC NULLS LAST, id DESC) AS INTEGER) AS rank_no FROM meal_reviews) r
LEFT JOIN meals m ON m.meal_id = r.meal_id WHERE rank_no <= 10
"""

LIVE_REVIEW_COUNT_SQL = (f"SELECT 10 AS since_minutes, count(*) FILTER (WHERE review_time >= {NOW_EPOCH - 600}) "
                         f"AS review_count FROM meal_reviews")

USER_HISTORY_SQL = f"""
WITH r AS ({MEAL_REVIEWS_MIGRATION_SQL}),
h AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY review_time DESC NULLS LAST, id DESC)
  AS INTEGER) AS rank_no FROM order_history)
SELECT h.user_id, h.rank_no, h.id, h.meal_id, m.meal_name, h.rating, h.review_date, h.review_time, r.review
FROM h LEFT JOIN meals m ON m.meal_id = h.meal_id LEFT JOIN r ON r.user_id = h.user_id AND r.meal_id = h.meal_id
WHERE h.rank_no <= 20
"""

MEMBER_PROFILES_SQL = """
WITH clean AS ({clean}),
s AS (SELECT user_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM clean GROUP BY user_id)
SELECT m.user_id, username, register_date,
  CASE WHEN DATE '2024-01-31' - register_date >= 365 THEN 'old' ELSE 'new' END AS user_type,
  CASE WHEN DATE '2024-01-31' - register_date >= 365 THEN '老用户' ELSE '新用户' END AS user_stage_label,
  coalesce(s.rating_count, 0) AS rating_count, s.avg_rating
FROM members m LEFT JOIN s ON s.user_id = m.user_id
"""

MEMBER_PROFILES_SQL_FULL = MEMBER_PROFILES_SQL.replace("{clean}", CLEAN_RATINGS_SQL)

SEARCH_MEALS_SQL = """
WITH q AS (SELECT query, regexp_replace(query, '^\\s+|\\s+$', '', 'g') AS qs FROM (VALUES {values}) t(query)),
s AS (SELECT meal_id, count(*) AS rating_count, avg(CASE WHEN NOT isnan(rating) THEN rating END) AS avg_rating
      FROM meal_ratings WHERE meal_id IS NOT NULL AND meal_id <> '' GROUP BY meal_id),
m AS (SELECT meals.meal_id, meal_name, category, coalesce(s.rating_count, 0) AS rating_count, s.avg_rating
      FROM meals LEFT JOIN s ON s.meal_id = meals.meal_id),
j AS (SELECT q.query, q.qs, m.* FROM q JOIN m ON qs <> '' AND (m.meal_id ILIKE '%' || qs || '%'
      OR m.meal_name ILIKE '%' || qs || '%'))
SELECT * FROM (
  SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY lower(meal_id) = lower(qs) DESC,
    rating_count DESC, avg_rating DESC NULLS LAST, meal_id) AS INTEGER) AS rank_no,
    meal_id, meal_name, category, rating_count, avg_rating FROM j) WHERE rank_no <= 40
""".replace("{values}", ", ".join("('" + q.replace("'", "''") + "')" for q in SAMPLE_QUERIES))


HOT_MEALS_SQL = f"""
WITH c AS ({events_sql.STREAM_MEAL_CURRENT_STATS_SQL})
SELECT rank_no, c.meal_id, m.meal_name, m.category, review_count_2s, avg_rating_2s, hot_score_2s, window_start,
  window_end FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY hot_score_2s DESC, review_count_2s DESC, avg_rating_2s DESC, meal_id)
    AS INTEGER) AS rank_no FROM c) c
LEFT JOIN meals m ON m.meal_id = c.meal_id WHERE rank_no <= 10
"""

MEAL_DETAILS_SQL = f"""
WITH c AS ({events_sql.STREAM_MEAL_CURRENT_STATS_SQL}),
ids AS (SELECT meal_id FROM meals UNION SELECT meal_id FROM meal_reviews),
live AS (SELECT meal_id, count(*) AS review_count, avg(rating) AS avg_rating FROM meal_reviews GROUP BY meal_id)
SELECT ids.meal_id, coalesce(m.meal_name, '菜品 ' || ids.meal_id) AS meal_name, m.category,
  coalesce(live.review_count, 0) AS review_count, live.avg_rating, c.review_count_2s, c.avg_rating_2s,
  c.hot_score_2s, c.window_start, c.window_end
FROM ids LEFT JOIN meals m ON m.meal_id = ids.meal_id LEFT JOIN live ON live.meal_id = ids.meal_id
LEFT JOIN c ON c.meal_id = ids.meal_id
"""


REVIEW_PAGE_LOOKUP_SQL = f"""
WITH c AS ({events_sql.STREAM_MEAL_CURRENT_STATS_SQL}),
p AS (SELECT DISTINCT user_id, {events_sql.STRIPPED_SQL.format('meal_id')} AS meal_id FROM review_forms)
SELECT p.user_id, p.meal_id, username, register_date, user_type, created_at, meal_name, category, review_count_2s,
  avg_rating_2s, hot_score_2s, window_start, window_end
FROM p LEFT JOIN members u ON u.user_id = p.user_id LEFT JOIN meals m ON m.meal_id = p.meal_id
LEFT JOIN c ON c.meal_id = p.meal_id WHERE p.meal_id <> ''
"""


# The columns that identify a row of each serving table.
SERVING_KEYS = {"meals": ["meal_id"], "meal_reviews": ["user_id", "meal_id"], "order_history": ["user_id", "meal_id"]}


def _replace_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Put rows in place of the serving tables of these names, all at once, and read them back.

    Serving tables lie in a folder of their own, never over the tables that a job reads.
    """
    return publish(spark, serving_store(spark, root), {n: (rows, SERVING_KEYS[n]) for n, rows in tables.items()})


def _replace_table(rows: DataFrame, root: str, name: str, out: str | None) -> DataFrame:
    """Replace one serving table, or write its rows to the plain folder ``out`` instead."""
    if out is None:
        return _replace_tables(rows.sparkSession, root, {name: rows})[name]
    write_parquet(rows, out)
    return rows.sparkSession.read.schema(rows.schema).parquet(out)


def meal_catalog_seed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the serving meal catalog with one seeded from raw ratings."""
    return _replace_table(tb.meal_catalog(raw_ratings(spark, root)), root, "meals", out)


def _seeded_reviews(spark: SparkSession, root: str) -> DataFrame:
    return tb.with_ids(tb.review_table(raw_ratings(spark, root)), [F.col("user_id"), F.col("meal_id")])


def review_table_seed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the serving review table with each pair's latest rating and review, under new ids."""
    return _replace_table(_seeded_reviews(spark, root), root, "meal_reviews", out).drop("id")


def order_history_seed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the order history with one row per pair from the latest rating, under new ids."""
    rows = tb.with_ids(tb.history_table(raw_ratings(spark, root)), [F.col("user_id"), F.col("meal_id")])
    return _replace_table(rows, root, "order_history", out).drop("id")


def serving_tables_init(spark: SparkSession, root: str) -> DataFrame:
    """Fill the meal catalog, the review table and the order history from the rating export, and count them.

    All three change at one moment. The latest rating per pair is found once: the order history is the
    review table without its text.
    """
    reviews = materialize(_seeded_reviews(spark, root))
    return stats.table_counts(_replace_tables(spark, root, {
        "meals": tb.meal_catalog(raw_ratings(spark, root)), "meal_reviews": reviews,
        "order_history": reviews.drop("review", "source")}))


def migrated_reviews(spark: SparkSession, root: str) -> DataFrame:
    return tb.migrate_reviews(load(spark, root, "meal_reviews"))


def meal_reviews_migration(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the serving review table with the stored reviews, missing sources filled and the
    highest id kept per pair."""
    return _replace_table(migrated_reviews(spark, root), root, "meal_reviews", out)


def recent_meal_reviews(spark: SparkSession, root: str) -> DataFrame:
    return sv.recent_meal_reviews(load(spark, root, "meal_reviews"), 30)


def latest_reviews_feed(spark: SparkSession, root: str) -> DataFrame:
    return sv.latest_reviews(load(spark, root, "meal_reviews"), load(spark, root, "meals"), 10)


def live_review_count(spark: SparkSession, root: str) -> DataFrame:
    return sv.live_review_count(load(spark, root, "meal_reviews"), NOW_EPOCH, 10)


def user_history(spark: SparkSession, root: str) -> DataFrame:
    return sv.user_history(load(spark, root, "order_history"), load(spark, root, "meals"),
                           migrated_reviews(spark, root), 20)


def member_profiles(spark: SparkSession, root: str) -> DataFrame:
    return sv.member_profiles(load(spark, root, "members"), stats.user_stats(clean(spark, root, MODEL_COLUMNS)), AS_OF)


def search_meals(spark: SparkSession, root: str, queries=SAMPLE_QUERIES) -> DataFrame:
    """Meal search for a list of query strings."""
    qdf = spark.createDataFrame([(q,) for q in queries], "query string")
    return sv.search_meals(load(spark, root, "meals"), tb.raw_meal_stats(raw_ratings(spark, root)), qdf, 40)


def arrival_window_stats(spark: SparkSession, root: str, size: str = "2 seconds",
                         slide: str = "1 second") -> DataFrame:
    """Window stats by arrival time over the whole review topic (batch form of the stream)."""
    inputs = ev.window_inputs(normalized_events(spark, root, ("meal_id", "rating")))
    return window_stats(inputs, "log_time", size, slide)


def current_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per meal, its latest 2-second window over the whole review topic."""
    return latest_window_per_meal(arrival_window_stats(spark, root))


def hot_meals(spark: SparkSession, root: str) -> DataFrame:
    return sv.hot_meals(current_stats(spark, root), load(spark, root, "meals"), 10)


def meal_details(spark: SparkSession, root: str) -> DataFrame:
    return sv.meal_details(load(spark, root, "meals"), load(spark, root, "meal_reviews"), current_stats(spark, root))


def reviews_after_topic(spark: SparkSession, root: str) -> DataFrame:
    """The serving review table after every accepted review message (batch form)."""
    accepted, _ = ev.split_events(normalized_events(spark, root))
    base = migrated_reviews(spark, root).withColumn(ARRIVAL, F.lit(None).cast(
        "struct<log_time:timestamp,log_partition:int,log_offset:bigint>"))
    top = load(spark, root, "meal_reviews").agg(F.max("id")).first()[0] or 0
    return merge_keyed(base, last_arrivals(accepted, REVIEW_VALUES), ["user_id", "meal_id"], ARRIVAL, "id", top) \
        .drop(ARRIVAL)


def history_after_topic(spark: SparkSession, root: str) -> DataFrame:
    """The order history after every accepted review message (batch form)."""
    accepted, _ = ev.split_events(normalized_events(spark, root))
    base = load(spark, root, "order_history").withColumn(ARRIVAL, F.lit(None).cast(
        "struct<log_time:timestamp,log_partition:int,log_offset:bigint>"))
    top = load(spark, root, "order_history").agg(F.max("id")).first()[0] or 0
    return merge_keyed(base, last_arrivals(accepted, HISTORY_VALUES), ["user_id", "meal_id"], ARRIVAL, "id", top) \
        .drop(ARRIVAL)


def _popular10(spark: SparkSession, root: str) -> DataFrame:
    return stats.popular_meals(stats.meal_stats(clean(spark, root, MODEL_COLUMNS)), 10)


def user_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Cold-start or personalised lists for every known user."""
    als, itemcf = mj.saved_als_recommendations(spark, root), mj.saved_itemcf_recommendations(spark, root)
    users = load(spark, root, "members").select("user_id").unionByName(raw_ratings(spark, root).select("user_id"))
    profiles = stats.user_stats(clean(spark, root, MODEL_COLUMNS))
    return policy.user_recommendations(users, profiles, als, itemcf, _popular10(spark, root))


def member_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """One of four strategies per member, with the meals shown."""
    als, itemcf = mj.saved_als_recommendations(spark, root), mj.saved_itemcf_recommendations(spark, root)
    return policy.member_recommendations(load(spark, root, "members"), load(spark, root, "order_history"),
                                         als, itemcf, _popular10(spark, root), AS_OF)


def member_home_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every member's home page: profile, strategy, lists, order history, popular and hot meals."""
    als, itemcf = mj.saved_als_recommendations(spark, root), mj.saved_itemcf_recommendations(spark, root)
    ratings = materialize(clean(spark, root, MODEL_COLUMNS))
    members, orders = load(spark, root, "members"), load(spark, root, "order_history")
    popular = materialize(stats.popular_meals(stats.meal_stats(ratings), 12))
    return policy.home_pages(
        sv.member_profiles(members, stats.user_stats(ratings), AS_OF),
        policy.member_strategies(members, orders, als, itemcf, AS_OF), user_history(spark, root), als, itemcf,
        popular.filter("rank_no <= 10"), popular, hot_meals(spark, root)).select(
        "user_id", "strategy", "profile", "history", "als", "itemcf", "fallback", "top_rated_meals",
        "realtime_top_meals")


def fresh_user_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten unreviewed meals per reviewer from the current review table and saved meal factors, without a fit."""
    items = number_items(als_op.usable_factors(load(spark, root, "item_factors"), FACTORS), "meal_id", "features")
    users = als_op.fold_in_users(migrated_reviews(spark, root).select("user_id", "meal_id", "rating"), items, FACTORS)
    top = top_products(materialize(users), items, 10, "user_id", "meal_id")
    return top.select("user_id", "rank_no", "meal_id", F.col("product").alias("predicted_rating"))


def offline_results_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Compute every stored result that the pages read, replace all of them at once, and count their rows.

    The factor model is tuned anew and kept; both of its lists come from it.
    """
    tuned = mj.TunedModel(spark, root, refit=True)
    ratings = materialize(clean(spark, root, MODEL_COLUMNS))
    neighbours = materialize(cf.itemcf_similarities(tuned.inputs.train, tuned.inputs.meal_ids))
    tables = {
        "rating_summary": (stats.rating_summary(ratings), ["rating_count"]),
        "rating_distribution": (stats.rating_distribution(ratings), ["rating"]),
        "popular_meals": (stats.popular_meals(stats.meal_stats(ratings)), ["meal_id"]),
        "active_users": (stats.user_profiles(stats.user_stats(ratings)), ["user_id"]),
        "model_metrics": (mj.metrics_of(tuned, mj.held_out_scores(tuned.inputs, neighbours)), ["model_type"]),
        "als_user_recommendations": (mj.als_user_recommendation_table(tuned), ["user_id"]),
        "als_meal_similarities": (mj.als_meal_similarity_table(tuned), ["meal_id"]),
        "itemcf_user_recommendations": (mj.named_recommendations(tuned.inputs.train, neighbours),
                                        ["user_id"]),
        "itemcf_meal_similarities": (neighbours, ["meal_id"]),
    }
    return stats.table_counts(publish(spark, mj.results_store(spark, root), tables))


def similar_meals(spark: SparkSession, root: str) -> DataFrame:
    """ALS and item-based neighbour lists of every catalog meal."""
    return policy.similar_meals(load(spark, root, "meals"), mj.saved_als_similarities(spark, root),
                                mj.saved_itemcf_similarities(spark, root), 10)


def requested_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The distinct users and meals that review forms name together; forms without a meal are left out."""
    forms = load(spark, root, "review_forms").select("user_id", strip_or_empty("meal_id").alias("meal_id"))
    return forms.filter(F.col("meal_id") != "").distinct()


def stored_list_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The stored lists, ten entries each, of every user and meal that a review form names.

    Users get recommended meals, meals get similar ones, from both models.
    """
    users = load(spark, root, "review_forms").select("user_id").distinct()
    meals = requested_pairs(spark, root).select("meal_id").distinct()
    lists = [
        ("user", "als", mj.saved_als_recommendations(spark, root), "meal_id", "predicted_rating"),
        ("user", "itemcf", mj.saved_itemcf_recommendations(spark, root), "meal_id", "predicted_score"),
        ("meal", "als", mj.saved_als_similarities(spark, root), "similar_meal_id", "similarity"),
        ("meal", "itemcf", mj.saved_itemcf_similarities(spark, root), "similar_meal_id", "similarity")]
    parts = []
    for kind, model, table, entry, score in lists:
        found = sv.ranked_lists(table, users if kind == "user" else meals, f"{kind}_id", 10, score, "score")
        parts.append(found.select(F.lit(kind).alias("key_type"), F.col(f"{kind}_id").alias("key"),
                                  F.lit(model).alias("model"), F.col("rank_no").cast("int"),
                                  F.col(entry).alias("meal_id"), F.col("score").cast("double")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def lookup_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Publish accounts, the menu and current window stats for lookups by key."""
    return publish(spark, serving_store(spark, root), {
        "lookup_members": (load(spark, root, "members"), ["user_id"]),
        "lookup_meals": (load(spark, root, "meals"), ["meal_id"]),
        "lookup_current_stats": (current_stats(spark, root), ["meal_id"])})


def review_page_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Account, catalog entry and current window stats for each user and meal that a review form names."""
    tables = lookup_tables(spark, root)
    return sv.review_pages(requested_pairs(spark, root), tables["lookup_members"], tables["lookup_meals"],
                           tables["lookup_current_stats"])


def dashboard_sections(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The dashboard payload, section by section (the visualisation page uses a subset)."""
    clean_df = materialize(clean(spark, root, MODEL_COLUMNS))
    profiles = stats.user_profiles(stats.user_stats(clean_df))
    meals = load(spark, root, "meals")
    reviews = load(spark, root, "meal_reviews")
    return {
        "summary": stats.rating_summary(clean_df),
        "rating_share": stats.rating_share(stats.rating_distribution(clean_df)),
        "popular_meals": stats.popular_meals(stats.meal_stats(clean_df), 10),
        "hot_meals": sv.hot_meals(current_stats(spark, root), meals, 10),
        "active_users": stats.active_users(profiles, 10),
        "model_metrics": mj.model_metrics_table(spark, root),
        "latest_reviews": sv.latest_reviews(reviews, meals, 10),
        "live_review_count": sv.live_review_count(reviews, NOW_EPOCH, 10),
    }


VISUALIZATION_SECTIONS = ("summary", "rating_share", "popular_meals", "hot_meals", "active_users", "model_metrics")


def dashboard_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Every dashboard section in long form: (section, item_no, payload JSON)."""
    return _long_form(dashboard_sections(spark, root))


def visualization_bundle(spark: SparkSession, root: str) -> DataFrame:
    """The visualisation page: the dashboard sections without the live feed and counter."""
    sections = dashboard_sections(spark, root)
    return _long_form({k: sections[k] for k in VISUALIZATION_SECTIONS})


def _long_form(sections: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in sections.items():
        order = [F.col(c) for c in df.columns]
        numbered = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("payload"),
                             *order)
        parts.append(numbered.select(F.lit(name).alias("section"),
                                     F.row_number().over(Window.orderBy(*order)).cast("int").alias("item_no"),
                                     "payload"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def serving_table_export(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Load members, meals, meal_reviews and order_history into a relational store and read back."""
    names = ("members", "meals", "meal_reviews", "order_history")
    return export_tables(spark, {n: load(spark, root, n) for n in names}, url)
