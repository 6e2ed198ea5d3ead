"""Rating reports: cleaning, profiles, summaries, distributions, rankings and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators import stats, trends
from platewise.operators.features import id_mappings, split_ratings, training_triples
from platewise.operators.numbering import top_n
from platewise.operators.ratings import latest_ratings as latest_op
from platewise.operators.ratings import valid_ratings as valid_op
from platewise.plans.common import MODEL_COLUMNS, clean, load, output_dir, prepared, raw_ratings, split
from platewise.schemas import RATING_COLUMNS
from platewise.session import materialize
from platewise.sources.files import write_csv, write_parquet
from platewise.sources.tables import SERVICE_TABLES

# Clean ratings in SQL: valid rows, then the latest per pair under the full tie order.
CLEAN_RATINGS_SQL = """
WITH v AS (
  SELECT * FROM meal_ratings
  WHERE user_id IS NOT NULL AND meal_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND NOT isnan(rating)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, meal_id ORDER BY review_time DESC NULLS LAST,
    rating DESC NULLS LAST, review_date DESC NULLS LAST, review DESC NULLS LAST,
    review_length DESC NULLS LAST) AS rn
  FROM v
)
SELECT user_id, meal_id, rating, review_time, review_date, review, review_length FROM r WHERE rn = 1
"""


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_RATINGS_SQL}) {body}"


LATEST_RATINGS_SQL = """
SELECT user_id, meal_id, rating, review_time, review_date, review, review_length FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, meal_id ORDER BY review_time DESC NULLS LAST,
    rating DESC NULLS LAST, review_date DESC NULLS LAST, review DESC NULLS LAST,
    review_length DESC NULLS LAST) AS rn
  FROM meal_ratings) WHERE rn = 1
"""

VALID_RATINGS_SQL = """
SELECT user_id, meal_id, rating, review_time, review_date, review, review_length FROM meal_ratings
WHERE user_id IS NOT NULL AND meal_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND NOT isnan(rating)
"""

RAW_RATING_PROFILE_SQL = """
SELECT (SELECT count(*) FROM meal_ratings) AS rating_count,
       (SELECT count(DISTINCT user_id) FROM meal_ratings) AS user_count,
       (SELECT count(DISTINCT meal_id) FROM meal_ratings) AS meal_count,
       (SELECT count(*) FROM (SELECT user_id, meal_id FROM meal_ratings GROUP BY ALL HAVING count(*) > 1))
         AS duplicate_pair_groups
"""

RATING_SUMMARY_SQL = _with_clean("""
SELECT count(*) AS rating_count, count(DISTINCT user_id) AS user_count, count(DISTINCT meal_id) AS meal_count,
       avg(rating) AS avg_rating, quantile_disc(rating, 0.5) AS median_rating, stddev_samp(rating) AS std_rating
FROM clean
""")

RATING_DISTRIBUTION_SQL = _with_clean(
    "SELECT rating, count(*) AS rating_count FROM clean GROUP BY rating ORDER BY rating")

RATING_SHARE_SQL = _with_clean("""
, d AS (SELECT rating, count(*) AS rating_count FROM clean GROUP BY rating)
SELECT rating, rating_count, rating_count / (SELECT nullif(sum(rating_count), 0) FROM d) AS ratio
FROM d WHERE rating BETWEEN 1 AND 5 ORDER BY rating
""")

MEAL_RATING_STATS_SQL = _with_clean(
    "SELECT meal_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM clean GROUP BY meal_id")

USER_RATING_STATS_SQL = _with_clean(
    "SELECT user_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM clean GROUP BY user_id")

USER_ACTIVITY_LEVELS_SQL = _with_clean("""
SELECT user_id, count(*) AS rating_count, avg(rating) AS avg_rating,
  CASE WHEN count(*) >= 50 THEN '高活跃' WHEN count(*) >= 10 THEN '中活跃' ELSE '低活跃' END AS activity_level
FROM clean GROUP BY user_id
""")

POPULAR_MEALS_SQL = _with_clean("""
, s AS (SELECT meal_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM clean GROUP BY meal_id)
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, avg_rating DESC, meal_id) AS INTEGER) AS rank_no,
  meal_id, rating_count, avg_rating FROM s
""")

ACTIVE_USERS_SQL = _with_clean("""
, s AS (SELECT user_id, count(*) AS rating_count, avg(rating) AS avg_rating FROM clean GROUP BY user_id)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, avg_rating DESC, user_id) AS INTEGER) AS rank_no,
    user_id, rating_count, avg_rating,
    CASE WHEN rating_count >= 50 THEN '高活跃' WHEN rating_count >= 10 THEN '中活跃' ELSE '低活跃' END
      AS activity_level
  FROM s) WHERE rank_no <= 10
""")

MOST_RATED_MEALS_RAW_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, meal_id ASC NULLS LAST) AS INTEGER) AS rank_no,
    meal_id, count(*) AS row_count
  FROM meal_ratings GROUP BY meal_id) WHERE rank_no <= 10
"""

ACTIVE_MEMBER_COHORT_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank_no,
    user_id, count(*) AS rating_count
  FROM meal_ratings WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY user_id) WHERE rank_no <= 300
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SERVICE_TABLES)

RAW_DATA_REPORT_SQL = f"""
WITH p AS ({RAW_RATING_PROFILE_SQL}),
d AS (SELECT rating, count(*) AS n FROM meal_ratings GROUP BY rating),
u AS (SELECT user_id AS id, count(*) AS n FROM meal_ratings GROUP BY 1),
m AS (SELECT meal_id AS id, count(*) AS n FROM meal_ratings GROUP BY 1)
SELECT 'counts' AS section, 1 AS position, 'rating_count' AS label, NULL::DOUBLE AS rating, rating_count AS row_count FROM p
UNION ALL SELECT 'counts', 2, 'user_count', NULL, user_count FROM p
UNION ALL SELECT 'counts', 3, 'meal_count', NULL, meal_count FROM p
UNION ALL SELECT 'counts', 4, 'duplicate_pair_groups', NULL, duplicate_pair_groups FROM p
UNION ALL SELECT 'rating_distribution', row_number() OVER (ORDER BY rating NULLS FIRST), NULL, rating, n FROM d
UNION ALL (SELECT 'top_users', row_number() OVER (ORDER BY n DESC, id NULLS LAST) AS r, id, NULL, n FROM u QUALIFY r <= 10)
UNION ALL (SELECT 'top_meals', row_number() OVER (ORDER BY n DESC, id NULLS LAST) AS r, id, NULL, n FROM m QUALIFY r <= 10)
"""

# The date of a rating in SQL, null unless it is written in one of two ways and exists.
_DATE_SQL = ("CASE WHEN regexp_full_match(review_date, '[0-9]{4}(-[0-9]{2}-[0-9]{2}|/[0-9]{2}/[0-9]{2})') "
             "THEN try_strptime(replace(review_date, '/', '-'), '%Y-%m-%d') END")

RATING_MONTHLY_TREND_SQL = _with_clean(f"""
SELECT meal_id, strftime({_DATE_SQL}, '%Y-%m') AS month, count(*) AS rating_count, avg(rating) AS avg_rating
FROM clean GROUP BY ALL
""")

MEAL_RATING_SHIFTS_SQL = _with_clean(f"""
, d AS (SELECT meal_id, rating, date_trunc('month', {_DATE_SQL}) AS month FROM clean WHERE {_DATE_SQL} IS NOT NULL),
p AS (SELECT *, month > (SELECT max(month) FROM d) - INTERVAL 3 MONTH AS recent FROM d),
s AS (SELECT meal_id, count(*) FILTER (WHERE recent) AS recent_count, avg(rating) FILTER (WHERE recent) AS recent_avg,
  count(*) FILTER (WHERE NOT recent) AS earlier_count, avg(rating) FILTER (WHERE NOT recent) AS earlier_avg,
  stddev_samp(rating) AS spread FROM p GROUP BY meal_id),
z AS (SELECT *, recent_avg - earlier_avg AS change,
  CASE WHEN spread > 1e-4 THEN (recent_avg - earlier_avg) / (spread * sqrt(1 / recent_count + 1 / earlier_count)) END
    AS z_score FROM s WHERE recent_count > 0 AND earlier_count > 0)
SELECT * EXCLUDE (spread), coalesce(abs(z_score) >= 3, false) AS shifted FROM z
""")

CATEGORY_PREFERENCES_SQL = """
WITH o AS (SELECT user_id, category, rating FROM order_history JOIN meals USING (meal_id)
           WHERE rating BETWEEN 1 AND 5 AND NOT isnan(rating) AND category IS NOT NULL
             AND user_id IN (SELECT user_id FROM members)),
u AS (SELECT user_id, count(*) AS orders, count(DISTINCT category) AS categories, avg(rating) AS own_avg
      FROM o GROUP BY user_id)
SELECT user_id, category, count(*) AS order_count, count(*) / any_value(orders) AS order_share, avg(rating) AS avg_rating,
  avg(rating) - any_value(own_avg) AS above_own_avg
FROM o JOIN u USING (user_id) GROUP BY user_id, category
HAVING count(*) * any_value(categories) > any_value(orders) AND avg(rating) > any_value(own_avg)
"""

USER_RETENTION_COHORTS_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, date_trunc('month', {_DATE_SQL}) AS month FROM ({VALID_RATINGS_SQL})
           WHERE {_DATE_SQL} IS NOT NULL),
f AS (SELECT user_id, min(month) AS cohort FROM r GROUP BY user_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month)::INTEGER AS months_since,
  any_value(cohort_size) AS cohort_size, count(*) AS active_users, count(*) / any_value(cohort_size) AS retention
FROM r JOIN f USING (user_id) JOIN s USING (cohort) GROUP BY cohort, month
"""

REVIEW_TERM_RATINGS_SQL = _with_clean(r"""
, h AS (SELECT user_id, meal_id, rating, unnest(regexp_extract_all(review, '\p{Han}+')) AS run FROM clean),
t AS (
  SELECT user_id, meal_id, rating, unnest(list_transform(range(1, length(run)), lambda i: substr(run, i, 2))) AS term FROM h
  UNION ALL SELECT user_id, meal_id, rating, lower(unnest(regexp_extract_all(review, '[A-Za-z]+'))) FROM clean
)
SELECT term, count(*) AS review_count, avg(rating) AS avg_rating
FROM (SELECT DISTINCT * FROM t) GROUP BY term
""")


def latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One row per (user, meal) over all raw rows: the most recent rating."""
    return latest_op(raw_ratings(spark, root))


def valid_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with both ids and a rating in [1, 5]."""
    return valid_op(raw_ratings(spark, root))


def data_check_report(raw: DataFrame) -> dict[str, DataFrame]:
    """The raw profile with the rating distribution and the most frequent users and meals."""
    return {
        "profile": stats.raw_profile(raw),
        "rating_distribution": stats.rating_distribution(raw),
        "top_users": stats.most_frequent(raw, "user_id", 10),
        "top_meals": stats.most_frequent(raw, "meal_id", 10),
    }


def raw_rating_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows, distinct users and meals and repeated pairs of the raw export.

    The whole report (profile, rating distribution, ten most frequent users and meals) is
    written as header CSV beside it.
    """
    reports = data_check_report(raw_ratings(spark, root))
    reports["profile"] = materialize(reports["profile"])
    folder = out or output_dir(spark, root, "data_check")
    for name, df in reports.items():
        write_csv(df.coalesce(1), f"{folder}/{name}")
    return reports["profile"]


def analysis_reports(clean_df: DataFrame) -> dict[str, DataFrame]:
    """The four rating analysis reports over clean ratings."""
    profiles = stats.user_profiles(stats.user_stats(clean_df))
    return {
        "rating_summary": stats.rating_summary(clean_df),
        "rating_distribution": stats.rating_distribution(clean_df),
        "popular_meals": stats.popular_meals(stats.meal_stats(clean_df), 10),
        "active_users": stats.active_users(profiles, 10),
    }


def rating_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Summary of the clean ratings; also writes the four analysis reports as header CSV."""
    reports = analysis_reports(materialize(clean(spark, root).select(*MODEL_COLUMNS)))
    reports["rating_summary"] = materialize(reports["rating_summary"])
    folder = out or output_dir(spark, root, "analysis")
    for name, df in reports.items():
        write_csv(df.coalesce(1), f"{folder}/{name}")
    return reports["rating_summary"]


def rating_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the clean ratings with an approximate median."""
    return stats.rating_summary(clean(spark, root), approx=True)


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return stats.rating_distribution(clean(spark, root))


def rating_share(spark: SparkSession, root: str) -> DataFrame:
    return stats.rating_share(stats.rating_distribution(clean(spark, root)))


def meal_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.meal_stats(clean(spark, root))


def user_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.user_stats(clean(spark, root))


def user_activity_levels(spark: SparkSession, root: str) -> DataFrame:
    return stats.user_profiles(stats.user_stats(clean(spark, root)))


def popular_meals(spark: SparkSession, root: str) -> DataFrame:
    return stats.popular_meals(stats.meal_stats(clean(spark, root)))


def active_users(spark: SparkSession, root: str) -> DataFrame:
    return stats.active_users(stats.user_profiles(stats.user_stats(clean(spark, root))), 10)


def most_rated_meals_raw(spark: SparkSession, root: str) -> DataFrame:
    return stats.most_frequent(raw_ratings(spark, root), "meal_id", 10)


MOST_ACTIVE_USERS_RAW_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id ASC NULLS LAST) AS INTEGER) AS rank_no,
    user_id, count(*) AS row_count
  FROM meal_ratings GROUP BY user_id) WHERE rank_no <= 10
"""


def most_active_users_raw(spark: SparkSession, root: str) -> DataFrame:
    """The ten users with most raw rating rows (repeats and invalid rows included)."""
    return data_check_report(raw_ratings(spark, root))["top_users"]


def raw_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts, rating distribution and most frequent users and meals of the raw export, in one table."""
    return stats.raw_data_report(raw_ratings(spark, root))


def rating_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Number and mean of clean ratings per meal and month."""
    return trends.monthly_trend(clean(spark, root))


def meal_rating_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Meals whose latest ratings differ from their earlier ones, to spot changed recipes or suppliers."""
    return trends.rating_shifts(clean(spark, root))


def category_preferences(spark: SparkSession, root: str) -> DataFrame:
    """The menu categories that each member orders and rates above their own average, for menu planning."""
    return trends.category_preferences(*(load(spark, root, name) for name in ("members", "order_history", "meals")))


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """The share of each month's new users who rate again in later months."""
    return trends.retention_cohorts(valid_op(raw_ratings(spark, root)))


def review_term_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Words of the clean ratings' reviews, with the number of reviews and their mean rating."""
    return trends.term_ratings(clean(spark, root))


def active_member_cohort(spark: SparkSession, root: str, size: int = 300) -> DataFrame:
    """The users with most raw rating rows (non-empty ids), the seeded member cohort."""
    raw = raw_ratings(spark, root).filter(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
    counts = raw.groupBy("user_id").agg(F.count(F.lit(1)).alias("rating_count"))
    return top_n(counts, [F.col("rating_count").desc(), F.col("user_id").asc()], size) \
        .select("rank_no", "user_id", "rating_count")


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each stored table of the service."""
    return stats.table_counts({t: load(spark, root, t) for t in SERVICE_TABLES})


def als_training_prep(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latest row per pair with dense indices; written as Parquet and read back."""
    folder = out or output_dir(spark, root, "als_training_prep")
    write_parquet(prepared(spark, root, RATING_COLUMNS), folder)
    return spark.read.parquet(folder)


def id_index_maps(spark: SparkSession, root: str) -> DataFrame:
    return id_mappings(prepared(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return split(spark, root).select("user_id", "meal_id", "rating", "split")


def training_triples_job(spark: SparkSession, root: str) -> DataFrame:
    return training_triples(prepared(spark, root))


def stage_audit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct users and distinct meals after each preparation stage."""
    raw = raw_ratings(spark, root)
    prep = materialize(prepared(spark, root))
    tagged = split_ratings(prep)
    stages = {
        "raw": raw,
        "latest": latest_op(raw),
        "prepared": prep,
        "train": tagged.filter(F.col("split") == "train"),
        "test": tagged.filter(F.col("split") == "test"),
    }
    parts = [stats.dataset_counts(df).select(F.lit(name).alias("stage"), "*") for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
