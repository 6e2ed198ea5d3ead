"""Rating statistics: counts, distributions, per-meal and per-user summaries, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.numbering import number_rows, top_n

# Activity levels of a rating user, by number of clean ratings: high, medium, low.
ACTIVITY_HIGH = "高活跃"
ACTIVITY_MEDIUM = "中活跃"
ACTIVITY_LOW = "低活跃"


def dataset_counts(df: DataFrame, user_col: str = "user_id", meal_col: str = "meal_id") -> DataFrame:
    """One row: rating_count (rows), user_count and meal_count (distinct non-null ids)."""
    return df.agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.countDistinct(user_col).alias("user_count"),
        F.countDistinct(meal_col).alias("meal_count"),
    )


def raw_profile(raw: DataFrame) -> DataFrame:
    """Rows, distinct users and meals, and repeated pairs of the raw export, in one row."""
    per_pair = raw.groupBy("user_id", "meal_id").agg(F.count(F.lit(1)).alias("n"))
    # Distinct ids survive the pair grouping, so one shuffle serves all four figures.
    return per_pair.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rating_count"),
        F.countDistinct("user_id").alias("user_count"),
        F.countDistinct("meal_id").alias("meal_count"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, 1).otherwise(0)), F.lit(0)).cast("bigint")
        .alias("duplicate_pair_groups"),
    )


def rating_distribution(df: DataFrame) -> DataFrame:
    """Rows per rating value, ascending."""
    return (df.groupBy("rating").agg(F.count(F.lit(1)).alias("rating_count"))
            .orderBy("rating"))


def rating_share(distribution: DataFrame, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Ratings in [lo, hi] with their share of the whole distribution (before filtering).

    The distribution has one row per distinct rating value, so the total is a window over
    a handful of rows.
    """
    total = F.sum("rating_count").over(Window.partitionBy())
    return (distribution
            .withColumn("ratio", F.try_divide(F.col("rating_count").cast("double"), total.cast("double")))
            .filter(F.col("rating").between(lo, hi) & ~F.isnan("rating"))
            .select("rating", "rating_count", "ratio")
            .orderBy("rating"))


def rating_summary(clean: DataFrame, approx: bool = False, accuracy: int = 100000) -> DataFrame:
    """One row: rows, distinct users and meals, mean, lower median, sample deviation.

    The exact median is ``percentile_disc(0.5)``: the smallest rating with at least half the
    rows at or below it, always a data value. Its buffer holds one count per distinct
    rating, a few values here. ``approx`` swaps in ``percentile_approx`` with rank error at
    most n / ``accuracy``, for inputs with many distinct values.
    """
    if approx:
        median = F.percentile_approx("rating", 0.5, accuracy)
    else:
        median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY rating)")
    return clean.agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.countDistinct("user_id").alias("user_count"),
        F.countDistinct("meal_id").alias("meal_count"),
        F.avg("rating").alias("avg_rating"),
        median.cast("double").alias("median_rating"),
        F.stddev_samp("rating").alias("std_rating"),
    )


def meal_stats(df: DataFrame) -> DataFrame:
    """Per meal: rating_count rows and avg_rating their mean (partial plus final aggregate)."""
    return df.groupBy("meal_id").agg(F.count(F.lit(1)).alias("rating_count"),
                                     F.avg("rating").alias("avg_rating"))


def user_stats(df: DataFrame) -> DataFrame:
    """Per user: rating_count rows and avg_rating their mean."""
    return df.groupBy("user_id").agg(F.count(F.lit(1)).alias("rating_count"),
                                     F.avg("rating").alias("avg_rating"))


def activity_level(count_col: str = "rating_count", high: int = 50, medium: int = 10):
    """Activity label from a rating count."""
    c = F.col(count_col)
    return (F.when(c >= high, F.lit(ACTIVITY_HIGH))
            .when(c >= medium, F.lit(ACTIVITY_MEDIUM))
            .otherwise(F.lit(ACTIVITY_LOW)))


def user_profiles(stats: DataFrame, high: int = 50, medium: int = 10) -> DataFrame:
    """User stats with their activity level."""
    return stats.withColumn("activity_level", activity_level("rating_count", high, medium))


def popular_meals(stats: DataFrame, limit: int | None = None) -> DataFrame:
    """Meals numbered by rating_count desc, avg_rating desc, meal_id asc: all, or the first ``limit``."""
    order = [F.col("rating_count").desc(), F.col("avg_rating").desc_nulls_last(),
             F.col("meal_id").asc_nulls_last()]
    return ((top_n(stats, order, limit) if limit else number_rows(stats, order, "rank_no"))
            .select(F.col("rank_no").cast("int"), "meal_id", "rating_count", "avg_rating"))


def active_users(profiles: DataFrame, limit: int = 10) -> DataFrame:
    """Top users by rating_count, then avg_rating, then user_id, with their level."""
    order = [F.col("rating_count").desc(), F.col("avg_rating").desc_nulls_last(),
             F.col("user_id").asc_nulls_last()]
    return (top_n(profiles, order, limit)
            .select("rank_no", "user_id", "rating_count", "avg_rating", "activity_level"))


def most_frequent(raw: DataFrame, key: str, limit: int = 10, count_name: str = "row_count") -> DataFrame:
    """Top ``limit`` values of ``key`` by raw row count, ties by key ascending, null last."""
    counts = raw.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), F.col(key).asc_nulls_last()]
    return top_n(counts, order, limit).select("rank_no", key, count_name)


def raw_data_report(raw: DataFrame, top: int = 10) -> DataFrame:
    """The raw export at a glance: (section, position, label, rating, row_count), positions from 1.

    Sections are the counts of ``raw_profile``, the rows per rating value (null first, NaN last), and
    the users and meals with most rows.
    """
    names = ["rating_count", "user_count", "meal_count", "duplicate_pair_groups"]
    counts = raw_profile(raw).select(F.posexplode(F.array(*[F.struct(F.lit(n).alias("label"), F.col(n).alias("row_count"))
                                                            for n in names])))
    # One row per distinct rating value, of which there are few.
    values = rating_distribution(raw).withColumn("position", F.row_number().over(Window.orderBy("rating")))
    parts = [counts.select(F.lit("counts"), F.col("pos") + 1, "col.label", F.lit(None).cast("double"), "col.row_count"),
             values.select(F.lit("rating_distribution"), "position", F.lit(None).cast("string"), "rating", "rating_count")]
    for section, key in (("top_users", "user_id"), ("top_meals", "meal_id")):
        parts.append(most_frequent(raw, key, top).select(F.lit(section), "rank_no", key, F.lit(None).cast("double"),
                                                         "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out.toDF("section", "position", "label", "rating", "row_count")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, stacked with ``unionByName``."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
