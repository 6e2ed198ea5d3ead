"""How ratings change over time, which users come back, what members prefer, and which words go with good ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.dates import parse_date
from platewise.session import materialize

# Two neighbouring Han characters: each match takes one, so pairs overlap.
_HAN_PAIR = r"(?=(\p{IsHan}{2}))\p{IsHan}"


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Per meal and month of the (local) review date: rating_count and avg_rating; unreadable dates give a null month."""
    month = F.date_format(parse_date("review_date"), "yyyy-MM")
    return (clean.groupBy("meal_id", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating")))


def rating_shifts(clean: DataFrame, months: int = 3, least: float = 3.0) -> DataFrame:
    """Per meal: how its ratings of the latest ``months`` calendar months differ from its earlier ones.

    The latest month is that of the newest rating of any meal. Returns meal_id, recent_count, recent_avg,
    earlier_count, earlier_avg, change, z_score and shifted, for meals with ratings in both periods.
    z_score is the change in standard errors, as if the meal's ratings had been dealt to the periods at
    random; it is null if all of them are equal. A meal has shifted if it is ``least`` or more away from 0.
    Ratings without a readable date are left out.
    """
    date, rating = parse_date("review_date"), F.col("rating")
    # A meal has one row per month from here on.
    sums = materialize(clean.select("meal_id", (F.year(date) * 12 + F.month(date)).alias("month"), rating)
                       .filter("month IS NOT NULL").groupBy("meal_id", "month")
                       .agg(F.count(F.lit(1)).alias("n"), F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares")))
    recent = F.col("month") > sums.select(F.max("month")).scalar() - months
    sides = sums.withColumn("recent", recent).groupBy("meal_id").agg(
        F.sum(F.when(F.col("recent"), F.col("n"))).alias("recent_count"),
        F.sum(F.when(F.col("recent"), F.col("total"))).alias("recent_total"),
        F.sum(F.when(~F.col("recent"), F.col("n"))).alias("earlier_count"),
        F.sum(F.when(~F.col("recent"), F.col("total"))).alias("earlier_total"),
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))
    means = sides.filter("recent_count > 0 AND earlier_count > 0").withColumns({
        "recent_avg": F.col("recent_total") / F.col("recent_count"),
        "earlier_avg": F.col("earlier_total") / F.col("earlier_count"),
        "variance": (F.col("squares") - F.col("total") * F.col("total") / F.col("n")) / (F.col("n") - 1)})
    error = F.sqrt(F.col("variance") * (1 / F.col("recent_count") + 1 / F.col("earlier_count")))
    change = F.col("recent_avg") - F.col("earlier_avg")
    score = F.when(F.col("variance") > 1e-9, change / error)
    return means.select("meal_id", "recent_count", "recent_avg", "earlier_count", "earlier_avg", change.alias("change"),
                        score.alias("z_score"), F.coalesce(F.abs(score) >= least, F.lit(False)).alias("shifted"))


def category_preferences(members: DataFrame, orders: DataFrame, meals: DataFrame) -> DataFrame:
    """The menu categories that members order more often, and rate higher, than their own average.

    Returns user_id, category, order_count, order_share (of the member's rated orders), avg_rating and
    above_own_avg. Orders count if they have a rating from 1 to 5 and their meal has a category. A category
    is ordered often if it has more orders than the member's categories have on average.
    """
    rated = orders.filter(F.col("rating").between(1, 5)).select("user_id", "meal_id", "rating")
    known = rated.join(members.select("user_id"), "user_id", "left_semi")
    own = Window.partitionBy("user_id")
    # A member has one row per category from here on, however much they order.
    sums = (known.join(meals.filter("category IS NOT NULL").select("meal_id", "category"), "meal_id")
            .groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("order_count"), F.sum("rating").alias("total"))
            .withColumns({"orders": F.sum("order_count").over(own), "categories": F.count(F.lit(1)).over(own),
                          "own_avg": F.sum("total").over(own) / F.sum("order_count").over(own)}))
    mean = F.col("total") / F.col("order_count")
    often = F.col("order_count") * F.col("categories") > F.col("orders")
    return sums.filter(often & (mean > F.col("own_avg"))).select(
        "user_id", "category", "order_count", (F.col("order_count") / F.col("orders")).alias("order_share"),
        mean.alias("avg_rating"), (mean - F.col("own_avg")).alias("above_own_avg"))


def retention_cohorts(valid: DataFrame) -> DataFrame:
    """Per month of users' first rating and number of months since: how many of these users rated then.

    ``valid`` has (user_id, review_date), one row per rating; rows without a readable date are left out.
    Every user of a cohort rated in its first month, so that month's count is the cohort's size.
    """
    date = parse_date("review_date")
    # A user has one row per month from here on, however much they rate.
    months = (valid.select("user_id", (F.year(date) * 12 + F.month(date) - 1).alias("month"))
              .filter(F.col("month").isNotNull()).distinct())
    first = F.min("month").over(Window.partitionBy("user_id"))
    active = (months.withColumn("cohort", first).groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        "months_since", "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def term_ratings(reviews: DataFrame) -> DataFrame:
    """Per term in the texts of (review, rating): the number of reviews that hold it and their mean rating.

    Chinese is written without spaces, so two neighbouring Han characters are a term, overlaps
    included. Runs of the letters A to Z are the other terms, in lower case.
    """
    terms = F.concat(F.regexp_extract_all("review", F.lit(_HAN_PAIR), 1),
                     F.transform(F.regexp_extract_all("review", F.lit("[A-Za-z]+"), 0), F.lower))
    return (reviews.select(F.explode(F.array_distinct(terms)).alias("term"), "rating").groupBy("term")
            .agg(F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating")))
