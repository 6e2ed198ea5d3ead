"""Mean baselines and holdout metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.operators.features import frequency_index
from platewise.session import materialize


def _global_mean(train: DataFrame) -> Column:
    # A scalar subquery: computed once and substituted as a constant, kept lazy instead of
    # collected, and with no join against the test rows.
    return train.agg(F.avg("rating")).scalar()


def global_mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Every test row predicted with the mean training rating."""
    return test.select("user_id", "meal_id", "rating", _global_mean(train).alias("prediction"))


def _group_mean_baseline(train: DataFrame, test: DataFrame, key: str) -> DataFrame:
    means = train.groupBy(key).agg(F.avg("rating").alias("_group"))
    return (test.join(means, key, "left")
            .select("user_id", "meal_id", "rating",
                    F.coalesce(F.col("_group"), _global_mean(train)).alias("prediction")))


def user_mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """The user's mean training rating, else the global mean."""
    return _group_mean_baseline(train, test, "user_id")


def item_mean_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """The meal's mean training rating, else the global mean."""
    return _group_mean_baseline(train, test, "meal_id")


def evaluate(predictions: DataFrame, model_type: str, with_mae: bool = False,
             label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One metrics row over a table of test rows with a nullable prediction.

    test_rows counts every row; rmse (and mae) are over rows with a prediction and null
    when there are none; coverage is null for an empty test set. Computed as aggregates,
    so empty inputs still give typed nulls.
    """
    has = F.col(prediction).isNotNull()
    err = F.when(has, F.col(label) - F.col(prediction))
    cols = [
        F.lit(model_type).alias("model_type"),
        F.count(F.lit(1)).alias("test_rows"),
        F.count(F.col(prediction)).alias("prediction_rows"),
        F.try_divide(F.count(F.col(prediction)).cast("double"), F.count(F.lit(1)).cast("double"))
        .alias("prediction_coverage"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    ]
    if with_mae:
        cols.append(F.avg(F.abs(err)).alias("mae"))
    return predictions.agg(*cols)


def popular_lists(train: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """(user_index, meal_index): for each user the ``n`` meals with most training rows that they have no row for.

    Meals are ranked once, ties by meal_id. A user with t training rows finds their list among the
    first n + t ranks, so no user is paired with the whole menu.
    """
    meals = materialize(frequency_index(train, "meal_id", "place").join(
        train.select("meal_id", "meal_index").distinct(), "meal_id").select("meal_index", "place"))
    rated = (train.join(users, "user_index").join(meals, "meal_index").groupBy("user_index")
             .agg(F.collect_set("place").alias("rated")))
    free = F.array_except(F.sequence(F.lit(0), F.size("rated") + n - 1), "rated")
    return (rated.select("user_index", F.explode(F.slice(free, 1, n)).alias("place"))
            .join(meals, "place").select("user_index", "meal_index"))


def list_quality(lists: dict[str, DataFrame], train: DataFrame, test: DataFrame) -> DataFrame:
    """How many held-out meals each model's lists find: one row per model, over the users with training and test rows.

    ``lists`` has (user_index, meal_index) per model. A hit is a listed meal with a test row of the user.
    Ratios over nothing are null.
    """
    users = test.select("user_index").distinct().join(train.select("user_index").distinct(), "user_index", "left_semi")
    held = test.select("user_index", "meal_index").join(users, "user_index", "left_semi")
    user_count, test_rows = (held.agg(a).scalar() for a in (F.countDistinct("user_index"), F.count(F.lit(1))))
    menu = train.agg(F.countDistinct("meal_index")).scalar()
    parts = []
    for model, entries in lists.items():
        found = (entries.select("user_index", "meal_index").join(users, "user_index", "left_semi")
                 .join(held.withColumn("hit", F.lit(1)), ["user_index", "meal_index"], "left")
                 .agg(F.count(F.lit(1)).alias("listed_count"), F.count("hit").alias("hit_count"),
                      F.countDistinct(F.when(F.col("hit") == 1, F.col("user_index"))).alias("_users_hit"),
                      F.countDistinct("meal_index").alias("_meals")))
        parts.append(found.select(F.lit(model).alias("model"), "*"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.withColumns({"user_count": user_count, "test_rows": test_rows}).select(
        "model", "user_count", "listed_count", "test_rows", "hit_count",
        F.try_divide("hit_count", "listed_count").alias("precision"),
        F.try_divide("hit_count", "test_rows").alias("recall"),
        F.try_divide("_users_hit", "user_count").alias("hit_rate"),
        F.try_divide(F.col("_meals"), menu).alias("meal_coverage"))
