"""Model inputs: dense id indices, the seeded train/test split and rating triples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.operators.numbering import number_rows
from platewise.operators.ratings import latest_ratings
from platewise.schemas import RATING_COLUMNS
from platewise.session import materialize

SPLIT_SEED = 2026
TRAIN_PERCENT = 80


def frequency_index(df: DataFrame, key: str, index_name: str) -> DataFrame:
    """Map each non-null ``key`` to a dense 0-based index: most rows first, ties by key.

    Same ordering as a frequency-descending string indexer, but the labels never gather on
    the driver: counts are numbered with a range-partitioned global numbering.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col("_n").desc(), F.col(key).asc()]
    # Factor models take int indices.
    return number_rows(counts, order, index_name, start=0).select(key, F.col(index_name).cast("int"))


def index_ids(latest: DataFrame) -> DataFrame:
    """Latest rows with user_index and meal_index; null users, then null meals, dropped.

    Users are indexed over the latest rows with a user (null meals included); meals over
    the rows left after dropping null users. Both maps are small next to the ratings and
    are joined back by key.
    """
    users = frequency_index(latest, "user_id", "user_index")
    with_user = latest.filter(F.col("user_id").isNotNull())
    meals = frequency_index(with_user, "meal_id", "meal_index")
    return (with_user.filter(F.col("meal_id").isNotNull())
            .join(users, "user_id")
            .join(meals, "meal_id")
            .select(*latest.columns, "user_index", "meal_index"))


def prepare_ratings(raw: DataFrame, columns: list[str] = RATING_COLUMNS) -> DataFrame:
    """Training input: the latest row per pair over all raw rows (no range filter), indexed.

    The latest rows are found once and stored with ``columns`` only; the counts behind both
    indices and the joins that attach them read that table.
    """
    return index_ids(materialize(latest_ratings(raw.select(*RATING_COLUMNS), columns=columns)))


def id_mappings(indexed: DataFrame) -> DataFrame:
    """Distinct (kind, idx, id) rows for users and meals."""
    users = indexed.select(F.lit("user").alias("kind"), F.col("user_index").alias("idx"),
                           F.col("user_id").alias("id")).distinct()
    meals = indexed.select(F.lit("meal").alias("kind"), F.col("meal_index").alias("idx"),
                           F.col("meal_id").alias("id")).distinct()
    return users.unionByName(meals)


def split_bucket(user_col: str = "user_id", meal_col: str = "meal_id", seed: int = SPLIT_SEED):
    """First 8 hex digits of md5('seed|user|meal') as an integer, modulo 100."""
    key = F.concat_ws("|", F.lit(str(seed)), F.col(user_col), F.col(meal_col))
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint"), F.lit(100))


def with_split(df: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from a seeded hash of the pair.

    The hash is deterministic and engine-independent, unlike a random split whose result
    depends on partitioning.
    """
    return df.withColumn("split", F.when(split_bucket(seed=seed) < train_percent, F.lit("train"))
                         .otherwise(F.lit("test")))


def rated(df: DataFrame) -> DataFrame:
    """Rows with a usable rating (neither null nor NaN)."""
    return df.filter(F.col("rating").isNotNull() & ~F.isnan("rating"))


def split_ratings(prepared: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Prepared rows with a usable rating, tagged with their split."""
    return with_split(rated(prepared), seed)


def training_triples(indexed: DataFrame) -> DataFrame:
    """(user_index int, meal_index int, rating float), dropping nulls and NaN."""
    return (indexed.select(F.col("user_index").cast("int"), F.col("meal_index").cast("int"),
                           F.col("rating").cast("float").alias("rating"))
            .filter(F.col("user_index").isNotNull() & F.col("meal_index").isNotNull()
                    & F.col("rating").isNotNull() & ~F.isnan("rating")))
