"""Shared inputs of the jobs: table loading, the clean and prepared ratings, output folders."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from platewise.operators.features import prepare_ratings, split_ratings
from platewise.operators.ratings import clean_ratings
from platewise.schemas import RATING_COLUMNS
from platewise.session import kept_path, new_version
from platewise.sources.tables import read_table


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def raw_ratings(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "meal_ratings").select(*RATING_COLUMNS)


def clean(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Valid ratings, latest per pair, with all columns or only ``columns``."""
    return clean_ratings(raw_ratings(spark, root), columns)


# The columns that models and splits need; review text stays behind.
MODEL_COLUMNS = ["user_id", "meal_id", "rating"]


def prepared(spark: SparkSession, root: str, columns: list[str] = MODEL_COLUMNS) -> DataFrame:
    """Latest row per pair over all raw rows, with dense user and meal indices."""
    return prepare_ratings(raw_ratings(spark, root), columns)


def split(spark: SparkSession, root: str) -> DataFrame:
    """Prepared rows with a usable rating, tagged 'train' or 'test'."""
    return split_ratings(prepared(spark, root))


def _digest(root: str) -> str:
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:10]


def serving_store(spark: SparkSession, root: str) -> str:
    """Folder of the published serving tables that belong to ``root``; later sessions find it again."""
    return kept_path(spark, f"serving-{_digest(root)}")


def output_dir(spark: SparkSession, root: str, job: str) -> str:
    """A new output folder of ``job`` for the tables under ``root``.

    Each run has its own, so whoever reads the last run's output is not disturbed. Names sort by time.
    """
    return new_version(kept_path(spark, f"out-{_digest(root)}/{job}"))
