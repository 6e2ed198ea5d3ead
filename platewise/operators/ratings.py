"""Cleaning the rating fact table: casts, the validity rule and the latest row per pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numbers import parse_double, parse_int, parse_long
from platewise.functions.ordering import LATEST_TIE_COLUMNS
from platewise.schemas import RATING_COLUMNS


def cast_ratings(raw: DataFrame) -> DataFrame:
    """Text rating fields to typed columns: rating double, review_time bigint, review_length int.

    Unreadable numbers become null (a fraction is dropped for the integer fields).
    """
    return raw.select(
        "user_id", "meal_id",
        parse_double("rating").alias("rating"),
        parse_long("review_time").alias("review_time"),
        "review_date", "review",
        parse_int("review_length").alias("review_length"),
    )


def valid_ratings(df: DataFrame, lo: float = 1.0, hi: float = 5.0) -> DataFrame:
    """Rows with both ids present and ``lo <= rating <= hi``.

    Ids are not trimmed, so empty and padded ids pass; NaN and null ratings fail.
    """
    return df.filter(F.col("user_id").isNotNull() & F.col("meal_id").isNotNull()
                     & F.col("rating").between(lo, hi) & ~F.isnan("rating"))


def latest_ratings(df: DataFrame, keys=("user_id", "meal_id"), columns: list[str] | None = None) -> DataFrame:
    """One row per (user, meal): the greatest review_time, with a full tie order.

    Null times lose; then higher rating (NaN first), then greater review_date, review and
    review_length, nulls last; any further columns break remaining ties the same way. Null
    keys form groups of their own. Idempotent.

    Written as ``max(struct(...))`` per key rather than a ranking window: struct ordering
    (nulls lowest, NaN above every number) is exactly that tie order, and the aggregate
    combines rows map-side, so a pair repeated across the whole input reaches the shuffle
    as one row per map task instead of landing in one task in full.

    ``columns`` (default: all) are those returned. Fields that come after them in the tie order only
    choose between rows in which they are equal, so these fields, long texts among them, stay behind.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = [c for c in LATEST_TIE_COLUMNS if c in rest] + [c for c in rest if c not in LATEST_TIE_COLUMNS]
    columns = columns or df.columns
    order = order[:max((i for i, c in enumerate(order, 1) if c in columns), default=1)]
    field = {c: f"_f{i}" for i, c in enumerate(order)}
    best = F.max(F.struct(*[F.col(c).alias(field[c]) for c in order])).alias("_latest")
    return df.groupBy(*keys).agg(best).select(
        *[F.col(c) if c in keys else F.col("_latest").getField(field[c]).alias(c) for c in columns])


def clean_ratings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid rows, then the latest per pair (its ``columns``): the table behind every rating statistic."""
    return latest_ratings(valid_ratings(df.select(*RATING_COLUMNS)), columns=columns)
