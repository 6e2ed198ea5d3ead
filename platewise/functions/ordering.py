"""Tie orders that make every "latest row" choice deterministic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After review_time, ties between ratings of the same pair are broken by these columns,
# each descending with nulls last.
LATEST_TIE_COLUMNS = ("review_time", "rating", "review_date", "review", "review_length")


def latest_order(columns=LATEST_TIE_COLUMNS) -> list[Column]:
    """Sort keys putting the most recent rating first (NaN ranks above every number)."""
    return [F.col(c).desc_nulls_last() for c in columns]
