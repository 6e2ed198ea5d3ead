"""Keeping the optimiser from computing a column again wherever it is used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed(df: DataFrame, columns: list[Column], keep: list[str]) -> DataFrame:
    """The columns ``keep`` and new ``columns``, which later steps take as they are.

    Filters and projections cannot pass a generator, so nothing in ``columns`` is computed twice. Worth it for
    parsed texts, and for values used inside a lambda, which would be computed once per element.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))
