"""File round trips: the rating export as header CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.plans.common import output_dir, raw_ratings
from platewise.sources.files import read_ratings_csv, write_csv


def ratings_csv_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the rating rows as BOM-prefixed header CSV and read them back under the schema.

    Reviews keep their commas, doubled quotes and line breaks: quotes are escaped by
    doubling and records may span lines.
    """
    folder = out or output_dir(spark, root, "ratings_csv")
    write_csv(raw_ratings(spark, root), folder, bom=True)
    return read_ratings_csv(spark, folder, multi_line=True)
