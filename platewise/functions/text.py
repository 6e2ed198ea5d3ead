"""Text clean-up that matches Python's ``str.strip``: every Unicode white space character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (tabs, line breaks, U+3000 and the rest).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_text(col: Column | str) -> Column:
    """Remove outer Unicode white space; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _OUTER_SPACE, "")


def strip_or_empty(col: Column | str) -> Column:
    """Strip, with null becoming the empty string."""
    return F.coalesce(strip_text(col), F.lit(""))


def blank_to_null(col: Column | str) -> Column:
    """Null for null or empty text, else the text itself."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != "", c)
