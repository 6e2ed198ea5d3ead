"""Reading calendar dates sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"^[0-9]{4}(?:-[0-9]{2}-[0-9]{2}|/[0-9]{2}/[0-9]{2})\z"


def parse_date(col: Column | str) -> Column:
    """``YYYY-MM-DD`` or ``YYYY/MM/DD`` to a date; anything else, such as a day that doesn't exist, to null."""
    text = F.col(col) if isinstance(col, str) else col
    return F.when(text.rlike(_DATE), F.try_to_date(F.translate(text, "/", "-"), "yyyy-MM-dd"))
