"""Strict parsing of numbers sent as text.

A value counts as a number only in plain decimal spelling (``4``, ``-4.5``, ``.5``), with
outer white space allowed. ``NaN`` reads as NaN for doubles. Anything else, scientific
notation and infinities included, gives null instead of raising: bad input is data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions.text import strip_text

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Full-width digits and point as typed on CJK keyboards, with their ASCII equivalents.
_FULLWIDTH = "０１２３４５６７８９．"
_ASCII = "0123456789."


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fullwidth_to_ascii(col: Column | str) -> Column:
    """Map full-width digits and the full-width point to ASCII."""
    return F.translate(_col(col), _FULLWIDTH, _ASCII)


def parse_double(col: Column | str) -> Column:
    """Decimal text to double; ``NaN`` to NaN; anything else to null."""
    s = strip_text(_col(col))
    return (F.when(s == "NaN", F.lit(float("nan")))
            .when(s.rlike(_DECIMAL), s.try_cast("double")))


def _parse_integral(col: Column | str, target: str) -> Column:
    s = strip_text(_col(col))
    # The digits before the point, so that no rounding can reach them; out-of-range values become null.
    whole = F.regexp_extract(s, r"^([+-]?[0-9]*)", 1)
    return F.when(s.rlike(_DECIMAL), F.when(whole.rlike("[0-9]"), whole.try_cast(target)).otherwise(F.lit(0).cast(target)))


def decimal_text(col: Column | str) -> Column:
    """A double in plain decimal spelling that reads back to the same value; 'NaN' for NaN.

    Spark itself writes large and tiny doubles in scientific notation.
    """
    c = _col(col)
    plain = F.when(F.abs(c) >= 1, F.format_string("%.20f", c)).otherwise(F.format_string("%.345f", c))
    short = F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1")
    text = c.cast("string")
    return F.when(text.contains("E"), F.regexp_replace(short, r"\.$", ".0")).otherwise(text)


def parse_long(col: Column | str) -> Column:
    """Decimal text to bigint, dropping any fraction; else null."""
    return _parse_integral(col, "bigint")


def parse_int(col: Column | str) -> Column:
    """Decimal text to int, dropping any fraction; else null."""
    return _parse_integral(col, "int")
