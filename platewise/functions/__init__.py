"""Column expressions shared by the operators."""

from platewise.functions.text import blank_to_null, strip_text, strip_or_empty
from platewise.functions.numbers import parse_double, parse_long, parse_int, fullwidth_to_ascii
from platewise.functions.ordering import latest_order, LATEST_TIE_COLUMNS

__all__ = ["blank_to_null", "strip_text", "strip_or_empty", "parse_double", "parse_long",
           "parse_int", "fullwidth_to_ascii", "latest_order", "LATEST_TIE_COLUMNS"]
