"""Text helpers for dirty register values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space: the ASCII controls tab to carriage return, NEL and every separator.
_WS_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_WS = _WS_CLASS + "+"
_EDGE_WS = "^" + _WS_CLASS + "+|" + _WS_CLASS + "+$"


def squash_spaces(col: Column) -> Column:
    """Trim leading and trailing white space and turn each inner run into one space."""
    return F.regexp_replace(F.regexp_replace(col, _EDGE_WS, ""), _WS, " ")


def match_key(col: Column) -> Column:
    """Key for case- and space-insensitive matching against a vocabulary."""
    return F.lower(squash_spaces(col))


def trim_fold(col: Column) -> Column:
    """Trimmed (any white space) and case-folded value."""
    return F.lower(F.regexp_replace(col, _EDGE_WS, ""))


def without_spaces(col: Column) -> Column:
    """The value without any white space."""
    return F.regexp_replace(col, _WS, "")
