"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII space, tab, newline, vertical tab, form feed,
# carriage return, next-line (U+0085) and every Unicode separator (Z*).
_WS = r"[\s\x{85}\p{Z}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"


def trim_unicode(col: Column) -> Column:
    """Strip leading and trailing white space of any kind; keep inner text."""
    return F.regexp_replace(col, _EDGE_WS, "")


def blank_to_null(col: Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.when(F.length(col) > 0, col)
