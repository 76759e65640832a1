"""Numeric coercion of typed answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import strip_whitespace

# A plain decimal number: optional sign, digits, optional point followed by digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def coerce_number(c: Column | str) -> Column:
    """Turn typed text such as ``' 5'`` or ``'4.0'`` into a double; junk becomes null.

    The regular expression guards the cast, because ``try_cast`` alone would
    accept forms like ``4d`` or ``NaN``.  Numeric input is passed through.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = strip_whitespace(col.cast("string"))
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))
