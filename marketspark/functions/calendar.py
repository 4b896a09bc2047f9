"""Calendar flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def open_flag(is_open: str | Column) -> Column:
    """``is_open`` as an integer: the integer value of the trimmed text or number;
    NULL, empty or non-numeric values give 0."""
    c = F.col(is_open) if isinstance(is_open, str) else is_open
    return F.coalesce(F.trim(c.cast("string")).try_cast("int"), F.lit(0))
