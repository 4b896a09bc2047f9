"""Date text handling.

Vendor tables store days as ``YYYYMMDD`` text. They are parsed once, strictly: the text must
be eight digits naming a real calendar day, otherwise the result is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPACT = r"^[0-9]{8}$"
_DASHED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_SLASHED = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymmdd(c: str | Column) -> Column:
    """``YYYYMMDD`` text to a date; NULL for NULL, empty or impossible text."""
    c = _col(c)
    return F.when(c.rlike(_COMPACT), F.try_to_date(c, "yyyyMMdd"))


def parse_optional_yyyymmdd(c: str | Column) -> Column:
    """Like :func:`parse_yyyymmdd` after trimming; empty text is treated as missing."""
    return parse_yyyymmdd(F.trim(_col(c)))


def normalize_date_text(c: str | Column) -> tuple[Column, Column]:
    """Accept ``YYYYMMDD``, ``YYYY-MM-DD`` and ``YYYY/MM/DD`` naming a real day.

    Returns ``(parsed, rejected)``: empty text is missing (NULL, not rejected); any other
    shape or an impossible day is NULL and rejected.
    """
    c = _col(c)
    parsed = F.coalesce(
        F.when(c.rlike(_COMPACT), F.try_to_date(c, "yyyyMMdd")),
        F.when(c.rlike(_DASHED), F.try_to_date(c, "yyyy-MM-dd")),
        F.when(c.rlike(_SLASHED), F.try_to_date(c, "yyyy/MM/dd")),
    )
    rejected = F.when(c.isNull() | (c == ""), F.lit(False)).otherwise(parsed.isNull())
    return parsed, rejected


def date_text(c: str | Column) -> Column:
    """A date back to ``YYYYMMDD`` text, the vendor's key format."""
    return F.date_format(_col(c), "yyyyMMdd")
