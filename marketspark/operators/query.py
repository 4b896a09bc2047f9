"""Generic reads over any dataset: filter, date range, order, limit, projection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_range_condition(date_col: str | Column, start: str | None, end: str | None) -> Column:
    """Inclusive ``[start, end]`` (ISO dates) on a date column; a missing bound is open."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (c <= F.lit(end).cast("date"))
    if start is not None and end is not None and start > end:
        raise ValueError(f"inverted range {start} > {end}")
    return cond


def raw_date_text_range(date_col: str, start: str | None, end: str | None) -> Column:
    """The same range on raw ``YYYYMMDD`` text (which orders like the date it names), for
    pushing into the Parquet scan before parsing. Text with spaces around it passes too."""
    lo = start.replace("-", "") if start else "00000000"
    hi = end.replace("-", "") if end else "99999999"
    # "!" is the first character after the space.
    return ((F.col(date_col) >= lo) & (F.col(date_col) < hi + "!")) | F.col(date_col).startswith(" ")
