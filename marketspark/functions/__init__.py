"""Column expressions shared by the operators. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from marketspark.functions.dates import (
    date_text,
    normalize_date_text,
    parse_yyyymmdd,
    parse_optional_yyyymmdd,
)
from marketspark.functions.numeric import nan_to_null, nan_to_null_all
from marketspark.functions.calendar import open_flag

__all__ = [
    "date_text",
    "normalize_date_text",
    "parse_yyyymmdd",
    "parse_optional_yyyymmdd",
    "nan_to_null",
    "nan_to_null_all",
    "open_flag",
]
