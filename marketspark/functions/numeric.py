"""NaN handling: the vendor mixes NaN and NULL for missing numbers; the lake keeps NULL only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values pass unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Apply :func:`nan_to_null` to every floating-point column, keeping column order."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            out.append(nan_to_null(field.name).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)
