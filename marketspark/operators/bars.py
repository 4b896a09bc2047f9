"""Landing-time cleaning of vendor tables.

Each ``clean_*`` function returns ``(clean, quarantine)``: the clean rows with typed dates and
NaN as NULL, and the rows whose key date does not parse, kept as received.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    TimestampType,
)

from marketspark.functions.dates import parse_optional_yyyymmdd, parse_yyyymmdd
from marketspark.functions.numeric import nan_to_null_all

DAILY_COLUMNS = (
    "ts_code", "trade_date", "open", "high", "low", "close", "pre_close",
    "change", "pct_chg", "vol", "amount", "fetched_at",
)
US_DAILY_COLUMNS = (
    "ts_code", "trade_date", "open", "high", "low", "close", "pre_close", "pct_change", "vol", "amount",
)
INCOME_COLUMNS = (
    "ts_code", "ann_date", "f_ann_date", "end_date", "report_type", "comp_type", "update_flag",
    "revenue", "operate_profit", "total_profit", "n_income", "n_income_attr_p", "basic_eps",
)


#: Types whose ``max_by`` buffer is fixed-width, so the aggregate runs as a hash aggregate.
_FIXED_WIDTH = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, BooleanType, DateType, TimestampType)


def newest_delivery(df: DataFrame, keys: Sequence[str] = ("ts_code", "trade_date"), order_col: str = "fetched_at") -> DataFrame:
    """One row per key: the delivery with the greatest ``order_col``.

    Planned as a grouped ``max_by`` so repeated deliveries are combined map-side before the
    shuffle; a hot key (one security re-delivered many times) is reduced per input split
    and never gathered whole. Rows equal in the key and ``order_col`` are copies, so when
    every other column is fixed-width (bars: prices, volumes, the landing time) each is
    picked by its own ``max_by`` and the aggregate stays a hash aggregate; otherwise the
    row is picked as one struct, which Spark aggregates by sorting.
    """
    rest = [c for c in df.columns if c not in keys]
    order = F.col(order_col)
    if all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in rest):
        picked = df.groupBy(*keys).agg(*[(F.max(c) if c == order_col else F.max_by(c, order)).alias(c) for c in rest])
        return picked.select(*df.columns)
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def split_on_date(df: DataFrame, raw_col: str, parsed: str = "_parsed") -> tuple[DataFrame, DataFrame]:
    """Split rows whose ``raw_col`` parses as ``YYYYMMDD`` from those that do not."""
    tagged = df.withColumn(parsed, parse_yyyymmdd(raw_col))
    good = tagged.where(F.col(parsed).isNotNull()).withColumn(raw_col, F.col(parsed)).drop(parsed)
    bad = tagged.where(F.col(parsed).isNull()).drop(parsed)
    return good, bad


def clean_daily(raw: DataFrame, dealt: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Newest delivery per code and day, typed date, NaN as NULL. Columns by which the rows were
    ``dealt`` out, and which follow from code and day, spare another exchange."""
    good, bad = split_on_date(raw.select(*dealt, *DAILY_COLUMNS), "trade_date")
    return newest_delivery(nan_to_null_all(good), (*dealt, "ts_code", "trade_date")).drop(*dealt), bad


def clean_us_daily(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per code and day (repeats are exact copies), typed date, NaN as NULL.
    Holiday bars, zero closes and NULL volumes stay."""
    good, bad = split_on_date(raw.select(*US_DAILY_COLUMNS), "trade_date")
    return nan_to_null_all(good).dropDuplicates(["ts_code", "trade_date"]), bad


def distinct_us_bars(raw: DataFrame) -> DataFrame:
    """The distinct US bars with typed dates and NaN as NULL (unparsable dates dropped)."""
    return clean_us_daily(raw)[0]


def clean_adj_factor(raw: DataFrame, dealt: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """One factor per code and day. Repeats are exact copies; NULL and NaN factors stay
    NULL; nothing is filled forward or backward. ``dealt`` is as in :func:`clean_daily`."""
    good, bad = split_on_date(raw.select(*dealt, "ts_code", "trade_date", "adj_factor"), "trade_date")
    factors = nan_to_null_all(good).groupBy(*dealt, "ts_code", "trade_date").agg(F.max("adj_factor").alias("adj_factor"))
    return factors.drop(*dealt), bad


def typed_income(raw: DataFrame) -> DataFrame:
    """Every distinct statement row with typed dates (unparsable or empty as NULL) and
    NaN as NULL; no row is set aside."""
    typed = raw.select(
        "ts_code",
        *[parse_optional_yyyymmdd(c).alias(c) for c in ("ann_date", "f_ann_date", "end_date")],
        *[c for c in INCOME_COLUMNS if c not in ("ts_code", "ann_date", "f_ann_date", "end_date")],
    )
    return nan_to_null_all(typed.select(*INCOME_COLUMNS)).distinct()


def clean_income(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every distinct statement row, amended versions included; typed dates, NaN as NULL."""
    end = parse_optional_yyyymmdd("end_date")
    good = raw.where(end.isNotNull()).select(
        "ts_code",
        parse_optional_yyyymmdd("ann_date").alias("ann_date"),
        parse_optional_yyyymmdd("f_ann_date").alias("f_ann_date"),
        end.alias("end_date"),
        *[c for c in INCOME_COLUMNS if c not in ("ts_code", "ann_date", "f_ann_date", "end_date")],
    )
    bad = raw.where(end.isNull())
    clean = nan_to_null_all(good.select(*INCOME_COLUMNS)).distinct()
    return clean, bad
