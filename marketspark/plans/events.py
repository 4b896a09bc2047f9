"""Reads over the event tables: IPOs, name changes, macro series, disclosure dates, money
flow, suspensions and index lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.dates import parse_optional_yyyymmdd
from marketspark.functions.numeric import nan_to_null_all
from marketspark.operators import events as ops
from marketspark.operators.bars import newest_delivery
from marketspark.sources.vendor import read_vendor


def read_events(spark: SparkSession, source_root: str, name: str, dates: Sequence[str]) -> DataFrame:
    """Distinct rows of an event table with its date columns typed and NaN as NULL."""
    raw = nan_to_null_all(read_vendor(spark, source_root, name)).distinct()
    return raw.withColumns({c: parse_optional_yyyymmdd(c) for c in dates})


def filter_ipos(spark: SparkSession, source_root: str, year: int | None = 2020, code: str | None = None) -> DataFrame:
    """IPOs of one year; ``code`` matches the trading or the subscription code."""
    return ops.filter_ipos(read_events(spark, source_root, "new_share", ("ipo_date", "issue_date")), year, code=code)


def name_history(
    spark: SparkSession, source_root: str, ts_code: str | None = None, start: str | None = "2022-01-01", end: str | None = "2024-12-31"
) -> DataFrame:
    """Name changes announced in a range, by announcement date; of all codes by default."""
    return ops.name_history(read_events(spark, source_root, "namechange", ("start_date", "end_date", "ann_date")), ts_code, start, end)


def macro_series(spark: SparkSession, source_root: str, series: str) -> DataFrame:
    """One macro series, newest delivery per period, a column per item. Its key is ``date``
    where periods are days and ``month`` (``YYYYMM``) where they are months."""
    raw = read_vendor(spark, source_root, "macro").where(F.col("series") == series)
    newest = newest_delivery(nan_to_null_all(raw).select("period", "item", "value", "fetched_at"), ("period", "item"))
    key = parse_optional_yyyymmdd("period").alias("date") if series == "lpr" else F.col("period").alias("month")
    return newest.groupBy(key).pivot("item").agg(F.first("value"))


def macro_range(
    spark: SparkSession, source_root: str, series: str = "lpr", start: str | None = "2023-01-01", end: str | None = "2024-12-31"
) -> DataFrame:
    """A macro series over an inclusive range of dates (``lpr``) or months, newest first."""
    return ops.macro_range(macro_series(spark, source_root, series), "date" if series == "lpr" else "month", start=start, end=end)


def disclosure_schedule(spark: SparkSession, source_root: str, ts_code: str | None = None, end_date: str | None = "2023-12-31") -> DataFrame:
    """Planned and actual report dates of one report period, or of one code."""
    dates = ("ann_date", "end_date", "pre_date", "actual_date", "modify_date")
    return ops.disclosure_schedule(read_events(spark, source_root, "disclosure_date", dates), ts_code, end_date)


def moneyflow_slice(spark: SparkSession, source_root: str, trade_date: str | None = "2024-06-28", ts_code: str | None = None) -> DataFrame:
    """Money flow of one day across all codes, or of one code across days."""
    return ops.moneyflow_slice(read_events(spark, source_root, "moneyflow", ("trade_date",)), trade_date, ts_code)


def union_suspensions(spark: SparkSession, source_root: str) -> DataFrame:
    """Suspensions and resumptions together, repeated rows kept."""
    raw = read_vendor(spark, source_root, "suspend_d").withColumn("trade_date", parse_optional_yyyymmdd("trade_date"))
    return ops.union_suspensions(raw.where(F.col("suspend_type") == "S"), raw.where(F.col("suspend_type") == "R"))


def distinct_codes(spark: SparkSession, source_root: str) -> DataFrame:
    """Distinct index codes of the SSE and SZSE index markets."""
    return ops.distinct_codes(read_vendor(spark, source_root, "index_basic"))


def upsert_macro(spark: SparkSession, source_root: str, series: str = "lpr", landed_before: str = "2024-07-01") -> DataFrame:
    """A macro series as stored from the deliveries before ``landed_before``, updated by
    reading its overlap (14 days, or one month) again and merging on date or month."""
    raw = read_vendor(spark, source_root, "macro").where(F.col("series") == series)
    key = "date" if series == "lpr" else "month"
    value = parse_optional_yyyymmdd("period") if series == "lpr" else F.col("period")

    def wide(rows: DataFrame) -> DataFrame:
        newest = newest_delivery(nan_to_null_all(rows).select("period", "item", "value", "fetched_at"), ("period", "item"))
        return newest.groupBy(value.alias(key)).agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("item", "value")))).alias("items"))

    stored = wide(raw.where(F.col("fetched_at") < F.lit(landed_before).cast("timestamp")))
    merged = ops.upsert_overlap(stored, wide(raw), key)
    return merged.select(key, F.explode("items").alias("item", "value"))
