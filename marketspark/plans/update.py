"""The nightly update of the whole lake: fetch the days that each trade-date dataset lacks, land
them, and refresh what is derived from them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.dates import date_text, parse_yyyymmdd
from marketspark.functions.numeric import nan_to_null_all
from marketspark.operators import loadlog
from marketspark.operators.adjust import adjusted_prices
from marketspark.operators.bars import clean_daily, split_on_date
from marketspark.operators.query import raw_date_text_range
from marketspark.plans.adjusted import refresh_adjusted
from marketspark.plans.calendars import load_calendar
from marketspark.plans.indices import resume_indices
from marketspark.plans.landing import replace_days
from marketspark.sources.lake import DEALT, Lake, cut_lineage, deal_by_month, load_log_rows, union_all
from marketspark.sources.vendor import read_vendor


class Feed(NamedTuple):
    """The exchange whose open days a dataset covers, and what no rows for a past day mean."""

    exchange: str
    no_rows: str


FEEDS = {
    "daily": Feed("SSE", "failed"),
    "adj_factor": Feed("SSE", "failed"),
    "moneyflow": Feed("SSE", "completed"),
    "suspend_d": Feed("SSE", "completed"),
    "us_daily": Feed("US", "skipped"),
}


def days_to_fetch(spark: SparkSession, source_root: str, lake: Lake, start: str, today: str) -> DataFrame:
    """``(dataset, trade_date)`` of every open day of ``[start, today]`` that the lake's load
    log does not show as completed."""
    feeds = spark.createDataFrame([(name, feed.exchange) for name, feed in FEEDS.items()], "dataset string, exchange string")
    in_range = F.col("cal_date").between(F.lit(start).cast("date"), F.lit(today).cast("date"))
    days = load_calendar(spark, source_root).where((F.col("is_open") == 1) & in_range)
    days = days.join(F.broadcast(feeds), "exchange").select("dataset", F.col("cal_date").alias("trade_date"))
    if not lake.exists("ingestion_state"):
        return days
    latest = loadlog.latest_attempts(lake.read_load_log(), loadlog.day_key())
    done = latest.where("status = 'completed'").select("dataset", parse_yyyymmdd("key").alias("trade_date"))
    return days.join(done, ["dataset", "trade_date"], "left_anti")


def vendor_rows(spark: SparkSession, source_root: str, dataset: str, start: str, end: str, dealt: bool = False) -> DataFrame:
    """The vendor's rows of ``dataset`` in ``[start, end]``, typed: the newest delivery per code
    and day for daily bars, every row for suspensions, the distinct rows for the others. For a
    first load of many months they can be ``dealt`` out by month, ready to be written."""
    raw = read_vendor(spark, source_root, dataset).where(raw_date_text_range("trade_date", start, end))
    by = DEALT if dealt else ()
    raw = deal_by_month(raw, parse_yyyymmdd("trade_date")) if dealt else raw
    if dataset == "daily":
        return clean_daily(raw, by)[0]
    rows = raw if dataset == "suspend_d" else raw.distinct()
    return nan_to_null_all(split_on_date(rows.drop(*by), "trade_date")[0])


def days_to_adjust(lake: Lake) -> DataFrame:
    """Days whose bars or factors were loaded after their adjusted prices, by the load log, in
    which adjusted prices have an entry per day like any dataset."""
    latest = loadlog.latest_attempts(lake.read_load_log().where("status = 'completed'"), loadlog.day_key())
    day = latest.select("dataset", "updated_at", parse_yyyymmdd("key").alias("trade_date")).where("trade_date is not null")
    adjusted = day.where("dataset = 'adjusted_daily'").select("trade_date", F.col("updated_at").alias("adjusted_at"))
    loaded = day.where(F.col("dataset").isin("daily", "adj_factor")).groupBy("trade_date").agg(F.max("updated_at").alias("loaded_at"))
    return loaded.join(adjusted, "trade_date", "left").where("adjusted_at is null or adjusted_at < loaded_at").select("trade_date")


def refresh_adjusted_prices(lake: Lake) -> None:
    """Adjust what was loaded since the last time; everything when nothing is stored yet."""
    if lake.exists("adjusted_daily"):
        days = cut_lineage(days_to_adjust(lake))
        if days.isEmpty():
            return
        refresh_adjusted(lake, days)
    else:
        factors = lake.read_table("adj_factor").groupBy("ts_code", "trade_date").agg(F.max("adj_factor").alias("adj_factor"))
        lake.write_by_month(adjusted_prices(lake.read_table("daily"), factors), "adjusted_daily")
        days = lake.read_table("adjusted_daily").select("trade_date").distinct()
    counts = lake.read_table("adjusted_daily").join(F.broadcast(days), "trade_date").groupBy("trade_date").agg(F.count("*").alias("n"))
    keyed = days.join(counts, "trade_date", "left").select(date_text("trade_date").alias("key"), F.coalesce("n", F.lit(0)).alias("n"))
    lake.append_load_log(load_log_rows(lake.spark, keyed, "adjusted_daily", "key", "n"))


def refresh_derived(spark: SparkSession, source_root: str, lake: Lake) -> None:
    """Bring up to date what follows from the stored datasets: adjusted prices, the US indices,
    the load-state snapshot and the coverage statistics."""
    if lake.exists("daily") and lake.exists("adj_factor"):
        refresh_adjusted_prices(lake)
    if lake.exists("us_daily"):
        resume_indices(spark, source_root, lake, lake.read_table("us_daily").dropDuplicates(["ts_code", "trade_date"]))
    if lake.exists("ingestion_state"):
        log = lake.read_load_log()
        lake.write_snapshot(loadlog.latest_load_state(log), "load_state")
        # One row per dataset.
        loadlog.load_coverage(log).repartition(1).write.mode("overwrite").json(lake.path("stats/load_coverage"))


def update_market_lake(spark: SparkSession, source_root: str, lake_root: str, start: str, today: str) -> DataFrame:
    """Update the lake at ``lake_root`` with the open days of ``[start, today]`` it lacks.

    Returns and logs ``(dataset, trade_date, status, row_count)`` for each day asked for. A day
    with rows is ``completed`` and replaces that day alone. A day without rows changes nothing
    stored: today, and any US day, it is ``skipped`` and asked for again next time; on an
    earlier day it is ``failed`` for bars and factors, which every session has, and
    ``completed`` for money flow and suspensions.

    Days are logged after they are stored, and derived tables are refreshed on every run, so a
    run after a stop ends with the same lake."""
    lake = Lake(spark, lake_root)
    wanted = cut_lineage(days_to_fetch(spark, source_root, lake, start, today))
    counts = []
    for name in FEEDS:
        days = F.broadcast(wanted.where(F.col("dataset") == name).select("trade_date"))
        rows = cut_lineage(vendor_rows(spark, source_root, name, start, today).join(days, "trade_date", "left_semi"))
        replace_days(lake, rows, name, log=False)
        counts.append(rows.groupBy(F.lit(name).alias("dataset"), "trade_date").agg(F.count("*").alias("row_count")))
    no_rows = F.create_map(*[F.lit(x) for name, feed in FEEDS.items() for x in (name, feed.no_rows)])
    status = F.when(F.col("row_count") > 0, "completed").when(F.col("trade_date") == F.lit(today).cast("date"), "skipped")
    report = wanted.join(union_all(counts), ["dataset", "trade_date"], "left").select(
        "dataset", "trade_date", status.otherwise(no_rows[F.col("dataset")]).alias("status"), F.coalesce("row_count", F.lit(0)).alias("row_count")
    )
    report = cut_lineage(report)
    for name in FEEDS:
        keyed = report.where(F.col("dataset") == name).withColumn("key", date_text("trade_date"))
        lake.append_load_log(load_log_rows(spark, keyed, name, "key", "row_count", F.col("status")))
    refresh_derived(spark, source_root, lake)
    return report
