"""Gap and freshness reports: what each dataset still has to load.

Each report compares the partitions a dataset should have (open days, period ends, quarter
ends, year windows, codes) with the load log and returns what is missing or stale. Nothing
here fetches or schedules anything; "now" is always an explicit ``as_of``.

Expected partitions are generated from calendars or parameters and combined with a short
list of dataset names by ``explode``, so every report is a linear pass plus an anti join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.functions.dates import date_text, parse_yyyymmdd
from marketspark.operators import calendars as cal_ops
from marketspark.operators.loadlog import _ts, day_key, latest_attempts

TRADE_DATE_DATASETS = ("daily", "adj_factor", "daily_basic", "stk_limit", "suspend_d")
#: Datasets for which a completed zero-row day is a real, empty answer.
ZERO_ROWS_OK = ("stk_limit", "suspend_d")
STATEMENT_DATASETS = ("income", "balancesheet", "cashflow")


def _with_datasets(df: DataFrame, datasets: Sequence[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[F.lit(d) for d in datasets])).alias("dataset"), "*")


def done_days(log: DataFrame, datasets: Sequence[str], zero_ok: Sequence[str] = ZERO_ROWS_OK, status: Column | None = None) -> DataFrame:
    """``(dataset, trade_date)`` whose latest attempt (keys normalised) completed with rows;
    for ``zero_ok`` datasets a completed zero-row day counts too. ``status`` may override
    the attempt status (used to treat stuck loads as failed)."""
    latest = latest_attempts(log.where(F.col("dataset").isin(*datasets)), day_key())
    latest = latest.where(F.col("key").isNotNull())
    st = F.col("status") if status is None else status
    rows_ok = (F.col("row_count") > 0) | (F.col("dataset").isin(*zero_ok) & (F.col("row_count") == 0))
    return latest.where((st == "completed") & rows_ok).select("dataset", parse_yyyymmdd("key").alias("trade_date"))


def missing_sessions(
    log: DataFrame, calendar: DataFrame, start: str, end: str, datasets: Sequence[str] = TRADE_DATE_DATASETS, exchange: str = "SSE"
) -> DataFrame:
    """Open days of ``[start, end]`` each trade-date dataset has not completed, holes
    before the last completed day included."""
    days = cal_ops.open_days(calendar, exchange).where(
        F.col("cal_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    expected = _with_datasets(days.select(F.col("cal_date").alias("trade_date")), datasets)
    return expected.join(done_days(log, datasets), ["dataset", "trade_date"], "left_anti")


def missing_period_ends(log: DataFrame, calendar: DataFrame, start: str, end: str, exchange: str = "SSE") -> DataFrame:
    """Week-end (``weekly``) and month-end (``monthly``) sessions of ``[start, end]`` not
    completed with rows. Period ends come from the whole calendar before the range cut, so
    a period whose last open day lies after ``end`` is left out."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    weeks = cal_ops.week_ends(calendar, exchange).select(F.lit("weekly").alias("dataset"), F.col("week_end").alias("trade_date"))
    months = cal_ops.month_ends(calendar, exchange).select(F.lit("monthly").alias("dataset"), F.col("month_end").alias("trade_date"))
    expected = weeks.unionByName(months).where(F.col("trade_date").between(lo, hi))
    done = done_days(log, ("weekly", "monthly"), zero_ok=())
    return expected.join(done, ["dataset", "trade_date"], "left_anti")


def weekday_span(spark: SparkSession, end: str, weekdays: int = 120) -> DataFrame:
    """The last ``weekdays`` Monday-to-Friday days up to ``end``: ``(trade_date)``."""
    end_d = dt.date.fromisoformat(end)
    start_d = end_d - dt.timedelta(days=weekdays * 7 // 5 + 7)
    days = spark.createDataFrame([(start_d, end_d)], "s date, e date").select(F.explode(F.sequence("s", "e")).alias("trade_date"))
    days = days.where(F.dayofweek("trade_date").between(2, 6))
    return days.orderBy(F.col("trade_date").desc()).limit(weekdays)


def missing_weekdays(log: DataFrame, spark: SparkSession, end: str, dataset: str = "fx_daily", weekdays: int = 120) -> DataFrame:
    """Weekdays of the last ``weekdays`` up to ``end`` the FX dataset has not completed
    with rows (FX trades Monday to Friday, not on an exchange calendar)."""
    expected = weekday_span(spark, end, weekdays).select(F.lit(dataset).alias("dataset"), "trade_date")
    return expected.join(done_days(log, (dataset,), zero_ok=()), ["dataset", "trade_date"], "left_anti")


def year_windows(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One window per calendar year touching ``[start, end]``, clipped to it:
    ``(year, window_start, window_end)``."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if s > e:
        raise ValueError(f"start {start} is after end {end}")
    years = spark.range(s.year, e.year + 1).select(F.col("id").cast("int").alias("year"))
    return years.select(
        "year",
        F.greatest(F.make_date("year", F.lit(1), F.lit(1)), F.lit(start).cast("date")).alias("window_start"),
        F.least(F.make_date("year", F.lit(12), F.lit(31)), F.lit(end).cast("date")).alias("window_end"),
    )


def missing_year_windows(log: DataFrame, spark: SparkSession, start: str, end: str, dataset: str = "new_share") -> DataFrame:
    """Year windows whose latest attempt is missing or not completed (completed years are
    done whatever their row count)."""
    latest = latest_attempts(log.where(F.col("dataset") == dataset))
    done = latest.where(F.col("status") == "completed").select(F.col("partition_key").alias("_k"))
    windows = year_windows(spark, start, end)
    return windows.join(done, windows["year"].cast("string") == done["_k"], "left_anti")


def quarter_ends(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Quarter ends (31 Mar, 30 Jun, 30 Sep, 31 Dec) within ``[start, end]``: ``(end_date)``."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    first = dt.date(s.year, 1, 1)
    frame = spark.createDataFrame([(first, e)], "s date, e date")
    months = frame.select(F.explode(F.sequence("s", "e", F.expr("INTERVAL 3 MONTHS"))).alias("m"))
    ends = months.select(F.last_day(F.add_months("m", 2)).alias("end_date"))
    return ends.where(F.col("end_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def missing_quarters(
    log: DataFrame, spark: SparkSession, start: str, end: str, datasets: Sequence[str] = STATEMENT_DATASETS, min_rows: int = 1
) -> DataFrame:
    """Quarter ends each statement dataset still has to fetch: the latest attempt is not
    completed with at least ``min_rows`` rows (empty or thin quarters count as missing)."""
    latest = latest_attempts(log.where(F.col("dataset").isin(*datasets)), F.trim("partition_key"))
    done = latest.where((F.col("status") == "completed") & (F.col("row_count") >= min_rows)).select("dataset", "key")
    expected = _with_datasets(quarter_ends(spark, start, end), datasets).withColumn("key", date_text("end_date"))
    return expected.join(done, ["dataset", "key"], "left_anti").select("dataset", "end_date")


def missing_tail(
    log: DataFrame,
    calendar: DataFrame,
    as_of: str | dt.datetime,
    end: str,
    datasets: Sequence[str] = TRADE_DATE_DATASETS,
    stuck_after_seconds: int = 300,
    exchange: str = "SSE",
) -> DataFrame:
    """The daily update plan: open days after each dataset's last done day, up to ``end``.

    Earlier holes are not listed. A running attempt older than ``stuck_after_seconds`` at
    ``as_of`` counts as failed. A dataset with no done day lists only the latest open day.
    """
    stuck = (F.col("status") == "running") & (
        F.col("updated_at") < _ts(as_of) - F.make_dt_interval(secs=F.lit(stuck_after_seconds))
    )
    status = F.when(stuck, F.lit("failed")).otherwise(F.col("status"))
    last_done = done_days(log, datasets, status=status).groupBy("dataset").agg(F.max("trade_date").alias("last_done"))
    days = cal_ops.open_days(calendar, exchange).where(F.col("cal_date") <= F.lit(end).cast("date"))
    expected = _with_datasets(days.select(F.col("cal_date").alias("trade_date")), datasets)
    per_dataset = Window.partitionBy("dataset")
    planned = (
        expected.join(F.broadcast(last_done), "dataset", "left")
        .withColumn("latest_open", F.max("trade_date").over(per_dataset))
        .where(
            F.when(F.col("last_done").isNull(), F.col("trade_date") == F.col("latest_open")).otherwise(
                F.col("trade_date") > F.col("last_done")
            )
        )
    )
    return planned.select("dataset", "trade_date")


def stale_undated_codes(
    codes: DataFrame,
    log: DataFrame,
    as_of: str | dt.datetime,
    refresh_days: int = 365,
    datasets: Sequence[str] = ("dividend", "fina_audit"),
) -> DataFrame:
    """Per-code datasets without a date column: codes never completed (``never``) or last
    completed more than ``refresh_days`` before ``as_of`` (``stale``). Log keys written
    with ``_`` for ``.`` name the same code; keys outside ``codes`` are ignored."""
    completed = log.where(F.col("dataset").isin(*datasets) & (F.col("status") == "completed"))
    last = completed.groupBy("dataset", F.translate("partition_key", "_", ".").alias("ts_code")).agg(
        F.max("updated_at").alias("last_loaded")
    )
    expected = _with_datasets(codes.select("ts_code").distinct(), datasets)
    joined = expected.join(last, ["dataset", "ts_code"], "left")
    cutoff = _ts(as_of) - F.make_dt_interval(days=F.lit(refresh_days))
    reason = F.when(F.col("last_loaded").isNull(), F.lit("never")).when(F.col("last_loaded") < cutoff, F.lit("stale"))
    return joined.select("dataset", "ts_code", reason.alias("reason"), "last_loaded").where(F.col("reason").isNotNull())
