"""Trading calendars.

A calendar is one row per exchange and listed day: ``(exchange, cal_date, is_open,
pretrade_date)``. Its size is fixed by the number of calendar days per exchange and does
not grow with the bar history, so it is the one input this module broadcasts.

As-of lookups (next open day, last open day within a horizon) are answered from a *dense
day map*: every day of each exchange's calendar span, with its answer precomputed by a
window over that exchange's days. Any number of query dates then equi-joins to the map,
so lookups never pair a date with more than one calendar row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.functions.calendar import open_flag
from marketspark.functions.dates import parse_yyyymmdd
from marketspark.functions.venue import exchange_of_code

US = "US"


def normalize_calendars(trade_cal: DataFrame, us_tradecal: DataFrame | None = None) -> DataFrame:
    """One typed calendar: ``is_open`` an integer that is never NULL (NULL, empty or
    non-numeric means closed), dates parsed, the stored ``pretrade_date`` kept as is.
    The US calendar joins as exchange ``US``. One row per exchange and day; no calendar
    borrows days from another."""
    parts = [
        trade_cal.select(
            "exchange",
            parse_yyyymmdd("cal_date").alias("cal_date"),
            open_flag("is_open").alias("is_open"),
            parse_yyyymmdd("pretrade_date").alias("pretrade_date"),
        )
    ]
    if us_tradecal is not None:
        parts.append(
            us_tradecal.select(
                F.lit(US).alias("exchange"),
                parse_yyyymmdd("cal_date").alias("cal_date"),
                open_flag("is_open").alias("is_open"),
                parse_yyyymmdd("pretrade_date").alias("pretrade_date"),
            )
        )
    cal = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return (
        cal.where(F.col("cal_date").isNotNull() & F.col("exchange").isNotNull())
        .groupBy("exchange", "cal_date")
        .agg(F.max("is_open").alias("is_open"), F.max("pretrade_date").alias("pretrade_date"))
    )


def open_days(calendar: DataFrame, exchange: str | None = None) -> DataFrame:
    """``(exchange, cal_date)`` of open days, optionally of one exchange."""
    days = calendar.where(F.col("is_open") == 1)
    if exchange is not None:
        days = days.where(F.col("exchange") == exchange)
    return days.select("exchange", "cal_date")


def date_grid(spark: SparkSession, start: str, end: str, exchanges: Sequence[str]) -> DataFrame:
    """Every calendar day of ``[start, end]`` (ISO dates) for each exchange: ``(exchange, d)``."""
    ex = spark.createDataFrame([(e,) for e in exchanges], "exchange string")
    return ex.select(
        "exchange",
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("d"),
    )


def trading_days(ranges: DataFrame, calendar: DataFrame) -> DataFrame:
    """Open days inside each range ``(range_id, exchange, start, end)``, ends included.

    Each range is expanded to its own days and equi-joined to the calendar, so work is
    proportional to the range lengths. Days a calendar does not list are not returned."""
    days = ranges.select(
        "range_id", "exchange", F.explode(F.sequence(F.col("start"), F.col("end"))).alias("cal_date")
    )
    opened = F.broadcast(open_days(calendar))
    return days.join(opened, ["exchange", "cal_date"]).select("range_id", "exchange", "cal_date")


def bar_exchange_days(daily: DataFrame | None = None, us_daily: DataFrame | None = None) -> DataFrame:
    """Distinct ``(exchange, trade_date)`` pairs of bars: A-share codes by suffix, US bars
    on the US calendar. Dates are parsed from ``YYYYMMDD``; unparsable ones are left out."""
    parts = []
    if daily is not None:
        parts.append(daily.select(exchange_of_code("ts_code").alias("exchange"), parse_yyyymmdd("trade_date").alias("trade_date")))
    if us_daily is not None:
        parts.append(us_daily.select(F.lit(US).alias("exchange"), parse_yyyymmdd("trade_date").alias("trade_date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("exchange").isNotNull() & F.col("trade_date").isNotNull()).distinct()


def flag_trading_day(pairs: DataFrame, calendar: DataFrame) -> DataFrame:
    """``is_trading_day`` for each ``(exchange, trade_date)``: listed and open; an unlisted
    date is not open."""
    cal = F.broadcast(calendar.select("exchange", F.col("cal_date").alias("trade_date"), "is_open"))
    return pairs.join(cal, ["exchange", "trade_date"], "left").select(
        "exchange", "trade_date", F.coalesce(F.col("is_open") == 1, F.lit(False)).alias("is_trading_day")
    )


def prev_trading_day(pairs: DataFrame, calendar: DataFrame) -> DataFrame:
    """The calendar's stored ``pretrade_date`` for each ``(exchange, trade_date)``; never
    recomputed, NULL when the date is not listed."""
    cal = F.broadcast(calendar.select("exchange", F.col("cal_date").alias("trade_date"), "pretrade_date"))
    return pairs.join(cal, ["exchange", "trade_date"], "left").select("exchange", "trade_date", "pretrade_date")


def _dense_days(calendar: DataFrame, extend_days: int = 0) -> DataFrame:
    """Every day from each exchange's first listed day to its last (plus ``extend_days``),
    with ``is_open`` (0 for days the calendar lacks)."""
    span = calendar.groupBy("exchange").agg(F.min("cal_date").alias("lo"), F.max("cal_date").alias("hi"))
    grid = span.select(
        "exchange", F.explode(F.sequence("lo", F.date_add("hi", extend_days))).alias("cal_date")
    )
    flags = calendar.select("exchange", "cal_date", "is_open")
    return grid.join(flags, ["exchange", "cal_date"], "left").select(
        "exchange", "cal_date", F.coalesce("is_open", F.lit(0)).alias("is_open")
    )


def next_open_map(calendar: DataFrame) -> DataFrame:
    """``(exchange, cal_date, next_open, first_open, lo, hi)``: for each day of the span,
    the first open day strictly after it."""
    dense = _dense_days(calendar)
    # Latest day first, so that the minimum over later days is a running one.
    later = Window.partitionBy("exchange").orderBy(F.desc("cal_date")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("exchange")
    open_day = F.when(F.col("is_open") == 1, F.col("cal_date"))
    return dense.select(
        "exchange",
        "cal_date",
        F.min(open_day).over(later).alias("next_open"),
        F.min(open_day).over(whole).alias("first_open"),
        F.min("cal_date").over(whole).alias("lo"),
        F.max("cal_date").over(whole).alias("hi"),
    )


def next_trading_day(dates: DataFrame, calendar: DataFrame) -> DataFrame:
    """First open day strictly after each ``(exchange, d)``; ``d`` need not be listed.
    Dates before the calendar get its first open day; NULL when no open day follows."""
    m = next_open_map(calendar)
    bounds = F.broadcast(m.select("exchange", "first_open", "lo", "hi").distinct())
    lookup = F.broadcast(m.select("exchange", F.col("cal_date").alias("d"), "next_open"))
    out = dates.join(bounds, "exchange", "left").join(lookup, ["exchange", "d"], "left")
    return out.select(
        "exchange",
        "d",
        F.when(F.col("d") < F.col("lo"), F.col("first_open")).otherwise(F.col("next_open")).alias("next_open"),
    )


def effective_day_map(calendar: DataFrame, horizon_days: int = 90) -> DataFrame:
    """``(exchange, cal_date, last_open)``: for each day from the calendar's first day to
    ``horizon_days`` after its last, the latest open day on or before it."""
    dense = _dense_days(calendar, extend_days=horizon_days)
    upto = Window.partitionBy("exchange").orderBy("cal_date").rowsBetween(Window.unboundedPreceding, 0)
    return dense.select(
        "exchange", "cal_date", F.max(F.when(F.col("is_open") == 1, F.col("cal_date"))).over(upto).alias("last_open")
    )


def effective_trading_day(dates: DataFrame, calendar: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Last open day on or before each ``(exchange, d)`` and at most ``horizon_days``
    before it; otherwise ``d`` itself."""
    lookup = F.broadcast(
        effective_day_map(calendar, horizon_days).select("exchange", F.col("cal_date").alias("d"), "last_open")
    )
    out = dates.join(lookup, ["exchange", "d"], "left")
    within = F.col("last_open").isNotNull() & (F.datediff("d", "last_open") <= horizon_days)
    return out.select("exchange", "d", F.when(within, F.col("last_open")).otherwise(F.col("d")).alias("effective"))


def week_ends(calendar: DataFrame, exchange: str = "SSE") -> DataFrame:
    """Last open day of each Monday-start (ISO) week: ``(week_start, week_end)``."""
    days = open_days(calendar, exchange)
    return days.groupBy(F.date_trunc("week", "cal_date").cast("date").alias("week_start")).agg(
        F.max("cal_date").alias("week_end")
    )


def month_ends(calendar: DataFrame, exchange: str = "SSE") -> DataFrame:
    """Last open day of each calendar month: ``(month, month_end)``."""
    days = open_days(calendar, exchange)
    return days.groupBy(F.trunc("cal_date", "month").alias("month")).agg(F.max("cal_date").alias("month_end"))
