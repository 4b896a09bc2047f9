"""Calendar jobs: the typed calendar snapshot and the lookups built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators import calendars as cal_ops
from marketspark.session import resolve_lake
from marketspark.sources.lake import Lake
from marketspark.sources.vendor import read_vendor

EXCHANGES = ("SSE", "SZSE", "BSE", "US")

#: Default ranges of the trading-days report: (range_id, exchange, start, end).
DEFAULT_RANGES = (
    (1, "SSE", "2024-01-01", "2024-02-29"),
    (2, "SZSE", "2020-01-01", "2020-12-31"),
    (3, "US", "2023-12-15", "2024-01-15"),
    (4, "BSE", "2021-01-01", "2021-12-31"),
)

#: The typed calendar of all exchanges in DuckDB SQL (a CTE named ``cal``).
CALENDAR_CTE_SQL = """
cal AS (
  SELECT exchange, strptime(cal_date, '%Y%m%d')::DATE AS cal_date,
         max(coalesce(try_cast(trim(is_open) AS INTEGER), 0)) AS is_open,
         max(try_strptime(pretrade_date, '%Y%m%d')::DATE) AS pretrade_date
  FROM trade_cal GROUP BY 1, 2
  UNION ALL
  SELECT 'US', strptime(cal_date, '%Y%m%d')::DATE,
         max(coalesce(try_cast(is_open AS INTEGER), 0)), max(try_strptime(pretrade_date, '%Y%m%d')::DATE)
  FROM us_tradecal GROUP BY 1, 2
)"""

#: One typed row per exchange and listed day.
CALENDAR_SNAPSHOT_SQL = "WITH" + CALENDAR_CTE_SQL + " SELECT exchange, cal_date, is_open, pretrade_date FROM cal"

#: Open days inside the four default ranges.
TRADING_DAYS_SQL = "WITH" + CALENDAR_CTE_SQL + """,
ranges(range_id, exchange, s, e) AS (VALUES
  (1, 'SSE', DATE '2024-01-01', DATE '2024-02-29'), (2, 'SZSE', DATE '2020-01-01', DATE '2020-12-31'),
  (3, 'US', DATE '2023-12-15', DATE '2024-01-15'), (4, 'BSE', DATE '2021-01-01', DATE '2021-12-31'))
SELECT r.range_id::INTEGER AS range_id, r.exchange, c.cal_date
FROM ranges r JOIN cal c ON c.exchange = r.exchange AND c.cal_date BETWEEN r.s AND r.e
WHERE c.is_open = 1"""

_BAR_PAIRS_SQL = """
pairs AS (
  SELECT DISTINCT CASE WHEN ts_code LIKE '%.SH' THEN 'SSE' WHEN ts_code LIKE '%.SZ' THEN 'SZSE'
                       WHEN ts_code LIKE '%.BJ' THEN 'BSE' END AS exchange,
         try_strptime(trade_date, '%Y%m%d')::DATE AS trade_date
  FROM daily
  {us}
)"""

#: Whether each bar's (exchange, date) is an open day.
FLAG_TRADING_DAY_SQL = "WITH" + CALENDAR_CTE_SQL + "," + _BAR_PAIRS_SQL.format(
    us="UNION SELECT 'US', try_strptime(trade_date, '%Y%m%d')::DATE FROM us_daily"
) + """
SELECT p.exchange, p.trade_date, coalesce(c.is_open = 1, false) AS is_trading_day
FROM pairs p LEFT JOIN cal c ON c.exchange = p.exchange AND c.cal_date = p.trade_date
WHERE p.exchange IS NOT NULL AND p.trade_date IS NOT NULL"""

#: The stored previous open day of each A-share bar's (exchange, date).
PREV_TRADING_DAY_SQL = "WITH" + CALENDAR_CTE_SQL + "," + _BAR_PAIRS_SQL.format(us="") + """
SELECT p.exchange, p.trade_date, c.pretrade_date
FROM pairs p LEFT JOIN cal c ON c.exchange = p.exchange AND c.cal_date = p.trade_date
WHERE p.exchange IS NOT NULL AND p.trade_date IS NOT NULL"""

_GRID_SQL = """
grid AS (
  SELECT exchange, unnest(generate_series(DATE '2019-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS d
  FROM (VALUES ('SSE'), ('SZSE'), ('BSE'), ('US')) e(exchange)
)"""

#: First open day strictly after every day of 2019-2024, per exchange.
NEXT_TRADING_DAY_SQL = "WITH" + CALENDAR_CTE_SQL + "," + _GRID_SQL + """
SELECT g.exchange, g.d,
       (SELECT min(c.cal_date) FROM cal c WHERE c.exchange = g.exchange AND c.cal_date > g.d AND c.is_open = 1) AS next_open
FROM grid g"""

#: Last open day within 90 days on or before every day of 2019-2024, else the day itself.
EFFECTIVE_TRADING_DAY_SQL = "WITH" + CALENDAR_CTE_SQL + "," + _GRID_SQL + """
SELECT g.exchange, g.d,
       coalesce((SELECT max(c.cal_date) FROM cal c
                 WHERE c.exchange = g.exchange AND c.is_open = 1 AND c.cal_date <= g.d
                   AND c.cal_date >= (g.d - INTERVAL 90 DAY)::DATE), g.d) AS effective
FROM grid g"""

#: Last open SSE day of each Monday-start week.
WEEK_ENDS_SQL = "WITH" + CALENDAR_CTE_SQL + """
SELECT date_trunc('week', cal_date)::DATE AS week_start, max(cal_date) AS week_end
FROM cal WHERE exchange = 'SSE' AND is_open = 1 GROUP BY 1"""

#: Last open SSE day of each month.
MONTH_ENDS_SQL = "WITH" + CALENDAR_CTE_SQL + """
SELECT date_trunc('month', cal_date)::DATE AS month, max(cal_date) AS month_end
FROM cal WHERE exchange = 'SSE' AND is_open = 1 GROUP BY 1"""


def load_calendar(spark: SparkSession, source_root: str) -> DataFrame:
    """The typed calendar of the exchange and US calendars under ``source_root``."""
    return cal_ops.normalize_calendars(read_vendor(spark, source_root, "trade_cal"), read_vendor(spark, source_root, "us_tradecal"))


def refresh_calendars(spark: SparkSession, source_root: str, lake_root: str | None = None) -> DataFrame:
    """Publish the typed calendar as the ``calendar`` snapshot, replacing the previous one
    whole (an empty input keeps the previous snapshot)."""
    lake = Lake(spark, resolve_lake(spark, lake_root, "calendars"))
    lake.write_snapshot(load_calendar(spark, source_root), "calendar")
    return lake.read_snapshot("calendar").select("exchange", "cal_date", "is_open", "pretrade_date")


def trading_days(spark: SparkSession, source_root: str, ranges=DEFAULT_RANGES) -> DataFrame:
    """Open days inside inclusive ranges ``(range_id, exchange, start, end)``; ``US``
    means the US calendar."""
    rows = [(rid, ex, dt.date.fromisoformat(s), dt.date.fromisoformat(e)) for rid, ex, s, e in ranges]
    rdf = spark.createDataFrame(rows, "range_id int, exchange string, start date, end date")
    return cal_ops.trading_days(rdf, load_calendar(spark, source_root))


def flag_trading_day(spark: SparkSession, source_root: str) -> DataFrame:
    """For each distinct (exchange, date) of A-share and US bars, whether it is open."""
    pairs = cal_ops.bar_exchange_days(read_vendor(spark, source_root, "daily"), read_vendor(spark, source_root, "us_daily"))
    return cal_ops.flag_trading_day(pairs, load_calendar(spark, source_root))


def prev_trading_day(spark: SparkSession, source_root: str) -> DataFrame:
    """For each distinct (exchange, date) of A-share bars, the stored previous open day."""
    pairs = cal_ops.bar_exchange_days(read_vendor(spark, source_root, "daily"))
    return cal_ops.prev_trading_day(pairs, load_calendar(spark, source_root))


def next_trading_day(spark: SparkSession, source_root: str, start: str = "2019-01-01", end: str = "2024-12-31") -> DataFrame:
    """First open day strictly after every day of ``[start, end]``, for each calendar."""
    grid = cal_ops.date_grid(spark, start, end, EXCHANGES)
    return cal_ops.next_trading_day(grid, load_calendar(spark, source_root))


def effective_trading_day(
    spark: SparkSession, source_root: str, start: str = "2019-01-01", end: str = "2024-12-31", horizon_days: int = 90
) -> DataFrame:
    """Last open day on or before every day of ``[start, end]`` within ``horizon_days``,
    else the day itself, for each calendar."""
    grid = cal_ops.date_grid(spark, start, end, EXCHANGES)
    return cal_ops.effective_trading_day(grid, load_calendar(spark, source_root), horizon_days)


def week_ends(spark: SparkSession, source_root: str) -> DataFrame:
    """Last open day of each ISO week of the SSE calendar."""
    return cal_ops.week_ends(load_calendar(spark, source_root), "SSE")


def month_ends(spark: SparkSession, source_root: str) -> DataFrame:
    """Last open day of each month of the SSE calendar."""
    return cal_ops.month_ends(load_calendar(spark, source_root), "SSE")
