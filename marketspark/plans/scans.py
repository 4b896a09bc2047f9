"""Reads over stored data: panels by code and date, report periods, one code's history,
year windows, the generic dataset query, SQL over registered views, watermarks, storage
footprint, date normalisation and the lake quality report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.functions.dates import normalize_date_text, parse_optional_yyyymmdd, parse_yyyymmdd
from marketspark.functions.numeric import nan_to_null_all
from marketspark.operators import bars as bar_ops
from marketspark.operators import query as q
from marketspark.operators.adjust import adjusted_prices
from marketspark.plans.adjusted import ADJUSTED_VIEW, clean_bars_and_factors
from marketspark.session import resolve_lake
from marketspark.sources.files import file_sizes, key_ranges
from marketspark.sources.lake import Lake, code_bucket, cut_lineage, union_all
from marketspark.sources.vendor import read_vendor, table_path

VENDOR_TABLES = (
    "daily", "adj_factor", "income", "stock_basic", "us_basic", "us_daily", "trade_cal", "us_tradecal", "ingestion_state",
    "moneyflow", "suspend_d", "new_share", "namechange", "disclosure_date", "index_basic", "macro",
)

_DAILY_COLS = "ts_code, strptime(trade_date, '%Y%m%d')::DATE AS trade_date, " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    for c in ("open", "high", "low", "close", "pre_close", "change", "pct_chg", "vol", "amount")
) + ", fetched_at"

#: Stored bars of 900100.SH and every .BJ code during 2023, every delivery kept.
SCAN_TRADE_DATES_SQL = f"""
SELECT {_DAILY_COLS} FROM daily
WHERE (ts_code = '900100.SH' OR ts_code LIKE '%.BJ')
  AND try_strptime(trade_date, '%Y%m%d')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'"""

#: Every income row with a report period in 2022-2023, repeats kept.
SCAN_REPORT_PERIODS_SQL = """
SELECT ts_code, try_strptime(nullif(trim(ann_date), ''), '%Y%m%d')::DATE AS ann_date,
       try_strptime(nullif(trim(f_ann_date), ''), '%Y%m%d')::DATE AS f_ann_date,
       try_strptime(nullif(trim(end_date), ''), '%Y%m%d')::DATE AS end_date,
       report_type, comp_type, update_flag,
       CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
       CASE WHEN isnan(operate_profit) THEN NULL ELSE operate_profit END AS operate_profit,
       CASE WHEN isnan(total_profit) THEN NULL ELSE total_profit END AS total_profit,
       CASE WHEN isnan(n_income) THEN NULL ELSE n_income END AS n_income,
       CASE WHEN isnan(n_income_attr_p) THEN NULL ELSE n_income_attr_p END AS n_income_attr_p,
       CASE WHEN isnan(basic_eps) THEN NULL ELSE basic_eps END AS basic_eps
FROM income
WHERE try_strptime(nullif(trim(end_date), ''), '%Y%m%d')::DATE BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'"""

#: 900100.SH closes of 2024Q1, newest day first, then close; 100 rows.
QUERY_DATASET_SQL = """
SELECT ts_code, strptime(trade_date, '%Y%m%d')::DATE AS trade_date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
FROM daily
WHERE ts_code = '900100.SH' AND try_strptime(trade_date, '%Y%m%d')::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
ORDER BY trade_date DESC, close ASC LIMIT 100"""

#: The 30 latest distinct trade dates and the earliest of them.
LAST_N_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT try_strptime(trade_date, '%Y%m%d')::DATE AS trade_date FROM daily
           WHERE try_strptime(trade_date, '%Y%m%d') IS NOT NULL ORDER BY 1 DESC LIMIT 30)
SELECT trade_date, min(trade_date) OVER () AS earliest FROM d"""

#: Latest valid trade date and number of distinct valid dates per code.
LATEST_DATE_PER_CODE_SQL = """
SELECT ts_code, max(try_strptime(trade_date, '%Y%m%d')::DATE) AS latest_date,
       count(DISTINCT try_strptime(trade_date, '%Y%m%d')::DATE) AS n_days
FROM daily GROUP BY ts_code"""

#: Master dates and four probes, parsed in the accepted shapes or rejected.
NORMALIZE_DATES_SQL = """
WITH r AS (
  SELECT list_date AS raw FROM stock_basic UNION SELECT delist_date FROM stock_basic
  UNION SELECT list_date FROM us_basic UNION SELECT delist_date FROM us_basic
  UNION SELECT unnest(['2024-02-29', '2024/03/01', '20230229', '2026.02.07'])),
p AS (
  SELECT raw, CASE WHEN regexp_full_match(raw, '[0-9]{8}') THEN try_strptime(raw, '%Y%m%d')
                   WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(raw, '%Y-%m-%d')
                   WHEN regexp_full_match(raw, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(raw, '%Y/%m/%d')
              END::DATE AS parsed
  FROM r WHERE raw IS NOT NULL)
SELECT raw, parsed, CASE WHEN raw = '' THEN false ELSE parsed IS NULL END AS rejected FROM p"""

#: Repeated keys, the thin latest session and the latest full report period.
VALIDATE_LAKE_SQL = """
WITH dk AS (
  SELECT 'daily' AS dataset, 'error' AS bad, count(*) AS n FROM (SELECT 1 FROM daily GROUP BY ts_code, trade_date HAVING count(*) > 1)
  UNION ALL
  SELECT 'adj_factor', 'error', count(*) FROM (SELECT 1 FROM adj_factor GROUP BY ts_code, trade_date HAVING count(*) > 1)
  UNION ALL
  SELECT 'income', 'warning', count(*) FROM (SELECT 1 FROM income GROUP BY ts_code, end_date HAVING count(*) > 1)),
latest AS (SELECT max(trade_date) AS k FROM daily),
thin AS (SELECT l.k, count(DISTINCT d.ts_code) AS n FROM latest l JOIN daily d ON d.trade_date = l.k GROUP BY l.k),
per AS (SELECT end_date, count(DISTINCT ts_code) AS n FROM income GROUP BY end_date ORDER BY end_date DESC LIMIT 16),
full_p AS (SELECT max(end_date) AS k FROM per WHERE n >= 1000)
SELECT 'duplicate_keys' AS "check", dataset, CASE WHEN n = 0 THEN 'ok' ELSE bad END AS severity, n::BIGINT AS n_found,
       NULL::VARCHAR AS at_key FROM dk
UNION ALL
SELECT 'thin_latest_session', 'daily', CASE WHEN n < 1000 THEN 'error' ELSE 'ok' END, n::BIGINT, k FROM thin
UNION ALL
SELECT 'latest_full_period', 'income',
       CASE WHEN f.k IS NULL THEN 'error' WHEN f.k = (SELECT max(end_date) FROM income) THEN 'ok' ELSE 'warning' END,
       coalesce((SELECT n FROM per WHERE end_date = f.k), 0)::BIGINT, f.k
FROM full_p f"""


# --------------------------------------------------------------------------- scans
def scan_trade_dates(
    spark: SparkSession,
    source_root: str,
    codes: Sequence[str] = ("900100.SH",),
    code_suffix: str | None = ".BJ",
    start: str = "2023-01-01",
    end: str = "2023-12-31",
) -> DataFrame:
    """Stored bars of ``codes`` (and every code ending in ``code_suffix``) with a trade
    date in ``[start, end]``, as stored: every delivery kept, NaN as NULL. The range is
    also applied to the raw ``YYYYMMDD`` text so it reaches the Parquet scan."""
    daily = read_vendor(spark, source_root, "daily").where(q.raw_date_text_range("trade_date", start, end))
    wanted = F.col("ts_code").isin(list(codes))
    if code_suffix:
        wanted = wanted | F.col("ts_code").endswith(code_suffix)
    rows = daily.where(wanted).withColumn("trade_date", parse_yyyymmdd("trade_date"))
    rows = rows.where(q.date_range_condition("trade_date", start, end))
    return nan_to_null_all(rows.select(*bar_ops.DAILY_COLUMNS))


def scan_report_periods(spark: SparkSession, source_root: str, start: str = "2022-01-01", end: str = "2023-12-31") -> DataFrame:
    """Every income row (versions and repeats kept) whose report period lies in
    ``[start, end]``; dates typed, NaN as NULL. The range reaches the Parquet scan as text."""
    income = read_vendor(spark, source_root, "income").where(q.raw_date_text_range("end_date", start, end))
    typed = income.select(
        "ts_code",
        *[parse_optional_yyyymmdd(c).alias(c) for c in ("ann_date", "f_ann_date", "end_date")],
        *[c for c in bar_ops.INCOME_COLUMNS if c not in ("ts_code", "ann_date", "f_ann_date", "end_date")],
    ).select(*bar_ops.INCOME_COLUMNS)
    return nan_to_null_all(typed.where(q.date_range_condition("end_date", start, end)))


def read_code_history(lake: Lake, dataset: str, code: str, time_col: str = "trade_date") -> DataFrame:
    """One code's rows of a code-bucketed dataset, ordered by its time column. The bucket
    predicate is a constant, so only that bucket's folder is listed and read."""
    df = lake.read(dataset).where((F.col("code_bucket") == code_bucket(F.lit(code))) & (F.col("ts_code") == code))
    return df.drop("code_bucket").orderBy(time_col)


def scan_code_history(spark: SparkSession, source_root: str, code: str = "900100.SH", lake_root: str | None = None) -> DataFrame:
    """One code's adjustment-factor history from the per-code (bucketed) layout; the layout
    is built from the landed factors when the lake has none."""
    lake = Lake(spark, resolve_lake(spark, lake_root, "by-code"))
    if not lake.exists("adj_factor_by_code"):
        factors, _ = bar_ops.clean_adj_factor(read_vendor(spark, source_root, "adj_factor"))
        lake.write_by_code_bucket(factors, "adj_factor_by_code")
    return read_code_history(lake, "adj_factor_by_code", code)


#: The time column of each vendor table that has one.
TIME_COLUMNS = {
    "daily": "trade_date", "adj_factor": "trade_date", "us_daily": "trade_date", "moneyflow": "trade_date",
    "suspend_d": "trade_date", "income": "end_date", "disclosure_date": "end_date", "trade_cal": "cal_date",
    "us_tradecal": "cal_date", "new_share": "ipo_date", "namechange": "start_date", "stock_basic": "list_date",
    "us_basic": "list_date", "index_basic": "list_date",
}


def read_dataset(
    spark: SparkSession,
    source_root: str,
    dataset: str,
    where: Mapping[str, Any] | None = None,
    start: str | None = None,
    end: str | None = None,
    columns: Sequence[str] | None = None,
    order_by: Sequence[tuple[str, bool]] = (),
    limit: int | None = None,
) -> DataFrame:
    """Generic read of any vendor table: equality filter, inclusive range on the table's own
    time column, order, limit, then projection; stored rows count as they are. A range on a
    table without a time column is an error."""
    raw = read_vendor(spark, source_root, dataset)
    date_col = TIME_COLUMNS.get(dataset)
    if date_col is None and (start or end):
        raise ValueError(f"{dataset} has no time column to range on")
    if date_col is not None:
        if start or end:
            raw = raw.where(q.raw_date_text_range(date_col, start, end))
        raw = raw.withColumn(date_col, parse_optional_yyyymmdd(date_col))
    return q.query_dataset(nan_to_null_all(raw), where, date_col if start or end else None, start, end, columns, order_by, limit)


def query_dataset(spark: SparkSession, source_root: str) -> DataFrame:
    """The generic read shown on one security's closes of a quarter, newest first."""
    return read_dataset(
        spark, source_root, "daily", {"ts_code": "900100.SH"}, "2024-01-01", "2024-03-31",
        ("ts_code", "trade_date", "close"), (("trade_date", True), ("close", False)), 100,
    )


def register_views(spark: SparkSession, source_root: str) -> list[str]:
    """Register every vendor table under its name and the adjusted-daily view; returns the
    view names."""
    for t in VENDOR_TABLES:
        read_vendor(spark, source_root, t).createOrReplaceTempView(t)
    bars, factors = clean_bars_and_factors(spark, source_root)
    adjusted_prices(bars, factors).createOrReplaceTempView(ADJUSTED_VIEW)
    return [*VENDOR_TABLES, ADJUSTED_VIEW]


def sql_over_views(
    spark: SparkSession,
    source_root: str,
    sql: str = (
        "SELECT ts_code, trade_date, close, qfq_close, hfq_close FROM v_daily_adj "
        "WHERE ts_code = :code AND trade_date BETWEEN :start AND :end"
    ),
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ad-hoc SQL over the registered views with bound parameters (never spliced into
    the text)."""
    register_views(spark, source_root)
    args = {"code": "900100.SH", "start": dt.date(2024, 1, 1), "end": dt.date(2024, 3, 31)} if args is None else args
    return spark.sql(sql, args=dict(args))


# --------------------------------------------------------------------------- watermarks
def last_n_sessions(spark: SparkSession, source_root: str, n: int = 30) -> DataFrame:
    """The ``n`` latest distinct valid trade dates of stored bars, each with the earliest
    of them (a top-k over distinct dates)."""
    days = read_vendor(spark, source_root, "daily").select(parse_yyyymmdd("trade_date").alias("trade_date"))
    top = days.where(F.col("trade_date").isNotNull()).distinct().orderBy(F.col("trade_date").desc()).limit(n)
    return top.select("trade_date", F.min("trade_date").over(Window.partitionBy()).alias("earliest"))


def latest_date_per_code(spark: SparkSession, source_root: str) -> DataFrame:
    """Per stored code, its latest valid trade date and number of distinct valid dates."""
    days = read_vendor(spark, source_root, "daily").select("ts_code", parse_yyyymmdd("trade_date").alias("d")).distinct()
    return days.groupBy("ts_code").agg(F.max("d").alias("latest_date"), F.count("d").alias("n_days"))


def earliest_listing(spark: SparkSession, source_root: str, default: str = "2004-01-01", table: str = "us_basic") -> DataFrame:
    """The earliest valid listing date of the master ``table``, else ``default``: the start
    date for loading bars of a whole master."""
    master = read_vendor(spark, source_root, table)
    first = master.agg(F.min(parse_optional_yyyymmdd("list_date")).alias("_d"))
    return first.select(F.coalesce("_d", F.lit(default).cast("date")).alias("start_date"))


# --------------------------------------------------------------------------- storage
#: Masters, of which the distinct codes are counted; other tables have a range of keys.
MASTERS = ("stock_basic", "us_basic", "index_basic")
_RANGED = {**{t: c for t, c in TIME_COLUMNS.items() if t not in MASTERS}, "macro": "period"}


def lake_footprint(spark: SparkSession, source_root: str) -> DataFrame:
    """Per stored dataset: files (those without rows too), bytes, and the range of its time
    column or, for masters, the number of codes.

    Files and bytes come from the listing, ranges from the statistics in the Parquet footers,
    read in one job for all datasets. A column is only read for a table written without
    statistics, and for the codes of masters."""
    listed = union_all(
        file_sizes(spark, table_path(source_root, name)).select(F.lit(name).alias("dataset"), F.lit(_RANGED.get(name, "")).alias("key"), "path", "size")
        for name in VENDOR_TABLES
    )
    stored = cut_lineage(key_ranges(listed).groupBy("dataset").agg(
        F.count("*").alias("n_files"), F.sum("size").alias("bytes"), F.min("low").alias("min_key"), F.max("high").alias("max_key"), F.every("known").alias("known")
    ))
    read = [
        read_vendor(spark, source_root, name).agg(F.count_distinct("ts_code").alias("n_codes")).select(F.lit(name).alias("dataset"), "n_codes", F.lit(None).cast("string").alias("low"), F.lit(None).cast("string").alias("high"))
        for name in MASTERS
    ]
    for row in stored.where("not known").collect():  # at most one row per dataset
        key = F.col(_RANGED[row.dataset]).cast("string")
        read.append(read_vendor(spark, source_root, row.dataset).agg(F.min(key).alias("low"), F.max(key).alias("high")).select(F.lit(row.dataset).alias("dataset"), F.lit(None).cast("long").alias("n_codes"), "low", "high"))
    found = stored.join(F.broadcast(union_all(read)), "dataset", "left")
    keys = [F.when(F.col("known"), F.col(own)).otherwise(F.col(other)).alias(own) for own, other in (("min_key", "low"), ("max_key", "high"))]
    return found.select("dataset", "n_files", "bytes", *keys, "n_codes")


def normalize_dates(
    spark: SparkSession, source_root: str, probes: Sequence[str] = ("2024-02-29", "2024/03/01", "20230229", "2026.02.07")
) -> DataFrame:
    """Every distinct listing and delisting text of both masters, plus ``probes``, parsed
    in the accepted shapes or flagged as rejected."""
    texts = []
    for t in ("stock_basic", "us_basic"):
        m = read_vendor(spark, source_root, t)
        texts += [m.select(F.col("list_date").alias("raw")), m.select(F.col("delist_date").alias("raw"))]
    texts.append(spark.createDataFrame([(p,) for p in probes], "raw string"))
    raw = texts[0]
    for t in texts[1:]:
        raw = raw.unionByName(t)
    raw = raw.where(F.col("raw").isNotNull()).distinct()
    parsed, rejected = normalize_date_text("raw")
    return raw.select("raw", parsed.alias("parsed"), rejected.alias("rejected"))


# --------------------------------------------------------------------------- quality
def quality_report(daily: DataFrame, adj_factor: DataFrame, income: DataFrame, min_codes: int = 1000, periods: int = 16) -> DataFrame:
    """All findings at once: repeated keys per dataset, the thin latest session of bars and
    the latest report period with enough codes among the last ``periods``."""

    def dup(df: DataFrame, dataset: str, keys: Sequence[str], bad: str) -> DataFrame:
        n = df.groupBy(*keys).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("n"))
        return n.select(
            F.lit("duplicate_keys").alias("check"),
            F.lit(dataset).alias("dataset"),
            F.when(F.col("n") == 0, F.lit("ok")).otherwise(F.lit(bad)).alias("severity"),
            F.col("n").cast("long").alias("n_found"),
            F.lit(None).cast("string").alias("at_key"),
        )

    latest = daily.agg(F.max("trade_date").alias("k"))
    on_latest = daily.join(F.broadcast(latest), daily["trade_date"] == latest["k"]).agg(
        F.max("k").alias("k"), F.count_distinct("ts_code").alias("n")
    )
    thin = on_latest.select(
        F.lit("thin_latest_session").alias("check"),
        F.lit("daily").alias("dataset"),
        F.when(F.col("n") < min_codes, F.lit("error")).otherwise(F.lit("ok")).alias("severity"),
        F.col("n").cast("long").alias("n_found"),
        F.col("k").alias("at_key"),
    )
    per = income.groupBy("end_date").agg(F.count_distinct("ts_code").alias("n"))
    recent = per.orderBy(F.col("end_date").desc()).limit(periods)
    newest = income.agg(F.max("end_date").alias("newest"))
    best = recent.where(F.col("n") >= min_codes).agg(
        F.max_by(F.struct("end_date", "n"), "end_date").alias("b"), F.max(F.lit("income")).alias("_k")
    )
    full = best.join(newest.withColumn("_k", F.lit("income")), "_k", "right").select(
        F.lit("latest_full_period").alias("check"),
        F.lit("income").alias("dataset"),
        F.when(F.col("b").isNull(), F.lit("error"))
        .when(F.col("b.end_date") == F.col("newest"), F.lit("ok"))
        .otherwise(F.lit("warning"))
        .alias("severity"),
        F.coalesce(F.col("b.n"), F.lit(0)).cast("long").alias("n_found"),
        F.col("b.end_date").alias("at_key"),
    )
    return (
        dup(daily, "daily", ["ts_code", "trade_date"], "error")
        .unionByName(dup(adj_factor, "adj_factor", ["ts_code", "trade_date"], "error"))
        .unionByName(dup(income, "income", ["ts_code", "end_date"], "warning"))
        .unionByName(thin)
        .unionByName(full)
    )


class QualityError(RuntimeError):
    """Raised by :func:`enforce_quality` when a finding is an error."""


def enforce_quality(report: DataFrame) -> DataFrame:
    """Fail when any finding is an error (after every check has run); else return it."""
    rows = report.collect()
    errors = [r for r in rows if r["severity"] == "error"]
    if errors:
        raise QualityError("; ".join(f"{r['check']}/{r['dataset']}: {r['n_found']} at {r['at_key']}" for r in errors))
    return report


def validate_lake(spark: SparkSession, source_root: str, fail_on_error: bool = False) -> DataFrame:
    """The quality report over the landed vendor tables; with ``fail_on_error`` the job
    fails when any finding is an error."""
    report = quality_report(
        read_vendor(spark, source_root, "daily"),
        read_vendor(spark, source_root, "adj_factor"),
        read_vendor(spark, source_root, "income"),
    )
    return enforce_quality(report) if fail_on_error else report
