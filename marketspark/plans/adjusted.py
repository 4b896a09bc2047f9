"""Adjusted-price jobs over landed bars and factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.dates import parse_yyyymmdd
from marketspark.operators.adjust import ADJUSTED_COLUMNS, adjusted_prices, anchored_prices, attach_factors, factor_anchors, reconcile_closes
from marketspark.operators.bars import clean_adj_factor, clean_daily
from marketspark.session import resolve_lake
from marketspark.sources.lake import DEALT, Lake, cut_lineage, deal_by_month, month_keys
from marketspark.sources.vendor import read_vendor

ADJUSTED_VIEW = "v_daily_adj"

#: Bars (newest delivery) and distinct factors, typed and NaN-free, in DuckDB SQL.
CLEAN_BARS_AND_FACTORS_SQL = """
bars AS (
  SELECT ts_code, strptime(trade_date, '%Y%m%d')::DATE AS trade_date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(pre_close) THEN NULL ELSE pre_close END AS pre_close,
         CASE WHEN isnan(change) THEN NULL ELSE change END AS change,
         CASE WHEN isnan(pct_chg) THEN NULL ELSE pct_chg END AS pct_chg,
         CASE WHEN isnan(vol) THEN NULL ELSE vol END AS vol,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
  FROM daily
  WHERE try_strptime(trade_date, '%Y%m%d') IS NOT NULL AND regexp_full_match(trade_date, '[0-9]{8}')
  QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY fetched_at DESC) = 1
),
factors AS (
  SELECT DISTINCT ts_code, strptime(trade_date, '%Y%m%d')::DATE AS trade_date,
         CASE WHEN isnan(adj_factor) THEN NULL ELSE adj_factor END AS adj_factor
  FROM adj_factor
  WHERE try_strptime(trade_date, '%Y%m%d') IS NOT NULL AND regexp_full_match(trade_date, '[0-9]{8}')
)"""

_ADJUST_SELECT_SQL = """
SELECT ts_code, trade_date, open, high, low, close, pre_close, change, pct_chg, vol, amount,
       adj_factor, latest_adj_factor,
       CASE WHEN latest_adj_factor = 0 THEN NULL ELSE open * adj_factor / latest_adj_factor END AS qfq_open,
       CASE WHEN latest_adj_factor = 0 THEN NULL ELSE high * adj_factor / latest_adj_factor END AS qfq_high,
       CASE WHEN latest_adj_factor = 0 THEN NULL ELSE low * adj_factor / latest_adj_factor END AS qfq_low,
       CASE WHEN latest_adj_factor = 0 THEN NULL ELSE close * adj_factor / latest_adj_factor END AS qfq_close,
       CASE WHEN latest_adj_factor = 0 THEN NULL ELSE pre_close * adj_factor / latest_adj_factor END AS qfq_pre_close,
       open * adj_factor AS hfq_open, high * adj_factor AS hfq_high, low * adj_factor AS hfq_low,
       close * adj_factor AS hfq_close, pre_close * adj_factor AS hfq_pre_close
FROM (
  SELECT b.*, f.adj_factor, max(f.adj_factor) OVER (PARTITION BY b.ts_code) AS latest_adj_factor
  FROM ranged b LEFT JOIN factors f USING (ts_code, trade_date)
) j"""

#: Adjusted prices for every bar, anchored on each code's whole history.
ADJUSTED_DAILY_SQL = "WITH" + CLEAN_BARS_AND_FACTORS_SQL + ", ranged AS (SELECT * FROM bars)" + _ADJUST_SELECT_SQL

#: Adjusted prices for bars of 2024-01-01..2024-06-30, anchored within that range.
ADJUSTED_IN_RANGE_SQL = (
    "WITH" + CLEAN_BARS_AND_FACTORS_SQL
    + ", ranged AS (SELECT * FROM bars WHERE trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30')"
    + _ADJUST_SELECT_SQL
)


#: Per code over the last 30 sessions: closes anchored on the largest factor against closes
#: anchored on the latest factor, compared within 1e-4.
RECONCILE_ADJUSTED_SQL = "WITH" + CLEAN_BARS_AND_FACTORS_SQL + """,
j AS (SELECT b.ts_code, b.trade_date, b.close, f.adj_factor FROM bars b LEFT JOIN factors f USING (ts_code, trade_date)),
a AS (SELECT ts_code, max(adj_factor) AS amax, arg_max(adj_factor, trade_date) FILTER (WHERE adj_factor IS NOT NULL) AS alast
      FROM j GROUP BY 1),
s AS (SELECT DISTINCT trade_date FROM bars ORDER BY 1 DESC LIMIT 30),
c AS (SELECT j.ts_code,
             CASE WHEN amax = 0 THEN NULL ELSE close * adj_factor / amax END AS local_qfq,
             CASE WHEN alast = 0 THEN NULL ELSE close * adj_factor / alast END AS source_qfq
      FROM j JOIN a USING (ts_code) WHERE j.trade_date IN (SELECT trade_date FROM s))
SELECT ts_code, count(*) AS n_compared,
       count(*) FILTER (WHERE NOT (local_qfq IS NOT DISTINCT FROM source_qfq
                                   OR coalesce(abs(local_qfq - source_qfq) <= 1e-4, false))) AS n_mismatch,
       max(abs(local_qfq - source_qfq)) AS max_abs_diff,
       CASE WHEN n_mismatch = 0 THEN 'ok' ELSE 'mismatch' END AS status
FROM c GROUP BY 1"""


def clean_bars_and_factors(
    spark: SparkSession, source_root: str, start: str | None = None, end: str | None = None, dealt: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Newest-delivery bars and distinct factors, optionally limited to ``[start, end]``, and
    ``dealt`` out by month when both are only to be written.

    The bounds are also applied to the raw ``YYYYMMDD`` text, which orders like the date it
    names, so the range reaches the Parquet scan as a pushed filter."""
    daily = read_vendor(spark, source_root, "daily")
    adj = read_vendor(spark, source_root, "adj_factor")
    if start or end:
        lo = start.replace("-", "") if start else "00000000"
        hi = end.replace("-", "") if end else "99999999"
        daily = daily.where(F.col("trade_date").between(lo, hi))
        adj = adj.where(F.col("trade_date").between(lo, hi))
    by = DEALT if dealt else ()
    if dealt:
        daily, adj = (deal_by_month(raw, parse_yyyymmdd("trade_date")) for raw in (daily, adj))
    bars, _ = clean_daily(daily, by)
    factors, _ = clean_adj_factor(adj, by)
    return bars, factors


def build_adjusted_daily(spark: SparkSession, source_root: str, lake_root: str | None = None) -> DataFrame:
    """Forward- and backward-adjusted prices for every bar of every security, anchored on
    each code's whole history; written by month as ``adjusted_daily`` and registered as
    the ``v_daily_adj`` view."""
    lake = Lake(spark, resolve_lake(spark, lake_root, "adjusted"))
    bars, factors = clean_bars_and_factors(spark, source_root)
    lake.write_by_month(adjusted_prices(bars, factors), "adjusted_daily")
    out = lake.read_table("adjusted_daily").select(*ADJUSTED_COLUMNS)
    out.createOrReplaceTempView(ADJUSTED_VIEW)
    return out


def refresh_adjusted(lake: Lake, days: DataFrame) -> DataFrame:
    """Bring the stored ``adjusted_daily`` up to date after the lake's bars or factors of some
    ``days`` (``trade_date``) changed; returns the rows that were written.

    Those are the bars of these days, and all other bars of codes whose largest factor is no
    longer the stored one. The latter are recomputed from the stored table, so bars and
    factors are read for the changed days only. Months without such a row stay untouched. The
    result equals a full build, also when a stopped run is repeated."""
    lake.finish_pending("adjusted_daily")
    # Days of the calendar, which any task can hold.
    days = cut_lineage(days.select("trade_date").distinct())
    changed, months = F.broadcast(days), days.select(*month_keys("trade_date")).distinct()
    stored = lake.read_table("adjusted_daily").select(*ADJUSTED_COLUMNS)

    def on_changed_days(dataset: str) -> DataFrame:
        return lake.read_touched(dataset, months).drop("year", "month").join(changed, "trade_date", "left_semi")

    factors = on_changed_days("adj_factor").groupBy("ts_code", "trade_date").agg(F.max("adj_factor").alias("adj_factor"))
    fresh = cut_lineage(attach_factors(on_changed_days("daily"), factors))
    others = stored.join(changed, "trade_date", "left_anti")
    anchors = factor_anchors(others.select("ts_code", "adj_factor").unionByName(fresh.select("ts_code", "adj_factor")))
    before = stored.groupBy("ts_code").agg(F.max("latest_adj_factor").alias("before"))
    anchors = cut_lineage(anchors.join(before, "ts_code", "left").withColumn("moved", ~F.col("latest_adj_factor").eqNullSafe(F.col("before"))))
    moved, latest = anchors.where("moved").select("ts_code"), anchors.select("ts_code", "latest_adj_factor")
    again = others.join(moved, "ts_code", "left_semi").drop("latest_adj_factor")
    written = cut_lineage(anchored_prices(fresh, latest).unionByName(anchored_prices(again, latest)))
    touched = written.select(*month_keys("trade_date")).unionByName(months)
    kept = lake.read_touched("adjusted_daily", touched).join(changed, "trade_date", "left_anti").join(moved, "ts_code", "left_anti")
    rows = kept.select(*ADJUSTED_COLUMNS).unionByName(written)
    lake.replace_partitions(rows.select("*", *month_keys("trade_date")), "adjusted_daily", ("year", "month"))
    return written


def adjusted_prices_in_range(
    spark: SparkSession,
    source_root: str,
    start: str = "2024-01-01",
    end: str = "2024-06-30",
    how: str = "both",
    codes: list[str] | None = None,
) -> DataFrame:
    """Adjusted prices for bars in ``[start, end]`` (ISO dates), anchored on the largest
    factor within that range; ``how`` keeps ``qfq``, ``hfq`` or ``both``."""
    bars, factors = clean_bars_and_factors(spark, source_root, start, end)
    if codes is not None:
        bars, factors = bars.where(F.col("ts_code").isin(codes)), factors.where(F.col("ts_code").isin(codes))
    out = adjusted_prices(bars, factors)
    if how == "qfq":
        out = out.drop(*[c for c in out.columns if c.startswith("hfq_")])
    elif how == "hfq":
        out = out.drop(*[c for c in out.columns if c.startswith("qfq_")])
    elif how != "both":
        raise ValueError(f"how must be 'qfq', 'hfq' or 'both', not {how!r}")
    return out


def adjusted_daily_flagship(spark: SparkSession, source_root: str) -> DataFrame:
    """Adjusted prices for every bar, computed without writing (for smoke runs)."""
    bars, factors = clean_bars_and_factors(spark, source_root)
    return adjusted_prices(bars, factors)


def reconcile_adjusted(spark: SparkSession, source_root: str, sessions: int = 30, tolerance: float = 1e-4) -> DataFrame:
    """Per code, compare the local forward-adjusted closes (anchored on the largest
    factor) with a second source's (anchored, as vendors do, on the latest factor) over
    the last ``sessions`` trade dates; codes whose factor fell late show as mismatches."""
    bars, factors = clean_bars_and_factors(spark, source_root)
    return reconcile_closes(bars, factors, sessions, tolerance)
