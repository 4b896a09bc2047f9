"""Reads and merges over event and lookup tables: IPO lists, name changes, macro
series, disclosure schedules, money flow, suspensions and index lists.

All are plain filters, unions and keyed merges over a DataFrame with the named columns;
date columns are dates, month keys are ``YYYYMM`` text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.operators.query import date_range_condition


def filter_ipos(
    ipos: DataFrame,
    year: int | None = None,
    start: str | None = None,
    end: str | None = None,
    code: str | None = None,
    date_col: str = "ipo_date",
) -> DataFrame:
    """IPOs by listing year, inclusive ``ipo_date`` range and code; ``code`` matches the
    trading code or the subscription code."""
    cond = date_range_condition(date_col, start, end)
    if year is not None:
        cond = cond & (F.year(date_col) == year)
    if code is not None:
        cond = cond & ((F.col("ts_code") == code) | (F.col("sub_code") == code))
    return ipos.where(F.coalesce(cond, F.lit(False)))


def name_history(names: DataFrame, ts_code: str | None = None, start: str | None = None, end: str | None = None) -> DataFrame:
    """Name changes ranged and sorted on the announcement date ``ann_date`` (not on the
    validity dates), then on the start of validity."""
    cond = date_range_condition("ann_date", start, end)
    if ts_code is not None:
        cond = cond & (F.col("ts_code") == ts_code)
    return names.where(F.coalesce(cond, F.lit(False))).orderBy(F.col("ann_date").asc_nulls_last(), F.col("start_date").asc_nulls_last())


def macro_range(
    series: DataFrame, key_col: str = "date", exact: str | None = None, start: str | None = None, end: str | None = None
) -> DataFrame:
    """A macro series by exact key or inclusive range on ``date`` (ISO dates) or ``month``
    (``YYYYMM``), newest first."""
    c = F.col(key_col)
    if exact is not None:
        cond = c == (F.lit(exact).cast("date") if key_col == "date" else F.lit(exact))
    elif key_col == "date":
        cond = date_range_condition(key_col, start, end)
    else:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (c >= start)
        if end is not None:
            cond = cond & (c <= end)
    return series.where(F.coalesce(cond, F.lit(False))).orderBy(c.desc_nulls_last())


def disclosure_schedule(schedule: DataFrame, ts_code: str | None = None, end_date: str | None = None) -> DataFrame:
    """Planned and actual disclosure dates by code and exact report period, newest period
    first."""
    cond = F.lit(True)
    if ts_code is not None:
        cond = cond & (F.col("ts_code") == ts_code)
    if end_date is not None:
        cond = cond & (F.col("end_date") == F.lit(end_date).cast("date"))
    return schedule.where(F.coalesce(cond, F.lit(False))).orderBy(F.col("end_date").desc_nulls_last(), F.col("ts_code"))


def moneyflow_slice(
    flows: DataFrame, trade_date: str | None = None, ts_code: str | None = None, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Money-flow rows of one day across codes, or of one code across a range of days. At
    least one of ``trade_date`` and ``ts_code`` is required, so a call never scans the
    whole history by accident; on month-partitioned storage the day filter prunes."""
    if trade_date is None and ts_code is None:
        raise ValueError("moneyflow_slice needs trade_date or ts_code")
    cond = F.lit(True)
    if trade_date is not None:
        cond = cond & (F.col("trade_date") == F.lit(trade_date).cast("date"))
    if ts_code is not None:
        cond = cond & (F.col("ts_code") == ts_code) & date_range_condition("trade_date", start, end)
    return flows.where(F.coalesce(cond, F.lit(False)))


def union_suspensions(suspended: DataFrame, resumed: DataFrame) -> DataFrame:
    """Suspension and resumption events together, duplicates kept, each tagged with its
    ``suspend_type`` (``S`` or ``R``) when the input lacks one."""
    def tag(df: DataFrame, kind: str) -> DataFrame:
        return df if "suspend_type" in df.columns else df.withColumn("suspend_type", F.lit(kind))

    return tag(suspended, "S").unionByName(tag(resumed, "R"), allowMissingColumns=True)


def distinct_codes(index_list: DataFrame, markets: Sequence[str] = ("SSE", "SZSE")) -> DataFrame:
    """Distinct non-NULL index codes of the given markets."""
    return index_list.where(F.col("market").isin(*markets) & F.col("ts_code").isNotNull()).select("ts_code").distinct()


def _month_text(c: Column) -> Column:
    return F.date_format(c, "yyyyMM")


def upsert_overlap(stored: DataFrame, fresh: DataFrame, key_col: str = "date", overlap_days: int = 14) -> DataFrame:
    """Merge a re-read feed into a stored series: keys from ``overlap`` before the stored
    maximum onwards are taken from ``fresh`` (which wins on shared keys); older stored
    keys stay. ``key_col`` ``date`` uses ``overlap_days``; ``month`` (``YYYYMM`` text)
    goes back one month. An empty stored series takes the whole feed."""
    top = stored.agg(F.max(key_col).alias("_top"))
    if key_col == "month":
        bound = _month_text(F.add_months(F.to_date(F.concat(F.col("_top"), F.lit("01")), "yyyyMMdd"), -1))
    else:
        bound = F.date_sub(F.col("_top"), overlap_days)
    cut = top.select(bound.alias("_from"), F.lit(1).alias("_j"))
    window = fresh.withColumn("_j", F.lit(1)).join(F.broadcast(cut), "_j").where(
        F.col("_from").isNull() | (F.col(key_col) >= F.col("_from"))
    ).drop("_j", "_from")
    kept = stored.join(window.select(key_col).distinct(), key_col, "left_anti")
    return kept.unionByName(window.select(*stored.columns))


def stale_codes(
    codes: DataFrame,
    latest: DataFrame,
    last_loaded: DataFrame,
    effective_end: dt.date,
    as_of: dt.datetime,
    refresh_days: int = 7,
    last_tried: DataFrame | None = None,
    retry_hours: int = 24,
) -> DataFrame:
    """Codes a per-code dataset still has to fetch, with the range each lacks.

    ``codes`` (``ts_code, list_date``) is the expected set, ``latest`` (``ts_code,
    latest_date``) what is stored, ``last_loaded`` (``ts_code, last_loaded``) when each
    code last completed. A code is ``absent`` with nothing stored (it lacks its history
    from the listing date on; without one the start is NULL, which means all there is), ``behind`` when its latest stored day precedes ``effective_end`` (it lacks the
    days after it), and ``refresh`` when it is current but last completed more than
    ``refresh_days`` before ``as_of`` (it is re-read over the same range). Codes in
    ``last_tried`` (``ts_code, last_tried``) whose last attempt, of any outcome, is less than
    ``retry_hours`` before ``as_of`` are left for a later run."""
    end = F.lit(effective_end).cast("date")
    cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(days=F.lit(refresh_days))
    j = codes.select("ts_code", "list_date").distinct().join(latest, "ts_code", "left").join(last_loaded, "ts_code", "left")
    reason = (
        F.when(F.col("latest_date").isNull(), F.lit("absent"))
        .when(F.col("latest_date") < end, F.lit("behind"))
        .when(F.col("last_loaded").isNull() | (F.col("last_loaded") < cutoff), F.lit("refresh"))
    )
    start = (
        F.when(F.col("latest_date").isNull(), F.when(F.col("list_date").isNotNull(), F.least(F.col("list_date"), end)))
        .when(F.col("latest_date") < end, F.date_add("latest_date", 1))
        .otherwise(F.col("latest_date"))
    )
    out = j.select("ts_code", reason.alias("reason"), start.alias("start_date"), end.alias("end_date"), "latest_date", "last_loaded")
    out = out.where(F.col("reason").isNotNull())
    if last_tried is None:
        return out
    pause = F.lit(as_of).cast("timestamp") - F.make_dt_interval(hours=F.lit(retry_hours))
    return out.join(last_tried.where(F.col("last_tried") > pause).select("ts_code"), "ts_code", "left_anti")
