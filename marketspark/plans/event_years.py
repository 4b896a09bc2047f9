"""Event tables (IPOs and name changes) stored and refreshed one year at a time.

The vendor is asked for a year at a time, so a year is the unit that is stored, replaced and
read: a refresh rewrites the years that never completed and the current one, and a read of
one year opens that year's folder only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators.gaps import missing_year_windows
from marketspark.plans.events import read_events
from marketspark.session import resolve_lake
from marketspark.sources.lake import Lake, cut_lineage, load_log_rows, union_all


class EventTable(NamedTuple):
    """The date columns of an event table: the event's own, and those that name the year in
    which the vendor lists it, the first valid one counting."""

    event: str
    listed: tuple[str, ...]
    others: tuple[str, ...]


EVENT_TABLES = {
    "new_share": EventTable("ipo_date", ("ipo_date",), ("issue_date",)),
    "namechange": EventTable("start_date", ("ann_date", "start_date"), ("end_date",)),
}


def _listed_year(table: EventTable) -> Column:
    return F.year(F.coalesce(*[F.col(c) for c in table.listed]))


def vendor_events(spark: SparkSession, source_root: str, dataset: str) -> DataFrame:
    """The distinct events of ``dataset`` with typed dates and their ``year``; events without a
    valid date of their own are left out."""
    table = EVENT_TABLES[dataset]
    rows = read_events(spark, source_root, dataset, sorted({table.event, *table.listed, *table.others}))
    return rows.where(F.col(table.event).isNotNull()).withColumn("year", _listed_year(table))


def replace_years(lake: Lake, rows: DataFrame, dataset: str, years: Sequence[int]) -> None:
    """Replace ``years`` of an event table whole by ``rows``, which have a ``year`` column.

    Other years are neither read nor written. A year without rows is emptied: its folder is
    overwritten by a file without rows. A run after a stop gives the same table."""
    lake.finish_pending(dataset)
    rows = cut_lineage(rows.where(F.col("year").isin(list(years))))
    held = {r.year for r in rows.select("year").distinct().collect()}
    if held:
        lake.replace_partitions(rows, dataset, ("year",))
    for year in set(years) - held:
        if lake.exists(f"{dataset}/year={year}"):
            rows.limit(0).drop("year").write.mode("overwrite").parquet(lake.path(f"{dataset}/year={year}"))


def read_event_years(lake: Lake, dataset: str, year: int | None = None) -> DataFrame:
    """A stored event table, or one year of it, for which only that year's files are read."""
    rows = lake.read(dataset)
    return rows if year is None else rows.where(F.col("year") == year)


def refresh_event_years(spark: SparkSession, source_root: str, lake_root: str, today: str, years_back: int = 10) -> DataFrame:
    """Bring the stored event tables up to date and return what they then hold.

    Of the last ``years_back`` years (that of ``today``, an ISO date, included), those are
    fetched whose latest attempt in the lake's load log did not complete, and always the
    current one. A fetched year is replaced whole and logged; all others stay as they are.

    Returns ``(dataset, year, ts_code, event_date, name)`` for every stored event."""
    lake, current = Lake(spark, lake_root), dt.date.fromisoformat(today).year
    span = (f"{current - years_back + 1}-01-01", f"{current}-12-31")
    stored = []
    for dataset, table in EVENT_TABLES.items():
        years = {current} if lake.exists("ingestion_state") else set(range(current - years_back + 1, current + 1))
        if lake.exists("ingestion_state"):
            # At most ``years_back`` rows.
            years |= {int(r.year) for r in missing_year_windows(lake.read_load_log(), spark, *span, dataset).collect()}
        answer = cut_lineage(vendor_events(spark, source_root, dataset).where(F.col("year").isin(sorted(years))))
        replace_years(lake, answer, dataset, sorted(years))
        fetched = spark.createDataFrame([(y,) for y in sorted(years)], "year int")
        counts = fetched.join(answer.groupBy("year").agg(F.count("*").alias("n")), "year", "left").select("year", F.coalesce("n", F.lit(0)).alias("n"))
        lake.append_load_log(load_log_rows(spark, counts, dataset, "year", "n"))
        rows = read_event_years(lake, dataset) if lake.exists(dataset) else answer
        stored.append(rows.select(F.lit(dataset).alias("dataset"), "year", "ts_code", F.col(table.event).alias("event_date"), "name"))
    return union_all(stored)


def scan_year_windows(spark: SparkSession, source_root: str, year: int | None = None, dataset: str = "new_share", lake_root: str | None = None) -> DataFrame:
    """The events of one year, or of all years when ``year`` is None, from the table stored by
    year; it is stored first where the lake has none."""
    lake = Lake(spark, resolve_lake(spark, lake_root, "event-years"))
    if not lake.exists(dataset):
        lake.replace_partitions(vendor_events(spark, source_root, dataset), dataset, ("year",))
    return read_event_years(lake, dataset, year)
