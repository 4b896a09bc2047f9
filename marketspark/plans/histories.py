"""Histories stored per code, extended by a vendor's newest answers.

A per-code source can answer with nothing, or with a history that stops short of the last
session. Such an answer is refused for that code alone: what is stored stays, and the load log
says why, so that the code is asked for again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.dates import date_text
from marketspark.operators.bars import newest_delivery
from marketspark.plans.calendars import load_calendar
from marketspark.sources.lake import Lake, cut_lineage, load_log_rows


def last_session(spark: SparkSession, source_root: str, today: str, exchange: str = "SSE") -> dt.date | None:
    """The last open day of ``exchange`` up to ``today`` (an ISO date)."""
    days = load_calendar(spark, source_root).where((F.col("exchange") == exchange) & (F.col("is_open") == 1))
    return days.where(F.col("cal_date") <= F.lit(today).cast("date")).agg(F.max("cal_date")).first()[0]


def judge_answers(codes: DataFrame, answers: DataFrame, end: dt.date | None) -> DataFrame:
    """``(ts_code, status, row_count, error)`` of each of ``codes``: ``completed`` if its answer
    reaches ``end``, else ``skipped`` with the reason. Without a known last session, any
    answer with rows is accepted."""
    found = answers.groupBy("ts_code").agg(F.count("*").alias("row_count"), F.max("trade_date").alias("last"))
    reason = F.when(F.col("row_count").isNull(), F.lit("empty answer"))
    if end is not None:
        ends = F.coalesce(date_text("last"), F.lit("on no valid day"))
        stale = F.col("last").isNull() | (F.col("last") < F.lit(end))
        reason = reason.when(stale, F.concat(F.lit("stale answer: ends "), ends, F.lit(f" before {end:%Y%m%d}")))
    rows = codes.select("ts_code").distinct().join(found, "ts_code", "left").withColumn("error", reason)
    status = F.when(F.col("error").isNull(), "completed").otherwise("skipped")
    return rows.select("ts_code", status.alias("status"), F.coalesce("row_count", F.lit(0)).alias("row_count"), "error")


def extend_histories(lake: Lake, dataset: str, codes: DataFrame, answers: DataFrame, end: dt.date | None) -> DataFrame:
    """Add the accepted answers to the histories of ``dataset``, and return every code's outcome
    (see :func:`judge_answers`).

    Histories are stored one folder per code. Only those of completed codes are read and
    rewritten; of rows for the same day the newest delivery stays, so a second run, or one
    after a stop, gives the same histories. Every code gets a load-log row with its outcome."""
    lake.finish_pending(dataset)
    answers = cut_lineage(answers)
    outcomes = cut_lineage(judge_answers(codes, answers, end))
    completed = F.broadcast(outcomes.where("status = 'completed'").select("ts_code"))
    rows = answers.join(completed, "ts_code", "left_semi")
    if lake.exists(dataset):
        # The filtered codes prune the folders that this join reads.
        stored = lake.read(dataset, answers.schema).join(completed, "ts_code", "left_semi")
        rows = stored.select(*answers.columns).unionByName(rows)
    rows = cut_lineage(newest_delivery(rows))
    if not rows.isEmpty():
        lake.replace_partitions(rows, dataset, ("ts_code",))
    log = load_log_rows(lake.spark, outcomes, dataset, "ts_code", "row_count", F.col("status"))
    reasons = outcomes.select(F.col("ts_code").alias("partition_key"), F.col("error").alias("reason"))
    lake.append_load_log(log.join(reasons, "partition_key").withColumn("error", F.col("reason")))
    return outcomes


def update_histories(spark: SparkSession, source_root: str, lake_root: str, dataset: str, codes: DataFrame, answers: DataFrame, today: str) -> DataFrame:
    """Extend the histories of ``codes`` by the vendor's ``answers`` as of ``today``, refusing
    those that are empty or end before the last session. Returns the histories as they are
    then stored, each row with its code's ``status`` in this run."""
    lake = Lake(spark, lake_root)
    outcomes = extend_histories(lake, dataset, codes, answers, last_session(spark, source_root, today))
    rows = lake.read(dataset, answers.schema) if lake.exists(dataset) else answers.limit(0)
    return rows.select(*answers.columns).join(outcomes.select("ts_code", "status"), "ts_code")
