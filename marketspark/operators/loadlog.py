"""The append-only load log ``(dataset, partition_key, status, updated_at, row_count, error)``.

Every load attempt appends a row; the state of a partition is its latest attempt ("last
write wins"). All operators here reduce the log with grouped aggregates, which combine
map-side, so a dataset with very many attempts never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions.keys import clean_partition_key, strip_trade_date_prefix

LOG_COLUMNS = ("dataset", "partition_key", "status", "updated_at", "row_count", "error")


def _ts(value: str | dt.datetime) -> Column:
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


def latest_attempts(log: DataFrame, key: Column | None = None) -> DataFrame:
    """One row per ``(dataset, key)``: the attempt with the greatest ``updated_at``.

    ``key`` defaults to the stored ``partition_key``; pass a normalised key expression to
    merge spellings of the same partition. Rows equal in dataset, key and ``updated_at``
    are copies, so ties are harmless. Output keeps the log columns, plus ``key``.
    """
    key = F.col("partition_key") if key is None else key
    rest = [c for c in LOG_COLUMNS if c != "dataset"]
    keyed = log.select("dataset", key.alias("key"), *rest)
    picked = keyed.groupBy("dataset", "key").agg(F.max_by(F.struct(*rest), "updated_at").alias("_a"))
    return picked.select("dataset", "key", *[F.col(f"_a.{c}").alias(c) for c in rest])


def latest_load_state(log: DataFrame) -> DataFrame:
    """Current state of every partition, keys compared exactly as stored; a running
    attempt stays running with its NULL row count."""
    return latest_attempts(log).select(*LOG_COLUMNS)


def completed_partitions(
    log: DataFrame,
    min_row_count: int | None = None,
    as_of: str | dt.datetime | None = None,
    newer_than_seconds: int | None = None,
) -> DataFrame:
    """Partitions whose latest attempt completed, optionally with at least
    ``min_row_count`` rows and updated no earlier than ``as_of - newer_than_seconds``;
    ``last_key`` is the dataset's greatest such key (as text) on each of its rows."""
    latest = latest_attempts(log)
    cond = F.col("status") == "completed"
    if min_row_count is not None:
        cond = cond & (F.col("row_count") >= min_row_count)
    if newer_than_seconds is not None:
        if as_of is None:
            raise ValueError("newer_than_seconds needs an explicit as_of")
        cond = cond & (F.col("updated_at") >= _ts(as_of) - F.make_dt_interval(secs=F.lit(newer_than_seconds)))
    done = latest.where(cond)
    last = done.groupBy("dataset").agg(F.max("partition_key").alias("last_key"))
    return done.join(F.broadcast(last), "dataset").select("dataset", "partition_key", "row_count", "updated_at", "last_key")


def stuck_loads(log: DataFrame, as_of: str | dt.datetime, older_than_seconds: int = 300, reason: str = "stale running load") -> DataFrame:
    """Replacement rows for partitions whose latest attempt is still ``running`` and older
    than ``older_than_seconds`` at ``as_of``: status ``failed`` at ``as_of``, no row count,
    ``reason`` as the error. Appending them to the log makes a second run return nothing."""
    now = _ts(as_of)
    latest = latest_attempts(log)
    stuck = latest.where(
        (F.col("status") == "running") & (F.col("updated_at") < now - F.make_dt_interval(secs=F.lit(older_than_seconds)))
    )
    return stuck.select(
        "dataset",
        "partition_key",
        F.lit("failed").alias("status"),
        now.alias("updated_at"),
        F.lit(None).cast("long").alias("row_count"),
        F.lit(reason).alias("error"),
    )


def load_coverage(log: DataFrame) -> DataFrame:
    """Per dataset: completed, failed and running counts of latest attempts, and over
    completed ones the key range (``trade_date=`` removed, empty keys ignored) and the row
    total (0 when none)."""
    latest = latest_attempts(log)
    completed = F.col("status") == "completed"
    key = F.regexp_replace("partition_key", r"^trade_date=", "")
    key = F.when(completed & (key != ""), key)
    return latest.groupBy("dataset").agg(
        F.count_if(completed).alias("completed"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "running").alias("running"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
        F.coalesce(F.sum(F.when(completed, F.col("row_count"))), F.lit(0)).cast("long").alias("total_rows"),
    )


def normalize_partition_keys(log: DataFrame) -> DataFrame:
    """Each distinct ``(dataset, partition_key)`` with its canonical ``clean_key``."""
    pairs = log.select("dataset", "partition_key").distinct()
    return pairs.select("dataset", "partition_key", clean_partition_key("partition_key", "dataset").alias("clean_key"))


def day_key(key: str | Column = "partition_key") -> Column:
    """A trade-date key as text: one leading ``trade_date=`` removed, empty keys NULL."""
    return strip_trade_date_prefix(key)
