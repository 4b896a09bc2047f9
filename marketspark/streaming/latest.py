"""Structured Streaming: keep landed tables current from rows arriving as files.

Both jobs read a folder of arriving Parquet files with a declared schema and merge each
micro-batch into a stored table with ``foreachBatch``:

* the batch is first reduced to its newest row per key (combined map-side);
* the stored rows of the partitions the batch touches are read, unioned with it, and
  reduced again to the newest row per key, so an older row arriving late never replaces a
  newer one and no row is dropped for its age (no watermark is needed, because the state
  lives in the table, not in the stream's state store);
* the touched partitions are replaced by dynamic overwrite.

A replayed micro-batch (after a failure between the write and the commit of the offsets)
merges to the same table, so with the checkpointed offsets every row counts exactly once
and a restart continues where the previous run stopped. Runs use ``availableNow``: all
arrived files are processed and the query stops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketspark.functions.numeric import nan_to_null_all
from marketspark.operators.bars import DAILY_COLUMNS, newest_delivery, split_on_date
from marketspark.operators.loadlog import LOG_COLUMNS, latest_attempts
from marketspark.sources.lake import Lake, cut_lineage, month_keys, path_exists
from marketspark.sources.schemas import RAW


def _newest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    return newest_delivery(df, keys, order_col)


def merge_newest_by_month(lake: Lake, batch: DataFrame, dataset: str, keys=("ts_code", "trade_date"), order_col="fetched_at") -> None:
    """Merge rows into a month-partitioned table so that per key the greatest
    ``order_col`` wins, rewriting only the months the batch touches."""
    lake.finish_pending(dataset)
    batch = cut_lineage(_newest(batch, keys, order_col))
    if batch.isEmpty():
        return
    if lake.exists(dataset):
        months = batch.select(*month_keys("trade_date")).distinct()
        stored = lake.read_touched(dataset, months).drop("year", "month")
        batch = _newest(stored.select(*batch.columns).unionByName(batch), keys, order_col)
    lake.replace_partitions(batch.select("*", *month_keys("trade_date")), dataset, ("year", "month"))


def merge_latest_state(lake: Lake, batch: DataFrame, dataset: str = "load_state") -> None:
    """Merge load-log rows into the latest-state table (partitioned by dataset) so that per
    (dataset, partition_key) the greatest ``updated_at`` wins."""
    lake.finish_pending(dataset)
    latest = cut_lineage(latest_attempts(batch).select(*LOG_COLUMNS))
    if latest.isEmpty():
        return
    if lake.exists(dataset):
        touched = latest.select("dataset").distinct()
        stored = lake.read_touched(dataset, touched).select(*LOG_COLUMNS)
        latest = latest_attempts(stored.unionByName(latest)).select(*LOG_COLUMNS)
    lake.replace_partitions(latest, dataset, ("dataset",))


def _run(stream: DataFrame, handler, checkpoint: str, max_files: int | None) -> None:
    writer = stream.writeStream.foreachBatch(lambda df, _epoch: handler(df)).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_daily_latest(
    spark: SparkSession, incoming: str, lake_root: str, checkpoint: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Process every arrived file of raw daily bars under ``incoming`` into the lake's
    ``daily`` table (newest delivery per code and day, typed, NaN as NULL; rows with an
    invalid date are left out) and return the table."""
    reader = spark.readStream.schema(RAW["daily"])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    lake = Lake(spark, lake_root)

    def handle(batch: DataFrame) -> None:
        good, _ = split_on_date(batch.select(*DAILY_COLUMNS), "trade_date")
        merge_newest_by_month(lake, nan_to_null_all(good), "daily")

    _run(reader.parquet(incoming), handle, checkpoint, max_files_per_batch)
    return read_stream_table(lake, "daily").select(*DAILY_COLUMNS)


def stream_load_state(
    spark: SparkSession, incoming: str, lake_root: str, checkpoint: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Process every arrived file of load-log rows under ``incoming`` into the lake's
    ``load_state`` table (latest attempt per dataset and key) and return the table."""
    reader = spark.readStream.schema(RAW["ingestion_state"])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    lake = Lake(spark, lake_root)
    _run(reader.parquet(incoming), lambda b: merge_latest_state(lake, b.select(*LOG_COLUMNS)), checkpoint, max_files_per_batch)
    return read_stream_table(lake, "load_state").select(*LOG_COLUMNS)


def read_stream_table(lake: Lake, dataset: str) -> DataFrame:
    """The table a stream maintains (empty with its schema when nothing has arrived)."""
    if not path_exists(lake.spark, lake.path(dataset)):
        schema = RAW["daily"] if dataset == "daily" else RAW["ingestion_state"]
        return lake.spark.createDataFrame([], schema)
    return lake.read_table(dataset)
