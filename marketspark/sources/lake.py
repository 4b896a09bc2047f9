"""The partitioned Parquet lake.

Layouts, by the grain of each dataset:

* trade-date datasets (bars, factors): ``partitionBy("year", "month")`` of ``trade_date``,
  range-partitioned on the date before writing so each task writes few, large files, and
  sorted by code inside each file so code filters skip row groups;
* report-period datasets (statements): ``partitionBy("end_date")``;
* per-code datasets: ``partitionBy("code_bucket")``, a hash bucket of the code;
* snapshots (masters, calendars, load state): versioned folders ``version=<n>``; a new
  version is added whole and readers take the newest, so a failed write never loses the
  previous snapshot;
* the load log ``ingestion_state``: append-only.

Partitioned writes use dynamic partition overwrite: only partitions that receive rows are
replaced, and rewriting the same rows gives the same table.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators.adjust import price_columns
from marketspark.session import scratch_root

CODE_BUCKETS = 64

#: The columns by which :func:`deal_by_month` deals rows out, and the slices of a month.
DEALT = ("_year", "_month", "_slice")
MONTH_SLICES = 4

#: Columns that follow from others of the same row. They are stored, but computed only where
#: the rows are written, so that they are neither shuffled nor kept in pending folders.
COMPUTED = {"adjusted_daily": price_columns}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (file-system metadata only)."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def month_keys(date_col: str | Column) -> list[Column]:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return [F.year(c).alias("year"), F.month(c).alias("month")]


def deal_by_month(df: DataFrame, day: Column) -> DataFrame:
    """Deal rows out by month and a slice of the codes, and add both as :data:`DEALT` columns.

    Rows grouped by these columns and others stay where they are, and
    ``write_by_month(..., dealt=True)`` stores them from there. So a first load that removes
    repeats is shuffled once, where grouping by key alone would need a second shuffle to
    gather each month."""
    part = F.pmod(F.xxhash64("ts_code"), F.lit(MONTH_SLICES))
    return df.select(*[k.alias(c) for k, c in zip([*month_keys(day), part], DEALT)], *df.columns).repartition(*DEALT)


def month_range_predicate(start: str | None, end: str | None) -> Column:
    """Predicate on the ``year``/``month`` partition columns covering ``[start, end]``
    (ISO dates), so a date-range read prunes month folders."""
    ym = F.col("year") * 100 + F.col("month")
    pred = F.lit(True)
    if start:
        pred = pred & (ym >= int(start[:4]) * 100 + int(start[5:7]))
    if end:
        pred = pred & (ym <= int(end[:4]) * 100 + int(end[5:7]))
    return pred


def code_bucket(code: str | Column, buckets: int = CODE_BUCKETS) -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def _computed(dataset: str) -> dict[str, Column]:
    return COMPUTED[dataset]() if dataset in COMPUTED else {}


class Lake:
    """A lake root on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, dataset: str) -> str:
        return f"{self.root}/{dataset}"

    def exists(self, dataset: str) -> bool:
        return path_exists(self.spark, self.path(dataset))

    # ------------------------------------------------------------------ writes
    def write_by_month(self, df: DataFrame, dataset: str, date_col: str = "trade_date", dealt: bool = False) -> None:
        """Replace the ``year``/``month`` partitions that ``df`` touches.

        Rows are rebalanced on the month: adaptive execution gives each month its own
        write tasks, splits a large month by size and merges small ones, so files are
        neither tiny nor unbounded and no sampling pass over the input is needed. Files
        are sorted by code and date, which keeps the row-group statistics tight. Rows that
        :func:`deal_by_month` ``dealt`` are written where they are."""
        rows, order = df.select("*", *month_keys(date_col)), ("year", "month", "ts_code", date_col)
        out = rows.sortWithinPartitions(*order) if dealt else self._arranged(rows, dataset, ("year", "month"), order)
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month")
            .parquet(self.path(dataset))
        )

    def write_by_period(self, df: DataFrame, dataset: str, period_col: str = "end_date") -> None:
        """Replace the report-period partitions that ``df`` touches."""
        # Rebalanced on the period: adaptive execution splits one very large period over
        # several tasks (and files) by size instead of landing it whole in one.
        out = df.hint("rebalance", period_col).sortWithinPartitions(period_col, "ts_code")
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(period_col)
            .parquet(self.path(dataset))
        )

    def write_by_code_bucket(self, df: DataFrame, dataset: str, buckets: int = CODE_BUCKETS) -> None:
        """Replace the code-bucket partitions that ``df`` touches."""
        out = df.withColumn("code_bucket", code_bucket("ts_code", buckets))
        # Rebalanced on the bucket: a bucket holding a very active code is split over
        # several tasks by size rather than written by one.
        order = ["code_bucket", "ts_code", *[c for c in ("trade_date", "end_date") if c in df.columns]]
        out = out.hint("rebalance", "code_bucket").sortWithinPartitions(*order[1:])
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("code_bucket")
            .parquet(self.path(dataset))
        )

    def write_snapshot(self, df: DataFrame, dataset: str, keep_previous_if_empty: bool = True) -> bool:
        """Publish ``df`` as a new whole version of a snapshot.

        Returns False (and writes nothing) when ``df`` is empty and a previous version is
        kept, so an empty vendor response can never replace a good snapshot.
        """
        if keep_previous_if_empty and df.isEmpty():
            return False
        existing = [int(n.split("=", 1)[1]) for n in list_subdirs(self.spark, self.path(dataset)) if n.startswith("version=")]
        version = max([time.time_ns(), *[v + 1 for v in existing]])
        df.write.mode("overwrite").parquet(f"{self.path(dataset)}/version={version}")
        return True

    # ------------------------------------------------------- replacing partitions
    def replace_partitions(self, rows: DataFrame, dataset: str, parts: Sequence[str]) -> None:
        """Replace the partitions that ``rows`` touch, so that a stop at any point loses nothing.

        Overwriting a partition removes its old files before the new ones are in place. So
        the whole new content is first written to a pending folder of the lake, then to the
        dataset. A folder left by a stopped run is applied by :meth:`finish_pending`, which
        every merge calls before it reads the dataset."""
        folder = f"{self.root}/_pending/{dataset}/{time.time_ns()}-{'+'.join(parts)}"
        rows.drop(*_computed(dataset)).write.parquet(folder)
        self._overwrite(self.spark.read.parquet(folder), dataset, parts)
        fs, jpath = _hadoop_fs(self.spark, folder)
        fs.delete(jpath, True)

    def finish_pending(self, dataset: str) -> None:
        """Apply the complete pending writes of stopped runs, oldest first, and mark them done."""
        root = f"{self.root}/_pending/{dataset}"
        for name in sorted(list_subdirs(self.spark, root)):
            folder = f"{root}/{name}"
            if path_exists(self.spark, f"{folder}/_SUCCESS") and not path_exists(self.spark, f"{folder}/_APPLIED"):
                self._overwrite(self.spark.read.parquet(folder), dataset, name.split("-", 1)[1].split("+"))
                fs, jpath = _hadoop_fs(self.spark, f"{folder}/_APPLIED")
                fs.create(jpath).close()

    def _overwrite(self, rows: DataFrame, dataset: str, parts: Sequence[str]) -> None:
        order = [*parts, *[c for c in ("ts_code", "trade_date", "partition_key") if c in rows.columns and c not in parts]]
        (
            self._arranged(rows, dataset, parts, order)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(self.path(dataset))
        )

    def _arranged(self, rows: DataFrame, dataset: str, parts: Sequence[str], order: Sequence[str]) -> DataFrame:
        """Rows rebalanced on the partition columns and sorted, with the dataset's computed columns."""
        computed = _computed(dataset)
        return rows.drop(*computed).hint("rebalance", *parts).sortWithinPartitions(*order).withColumns(computed)

    def append_load_log(self, rows: DataFrame) -> None:
        """Append load-log rows ``(dataset, partition_key, status, updated_at, row_count, error)``.

        An append is usually small; adaptive execution gathers it into few files, and splits
        it by size when very many partitions were written."""
        cols = ["dataset", "partition_key", "status", "updated_at", "row_count", "error"]
        rows.select(*cols).hint("rebalance").write.mode("append").parquet(self.path("ingestion_state"))

    # ------------------------------------------------------------------- reads
    def read(self, dataset: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(dataset))

    def read_months(self, dataset: str, start: str | None = None, end: str | None = None) -> DataFrame:
        """A trade-date dataset, pruned to the month folders of ``[start, end]``."""
        df = self.read(dataset)
        if start or end:
            df = df.where(month_range_predicate(start, end))
        return df

    def read_touched(self, dataset: str, touched: DataFrame) -> DataFrame:
        """The rows of ``dataset`` in the partitions that ``touched`` names (its columns are
        partition columns of the dataset), with the partition columns kept.

        The distinct partition values are few by construction - months of the calendar,
        hash buckets, dataset names - so they are brought to the driver and applied as a
        static partition filter, and only those folders are listed and read. A semi-join
        with the touched values would read every partition: Spark prunes dynamically only
        when the other side carries a selective filter."""
        cols = touched.columns
        values = touched.distinct().collect()
        table = self.read(dataset)
        match = F.lit(False)
        for row in values:
            term = F.lit(True)
            for c in cols:
                term = term & (F.col(c).isNull() if row[c] is None else F.col(c) == F.lit(row[c]))
            match = match | term
        return table.where(match)

    def read_table(self, dataset: str) -> DataFrame:
        """A partitioned dataset without its partition helper columns."""
        df = self.read(dataset)
        helpers = [c for c in ("year", "month", "code_bucket") if c in df.columns]
        return df.drop(*helpers)

    def snapshot_version(self, dataset: str) -> int | None:
        versions = [int(n.split("=", 1)[1]) for n in list_subdirs(self.spark, self.path(dataset)) if n.startswith("version=")]
        return max(versions) if versions else None

    def read_snapshot(self, dataset: str) -> DataFrame:
        """The newest version of a snapshot; a missing snapshot is an error."""
        version = self.snapshot_version(dataset)
        if version is None:
            raise FileNotFoundError(f"snapshot {dataset!r} is missing under {self.root}")
        return self.spark.read.parquet(f"{self.path(dataset)}/version={version}")

    def read_load_log(self) -> DataFrame:
        return self.read("ingestion_state")


def load_log_rows(
    spark: SparkSession,
    keyed: DataFrame,
    dataset: str,
    key_col: str,
    count_col: str | None,
    status: str | Column = "completed",
    error: str | None = None,
) -> DataFrame:
    """Build load-log rows from a DataFrame holding one row per partition key."""
    status_col = F.lit(status) if isinstance(status, str) else status
    return keyed.select(
        F.lit(dataset).alias("dataset"),
        F.col(key_col).cast("string").alias("partition_key"),
        status_col.alias("status"),
        F.current_timestamp().alias("updated_at"),
        (F.col(count_col).cast("long") if count_col else F.lit(None).cast("long")).alias("row_count"),
        F.lit(error).cast("string").alias("error"),
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in a fresh folder under the shared checkpoint
    directory and return a DataFrame read from it, which no longer depends on its inputs
    (needed before overwriting a path the plan reads, and to keep iterative plans flat).

    Unlike an RDD checkpoint, the write computes ``df`` once (an RDD checkpoint runs its
    last stage a second time to save it), stores it compressed and columnar, and the
    read-back carries file sizes that adaptive execution uses for its join choices."""
    path = scratch_root(df.sparkSession, "lineage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
