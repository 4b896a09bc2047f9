"""Pages: of a sorted result, stored as ranges so that each page reads its own rows, and of a
vendor source that answers page by page, as a Spark data source."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from marketspark.session import scratch_root

PAGE_SIZE = 5000
MAX_PAGES = 2000


# ------------------------------------------------------------------- sorted results
def store_sorted(df: DataFrame, order: Sequence[Column], columns: Sequence[str], folder: str | None = None) -> str:
    """Sort ``df`` in a total ``order`` and store ``columns`` for :func:`read_page`; returns the
    folder, by default a fresh one under the shared checkpoint directory.

    Every sorted range is a folder of its own, and an index holds the number of rows of each.
    The sort is the only step that handles all rows."""
    spark = df.sparkSession
    folder = (folder or scratch_root(spark, "sorted")).rstrip("/")
    # Such an id is the number of the range, shifted by 33 bits, plus the place in it.
    placed = df.orderBy(*order).select(*columns, F.monotonically_increasing_id().alias("_row"))
    placed.withColumn("_range", F.shiftright("_row", 33)).write.partitionBy("_range").parquet(f"{folder}/rows")
    schema = StructType([*placed.schema.fields, StructField("_range", IntegerType())])
    sizes = spark.read.schema(schema).parquet(f"{folder}/rows").groupBy("_range").count().orderBy("_range").collect()
    index = [(schema.json(), [(r["_range"], r["count"]) for r in sizes])]
    spark.createDataFrame(index, "schema string, sizes array<struct<range: int, rows: long>>").write.parquet(f"{folder}/index")
    return folder


def read_page(spark: SparkSession, folder: str, offset: int, limit: int) -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` of a stored sorted result, with their ``position``,
    ``total_count`` and ``has_more``. Only the ranges that hold them are read, at any depth. An
    offset at or past the total gives no rows."""
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    index = spark.read.parquet(f"{folder}/index").first()
    schema = StructType.fromJson(json.loads(index.schema))
    starts = list(accumulate((s.rows for s in index.sizes), initial=0))
    total = starts.pop()
    held = [(s.range, start) for s, start in zip(index.sizes, starts, strict=True) if start < offset + limit and start + s.rows > offset]
    rows = spark.read.schema(schema).parquet(f"{folder}/rows").where(F.col("_range").isin([r for r, _ in held]))
    # Added to a row's id, this gives its position.
    shifts = spark.createDataFrame([(r, start + 1 - (r << 33)) for r, start in held], "_range int, _shift long")
    page = rows.join(F.broadcast(shifts), "_range").withColumn("position", F.col("_row") + F.col("_shift"))
    return page.where(F.col("position").between(offset + 1, offset + limit)).orderBy("position").select(
        *schema.fieldNames()[:-2],
        "position",
        F.lit(total).cast("long").alias("total_count"),
        F.lit(offset + limit < total).alias("has_more"),
    )


# --------------------------------------------------------------------- paged sources
def read_pages(
    spark: SparkSession,
    keys: Sequence[str],
    fetch: Callable[[str, int, int], pd.DataFrame],
    schema: StructType,
    page_size: int = PAGE_SIZE,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Read a paged source for every one of ``keys`` (dates, periods or codes).

    Each key is a partition of the source: its task asks ``fetch(key, offset, page_size)`` for
    successive pages until one is short or empty, and hands each on as it comes, so a task
    holds one page. A key whose ``max_pages``-th page is still full fails the job: the source
    is larger than expected, or repeats itself, and a part of it must not pass for the
    whole. The output has ``schema`` plus the ``key`` and the ``page`` number each row came
    from."""
    full = StructType([StructField("key", StringType()), StructField("page", IntegerType()), *schema.fields])
    wanted, names, layout = sorted(set(map(str, keys))), schema.fieldNames(), to_arrow_schema(full)

    class Reader(DataSourceReader):
        def partitions(self) -> Sequence[InputPartition]:
            return [InputPartition(key) for key in wanted]

        def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
            for page in range(max_pages):
                rows = fetch(partition.value, page * page_size, page_size)
                if len(rows):
                    frame = rows[names].assign(key=partition.value, page=page)
                    yield from pa.Table.from_pandas(frame[full.fieldNames()], layout, preserve_index=False).to_batches()
                if len(rows) < page_size:
                    return
            raise RuntimeError(f"key {partition.value!r} still has rows after {max_pages} pages of {page_size}")

    class Pages(DataSource):
        @classmethod
        def name(cls) -> str:
            return "vendor_pages"

        def schema(self) -> StructType:
            return full

        def reader(self, schema: StructType) -> DataSourceReader:
            return Reader()

    if not wanted:
        return spark.createDataFrame([], full)
    spark.dataSource.register(Pages)
    return spark.read.format(Pages.name()).load()
