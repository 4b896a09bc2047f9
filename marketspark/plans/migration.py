"""Move a store with one file per trading day into tables stored by month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.dates import parse_yyyymmdd
from marketspark.sources.lake import Lake, cut_lineage, union_all
from marketspark.sources.schemas import RAW

DAY_FILE_DATASETS = ("daily", "adj_factor", "moneyflow", "suspend_d", "us_daily")


def month_digests(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per ``month``: the number of rows and a digest that is equal for the same rows, each as
    often, in any order.

    Two 64-bit hashes of every row are summed, so rows are compared where they are read and
    only sums are shuffled. A hash alone passes over nulls, so each column's null flag goes in."""
    values = [c for name in columns for c in (F.col(name), F.col(name).isNull())]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)"))
    return rows.groupBy("month").agg(F.count("*").alias("n_rows"), F.struct(total(1), total(2)).alias("digest"))


def migrate_day_files(spark: SparkSession, store_root: str, lake_root: str, datasets: Sequence[str] = DAY_FILE_DATASETS) -> DataFrame:
    """Carry every row and column of ``store_root/<dataset>/**`` into a lake table by month, and
    return per dataset and month the day files, the rows read back and whether they are intact.

    The old store is only read. Months are written whole, so running again, also after a stop,
    gives the same tables. A month whose rows differ afterwards fails the job."""
    lake, reports = Lake(spark, lake_root), []
    day = parse_yyyymmdd("trade_date")
    for name in datasets:
        reader = spark.read.option("recursiveFileLookup", "true")
        old = (reader.schema(RAW[name]) if name in RAW else reader).parquet(f"{store_root.rstrip('/')}/{name}")
        columns = old.columns
        lake.write_by_month(old, name, day)
        month = F.trunc(day, "month").alias("month")
        before = month_digests(old.select("*", month), columns).withColumnsRenamed({"n_rows": "old_rows", "digest": "old_digest"})
        files = old.select(month, F.col("_metadata.file_path").alias("file")).distinct().groupBy("month").agg(F.count("*").alias("n_files"))
        after = month_digests(lake.read_table(name).select("*", month), columns)
        intact = F.coalesce((F.col("n_rows") == F.col("old_rows")) & (F.col("digest") == F.col("old_digest")), F.lit(False))
        report = files.join(before, "month").join(after, "month", "left")
        reports.append(report.select(F.lit(name).alias("dataset"), "month", "n_files", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), intact.alias("intact")))
    found = cut_lineage(union_all(reports))
    broken = found.where("not intact").orderBy("dataset", "month").take(10)
    if broken:
        raise RuntimeError("months that did not arrive unchanged: " + ", ".join(f"{r.dataset} {r.month:%Y-%m}" for r in broken))
    return found
