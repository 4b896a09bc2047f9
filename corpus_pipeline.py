"""Prepare a corpus for training: drop toxic documents, near-duplicates and benchmark
passages, mix the sources and deal the result to shards.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's
result as Parquet under the shared checkpoint directory and reads it back, so a lost
executor repeats part of one stage and no plan grows over several.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.decontaminate import without_leaks
from marketspark.llm.mixing import mix_sources, mixed_documents
from marketspark.llm.near_duplicates import near_duplicate_classes
from marketspark.llm.queries import TOXIC_SCORE
from marketspark.llm.sharding import in_shards
from marketspark.llm.toxicity import train_toxicity, without_toxic
from marketspark.sources.lake import cut_lineage


def _written_order(docs: DataFrame) -> Column:
    """A number that grows in the order in which the rows of ``docs`` were written: by part
    file and place in it. Rows that come from no file keep the order they have."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return F.monotonically_increasing_id()
    part = lambda pattern: F.coalesce(F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("long"), F.lit(0))
    return F.shiftleft(part(r"part-(\d+)"), 43) + F.shiftleft(part(r"\.?-?c(\d+)\."), 33) + F.col("_metadata.row_index")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose most toxic window scores below the limit. The model learns from the
    labelled documents among ``docs``; without any, all stay."""
    return without_toxic(docs, train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near-duplicates. Ids may be null or repeated, so rows
    are stored with a key of their own."""
    keyed = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))
    copies = near_duplicate_classes(keyed, "_row").where("_row != class_id").select("_row")
    return keyed.join(copies, "_row", "left_anti").drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out as their source's share asks. Rows that
    repeat an id come together."""
    return mixed_documents(docs, cut_lineage(mix_sources(docs)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``shard``, and their ``position`` in the training order in which
    they were written; each shard is sorted by it."""
    return in_shards(docs.withColumn("position", _written_order(docs)), order_col="position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
