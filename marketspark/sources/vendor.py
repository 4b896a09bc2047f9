"""Vendor tables as landed: one Parquet dataset per table under a source root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.sources.schemas import RAW


def table_path(root: str, name: str) -> str:
    """Location of a landed vendor table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_vendor(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed vendor table with its declared schema (unknown tables are inferred)."""
    reader = spark.read
    schema = RAW.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
