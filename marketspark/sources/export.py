"""Result sinks: CSV with a header and JSON lines with missing values dropped.

Both are plain distributed writes (one file per task); reading the folder back gives the
exported rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.numeric import nan_to_null_all

# A quoted empty field is read back as this marker so it can be told apart from NULL
# (an unquoted empty field); the marker is then mapped back to the empty string.
_EMPTY_MARKER = "\u0001"


def _csv_options(writer_or_reader):
    return (
        writer_or_reader.option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV with a header line. NULL is written as an unquoted empty
    field and the empty string as ``""``; fields holding commas, quotes or line breaks are
    quoted, with quotes doubled; leading and trailing spaces are kept."""
    _csv_options(df.write.mode("overwrite")).option("emptyValue", '""').csv(path)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an :func:`export_csv` folder back as strings, NULL and empty kept apart."""
    raw = _csv_options(spark.read).option("multiLine", True).option("emptyValue", _EMPTY_MARKER).csv(path)
    return raw.select(*[F.when(F.col(c) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(c)).alias(c) for c in raw.columns])


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines: one object per row, NULL and NaN fields left out."""
    nan_to_null_all(df).write.mode("overwrite").option("ignoreNullFields", True).json(path)


def read_json_records(spark: SparkSession, path: str, key_fields: tuple[str, ...] = ()) -> DataFrame:
    """Read an :func:`export_json` folder back as ``record`` text, with ``key_fields``
    extracted from each record."""
    text = spark.read.text(path).withColumnRenamed("value", "record")
    keys = [F.get_json_object("record", f"$.{k}").alias(k) for k in key_fields]
    return text.select(*keys, "record")
