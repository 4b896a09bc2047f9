"""File-level reads: datasets whose files drifted in columns or physical types, and
lake copies compared file by file."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from marketspark.sources.lake import Lake, _hadoop_fs

#: Bytes of a file that a task holds while hashing it.
CHUNK_BYTES = 8 << 20

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_NUMERIC = (*_INTEGRAL, FloatType, DoubleType)


def list_data_files(spark: SparkSession, root: str) -> list[str]:
    """Data files under ``root`` (recursively), skipping hidden files and folders whose
    names start with ``.`` or ``_``. Only file-system metadata is read."""
    fs, jpath = _hadoop_fs(spark, root)
    out, stack = [], [jpath]
    while stack:
        for st in fs.listStatus(stack.pop()):
            name = st.getPath().getName()
            if name.startswith((".", "_")):
                continue
            if st.isDirectory():
                stack.append(st.getPath())
            else:
                out.append(st.getPath().toString())
    return sorted(out)


def _wider(a: DataType, b: DataType) -> DataType:
    if a == b:
        return a
    if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
        return LongType()
    if isinstance(a, _NUMERIC) and isinstance(b, _NUMERIC):
        return DoubleType()
    return StringType()


def unified_schema(schemas: Sequence[StructType]) -> StructType:
    """Columns in order of first appearance; a column whose types differ takes the wider
    one (integers to long, mixed numbers to double, anything else to string)."""
    types: dict[str, DataType] = {}
    for s in schemas:
        for f in s.fields:
            types[f.name] = _wider(types[f.name], f.dataType) if f.name in types else f.dataType
    return StructType([StructField(n, t, True) for n, t in types.items()])


def _arrow_location(path: str) -> tuple[object, str]:
    """A pyarrow file system and path for a Hadoop-style file URI."""
    import pyarrow.fs as pafs

    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:"):]
    return pafs.FileSystem.from_uri(path)


def footer_fingerprints(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """``(path, fingerprint)`` of every file: its physical Parquet schema (names, types
    and nullability, without key-value metadata) as text.

    The footers are read by the tasks of one job, a few hundred files per task, rather
    than one by one on the driver."""
    import pyarrow.parquet as pq

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = []
            for path in batch["path"]:
                fs, inner = _arrow_location(path)
                schema = pq.read_schema(inner, filesystem=fs).remove_metadata()
                prints.append(schema.to_string(show_field_metadata=False, show_schema_metadata=False))
            yield pd.DataFrame({"path": batch["path"], "fingerprint": prints})

    slices = max(1, min(len(files) // 200 + 1, spark.sparkContext.defaultParallelism * 4))
    paths = spark.createDataFrame(pd.DataFrame({"path": list(files)})).repartition(slices)
    return paths.mapInPandas(read, "path string, fingerprint string")


def group_by_footer(spark: SparkSession, files: Sequence[str]) -> list[tuple[StructType, list[str]]]:
    """Files grouped by physical schema, each group with the Spark schema of its files.

    Footers are fingerprinted in one distributed job, and Spark reads one footer per
    distinct fingerprint. A footer that cannot be read fails the job."""
    rows = footer_fingerprints(spark, files).groupBy("fingerprint").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    grouped = [list(r["paths"]) for r in sorted(rows, key=lambda r: r["paths"][0])]
    return [(spark.read.parquet(paths[0]).schema, paths) for paths in grouped]


def read_drifting(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """Read every data file under ``root`` although files differ in columns and physical
    types: files are grouped by their own schema (see :func:`group_by_footer`), each group
    is read with that schema, columns are aligned by name and cast to ``schema`` (default:
    :func:`unified_schema`), and missing columns are NULL."""
    files = list_data_files(spark, root)
    if not files:
        raise FileNotFoundError(f"no data files under {root}")
    groups = group_by_footer(spark, files)
    # Partition columns are in the folder names: the root tells Spark which they are.
    groups = [(spark.read.option("basePath", root).parquet(paths[0]).schema, paths) for _, paths in groups]
    target = schema or unified_schema([s for s, _ in groups])
    parts = []
    for s, paths in groups:
        df = spark.read.schema(s).option("basePath", root).parquet(*paths)
        parts.append(
            df.select(
                *[
                    (F.col(t.name).cast(t.dataType) if t.name in s.fieldNames() else F.lit(None).cast(t.dataType)).alias(t.name)
                    for t in target.fields
                ]
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _relative(path_col: str, root: str) -> F.Column:
    root = root.rstrip("/")
    bare = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    return F.regexp_extract(F.col(path_col), "^(?:[a-z]+:)?" + _escape(bare) + "/(.*)$", 1)


def _escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)


def file_sizes(spark: SparkSession, root: str) -> DataFrame:
    """``(path, size, modified)`` of every data file under ``root``, from metadata alone."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    return files.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))


def _with_digest(files: DataFrame) -> DataFrame:
    """``files`` with the SHA-256 of each; tasks read in chunks, so a file may have any size."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path in batch["path"]:
                fs, inner = _arrow_location(path)
                total = hashlib.sha256()
                with fs.open_input_stream(inner) as stream:
                    while chunk := stream.read(CHUNK_BYTES):
                        total.update(chunk)
                found.append(total.hexdigest())
            yield batch.assign(digest=found)

    return files.mapInPandas(digest, StructType([*files.schema.fields, StructField("digest", StringType())]))


def file_inventory(spark: SparkSession, root: str, by: str = "size", manifest: str | None = None) -> DataFrame:
    """``(path, size, digest)`` of every data file under ``root``, paths relative to it.
    ``by="size"`` reads metadata only; ``by="hash"`` adds a SHA-256 digest.

    With ``manifest``, a folder of its own for each root, digests are kept there: the next
    inventory hashes only files whose size or time of change differs from the last one."""
    files, relative = file_sizes(spark, root), _relative("path", root).alias("path")
    if by != "hash":
        return files.select(relative, "size", F.lit(None).cast("string").alias("digest"))
    if manifest is None:
        return _with_digest(files).select(relative, "size", "digest")
    store = Lake(spark, manifest)
    if store.snapshot_version("files") is None:
        found = _with_digest(files)
    else:
        known = files.join(store.read_snapshot("files"), ["path", "size", "modified"], "left")
        found = known.where("digest is not null").unionByName(_with_digest(known.where("digest is null").drop("digest")))
    store.write_snapshot(found, "files", keep_previous_if_empty=False)
    return store.read_snapshot("files").select(relative, "size", "digest")


def key_ranges(files: DataFrame) -> DataFrame:
    """``files`` (``path`` and the name of a ``key`` column) with the least and greatest key of
    each Parquet file as text, from the statistics in its footer. ``known`` is false where a
    row group with keys has none."""
    import pyarrow.parquet as pq

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path, key in zip(batch["path"], batch["key"], strict=True):
                fs, inner = _arrow_location(path)
                footer, lows, highs, known = pq.read_metadata(inner, filesystem=fs), [], [], True
                at = footer.schema.names.index(key) if key in footer.schema.names else None
                for group in range(footer.num_row_groups if at is not None else 0):
                    column = footer.row_group(group).column(at)
                    stats = column.statistics
                    if stats is not None and stats.has_min_max:
                        lows.append(str(stats.min))
                        highs.append(str(stats.max))
                    elif stats is None or stats.null_count != column.num_values:
                        known = known and not column.num_values
                found.append((min(lows, default=None), max(highs, default=None), known))
            yield batch.assign(low=[f[0] for f in found], high=[f[1] for f in found], known=[f[2] for f in found])

    added = [StructField("low", StringType()), StructField("high", StringType()), StructField("known", BooleanType())]
    return files.mapInPandas(read, StructType([*files.schema.fields, *added]))


def diff_file_sets(left: DataFrame, right: DataFrame, by: str = "size") -> DataFrame:
    """``(path, status, left_size, right_size)``: ``same``, ``changed`` (size, or digest
    when ``by="hash"``), ``missing`` (only in ``left``) or ``extra`` (only in ``right``)."""
    l, r = left.alias("l"), right.alias("r")
    j = l.join(r, F.col("l.path") == F.col("r.path"), "full_outer")
    same = (F.col("l.size") == F.col("r.size")) & (
        (F.col("l.digest") == F.col("r.digest")) if by == "hash" else F.lit(True)
    )
    status = (
        F.when(F.col("r.path").isNull(), F.lit("missing"))
        .when(F.col("l.path").isNull(), F.lit("extra"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return j.select(
        F.coalesce(F.col("l.path"), F.col("r.path")).alias("path"),
        status.alias("status"),
        F.col("l.size").alias("left_size"),
        F.col("r.size").alias("right_size"),
    )


def diff_lakes(spark: SparkSession, left_root: str, right_root: str, by: str = "size", manifests: tuple[str, str] | None = None) -> DataFrame:
    """Compare two lake copies file by file. ``manifests`` are folders that keep the digests of
    either side, so that the next comparison hashes only files that changed."""
    left, right = manifests or (None, None)
    return diff_file_sets(file_inventory(spark, left_root, by, left), file_inventory(spark, right_root, by, right), by)
