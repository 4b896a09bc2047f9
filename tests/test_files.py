"""Drifting-schema reads, file-set diffs and paged sources on small inputs built here."""

import time

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketspark.sources import files
from marketspark.sources.export import export_csv, read_csv_export
from marketspark.sources.lake import Lake
from marketspark.sources.pages import read_page, read_pages, store_sorted


def test_read_drifting_aligns_by_name(spark, tmp_path):
    root = str(tmp_path / "ds")
    spark.createDataFrame([("A", 1, 2.0)], "code string, vol long, amount double").write.parquet(f"{root}/a")
    spark.createDataFrame([("B", 1.5)], "code string, vol double").write.parquet(f"{root}/b")
    spark.createDataFrame([(3, "C", "x")], "vol int, code string, note string").write.parquet(f"{root}/c")
    spark.createDataFrame([("HIDDEN", 9, 9.0)], "code string, vol long, amount double").write.parquet(f"{root}/.tmp")
    got = files.read_drifting(spark, root)
    assert dict(got.dtypes) == {"code": "string", "vol": "double", "amount": "double", "note": "string"}
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [("A", 1.0, 2.0, None), ("B", 1.5, None, None), ("C", 3.0, None, "x")]


def test_footer_fingerprints_group_files_by_physical_schema(spark, tmp_path):
    root = str(tmp_path / "fp")
    spark.range(40).selectExpr("cast(id as string) as code", "id as vol").repartition(4).write.parquet(f"{root}/a")
    spark.range(10).selectExpr("cast(id as string) as code", "cast(id as double) as vol").repartition(2).write.parquet(f"{root}/b")
    paths = files.list_data_files(spark, root)
    prints = {r.path: r.fingerprint for r in files.footer_fingerprints(spark, paths).collect()}
    assert set(prints) == set(paths) and len(paths) == 6
    assert len(set(prints.values())) == 2
    groups = files.group_by_footer(spark, paths)
    assert sorted(len(g) for _, g in groups) == [2, 4]
    assert {schema["vol"].dataType.simpleString() for schema, _ in groups} == {"bigint", "double"}


def test_diff_file_sets_statuses(spark):
    schema = "path string, size long, digest string"
    left = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("c", 3, "z")], schema)
    right = spark.createDataFrame([("a", 1, "x"), ("b", 2, "q"), ("d", 4, "w")], schema)
    by_size = {r.path: r.status for r in files.diff_file_sets(left, right, "size").collect()}
    assert by_size == {"a": "same", "b": "same", "c": "missing", "d": "extra"}
    by_hash = {r.path: r.status for r in files.diff_file_sets(left, right, "hash").collect()}
    assert by_hash["b"] == "changed"


def test_file_inventory_relative_paths(spark, tmp_path):
    root = str(tmp_path / "lake")
    spark.range(3).write.parquet(f"{root}/t")
    inv = files.file_inventory(spark, root, "hash").collect()
    assert inv and all(r.path.startswith("t/") and r.size > 0 and len(r.digest) == 64 for r in inv)


def test_known_files_are_not_hashed_again(spark, tmp_path):
    root, manifest = str(tmp_path / "lake"), str(tmp_path / "manifest")
    spark.range(3).coalesce(1).write.parquet(f"{root}/a")
    first = {r.path: r.digest for r in files.file_inventory(spark, root, "hash", manifest).collect()}
    assert first == {r.path: r.digest for r in files.file_inventory(spark, root, "hash").collect()}
    # Marked digests show which ones come from the manifest.
    store = Lake(spark, manifest)
    store.write_snapshot(store.read_snapshot("files").withColumn("digest", F.lit("kept")), "files")
    spark.range(5).coalesce(1).write.parquet(f"{root}/b")
    second = {r.path[0]: r.digest for r in files.file_inventory(spark, root, "hash", manifest).collect()}
    assert second["a"] == "kept" and len(second["b"]) == 64
    same = files.diff_lakes(spark, root, root, "hash", (manifest, manifest)).collect()
    assert {r.status for r in same} == {"same"} and len(same) == 2


def test_read_pages_until_short_page(spark, tmp_path):
    store = {"k1": list(range(7)), "k2": [], "k3": list(range(4))}

    def fetch(key, offset, limit):
        (tmp_path / f"{key}-{offset}-{time.time_ns()}").touch()
        return pd.DataFrame({"v": store[key][offset : offset + limit]})

    got = read_pages(spark, ["k1", "k2", "k3", "k1"], fetch, StructType([StructField("v", LongType())]), page_size=2)
    rows = got.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.key, r.v) for r in rows) == [("k1", v) for v in range(7)] + [("k3", v) for v in range(4)]
    assert max(r.page for r in rows) == 3 and len({r.task for r in rows}) == 2
    asked = sorted(p.name.rsplit("-", 1)[0] for p in tmp_path.iterdir())
    assert asked == ["k1-0", "k1-2", "k1-4", "k1-6", "k2-0", "k3-0", "k3-2", "k3-4"]
    assert read_pages(spark, [], fetch, got.schema).count() == 0


def test_a_page_reads_its_own_ranges(spark, tmp_path):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("n"), F.lit("x").alias("s")).repartition(7)
    folder = store_sorted(rows, [F.col("n").desc()], ["n", "s"], str(tmp_path / "sorted"))
    page = read_page(spark, folder, 500, 3)
    assert [(r.n, r.position, r.total_count, r.has_more) for r in page.collect()] == [(499, 501, 1000, True), (498, 502, 1000, True), (497, 503, 1000, True)]
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "_range" in plan.split("PartitionFilters: [")[1].split("]")[0]
    empty = store_sorted(rows.limit(0), [F.col("n")], ["n"])
    assert read_page(spark, empty, 0, 10).count() == 0


def test_csv_doubles_quotes(spark, tmp_path):
    rows = [('say "x", y', ""), (None, 'a\\"b'), ("line\nbreak", " padded ")]
    export_csv(spark.createDataFrame(rows, "a string, b string").coalesce(1), str(tmp_path / "csv"))
    text = next((tmp_path / "csv").glob("part-*")).read_text()
    assert '"say ""x"", y"' in text
    assert sorted(map(str, map(tuple, read_csv_export(spark, str(tmp_path / "csv")).collect()))) == sorted(map(str, rows))
