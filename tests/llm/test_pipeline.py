"""Each stage of the corpus pipeline on a few planted documents. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from marketspark.sources.lake import cut_lineage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels that mark every fifth document as toxic, and a benchmark of one item."""
    root, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(2)
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, prose(rng, 40))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def table(spark, rows):
    return cut_lineage(spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA))


def texts(df):
    return sorted(str(r.text) for r in df.collect())


def test_toxic_rows_go_whatever_their_id(spark, folder):
    rng = random.Random(3)
    rows = [(i, prose(rng, 60) + (" grobian lumpen" if i % 5 == 0 else ""), "a") for i in range(300)]
    odd = [(None, prose(rng, 60) + " lumpen grobian", "a"), (7, prose(rng, 30) + " grobian lumpen", "a"), (None, prose(rng, 60), "a"), (8, None, "a")]
    docs = table(spark, rows + odd)
    kept = pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert texts(kept) == sorted(str(t) for _, t, _ in rows + odd if "lumpen" not in (t or ""))
    assert pipeline.drop_toxic(spark, docs.limit(0), folder).count() == 0


def test_one_of_each_near_duplicate_class_stays(spark, folder):
    rng = random.Random(4)
    base = [prose(rng, 80) for _ in range(20)]
    rows = [(i, t, "a") for i, t in enumerate(base)] + [(100 + i, t + " more", "b") for i, t in enumerate(base)] + [(5, base[5], "a"), (None, base[6], "a"), (None, None, "a")]
    kept = pipeline.drop_near_duplicates(spark, table(spark, rows), folder).collect()
    assert len(kept) == 21 and {(r.text or "None").removesuffix(" more") for r in kept} == {*base, "None"}


def test_leaked_passages_go(spark, folder):
    rng, item = random.Random(5), spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    clean = [(i, prose(rng, 100), "a") for i in range(20)]
    leaks = [(50, prose(rng, 50) + " " + item + " " + prose(rng, 50), "a"), (None, item, "a")]
    assert texts(pipeline.drop_benchmark_leaks(spark, table(spark, clean + leaks), folder)) == sorted(t for _, t, _ in clean)


def test_shards_keep_the_training_order(spark, folder):
    rng = random.Random(6)
    docs = table(spark, [(i, prose(rng, 5 + i % 40), "abc"[i % 3]) for i in range(400)])
    mixed = pipeline.mix(spark, docs, folder)
    assert mixed.columns == docs.columns
    order = [r.doc_id for r in mixed.collect()]
    found = pipeline.shard(spark, cut_lineage(mixed), folder).collect()
    assert [r.doc_id for r in sorted(found, key=lambda r: r.position)] == order
    assert [(r.shard, r.position) for r in found] == sorted((r.shard, r.position) for r in found)
    assert pipeline.shard(spark, docs.limit(0), folder).count() == 0
    assert pipeline.shard(spark, spark.createDataFrame([(1, "x")], "doc_id long, text string").withColumn("shard", F.lit(0)), folder).count() == 1
