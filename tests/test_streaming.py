"""Streams equal the batch load of the same rows, whatever the batches, order and restarts."""

import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketspark.operators import bars as bar_ops
from marketspark.operators import loadlog
from marketspark.sources.vendor import read_vendor
from marketspark.streaming import latest as S


def _stage(df, folder, parts, order_col, descending):
    """Split ``df`` into ``parts`` files ordered so that newer rows arrive first."""
    order = F.col(order_col).desc() if descending else F.col(order_col)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/batch-{i:03d}")
    return [f"{folder}/batch-{i:03d}" for i in range(1, parts + 1)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("parts", [1, 4])
def test_daily_stream_equals_batch_with_restart(spark, odd_dir, tmp_path, parts):
    raw = read_vendor(spark, odd_dir, "daily")
    staged = tmp_path / "staged"
    files = _stage(raw, str(staged), parts, "fetched_at", descending=True)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    lake, ckpt = str(tmp_path / "lake"), str(tmp_path / "ckpt")
    half = max(1, parts // 2)
    for f in files[:half]:
        for p in (staged / f.rsplit("/", 1)[1]).glob("*.parquet"):
            shutil.copy(p, incoming / f"{f.rsplit('/', 1)[1]}-{p.name}")
    S.stream_daily_latest(spark, str(incoming), lake, ckpt)
    for f in files[half:]:
        for p in (staged / f.rsplit("/", 1)[1]).glob("*.parquet"):
            shutil.copy(p, incoming / f"{f.rsplit('/', 1)[1]}-{p.name}")
    got = S.stream_daily_latest(spark, str(incoming), lake, ckpt)
    want, _ = bar_ops.clean_daily(raw)
    assert _rows(got) == _rows(want.select(*got.columns))
    # A run with nothing new changes nothing.
    assert _rows(S.stream_daily_latest(spark, str(incoming), lake, ckpt)) == _rows(got)


def test_load_state_stream_keeps_newest(spark, odd_dir, tmp_path):
    raw = read_vendor(spark, odd_dir, "ingestion_state")
    incoming = str(tmp_path / "incoming")
    _stage(raw, incoming, 3, "updated_at", descending=True)
    got = S.stream_load_state(spark, incoming + "/*", str(tmp_path / "lake"), str(tmp_path / "ckpt"))
    want = loadlog.latest_load_state(raw)
    assert _rows(got) == _rows(want.select(*got.columns))
