"""Archives, source mix and shards. All rows are made up."""

import hashlib
import io
import struct
import zipfile

import pytest
from pyspark.sql import functions as F

from marketspark.llm.mixing import due_at, mix_sources, mixed_documents
from marketspark.llm.sharding import in_shards, shard_documents
from marketspark.llm.warc import archive_pages, parse_record, read_archives, stored_members, warc_record


def reader(data: bytes):
    return (lambda at, n: data[at : at + n]), len(data)


def test_members_of_zip64_and_refusals():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        with z.open("big", "w", force_zip64=True) as m:
            m.write(b"0123456789")
        z.writestr("small", b"abc")
        z.comment = b"note"
    data = out.getvalue()
    read, size = reader(data)
    members = stored_members(read, size)
    assert {k: read(*m) for k, m in members.items()} == {"big": b"0123456789", "small": b"abc"}
    # The same package with its directory described by 64-bit records only.
    end = data.rfind(b"PK\x05\x06")
    count, length, start = struct.unpack("<HII", data[end + 10 : end + 20])
    wide = b"PK\x06\x06" + struct.pack("<QHHIIQQQQ", 44, 45, 45, 0, 0, count, count, length, start)
    locator = b"PK\x06\x07" + struct.pack("<IQI", 0, end, 1)
    closing = b"PK\x05\x06" + struct.pack("<HHHHIIH", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    read, size = reader(data[:end] + wide + locator + closing)
    assert stored_members(read, size) == members
    with pytest.raises(ValueError, match="not a ZIP"):
        stored_members(*reader(b"no archive"))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("x", b"a" * 100)
    with pytest.raises(ValueError, match="compressed"):
        stored_members(*reader(packed.getvalue()))


def test_pages_round_trip(spark):
    large = "<p>ü</p>" * 200
    pages = [(1, "a", large), (2, "b\r\nX: y", large), (3, None, large), (4, "d", "short"), (5, "e", "short"), (6, "f", None), (7, "g", ""), (None, "h", "x")]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    found = {r.page_id: r for r in read_archives(archive_pages(docs)).collect()}
    assert set(found) == set(range(1, 8))
    for i, _, html in pages[:-1]:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert found[i].payload == (None if i in (1, 2) else payload)
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 3, 2: 3}
    assert read_archives(archive_pages(docs.limit(0))).count() == 0


def test_packages_are_read_by_several_tasks(spark):
    docs = spark.range(40).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.lit("w "), 700).alias("html"))
    packages = archive_pages(docs.repartition(8))
    read = read_archives(packages).withColumn("task", F.spark_partition_id())
    assert packages.count() > 4 and read.select("task").distinct().count() > 2 and read.count() == 40


def test_pages_that_share_an_id_keep_their_payloads(spark):
    one, two = "a" * 2000, "b" * 2000
    docs = spark.createDataFrame([(1, "u", one), (1, "v", two), (2, "w", one)], "page_id long, url string, html string")
    found = sorted((r.url, r.record_type, r.refers_to) for r in read_archives(archive_pages(docs)).collect())
    assert found == [("u", "revisit", 2), ("v", "response", None), ("w", "response", None)]


def test_records_have_a_date():
    fields, block = parse_record(warc_record(3, "u", b"x", "0", None, "2024-01-02T03:04:05Z"))
    assert fields["WARC-Date"] == "2024-01-02T03:04:05Z" and block == b"x"


def expected_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 50)), ["b", "a", "Z", None, "é"][min(4, i % 9)]) for i in range(600)]
    rows += [(900, None, "a"), (901, " \t\n", "empty"), (902, "v " * 3000, "b"), (902, "v " * 3000, "b"), (None, "x y", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    found = mix_sources(docs).collect()
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets, taken = expected_targets(sizes), dict.fromkeys(sizes, 0)
    source_of = {r[0]: r[2] for r in rows}
    assert len(found) == len(rows)
    for r in found:
        source = source_of[r.doc_id]
        taken[source] += r.taken
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source]) and r.taken <= 3 * r["size"]
        assert (r.positions is None) == (r.taken == 0) and all(0 <= p <= 1 for p in r.positions or [])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs).collect()))
    firsts = [r.positions[0] for r in found if r.positions]
    assert firsts == sorted(firsts)
    mixed = mixed_documents(docs, mix_sources(docs))
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mix_sources(docs.limit(0)).count() == 0


def test_schedule_is_inverted(spark):
    grid = spark.range(1, 20).select((F.col("id") / 20).alias("t"), F.explode(F.array(*map(F.lit, (0.6, 1.0, 1.4)))).alias("a"))
    share = F.col("a") * F.col("t") + (1 - F.col("a")) * F.col("t") * F.col("t")
    assert grid.where(F.abs(due_at(share, F.col("a")) - F.col("t")) > 1e-9).count() == 0


def test_shards_fit_and_split_only_where_needed(spark):
    rows = [(i, "é" * (i % 40)) for i in range(800)] + [(5000, "x" * 5000), (5001, None), (None, "abc"), (7, "é" * 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bytes", F.lit("x"))
    found = shard_documents(docs, max_bytes=1500).collect()
    assert len(found) == len(rows)
    held: dict[str, int] = {}
    ids: dict[str, set] = {}
    for r in found:
        held[r.shard] = held.get(r.shard, 0) + r.text_bytes
        ids.setdefault(r.shard, set()).add(r.doc_id)
    assert all(r.shard_bytes == held[r.shard] for r in found)
    assert all(n <= 1500 or len(ids[s]) == 1 for s, n in held.items())
    names = sorted(held)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    for s in names:  # the bucket that was split to make this shard did not fit
        assert s == "b" or sum(n for t, n in held.items() if t.startswith(s[:-1])) > 1500
    assert {r.shard for r in shard_documents(docs, max_bytes=10**9).collect()} == {"b"}
    assert sorted(map(str, in_shards(docs, max_bytes=1500).drop("shard").collect())) == sorted(map(str, docs.collect()))
    assert shard_documents(docs.limit(0)).count() == 0
