"""Exact copies, filter audits and vector codes against brute force. All rows are made up."""

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketspark.llm.exact_copies import EXACT_COPIES_SQL, CuckooIndex, Entry, digest_rows, exact_copies, update_index
from marketspark.llm.filter_audit import audit_filters, failing_keys
from marketspark.llm.hot_keys import join_groups
from marketspark.llm.queries import document_copies
from marketspark.llm.vector_codes import encode_vectors
from tests.oracle import assert_same_rows


def digest(n: int) -> bytes:
    return hashlib.sha256(str(n).encode()).digest()


def test_cuckoo_index_grows_and_forgets():
    index = CuckooIndex(2)
    for n in range(3000):
        index.insert(Entry(digest(n), n, 0, 1))
        index.insert(Entry(digest(n), n + 5, 0, 2))
    assert index.buckets >= 1024 and len(index.entries()) == 3000
    assert all(index.find(digest(n)) == (digest(n), n, 0, 3) for n in range(3000))
    for n in range(0, 3000, 2):
        index.delete(digest(n), n)
    index.delete(digest(1), 6)
    assert [index.find(digest(n)) is None for n in range(3000)] == [n % 2 == 0 for n in range(3000)]
    assert index.find(digest(1)).copies == 2 and index.find(digest(5000)) is None
    # Digests whose marks and buckets agree are told apart by the stored digest.
    same = [b"\1" * 8 + bytes([n]) * 24 for n in range(8)]
    for n, d in enumerate(same):
        index.insert(Entry(d, n, 0, 1))
    assert [index.find(d).keep_id for d in same] == list(range(8))


COPIES = [(9, "a b"), (4, "a \t\n b"), (7, "A b"), (1, None), (2, ""), (3, " "), (5, "\r\n"), (6, "é" * 30000), (8, "é" * 30000), (4, "a b"), (None, "a b"), (None, "only"), (11, "a b")]


def expected_copies(rows):
    groups = {}
    for i, text in rows:
        key = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups.setdefault(key, []).append(i)
    return {hashlib.sha256(k.encode()).hexdigest(): (min((i for i in ids if i is not None), default=None), len(ids)) for k, ids in groups.items()}


def test_copies_match_brute_force(spark):
    rows = COPIES + [(100 + i, "hot text") for i in range(2500)] + [(5000 + i, f"text {i % 700}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit(1)).repartition(5)
    found, expected = exact_copies(docs).collect(), expected_copies(rows)
    assert len(found) == len(rows)
    assert all((r.keep_id, r.group_size) == expected[r.text_sha256] for r in found)
    kept = [r for r in found if r.kept]
    assert sorted(r.text_sha256 for r in kept) == sorted(expected) and all(r.doc_id == r.keep_id for r in kept)
    assert exact_copies(docs.limit(0)).count() == 0


def test_copies_match_sql(spark, sf001):
    assert_same_rows(document_copies(spark, sf001), EXACT_COPIES_SQL, sf001)


def test_index_is_kept_up_to_date(spark):
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    index = update_index(added=digest_rows(table([(1, "a"), (2, "b"), (3, "b")])))
    later = {r.doc_id: (r.keep_id, r.kept) for r in exact_copies(table([(10, "a"), (11, "c"), (12, "b")]), index=index).collect()}
    assert later == {10: (1, False), 11: (11, True), 12: (2, False)}
    index = update_index(added=digest_rows(table([(20, "a")])), removed=digest_rows(table([(1, "a"), (3, "b"), (4, "unknown")])), index=index)
    assert {r.keep_id: r.copies for r in index.collect()} == {20: 1, 2: 1}


def test_joined_groups_keep_every_row(spark):
    keys = ["hot"] * 4000 + [f"k{i % 900}" for i in range(3000)] + [None]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    groups = rows.where("key is not null").groupBy("key").agg(F.count("*").alias("n"))
    found = join_groups(rows, groups, "key", "n")
    assert found.count() == 7000 and found.where("key = 'hot' and n = 4000").count() == 4000


def audit_by_hand(docs, labels):
    texts = {i: t or "" for i, t, _ in docs}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in texts.items()}
    fails = {
        "A": {i for i in texts if len(words[i]) < 50},
        "B": {i for i in texts if 100 * len(set(words[i])) < 65 * len(words[i])},
        "C": {i for i, t in texts.items() if 100 * len(re.findall("[A-Z]", t)) > 5 * len(t)},
        "D": {i for i, t in texts.items() if re.search(r"[#$%&*|]", t)},
        "E": {i for i, t in texts.items() if any(t == u and j < i for j, u in texts.items())},
    }
    good, toxic = ({i for i, q, t in labels if (q, t)[k] == 1} for k in (0, 1))
    rows, parts = {}, {}
    for i, _, source in docs:
        parts.setdefault(source or "", set()).add(i)
    for part, members in parts.items():
        shapley = dict.fromkeys(fails, 0)
        for order in itertools.permutations("ABCDE"):
            left = set(members)
            for step, f in enumerate(order, 1):
                gone, own = left & fails[f], members & fails[f]
                unique = own - set().union(*(fails[o] for o in fails if o != f))
                redundant = own - left
                left -= gone
                shapley[f] += len(gone)
                rows[part, "".join(order), step] = [len(left), len(gone), len(redundant), len(unique), len(gone & good), len(gone & toxic)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return rows


def test_audit_matches_brute_force(spark):
    random.seed(3)
    docs = []
    for i in range(240):
        words = [random.choice("abcdefghij") * random.randint(1, 9) for _ in range(random.choice([0, 10, 49, 50, 60, 90]))]
        text = " ".join(w.upper() if random.random() < i % 3 * 0.05 else w for w in words) + random.choice(["", "", "#", "\t\n"])
        docs.append((i, docs[random.randrange(i)][1] if i and random.random() < 0.3 else text, random.choice(["x", "y", None, ""])))
    docs += [(300, None, "x"), (301, "É" * 40 + "é w" * 50, "y"), (302, "w " * 20000, "z")]
    labels = [(i, random.choice([0, 1, None]), random.choice([0, 1])) for i in range(0, 300, 2)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("key", F.lit(1)).withColumn("good", F.lit("x"))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = audit_filters(*failing_keys(table, marks)).collect()
    expected = audit_by_hand(docs, labels)
    assert len(found) == len(expected) == 600 * 4
    for r in found:
        assert list(r)[3:] == expected[r.part, r.filter_order, r.step], (r, expected[r.part, r.filter_order, r.step])
    assert audit_filters(*failing_keys(table.limit(0), marks)).count() == 0


def test_audit_takes_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "w", "x"), (None, "w", "x"), (1, "w", "x"), (1, "w", "x"), (2, "w", "x")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    row = audit_filters(*failing_keys(docs, labels)).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed, row.good_lost) == (4, 1, 0)


def codes_by_hand(rows, parts, entries, rounds=2):
    used = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    cut = np.array([[math.floor(256 * x) for x in r[1]] for r in used]).reshape(len(used), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    assign = lambda: ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(rounds):
        code = assign().argmin(axis=2)
        for k in range(parts):
            for e in range(books.shape[1]):
                if (code[:, k] == e).any():
                    books[k, e] = cut[code[:, k] == e, k].sum(axis=0) // (code[:, k] == e).sum()
    far = assign()
    code, error = far.argmin(axis=2), far.min(axis=2).sum(axis=1)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    labels = {}
    for r, e in zip(used, error):
        labels[r[2]] = labels.get(r[2], 0) + int(e)
    return {r[0]: ("".join(f"{c:02x}" for c in row), int(e), labels[r[2]], digest) for r, row, e in zip(used, code, error)}


@pytest.mark.parametrize(("number", "entries"), [(3000, 64), (3000, 5), (7, 64), (1, 64)])
def test_codes_match_brute_force(spark, number, entries):
    draw = np.random.default_rng(5)
    # Few distinct values make many ties between entries.
    values = np.round(draw.normal(size=(number, 8)) * draw.choice([0.02, 0.5], size=(number, 1)), 2)
    rows = [(i * 3, v.tolist(), int(i % 7) if i % 7 else None) for i, v in enumerate(values)]
    odd = [(-1, None, 1), (-2, [None] * 8, 1), (-3, [float("nan")] * 8, 2), (-4, [1.0] * 7 + [float("inf")], 3), (-5, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("id", F.lit(0)).repartition(3)
    found = {r.vec_id: tuple(r)[1:] for r in encode_vectors(table, parts=2, entries=entries).collect()}
    assert found == codes_by_hand(rows, 2, entries)


def test_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert encode_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [0.5] * 16, 1), (1, [0.5] * 16, 1), (None, [3e38] * 16, None), (2, [0.5] * 3, 1)]
    found = encode_vectors(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == 3 and all(r.error == 0 for r in found)
