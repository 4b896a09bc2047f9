"""Fingerprints, near-duplicates, repeated passages and benchmark leaks against brute force.
All texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketspark.llm.decontaminate import find_leaks, running_bits, simhashes
from marketspark.llm.fingerprints import edit_likeness, fingerprint_documents, likeness, signatures
from marketspark.llm.near_duplicates import connected, edits_within, near_duplicate_classes, word_similarity
from marketspark.llm.repeats import remove_repeats, sentences
from marketspark.llm.tokens import words

SCHEMA = "doc_id long, text string, class_id string"


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(n)]


def edit_distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_alignment_equals_edit_distance():
    rng = random.Random(5)
    for _ in range(500):
        a = [rng.randrange(4) for _ in range(rng.randint(1, 14))]
        b = a[::] if rng.random() < 0.5 else [rng.randrange(4) for _ in range(rng.randint(1, 14))]
        b.insert(rng.randrange(len(b) + 1), 9)
        most, truth = rng.randrange(9), edit_distance(a, b)
        assert edits_within(np.array(a), np.array(b), most) == (truth if truth <= most else None)


def test_classes_match_all_pairs(spark):
    rng = random.Random(6)
    rows: list[tuple[int, str | None]] = []
    for _ in range(25):
        base = prose(rng, rng.randint(40, 120))
        for _ in range(rng.randint(1, 5)):
            copy = base[:]
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    template = " ".join(prose(rng, 30))  # shared by texts that are otherwise different
    rows += [(len(rows) + i, template + " " + " ".join(prose(rng, 60))) for i in range(20)]
    spelled = [words([t]).hashes for _, t in rows]
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if word_similarity(spelled[i], spelled[j], 0.8) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    odd = [(9000, None, "x"), (9001, ""), (9002, ""), (9003, "?!"), (None, "text"), (0, rows[0][1])]
    docs = spark.createDataFrame([(*r, "x")[:3] for r in [*rows, *odd]], SCHEMA)
    result = near_duplicate_classes(docs).collect()
    found = {r.doc_id: r.class_id for r in result}
    assert len(result) == len(rows) + len(odd)
    assert [found[i] for i in range(len(rows))] == root
    assert (found[9000], found[9001], found[9002], found[9003], found[None]) == (9000, 9001, 9001, 9003, None)
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_one_large_group_is_one_class(spark):
    rng = random.Random(7)
    base = prose(rng, 80)
    copies = [" ".join(w if k != i % 80 else f"x{i}" for k, w in enumerate(base)) for i in range(700)]
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    assert near_duplicate_classes(docs).select("class_id").distinct().count() == 1


def test_copies_meet_in_groups_headed_by_another_text(spark):
    rng = random.Random(11)
    shared, texts = prose(rng, 74), []
    for _ in range(300):
        text = prose(rng, 13) + shared + prose(rng, 13)
        copy = text[:]
        copy[rng.randrange(10, 40)], copy[rng.randrange(60, 90)] = "changed", "too"
        texts += [text, copy]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_chains_stay_linked(spark):
    rng = random.Random(12)
    longest = [prose(rng, 145) for _ in range(400)]
    docs = spark.createDataFrame([(3 * i + k, " ".join(t[:n])) for i, t in enumerate(longest) for k, n in enumerate((100, 120, 145))], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == {i: i - i % 3 for i in range(3 * len(longest))}


def test_connected_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    found = {r.id: r.root for r in connected(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_samples_collide_as_often_as_texts_are_alike():
    rng = random.Random(8)
    a = prose(rng, 400)
    b = a[:250] + prose(rng, 150)
    a, b = a + a[:80], b + b[:80]  # some runs occur twice
    runs = lambda w: Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    x, y = runs(a), runs(b)
    truth = sum((x & y).values()) / sum((x | y).values())
    one, two = signatures([" ".join(a), " ".join(b)], samples=256)
    assert abs(likeness(one, two) - truth) < 0.1


def test_edited_texts_and_successors(spark):
    texts = {5: "ab cd éf gh ij kl", 9: None, 12: "", 20: "one two three four five six seven eight", 31: "x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("fingerprint", F.lit(0))
    found = {r.doc_id: r for r in edit_likeness(docs).collect()}
    order = sorted(texts, reverse=True)
    for own, after in zip(order, order[1:] + order[:1], strict=True):
        t, n = texts[own] or "", texts[after] or ""
        edited = t[: len(t) - len(t) // 3] + n[: len(t) // 3]
        assert found[own].n_chars == len(t)
        assert found[own].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    prints = {r.doc_id: r.fingerprint for r in fingerprint_documents(docs).collect()}
    assert prints == {i: r.fingerprint for i, r in found.items()} and prints[9] == prints[12]
    assert edit_likeness(docs.limit(0)).count() == 0


def test_passages_are_kept_once(spark):
    rng = random.Random(9)
    sentence = lambda n: " ".join(prose(rng, n)).capitalize() + "."
    passage = " ".join(sentence(9) for _ in range(7))
    line = sentence(6)  # too short to count
    own = [" ".join(sentence(8) for _ in range(6)) for _ in range(4)]
    texts = [f"{own[0]} {passage} {line}", f"{own[1]} and so {passage}\n{own[2]}", f"{line} {own[3]}", None, "", passage]
    docs = spark.createDataFrame([*enumerate(texts), (None, passage)], "doc_id long, text string").withColumn("removed_sentences", F.lit("x"))
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert found[0].text == texts[0] and found[2].text == texts[2]
    assert found[1].text == f"{own[1]} and so {own[2]}"
    assert (found[3].text, found[4].text, found[5].text) == (None, "", "")
    assert found[None].text == passage
    assert all("".join(sentences(t)) == t for t in texts if t)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_sentences_keep_names_and_other_scripts_whole():
    assert sentences("I met Anna in Paris last week. Она была в Москве! \u201cGo.\u201d he said") == ["I met Anna in Paris last week. ", "Она была в Москве! ", "\u201cGo.\u201d ", "he said"]
    assert sentences("今天天气很好。我们去公园！3.5 km\n\nNext") == ["今天天气很好。", "我们去公园！", "3.5 km\n\n", "Next"]
    assert sentences("") == []


def test_removed_sentences_match_every_run_compared(spark):
    rng = random.Random(12)
    pool = [" ".join(prose(rng, rng.randint(1, 4))).capitalize() + rng.choice([".", "!", " Anna."]) for _ in range(9)]
    texts = [" ".join(rng.choices(pool, k=rng.randint(0, 12))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = {}
    cut = [[s.strip() for s in sentences(t)] for t in texts]
    for d, own in enumerate(cut):
        for a in range(len(own)):
            for b in range(a + 2, len(own) + 1):
                if len(" ".join(own[a:b]).split()) >= 8:
                    places.setdefault(tuple(own[a:b]), []).append((d, a, b))
    gone = {(d, i) for found in places.values() for d, a, b in found[1:] for i in range(a, b)}
    assert len(gone) > 50
    for r in remove_repeats(docs, least_words=8).collect():
        left = [s for i, s in enumerate(cut[r.doc_id]) if (r.doc_id, i) not in gone]
        assert r.text.split() == " ".join(left).split() and r.removed_sentences == len(cut[r.doc_id]) - len(left)


def test_runs_begin_inside_a_sentence_only_where_another_text_begins_one(spark):
    rest = "in Paris saw the river and the old bridge there. They walked on until the lamps were lit."
    texts = [f"Yesterday Anna {rest}", f"Today Anna {rest}", "Unrelated words."]
    clean = lambda rows: [r.text for r in remove_repeats(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), least_words=12).orderBy("doc_id").collect()]
    assert clean(texts) == texts
    assert clean([*texts[:2], f"Anna {rest}"]) == [texts[0], "Today ", ""]
    chinese = "今天天气很好我们一起去公园散步。晚上大家回家吃饭看电视。"
    assert clean([chinese, f"他说得对。{chinese}"]) == [chinese, "他说得对。"]


def test_simhash_bits():
    h = words([" ".join(prose(random.Random(1), 50))]).hashes
    for size in (1, 8, 17):
        wanted = [sum(1 << b for b in range(64) if 2 * sum(int(v) >> b & 1 for v in h[i : i + size]) > size) for i in range(51 - size)]
        assert simhashes(running_bits(h), size).tolist() == wanted


def test_leaks_at_any_place(spark):
    rng = random.Random(10)
    items = [(i, " ".join(prose(rng, rng.randint(6, 130)))) for i in range(40)]
    docs, truth = [], set()
    for d in range(60):
        text = prose(rng, 200)
        if d % 3 == 0:
            i = rng.randrange(40)
            passage = items[i][1].upper().split()
            if len(passage) > 60 and d % 2:
                passage[len(passage) // 2] = "altered"
            at = rng.choice([0, 77, 200])
            text[at:at] = passage
            truth.add((d, i))
        docs.append((d, " ".join(text), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (None, "a b", "x")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string, similarity string"), spark.createDataFrame([*items, (None, "a b"), (77, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == truth
    assert find_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_leaks_with_a_word_more_or_less(spark):
    rng = random.Random(13)
    items = [(i, prose(rng, 47)) for i in range(60)]
    docs = []
    for i, item in items:
        passage = item[:23] + (item[24:] if i % 2 else ["added", *item[23:]])
        docs.append((i, " ".join(prose(rng, 50) + passage + prose(rng, 50))))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.first_word) for r in found.collect()} == {(i, i, 50) for i in range(60)}


def test_leaks_with_another_last_word(spark):
    rng = random.Random(14)
    items = [(i, prose(rng, 17)) for i in range(200)]
    docs = [(i, " ".join(prose(rng, 30) + item[:-1] + ["changed"] + prose(rng, 30))) for i, item in items]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(200)}
