"""Operators that learn from text: toxicity, language, quality. All texts are made up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketspark.llm.gru import Network
from marketspark.llm.language import UNKNOWN, fit_language, identify_language, train_language
from marketspark.llm.perplexity import kneser_ney, score_quality
from marketspark.llm.toxicity import fit_toxicity, score_toxicity, train_toxicity

SYLLABLES = {"en": "the ing and ion ent for was", "de": "sch ung der ein ich ber und", "fr": "eau oux que ent les aiz our"}


def prose(rng: random.Random, lang: str, n: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = Network.fresh(3)
    vectors = rng.standard_normal((5, 4, 3)).astype(np.float32)
    real = (np.arange(5)[:, None] < np.array([5, 3, 1, 4])).astype(np.float32)
    labels = np.array([1, 0, 1, 0], np.float32)

    def loss() -> float:
        p = net.predict(net.gates(vectors), real).astype(np.float64)
        return float(-(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean())

    grads, by_vector = net.gradients(vectors, real, labels)
    for name in ("inputs", "bias", "recur", "attend", "weigh", "offset"):
        weight = getattr(net, name)
        at = tuple(rng.integers(n) for n in weight.shape)
        old = weight[at]
        weight[at] = old + 0.01
        up = loss()
        weight[at] = old - 0.01
        down = loss()
        weight[at] = old
        assert grads[name][at] == pytest.approx((up - down) / 0.02, abs=2e-4), name
    assert by_vector.shape == vectors.shape


def test_toxic_window_found_anywhere_in_long_text(spark):
    rng = random.Random(1)
    bad = ["grobian", "lumpen", "halunke"]  # stand-ins for insults
    texts, toxic = [], []
    for i in range(400):
        words = prose(rng, "en", 80).split()
        if i % 4 == 0:
            for w in rng.sample(bad, 2):
                words.insert(rng.randrange(len(words)), w)
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    docs = spark.createDataFrame([(i, t, 9.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([*enumerate(toxic), (None, 1), (3, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    long_text = prose(rng, "en", 6000)
    odd = [(1, long_text + " halunke " + long_text, 0.0), (2, long_text, 0.0), (3, None, 0.0), (3, "", 0.0), (None, "?!", 0.0), (4, "Lumpen!", 0.0)]
    rows = [tuple(r) for r in score_toxicity(spark.createDataFrame(odd, docs.schema), model).collect()]
    scores = dict((i, s) for i, s in rows if i in (1, 2, 4))
    assert len(rows) == 6 and all(0 <= s <= 1 for _, s in rows)
    assert scores[1] >= 0.3 > scores[2] and scores[4] >= 0.3
    assert [s for i, s in rows if i in (3, None)] == [0, 0, 0]
    assert score_toxicity(docs.limit(0), model).count() == 0
    assert fit_toxicity([], np.zeros(0)).score(["any text"]).shape == (1,)


def test_language_held_out_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, lang, rng.randint(5, 60)), lang, 0.5) for i, lang in enumerate(list(SYLLABLES) * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = train_language(docs, F.col("doc_id") % 5 != 0)
    found = {r.doc_id: r for r in identify_language(docs, model).collect()}
    held = [r for r in rows if r[0] % 5 == 0]
    assert np.mean([found[i].lang_pred == lang for i, _, lang, _ in held]) > 0.95
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "123 !?"), (None, "sch ung der")], "doc_id long, text string")
    result = [(r.doc_id, r.lang_pred, r.accepted) for r in identify_language(odd, model).collect()]
    assert result[:3] == [(1, UNKNOWN, False), (1, UNKNOWN, False), (2, UNKNOWN, False)] and result[3][1] == "de"
    assert fit_language([], []).predict(["text"])[0] == [UNKNOWN]


def test_kneser_ney_probabilities_sum_to_one(spark):
    text = "abracadabra abrakadabra banana bandana"
    padded = "\0\0\0" + text + "\0"
    runs = [padded[i - 3 : i + 1] for i in range(3, len(padded))]
    letters = sorted(set(text)) + ["\0"]
    contexts = {r[:3] for r in runs} | {"zab", "zzz"}
    asked = {c + x for c in contexts for x in [*letters, "?"]}
    counts = spark.createDataFrame([(r, runs.count(r)) for r in asked], "run string, n long")
    prob = {r.run: math.exp(r.log_prob) for r in kneser_ney(counts).collect()}
    assert prob.keys() == asked
    for context in contexts:
        assert sum(prob[context + x] for x in [*letters, "?"]) == pytest.approx(1), context
    assert prob["abra"] > prob["abr?"] > 0 and prob["zzza"] > prob["zzz?"] > 0


def test_perplexity_does_not_depend_on_blocks(spark):
    rng = random.Random(4)
    rows = [(i % 50 if i else None, prose(rng, "en", 20), "en") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 20").select("doc_id")
    found = [sorted((r.doc_id or -1, round(r.perplexity, 9), r.keep) for r in score_quality(docs, trusted, block_chars=n).collect()) for n in (100_000, 700)]
    assert len(found[0]) == 60 and found[0] == found[1]


def test_quality_separates_junk_and_defines_odd_rows(spark):
    rng = random.Random(3)
    good = [(i, prose(rng, "en", 60), "en") for i in range(120)]
    junk = [(1000 + i, "".join(rng.choices("#$%&*|~^", k=200)), "en") for i in range(10)]
    odd = [(2000, None, "en"), (2001, "", None), (2002, good[0][1], None), (2003, good[1][1], "xx")]
    docs = spark.createDataFrame(good + junk + odd, "doc_id long, text string, lang string").withColumn("keep", F.lit(1))
    trusted = spark.createDataFrame([(i,) for i in range(0, 100)] + [(None,)], "doc_id long")
    keep = {r.doc_id: r.keep for r in score_quality(docs, trusted).collect()}
    assert sum(keep[i] for i in range(120)) >= 115
    assert not any(keep[1000 + i] for i in range(10))
    assert [keep[i] for i in range(2000, 2004)] == [False, False, True, True]
    untrained = score_quality(docs, trusted.limit(0)).collect()
    assert len(untrained) == len(keep) and all(r.perplexity is None for r in untrained)
