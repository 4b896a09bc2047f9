"""Toxicity scores from a recurrent network over every window of a text.

A word enters the network as a learned vector (words seen often enough in training) and as
two character inputs: the highest and the mean log-odds of its four-character pieces, which
also speak for words never seen before. Windows of 24 words overlap by a third and
together cover the whole text; a text scores as its most toxic window does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.gru import Network, train
from marketspark.llm.tokens import Spans, hash_spans, pieces, word_spans

#: Labelled documents the model is fitted on; more are sampled down by a hash of their id.
TRAINING_DOCUMENTS = 5_000
WINDOW, STEP = 24, 16
_PIECE_BITS = 20
_WORD_SIZE = 4
_LEAST_DOCUMENTS = 8


def _piece_buckets(spans: Spans) -> np.ndarray:
    """Bucket of the four characters around each position; other than letters and digits
    all characters count as one, so that the edge of a word is part of its pieces."""
    inside = np.zeros(len(spans.codes) + 1, np.int8)
    inside[spans.starts] = 1
    inside[spans.ends] -= 1
    c = np.zeros(len(spans.codes) + 3, np.uint32)
    c[1:-2] = spans.codes * np.cumsum(inside[:-1], dtype=np.int8).astype(np.uint32)
    mixed = c[:-3] * np.uint32(0x9E3779B1) + c[1:-2] * np.uint32(0x85EBCA77) + c[2:-1] * np.uint32(0xC2B2AE3D) + c[3:] * np.uint32(0x27D4EB2F)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    return mixed >> np.uint32(32 - _PIECE_BITS)


def _by_word(spans: Spans, odds: np.ndarray) -> np.ndarray:
    """Highest and mean log-odds over the pieces of each word."""
    if not len(spans.starts):
        return np.zeros((0, 2), np.float32)
    edges = np.stack([spans.starts, spans.ends], axis=1).ravel()
    at = odds[_piece_buckets(spans)]
    return np.stack([np.maximum.reduceat(at, edges)[::2], np.add.reduceat(at, edges)[::2] / (spans.ends - spans.starts)], axis=1).astype(np.float32)


def _log_odds(keys: list[np.ndarray], toxic: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Per key below ``size``: smoothed log-odds of the documents that have it, and their number."""
    counts = np.zeros((2, size))
    for label in (0, 1):
        for k in (k for k, t in zip(keys, toxic, strict=True) if t == label):
            counts[label, k] += 1
    prior = np.clip(toxic.mean() if len(toxic) else 0, 0.01, 0.99)
    share = (counts[1] + 5 * prior) / (counts.sum(axis=0) + 5)
    return (np.log(share / (1 - share)) - np.log(prior / (1 - prior))).astype(np.float32), counts.sum(axis=0)


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of every window; the last one ends with the text."""
    counts = np.diff(bounds)
    number = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STEP)), 0)
    owner = np.repeat(np.arange(len(counts)), number)
    k = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    first = np.minimum(k * STEP, np.maximum(counts[owner] - WINDOW, 0))
    return bounds[owner] + first, np.minimum(counts[owner], WINDOW), owner


@dataclass
class ToxicityModel:
    vocabulary: np.ndarray
    table: np.ndarray
    odds: np.ndarray
    network: Network
    trained: bool = False

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each word in ``table``; unknown words have row 0."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def score(self, texts: list[str]) -> np.ndarray:
        """Highest probability of any window of each text; 0 for a text without words, and for
        all texts if the model never saw a labelled one."""
        spans = word_spans(texts)
        out = np.zeros(len(texts))
        first, length, owner = _windows(spans.bounds)
        if not len(first) or not self.trained:
            return out
        vectors = np.concatenate([self.table[self.rows(hash_spans(spans))], _by_word(spans, self.odds)], axis=1)
        gates = self.network.gates(vectors)
        for lo in range(0, len(first), 1024):
            some = slice(lo, lo + 1024)
            at = first[some] + np.arange(WINDOW)[:, None]
            real = (np.arange(WINDOW)[:, None] < length[some]).astype(np.float32)
            np.maximum.at(out, owner[some], self.network.predict(gates[np.minimum(at, len(gates) - 1)], real))
        return out


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit the model to labelled texts.

    Labels are per text but the network reads windows: a toxic text is represented by the
    window whose words speak most for toxicity, a clean one by the same and by a random one."""
    toxic = np.asarray(toxic, np.float32)
    spans = [word_spans([t]) for t in texts]
    odds, _ = _log_odds([np.unique(_piece_buckets(s)) for s in spans], toxic, 1 << _PIECE_BITS)
    hashes = [hash_spans(s) for s in spans]
    known, inverse = np.unique(np.concatenate([np.unique(h) for h in hashes] or [np.zeros(0, np.uint64)]), return_inverse=True)
    cuts = np.cumsum([len(np.unique(h)) for h in hashes])[:-1]
    word_odds, seen = _log_odds(np.split(inverse, cuts) if texts else [], toxic, len(known)) if texts else (np.zeros(0, np.float32), np.zeros(0))
    common = seen >= _LEAST_DOCUMENTS
    vocabulary = known[common] if common.any() else np.array([0], np.uint64)
    rng = np.random.default_rng(7)
    table = (0.1 * rng.standard_normal((len(vocabulary) + 1, _WORD_SIZE))).astype(np.float32)
    table[:, 0] = np.concatenate([[0], word_odds[common] if common.any() else [0]])
    model = ToxicityModel(vocabulary, table, odds, Network.fresh(_WORD_SIZE + 2))
    rows, fixed, real, labels = [], [], [], []
    for s, h, label in zip(spans, hashes, toxic, strict=True):
        first, length, _ = _windows(s.bounds)
        if not len(first):
            continue
        row, chars = model.rows(h), _by_word(s, odds)
        evidence = np.concatenate([[0], np.cumsum(np.maximum(table[row, 0], chars[:, 0]))])
        best = np.argmax(evidence[first + length] - evidence[first])
        for w in [best] if label else [best, rng.integers(len(first))]:
            at = first[w] + np.minimum(np.arange(WINDOW), length[w] - 1)
            rows.append(row[at])
            fixed.append(chars[at])
            real.append(np.arange(WINDOW) < length[w])
            labels.append(label)
    if labels:
        train(model.network, table, np.array(rows).T, np.array(fixed).transpose(1, 0, 2), np.array(real, np.float32).T, np.array(labels))
        model.trained = True
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit the model on at most ``documents`` labelled rows, chosen by a hash of their id.
    Rows with a null id, label or text are not used."""
    some = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    some = some.orderBy(F.xxhash64("id"), "id").limit(documents)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull()).join(F.broadcast(some), "id").toPandas().sort_values("id")
    return fit_toxicity(found["text"].tolist(), found["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row of ``docs``, with a score from 0 to 1. Null, empty and
    wordless texts score 0; repeated rows and null ids keep their rows."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in pieces(frames):
            yield pd.DataFrame({"id": part["id"], "score": held.value.score(part["text"].tolist())})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return source.mapInPandas(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``. Rows are judged where they are, so
    neither their ids nor other columns matter, and nothing is shuffled."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([s for part in pieces(iter([texts.to_frame("text")])) for s in held.value.score(part["text"].tolist())], dtype="float64")

    return docs.where(score(F.col(text_col)) < limit)
