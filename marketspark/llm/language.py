"""Language identification by averaged subword embeddings.

The characters of a text in runs of one, two and three pick embeddings by hash; their mean
goes through a linear softmax. Embeddings and weights are fitted together by stochastic
gradient descent. A temperature fitted on texts held back from training makes the scores
honest, and the score that all but one in a hundred right answers reach is the least one
that is accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tokens import code_points, pieces

#: Documents the model is fitted on; more are sampled down by a hash of their id.
TRAINING_DOCUMENTS = 3_000
UNKNOWN = "und"
_RUNS = 3
_BITS = 16
_SIZE = 8
_CUT = 300


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.bool_, 0x110000)


def _subwords(codes: np.ndarray) -> list[np.ndarray]:
    """Embedding rows of the runs that end at each position, one array per run length;
    everything but letters counts as a space."""
    c = np.concatenate([np.zeros(_RUNS - 1, np.uint32), np.where(_letters()[codes], codes, 32).astype(np.uint32)])
    total, out = np.zeros(len(codes), np.uint32), []
    for k, factor in enumerate((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)):
        total = total + c[_RUNS - 1 - k : len(c) - k] * np.uint32(factor)
        h = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        out.append((h >> np.uint32(32 - _BITS)).astype(np.int64) + (k << _BITS))
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """``logits``: what each subword adds, the product of its embedding and the weights."""

    languages: list[str]
    logits: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def raw(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean logits of each text, and whether it has a letter."""
        codes, bounds = code_points(texts)
        total = sum(np.add.reduceat(self.logits[rows], bounds[:-1]) for rows in _subwords(codes))
        return total / (_RUNS * np.diff(bounds))[:, None], np.logical_or.reduceat(_letters()[codes], bounds[:-1])

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; without a letter, ``UNKNOWN`` and 0."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        logits, lettered = self.raw(texts)
        prob = _softmax(logits.astype(np.float64) / self.temperature)
        best = prob.argmax(axis=1)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)], np.where(lettered, prob.max(axis=1), 0.0)


def fit_language(texts: list[str], languages: list[str], epochs: int = 3, batch: int = 32, rate: float = 2.0) -> LanguageModel:
    """Fit the model to texts of known language. Long texts are cut into short passages, a
    few of which are drawn at random places, so that short texts are learned as well."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((_RUNS << _BITS, 0), np.float32))
    rng = np.random.default_rng(11)
    order = rng.permutation(len(texts))
    back = set(order[: len(texts) // 10].tolist())
    passages, labels = [], []
    for i, (text, language) in enumerate(zip(texts, languages, strict=True)):
        if i not in back:
            for at in rng.integers(0, max(1, len(text) - _CUT + 1), 1 if len(text) <= _CUT else 4):
                passages.append(text[at : at + _CUT])
                labels.append(names.index(language))
    labels = np.array(labels)
    embed = (rng.random((_RUNS << _BITS, _SIZE), np.float32) - 0.5) / _SIZE
    weights = (rng.random((_SIZE, len(names)), np.float32) - 0.5) / _SIZE
    steps, done = epochs * -(-len(passages) // batch), 0
    for _ in range(epochs):
        shuffled = rng.permutation(len(passages))
        for lo in range(0, len(shuffled), batch):
            at = shuffled[lo : lo + batch]
            codes, bounds = code_points([passages[i] for i in at])
            rows = np.stack(_subwords(codes), axis=1)
            lengths = (_RUNS * np.diff(bounds)).astype(np.float32)
            mean = np.add.reduceat(embed[rows].sum(axis=1), bounds[:-1]) / lengths[:, None]
            off = _softmax(mean @ weights)
            off[np.arange(len(at)), labels[at]] -= 1
            step = np.float32(rate * (1 - done / steps))
            back_to_mean = off @ weights.T / lengths[:, None]
            weights -= step * mean.T @ off / len(at)
            change = np.repeat(-step * back_to_mean, np.diff(bounds), axis=0)
            for k in range(_RUNS):
                np.add.at(embed, rows[:, k], change)
            done += 1
    model = LanguageModel(names, (embed @ weights).astype(np.float32))
    held = [i for i in sorted(back) if texts[i]]
    if held:
        logits, _ = model.raw([texts[i] for i in held])
        truth = np.array([names.index(languages[i]) for i in held])
        loss = lambda t: -np.log(_softmax(logits.astype(np.float64) / t)[np.arange(len(held)), truth] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.02, 5, 40), key=loss))
        prob = _softmax(logits.astype(np.float64) / model.temperature)
        right = prob.argmax(axis=1) == truth
        if right.any():
            model.least_score = float(np.quantile(prob.max(axis=1)[right], 0.01))
    return model


def train_language(docs: DataFrame, usable: Column | None = None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit the model on at most ``documents`` rows that satisfy ``usable`` and have a text
    and a language, chosen by a hash of their id."""
    rows = docs.where(usable) if usable is not None else docs
    rows = rows.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    chosen = rows.select("id").orderBy(F.xxhash64("id"), "id").limit(documents)
    found = rows.join(F.broadcast(chosen.distinct()), "id").toPandas().sort_values("id")
    return fit_language(found["text"].tolist(), found["lang"].tolist())


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score, accepted)`` for every row. A null text or one without a
    letter gets ``und`` with score 0 and is not accepted; neither is a text whose score
    stays below the calibrated least one."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in pieces(frames):
            found, score = held.value.predict(part["text"].tolist())
            accepted = (score >= held.value.least_score) & (np.array(found) != UNKNOWN)
            yield pd.DataFrame({"id": part["id"], "lang_pred": found, "score": score, "accepted": accepted})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return source.mapInPandas(run, f"id {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)
