"""Document fingerprints by consistent weighted sampling.

A text is the multiset of its runs of five words. For each of ``SAMPLES`` samples every
run draws two gamma variates and a uniform one from its own hash, which turn its count
into a level and a score; the run with the lowest score is the sample, together with its
level. Two texts draw the same sample with a probability equal to the generalised Jaccard
similarity of their counts, so the share of equal samples estimates it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tokens import Words, mix, pieces, shingles, words

SAMPLES = 64
RUN_WORDS = 5
_DRAW_BITS = 18
_CHUNK = 1 << 15
#: One odd multiplier per sample re-deals the hashes of the runs.
_SEEDS = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


class Draws(NamedTuple):
    """Variates that a run's hash picks from: two gamma ones (``rate`` and the logarithm of
    another), a uniform ``phase``, and ``single``, the score of a run that occurs once, as
    sortable bits in the upper half of 64."""

    rate: np.ndarray
    log_gamma: np.ndarray
    phase: np.ndarray
    single: np.ndarray


def _sortable(score: np.ndarray) -> np.ndarray:
    """Shifted above zero, a float orders as its bits do."""
    return (score + np.float32(256)).astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)


@lru_cache(maxsize=1)
def _draws() -> Draws:
    rng = np.random.default_rng(20)
    size = 1 << _DRAW_BITS
    rate = rng.gamma(2, size=size).astype(np.float32)
    log_gamma = np.log(rng.gamma(2, size=size)).astype(np.float32)
    phase = rng.random(size, np.float32)
    return Draws(rate, log_gamma, phase, _sortable(log_gamma + rate * (phase - 1)))


def _counted(runs: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of each text with their counts; ``bounds`` as in ``Words``."""
    owner = np.repeat(np.arange(len(runs.bounds) - 1), np.diff(runs.bounds))
    order = np.lexsort((runs.hashes, owner))
    h, owner = runs.hashes[order], owner[order]
    new = np.ones(len(h), np.bool_)
    new[1:] = (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return h[at], np.diff(np.append(at, len(h))), np.searchsorted(owner[at], np.arange(len(runs.bounds)))


def signatures(texts: list[str], samples: int = SAMPLES, run_words: int = RUN_WORDS) -> np.ndarray:
    """One row of ``samples`` 16-bit values per text; a text without words has all zeros."""
    terms, counts, bounds = _counted(shingles(words(texts), run_words))
    out = np.zeros((len(texts), samples), np.uint16)
    filled = np.flatnonzero(np.diff(bounds))
    draws = _draws()
    log_count = np.log(counts).astype(np.float32)
    tag_bits = np.uint64(0xFFFFFFFF)
    # Texts are taken in groups whose arrays stay in the processor's cache.
    groups = np.split(filled, np.flatnonzero(np.diff(bounds[filled] // _CHUNK)) + 1) if len(filled) else []
    for group in groups:
        lo, hi = bounds[group[0]], bounds[group[-1] + 1]
        h, firsts = terms[lo:hi], bounds[group] - lo
        heavy = np.flatnonzero(counts[lo:hi] > 1)
        weight = log_count[lo:hi][heavy]
        for k in range(samples):
            draw = h * _SEEDS[k]
            pick = (draw >> np.uint64(64 - _DRAW_BITS)).view(np.int64)
            # Score above, run below: one minimum finds both, and breaks ties by the run.
            packed = draws.single[pick] | (draw & tag_bits)
            if len(heavy):
                at = pick[heavy]
                rate, phase = draws.rate[at], draws.phase[at]
                level = np.floor(weight / rate + phase)
                tag = mix(draw[heavy] + level.astype(np.uint64)) & tag_bits
                packed[heavy] = _sortable(draws.log_gamma[at] + rate * (phase - 1 - level)) | np.where(level > 0, tag, draw[heavy] & tag_bits)
            least = np.minimum.reduceat(packed, firsts)
            out[group, k] = (mix(least & tag_bits) & np.uint64(0xFFFF)).astype(np.uint16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row."""
    return (a == b).mean(axis=-1)


def _hex(row: np.ndarray) -> str:
    return row.astype(">u2").tobytes().hex()


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` for each row: 64 samples of four hexadecimal digits. Equal
    texts have equal fingerprints; null and wordless texts share the fingerprint of zeros."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in pieces(frames):
            yield pd.DataFrame({"id": part["id"], "fingerprint": [_hex(s) for s in signatures(part["text"].tolist())]})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return source.mapInPandas(run, f"id {kind}, fingerprint string").withColumnRenamed("id", id_col)


def edit_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far fingerprints tell an edited text from another document.

    Each text's last third is replaced by the beginning of the next document (in descending
    order of the integer id; the first follows the last). Returns per row the id, its length
    ``n_chars``, ``edited_sha256``, both fingerprints, and the likeness of the text's
    fingerprint to the edited text's (``near_edited``) and to the next document's
    (``near_next``). A null text counts as empty, rows with a null id are left out, and a
    single document is its own successor. Ids are expected to be unique; repeated ids follow
    each other in no particular order.

    The documents are dealt to ranges of ids, so texts are moved once; the first document
    of each range is also sent to the range before it, whose last document it follows.
    """
    spark = docs.sparkSession
    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ids = source.select(F.col("id").cast("double").alias("place"))
    cuts = ids.approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    splits = [float("-inf"), *sorted(set(cuts or [0.0])), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="place", outputCol="bucket").transform(source.withColumn("place", F.col("id").cast("double")))
    dealt = dealt.select("id", "text", F.col("bucket").cast("int").alias("bucket"), F.lit(False).alias("border"))
    # One row per range, so at most as many as there are shuffle partitions.
    firsts = sorted(dealt.groupBy("bucket").agg(F.max("id").alias("id")).collect())
    before = [(row.id, firsts[(i + 1) % len(firsts)].bucket) for i, row in enumerate(firsts)]
    borders = F.broadcast(spark.createDataFrame(before, "id long, home int"))
    copies = dealt.join(borders, "id").select("id", "text", F.col("home").alias("bucket"), F.lit(True).alias("border"))
    lined = dealt.unionByName(copies).repartition(ranges, "bucket").sortWithinPartitions("bucket", "border", F.desc("id"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for part in pieces(frames):
            marks = signatures(part["text"].tolist())
            rows = [*([held] if held else []), *zip(part["bucket"], part["id"], part["text"], part["border"], marks, strict=True)]
            held = rows[-1]
            pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if a[0] == b[0] and not a[3]]
            if not pairs:
                continue
            edited = [a[2][: len(a[2]) - len(a[2]) // 3] + b[2][: len(a[2]) // 3] for a, b in pairs]
            own, other, new = np.array([a[4] for a, _ in pairs]), np.array([b[4] for _, b in pairs]), signatures(edited)
            yield pd.DataFrame({
                "id": [a[1] for a, _ in pairs],
                "n_chars": [len(a[2]) for a, _ in pairs],
                "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited],
                "fingerprint": [_hex(s) for s in own],
                "edited_fingerprint": [_hex(s) for s in new],
                "near_edited": likeness(own, new),
                "near_next": likeness(own, other),
            })

    columns = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return lined.mapInPandas(run, columns).withColumnRenamed("id", id_col)
