"""Remove passages that repeat across documents.

A text is cut into sentences, and runs of several consecutive sentences that reach a least
number of words are hashed. Runs are joined over the whole corpus. The first document that
holds a run keeps it; everywhere else the sentences it covers are removed. What is left keeps
its order and spacing.

Passages are also pasted behind the first words of a sentence. So a run may begin at a capital
inside a sentence, but it counts only if it begins a sentence in some document. A name that
follows different words in two texts is no such place, and sentences are not broken there.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tokens import mix, pieces
from marketspark.sources.lake import cut_lineage

LEAST_WORDS = 25
LEAST_SENTENCES = 2
#: Where a part of a text ends: after a sentence's mark, or its line, or, in the group, before a
#: Latin, Greek or Cyrillic capital inside a sentence.
_CUT = re.compile(
    r"""[.!?…。！？\s](?:(?<=[.!?…])[.!?…]*["'”’»)\]]*\s+|(?<=[。！？])[。！？]*[”’」』）]*\s*|(?<=\n)\s*"""
    r"""|(?<=\w\s)([^\S\n]*)(?=[A-ZÀ-ÖØ-ÞΑ-ΩЀ-Я]))"""
)
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces; two characters count as a word.
_UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")


def text_parts(text: str) -> tuple[list[str], np.ndarray]:
    """The parts of a text, which joined are the text, and which of them end a sentence."""
    found = [(m.end(), m.lastindex is None) for m in _CUT.finditer(text)]
    if text and (not found or found[-1][0] < len(text)):
        found.append((len(text), True))
    cuts = [0, *(at for at, _ in found)]
    return [text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], np.array([end for _, end in found], np.bool_)


def sentences(text: str) -> list[str]:
    """The text cut into sentences with the white space after them; joined, they are it."""
    parts, ends = text_parts(text)
    cuts = [0, *(np.flatnonzero(ends) + 1)]
    return ["".join(parts[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def spans(text: str, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int, bool]]:
    """``(hash, first, end, whole)`` of the shortest long enough runs that begin at each part of
    the text, or end with each sentence. Runs end with a sentence; ``whole`` ones begin one."""
    parts, closes = text_parts(text)
    words = [p.split() for p in parts]
    sizes = np.array([0, *map(len, words)])
    if not text.isascii() and _UNSPACED.search(text):
        sizes[1:] += [len(_UNSPACED.findall(p)) // 2 for p in parts]
    counts = sizes.cumsum()
    closed = np.concatenate([[0], closes.cumsum()])
    if counts[-1] < least_words or closed[-1] < LEAST_SENTENCES:
        return []
    opens = np.concatenate([[True], closes[:-1]])
    begins, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.arange(len(parts))
    least = np.maximum(np.searchsorted(counts, counts[:-1] + least_words), np.searchsorted(closed, closed[:-1] + LEAST_SENTENCES))
    after = np.searchsorted(stops, least)
    most = np.minimum(np.searchsorted(counts, counts[stops] - least_words, "right"), np.searchsorted(closed, closed[stops] - LEAST_SENTENCES, "right")) - 1
    before = np.searchsorted(begins, most, "right") - 1
    onward, backward = after < len(stops), before >= 0
    runs = np.concatenate([first[onward] << 32 | stops[after[onward]], begins[before[backward]] << 32 | stops[backward]])
    runs = np.unique(runs)
    a, b = runs >> 32, runs & 0xFFFFFFFF
    marks = np.frombuffer(b"".join(hashlib.blake2b(" ".join(w).encode("utf-8", "surrogatepass"), digest_size=8).digest() for w in words), np.uint64)
    # A polynomial over the parts' hashes: running sums give it for any run.
    powers = np.cumprod(np.full(len(parts) + 1, 0xD6E8FEB86659FD93, np.uint64))
    inverse = np.cumprod(np.full(len(parts) + 1, pow(0xD6E8FEB86659FD93, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(marks * powers[:-1])])
    hashes = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
    return list(zip(hashes.view(np.int64).tolist(), a.tolist(), b.tolist(), opens[a].tolist(), strict=True))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``(id, text, removed_sentences)`` for every row.

    "First" is the smallest id, then the earliest place in its text, so a passage repeated
    within one document is also kept once. Runs are compared word by word, whatever white
    space lies between. Text without spaces counts two characters as a word. A text that consists of repeated passages becomes empty; null texts
    stay null. Rows with a null id are returned unchanged, and rows with equal ids are taken
    for copies of one row."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in pieces(frames):
            found = [(i, *s) for i, t in zip(part["id"], part["text"], strict=True) for s in spans(t, least_words)]
            yield pd.DataFrame(found, columns=["id", "span", "first", "end", "whole"])

    # Stored, the runs are found once, and a passage that very many documents share can be
    # split over tasks when they are joined.
    runs = cut_lineage(source.where("id is not null").mapInPandas(cut, f"id {kind}, span long, first int, end int, whole boolean"))
    place = F.struct("id", "first")
    repeated = cut_lineage(runs.groupBy("span").agg(F.min("id").alias("id"), F.min_by("first", place).alias("first"), F.count("*").alias("n"), F.bool_or("whole").alias("whole")).where("n > 1 and whole"))
    owners = repeated.select("span", F.col("id").alias("own_id"), F.col("first").alias("own_first"))
    later = runs.join(owners, "span").where((F.col("id") != F.col("own_id")) | (F.col("first") != F.col("own_first")))
    covered = later.groupBy("id").agg(F.collect_set(F.struct("first", "end")).alias("covered"))

    def clean(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, removed = [], []
            for text, ranges in zip(frame["text"], frame["covered"], strict=True):
                n = 0
                if ranges is not None and len(ranges):
                    parts, closes = text_parts(text)
                    gone = np.zeros(len(parts), np.bool_)
                    for r in ranges:
                        gone[r["first"] : r["end"]] = True
                    n = int((gone & closes).sum())
                    text = "".join(p for p, g in zip(parts, gone, strict=True) if not g)
                texts.append(text)
                removed.append(n)
            yield pd.DataFrame({"id": frame["id"], "text": texts, "removed_sentences": removed})

    joined = source.join(covered, "id", "left")
    return joined.mapInPandas(clean, f"id {kind}, text string, removed_sentences int").withColumnsRenamed({"id": id_col, "text": text_col})
