"""Find benchmark items inside documents.

Every run of words in a document that is about as long as an item is a window; an item has
windows of two sizes, each at its start, middle and end. Each window has a 64-bit SimHash of its words. Windows at most ``RADIUS`` bits apart agree
on all but one bit in at least one of four blocks, so tables of the items' blocks, with
every single bit flipped, name all pairs within the radius. For those the documents' words
around the window are compared with the item exactly: by the generalised Jaccard similarity
of their runs of five words, for the passage among them where it is highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tokens import Words, pieces, shingles, words
from marketspark.sources.lake import union_all

RUN_WORDS = 5
SIMILARITY = 0.8
RADIUS = 7
#: Characters of benchmark text that tasks hold at once; more items take more passes.
BLOCK_CHARS = 8_000_000
_SIZES = tuple(sorted({round(1.5**k) for k in range(12)}))
_LANES = np.uint64(0x0101010101010101)


def running_bits(hashes: np.ndarray) -> np.ndarray:
    """Running counts of set bits: row ``r`` counts bits ``r``, ``r + 8``, ... of the hashes
    before each word, in the eight bytes of one integer. Carries between bytes cancel in
    differences over at most 120 words."""
    sums = np.zeros((8, len(hashes) + 1), np.uint64)
    for bit in range(8):
        np.cumsum((hashes >> np.uint64(bit)) & _LANES, out=sums[bit, 1:])
    return sums


def simhashes(sums: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` words, from ``running_bits``: a bit is set if more
    than half of the window's hashes have it."""
    out = np.zeros(max(0, sums.shape[1] - size), np.uint64)
    above, top = _LANES * np.uint64(127 - size // 2), _LANES << np.uint64(7)
    for bit in range(8):
        counts = sums[bit, size:] - sums[bit, :-size]
        counts += above
        counts &= top
        counts >>= np.uint64(7 - bit)
        out |= counts
    return out


class Blocks:
    """Fingerprints of one window size, with their item and offset, listed by each block
    value at most one bit away."""

    def __init__(self, marks: list[tuple[int, int, np.uint64]]):
        self.item, self.offset = np.array([m[:2] for m in marks], np.int64).T
        self.prints = np.array([m[2] for m in marks], np.uint64)
        flips = np.array([0, *(1 << k for k in range(16))], np.int64)
        self.lists = []
        for block in range(4):
            keys = (self.value(self.prints, block)[:, None] ^ flips).ravel()
            order = np.argsort(keys, kind="stable")
            self.lists.append((np.searchsorted(keys[order], np.arange((1 << 16) + 1)), order // len(flips)))

    @staticmethod
    def value(prints: np.ndarray, block: int) -> np.ndarray:
        return ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).view(np.int64)

    def near(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a window and an item's fingerprint within the radius, by position."""
        windows, prints = [], []
        for block, (starts, listed) in enumerate(self.lists):
            value = self.value(own, block)
            first = starts[value]
            number = starts[value + 1] - first
            hit = np.flatnonzero(number)
            number = number[hit]
            w = np.repeat(hit, number)
            p = listed[np.arange(len(w)) + np.repeat(first[hit] - np.cumsum(number) + number, number)]
            close = np.bitwise_count(own[w] ^ self.prints[p]) <= RADIUS
            windows.append(w[close])
            prints.append(p[close])
        return np.concatenate(windows), np.concatenate(prints)


def best_passage(runs: np.ndarray, item: np.ndarray) -> tuple[float, int]:
    """Highest generalised Jaccard similarity of consecutive ``runs`` with those of ``item``,
    and the first run of that passage.

    The best passage starts and ends with a run of the item: any other run at an end only
    adds to the union."""
    known, wanted = np.unique(item, return_counts=True)
    slot = np.minimum(np.searchsorted(known, runs), len(known) - 1)
    place = np.flatnonzero(known[slot] == runs)
    slot = slot[place]
    order = np.argsort(slot, kind="stable")
    rank = np.empty(len(slot), np.int64)
    rank[order] = np.arange(len(slot)) - np.searchsorted(slot[order], slot[order])
    best, first = 0.0, 0
    for i in range(len(place)):
        if (len(place) - i) / len(item) <= best:
            break
        # A run counts as often as the item has it, from this start on.
        shared = np.cumsum(rank[i:] < wanted[slot[i:]])
        found = shared / (place[i:] - place[i] + 1 + len(item) - shared)
        if found.max() > best:
            best, first = float(found.max()), int(place[i])
        wanted[slot[i]] += 1
    return best, first


class ItemIndex:
    """Benchmark items by the blocks of their windows' fingerprints."""

    def __init__(self, ids: list[int], texts: list[str]):
        found = words(texts)
        self.ids, self.hashes = ids, [found.hashes[a:b] for a, b in zip(found.bounds, found.bounds[1:], strict=False)]
        self.runs = [self.run_hashes(h, RUN_WORDS) for h in self.hashes]
        by_size: dict[int, list[tuple[int, int, np.uint64]]] = {}
        for i, h in enumerate(self.hashes):
            if len(h):
                # If the largest windows hardly differ, an edit falls into all; smaller ones avoid it.
                fitting = [s for s in _SIZES if s <= len(h)]
                for size in {fitting[-1], *(s for s in fitting[-2:] if s >= RUN_WORDS)}:
                    marks = simhashes(running_bits(h), size)
                    by_size.setdefault(size, []).extend((i, at, marks[at]) for at in {0, (len(h) - size) // 2, len(h) - size})
        self.sizes = {size: Blocks(marks) for size, marks in by_size.items()}
        self.lengths, self.run_counts = (np.array([len(x) for x in held], np.int64) for held in (self.hashes, self.runs))
        self.known_runs = np.unique(np.concatenate([np.zeros(1, np.uint64), *self.runs]))

    @staticmethod
    def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
        return shingles(Words(hashes, np.array([0, len(hashes)])), size).hashes

    def matches(self, document: Words, least: float) -> dict[tuple[int, int], tuple[float, int]]:
        """``(text, item)`` to the best similarity and the first word of that passage."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        tried, sums, bounds = set(), running_bits(document.hashes), document.bounds
        runs = shingles(document, RUN_WORDS)
        shift = runs.bounds - bounds
        slot = np.minimum(np.searchsorted(self.known_runs, runs.hashes), len(self.known_runs) - 1)
        seen = np.concatenate([[0], np.cumsum(self.known_runs[slot] == runs.hashes)])
        for size, blocks in self.sizes.items():
            w, p = blocks.near(simhashes(sums, size))
            text, item, start = np.searchsorted(bounds, w, "right") - 1, blocks.item[p], w - blocks.offset[p]
            # A passage this alike has at most so many words more or less than the item.
            spare = (self.run_counts[item] * (1 / least - 1)).astype(np.int64)
            lo, hi = np.maximum(start - spare, bounds[text]), np.minimum(start + self.lengths[item] + spare, bounds[text + 1])
            # It holds most of the item's runs, so it has at least as many that any item holds.
            short = self.lengths[item] < RUN_WORDS
            first, last = lo + shift[text], np.where(short, lo, hi - RUN_WORDS + 1) + shift[text]
            held = short | (seen[last] - seen[first] >= least * self.run_counts[item] - 1e-9)
            for t, i, a, b in set(zip(*(x[held].tolist() for x in (text, item, lo, hi)), strict=True)) - tried:
                tried.add((t, i, a, b))
                own = self.run_hashes(document.hashes[a:b], len(self.hashes[i])) if len(self.hashes[i]) < RUN_WORDS else runs.hashes[a + shift[t] : b + shift[t] - RUN_WORDS + 1]
                s, at = best_passage(own, self.runs[i])
                if s >= least:
                    best[t, i] = max(best.get((t, i), (0.0, 0)), (s, -int(a + at - bounds[t])))
        return {k: (s, -first) for k, (s, first) in best.items()}


def item_indexes(items: DataFrame, item_col: str = "item_id", text_col: str = "text") -> Iterator[Broadcast[ItemIndex]]:
    """Indexes of the benchmark items, broadcast, each over a block of bounded size; at least one."""
    context = items.sparkSession.sparkContext
    asked = items.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).where("item is not null and text is not null").orderBy("item")
    block, held, number = [], 0, 0
    for row in asked.toLocalIterator():
        block.append(row)
        held += len(row.text)
        if held >= BLOCK_CHARS:
            yield context.broadcast(ItemIndex([r.item for r in block], [r.text for r in block]))
            block, held, number = [], 0, number + 1
    if block or not number:
        yield context.broadcast(ItemIndex([r.item for r in block], [r.text for r in block]))


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``(id, item, similarity, first_word)``: each document with each item that it holds a
    passage of, at the place where they are most alike.

    Items longer than 86 words are sought by windows of 86 and 58. Null, empty and wordless texts
    match nothing. An item of fewer than five words matches every text that holds these words in
    a row. A repeated row is reported as often as it occurs; items with equal
    texts are each reported. The items are a query set: they are read to the driver in
    blocks of bounded size, and each block takes one pass over the documents."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, item long, similarity double, first_word long"

    def search(index: Broadcast[ItemIndex]) -> DataFrame:
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in pieces(frames):
                found = index.value.matches(words(part["text"].tolist()), least)
                if found:
                    yield pd.DataFrame([(part["id"].iloc[t], index.value.ids[i], s, first) for (t, i), (s, first) in sorted(found.items())], columns=["id", "item", "similarity", "first_word"])

        return source.mapInPandas(run, schema)

    return union_all(map(search, item_indexes(items, item_col, item_text_col))).withColumnsRenamed({"id": id_col, "item": item_col})


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_leaks` finds no item. Rows are judged where they
    are, so neither their ids nor other columns matter, and nothing is shuffled."""

    def leaks(index: Broadcast[ItemIndex]) -> Column:
        @F.pandas_udf("boolean")
        def holds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                found: list[bool] = []
                for part in pieces(iter([texts.to_frame("text")])):
                    hit = {t for t, _ in index.value.matches(words(part["text"].tolist()), least)}
                    found += [t in hit for t in range(len(part))]
                yield pd.Series(found, dtype="bool")

        return holds(F.col(text_col))

    for index in item_indexes(items, item_col, item_text_col):
        docs = docs.where(~leaks(index))
    return docs
