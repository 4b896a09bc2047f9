"""Exact duplicates by a cuckoo-filter index of text digests.

The index holds the digests of live documents. Each has a 16-bit mark in one of two buckets
that the digest itself names; only where a mark agrees is the stored digest compared. A
digest can be deleted again, which frees its text for the next document that has it. When a
digest finds no room, the filter doubles and is filled anew from the stored digests.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.hot_keys import join_groups
from marketspark.sources.lake import cut_lineage

#: Digests that one part of the index is dealt; each part has a filter of its own.
PART_DIGESTS = 1 << 14
#: Digests that a task gathers before it passes them on.
HELD_DIGESTS = 1 << 17
_SLOTS, _MOVES = 4, 200
_NO_ID = (1 << 63) - 1
_ENTRY = "digest binary, keep_id long, keep_row long, copies long"


#: For every document with an id of its own, the smallest id with its normalised text.
EXACT_COPIES_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS s FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = min(doc_id) OVER same AS kept, sha256(s) AS text_sha256
FROM t WINDOW same AS (PARTITION BY s)"""


class Entry(NamedTuple):
    """A live digest: the document that stays (id, row) and how many rows have its text."""

    digest: bytes
    keep_id: int
    keep_row: int
    copies: int


class CuckooIndex:
    """Live digests in buckets of four slots, found by 16-bit marks."""

    def __init__(self, buckets: int = 64):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self.marks = array("H", bytes(2 * _SLOTS * buckets))
        self.held: list[Entry | None] = [None] * (_SLOTS * buckets)

    def _place(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[:2]) or 1, int.from_bytes(digest[2:8]) & (self.buckets - 1)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & (self.buckets - 1)

    def _slot(self, digest: bytes) -> int | None:
        mark, bucket = self._place(digest)
        for at in (bucket, self._other(bucket, mark)):
            for slot in range(at * _SLOTS, (at + 1) * _SLOTS):
                if self.marks[slot] == mark and self.held[slot].digest == digest:
                    return slot
        return None

    def find(self, digest: bytes) -> Entry | None:
        slot = self._slot(digest)
        return None if slot is None else self.held[slot]

    def insert(self, new: Entry) -> None:
        """Add a digest, or count more copies of a live one; the smallest id and row stays."""
        slot = self._slot(new.digest)
        if slot is None:
            self._settle(new)
        else:
            old = self.held[slot]
            first = min(old, new, key=lambda e: (e.keep_id, e.keep_row))
            self.held[slot] = first._replace(copies=old.copies + new.copies)

    def _settle(self, entry: Entry) -> None:
        mark, bucket = self._place(entry.digest)
        for move in range(_MOVES):
            for at in (bucket, self._other(bucket, mark)):
                for slot in range(at * _SLOTS, (at + 1) * _SLOTS):
                    if not self.marks[slot]:
                        self.marks[slot], self.held[slot] = mark, entry
                        return
            # Both buckets are full: take a slot of the second, and settle who held it.
            slot = at * _SLOTS + move % _SLOTS
            mark, self.marks[slot] = self.marks[slot], mark
            entry, self.held[slot] = self.held[slot], entry
            bucket = self._other(at, mark)
        stored = [*self.entries(), entry]
        self._clear(2 * self.buckets)
        for e in stored:
            self._settle(e)

    def delete(self, digest: bytes, id_: int) -> None:
        """Take out a document. If it is the one that stays, its digest is no longer live."""
        slot = self._slot(digest)
        if slot is None:
            return
        entry = self.held[slot]
        if entry.keep_id == id_:
            self.marks[slot], self.held[slot] = 0, None
        elif entry.copies > 1:
            self.held[slot] = entry._replace(copies=entry.copies - 1)

    def entries(self) -> list[Entry]:
        return [e for e in self.held if e is not None]


def _frame(index: CuckooIndex) -> pd.DataFrame:
    return pd.DataFrame(index.entries(), columns=list(Entry._fields))


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text in UTF-8 with each run of white space as one space; null is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def digest_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, row, digest)`` for every row, stored; ``row`` tells repeated ids apart."""
    return cut_lineage(docs.select(F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), F.unhex(text_digest(text_col)).alias("digest")))


def update_index(added: DataFrame | None = None, removed: DataFrame | None = None, index: DataFrame | None = None) -> DataFrame:
    """The index after rows ``(id, row, digest)`` were removed from it and others added.

    Returns ``(digest, keep_id, keep_row, copies)``, one row per live digest, stored. Each task
    first indexes its own rows, so a text with very many copies is sent on once per task;
    then each part of the index is brought up to date on its own."""

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        local, number = CuckooIndex(), 0
        for frame in frames:
            for row in frame.itertuples(index=False):
                local.insert(Entry(row.digest, row.id, row.row, 1))
            number += len(frame)
            if number >= HELD_DIGESTS:
                yield _frame(local)
                local, number = CuckooIndex(), 0
        yield _frame(local)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        part = CuckooIndex()
        for row in rows.sort_values("step", kind="stable").itertuples(index=False):
            if row.step == 1:
                part.delete(row.digest, row.keep_id)
            else:
                part.insert(Entry(row.digest, row.keep_id, row.keep_row, row.copies))
        return _frame(part)

    known = lambda rows: rows.select(F.coalesce("id", F.lit(_NO_ID)).alias("id"), "row", "digest")
    steps = []
    if index is not None:
        steps.append(index.select("digest", F.coalesce("keep_id", F.lit(_NO_ID)).alias("keep_id"), "keep_row", "copies", F.lit(0).alias("step")))
    if removed is not None:
        steps.append(known(removed).select("digest", F.col("id").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("copies"), F.lit(1).alias("step")))
    if added is not None:
        steps.append(known(added).mapInPandas(gather, _ENTRY).withColumn("step", F.lit(2)))
    if not steps:
        raise ValueError("nothing to index")
    rows = steps[0]
    for more in steps[1:]:
        rows = rows.unionByName(more)
    rows = cut_lineage(rows)
    parts = max(1, math.ceil(rows.count() / PART_DIGESTS))
    found = rows.groupBy(F.pmod(F.xxhash64("digest"), F.lit(parts)).alias("part")).applyInPandas(merge, _ENTRY)
    return cut_lineage(found.withColumn("keep_id", F.nullif("keep_id", F.lit(_NO_ID))))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", index: DataFrame | None = None) -> DataFrame:
    """For every row, which document with its text stays.

    Returns ``(id, keep_id, group_size, kept, text_sha256)``. Texts are equal if they are equal
    with each run of white space as one space; null counts as empty. The smallest id stays, of
    rows that repeat it only one; null ids come last. With an ``index`` of earlier documents,
    copies of those are found too. The texts themselves are not shuffled, only digests."""
    rows = digest_rows(docs, id_col, text_col)
    groups = update_index(added=rows, index=index)
    found = join_groups(rows, groups, "digest", "copies")
    return found.select(
        F.col("id").alias(id_col), "keep_id", F.col("copies").alias("group_size"),
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
