"""Near-duplicate documents by order MinHash.

A text is its runs of five words, each labelled with how often it has occurred before. For
every sketch, three labelled runs with the lowest hashes are drawn and hashed in the order
in which they stand in the text: two texts share a sketch if they share those runs in the
same order, which follows their edit similarity. Documents that share a sketch are compared
by banded alignment of their words until each two of them are unlike or connected, and links
join into classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tokens import Words, mix, pieces, shingles, words
from marketspark.sources.lake import cut_lineage

SIMILARITY = 0.8
RUN_WORDS = 5
SKETCHES = 12
DRAWN = 3
#: Documents of a group compared by one task; a larger group is split over tasks.
GROUP = 256
#: Different words whose places in texts are held at once while common words are counted.
WORDS_AT_ONCE = 4096


def _labelled(runs: Words) -> tuple[np.ndarray, np.ndarray]:
    """Owner of each run, and its hash mixed with the number of equal runs before it."""
    owner = np.repeat(np.arange(len(runs.bounds) - 1), np.diff(runs.bounds))
    order = np.lexsort((runs.hashes, owner))
    h, o = runs.hashes[order], owner[order]
    new = np.ones(len(h), np.bool_)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    firsts = np.flatnonzero(new)
    label = np.empty(len(h), np.uint64)
    label[order] = np.arange(len(h)) - np.repeat(firsts, np.diff(np.append(firsts, len(h))))
    return owner, mix(runs.hashes + label * np.uint64(0x9E3779B97F4A7C15))


def sketches(found: Words, number: int = SKETCHES, drawn: int = DRAWN) -> np.ndarray:
    """One row of ``number`` order MinHash values per text."""
    runs = shingles(found, RUN_WORDS)
    owner, labelled = _labelled(runs)
    out = np.zeros((len(runs.bounds) - 1, number), np.uint64)
    filled = np.flatnonzero(np.diff(runs.bounds))
    if not len(filled):
        return out
    firsts = runs.bounds[filled]
    place = np.arange(len(labelled))
    for k in range(number):
        draw = mix(labelled + np.uint64((k + 1) * 0x632BE59BD9B4E019 & (2**64 - 1)))
        at = np.full((len(filled), drawn), len(draw))
        for j in range(drawn):
            least = np.minimum.reduceat(draw, firsts)
            hit = np.flatnonzero((draw == np.repeat(least, np.diff(np.append(firsts, len(draw))))) & (draw != np.uint64(2**64 - 1)))
            at[np.searchsorted(filled, owner[hit]), j] = place[hit]
            draw[hit] = np.uint64(2**64 - 1)
        value = np.zeros(len(filled), np.uint64)
        padded = np.append(labelled, np.uint64(0))
        for column in np.sort(at, axis=1).T:
            value = mix(value * np.uint64(3) + padded[column] + np.uint64(k))
        out[filled, k] = value
    return out


def edits_within(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Word edits (insert, delete, replace) that turn ``a`` into ``b``, or None above ``most``.

    Only the band of diagonals that so many edits can reach is followed: per number of edits,
    the furthest place on each diagonal, moved on over equal words."""
    n, m = len(a), len(b)
    if abs(n - m) > most:
        return None
    reach = np.array([0])
    for edits in range(most + 1):
        lanes = np.arange(-edits, edits + 1)
        if edits:
            wide = np.full(2 * edits + 3, -2)
            wide[2:-2] = reach
            # Reached by deleting a word of a, replacing one, or inserting one of b.
            reach = np.maximum(np.maximum(wide[:-2] + 1, wide[1:-1] + 1), wide[2:])
            reach = np.where((reach >= 0) & (reach - lanes >= 0), np.minimum(reach, np.minimum(n, m + lanes)), -2)
        moving = np.flatnonzero((reach >= 0) & (reach < n) & (reach - lanes < m))
        width = 4
        while len(moving):
            x, y = reach[moving], (reach - lanes)[moving]
            step = np.arange(width)
            xs, ys = x[:, None] + step, y[:, None] + step
            equal = (xs < n) & (ys < m)
            equal &= a[np.minimum(xs, n - 1)] == b[np.minimum(ys, m - 1)]
            run = np.where(equal.all(axis=1), width, equal.argmin(axis=1))
            reach[moving] += run
            moving, width = moving[run == width], min(width * 4, 4096)
        if m - n <= edits and n - m <= edits and reach[n - m + edits] >= n:
            return edits
    return None


def word_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """1 minus edits per word of the longer text; 0 if that is below ``least``."""
    longest = max(len(a), len(b))
    most = int((1 - least) * longest + 1e-9)
    # Each edit takes away at most one common word, so few common words settle it.
    known, count_a = np.unique(a, return_counts=True)
    at = np.searchsorted(known, b)
    other = np.bincount(at[(at < len(known)) & (known[np.minimum(at, len(known) - 1)] == b)], minlength=len(known))
    if longest - np.minimum(count_a, other).sum() > most:
        return 0.0
    edits = edits_within(a, b, most)
    return 0.0 if edits is None else 1 - edits / longest


def _compare(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``(id, centre, similarity)`` for rows ``(id, centre)``; 0 if they are not alike.

    A centre with many members is copied to several tasks, each with some of them, and its
    words come first, so a task holds one text beside the current one."""
    sizes = members.groupBy("centre").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    dealt = members.join(sizes, "centre").select("id", "centre", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"))
    heads = sizes.select(F.col("centre").alias("id"), "centre", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    rows = dealt.unionByName(heads).join(texts, "id").withColumn("member", F.col("id") != F.col("centre"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centre, head = None, np.zeros(0, np.int32)
        for frame in frames:
            found = []
            for row in frame.itertuples(index=False):
                own = np.frombuffer(row.words, np.int32)
                if not row.member:
                    centre, head = row.centre, own
                else:
                    if row.centre != centre:
                        raise ValueError("a member came before its centre")
                    found.append((row.id, row.centre, word_similarity(head, own, least)))
            yield pd.DataFrame(found, columns=["id", "centre", "similarity"])

    return rows.repartition("centre", "part").sortWithinPartitions("centre", "part", "member").mapInPandas(run, "id long, centre long, similarity double")


def common_words(texts: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """How many words, with repeats, the texts at ``rows`` have in common with every text."""
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    owner, labelled = _labelled(Words(np.concatenate(texts).astype(np.uint64), bounds))
    _, column, held = np.unique(labelled, return_inverse=True, return_counts=True)
    column = np.where(held > 1, np.cumsum(held > 1) - 1, -1)[column]
    order = np.argsort(column, kind="stable")
    order = order[np.searchsorted(column[order], 0) :]
    found = np.zeros((len(rows), len(texts)), np.float32)
    for first in range(0, column.max(initial=-1) + 1, WORDS_AT_ONCE):
        lo, hi = np.searchsorted(column[order], [first, first + WORDS_AT_ONCE])
        places = np.zeros((len(texts), WORDS_AT_ONCE), np.float32)
        places[owner[order[lo:hi]], column[order[lo:hi]] - first] = 1
        found += places[rows] @ places.T
    return found


def links_across(texts: list[np.ndarray], root: np.ndarray, part: np.ndarray, earlier: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Positions of alike texts whose ``root`` differs, until no more such pair is left.

    A link gives both sides one root, so texts that are connected are not compared again. If
    ``part`` has two values, only texts of different parts are compared; texts that agree in
    a column of ``earlier`` are compared elsewhere. Each edit takes away at most one common
    word, so only pairs with enough words in common are aligned."""
    root, length = root.copy(), np.array([len(t) for t in texts])
    open_ = np.triu(root[:, None] != root, 1)
    if part.min() != part.max():
        open_ &= part[:, None] != part
    for column in earlier.T:
        open_ &= column[:, None] != column
    rows, found = np.flatnonzero(open_.any(axis=1)), []
    if not len(rows):
        return found
    longest = np.maximum(length[rows, None], length)
    open_[rows] &= longest - common_words(texts, rows) <= (1 - least) * longest + 1e-9
    for i, j in np.argwhere(open_).tolist():
        if root[j] != root[i] and word_similarity(texts[i], texts[j], least):
            found.append((i, j))
            root[root == root[j]] = root[i]
    return found


def _link_members(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links ``(a, b)`` that connect all alike members of each group, for rows ``(k, key, id,
    root)``; those with one root are connected already.

    A large group is cut into parts, and a task compares two parts with each other. Texts that
    share several sketches are compared for the first of them only."""
    sizes = members.groupBy("k", "key").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    dealt = members.join(sizes, ["k", "key"]).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    place = ["k", "key", "low", "high"]
    rows = dealt.select("k", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id", "root", "part").join(texts, "id")

    def links(group: list) -> list[tuple[int, int]]:
        root, part = (np.array([getattr(r, c) for r in group]) for c in ("root", "part"))
        earlier = np.array([r.sketch[: r.k] for r in group]).reshape(len(group), group[0].k)
        found = links_across([np.frombuffer(r.words, np.uint32) for r in group], root, part, earlier, least)
        return [(group[i].id, group[j].id) for i, j in found]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, group = None, []
        for frame in frames:
            found = []
            for row in frame.itertuples(index=False):
                if (row.k, row.key, row.low, row.high) != at:
                    found += links(group) if len(group) > 1 else []
                    at, group = (row.k, row.key, row.low, row.high), []
                group.append(row)
            yield pd.DataFrame(found, columns=["a", "b"])
        if len(group) > 1:
            yield pd.DataFrame(links(group), columns=["a", "b"])

    return rows.repartition(*place).sortWithinPartitions(*place).mapInPandas(run, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in ``links`` (``a``, ``b``): the smallest id it is connected to.

    Every id is pointed at the smallest id next to it, links are redrawn between the ids
    pointed at, and both repeat until no link is left; then pointers are followed back."""
    rounds = []
    links = cut_lineage(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = cut_lineage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")).select(F.col("a").alias("id"), "root"))
        rounds.append(roots)
        ends = links.join(roots.select(F.col("id").alias("a"), F.col("root").alias("x")), "a").join(roots.select(F.col("id").alias("b"), F.col("root").alias("y")), "b")
        # An id that others point at may itself point on; that is a link of the next round.
        onward = roots.select(F.col("id").alias("x"), F.col("root").alias("y"))
        links = ends.select("x", "y").unionByName(onward.join(roots.select(F.col("root").alias("x")).distinct(), "x", "left_semi"))
        links = cut_lineage(links.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not rounds:
        return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    found = rounds[-1]
    for earlier in reversed(rounds[:-1]):
        onward = found.select(F.col("id").alias("root"), F.col("root").alias("further"))
        found = earlier.join(onward, "root", "left").select("id", F.coalesce("further", "root").alias("root"))
    return found


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``(id, class_id, links)`` for every row: the smallest id of its class, and the number
    of different texts that it was found alike with.

    Texts are alike if at most a fifth of the words of the longer one must be edited to get
    the other. Case and punctuation do not count. Texts whose runs of five words have a
    Jaccard similarity of 0.8 share a given sketch about every second time, so twelve sketches
    miss one pair in some thousands; pairs with many scattered edits are missed more often.

    Equal texts are one text from the start. Texts that share a sketch are all compared with
    one of them, their centre. Where that leaves some of them unconnected, they are compared
    with each other too, so any two alike texts that share a sketch end in one class.
    Texts without words are alike only if they are equal.
    Null texts and null ids are in no class: their ``class_id`` is their own id."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in pieces(frames):
            found = words(part["text"].tolist())
            content = [found.hashes[a:b].tobytes() or t.encode("utf-8", "surrogatepass") for a, b, t in zip(found.bounds, found.bounds[1:], part["text"], strict=False)]
            yield pd.DataFrame({
                "id": part["id"],
                "digest": [hashlib.blake2b(c, digest_size=16).digest() for c in content],
                "sketch": [s.tolist() if b > a else [] for s, a, b in zip(sketches(found).view(np.int64), found.bounds, found.bounds[1:], strict=False)],
            })

    sketched = cut_lineage(source.where("id is not null and text is not null").mapInPandas(sketch, "id long, digest binary, sketch array<long>"))
    firsts = cut_lineage(sketched.groupBy("digest", "sketch").agg(F.min("id").alias("first")))
    groups = _shared(firsts.select(F.col("first").alias("id"), F.posexplode("sketch").alias("k", "key")))
    wanted = groups.select("id").distinct()

    def spell(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in pieces(frames):
            found = words(part["text"].tolist())
            short = found.hashes.astype(np.uint32)
            yield pd.DataFrame({"id": part["id"], "words": [short[a:b].tobytes() for a, b in zip(found.bounds, found.bounds[1:], strict=False)]})

    texts = cut_lineage(source.join(wanted, "id", "left_semi").dropDuplicates(["id"]).mapInPandas(spell, "id long, words binary"))
    centred = cut_lineage(groups.join(groups.groupBy("k", "key").agg(F.min("id").alias("centre")), ["k", "key"]).where("id != centre"))
    results = cut_lineage(_compare(centred.select("id", "centre").distinct(), texts, least))
    alike = results.where("similarity > 0").select(F.col("centre").alias("a"), F.col("id").alias("b"))
    members = centred.join(connected(alike), "id", "left").select("k", "key", "id", F.coalesce("root", "id").alias("root"))
    mixed = members.groupBy("k", "key").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("k", "key")
    sketched_texts = texts.join(firsts.select(F.col("first").alias("id"), "sketch"), "id")
    further = _link_members(cut_lineage(members.join(mixed, ["k", "key"], "left_semi")), sketched_texts, least)
    links = cut_lineage(alike.unionByName(further.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))).distinct())
    roots = connected(links)
    number = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    classes = firsts.select("digest", "first").join(roots.withColumnRenamed("id", "first"), "first", "left").join(number.withColumnRenamed("id", "first"), "first", "left")
    classes = classes.select("digest", F.coalesce("root", "first").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    rows = sketched.select("id", "digest").join(classes, "digest").select("id", "class_id", "links")
    rest = source.where("id is null or text is null").select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("links"))
    return rows.unionByName(rest).withColumnRenamed("id", id_col)


def _shared(groups: DataFrame) -> DataFrame:
    """The rows whose ``(k, key)`` occurs at least twice."""
    keys = groups.groupBy("k", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return cut_lineage(groups.join(keys, ["k", "key"], "left_semi"))
