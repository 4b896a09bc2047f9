"""Compress vectors to codes by dual-tree Lloyd iterations.

A vector is cut into parts, and each part position has a codebook whose entries settle on the
means of the parts nearest to them. To find the nearest entries, a tree over a block's parts
is walked together with a tree over the entries: bounds on the distance between two nodes
rule out most entries for many parts at once. A node left with one entry is assigned as a
whole, with its sum read from running sums; at the leaves the entries still in question are
compared exactly. All arithmetic is on integers, so results do not depend on the trees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.hot_keys import join_groups
from marketspark.sources.lake import cut_lineage

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Components are held within this size after scaling, so that squared distances fit 64 bits.
LARGEST = 1 << 24
_LEAF = 16


def node_bounds(size: int, level: int) -> np.ndarray:
    """Where the ``2 ** level`` nodes of a level begin in ``size`` ordered points, and the end."""
    return np.arange((1 << level) + 1) * size >> level


def tree_order(points: np.ndarray, levels: int) -> np.ndarray:
    """An order of ``points`` in which every node of ``levels`` levels is a range; each node is
    halved along its widest dimension."""
    order = np.arange(len(points))
    for level in range(levels):
        starts = node_bounds(len(points), level)[:-1]
        node = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(points))))
        placed = points[order]
        widest = (np.maximum.reduceat(placed, starts) - np.minimum.reduceat(placed, starts)).argmax(axis=1)
        order = order[np.lexsort((placed[np.arange(len(placed)), widest[node]], node))]
    return order


class Tree:
    """Points in tree order, with the box around every node of every level."""

    def __init__(self, points: np.ndarray, order: np.ndarray, levels: int):
        self.order, self.points, self.levels = order, points[order], levels
        self.bounds = [node_bounds(len(points), level) for level in range(levels + 1)]
        self.low = [np.minimum.reduceat(self.points, b[:-1]) for b in self.bounds]
        self.high = [np.maximum.reduceat(self.points, b[:-1]) for b in self.bounds]


def levels_of(size: int, leaf: int) -> int:
    """Levels that bring nodes down to about ``leaf`` points, none of them empty."""
    return max(0, (size // leaf).bit_length() - 1)


def nearest(parts: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every part in tree order (ties go to the lower index), and per entry the
    sum and number of its parts."""
    book = np.empty_like(entries.points)
    book[entries.order] = entries.points
    running = np.zeros((len(parts.points) + 1, book.shape[1]), np.int64)
    np.cumsum(parts.points, axis=0, out=running[1:])
    code = np.zeros(len(parts.points), np.int64)
    sums, numbers = np.zeros_like(book), np.zeros(len(book), np.int64)
    p = e = np.zeros(1, np.int64)
    i = j = 0
    while True:
        low, high = parts.low[i][p], parts.high[i][p]
        entry_low, entry_high = entries.low[j][e], entries.high[j][e]
        gap = np.maximum(np.maximum(entry_low - high, low - entry_high), 0)
        reach = np.maximum(high - entry_low, entry_high - low)
        least, most = (gap * gap).sum(axis=1), (reach * reach).sum(axis=1)
        firsts = np.flatnonzero(np.diff(p, prepend=-1))
        limit = np.minimum.reduceat(most, firsts)
        kept = least <= np.repeat(limit, np.diff(np.append(firsts, len(p))))
        p, e = p[kept], e[kept]
        if j == entries.levels:
            # Entry nodes are single entries here; a part node with one left is settled.
            firsts = np.flatnonzero(np.diff(p, prepend=-1))
            number = np.diff(np.append(firsts, len(p)))
            alone = np.repeat(number == 1, number)
            bounds, chosen = parts.bounds[i], entries.order[e[alone]]
            start, end = bounds[p[alone]], bounds[p[alone] + 1]
            np.add.at(sums, chosen, running[end] - running[start])
            np.add.at(numbers, chosen, end - start)
            code[_ranges(start, end)] = np.repeat(chosen, end - start)
            p, e = p[~alone], e[~alone]
            if not len(p) or i == parts.levels:
                break
        if i < parts.levels:
            p, e, i = np.repeat(2 * p, 2) + np.tile([0, 1], len(p)), np.repeat(e, 2), i + 1
        if j < entries.levels:
            p, e, j = np.repeat(p, 2), np.repeat(2 * e, 2) + np.tile([0, 1], len(e)), j + 1
        order = np.lexsort((e, p))
        p, e = p[order], e[order]
    if len(p):
        candidate = entries.order[e]
        order = np.lexsort((candidate, p))
        p, candidate = p[order], candidate[order]
        firsts = np.flatnonzero(np.diff(p, prepend=-1))
        number = np.diff(np.append(firsts, len(p)))
        start, end = parts.bounds[i][p[firsts]], parts.bounds[i][p[firsts] + 1]
        best = np.full(len(code), np.iinfo(np.int64).max)
        for rank in range(number.max()):
            # Candidates come by index, so a later one must be nearer to win.
            left = np.flatnonzero(number > rank)
            at = _ranges(start[left], end[left])
            entry = np.repeat(candidate[firsts[left] + rank], (end - start)[left])
            apart = parts.points[at] - book[entry]
            distance = np.einsum("ij,ij->i", apart, apart)
            closer = distance < best[at]
            at = at[closer]
            best[at], code[at] = distance[closer], entry[closer]
        at = _ranges(start, end)
        np.add.at(sums, code[at], parts.points[at])
        np.add.at(numbers, code[at], 1)
    return code, sums, numbers


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``start`` to ``end``, one range after the other."""
    length = end - start
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def entry_tree(book: np.ndarray) -> Tree:
    """A tree over the entries whose last level has one entry per node."""
    levels = levels_of(len(book), 1)
    if len(book) > 1 << levels:
        # Repeat the last entry up to a power of two; equal entries go to the lower index.
        levels += 1
    filled = np.concatenate([book, np.repeat(book[-1:], (1 << levels) - len(book), axis=0)])
    return Tree(filled, tree_order(filled, levels), levels)


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``(id, code, error, label_error, codebooks_sha256)`` for every usable vector.

    Components are scaled to integers. Vectors that are null, empty or hold a null or non-finite
    component are left out, and so are those not as long as the one with the smallest id. The
    codebooks start as the parts of the vectors with the smallest ids (null ids last; repeated
    rows count as often as they occur); with fewer vectors there are fewer entries. ``code`` has
    two hex digits per part, ``error`` is the squared distance from the entries, ``label_error``
    its sum over the vectors with the same label. Lengths must divide into ``parts``.

    Blocks of vectors are stored once with their trees; a round sends one sum per codebook
    entry and task to the driver, whatever the number of vectors."""
    spark = vectors.sparkSession
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.coalesce(usable, F.lit(False)) & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"),
    )
    opening = rows.select("id", "vector").orderBy(F.asc_nulls_last("id"), "vector")
    first = opening.first()
    result = f"{id_col} long, code string, error long, label_error long, codebooks_sha256 string"
    if first is None:
        return spark.createDataFrame([], result)
    width = len(first.vector)
    if width % parts or entries > 256:
        raise ValueError(f"{width} components cannot be cut into {parts} parts with {entries} two-digit entries")
    rows = rows.where(F.size("vector") == width)

    def integers(held: list) -> np.ndarray:
        scaled = np.floor(np.stack(held).astype(np.float64) * SCALE)
        return np.clip(scaled, -LARGEST, LARGEST).astype(np.int32).reshape(len(held), parts, -1)

    def plant(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                cut = integers(frame["vector"].tolist())
                levels = levels_of(len(cut), _LEAF)
                orders = np.stack([tree_order(cut[:, k].astype(np.int64), levels) for k in range(parts)]).astype(np.int32)
                yield pd.DataFrame({"ids": [frame["id"].astype("Int64").tolist()], "labels": [frame["label"].tolist()], "cut": [cut.tobytes()], "orders": [orders.tobytes()]})

    blocks = cut_lineage(rows.mapInPandas(plant, "ids array<long>, labels array<string>, cut binary, orders binary"))
    started = [r.vector for r in opening.where(F.size("vector") == width).limit(entries).collect()]
    books = integers(started).astype(np.int64).transpose(1, 0, 2)

    def walk(row, shared: list[Tree]) -> Iterator[tuple[Tree, np.ndarray, np.ndarray, np.ndarray]]:
        orders = np.frombuffer(row.orders, np.int32).reshape(parts, -1)
        cut = np.frombuffer(row.cut, np.int32).reshape(orders.shape[1], parts, -1)
        for k in range(parts):
            tree = Tree(cut[:, k].astype(np.int64), orders[k], levels_of(len(cut), _LEAF))
            yield tree, *nearest(tree, shared[k])

    for _ in range(rounds):

        def gather(frames: Iterator[pd.DataFrame], books: np.ndarray = books) -> Iterator[pd.DataFrame]:
            shared, sums, numbers = [entry_tree(b) for b in books], np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for frame in frames:
                for row in frame.itertuples(index=False):
                    for k, (_, _, s, n) in enumerate(walk(row, shared)):
                        sums[k] += s[: books.shape[1]]
                        numbers[k] += n[: books.shape[1]]
            part, entry = np.nonzero(numbers)
            yield pd.DataFrame({"part": part, "entry": entry, "number": numbers[part, entry], "sums": list(sums[part, entry])})

        totals = blocks.select("cut", "orders").mapInPandas(gather, "part int, entry int, number long, sums array<long>")
        summed = totals.groupBy("part", "entry").agg(F.sum("number").alias("number"), *[F.sum(F.col("sums")[d]).alias(f"s{d}") for d in range(width // parts)])
        books = books.copy()
        for row in summed.collect():
            books[row.part, row.entry] = [row[f"s{d}"] // row.number for d in range(width // parts)]

    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = [entry_tree(b) for b in books]
        for frame in frames:
            for row in frame.itertuples(index=False):
                codes, error = np.zeros((len(row.ids), parts), np.uint8), np.zeros(len(row.ids), np.int64)
                for k, (tree, code, _, _) in enumerate(walk(row, shared)):
                    codes[tree.order, k] = code
                    apart = tree.points - books[k][code]
                    error[tree.order] += (apart * apart).sum(axis=1)
                yield pd.DataFrame({"id": pd.array(row.ids, "Int64"), "label": row.labels, "code": [c.tobytes().hex() for c in codes], "error": error})

    found = cut_lineage(blocks.mapInPandas(encode, "id long, label string, code string, error long").withColumn("label", F.concat(F.when(F.col("label").isNull(), "-").otherwise("+"), F.coalesce("label", F.lit("")))))
    labels = found.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    return join_groups(found, labels, "label", "n").select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
