"""Words of many texts at once, as numpy arrays.

A word is a run of letters and digits, lower-cased. Texts are laid end to end as code
points, so finding and hashing the words of a batch takes a few array passes and no
Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd

#: Code points handled at once; a longer text is handled alone.
PIECE_CHARS = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``hashes`` of all words; text ``i`` owns words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray


class Spans(NamedTuple):
    """Code points of texts laid end to end, and where words and texts begin and end."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@lru_cache(maxsize=1)
def _word_chars() -> np.ndarray:
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), np.bool_, 0x110000)


@lru_cache(maxsize=1)
def _powers() -> np.ndarray:
    return np.cumprod(np.full(4096, 0xD6E8FEB86659FD93, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(frames: Iterator[pd.DataFrame], column: str = "text", chars: int = PIECE_CHARS) -> Iterator[pd.DataFrame]:
    """Cut frames into runs of rows whose texts hold about ``chars`` characters; nulls
    become empty texts. Bounds the memory of what follows whatever the batch size is."""
    for frame in frames:
        if frame.empty:
            continue
        frame = frame.assign(**{column: frame[column].where(frame[column].notna(), "")})
        group = np.cumsum(frame[column].str.len().to_numpy(np.int64)) // chars
        cuts = np.flatnonzero(np.diff(group)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(frame)], strict=True):
            yield frame.iloc[lo:hi].reset_index(drop=True)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points of all texts, each followed by a zero, and their offsets."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(("\0".join(lowered) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.zeros(len(lowered) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in lowered], out=bounds[1:])
    return codes, bounds


def word_spans(texts: list[str]) -> Spans:
    codes, bounds = code_points(texts)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = _word_chars()[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return Spans(codes, starts, ends, np.searchsorted(starts, bounds))


def hash_spans(spans: Spans) -> np.ndarray:
    """A 64-bit hash of each word's characters."""
    codes, starts, ends, _ = spans
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    letters = codes[within + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    letters *= _ODD
    letters ^= letters >> np.uint64(29)
    letters *= _powers()[within & 4095]
    return mix(np.add.reduceat(letters, firsts) + lengths.astype(np.uint64))


def words(texts: list[str]) -> Words:
    spans = word_spans(texts)
    return Words(hash_spans(spans), spans.bounds)


def shingles(w: Words, size: int) -> Words:
    """Hashes of every run of ``size`` words; a shorter text with any word has one run."""
    counts = np.diff(w.bounds)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(runs)])
    if not bounds[-1]:
        return Words(np.zeros(0, np.uint64), bounds)
    padded = np.concatenate([w.hashes, np.zeros(size, np.uint64)])
    at = np.arange(bounds[-1]) + np.repeat(w.bounds[:-1] - bounds[:-1], runs)
    left = np.repeat(w.bounds[1:], runs) - at
    total = np.zeros(len(at), np.uint64)
    for j in range(size):
        term = padded[at + j] * _powers()[j]
        total += term if j == 0 else np.where(left > j, term, 0)
    return Words(mix(total), bounds)
