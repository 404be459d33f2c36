"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than space and ASCII control white space
(``[^\\x20\\x09-\\x0D]+``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fleetscope.llm.shared import text_slices

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"): ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEXT = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased) in order, and for each text the
    index of its first word, with the number of words at the end."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    own = np.flatnonzero(begins[inside])
    letters = _LOWER[data[inside]]
    lengths = np.diff(np.append(own, len(letters)))
    powers = np.cumprod(np.full(lengths.max(), _BASE, dtype=np.uint64))
    place = np.arange(len(letters)) - np.repeat(own, lengths)
    sums = np.add.reduceat((letters + np.uint64(1)) * powers[place], own)
    return mix(sums + lengths.astype(np.uint64)), np.searchsorted(starts, offsets)


def joined(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive words."""
    out = words[: len(words) - width + 1].copy()
    for j in range(1, width):
        out = mix(out * _NEXT + words[j: len(words) - width + 1 + j])
    return out


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as the only shingle;
    one without words has none.
    """
    for _, data, offsets in text_slices(column):
        words, first = word_hashes(data, offsets)
        runs = joined(words, width) if len(words) >= width else words[:0]
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= width:
                yield np.unique(runs[a: b - width + 1])
            elif b > a:
                yield mix(joined(words[a:b], b - a) + np.uint64(b - a))
            else:
                yield words[:0]
