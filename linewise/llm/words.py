"""Words and shingles of many texts at once, as 64-bit hashes in numpy.

A word is a maximal run of bytes other than the six ASCII white-space
characters (space, tab, newline, vertical tab, form feed, carriage return).
Texts are laid end to end in one byte buffer, so the cost is a few vector
operations per byte whatever the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole texts of about ``BLOCK_BYTES`` with the row number of the first; null is empty."""
    start, size, texts = 0, 0, []
    for row, value in enumerate(column.cast(pa.large_binary())):
        text = value.as_py() or b""
        if texts and size + len(text) > BLOCK_BYTES:
            yield start, texts
            start, size, texts = row, 0, []
        texts.append(text)
        size += len(text) + 1
    if texts:
        yield start, texts


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one entry more than texts)."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    if lower:
        data = _LOWER[data]
    up, down = _powers(1 << max(22, int(len(data)).bit_length()))
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    total = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64)
    hashes = mixed((total[end - 1] - total[begin - 1]) * down[begin])
    firsts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(begin, firsts)


def runs_of(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; empty if there are fewer words."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        factor = mixed(np.array([seed * 1000 + k + 1], np.uint64))[0] | np.uint64(1)
        out += hashes[k : k + count] * factor
    return mixed(out)
