"""Texts as NumPy arrays: bounded blocks of rows, code points, words and rolling hashes.

Operators that score text run in Arrow batches. A batch is cut into blocks of about a
million characters (a longer text is a block of its own), and each block is handled
with whole-array operations, so memory stays bounded whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches into row blocks of bounded text size; a null text counts as empty."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + BLOCK_BYTES, "right")))
            part = batch.slice(start, end - start)
            yield part, [text or "" for text in part.column(column).to_pylist()]
            start = end


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each followed by a line feed, and where each starts.

    Text i is codes[starts[i]:starts[i + 1] - 1]."""
    joined = "\n".join([*texts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(text) + 1 for text in texts], out=starts[1:])
    return codes, starts


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    """Lower-case A to Z and leave every other character."""
    return np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values."""
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    return edges[0::2], edges[1::2]


def words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of characters other than blanks, tabs and line ends."""
    return runs((codes != 32) & ((codes < 9) | (codes > 13)))


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Of each character below U+10000: whether it is a letter or digit; its lower case,
    where that is one character too."""
    characters = [chr(code) for code in range(1 << 16)]
    lower = np.array([ord(low) if len(low := char.lower()) == 1 else ord(char) for char in characters], np.uint32)
    return np.array([char.isalnum() for char in characters]), lower


def letter_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text in lower case, and start and end of every run of letters and digits.

    Characters from U+10000 on count as letters and keep their case."""
    lettered, lower = _letters()
    low = codes < (1 << 16)
    at = np.where(low, codes, 0)
    return np.where(low, lower[at], codes), *runs(lettered[at] | ~low)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


class RollingHash:
    """64-bit hashes of any slices of a sequence, each in constant time."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(10, int(len(values) + 1).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=self._sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def grams(self, size: int) -> np.ndarray:
        """Hash of the slice of this size at every position where one fits."""
        count = max(0, len(self._sums) - size)
        return mix((self._sums[size:] - self._sums[:count]) * self._down[:count])


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of values[starts[i]:starts[i + 1]] for every i; 0 where the segment is empty."""
    sums = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[starts[1:]] - sums[starts[:-1]]
