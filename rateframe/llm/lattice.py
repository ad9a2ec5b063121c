"""Probability of words as the sum over all their segmentations into vocabulary pieces.

Words are handled in blocks of similar length. All substrings of a block are looked up at
once, and the forward recursion advances over all its words together, in log space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from rateframe.llm.blocks import RollingHash

BLOCK_CELLS = 1 << 16
START = "▁"
_CHARACTERS = 0x110000


class Pieces:
    """All pieces of a vocabulary, and two more: any one character outside it, and the end of
    a text. ``logs`` holds the log-probability of each."""

    def __init__(self, pieces: list[str]):
        kept = sorted({piece for piece in pieces if piece})
        own = np.array([int(RollingHash(np.array([ord(c) for c in piece], np.uint32)).grams(len(piece))[0]) for piece in kept], np.uint64)
        order = np.argsort(own)
        self.keys, self.sizes = own[order], np.array([len(piece) for piece in kept])[order]
        self.unknown, self.end = len(kept), len(kept) + 1
        self.longest = int(self.sizes.max(initial=1))
        self._by_size = [np.flatnonzero(self.sizes == size) for size in range(1, self.longest + 1)]
        # before any text is seen a piece is as likely as a random string of its length
        self.set_counts(np.append(30.0 ** (1 - self.sizes), [1e-3, 1.0]))

    def set_counts(self, counts: np.ndarray) -> None:
        """Estimate every probability from (expected) counts; none becomes zero. Without any
        counts the present estimates stay."""
        if not counts.sum():
            return
        smoothed = counts + 1e-6 * counts.sum() / len(counts)
        self.logs = np.log(smoothed / smoothed.sum())

    def _found(self, matrix: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """Every size and column of the matrix where pieces start: those rows, their pieces
        and the log-probabilities."""
        hashes, (count, width) = RollingHash(matrix.ravel()), matrix.shape
        for size, own in enumerate(self._by_size[:width], 1):
            grams, keys = hashes.grams(size), self.keys[own]
            at = np.minimum(np.searchsorted(keys, grams), max(0, len(keys) - 1))
            known = keys[at] == grams if len(keys) else np.zeros(len(grams), bool)
            cells = np.flatnonzero(known) if size > 1 else np.arange(len(grams))
            piece = own[at[cells]] if len(keys) else np.full(len(cells), self.unknown)
            if size == 1:
                piece = np.where(known, piece, self.unknown)
            logs = self.logs[piece] - np.where(piece == self.unknown, np.log(_CHARACTERS), 0)
            rows, columns = np.divmod(cells, width)
            order = np.argsort(columns, kind="stable")
            edges = np.searchsorted(columns[order], np.arange(width + 1))
            for column in np.flatnonzero(np.diff(edges)):
                held = order[edges[column]:edges[column + 1]]
                yield size, int(column), rows[held], piece[held], logs[held]

    def words(self, words: list[str], times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of every word; and, if ``times`` gives how often each occurs, the
        expected count of every piece."""
        lengths = np.array([len(word) + 1 for word in words], np.int64)
        order = np.argsort(lengths, kind="stable")
        result, counts, start = np.zeros(len(words)), np.zeros(len(self.logs)), 0
        while start < len(order):
            end = start + max(1, min(len(order) - start, BLOCK_CELLS // int(lengths[order[start]] + 1)))
            while end > start + 1 and (end - start) * (lengths[order[end - 1]] + 1) > 2 * BLOCK_CELLS:
                end = start + max(1, (end - start) // 2)
            rows = order[start:end]
            result[rows] = self._block([words[i] for i in rows], lengths[rows], None if times is None else times[rows], counts)
            start = end
        return result, counts

    def _block(self, words: list[str], lengths: np.ndarray, times: np.ndarray | None, counts: np.ndarray) -> np.ndarray:
        width = int(lengths.max()) + 1  # one empty column keeps pieces from reaching the next row
        matrix = np.zeros((len(words), width), np.uint32)
        matrix[np.arange(width) < lengths[:, None]] = np.frombuffer("".join(START + word for word in words).encode("utf-32-le", "surrogatepass"), np.uint32)
        starting = [[] for _ in range(width)]
        for size, column, *held in self._found(matrix):
            starting[column].append((size, *held))
        rows = np.arange(len(words))
        forward = np.full((width + self.longest, len(words)), -np.inf)
        forward[0] = 0
        for place in range(width - 1):
            for size, own, _, logs in starting[place]:
                forward[place + size, own] = np.logaddexp(forward[place + size, own], forward[place, own] + logs)
        total = forward[lengths, rows]
        if times is not None:
            backward = np.full_like(forward, -np.inf)
            backward[lengths, rows] = 0
            for place in range(width - 2, -1, -1):
                for size, own, piece, logs in starting[place]:
                    after = logs + backward[place + size, own]
                    backward[place, own] = np.logaddexp(backward[place, own], after)
                    shares = np.exp(forward[place, own] + after - total[own]) * times[own]
                    np.add.at(counts, piece, shares)
        return total
