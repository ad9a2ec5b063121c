"""Packing tokenised documents into training sequences by the sum-of-squares rule.

Each document, cut into pieces only where it exceeds a sequence, goes into the open
sequence whose choice makes the sum of squared counts of open sequences per residual gap
smallest. That keeps many different gaps on offer, so later pieces tend to fill one
exactly. Pieces are placed in random order and longest first, and the better try is kept.

Pieces are dealt at random to groups of bounded size, each packed by one task, so work
and memory per task stay the same however many documents there are.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateframe.llm.blocks import text_blocks
from rateframe.sources.tables import table_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
GROUP_DOCUMENTS = 250_000
CACHED_WORDS = 800_000
_LONE_MARK = re.compile(r"[,.](?<=[a-z].)(?= )")
TOKENIZER = "word_bpe_49k.json"


class _Numbers(dict):
    """Numbers words in order of appearance and remembers the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordTokenizer:
    """Token ids of whole texts under a tokenizer that ignores case and never joins text
    across blanks, nor letters with marks.

    Each distinct word is encoded once and its ids are kept, up to ``cached`` words. Most
    words recur with a comma or full stop, so a single one after a letter is cut off first."""

    def __init__(self, path: str, cached: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer, self._cached = Tokenizer.from_file(path), cached
        self._clear()

    def _clear(self) -> None:
        self._numbers = _Numbers()
        self._ids, self._starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    @staticmethod
    def _words(text: str) -> list[str]:
        if "<|" not in text:  # names of special tokens count only in their own case
            text = text.encode().lower().decode()
        return _LONE_MARK.sub(r" \g<0>", text.replace("\n", " ")).split(" ")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the bounds of every text in it."""
        if len(self._numbers) > self._cached:
            self._clear()
        parts = [self._words(text) for text in texts]
        at = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(parts)), np.int64)
        if self._numbers.new:
            found = [encoded.ids for encoded in self._tokenizer.encode_batch(self._numbers.new, add_special_tokens=False)]
            self._numbers.new = []
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), np.uint32)])
            self._starts = np.append(self._starts, self._starts[-1] + np.cumsum([len(ids) for ids in found]))
        begins, lengths = self._starts[at], self._starts[at + 1] - self._starts[at]
        ends = np.cumsum(lengths)
        ids = self._ids[np.repeat(begins - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.append(0, ends)[np.cumsum([0, *(len(words) for words in parts)])]
        return ids, bounds


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process; later tasks find the words of earlier ones encoded."""
    return WordTokenizer(path)


def token_pieces(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 tokens: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenise whole texts, end each with ``end`` and cut those above ``tokens``.

    One row a piece: ``key``, ``piece``, ``start``, ``length`` and the checksum of its ids.
    A null text is an empty one: a single piece holding only ``end``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        for part, texts in text_blocks(batches, text):
            ids, bounds = encoder.encode(texts)
            rows: list[tuple] = []
            for row in range(len(texts)):
                whole = np.append(ids[bounds[row]:bounds[row + 1]], np.uint32(end)).astype("<u4")
                rows += [(row, piece, start, len(own := whole[start:start + tokens]), zlib.crc32(own.tobytes()))
                         for piece, start in enumerate(range(0, len(whole), tokens))]
            at, piece, start, length, check = (np.array(column) for column in zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays(
                [part.column(key).take(pa.array(at)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, check))],
                names=[key, "piece", "start", "length", "ids_crc32"])

    kind = dict(documents.dtypes)[key]
    return documents.select(key, text).mapInArrow(cut, f"{key} {kind}, piece int, start long, length long, ids_crc32 long")


def sum_of_squares(lengths: np.ndarray, tokens: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, placed in the given order.

    Moving a sequence from gap g to g - n changes the sum of squares by twice
    open[g - n] - open[g] + 1; the halves at the ends stand for full and new sequences,
    which do not count as open. Of equally good gaps the smallest is taken."""
    counts = np.zeros(tokens + 1)
    counts[0], counts[tokens] = -0.5, 0.5
    waiting: list[list[int]] = [[] for _ in range(tokens + 1)]
    sequences, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for place, length in enumerate(lengths.tolist()):
        change = np.where(counts[length:] > 0, counts[:tokens + 1 - length] - counts[length:], np.inf)
        gap = length + int(change.argmin())
        if gap == tokens:
            sequence, made = made, made + 1
        else:
            sequence = waiting[gap].pop()
            counts[gap] -= 1
        left = gap - length
        if left:
            waiting[left].append(sequence)
            counts[left] += 1
        sequences[place], offsets[place] = sequence, tokens - gap
    return sequences, offsets


def fewest_sequences(lengths: np.ndarray, tokens: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, from the given order or from longest
    first, whichever needs fewer sequences."""
    given = sum_of_squares(lengths, tokens)
    order = np.argsort(-lengths, kind="stable")
    longest = tuple(np.empty_like(column) for column in given)
    for column, sorted_column in zip(longest, sum_of_squares(lengths[order], tokens), strict=True):
        column[order] = sorted_column
    return min(given, longest, key=lambda placed: placed[0].max())


def pack(pieces: DataFrame, groups: int, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece (a row with a ``length`` of 1 to ``tokens``) a ``sequence_id`` and
    the ``offset`` at which it lies there; existing columns of those names are replaced."""
    kept = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    pieces = pieces.select(*kept)
    ordered = pieces.repartition(groups).sortWithinPartitions(F.xxhash64(*kept), *kept)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if rows:
            table = pa.Table.from_batches(rows)
            sequences, offsets = fewest_sequences(table.column("length").to_numpy(), tokens)
            sequences = sequences + (TaskContext.get().partitionId() << 40)
            table = table.append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets))
            yield from table.to_batches(max_chunksize=10_000)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ordered.mapInArrow(placed, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer: str, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Tokenise ``documents`` (``doc_id``, ``text``) and pack all of them."""
    return pack(token_pieces(documents, tokenizer), 1 + documents.count() // group_documents)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row a piece.

    ``tokenizer`` defaults to the 49k word vocabulary in the folder TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"), tokenizer)
