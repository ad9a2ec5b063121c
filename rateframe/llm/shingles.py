"""Word-shingle sets of texts, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateframe.llm.blocks import RollingHash, code_points, lower_ascii, mix, text_blocks, words

SHINGLE_WORDS = 5
#: Shingles whose hash is below this, a third of all, stand for a set in the first pass.
SAMPLED = np.uint64((1 << 64) // 3)
LEAST_HASHES = 4
_SALTS = mix(np.arange(1, LEAST_HASHES + 1, dtype=np.uint64))


def text_shingles(texts: list[str], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every text, in order. A text of fewer words has one
    shingle, all its words; one without words has none."""
    codes, starts = code_points(texts)
    begins, ends = words(codes)
    own = RollingHash(lower_ascii(codes)).slices(begins, ends)
    chain = RollingHash(own)
    grams = chain.grams(size)
    bounds = np.searchsorted(begins, starts)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if last - first >= size:
            yield np.unique(grams[first: last - size + 1])
        else:
            yield chain.slices(np.array([first]), np.array([last])) if last > first else grams[:0]


def shingle_profiles(documents: DataFrame, key: str, text: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, the number ``n`` of distinct shingles, how many of them are ``sampled``, and two
    64-bit digests of the set."""
    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text):
            rows = [(len(found), int(np.searchsorted(found, SAMPLED)), *_digests(found)) for found in text_shingles(texts, size)]
            columns = (pa.array(np.array(column, np.uint64).view(np.int64)) for column in zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([part.column(key), *columns], names=["id", "n", "sampled", "digest", "other_digest"])

    kind = dict(documents.dtypes)[key]
    return documents.select(key, text).mapInArrow(profiled, f"id {kind}, n long, sampled long, digest long, other_digest long")


def _digests(found: np.ndarray) -> tuple[int, int]:
    return int(mix(found).sum(dtype=np.uint64)), int(mix(found ^ SAMPLED).sum(dtype=np.uint64))


def shingle_sets(documents: DataFrame, key: str, text: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, the sorted ``shingles`` of every row and their ``least`` value under each of
    ``LEAST_HASHES`` hash functions."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text):
            found = [np.sort(one.view(np.int64)) for one in text_shingles(texts, size)]
            least = [[int(mix(one.view(np.uint64) ^ salt).view(np.int64).min()) for salt in _SALTS] if len(one) else [] for one in found]
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column(key), pa.ListArray.from_arrays(offsets, np.concatenate(found)),
                                              pa.array(least, pa.list_(pa.int64()))], names=["id", "shingles", "least"])

    return documents.select(key, text).mapInArrow(listed, f"id {dict(documents.dtypes)[key]}, shingles array<long>, least array<long>")


def shared_shingles(documents: DataFrame, text: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """For every set, named by its ``digest``, how many of its sampled shingles occur in a
    different set as well (``shared``); sets with none are missing.

    A shingle that several sets of one batch share is counted there and sent on only once,
    so even one that most texts hold costs a row a batch."""
    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {}
            for _, texts in text_blocks(iter([batch]), text):
                for found in text_shingles(texts, size):
                    sets[_digests(found)[0]] = found[: np.searchsorted(found, SAMPLED)]
            if not sets:
                continue
            owners = np.repeat(np.array(list(sets), np.uint64), [len(found) for found in sets.values()])
            shingles, place, times = np.unique(np.concatenate(list(sets.values())), return_inverse=True, return_counts=True)
            owner = np.zeros(len(shingles), np.uint64)
            owner[place] = owners
            owner[times > 1] = 0
            known, counts = np.unique(owners[times[place] > 1], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([shingles, known]).view(np.int64)), pa.array(np.concatenate([owner, known]).view(np.int64)),
                 pa.array(np.concatenate([np.zeros(len(shingles), np.int64), counts]))], names=["shingle", "digest", "shared"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, after = np.zeros((0, 2), np.int64), False
        for batch in _with_end(batches):
            rows = np.zeros((0, 2), np.int64)
            if batch is not None:
                shingle, digest, shared = (batch.column(i).to_numpy() for i in range(3))
                if (shared > 0).any():
                    yield pa.RecordBatch.from_pydict({"digest": digest[shared > 0], "shared": shared[shared > 0]})
                rows = np.stack([shingle[shared == 0], digest[shared == 0]], axis=1)
            rows = np.concatenate([held, rows])
            fresh = np.ones(len(rows), bool)
            fresh[1:] = (rows[1:] != rows[:-1]).any(axis=1)
            rows = rows[fresh]
            if not len(rows):
                continue
            # the last row waits for its successor; whether its predecessor was equal is kept
            same = np.concatenate([[after], rows[1:, 0] == rows[:-1, 0], [False]])
            hit = same[:-1] | same[1:]
            done = len(rows) if batch is None else len(rows) - 1
            held, after = rows[done:], bool(same[done]) if done < len(rows) else False
            digests, counts = np.unique(rows[:done, 1][hit[:done]], return_counts=True)
            if len(digests):
                yield pa.RecordBatch.from_pydict({"digest": digests, "shared": counts.astype(np.int64)})

    rows = documents.select(text).mapInArrow(batched, "shingle long, digest long, shared long")
    ordered = rows.repartition("shingle").sortWithinPartitions("shingle", "digest")
    counted = ordered.mapInArrow(compared, "digest long, shared long").groupBy("digest").agg(F.sum("shared").alias("shared"))
    return counted.where("digest <> 0")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """All batches, then None."""
    yield from batches
    yield None
