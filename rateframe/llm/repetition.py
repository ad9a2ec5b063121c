"""Quality rules on repetition: how much of a text lies inside repeated passages and lines.

Every run of n words is hashed for several n, and the characters of all words inside a run
that the text holds twice or more are added up, each word once. Long repeated runs are a
surer sign of bad text than short ones, so the allowed share falls as n grows. Repeated
lines are measured the same way. Hashes are rolling ones over whole blocks of texts in
NumPy, so the cost is linear in the text and no rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateframe.llm.blocks import RollingHash, code_points, mix, segment_sums, text_blocks, words
from rateframe.sources.tables import table_path

#: Largest share of a text's word characters inside repeated runs of so many words.
ALLOWED_SHARES = {5: 0.20, 6: 0.18, 7: 0.16, 8: 0.14, 9: 0.12, 10: 0.10}
#: Largest share inside lines that equal an earlier line.
ALLOWED_LINE_SHARE = 0.20
LEAST_WORDS = 10
_SYMBOLS = np.array([ord(symbol) for symbol in "#*$%&|<>"], np.uint32)


def _repeated(hashes: np.ndarray, first_too: bool) -> np.ndarray:
    """Which entries equal an earlier one; with ``first_too`` also those that a later one equals."""
    order = np.argsort(hashes, kind="stable")
    equal = hashes[order][1:] == hashes[order][:-1]
    found = np.zeros(len(hashes), bool)
    found[order[1:][equal]] = True
    if first_too:
        found[order[:-1][equal]] = True
    return found


def _covered(at: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` places lie in a run of ``size`` that starts at one of ``at``."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    return np.cumsum(change)[:count] > 0


def text_repetition(texts: list[str], sizes: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Counts of each whole text, and its characters inside repeated runs of each size."""
    codes, starts = code_points(texts)
    begins, ends = words(codes)
    bounds = np.searchsorted(begins, starts)
    lengths, owners = ends - begins, np.repeat(np.arange(len(texts)), np.diff(bounds))
    hashes = RollingHash(codes)
    sequence = RollingHash(hashes.slices(begins, ends))
    apart = mix(np.arange(len(texts), dtype=np.uint64) + np.uint64(1))  # equal runs of two texts are no repetition
    counts = {"n_words": np.diff(bounds), "word_chars": segment_sums(lengths, bounds),
              "n_symbols": segment_sums(np.isin(codes, _SYMBOLS), starts)}
    for size in sizes:
        runs = np.arange(max(0, len(begins) - size + 1))
        runs = runs[owners[runs] == owners[runs + size - 1]]
        again = runs[_repeated(sequence.slices(runs, runs + size) ^ apart[owners[runs]], first_too=True)]
        inside = _covered(again, size, len(begins))
        counts[f"words_{size}"] = segment_sums(inside, bounds)
        counts[f"chars_{size}"] = segment_sums(lengths * inside, bounds)
    line_ends = np.flatnonzero(codes == 10)
    line_begins = np.append(0, line_ends + 1)[: len(line_ends)]
    first_words = np.searchsorted(begins, np.append(line_begins, len(codes)))
    filled = np.diff(first_words) > 0
    line_chars = segment_sums(lengths, first_words)[filled]
    line_begins, line_ends = line_begins[filled], line_ends[filled]
    line_owners = np.searchsorted(starts, line_begins, "right") - 1
    later = _repeated(hashes.slices(line_begins, line_ends) ^ apart[line_owners], first_too=False)
    counts["n_dup_lines"] = np.bincount(line_owners[later], minlength=len(texts))
    counts["dup_line_chars"] = np.bincount(line_owners[later], line_chars[later], minlength=len(texts))
    return counts


def measure_repetition(documents: DataFrame, key: str = "doc_id", text: str = "text",
                       sizes: tuple[int, ...] = tuple(ALLOWED_SHARES)) -> DataFrame:
    """One row per row of ``documents``: ``key`` and, as longs, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``dup_line_chars`` and for every n of ``sizes`` the words
    and characters inside repeated runs, ``words_n`` and ``chars_n``.

    Words lie between blanks, tabs and line ends. A null text counts as an empty one, with all
    counts 0. Rows are measured alone, so repeated rows give repeated results, an empty table
    an empty one, and other columns are not read."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars",
             *(f"{kind}_{size}" for size in sizes for kind in ("words", "chars"))]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, "_text"):
            counts = text_repetition(texts, sizes)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(counts[name].astype(np.int64)) for name in names)], names=[key, *names])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text).alias("_text")).mapInArrow(
        measured, f"`{key}` {kind}, " + ", ".join(f"{name} long" for name in names))


def little_repetition(allowed: Mapping[int, float] = ALLOWED_SHARES, lines: float = ALLOWED_LINE_SHARE) -> Column:
    """Whether a measured text stays within every allowed share."""
    within = F.col("dup_line_chars") <= lines * F.col("word_chars")
    for size, share in allowed.items():
        within &= F.col(f"chars_{size}") <= share * F.col("word_chars")
    return within


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it.

    A document of under ten words, or with over a fifth of its words inside repeated runs of
    five, fails outright."""
    found = measure_repetition(spark.read.parquet(table_path(data_dir, "documents")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("words_5") > 20 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.col("words_5").alias("n_repeat_words"),
                        failed.alias("base_failed"), (~failed & little_repetition()).alias("kept"))
