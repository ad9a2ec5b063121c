"""Removing passages, sentences and lines that repeat across a corpus.

Two kinds of units are compared, by the hashes of their lower-case words:

* sentences and lines, cut at line ends and after sentence marks. Those of fewer than
  ``MIN_WORDS`` words recur by chance and only count together with the sentence after them;
* every run of ``PASSAGE`` words, wherever it starts. So each stretch of at least that many
  words that was seen before is found whole.

Of equal units the occurrence in the smallest document id (then the smallest offset) stays;
all others are removed, and what remains keeps its offsets in the original text. In scripts
without blanks each character is a word, and two of them count as one towards ``MIN_WORDS``.

Passages are not compared one by one. Of the shorter runs inside each passage the one with
the least hash is its anchor; neighbouring passages mostly share it and are joined to one
stretch. Equal stretches are found by one digest, so copies cost a row for every dozen words
or so. Only where an anchor occurs in stretches that differ is one of each opened, and its
passages are compared singly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateframe.llm.blocks import RollingHash, code_points, letter_words, mix, text_blocks
from rateframe.sources.tables import table_path
from rateframe.sources.workspace import discard, materialize, run_folder

MIN_WORDS = 5
PASSAGE = 50
#: Most spans that are sent to every task to meet the texts; above it both are shuffled.
BROADCAST_SPANS = 1_000_000
_OTHER = np.uint64(0xA0761D6478BD642F)
#: First and last characters of scripts written without blanks: Thai to Myanmar, Khmer, kana, Han.
_UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


def unit_bounds(codes: np.ndarray) -> np.ndarray:
    """Where units end: after a line feed, after a blank that follows . ! or ?, and after
    their full-width forms."""
    blank = np.flatnonzero(codes == 32)
    blank = blank[blank > 0]
    marks = codes[blank - 1]
    ends = np.concatenate([np.flatnonzero((codes == 10) | (codes == 0x3002) | (codes == 0xFF01) | (codes == 0xFF1F)),
                           blank[(marks == 46) | (marks == 33) | (marks == 63)]]) + 1
    return np.concatenate([np.zeros(1, np.int64), np.sort(ends)])


def _split_unspaced(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, with characters of unspaced scripts as words of their
    own, and whether each is such a character."""
    single = np.zeros(len(codes) + 1, bool)
    if codes.max(initial=0) >= _UNSPACED[0][0]:
        for low, high in _UNSPACED:
            single[:-1] |= (codes >= low) & (codes <= high)
    if not single.any():
        return begins, ends, np.zeros(len(begins), bool)
    edges = np.zeros(len(codes) + 1, np.int8)
    edges[begins] = 1
    edges[ends] -= 1
    inside = np.cumsum(edges, dtype=np.int8) > 0
    before = np.concatenate([[False], single[:-1]])
    cuts = np.flatnonzero(inside & (single | before))
    begins, ends = np.union1d(begins, cuts), np.union1d(ends, cuts[np.concatenate([[False], inside[:-1]])[cuts]])
    return begins, ends, single[begins]


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values, width = pick(values[:-width], values[width:]), 2 * width
    return pick(values[: len(values) - (size - width)], values[size - width:])


class _Words:
    """The words of a block of texts, their hashes, and the passages they form."""

    def __init__(self, texts: list[str], passage: int):
        self.codes, self.starts = code_points(texts)
        lower, begins, ends = letter_words(self.codes)
        self.begins, self.ends, self.single = _split_unspaced(self.codes, begins, ends)
        self.own = RollingHash(lower).slices(self.begins, self.ends)
        self.hashes, self.passage, self.run = RollingHash(self.own), passage, (passage + 1) // 2
        self.row = np.searchsorted(self.starts, self.begins, "right") - 1

    def digests(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of the words from ``first`` up to ``last``."""
        return self.hashes.slices(first, last), RollingHash(mix(self.own ^ _OTHER)).slices(first, last)

    def sentences(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last word of sentences and lines that are long enough, and of the same
        with the shorter ones before them."""
        edges = np.searchsorted(self.begins, unit_bounds(self.codes))
        first, last = edges[:-1], edges[1:]
        first, last = first[last > first], last[last > first]
        halves = np.concatenate([[0], np.cumsum(2 - self.single)])
        long_enough = halves[last] - halves[first] >= 2 * min_words
        first, last = first[long_enough], last[long_enough]
        if len(first):  # from the end of the long unit before, or the start of the text
            led = np.maximum(np.concatenate([[0], last[:-1]]), np.searchsorted(self.begins, self.starts[self.row[first]]))
            short = led < first
            first, last = np.concatenate([first, led[short]]), np.concatenate([last, last[short]])
        return first, last

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last word of every stretch of passages with one anchor, and the anchor."""
        if len(self.own) < self.passage:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        runs = self.hashes.grams(self.run)
        whole = self.row[: len(self.row) - self.passage + 1] == self.row[self.passage - 1:]
        least = np.where(whole, _sliding(runs, self.passage - self.run + 1, np.minimum), np.uint64(0))
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        last = np.append(first[1:], len(least)) + self.passage - 1
        return first[least[first] > 0], last[least[first] > 0], least[first[least[first] > 0]]

    def folded(self, first: np.ndarray, last: np.ndarray, digest: np.ndarray) -> np.ndarray:
        """Which stretches hold a passage twice, or overlap an equal one of their text."""
        found = last - first > self.passage + (self.passage - self.run)
        order = np.lexsort((first, digest, self.row[first]))
        one, other = order[:-1], order[1:]
        over = (digest[one] == digest[other]) & (self.row[first[one]] == self.row[first[other]]) & (first[other] < last[one])
        found[one[over]] = found[other[over]] = True
        return found

    def rows(self, part: pa.RecordBatch, key: str, first: np.ndarray, last: np.ndarray, *columns: tuple[str, pa.Array]) -> pa.RecordBatch:
        """A record for every unit: key, start and end in code points, and more columns."""
        row = self.row[first]
        bounds = self.begins[first] - self.starts[row], self.ends[last - 1] - self.starts[row]
        return pa.RecordBatch.from_arrays([part.column(key).take(pa.array(row)), *(pa.array(x, pa.int64()) for x in bounds), *(x for _, x in columns)],
                                          names=[key, "start", "end", *(name for name, _ in columns)])


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def text_units(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, passage: int = PASSAGE) -> DataFrame:
    """Every sentence or line and every stretch of passages: ``key``, ``start`` and ``end`` in
    code points (from first word to last), two independent 64-bit digests, for stretches their
    ``anchor``, and ``folded``, whether a stretch repeats something within itself.

    Digests of folded stretches also depend on text and place, so only copies of the whole
    text share them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text):
            words = _Words(texts, passage)
            first, last = words.sentences(min_words)
            begin, stop, anchor = words.stretches()
            digest, other = words.digests(np.concatenate([first, begin]), np.concatenate([last, stop]))
            folded = np.concatenate([np.zeros(len(first), bool), words.folded(begin, stop, digest[len(first):])])
            if folded.any():
                at = np.concatenate([first, begin])[folded]
                edges = np.searchsorted(words.begins, words.starts)
                texts_own = words.hashes.slices(edges[:-1], edges[1:])[words.row[at]]
                digest[folded] = mix(texts_own + (words.begins[at] - words.starts[words.row[at]]).astype(np.uint64))
            anchors = pa.array(np.concatenate([np.zeros(len(first), np.uint64), anchor]).view(np.int64), mask=np.arange(len(digest)) < len(first))
            yield words.rows(part, key, np.concatenate([first, begin]), np.concatenate([last, stop]), ("digest", _signed(digest)),
                             ("other_digest", _signed(other)), ("anchor", anchors), ("folded", pa.array(folded)))

    kind = dict(documents.dtypes)[key]
    return documents.select(key, text).mapInArrow(
        cut, f"{key} {kind}, start long, end long, digest long, other_digest long, anchor long, folded boolean")


def _with_spans(documents: DataFrame, spans: DataFrame, key: str, out: str, how: str) -> DataFrame:
    """``documents`` with the sorted spans (structs of all columns but ``key``) of each in ``out``."""
    stored = spans.checkpoint()
    grouped = stored.groupBy(key).agg(F.array_sort(F.collect_set(F.struct(*[c for c in spans.columns if c != key]))).alias(out))
    return documents.join(F.broadcast(grouped) if stored.count() <= BROADCAST_SPANS else grouped, key, how)


def open_stretches(documents: DataFrame, stretches: DataFrame, key: str, text: str, passage: int) -> DataFrame:
    """Every single passage inside the given stretches (``key``, ``start``, ``end``), with its digests."""
    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text):
            words = _Words(texts, passage)
            spans = part.column("stretches")
            row = spans.value_parent_indices().to_numpy()
            bounds = spans.flatten()
            begin, stop = (bounds.field(place).to_numpy() + words.starts[row] for place in (0, 1))
            first, last = np.searchsorted(words.begins, begin), np.searchsorted(words.ends, stop, "right") - passage + 1
            counts = np.maximum(0, last - first)
            at = np.unique(np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()))
            at = at[words.row[at] == words.row[at + passage - 1]]
            digest, other = words.digests(at, at + passage)
            yield words.rows(part, key, at, at + passage, ("digest", _signed(digest)), ("other_digest", _signed(other)))

    kind = dict(documents.dtypes)[key]
    return _with_spans(documents.select(key, text), stretches, key, "stretches", "inner").mapInArrow(
        opened, f"{key} {kind}, start long, end long, digest long, other_digest long")


def _seen_before(units: DataFrame, firsts: DataFrame, key: str) -> DataFrame:
    """The units that ``firsts`` has in an earlier place, which they do not overlap."""
    again = firsts.where("times > 1").select("digest", "other_digest", F.col(f"kept.{key}").alias("kept_in"), F.col("kept.end").alias("kept_end")).checkpoint()
    apart = (F.col("kept_in") != F.col(key)) | (F.col("kept_end") <= F.col("start"))
    return units.join(again, ["digest", "other_digest"]).where(apart).select(key, "start", "end", "kept_in")


def find_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, passage: int = PASSAGE) -> DataFrame:
    """A row for every stretch to remove: ``key``, ``start``, ``end`` and ``kept_in``, the
    document with the first occurrence. Stretches of a document do not overlap.

    Null and empty texts have no units; rows without a key take no part. Copies of a whole
    row are one occurrence. A passage that overlaps its own first occurrence stays. Other
    columns are not read."""
    documents = documents.where(F.col(key).isNotNull())
    units, place = text_units(documents, key, text, min_words, passage), F.struct(key, "start", "end")
    first = [F.min(place).alias("kept"), F.count(F.lit(1)).alias("times")]
    folder = run_folder(documents.sparkSession, "repeats")
    firsts = materialize(units.groupBy("digest", "other_digest").agg(*first, F.max("anchor").alias("anchor"), F.max("folded").alias("folded"))
                         .where("times > 1 or anchor is not null"), folder)
    unlike = (firsts.where(F.col("anchor").isNotNull()).groupBy("anchor").agg(F.count(F.lit(1)).alias("stretches"), F.max("folded").alias("folded"))
              .where("stretches > 1 or folded").select("anchor"))
    passages = open_stretches(documents, firsts.join(unlike, "anchor").select("kept.*"), key, text, passage)
    found = _seen_before(units, firsts, key).unionByName(
        _seen_before(passages, passages.groupBy("digest", "other_digest").agg(*first), key))
    discard(documents.sparkSession, folder)  # what is needed of it is stored apart
    # cut off what earlier stretches cover, then join neighbours that are kept in one document
    order = Window.partitionBy(key).orderBy("start", F.desc("end"), "kept_in")
    covered = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    rest = found.withColumn("covered", covered).where(F.col("end") > F.col("covered")).withColumn("start", F.greatest("start", "covered"))
    joins = (F.col("start") == F.col("covered")) & (F.col("kept_in") == F.lag("kept_in").over(order))
    runs = rest.withColumn("opens", F.when(joins, 0).otherwise(1)).withColumn("stretch", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(key, "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.first("kept_in").alias("kept_in")).drop("stretch")


def without_repeats(documents: DataFrame, repeats: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with the reported stretches cut out of ``text``, and two more columns:
    ``kept_from``, for every part that stays its start in the original text, and ``removed``,
    the ``start``, ``end`` and ``kept_in`` of every part cut out. Existing columns of these
    names are replaced. Texts without repeats are unchanged."""
    kept = [name for name in documents.columns if name not in (text, "kept_from", "removed")]
    rows = documents.select(F.struct(*kept).alias("row"), F.col(key).alias("own_key"), F.col(text).alias("whole"))
    joined = _with_spans(rows, repeats.select(F.col(key).alias("own_key"), "start", "end", "kept_in"), "own_key", "cuts", "left")
    cuts = F.coalesce("cuts", F.array().cast(joined.schema["cuts"].dataType))
    begins = F.concat(F.array(F.lit(0).cast("long")), cuts["end"])
    stops = F.concat(cuts["start"], F.array(F.coalesce(F.length("whole"), F.lit(0)).cast("long")))
    spans = F.filter(F.arrays_zip(begins.alias("start"), stops.alias("stop")), lambda span: span["stop"] > span["start"])
    pieces = F.transform("spans", lambda span: F.substring("whole", span["start"].cast("int") + 1, (span["stop"] - span["start"]).cast("int")))
    return joined.withColumns({"spans": spans, "cuts": cuts}).select(
        "row.*", F.when(F.size("cuts") == 0, F.col("whole")).otherwise(F.array_join(pieces, "")).alias(text),
        F.col("spans.start").alias("kept_from"), F.col("cuts").alias("removed"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages, sentences and lines that an earlier one holds."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return without_repeats(documents, find_repeats(documents))
