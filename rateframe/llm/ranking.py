"""Ranked lexical search with a K2-treap over the grid of terms and documents.

A grid cell holds what a term adds to a document's score, before the term's weight. The grid
is cut into quarters again and again; only quarters with a filled cell are kept, each with
the greatest value inside it and four bits for its own quarters. For an item, the rows of all
its terms are followed down together: the greatest values in a range of documents, weighted
and summed, bound the scores of every document in it. Ranges are opened best first, and the
search ends when no bound reaches the last of the best documents found.

Every task builds such grids over blocks of its own documents, with the terms that any item
uses, and carries the best documents of each item from block to block, so later blocks open
only few ranges. The tasks' best documents are ranked once more at the end.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateframe.llm.blocks import text_blocks
from rateframe.llm.decontamination import item_words
from rateframe.sources.tables import table_path

BEST = 50
#: Terms of items that are searched at once; more items go in several groups.
GROUP_TERMS = 1_000_000
#: Filled cells and documents of one grid.
GRID_CELLS, GRID_DOCUMENTS = 2_000_000, 1 << 14
#: Document ranges opened in one step.
STEP = 1024
_TERM = re.compile(rb"[0-9a-z\x80-\xFF]+")
#: By the four bits of a node and a quarter: that quarter's place among the filled ones, or -1.
_PLACE = np.array([(mask & ((1 << quarter) - 1)).bit_count() if mask >> quarter & 1 else -1 for mask in range(16) for quarter in range(4)], np.int32)
_NO_KEY = np.iinfo(np.int64).min


def _spread(values: np.ndarray) -> np.ndarray:
    """Put a zero bit before every bit of numbers below 2 ** 32."""
    values = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        values = (values | (values << np.uint64(shift))) & np.uint64(mask)
    return values


class Treap:
    """A square grid of positive values as a tree of quarters with their greatest values."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, side: int):
        self.height = max(1, (side - 1).bit_length())
        place = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(place)
        place, greatest = place[order], values[order]
        self.greatest, self.quarters, self.first = [np.append(0, greatest)], [], []
        for _ in range(self.height):
            above = place >> np.uint64(2)
            first = np.flatnonzero(np.append(True, above[1:] != above[:-1]))
            masks = np.bitwise_or.reduceat(np.uint8(1) << (place & np.uint64(3)).astype(np.uint8), first)
            self.quarters.append(np.append(np.uint8(0), masks) * np.uint8(4))  # as rows of _PLACE
            self.first.append(np.append(0, first + 1).astype(np.int32))
            greatest = np.maximum.reduceat(greatest, first)
            self.greatest.append(np.append(0, greatest))
            place = above[first]
        for levels in (self.greatest, self.quarters, self.first):
            levels.reverse()  # from the whole grid down to single cells

    def open(self, level: int, nodes: np.ndarray, rows: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Go down from ``nodes`` towards ``rows`` in the left or right half of their columns.

        Gives the nodes below and their greatest values. Node 0 stands for an empty quarter."""
        quarter = (((rows >> (self.height - 1 - level)) & 1) * 2 + side).astype(np.uint8)
        place = _PLACE[self.quarters[level][nodes] + quarter]
        below = np.where(place >= 0, self.first[level][nodes] + place, 0)
        return below, self.greatest[level + 1][below]


@dataclass
class Best:
    """The best documents found so far for one item."""

    size: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def least(self) -> int:
        """The score a document needs to be worth a look; equal scores go by key."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, keys: np.ndarray) -> None:
        scores, keys = np.append(self.scores, scores), np.append(self.keys, keys)
        order = np.lexsort((keys, -scores))[: self.size]
        self.scores, self.keys = scores[order], keys[order]


def search(treap: Treap, keys: np.ndarray, rows: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add to ``best`` the documents (columns, named by ``keys``) whose weighted sum over
    ``rows`` is among the greatest."""
    numbers = count()
    start = np.ones((1, len(rows)), np.int32)
    waiting = [(-int(treap.greatest[0][1]) * int(weights.sum()), next(numbers), 0, np.zeros(1, np.int64), start, None)]
    while waiting:
        bound, _, level, columns, nodes, bounds = heapq.heappop(waiting)
        if -bound < best.least:
            return
        if bounds is not None:
            worth = np.flatnonzero(bounds >= best.least)
            if len(worth) > STEP:
                worth = worth[np.argsort(-bounds[worth], kind="stable")]
                later = worth[STEP:]
                heapq.heappush(waiting, (-int(bounds[later[0]]), next(numbers), level, columns[later], nodes[later], bounds[later]))
                worth = worth[:STEP]
            columns, nodes = columns[worth], nodes[worth]
        opened = [treap.open(level, nodes, rows, side) for side in (0, 1)]
        bounds = np.concatenate([greatest @ weights for _, greatest in opened])
        worth = np.flatnonzero(bounds >= best.least)
        if not len(worth):
            continue
        columns = np.concatenate([columns * 2, columns * 2 + 1])[worth]
        if level + 1 == treap.height:
            best.add(bounds[worth], keys[columns])
        else:
            nodes = np.concatenate([below for below, _ in opened])[worth]
            heapq.heappush(waiting, (-int(bounds[worth].max()), next(numbers), level + 1, columns, nodes, bounds[worth]))


def count_terms(documents: DataFrame, terms: dict[bytes, int], key: str, text: str) -> DataFrame:
    """One row a document: ``own_key``, ``length`` (all its terms) and, of the given ``terms``,
    the numbers of those it holds (``held``) with their ``counts``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, "text"):
            lengths, held, counts = [], [], []
            for whole in texts:
                found = Counter(_TERM.findall(whole.encode().lower()))
                lengths.append(found.total())
                known = [(terms[term], times) for term, times in found.items() if term in terms]
                held.append([number for number, _ in known])
                counts.append([times for _, times in known])
            yield pa.RecordBatch.from_arrays(
                [part.column("own_key"), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["own_key", "length", "held", "counts"])

    return documents.select(F.col(key).cast("long").alias("own_key"), F.col(text).alias("text")).mapInArrow(
        counted, "own_key long, length long, held array<int>, counts array<long>")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Documents in blocks of bounded size: keys, lengths, and of every filled cell the
    document's place, the term and its count."""
    kept: list[pa.RecordBatch] = []

    def joined() -> tuple[np.ndarray, ...]:
        table = pa.Table.from_batches(kept).combine_chunks()
        held, counts = table["held"].combine_chunks(), table["counts"].combine_chunks()
        return (table["own_key"].fill_null(_NO_KEY).to_numpy(), table["length"].to_numpy(),
                held.value_parent_indices().to_numpy(), held.flatten().to_numpy(), counts.flatten().to_numpy())

    cells = rows = 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            size = len(part.column("held").flatten())
            if kept and (cells + size > GRID_CELLS or rows + part.num_rows > GRID_DOCUMENTS):
                yield joined()
                kept, cells, rows = [], 0, 0
            kept.append(part)
            cells, rows = cells + size, rows + part.num_rows
    if kept:
        yield joined()


def _best_of_group(documents: DataFrame, group: list, key: str, text: str, best: int) -> DataFrame:
    """The best documents of each task for a group of items: ``item``, ``own_key``, ``score``."""
    terms = {term.encode(): number for number, term in enumerate(sorted({term for row in group for term in row["terms"]}))}
    postings = count_terms(documents, terms, key, text).checkpoint()
    filled, total = postings.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    for number, documents_with in postings.select(F.explode("held").alias("term")).groupBy("term").count().collect():
        holding[number] = documents_with
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(held) + 1))) for held in holding], np.int64)
    rows = np.empty(len(terms), np.int64)
    rows[np.argsort(holding, kind="stable")] = np.arange(len(terms))  # terms of like frequency lie together
    items = [np.array([terms[term.encode()] for term in row["terms"]], np.int64) for row in group]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(best) for _ in items]
        for keys, lengths, places, held, counts in _blocks(batches):
            if not len(held):
                continue
            order = np.argsort(lengths, kind="stable")  # documents of like length lie together
            columns = np.empty(len(order), np.int64)
            columns[order] = np.arange(len(order))
            damping = 50 + (50 * lengths[places] * filled) // total
            values = (1_000_000_000 * counts) // (1000 * counts + 20 * damping)
            treap = Treap(rows[held], columns[places], values, max(len(rows), len(order)))
            present = np.zeros(len(rows), bool)
            present[held] = True
            for own, state in zip(items, found, strict=True):
                own = own[present[own] & (weights[own] > 0)]
                if len(own):
                    search(treap, keys[order], rows[own], weights[own], state)
        for number, state in enumerate(found):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(state.keys), number, np.int32)), pa.array(state.keys, mask=state.keys == _NO_KEY), pa.array(state.scores)],
                names=["item", "own_key", "score"])

    return postings.mapInArrow(searched, "item int, own_key long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, best: int = BEST, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", group_terms: int = GROUP_TERMS) -> DataFrame:
    """The ``best`` documents for each item by the terms they share: ``item``, ``rank`` (from 1),
    ``key`` and ``score``, a long above 0. Equal scores go by ``key``, which must be integral.

    Terms are runs of letters, digits and non-ASCII characters, with A to Z in lower case.
    Rare terms weigh more, and further occurrences and longer documents count less. Null and
    empty texts have no terms and are never found. Rows that share a key are ranked as
    documents of their own, and items that share an id likewise; a null key counts as the
    least. Without items or documents the result is empty."""
    wanted = items.select(F.col(item).alias("item"), F.array_distinct(item_words(F.col(item_text))).alias("terms")).where(F.size("terms") > 0)
    groups = 1 + (wanted.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]) // group_terms
    kind = items.schema[item].dataType.simpleString()
    spark, found = documents.sparkSession, None
    for part in range(groups):
        group = wanted.where(F.pmod(F.xxhash64("terms"), F.lit(groups)) == part).collect()
        if not group:
            continue
        names = spark.createDataFrame([(number, row["item"]) for number, row in enumerate(group)], f"item int, name {kind}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "own_key")
        ranked = _best_of_group(documents, group, key, text, best).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        rows = ranked.join(F.broadcast(names), "item").select(F.col("name").alias(item), "rank", F.col("own_key").alias(key), "score")
        found = rows if found is None else found.unionByName(rows)
    return found if found is not None else spark.createDataFrame([], f"{item} {kind}, rank int, {key} long, score long")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return rank_documents(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
