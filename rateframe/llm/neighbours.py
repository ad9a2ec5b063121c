"""Exact inner-product search with vector-approximation files.

The approximation file stores every component as one of 256 cells of its vector's range, in
one byte, and nothing else of the vector. Each search has two steps: the cells alone bound a
query's score with every vector, and exact vectors are then read in the order of their
bounds, first the most promising ones of each query, then only those whose bound still
reaches the k-th best score.

Cells and queries are packed into blocks of bounded size, and each pair of blocks is one
row, so work spreads over all tasks and none holds more than a few blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateframe.sources.tables import table_path
from rateframe.sources.workspace import discard, materialize, run_folder

BLOCK_VECTORS = 4096
QUERY_VECTORS = 512
CELLS = 256
NEIGHBOURS = 5


def scaled_vectors(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(scale * x).

    Rows without a key, and vectors that are null or hold a null or non-finite component,
    are left out."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    valid = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & F.coalesce(valid, F.lit(False)))
    return usable.select(F.col(key).cast("long").alias("vec_id"), F.transform(doubles, lambda x: F.floor(x * scale)).alias("vector"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    """One row of 64-bit components per vector.

    Shorter vectors are filled up with zeros, which add nothing to an inner product."""
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), max(1, int(lengths.max(initial=1)))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[bytes, np.ndarray]]:
    """The ids and components of at most ``size`` vectors at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            yield part.column("vec_id").to_numpy().tobytes(), _matrix(part.column("vector"))


def quantise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``low``, ``step`` and one-byte ``cells`` of each vector.

    A component lies from low + step * cell to step - 1 above it."""
    low = matrix.min(axis=1)
    step = (matrix.max(axis=1) - low) // CELLS + 1
    return low, step, ((matrix - low[:, None]) // step[:, None]).astype(np.uint8)


def approximation_file(vectors: DataFrame) -> DataFrame:
    """The cells of all vectors, in blocks: ``ids``, ``low``, ``step`` and ``cells``."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _slices(batches, BLOCK_VECTORS):
            columns = [ids, *(part.tobytes() for part in quantise(matrix))]
            yield pa.RecordBatch.from_arrays([pa.array([column], pa.binary()) for column in columns], names=["ids", "low", "step", "cells"])

    return vectors.select("vec_id", "vector").mapInArrow(packed, "ids binary, low binary, step binary, cells binary")


def _query_blocks(queries: DataFrame) -> DataFrame:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _slices(batches, QUERY_VECTORS):
            yield pa.RecordBatch.from_pydict({"query_ids": pa.array([ids], pa.binary()), "queries": pa.array([matrix.tobytes()], pa.binary())})

    return queries.select("vec_id", "vector").mapInArrow(packed, "query_ids binary, queries binary")


def score_bounds(queries: np.ndarray, low: np.ndarray, step: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product that each query can have with each quantised vector."""
    width = min(queries.shape[1], cells.shape[1])
    asked, low, step = queries[:, :width].astype(np.float64), low.astype(np.float64), step.astype(np.float64)
    total = np.abs(asked).sum(axis=1)[:, None]
    base = (asked @ cells[:, :width].T.astype(np.float64)) * step + asked.sum(axis=1)[:, None] * low
    rounding = np.finfo(np.float64).eps * (width + 8) * total * (np.abs(low) + CELLS * step)
    return (base + np.minimum(asked, 0).sum(axis=1)[:, None] * (step - 1) - rounding,
            base + np.maximum(asked, 0).sum(axis=1)[:, None] * (step - 1) + rounding)


def candidates(file: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """``query_id``, ``vec_id`` and the greatest possible score (``bound``) of all pairs that
    can be among a query's best ``count``, judged by the approximation file alone.

    A pair is left out where ``count`` others of the query certainly score higher. Each task
    remembers those sure scores from one block to the next."""
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sure: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for place in range(batch.num_rows):
                row = {name: batch.column(name)[place].as_py() for name in batch.schema.names}
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                least, greatest = score_bounds(
                    np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), -1), np.frombuffer(row["low"], np.int64),
                    np.frombuffer(row["step"], np.int64), np.frombuffer(row["cells"], np.uint8).reshape(len(ids), -1))
                own = query_ids[:, None] == ids[None, :]
                least[own] = greatest[own] = -np.inf
                before = sure.get(row["query_ids"], np.full((len(query_ids), count), -np.inf))
                best = np.partition(np.hstack([before, least]), -count, axis=1)[:, -count:]
                sure[row["query_ids"]] = best
                asked, found = np.nonzero((greatest >= best[:, :1]) & ~own)
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[asked], "vec_id": ids[found], "bound": greatest[asked, found]})

    pairs = file.crossJoin(_query_blocks(queries))  # a row for each pair of blocks, not of vectors
    found = pairs.mapInArrow(scanned, "query_id long, vec_id long, bound double")
    return found.groupBy("query_id", "vec_id").agg(F.max("bound").alias("bound"))


def exact_scores(pairs: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of the given pairs, from their exact vectors."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, found = _matrix(batch.column("query")), _matrix(batch.column("vector"))
            width = min(asked.shape[1], found.shape[1])
            yield pa.RecordBatch.from_pydict({"query_id": batch.column("query_id"), "vec_id": batch.column("vec_id"),
                                              "score": np.einsum("ij,ij->i", asked[:, :width], found[:, :width])})

    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    both = pairs.select("query_id", "vec_id").join(vectors, "vec_id").join(asked, "query_id")
    return both.select("query_id", "vec_id", "query", "vector").mapInArrow(scored, "query_id long, vec_id long, score long")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``count`` best
    inner products, all if there are fewer; equal scores rank by ``vec_id``.

    Both inputs have ``vec_id`` and a whole-number ``vector``, as scaled_vectors makes them.
    Vectors with the query's own id are not its neighbours. Repeated rows count once; other
    columns are ignored. Without vectors or queries the result is empty."""
    spark = vectors.sparkSession
    folder = run_folder(spark, "neighbours")
    exact = materialize(vectors.select("vec_id", "vector").dropDuplicates(), f"{folder}/vectors")
    asked = materialize(queries.select("vec_id", "vector").dropDuplicates(), f"{folder}/queries")
    file = materialize(approximation_file(exact), f"{folder}/cells")
    likely = materialize(candidates(file, asked, count), f"{folder}/candidates")

    by_bound = Window.partitionBy("query_id").orderBy(F.col("bound").desc(), "vec_id")
    first = likely.withColumn("place", F.row_number().over(by_bound)).where(F.col("place") <= count)
    read = materialize(exact_scores(first, exact, asked), f"{folder}/first")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    reached = read.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == count).select("query_id", F.col("score").alias("reached"))
    rest = (likely.join(first.select("query_id", "vec_id"), ["query_id", "vec_id"], "left_anti")
                  .join(reached, "query_id", "left").where(F.col("reached").isNull() | (F.col("bound") >= F.col("reached"))))
    found = read.union(exact_scores(rest, exact, asked)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    result = materialize(found.select("query_id", "rank", "vec_id", "score"), run_folder(spark, "nearest"))
    discard(spark, folder)
    return result


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by whole-number inner product."""
    vectors = scaled_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
