"""Quality classification with supervised subword embeddings.

Every word, pair of neighbouring words and character n-gram of a text is hashed to a
learned vector; the vectors are averaged over the whole text and a softmax layer turns
the average into class probabilities. A word that repeats the one before it counts as a
back-reference in its pair, so runs of any repeated word share one vector.

Vectors and layer are trained together by stochastic gradient descent in NumPy on a
sample of at most ``rows_per_label`` texts of each label. The layer is linear, so each
vector is multiplied with it once, and scoring a text only averages the products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateframe.llm.blocks import RollingHash, code_points, segment_sums, text_blocks, words
from rateframe.llm.samples import fold, sample_by_label, sampled_texts
from rateframe.sources.tables import table_path

BITS = 17
DIMENSIONS = 12
CHARACTER_SIZES = (2, 4)
ROWS_PER_LABEL = 1500
_SHIFT = np.uint64(64 - BITS)
_REPEATED = np.uint64(0x5851F42D4C957F2D)


@dataclass
class QualityModel:
    """Each bucket's product with the output layer (log-odds of label 1) and the bias."""

    odds: np.ndarray
    bias: float


def subword_buckets(codes: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Bucket arrays of all texts, each with the bounds of every text in it."""
    hashes = RollingHash(codes)
    found = []
    for size in CHARACTER_SIZES:
        grams = hashes.grams(size)
        found.append(((grams >> _SHIFT).astype(np.int32), np.minimum(starts, len(grams))))
    begins, ends = words(codes)
    whole = hashes.slices(begins, ends)
    previous = np.concatenate([np.zeros(1, np.uint64), whole[:-1]])[: len(whole)]
    pairs = np.where(whole == previous, _REPEATED, (whole ^ (previous >> np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15))
    bounds = np.searchsorted(begins, starts)
    return [*found, ((whole >> _SHIFT).astype(np.int32), bounds), ((pairs >> _SHIFT).astype(np.int32), bounds)]


def _sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each sampled text's label, its buckets and their shares of the average."""
    for part, texts in text_blocks(batches, "text"):
        held, shares = [], []
        for text in texts:
            every = np.concatenate([buckets for buckets, _ in subword_buckets(*code_points([text]))])
            at, counts = np.unique(every, return_counts=True)
            held.append(at.astype(np.int32).tobytes())
            shares.append((counts / max(1, len(every))).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [part.column("sample_key"), part.column("sample_label"), pa.array(held, pa.binary()), pa.array(shares, pa.binary())],
            names=["sample_key", "sample_label", "buckets", "shares"])


def train_embeddings(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 6,
                     rate: float = 0.4) -> QualityModel:
    """Train vectors and a two-class softmax layer on (buckets, shares) rows.

    A step is divided by the row's squared shares, so texts of any length count alike."""
    chance = np.random.default_rng(11)
    vectors = chance.uniform(-1, 1, (1 << BITS, DIMENSIONS)) / DIMENSIONS
    layer, bias = chance.normal(0, 0.3, (DIMENSIONS, 2)), np.zeros(2)
    steps, done = max(1, epochs * len(rows)), 0
    for _ in range(epochs):
        for row in chance.permutation(len(rows)):
            at, shares = rows[row]
            if not len(at):
                continue
            step = rate * (1 - done / steps)
            average = shares @ vectors[at]
            logits = average @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[row]] -= 1
            back = layer @ error
            layer -= 0.1 * step * np.outer(average, error)
            bias -= 0.02 * step * error
            vectors[at] -= (step / (shares @ shares)) * shares[:, None] * back
            done += 1
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])), float(bias[1] - bias[0]))


def fit_quality_model(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id",
                      text: str = "text", rows_per_label: int = ROWS_PER_LABEL) -> QualityModel:
    """Learn which texts ``labels`` marks 1 and which 0; other values are ignored.

    With no labelled text the model scores every text 0.5."""
    marks = labels.where(F.col(label).isin(0, 1))
    sample = sampled_texts(documents, sample_by_label(marks, key, label, rows_per_label), key, text)
    kinds = dict(labels.dtypes)
    rows = sample.mapInArrow(_sparse_counts, f"sample_key {kinds[key]}, sample_label {kinds[label]}, buckets binary, shares binary"
                             ).toPandas().sort_values("sample_key", kind="stable")
    features = [(np.frombuffer(held, np.int32), np.frombuffer(shares, np.float32).astype(float))
                for held, shares in zip(rows["buckets"], rows["shares"], strict=True)]
    if not features:
        return QualityModel(np.zeros(1 << BITS), 0.0)
    return train_embeddings(features, rows["sample_label"].to_numpy(int))


def text_quality(texts: list[str], model: QualityModel) -> np.ndarray:
    """Probability of label 1 for each whole text; that of the bias alone where empty."""
    codes, starts = code_points(texts)
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for buckets, bounds in subword_buckets(codes, starts):
        total += segment_sums(model.odds[buckets], bounds)
        count += np.diff(bounds)
    empty = np.diff(starts) == 1
    logits = np.where(empty, 0.0, total / np.maximum(count, 1)) + model.bias
    return 1 / (1 + np.exp(-np.clip(logits, -60, 60)))


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """All columns of ``documents`` and the ``score`` of each row's whole text.

    A null text scores as an empty one. An existing column named ``score`` is replaced."""
    kept = [name for name in documents.columns if name != score]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(text_quality(texts, model))], names=[*kept, score])

    frame = documents.select(*kept)
    return frame.mapInArrow(scored, T.StructType([*frame.schema.fields, T.StructField(score, T.DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two folds in three;
    ``held_out`` marks the third."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = fit_quality_model(documents, labels.where(fold(F.col("doc_id"), 3) != 1))
    held_out = (fold(F.col("doc_id"), 3) == 1).alias("held_out")
    return (score_quality(documents, model).select("doc_id", held_out, "score")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
