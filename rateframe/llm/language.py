"""Language identification: sparse logistic regression on TF-IDF character n-grams.

A text's features are the relative frequencies of its hashed character 1- to 3-grams,
weighted by how few training texts hold them. A multinomial logistic regression is
trained with follow-the-regularised-leader steps under L1 and L2 penalties, so most
weights are exactly zero, and its probabilities are calibrated by one temperature fitted
on sampled rows that the weights have not seen.

Inverse document frequencies count every training text. Only the regression itself is
fitted on a sample, of at most ``rows_per_language`` texts of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateframe.llm.blocks import code_points, text_blocks
from rateframe.llm.samples import fold, sample_by_label, sampled_texts
from rateframe.sources.tables import table_path

BUCKETS = 1 << 15
SIZES = (1, 2, 3)
ROWS_PER_LANGUAGE = 1000
SCALE = 100.0


@dataclass
class LanguageModel:
    """Learned languages and, for every n-gram bucket, its weight for each of them."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def gram_buckets(codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Bucket of the n-gram at every position; BUCKETS where it would leave its text."""
    keys = codes * np.uint32(0x9E3779B1)
    for step in range(1, size):
        keys = (keys[:-1] ^ (keys[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[step:]
    keys = (keys ^ (keys >> np.uint32(16))) * np.uint32(0xC2B2AE3D)
    buckets = np.full(len(codes), BUCKETS, np.int32)
    buckets[: len(keys)] = keys >> np.uint32(17)
    for back in range(1, size):
        buckets[np.maximum(starts[1:] - back, starts[:-1])] = BUCKETS
    return buckets


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of this partition hold each bucket; the last bucket counts texts."""
    counts, seen = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS + 1, bool)
    for _, texts in text_blocks(batches, "text"):
        codes, starts = code_points(texts)
        grams = [gram_buckets(codes, starts, size) for size in SIZES]
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            seen[:] = False
            for buckets in grams:
                seen[buckets[start:end]] = True
            seen[BUCKETS] = True
            counts += seen
    held = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"bucket": held.astype(np.int32), "texts": counts[held]})


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """log((1 + N) / (1 + n)) + 1 of every bucket, over all rows of ``texts``."""
    counted = (texts.select("text").mapInArrow(_document_counts, "bucket int, texts long")
               .groupBy("bucket").agg(F.sum("texts").alias("texts")).toPandas())
    counts = np.zeros(BUCKETS + 1)
    counts[counted["bucket"]] = counted["texts"]
    return np.append(np.log((1 + counts[BUCKETS]) / (1 + counts[:BUCKETS])) + 1, 0.0)


def _sparse_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each sampled text's label, its buckets and their relative frequencies."""
    for part, texts in text_blocks(batches, "text"):
        codes, starts = code_points(texts)
        grams = [gram_buckets(codes, starts, size) for size in SIZES]
        held, shares = [], []
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            counts = np.bincount(np.concatenate([buckets[start:end] for buckets in grams]), minlength=BUCKETS + 1)
            counts[BUCKETS] = 0
            buckets = np.flatnonzero(counts)
            held.append(buckets.astype(np.int32).tobytes())
            shares.append((counts[buckets] / (end - start)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [part.column("sample_key"), part.column("sample_label"), pa.array(held, pa.binary()), pa.array(shares, pa.binary())],
            names=["sample_key", "sample_label", "buckets", "shares"])


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, size: int,
               epochs: int = 3, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights (size x classes) of a logistic regression over sparse (indices, values) rows."""
    leader, squares = np.zeros((size, classes)), np.zeros((size, classes))

    def weights(at) -> np.ndarray:
        pull = leader[at]
        shrunk = np.sign(pull) * l1 - pull
        return np.where(np.abs(pull) > l1, shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2), 0.0)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for row in order.permutation(len(rows)):
            at, values = rows[row]
            own = weights(at)
            error = _softmax(values @ own)
            error[labels[row]] -= 1
            gradient = values[:, None] * error
            grown = squares[at] + gradient ** 2
            leader[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * own
            squares[at] = grown
    return weights(slice(None))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back labels are likeliest."""
    def loss(temperature: float) -> float:
        return -np.log(_softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12).mean()

    return float(min(np.geomspace(0.05, 20, 121), key=loss)) if len(labels) else 1.0


def fit_language_model(documents: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                       rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn to tell the languages of ``documents`` apart; rows without a label are ignored.

    Without any labelled row the model knows no language."""
    known = documents.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    sample = sampled_texts(known, sample_by_label(known, key, label, rows_per_language), key, text)
    rows = sample.mapInArrow(_sparse_counts, "sample_key {}, sample_label string, buckets binary, shares binary".format(
        dict(documents.dtypes)[key])).toPandas().sort_values("sample_key", kind="stable")
    languages = sorted(set(rows["sample_label"]))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0)), np.zeros(0), 1.0)
    rarity = inverse_document_frequencies(known.select(F.col(text).alias("text")))
    features = []
    for held, shares in zip(rows["buckets"], rows["shares"], strict=True):
        at = np.frombuffer(held, np.int32)
        values = np.frombuffer(shares, np.float32) * rarity[at] * SCALE
        features.append((np.append(at, BUCKETS), np.append(values, 1.0)))
    labels = np.searchsorted(languages, rows["sample_label"])
    back = np.arange(len(features)) % 5 == 4
    fit = np.flatnonzero(~back)
    weights = train_ftrl([features[i] for i in fit], labels[fit], len(languages), BUCKETS + 1)
    held_back = np.flatnonzero(back)
    logits = np.array([features[i][1] @ weights[features[i][0]] for i in held_back]).reshape(-1, len(languages))
    bias = weights[BUCKETS].copy()
    weights = weights * rarity[:, None] * SCALE
    return LanguageModel(languages, weights, bias, fit_temperature(logits, labels[held_back]))


def identify_language(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of every row: the likeliest language of its
    whole text and its calibrated probability.

    A text that is null or has no letter is ``und`` with score 0, and so is every text
    under a model that knows no language. Other columns are not read."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, "und"], object)
        for part, texts in text_blocks(batches, "text"):
            lettered = part.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            if model.languages:
                codes, starts = code_points(texts)
                total = sum(model.weights[gram_buckets(codes, starts, size)] for size in SIZES)
                logits = np.add.reduceat(total, starts[:-1], axis=0) / np.diff(starts)[:, None] + model.bias
                odds = _softmax(logits / model.temperature)
                best, score = odds.argmax(axis=1), odds.max(axis=1)
            else:
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            best, score = np.where(lettered, best, len(names) - 1), np.where(lettered, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [part.column(key), pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1))],
                names=[key, "lang_pred", "score"])

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return (documents.select(key, F.lower(text).alias("text"), lettered)
            .mapInArrow(scored, f"{key} {dict(documents.dtypes)[key]}, lang_pred string, score double"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents of four folds
    in five; ``held_out`` marks the fifth."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    training = documents.where(fold(F.col("doc_id"), 5) != 0).withColumn("text", F.lower("text"))
    found = identify_language(documents, fit_language_model(training))
    return found.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score")
