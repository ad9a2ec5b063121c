"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every word of a text as offending or not. Its emissions sum learned
weights of the word, its first and its last letters; its transitions let neighbouring
words sway each other. Forward-backward marginals give each word's probability, the
highest of which is the document's score, and words above one half form the spans.

Only whole texts are labelled, so the words of the training sample are labelled first:
the fewest words and word beginnings that together explain the toxic texts, and hardly
occur in others, are offending. At most ``rows_per_label`` texts of each label are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateframe.llm.blocks import RollingHash, code_points, letter_words, text_blocks
from rateframe.llm.chains import marginals
from rateframe.llm.samples import fold, sample_by_label, sampled_texts
from rateframe.sources.tables import table_path

BITS = 20
BEGINNINGS = (3, 4, 5)
ROWS_PER_LABEL = 2500
_SHIFT = np.uint64(64 - BITS)
# the word itself and its two longer beginnings; the other features are too common to tell
_TELLING = [0, 2, 3]
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class ToxicityModel:
    """Weight of every feature bucket for the offending state, its bias, and the transitions."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray


def word_features(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and its feature buckets: the word, its beginnings, its ending."""
    lower, begins, ends = letter_words(codes)
    hashes = RollingHash(lower)
    columns = [hashes.slices(begins, ends), *(hashes.slices(begins, np.minimum(begins + size, ends)) for size in BEGINNINGS),
               hashes.slices(np.maximum(begins, ends - 3), ends)]
    kinds = np.arange(1, len(columns) + 1, dtype=np.uint64) * _STEP
    buckets = [((column ^ kind) * _STEP) >> _SHIFT for column, kind in zip(columns, kinds, strict=True)]
    return begins, ends, np.stack(buckets, axis=1).astype(np.int32).reshape(len(begins), len(columns))


def _sampled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_blocks(batches, "text"):
        features = [word_features(*code_points([text]))[2].tobytes() for text in texts]
        yield pa.RecordBatch.from_arrays([part.column("sample_key"), part.column("sample_label"), pa.array(features, pa.binary())],
                                         names=["sample_key", "sample_label", "features"])


def offending_features(texts: list[np.ndarray], toxic: np.ndarray, penalty: float = 4.0, covers: int = 2) -> np.ndarray:
    """Greedy covers: the features that explain most toxic texts not yet explained.

    A feature's gain is the toxic texts it adds less ``penalty`` for every other text that
    holds it; a cover ends below three texts, or a hundredth of the toxic ones. Texts often
    hold several offending words, so further covers explain them again by other words.
    Near copies, found by their least run of five words, count as one text: else whatever
    they share would seem to offend."""
    size = 1 << BITS
    runs = [RollingHash(features[:, 0]).grams(min(5, len(features))) for features in texts]
    _, once = np.unique(np.array([run.min() if len(features) else 0 for run, features in zip(runs, texts, strict=True)], np.uint64), return_index=True)
    held = [(np.unique(texts[i][:, _TELLING]), toxic[i]) for i in once]
    bad_texts = [features for features, bad in held if bad]
    if not bad_texts:
        return np.zeros(0, np.int64)
    least = max(3, len(bad_texts) // 100)
    clean = np.bincount(np.concatenate([np.zeros(0, np.int64), *(features for features, bad in held if not bad)]), minlength=size)
    owners = np.repeat(np.arange(len(bad_texts)), [len(features) for features in bad_texts])
    every, open_features, chosen = np.concatenate(bad_texts), np.ones(size, bool), []
    tokens = np.unique(np.concatenate([texts[i][:, _TELLING] for i in once if toxic[i]]), axis=0)
    for _ in range(covers):
        left = open_features[every]
        owner, feature = owners[left], every[left]
        while len(feature):
            gain = np.bincount(feature, minlength=size) - penalty * clean
            best = int(gain.argmax())
            if gain[best] < least:
                break
            chosen.append(best)
            open_features[tokens[(tokens == best).any(axis=1)]] = False
            explained = np.zeros(len(bad_texts), bool)
            explained[owner[feature == best]] = True
            feature, owner = feature[~explained[owner]], owner[~explained[owner]]
    return np.array(chosen, np.int64)


def train_field(texts: list[np.ndarray], tags: list[np.ndarray], epochs: int = 4, batch: int = 40, rate: float = 0.3) -> ToxicityModel:
    """Maximise the likelihood of tagged words (1: offending) with adaptive gradient steps."""
    weights, bias, transitions = np.zeros(1 << BITS), -3.0, np.zeros((2, 2))
    squares, pair_squares, bias_squares = np.full(1 << BITS, 0.1), np.full((2, 2), 1.0), 1.0
    usable = [i for i, features in enumerate(texts) if len(features)]
    chance = np.random.default_rng(5)
    for _ in range(epochs):
        order = chance.permutation(usable)
        for at in range(0, len(order), batch):
            rows = order[at: at + batch]
            features, tagged = np.concatenate([texts[i] for i in rows]), np.concatenate([tags[i] for i in rows])
            first = np.zeros(len(features), bool)
            first[np.cumsum([0, *(len(texts[i]) for i in rows[:-1])])] = True
            emissions = np.zeros((len(features), 2))
            emissions[:, 1] = weights[features].sum(axis=1) + bias
            states, pairs = marginals(emissions, transitions, first)
            error = tagged - states[:, 1]
            gradient = np.bincount(features.ravel(), np.repeat(error, features.shape[1]), minlength=len(weights)) - 1e-3 * weights
            squares += gradient ** 2
            weights += rate * gradient / np.sqrt(squares)
            seen = np.zeros((2, 2))
            np.add.at(seen, (tagged[:-1][~first[1:]], tagged[1:][~first[1:]]), 1)
            pair_squares += (seen - pairs) ** 2
            transitions += 0.1 * (seen - pairs) / np.sqrt(pair_squares)
            bias_squares += error.sum() ** 2
            bias += 0.1 * error.sum() / np.sqrt(bias_squares)
    return ToxicityModel(weights.astype(np.float32), float(bias), transitions)


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id",
                       text: str = "text", rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel:
    """Learn from texts that ``labels`` marks 1 (toxic) or 0; other values are ignored.

    Without any toxic text every score is close to 0."""
    marks = labels.where(F.col(label).isin(0, 1))
    sample = sampled_texts(documents, sample_by_label(marks, key, label, rows_per_label), key, text)
    kinds = dict(labels.dtypes)
    rows = (sample.mapInArrow(_sampled_words, f"sample_key {kinds[key]}, sample_label {kinds[label]}, features binary")
            .toPandas().sort_values("sample_key", kind="stable"))
    texts = [np.frombuffer(features, np.int32).reshape(-1, len(BEGINNINGS) + 2) for features in rows["features"]]
    toxic = rows["sample_label"].to_numpy(int) == 1
    offending = np.zeros(1 << BITS, bool)
    offending[offending_features(texts, toxic)] = True
    tags = [(offending[features[:, _TELLING]].any(axis=1) & bad).astype(int) for features, bad in zip(texts, toxic, strict=True)]
    return train_field(texts, tags)


def toxic_words(texts: list[str], model: ToxicityModel) -> tuple[np.ndarray, list[list[dict]]]:
    """Each text's score, and its offending spans as code-point offsets, end exclusive."""
    codes, starts = code_points(texts)
    begins, ends, features = word_features(codes, starts)
    bounds = np.searchsorted(begins, starts)
    first = np.zeros(len(begins), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    emissions = np.zeros((len(begins), 2))
    emissions[:, 1] = sum(model.weights[features[:, column]] for column in range(features.shape[1])) + model.bias
    offending = marginals(emissions, model.transitions, first)[0][:, 1]
    scores = np.zeros(len(texts))
    filled = np.diff(bounds) > 0
    if filled.any():
        scores[filled] = np.maximum.reduceat(offending, bounds[:-1][filled])
    spans: list[list[dict]] = [[] for _ in texts]
    for word in np.flatnonzero(offending >= 0.5):
        row = int(np.searchsorted(bounds, word, "right")) - 1
        start, end = int(begins[word] - starts[row]), int(ends[word] - starts[row])
        if spans[row] and word and offending[word - 1] >= 0.5 and not first[word]:
            spans[row][-1]["end"] = end
        else:
            spans[row].append({"start": start, "end": end})
    return np.clip(scores, 0, 1), spans


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` and offending ``spans`` of every row; other columns are not read.

    A text without words, null ones included, scores 0 and has no spans."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text):
            scores, spans = toxic_words(texts, model)
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(scores), pa.array(spans, _SPANS)], names=[key, "score", "spans"])

    kind = dict(documents.dtypes)[key]
    return documents.select(key, text).mapInArrow(scored, f"{key} {kind}, score double, spans array<struct<start:long,end:long>>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and offending spans of every document, learned from the labels of
    four folds in five; ``held_out`` marks the fifth."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = fit_toxicity_model(documents, labels.where(fold(F.col("doc_id"), 5) != 0))
    return score_toxicity(documents, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
