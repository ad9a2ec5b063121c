"""Language-model scores of documents: a subword lattice and a word baseline.

The lattice model takes the pieces of an existing subword vocabulary. A text's probability
is the product over its words of the sum over all ways to spell the word, and of one end.
Piece probabilities are re-estimated by expectation maximisation from the training words,
each as often as it occurs. Next to it stands a smoothed unigram model over whole words.

Both need each distinct word only once. Words are counted over the whole corpus and kept as
a table with their lattice score. The most frequent words, a bounded number, are sent to
every task; all other occurrences meet their word in a join.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateframe.llm.blocks import text_blocks
from rateframe.llm.lattice import Pieces
from rateframe.llm.samples import fold
from rateframe.sources.tables import table_path
from rateframe.sources.workspace import materialize, run_folder

VOCABULARY = "piece_bpe_32k.model"
COMMON_WORDS = 200_000
COUNTED_WORDS = 500_000
ITERATIONS = 2


def vocabulary_pieces(path: str) -> list[str]:
    """The text pieces of a subword vocabulary file, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    loaded = SentencePieceProcessor(model_file=path)
    return [loaded.id_to_piece(i) for i in range(loaded.vocab_size())
            if not (loaded.is_byte(i) or loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i))]


def text_words(text: str) -> list[bytes]:
    """Words between blanks, tabs and line ends, with A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def word_counts(documents: DataFrame, training: str = "training", text: str = "text") -> DataFrame:
    """Every distinct ``word`` of the corpus and its ``times`` in rows marked ``training``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, others = Counter(), set()

        def rows() -> pa.RecordBatch:
            words = [*learned, *(others - learned.keys())]
            times = np.zeros(len(words), np.int64)
            times[: len(learned)] = list(learned.values())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(times)], names=["word", "times"])

        for part, texts in text_blocks(batches, text):
            for one, learns in zip(texts, part.column(training).to_pylist(), strict=True):
                (learned if learns else others).update(text_words(one))
            if len(learned) + len(others) > COUNTED_WORDS:
                yield rows()
                learned, others = Counter(), set()
        yield rows()

    found = documents.select(text, training).mapInArrow(counted, "word string, times long")
    return found.groupBy("word").agg(F.sum("times").alias("times"))


def fit_pieces(words: DataFrame, texts: int, pieces: list[str], iterations: int = ITERATIONS) -> Pieces:
    """Estimate piece probabilities from all training words, each as often as it occurs, and
    the number of texts. Without training words the model keeps its first estimates."""
    model = Pieces(pieces)
    for _ in range(iterations):
        def expected(batches: Iterator[pa.RecordBatch], current: Pieces = model) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(current.logs))
            for batch in batches:
                counts += current.words(batch.column("word").to_pylist(), batch.column("times").to_numpy().astype(float))[1]
            held = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"piece": held, "times": counts[held]})

        summed = (words.where("times > 0").mapInArrow(expected, "piece long, times double")
                  .groupBy("piece").agg(F.sum("times").alias("times")).toPandas())
        counts = np.zeros(len(model.logs))
        counts[summed["piece"]] = summed["times"]
        counts[model.end] = texts
        model = Pieces(pieces)
        model.set_counts(counts)
    return model


def _with_lattice(words: DataFrame, model: Pieces) -> DataFrame:
    """Add the base-10 log-probability ``lattice`` of every word over all its segmentations."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = model.words(batch.column("word").to_pylist())[0] / np.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs)], names=["word", "times", "lattice"])

    return words.select("word", "times").mapInArrow(scored, "word string, times long, lattice double")


def _occurrences(documents: DataFrame, common: dict[bytes, tuple[int, float, float]], key: str, text: str) -> DataFrame:
    """For every row: one with its number of words and the sums over its common words, and
    one for each other word and how often the text holds it."""
    places = {word: place for place, word in enumerate(common)}
    values = np.array([*common.values(), (0, 0.0, 0.0)], float)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = places.get
        for part, texts in text_blocks(batches, text):
            rows, words, times, sums = [], [], [], []
            for row, one in enumerate(texts):
                own = text_words(one)
                at = [find(word, -1) for word in own]
                rare = Counter(word for word, place in zip(own, at, strict=True) if place < 0) if -1 in at else {}
                rows += [row] * (len(rare) + 1)
                words += [None, *rare]
                times += [len(own), *rare.values()]
                sums += [values[at].sum(axis=0) if own else values[-1], *[values[-1]] * len(rare)]
            known, base, lattice = np.array(sums).T
            yield pa.RecordBatch.from_arrays(
                [part.column(key).take(pa.array(rows)), pa.array(words, pa.binary()).cast(pa.string()), pa.array(times, pa.int64()),
                 pa.array(known.astype(np.int64)), pa.array(base), pa.array(lattice)],
                names=[key, "word", "occurs", "known", "base", "lattice"])

    kind = dict(documents.dtypes)[key]
    return documents.select(key, text).mapInArrow(summed, f"{key} {kind}, word string, occurs long, known long, base double, lattice double")


def score_likelihood(documents: DataFrame, pieces: list[str], training: str = "training", key: str = "doc_id", text: str = "text",
                     common_words: int = COMMON_WORDS) -> DataFrame:
    """Score every text under models learned from the rows marked ``training``.

    Returns ``key``; ``n_tokens``, the words and one end; ``n_known``, those seen in
    training; ``train_tokens``; ``base_score`` and ``score``, the base-10 log-probability
    under smoothed word counts and under the lattice. Null texts are empty ones. Rows that
    share a key are summed into one. Other columns are not read."""
    spark = documents.sparkSession
    folder = run_folder(spark, "word-scores")
    counted = materialize(word_counts(documents, training, text), f"{folder}/counts")
    texts = documents.where(training).count()
    words, distinct = counted.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.when(F.col("times") > 0, 1))).first()
    train_tokens, distinct = words + texts, distinct + (texts > 0)
    model = fit_pieces(counted, texts, pieces)
    table = materialize(_with_lattice(counted, model), f"{folder}/scores")

    log_total = float(np.log10(train_tokens + 0.5 * (distinct + 1)))
    base = F.log10(F.col("times") + 0.5) - log_total
    frequent = table.orderBy(F.col("times").desc(), "word").limit(common_words).toPandas()
    common = {word.encode("utf-8", "surrogatepass"): (times > 0, np.log10(times + 0.5) - log_total, lattice)
              for word, times, lattice in frequent.itertuples(index=False)}
    found = _occurrences(documents, common, key, text)
    rare = found.where(F.col("word").isNotNull()).join(
        table.select("word", (F.col("times") > 0).cast("long").alias("seen"), base.alias("word_base"), F.col("lattice").alias("word_lattice")), "word")
    rare = rare.select(key, F.lit(0).cast("long").alias("words"), (F.col("occurs") * F.col("seen")).alias("known"),
                       (F.col("occurs") * F.col("word_base")).alias("base"), (F.col("occurs") * F.col("word_lattice")).alias("lattice"))
    whole = found.where(F.col("word").isNull()).select(key, F.col("occurs").alias("words"), "known", "base", "lattice")
    sums = whole.unionByName(rare).groupBy(key).agg(*(F.sum(name).alias(name) for name in ("words", "known", "base", "lattice")))
    return sums.select(
        key, (F.col("words") + 1).alias("n_tokens"), (F.col("known") + int(texts > 0)).alias("n_known"),
        F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(texts + 0.5) - log_total)).alias("base_score"),
        (F.col("lattice") + float(model.logs[model.end] / np.log(10))).alias("score"))


def document_likelihood(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The log-probability of every document, learned from four folds in five; ``held_out``
    marks the fifth. ``vocabulary`` defaults to the 32k pieces in the folder TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    remainder = fold(F.col("doc_id"), 5)
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", (remainder != 1).alias("training"))
    found = score_likelihood(documents, vocabulary_pieces(vocabulary))
    return found.select("doc_id", (remainder == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
