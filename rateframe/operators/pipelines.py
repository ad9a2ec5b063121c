"""The survey's supervised models as pipelines that hold their own encoders.

Each function fits on training rows and returns a ``PipelineModel`` that takes rows with
plain text columns to a prediction, so it can be saved, loaded elsewhere and applied to new
rows. Text unseen in training has a code of its own and never loses a row. Where the loss
allows it, rows equal in codes and label are merged into one weighted row first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (IndexToString, MinMaxScaler, OneHotEncoder, SQLTransformer, StringIndexer,
                                VectorAssembler, VectorSlicer)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateframe.operators.encoders import frequency_indexer
from rateframe.operators.models import WEIGHT, aggregate_for_fit
from rateframe.operators.quantiles import scalar_row

# Into how many pieces a forest's equal training rows are merged at most.
DRAWN_PIECES = 1_000


def code_columns(cols: Sequence[str]) -> list[str]:
    return [f"_{c}_code" for c in cols]


def _indicators(codes: Sequence[str], merged: DataFrame, outputs: Sequence[str]) -> PipelineModel:
    """One indicator per code found in ``merged``; any other code has none.

    The codes are copied first, since the encoder rejects levels named by an empty text."""
    plain = [f"{c}_plain" for c in codes]
    copied = SQLTransformer(statement="SELECT *, " + ", ".join(f"{c} + 0 AS {p}" for c, p in zip(codes, plain)) + " FROM __THIS__")
    encoder = OneHotEncoder(inputCols=plain, outputCols=list(outputs), handleInvalid="keep").fit(copied.transform(merged))
    return PipelineModel([copied, encoder])


def fit_code_logistic(train: DataFrame, cols: Sequence[str], label: str, weight: str, threshold: float,
                      max_iter: int = 100) -> PipelineModel:
    """Weighted logistic regression on min-max scaled frequency codes, without penalty."""
    codes = code_columns(cols)
    indexer = frequency_indexer(cols, codes, "keep").fit(train)
    assembler = VectorAssembler(inputCols=codes, outputCol="_codes")
    merged = assembler.transform(aggregate_for_fit(indexer.transform(train), [*codes, label], weight))
    scaler = MinMaxScaler(inputCol="_codes", outputCol="features").fit(merged)
    model = LogisticRegression(featuresCol="features", labelCol=label, weightCol=WEIGHT, maxIter=max_iter,
                               threshold=threshold, regParam=0.0).fit(scaler.transform(merged))
    return PipelineModel([indexer, assembler, scaler, model])


def fit_level_means(train: DataFrame, col: str, target: str, out: str) -> PipelineModel:
    """Least squares on one indicator per level of ``col``: ``out`` is the level's training mean.

    The target is centred and fitted without an intercept, which keeps the indicators
    independent; a level unseen in training has no indicator and gets the overall mean."""
    code = f"_{col}_code"
    indexer = StringIndexer(inputCol=col, outputCol=code, stringOrderType="frequencyDesc", handleInvalid="keep").fit(train)
    mean = scalar_row(train.agg(F.avg(target).alias("m")))["m"] or 0.0
    merged = aggregate_for_fit(indexer.transform(train).withColumn("_centred", F.col(target) - F.lit(mean)), [code, "_centred"])
    encoder = _indicators([code], merged, ["features"])
    model = LinearRegression(featuresCol="features", labelCol="_centred", weightCol=WEIGHT, solver="normal", regParam=0.0,
                             fitIntercept=False, standardization=False).fit(encoder.transform(merged))
    shifted = SQLTransformer(statement=f"SELECT *, prediction + CAST({mean!r} AS DOUBLE) AS {out} FROM __THIS__")
    return PipelineModel([indexer, encoder, model, shifted])


def fit_band_forest(train: DataFrame, cols: Sequence[str], label: str, out: str, trees: int, depth: int, seed: int) -> PipelineModel:
    """Random forest on frequency codes; ``out`` is the name of the predicted class."""
    coding = forest_coding(train, cols, label)
    model = band_forest(coding, trees, depth, seed).fit(forest_rows(coding, train))
    return named_forest(coding, model, out)


def forest_rows(coding: PipelineModel, train: DataFrame, *also: str) -> DataFrame:
    """The training rows of a forest, coded, with their weight and the columns named in ``also``.

    A forest draws rows at random for each tree, so equal rows can't become one weighted row.
    Up to ``DRAWN_PIECES`` equal rows stay single rows; more are merged into that many pieces
    of nearly equal weight, which are drawn instead. All rows count, but what the fit reads
    grows with the number of different rows only. The result is stored, since a fit reads it
    many times."""
    codes = coding.stages[1].getInputCols()
    counted = coding.transform(train).groupBy(*codes, "_class", *also).agg(F.count(F.lit(1)).alias("_rows"))
    cut = counted.withColumn("_pieces", F.least("_rows", F.lit(DRAWN_PIECES)))
    pieces = cut.select("*", F.explode(F.sequence(F.lit(1), "_pieces")).alias("_piece"))
    larger = (F.col("_piece") <= F.col("_rows") % F.col("_pieces")).cast("double")
    weighted = pieces.withColumn(WEIGHT, F.floor(F.col("_rows") / F.col("_pieces")) + larger)
    slots = train.sparkSession.sparkContext.defaultParallelism
    return coding.stages[1].transform(weighted).select("features", "_class", WEIGHT, *also).repartition(slots).checkpoint()


def forest_coding(train: DataFrame, cols: Sequence[str], label: str) -> PipelineModel:
    """Codes of the features (``features``) and of the class (``_class``) for a forest."""
    codes = code_columns(cols)
    indexer = frequency_indexer(cols, codes, "keep").fit(train)
    classes = StringIndexer(inputCol=label, outputCol="_class", stringOrderType="frequencyDesc").fit(train)
    return PipelineModel([indexer, VectorAssembler(inputCols=codes, outputCol="features"), classes])


def band_forest(coding: PipelineModel, trees: int, depth: int, seed: int) -> RandomForestClassifier:
    """An unfitted forest for ``forest_rows``, with a bin for every code, so no levels merge."""
    widest = max(len(levels) for levels in coding.stages[0].labelsArray) + 1
    return RandomForestClassifier(featuresCol="features", labelCol="_class", weightCol=WEIGHT, numTrees=trees, maxDepth=depth, seed=seed,
                                  maxBins=max(32, widest))


def named_forest(coding: PipelineModel, model, out: str) -> PipelineModel:
    """A fitted forest with its feature codes, without those of the class, which new rows lack."""
    names = IndexToString(inputCol="prediction", outputCol=out, labels=coding.stages[2].labels)
    return PipelineModel([*coding.stages[:2], model, names])


def fit_indicator_svm(train: DataFrame, cols: Sequence[str], label: str, max_iter: int) -> PipelineModel:
    """Linear SVM on indicators, without penalty; the last code of each column and unseen
    values have all-zero indicators."""
    codes = code_columns(cols)
    indexer = frequency_indexer(cols, codes, "keep").fit(train)
    blocks = [f"{c}_on" for c in codes]
    merged = aggregate_for_fit(indexer.transform(train), [*codes, label])
    encoder = _indicators(codes, merged, blocks)
    assembler = VectorAssembler(inputCols=blocks, outputCol="_all")
    kept, start = [], 0
    for levels in indexer.labelsArray:
        kept += range(start, start + len(levels) - 1)
        start += len(levels)
    slicer = VectorSlicer(inputCol="_all", outputCol="features", indices=kept or [0])
    model = LinearSVC(featuresCol="features", labelCol=label, weightCol=WEIGHT, maxIter=max_iter, regParam=0.0).fit(
        slicer.transform(assembler.transform(encoder.transform(merged))))
    return PipelineModel([indexer, encoder, assembler, slicer, model])
