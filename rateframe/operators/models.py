"""MLlib model helpers: fitting on pre-aggregated rows and scoring tables.

Many survey models have a few categorical features, so many rows share one feature
vector. For estimators whose objective is a weighted sum of per-row losses (least
squares, logistic and hinge loss, k-means cost), rows with equal features and label
can be merged into one row whose weight is their total weight: the objective, and so
the fitted model, is unchanged, while each solver iteration reads a small table
instead of every row. ``aggregate_for_fit`` does that merge with one grouped
aggregation (partial on every task before the shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


WEIGHT = "_weight"


def aggregate_for_fit(df: DataFrame, cols: Sequence[str], weight: str | None = None) -> DataFrame:
    """One row per distinct value of ``cols`` with ``_weight`` = summed weight (or count).

    The merged table is computed once and checkpointed, so the solver's many
    iterations read it instead of re-running the aggregation over every row.
    """
    w = F.sum(weight) if weight else F.count(F.lit(1))
    return df.groupBy(*cols).agg(w.cast("double").alias(WEIGHT)).checkpoint(eager=True)


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def fit_linear(train: DataFrame, features: Sequence[str], label: str, fit_intercept: bool = True):
    """Ordinary least squares (normal equations) on aggregated rows."""
    agg = aggregate_for_fit(train.select(*features, label), [*features, label])
    agg = assemble(agg, features)
    return LinearRegression(featuresCol="features", labelCol=label, weightCol=WEIGHT, solver="normal",
                            regParam=0.0, fitIntercept=fit_intercept, standardization=False).fit(agg)


def fit_logistic(train: DataFrame, features: Sequence[str], label: str, weight: str | None = None,
                 reg: float = 0.0, max_iter: int = 100, threshold: float = 0.5, tol: float = 1e-6,
                 standardization: bool = True):
    """Binary logistic regression with intercept on aggregated rows.

    ``reg`` is MLlib's regParam: the objective is the weighted mean log-loss plus
    ``reg / 2 * |w|^2`` (the intercept is not penalised).
    """
    agg = aggregate_for_fit(train, [*features, label], weight)
    agg = assemble(agg, features)
    return LogisticRegression(featuresCol="features", labelCol=label, weightCol=WEIGHT, regParam=reg,
                              elasticNetParam=0.0, maxIter=max_iter, threshold=threshold, tol=tol,
                              standardization=standardization).fit(agg)


def fit_kmeans(points: DataFrame, features: Sequence[str], k: int, seed: int, max_iter: int = 20,
               tol: float = 1e-4, weight: str | None = None):
    """k-means on the distinct feature vectors weighted by their row counts.

    Pass ``weight`` when ``points`` is already such a weighted table.
    """
    if weight is None:
        points = aggregate_for_fit(points, features)
    elif weight != WEIGHT:
        points = points.withColumnRenamed(weight, WEIGHT)
    agg = assemble(points, features)
    return KMeans(featuresCol="features", k=k, seed=seed, weightCol=WEIGHT, maxIter=max_iter,
                  tol=tol).fit(agg)


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean; ties to the lower index)."""
    dists = [sum((F.col(f) - F.lit(float(c[i]))) ** 2 for i, f in enumerate(features)) for c in centres]
    best = F.lit(0)
    best_d = dists[0]
    for j, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def cluster_centres(model, names: Sequence[str], order_by: int = 0) -> list[tuple[int, list[float]]]:
    """Fitted k-means centres numbered 0.. by ascending coordinate ``order_by``.

    Returns (cluster, centre) pairs; the number of centres is the model's k.
    """
    centres = sorted((list(map(float, c)) for c in model.clusterCenters()), key=lambda c: c[order_by])
    if centres and len(centres[0]) != len(names):
        raise ValueError("centre width differs from the feature names")
    return list(enumerate(centres))
