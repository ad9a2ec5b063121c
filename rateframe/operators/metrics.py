"""Model evaluation as small tables: regression errors, confusion counts, class metrics,
silhouette and per-cluster profiles.

Classification metrics are derived from one confusion aggregate (classes x classes
rows), so scoring any number of rows costs one grouped count. Regression errors come
from one aggregation with numerically stable moments. The silhouette under squared
Euclidean distance needs only per-cluster counts and first and second moments, so it
is linear in the rows, not quadratic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateframe.operators.stats import pivot_to_long

CLASSIFICATION_METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def long_metrics(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One wide row of metric columns as rows (metric string, value double)."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS DOUBLE)" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) AS (metric, value)")


def regression_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """One row: ``rows``, ``rmse``, ``mae``, ``r2`` (NULL when the label is constant).

    R-squared uses the scored rows' own label mean.
    """
    err = F.col(pred) - F.col(label)
    return df.agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.avg(err * err), F.var_pop(label))).alias("r2"))


def confusion_counts(df: DataFrame, actual: str, pred: str,
                     classes: Sequence | None = None) -> DataFrame:
    """Rows (actual, predicted, rows). With ``classes`` the grid is square over them,
    zero-filled; otherwise only observed pairs appear."""
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(pred).alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows"))
    if classes is None:
        return counts
    wide = counts.groupBy("actual").pivot("predicted", list(classes)).agg(F.sum("rows"))
    dtype = counts.schema["actual"].dataType
    grid = df.sparkSession.createDataFrame([(c,) for c in classes], ["actual"])
    grid = grid.select(F.col("actual").cast(dtype)).join(F.broadcast(wide), "actual", "left").fillna(0)
    return pivot_to_long(grid, "actual", "predicted", list(classes), "rows")


def per_class_metrics(confusion: DataFrame) -> DataFrame:
    """Per class seen as actual or predicted: tp, support, predicted, precision, recall, f1.

    A never-predicted class has precision 0; F1 is 0 when precision and recall are 0.
    """
    as_actual = confusion.groupBy(F.col("actual").alias("label")).agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("rows")).otherwise(0)).alias("tp"))
    as_pred = confusion.groupBy(F.col("predicted").alias("label")).agg(F.sum("rows").alias("predicted"))
    joined = as_actual.join(as_pred, "label", "full").fillna(0, ["support", "tp", "predicted"])
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
    return joined.select("label", F.col("support").cast("long"), F.col("tp").cast("long"),
                         F.col("predicted").cast("long"),
                         p.cast("double").alias("precision"), r.cast("double").alias("recall"),
                         f1.cast("double").alias("f1"))


def classification_summary(confusion: DataFrame) -> DataFrame:
    """One row: accuracy and support-weighted precision, recall and F1."""
    per = per_class_metrics(confusion)
    return per.agg(
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"))


def classification_metrics(df: DataFrame, actual: str, pred: str) -> DataFrame:
    """Rows (metric, value) for accuracy and weighted precision, recall and F1."""
    return long_metrics(classification_summary(confusion_counts(df, actual, pred)),
                        CLASSIFICATION_METRICS)


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per class precision, recall, f1 and support, then 'accuracy', 'macro avg' and
    'weighted avg' rows."""
    per = per_class_metrics(confusion).withColumn("label", F.col("label").cast("string"))
    total = F.sum("support")
    acc = F.sum("tp") / total
    accuracy = per.agg(acc.alias("precision"), acc.alias("recall"), acc.alias("f1"),
                       total.cast("long").alias("support")).select(F.lit("accuracy").alias("label"), "*")
    macro = per.agg(F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                    F.avg("f1").alias("f1"), total.cast("long").alias("support")).select(
        F.lit("macro avg").alias("label"), "*")
    weighted = per.agg(*[(F.sum(F.col(m) * F.col("support")) / total).alias(m)
                         for m in ("precision", "recall", "f1")],
                       total.cast("long").alias("support")).select(F.lit("weighted avg").alias("label"), "*")
    cols = ["label", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(accuracy.select(*cols)).unionByName(
        macro.select(*cols)).unionByName(weighted.select(*cols))


def silhouette_1d(df: DataFrame, value: str, cluster: str) -> DataFrame:
    """Mean silhouette of one-dimensional points under squared Euclidean distance.

    One row: ``silhouette`` (NULL with fewer than two clusters), ``clusters``, ``rows``.
    The mean squared distance from x to cluster C is ``x^2 - 2 x mean_C + meansq_C``;
    for x's own cluster it is rescaled by n/(n-1) to leave x itself out. Rows are reduced
    once to counts per value and cluster; all clusters' moments meet them as one array.
    """
    counts = df.groupBy(F.col(value).alias("x"), F.col(cluster).alias("own")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    x, n = F.col("x"), F.col("n")
    moments = counts.groupBy("own").agg(F.sum(n).alias("size"), (F.sum(n * x) / F.sum(n)).alias("mean"),
                                        (F.sum(n * x * x) / F.sum(n)).alias("square"))
    every = F.broadcast(moments.agg(F.collect_list(F.struct("own", "size", "mean", "square")).alias("clusters")))  # one row

    def distance(c: Column) -> Column:
        return x * x - 2 * x * c["mean"] + c["square"]

    own = F.filter("clusters", lambda c: c["own"].eqNullSafe(F.col("own")))[0]
    a = distance(own) * own["size"] / F.greatest(own["size"] - 1, F.lit(1))
    b = F.array_min(F.transform(F.filter("clusters", lambda c: ~c["own"].eqNullSafe(F.col("own"))), distance))
    s = (F.when(own["size"] <= 1, F.lit(0.0))
          .when(a < b, F.lit(1.0) - a / b)
          .when(a > b, b / a - F.lit(1.0))
          .otherwise(F.lit(0.0)))
    scored = counts.crossJoin(every).select("n", s.alias("s"), F.size("clusters").alias("k"))
    found = scored.agg((F.sum(n * F.col("s")) / F.sum(n)).alias("mean"), F.max("k").alias("k"), F.sum(n).alias("rows"))
    return found.select(F.when(F.col("k") > 1, F.col("mean")).alias("silhouette"),
                        F.coalesce("k", F.lit(0)).cast("int").alias("clusters"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
