"""Nearest-neighbour classifiers without an all-pairs join.

Exact search (``knn_by_value``) for a numeric feature: the rows ranked by (distance,
key) depend only on a query's feature value, so the search runs once per distinct value.
The distinct training values are numbered in order, and each query value meets the ``k``
on either side of it. Of each training value only its ``k`` smallest keys can ever be
chosen; ``row_number() <= k`` per value is planned as a grouped limit (each task keeps k
rows per value before the shuffle), so a value held by a third of the rows costs k rows
per task. Votes are counted by grouping and joined back to the rows by value.

Approximate vote (``lsh_bucket_vote``) for continuous features: random-projection
hashes (MLlib ``BucketedRandomProjectionLSH``) put nearby points in the same bucket
with high probability; the training labels are pre-aggregated per (hash table,
bucket) and a query votes with the label counts of its buckets. No pairs of rows are
formed, so dense regions cost one aggregated row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import BucketedRandomProjectionLSH
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateframe.operators.joins import checked_broadcast
from rateframe.operators.ordering import running_count


def knn_votes(train: DataFrame, queries: DataFrame, feature: str, label: str, key: str,
              ks: Sequence[int]) -> DataFrame:
    """Predicted label per (distinct query value, k) for every k in ``ks``.

    Neighbours of a value q are the training rows ranked by (|q - value|, key); a
    vote takes the first k; ties go to the smallest label. Returns rows
    (``feature``, k, prediction). A NULL value has no neighbours.
    """
    most = max(ks)
    first = Window.partitionBy("near").orderBy("key")
    held = (train.where(F.col(feature).isNotNull())
                 .select(F.col(feature).alias("near"), F.col(key).alias("key"), F.col(label).alias("label"))
                 .withColumn("r", F.row_number().over(first)).where(F.col("r") <= most)
                 .groupBy("near").agg(F.collect_list(F.struct("key", "label")).alias("held")))
    values = (queries.select(F.col(feature).alias("value"), F.lit(0).alias("trained"))
                     .unionByName(train.select(F.col(feature).alias("value"), F.lit(1).alias("trained")))
                     .where(F.col("value").isNotNull()).groupBy("value").agg(F.max("trained").alias("trained")))
    values = running_count(values, ["value"], F.col("trained") == 1, "place")
    near = values.where("trained = 1").select(F.col("value").alias("near"), "place").join(held, "near")
    around = values.select("value", F.explode(F.sequence(F.col("place") - (most - 1), F.col("place") + most)).alias("place"))
    ranked = around.join(near, "place").select("value", F.transform("held", lambda row: F.struct(
        F.abs(F.col("value") - F.col("near")).alias("distance"), row["key"].alias("key"), row["label"].alias("label"))).alias("held"))
    nearest = ranked.groupBy("value").agg(F.slice(F.array_sort(F.flatten(F.collect_list("held"))), 1, most).alias("nearest"))
    votes = (nearest.select("value", F.posexplode("nearest").alias("before", "row"))
                    .select("value", F.col("row.label").alias("label"),
                            F.explode(F.filter(F.array(*[F.lit(int(k)) for k in ks]), lambda k: k > F.col("before"))).alias("k"))
                    .groupBy("value", "k", "label").agg(F.count(F.lit(1)).alias("votes")))
    return votes.groupBy(F.col("value").alias(feature), "k").agg(
        F.min_by("label", F.struct(-F.col("votes"), F.col("label"))).alias("prediction"))


def knn_by_value(train: DataFrame, rows: DataFrame, feature: str, label: str, key: str,
                 ks: Sequence[int]) -> DataFrame:
    """``rows`` with one output row per k in ``ks``: columns ``k`` and ``prediction``."""
    return rows.join(checked_broadcast(knn_votes(train, rows, feature, label, key, ks)), feature, "inner")


def lsh_bucket_vote(train: DataFrame, test: DataFrame, features: str, label: str, key: str,
                    bucket_length: float, bands: int = 4, rows_per_band: int = 3,
                    seed: int = 42) -> DataFrame:
    """Approximate neighbour vote: ``test`` with ``prediction`` and ``neighbours``.

    ``features`` is a vector column of scaled features and ``key`` a unique key of the
    test rows. Each of ``bands`` bucket keys joins ``rows_per_band`` random-projection
    hashes (points must agree on all of them), so buckets stay local; a test row
    votes with the label counts of the training rows sharing any of its buckets (ties
    to the smallest label), and a row with no such neighbour gets NULL. The bucket
    tally is broadcast when small (checked), otherwise joined with a shuffle that
    adaptive execution splits where skewed.
    """
    lsh = BucketedRandomProjectionLSH(inputCol=features, outputCol="_hashes", bucketLength=bucket_length,
                                      numHashTables=bands * rows_per_band, seed=seed).fit(train)

    def buckets(df: DataFrame, cols: Sequence[str]) -> DataFrame:
        # a column of its own, so that the vectors are unpacked once a row and not for every use
        hashed = lsh.transform(df.select(*cols, features)).select(
            *cols, F.transform("_hashes", lambda v: vector_to_array(v)[0]).alias("_values"))
        keys = F.array(*[F.struct(F.lit(b).alias("_band"),
                                  F.xxhash64(*[F.element_at("_values", b + j * bands + 1)
                                               for j in range(rows_per_band)]).alias("_bucket"))
                         for b in range(bands)])
        return hashed.select(*cols, F.inline(keys))

    votes = (buckets(train, [label]).groupBy("_band", "_bucket", label)
             .agg(F.count(F.lit(1)).alias("_n")))
    votes = checked_broadcast(votes)
    tally = (buckets(test, [key]).join(votes, ["_band", "_bucket"])
             .groupBy(key, label).agg(F.sum("_n").alias("_votes")))
    best = tally.groupBy(key).agg(
        F.max(F.struct(F.col("_votes"), (-F.col(label)).alias("_neg"))).alias("_best"),
        F.sum("_votes").alias("neighbours"))
    best = best.select(key, (-F.col("_best._neg")).cast(train.schema[label].dataType).alias("prediction"),
                       "neighbours")
    out = test.join(best, key, "left")
    return out.withColumn("neighbours", F.coalesce(F.col("neighbours"), F.lit(0)).cast("long"))
