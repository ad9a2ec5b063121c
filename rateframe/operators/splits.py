"""Repeatable train and test splits.

Both splits hash a key with a seed, so a row's side depends only on its key: the same
rows land in the same split after a repartition, a retry or a lost executor.

* ``keyed_split``: independent per-row assignment; sizes are approximate.
* ``exact_holdout``: exactly ``ceil(fraction * N)`` test rows, the first in seeded
  hash order. A histogram over the first hash digits (at most 65,536 rows) locates
  the cut; only the rows of the one bucket holding the cut are ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateframe.functions.hashing import seeded_bucket, seeded_md5

_HASH_DIGITS = 4


def keyed_split(df: DataFrame, key: str, test_percent: int = 20, seed: int = 42,
                out: str = "split") -> DataFrame:
    """Add ``out``: 'test' when the seeded MD5 bucket (0-99) of ``key`` is at least
    ``100 - test_percent``, else 'train'."""
    bucket = seeded_bucket(key, seed)
    return df.withColumn(out, F.when(bucket >= 100 - test_percent, "test").otherwise("train"))


def _hash_head(h: Column) -> Column:
    return F.conv(F.substring(h, 1, _HASH_DIGITS), 16, 10).cast("int")


def exact_holdout(df: DataFrame, key: str, fraction: float = 0.2, seed: int = 42,
                  out: str = "split") -> DataFrame:
    """Add ``out``: the first ``ceil(fraction * N)`` rows by (seeded MD5 of key, key) are
    'test', the rest 'train'. Keys are expected to be unique."""
    h = seeded_md5(key, seed)
    hashed = df.withColumn("_h", h).withColumn("_b", _hash_head(F.col("_h")))
    counts = sorted((r["_b"], r["n"]) for r in
                    hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    total = sum(n for _, n in counts)
    n_test = math.ceil(fraction * total - 1e-9)
    if n_test <= 0:
        return hashed.withColumn(out, F.lit("train")).drop("_h", "_b")
    if n_test >= total:
        return hashed.withColumn(out, F.lit("test")).drop("_h", "_b")
    before, cut_bucket, remainder = 0, None, 0
    for b, n in counts:
        if before + n >= n_test:
            cut_bucket, remainder = b, n_test - before
            break
        before += n
    order = Window.orderBy(F.col("_h"), F.col(key))
    cut = (hashed.where(F.col("_b") == cut_bucket).select("_h", key)
                 .withColumn("_r", F.row_number().over(order))
                 .where(F.col("_r") == remainder).collect()[0])
    h_cut, k_cut = F.lit(cut["_h"]), F.lit(cut[key])
    up_to_cut = (F.col("_h") < h_cut) | ((F.col("_h") == h_cut) & (F.col(key) <= k_cut))
    is_test = (F.col("_b") < cut_bucket) | ((F.col("_b") == cut_bucket) & up_to_cut)
    return hashed.withColumn(out, F.when(is_test, "test").otherwise("train")).drop("_h", "_b")
