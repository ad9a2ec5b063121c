"""Bounded training samples and folds for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateframe.operators.joins import attach


def fold(key: Column, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, from a checksum of its key."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def sample_by_label(labelled: DataFrame, key: str, label: str, rows: int) -> DataFrame:
    """Keys and labels of at most ``rows`` rows of every label, the same ones each time.

    Rows are ordered by a hash of their key, so the choice is even over the table and
    does not depend on partitioning. Counts per range of hashes tell up to which range each
    label's sample reaches, and only the rows up to there are ranked. Rows without a key or
    label take no part."""
    known = labelled.select(F.col(key).alias("sample_key"), F.col(label).alias("sample_label")).dropna()
    known = known.withColumn("hashes", F.shiftright(F.xxhash64("sample_key"), 48))  # 65536 ranges, in order
    earlier = Window.partitionBy("sample_label").orderBy("hashes").rowsBetween(Window.unboundedPreceding, -1)
    counts = known.groupBy("sample_label", "hashes").count()
    reached = (counts.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).where(F.col("before") < rows)
               .groupBy("sample_label").agg(F.max("hashes").alias("last")))
    near = attach(known, reached, ["sample_label"]).where(F.col("hashes") <= F.col("last"))
    ranked = Window.partitionBy("sample_label").orderBy(F.xxhash64("sample_key"), "sample_key")
    return near.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= rows).select("sample_key", "sample_label")


def sampled_texts(documents: DataFrame, sample: DataFrame, key: str, text: str) -> DataFrame:
    """``sample_key``, ``sample_label`` and whole ``text`` of the sampled documents.

    The sample is bounded by its row count, so it is sent to every task."""
    texts = documents.select(F.col(key).alias("sample_key"), F.col(text).alias("text"))
    return texts.join(F.broadcast(sample), "sample_key")
