"""When a table counts as small enough to send to every task."""

from __future__ import annotations

from pyspark.sql import functions as F

from rateframe.operators.joins import saved_and_small


def test_few_rows_with_long_texts_are_not_small(spark):
    rows = spark.range(20).select("id", F.repeat(F.lit("é"), 500).alias("foot.note"), F.lit(None).cast("string").alias("none"))
    assert saved_and_small(rows, 20, 20_000)[1]
    assert not saved_and_small(rows, 20, 19_999)[1]
    assert not saved_and_small(rows, 19)[1]
    assert saved_and_small(rows.where("false"))[1]
