"""Numbering rows in a global order without bringing them into one task.

Rows are sorted in ranges and stored; a range starts where the counts of those before it
end. Only one count per range is ever brought together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranged(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` stored in sorted ranges: the range in ``_part``, the place within it in ``_at``."""
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id()).checkpoint())
    return placed.withColumns({"_part": F.shiftright("_id", 33), "_at": F.col("_id").bitwiseAND((1 << 33) - 1)}).drop("_id")


def _starts(ranged: DataFrame, amount: Column) -> DataFrame:
    """``_start`` of every range: the sum of ``amount`` over all earlier ones."""
    earlier = Window.orderBy("_before").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    return F.broadcast(ranged.groupBy(F.col("_part").alias("_before")).agg(F.sum(amount).alias("_sum")).select(
        "_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))


def number_rows(rows: DataFrame, order: Sequence[str], number: str) -> DataFrame:
    """Number all rows from 0 in the order of some columns, nulls first."""
    ranged = _ranged(rows, order)
    return (ranged.join(_starts(ranged, F.lit(1)), F.col("_part") == F.col("_before"))
            .withColumn(number, F.col("_start") + F.col("_at")).drop("_part", "_at", "_before", "_start"))


def running_count(rows: DataFrame, order: Sequence[str], counted: Column, out: str) -> DataFrame:
    """How many rows up to and with each one, in the order of some columns, meet ``counted``."""
    ranged, one = _ranged(rows, order), counted.cast("long")
    within = F.sum(one).over(Window.partitionBy("_part").orderBy("_at"))
    return (ranged.withColumn("_within", within).join(_starts(ranged, one), F.col("_part") == F.col("_before"))
            .withColumn(out, F.col("_start") + F.col("_within")).drop("_part", "_at", "_before", "_start", "_within"))
