"""Picking rows of a stored table by where they stand in its files.

Whole release rows are wide, so shuffling them costs far more than reading them. The functions
here shuffle keys and positions only. The positions found become bitmaps, one for each block
of a file, which are broadcast when within the size bound: one bit a row at most. All tables
passed in must be plain reads of Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateframe.operators.joins import checked_broadcast

BLOCK = 32768  # rows that a bitmap of bitmap_construct_agg covers
POSITION = ("_metadata.file_path AS _file", "_metadata.row_index AS _row")


def places(table: DataFrame, key: str) -> DataFrame:
    """``key`` and position (``_file``, ``_row``) of every row."""
    return table.selectExpr(f"`{key}`", *POSITION)


def split_rows(table: DataFrame, chosen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` at the ``chosen`` positions, and all others."""
    bits = chosen.groupBy("_file", F.expr(f"_row div {BLOCK}").alias("_block")).agg(
        F.bitmap_construct_agg(F.expr(f"_row % {BLOCK}")).alias("_bits"))
    located = table.selectExpr("*", *POSITION).withColumn("_block", F.expr(f"_row div {BLOCK}"))
    byte = f"conv(hex(substring(_bits, cast(_row % {BLOCK} div 8 as int) + 1, 1)), 16, 10)"
    found = F.coalesce(F.expr(f"getbit(cast({byte} as int), cast(_row % 8 as int)) = 1"), F.lit(False))
    joined = located.join(checked_broadcast(bits), ["_file", "_block"], "left")
    return joined.where(found).select(*table.columns), joined.where(~found).select(*table.columns)


def one_stored_copy(table: DataFrame, key: str) -> DataFrame:
    """One row per ``key``, the first in the files, where rows sharing a key are identical copies."""
    order = Window.partitionBy(key).orderBy("_file", "_row")
    surplus = places(table, key).withColumn("_copy", F.row_number().over(order)).where(F.col("_copy") > 1)
    return split_rows(table, surplus)[1]
