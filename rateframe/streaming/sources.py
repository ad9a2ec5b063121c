"""Streaming sources and an idempotent keyed upsert for micro-batch sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateframe.sources.stored_tables import StoredTable


BATCH_BYTES = 512 << 20


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """Parquet tables of ``folder`` matching ``pattern`` as a stream of files, oldest first.

    A match is a file or, as Spark writes tables, a folder of part files; parts that arrive
    in such a folder later belong to the stream too. A micro-batch takes ``max_files`` files,
    or by default files of up to ``BATCH_BYTES`` together, so a table of many small parts
    needs few batches. A release delivered in pieces is processed piece by piece, and the
    checkpoint records which files were consumed.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    return (spark.readStream.schema(schema).option(*limit)
                 .parquet(f"{folder}/{{{pattern}}}"))  # braces: a plain name is a pattern as well


def upsert_latest(table: StoredTable, updates: DataFrame, key: str, order: Sequence[str], buckets: int = 16) -> None:
    """Merge ``updates`` into a stored table, keeping per ``key`` the row with the greatest
    ``order`` values.

    The table is split by a hash bucket of the key, and only buckets that receive updates
    are rewritten, so ``buckets`` should grow with the table; it must stay the same over a
    table's life. Keeping the greatest row is associative, commutative and idempotent, so
    replaying a micro-batch, re-sent rows and late rows change nothing.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    touched = [row[0] for row in updates.select(bucket).distinct().collect()]
    if not touched:
        if not table.exists():
            table.replace(updates, bucket)  # an empty table still has columns
        return
    combined = table.read(touched).select(*updates.columns).unionByName(updates) if table.exists() else updates
    others = [c for c in updates.columns if c != key and c not in order]
    best = combined.groupBy(key).agg(F.max(F.struct(*order, *others)).alias("_best"))
    merged = best.select(key, *[F.col(f"_best.{c}").alias(c) for c in [*order, *others]])
    table.replace(merged.select(*updates.columns), bucket)
