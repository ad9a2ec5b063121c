"""Attaching small statistic tables to large row sets.

A per-group statistic table has one row per group. It is computed once and written
to the checkpoint folder (``DataFrame.checkpoint``, which also cuts its lineage); when
its rows and their texts are within a bound it is broadcast, so the large side is never shuffled
on the group key, which may be very skewed. Beyond the bound the join falls back to a
shuffle join, where adaptive query execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest statistic table that is broadcast: its rows, and the bytes of their texts.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_TEXT_BYTES = 64 << 20


def saved_and_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                    max_bytes: int = BROADCAST_TEXT_BYTES) -> tuple[DataFrame, bool]:
    """``df`` computed once (checkpointed), and whether it has at most ``max_rows`` rows whose
    texts take at most ``max_bytes``."""
    saved = df.checkpoint(eager=True)
    text = F.lit(0).cast("long")
    for field in saved.schema.fields:
        if isinstance(field.dataType, T.StringType | T.BinaryType):
            text = text + F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0))
    rows, size = saved.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(text)).first()
    return saved, rows <= max_rows and (size or 0) <= max_bytes


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` computed once, marked for broadcast when saved_and_small finds it small."""
    saved, small = saved_and_small(df, max_rows)
    return F.broadcast(saved) if small else saved


def attach(big: DataFrame, stats: DataFrame, keys: Sequence[str], how: str = "inner",
           max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``stats`` onto ``big`` by ``keys`` with NULL-safe key equality."""
    right = checked_broadcast(stats, max_rows)
    renamed = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = big[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = term if cond is None else cond & term
    joined = big.join(renamed, cond, how)
    return joined.drop(*[f"_k_{k}" for k in keys])
