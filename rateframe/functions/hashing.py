"""Seeded hashes that make sampling and splits repeatable.

A row's assignment depends only on its key and the seed, never on row order or
partitioning, so a split survives recomputation after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(key: str | Column, seed: int = 42) -> Column:
    """32 lower-case hex digits of MD5 over ``'<seed>:<key>'`` (key in plain text)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def seeded_bucket(key: str | Column, seed: int = 42, buckets: int = 100) -> Column:
    """First 8 hex digits of :func:`seeded_md5` as an unsigned integer, modulo ``buckets``."""
    head = F.conv(F.substring(seeded_md5(key, seed), 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(buckets)).cast("int")


def content_key(cols: Sequence[str]) -> Column:
    """A stable text key for a row: MD5 of an unambiguous JSON rendering of ``cols``.

    NULL and empty text render differently, so distinct rows get distinct keys.
    """
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in cols])))
