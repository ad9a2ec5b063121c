"""Numeric column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """NULL or NaN (for a floating-point column)."""
    x = _col(c)
    return x.isNull() | F.isnan(x)


def present(c: str | Column) -> Column:
    """Neither NULL nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)
