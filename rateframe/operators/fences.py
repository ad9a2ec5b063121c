"""Per-group outlier fences centred on the group median.

The statistics are one row per group, computed with a grouped aggregation (partial
aggregation on every task, so a hot group is pre-combined before the shuffle) and
then attached to the rows with a size-checked broadcast join. Nothing puts all rows
of one group into one task, as a ``Window.partitionBy(group)`` over the rows would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateframe.functions.numeric import present
from rateframe.operators.joins import attach
from rateframe.operators.quantiles import exact_quantiles

FENCE_COLUMNS = ("median", "q1", "q3", "iqr", "lower", "upper")


def group_fence_stats(df: DataFrame, keys: Sequence[str], col: str, k: float = 1.5,
                      exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per group: ``rows``, exact ``median``, quartiles ``q1``/``q3``, ``iqr``, bounds.

    ``lower``/``upper`` are ``median -/+ k * iqr``. With ``exact`` the quartiles are
    discrete (the smallest value whose share at or below it is at least p); otherwise
    ``percentile_approx`` quartiles with rank error at most ``n / accuracy``.
    """
    keys = list(keys)
    if exact:
        stats = exact_quantiles(df, col, [0.5, 0.25, 0.75], keys,
                                names=["median", "q1", "q3"],
                                method=["linear", "discrete", "discrete"])
    else:
        stats = (df.where(present(col)).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"),
            F.median(col).alias("median"),
            F.percentile_approx(col, [0.25, 0.75], accuracy).alias("_q")))
        stats = stats.select(*keys, "rows", "median",
                             F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return stats.select(
        *keys, "rows", "median", "q1", "q3", iqr.alias("iqr"),
        (F.col("median") - F.lit(k) * iqr).alias("lower"),
        (F.col("median") + F.lit(k) * iqr).alias("upper"))


def filter_group_fence(df: DataFrame, keys: Sequence[str], col: str, k: float = 1.5,
                       exact: bool = False, stats: DataFrame | None = None) -> DataFrame:
    """Keep rows within their group's closed fence ``[median - k*iqr, median + k*iqr]``.

    With iqr 0 only rows equal to the median stay. Rows keep their columns; the
    statistics are not output. Pass ``stats`` to reuse bounds computed before.
    """
    keys = list(keys)
    bounds = stats if stats is not None else group_fence_stats(df, keys, col, k, exact)
    bounds = bounds.select(*keys, "lower", "upper")
    joined = attach(df, bounds, keys)
    kept = joined.where((F.col(col) >= F.col("lower")) & (F.col(col) <= F.col("upper")))
    return kept.select(*df.columns)
