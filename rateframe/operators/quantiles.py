"""Exact and approximate quantiles, medians and modes, global or per group.

Exact statistics are read off a value histogram: ``groupBy(groups, value).count()``
is a distributed, map-side-combined aggregation whose output holds one row per
distinct (group, value) pair, however many rows share a value. Cumulative counts over
that histogram give every rank statistic (interpolated and discrete quantiles,
median) and the mode. A hot group costs one histogram row per distinct value, not one
row per input row, and the cumulative counts are computed per value-range block, so
even a group with many distinct values is spread over many tasks.

``approx_quantiles`` uses ``percentile_approx`` (a mergeable sketch of bounded size
per group) for columns whose distinct values grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateframe.functions.numeric import present

_N, _CUM, _START, _TOTAL, _BLOCK = "_n", "_cum", "_start", "_total", "_block"
# Value-range blocks per group for the two-level rank computation.
RANK_BLOCKS = 256


def value_histogram(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Rows ``(groups..., value, _n)``: the count of each distinct non-missing value.

    NULL and NaN values are left out; NULL group keys are kept as their own group.
    """
    return (df.where(present(value))
              .groupBy(*groups, value)
              .agg(F.count(F.lit(1)).alias(_N)))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    bounded: bool = False) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL; the right side's keys are dropped.

    ``bounded`` marks a right side of proven small size, which is broadcast.
    """
    if bounded:
        right = F.broadcast(right)
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(renamed[f"_r_{k}"])
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def ranked_histogram(hist: DataFrame, value: str, groups: Sequence[str] = (),
                     blocks: int = RANK_BLOCKS) -> DataFrame:
    """Add 0-based rank ranges to a histogram: ``_start <= rank < _cum``, and ``_total``.

    Ranks are computed in two levels so that no task orders all distinct values of a
    group: each group's value range is cut into ``blocks`` equal-width blocks; a small
    table of block totals (at most ``blocks`` rows per group) gives every block its
    offset, and cumulative counts run within each (group, block).
    """
    groups, hist = list(groups), hist.checkpoint()  # read by each step below
    span = hist.groupBy(*groups).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    block = F.when(width > 0, F.least(F.floor((F.col(value) - F.col("_lo")) / width * blocks),
                                      F.lit(blocks - 1))).otherwise(F.lit(0)).cast("int")
    # Without groups the range table has one row and the block table at most
    # ``blocks`` rows, so both are broadcast; with groups they grow with the number of
    # groups and adaptive execution picks the join.
    placed = _null_safe_join(hist, span, groups, bounded=not groups).withColumn(_BLOCK, block).drop("_lo", "_hi")
    per_group = Window.partitionBy(*groups) if groups else Window.partitionBy()
    before = per_group.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(*groups, _BLOCK).agg(F.sum(_N).alias("_bn"))
                     .withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
                     .withColumn(_TOTAL, F.sum("_bn").over(per_group))
                     .drop("_bn"))
    within = Window.partitionBy(*groups, _BLOCK).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = _null_safe_join(placed, offsets, [*groups, _BLOCK], bounded=not groups)
    return (ranked.withColumn(_CUM, F.col("_off") + F.sum(_N).over(within))
                  .withColumn(_START, F.col(_CUM) - F.col(_N))
                  .drop("_off", _BLOCK))


def _value_at(rank: Column, value: str) -> Column:
    """Aggregate: the histogram value whose rank range holds ``rank``."""
    return F.max(F.when((F.col(_START) <= rank) & (rank < F.col(_CUM)), F.col(value)))


def _interpolated(p: float, value: str, tag: str) -> tuple[list[Column], Column]:
    pos = F.lit(p) * (F.col(_TOTAL) - 1)
    lo, hi = F.floor(pos), F.ceil(pos)
    a, b, fr = f"_lo_{tag}", f"_hi_{tag}", f"_fr_{tag}"
    aggs = [_value_at(lo, value).alias(a), _value_at(hi, value).alias(b),
            F.max(pos - lo).alias(fr)]
    expr = F.col(a) + (F.col(b) - F.col(a)) * F.col(fr)
    return aggs, expr


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    groups: Sequence[str] = (), names: Sequence[str] | None = None,
                    method: str | Sequence[str] = "linear") -> DataFrame:
    """One row per group with one column per probability, plus ``rows`` (values used).

    ``method="linear"`` interpolates at position ``p * (n - 1)`` of the sorted values
    (0-based), as pandas and ``percentile_cont`` do. ``method="discrete"`` returns the
    smallest value whose share of values at or below it is at least ``p``, as
    ``percentile_disc`` does; a list gives one method per probability. Missing values
    (NULL, NaN) are ignored. All statistics come from one histogram pass.
    """
    return quantiles_from_histogram(value_histogram(df, value, groups), value, probs, groups, names, method)


def quantiles_from_histogram(hist: DataFrame, value: str, probs: Sequence[float],
                             groups: Sequence[str] = (), names: Sequence[str] | None = None,
                             method: str | Sequence[str] = "linear") -> DataFrame:
    """``exact_quantiles`` over an existing ``value_histogram``."""
    names = list(names) if names else [f"q{int(round(p * 100))}" for p in probs]
    methods = [method] * len(probs) if isinstance(method, str) else list(method)
    ranked = ranked_histogram(hist, value, groups)
    aggs: list[Column] = [F.max(_TOTAL).alias("rows")]
    finals: list[Column] = []
    for i, (p, name, how) in enumerate(zip(probs, names, methods)):
        if how == "linear":
            a, expr = _interpolated(p, value, str(i))
            aggs += a
            finals.append(expr.alias(name))
        elif how == "discrete":
            aggs.append(F.min(F.when(F.col(_CUM) >= F.lit(p) * F.col(_TOTAL),
                                     F.col(value))).alias(name))
            finals.append(F.col(name))
        else:
            raise ValueError(f"unknown quantile method {how!r}")
    out = ranked.groupBy(*groups).agg(*aggs)
    return out.select(*groups, "rows", *finals)


def group_summary(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Per group: ``rows``, ``mean``, exact ``median`` and smallest-among-ties ``mode``.

    Computed from the value histogram, so the mean sums counts times values.
    """
    ranked = ranked_histogram(value_histogram(df, value, groups), value, groups)
    med_aggs, med = _interpolated(0.5, value, "median")
    out = ranked.groupBy(*groups).agg(
        F.max(_TOTAL).alias("rows"),
        F.sum(F.col(value) * F.col(_N)).alias("_sum"),
        F.max(F.struct(F.col(_N), -F.col(value))).alias("_top"),
        *med_aggs)
    return out.select(
        *groups, "rows",
        (F.col("_sum") / F.col("rows")).alias("mean"),
        med.alias("median"),
        (-F.col("_top").getField("col2")).alias("mode"))


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                     groups: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """Per group: ``rows`` and ``values`` (array, one per probability).

    Each value is an observed value whose 1-based rank r satisfies
    ``|r - ceil(p * n)| <= n / accuracy``. The sketch per group has a size bounded by
    ``accuracy``, so this suits groups of any size.
    """
    return (df.where(present(value))
              .groupBy(*groups)
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.percentile_approx(value, list(probs), accuracy).alias("values")))


def scalar_row(df: DataFrame) -> dict:
    """Collect a one-row aggregate (a bounded result) as a dict."""
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one row of statistics, got {len(rows)}")
    return rows[0].asDict()
