"""Row filters, projections and repairs: column-agnostic ``DataFrame -> DataFrame`` steps.

Each is a native expression, so Catalyst pushes filters into the Parquet scan and
prunes unread columns. All suit ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateframe.functions.numeric import present
from rateframe.functions.text import contains_any, has_text, matches_ignore_case
from rateframe.operators.quantiles import exact_quantiles, scalar_row


def select_columns(df: DataFrame, keep: Sequence[str] | None = None,
                   drop: Sequence[str] = ()) -> DataFrame:
    """Keep the listed columns in order, or drop helper columns."""
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names absent from ``df`` are ignored."""
    present_names = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present_names) if present_names else df


def filter_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Keep rows whose ``col`` matches ``pattern`` anywhere, ignoring case; NULL fails."""
    return df.where(matches_ignore_case(col, pattern))


def filter_keywords(df: DataFrame, cols: Sequence[str], keywords: Sequence[str]) -> DataFrame:
    """Keep rows where any column holds any keyword (case-sensitive substring)."""
    return df.where(contains_any(list(cols), list(keywords)))


def filter_not_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is NULL, empty or only Unicode white space."""
    return df.where(has_text(col))


def filter_range(df: DataFrame, col: str, lo: float | None = None, hi: float | None = None,
                 inclusive: bool = True) -> DataFrame:
    """Keep rows with ``lo <= col <= hi`` (or strict bounds); NULL and NaN fail."""
    x = F.col(col)
    cond = present(x) if dict(df.dtypes)[col] in ("double", "float") else x.isNotNull()
    if lo is not None:
        cond = cond & (x >= F.lit(lo) if inclusive else x > F.lit(lo))
    if hi is not None:
        cond = cond & (x <= F.lit(hi) if inclusive else x < F.lit(hi))
    return df.where(cond)


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Keep rows whose ``col`` is one of ``values``."""
    return df.where(F.col(col).isin(list(values)))


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL (or NaN, in floating-point columns) in any listed column."""
    cols = list(subset) if subset is not None else df.columns
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        cond = cond & (present(c) if types[c] in ("double", "float") else F.col(c).isNotNull())
    return df.where(cond)


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a per-column constant; empty and blank strings stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def deduplicate(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``subset`` (all columns by default); NULL equals NULL, NaN equals NaN.

    Spark combines duplicates map-side before the shuffle, so re-delivered copies
    cost little network traffic.
    """
    return df.dropDuplicates(list(subset)) if subset is not None else df.dropDuplicates()


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` where rows sharing a key are identical copies.

    A keyed ``row_number`` (hash shuffle on the key, sort within each partition) keeps
    wide rows as they are; ``dropDuplicates([key])`` would instead buffer a ``first``
    of every other column in a sort-based aggregate, which is slower on wide text.
    Keys are unique up to copies, so no group is large.
    """
    order = Window.partitionBy(key).orderBy(F.col(key))
    return df.withColumn("_copy", F.row_number().over(order)).where(F.col("_copy") == 1).drop("_copy")


def tukey_bounds(df: DataFrame, col: str, k: float = 1.5) -> tuple[float, float] | None:
    """Closed Tukey fence ``[q1 - k*iqr, q3 + k*iqr]`` from exact interpolated quartiles.

    Returns None when ``col`` has no non-missing value.
    """
    q = scalar_row(exact_quantiles(df, col, [0.25, 0.75], names=["q1", "q3"]))
    if q["q1"] is None:
        return None
    iqr = q["q3"] - q["q1"]
    return q["q1"] - k * iqr, q["q3"] + k * iqr


def filter_tukey(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Keep rows inside the global Tukey fence of ``col``; missing values drop.

    The quartiles are computed once (a bounded aggregate) and the fence becomes a
    literal range predicate, which Spark pushes down into the Parquet scan.
    """
    bounds = tukey_bounds(df, col, k)
    if bounds is None:
        return df.where(F.lit(False))
    lo, hi = bounds
    return df.where(present(col) & (F.col(col) >= F.lit(lo)) & (F.col(col) <= F.lit(hi)))


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Total order by ``by``, each ascending or descending, missing values last."""
    flags = [ascending] * len(by) if isinstance(ascending, bool) else list(ascending)
    order = [F.col(c).asc_nulls_last() if up else F.col(c).desc_nulls_last() for c, up in zip(by, flags)]
    return df.orderBy(*order)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None,
            ascending: bool | Sequence[bool] = True) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a repeatable top-n (per-partition top-n
    merged once), otherwise whichever rows come first."""
    return (sort_rows(df, order_by, ascending) if order_by else df).limit(n)
