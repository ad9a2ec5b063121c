"""Profiling and summary statistics as small long-form tables.

Every statistic is one distributed aggregation (partial on each task, merged after
one shuffle) whose output size depends on the number of columns, classes or bins,
never on the number of rows. Dense grids (every year times every level, every
observed pair) are built from the few stored cells, not from pairing rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateframe.functions.numeric import present
from rateframe.operators.quantiles import (_N, exact_quantiles, quantiles_from_histogram, scalar_row,
                                           value_histogram)

_FLOATS = (T.DoubleType, T.FloatType)


def _missing(df: DataFrame, name: str) -> Column:
    field = df.schema[name]
    c = F.col(f"`{name}`")
    return (c.isNull() | F.isnan(c)) if isinstance(field.dataType, _FLOATS) else c.isNull()


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column: type name, 1-based position, non-missing count, and the row count.

    NaN counts as missing in floating-point columns. One aggregation pass.
    """
    names = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(~_missing(df, n)).alias(f"_c{i}") for i, n in enumerate(names)])
    types = df.sparkSession.createDataFrame(
        [(n, df.schema[n].dataType.simpleString(), i + 1) for i, n in enumerate(names)],
        "column_name string, data_type string, position int")
    pairs = ", ".join(f"'{n}', `_c{i}`, `_rows`" for i, n in enumerate(names))
    counts = wide.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, non_missing, rows)")
    out = types.join(F.broadcast(counts), "column_name")
    return out.select("column_name", "data_type", "position",
                      F.col("non_missing").cast("long"), F.col("rows").cast("long"))


def profile_missing(df: DataFrame) -> DataFrame:
    """Per column: missing count (NULL, or NaN in floating-point columns) and its percent.

    ``missing_pct`` is NULL for an empty table. One aggregation pass.
    """
    names = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(_missing(df, n)).alias(f"_m{i}") for i, n in enumerate(names)])
    pairs = ", ".join(f"'{n}', `_m{i}`, `_rows`" for i, n in enumerate(names))
    long = wide.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, missing, rows)")
    return long.select("column_name", F.col("missing").cast("long"),
                       F.try_divide(F.col("missing") * 100.0, F.col("rows")).alias("missing_pct"))


def unpivot_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows (column_name, value double) for the listed numeric columns; missing dropped."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, value)")
    return long.where(present("value"))


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: count, mean, sample stddev, min, interpolated quartiles, max.

    The columns are unpivoted to (column_name, value) and reduced to one value
    histogram; every statistic is read off that histogram (the deviation in two
    passes over it, around the mean), so the table is scanned once however many
    columns are described. Columns without values keep a row of NULLs.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields
                if isinstance(f.dataType, (T.NumericType,)) and not isinstance(f.dataType, T.DecimalType)]
    hist = value_histogram(unpivot_numeric(df, cols), "value", ["column_name"]).checkpoint()
    n, v = F.col(_N), F.col("value")
    first = hist.groupBy("column_name").agg(
        F.sum(n).alias("count"), (F.sum(v * n) / F.sum(n)).alias("mean"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    spread = (hist.join(first.select("column_name", F.col("mean").alias("_m")), "column_name")
                  .groupBy("column_name")
                  .agg(F.sum(n * (v - F.col("_m")) * (v - F.col("_m"))).alias("_ss")))
    quarts = quantiles_from_histogram(hist, "value", [0.25, 0.5, 0.75], ["column_name"],
                                      ["p25", "p50", "p75"]).drop("rows")
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                            "column_name string, _pos int")
    out = (names.join(F.broadcast(first), "column_name", "left")
                .join(F.broadcast(spread), "column_name", "left")
                .join(F.broadcast(quarts), "column_name", "left"))
    stddev = F.when(F.col("count") > 1, F.sqrt(F.col("_ss") / (F.col("count") - 1)))
    return out.orderBy("_pos").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean", stddev.alias("stddev"), "min", "p25", "p50", "p75", "max")


def group_means(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Mean and row count of ``col`` per group."""
    return df.groupBy(*keys).agg(F.avg(col).alias("mean"), F.count(F.lit(1)).alias("rows"))


def dense_trend(df: DataFrame, period: str, category: str, levels: Sequence[str],
                col: str) -> DataFrame:
    """Mean of ``col`` for every observed non-NULL period and every declared level.

    ``pivot`` over the declared levels gives the dense grid (a missing cell is NULL);
    the result is turned back into one row per (period, level).
    """
    wide = (df.where(F.col(period).isNotNull() & F.col(category).isin(list(levels)))
              .groupBy(period).pivot(category, list(levels)).agg(F.avg(col)))
    pairs = ", ".join(f"'{lv}', {i + 1}, `{lv}`" for i, lv in enumerate(levels))
    return wide.selectExpr(period, f"stack({len(levels)}, {pairs}) AS ({category}, level_rank, mean)")


def histogram_bins(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max: (bin, lower, upper, rows), empty bins included.

    Bins are closed on the left, the last also on the right. A constant column is
    widened by 0.5 each way. Missing values are left out.
    """
    vals = df.where(present(col))
    mm = scalar_row(vals.agg(F.min(col).alias("lo"), F.max(col).alias("hi")))
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, rows long"
    if mm["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(mm["lo"]), float(mm["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    x = F.col(col)
    raw = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1))

    def edge(b: Column) -> Column:
        return F.lit(lo) + b * F.lit(width)

    fixed = (F.when(x < edge(raw), raw - 1)
              .when((raw < bins - 1) & (x >= edge(raw + 1)), raw + 1)
              .otherwise(raw))
    counts = vals.groupBy(fixed.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(F.broadcast(counts), "bin", "left")
    return out.select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                      (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def box_stats(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """One row: quartiles, whiskers at observed values, outlier counts below and above.

    Quartiles are exact and interpolated. The whiskers are the extreme observed values
    inside the Tukey fence; outliers are rows beyond the whiskers.
    """
    q = scalar_row(exact_quantiles(df, col, [0.25, 0.5, 0.75], names=["q1", "median", "q3"]))
    spark = df.sparkSession
    if q["q1"] is None:
        return spark.createDataFrame([(None,) * 5 + (0, 0)],
                                     "q1 double, median double, q3 double, lower_whisker double, "
                                     "upper_whisker double, low_outliers long, high_outliers long")
    iqr = q["q3"] - q["q1"]
    lo_fence, hi_fence = q["q1"] - k * iqr, q["q3"] + k * iqr
    x = F.col(col)
    # No observed value lies between a fence and its whisker, so rows beyond a whisker
    # are exactly the rows beyond the fence: one pass gives whiskers and counts.
    out = df.where(present(col)).agg(
        F.min(F.when(x >= F.lit(lo_fence), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.lit(hi_fence), x)).alias("upper_whisker"),
        F.count_if(x < F.lit(lo_fence)).alias("low_outliers"),
        F.count_if(x > F.lit(hi_fence)).alias("high_outliers"))
    return out.select(F.lit(q["q1"]).alias("q1"), F.lit(q["median"]).alias("median"),
                      F.lit(q["q3"]).alias("q3"), "lower_whisker", "upper_whisker",
                      F.col("low_outliers").cast("long"), F.col("high_outliers").cast("long"))


def box_outliers(df: DataFrame, col: str, stats: DataFrame) -> DataFrame:
    """The rows of ``df`` beyond the whiskers of ``stats`` (a ``box_stats`` row)."""
    s = scalar_row(stats)
    if s["lower_whisker"] is None:
        return df.where(F.lit(False))
    x = F.col(col)
    return df.where(present(col) & ((x < F.lit(s["lower_whisker"])) | (x > F.lit(s["upper_whisker"]))))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per class and the total on each row; the window runs over the class counts."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("total_rows", F.sum("rows").over(Window.partitionBy()))


def dense_cells(cells: DataFrame, keys: Sequence[str], across: str) -> DataFrame:
    """``cells`` (one row per ``keys`` and ``across``) with a row for every observed group of
    ``keys`` and every observed value of ``across``; cells that were absent hold NULLs.

    Works on the stored cells, never on the rows behind them. All values of ``across`` travel
    as one array to the groups, so the work is that of the result."""
    saved = cells.checkpoint()
    levels = F.broadcast(saved.agg(F.collect_set(F.struct(F.col(across).alias("level"))).alias("_levels")))  # one row
    groups = saved.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct().crossJoin(levels)
    grid = groups.select(*[f"_k_{k}" for k in keys], F.explode("_levels").alias("_level"))
    same = F.col(across).eqNullSafe(F.col("_level.level"))
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    rest = [c for c in cells.columns if c not in (*keys, across)]
    return grid.join(saved, same, "left").select(*[F.col(f"_k_{k}").alias(k) for k in keys], F.col("_level.level").alias(across), *rest)


def crosstab_counts(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts for every pair of observed ``row`` and ``col`` values, zero-filled."""
    return dense_cells(df.groupBy(row, col).agg(F.count(F.lit(1)).alias("rows")), [row], col).fillna(0, ["rows"])


def pivot_to_long(wide: DataFrame, key: str, name: str, levels: Sequence, value: str) -> DataFrame:
    """Undo a pivot: one row per (key, level) with the cell in ``value``."""
    if not levels:
        return wide.select(key, F.lit(None).cast("string").alias(name),
                           F.lit(0).cast("long").alias(value)).where(F.lit(False))
    pivot_names = [str(lv) if lv is not None else "null" for lv in levels]
    pairs = ", ".join(
        f"{_sql_literal(lv)}, CAST(`{pn}` AS BIGINT)" for lv, pn in zip(levels, pivot_names))
    return wide.selectExpr(f"`{key}`", f"stack({len(levels)}, {pairs}) AS ({name}, {value})")


def _sql_literal(v) -> str:
    if v is None:
        return "CAST(NULL AS STRING)"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(v)
