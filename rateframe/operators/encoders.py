"""Feature encoders and scalers: category codes, indicators, z-scores, min-max, bins.

Category codes are small tables (one row per distinct value) built with a grouped
count; the per-row encoders are MLlib stages, whose fitted state (labels, minima,
maxima) is bounded by the number of categories and features. Scalar statistics
(mean, deviation, extremes, median) are one aggregate row turned into literals, so
the per-row expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateframe.functions.numeric import present
from rateframe.operators.joins import attach
from rateframe.operators.ordering import number_rows
from rateframe.operators.quantiles import exact_quantiles, scalar_row


def alphabetical_codes(df: DataFrame, col: str) -> DataFrame:
    """Per distinct non-NULL value: ``code`` (0-based, byte order of the text) and ``rows``.

    The numbering window runs over the distinct values only.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.col(col).asc())
    return counts.select(col, (F.row_number().over(order) - 1).cast("int").alias("code"), "rows")


def frequency_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency-ordered codes of several columns in one pass, long form.

    Rows ``(column_name, value, rows, code)``: code 0 is the most frequent value, ties
    by byte order of the text. Each column also gets a row with value NULL, rows 0
    and code = its number of distinct values, the code unseen and NULL values take.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, value)")
    counts = (long.where(F.col("value").isNotNull())
                  .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    order = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    coded = counts.withColumn("code", (F.row_number().over(order) - 1).cast("int"))
    unseen = coded.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("code")).select(
        "column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("rows"), "code")
    return coded.select("column_name", "value", "rows", "code").unionByName(unseen)


def frequency_indexer(cols: Sequence[str], outputs: Sequence[str] | None = None,
                      handle_invalid: str = "keep") -> StringIndexer:
    """MLlib indexer with the frequency order above; ``keep`` maps unseen and NULL to n."""
    outputs = list(outputs) if outputs else [f"{c}_code" for c in cols]
    return StringIndexer(inputCols=list(cols), outputCols=outputs,
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def one_hot_arrays(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Append ``out``: indicators of each column's frequency code, last code dropped.

    A column with n distinct values gives n-1 positions; the blocks are concatenated
    in column order as ``array<double>``. The indicators are plain comparisons with
    the code, so any text (the empty string included) can be a level.
    """
    codes = [f"_{c}_code" for c in cols]
    indexer = frequency_indexer(cols, codes, "keep").fit(df)
    parts = []
    for code, labels in zip(codes, indexer.labelsArray):
        parts += [(F.col(code) == i).cast("double") for i in range(len(labels) - 1)]
    return indexer.transform(df).withColumn(out, F.array(*parts)).drop(*codes)


def scaled_frequency_codes(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Frequency codes of ``cols`` over ``df``, min-max scaled, as ``array<double>``.

    One grouped count gives every column's table of codes, ties by byte order of the text
    and NULL last; a constant code scales to 0.5. The tables are joined to the rows by value,
    broadcast where small, so a column may have any number of values. ``df`` is read twice.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    counts = (df.selectExpr(f"stack({len(cols)}, {pairs}) AS (name, value)").groupBy("name", "value")
                .agg((-F.count(F.lit(1))).alias("rarity")).withColumn("absent", F.col("value").isNull()))
    numbered = number_rows(counts, ["name", "absent", "rarity", "value"], "number")
    spans = numbered.groupBy("name").agg(F.min("number").alias("low"), F.max("number").alias("high"))
    codes = attach(numbered, spans, ["name"])
    scaled = F.when(F.col("high") == F.col("low"), 0.5).otherwise((F.col("number") - F.col("low")) / (F.col("high") - F.col("low")))
    codes = codes.select("name", "value", scaled.alias("scaled")).checkpoint()
    found, coded = [f"_{c}_scaled" for c in cols], df
    for c, name in zip(cols, found):
        own = codes.where(F.col("name") == c).select(F.col("value").cast(df.schema[c].dataType).alias(c), F.col("scaled").alias(name))
        coded = attach(coded, own, [c])
    return coded.withColumn(out, F.array(*found)).drop(*found)


def zscore(df: DataFrame, col: str, out: str = "z") -> DataFrame:
    """``(x - mean) / population sd``, or 0 when the deviation is 0."""
    s = scalar_row(df.where(present(col)).agg(F.avg(col).alias("m"), F.stddev_pop(col).alias("sd")))
    if s["m"] is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    if not s["sd"]:
        return df.withColumn(out, F.when(present(col), F.lit(0.0)))
    return df.withColumn(out, (F.col(col) - F.lit(s["m"])) / F.lit(s["sd"]))


def minmax(df: DataFrame, col: str, out: str = "scaled") -> DataFrame:
    """``(x - min) / (max - min)``, or 0.5 on every row when the column is constant."""
    s = scalar_row(df.where(present(col)).agg(F.min(col).alias("lo"), F.max(col).alias("hi")))
    if s["lo"] is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    if s["lo"] == s["hi"]:
        return df.withColumn(out, F.when(present(col), F.lit(0.5)))
    return df.withColumn(out, (F.col(col) - F.lit(s["lo"])) / F.lit(s["hi"] - s["lo"]))


def equal_width_codes(df: DataFrame, col: str, bins: int = 3, out: str = "band_code") -> DataFrame:
    """Equal-width classes 0..bins-1 over [min, max], closed on the right, min in class 0.

    The code counts the inner edges strictly below the value; a constant column gives
    the middle class.
    """
    s = scalar_row(df.where(present(col)).agg(F.min(col).alias("lo"), F.max(col).alias("hi")))
    if s["lo"] is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    lo, hi = float(s["lo"]), float(s["hi"])
    if lo == hi:
        return df.withColumn(out, F.when(present(col), F.lit(bins // 2)))
    edges = [lo + i * (hi - lo) / bins for i in range(1, bins)]
    code = sum((F.when(F.col(col) > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    return df.withColumn(out, F.when(present(col), code.cast("int")))


def median_label(df: DataFrame, col: str, out: str = "label") -> DataFrame:
    """1 when the value is strictly above the whole column's exact median, else 0."""
    m = scalar_row(exact_quantiles(df, col, [0.5], names=["m"]))["m"]
    if m is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    return df.withColumn(out, F.when(present(col), (F.col(col) > F.lit(m)).cast("int")))


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per present class: ``rows`` and ``weight = N / (K * rows)``.

    K counts the classes present. The windows run over the class counts only.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.select(
        label, "rows",
        (F.sum("rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("rows"))).alias("weight"))
