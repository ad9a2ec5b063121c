"""Profiling jobs: schema and missing-value profiles, descriptive statistics, labels.

Each job takes ``(spark, data_dir)`` and returns a small long-form table (or one row
per input row, for the labelling jobs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateframe.functions.labels import EDUCATION_LEVELS, band_name, level_rank, threshold_label
from rateframe.functions.numeric import present
from rateframe.operators import filters, stats
from rateframe.operators.quantiles import approx_quantiles, exact_quantiles
from rateframe.plans import recipes, sql_text
from rateframe.sources.schemas import SURVEY_RATES
from rateframe.sources.tables import survey_rates
from rateframe.sources.workspace import output_folder

QUARTILES = (0.25, 0.5, 0.75)
NUMERIC_MEASURES = ["year_start", "year_end", "data_value", "data_value_alt",
                    "low_confidence_limit", "high_confidence_limit", "sample_size"]


def _present_any_sql(col: str, dtype: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}))" if dtype == "double" else f"{col} IS NOT NULL"


# ---------------------------------------------------------------- profiles of the raw table

def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of survey_rates: type, position, non-missing count, row count."""
    return stats.profile_schema(survey_rates(spark, data_dir))


SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"CAST({i + 1} AS INTEGER) AS position, "
    f"count(*) FILTER (WHERE {_present_any_sql(f.name, f.dataType.simpleString())}) AS non_missing, "
    f"count(*) AS rows FROM survey_rates"
    for i, f in enumerate(SURVEY_RATES.fields))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of survey_rates: missing count and percent of rows."""
    return stats.profile_missing(survey_rates(spark, data_dir))


MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE NOT {_present_any_sql(f.name, f.dataType.simpleString())}) AS missing, "
    f"100.0 * count(*) FILTER (WHERE NOT {_present_any_sql(f.name, f.dataType.simpleString())}) "
    f"/ nullif(count(*), 0) AS missing_pct FROM survey_rates"
    for f in SURVEY_RATES.fields)


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles, max of each measure."""
    return stats.describe_numeric(survey_rates(spark, data_dir), NUMERIC_MEASURES)


NUMERIC_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, "
    f"min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, "
    f"quantile_cont(v, 0.75) AS p75, max(v) AS max "
    f"FROM (SELECT CAST({c} AS DOUBLE) AS v FROM survey_rates) WHERE v IS NOT NULL AND NOT isnan(v)"
    for c in NUMERIC_MEASURES)


# ---------------------------------------------------------------- row labels

def rate_threshold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row: logistic label (rate above 35) and SVM label (rate at least 30)."""
    raw = survey_rates(spark, data_dir)
    return raw.select("record_id", "data_value",
                      threshold_label("data_value", 35.0, inclusive=False).alias("logistic_label"),
                      threshold_label("data_value", 30.0, inclusive=True).alias("svm_label"))


RATE_THRESHOLD_LABELS_SQL = f"""
SELECT record_id, data_value,
       CASE WHEN {sql_text.present_sql('data_value')} THEN CAST(data_value > 35 AS INTEGER) END AS logistic_label,
       CASE WHEN {sql_text.present_sql('data_value')} THEN CAST(data_value >= 30 AS INTEGER) END AS svm_label
FROM survey_rates
"""


def rate_band_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row: the obesity band of the rate (low, medium, high; left-closed)."""
    raw = survey_rates(spark, data_dir)
    return raw.select("record_id", "data_value", band_name("data_value").alias("band"))


BAND_SQL = """CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL WHEN {c} < 30 THEN 'low'
                   WHEN {c} < 35 THEN 'medium' ELSE 'high' END"""

RATE_BAND_LABELS_SQL = f"""
SELECT record_id, data_value, {BAND_SQL.format(c='data_value')} AS band FROM survey_rates
"""


def education_level_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education-focused cleaned rows with the declared education level order imposed."""
    cleaned = recipes.clean_education(survey_rates(spark, data_dir))
    rank = level_rank("education_level", EDUCATION_LEVELS)
    return cleaned.select("year", "state", "obesity_rate",
                          F.when(rank.isNotNull(), F.col("education_level")).alias("education_level_ordered"),
                          rank.alias("level_rank"))


LEVEL_LIST_SQL = "[" + ", ".join(f"'{v}'" for v in EDUCATION_LEVELS) + "]"

EDUCATION_LEVEL_ORDER_SQL = f"""
SELECT year, state, obesity_rate,
       CASE WHEN list_position({LEVEL_LIST_SQL}, education_level) IS NOT NULL THEN education_level END
         AS education_level_ordered,
       CAST(list_position({LEVEL_LIST_SQL}, education_level) AS INTEGER) AS level_rank
FROM ({sql_text.CLEAN_EDUCATION})
"""


# ---------------------------------------------------------------- distributions

def rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quartiles and median of the app-cleaned rate: (p, value)."""
    cleaned = recipes.clean_app(survey_rates(spark, data_dir))
    q = exact_quantiles(cleaned, "obesity_rate", QUARTILES, names=["a", "b", "c"])
    return q.selectExpr("stack(3, 0.25D, a, 0.5D, b, 0.75D, c) AS (p, value)")


RATE_QUANTILES_SQL = f"""
WITH c AS ({sql_text.CLEAN_APP})
SELECT CAST(0.25 AS DOUBLE) AS p, quantile_cont(obesity_rate, 0.25) AS value FROM c
UNION ALL SELECT CAST(0.5 AS DOUBLE), quantile_cont(obesity_rate, 0.5) FROM c
UNION ALL SELECT CAST(0.75 AS DOUBLE), quantile_cont(obesity_rate, 0.75) FROM c
"""


def state_rate_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state of the app-cleaned rows: approximate quartiles (rank error n/10000)."""
    cleaned = recipes.clean_app(survey_rates(spark, data_dir))
    q = approx_quantiles(cleaned, "obesity_rate", QUARTILES, ["state"])
    return q.selectExpr(
        "state", "rows",
        "stack(3, 0.25D, `values`[0], 0.5D, `values`[1], 0.75D, `values`[2]) AS (p, value)"
    ).select("state", "p", "rows", "value")


def year_education_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean education-focused cleaned rate for every year and each of the four levels."""
    cleaned = recipes.clean_education(survey_rates(spark, data_dir))
    trend = stats.dense_trend(cleaned, "year", "education_level", EDUCATION_LEVELS, "obesity_rate")
    return trend.select("year", "education_level", F.col("level_rank").cast("int"),
                        F.col("mean").alias("mean_rate"))


YEAR_EDUCATION_TREND_SQL = f"""
WITH c AS (SELECT * FROM ({sql_text.CLEAN_EDUCATION}) WHERE list_position({LEVEL_LIST_SQL}, education_level) IS NOT NULL),
years AS (SELECT DISTINCT year FROM c WHERE year IS NOT NULL),
levels AS (SELECT unnest({LEVEL_LIST_SQL}) AS education_level)
SELECT y.year, l.education_level,
       CAST(list_position({LEVEL_LIST_SQL}, l.education_level) AS INTEGER) AS level_rank,
       (SELECT avg(obesity_rate) FROM c WHERE c.year = y.year AND c.education_level = l.education_level) AS mean_rate
FROM years y, levels l
"""


def rate_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of the education-focused cleaned rate with counts."""
    cleaned = recipes.clean_education(survey_rates(spark, data_dir))
    return stats.histogram_bins(cleaned, "obesity_rate", bins)


RATE_HISTOGRAM_SQL = f"""
WITH c AS ({sql_text.CLEAN_EDUCATION}),
r AS (SELECT CASE WHEN min(obesity_rate) = max(obesity_rate) THEN min(obesity_rate) - 0.5 ELSE min(obesity_rate) END AS lo,
             CASE WHEN min(obesity_rate) = max(obesity_rate) THEN max(obesity_rate) + 0.5 ELSE max(obesity_rate) END AS hi
      FROM c),
w AS (SELECT lo, (hi - lo) / 30 AS w FROM r),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30)),
x AS (SELECT (SELECT count(*) FROM b, w WHERE b.bin BETWEEN 1 AND 29 AND lo + b.bin * w.w <= c.obesity_rate) AS bin
      FROM c)
SELECT b.bin, lo + b.bin * w AS lower, lo + (b.bin + 1) * w AS upper,
       (SELECT count(*) FROM x WHERE x.bin = b.bin) AS rows
FROM b, w
"""


def rate_box_stats(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Box-plot statistics of the education-focused cleaned rate; outlier rows saved."""
    cleaned = recipes.clean_education(survey_rates(spark, data_dir))
    box = stats.box_stats(cleaned, "obesity_rate")
    folder = output_folder(spark, "rate_box_stats", output)
    stats.box_outliers(cleaned, "obesity_rate", box).write.mode("overwrite").parquet(f"{folder}/outliers")
    return box


RATE_BOX_STATS_SQL = f"""
WITH c AS ({sql_text.CLEAN_EDUCATION}),
q AS (SELECT quantile_cont(obesity_rate, 0.25) AS q1, quantile_cont(obesity_rate, 0.5) AS median,
             quantile_cont(obesity_rate, 0.75) AS q3 FROM c),
w AS (SELECT q1, median, q3,
             (SELECT min(obesity_rate) FROM c WHERE obesity_rate >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             (SELECT max(obesity_rate) FROM c WHERE obesity_rate <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q)
SELECT q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM c WHERE obesity_rate < lower_whisker) AS low_outliers,
       (SELECT count(*) FROM c WHERE obesity_rate > upper_whisker) AS high_outliers
FROM w
"""


# ---------------------------------------------------------------- counts of the app-cleaned rows

def label_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per high-obesity label (rate above 35) of the app-cleaned rows, with the total."""
    cleaned = recipes.clean_app(survey_rates(spark, data_dir))
    labelled = cleaned.select(threshold_label("obesity_rate", 35.0, inclusive=False).alias("label"))
    return stats.class_counts(labelled, "label").select("label", "rows", "total_rows")


LABEL_CLASS_COUNTS_SQL = f"""
WITH c AS ({sql_text.CLEAN_APP})
SELECT CAST(obesity_rate > 35 AS INTEGER) AS label, count(*) AS rows,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM c GROUP BY 1
"""


def stratum_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education value against obesity band among the app-cleaned rows, zero-filled."""
    cleaned = recipes.clean_app(survey_rates(spark, data_dir))
    banded = cleaned.select("education", band_name("obesity_rate").alias("band"))
    return stats.crosstab_counts(banded, "education", "band")


STRATUM_CROSSTAB_SQL = f"""
WITH c AS (SELECT education, {BAND_SQL.format(c='obesity_rate')} AS band FROM ({sql_text.CLEAN_APP}))
SELECT e.education, b.band, (SELECT count(*) FROM c WHERE c.education = e.education AND c.band = b.band) AS rows
FROM (SELECT DISTINCT education FROM c) e, (SELECT DISTINCT band FROM c) b
"""


def top_rates_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` app-cleaned rows with the highest rate, in a repeatable order.

    ``orderBy().limit()`` runs as a per-partition top-k merged in one step.
    """
    cleaned = recipes.clean_app(survey_rates(spark, data_dir))
    by = ["obesity_rate"] + [c for c in recipes.CLEAN_COLUMNS if c != "obesity_rate"]
    ascending = [False] + [True] * (len(by) - 1)
    top = filters.preview(cleaned, n, by, ascending)
    order = [F.col(c).asc_nulls_last() if up else F.col(c).desc_nulls_last() for c, up in zip(by, ascending)]
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      *recipes.CLEAN_COLUMNS)


TOP_RATES_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY obesity_rate DESC NULLS LAST, year ASC NULLS LAST,
         state ASC NULLS LAST, topic ASC NULLS LAST, question ASC NULLS LAST, education ASC NULLS LAST,
         income ASC NULLS LAST, race_ethnicity ASC NULLS LAST) AS INTEGER) AS position, *
FROM ({sql_text.CLEAN_APP})
ORDER BY position LIMIT 20
"""


def stratum_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean published rate per year for every stratum kind and label, on a dense grid.

    Records with a rate from 0 to 100 and a start year count once each (re-delivered
    copies are identical). Every observed (kind, label) pair gets every observed
    year; a cell without records has rows 0 and a NULL mean.
    """
    raw = survey_rates(spark, data_dir)
    valid = (raw.where(present("data_value") & (F.col("data_value") >= 0) & (F.col("data_value") <= 100)
                       & F.col("year_start").isNotNull())
                .select("record_id", "stratification_category1", "stratification1", "year_start",
                        "data_value").distinct())
    keys = ["stratum_kind", "stratum"]
    cells = valid.groupBy(F.col("stratification_category1").alias(keys[0]), F.col("stratification1").alias(keys[1]),
                          F.col("year_start").alias("year")).agg(F.count(F.lit(1)).alias("rows"), F.avg("data_value").alias("mean_rate"))
    return stats.dense_cells(cells, keys, "year").fillna(0, ["rows"])


STRATUM_YEAR_TREND_SQL = """
WITH v AS (SELECT DISTINCT record_id, stratification_category1, stratification1, year_start, data_value
           FROM survey_rates
           WHERE data_value >= 0 AND data_value <= 100 AND NOT isnan(data_value) AND year_start IS NOT NULL),
s AS (SELECT DISTINCT stratification_category1, stratification1 FROM v),
y AS (SELECT DISTINCT year_start FROM v),
c AS (SELECT stratification_category1, stratification1, year_start, count(*) AS rows, avg(data_value) AS m
      FROM v GROUP BY ALL)
SELECT s.stratification_category1 AS stratum_kind, s.stratification1 AS stratum,
       CAST(y.year_start AS INTEGER) AS year, coalesce(c.rows, 0) AS rows, c.m AS mean_rate
FROM s CROSS JOIN y
LEFT JOIN c ON c.stratification_category1 = s.stratification_category1 AND c.stratification1 = s.stratification1
           AND c.year_start = y.year_start
"""
