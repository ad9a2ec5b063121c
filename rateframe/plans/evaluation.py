"""Evaluation jobs over published intervals and bands.

The "scored rows" are the records with a valid rate and both confidence limits: the
interval midpoint serves as a prediction of the rate, and the band of the lower limit
as a prediction of the rate's band. These jobs exercise the metric operators on the
whole release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateframe.functions.hashing import seeded_md5
from rateframe.functions.labels import BAND_NAMES, band_code, band_name
from rateframe.functions.numeric import present
from rateframe.operators import metrics
from rateframe.operators.encoders import frequency_indexer
from rateframe.plans import recipes, sql_text
from rateframe.sources.tables import survey_rates

SCATTER_CAP = 500
# Columns the scoring jobs read; re-delivered copies are identical, so a distinct over
# them keeps one row per record.
SCORED_COLUMNS = ["record_id", "year_start", "data_value", "low_confidence_limit", "high_confidence_limit",
                  "sample_size", "education", "stratification_category1"]


def scored_rows(raw: DataFrame) -> DataFrame:
    """One row per record with rate and both limits present and the rate in [0, 100].

    Adds ``actual`` (the rate), ``predicted`` (the interval midpoint), ``actual_band``
    and ``predicted_band`` (band of the lower limit). Re-delivered copies are identical,
    so one row per record_id stands for them. Only ``SCORED_COLUMNS`` are kept.
    """
    valid = raw.where(present("data_value") & present("low_confidence_limit")
                      & present("high_confidence_limit")
                      & (F.col("data_value") >= 0) & (F.col("data_value") <= 100))
    one = valid.select(*SCORED_COLUMNS).distinct()
    return one.withColumns({
        "actual": F.col("data_value"),
        "predicted": (F.col("low_confidence_limit") + F.col("high_confidence_limit")) / 2,
        "actual_band": band_name("data_value"),
        "predicted_band": band_name("low_confidence_limit"),
    })


SCORED_SQL = """
SELECT DISTINCT ON (record_id) *, data_value AS actual,
       (low_confidence_limit + high_confidence_limit) / 2 AS predicted,
       CASE WHEN data_value < 30 THEN 'low' WHEN data_value < 35 THEN 'medium' ELSE 'high' END AS actual_band,
       CASE WHEN low_confidence_limit < 30 THEN 'low' WHEN low_confidence_limit < 35 THEN 'medium'
            ELSE 'high' END AS predicted_band
FROM survey_rates
WHERE data_value IS NOT NULL AND NOT isnan(data_value) AND low_confidence_limit IS NOT NULL
  AND NOT isnan(low_confidence_limit) AND high_confidence_limit IS NOT NULL
  AND NOT isnan(high_confidence_limit) AND data_value >= 0 AND data_value <= 100
"""


def midpoint_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R-squared of the interval midpoint as a prediction of the rate."""
    scored = scored_rows(survey_rates(spark, data_dir))
    return metrics.long_metrics(metrics.regression_metrics(scored, "actual", "predicted"),
                                ["rows", "rmse", "mae", "r2"])


MIDPOINT_REGRESSION_SCORES_SQL = f"""
WITH s AS ({SCORED_SQL}),
m AS (SELECT count(*) AS n, sqrt(avg((predicted - actual) ^ 2)) AS rmse, avg(abs(predicted - actual)) AS mae,
             1 - sum((predicted - actual) ^ 2) / nullif(sum((actual - (SELECT avg(actual) FROM s)) ^ 2), 0) AS r2
      FROM s)
SELECT 'rows' AS metric, CAST(n AS DOUBLE) AS value FROM m UNION ALL SELECT 'rmse', rmse FROM m
UNION ALL SELECT 'mae', mae FROM m UNION ALL SELECT 'r2', r2 FROM m
"""


def band_classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall, F1 of the lower-limit band."""
    scored = scored_rows(survey_rates(spark, data_dir))
    return metrics.classification_metrics(scored, "actual_band", "predicted_band")


_PER_CLASS_SQL = f"""
WITH s AS ({SCORED_SQL}),
labels AS (SELECT actual_band AS label FROM s UNION SELECT predicted_band FROM s),
k AS (SELECT label,
             (SELECT count(*) FROM s WHERE actual_band = label) AS support,
             (SELECT count(*) FROM s WHERE predicted_band = label) AS npred,
             (SELECT count(*) FROM s WHERE actual_band = label AND predicted_band = label) AS tp
      FROM labels),
p AS (SELECT *, coalesce(tp / nullif(npred, 0), 0) AS precision, coalesce(tp / nullif(support, 0), 0) AS recall
      FROM k),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM p)
"""

BAND_CLASSIFICATION_SCORES_SQL = _PER_CLASS_SQL + """
SELECT 'accuracy' AS metric, sum(tp) / sum(support) AS value FROM f
UNION ALL SELECT 'weighted_precision', sum(precision * support) / sum(support) FROM f
UNION ALL SELECT 'weighted_recall', sum(recall * support) / sum(support) FROM f
UNION ALL SELECT 'weighted_f1', sum(f1 * support) / sum(support) FROM f
"""


def band_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-band precision, recall, F1 and support with accuracy, macro and weighted rows."""
    scored = scored_rows(survey_rates(spark, data_dir))
    return metrics.classification_report(metrics.confusion_counts(scored, "actual_band", "predicted_band"))


BAND_CLASSIFICATION_REPORT_SQL = _PER_CLASS_SQL + """
SELECT label, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', sum(tp) / sum(support), sum(tp) / sum(support), sum(tp) / sum(support),
                 CAST(sum(support) AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f
"""


def band_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual band against lower-limit band, square over low, medium and high."""
    scored = scored_rows(survey_rates(spark, data_dir))
    return metrics.confusion_counts(scored, "actual_band", "predicted_band", BAND_NAMES)


BANDS_SQL = "(SELECT unnest(['low', 'medium', 'high']) AS band)"

BAND_CONFUSION_COUNTS_SQL = f"""
WITH s AS ({SCORED_SQL})
SELECT a.band AS actual, p.band AS predicted,
       (SELECT count(*) FROM s WHERE actual_band = a.band AND predicted_band = p.band) AS rows
FROM {BANDS_SQL} a, {BANDS_SQL} p
"""


def predicted_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows per lower-limit band, zero-filled over low, medium and high."""
    scored = scored_rows(survey_rates(spark, data_dir))
    counts = scored.groupBy(F.col("predicted_band").alias("band")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame([(b,) for b in BAND_NAMES], "band string")
    return grid.join(F.broadcast(counts), "band", "left").select(
        "band", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


PREDICTED_BAND_COUNTS_SQL = f"""
WITH s AS ({SCORED_SQL})
SELECT b.band, (SELECT count(*) FROM s WHERE predicted_band = b.band) AS rows FROM {BANDS_SQL} b
"""


def band_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the scored rates grouped by their band (squared distance)."""
    scored = scored_rows(survey_rates(spark, data_dir))
    return metrics.silhouette_1d(scored, "actual", "actual_band")


BAND_SILHOUETTE_SQL = f"""
WITH s AS ({SCORED_SQL}),
c AS (SELECT actual_band AS band, count(*) AS n, avg(actual) AS m1, avg(actual * actual) AS m2 FROM s GROUP BY 1),
d AS (SELECT s.record_id, s.actual_band, c.band, c.n,
             (s.actual * s.actual - 2 * s.actual * c.m1 + c.m2) AS msd
      FROM s, c),
ab AS (SELECT record_id,
              max(CASE WHEN band = actual_band THEN n END) AS own_n,
              max(CASE WHEN band = actual_band AND n > 1 THEN msd * n / (n - 1) END) AS a,
              min(CASE WHEN band <> actual_band THEN msd END) AS b
       FROM d GROUP BY record_id)
SELECT avg(CASE WHEN own_n <= 1 THEN 0 WHEN a < b THEN 1 - a / b WHEN a > b THEN b / a - 1 ELSE 0 END)
         AS silhouette,
       CAST((SELECT count(*) FROM c) AS INTEGER) AS clusters, count(*) AS rows
FROM ab
"""


def band_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per band of the app-cleaned rows: rows, mean rate, mean education and state codes."""
    cleaned = recipes.clean_app(survey_rates(spark, data_dir)).select("education", "state", "obesity_rate").checkpoint()
    coded = frequency_indexer(["education", "state"], ["edu_code", "state_code"]).fit(cleaned).transform(cleaned)
    return (coded.groupBy(band_code("obesity_rate").alias("cluster"))
                 .agg(F.count(F.lit(1)).alias("rows"), F.avg("obesity_rate").alias("mean_rate"),
                      F.avg("edu_code").alias("mean_education_code"),
                      F.avg("state_code").alias("mean_state_code")))


BAND_CLUSTER_PROFILE_SQL = f"""
WITH c AS ({sql_text.CLEAN_APP}),
ke AS (SELECT education AS v, row_number() OVER (ORDER BY count(*) DESC, education) - 1 AS code FROM c GROUP BY 1),
ks AS (SELECT state AS v, row_number() OVER (ORDER BY count(*) DESC, state) - 1 AS code FROM c GROUP BY 1)
SELECT CAST(CASE WHEN obesity_rate < 30 THEN 0 WHEN obesity_rate < 35 THEN 1 ELSE 2 END AS INTEGER) AS cluster,
       count(*) AS rows, avg(obesity_rate) AS mean_rate, avg(ke.code) AS mean_education_code,
       avg(ks.code) AS mean_state_code
FROM c JOIN ke ON c.education = ke.v JOIN ks ON c.state = ks.v
GROUP BY 1
"""


def education_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw education value: rows, mean rate and mean interval midpoint."""
    scored = scored_rows(survey_rates(spark, data_dir)).where(F.col("education").isNotNull())
    return scored.groupBy("education").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("actual").alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"))


EDUCATION_ACTUAL_VS_PREDICTED_SQL = f"""
SELECT education, count(*) AS rows, avg(actual) AS mean_actual, avg(predicted) AS mean_predicted
FROM ({SCORED_SQL}) WHERE education IS NOT NULL GROUP BY education
"""


def capped_scatter_points(spark: SparkSession, data_dir: str, cap: int = SCATTER_CAP) -> DataFrame:
    """Up to ``cap`` (year, rate) points per stratum kind, chosen by a seeded hash order.

    ``row_number() <= cap`` over a window per series is planned as a grouped limit:
    each task keeps only its first ``cap`` rows per series before the shuffle, so a
    large series moves at most ``cap`` rows per task.
    """
    scored = scored_rows(survey_rates(spark, data_dir))
    ranked = scored.select(F.col("stratification_category1").alias("series"), "record_id",
                           F.col("year_start").alias("x"), F.col("data_value").alias("y"),
                           seeded_md5("record_id", 42).alias("_h"))
    order = Window.partitionBy("series").orderBy("_h", "record_id")
    return (ranked.withColumn("_r", F.row_number().over(order))
                  .where(F.col("_r") <= cap)
                  .select("series", "record_id", "x", "y"))


CAPPED_SCATTER_POINTS_SQL = f"""
SELECT series, record_id, x, y FROM (
  SELECT stratification_category1 AS series, record_id, year_start AS x, data_value AS y,
         row_number() OVER (PARTITION BY stratification_category1
                            ORDER BY md5('42:' || CAST(record_id AS VARCHAR)), record_id) AS r
  FROM ({SCORED_SQL}))
WHERE r <= {SCATTER_CAP}
"""
