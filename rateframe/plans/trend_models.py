"""Models of reduced survey cells: states grouped by their trends, and what inactivity adds
to education as a predictor of obesity.

Both reduce the release to means per place and year first, so the fits read a few thousand
rows whatever the size of the release.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateframe.functions.hashing import seeded_bucket
from rateframe.operators.encoders import zscore
from rateframe.operators.metrics import regression_metrics
from rateframe.operators.models import WEIGHT, aggregate_for_fit, assemble, fit_kmeans
from rateframe.plans import recipes
from rateframe.plans.comparisons import usable_rates
from rateframe.plans.models import PARALLEL_FITS, SEED
from rateframe.sources.tables import survey_rates
from rateframe.sources.workspace import output_folder

OBESITY_QUESTION, INACTIVITY_QUESTION = "QOB01", "QPA01"


def cluster_trends(trends: DataFrame, k: int = 3, starts: int = 10) -> DataFrame:
    """``trends`` (``state``, ``mean_rate``, ``slope``) with a ``cluster`` from 0, by ascending mean rate.

    Both features are standardised, and of ten seeded starts the one with the lowest cost
    counts. Fewer than ``k`` distinct trends give fewer clusters."""
    features = ["mean_z", "slope_z"]
    scaled = zscore(zscore(trends, "mean_rate", "mean_z"), "slope", "slope_z").checkpoint()
    points = aggregate_for_fit(scaled, features)
    distinct = points.count()
    if distinct < 2:
        return scaled.select("state", "mean_rate", "slope", F.lit(0).alias("cluster"))

    def start(seed: int):
        model = fit_kmeans(points, features, min(k, distinct), seed, max_iter=300, tol=1e-9, weight=WEIGHT)
        return model.summary.trainingCost, seed, model

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        best = min(pool.map(start, range(SEED, SEED + starts)), key=lambda run: run[:2])[2]
    placed = best.transform(assemble(scaled, features)).select("state", "mean_rate", "slope", "prediction").checkpoint()
    ranks = placed.groupBy("prediction").agg(F.avg("mean_rate").alias("mean")).withColumn(
        "cluster", F.row_number().over(Window.orderBy("mean", "prediction")) - 1)  # one row a cluster
    return placed.join(F.broadcast(ranks), "prediction").select("state", "mean_rate", "slope", "cluster")


def state_trend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """States in three groups by the level and the slope of their yearly mean rates.

    Every year of a state weighs the same. States with a single year have no slope and are
    left out."""
    rows = recipes.clean_education(survey_rates(spark, data_dir)).where("state IS NOT NULL AND year IS NOT NULL")
    yearly = rows.groupBy("state", "year").agg(F.avg("obesity_rate").alias("mean"))
    trends = yearly.groupBy("state").agg(F.avg("mean").alias("mean_rate"), F.regr_slope("mean", "year").alias("slope"), F.count("year").alias("years"))
    return cluster_trends(trends.where("years > 1").select("state", "mean_rate", "slope").checkpoint())


def activity_cells(raw: DataFrame) -> DataFrame:
    """Mean obesity (``rate``) and inactivity per year, place and education level that have both,
    with a seeded ``split``."""
    cell = ["year_start", "location_id", "stratification_id1"]
    asked = raw.where((F.col("stratification_category1") == "Education") & F.col("question_id").isin(OBESITY_QUESTION, INACTIVITY_QUESTION))

    def mean(question: str):
        return F.avg(F.when(F.col("question_id") == question, F.col("data_value")))

    cells = usable_rates(asked, "location_id", "stratification_id1", "question_id").groupBy(*cell).agg(
        mean(OBESITY_QUESTION).alias("rate"), mean(INACTIVITY_QUESTION).alias("inactivity"))
    named = seeded_bucket(F.concat_ws(":", *cell), SEED)
    return cells.where("rate IS NOT NULL AND inactivity IS NOT NULL").withColumn("split", F.when(named >= 80, "test").otherwise("train"))


def activity_education_model(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Coefficients and test errors of a linear model of obesity on education and inactivity.

    The first education level is the base of the others. ``rmse_education_only`` is the error
    without inactivity. The model is saved under ``<output>/model``. Without training cells
    nothing is fitted and all values but the counts are NULL."""
    folder = output_folder(spark, "activity_education_model", output)
    cells = activity_cells(survey_rates(spark, data_dir)).checkpoint()
    train = cells.where("split = 'train'")
    levels = train.groupBy("stratification_id1").agg(F.avg("rate").alias("level_mean"), F.count(F.lit(1)).alias("n")).checkpoint()
    names = sorted(row.stratification_id1 for row in levels.collect())  # one row an education level
    counts = {"train_cells": float(train.count())}
    if not names:
        values = {"intercept": None, "inactivity": None, **counts, "test_cells": 0.0,
                  **dict.fromkeys(("rmse", "mae", "r2", "rmse_education_only"))}
        return spark.createDataFrame(list(values.items()), "term string, value double")

    stages, inputs = [], ["inactivity"]
    if len(names) > 1:  # the encoder drops the last level, which is the first in order
        stages = [StringIndexer(inputCol="stratification_id1", outputCol="_level", stringOrderType="alphabetDesc", handleInvalid="skip"),
                  OneHotEncoder(inputCol="_level", outputCol="_levels", dropLast=True)]
        inputs.append("_levels")
    fit = LinearRegression(featuresCol="_features", labelCol="rate", predictionCol="predicted", solver="normal", standardization=False)
    model = Pipeline(stages=[*stages, VectorAssembler(inputCols=inputs, outputCol="_features"), fit]).fit(train)
    model.write().overwrite().save(f"{folder}/model")

    test = model.transform(cells.where("split = 'test'").join(F.broadcast(levels), "stratification_id1")).checkpoint()
    both, education = (regression_metrics(test, "rate", column).first() for column in ("predicted", "level_mean"))
    fitted = model.stages[-1]
    inactivity, *others = (float(value) for value in fitted.coefficients)
    values = {"intercept": float(fitted.intercept), "inactivity": inactivity, **dict(zip(names[1:], reversed(others), strict=True)), **counts,
              "test_cells": both["rows"], "rmse": both["rmse"], "mae": both["mae"], "r2": both["r2"], "rmse_education_only": education["rmse"]}
    return spark.createDataFrame(list(values.items()), "term string, value double")


# The slope of inactivity is that within education levels; each level's mean then gives its own term.
ACTIVITY_EDUCATION_MODEL_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) * FROM survey_rates
           WHERE data_value BETWEEN 0 AND 100 AND NOT isnan(data_value) AND year_start BETWEEN 2010 AND 2023
             AND stratification_category1 = 'Education'),
c AS (SELECT year_start, location_id, stratification_id1 AS level, avg(data_value) FILTER (question_id = 'QOB01') AS y,
             avg(data_value) FILTER (question_id = 'QPA01') AS x
      FROM r GROUP BY ALL HAVING y IS NOT NULL AND x IS NOT NULL),
s AS (SELECT *, CAST(('0x' || substr(md5('42:' || year_start || ':' || location_id || ':' || level), 1, 8)) AS UBIGINT) % 100 >= 80 AS test
      FROM c),
m AS (SELECT level, avg(y) AS y_mean, avg(x) AS x_mean FROM s WHERE NOT test GROUP BY level),
b AS (SELECT sum((x - x_mean) * (y - y_mean)) / sum((x - x_mean) ** 2) AS slope FROM s JOIN m USING (level) WHERE NOT test),
l AS (SELECT level, y_mean - slope * x_mean AS base, row_number() OVER (ORDER BY level) AS place FROM m, b),
t AS (SELECT y, base + slope * x AS predicted, y_mean FROM s JOIN l USING (level) JOIN m USING (level), b WHERE test)
SELECT 'intercept' AS term, base AS value FROM l WHERE place = 1
UNION ALL SELECT 'inactivity', slope FROM b
UNION ALL SELECT level, base - (SELECT base FROM l WHERE place = 1) FROM l WHERE place > 1
UNION ALL SELECT 'train_cells', CAST(count(*) AS DOUBLE) FROM s WHERE NOT test
UNION ALL SELECT 'test_cells', CAST(count(*) AS DOUBLE) FROM t
UNION ALL SELECT 'rmse', sqrt(avg((predicted - y) ** 2)) FROM t
UNION ALL SELECT 'mae', avg(abs(predicted - y)) FROM t
UNION ALL SELECT 'r2', 1 - avg((predicted - y) ** 2) / nullif(var_pop(y), 0) FROM t
UNION ALL SELECT 'rmse_education_only', sqrt(avg((y_mean - y) ** 2)) FROM t
"""
