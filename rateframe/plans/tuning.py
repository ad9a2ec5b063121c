"""Model selection: the size of the band forest by cross-validation, and a backtest by year."""

from __future__ import annotations

from itertools import product

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateframe.functions.hashing import seeded_bucket
from rateframe.functions.labels import band_name
from rateframe.operators.models import WEIGHT
from rateframe.operators.pipelines import band_forest, forest_coding, forest_rows, named_forest
from rateframe.plans import recipes, sql_text
from rateframe.plans.models import KEY, PARALLEL_FITS, SEED, STRATA, app_model_rows
from rateframe.sources.tables import survey_rates
from rateframe.sources.workspace import output_folder

FOLDS = 3


def tune_band_forest(spark: SparkSession, data_dir: str, depths: tuple[int, ...] = (5, 10, 20), trees: tuple[int, ...] = (50, 200),
                     output: str | None = None) -> DataFrame:
    """Cross-validated accuracy of the band forest for each depth and number of trees.

    The training rows fall into three folds by a seeded hash of their key, the same for every
    setting. The best setting (ties to the smaller depth, then fewer trees) is fitted on all
    training rows, saved with its encoders under ``<output>/model`` and scored on the test
    rows, which play no part in the choice."""
    folder = output_folder(spark, "tune_band_forest", output)
    rows = app_model_rows(spark, data_dir, 20).withColumn("band", band_name("obesity_rate"))
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    coding = forest_coding(train, STRATA, "band")
    coded = forest_rows(coding, train.withColumn("fold", seeded_bucket(KEY, SEED + 1, FOLDS)), "fold")
    settings = [{"depth": depth, "trees": count} for depth, count in product(sorted(depths), sorted(trees))]
    forest = band_forest(coding, trees[0], depths[0], SEED)
    grid = ParamGridBuilder().addGrid(forest.maxDepth, sorted(depths)).addGrid(forest.numTrees, sorted(trees)).build()
    accuracy = MulticlassClassificationEvaluator(labelCol="_class", metricName="accuracy", weightCol=WEIGHT)
    found = CrossValidator(estimator=forest, estimatorParamMaps=grid, evaluator=accuracy, numFolds=FOLDS, foldCol="fold",
                           parallelism=PARALLEL_FITS, seed=SEED).fit(coded)
    means = {(params[forest.maxDepth], params[forest.numTrees]): mean for params, mean in zip(grid, found.avgMetrics, strict=True)}
    best = max(settings, key=lambda own: means[own["depth"], own["trees"]])  # the first of equals
    if (found.bestModel.getOrDefault("maxDepth"), found.bestModel.getNumTrees) == (best["depth"], best["trees"]):
        model = found.bestModel
    else:
        model = band_forest(coding, best["trees"], best["depth"], SEED).fit(coded)
    chosen = named_forest(coding, model, "predicted_band")
    chosen.write().overwrite().save(f"{folder}/model")
    alike = test.groupBy(*STRATA, "band").agg(F.count(F.lit(1)).alias("n"))  # equal strata, equal prediction
    right = F.when(F.col("predicted_band") == F.col("band"), F.col("n")).otherwise(0)
    hits = chosen.transform(alike).agg(F.sum(right) / F.sum("n")).first()[0]
    return spark.createDataFrame(
        [(own["depth"], own["trees"], float(means[own["depth"], own["trees"]]), own == best, hits if own == best else None) for own in settings],
        "depth int, trees int, mean_accuracy double, chosen boolean, test_accuracy double")


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the mean rate per education level on each year, learned from earlier years only.

    A level that no earlier year has gets the mean of all earlier rows. The rows are reduced
    once to counts per year, level and rate; running totals over the years then give every
    year its own training means, so no year is fitted apart."""
    rows = recipes.clean_app(survey_rates(spark, data_dir))
    cells = rows.groupBy("year", "education", "obesity_rate").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sums = [F.sum("n").alias("n"), F.sum(F.col("n") * F.col("obesity_rate")).alias("total")]
    levels, years = cells.groupBy("year", "education").agg(*sums), cells.groupBy("year").agg(*sums)

    def earlier(column: str, *keys: str):
        return F.sum(column).over(Window.partitionBy(*keys).orderBy("year").rangeBetween(Window.unboundedPreceding, -1))

    own = levels.select("year", "education", (earlier("total", "education") / earlier("n", "education")).alias("level_mean"))
    every = years.select("year", earlier("n").alias("train_rows"), (earlier("total") / earlier("n")).alias("mean"))
    error = F.coalesce("level_mean", "mean") - F.col("obesity_rate")
    scored = (cells.join(own, (cells.year == own.year) & cells.education.eqNullSafe(own.education)).drop(own.year, own.education)
              .join(every.where("train_rows > 0"), "year").withColumn("error", error))
    tested = F.sum("n")
    return scored.groupBy("year", "train_rows").agg(
        tested.alias("test_rows"), F.sqrt(F.sum(F.col("n") * F.col("error") ** 2) / tested).alias("rmse"),
        (F.sum(F.col("n") * F.abs("error")) / tested).alias("mae"), (F.sum(F.col("n") * F.col("error")) / tested).alias("bias"))


YEARLY_BACKTEST_SQL = f"""
WITH c AS ({sql_text.CLEAN_APP}),
e AS (
  SELECT t.year, t.obesity_rate,
         coalesce((SELECT avg(p.obesity_rate) FROM c p WHERE p.year < t.year AND p.education = t.education),
                  (SELECT avg(p.obesity_rate) FROM c p WHERE p.year < t.year)) - t.obesity_rate AS error
  FROM c t WHERE t.year > (SELECT min(year) FROM c))
SELECT year, (SELECT count(*) FROM c WHERE c.year < e.year) AS train_rows, count(*) AS test_rows,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, avg(error) AS bias
FROM e GROUP BY year
"""
