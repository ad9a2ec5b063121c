"""Model jobs: the education models on the education-focused cleaning and the app models
on the app cleaning, each returning a long metric table (or per-cluster rows).

Prepared rows (cleaned, keyed, coded) are written once to the shared folder and read
back, so the many small actions of a model run (statistics, fits, scoring) never
recompute the cleaning. Splits hash a stable row key, so they do not depend on the
partitioning. Side outputs named in each job's description are written under the
job's output folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateframe.functions.labels import BAND_NAMES, band_name, threshold_label
from rateframe.functions.numeric import present
from rateframe.operators import encoders, metrics
from rateframe.operators.joins import attach
from rateframe.operators.models import (WEIGHT, aggregate_for_fit, assemble, cluster_centres, fit_kmeans,
                                        fit_linear, fit_logistic, nearest_centre)
from rateframe.operators.neighbours import knn_by_value, lsh_bucket_vote
from rateframe.operators.pipelines import fit_band_forest, fit_code_logistic, fit_indicator_svm, fit_level_means
from rateframe.operators.quantiles import scalar_row
from rateframe.operators.splits import exact_holdout, keyed_split
from rateframe.operators.svm import fit_one_vs_one, one_vs_one_prediction
from rateframe.plans import recipes
from rateframe.plans.cleaning import clean_release_fenced
from rateframe.plans.evaluation import scored_rows
from rateframe.sources.tables import survey_rates
from rateframe.sources.workspace import materialize, output_folder, run_folder

KEY = recipes.ROW_KEY
SEED = 42
# Independent model fits (restarts, class pairs) submitted to Spark at the same time.
PARALLEL_FITS = 4


# ---------------------------------------------------------------- shared preparation

def education_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education-focused cleaned rows with ``row_key``, ``education_code`` (alphabetical,
    over all rows), ``x`` (the code as double) and ``split`` (exactly ceil(N/5) test rows)."""
    rows = recipes.clean_education(survey_rates(spark, data_dir), with_key=True)
    codes = encoders.alphabetical_codes(rows, "education_level").select(
        "education_level", F.col("code").alias("education_code"))
    rows = attach(rows, codes, ["education_level"], how="left")
    rows = rows.withColumn("x", F.col("education_code").cast("double"))
    rows = materialize(rows, run_folder(spark, "education_model_rows"))
    return exact_holdout(rows, KEY, 0.2, SEED)


def app_model_rows(spark: SparkSession, data_dir: str, test_percent: int = 20) -> DataFrame:
    """App-cleaned rows with ``row_key`` and a seeded random ``split``, written once."""
    rows = recipes.clean_app(survey_rates(spark, data_dir), with_key=True)
    rows = materialize(rows, run_folder(spark, "app_model_rows"))
    return keyed_split(rows, KEY, test_percent, SEED)


def _metric_rows(spark: SparkSession, values: dict) -> DataFrame:
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in values.items()],
                                 "metric string, value double")


def _with_model(df: DataFrame, model: str) -> DataFrame:
    return df.select(F.lit(model).alias("model"), "metric", "value")


def _class_summary(scored: DataFrame, actual: str, pred: str) -> tuple[DataFrame, dict]:
    confusion = metrics.confusion_counts(scored, actual, pred)
    confusion = materialize(confusion, run_folder(scored.sparkSession, "confusion"))
    summary = scalar_row(metrics.classification_summary(confusion))
    return confusion, summary


# ---------------------------------------------------------------- education models

def ordinal_linear_fit(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Least squares of the rate on the alphabetical education code; holdout errors.

    Writes the held-out row keys under ``<output>/holdout``.
    """
    folder = output_folder(spark, "ordinal_linear_fit", output)
    rows = education_model_rows(spark, data_dir)
    rows.select(KEY, "split").write.mode("overwrite").parquet(f"{folder}/holdout")
    model = fit_linear(rows.where(F.col("split") == "train"), ["x"], "obesity_rate")
    slope, intercept = float(model.coefficients[0]), float(model.intercept)
    test = rows.where(F.col("split") == "test").withColumn(
        "pred", F.lit(intercept) + F.lit(slope) * F.col("x"))
    err = scalar_row(metrics.regression_metrics(test, "obesity_rate", "pred"))
    return _metric_rows(spark, {"slope": slope, "intercept": intercept, "rmse": err["rmse"],
                                "mae": err["mae"], "r2": err["r2"], "test_rows": err["rows"]})


def median_risk_logistic(spark: SparkSession, data_dir: str, C: float = 1.0,
                         output: str | None = None) -> DataFrame:
    """Logistic model of above-median rate from the education code (L2, C = 1).

    Writes under ``output``: ``report`` (per-class precision, recall, F1, support),
    ``confusion`` and ``predicted_counts`` (test rows per predicted class, named low
    risk and high risk).
    """
    folder = output_folder(spark, "median_risk_logistic", output)
    rows = encoders.median_label(education_model_rows(spark, data_dir), "obesity_rate", "label")
    train = rows.where(F.col("split") == "train")
    n_train = train.count()
    model = fit_logistic(train.select("x", "label"), ["x"], "label", reg=1.0 / (C * n_train),
                         max_iter=500, tol=1e-10, standardization=False)
    slope, intercept = float(model.coefficients[0]), float(model.intercept)
    test = rows.where(F.col("split") == "test").withColumn(
        "pred", ((F.lit(intercept) + F.lit(slope) * F.col("x")) > 0).cast("int"))
    confusion, summary = _class_summary(test, "label", "pred")
    metrics.classification_report(confusion).write.mode("overwrite").parquet(f"{folder}/report")
    confusion.write.mode("overwrite").parquet(f"{folder}/confusion")
    risk = F.when(F.col("pred") == 1, "high risk").otherwise("low risk")
    names = spark.createDataFrame([("low risk",), ("high risk",)], "risk string")
    counts = test.groupBy(risk.alias("risk")).agg(F.count(F.lit(1)).alias("rows"))
    (names.join(F.broadcast(counts), "risk", "left").fillna(0, ["rows"])
          .write.mode("overwrite").parquet(f"{folder}/predicted_counts"))
    return _metric_rows(spark, {**summary, "slope": slope, "intercept": intercept})


def rate_kmeans_restarts(spark: SparkSession, data_dir: str, k: int = 3, starts: int = 10,
                         output: str | None = None) -> DataFrame:
    """Three clusters of the z-scored rate, the cheapest of ten seeded starts.

    Each start fits the distinct z values weighted by their counts (the same cost as
    fitting every row). Clusters are numbered by ascending centre; every row's
    cluster is written under ``<output>/assignments``.
    """
    folder = output_folder(spark, "rate_kmeans_restarts", output)
    rows = recipes.clean_education(survey_rates(spark, data_dir))
    rows = materialize(encoders.zscore(rows, "obesity_rate", "z"), run_folder(spark, "kmeans_rows"))
    points = aggregate_for_fit(rows, ["z"])

    def start(seed: int):
        model = fit_kmeans(points, ["z"], k, seed, weight=WEIGHT)
        return model.summary.trainingCost, seed, model

    # The starts are independent small jobs; Spark runs them concurrently.
    with ThreadPoolExecutor(max_workers=min(starts, PARALLEL_FITS)) as pool:
        runs = list(pool.map(start, [SEED + s for s in range(starts)]))
    best = min(runs, key=lambda r: (r[0], r[1]))
    best = (best[0], best[2])
    centres = [c[0] for _, c in cluster_centres(best[1], ["z"])]
    assigned = rows.withColumn("cluster", nearest_centre(["z"], [[c] for c in centres]))
    assigned.write.mode("overwrite").parquet(f"{folder}/assignments")
    centre_of = F.element_at(F.array(*[F.lit(c) for c in centres]), F.col("cluster") + 1)
    return (spark.read.parquet(f"{folder}/assignments")
                 .groupBy("cluster")
                 .agg(F.first(centre_of).alias("centre_z"), F.count(F.lit(1)).alias("rows"),
                      F.min("obesity_rate").alias("min_rate"), F.max("obesity_rate").alias("max_rate"))
                 .select(F.col("cluster").cast("int"), "centre_z", "rows", "min_rate", "max_rate"))


def _banded_education_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = education_model_rows(spark, data_dir)
    return encoders.equal_width_codes(rows, "obesity_rate", 3, "band_code")


def knn_education_band(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five-nearest-neighbour vote for the equal-width band of each held-out row.

    Neighbours are training rows ranked by distance in education code, then by row
    key; ties in the vote go to the smallest band.
    """
    rows = _banded_education_rows(spark, data_dir)
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    scored = knn_by_value(train, test, "education_code", "band_code", KEY, [k])
    return scored.select(KEY, "education_level", "education_code", "obesity_rate", "band_code",
                         F.col("prediction").alias("predicted_band"))


def knn_k_sweep(spark: SparkSession, data_dir: str, max_k: int = 9) -> DataFrame:
    """Train and test accuracy of the neighbour vote for k = 1..9 from one search.

    A training row may be its own neighbour.
    """
    rows = _banded_education_rows(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    scored = knn_by_value(train, rows, "education_code", "band_code", KEY, list(range(1, max_k + 1)))
    hit = (F.col("prediction") == F.col("band_code")).cast("double")
    acc = scored.groupBy("k").agg(
        F.avg(F.when(F.col("split") == "train", hit)).alias("train_accuracy"),
        F.avg(F.when(F.col("split") == "test", hit)).alias("test_accuracy"))
    return acc.select(F.col("k").cast("int"), "train_accuracy", "test_accuracy")


def svm_one_vs_one(spark: SparkSession, data_dir: str, C: float = 1.0, output: str | None = None) -> DataFrame:
    """Linear SVM over the three equal-width bands from the education code, one-vs-one.

    Writes the test confusion counts (square over the three bands) under
    ``<output>/confusion``.
    """
    folder = output_folder(spark, "svm_one_vs_one", output)
    rows = _banded_education_rows(spark, data_dir)
    classes = [0, 1, 2]
    models = fit_one_vs_one(rows.where(F.col("split") == "train"), "x", "band_code", classes, C)
    test = rows.where(F.col("split") == "test").withColumn(
        "pred", one_vs_one_prediction(models, "x", classes))
    metrics.confusion_counts(test, "band_code", "pred", classes).write.mode("overwrite").parquet(
        f"{folder}/confusion")
    _, summary = _class_summary(test, "band_code", "pred")
    return _metric_rows(spark, summary)


def forest_rate_regression(spark: SparkSession, data_dir: str, trees: int = 100, output: str | None = None) -> DataFrame:
    """Random forest of fully grown regression trees on the education code; holdout errors.

    Writes the fitted model under ``<output>/model``."""
    folder = output_folder(spark, "forest_rate_regression", output)
    rows = education_model_rows(spark, data_dir)
    train = assemble(rows.where(F.col("split") == "train"), ["x"])
    levels = rows.select("x").distinct().count()  # a bin for each code, so no levels merge
    forest = RandomForestRegressor(featuresCol="features", labelCol="obesity_rate", numTrees=trees,
                                   maxDepth=30, featureSubsetStrategy="all", seed=SEED,
                                   minInstancesPerNode=1, maxBins=max(32, levels + 1)).fit(train)
    forest.write().overwrite().save(f"{folder}/model")
    test = forest.transform(assemble(rows.where(F.col("split") == "test"), ["x"]))
    err = scalar_row(metrics.regression_metrics(test, "obesity_rate", "prediction"))
    importance = float(forest.featureImportances.toArray()[0])
    return _metric_rows(spark, {"rmse": err["rmse"], "mae": err["mae"], "r2": err["r2"],
                                "importance_education_code": importance})


# ---------------------------------------------------------------- the app's models

APP_FEATURES = ["education", "state", "income", "race_ethnicity"]
STRATA = ["education", "income", "race_ethnicity"]
# Probability of a rate above 35 from which a row counts as high.
HIGH_RATE_THRESHOLD = 0.4


@dataclass
class ModelReport:
    """Result of one model run: the metric table, the side tables and the fitted model."""

    metrics: DataFrame
    confusion: DataFrame | None = None
    extra: DataFrame | None = None
    model: PipelineModel | None = None


def fit_high_rate(rows: DataFrame, train: DataFrame) -> PipelineModel:
    """Weighted logistic regression of rate > 35 from the four frequency codes.

    Class weights N / (2 * class rows) use all rows; codes and min-max scaling are
    fitted on training rows; no penalty; at most 100 iterations; threshold 0.4.
    """
    label = threshold_label("obesity_rate", 35.0, inclusive=False)
    sizes = {r[0]: r[1] for r in rows.groupBy(label.alias("label")).count().collect()}
    weight = F.lit(None).cast("double")
    for lbl, size in sizes.items():
        weight = F.when(F.col("label") == lbl, F.lit(sum(sizes.values()) / (len(sizes) * size))).otherwise(weight)
    return fit_code_logistic(train.withColumn("label", label).withColumn("weight", weight), APP_FEATURES, "label", "weight",
                             HIGH_RATE_THRESHOLD)


def fit_mean_rate(train: DataFrame) -> PipelineModel:
    """Least squares of the rate on one-hot education; see ``fit_level_means``."""
    return fit_level_means(train, "education", "obesity_rate", "predicted_rate")


def fit_bands(train: DataFrame, trees: int = 200, depth: int = 20) -> PipelineModel:
    """Random forest of low/medium/high band from education, income and race codes."""
    return fit_band_forest(train.withColumn("band", band_name("obesity_rate")), STRATA, "band", "predicted_band", trees, depth, SEED)


def fit_raised_rate(train: DataFrame, max_iter: int = 10) -> PipelineModel:
    """Linear SVM of rate >= 30 from one-hot education, income and race; no penalty."""
    labelled = train.withColumn("label", threshold_label("obesity_rate", 30.0, inclusive=True))
    return fit_indicator_svm(labelled, STRATA, "label", max_iter)


def _parts(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def run_logistic(rows: DataFrame) -> ModelReport:
    """The model of ``fit_high_rate`` with its test metrics."""
    train, test = _parts(rows)
    model = fit_high_rate(rows, train)
    scored = model.transform(test.withColumn("label", threshold_label("obesity_rate", 35.0, inclusive=False)))
    confusion, summary = _class_summary(scored.withColumn("prediction", F.col("prediction").cast("int")), "label", "prediction")
    counts = scalar_row(rows.agg(F.count_if(F.col("split") == "train").alias("train"),
                                 F.count_if(F.col("split") == "test").alias("test")))
    values = {**summary, "train_rows": counts["train"], "test_rows": counts["test"]}
    return ModelReport(_metric_rows(rows.sparkSession, values), confusion, model=model)


def run_kmeans(rows: DataFrame, k: int = 3, seed: int = 1, assignments: str | None = None) -> ModelReport:
    """k-means on scaled rate, education code and state code of all rows.

    Codes by frequency over all rows; each feature min-max scaled over all rows (a
    constant feature becomes 0.5). Fitted on the distinct scaled vectors weighted by
    their counts; clusters numbered by ascending centre in scaled rate. Every row with
    its cluster is written to ``assignments`` (default: a new shared-folder path);
    ``extra`` holds the per-cluster means and the silhouette.
    """
    codes = ["_edu_code", "_state_code"]
    coded = encoders.frequency_indexer(["education", "state"], codes, "keep").fit(rows).transform(rows)
    feats = ["obesity_rate", *codes]
    mm = scalar_row(coded.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(feats)],
                              *[F.max(c).alias(f"hi{i}") for i, c in enumerate(feats)]))
    scaled_cols = [f"_s{i}" for i in range(len(feats))]
    scaled = coded.withColumns({
        s: (F.lit(0.5) if mm[f"lo{i}"] == mm[f"hi{i}"]
            else (F.col(c) - F.lit(mm[f"lo{i}"])) / F.lit(mm[f"hi{i}"] - mm[f"lo{i}"]))
        for i, (s, c) in enumerate(zip(scaled_cols, feats))})
    model = fit_kmeans(scaled.select(*scaled_cols), scaled_cols, k, seed, max_iter=100)
    centres = [c for _, c in cluster_centres(model, scaled_cols)]
    assigned = scaled.withColumn("cluster", nearest_centre(scaled_cols, centres))
    assigned = materialize(assigned, assignments or run_folder(rows.sparkSession, "kmeans_assignments"))
    vec = assemble(assigned, scaled_cols, "_vec")
    silhouette = ClusteringEvaluator(featuresCol="_vec", predictionCol="cluster",
                                     distanceMeasure="squaredEuclidean").evaluate(vec)
    per = (assigned.groupBy("cluster")
                   .agg(F.count(F.lit(1)).alias("rows"), F.avg("obesity_rate").alias("mean_rate"),
                        F.avg("_edu_code").alias("mean_education_code"),
                        F.avg("_state_code").alias("mean_state_code"))
                   .select(F.col("cluster").cast("int"), "rows", "mean_rate", "mean_education_code",
                           "mean_state_code", F.lit(float(silhouette)).alias("silhouette")))
    sil = rows.sparkSession.createDataFrame([("silhouette", float(silhouette))], "metric string, value double")
    return ModelReport(sil, None, per)


def run_linear(rows: DataFrame) -> ModelReport:
    """Least squares of the rate on one-hot education (frequency codes on training rows).

    The full-rank cell-means form has no intercept, so each coefficient, and each
    prediction for a seen level, is that level's training mean. ``extra`` holds mean
    actual against mean prediction per education value among the test rows.
    """
    spark = rows.sparkSession
    train, test = _parts(rows)
    model = fit_mean_rate(train)
    scored = model.transform(test)
    err = scalar_row(metrics.regression_metrics(scored, "obesity_rate", "predicted_rate"))
    per = (scored.groupBy("education")
                 .agg(F.count(F.lit(1)).alias("test_rows"), F.avg("obesity_rate").alias("mean_actual"),
                      F.avg("predicted_rate").alias("mean_predicted"))
                 .orderBy("education"))
    values = {"rmse": err["rmse"], "mae": err["mae"], "r2": err["r2"], "test_rows": err["rows"]}
    levels = spark.createDataFrame([(level,) for level in model.stages[0].labels], "education string")
    terms = model.transform(levels).select(F.col("education").alias("term"), F.col("predicted_rate").alias("coefficient"))
    intercept = spark.createDataFrame([("(intercept)", 0.0)], terms.schema)
    return ModelReport(_metric_rows(spark, values), terms.unionByName(intercept), per, model)


def run_forest(rows: DataFrame, trees: int = 200, depth: int = 20) -> ModelReport:
    """The forest of ``fit_bands`` with its test metrics and importances."""
    train, test = _parts(rows)
    model = fit_bands(train, trees, depth)
    scored = model.transform(test.withColumn("band", band_name("obesity_rate")))
    confusion, summary = _class_summary(scored, "band", "predicted_band")
    imp = model.stages[2].featureImportances.toArray()
    values = {**summary, **{f"importance_{c}": float(imp[i]) for i, c in enumerate(STRATA)}}
    return ModelReport(_metric_rows(rows.sparkSession, values), confusion, model=model)


def run_svm(rows: DataFrame, max_iter: int = 10) -> ModelReport:
    """The SVM of ``fit_raised_rate`` with its test metrics."""
    train, test = _parts(rows)
    model = fit_raised_rate(train, max_iter)
    scored = model.transform(test.withColumn("label", threshold_label("obesity_rate", 30.0, inclusive=True)))
    confusion, summary = _class_summary(scored.withColumn("prediction", F.col("prediction").cast("int")), "label", "prediction")
    return ModelReport(_metric_rows(rows.sparkSession, summary), confusion, model=model)


def app_logistic_risk(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The app's weighted logistic model of rate > 35; test metrics and row counts.

    Writes the test confusion counts under ``<output>/confusion`` and the fitted model,
    encoders included, under ``<output>/model``.
    """
    folder = output_folder(spark, "app_logistic_risk", output)
    report = run_logistic(app_model_rows(spark, data_dir, 20))
    report.confusion.write.mode("overwrite").parquet(f"{folder}/confusion")
    report.model.write().overwrite().save(f"{folder}/model")
    return report.metrics


def app_kmeans_segments(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The app's three clusters on scaled rate, education code and state code.

    Every cleaned row with its cluster number is written under ``<output>/assignments``.
    """
    folder = output_folder(spark, "app_kmeans_segments", output)
    rows = materialize(recipes.clean_app(survey_rates(spark, data_dir)), run_folder(spark, "app_rows"))
    return run_kmeans(rows, assignments=f"{folder}/assignments").extra


def app_linear_rate(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The app's least squares on one-hot education (70/30 split): per-level test means.

    Writes ``metrics`` (RMSE, MAE, R-squared), ``coefficients`` and the fitted ``model``
    under ``output``.
    """
    folder = output_folder(spark, "app_linear_rate", output)
    report = run_linear(app_model_rows(spark, data_dir, 30))
    report.metrics.write.mode("overwrite").parquet(f"{folder}/metrics")
    report.confusion.write.mode("overwrite").parquet(f"{folder}/coefficients")
    report.model.write().overwrite().save(f"{folder}/model")
    return report.extra


def app_forest_bands(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The app's 200-tree forest of the obesity band; test metrics and importances.

    Writes ``confusion`` and the fitted ``model`` under ``output``."""
    folder = output_folder(spark, "app_forest_bands", output)
    report = run_forest(app_model_rows(spark, data_dir, 20))
    report.confusion.write.mode("overwrite").parquet(f"{folder}/confusion")
    report.model.write().overwrite().save(f"{folder}/model")
    return report.metrics


def app_svm_risk(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The app's linear SVM of rate >= 30; test metrics.

    Writes ``confusion`` and the fitted ``model`` under ``output``."""
    folder = output_folder(spark, "app_svm_risk", output)
    report = run_svm(app_model_rows(spark, data_dir, 20))
    report.confusion.write.mode("overwrite").parquet(f"{folder}/confusion")
    report.model.write().overwrite().save(f"{folder}/model")
    return report.metrics


BOARD_METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "silhouette",
                 "rmse", "mae", "r2")


def _scoreboard(rows: DataFrame, with_kmeans: bool) -> DataFrame:
    """One long table of the models' headline metrics on ``rows`` and its split."""
    parts = []
    logistic = run_logistic(rows).metrics
    parts.append(_with_model(logistic, "logistic"))
    if with_kmeans:
        parts.append(_with_model(run_kmeans(rows).metrics, "kmeans"))
    linear = run_linear(rows).metrics
    parts.append(_with_model(linear, "linear"))
    parts.append(_with_model(run_forest(rows).metrics, "forest"))
    parts.append(_with_model(run_svm(rows).metrics, "svm"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("metric").isin(*BOARD_METRICS))


def app_model_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four supervised app models on one shared 80/20 split, one metric table."""
    rows = app_model_rows(spark, data_dir, 20)
    board = _scoreboard(rows, with_kmeans=False)
    test_rows = scalar_row(rows.agg(F.count_if(F.col("split") == "test").alias("n")))["n"]
    models = spark.createDataFrame([(m,) for m in ("logistic", "linear", "forest", "svm")], "model string")
    counts = models.select("model", F.lit("test_rows").alias("metric"), F.lit(float(test_rows)).alias("value"))
    return board.unionByName(counts)


def fenced_model_suite(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The five app models (logistic, k-means, linear, forest, SVM) run on the saved
    per-state-fenced table, with one 80/20 split for all of them."""
    folder = output_folder(spark, "fenced_model_suite", output)
    clean_release_fenced(spark, data_dir, folder)
    saved = spark.read.parquet(f"{folder}/cleaned")
    rows = keyed_split(saved, KEY, 20, SEED)
    return _scoreboard(rows, with_kmeans=True)


# ---------------------------------------------------------------- approximate neighbours

NEIGHBOUR_FEATURES = ["low_confidence_limit", "high_confidence_limit", "sample_size", "year_start"]


def approximate_rate_neighbours(spark: SparkSession, data_dir: str, bucket_length: float = 0.05,
                                bands: int = 4, rows_per_band: int = 3) -> DataFrame:
    """Approximate neighbour vote of the rate band over scaled continuous features.

    Scored records (rate and both limits present) are split 80/20 by a seeded hash of
    record_id. Features (both confidence limits, sample size, start year) are
    min-max scaled over all scored records. Each test record takes the majority band
    of the training records sharing a random-projection bucket with it.
    """
    scored = scored_rows(survey_rates(spark, data_dir)).where(
        present("sample_size") & F.col("year_start").isNotNull())
    band_code = F.array_position(F.array(*[F.lit(b) for b in BAND_NAMES]), F.col("actual_band")).cast("int") - 1
    scored = scored.select("record_id", *NEIGHBOUR_FEATURES, band_code.alias("band_code"))
    scored = keyed_split(scored, "record_id", 20, SEED)
    scored = materialize(scored, run_folder(spark, "neighbour_rows"))
    mm = scalar_row(scored.agg(*[F.min(c).alias(f"lo_{c}") for c in NEIGHBOUR_FEATURES],
                               *[F.max(c).alias(f"hi_{c}") for c in NEIGHBOUR_FEATURES]))
    scaled = scored.withColumns({
        f"_s_{c}": (F.lit(0.5) if mm[f"lo_{c}"] == mm[f"hi_{c}"]
                    else (F.col(c) - F.lit(mm[f"lo_{c}"])) / F.lit(float(mm[f"hi_{c}"] - mm[f"lo_{c}"])))
        for c in NEIGHBOUR_FEATURES})
    scaled = assemble(scaled, [f"_s_{c}" for c in NEIGHBOUR_FEATURES], "features")
    train, test = scaled.where(F.col("split") == "train"), scaled.where(F.col("split") == "test")
    voted = lsh_bucket_vote(train, test, "features", "band_code", "record_id", bucket_length, bands,
                            rows_per_band, SEED)
    return voted.select("record_id", F.col("band_code").alias("actual_band_code"),
                        F.col("prediction").alias("predicted_band_code"), "neighbours")
