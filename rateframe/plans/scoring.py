"""Scoring survey rows with saved models: every cleaned row, and the rates the survey withheld.

Models are written to storage with their encoders and applied from the copies read back, as
another job would do later. Predictions depend on the strata alone, so each distinct
combination is scored once and joined to its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateframe.functions.numeric import is_missing
from rateframe.functions.text import scrub
from rateframe.operators.joins import attach
from rateframe.plans import recipes
from rateframe.plans.models import (APP_FEATURES, HIGH_RATE_THRESHOLD, app_model_rows, fit_bands, fit_high_rate,
                                    fit_mean_rate, fit_raised_rate)
from rateframe.sources.tables import survey_rates
from rateframe.sources.workspace import materialize, output_folder, run_folder


def save_models(models: dict[str, PipelineModel], folder: str) -> None:
    """Write each fitted model, encoders included, to its own subfolder."""
    for name, model in models.items():
        model.write().overwrite().save(f"{folder}/{name}")


def score_strata(rows: DataFrame, folder: str, models: Sequence[str]) -> DataFrame:
    """``rows`` with the predictions of the saved ``models``.

    logistic: ``high_probability`` and ``above_35``; linear: ``predicted_rate`` and
    ``known_education`` (whether training held the level); forest: ``predicted_band``; svm:
    ``at_least_30``. No row is lost, whatever its strata."""
    strata = rows.select(*APP_FEATURES).distinct().checkpoint()
    made = {
        "logistic": {"high_probability": vector_to_array("probability")[1],
                     "above_35": (vector_to_array("probability")[1] > HIGH_RATE_THRESHOLD).cast("int")},
        "linear": {"predicted_rate": F.col("predicted_rate")},
        "forest": {"predicted_band": F.col("predicted_band")},
        "svm": {"at_least_30": F.col("prediction").cast("int")},
    }
    for name in models:
        model, before = PipelineModel.load(f"{folder}/{name}"), strata.columns
        columns = made[name]
        if name == "linear":
            columns = {**columns, "known_education": F.col("_education_code") < len(model.stages[0].labels)}
        strata = model.transform(strata).select(*before, *(column.alias(out) for out, column in columns.items()))
    return attach(rows, strata, APP_FEATURES)


def app_scored_rows(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every app-cleaned row with the predictions of the app's four supervised models.

    The models are fitted on a seeded 80 % of the rows and saved under ``<output>/models``;
    the scored rows are saved under ``<output>/scored``."""
    folder = output_folder(spark, "app_scored_rows", output)
    rows = app_model_rows(spark, data_dir, 20)
    train = rows.where(F.col("split") == "train")
    save_models({"logistic": fit_high_rate(rows, train), "linear": fit_mean_rate(train), "forest": fit_bands(train),
                 "svm": fit_raised_rate(train)}, f"{folder}/models")
    scored = score_strata(rows, f"{folder}/models", ["logistic", "linear", "forest", "svm"])
    return materialize(scored.select(*recipes.CLEAN_COLUMNS, "split", "high_probability", "above_35", "predicted_rate",
                                     "predicted_band", "at_least_30"), f"{folder}/scored")


def withheld_records(raw: DataFrame) -> DataFrame:
    """One row for each obesity record published without a rate: ``record_id``, ``year`` and
    its strata, filled and scrubbed as in the app's cleaning."""
    missing = recipes.keyword_rows(raw.where(is_missing("data_value")), "record_id")
    kept = missing.where(F.col("year").between(2010, 2023) & F.col("state").isNotNull())
    filled = recipes.fill_strata(kept.select("record_id", "year", *APP_FEATURES).dropDuplicates(["record_id"]))
    return filled.withColumns({c: scrub(c) for c in recipes.SCRUBBED_COLUMNS})


def score_withheld_rates(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Estimates for the rates the survey withheld, from models of all published rates.

    ``predicted_rate`` is NULL for an education level that no published rate has. Models are
    saved under ``<output>/models`` and the estimates under ``<output>/estimates``."""
    folder = output_folder(spark, "score_withheld_rates", output)
    published = materialize(recipes.clean_app(survey_rates(spark, data_dir)), run_folder(spark, "published_rates"))
    save_models({"logistic": fit_high_rate(published, published), "linear": fit_mean_rate(published),
                 "forest": fit_bands(published)}, f"{folder}/models")
    scored = score_strata(withheld_records(survey_rates(spark, data_dir)), f"{folder}/models", ["logistic", "linear", "forest"])
    rate = F.when(F.col("known_education"), F.col("predicted_rate")).alias("predicted_rate")
    return materialize(scored.select("record_id", "year", "state", "education", "income", "race_ethnicity", rate,
                                     "high_probability", "predicted_band"), f"{folder}/estimates")
