"""Saved models, CSV releases, the neighbour search, the SVM fit and global numbering.

Releases written as text and rows with odd strata are made up for the tests."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import data_root
from rateframe.operators import encoders, ordering, stats
from rateframe.operators.models import WEIGHT
from rateframe.operators.neighbours import knn_votes
from rateframe.operators.pipelines import forest_coding, forest_rows
from rateframe.operators.svm import fit_hinge, fit_one_vs_one
from rateframe.plans import comparisons, models, recipes, scoring, tuning
from rateframe.sources.schemas import SURVEY_RATES
from rateframe.sources.tables import survey_rates


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


def test_numbering_and_running_counts_are_global(spark):
    values = random.Random(2).choices(range(50), k=400)
    rows = spark.createDataFrame([(value, number) for number, value in enumerate(values)] + [(None, -1)], "v int, id int").repartition(7)
    expected = sorted(((value, number) for number, value in enumerate([*values])), key=lambda row: (row[0], row[1]))
    numbered = {row.id: row.n for row in ordering.number_rows(rows, ["v", "id"], "n").collect()}
    assert numbered == {-1: 0, **{number: place + 1 for place, (_, number) in enumerate(expected)}}
    counted = {row.id: row.n for row in ordering.running_count(rows, ["v", "id"], F.col("id") % 2 == 0, "n").collect()}
    even = 0
    for _, number in expected:
        even += number % 2 == 0
        assert counted[number] == even


def test_nearest_values_match_a_full_search_over_many_values(spark):
    chance = random.Random(5)
    train = [(round(chance.uniform(0, 1000), 3), number, chance.randrange(3)) for number in range(11000)] + [(500.0, 20000 + n, n % 2) for n in range(40)]
    queries = [500.0, -5.0, 2000.0, *(round(chance.uniform(0, 1000), 3) for _ in range(60)), *(row[0] for row in train[:20])]
    assert len({row[0] for row in train}) > 10_000
    votes = knn_votes(spark.createDataFrame(train, "x double, id int, band int"),
                      spark.createDataFrame([(q,) for q in [*queries, None]], "x double"), "x", "band", "id", [1, 4, 7])
    found = {(row.x, row.k): row.prediction for row in votes.where(F.col("x").isin(queries)).collect()}
    for q in set(queries):
        ranked = [band for _, _, band in sorted((abs(q - x), key, band) for x, key, band in train)[:7]]
        for k in (1, 4, 7):
            labels = ranked[:k]
            assert found[q, k] == min(set(labels), key=lambda band: (-labels.count(band), band)), (q, k)


def hinge_cost(rows, w, b):
    x, y = np.array([row[0] for row in rows]), np.array([1.0 if row[1] else -1.0 for row in rows])
    return 0.5 * w * w + np.maximum(0, 1 - y * (w * x + b)).sum()


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_hinge_fit_reaches_the_least_cost(spark, seed):
    chance = random.Random(seed)
    rows = [(float(x := chance.randrange(4 + seed)), chance.random() < 0.2 + 0.12 * x) for _ in range(300)] + [(0.0, False), (3.0, True)]
    w, b = fit_hinge(spark.createDataFrame(rows, "x double, y boolean"), "x", "y")
    # The cost is linear in the intercept between the points where a row's loss sets in.
    cuts = {(y, x) for x, y in rows}
    best = min(hinge_cost(rows, slope, (1 if y else -1) - slope * x) for slope in np.linspace(-3, 3, 1201) for y, x in cuts)
    assert hinge_cost(rows, w, b) <= best + 1e-6


def test_svm_pair_with_one_class_votes_for_it(spark):
    found = fit_one_vs_one(spark.createDataFrame([(0.0, 0), (1.0, 0), (2.0, 2)], "x double, band int"), "x", "band", [0, 1, 2])
    assert found[0, 1] == ("const", 0) and found[1, 2] == ("const", 2) and len(found[0, 2]) == 2


def test_scaled_codes_of_nulls_ties_and_constants(spark):
    rows = spark.createDataFrame([("b", "x"), ("a", "x"), ("c", "x"), ("c", "x"), (None, "x"), (None, "x"), (None, "x")], "s string, t string")
    found = {row.s: row.features for row in encoders.scaled_frequency_codes(rows, ["s", "t"]).collect()}
    assert found == {"c": [0.0, 0.5], "a": [1 / 3, 0.5], "b": [2 / 3, 0.5], None: [1.0, 0.5]}


def test_crosstab_keeps_null_levels_and_fills_zeros(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", None), (None, "y")], "s string, t string")
    found = {(row.s, row.t): row.rows for row in stats.crosstab_counts(rows, "s", "t").collect()}
    assert found == {(s, t): {("a", "x"): 2, ("b", None): 1, (None, "y"): 1}.get((s, t), 0) for s in ("a", "b", None) for t in ("x", "y", None)}


def test_every_cleaned_row_is_scored_by_reloaded_models(spark, small, scratch):
    scored = scoring.app_scored_rows(spark, small, scratch)
    cleaned = recipes.clean_app(survey_rates(spark, small))
    assert scored.select(recipes.CLEAN_COLUMNS).exceptAll(cleaned).count() == 0 and scored.count() == cleaned.count()
    rows = scored.collect()
    means = {}
    for row in rows:
        assert None not in (row.high_probability, row.above_35, row.predicted_rate, row.predicted_band, row.at_least_30)
        assert row.above_35 == int(row.high_probability > 0.4)
        if row.split == "train":
            means.setdefault(row.education, []).append(row.obesity_rate)
    assert all(math.isclose(row.predicted_rate, sum(own) / len(own), rel_tol=1e-6) for row in rows if (own := means.get(row.education)))
    assert len({(row[5], row[1], row[6], row[7]) for row in rows}) == len({(row[5], row[1], row[6], row[7], *row[9:]) for row in rows})

    new = spark.createDataFrame([("never seen", "nowhere", "", None)], "education string, state string, income string, race_ethnicity string")
    unseen = scoring.score_strata(new, f"{scratch}/models", ["logistic", "linear", "forest", "svm"]).collect()
    assert len(unseen) == 1 and not unseen[0].known_education and 0 <= unseen[0].high_probability <= 1
    assert isinstance(PipelineModel.load(f"{scratch}/models/forest"), PipelineModel)


def test_every_withheld_rate_gets_an_estimate(spark, small):
    found = scoring.score_withheld_rates(spark, small)
    raw = survey_rates(spark, small)
    expected = raw.where((F.col("data_value").isNull() | F.isnan("data_value")) & F.col("location_desc").isNotNull()
                         & F.col("year_start").between(2010, 2023)
                         & F.concat_ws("|", "topic", "question").rlike("Obesity|Overweight|BMI|Weight Status"))
    assert {row[0] for row in found.select("record_id").collect()} == {row[0] for row in expected.select("record_id").collect()}
    assert found.count() == found.select("record_id").distinct().count() > 0
    assert found.where("high_probability not between 0 and 1 or predicted_band is null").count() == 0


def test_forest_tuning_chooses_one_setting_and_saves_it(spark, small, scratch):
    rows = tuning.tune_band_forest(spark, small, depths=(4, 2), trees=(3, 5), output=scratch).collect()
    best = max(row.mean_accuracy for row in rows)
    chosen = min((row.depth, row.trees) for row in rows if row.mean_accuracy == best)
    assert len(rows) == 4 and [(row.depth, row.trees) for row in rows if row.chosen] == [chosen]
    assert [row.test_accuracy is not None for row in rows] == [row.chosen for row in rows]
    saved = PipelineModel.load(f"{scratch}/model").stages[2]
    assert (saved.getOrDefault("maxDepth"), saved.getNumTrees) == chosen


def test_forest_reads_few_pieces_of_many_equal_rows(spark):
    many, few = spark.range(25_501).selectExpr("'a' AS kind", "'low' AS band"), spark.range(3).selectExpr("'b' AS kind", "'high' AS band")
    train = many.unionByName(few)
    coding = forest_coding(train, ["kind"], "band")
    rows = forest_rows(coding, train).groupBy("_class").agg(F.count("*"), F.sum(WEIGHT), F.min(WEIGHT), F.max(WEIGHT)).orderBy("_class")
    assert [tuple(row)[1:] for row in rows.collect()] == [(1000, 25_501.0, 25.0, 26.0), (3, 3.0, 1.0, 1.0)]


def test_backtest_learns_only_from_earlier_years(spark, small, scratch):
    raw = survey_rates(spark, small)
    whole = {row.year: row for row in tuning.yearly_backtest(spark, small).collect()}
    raw.where("year_start <= 2015").write.parquet(f"{scratch}/survey_rates.parquet")
    early = {row.year: row for row in tuning.yearly_backtest(spark, scratch).collect()}
    assert max(early) == 2015
    for year, row in early.items():
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(row, whole[year]))
        assert row.rmse + 1e-12 >= row.mae >= abs(row.bias) - 1e-12


def test_trend_weighs_years_equally_and_skips_gaps(spark, small, scratch):
    rates = {2010: [30.0], 2011: [31.0, 31.5, 30.5], 2013: [35.0]}
    base = survey_rates(spark, small).where("topic = 'Obesity / Weight Status'").limit(1)
    made = spark.createDataFrame([(year, rate) for year, own in rates.items() for rate in own], "y int, r double")
    rows = base.crossJoin(made).withColumns({"year_start": F.col("y"), "data_value": F.col("r"), "location_desc": F.lit("Here")})
    rows.select([F.col(f.name).cast(f.dataType) for f in SURVEY_RATES]).write.parquet(f"{scratch}/survey_rates.parquet")
    found = comparisons.state_rate_trends(spark, scratch).collect()
    assert [(row.years, row.first_year, row.last_year, row.first_mean, row.last_mean) for row in found] == [(3, 2010, 2013, 30.0, 35.0)]
    assert math.isclose(found[0].slope, 1.714286, abs_tol=1e-6)


def headers(columns: list[str]) -> list[str]:
    """Declared names as a publisher might write them."""
    return [name.replace("_", "").upper() if place % 2 else f" {name.title().replace('_', ' ')}" for place, name in enumerate(columns)]
