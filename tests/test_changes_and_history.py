"""Rate histories, coverage gaps and trend models on small tables built here, against plain Python."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from itertools import product

import pytest
from pyspark.ml import PipelineModel

from conftest import data_root
from rateframe.plans import changes, history, trend_models
from rateframe.plans.revisions import apply_rate_revisions
from rateframe.sources.schemas import TABLE_SCHEMAS

RECORD = "record_id long, data_value double, low_confidence_limit double, high_confidence_limit double, sample_size long"
REVISION = ("revision_id long, record_id long, published_at timestamp, action string, data_value double, "
            "low_confidence_limit double, high_confidence_limit double, sample_size long, data_value_footnote string")


def day(number: int) -> datetime:
    return datetime(2024, 1, number, tzinfo=timezone.utc)


def test_any_past_report_can_be_rebuilt(spark):
    records = spark.createDataFrame([(1, 30.0, 29.0, 31.0, 100), (2, 20.0, None, None, None)], RECORD)
    revision = (None, None, None, None)
    revisions = spark.createDataFrame([
        (12, 1, day(9), "retract", *revision, ), (11, 1, day(5), " UPDATE ", 33.0, *revision[1:]),
        (10, 1, day(5), "update", 32.0, *revision[1:]), (11, 1, day(5), " UPDATE ", 33.0, *revision[1:]),
        (13, 1, day(20), "update", 34.0, *revision[1:]), (14, 2, day(3), "update", 101.0, *revision[1:]),
        (15, 3, day(3), "update", 10.0, *revision[1:])],
        REVISION.replace(", data_value_footnote string", "")).selectExpr("*", "CAST(NULL AS STRING) AS data_value_footnote")
    versions = history.value_versions(records, revisions).checkpoint()
    found = {(row.record_id, row.version): (row.action, row.revision_id, row.data_value) for row in versions.collect()}
    assert found == {(1, 0): ("release", None, 30.0), (1, 1): ("update", 11, 33.0), (1, 2): ("retract", 12, None),
                     (1, 3): ("update", 13, 34.0), (2, 0): ("release", None, 20.0)}
    for number, rate in ((4, 30.0), (5, 33.0), (8, 33.0), (9, None), (20, 34.0)):
        at = {row.record_id: row.data_value for row in history.rates_in_force(versions, day(number)).collect()}
        assert at == {2: 20.0} | ({1: rate} if rate else {})


def test_last_versions_equal_the_merged_revisions(spark, sf001, scratch):
    saved = history.rate_history(spark, sf001, f"{scratch}/history")
    latest = history.rates_in_force(spark.read.parquet(f"{scratch}/history/history"), datetime(2100, 1, 1)).select("record_id", *history.VALUES)
    merged = apply_rate_revisions(spark, sf001, f"{scratch}/merged").select("record_id", *history.VALUES)
    assert latest.exceptAll(merged).isEmpty() and merged.exceptAll(latest).isEmpty()
    assert saved.count() > latest.count()


def test_gaps_are_the_longest_runs_of_uncovered_years(spark, odd):
    gaps = changes.coverage_gaps(spark, odd)
    rates = spark.read.parquet(os.path.join(odd, "survey_rates.parquet")).select(*changes.SERIES, "year_start", "data_value").toPandas()
    covered = {tuple(row[:4]) for row in rates.itertuples(index=False) if row.data_value is not None and 0 <= row.data_value <= 100}
    ids = [{row[0] for row in spark.read.parquet(os.path.join(odd, f"{table}.parquet")).select(column).collect()} - {None}
           for table, column in (("survey_locations", "location_id"), ("survey_questions", "question_id"), ("survey_rates", "stratification_id1"))]
    want = set()
    for series in product(*ids):
        first = None
        for year in range(2010, 2025):
            hole = year < 2024 and (*series, year) not in covered
            if hole and first is None:
                first = year
            elif not hole and first is not None:
                want.add((*series, first, year - 1, year - first))
                first = None
    got = [tuple(row)[:6] for row in gaps.collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_states_lie_nearest_to_their_own_centre(spark, folder):
    rows = trend_models.state_trend_clusters(spark, os.path.join(data_root(), folder)).toPandas()
    features = rows[["mean_rate", "slope"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centres = scaled.groupby(rows["cluster"]).mean()
    apart = ((scaled.to_numpy()[:, None] - centres.to_numpy()[None]) ** 2).sum(-1) ** 0.5
    assert (apart[range(len(rows)), rows["cluster"]] <= apart.min(1) + 1e-6).all()
    assert sorted(rows["cluster"].unique()) == [0, 1, 2]
    assert rows.groupby("cluster")["mean_rate"].mean().is_monotonic_increasing


@pytest.mark.parametrize("trends, clusters", [([], []), ([("a", 1.0, 2.0)], [0]), ([("a", 1.0, 2.0), ("b", 1.0, 2.0)], [0, 0]),
                                              ([("a", 3.0, 1.0), ("b", 1.0, 1.0)], [1, 0]),
                                              ([("a", 3.0, 1.0), ("b", 1.0, 1.0), ("c", 9.0, 1.0)], [1, 0, 2])])
def test_few_trends_give_few_clusters(spark, trends, clusters):
    found = trend_models.cluster_trends(spark.createDataFrame(trends, "state string, mean_rate double, slope double"))
    assert [row.cluster for row in sorted(found.collect())] == clusters


def made_up_release(spark, folder: str, levels: list[str]) -> None:
    """A release, invented for the test, in which obesity is 10 plus half of inactivity."""
    schema = TABLE_SCHEMAS["survey_rates"]
    rows = []
    for number, (year, place, level) in enumerate(product(range(2010, 2024), range(1, 6), levels)):
        inactivity = 20.0 + number * 7 % 13
        for question, value in (("QPA01", inactivity), ("QOB01", 10 + inactivity / 2)):
            own = {"record_id": len(rows), "year_start": year, "location_id": place, "stratification_category1": "Education",
                   "stratification_id1": level, "question_id": question, "data_value": value}
            rows.append(tuple(own.get(field.name) for field in schema.fields))
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/survey_rates.parquet")


@pytest.mark.parametrize("levels", [[], ["EDU1"], ["EDU1", "EDU2", "EDU3"]])
def test_inactivity_explains_what_it_should(spark, scratch, levels):
    made_up_release(spark, scratch, levels)
    found = {row.term: row.value for row in trend_models.activity_education_model(spark, scratch, f"{scratch}/out").collect()}
    assert set(levels[1:]) <= set(found) and found["train_cells"] + found["test_cells"] == 70 * len(levels)
    if not levels:
        assert found["inactivity"] is None and found["rmse"] is None
        return
    assert found["inactivity"] == pytest.approx(0.5) and found["intercept"] == pytest.approx(10)
    assert found["rmse"] == pytest.approx(0, abs=1e-6) and found["rmse_education_only"] > 1
    assert PipelineModel.load(f"{scratch}/out/model").stages
