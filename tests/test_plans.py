"""Physical-plan checks: filters reach the scan, unread columns are pruned, statistics
are broadcast instead of shuffling the rows by group, and no Python UDF runs per row."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from conftest import data_root
from rateframe.operators.fences import filter_group_fence
from rateframe.plans import cleaning, evaluation, models, recipes
from rateframe.sources.tables import survey_rates

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


def test_app_cleaning_pushes_filters_and_prunes_columns(spark, small):
    plan = plan_of(cleaning.clean_release_unfenced(spark, small))
    scan = plan[plan.index("(1) Scan parquet"):]
    pushed = scan[scan.index("PushedFilters"):].splitlines()[0]
    for term in ("IsNotNull(location_desc)", "GreaterThanOrEqual(data_value,0.0)",
                 "LessThanOrEqual(data_value,100.0)", "LessThan(year_start,2024)", "StringContains(topic,Obesity)"):
        assert term in pushed, term
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "record_id" not in read_schema and "geolocation" not in read_schema
    assert not any(node in plan for node in PYTHON_NODES)


def test_global_fence_becomes_a_pushed_range(spark, small):
    plan = plan_of(cleaning.global_tukey_filter(spark, small))
    assert "GreaterThanOrEqual(data_value," in plan and "LessThanOrEqual(data_value," in plan


def test_group_fence_broadcasts_its_statistics(spark, small):
    cleaned = recipes.clean_app(survey_rates(spark, small))
    plan = plan_of(filter_group_fence(cleaned, ["state"], "obesity_rate", exact=True))
    assert "BroadcastHashJoin" in plan
    assert "Window" not in plan


def test_capped_points_limit_each_series_before_the_shuffle(spark, small):
    plan = plan_of(evaluation.capped_scatter_points(spark, small))
    assert "WindowGroupLimit" in plan


def test_no_python_udfs_in_cleaning_and_evaluation(spark, small):
    for job in (cleaning.clean_education_release, cleaning.state_rate_summary, evaluation.band_silhouette,
                evaluation.band_classification_scores):
        assert not any(node in plan_of(job(spark, small)) for node in PYTHON_NODES), job.__name__


def test_neighbour_hashes_are_unpacked_once_a_row(spark, small):
    plan = plan_of(models.approximate_rate_neighbours(spark, small))
    unpacked = [line for line in plan.splitlines() if "transform(" in line]
    assert 1 <= len(unpacked) <= 2 and all(line.count("transform(") == 1 for line in unpacked)  # training rows, test rows
