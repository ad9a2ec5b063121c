"""Laws of the jobs whose results are not pinned row by row: splits, approximate
statistics, model metrics, neighbour votes (against a brute-force search), merges."""

from __future__ import annotations

import math
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root
from rateframe.plans import cleaning, features, models, profiling, revisions
from rateframe.plans.recipes import CLEAN_COLUMNS
from rateframe.sources.workspace import run_folder


@pytest.fixture(scope="module")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


def metric_map(df):
    return {r["metric"]: r["value"] for r in df.collect()}


def test_approximate_state_quartiles_obey_the_rank_bound(spark, small):
    cleaned = cleaning.clean_release_unfenced(spark, small)
    sorted_rates = {}
    for r in cleaned.select("state", "obesity_rate").collect():
        sorted_rates.setdefault(r[0], []).append(r[1])
    out = profiling.state_rate_quartiles_approx(spark, small).collect()
    assert len(out) == 3 * len(sorted_rates)
    for r in out:
        vals = sorted(sorted_rates[r["state"]])
        n = len(vals)
        assert r["rows"] == n
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert min(abs(k - target) for k in ranks) <= n / 10000


def test_fenced_clean_equals_exact_fence_when_groups_are_small(spark, small):
    approx = cleaning.clean_release_fenced(spark, small, run_folder(spark, "test_fenced"))
    exact = cleaning.state_fence_filter_exact(spark, small)
    assert_same_rows(approx, [tuple(r) for r in exact.collect()])


def test_clean_release_fenced_writes_its_side_tables(spark, small):
    folder = run_folder(spark, "test_fenced_outputs")
    saved = cleaning.clean_release_fenced(spark, small, folder)
    n = saved.count()
    split = spark.read.parquet(f"{folder}/split")
    assert split.count() == n
    assert split.where("split = 'test'").count() + split.where("split = 'train'").count() == n
    profile = spark.read.parquet(f"{folder}/missing_profile")
    assert profile.count() == 8


def test_write_train_test_split_partitions_every_row(spark, small):
    counts = {r["split"]: r["rows"] for r in cleaning.write_train_test_split(spark, small).collect()}
    fenced = cleaning.clean_release_fenced(spark, small, run_folder(spark, "test_split_input")).count()
    assert counts["train"] + counts["test"] == fenced


def test_split_does_not_depend_on_partitioning(spark, small):
    from rateframe.operators.splits import keyed_split
    rows = spark.range(5000).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in keyed_split(rows, "k").collect()}
    b = {r["k"]: r["split"] for r in keyed_split(rows.repartition(13), "k").collect()}
    assert a == b


def test_one_hot_width_is_levels_minus_one_per_factor(spark, small):
    out = features.one_hot_strata(spark, small)
    codes = features.frequency_codes(spark, small).where(F.col("value").isNotNull())
    per = {r[0]: r[1] for r in codes.groupBy("column_name").count().collect()}
    width = sum(per[c] - 1 for c in ("education", "income", "race_ethnicity"))
    rows = out.collect()
    assert {len(r["features"]) for r in rows} == {width}
    assert all(sum(r["features"]) <= 3 for r in rows)


def test_exact_holdout_split_size(spark, small):
    out = features.exact_holdout_split(spark, small)
    n = out.count()
    assert out.where("split = 'test'").count() == math.ceil(0.2 * n)


def test_box_stats_outliers_are_written(spark, small):
    folder = run_folder(spark, "test_box")
    box = profiling.rate_box_stats(spark, small, folder).collect()[0]
    outliers = spark.read.parquet(f"{folder}/outliers").count()
    assert outliers == box["low_outliers"] + box["high_outliers"]


def _brute_force_knn(train, queries, k):
    """Reference search over every training row: rank by (distance, key), vote, ties low."""
    out = {}
    for key, code, _band in queries:
        ranked = sorted(train, key=lambda t: (abs(code - t[1]), t[0]))[:k]
        counts = {}
        for t in ranked:
            counts[t[2]] = counts.get(t[2], 0) + 1
        top = max(counts.values())
        out[key] = min(c for c, n in counts.items() if n == top)
    return out


def test_knn_matches_brute_force_search(spark, small):
    rows = models._banded_education_rows(spark, small)
    train = [(r["row_key"], r["education_code"], r["band_code"])
             for r in rows.where("split = 'train'").collect()]
    test = [(r["row_key"], r["education_code"], r["band_code"])
            for r in rows.where("split = 'test'").collect()]
    want = _brute_force_knn(train, test, 5)
    got = {r["row_key"]: r["predicted_band"] for r in models.knn_education_band(spark, small).collect()}
    assert got == want


def test_knn_sweep_covers_k_one_to_nine(spark, small):
    out = models.knn_k_sweep(spark, small).collect()
    assert sorted(r["k"] for r in out) == list(range(1, 10))
    assert all(0 <= r["test_accuracy"] <= 1 and 0 <= r["train_accuracy"] <= 1 for r in out)


def test_ordinal_fit_is_the_least_squares_solution(spark, small):
    m = metric_map(models.ordinal_linear_fit(spark, small))
    rows = models.education_model_rows(spark, small).where("split = 'train'").select("x", "obesity_rate").collect()
    n = len(rows)
    mx = sum(r[0] for r in rows) / n
    my = sum(r[1] for r in rows) / n
    sxy = sum((r[0] - mx) * (r[1] - my) for r in rows)
    sxx = sum((r[0] - mx) ** 2 for r in rows)
    assert m["slope"] == pytest.approx(sxy / sxx, rel=1e-9)
    assert m["intercept"] == pytest.approx(my - sxy / sxx * mx, rel=1e-9)
    assert m["rmse"] >= m["mae"] >= 0


def test_classifier_metric_laws(spark, small):
    for job in (models.median_risk_logistic, models.svm_one_vs_one, models.app_logistic_risk,
                models.app_svm_risk, models.app_forest_bands):
        m = metric_map(job(spark, small))
        assert m["weighted_recall"] == pytest.approx(m["accuracy"], abs=1e-12), job.__name__
        for name in ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1"):
            assert 0 <= m[name] <= 1


def test_forest_importances_sum_to_one(spark, small):
    m = metric_map(models.app_forest_bands(spark, small))
    total = m["importance_education"] + m["importance_income"] + m["importance_race_ethnicity"]
    assert total == pytest.approx(1.0)
    assert metric_map(models.forest_rate_regression(spark, small))["importance_education_code"] == 1.0


def test_kmeans_restarts_give_ordered_disjoint_clusters(spark, small):
    out = sorted(models.rate_kmeans_restarts(spark, small).collect(), key=lambda r: r["cluster"])
    n = cleaning.clean_education_release(spark, small).count()
    assert sum(r["rows"] for r in out) == n
    assert [r["cluster"] for r in out] == [0, 1, 2]
    for a, b in zip(out, out[1:]):
        assert a["centre_z"] < b["centre_z"] and a["max_rate"] < b["min_rate"]


def test_app_kmeans_laws(spark, small):
    out = models.app_kmeans_segments(spark, small).collect()
    n = cleaning.clean_release_unfenced(spark, small).count()
    assert sum(r["rows"] for r in out) == n
    assert all(-1 <= r["silhouette"] <= 1 for r in out)


def test_app_linear_predicts_training_means(spark, small):
    out = models.app_linear_rate(spark, small).collect()
    rows = models.app_model_rows(spark, small, 30)
    means = {r[0]: r[1] for r in rows.where("split = 'train'").groupBy("education").avg("obesity_rate").collect()}
    for r in out:
        if r["education"] in means:
            assert r["mean_predicted"] == pytest.approx(means[r["education"]], rel=1e-9)


def test_scoreboard_shares_one_split(spark, small):
    board = models.app_model_scoreboard(spark, small).collect()
    test_rows = {r["model"]: r["value"] for r in board if r["metric"] == "test_rows"}
    assert set(test_rows) == {"logistic", "linear", "forest", "svm"} and len(set(test_rows.values())) == 1


def test_approximate_neighbours_beat_the_majority_band(spark, small):
    out = models.approximate_rate_neighbours(spark, small)
    rows = out.collect()
    hits = sum(r["actual_band_code"] == r["predicted_band_code"] for r in rows)
    counts = {}
    for r in rows:
        counts[r["actual_band_code"]] = counts.get(r["actual_band_code"], 0) + 1
    assert hits / len(rows) > max(counts.values()) / len(rows)


def test_repeated_revision_merge_changes_neither_table_nor_quarantine(spark, small):
    folder = run_folder(spark, "test_merge")
    first = [tuple(r) for r in revisions.apply_rate_revisions(spark, small, folder).collect()]
    revisions.merge_revisions(spark, f"{folder}/table", revisions.rate_revisions(spark, small),
                              f"{folder}/quarantine_again")
    again = revisions.stored_records(spark, f"{folder}/table").select(*revisions.APPLIED_COLUMNS)
    assert_same_rows(again, first)
    assert_same_rows(spark.read.parquet(f"{folder}/quarantine_again"),
                     [tuple(r) for r in spark.read.parquet(f"{folder}/quarantine").collect()])


def test_revision_batches_merge_in_any_order(spark):
    folder = run_folder(spark, "test_merge_batches")
    table = f"{folder}/table"
    values = "data_value double, low_confidence_limit double, high_confidence_limit double, sample_size long, data_value_footnote string"
    records = spark.createDataFrame([(i, year, 10.0 * i, None, None, 5, None) for i, year in ((1, 2011), (2, 2012), (3, 2012), (4, None))],
                                    f"record_id long, year_start int, {values}")
    revisions.store_records(records, table)

    def merge(*batch):
        rows = [(number, record, datetime(year, 1, 1), action, value, None, None, 9, None) for number, record, year, action, value in batch]
        revisions.merge_revisions(spark, table, spark.createDataFrame(
            rows, f"revision_id long, record_id long, published_at timestamp, action string, {values}"), f"{folder}/quarantine")
        kept = revisions.stored_records(spark, table).select("record_id", "data_value", "revision_id").collect()
        return sorted(tuple(row) for row in kept), spark.read.parquet(f"{folder}/quarantine").count()

    # the only record of its year is withdrawn
    assert merge((10, 1, 2024, "retract", None), (11, 2, 2025, "update", 21.0)) == ([(2, 21.0, 11), (3, 30.0, None), (4, 40.0, None)], 0)
    # another batch leaves earlier marks; an older revision and one of a withdrawn record change nothing
    assert merge((8, 2, 2023, "update", 1.0), (9, 1, 2023, "update", 1.0), (12, 3, 2024, "update", 31.0), (13, 7, 2024, "retract", None)) == (
        [(2, 21.0, 11), (3, 31.0, 12), (4, 40.0, None)], 1)
    # a newer update restores a withdrawn record
    assert merge((14, 1, 2026, "update", 11.0), (15, 4, 2026, "retract", None)) == ([(1, 11.0, 14), (2, 21.0, 11), (3, 31.0, 12)], 0)


def test_ingest_counts_add_up(spark, small):
    folder = run_folder(spark, "test_ingest")
    kept = revisions.ingest_release_validated(spark, small, folder).count()
    c = spark.read.parquet(f"{folder}/counts").collect()[0]
    assert c["kept"] == kept and c["read"] == c["kept"] + c["collapsed"] + c["quarantined"]


def test_cleaned_rows_keep_the_declared_columns(spark, small):
    assert cleaning.clean_release_unfenced(spark, small).columns == CLEAN_COLUMNS


def test_revision_audit_months_do_not_depend_on_the_session_zone(spark, small):
    utc = sorted(tuple(r) for r in revisions.revision_batch_audit(spark, small).collect())
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        other = sorted(tuple(r) for r in revisions.revision_batch_audit(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
