"""Hand-sized inputs with known answers for the operators."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.sql import functions as F

from rateframe.functions.labels import band_name, level_rank, threshold_label
from rateframe.functions.text import has_text, normalize, scrub
from rateframe.operators import encoders, filters, metrics, stats
from rateframe.operators.fences import filter_group_fence, group_fence_stats
from rateframe.operators.models import fit_logistic
from rateframe.operators.quantiles import approx_quantiles, exact_quantiles, group_summary
from rateframe.operators.splits import exact_holdout, keyed_split


def values(spark, xs, name="v", dtype="double"):
    return spark.createDataFrame([(x,) for x in xs], f"{name} {dtype}")


def test_interpolated_quartiles_and_sample_deviation(spark):
    df = values(spark, [1.0, 2.0, 3.0, 4.0])
    row = stats.describe_numeric(df, ["v"]).collect()[0]
    assert (row["p25"], row["p50"], row["p75"]) == (1.75, 2.5, 3.25)
    assert row["stddev"] == pytest.approx(1.290994, abs=1e-6)
    assert row["count"] == 4


def test_discrete_quartiles_and_exact_median_per_group(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (1, 2, 3, 4)], "g string, v double")
    row = group_fence_stats(df, ["g"], "v", exact=True).collect()[0]
    assert (row["q1"], row["q3"], row["median"]) == (1.0, 3.0, 2.5)
    assert (row["lower"], row["upper"]) == (2.5 - 3.0, 2.5 + 3.0)


def test_zero_iqr_fence_keeps_only_the_median(spark):
    df = spark.createDataFrame([("a", x) for x in (5.0, 5.0, 5.0, 5.0, 9.0)], "g string, v double")
    kept = filter_group_fence(df, ["g"], "v", exact=True).collect()
    assert sorted(r["v"] for r in kept) == [5.0] * 4


def test_mode_prefers_smallest_among_ties(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (3, 3, 1, 1, 2)], "g string, v double")
    row = group_summary(df, "v", ["g"]).collect()[0]
    assert row["mode"] == 1.0 and row["median"] == 2.0 and row["mean"] == 2.0


def test_quantiles_ignore_missing_values(spark):
    df = values(spark, [1.0, float("nan"), None, 3.0])
    row = exact_quantiles(df, "v", [0.5], names=["m"]).collect()[0]
    assert row["m"] == 2.0 and row["rows"] == 2


def test_histogram_edges_and_counts(spark):
    out = stats.histogram_bins(values(spark, [0.0, 1.0, 2.0, 3.0]), "v", 3).orderBy("bin").collect()
    assert [r["rows"] for r in out] == [1, 1, 2]
    flat = stats.histogram_bins(values(spark, [5.0, 5.0]), "v", 2).orderBy("bin").collect()
    assert [r["rows"] for r in flat] == [0, 2]
    assert [flat[0]["lower"], flat[1]["lower"], flat[1]["upper"]] == [4.5, 5.0, 5.5]


def test_equal_width_codes_are_closed_on_the_right(spark):
    out = encoders.equal_width_codes(values(spark, [0.0, 1.0, 2.0, 3.0]), "v").orderBy("v").collect()
    assert [r["band_code"] for r in out] == [0, 0, 1, 2]
    flat = encoders.equal_width_codes(values(spark, [5.0, 5.0]), "v").collect()
    assert [r["band_code"] for r in flat] == [1, 1]


def test_scrub_keeps_ascii_words_and_inner_spaces(spark):
    df = spark.createDataFrame([("Non-Hispanic White",), ("Hawaiian/Pacific Islander",), ("$$",),
                                ("$15,000 - $24,999",), (None,)], "s string")
    out = [r[0] for r in df.select(scrub("s")).collect()]
    assert out == ["nonhispanic white", "hawaiianpacific islander", "", "15000  24999", None]


def test_blank_and_normalise_use_unicode_white_space(spark):
    # Made-up strings: tab and no-break-space padding, and white space only.
    df = spark.createDataFrame([("\t College Graduate\u00a0",), ("\u00a0 \t",), ("",), (None,)], "s string")
    rows = df.select(has_text("s").alias("t"), normalize("s").alias("n")).collect()
    assert [r["t"] for r in rows] == [True, False, False, False]
    assert rows[0]["n"] == "college graduate" and rows[1]["n"] == "" and rows[3]["n"] is None


def test_threshold_and_band_labels_at_the_edges(spark):
    df = values(spark, [30.0, 35.0, -1.0, float("nan"), None])
    rows = df.select(threshold_label("v", 35.0, False).alias("lg"), threshold_label("v", 30.0, True).alias("sv"),
                     band_name("v").alias("b")).collect()
    assert [(r["lg"], r["sv"], r["b"]) for r in rows] == [
        (0, 1, "medium"), (0, 1, "high"), (0, 0, "low"), (None, None, None), (None, None, None)]


def test_level_rank_follows_declared_order(spark):
    df = spark.createDataFrame([("college graduate",), ("some college or technical school",), ("other",)],
                               "e string")
    assert [r[0] for r in df.select(level_rank("e")).collect()] == [3, 4, None]


def test_drop_missing_treats_nan_as_missing(spark):
    df = values(spark, [float("nan"), None, 1.0])
    assert filters.drop_missing(df, ["v"]).count() == 1


def test_frequency_codes_and_unseen_code(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), ("a",)], "s string")
    codes = {r["value"]: r["code"] for r in encoders.frequency_codes(df, ["s"]).collect()}
    assert codes == {"b": 0, "a": 1, "c": 2, None: 3}
    model = encoders.frequency_indexer(["s"], ["code"], "keep").fit(df)
    probe = spark.createDataFrame([("z",), (None,)], "s string")
    assert [r["code"] for r in model.transform(probe).collect()] == [3.0, 3.0]
    widths = encoders.one_hot_arrays(df, ["s"]).collect()
    assert {len(r["features"]) for r in widths} == {2}


def test_zscore_uses_population_deviation(spark):
    out = encoders.zscore(values(spark, [1.0, 3.0]), "v").orderBy("v").collect()
    assert [r["z"] for r in out] == [-1.0, 1.0]
    flat = encoders.zscore(values(spark, [2.0, 2.0]), "v").collect()
    assert [r["z"] for r in flat] == [0.0, 0.0]


def test_minmax_scaler_on_new_rows(spark):
    fit = spark.createDataFrame([(1.0, 7.0), (3.0, 7.0)], "a double, b double")
    new = spark.createDataFrame([(5.0, 7.0)], "a double, b double")
    asm = VectorAssembler(inputCols=["a", "b"], outputCol="x")
    model = MinMaxScaler(inputCol="x", outputCol="s").fit(asm.transform(fit))
    assert list(model.transform(asm.transform(new)).collect()[0]["s"]) == [2.0, 0.5]
    const = encoders.minmax(values(spark, [4.0, 4.0]), "v").collect()
    assert [r["scaled"] for r in const] == [0.5, 0.5]


def test_keyed_split_matches_the_stated_counts(spark):
    keys = spark.range(10000).withColumnRenamed("id", "k")
    test = keyed_split(keys, "k").where(F.col("split") == "test")
    row = test.agg(F.count(F.lit(1)).alias("n"), F.sum("k").alias("s")).collect()[0]
    assert (row["n"], row["s"]) == (2014, 9910703)


def test_exact_holdout_takes_exactly_a_fifth_rounded_up(spark):
    keys = spark.range(1001).withColumnRenamed("id", "k")
    out = exact_holdout(keys, "k")
    assert out.where(F.col("split") == "test").count() == math.ceil(0.2 * 1001)
    again = exact_holdout(keys.repartition(7), "k")
    assert sorted(r[0] for r in out.where("split = 'test'").select("k").collect()) == sorted(
        r[0] for r in again.where("split = 'test'").select("k").collect())


def test_one_hot_least_squares_predicts_level_means(spark):
    from rateframe.plans.models import run_linear
    rows = spark.createDataFrame([("b", 1.0, "train"), ("b", 2.0, "train"), ("c", 3.0, "train"),
                                  ("a", 4.0, "train"), ("b", 0.0, "test"), ("c", 0.0, "test"),
                                  ("a", 0.0, "test")], "education string, obesity_rate double, split string")
    per = {r["education"]: r["mean_predicted"] for r in run_linear(rows).extra.collect()}
    assert per == pytest.approx({"a": 4.0, "b": 1.5, "c": 3.0}, rel=1e-9)


def test_l2_logistic_matches_the_penalised_optimum(spark):
    xs = [0, 0, 1, 1, 2, 2, 3, 3]
    ys = [0, 0, 0, 1, 0, 1, 1, 1]
    df = spark.createDataFrame([(float(x), y) for x, y in zip(xs, ys)], "x double, label int")
    model = fit_logistic(df, ["x"], "label", reg=1.0 / len(xs), max_iter=500, tol=1e-12, standardization=False)
    assert float(model.coefficients[0]) == pytest.approx(0.9425, abs=1e-4)
    assert float(model.intercept) == pytest.approx(-1.41375, abs=1e-4)


def test_weighted_classification_metrics(spark):
    df = spark.createDataFrame(list(zip([0, 0, 1, 2, 2, 2], [0, 0, 0, 2, 1, 2])), "y int, p int")
    m = {r["metric"]: r["value"] for r in metrics.classification_metrics(df, "y", "p").collect()}
    assert m["accuracy"] == pytest.approx(2 / 3) and m["weighted_recall"] == pytest.approx(2 / 3)
    assert m["weighted_f1"] == pytest.approx(0.666667, abs=1e-6)
    assert m["weighted_precision"] == pytest.approx(0.722222, abs=1e-6)


def test_silhouette_under_squared_distance(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 0), (4.0, 1), (6.0, 1)], "x double, c int")
    row = metrics.silhouette_1d(df, "x", "c").collect()[0]
    assert row["silhouette"] == pytest.approx(0.862892, abs=1e-6) and row["clusters"] == 2
    one = metrics.silhouette_1d(df.where("c = 0"), "x", "c").collect()[0]
    assert one["silhouette"] is None


def test_approximate_quartiles_are_exact_for_small_groups(spark):
    df = spark.createDataFrame([("g", float(x % 37)) for x in range(1000)], "g string, v double")
    approx = approx_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"]).collect()[0]["values"]
    exact = exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"], names=["a", "b", "c"],
                            method="discrete").collect()[0]
    assert approx == [exact["a"], exact["b"], exact["c"]]


def test_projection_rename_membership_and_group_means(spark):
    df = spark.createDataFrame([("a", 1.0, "x"), ("a", 3.0, "y"), ("b", 5.0, "x")], "g string, v double, h string")
    assert filters.select_columns(df, ["v", "g"]).columns == ["v", "g"]
    assert filters.select_columns(df, drop=["h"]).columns == ["g", "v"]
    assert filters.rename_columns(df, {"g": "group", "Age": "age"}).columns == ["group", "v", "h"]
    assert filters.filter_in(df, "h", ["y"]).count() == 1
    means = {r["g"]: (r["mean"], r["rows"]) for r in stats.group_means(df, ["g"], "v").collect()}
    assert means == {"a": (2.0, 2), "b": (5.0, 1)}
