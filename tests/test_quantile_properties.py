"""Exact quantiles against NumPy on generated samples with repeats, NaN and NULL."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rateframe.operators.quantiles import exact_quantiles, group_summary

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
values = st.lists(st.one_of(st.integers(-50, 50).map(lambda v: v / 2.0), st.just(float("nan")), st.none()),
                  min_size=1, max_size=60)


def _present(xs):
    return [x for x in xs if x is not None and not math.isnan(x)]


@settings(max_examples=15, deadline=None)
@given(xs=values)
def test_linear_and_discrete_quantiles_match_numpy(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "v double")
    names = [f"p{i}" for i in range(len(PROBS))]
    lin = exact_quantiles(df, "v", PROBS, names=names).collect()[0]
    disc = exact_quantiles(df, "v", PROBS, names=names, method="discrete").collect()[0]
    kept = _present(xs)
    if not kept:
        assert lin["p0"] is None and disc["p0"] is None
        return
    arr = np.array(sorted(kept))
    for p, name in zip(PROBS, names):
        assert math.isclose(lin[name], float(np.quantile(arr, p, method="linear")), rel_tol=1e-12, abs_tol=1e-12)
        rank = max(math.ceil(p * len(arr)), 1)
        assert disc[name] == arr[rank - 1]


@settings(max_examples=10, deadline=None)
@given(xs=values)
def test_group_summary_matches_a_direct_computation(spark, xs):
    df = spark.createDataFrame([("g", x) for x in xs], "g string, v double")
    kept = _present(xs)
    rows = group_summary(df, "v", ["g"]).collect()
    if not kept:
        assert rows == [] or rows[0]["rows"] is None
        return
    row = rows[0]
    counts = {}
    for x in kept:
        counts[x] = counts.get(x, 0) + 1
    top = max(counts.values())
    assert row["rows"] == len(kept)
    assert math.isclose(row["mean"], sum(kept) / len(kept), rel_tol=1e-12, abs_tol=1e-12)
    assert math.isclose(row["median"], float(np.median(kept)), rel_tol=1e-12, abs_tol=1e-12)
    assert row["mode"] == min(v for v, n in counts.items() if n == top)
