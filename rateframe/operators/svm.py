"""Multiclass linear SVM on one feature by one-vs-one voting.

One classifier is fitted per pair of classes on that pair's rows, minimising
``0.5 * w^2 + C * sum(hinge)`` to its true minimum. For a given slope the best intercept is
a weighted quantile of the points where the rows' losses set in, and the cost at the best
intercept is convex in the slope. So each round tries many slopes in one aggregation over
the merged rows and keeps the stretch around the best. Each row's prediction is the class
with most pairwise votes, ties to the smaller class; the decision functions become literal
expressions, so scoring stays inside generated code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateframe.operators.models import WEIGHT, aggregate_for_fit

# Slopes tried in one round, and how far the cost may lie above the least, relative to it.
SLOPES = 33
PRECISION = 1e-9


def fit_hinge(rows: DataFrame, feature: str, positive: str, C: float = 1.0) -> tuple[float, float]:
    """Slope and intercept of the SVM that tells rows with ``positive`` true from the others.

    Both kinds must occur. Rows equal in feature and kind are merged into one first."""
    merged = aggregate_for_fit(rows, [feature, positive])
    x, n = F.col(feature), F.col(WEIGHT)
    sign = F.when(F.col(positive), 1.0).otherwise(-1.0)
    total, above = merged.agg(F.sum(n), F.sum(F.when(F.col(positive), n).otherwise(0.0))).first()
    # At slope 0 the cost is at most that of the smaller kind, which bounds the best slope.
    high = math.sqrt(4 * C * min(above, total - above))
    low = -high
    while True:
        slopes = [low + (high - low) * step / (SLOPES - 1) for step in range(SLOPES)]
        # Half way between two rows, where as many losses set in as there are positive rows.
        share = (above - 0.5) / (total - 1)
        cuts = merged.agg(*[F.percentile(sign - F.lit(w) * x, F.lit(share), n.cast("long")) for w in slopes]).first()
        losses = merged.agg(*[F.sum(n * F.greatest(F.lit(0.0), 1 - sign * (F.lit(w) * x + F.lit(b)))) for w, b in zip(slopes, cuts)]).first()
        costs = [0.5 * w * w + C * loss for w, loss in zip(slopes, losses)]
        best = costs.index(min(costs))
        around = max(best - 1, 0), min(best + 1, SLOPES - 1)
        # The cost is convex, so it falls below the best by no more than it rises beside it.
        if max(costs[place] for place in around) - costs[best] <= PRECISION * costs[best] or high - low < 1e-13:
            return slopes[best], cuts[best]
        low, high = (slopes[place] for place in around)


def fit_one_vs_one(train: DataFrame, feature: str, label: str, classes: Sequence[int], C: float = 1.0) -> dict:
    """Per pair (a, b): ``(slope, intercept)`` voting b when the decision is positive,
    or ``('const', cls)`` when the pair's training rows hold only one class."""
    sizes = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    pairs = list(combinations(sorted(classes), 2))

    def fit(pair: tuple[int, int]):
        a, b = pair
        if not sizes.get(a) or not sizes.get(b):
            return ("const", b if sizes.get(b) else a)
        rows = train.where(F.col(label).isin(a, b)).select(feature, (F.col(label) == b).alias("_second"))
        return fit_hinge(rows, feature, "_second", C)

    # The pairwise fits are independent small jobs; Spark runs them concurrently.
    with ThreadPoolExecutor(max_workers=max(len(pairs), 1)) as pool:
        return dict(zip(pairs, pool.map(fit, pairs)))


def one_vs_one_prediction(models: dict, feature: str, classes: Sequence[int]) -> Column:
    """The class with most pairwise votes; ties go to the smaller class."""
    votes = {c: F.lit(0) for c in classes}
    for (a, b), model in models.items():
        if model[0] == "const":
            winner = model[1]
            votes[winner] = votes[winner] + 1
            continue
        decision = F.col(feature) * F.lit(model[0]) + F.lit(model[1])
        votes[b] = votes[b] + F.when(decision > 0, 1).otherwise(0)
        votes[a] = votes[a] + F.when(decision > 0, 0).otherwise(1)
    ordered = sorted(classes)
    best, best_v = F.lit(ordered[0]), votes[ordered[0]]
    for c in ordered[1:]:
        best = F.when(votes[c] > best_v, F.lit(c)).otherwise(best)
        best_v = F.greatest(best_v, votes[c])
    return best
