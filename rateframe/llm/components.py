"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateframe.sources.workspace import materialize, run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked with, for every id in ``links``.

    links: columns ``a`` and ``b`` of one type, without nulls. Each round every id takes the
    least label among its own and its neighbours', then the label of that label, so paths
    shrink to half or less. Rounds are written to the shared folder and end without change."""
    folder = run_folder(links.sparkSession, "components")
    both = materialize(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct(), f"{folder}/links")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                         .select("id", F.least("id", "near").alias("component")), f"{folder}/labels-0")
    turn = 0
    while True:
        turn += 1
        spread = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        least = labels.join(spread, labels["id"] == spread["a"]).select("id", "component", F.least("component", "near").alias("least"))
        jump = labels.select(F.col("id").alias("least"), F.col("component").alias("onward"))
        moved = least.join(jump, "least", "left").select("id", F.least("least", "onward").alias("component"), F.col("component").alias("before"))
        labels = materialize(moved, f"{folder}/labels-{turn}")
        if labels.where("component <> before").isEmpty():
            return labels.select("id", "component")
