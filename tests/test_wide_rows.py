"""Jobs on whole release rows that must not shuffle them."""

from __future__ import annotations

from conftest import assert_same_rows
from rateframe.operators import revisions as rev
from rateframe.operators.positions import one_stored_copy
from rateframe.operators.validation import differing_rows
from rateframe.plans import revisions
from rateframe.plans.revisions import apply_rate_revisions


def test_only_rows_that_differ_from_the_catalogue_are_kept(spark):
    rows = spark.createDataFrame([(1, 5, "Ohio"), (1, 5, "Ohio"), (2, 5, "ohio"), (2, 5, "ohio"), (3, 5, None), (4, 9, "Iowa"), (5, None, "Utah")],
                                 "record_id long, location_id int, location_desc string")
    places = spark.createDataFrame([(5, "Ohio"), (6, None)], "location_id int, location_desc string")
    found = differing_rows(rows, places, "location_id", ["location_desc"])
    assert sorted(row.record_id for row in found.collect()) == [2, 2, 3]
    assert "hashpartitioning" not in found._jdf.queryExecution().toString()


def test_copies_are_removed_without_shuffling_whole_rows(spark, scratch):
    spark.range(200_000).selectExpr("id % 199990 AS record_id", "concat('text ', id % 199990) AS text").coalesce(2).write.parquet(scratch + "/rows")
    table = spark.read.parquet(scratch + "/rows")
    found = one_stored_copy(table, "record_id")
    assert_same_rows(found, [tuple(row) for row in table.distinct().collect()])
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_many_revisions_shuffle_only_the_records_that_they_change(spark, odd, scratch, monkeypatch):
    want = [tuple(row) for row in apply_rate_revisions(spark, odd, f"{scratch}/few").collect()]
    merged = []
    apply_latest = rev.apply_latest
    monkeypatch.setattr(revisions, "saved_and_small", lambda rows: (rows.checkpoint(), False))
    monkeypatch.setattr(rev, "apply_latest", lambda marked, latest: merged.append((marked.count(), latest.count())) or apply_latest(marked, latest))
    assert_same_rows(apply_rate_revisions(spark, odd, f"{scratch}/many"), want)
    assert merged and all(0 < records == changes for records, changes in merged)
