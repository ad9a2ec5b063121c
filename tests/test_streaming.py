"""Streaming jobs over a release delivered in pieces, with restarts from the checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root
from rateframe.operators import revisions as rev
from rateframe.plans import recipes
from rateframe.plans.revisions import latest_revision_per_record
from rateframe.sources.stored_tables import StoredTable
from rateframe.sources.workspace import run_folder
from rateframe.streaming.clean_stream import run_clean_stream, run_state_year_stream, stream_clean_release, stream_state_year_rates
from rateframe.streaming.revision_stream import run_revision_stream, stream_latest_revision

PIECES = 3


def _deliver(spark, table: str, landing: str, piece: int) -> None:
    """Append one piece of a release table (rows whose key falls in the piece) to a folder."""
    src = spark.read.parquet(os.path.join(data_root(), "odd", f"{table}.parquet"))
    key = "record_id" if table == "survey_rates" else "revision_id"
    src.where(F.pmod(F.col(key), F.lit(PIECES)) == piece).write.mode("append").parquet(landing)


def test_clean_stream_resumes_without_losing_or_repeating_rows(spark):
    base = run_folder(spark, "test_clean_stream")
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/checkpoint"
    _deliver(spark, "survey_rates", landing, 0)
    run_clean_stream(spark, landing, "*.parquet", table, ckpt)
    first = spark.read.parquet(table).count()
    for piece in range(1, PIECES):
        _deliver(spark, "survey_rates", landing, piece)
    run_clean_stream(spark, landing, "*.parquet", table, ckpt)
    run_clean_stream(spark, landing, "*.parquet", table, ckpt)
    out = spark.read.parquet(table).select(*recipes.CLEAN_COLUMNS)
    batch = recipes.clean_app(spark.read.parquet(landing))
    assert 0 < first < out.count()
    assert_same_rows(out, [tuple(r) for r in batch.collect()])


def test_state_year_stream_does_not_double_count(spark):
    base = run_folder(spark, "test_state_year_stream")
    landing, table, ckpt = f"{base}/landing", f"{base}/table", f"{base}/checkpoint"
    for piece in range(PIECES):
        _deliver(spark, "survey_rates", landing, piece)
        run_state_year_stream(spark, landing, "*.parquet", table, ckpt)
    run_state_year_stream(spark, landing, "*.parquet", table, ckpt)
    batch = (recipes.clean_app(spark.read.parquet(landing)).groupBy("state", "year")
             .agg(F.count(F.lit(1)).alias("rows"), F.avg("obesity_rate").alias("mean_rate")))
    out = spark.read.parquet(table).select("state", "year", "rows", "mean_rate")
    assert_same_rows(out, [tuple(r) for r in batch.collect()])


def test_revision_stream_keeps_the_latest_valid_revision(spark):
    base = run_folder(spark, "test_revision_stream")
    landing, table, quarantine, ckpt = (f"{base}/landing", f"{base}/table", f"{base}/quarantine",
                                        f"{base}/checkpoint")
    records = spark.read.parquet(os.path.join(data_root(), "odd", "survey_rates.parquet"))
    for piece in reversed(range(PIECES)):
        _deliver(spark, "rate_revisions", landing, piece)
        run_revision_stream(spark, landing, "*.parquet", records, table, quarantine, ckpt)
    _deliver(spark, "rate_revisions", landing, 0)  # a re-sent piece changes nothing
    run_revision_stream(spark, landing, "*.parquet", records, table, quarantine, ckpt)
    classified = rev.classify_revisions(spark.read.parquet(landing), records.select("record_id"))
    want = rev.latest_valid(classified).select(*rev.LATEST_COLUMNS)
    got = StoredTable(spark, table).read().select(*rev.LATEST_COLUMNS)
    assert_same_rows(got, [tuple(r) for r in want.collect()])
    bad = StoredTable(spark, quarantine).read()
    assert bad.count() == bad.select("revision_id").distinct().count() == rev.quarantined(classified).count()


def _parted_release(spark, folder: str) -> str:
    """A release folder whose tables are folders of part files."""
    for table in ("survey_rates", "rate_revisions"):
        for piece in range(PIECES):
            _deliver(spark, table, f"{folder}/{table}.parquet", piece)
    return folder


def test_clean_stream_reads_a_table_of_part_files(spark, scratch):
    release = _parted_release(spark, f"{scratch}/release")
    want = recipes.clean_app(spark.read.parquet(f"{release}/survey_rates.parquet"))
    assert_same_rows(stream_clean_release(spark, release, f"{scratch}/out"), [tuple(r) for r in want.collect()])
    run_clean_stream(spark, release, "survey_rates.parquet", f"{scratch}/table", f"{scratch}/checkpoint", max_files=1)
    assert_same_rows(spark.read.parquet(f"{scratch}/table").select(*want.columns), [tuple(r) for r in want.collect()])


def test_state_year_stream_reads_a_table_of_part_files(spark, scratch):
    release = _parted_release(spark, f"{scratch}/release")
    want = (recipes.clean_app(spark.read.parquet(f"{release}/survey_rates.parquet")).groupBy("state", "year")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("obesity_rate").alias("mean_rate")))
    assert_same_rows(stream_state_year_rates(spark, release, f"{scratch}/out"), [tuple(r) for r in want.collect()])


def test_revision_stream_reads_a_table_of_part_files(spark, scratch):
    release = _parted_release(spark, f"{scratch}/release")
    want = latest_revision_per_record(spark, release)
    assert_same_rows(stream_latest_revision(spark, release, f"{scratch}/out"), [tuple(r) for r in want.collect()])
