"""Streaming latest revision per record.

Each micro-batch of revisions is checked against the survey's record keys (a static
table), invalid revisions are upserted into a quarantine table keyed by revision_id,
and valid ones are merged into the results table keyed by record_id, keeping the
greatest (published_at, revision_id). The results table itself is the state: the
merge is idempotent and order-free, so late and re-sent revisions, replayed batches
and restarts from the checkpoint all leave the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateframe.operators import revisions as rev
from rateframe.sources.schemas import RATE_REVISIONS
from rateframe.sources.stored_tables import StoredTable
from rateframe.sources.tables import survey_rates
from rateframe.sources.workspace import materialize, output_folder, run_folder
from rateframe.streaming.sources import file_stream, upsert_latest


def run_revision_stream(spark: SparkSession, source: str, pattern: str, records: DataFrame, table: str,
                        quarantine: str, checkpoint: str, max_files: int | None = None, buckets: int = 16) -> None:
    """Process every available revision file, upserting into ``table`` and ``quarantine``.

    Both are stored tables of ``buckets`` parts (see upsert_latest); read them with
    ``StoredTable(spark, path).read()``. A stop at any point loses no revision: the stored
    rows are replaced at once, and a restart repeats the unfinished micro-batch.

    The survey's distinct record keys are written once when the stream starts (one
    narrow column), so micro-batches read that table instead of the wide release.
    """
    stream = file_stream(spark, source, pattern, RATE_REVISIONS, max_files)
    record_ids = materialize(records.select("record_id").distinct(), run_folder(spark, "record_ids"))

    latest, invalid = StoredTable(spark, table), StoredTable(spark, quarantine)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        classified = rev.classify_revisions(batch, record_ids, small_batch=True).persist()
        try:
            upsert_latest(invalid, rev.quarantined(classified), "revision_id", ["reason"], buckets)
            valid = classified.where(F.col("reason").isNull()).select(*rev.LATEST_COLUMNS, "data_value_footnote")
            upsert_latest(latest, valid, "record_id", ["published_at", "revision_id"], buckets)
        finally:
            classified.unpersist()

    query = (stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_latest_revision(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stream ``rate_revisions`` into the latest valid revision per record; return it."""
    folder = output_folder(spark, "stream_latest_revision", output)
    run_revision_stream(spark, data_dir, "rate_revisions.parquet", survey_rates(spark, data_dir),
                        f"{folder}/table", f"{folder}/quarantine", f"{folder}/checkpoint")
    return StoredTable(spark, f"{folder}/table").read().select(*rev.LATEST_COLUMNS)
