"""Streaming app cleaning and running per-state, per-year rates.

Arriving release rows pass the app cleaning rules; a row equal (over the eight
cleaned, unscrubbed columns) to one already emitted is dropped whenever it arrives.
The de-duplication state holds an MD5 hash of those columns per distinct row, not
the row itself. The cleaned rows are appended to a Parquet table with exactly-once
file-sink semantics, and the running aggregate keeps one row per (state, year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateframe.functions.hashing import content_key
from rateframe.functions.text import scrub
from rateframe.plans import recipes
from rateframe.sources.schemas import SURVEY_RATES
from rateframe.sources.workspace import output_folder
from rateframe.streaming.sources import file_stream

SEEN_KEY = "_seen"


def cleaned_stream(stream: DataFrame) -> DataFrame:
    """The app cleaning applied to a stream of raw release rows."""
    repaired = recipes.repaired_rows(stream)
    unique = (repaired.withColumn(SEEN_KEY, content_key(recipes.CLEAN_COLUMNS))
                      .dropDuplicates([SEEN_KEY]).drop(SEEN_KEY))
    return unique.withColumns({c: scrub(c) for c in recipes.SCRUBBED_COLUMNS})


def run_clean_stream(spark: SparkSession, source: str, pattern: str, table: str, checkpoint: str,
                     max_files: int | None = None) -> None:
    """Process every available file of the release stream, appending cleaned rows.

    Restarting with the same ``checkpoint`` resumes after the last committed batch.
    """
    stream = file_stream(spark, source, pattern, SURVEY_RATES, max_files)
    query = (cleaned_stream(stream).writeStream.format("parquet")
             .option("path", table).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def run_state_year_stream(spark: SparkSession, source: str, pattern: str, table: str, checkpoint: str,
                          max_files: int | None = None) -> None:
    """Maintain running count and mean rate per (state, year) of the cleaned stream.

    Each micro-batch writes the complete aggregate (one row per state and year) over
    the results table, so a replayed batch rewrites the same values.
    """
    stream = file_stream(spark, source, pattern, SURVEY_RATES, max_files)
    agg = (cleaned_stream(stream).groupBy("state", "year")
           .agg(F.count(F.lit(1)).alias("rows"), F.avg("obesity_rate").alias("mean_rate")))

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (agg.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_clean_release(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stream ``survey_rates`` through the app cleaning into a table; return the table."""
    folder = output_folder(spark, "stream_clean_release", output)
    run_clean_stream(spark, data_dir, "survey_rates.parquet", f"{folder}/table", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/table").select(*recipes.CLEAN_COLUMNS)


def stream_state_year_rates(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stream ``survey_rates`` into running per-state, per-year counts and mean rates."""
    folder = output_folder(spark, "stream_state_year_rates", output)
    run_state_year_stream(spark, data_dir, "survey_rates.parquet", f"{folder}/table", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/table").select("state", "year", "rows", "mean_rate")
