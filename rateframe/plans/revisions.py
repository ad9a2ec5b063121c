"""Ingest, catalogue checks and revision jobs.

``merge_revisions`` maintains a stored survey table in place: valid revisions newer than
those applied before rewrite only the ``year_start`` partitions that hold their records,
and the new files take effect at once when all are written. Retracted records stay in the files with a mark and
``stored_records`` leaves them out, so a repeated or late revision finds what it refers to
and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rateframe.operators import revisions as rev
from rateframe.operators.filters import one_per_key
from rateframe.operators.joins import saved_and_small
from rateframe.operators.positions import one_stored_copy, places, split_rows
from rateframe.operators.validation import classify_rows, conformance_issues, differing_rows
from rateframe.plans import recipes, sql_text
from rateframe.plans.cleaning import summarize_states
from rateframe.sources.stored_tables import StoredTable
from rateframe.sources.tables import rate_revisions, survey_locations, survey_questions, survey_rates
from rateframe.sources.workspace import open_writers, output_folder

INGEST_COLUMNS = ["record_id", "year_start", "year_end", "location_id", "location_desc", "question_id",
                  "topic", "question", "data_value", "stratification_category_id1", "stratification_id1"]
APPLIED_COLUMNS = ["record_id", "data_value", "low_confidence_limit", "high_confidence_limit",
                   "sample_size", "data_value_footnote", "revision_id", "published_at"]
PARTITION_COLUMN = "year_start"


# ---------------------------------------------------------------- ingest

def ingest_release_validated(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Validate a release against its catalogues and value rules; keep one row per record.

    Reads survey_rates under its declared schema (a type mismatch fails the job). One
    write, partitioned by ``status`` and ``year_start``, stores under
    ``<output>/release``: ``status=good`` holds the good rows (all raw columns, one per
    record; readable as a table partitioned by year_start) and ``status=quarantine``
    the bad rows with ``reason``, their first broken rule. ``<output>/counts`` holds
    rows read, kept, collapsed (re-delivered copies) and quarantined, taken from the
    Parquet footers of the input and the written tables. Whole rows are read once and
    written where they are read; only keys are shuffled. Returns the stored good rows.
    """
    folder = output_folder(spark, "ingest_release_validated", output)
    raw = survey_rates(spark, data_dir)
    classified = classify_rows(one_stored_copy(raw, "record_id"), survey_locations(spark, data_dir), survey_questions(spark, data_dir))
    status = F.when(F.col("reason").isNull(), "good").otherwise("quarantine")
    with open_writers(spark):
        (classified.withColumn("status", status)
            .write.mode("overwrite").partitionBy("status", PARTITION_COLUMN).parquet(f"{folder}/release"))
    stored = spark.read.parquet(f"{folder}/release/status=good")
    read = raw.count()
    kept = stored.count()
    quarantined = _count_or_zero(spark, f"{folder}/release/status=quarantine")
    spark.createDataFrame([(read, kept, read - kept - quarantined, quarantined)],
                          "read long, kept long, collapsed long, quarantined long"
                          ).write.mode("overwrite").parquet(f"{folder}/counts")
    return stored.select(*INGEST_COLUMNS)


def _count_or_zero(spark: SparkSession, path: str) -> int:
    try:
        return spark.read.parquet(path).count()
    except AnalysisException:
        return 0


INGEST_RELEASE_VALIDATED_SQL = """
SELECT DISTINCT ON (record_id) record_id, year_start, year_end, location_id, location_desc, question_id, topic,
       question, data_value, stratification_category_id1, stratification_id1
FROM survey_rates
WHERE year_start IS NOT NULL AND year_end IS NOT NULL AND year_end >= year_start
  AND location_id IN (SELECT location_id FROM survey_locations)
  AND question_id IN (SELECT question_id FROM survey_questions)
  AND (data_value IS NULL OR (NOT isnan(data_value) AND data_value >= 0 AND data_value <= 100))
"""


CONFORMANCE_COLUMNS = ["record_id", "location_id", "location_abbr", "location_desc", "question_id", "class",
                       "topic", "question"]


def catalogue_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose copied place or question fields differ from the catalogues.

    Rows are compared where they are read, and copies are removed among the differing rows
    only, so rows that agree with the catalogues are never shuffled."""
    rows = survey_rates(spark, data_dir).select(*CONFORMANCE_COLUMNS)
    issues = [conformance_issues(differing_rows(rows, catalogue, key, fields).distinct(), catalogue, key, fields)
              for catalogue, key, fields in (
                  (survey_locations(spark, data_dir), "location_id", ["location_abbr", "location_desc"]),
                  (survey_questions(spark, data_dir), "question_id", ["class", "topic", "question"]))]
    return issues[0].unionByName(issues[1])


def _conformance_sql(catalogue: str, key: str, fields: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT r.record_id, '{f}' AS field, r.{f} AS raw_value, c.{f} AS catalogue_value "
        f"FROM (SELECT DISTINCT ON (record_id) * FROM survey_rates) r JOIN {catalogue} c USING ({key}) "
        f"WHERE r.{f} IS DISTINCT FROM c.{f}" for f in fields)


CATALOGUE_CONFORMANCE_SQL = (
    _conformance_sql("survey_locations", "location_id", ["location_abbr", "location_desc"])
    + "\nUNION ALL\n" + _conformance_sql("survey_questions", "question_id", ["class", "topic", "question"]))


# ---------------------------------------------------------------- revisions

def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return rev.classify_revisions(rate_revisions(spark, data_dir),
                                  survey_rates(spark, data_dir).select("record_id"))


def latest_revision_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per revised record, its latest valid revision."""
    return rev.latest_valid(_classified(spark, data_dir)).select(*rev.LATEST_COLUMNS)


_CLASSIFIED_SQL = """
WITH r AS (SELECT DISTINCT ON (revision_id) revision_id, record_id, published_at, lower(trim(action)) AS action,
                  data_value, low_confidence_limit, high_confidence_limit, sample_size, data_value_footnote
           FROM rate_revisions),
c AS (SELECT r.*, CASE
        WHEN record_id NOT IN (SELECT record_id FROM survey_rates) THEN 'unknown_record'
        WHEN action IS NULL OR action NOT IN ('update', 'retract') THEN 'bad_action'
        WHEN action = 'update' AND (data_value IS NULL OR isnan(data_value)) THEN 'missing_value'
        WHEN action = 'update' AND (data_value < 0 OR data_value > 100) THEN 'value_out_of_range'
      END AS reason FROM r),
l AS (SELECT * FROM c WHERE reason IS NULL
      QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY published_at DESC, revision_id DESC) = 1)
"""

LATEST_REVISION_PER_RECORD_SQL = _CLASSIFIED_SQL + """
SELECT record_id, revision_id, published_at, action, data_value, low_confidence_limit, high_confidence_limit,
       sample_size FROM l
"""


def revision_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each malformed or unmatched revision once, with the first rule it breaks."""
    return rev.quarantined(_classified(spark, data_dir))


REVISION_QUARANTINE_SQL = _CLASSIFIED_SQL + """
SELECT revision_id, record_id, reason FROM c WHERE reason IS NOT NULL
"""


def merge_revisions(spark: SparkSession, table: str, revisions: DataFrame, quarantine: str,
                    partition_column: str = PARTITION_COLUMN) -> None:
    """Merge the latest valid revisions into the stored table at ``table`` in place.

    Only partitions holding records with a revision newer than the applied one are
    rewritten. Invalid revisions go to ``quarantine`` with their reason. The stored table
    names the revision applied to each record (``revision_id``, ``published_at``) and marks
    withdrawn records; read it with ``stored_records``.
    """
    target = StoredTable(spark, table)
    stored = target.read()
    classified = rev.classify_revisions(revisions, stored.select("record_id")).checkpoint()
    rev.quarantined(classified).write.mode("overwrite").parquet(quarantine)
    newer, few = saved_and_small(rev.newer_than_applied(stored, rev.latest_valid(classified), partition_column))
    touched = [value for (value,) in newer.select(partition_column).distinct().collect()]
    if not touched:
        return
    current = target.read(touched)
    if few:
        merged = rev.apply_latest(current, newer)
    else:  # only the records to revise are shuffled
        revised, others = split_rows(current, places(current, "record_id").join(newer.select("record_id"), "record_id", "left_semi"))
        merged = rev.apply_latest(revised, newer).unionByName(others)
    target.replace(merged, F.col(partition_column))


def store_records(records: DataFrame, table: str, partition_column: str = PARTITION_COLUMN) -> None:
    """Write one row per record as a new stored table ready for ``merge_revisions``.

    ``partition_column`` holds whole numbers, such as years."""
    target = StoredTable(records.sparkSession, table)
    if target.exists():
        raise FileExistsError(f"there is already a stored table at {table}")
    target.replace(rev.unrevised(records), F.col(partition_column))


def stored_records(spark: SparkSession, table: str) -> DataFrame:
    """The records of a stored table as revised so far, without the retracted ones."""
    return rev.current_records(StoredTable(spark, table).read())


def apply_rate_revisions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the release (one row per record) and merge the latest revisions into it.

    Returns the record values after the merge; invalid revisions are written to
    ``<output>/quarantine``.
    """
    folder = output_folder(spark, "apply_rate_revisions", output)
    store_records(one_stored_copy(survey_rates(spark, data_dir), "record_id"), f"{folder}/table")
    merge_revisions(spark, f"{folder}/table", rate_revisions(spark, data_dir), f"{folder}/quarantine")
    return stored_records(spark, f"{folder}/table").select(*APPLIED_COLUMNS)


APPLY_RATE_REVISIONS_SQL = _CLASSIFIED_SQL + """
SELECT s.record_id,
       CASE WHEN l.action = 'update' THEN l.data_value ELSE s.data_value END AS data_value,
       CASE WHEN l.action = 'update' THEN l.low_confidence_limit ELSE s.low_confidence_limit END AS low_confidence_limit,
       CASE WHEN l.action = 'update' THEN l.high_confidence_limit ELSE s.high_confidence_limit END
         AS high_confidence_limit,
       CASE WHEN l.action = 'update' THEN l.sample_size ELSE s.sample_size END AS sample_size,
       CASE WHEN l.action = 'update' THEN l.data_value_footnote ELSE s.data_value_footnote END AS data_value_footnote,
       CASE WHEN l.action = 'update' THEN l.revision_id END AS revision_id,
       CASE WHEN l.action = 'update' THEN l.published_at END AS published_at
FROM (SELECT DISTINCT ON (record_id) * FROM survey_rates) s LEFT JOIN l USING (record_id)
WHERE l.action IS NULL OR l.action <> 'retract'
"""


def revised_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record with the latest revisions applied (all raw columns)."""
    records = one_per_key(survey_rates(spark, data_dir), "record_id")
    return rev.current_records(rev.apply_latest(rev.unrevised(records), rev.latest_valid(_classified(spark, data_dir))))


def revised_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-state mean, median and mode of the education-focused rate after revisions."""
    cleaned = recipes.clean_education(revised_records(spark, data_dir))
    return summarize_states(cleaned)


REVISED_STATE_SUMMARY_SQL = _CLASSIFIED_SQL + f"""
, survey_rates_revised AS (
  SELECT s.* REPLACE (CASE WHEN l.action = 'update' THEN l.data_value ELSE s.data_value END AS data_value)
  FROM (SELECT DISTINCT ON (record_id) * FROM survey_rates) s LEFT JOIN l USING (record_id)
  WHERE l.action IS NULL OR l.action <> 'retract'),
ce AS ({sql_text.CLEAN_EDUCATION.replace('FROM survey_rates', 'FROM survey_rates_revised')}),
f AS (SELECT state, obesity_rate, count(*) AS n FROM ce WHERE state IS NOT NULL GROUP BY ALL),
m AS (SELECT state, min(obesity_rate) FILTER (WHERE n = top) AS mode_rate
      FROM (SELECT *, max(n) OVER (PARTITION BY state) AS top FROM f) GROUP BY state)
SELECT state, avg(obesity_rate) AS mean_rate, median(obesity_rate) AS median_rate, any_value(mode_rate) AS mode_rate
FROM ce JOIN m USING (state) GROUP BY state
"""


def revision_impact_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: education-focused cleaned rows and mean rate before and after revisions.

    Lets a data team review what a batch of revisions changes before merging it. Both
    sides run the full education-focused cleaning (its global fence is recomputed on
    the revised rates); a state present on one side only has NULLs on the other.
    """
    def per_state(raw: DataFrame, tag: str) -> DataFrame:
        cleaned = recipes.clean_education(raw).where(F.col("state").isNotNull())
        return cleaned.groupBy("state").agg(F.count(F.lit(1)).alias(f"rows_{tag}"),
                                            F.avg("obesity_rate").alias(f"mean_{tag}"))

    before = per_state(survey_rates(spark, data_dir), "before")
    after = per_state(revised_records(spark, data_dir), "after")
    joined = before.join(after, "state", "full")
    return joined.select("state", "rows_before", "rows_after", "mean_before", "mean_after",
                         (F.col("mean_after") - F.col("mean_before")).alias("mean_change"))


REVISION_IMPACT_BY_STATE_SQL = _CLASSIFIED_SQL + f"""
, survey_rates_revised AS (
  SELECT s.* REPLACE (CASE WHEN l.action = 'update' THEN l.data_value ELSE s.data_value END AS data_value)
  FROM (SELECT DISTINCT ON (record_id) * FROM survey_rates) s LEFT JOIN l USING (record_id)
  WHERE l.action IS NULL OR l.action <> 'retract'),
b AS (SELECT state, count(*) AS rows_before, avg(obesity_rate) AS mean_before
      FROM ({sql_text.CLEAN_EDUCATION}) WHERE state IS NOT NULL GROUP BY state),
a AS (SELECT state, count(*) AS rows_after, avg(obesity_rate) AS mean_after
      FROM ({sql_text.CLEAN_EDUCATION.replace('FROM survey_rates', 'FROM survey_rates_revised')})
      WHERE state IS NOT NULL GROUP BY state)
SELECT coalesce(b.state, a.state) AS state, rows_before, rows_after, mean_before, mean_after,
       mean_after - mean_before AS mean_change
FROM b FULL JOIN a ON b.state = a.state
"""


def utc_month(spark: SparkSession, col: str) -> F.Column:
    """``yyyy-MM`` of a timestamp in UTC, whatever the session time zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col(col).cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM")


AUDIT_REASONS = ("unknown_record", "bad_action", "missing_value", "value_out_of_range")


def revision_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publication month (UTC): valid updates and retractions, invalid revisions by
    reason, and the number of distinct records the valid revisions touch.

    Re-sent copies count once. A monitor of the correction feed: a month with many
    unmatched or malformed revisions points at a broken delivery.
    """
    classified = _classified(spark, data_dir).withColumn("month", utc_month(spark, "published_at"))
    valid = F.col("reason").isNull()
    return classified.groupBy("month").agg(
        F.count_if(valid & (F.col("action") == "update")).alias("updates"),
        F.count_if(valid & (F.col("action") == "retract")).alias("retractions"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in AUDIT_REASONS],
        F.countDistinct(F.when(valid, F.col("record_id"))).alias("records_touched"))


REVISION_BATCH_AUDIT_SQL = _CLASSIFIED_SQL + """
SELECT strftime(published_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(*) FILTER (WHERE reason IS NULL AND action = 'update') AS updates,
       count(*) FILTER (WHERE reason IS NULL AND action = 'retract') AS retractions,
       count(*) FILTER (WHERE reason = 'unknown_record') AS unknown_record,
       count(*) FILTER (WHERE reason = 'bad_action') AS bad_action,
       count(*) FILTER (WHERE reason = 'missing_value') AS missing_value,
       count(*) FILTER (WHERE reason = 'value_out_of_range') AS value_out_of_range,
       count(DISTINCT record_id) FILTER (WHERE reason IS NULL) AS records_touched
FROM c GROUP BY 1
"""
