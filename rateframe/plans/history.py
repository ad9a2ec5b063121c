"""The history of every published rate, and a release repaired from the catalogues."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateframe.functions.text import contains_any, scrub
from rateframe.operators.joins import checked_broadcast
from rateframe.operators.revisions import classify_revisions
from rateframe.plans import recipes, sql_text
from rateframe.plans.comparisons import usable_rates
from rateframe.plans.revisions import _CLASSIFIED_SQL
from rateframe.sources.tables import rate_revisions, survey_locations, survey_questions, survey_rates
from rateframe.sources.workspace import materialize, output_folder

VALUES = ["data_value", "low_confidence_limit", "high_confidence_limit", "sample_size"]


def value_versions(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """All versions of the values of ``records`` (one row per ``record_id``), numbered from 0.

    Version 0 is the release; each valid revision adds one that is in force from
    ``valid_from`` until ``valid_to``, when the next one replaces it. A retraction has no
    values. Of revisions issued at the same instant only the last (greatest id) counts."""
    released = records.select("record_id", F.lit("release").alias("action"), F.lit(None).cast("long").alias("revision_id"), *VALUES,
                              F.lit(None).cast("timestamp").alias("valid_from"))
    valid = classify_revisions(revisions, records).where("reason IS NULL")
    issued = valid.groupBy("record_id", "published_at").agg(F.max(F.struct("revision_id", "action", *VALUES)).alias("last"))
    revised = issued.select("record_id", "last.action", "last.revision_id",
                            *[F.when(F.col("last.action") == "update", F.col(f"last.{name}")).alias(name) for name in VALUES],
                            F.col("published_at").alias("valid_from"))
    order = Window.partitionBy("record_id").orderBy(F.col("action") != "release", "valid_from")
    return released.unionByName(revised).select(
        "record_id", (F.row_number().over(order) - 1).alias("version"), "action", "revision_id", *VALUES, "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"))


def rates_in_force(history: DataFrame, instant: datetime) -> DataFrame:
    """The values of each record at an instant, from a history; retracted records are left out."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(instant))
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(instant))
    return history.where(begun & lasting & (F.col("action") != "retract")).select("record_id", "revision_id", *VALUES)


def rate_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every value each record has had and when it was in force.

    The history is saved under ``<output>/history``; ``rates_in_force`` rebuilds the rates of
    any past report from it."""
    folder = output_folder(spark, "rate_history", output)
    records = survey_rates(spark, data_dir).select("record_id", *VALUES).dropDuplicates(["record_id"]).checkpoint()
    return materialize(value_versions(records, rate_revisions(spark, data_dir)), f"{folder}/history")


RATE_HISTORY_SQL = _CLASSIFIED_SQL + """
, v AS (
  SELECT DISTINCT ON (record_id) record_id, 'release' AS action, NULL::BIGINT AS revision_id, data_value, low_confidence_limit,
         high_confidence_limit, sample_size, NULL::TIMESTAMPTZ AS valid_from
  FROM survey_rates
  UNION ALL
  SELECT record_id, action, revision_id, CASE WHEN action = 'update' THEN data_value END,
         CASE WHEN action = 'update' THEN low_confidence_limit END, CASE WHEN action = 'update' THEN high_confidence_limit END,
         CASE WHEN action = 'update' THEN sample_size END, published_at
  FROM (SELECT * FROM c WHERE reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY record_id, published_at ORDER BY revision_id DESC) = 1))
SELECT record_id, CAST(row_number() OVER w - 1 AS INTEGER) AS version, action, revision_id, data_value, low_confidence_limit,
       high_confidence_limit, sample_size, valid_from, lead(valid_from) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY record_id ORDER BY action <> 'release', valid_from)
"""


def restored_texts(raw: DataFrame, places: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per record with a usable rate, its place, topic, question and strata restored.

    Places and questions come from the catalogues by id, strata from the record's stratum.
    ``recovered`` tells whether the record's own texts would have lost it."""
    own = F.coalesce(contains_any(["topic", "question"], list(recipes.OBESITY_KEYWORDS)), F.lit(False))
    marked = raw.withColumn("recovered", ~own | F.col("location_desc").isNull())
    kept = usable_rates(marked, "recovered", "location_id", "question_id", "stratification_category1", "stratification1")
    named = places.select("location_id", "location_desc").dropDuplicates(["location_id"])
    asked = questions.select("question_id", "topic", "question").dropDuplicates(["question_id"])
    kinds = {"education": "Education", "income": "Income", "race_ethnicity": "Race/Ethnicity"}
    return kept.join(checked_broadcast(named), "location_id").join(checked_broadcast(asked), "question_id").withColumns(
        {column: F.when(F.col("stratification_category1") == kind, F.col("stratification1")) for column, kind in kinds.items()})


def repaired_release(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The app's cleaned rows with texts taken from the catalogues, one per record.

    Records with missing or misspelt texts are kept, and padding or case no longer splits a
    place in two. Saved under ``<output>/repaired``, over any earlier result."""
    folder = output_folder(spark, "repaired_release", output)
    restored = restored_texts(survey_rates(spark, data_dir), survey_locations(spark, data_dir), survey_questions(spark, data_dir))
    rows = recipes.repaired_rows(restored, "record_id", "recovered").withColumns({c: scrub(c) for c in recipes.SCRUBBED_COLUMNS})
    return materialize(rows.select("record_id", *recipes.CLEAN_COLUMNS, "recovered"), f"{folder}/repaired")


_CATALOGUE_KEYWORDS = sql_text.KEYWORD_MATCH.replace("(topic", "(q.topic").replace("(question", "(q.question")
_OWN_KEYWORDS = sql_text.KEYWORD_MATCH.replace("(topic", "(s.topic").replace("(question", "(s.question")


def _stratum_sql(kind: str, default: str) -> str:
    return sql_text.scrub_sql(f"coalesce(CASE WHEN s.stratification_category1 = '{kind}' THEN s.stratification1 END, '{default}')")


REPAIRED_RELEASE_SQL = f"""
SELECT record_id, year_start AS year, {sql_text.scrub_sql('l.location_desc')} AS state, q.topic, q.question,
       data_value AS obesity_rate, {_stratum_sql('Education', 'Not Reported')} AS education,
       {_stratum_sql('Income', 'Unknown')} AS income, {_stratum_sql('Race/Ethnicity', 'Not Specified')} AS race_ethnicity,
       NOT ({_OWN_KEYWORDS}) OR s.location_desc IS NULL AS recovered
FROM (SELECT DISTINCT ON (record_id) * FROM survey_rates) s
JOIN (SELECT DISTINCT ON (location_id) * FROM survey_locations) l ON s.location_id = l.location_id
JOIN (SELECT DISTINCT ON (question_id) * FROM survey_questions) q ON s.question_id = q.question_id
WHERE ({_CATALOGUE_KEYWORDS}) AND {sql_text.present_sql('data_value')} AND data_value BETWEEN 0 AND 100
  AND year_start BETWEEN 2010 AND 2023 AND l.location_desc IS NOT NULL
"""
