"""Rate revisions: validation, the latest valid revision per record, and the merge.

* Re-sent revisions share a ``revision_id`` and are identical, so they collapse by key.
* "Latest" is the greatest ``(published_at, revision_id)``; it is a ``max`` over a
  struct, a partial aggregation with no window and no dependence on arrival order, so
  late and re-sent revisions change nothing when applied again.
* Record existence is a join against the distinct record keys of the survey table;
  both sides are hash-partitioned on ``record_id`` (a unique key, so no skew).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateframe.functions.numeric import is_missing
from rateframe.operators.joins import checked_broadcast

ACTIONS = ("update", "retract")
REVISED_VALUES = ["data_value", "low_confidence_limit", "high_confidence_limit", "sample_size",
                  "data_value_footnote"]
RETRACTED = "retracted"
LATEST_COLUMNS = ["record_id", "revision_id", "published_at", "action", "data_value",
                  "low_confidence_limit", "high_confidence_limit", "sample_size"]


def normalized_action(c: str = "action") -> Column:
    """The action with outer spaces removed and lower-cased."""
    return F.lower(F.trim(F.col(c)))


def revision_reason(known: Column) -> Column:
    """The first rule a revision breaks, or NULL when it is valid.

    Expects a normalised ``action`` column; ``known`` tells whether the record exists.
    """
    act, value = F.col("action"), F.col("data_value")
    return (F.when(~known, F.lit("unknown_record"))
             .when(act.isNull() | ~act.isin(*ACTIONS), F.lit("bad_action"))
             .when((act == "update") & is_missing(value), F.lit("missing_value"))
             .when((act == "update") & ((value < 0) | (value > 100)), F.lit("value_out_of_range")))


def classify_revisions(revisions: DataFrame, record_ids: DataFrame, small_batch: bool = False) -> DataFrame:
    """Revisions (one per ``revision_id``) with a normalised action and ``reason``.

    ``record_ids`` holds the ``record_id`` values of the survey table (any repeats).
    With ``small_batch`` (a micro-batch of revisions) the batch's record keys are
    broadcast when within the size bound and the survey keys are filtered against them,
    so the large key table is scanned but not shuffled.
    """
    if small_batch:
        wanted = checked_broadcast(revisions.select("record_id").distinct())
        record_ids = record_ids.select("record_id").join(wanted, "record_id", "left_semi")
    known = record_ids.select("record_id").distinct().withColumn("_known", F.lit(True))
    one = revisions.dropDuplicates(["revision_id"]).withColumn("action", normalized_action())
    tagged = one.join(known, "record_id", "left")
    return tagged.withColumn("reason", revision_reason(F.coalesce(F.col("_known"), F.lit(False)))).drop("_known")


def latest_valid(classified: DataFrame) -> DataFrame:
    """Per record, the valid revision with the greatest (published_at, revision_id)."""
    valid = classified.where(F.col("reason").isNull())
    rest = [c for c in LATEST_COLUMNS[3:]] + ["data_value_footnote"]
    best = valid.groupBy("record_id").agg(
        F.max(F.struct("published_at", "revision_id", *rest)).alias("_best"))
    return best.select("record_id", "_best.published_at", "_best.revision_id",
                       *[F.col(f"_best.{c}").alias(c) for c in rest]).select(
        *LATEST_COLUMNS, "data_value_footnote")


def quarantined(classified: DataFrame) -> DataFrame:
    """The invalid revisions with the first rule each breaks."""
    return classified.where(F.col("reason").isNotNull()).select("revision_id", "record_id", "reason")


def unrevised(records: DataFrame) -> DataFrame:
    """``records`` with the marks of a table that revisions are merged into, all unset."""
    return records.withColumns({"revision_id": F.lit(None).cast("long"), "published_at": F.lit(None).cast("timestamp"),
                                RETRACTED: F.lit(False)})


def current_records(marked: DataFrame) -> DataFrame:
    """The records of a marked table that no revision has withdrawn."""
    return marked.where(~F.col(RETRACTED)).drop(RETRACTED)


def newer_than_applied(marked: DataFrame, latest: DataFrame, partition_column: str) -> DataFrame:
    """The rows of ``latest`` that follow the revision already applied to their record, with
    the record's ``partition_column``."""
    applied = marked.select("record_id", partition_column, F.struct("published_at", "revision_id").alias("_applied"))
    return (applied.join(latest, "record_id").where(F.struct("published_at", "revision_id") > F.col("_applied"))
                   .select(partition_column, *latest.columns))


def apply_latest(marked: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge the latest revisions into a marked table (one row per record_id).

    Updated records take the revised values (NULL included); retracted ones keep theirs and
    are marked, so later revisions still know them and may restore them. Both name the
    revision in ``revision_id`` and ``published_at``. All other records, with their marks,
    and every other column stay as they are. The revisions are computed once and broadcast
    when within the size bound, so the wide record rows are not shuffled for the merge;
    beyond it they are joined by key.
    """
    rev = checked_broadcast(latest.select("record_id", *[F.col(c).alias(f"_rev_{c}") for c in
                                                         ["action", "revision_id", "published_at", *REVISED_VALUES]]))
    revised, updated = F.col("_rev_action").isNotNull(), F.col("_rev_action") == "update"
    merged = marked.join(rev, "record_id", "left").withColumns({
        **{c: F.when(updated, F.col(f"_rev_{c}")).otherwise(F.col(c)) for c in REVISED_VALUES},
        **{c: F.when(revised, F.col(f"_rev_{c}")).otherwise(F.col(c)) for c in ("revision_id", "published_at")},
        RETRACTED: F.when(revised, ~updated).otherwise(F.col(RETRACTED)),
    })
    return merged.select(*marked.columns)
