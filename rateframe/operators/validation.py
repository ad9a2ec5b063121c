"""Row validation against catalogues and value rules, and catalogue conformance.

Catalogues (places, questions) are small reference tables; they are attached with a
size-checked broadcast join, so the release rows are never shuffled for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateframe.operators.joins import checked_broadcast

# Rules of a valid release row, in the order they are checked.
INGEST_RULES = ("missing_year_start", "bad_year_end", "unknown_location", "unknown_question",
                "bad_value")


def _catalogue(df: DataFrame) -> DataFrame:
    return checked_broadcast(df)


def classify_rows(raw: DataFrame, locations: DataFrame, questions: DataFrame) -> DataFrame:
    """Release rows with ``reason``: the first broken rule, NULL for a good row.

    A NULL rate (a withheld estimate) is good; NaN, negative and above-100 rates are not.
    """
    locs = _catalogue(locations.select("location_id").distinct().withColumn("_loc", F.lit(True)))
    qs = _catalogue(questions.select("question_id").distinct().withColumn("_q", F.lit(True)))
    tagged = raw.join(locs, "location_id", "left").join(qs, "question_id", "left")
    v = F.col("data_value")
    reason = (F.when(F.col("year_start").isNull(), F.lit(INGEST_RULES[0]))
               .when(F.col("year_end").isNull() | (F.col("year_end") < F.col("year_start")),
                     F.lit(INGEST_RULES[1]))
               .when(F.col("_loc").isNull(), F.lit(INGEST_RULES[2]))
               .when(F.col("_q").isNull(), F.lit(INGEST_RULES[3]))
               .when(F.isnan(v) | (v < 0) | (v > 100), F.lit(INGEST_RULES[4])))
    return tagged.withColumn("reason", reason).drop("_loc", "_q").select(*raw.columns, "reason")


def differing_rows(rows: DataFrame, catalogue: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """The ``rows`` with a catalogue entry that differs from them in any of ``fields``, copies included."""
    entries = _catalogue(catalogue.select(F.col(key).alias("_cat_key"), *[F.col(f).alias(f"_cat_{f}") for f in fields]))
    same = reduce(and_, [F.col(f).eqNullSafe(F.col(f"_cat_{f}")) for f in fields])
    return rows.join(entries, (F.col(key) == F.col("_cat_key")) & ~same, "left_semi")


def conformance_issues(records: DataFrame, catalogue: DataFrame, key: str,
                       fields: Sequence[str]) -> DataFrame:
    """Rows (record_id, field, raw_value, catalogue_value) where a copied field differs.

    Records whose key is absent from the catalogue are skipped. Comparison is exact;
    NULL against a value disagrees.
    """
    cat = _catalogue(catalogue.select(key, *[F.col(f).alias(f"_cat_{f}") for f in fields]))
    joined = records.select("record_id", key, *fields).join(cat, key, "inner")
    checks = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("raw_value"),
                                F.col(f"_cat_{f}").cast("string").alias("catalogue_value"))
                       for f in fields])
    bad = F.filter(checks, lambda s: ~s["raw_value"].eqNullSafe(s["catalogue_value"]))
    return joined.select("record_id", F.explode(bad).alias("_issue")).select("record_id", "_issue.*")
