"""Declared schemas of the survey release tables.

Reading against a declared schema (instead of inferring types) keeps every job's
column types stable and lets a malformed delivery fail at load time.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw release rows: one published rate for a year, place, question and stratum.
SURVEY_RATES = _struct([
    ("record_id", _L), ("year_start", _I), ("year_end", _I),
    ("location_abbr", _S), ("location_desc", _S), ("datasource", _S),
    ("class", _S), ("topic", _S), ("question", _S),
    ("data_value_unit", _S), ("data_value_type", _S),
    ("data_value", _D), ("data_value_alt", _D),
    ("data_value_footnote_symbol", _S), ("data_value_footnote", _S),
    ("low_confidence_limit", _D), ("high_confidence_limit", _D), ("sample_size", _L),
    ("total", _S), ("age_years", _S), ("education", _S), ("gender", _S),
    ("income", _S), ("race_ethnicity", _S), ("geolocation", _S),
    ("class_id", _S), ("topic_id", _S), ("question_id", _S), ("data_value_type_id", _S),
    ("location_id", _I),
    ("stratification_category1", _S), ("stratification1", _S),
    ("stratification_category_id1", _S), ("stratification_id1", _S),
])

# Later corrections of published rates, keyed by the record they change.
RATE_REVISIONS = _struct([
    ("revision_id", _L), ("record_id", _L), ("published_at", T.TimestampType()),
    ("action", _S), ("data_value", _D), ("low_confidence_limit", _D),
    ("high_confidence_limit", _D), ("sample_size", _L),
    ("data_value_footnote", _S), ("reason", _S),
])

# Question catalogue that the rate rows copy their question fields from.
SURVEY_QUESTIONS = _struct([
    ("question_id", _S), ("class_id", _S), ("class", _S), ("topic_id", _S), ("topic", _S),
    ("question", _S), ("data_value_type", _S), ("data_value_unit", _S),
])

# Location catalogue; one row is the national aggregate.
SURVEY_LOCATIONS = _struct([
    ("location_id", _I), ("location_abbr", _S), ("location_desc", _S),
    ("geolocation", _S), ("is_aggregate", T.BooleanType()),
])

# Columns of a cleaned release (the app and batch cleaning recipes).
CLEANED_RELEASE = _struct([
    ("year", _I), ("state", _S), ("topic", _S), ("question", _S), ("obesity_rate", _D),
    ("education", _S), ("income", _S), ("race_ethnicity", _S),
])

TABLE_SCHEMAS = {
    "survey_rates": SURVEY_RATES,
    "rate_revisions": RATE_REVISIONS,
    "survey_questions": SURVEY_QUESTIONS,
    "survey_locations": SURVEY_LOCATIONS,
}
