"""Cleaning jobs over a survey release folder: filters, recipes and their saved tables.

Each job takes ``(spark, data_dir)`` (the folder holding ``survey_rates.parquet`` and
the other release tables) and returns a DataFrame; jobs that save tables take an
optional output folder and otherwise write under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateframe.functions.text import normalize, scrub
from rateframe.operators import filters
from rateframe.operators.fences import group_fence_stats
from rateframe.operators.quantiles import group_summary
from rateframe.operators.stats import profile_missing
from rateframe.plans import recipes, sql_text
from rateframe.operators.splits import keyed_split
from rateframe.sources.schemas import CLEANED_RELEASE
from rateframe.sources.tables import survey_rates
from rateframe.sources.text_files import read_csv, write_csv
from rateframe.sources.workspace import materialize, output_folder


# ---------------------------------------------------------------- single-step filters

def topic_regex_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose topic mentions weight or obesity in any case: record_id, topic."""
    raw = survey_rates(spark, data_dir)
    return filters.filter_regex(raw, "topic", recipes.WEIGHT_TOPIC_PATTERN).select("record_id", "topic")


TOPIC_REGEX_FILTER_SQL = """
SELECT record_id, topic FROM survey_rates
WHERE coalesce(regexp_matches(topic, '(?i)weight|obesity'), false)
"""


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose topic or question holds an obesity keyword (exact case)."""
    raw = survey_rates(spark, data_dir)
    return (filters.filter_keywords(raw, ["topic", "question"], recipes.OBESITY_KEYWORDS)
            .select("record_id", "topic", "question"))


KEYWORD_FILTER_SQL = f"""
SELECT record_id, topic, question FROM survey_rates WHERE {sql_text.KEYWORD_MATCH}
"""


def not_blank_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose education holds a non-white-space character: record_id, education."""
    raw = survey_rates(spark, data_dir)
    return filters.filter_not_blank(raw, "education").select("record_id", "education")


NOT_BLANK_FILTER_SQL = f"""
SELECT record_id, education FROM survey_rates WHERE {sql_text.has_text_sql('education')}
"""


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a rate from 0 to 100 and a start year from 2010 to 2023."""
    raw = survey_rates(spark, data_dir)
    df = filters.filter_range(raw, "data_value", 0, 100)
    df = filters.filter_range(df, "year_start", 2009, 2024, inclusive=False)
    return df.select("record_id", "year_start", "data_value")


RANGE_FILTER_SQL = """
SELECT record_id, year_start, data_value FROM survey_rates
WHERE data_value >= 0 AND data_value <= 100 AND NOT isnan(data_value)
  AND year_start > 2009 AND year_start < 2024
"""


def drop_missing_rate_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a rate (not NULL or NaN) and a place name."""
    raw = survey_rates(spark, data_dir)
    return (filters.drop_missing(raw, ["data_value", "location_desc"])
            .select("record_id", "location_desc", "data_value"))


DROP_MISSING_RATE_STATE_SQL = f"""
SELECT record_id, location_desc, data_value FROM survey_rates
WHERE {sql_text.present_sql('data_value')} AND location_desc IS NOT NULL
"""


def fill_missing_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with NULL education, income and race replaced by placeholder labels."""
    raw = survey_rates(spark, data_dir)
    return (filters.fill_missing(raw, recipes.STRATUM_DEFAULTS)
            .select("record_id", "education", "income", "race_ethnicity"))


FILL_MISSING_STRATA_SQL = """
SELECT record_id, coalesce(education, 'Not Reported') AS education,
       coalesce(income, 'Unknown') AS income,
       coalesce(race_ethnicity, 'Not Specified') AS race_ethnicity
FROM survey_rates
"""

DISTINCT_COLUMNS = ["year_start", "location_desc", "question_id", "stratification_id1", "data_value"]


def distinct_projected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (year, place, question, stratum, rate) combinations."""
    raw = survey_rates(spark, data_dir)
    return filters.deduplicate(raw.select(*DISTINCT_COLUMNS))


DISTINCT_PROJECTED_ROWS_SQL = """
SELECT DISTINCT year_start, location_desc, question_id, stratification_id1, data_value
FROM survey_rates
"""


def global_tukey_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose rate lies inside the global Tukey fence (exact interpolated quartiles)."""
    raw = survey_rates(spark, data_dir).select("record_id", "data_value")
    return filters.filter_tukey(raw, "data_value")


GLOBAL_TUKEY_FILTER_SQL = f"""
WITH q AS (SELECT quantile_cont(data_value, 0.25) AS q1, quantile_cont(data_value, 0.75) AS q3
           FROM survey_rates WHERE {sql_text.present_sql('data_value')})
SELECT record_id, data_value FROM survey_rates, q
WHERE {sql_text.present_sql('data_value')}
  AND data_value >= q1 - 1.5 * (q3 - q1) AND data_value <= q3 + 1.5 * (q3 - q1)
"""


def normalize_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, topic and education with outer white space stripped and lower-cased."""
    raw = survey_rates(spark, data_dir)
    return raw.select("record_id", *[normalize(c).alias(c)
                                     for c in ("location_desc", "topic", "education")])


NORMALIZE_TEXT_COLUMNS_SQL = f"""
SELECT record_id, {sql_text.normalize_sql('location_desc')} AS location_desc,
       {sql_text.normalize_sql('topic')} AS topic, {sql_text.normalize_sql('education')} AS education
FROM survey_rates
"""

SCRUB_COLUMNS = ["location_desc", "education", "income", "race_ethnicity"]


def scrub_strata_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and strata reduced to lower-case ASCII letters, digits and spaces."""
    raw = survey_rates(spark, data_dir)
    return raw.select("record_id", *[scrub(c).alias(c) for c in SCRUB_COLUMNS])


SCRUB_STRATA_TEXT_SQL = f"""
SELECT record_id, {', '.join(f"{sql_text.scrub_sql(c)} AS {c}" for c in SCRUB_COLUMNS)}
FROM survey_rates
"""


# ---------------------------------------------------------------- cleaning recipes

def clean_release_unfenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app's cleaning of a release (no outlier step)."""
    return recipes.clean_app(survey_rates(spark, data_dir))


CLEAN_RELEASE_UNFENCED_SQL = sql_text.CLEAN_APP


def clean_education_release(spark: SparkSession, data_dir: str,
                            output: str | None = None) -> DataFrame:
    """Education-focused cleaning, saved as a Parquet table (overwriting)."""
    cleaned = recipes.clean_education(survey_rates(spark, data_dir))
    return materialize(cleaned, output_folder(spark, "clean_education_release", output))


CLEAN_EDUCATION_RELEASE_SQL = sql_text.CLEAN_EDUCATION


def clean_release_fenced(spark: SparkSession, data_dir: str, output: str | None = None,
                         exact: bool = False) -> DataFrame:
    """The batch cleaning: the app's cleaning plus the per-state median fence.

    Saves, under ``output``: ``missing_profile`` (missing share per column after the
    keyword filter and renames), ``cleaned`` (the fenced rows, overwriting) and the
    seeded 80/20 ``train`` and ``test`` tables. Returns the saved cleaned rows.
    """
    folder = output_folder(spark, "clean_release_fenced", output)
    raw = survey_rates(spark, data_dir)
    profile_missing(recipes.keyword_rows(raw)).write.mode("overwrite").parquet(f"{folder}/missing_profile")
    fenced = recipes.clean_fenced(raw, exact=exact, with_key=True)
    saved = materialize(fenced, f"{folder}/cleaned")
    split_by_key(saved).write.mode("overwrite").partitionBy("split").parquet(f"{folder}/split")
    return saved.select(*recipes.CLEAN_COLUMNS)


def state_fence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state of the app-cleaned rows: exact median, discrete quartiles, IQR, bounds."""
    cleaned = recipes.clean_app(survey_rates(spark, data_dir))
    return group_fence_stats(cleaned, ["state"], "obesity_rate", exact=True)


STATE_FENCE_STATS_SQL = f"""
WITH c AS ({sql_text.CLEAN_APP}),
s AS (SELECT state, count(*) AS rows, median(obesity_rate) AS median,
             quantile_disc(obesity_rate, 0.25) AS q1, quantile_disc(obesity_rate, 0.75) AS q3
      FROM c GROUP BY state)
SELECT state, rows, median, q1, q3, q3 - q1 AS iqr,
       median - 1.5 * (q3 - q1) AS lower, median + 1.5 * (q3 - q1) AS upper
FROM s
"""


def state_fence_filter_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-cleaned rows inside their state's exact median fence."""
    return recipes.clean_fenced(survey_rates(spark, data_dir), exact=True)


STATE_FENCE_FILTER_EXACT_SQL = f"""
WITH c AS ({sql_text.CLEAN_APP}),
s AS (SELECT state, median(obesity_rate) AS m,
             quantile_disc(obesity_rate, 0.75) - quantile_disc(obesity_rate, 0.25) AS iqr
      FROM c GROUP BY state)
SELECT c.* FROM c JOIN s USING (state)
WHERE obesity_rate >= m - 1.5 * iqr AND obesity_rate <= m + 1.5 * iqr
"""


# ---------------------------------------------------------------- per-state summaries

def state_rate_summary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per-state mean, median and mode of the education-focused cleaned rate, saved."""
    cleaned = recipes.clean_education(survey_rates(spark, data_dir))
    summary = summarize_states(cleaned)
    return materialize(summary, output_folder(spark, "state_rate_summary", output))


def summarize_states(cleaned: DataFrame) -> DataFrame:
    stats = group_summary(cleaned.where(F.col("state").isNotNull()), "obesity_rate", ["state"])
    return stats.select("state", F.col("mean").alias("mean_rate"),
                        F.col("median").alias("median_rate"), F.col("mode").alias("mode_rate"))


STATE_RATE_SUMMARY_SQL = f"""
WITH c AS ({sql_text.CLEAN_EDUCATION}),
f AS (SELECT state, obesity_rate, count(*) AS n FROM c WHERE state IS NOT NULL GROUP BY ALL),
m AS (SELECT state, min(obesity_rate) FILTER (WHERE n = top) AS mode_rate
      FROM (SELECT *, max(n) OVER (PARTITION BY state) AS top FROM f) GROUP BY state)
SELECT state, avg(obesity_rate) AS mean_rate, median(obesity_rate) AS median_rate,
       any_value(mode_rate) AS mode_rate
FROM c JOIN m USING (state) GROUP BY state
"""


def top_states_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All states ranked by mean education-focused cleaned rate, highest first."""
    cleaned = recipes.clean_education(survey_rates(spark, data_dir))
    return rank_states(cleaned)


def rank_states(cleaned: DataFrame) -> DataFrame:
    """One row per non-NULL state with its mean rate, row count and rank (1 = highest).

    The ranking window runs over the per-state aggregate (one row per state).
    """
    per_state = (cleaned.where(F.col("state").isNotNull())
                 .groupBy("state")
                 .agg(F.avg("obesity_rate").alias("mean_rate"), F.count(F.lit(1)).alias("row_count")))
    order = Window.orderBy(F.col("mean_rate").desc(), F.col("state").asc())
    return per_state.select(F.row_number().over(order).cast("int").alias("rank"),
                            "state", "mean_rate", "row_count")


TOP_STATES_BY_RATE_SQL = f"""
WITH c AS ({sql_text.CLEAN_EDUCATION})
SELECT CAST(row_number() OVER (ORDER BY avg(obesity_rate) DESC, state) AS INTEGER) AS rank,
       state, avg(obesity_rate) AS mean_rate, count(*) AS row_count
FROM c WHERE state IS NOT NULL GROUP BY state
"""


# ---------------------------------------------------------------- saved splits and text

def split_by_key(df: DataFrame, key: str = recipes.ROW_KEY, test_percent: int = 20,
                 seed: int = 42) -> DataFrame:
    """Add ``split``: 'test' when the seeded MD5 bucket of ``key`` is in the top percent."""
    return keyed_split(df, key, test_percent, seed)


def write_train_test_split(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Save the fenced cleaned rows as headered-text train and test datasets; count each.

    The split is a seeded hash of each row's key, so it depends on the row's values
    only, never on its position or the partitioning.
    """
    folder = output_folder(spark, "write_train_test_split", output)
    fenced = recipes.clean_fenced(survey_rates(spark, data_dir), with_key=True)
    split = materialize(split_by_key(fenced), f"{folder}/assigned")
    for part in ("train", "test"):
        write_csv(split.where(F.col("split") == part).select(*recipes.CLEAN_COLUMNS), f"{folder}/{part}")
    train = read_csv(spark, f"{folder}/train", CLEANED_RELEASE).select(F.lit("train").alias("split"))
    test = read_csv(spark, f"{folder}/test", CLEANED_RELEASE).select(F.lit("test").alias("split"))
    return train.unionByName(test).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def cleaned_text_round_trip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the app-cleaned rows as headered CSV and read them back with declared types."""
    folder = output_folder(spark, "cleaned_text_round_trip", output)
    write_csv(recipes.clean_app(survey_rates(spark, data_dir)), folder)
    return read_csv(spark, folder, CLEANED_RELEASE)


CLEANED_TEXT_ROUND_TRIP_SQL = f"""
SELECT year, nullif(state, '') AS state, nullif(topic, '') AS topic, nullif(question, '') AS question,
       obesity_rate, nullif(education, '') AS education, nullif(income, '') AS income,
       nullif(race_ethnicity, '') AS race_ethnicity
FROM ({sql_text.CLEAN_APP})
"""
