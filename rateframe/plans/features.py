"""Feature jobs: category codes, indicator vectors, scaled rates, labels, weights, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateframe.functions.hashing import seeded_bucket
from rateframe.functions.labels import threshold_label
from rateframe.operators import encoders
from rateframe.operators.splits import exact_holdout, keyed_split
from rateframe.plans import recipes, sql_text
from rateframe.sources.tables import survey_rates

APP_CODE_COLUMNS = ["education", "state", "income", "race_ethnicity"]
ONE_HOT_COLUMNS = ["education", "income", "race_ethnicity"]


def alphabetical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education levels of the education-focused cleaned rows coded 0..n-1 alphabetically."""
    cleaned = recipes.clean_education(survey_rates(spark, data_dir))
    return encoders.alphabetical_codes(cleaned, "education_level")


ALPHABETICAL_CODES_SQL = f"""
SELECT education_level, CAST(row_number() OVER (ORDER BY education_level) - 1 AS INTEGER) AS code,
       count(*) AS rows
FROM ({sql_text.CLEAN_EDUCATION}) WHERE education_level IS NOT NULL GROUP BY education_level
"""


def frequency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered codes of education, state, income and race of the app-cleaned rows."""
    cleaned = recipes.clean_app(survey_rates(spark, data_dir))
    return encoders.frequency_codes(cleaned, APP_CODE_COLUMNS)


FREQUENCY_CODES_SQL = f"""
WITH c AS ({sql_text.CLEAN_APP}),
l AS ({' UNION ALL '.join(f"SELECT '{col}' AS column_name, {col} AS value FROM c" for col in APP_CODE_COLUMNS)}),
k AS (SELECT column_name, value, count(*) AS rows FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, rows,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS INTEGER) AS code
FROM k
UNION ALL
SELECT column_name, NULL, 0, CAST(count(*) AS INTEGER) FROM k GROUP BY column_name
"""


def one_hot_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of education, income and race codes (last code dropped), per row."""
    cleaned = recipes.clean_app(survey_rates(spark, data_dir)).select(*ONE_HOT_COLUMNS).checkpoint()
    return encoders.one_hot_arrays(cleaned, ONE_HOT_COLUMNS)


def zscore_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education-focused cleaned rate standardised with the population deviation."""
    cleaned = recipes.clean_education(survey_rates(spark, data_dir))
    return encoders.zscore(cleaned, "obesity_rate", "z").select(*recipes.EDUCATION_COLUMNS, "z")


ZSCORE_RATE_SQL = f"""
WITH c AS ({sql_text.CLEAN_EDUCATION}),
s AS (SELECT avg(obesity_rate) AS m, stddev_pop(obesity_rate) AS sd FROM c)
SELECT year, state, obesity_rate, education_level,
       CASE WHEN sd = 0 THEN 0.0 ELSE (obesity_rate - m) / sd END AS z
FROM c, s
"""


def minmax_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-cleaned rate scaled to [0, 1] by its minimum and maximum."""
    cleaned = recipes.clean_app(survey_rates(spark, data_dir)).select("state", "obesity_rate").checkpoint()
    return encoders.minmax(cleaned, "obesity_rate", "scaled").select("state", "obesity_rate", "scaled")


MINMAX_RATE_SQL = f"""
WITH c AS ({sql_text.CLEAN_APP}),
s AS (SELECT min(obesity_rate) AS lo, max(obesity_rate) AS hi FROM c)
SELECT state, obesity_rate,
       CASE WHEN hi = lo THEN 0.5 ELSE (obesity_rate - lo) / (hi - lo) END AS scaled
FROM c, s
"""


def equal_width_rate_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three equal-width, right-closed classes of the education-focused cleaned rate."""
    cleaned = recipes.clean_education(survey_rates(spark, data_dir))
    return encoders.equal_width_codes(cleaned, "obesity_rate", 3).select(
        "obesity_rate", "education_level", "band_code")


EQUAL_WIDTH_RATE_BINS_SQL = f"""
WITH c AS ({sql_text.CLEAN_EDUCATION}),
s AS (SELECT min(obesity_rate) AS lo, max(obesity_rate) AS hi FROM c)
SELECT obesity_rate, education_level,
       CAST(CASE WHEN hi = lo THEN 1
            ELSE (obesity_rate > lo + 1 * (hi - lo) / 3)::INT + (obesity_rate > lo + 2 * (hi - lo) / 3)::INT END
            AS INTEGER) AS band_code
FROM c, s
"""


def median_split_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when an education-focused cleaned rate is strictly above the table's median."""
    cleaned = recipes.clean_education(survey_rates(spark, data_dir))
    return encoders.median_label(cleaned, "obesity_rate", "label").select(
        "obesity_rate", "education_level", "label")


MEDIAN_SPLIT_LABEL_SQL = f"""
WITH c AS ({sql_text.CLEAN_EDUCATION}), s AS (SELECT median(obesity_rate) AS m FROM c)
SELECT obesity_rate, education_level, CAST(obesity_rate > m AS INTEGER) AS label FROM c, s
"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights N / (K * class rows) of the high-obesity label of the app-cleaned rows."""
    cleaned = recipes.clean_app(survey_rates(spark, data_dir))
    labelled = cleaned.select(threshold_label("obesity_rate", 35.0, inclusive=False).alias("label"))
    return encoders.balanced_weights(labelled, "label")


BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT CAST(obesity_rate > 35 AS INTEGER) AS label FROM ({sql_text.CLEAN_APP})),
k AS (SELECT label, count(*) AS rows FROM c GROUP BY label)
SELECT label, rows, (SELECT sum(rows) FROM k) / ((SELECT count(*) FROM k) * rows) AS weight FROM k
"""


def keyed_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 assignment of each record by a seeded hash of record_id."""
    records = survey_rates(spark, data_dir).select("record_id").distinct().checkpoint()
    with_bucket = records.withColumn("bucket", seeded_bucket("record_id", 42))
    return keyed_split(with_bucket, "record_id", 20, 42)


KEYED_RANDOM_SPLIT_SQL = """
SELECT record_id, bucket, CASE WHEN bucket >= 80 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT record_id,
             CAST(CAST(('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 AS INTEGER)
               AS bucket
      FROM survey_rates)
"""


def exact_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(N/5) records held out, the first in seeded hash order."""
    records = survey_rates(spark, data_dir).select("record_id").distinct()
    return exact_holdout(records, "record_id", 0.2, 42)


EXACT_HOLDOUT_SPLIT_SQL = """
WITH r AS (SELECT DISTINCT record_id FROM survey_rates),
o AS (SELECT record_id, row_number() OVER (ORDER BY md5('42:' || CAST(record_id AS VARCHAR)), record_id) AS pos,
             count(*) OVER () AS n FROM r)
SELECT record_id, CASE WHEN pos <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM o
"""


def assembled_app_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency codes of the four strata, min-max scaled, as the app model's feature list."""
    cleaned = recipes.clean_app(survey_rates(spark, data_dir)).select(*APP_CODE_COLUMNS, "obesity_rate").checkpoint()
    scored = encoders.scaled_frequency_codes(cleaned, APP_CODE_COLUMNS, "features")
    return scored.select(*APP_CODE_COLUMNS, "obesity_rate", "features")


ASSEMBLED_APP_FEATURES_SQL = f"""
WITH c AS ({sql_text.CLEAN_APP}),
{', '.join(f'''k_{col} AS (SELECT {col} AS v, row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 AS code
                 FROM c GROUP BY {col})''' for col in APP_CODE_COLUMNS)},
coded AS (SELECT c.*, {', '.join(f'k_{col}.code AS code_{col}' for col in APP_CODE_COLUMNS)}
          FROM c {' '.join(f'JOIN k_{col} ON c.{col} = k_{col}.v' for col in APP_CODE_COLUMNS)}),
s AS (SELECT {', '.join(f'min(code_{col}) AS lo_{col}, max(code_{col}) AS hi_{col}' for col in APP_CODE_COLUMNS)} FROM coded)
SELECT {', '.join(APP_CODE_COLUMNS)}, obesity_rate,
       [{', '.join(f'CASE WHEN hi_{col} = lo_{col} THEN 0.5 ELSE (code_{col} - lo_{col}) / (hi_{col} - lo_{col}) END'
                   for col in APP_CODE_COLUMNS)}] AS features
FROM coded, s
"""
