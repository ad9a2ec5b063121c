"""What really changed between survey years, and in which years the survey has holes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateframe.functions.numeric import is_missing
from rateframe.plans.comparisons import CLOSE, usable_rates
from rateframe.sources.tables import survey_locations, survey_questions, survey_rates

SERIES = ["location_id", "question_id", "stratification_id1"]
FIRST_YEAR, LAST_YEAR = 2010, 2023
#: |z| above which a change is significant at the 5 % level.
SIGNIFICANT_Z = 1.96


def significant_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each place's, question's and stratum's rate since the survey year before.

    Rates weigh records by their sample size. ``z`` divides the change by its sampling error,
    so small samples need larger changes to count as ``significant``. Without any sampling
    error (rates of 0 or 100) ``z`` is NULL and every change is significant."""
    asked = usable_rates(survey_rates(spark, data_dir).where("sample_size > 0"), "sample_size", *SERIES)
    total = F.sum("sample_size")
    yearly = asked.groupBy(*SERIES, F.col("year_start").alias("year")).agg(
        total.alias("n"), (F.sum(F.col("data_value") * F.col("sample_size")) / total).alias("rate"))
    years = Window.partitionBy(*SERIES).orderBy("year")  # one row a year
    pairs = yearly.withColumns({f"previous_{name}": F.lag(name).over(years) for name in ("year", "rate", "n")}).where("previous_year IS NOT NULL")
    change = F.col("rate") - F.col("previous_rate")
    error = F.sqrt(sum(F.col(rate) * (100 - F.col(rate)) / F.col(n) for rate, n in (("rate", "n"), ("previous_rate", "previous_n"))))
    scored = pairs.withColumn("change", F.when(F.abs(change) < CLOSE, 0.0).otherwise(change)).withColumn("z", F.try_divide("change", error))
    return scored.select(*SERIES, "year", "previous_year", "rate", "previous_rate", "change", "z",
                         F.coalesce(F.abs("z") > SIGNIFICANT_Z, F.col("change") != 0).alias("significant"))


SIGNIFICANT_RATE_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) * FROM survey_rates
           WHERE data_value BETWEEN 0 AND 100 AND NOT isnan(data_value) AND year_start BETWEEN 2010 AND 2023 AND sample_size > 0),
y AS (SELECT location_id, question_id, stratification_id1, year_start AS year, sum(sample_size) AS n,
             sum(data_value * sample_size) / sum(sample_size) AS rate FROM r GROUP BY ALL),
p AS (SELECT *, lag(year) OVER w AS previous_year, lag(rate) OVER w AS previous_rate, lag(n) OVER w AS m
      FROM y WINDOW w AS (PARTITION BY location_id, question_id, stratification_id1 ORDER BY year)),
c AS (SELECT *, CASE WHEN abs(rate - previous_rate) < 1e-9 THEN 0 ELSE rate - previous_rate END AS change,
             sqrt(rate * (100 - rate) / n + previous_rate * (100 - previous_rate) / m) AS error
      FROM p WHERE previous_year IS NOT NULL)
SELECT location_id, question_id, stratification_id1, year, previous_year, rate, previous_rate, change,
       change / nullif(error, 0) AS z, coalesce(abs(change / nullif(error, 0)) > 1.96, change <> 0) AS significant
FROM c
"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of years in which a place, question and stratum has no usable rate.

    All places and questions of the catalogues count with every stratum the survey uses, so
    combinations it never covered show up as one long run. ``withheld_years`` of a run are
    those whose records came without a rate; the others have no record or an invalid one."""
    year = F.col("year_start")
    within, usable = year.between(FIRST_YEAR, LAST_YEAR), F.col("data_value").between(0, 100)
    seen = survey_rates(spark, data_dir).groupBy(*SERIES).agg(
        F.collect_set(F.when(within & usable, year)).alias("covered"),  # 14 years at most
        F.collect_set(F.when(within & is_missing("data_value"), year)).alias("withheld")).checkpoint()
    questions = survey_questions(spark, data_dir).agg(F.collect_set("question_id").alias("questions"))  # one row
    strata = seen.agg(F.collect_set("stratification_id1").alias("strata"))  # one row
    places = survey_locations(spark, data_dir).where("location_id IS NOT NULL").select("location_id").distinct()
    series = (places.crossJoin(F.broadcast(questions)).crossJoin(F.broadcast(strata))
              .select("location_id", F.explode("questions").alias("question_id"), "strata")
              .select("location_id", "question_id", F.explode("strata").alias("stratification_id1")))
    none = F.array().cast("array<int>")
    years = series.join(seen, SERIES, "left").select(*SERIES, F.coalesce("covered", none).alias("covered"), F.coalesce("withheld", none).alias("withheld"))
    open_years = years.withColumn("holes", F.array_except(F.sequence(F.lit(FIRST_YEAR), F.lit(LAST_YEAR)), "covered"))
    starts = open_years.withColumn("first_year", F.explode(F.filter("holes", lambda hole: ~F.array_contains("holes", hole - 1))))
    next_covered = F.array_min(F.filter("covered", lambda covered: covered > F.col("first_year")))
    runs = starts.withColumn("last_year", F.coalesce(next_covered - 1, F.lit(LAST_YEAR)))
    return runs.select(*SERIES, "first_year", "last_year", (F.col("last_year") - F.col("first_year") + 1).alias("years"),
                       F.size(F.filter("withheld", lambda hole: hole.between(F.col("first_year"), F.col("last_year")))).alias("withheld_years"))


COVERAGE_GAPS_SQL = """
WITH s AS (SELECT * FROM (SELECT DISTINCT location_id FROM survey_locations WHERE location_id IS NOT NULL),
                         (SELECT DISTINCT question_id FROM survey_questions WHERE question_id IS NOT NULL),
                         (SELECT DISTINCT stratification_id1 FROM survey_rates WHERE stratification_id1 IS NOT NULL),
                         (SELECT CAST(unnest(range(2010, 2024)) AS INTEGER) AS year)),
r AS (SELECT location_id, question_id, stratification_id1, year_start AS year,
             coalesce(bool_or(data_value BETWEEN 0 AND 100 AND NOT isnan(data_value)), false) AS covered,
             bool_or(data_value IS NULL OR isnan(data_value)) AS withheld
      FROM survey_rates GROUP BY ALL),
h AS (SELECT s.*, coalesce(withheld, false) AS withheld,
             s.year - row_number() OVER (PARTITION BY s.location_id, s.question_id, s.stratification_id1 ORDER BY s.year) AS run
      FROM s LEFT JOIN r USING (location_id, question_id, stratification_id1, year) WHERE NOT coalesce(covered, false))
SELECT location_id, question_id, stratification_id1, min(year) AS first_year, max(year) AS last_year,
       CAST(count(*) AS INTEGER) AS years, CAST(count(*) FILTER (withheld) AS INTEGER) AS withheld_years
FROM h GROUP BY location_id, question_id, stratification_id1, run
"""
