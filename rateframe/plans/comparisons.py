"""Comparisons between places, years and groups of the survey, each from one reduced read.

Records are reduced to means per place, question, stratum or year before they meet anything
else, so a place that holds a large part of all records is no larger than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rateframe.functions.numeric import present
from rateframe.functions.text import contains_any
from rateframe.operators.joins import attach
from rateframe.plans import recipes, sql_text
from rateframe.sources.tables import survey_locations, survey_rates

#: Means closer than this are equal.
CLOSE = 1e-9


def usable_rates(raw: DataFrame, *columns: str) -> DataFrame:
    """One row per record with a rate from 0 to 100 and a start year from 2010 to 2023:
    ``record_id``, ``data_value``, ``year_start`` and ``columns``. Copies of a record are equal."""
    kept = raw.where(present("data_value") & F.col("data_value").between(0, 100) & F.col("year_start").between(2010, 2023))
    return kept.select("record_id", "data_value", "year_start", *columns).dropDuplicates(["record_id"])


def obesity_records(raw: DataFrame, *columns: str) -> DataFrame:
    """``usable_rates`` of the questions about obesity."""
    return usable_rates(raw.where(contains_any(["topic", "question"], list(recipes.OBESITY_KEYWORDS))), *columns)


OBESITY_RECORDS = f"""
  SELECT DISTINCT ON (record_id) * FROM survey_rates
  WHERE ({sql_text.KEYWORD_MATCH}) AND {sql_text.present_sql('data_value')} AND data_value BETWEEN 0 AND 100
    AND year_start BETWEEN 2010 AND 2023
"""


def state_rate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of each state's yearly mean rate, in percentage points a year.

    Every year weighs the same; years without rows are skipped. One year has no slope."""
    rows = recipes.clean_app(survey_rates(spark, data_dir))
    means = rows.groupBy("state", "year").agg(F.avg("obesity_rate").alias("mean"))
    return means.groupBy("state").agg(
        F.count(F.lit(1)).alias("years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("mean", "year").alias("first_mean"), F.max_by("mean", "year").alias("last_mean"),
        F.regr_slope("mean", "year").alias("slope"))


STATE_RATE_TRENDS_SQL = f"""
WITH m AS (SELECT state, year, avg(obesity_rate) AS mean FROM ({sql_text.CLEAN_APP}) GROUP BY ALL)
SELECT state, count(*) AS years, min(year) AS first_year, max(year) AS last_year, arg_min(mean, year) AS first_mean,
       arg_max(mean, year) AS last_mean, CASE WHEN count(*) > 1 THEN regr_slope(mean, year) END AS slope
FROM m GROUP BY state
"""


def state_gap_to_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gap of each place to the nation over the cells (year, question, stratum) both have.

    Each cell weighs the same, however many records it holds."""
    places = survey_locations(spark, data_dir).select("location_id", "location_desc", "is_aggregate")
    cell = ["year_start", "question_id", "stratification_id1"]
    records = obesity_records(survey_rates(spark, data_dir), "location_id", "question_id", "stratification_id1")
    sums = [F.sum("data_value").alias("total"), F.count(F.lit(1)).alias("n")]
    means = attach(records.groupBy("location_id", *cell).agg(*sums), places, ["location_id"]).checkpoint()
    nation = means.where("is_aggregate").groupBy(*cell).agg((F.sum("total") / F.sum("n")).alias("national"))
    gap = F.col("total") / F.col("n") - F.col("national")
    gaps = means.where(~F.coalesce("is_aggregate", F.lit(False))).join(nation, cell).withColumn("gap", gap)
    return gaps.groupBy("location_id", "location_desc").agg(
        F.count(F.lit(1)).alias("cells"), F.count_if(F.col("gap") > CLOSE).alias("cells_above"), F.avg("gap").alias("mean_gap"))


STATE_GAP_TO_NATION_SQL = f"""
WITH r AS (SELECT o.*, l.location_desc AS place, coalesce(l.is_aggregate, false) AS national
           FROM ({OBESITY_RECORDS}) o JOIN survey_locations l ON o.location_id = l.location_id),
n AS (SELECT year_start, question_id, stratification_id1, avg(data_value) AS mean FROM r WHERE national GROUP BY ALL),
p AS (SELECT location_id, place, year_start, question_id, stratification_id1, avg(data_value) AS mean
      FROM r WHERE NOT national GROUP BY ALL)
SELECT location_id, place AS location_desc, count(*) AS cells, count(*) FILTER (p.mean - n.mean > 1e-9) AS cells_above,
       avg(p.mean - n.mean) AS mean_gap
FROM p JOIN n USING (year_start, question_id, stratification_id1) GROUP BY location_id, place
"""


def stratum_disparities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups with the highest and the lowest mean rate per place, question and kind of stratum.

    Means closer than 1e-9 count as equal, and of equal groups the first id is named."""
    kind = ["location_id", "question_id", "stratification_category_id1"]
    records = obesity_records(survey_rates(spark, data_dir), *kind, "stratification_id1")
    means = records.groupBy(*kind, "stratification_id1").agg(F.avg("data_value").alias("mean"))
    peers = Window.partitionBy(*kind)  # the groups of one kind of stratum
    named = F.struct(F.col("stratification_id1").alias("id"), "mean")
    ends = means.withColumns({"top": F.max("mean").over(peers), "bottom": F.min("mean").over(peers)}).groupBy(*kind).agg(
        F.min(F.when(F.col("mean") > F.col("top") - CLOSE, named)).alias("high"),
        F.min(F.when(F.col("mean") < F.col("bottom") + CLOSE, named)).alias("low"), F.count(F.lit(1)).alias("groups"))
    return ends.where("groups > 1").select(
        *kind, F.col("high.id").alias("highest"), F.col("high.mean").alias("highest_mean"), F.col("low.id").alias("lowest"),
        F.col("low.mean").alias("lowest_mean"), (F.col("high.mean") - F.col("low.mean")).alias("gap"))


STRATUM_DISPARITIES_SQL = f"""
WITH m AS (SELECT location_id, question_id, stratification_category_id1, stratification_id1, avg(data_value) AS mean
           FROM ({OBESITY_RECORDS}) GROUP BY ALL),
e AS (SELECT *, max(mean) OVER w AS top, min(mean) OVER w AS bottom, count(*) OVER w AS peers FROM m
      WINDOW w AS (PARTITION BY location_id, question_id, stratification_category_id1)),
h AS (SELECT location_id, question_id, stratification_category_id1,
             min(stratification_id1) FILTER (mean > top - 1e-9) AS highest,
             arg_min(mean, stratification_id1) FILTER (mean > top - 1e-9) AS highest_mean,
             min(stratification_id1) FILTER (mean < bottom + 1e-9) AS lowest,
             arg_min(mean, stratification_id1) FILTER (mean < bottom + 1e-9) AS lowest_mean
      FROM e WHERE peers > 1 GROUP BY ALL)
SELECT *, highest_mean - lowest_mean AS gap FROM h
"""
