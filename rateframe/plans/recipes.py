"""The three cleaning recipes for a raw survey release.

Step order is part of the meaning: each recipe removes repeats after projecting and
before normalising text, so rows differing only in case or padding both survive.

* ``clean_education``: weight and obesity rows with an education stratum, four
  columns keyed on the end year, global Tukey fence, trimmed and lower-cased text.
* ``clean_app``: the app's cleaning; obesity rows by keyword, missing strata filled,
  invalid rates and years removed, repeats dropped, strata text scrubbed.
* ``clean_fenced``: the batch cleaning; ``clean_app`` plus a per-state fence around
  the median.

Where a recipe reads its reduced rows twice (statistics, then the rows) it cuts the
lineage with ``DataFrame.checkpoint()``, which writes to the session's checkpoint
folder; set ``spark.checkpoint.dir`` to a shared folder on a cluster.

With ``with_key=True`` a ``row_key`` column is added: an MD5 of the row's values
before text normalisation. Rows are unique at that point, so the key identifies a
cleaned row stably across runs and partitionings; seeded splits use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateframe.functions.hashing import content_key
from rateframe.functions.numeric import present
from rateframe.functions.text import contains_any, has_text, matches_ignore_case, normalize, scrub
from rateframe.operators.fences import filter_group_fence
from rateframe.operators.filters import deduplicate, filter_tukey

# Case-sensitive keywords that mark a row as obesity-related (topic or question).
OBESITY_KEYWORDS = ("Obesity", "Overweight", "BMI", "Weight Status")
# Case-insensitive topic pattern of the education-focused recipe.
WEIGHT_TOPIC_PATTERN = "weight|obesity"
# Placeholders for missing strata.
STRATUM_DEFAULTS = {"education": "Not Reported", "income": "Unknown",
                    "race_ethnicity": "Not Specified"}

CLEAN_COLUMNS = ["year", "state", "topic", "question", "obesity_rate",
                 "education", "income", "race_ethnicity"]
SCRUBBED_COLUMNS = ["state", "education", "income", "race_ethnicity"]
EDUCATION_COLUMNS = ["year", "state", "obesity_rate", "education_level"]
ROW_KEY = "row_key"


def keyword_rows(raw: DataFrame, *also: str) -> DataFrame:
    """Obesity rows by keyword, projected and renamed to the cleaned column names, after any
    columns named in ``also``."""
    return (raw.where(contains_any(["topic", "question"], list(OBESITY_KEYWORDS)))
               .select(*also,
                       F.col("year_start").alias("year"),
                       F.col("location_desc").alias("state"),
                       "topic", "question",
                       F.col("data_value").alias("obesity_rate"),
                       "education", "income", "race_ethnicity"))


def fill_strata(df: DataFrame) -> DataFrame:
    """Missing strata with their placeholders."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in STRATUM_DEFAULTS.items()})


def repaired_rows(raw: DataFrame, *also: str) -> DataFrame:
    """``keyword_rows`` with missing rates and places dropped, strata filled, ranges kept.

    Valid rows: rate present and within 0 to 100, year from 2010 to 2023.
    """
    df = keyword_rows(raw, *also)
    df = df.where(present("obesity_rate") & F.col("state").isNotNull())
    return fill_strata(df).where((F.col("obesity_rate") >= 0) & (F.col("obesity_rate") <= 100)
                    & (F.col("year") > 2009) & (F.col("year") < 2024))


def clean_app(raw: DataFrame, with_key: bool = False) -> DataFrame:
    """The app's cleaning: no outlier step. Eight columns (plus ``row_key`` on request)."""
    df = deduplicate(repaired_rows(raw))
    if with_key:
        df = df.withColumn(ROW_KEY, content_key(CLEAN_COLUMNS))
    return df.withColumns({c: scrub(c) for c in SCRUBBED_COLUMNS})


def clean_fenced(raw: DataFrame, exact: bool = False, k: float = 1.5,
                 with_key: bool = False) -> DataFrame:
    """The batch cleaning: ``clean_app`` plus the per-state median fence.

    Quartiles are approximate (rank error at most n/10000) unless ``exact``. The
    cleaned rows feed both the fence statistics and the fenced rows, so they are
    checkpointed once (the release is scanned and de-duplicated a single time).
    """
    cleaned = clean_app(raw, with_key).checkpoint()
    return filter_group_fence(cleaned, ["state"], "obesity_rate", k, exact)


def education_rows(raw: DataFrame) -> DataFrame:
    """Weight or obesity rows with an education stratum, four columns, deduplicated."""
    df = raw.where(matches_ignore_case("topic", WEIGHT_TOPIC_PATTERN) & has_text("education"))
    df = df.select(F.col("year_end").alias("year"),
                   F.col("location_desc").alias("state"),
                   F.col("data_value").alias("obesity_rate"),
                   F.col("education").alias("education_level"))
    return deduplicate(df)


def clean_education(raw: DataFrame, k: float = 1.5, with_key: bool = False) -> DataFrame:
    """Education-focused cleaning with the global Tukey fence on the rate.

    The de-duplicated education rows feed both the quartiles and the fenced rows, so
    they are checkpointed once (the release is scanned a single time).
    """
    df = filter_tukey(education_rows(raw).checkpoint(), "obesity_rate", k)
    if with_key:
        df = df.withColumn(ROW_KEY, content_key(EDUCATION_COLUMNS))
    return df.withColumns({"state": normalize("state"),
                           "education_level": normalize("education_level")})
