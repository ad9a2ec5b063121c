"""Shared fragments of the reference SQL (DuckDB dialect) that tests run beside the jobs.

DuckDB's regular expressions (RE2) have no Unicode white-space class, so it is
spelled out: ASCII white space plus the Unicode White_Space characters.
"""

# Unicode white space as an RE2 character class body.
UNICODE_SPACE = r"\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def has_text_sql(col: str) -> str:
    return f"coalesce(regexp_matches({col}, '[^{UNICODE_SPACE}]'), false)"


def normalize_sql(col: str) -> str:
    return f"lower(regexp_replace({col}, '^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$', '', 'g'))"


def scrub_sql(col: str) -> str:
    return f"trim(lower(regexp_replace({col}, '[^a-zA-Z0-9 ]', '', 'g')), ' ')"


def present_sql(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}))"


KEYWORD_MATCH = " OR ".join(
    f"coalesce(strpos({c}, '{k}') > 0, false)"
    for c in ("topic", "question") for k in ("Obesity", "Overweight", "BMI", "Weight Status"))

EDUCATION_ROWS = f"""
  SELECT DISTINCT year_end AS year, location_desc AS state, data_value AS obesity_rate,
         education AS education_level
  FROM survey_rates
  WHERE coalesce(regexp_matches(topic, '(?i)weight|obesity'), false) AND {has_text_sql('education')}
"""

CLEAN_EDUCATION = f"""
  WITH base AS ({EDUCATION_ROWS}),
  q AS (SELECT quantile_cont(obesity_rate, 0.25) AS q1, quantile_cont(obesity_rate, 0.75) AS q3
        FROM base WHERE {present_sql('obesity_rate')})
  SELECT year, {normalize_sql('state')} AS state, obesity_rate,
         {normalize_sql('education_level')} AS education_level
  FROM base, q
  WHERE {present_sql('obesity_rate')}
    AND obesity_rate >= q1 - 1.5 * (q3 - q1) AND obesity_rate <= q3 + 1.5 * (q3 - q1)
"""

CLEAN_APP = f"""
  WITH base AS (
    SELECT DISTINCT year_start AS year, location_desc AS state, topic, question,
           data_value AS obesity_rate,
           coalesce(education, 'Not Reported') AS education,
           coalesce(income, 'Unknown') AS income,
           coalesce(race_ethnicity, 'Not Specified') AS race_ethnicity
    FROM survey_rates
    WHERE ({KEYWORD_MATCH}) AND {present_sql('data_value')} AND location_desc IS NOT NULL
      AND data_value >= 0 AND data_value <= 100 AND year_start > 2009 AND year_start < 2024
  )
  SELECT year, {scrub_sql('state')} AS state, topic, question, obesity_rate,
         {scrub_sql('education')} AS education, {scrub_sql('income')} AS income,
         {scrub_sql('race_ethnicity')} AS race_ethnicity
  FROM base
"""
