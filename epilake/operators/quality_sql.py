"""Reference SQL (DuckDB dialect) for the monitoring, policy and profiling queries."""

from __future__ import annotations

from epilake.operators.gold_sql import ENRICHED_SQL, FACT_SQL, percent_sql
from epilake.operators.silver_sql import SILVER_CASES_SQL, SILVER_HOSPITAL_SQL, \
    SILVER_TESTS_SQL, SILVER_VACCINATION_SQL, code_sql

DAILY = ("case_reports", "test_reports", "hospital_reports", "vaccination_reports")
PROFILED = (*DAILY, "country_indicators")

NULL_KEY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE iso_code IS NULL OR date IS NULL) "
    f"AS null_key_rows FROM {t}" for t in DAILY)

SCRUB_INDICATOR_NUMBERS_SQL = """
SELECT column_name, raw_text,
  CASE WHEN regexp_full_match(s, '-?(\\d+\\.?\\d*|\\.\\d+)') THEN TRY_CAST(s AS DOUBLE) END AS value
FROM (SELECT DISTINCT column_name, raw_text,
        regexp_replace(raw_text, '[^0-9.\\-]', '', 'g') AS s
      FROM (SELECT 'population_density' AS column_name, population_density AS raw_text
            FROM country_indicators
            UNION ALL SELECT 'gdp_per_capita', gdp_per_capita FROM country_indicators)
      WHERE raw_text IS NOT NULL)"""

REPORTING_GAPS_SQL = f"""
SELECT iso_code, min(date) AS first_date, max(date) AS last_date, count(*) AS report_days,
  CAST(datediff('day', min(date), max(date)) + 1 - count(*) AS BIGINT) AS missing_days,
  CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT iso_code, date,
        datediff('day', lag(date) OVER (PARTITION BY iso_code ORDER BY date), date) AS gap
      FROM ({SILVER_CASES_SQL}) c) g
GROUP BY iso_code"""

SOURCE_COVERAGE_SQL = f"""
WITH c AS (SELECT iso_code, date FROM ({SILVER_CASES_SQL}) x),
t AS (SELECT iso_code, date FROM ({SILVER_TESTS_SQL}) x),
h AS (SELECT iso_code, date FROM ({SILVER_HOSPITAL_SQL}) x),
v AS (SELECT iso_code, date FROM ({SILVER_VACCINATION_SQL}) x),
codes AS (SELECT iso_code FROM c UNION SELECT iso_code FROM t UNION SELECT iso_code FROM h
          UNION SELECT iso_code FROM v),
side AS (
  SELECT 't' AS s, t.iso_code, (c.date IS NOT NULL) AS on_case FROM t
    LEFT JOIN c ON c.iso_code = t.iso_code AND c.date = t.date
  UNION ALL SELECT 'h', h.iso_code, (c.date IS NOT NULL) FROM h
    LEFT JOIN c ON c.iso_code = h.iso_code AND c.date = h.date
  UNION ALL SELECT 'v', v.iso_code, (c.date IS NOT NULL) FROM v
    LEFT JOIN c ON c.iso_code = v.iso_code AND c.date = v.date)
SELECT k.iso_code,
  (SELECT count(*) FROM c WHERE c.iso_code = k.iso_code) AS case_days,
  (SELECT count(*) FROM side WHERE side.iso_code = k.iso_code AND s = 't' AND on_case) AS test_days,
  (SELECT count(*) FROM side WHERE side.iso_code = k.iso_code AND s = 'h' AND on_case) AS hosp_days,
  (SELECT count(*) FROM side WHERE side.iso_code = k.iso_code AND s = 'v' AND on_case) AS vax_days,
  (SELECT count(*) FROM side WHERE side.iso_code = k.iso_code AND s = 't' AND NOT on_case)
    AS tests_only_days,
  (SELECT count(*) FROM side WHERE side.iso_code = k.iso_code AND s = 'h' AND NOT on_case)
    AS hosp_only_days,
  (SELECT count(*) FROM side WHERE side.iso_code = k.iso_code AND s = 'v' AND NOT on_case)
    AS vax_only_days
FROM codes k"""

NEGATIVE_CORRECTIONS_SQL = f"""
SELECT iso_code,
  count(*) FILTER (WHERE new_cases < 0) AS neg_case_rows,
  CAST(coalesce(sum(new_cases) FILTER (WHERE new_cases < 0), 0) AS BIGINT) AS neg_case_sum,
  count(*) FILTER (WHERE new_deaths < 0) AS neg_death_rows,
  CAST(coalesce(sum(new_deaths) FILTER (WHERE new_deaths < 0), 0) AS BIGINT) AS neg_death_sum
FROM ({SILVER_CASES_SQL}) c GROUP BY iso_code
HAVING count(*) FILTER (WHERE new_cases < 0 OR new_deaths < 0) > 0"""

CUMULATIVE_CONSISTENCY_SQL = f"""
SELECT iso_code, count(*) AS rows,
  count(*) FILTER (WHERE checked) AS checked,
  count(*) FILTER (WHERE checked AND total_cases <> prev + new_cases) AS breaks
FROM (SELECT iso_code, total_cases, new_cases,
        lag(total_cases) OVER w AS prev,
        (row_number() OVER w > 1 AND total_cases IS NOT NULL AND new_cases IS NOT NULL
         AND lag(total_cases) OVER w IS NOT NULL) AS checked
      FROM ({SILVER_CASES_SQL}) c WINDOW w AS (PARTITION BY iso_code ORDER BY date)) r
GROUP BY iso_code"""

PEAK_WEEK_SQL = f"""
SELECT iso_code, min(date) FILTER (WHERE new_cases_7d = peak) AS peak_date,
  max(peak) AS peak_new_cases_7d
FROM (SELECT iso_code, date, new_cases_7d, max(new_cases_7d) OVER (PARTITION BY iso_code) AS peak
      FROM ({FACT_SQL}) f WHERE new_cases_7d IS NOT NULL) r
GROUP BY iso_code"""

CONTINENT_DAILY_TOTALS_SQL = f"""
SELECT continent, date,
  CAST(sum(coalesce(new_cases, 0)) AS BIGINT) AS new_cases,
  CAST(sum(coalesce(new_deaths, 0)) AS BIGINT) AS new_deaths,
  CAST(sum(coalesce(new_tests, 0)) AS BIGINT) AS new_tests,
  CAST(sum(coalesce(new_vaccinations, 0)) AS BIGINT) AS new_vaccinations,
  count(DISTINCT iso_code) AS n_locations
FROM ({FACT_SQL}) f GROUP BY continent, date"""

POPULATION_MISMATCH_SQL = f"""
SELECT iso_code, population, population_api, population_diff,
  {percent_sql('population_diff', 'population')} AS diff_pct
FROM ({ENRICHED_SQL}) e
WHERE population IS NOT NULL AND population_api IS NOT NULL AND population <> 0
ORDER BY abs(diff_pct) DESC NULLS LAST, iso_code"""

LAST_REPORTED_DATES_SQL = f"""
SELECT iso_code, max(date) AS last_date,
  max(date) FILTER (WHERE new_cases IS NOT NULL) AS last_case_date,
  max(date) FILTER (WHERE new_tests IS NOT NULL) AS last_test_date,
  max(date) FILTER (WHERE hosp_patients IS NOT NULL) AS last_hosp_date,
  max(date) FILTER (WHERE people_vaccinated IS NOT NULL) AS last_vax_date
FROM ({FACT_SQL}) f GROUP BY iso_code"""

PREVIEW_ROWS_SQL = f"""
SELECT iso_code, date, continent, country, total_cases, new_cases, total_deaths, new_deaths,
  total_cases_pm, total_deaths_pm
FROM ({SILVER_CASES_SQL}) c ORDER BY iso_code, date LIMIT 5"""

# Policy measures ------------------------------------------------------------------------

def policy_date_sql(n: str) -> str:
    """Numeric day stamp → calendar day, the unit chosen by size."""
    return (f"CASE WHEN {n} < 0 THEN NULL "
            f"WHEN {n} >= 1000000000000000000 THEN CAST(DATE '1970-01-01' + "
            f"CAST({n} // 86400000000000 AS INTEGER) AS DATE) "
            f"WHEN {n} >= 1000000000000 THEN CAST(DATE '1970-01-01' + "
            f"CAST({n} // 86400000 AS INTEGER) AS DATE) "
            f"WHEN {n} >= 1000000000 THEN CAST(DATE '1970-01-01' + "
            f"CAST({n} // 86400 AS INTEGER) AS DATE) "
            f"ELSE TRY_CAST(try_strptime(lpad(CAST({n} AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) END")


DECODE_POLICY_DATES_SQL = f"""
SELECT raw_date, {policy_date_sql('raw_date')} AS policy_date
FROM (SELECT DISTINCT CAST(date AS BIGINT) AS raw_date FROM policy_measures WHERE date IS NOT NULL)"""

_LEVELS = ["c1_school_closing", "c2_workplace_closing", "c3_cancel_public_events",
           "c4_restrictions_on_gatherings", "c6_stay_at_home_requirements",
           "h1_public_information_campaigns", "h2_testing_policy", "h3_contact_tracing"]


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


CLEAN_POLICY_MEASURES_SQL = f"""
SELECT * FROM (
  SELECT {code_sql('iso_code')} AS iso_code, {policy_date_sql('date')} AS date,
    {_nan('stringencyindex')} AS stringency_index,
    {', '.join(f'{_nan(c)} AS {c}' for c in _LEVELS)}, ingested_at
  FROM policy_measures) p
WHERE iso_code IS NOT NULL AND date IS NOT NULL"""

_VALUES = ["stringency_index", *_LEVELS]

UPSERT_POLICY_MEASURES_SQL = f"""
WITH c AS ({CLEAN_POLICY_MEASURES_SQL}),
newest AS (SELECT *, max(ingested_at) OVER (PARTITION BY iso_code, date) AS top FROM c)
SELECT iso_code, date, {', '.join(f'max({v}) AS {v}' for v in _VALUES)}, max(ingested_at) AS ingested_at
FROM newest WHERE ingested_at = top GROUP BY iso_code, date"""

LATE_POLICY_ARRIVALS_SQL = f"""
SELECT iso_code, count(*) AS n_rows, count(*) FILTER (WHERE delay > 30) AS n_late,
  CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT iso_code, datediff('day', date, CAST(ingested_at AS DATE)) AS delay
      FROM ({CLEAN_POLICY_MEASURES_SQL}) c) d
GROUP BY iso_code"""

WEEKLY_STRINGENCY_VS_CASES_SQL = f"""
WITH p AS (SELECT iso_code, CAST(date_trunc('week', date) AS DATE) AS week_start,
             avg(stringency_index) AS avg_stringency, count(*) AS policy_days
           FROM ({UPSERT_POLICY_MEASURES_SQL}) u GROUP BY 1, 2),
f AS (SELECT iso_code, CAST(date_trunc('week', date) AS DATE) AS week_start,
        CAST(sum(coalesce(new_cases, 0)) AS BIGINT) AS new_cases, count(*) AS case_days
      FROM ({FACT_SQL}) x GROUP BY 1, 2)
SELECT p.iso_code, p.week_start, p.avg_stringency, p.policy_days, f.new_cases, f.case_days
FROM p JOIN f ON p.iso_code = f.iso_code AND p.week_start = f.week_start"""

# Profiling ------------------------------------------------------------------------------


def profile_duplicates_sql(tables=PROFILED) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
        f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
        f"AS duplicate_rows" for t in tables)


PROFILE_DUPLICATES_SQL = profile_duplicates_sql()

APPROX_DISTINCT_LOCATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(DISTINCT {code_sql('iso_code')}) AS n_codes FROM {t}"
    for t in (*PROFILED, "policy_measures"))


def _schema(t: str) -> list[tuple[str, str]]:
    from epilake.sources.tables import schema_columns
    return schema_columns(t)


PROFILE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1} AS position, '{ty}' AS data_type, "
    f"(SELECT count(*) FROM {t}) AS row_count, {len(_schema(t))} AS column_count"
    for t in PROFILED for i, (c, ty) in enumerate(_schema(t)))

PROFILE_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if ty == "double" else "") + f") AS null_count FROM {t}"
    for t in PROFILED for c, ty in _schema(t))

_NUMERIC_LONG = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {t}"
    for t in PROFILED for c, ty in _schema(t) if ty == "double")
_NUMERIC_CATALOG = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name"
    for t in PROFILED for c, ty in _schema(t) if ty == "double")


def _interpolated(q: float) -> str:
    pos = f"((n - 1) * {q})"
    return (f"(SELECT CASE WHEN {pos} = floor({pos}) THEN v0 ELSE v0 + (v1 - v0) * ({pos} - floor({pos})) END "
            f"FROM (SELECT max(value) FILTER (WHERE rn = CAST(floor({pos}) AS BIGINT)) AS v0, "
            f"max(value) FILTER (WHERE rn = CAST(ceil({pos}) AS BIGINT)) AS v1 FROM ranked r "
            f"WHERE r.table_name = s.table_name AND r.column_name = s.column_name))")


PROFILE_NUMERIC_SQL = f"""
WITH vals AS (SELECT * FROM ({_NUMERIC_LONG}) l WHERE value IS NOT NULL AND NOT isnan(value)),
ranked AS (SELECT table_name, column_name, value,
             row_number() OVER (PARTITION BY table_name, column_name ORDER BY value) - 1 AS rn
           FROM vals),
s AS (SELECT c.table_name, c.column_name, count(v.value) AS n, avg(v.value) AS mean,
        stddev_samp(v.value) AS std, min(v.value) AS min, max(v.value) AS max
      FROM ({_NUMERIC_CATALOG}) c LEFT JOIN vals v
        ON v.table_name = c.table_name AND v.column_name = c.column_name
      GROUP BY c.table_name, c.column_name)
SELECT table_name, column_name, n, mean, std, min,
  {_interpolated(0.25)} AS p25, {_interpolated(0.5)} AS p50, {_interpolated(0.75)} AS p75, max
FROM s"""

_TEXT_LONG = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {t}"
    for t in PROFILED for c, ty in _schema(t) if ty == "string")
_TEXT_CATALOG = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name"
    for t in PROFILED for c, ty in _schema(t) if ty == "string")

PROFILE_CATEGORICAL_SQL = f"""
WITH counts AS (SELECT table_name, column_name, value, count(*) AS c
                FROM ({_TEXT_LONG}) l WHERE value IS NOT NULL GROUP BY ALL),
best AS (SELECT table_name, column_name, value, c,
           row_number() OVER (PARTITION BY table_name, column_name
                              ORDER BY c DESC, value) AS rk FROM counts)
SELECT k.table_name, k.column_name, coalesce(sum(x.c), 0) AS n, count(x.value) AS n_distinct,
  (SELECT value FROM best b WHERE b.table_name = k.table_name AND b.column_name = k.column_name
     AND rk = 1) AS top,
  coalesce((SELECT c FROM best b WHERE b.table_name = k.table_name
     AND b.column_name = k.column_name AND rk = 1), 0) AS freq
FROM ({_TEXT_CATALOG}) k LEFT JOIN counts x
  ON x.table_name = k.table_name AND x.column_name = k.column_name
GROUP BY k.table_name, k.column_name"""

COVERAGE_MILESTONES_SQL = f"""
SELECT iso_code, max(fully_vaccinated_coverage_pct) AS max_coverage_pct,
  min(date) FILTER (WHERE fully_vaccinated_coverage_pct >= 10) AS reached_10_pct,
  min(date) FILTER (WHERE fully_vaccinated_coverage_pct >= 25) AS reached_25_pct,
  min(date) FILTER (WHERE fully_vaccinated_coverage_pct >= 50) AS reached_50_pct,
  min(date) FILTER (WHERE fully_vaccinated_coverage_pct >= 70) AS reached_70_pct
FROM ({FACT_SQL}) f GROUP BY iso_code"""

TESTING_POSITIVITY_WEEKLY_SQL = f"""
SELECT iso_code, CAST(date_trunc('week', date) AS DATE) AS week_start,
  sum(new_tests) AS new_tests,
  CASE WHEN sum(new_tests) FILTER (WHERE positive_rate IS NOT NULL AND new_tests IS NOT NULL) <> 0
       THEN sum(positive_rate * new_tests) FILTER (WHERE positive_rate IS NOT NULL AND new_tests IS NOT NULL)
            / sum(new_tests) FILTER (WHERE positive_rate IS NOT NULL AND new_tests IS NOT NULL) END
    AS positive_rate,
  CAST(sum(coalesce(new_cases, 0)) AS BIGINT) AS new_cases,
  CASE WHEN sum(new_tests) <> 0 THEN sum(coalesce(new_cases, 0)) / sum(new_tests) END
    AS cases_per_test
FROM ({FACT_SQL}) f GROUP BY 1, 2"""

POLICY_CHANGE_POINTS_SQL = f"""
WITH latest AS ({UPSERT_POLICY_MEASURES_SQL}),
long AS ({" UNION ALL ".join(f"SELECT iso_code, date, '{c}' AS measure, {c} AS level FROM latest"
                             for c in _VALUES)}),
seq AS (SELECT *, lag(level) OVER (PARTITION BY iso_code, measure ORDER BY date) AS previous_level
        FROM long WHERE level IS NOT NULL)
SELECT iso_code, measure, date, previous_level, level FROM seq
WHERE previous_level IS NOT NULL AND level <> previous_level"""

HOSPITAL_PRESSURE_LAG_SQL = f"""
SELECT * FROM (
  SELECT iso_code, date, hosp_patients, new_cases_7d,
    lag(new_cases_7d, 7) OVER (PARTITION BY iso_code ORDER BY date) AS new_cases_7d_lag7,
    lag(new_cases_7d, 14) OVER (PARTITION BY iso_code ORDER BY date) AS new_cases_7d_lag14
  FROM ({FACT_SQL}) f) x
WHERE hosp_patients IS NOT NULL"""

BOOSTER_UPTAKE_SQL = f"""
WITH ranked AS (
  SELECT *, CAST(date_trunc('week', date) AS DATE) AS week_start,
    row_number() OVER (PARTITION BY iso_code, date_trunc('week', date) ORDER BY date DESC) AS k
  FROM ({FACT_SQL}) f WHERE total_boosters IS NOT NULL AND population <> 0),
weekly AS (
  SELECT continent, week_start, count(*) AS n_locations, sum(total_boosters) AS boosters,
    sum(population) AS population
  FROM ranked WHERE k = 1 GROUP BY ALL)
SELECT *, {percent_sql("boosters", "population")} AS booster_coverage_pct FROM weekly"""

CASE_FATALITY_BY_WAVE_SQL = f"""
WITH fact AS MATERIALIZED ({FACT_SQL}),
troughs AS (
  SELECT t.iso_code, t.date FROM fact t
  JOIN (SELECT iso_code, min(date) + 56 AS lo, max(date) - 56 AS hi FROM fact GROUP BY iso_code) r
    ON r.iso_code = t.iso_code AND t.date BETWEEN r.lo AND r.hi
  WHERE t.new_cases_7d IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM fact o WHERE o.iso_code = t.iso_code
      AND ((o.date >= t.date - 56 AND o.date < t.date AND o.new_cases_7d <= t.new_cases_7d)
        OR (o.date > t.date AND o.date <= t.date + 56 AND o.new_cases_7d < t.new_cases_7d)))),
waves AS (
  SELECT f.iso_code, f.date, any_value(f.new_cases) AS new_cases, any_value(f.new_deaths) AS new_deaths,
    CAST(1 + count(t.date) AS INTEGER) AS wave
  FROM fact f LEFT JOIN troughs t ON t.iso_code = f.iso_code AND t.date <= f.date
  GROUP BY f.iso_code, f.date),
sums AS (
  SELECT iso_code, wave, min(date) AS start_date, max(date) AS end_date,
    coalesce(sum(new_cases), 0) AS cases, coalesce(sum(new_deaths), 0) AS deaths
  FROM waves GROUP BY iso_code, wave)
SELECT *, {percent_sql("deaths", "cases")} AS deaths_per_100_cases FROM sums"""
