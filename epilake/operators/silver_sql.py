"""Reference SQL (DuckDB dialect) for the silver layer, used to test the Spark builds.

Each constant computes, over the raw tables registered as views under their own names,
what the matching silver function returns (without the run-clock column).  The
expression helpers spell out the same cleaning rules in SQL.
"""

from __future__ import annotations

_TIME = r"( \d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?"


def upper_sql(x: str) -> str:
    """Full Unicode upper-casing of trimmed text (ß becomes SS, as in Spark)."""
    return f"upper(replace(trim({x}), 'ß', 'SS'))"


def code_sql(x: str) -> str:
    return f"nullif({upper_sql(x)}, '')"


def report_date_sql(x: str) -> str:
    t = f"trim({x})"
    parsed = (
        f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}{_TIME}') "
        f"OR regexp_full_match({t}, '\\d{{4}}/\\d{{2}}/\\d{{2}}{_TIME}') "
        f"THEN TRY_CAST(replace(substr({t}, 1, 10), '/', '-') AS DATE) "
        f"WHEN regexp_full_match({t}, '\\d+') AND TRY_CAST({t} AS INTEGER) <= 2958465 "
        f"THEN CAST(DATE '1899-12-30' + TRY_CAST({t} AS INTEGER) AS DATE) END"
    )
    return (f"CASE WHEN ({parsed}) BETWEEN DATE '2019-01-01' AND DATE '2024-12-31' "
            f"THEN ({parsed}) END")


def count_sql(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE TRY_CAST(round({x}) AS BIGINT) END"


def double_sql(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END"


def _typed(kind: str, src: str) -> str:
    return {"text": upper_sql, "count": count_sql, "double": double_sql}[kind](src)


def cleaned_sql(table: str, columns: list[tuple[str, str, str]]) -> str:
    """Cleaned rows that a panel keeps, before they are collapsed."""
    sel = ",\n  ".join(f"{_typed(kind, src)} AS {out}" for out, kind, src in columns)
    return (
        f"SELECT * FROM (\n"
        f" SELECT {code_sql('iso_code')} AS iso_code, {report_date_sql('date')} AS date,\n  {sel}\n"
        f" FROM {table}) r\n"
        f"WHERE iso_code IS NOT NULL AND date IS NOT NULL AND iso_code NOT LIKE 'OWID_%'"
    )


def panel_sql(table: str, columns: list[tuple[str, str, str]]) -> str:
    """Cleaned, collapsed panel: one row per (iso_code, date), per-column maximum."""
    agg = ", ".join(f"max({out}) AS {out}" for out, _, _ in columns)
    return f"SELECT iso_code, date, {agg} FROM ({cleaned_sql(table, columns)}) k GROUP BY iso_code, date"


def _columns():
    from epilake.operators.silver import PANEL_COLUMNS
    return PANEL_COLUMNS


SILVER_CASES_SQL = panel_sql("case_reports", _columns()["case_reports"])
SILVER_TESTS_SQL = panel_sql("test_reports", _columns()["test_reports"])
SILVER_HOSPITAL_SQL = panel_sql("hospital_reports", _columns()["hospital_reports"])
SILVER_VACCINATION_SQL = panel_sql("vaccination_reports", _columns()["vaccination_reports"])

DIM_COUNTRY_SQL = f"""
SELECT iso_code, max(population) AS population, max(median_age) AS median_age,
  max(hospital_beds_per_thousand) AS hospital_beds_per_thousand,
  max(life_expectancy) AS life_expectancy, max(gdp_per_capita) AS gdp_per_capita,
  max(diabetes_prevalence) AS diabetes_prevalence, max(hdi) AS hdi
FROM (
  SELECT {code_sql('iso_code')} AS iso_code, {count_sql('population')} AS population,
    {double_sql('median_age')} AS median_age,
    {double_sql('hospital_beds_per_thousand')} AS hospital_beds_per_thousand,
    {double_sql('life_expectancy')} AS life_expectancy,
    CASE WHEN regexp_full_match(trim(gdp_per_capita), '[+-]?(\\d+\\.?\\d*|\\.\\d+)')
         THEN TRY_CAST(trim(gdp_per_capita) AS DOUBLE) END AS gdp_per_capita,
    {double_sql('diabetes_prevalence')} AS diabetes_prevalence,
    {double_sql('human_development_index')} AS hdi
  FROM country_indicators) r
WHERE iso_code IS NOT NULL
GROUP BY iso_code"""

COUNTRY_FEED_FLAT_SQL = """
SELECT cca3 AS iso_code, name.common AS country_name, name.official AS official_name,
  region, subregion,
  CASE WHEN len(capital) >= 1 THEN capital[1] END AS capital,
  CAST(area AS DOUBLE) AS area,
  CASE WHEN len(latlng) >= 1 THEN CAST(latlng[1] AS DOUBLE) END AS lat,
  CASE WHEN len(latlng) >= 2 THEN CAST(latlng[2] AS DOUBLE) END AS lon,
  CASE WHEN cardinality(languages) > 0 THEN array_to_string(map_values(languages), ',') END AS languages,
  CASE WHEN cardinality(currencies) > 0 THEN array_to_string(map_keys(currencies), ',') END AS currencies,
  CAST(population AS BIGINT) AS population_api
FROM country_feed
WHERE trim(cca3) <> ''"""

DIM_COUNTRY_METADATA_SQL = f"""
SELECT iso_code, max(country_name) AS country_name, max(official_name) AS official_name,
  max(region) AS region, max(subregion) AS subregion, max(capital) AS capital,
  max(area_km2) AS area_km2, max(lat) AS lat, max(lon) AS lon, max(languages) AS languages,
  max(currencies) AS currencies, max(population_api) AS population_api
FROM (
  SELECT {code_sql('iso_code')} AS iso_code, {upper_sql('country_name')} AS country_name,
    {upper_sql('official_name')} AS official_name, {upper_sql('region')} AS region,
    {upper_sql('subregion')} AS subregion, {upper_sql('capital')} AS capital,
    CASE WHEN NOT isnan(area) THEN area END AS area_km2, CASE WHEN NOT isnan(lat) THEN lat END AS lat,
    CASE WHEN NOT isnan(lon) THEN lon END AS lon, languages, currencies, population_api
  FROM ({COUNTRY_FEED_FLAT_SQL}) f) r
WHERE iso_code IS NOT NULL
GROUP BY iso_code"""

REPORT_DATES_SQL = f"""
SELECT raw_date, {report_date_sql('raw_date')} AS report_date FROM (
  SELECT DISTINCT CAST(date AS VARCHAR) AS raw_date FROM (
    SELECT date FROM case_reports UNION ALL SELECT date FROM test_reports
    UNION ALL SELECT date FROM hospital_reports UNION ALL SELECT date FROM vaccination_reports)
  WHERE date IS NOT NULL)"""


def _keys_sql(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, iso_code, date, {code_sql('iso_code')} AS code, "
            f"{report_date_sql('date')} AS day FROM {table}")


REJECTED_REPORTS_SQL = "SELECT table_name, CAST(iso_code AS VARCHAR) AS iso_code, " \
    "CAST(date AS VARCHAR) AS date, CASE WHEN code IS NULL THEN 'missing_code' " \
    "WHEN code LIKE 'OWID_%' THEN 'aggregate_code' ELSE 'bad_date' END AS reason FROM (" + \
    " UNION ALL ".join(_keys_sql(t) for t in
                       ("case_reports", "test_reports", "hospital_reports", "vaccination_reports")) + \
    ") k WHERE code IS NULL OR code LIKE 'OWID_%' OR day IS NULL"

DUPLICATE_PANEL_KEYS_SQL = f"""
SELECT iso_code, date, count(*) AS cnt FROM (
  SELECT {code_sql('iso_code')} AS iso_code, {report_date_sql('date')} AS date FROM case_reports) k
WHERE iso_code IS NOT NULL AND date IS NOT NULL AND iso_code NOT LIKE 'OWID_%'
GROUP BY iso_code, date HAVING count(*) > 1"""
