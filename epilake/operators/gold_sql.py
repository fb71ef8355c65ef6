"""Reference SQL (DuckDB dialect) for the gold layer and the dashboard queries.

Ratios are computed exactly with integer arithmetic on HUGEINT and rounded half away
from zero: ``sign * ((2|n| + |d|) // (2|d|)) / 10^places``.
"""

from __future__ import annotations

from epilake.operators.silver_sql import (
    DIM_COUNTRY_METADATA_SQL,
    DIM_COUNTRY_SQL,
    SILVER_CASES_SQL,
    SILVER_HOSPITAL_SQL,
    SILVER_TESTS_SQL,
    SILVER_VACCINATION_SQL,
)


def ratio_sql(num: str, den: str, scale: int = 1, places: int = 2, den_scale: int = 1) -> str:
    """Exact ``num * scale / (den * den_scale)`` rounded half away from zero to ``places``."""
    n = f"(CAST({num} AS HUGEINT) * {scale * 10 ** places})"
    d = f"(CAST({den} AS HUGEINT) * {den_scale})"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    return (f"CASE WHEN {d} = 0 OR {d} IS NULL OR {n} IS NULL THEN NULL "
            f"ELSE CAST(sign({n}) * sign({d}) * {q} AS DOUBLE) / {10 ** places} END")


def percent_sql(part: str, whole: str) -> str:
    return ratio_sql(part, whole, 100)


def per100k_sql(x: str, pop: str) -> str:
    return ratio_sql(x, pop, 100_000)


_ROWS7 = "OVER (PARTITION BY iso_code ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"

FACT_SQL = f"""
SELECT iso_code, date, country, continent, population,
  new_cases, total_cases, new_deaths, total_deaths,
  new_tests, new_tests_per_thousand, new_tests_smoothed, positive_rate,
  icu_patients, icu_patients_per_million, hosp_patients, hosp_patients_per_million,
  weekly_icu_admissions, weekly_hosp_admissions,
  new_vaccinations, total_vaccinations, people_vaccinated, people_fully_vaccinated, total_boosters,
  CAST(sum(new_cases) {_ROWS7} AS BIGINT) AS new_cases_7d,
  CAST(sum(new_deaths) {_ROWS7} AS BIGINT) AS new_deaths_7d,
  CAST(sum(new_tests) {_ROWS7} AS BIGINT) AS new_tests_7d,
  CAST(sum(new_vaccinations) {_ROWS7} AS BIGINT) AS new_vaccinations_7d,
  {per100k_sql('new_cases', 'population')} AS new_cases_per_100k,
  {per100k_sql('new_deaths', 'population')} AS new_deaths_per_100k,
  {per100k_sql('new_vaccinations', 'population')} AS new_vaccinations_per_100k,
  {percent_sql('people_vaccinated', 'population')} AS vaccinated_coverage_pct,
  {percent_sql('people_fully_vaccinated', 'population')} AS fully_vaccinated_coverage_pct,
  {percent_sql('total_boosters', 'population')} AS booster_coverage_pct
FROM ({SILVER_CASES_SQL}) cases
LEFT JOIN ({SILVER_TESTS_SQL}) tests USING (iso_code, date)
LEFT JOIN ({SILVER_HOSPITAL_SQL}) hospital USING (iso_code, date)
LEFT JOIN ({SILVER_VACCINATION_SQL}) vaccination USING (iso_code, date)
LEFT JOIN ({DIM_COUNTRY_SQL}) country_indicators USING (iso_code)"""

TREND_SQL = f"""
SELECT iso_code, country, date, new_cases, new_cases_7d, new_cases_per_100k, new_deaths,
  new_deaths_7d, new_deaths_per_100k, positive_rate, new_vaccinations, new_vaccinations_7d,
  new_vaccinations_per_100k
FROM ({FACT_SQL}) f"""

COUNTRY_LATEST_SQL = f"""
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY iso_code ORDER BY date DESC) AS rk FROM ({FACT_SQL}) f)
WHERE rk = 1"""

COUNTRY_LATEST_VACCINATED_SQL = f"""
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY iso_code ORDER BY date DESC) AS rk FROM ({FACT_SQL}) f
  WHERE people_vaccinated IS NOT NULL)
WHERE rk = 1"""

ENRICHED_SQL = f"""
SELECT d.iso_code, d.population, m.country_name AS country_api_name, m.official_name, m.region,
  m.subregion, m.capital, m.area_km2, m.population_api,
  m.population_api - d.population AS population_diff
FROM ({DIM_COUNTRY_SQL}) d LEFT JOIN ({DIM_COUNTRY_METADATA_SQL}) m ON m.iso_code = d.iso_code"""

LATEST_REPORT_DATE_SQL = f"SELECT max(date) AS max_date FROM ({FACT_SQL}) f"

LIST_REGIONS_SQL = f"""
SELECT DISTINCT region FROM ({ENRICHED_SQL}) e WHERE region IS NOT NULL ORDER BY region"""

LIST_COUNTRIES_SQL = f"""
SELECT DISTINCT country, iso_code FROM ({TREND_SQL}) t ORDER BY country NULLS LAST, iso_code"""


def kpis_sql(rows: str) -> str:
    return f"""
SELECT avg(dc) AS new_cases, avg(dd) AS new_deaths, avg(dv) AS new_vaccinations,
  {percent_sql('sum(dd)', 'sum(dc)')} AS death_rate_pct
FROM (SELECT date, sum(coalesce(new_cases, 0)) AS dc, sum(coalesce(new_deaths, 0)) AS dd,
        sum(coalesce(new_vaccinations, 0)) AS dv FROM ({rows}) r GROUP BY date) daily"""


OVERVIEW_KPIS_SQL = kpis_sql(FACT_SQL)

TOP_SNAPSHOT_SQL = f"""
SELECT country, iso_code, total_cases, total_deaths,
  {percent_sql('total_deaths', 'total_cases')} AS mortality_rate_pct,
  vaccinated_coverage_pct, fully_vaccinated_coverage_pct, booster_coverage_pct
FROM ({COUNTRY_LATEST_VACCINATED_SQL}) l
ORDER BY total_cases DESC NULLS LAST, iso_code LIMIT 50"""

RANK_CASES_SQL = f"""
SELECT country, iso_code, CAST(sum(coalesce(new_cases, 0)) AS BIGINT) AS cases_total
FROM ({FACT_SQL}) f GROUP BY country, iso_code
ORDER BY cases_total DESC NULLS LAST, iso_code, country NULLS LAST LIMIT 10"""


def _rank_rate_sql(measure: str, out: str) -> str:
    num = f"(sum(coalesce({measure}, 0)) * count(population))"
    return f"""
SELECT country, iso_code, {ratio_sql(num, 'sum(population)', 100_000)} AS {out}
FROM ({FACT_SQL}) f GROUP BY country, iso_code
ORDER BY {out} DESC NULLS LAST, iso_code, country NULLS LAST LIMIT 10"""


RANK_MORTALITY_SQL = _rank_rate_sql("new_deaths", "deaths_per_100k_total")
RANK_INCIDENCE_SQL = _rank_rate_sql("new_cases", "cases_per_100k_total")

COUNTRY_TRENDS_SQL = f"""
SELECT country, iso_code, date, new_cases_7d, new_deaths_7d, new_vaccinations_7d
FROM ({TREND_SQL}) t ORDER BY date, iso_code"""

COUNTRY_PROFILE_SQL = f"""
SELECT l.country, l.iso_code, l.total_cases, l.total_deaths,
  {percent_sql('l.total_deaths', 'l.total_cases')} AS mortality_rate_pct,
  l.vaccinated_coverage_pct, l.fully_vaccinated_coverage_pct, l.booster_coverage_pct,
  e.country_api_name, e.official_name, e.region, e.subregion, e.capital, e.area_km2,
  e.population_api
FROM ({COUNTRY_LATEST_VACCINATED_SQL}) l LEFT JOIN ({ENRICHED_SQL}) e ON e.iso_code = l.iso_code"""

_AMERICAS = ("'NORTH AMERICA', 'SOUTH AMERICA', 'CENTRAL AMERICA', 'CARIBBEAN', "
             "'LATIN AMERICA', 'AMERICAS'")

REGION_MEMBERS_SQL = f"""
WITH p AS (SELECT DISTINCT iso_code FROM ({ENRICHED_SQL}) e
           WHERE lower(coalesce(region, '')) LIKE 'amer%' AND iso_code IS NOT NULL)
SELECT iso_code FROM p
UNION ALL
SELECT DISTINCT iso_code FROM ({FACT_SQL}) f
WHERE upper(coalesce(continent, '')) IN ({_AMERICAS}) AND NOT EXISTS (SELECT 1 FROM p)"""

REGION_KPIS_SQL = kpis_sql(
    f"SELECT * FROM ({FACT_SQL}) f WHERE iso_code IN (SELECT iso_code FROM ({REGION_MEMBERS_SQL}) m)")

COMPARE_TRENDS_SQL = f"""
WITH rows AS (SELECT * FROM ({TREND_SQL}) t
              WHERE iso_code IN (SELECT iso_code FROM ({REGION_MEMBERS_SQL}) m)),
codes AS (SELECT min(iso_code) AS iso_code FROM rows WHERE country IS NOT NULL
          GROUP BY upper(country))
SELECT date, country, avg(new_cases_7d) AS new_cases_7d
FROM rows WHERE iso_code IN (SELECT iso_code FROM codes)
GROUP BY date, country HAVING avg(new_cases_7d) IS NOT NULL"""

VACCINATION_VS_INFECTION_SQL = f"""
SELECT l.country, l.iso_code, {percent_sql('l.total_cases', 'l.population')} AS infection_rate_pct,
  l.fully_vaccinated_coverage_pct, coalesce(e.subregion, 'Sem sub-região') AS subregion,
  l.population
FROM ({COUNTRY_LATEST_VACCINATED_SQL}) l LEFT JOIN ({ENRICHED_SQL}) e ON e.iso_code = l.iso_code
WHERE lower(coalesce(e.region, '')) LIKE 'amer%' AND l.fully_vaccinated_coverage_pct IS NOT NULL
  AND l.total_cases IS NOT NULL AND l.population IS NOT NULL"""

COVERAGE_SERIES_SQL = f"""
SELECT iso_code, date,
  CASE WHEN pct > 100 THEN 100.0 ELSE pct END AS fully_vax_pct
FROM (SELECT iso_code, date, {percent_sql('people_fully_vaccinated', 'population')} AS pct
      FROM ({FACT_SQL}) f
      WHERE iso_code IN (SELECT iso_code FROM ({REGION_MEMBERS_SQL}) m)) s
ORDER BY date, iso_code"""

COMPARE_SUBREGIONS_SQL = f"""
SELECT coalesce(e.subregion, 'Sem sub-região') AS subregion,
  {ratio_sql('sum(round(l.fully_vaccinated_coverage_pct * 100))',
             'count(l.fully_vaccinated_coverage_pct)', 1, 2, 100)} AS vax_full_pct_avg,
  {ratio_sql('sum(coalesce(f.new_cases, 0)) * count(f.population)', 'sum(f.population)', 100_000)}
    AS cases_per_100k_total,
  {ratio_sql('sum(coalesce(f.new_deaths, 0)) * count(f.population)', 'sum(f.population)', 100_000)}
    AS deaths_per_100k_total,
  count(DISTINCT f.iso_code) AS n_countries
FROM ({FACT_SQL}) f
JOIN ({COUNTRY_LATEST_VACCINATED_SQL}) l ON l.iso_code = f.iso_code
LEFT JOIN ({ENRICHED_SQL}) e ON e.iso_code = f.iso_code
WHERE lower(coalesce(e.region, '')) LIKE 'amer%'
GROUP BY 1
ORDER BY vax_full_pct_avg DESC NULLS LAST, subregion"""
