"""Reference SQL (DuckDB dialect) for calendar series, layer accounts and factor correlations."""

from __future__ import annotations

from epilake.operators.gold_sql import COUNTRY_LATEST_VACCINATED_SQL, FACT_SQL, per100k_sql, percent_sql
from epilake.operators.silver import PANEL_COLUMNS
from epilake.operators.silver_sql import DIM_COUNTRY_SQL, REJECTED_REPORTS_SQL, SILVER_CASES_SQL, cleaned_sql, panel_sql


def _spread_sql(measure: str) -> str:
    """Every day that a report covers, with its share of the reported count."""
    return f"""
  SELECT iso_code, CAST(unnest(generate_series(since, date, INTERVAL 1 DAY)) AS DATE) AS date,
    {measure} / CAST(date - since + 1 AS DOUBLE) AS v
  FROM (SELECT iso_code, date, {measure},
          coalesce(CAST(lag(date) OVER (PARTITION BY iso_code ORDER BY date) + 1 AS DATE), date) AS since
        FROM panel WHERE {measure} IS NOT NULL)"""


CALENDAR_SERIES_SQL = f"""
WITH panel AS (SELECT *, true AS reported FROM ({SILVER_CASES_SQL})),
  days AS (SELECT iso_code, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
           FROM panel GROUP BY iso_code),
  cases AS ({_spread_sql('new_cases')}), deaths AS ({_spread_sql('new_deaths')})
SELECT iso_code, date, reported IS NOT NULL AS has_report,
  cases.v AS cases_per_day, sum(cases.v) OVER w AS cases_7d, deaths.v AS deaths_per_day, sum(deaths.v) OVER w AS deaths_7d
FROM days LEFT JOIN panel USING (iso_code, date) LEFT JOIN cases USING (iso_code, date) LEFT JOIN deaths USING (iso_code, date)
WINDOW w AS (PARTITION BY iso_code ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


def _accounts_sql(table: str) -> str:
    columns = PANEL_COLUMNS[table]
    values = ", ".join(out for out, _, _ in columns)
    kept, panel = cleaned_sql(table, columns), panel_sql(table, columns)
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS raw_rows,
  (SELECT count(*) FROM ({REJECTED_REPORTS_SQL}) WHERE table_name = '{table}') AS rejected_rows,
  (SELECT count(*) FROM ({kept})) - (SELECT count(*) FROM ({panel})) AS collapsed_rows,
  (SELECT count(*) FROM (SELECT iso_code, date FROM (SELECT DISTINCT iso_code, date, {values} FROM ({kept}))
                         GROUP BY ALL HAVING count(*) > 1)) AS conflicting_keys,
  (SELECT count(*) FROM ({panel})) AS silver_rows,
  (SELECT count(*) FROM ({panel}) SEMI JOIN fact USING (iso_code, date)) AS fact_rows,
  (SELECT count(*) FROM ({panel}) ANTI JOIN fact USING (iso_code, date)) AS lost_rows"""


LAYER_ACCOUNTS_SQL = f"WITH fact AS ({FACT_SQL}) " + " UNION ALL ".join(_accounts_sql(t) for t in PANEL_COLUMNS)

_FACTORS = ("median_age", "hospital_beds_per_thousand", "life_expectancy", "gdp_per_capita", "diabetes_prevalence", "hdi",
            "fully_vaccinated_coverage_pct")

FACTOR_CORRELATIONS_SQL = f"""
WITH places AS (SELECT l.*, {', '.join(f'd.{f}' for f in _FACTORS[:-1])},
    {percent_sql('total_cases', 'l.population')} AS infection_rate_pct,
    {per100k_sql('total_deaths', 'l.population')} AS deaths_per_100k
  FROM ({COUNTRY_LATEST_VACCINATED_SQL}) l LEFT JOIN ({DIM_COUNTRY_SQL}) d USING (iso_code)),
pairs AS ({' UNION ALL '.join(f"SELECT '{f}' AS factor, '{o}' AS outcome, {f} AS x, {o} AS y FROM places"
                               for f in _FACTORS for o in ('infection_rate_pct', 'deaths_per_100k'))}),
known AS (SELECT * FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL),
ranked AS (SELECT a.factor, a.outcome, a.x, a.y,
    (SELECT avg(r) FROM (SELECT x, row_number() OVER (ORDER BY x) r FROM known b WHERE b.factor = a.factor AND b.outcome = a.outcome)
     WHERE x = a.x) AS rx,
    (SELECT avg(r) FROM (SELECT y, row_number() OVER (ORDER BY y) r FROM known b WHERE b.factor = a.factor AND b.outcome = a.outcome)
     WHERE y = a.y) AS ry
  FROM known a)
SELECT p.factor, p.outcome, count(r.x) AS n,
  CASE WHEN min(r.x) < max(r.x) AND min(r.y) < max(r.y) THEN corr(r.x, r.y) END AS pearson,
  CASE WHEN min(r.x) < max(r.x) AND min(r.y) < max(r.y) THEN corr(r.rx, r.ry) END AS spearman
FROM (SELECT DISTINCT factor, outcome FROM pairs) p LEFT JOIN ranked r USING (factor, outcome) GROUP BY ALL"""
