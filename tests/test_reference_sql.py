"""Each job equals its reference SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duck
from epilake.operators import gold_sql as G
from epilake.operators import quality_sql as Q
from epilake.operators import series_sql as C
from epilake.operators import silver_sql as S
from epilake.plans import jobs

def _calendar(spark, raw_dir):
    """Sums that cancel out miss 0 by rounding errors, differently in both engines."""
    df = jobs.calendar(spark, raw_dir)
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else c for c, t in df.dtypes])


ROUNDED_CALENDAR_SQL = f"""SELECT iso_code, date, has_report, round(cases_per_day, 6) AS cases_per_day, round(cases_7d, 6) AS cases_7d,
  round(deaths_per_day, 6) AS deaths_per_day, round(deaths_7d, 6) AS deaths_7d FROM ({C.CALENDAR_SERIES_SQL})"""

CLOCK = ("_ingested_at", "created_at")

# (job, reference SQL, ordered comparison)
CASES = {
    "silver_cases": (jobs.silver_cases, S.SILVER_CASES_SQL, False),
    "silver_tests": (jobs.silver_tests, S.SILVER_TESTS_SQL, False),
    "silver_hospital": (jobs.silver_hospital, S.SILVER_HOSPITAL_SQL, False),
    "silver_vaccination": (jobs.silver_vaccination, S.SILVER_VACCINATION_SQL, False),
    "dim_country": (jobs.dim_country, S.DIM_COUNTRY_SQL, False),
    "dim_country_metadata": (jobs.dim_country_metadata, S.DIM_COUNTRY_METADATA_SQL, False),
    "country_feed_bronze": (jobs.country_feed_bronze, S.COUNTRY_FEED_FLAT_SQL, False),
    "report_dates": (jobs.report_dates, S.REPORT_DATES_SQL, False),
    "rejected_reports": (jobs.rejected_reports, S.REJECTED_REPORTS_SQL, False),
    "duplicate_case_keys": (jobs.duplicate_case_keys, S.DUPLICATE_PANEL_KEYS_SQL, False),
    "daily_fact": (jobs.daily_fact, G.FACT_SQL, False),
    "trend": (jobs.trend, G.TREND_SQL, False),
    "country_latest": (jobs.country_latest, G.COUNTRY_LATEST_SQL, False),
    "country_latest_vaccinated": (jobs.country_latest_vaccinated, G.COUNTRY_LATEST_VACCINATED_SQL, False),
    "country_enriched": (jobs.country_enriched, G.ENRICHED_SQL, False),
    "latest_date": (jobs.latest_date, G.LATEST_REPORT_DATE_SQL, False),
    "regions": (jobs.regions, G.LIST_REGIONS_SQL, True),
    "countries": (jobs.countries, G.LIST_COUNTRIES_SQL, True),
    "overview": (jobs.overview, G.OVERVIEW_KPIS_SQL, False),
    "top_countries": (jobs.top_countries, G.TOP_SNAPSHOT_SQL, True),
    "cases_ranking": (jobs.cases_ranking, G.RANK_CASES_SQL, True),
    "mortality_ranking": (jobs.mortality_ranking, G.RANK_MORTALITY_SQL, True),
    "incidence_ranking": (jobs.incidence_ranking, G.RANK_INCIDENCE_SQL, True),
    "trends": (jobs.trends, G.COUNTRY_TRENDS_SQL, True),
    "profiles": (jobs.profiles, G.COUNTRY_PROFILE_SQL, False),
    "members": (jobs.members, G.REGION_MEMBERS_SQL, False),
    "region_overview": (jobs.region_overview, G.REGION_KPIS_SQL, False),
    "trend_comparison": (jobs.trend_comparison, G.COMPARE_TRENDS_SQL, False),
    "vaccination_infection": (jobs.vaccination_infection, G.VACCINATION_VS_INFECTION_SQL, False),
    "coverage": (jobs.coverage, G.COVERAGE_SERIES_SQL, True),
    "subregions": (jobs.subregions, G.COMPARE_SUBREGIONS_SQL, True),
    "null_keys": (jobs.null_keys, Q.NULL_KEY_COUNTS_SQL, False),
    "indicator_numbers": (jobs.indicator_numbers, Q.SCRUB_INDICATOR_NUMBERS_SQL, False),
    "gaps": (jobs.gaps, Q.REPORTING_GAPS_SQL, False),
    "coverage_by_source": (jobs.coverage_by_source, Q.SOURCE_COVERAGE_SQL, False),
    "corrections": (jobs.corrections, Q.NEGATIVE_CORRECTIONS_SQL, False),
    "cumulative_checks": (jobs.cumulative_checks, Q.CUMULATIVE_CONSISTENCY_SQL, False),
    "peak_weeks": (jobs.peak_weeks, Q.PEAK_WEEK_SQL, False),
    "continent_totals": (jobs.continent_totals, Q.CONTINENT_DAILY_TOTALS_SQL, False),
    "population_gaps": (jobs.population_gaps, Q.POPULATION_MISMATCH_SQL, True),
    "last_reports": (jobs.last_reports, Q.LAST_REPORTED_DATES_SQL, False),
    "case_preview": (jobs.case_preview, Q.PREVIEW_ROWS_SQL, True),
    "policy_dates": (jobs.policy_dates, Q.DECODE_POLICY_DATES_SQL, False),
    "policy_clean": (jobs.policy_clean, Q.CLEAN_POLICY_MEASURES_SQL, False),
    "policy_latest": (jobs.policy_latest, Q.UPSERT_POLICY_MEASURES_SQL, False),
    "policy_delays": (jobs.policy_delays, Q.LATE_POLICY_ARRIVALS_SQL, False),
    "stringency_vs_cases": (jobs.stringency_vs_cases, Q.WEEKLY_STRINGENCY_VS_CASES_SQL, False),
    "booster_uptake": (jobs.booster_uptake, Q.BOOSTER_UPTAKE_SQL, False),
    "wave_fatality": (jobs.wave_fatality, Q.CASE_FATALITY_BY_WAVE_SQL, False),
    "duplicates": (jobs.duplicates, Q.PROFILE_DUPLICATES_SQL, False),
    "distinct_codes": (jobs.distinct_codes, Q.APPROX_DISTINCT_LOCATIONS_SQL, False),
    "shape": (jobs.shape, Q.PROFILE_SHAPE_SQL, False),
    "nulls": (jobs.nulls, Q.PROFILE_NULLS_SQL, False),
    "numeric_summary": (jobs.numeric_summary, Q.PROFILE_NUMERIC_SQL, False),
    "calendar": (_calendar, ROUNDED_CALENDAR_SQL, False),
    "layer_accounts": (jobs.layer_accounts, C.LAYER_ACCOUNTS_SQL, False),
    "factor_correlations": (jobs.factor_correlations, C.FACTOR_CORRELATIONS_SQL, False),
    "text_summary": (jobs.text_summary, Q.PROFILE_CATEGORICAL_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql, ordered = CASES[name]
    raw = data_dir(folder)
    assert_same_rows(job(spark, raw), duck(raw), sql, ignore=CLOCK, ordered=ordered)
