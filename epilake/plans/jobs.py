"""Runnable jobs: one function per query, each taking ``(spark, raw_dir)``.

A job opens the raw tables of ``raw_dir``, declares its plan through :class:`Layers`
and the operators, and returns the result DataFrame without collecting it.  Jobs whose
purpose is to (re)write a table write it as a new committed version in the warehouse
under the session's shared folder and return the table read back.  Dashboard and
monitoring jobs read the stored silver and gold tables (see
:mod:`epilake.plans.serving`), which are rebuilt only when the raw inputs change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from epilake.operators import analytics as A
from epilake.operators import accounting, gold, policy, profiling, quality, series, silver, situation
from epilake.plans.pipeline import Layers
from epilake.plans.refresh import clustered, raw_fingerprint, refresh_all_layers, resume_refresh
from epilake.plans.serving import PANELS, served_layers
from epilake.plans.warehouse import Warehouse, default_root, new_run_id
from epilake.sources import tables as T


def _write(spark: SparkSession, raw_dir: str, layer: str, table: str, df: DataFrame,
           prepare=None) -> DataFrame:
    wh = Warehouse(spark, default_root(spark, raw_dir))
    wh.write(df, layer, table, new_run_id(), prepare=prepare, source=raw_fingerprint(spark, raw_dir))
    return wh.read(layer, table)


# Silver and bronze builds ---------------------------------------------------------------

def silver_cases(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean the raw case extract into the silver case panel and store it."""
    return _write(spark, raw_dir, "silver", "cases", Layers(spark, raw_dir).cases)


def silver_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean the raw testing extract into the silver testing panel and store it."""
    return _write(spark, raw_dir, "silver", "tests", Layers(spark, raw_dir).tests)


def silver_hospital(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean the raw hospital extract into the silver hospital panel and store it."""
    return _write(spark, raw_dir, "silver", "hospital", Layers(spark, raw_dir).hospital)


def silver_vaccination(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean the raw vaccination extract into the silver vaccination panel and store it."""
    return _write(spark, raw_dir, "silver", "vaccination", Layers(spark, raw_dir).vaccination)


def dim_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reduce the indicator extract to the country dimension and store it."""
    return _write(spark, raw_dir, "silver", "dim_country", Layers(spark, raw_dir).dim_country)


def dim_country_metadata(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Normalise the flattened country feed into the metadata dimension and store it."""
    return _write(spark, raw_dir, "silver", "dim_country_metadata",
                  Layers(spark, raw_dir).dim_country_metadata)


def country_feed_bronze(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flatten the landed country objects into the bronze country table and store it."""
    return _write(spark, raw_dir, "bronze", T.FEED, Layers(spark, raw_dir).feed_flat)


def report_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every distinct date text of the daily extracts with the report day it stands for."""
    return quality.distinct_report_dates(Layers(spark, raw_dir).daily_raws())


def rejected_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw daily rows the silver builds reject, with their reason, stored as a quarantine table."""
    L = Layers(spark, raw_dir)
    parts = [silver.rejected_rows(L.raw(n), n) for n in T.DAILY_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _write(spark, raw_dir, "quarantine", "rejected_reports", out)


# Gold builds ----------------------------------------------------------------------------

def daily_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the gold daily fact from the stored silver tables and store it range-clustered."""
    stored = served_layers(spark, raw_dir, tables=PANELS)
    fact = gold.build_daily_fact(stored.cases, stored.tests, stored.hospital, stored.vaccination,
                                 stored.dim_country, in_ranges=True)
    return _write(spark, raw_dir, "gold", "fact_daily", fact, prepare=clustered(in_ranges=True))


def clustered_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the daily fact range-clustered by (iso_code, date) and read it back."""
    return daily_fact(spark, raw_dir)


def trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The thirteen-column trend view, published for SQL users as ``v_trend_country``."""
    df = served_layers(spark, raw_dir).trend
    df.createOrReplaceTempView("v_trend_country")
    return df


def country_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each location's most recent fact row, published as ``v_country_latest``."""
    df = served_layers(spark, raw_dir).latest
    df.createOrReplaceTempView("v_country_latest")
    return df


def country_latest_vaccinated(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each location's row at its last people-vaccinated report."""
    df = served_layers(spark, raw_dir).latest_vaccinated
    df.createOrReplaceTempView("v_country_latest_vaccinated")
    return df


def country_enriched(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Country dimension joined with the feed metadata, published as ``v_dim_country_enriched``."""
    df = served_layers(spark, raw_dir).enriched
    df.createOrReplaceTempView("v_dim_country_enriched")
    return df


def refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full refresh of every layer; one row per written table with its row count."""
    return refresh_all_layers(spark, raw_dir)


def resume(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Finish the newest interrupted refresh, or run a fresh one."""
    return resume_refresh(spark, raw_dir)


# Dashboard ------------------------------------------------------------------------------

def latest_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest day present in the daily fact (data freshness)."""
    return A.latest_report_date(served_layers(spark, raw_dir).fact)


def regions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct regions of the enriched country dimension, for the region filter."""
    return A.list_regions(served_layers(spark, raw_dir).enriched)


def countries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct (location name, code) pairs of the trend view, sorted by name."""
    return A.list_countries(served_layers(spark, raw_dir).trend)


def overview(spark: SparkSession, raw_dir: str, region: str | None = None) -> DataFrame:
    """Mean daily cases, deaths and doses and the death rate, optionally for one region."""
    L = served_layers(spark, raw_dir)
    return A.overview_kpis(L.fact, L.enriched, region)


def top_countries(spark: SparkSession, raw_dir: str, region: str | None = None,
                  k: int = 50) -> DataFrame:
    """Locations with most cumulative cases in their vaccination snapshot."""
    L = served_layers(spark, raw_dir)
    return A.top_snapshot(L.latest_vaccinated, L.enriched, region, k)


def cases_ranking(spark: SparkSession, raw_dir: str, region: str | None = None,
                  k: int = 10) -> DataFrame:
    """Top locations by cases over the whole series."""
    L = served_layers(spark, raw_dir)
    return A.rank_cases(L.fact, L.enriched, region, k)


def mortality_ranking(spark: SparkSession, raw_dir: str, region: str | None = None,
                      k: int = 10) -> DataFrame:
    """Top locations by deaths per 100,000 inhabitants."""
    L = served_layers(spark, raw_dir)
    return A.rank_mortality(L.fact, L.enriched, region, k)


def incidence_ranking(spark: SparkSession, raw_dir: str, region: str | None = None,
                      k: int = 10) -> DataFrame:
    """Top locations by cases per 100,000 inhabitants."""
    L = served_layers(spark, raw_dir)
    return A.rank_incidence(L.fact, L.enriched, region, k)


def trends(spark: SparkSession, raw_dir: str, codes: Sequence[str] | None = None) -> DataFrame:
    """Seven-row rolling cases, deaths and doses by day for chosen locations."""
    return A.country_trends(served_layers(spark, raw_dir).trend, codes)


def profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every location's snapshot, mortality rate and feed metadata."""
    L = served_layers(spark, raw_dir)
    return A.country_profile(L.latest_vaccinated, L.enriched)


def members(spark: SparkSession, raw_dir: str, prefix: str = A.DEFAULT_PREFIX,
            continents: Sequence[str] = A.AMERICAS_CONTINENTS) -> DataFrame:
    """Codes of a region, by feed region prefix or, failing that, fact continent."""
    L = served_layers(spark, raw_dir)
    return A.region_members(L.enriched, L.fact, prefix, continents)


def region_overview(spark: SparkSession, raw_dir: str, prefix: str = A.DEFAULT_PREFIX) -> DataFrame:
    """Headline figures restricted to the members of one region."""
    L = served_layers(spark, raw_dir)
    return A.region_kpis(L.fact, A.region_members(L.enriched, L.fact, prefix))


def trend_comparison(spark: SparkSession, raw_dir: str, names: Sequence[str] | None = None,
                     prefix: str = A.DEFAULT_PREFIX) -> DataFrame:
    """Seven-row case sums by day for named locations of a region."""
    L = served_layers(spark, raw_dir)
    return A.compare_trends(L.trend, A.region_members(L.enriched, L.fact, prefix), names)


def vaccination_infection(spark: SparkSession, raw_dir: str,
                          prefix: str = A.DEFAULT_PREFIX) -> DataFrame:
    """Infected share of the population against full coverage, per location."""
    L = served_layers(spark, raw_dir)
    return A.vaccination_vs_infection(L.latest_vaccinated, L.enriched, prefix)


def coverage(spark: SparkSession, raw_dir: str, name: str | None = None,
             prefix: str = A.DEFAULT_PREFIX) -> DataFrame:
    """Daily full-vaccination coverage capped at 100 for a region's locations."""
    L = served_layers(spark, raw_dir)
    return A.coverage_series(L.fact, A.region_members(L.enriched, L.fact, prefix), name)


def subregions(spark: SparkSession, raw_dir: str, prefix: str = A.DEFAULT_PREFIX) -> DataFrame:
    """Coverage and per-100k totals per subregion of a region."""
    L = served_layers(spark, raw_dir)
    return A.compare_subregions(L.fact, L.latest_vaccinated, L.enriched, prefix)


def pivot_trends(spark: SparkSession, raw_dir: str, measure: str = "new_cases_7d",
                 codes: Sequence[str] | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Wide date-by-location matrix of a trend measure."""
    return A.pivot_series(served_layers(spark, raw_dir).trend, measure, codes=codes, names=names)


def monthly_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly cases, deaths and coverage of the world, regions, subregions and locations."""
    L = served_layers(spark, raw_dir)
    return situation.monthly_report(L.fact, L.enriched)


def factor_correlations(spark: SparkSession, raw_dir: str, region: str | None = None) -> DataFrame:
    """How infection and death rates go with coverage, age, wealth and health care."""
    L = served_layers(spark, raw_dir)
    return A.correlate_factors(L.latest_vaccinated, L.dim_country, L.enriched, region)


# Series by calendar day -----------------------------------------------------------------

def calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cases and deaths per calendar day, reports spread over the days they cover."""
    return series.calendar_series(served_layers(spark, raw_dir).cases)


def reproduction(spark: SparkSession, raw_dir: str, weights: Sequence[float] | None = None) -> DataFrame:
    """How many people one case goes on to infect, by location and day."""
    return series.reproduction_number(calendar(spark, raw_dir), weights)


def filled_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The case panel's counts with gaps filled from the reports around them."""
    return series.fill_missing_counts(served_layers(spark, raw_dir).cases)


def forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cases expected in the coming week, per location, with the forecast's past errors."""
    return series.weekly_forecast(calendar(spark, raw_dir))


# Accounting -----------------------------------------------------------------------------

def layer_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What became of every raw report row on its way to the fact."""
    L = served_layers(spark, raw_dir)
    panels = {T.CASES: L.cases, T.TESTS: L.tests, T.HOSPITAL: L.hospital, T.VACCINATION: L.vaccination}
    return accounting.reconcile_layers(Layers(spark, raw_dir).daily_raws(), panels, L.fact)


def recovered_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Location codes of case rows that arrived without one, and the days they would restore."""
    L = Layers(spark, raw_dir)
    return accounting.recover_codes(L.raw(T.CASES), L.feed_flat, served_layers(spark, raw_dir).cases)


# Monitoring -----------------------------------------------------------------------------

def continent_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily totals and reporting locations per continent."""
    return quality.continent_daily_totals(served_layers(spark, raw_dir).fact)


def population_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Locations whose feed and indicator populations disagree."""
    return quality.population_mismatch(served_layers(spark, raw_dir).enriched)


def last_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Last day each source reported a value, per location."""
    return quality.last_reported_dates(served_layers(spark, raw_dir).fact)


def peak_weeks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Day and value of each location's peak seven-row case sum."""
    return quality.peak_week(served_layers(spark, raw_dir).fact)


def gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reporting span, missing days and longest gap per location."""
    return quality.reporting_gaps(served_layers(spark, raw_dir).cases)


def coverage_by_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many case days each other source covers, per location."""
    L = served_layers(spark, raw_dir)
    return quality.source_coverage(L.cases, L.tests, L.hospital, L.vaccination)


def corrections(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Locations with negative daily case or death corrections."""
    return quality.negative_corrections(served_layers(spark, raw_dir).cases)


def cumulative_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Breaks of cumulative = previous cumulative + new cases, per location."""
    return quality.cumulative_consistency(served_layers(spark, raw_dir).cases)


def duplicate_case_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Location-day keys delivered more than once in the raw case extract."""
    return silver.duplicate_keys(Layers(spark, raw_dir).raw(T.CASES))


def null_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows with a missing code or date per raw daily table."""
    return quality.null_key_counts(Layers(spark, raw_dir).daily_raws())


def indicator_numbers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Numbers recovered from the indicator columns that arrive as text."""
    return quality.scrubbed_indicator_numbers(Layers(spark, raw_dir).raw(T.INDICATORS))


def case_preview(spark: SparkSession, raw_dir: str, n: int = 5) -> DataFrame:
    """The first rows of the silver case panel in key order."""
    return quality.preview(served_layers(spark, raw_dir).cases, n)


def incidence_quantiles(spark: SparkSession, raw_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily cases per 100k, per continent."""
    return A.incidence_quantiles(served_layers(spark, raw_dir).fact, accuracy)


# Profiling ------------------------------------------------------------------------------

def shape(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row count, column count and column types of the raw tables."""
    return profiling.profile_shape(Layers(spark, raw_dir).profiled_raws())


def nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing values (NULL or NaN) per column of the raw tables."""
    return profiling.profile_nulls(Layers(spark, raw_dir).profiled_raws())


def duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows repeating an earlier row, per raw table."""
    return profiling.profile_duplicates(Layers(spark, raw_dir).profiled_raws())


def numeric_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max per numeric column."""
    return profiling.profile_numeric(Layers(spark, raw_dir).profiled_raws())


def approx_numeric_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Numeric column summaries with sketch-based quartiles."""
    return profiling.profile_numeric(Layers(spark, raw_dir).profiled_raws(), approximate=True)


def text_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count, distinct count and most frequent value per text column."""
    return profiling.profile_categorical(Layers(spark, raw_dir).profiled_raws())


def dominant_values(spark: SparkSession, raw_dir: str, share: float = 0.01) -> DataFrame:
    """Values that dominate each text column of the raw tables, with approximate counts."""
    return profiling.frequent_values(Layers(spark, raw_dir).profiled_raws(), share)


def table_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One combined profiling report over the raw tables."""
    return profiling.profile_tables(Layers(spark, raw_dir).profiled_raws())


def distinct_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate number of distinct location codes per raw table."""
    L = Layers(spark, raw_dir)
    names = (*T.DAILY_TABLES, T.INDICATORS, T.POLICY)
    return profiling.approx_distinct_codes({n: L.raw(n) for n in names})


# Policy ---------------------------------------------------------------------------------

def policy_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every distinct numeric policy date with the day it encodes."""
    return policy.decode_dates(Layers(spark, raw_dir).raw(T.POLICY))


def policy_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean the policy table and store it as the silver policy table."""
    return _write(spark, raw_dir, "silver", "policy", Layers(spark, raw_dir).policy_clean)


def policy_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Merge the policy deliveries into the stored table of each (location, day)'s latest version."""
    wh = Warehouse(spark, default_root(spark, raw_dir))
    known = wh.current_version("silver", "policy_latest")
    stored = wh.read("silver", "policy_latest") if known else None
    merged = policy.merge_versions(stored, Layers(spark, raw_dir).policy_clean)
    return _write(spark, raw_dir, "silver", "policy_latest", merged)


def policy_delays(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Policy rows ingested more than 30 days late, per location."""
    return policy.late_arrivals(Layers(spark, raw_dir).policy_clean)


def stringency_vs_cases(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly mean policy stringency beside the week's new cases."""
    return policy.weekly_stringency_vs_cases(Layers(spark, raw_dir).policy_latest,
                                             served_layers(spark, raw_dir).fact)



def coverage_milestones(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First day each location reached 10, 25, 50 and 70 percent full vaccination."""
    return quality.coverage_milestones(served_layers(spark, raw_dir).fact)


def testing_positivity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly tests, test-weighted positive rate and cases per test, per location."""
    return quality.testing_positivity_weekly(served_layers(spark, raw_dir).fact)


def policy_effect(spark: SparkSession, raw_dir: str, span: int = 4) -> DataFrame:
    """How fast infections spread in the weeks around changes of each policy measure."""
    return policy.policy_effect(Layers(spark, raw_dir).policy_latest, reproduction(spark, raw_dir), span)


def policy_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days each location changed a policy level, per measure, with the level before."""
    return policy.change_points(Layers(spark, raw_dir).policy_latest)


def hospital_lag(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hospital patients beside the seven-row case sum now, 7 and 14 report rows earlier."""
    return quality.hospital_pressure_lag(served_layers(spark, raw_dir).fact)


def booster_uptake(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekly booster coverage of each continent, weighted by population."""
    return quality.booster_uptake(served_layers(spark, raw_dir).fact)


def wave_fatality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Deaths per hundred cases in each epidemic wave of each location."""
    return quality.case_fatality_by_wave(served_layers(spark, raw_dir).fact)
