"""Data-quality and monitoring queries over the raw, silver and gold layers.

All of them are aggregations keyed by location (or location and day) with combinable
aggregates, so they pre-aggregate on the map side; the only windows are per-location
windows over the collapsed panels, whose size per location is bounded by the number of
days in the study period.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions.columns import percent, report_date, scrub_number

KEY = ["iso_code", "date"]


def distinct_report_dates(raws: Mapping[str, DataFrame], **bounds) -> DataFrame:
    """Every distinct non-NULL date text of the daily tables with the day it stands for."""
    texts = None
    for raw in raws.values():
        t = raw.select(F.col("date").cast("string").alias("raw_date"))
        texts = t if texts is None else texts.unionByName(t)
    return (texts.where(F.col("raw_date").isNotNull()).distinct()
            .select("raw_date", report_date("raw_date", **bounds).alias("report_date")))


def null_key_counts(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw daily table, rows whose raw code or raw date is NULL."""
    parts = [raw.agg(F.count_if(F.col("iso_code").isNull() | F.col("date").isNull())
                     .alias("null_key_rows")).select(F.lit(name).alias("table_name"), "null_key_rows")
             for name, raw in raws.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scrubbed_indicator_numbers(indicators: DataFrame,
                               columns: tuple[str, ...] = ("population_density", "gdp_per_capita")
                               ) -> DataFrame:
    """Each distinct text of the numeric-as-text indicator columns, with the number recovered."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_text"))
                      for c in columns])
    return (indicators.select(F.inline(pairs)).where(F.col("raw_text").isNotNull()).distinct()
            .select("column_name", "raw_text", scrub_number("raw_text").alias("value")))


def reporting_gaps(cases: DataFrame) -> DataFrame:
    """Per location: reporting span, report days, missing days and the longest gap."""
    w = Window.partitionBy("iso_code").orderBy("date")
    gaps = cases.select("iso_code", "date",
                        F.datediff(F.col("date"), F.lag("date").over(w)).alias("_gap"))
    return gaps.groupBy("iso_code").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("report_days"),
        (F.datediff(F.max("date"), F.min("date")) + 1 - F.count(F.lit(1))).cast("bigint")
        .alias("missing_days"),
        F.max("_gap").cast("int").alias("max_gap_days"))


def source_coverage(cases: DataFrame, tests: DataFrame, hospital: DataFrame,
                    vaccination: DataFrame) -> DataFrame:
    """Per location: case days, other sources' days on and off case days.

    The keys of all sources are put together and grouped once by day, then by location.
    """
    panels = {"_c": cases, "_t": tests, "_h": hospital, "_v": vaccination}
    keys = functools.reduce(DataFrame.unionByName, (df.select(*KEY, F.lit(name).alias("_source")) for name, df in panels.items()))
    joined = keys.groupBy(*KEY).agg(*[F.max(F.when(F.col("_source") == name, True)).alias(name) for name in panels])
    c = F.col("_c").isNotNull()

    def n(cond):
        return F.count_if(cond).cast("bigint")

    return joined.groupBy("iso_code").agg(
        n(c).alias("case_days"),
        n(F.col("_t").isNotNull() & c).alias("test_days"),
        n(F.col("_h").isNotNull() & c).alias("hosp_days"),
        n(F.col("_v").isNotNull() & c).alias("vax_days"),
        n(F.col("_t").isNotNull() & ~c).alias("tests_only_days"),
        n(F.col("_h").isNotNull() & ~c).alias("hosp_only_days"),
        n(F.col("_v").isNotNull() & ~c).alias("vax_only_days"))


def negative_corrections(cases: DataFrame) -> DataFrame:
    """Locations with negative daily case or death counts, with their number and size."""
    nc, nd = F.col("new_cases") < 0, F.col("new_deaths") < 0
    return (cases.groupBy("iso_code").agg(
        F.count_if(nc).cast("bigint").alias("neg_case_rows"),
        F.coalesce(F.sum(F.when(nc, F.col("new_cases"))), F.lit(0)).cast("bigint").alias("neg_case_sum"),
        F.count_if(nd).cast("bigint").alias("neg_death_rows"),
        F.coalesce(F.sum(F.when(nd, F.col("new_deaths"))), F.lit(0)).cast("bigint").alias("neg_death_sum"))
        .where((F.col("neg_case_rows") > 0) | (F.col("neg_death_rows") > 0)))


def cumulative_consistency(cases: DataFrame) -> DataFrame:
    """Per location: rows, checked rows and breaks of ``total = previous total + new``."""
    w = Window.partitionBy("iso_code").orderBy("date")
    prev = F.lag("total_cases").over(w)
    has_prev = F.row_number().over(w) > 1
    rows = cases.select(
        "iso_code",
        (has_prev & F.col("total_cases").isNotNull() & F.col("new_cases").isNotNull()
         & prev.isNotNull()).alias("_checked"),
        (F.col("total_cases") != prev + F.col("new_cases")).alias("_break"))
    return rows.groupBy("iso_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_checked").cast("bigint").alias("checked"),
        F.count_if(F.col("_checked") & F.col("_break")).cast("bigint").alias("breaks"))


def peak_week(fact: DataFrame) -> DataFrame:
    """Per location: the largest seven-row case sum and the earliest day holding it."""
    rows = fact.where(F.col("new_cases_7d").isNotNull())
    # Largest sum first, then the earliest date: max of (sum, -day number).
    best = F.max(F.struct(F.col("new_cases_7d"), (-F.unix_date("date")).alias("_neg_day")))
    return (rows.groupBy("iso_code").agg(best.alias("_b"))
            .select("iso_code",
                    F.date_from_unix_date(-F.col("_b._neg_day")).alias("peak_date"),
                    F.col("_b.new_cases_7d").alias("peak_new_cases_7d")))


def continent_daily_totals(fact: DataFrame) -> DataFrame:
    """Per (continent, date): totals with NULL as 0 and the number of reporting locations."""
    def total(c):
        return F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)

    return fact.groupBy("continent", "date").agg(
        total("new_cases"), total("new_deaths"), total("new_tests"), total("new_vaccinations"),
        F.countDistinct("iso_code").alias("n_locations"))


def population_mismatch(enriched: DataFrame) -> DataFrame:
    """Locations whose feed population differs from the indicator one, largest gap first."""
    rows = enriched.where(F.col("population").isNotNull() & F.col("population_api").isNotNull()
                          & (F.col("population") != 0))
    return (rows.select("iso_code", "population", "population_api", "population_diff",
                        percent("population_diff", "population").alias("diff_pct"))
            .orderBy(F.abs("diff_pct").desc_nulls_last(), "iso_code"))


def last_reported_dates(fact: DataFrame) -> DataFrame:
    """Per location: the last day each source reported a value, and the last day overall."""
    def last_when(c):
        return F.max(F.when(F.col(c).isNotNull(), F.col("date")))

    return fact.groupBy("iso_code").agg(
        F.max("date").alias("last_date"),
        last_when("new_cases").alias("last_case_date"),
        last_when("new_tests").alias("last_test_date"),
        last_when("hosp_patients").alias("last_hosp_date"),
        last_when("people_vaccinated").alias("last_vax_date"))


def preview(df: DataFrame, n: int = 5, order: tuple[str, ...] = ("iso_code", "date"),
            drop: tuple[str, ...] = ("_ingested_at",)) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a bounded top-k, not a full sort)."""
    return df.drop(*drop).orderBy(*order).limit(n)


COVERAGE_MILESTONES = (10, 25, 50, 70)


def coverage_milestones(fact: DataFrame, thresholds=COVERAGE_MILESTONES) -> DataFrame:
    """Per location: the first day full-vaccination coverage reached each threshold (percent).

    One combinable aggregation per location: ``min(date)`` over the days at or above a
    threshold; NULL if it was never reached.
    """
    cov = F.col("fully_vaccinated_coverage_pct")
    return fact.groupBy("iso_code").agg(
        F.max(cov).alias("max_coverage_pct"),
        *[F.min(F.when(cov >= t, F.col("date"))).alias(f"reached_{t}_pct") for t in thresholds])


def testing_positivity_weekly(fact: DataFrame) -> DataFrame:
    """Per location and Monday-started week: tests, test-weighted positive rate, cases per test.

    ``positive_rate`` is averaged with the day's tests as weights, over days that have
    both; ``cases_per_test`` divides the week's cases by its tests (NULL without tests).
    """
    week = F.date_sub(F.next_day(F.col("date"), "Mon"), 7)
    both = F.col("positive_rate").isNotNull() & F.col("new_tests").isNotNull()
    weighted = F.sum(F.when(both, F.col("positive_rate") * F.col("new_tests")))
    weights = F.sum(F.when(both, F.col("new_tests")))
    tests = F.sum("new_tests")
    return (fact.withColumn("week_start", week).groupBy("iso_code", "week_start").agg(
        tests.alias("new_tests"),
        F.when(weights != 0, weighted / weights).alias("positive_rate"),
        F.sum(F.coalesce(F.col("new_cases"), F.lit(0))).cast("bigint").alias("new_cases"),
        F.when(tests != 0, F.sum(F.coalesce(F.col("new_cases"), F.lit(0))) / tests)
        .alias("cases_per_test")))


def hospital_pressure_lag(fact: DataFrame, lags: tuple[int, ...] = (7, 14)) -> DataFrame:
    """Per location and day with hospital patients: the seven-row case sum now and ``lags`` rows earlier.

    Puts hospital load beside the case wave that preceded it.  Lags count report rows,
    like the rolling sums; the per-location window is bounded by the days covered.
    """
    w = Window.partitionBy("iso_code").orderBy("date")
    lagged = {f"new_cases_7d_lag{k}": F.lag("new_cases_7d", k).over(w) for k in lags}
    return (fact.select("iso_code", "date", "hosp_patients", "new_cases_7d")
            .withColumns(lagged)
            .where(F.col("hosp_patients").isNotNull()))


def booster_uptake(fact: DataFrame) -> DataFrame:
    """Per continent and Monday-started week: booster doses per hundred inhabitants.

    Each location counts once a week, with the last row that has boosters and a
    population, in that row's continent; nothing is carried over from other weeks.
    """
    week = F.date_sub(F.next_day(F.col("date"), "Mon"), 7)
    last = F.max_by(F.struct("continent", "total_boosters", "population"), "date").alias("last")
    return (fact.where(F.col("total_boosters").isNotNull() & (F.col("population") != 0))
            .groupBy("iso_code", week.alias("week_start")).agg(last)
            .groupBy("last.continent", "week_start")
            .agg(F.count(F.lit(1)).alias("n_locations"),
                 F.sum("last.total_boosters").cast("bigint").alias("boosters"),
                 F.sum("last.population").cast("bigint").alias("population"))
            .withColumn("booster_coverage_pct", percent("boosters", "population")))


def case_fatality_by_wave(fact: DataFrame, span: int = 56) -> DataFrame:
    """Per location and epidemic wave: first and last day, cases, deaths, deaths per hundred cases.

    A new wave starts at each trough of the seven-row case sum: a row at least ``span``
    days from the location's first and last day whose sum is below all of the ``span``
    days before it and not above any of the ``span`` days after it.  The windows are per
    location, which has one row a day.
    """
    location = Window.partitionBy("iso_code")
    by_day = location.orderBy("day")
    sums, day = F.col("new_cases_7d"), F.col("day")
    before = F.min(sums).over(by_day.rangeBetween(-span, -1))
    after = F.min(sums).over(by_day.rangeBetween(1, span))
    trough = (sums.isNotNull() & (day >= F.min("day").over(location) + span)
              & (day <= F.max("day").over(location) - span)
              & F.coalesce(before > sums, F.lit(True)) & F.coalesce(after >= sums, F.lit(True)))
    return (fact.select("iso_code", "date", "new_cases", "new_deaths", "new_cases_7d",
                        F.unix_date("date").alias("day"))
            .withColumn("trough", trough.cast("int"))
            .withColumn("wave", (F.sum("trough").over(by_day) + 1).cast("int"))
            .groupBy("iso_code", "wave")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.coalesce(F.sum("new_cases"), F.lit(0)).cast("bigint").alias("cases"),
                 F.coalesce(F.sum("new_deaths"), F.lit(0)).cast("bigint").alias("deaths"))
            .withColumn("deaths_per_100_cases", percent("deaths", "cases")))
