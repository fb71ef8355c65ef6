"""Dashboard queries over the gold layer.

Each query is a ``DataFrame -> DataFrame`` function with typed arguments; the caller
decides what to collect.  Region filters are semi joins against the enriched country
dimension (one row per code): adaptive execution broadcasts the key side when its
measured size is small and falls back to a shuffle join otherwise.  Rankings state an
explicit NULL order and tie-break so results are repeatable, and top-k queries end in
``orderBy().limit()``, which Spark plans as a bounded per-partition top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions.columns import (
    NO_SUBREGION,
    cap,
    per_capita,
    percent,
    ratio_half_up,
    starts_with_ci,
)

DEFAULT_PREFIX = "amer"
# Continents of the fact table read as belonging to the Americas when the country
# feed has no region matching the prefix.
AMERICAS_CONTINENTS = (
    "NORTH AMERICA", "SOUTH AMERICA", "CENTRAL AMERICA", "CARIBBEAN", "LATIN AMERICA", "AMERICAS",
)

_DEC = "decimal(38,0)"


def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def latest_report_date(fact: DataFrame) -> DataFrame:
    """One row: the greatest date of the fact, NULL when it is empty."""
    return fact.agg(F.max("date").alias("max_date"))


def list_regions(enriched: DataFrame) -> DataFrame:
    """Distinct non-NULL regions, sorted."""
    return (enriched.where(F.col("region").isNotNull()).select("region").distinct()
            .orderBy("region"))


def list_countries(trend: DataFrame) -> DataFrame:
    """Distinct (country, iso_code) pairs, sorted by name with NULL last, then code."""
    return (trend.select("country", "iso_code").distinct()
            .orderBy(F.col("country").asc_nulls_last(), F.col("iso_code").asc_nulls_last()))


def restrict_to_region(df: DataFrame, enriched: DataFrame, region: str | None) -> DataFrame:
    """Rows whose ``iso_code`` has exactly ``region`` in the enriched dimension; all rows if None."""
    if region is None:
        return df
    keys = enriched.where(F.col("region") == F.lit(region)).select("iso_code")
    return df.join(keys, "iso_code", "left_semi")


def restrict_to_members(df: DataFrame, members: DataFrame) -> DataFrame:
    """Rows whose ``iso_code`` is among ``members``."""
    return df.join(members.select("iso_code"), "iso_code", "left_semi")


def daily_kpis(fact: DataFrame) -> DataFrame:
    """Mean daily cases, deaths and doses over all dates, and deaths as a % of cases.

    Two levels: totals per date (NULL as 0), then means over the dates.  With no rows
    the result is one row of NULLs.
    """
    daily = fact.groupBy("date").agg(
        F.sum(_zero_if_null("new_cases")).alias("daily_cases"),
        F.sum(_zero_if_null("new_deaths")).alias("daily_deaths"),
        F.sum(_zero_if_null("new_vaccinations")).alias("daily_vax"))
    return daily.agg(
        F.avg("daily_cases").alias("new_cases"),
        F.avg("daily_deaths").alias("new_deaths"),
        F.avg("daily_vax").alias("new_vaccinations"),
        percent(F.sum("daily_deaths"), F.sum("daily_cases")).alias("death_rate_pct"))


def overview_kpis(fact: DataFrame, enriched: DataFrame, region: str | None = None) -> DataFrame:
    """Headline figures over the whole series, optionally for one region."""
    return daily_kpis(restrict_to_region(fact, enriched, region))


def top_snapshot(latest: DataFrame, enriched: DataFrame, region: str | None = None,
                 k: int = 50) -> DataFrame:
    """Locations with the most cumulative cases in their snapshot, with mortality and coverages."""
    rows = restrict_to_region(latest, enriched, region)
    return (rows.select(
        "country", "iso_code", "total_cases", "total_deaths",
        percent("total_deaths", "total_cases").alias("mortality_rate_pct"),
        "vaccinated_coverage_pct", "fully_vaccinated_coverage_pct", "booster_coverage_pct")
        .orderBy(F.col("total_cases").desc_nulls_last(), F.col("iso_code").asc_nulls_last())
        .limit(k))


def _ranked(rows: DataFrame, measure: str, k: int) -> DataFrame:
    return (rows.orderBy(F.col(measure).desc_nulls_last(), F.col("iso_code").asc_nulls_last(),
                         F.col("country").asc_nulls_last())
            .limit(k))


def rank_cases(fact: DataFrame, enriched: DataFrame, region: str | None = None,
               k: int = 10) -> DataFrame:
    """Top locations by total cases over the whole series."""
    rows = (restrict_to_region(fact, enriched, region).groupBy("country", "iso_code")
            .agg(F.sum(_zero_if_null("new_cases")).alias("cases_total")))
    return _ranked(rows, "cases_total", k)


def _rate_per_mean_population(total: str, out: str, per: int = 100_000) -> list[Column]:
    """``sum(total) * per / mean(population)``, exactly: ``sum * per * count(pop) / sum(pop)``."""
    num = F.sum(_zero_if_null(total)).cast(_DEC) * F.count("population").cast(_DEC)
    return [ratio_half_up(num, F.sum("population"), per).alias(out)]


def rank_mortality(fact: DataFrame, enriched: DataFrame, region: str | None = None,
                   k: int = 10) -> DataFrame:
    """Top locations by deaths per 100,000 inhabitants over the whole series."""
    rows = (restrict_to_region(fact, enriched, region).groupBy("country", "iso_code")
            .agg(*_rate_per_mean_population("new_deaths", "deaths_per_100k_total")))
    return _ranked(rows, "deaths_per_100k_total", k)


def rank_incidence(fact: DataFrame, enriched: DataFrame, region: str | None = None,
                   k: int = 10) -> DataFrame:
    """Top locations by cases per 100,000 inhabitants over the whole series."""
    rows = (restrict_to_region(fact, enriched, region).groupBy("country", "iso_code")
            .agg(*_rate_per_mean_population("new_cases", "cases_per_100k_total")))
    return _ranked(rows, "cases_per_100k_total", k)


def country_trends(trend: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Rolling seven-row cases, deaths and doses by day for chosen locations (all if None)."""
    rows = trend if codes is None else trend.where(F.col("iso_code").isin(list(codes)))
    return (rows.select("country", "iso_code", "date", "new_cases_7d", "new_deaths_7d",
                        "new_vaccinations_7d")
            .orderBy("date", "iso_code"))


def country_profile(latest: DataFrame, enriched: DataFrame) -> DataFrame:
    """Every location's snapshot, mortality rate and seven metadata fields."""
    meta = enriched.select("iso_code", "country_api_name", "official_name", "region",
                           "subregion", "capital", "area_km2", "population_api")
    return (latest.join(meta, "iso_code", "left")
            .select("country", "iso_code", "total_cases", "total_deaths",
                    percent("total_deaths", "total_cases").alias("mortality_rate_pct"),
                    "vaccinated_coverage_pct", "fully_vaccinated_coverage_pct",
                    "booster_coverage_pct", "country_api_name", "official_name", "region",
                    "subregion", "capital", "area_km2", "population_api"))


def region_members(enriched: DataFrame, fact: DataFrame, prefix: str = DEFAULT_PREFIX,
                   continents: Sequence[str] = AMERICAS_CONTINENTS) -> DataFrame:
    """Codes whose feed region starts with ``prefix`` (ignoring case).

    Only when there is none, the fact's codes whose upper-cased continent is in
    ``continents`` instead.  The emptiness test is a one-row probe.
    """
    primary = (enriched.where(starts_with_ci("region", prefix)).select("iso_code")
               .where(F.col("iso_code").isNotNull()).distinct())
    if not primary.isEmpty():
        return primary
    upper = [c.upper() for c in continents]
    return (fact.where(F.upper(F.coalesce(F.col("continent"), F.lit(""))).isin(upper))
            .select("iso_code").distinct())


def region_kpis(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Headline figures restricted to the member codes of one region."""
    return daily_kpis(restrict_to_members(fact, members))


def resolve_names(rows: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Codes of the named locations among ``rows``; case-insensitive; unknown names skipped.

    A name carried by several codes resolves to the smallest code.  ``None`` resolves
    every name present.
    """
    pairs = (rows.where(F.col("country").isNotNull())
             .select(F.upper("country").alias("_name"), "iso_code"))
    if names is not None:
        pairs = pairs.where(F.col("_name").isin([n.upper() for n in names]))
    return pairs.groupBy("_name").agg(F.min("iso_code").alias("iso_code")).select("iso_code")


def compare_trends(trend: DataFrame, members: DataFrame,
                   names: Sequence[str] | None = None) -> DataFrame:
    """Seven-row new case sums by (date, country) for named member locations, long form."""
    rows = restrict_to_members(trend, members)
    codes = resolve_names(rows, names).distinct()
    return (rows.join(codes, "iso_code", "left_semi")
            .groupBy("date", "country").agg(F.avg("new_cases_7d").alias("new_cases_7d"))
            .where(F.col("new_cases_7d").isNotNull()))


def vaccination_vs_infection(latest: DataFrame, enriched: DataFrame,
                             prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per location of a region: infected share of the population against full coverage."""
    meta = enriched.select("iso_code", "region", "subregion")
    rows = latest.join(meta, "iso_code", "left").where(starts_with_ci("region", prefix))
    return (drop_incomplete(rows, ["fully_vaccinated_coverage_pct", "total_cases", "population"])
            .select("country", "iso_code",
                    percent("total_cases", "population").alias("infection_rate_pct"),
                    "fully_vaccinated_coverage_pct",
                    F.coalesce(F.col("subregion"), F.lit(NO_SUBREGION)).alias("subregion"),
                    "population"))


def coverage_series(fact: DataFrame, members: DataFrame, name: str | None = None) -> DataFrame:
    """Daily full-vaccination coverage capped at 100, for member locations (one name if given)."""
    rows = restrict_to_members(fact, members)
    if name is not None:
        rows = rows.where(F.upper("country") == F.lit(name.upper()))
    return (rows.select("iso_code", "date",
                        cap(percent("people_fully_vaccinated", "population")).alias("fully_vax_pct"))
            .orderBy("date", "iso_code"))


def compare_subregions(fact: DataFrame, latest: DataFrame, enriched: DataFrame,
                       prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Per subregion of a region: mean coverage, cases and deaths per 100k, locations.

    The coverage mean is taken over joined fact rows, so it is weighted by each
    location's number of days, and the per-100k rates divide a subregion's total by the
    mean location population; both formulas are kept from the dashboard on purpose.
    Coverage values carry two decimals, so their mean is computed exactly from
    hundredths.
    """
    snap = latest.select("iso_code", F.col("fully_vaccinated_coverage_pct").alias("_cov"))
    meta = enriched.select("iso_code", "region", "subregion")
    rows = (fact.select("iso_code", "new_cases", "new_deaths", "population")
            .join(snap, "iso_code", "inner").join(meta, "iso_code", "left")
            .where(starts_with_ci("region", prefix))
            .withColumn("subregion", F.coalesce(F.col("subregion"), F.lit(NO_SUBREGION))))
    cov_hundredths = F.round(F.col("_cov") * F.lit(100), 0).cast(_DEC)
    return (rows.groupBy("subregion").agg(
        ratio_half_up(F.sum(cov_hundredths), F.count("_cov"), 1, 2, 100).alias("vax_full_pct_avg"),
        *_rate_per_mean_population("new_cases", "cases_per_100k_total"),
        *_rate_per_mean_population("new_deaths", "deaths_per_100k_total"),
        F.countDistinct("iso_code").alias("n_countries"))
        .orderBy(F.col("vax_full_pct_avg").desc_nulls_last(), F.col("subregion")))


#: A wide matrix has at most so many columns, unless the caller names them.
MOST_SERIES = 1_000


def pivot_series(trend: DataFrame, measure: str = "new_cases_7d", column: str = "country",
                 codes: Sequence[str] | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Wide date-by-location matrix of a trend measure, one column per location name.

    Duplicates are averaged; NULL measures are dropped first, so no all-NULL row or
    column appears.  Columns are ``names``, or all names found, sorted.  No plan can hold
    tens of thousands of columns: more than ``MOST_SERIES`` names found stand, in order and with their
    values, in one array column ``series``, which holds the same matrix.
    """
    rows = trend if codes is None else trend.where(F.col("iso_code").isin(list(codes)))
    rows = rows.where(F.col(measure).isNotNull() & F.col(column).isNotNull())
    if names is None:
        names = sorted(r[0] for r in rows.select(column).distinct().limit(MOST_SERIES + 1).collect())
        if len(names) > MOST_SERIES:
            entry = F.struct(F.col(column).alias("name"), F.col("value"))
            return (rows.groupBy("date", column).agg(F.avg(measure).alias("value")).groupBy("date")
                    .agg(F.sort_array(F.collect_list(entry)).alias("series")).orderBy("date"))
    rows = rows.where(F.col(column).isin(list(names)))
    return rows.groupBy("date").pivot(column, list(names)).avg(measure).orderBy("date")


FACTORS = ("fully_vaccinated_coverage_pct", "median_age", "hospital_beds_per_thousand", "life_expectancy", "gdp_per_capita",
           "diabetes_prevalence", "hdi")


def correlate_factors(latest: DataFrame, dim: DataFrame, enriched: DataFrame, region: str | None = None) -> DataFrame:
    """How infection and death rates go with coverage, age, wealth and health care across locations.

    One row per factor and outcome: the number of locations that have both, and the
    correlation of their values (pearson) and of their ranks (spearman), where equal
    values share their mean rank.  Both are NULL if either side has a single value.
    """
    outcomes = {"infection_rate_pct": percent("total_cases", "population"),
                "deaths_per_100k": per_capita("total_deaths", "population")}
    rows = restrict_to_region(latest, enriched, region).join(dim.select("iso_code", *FACTORS[1:]), "iso_code", "left")
    pairs = F.array(*[F.struct(F.lit(f).alias("factor"), F.lit(o).alias("outcome"), F.col(f).cast("double").alias("x"),
                               F.col(o).alias("y")) for f in FACTORS for o in outcomes])
    long = rows.withColumns(outcomes).select(F.inline(pairs))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    pair = Window.partitionBy("factor", "outcome", both)

    def mean_rank(value: str) -> Column:
        ties = F.count("*").over(Window.partitionBy("factor", "outcome", both, value))
        return F.rank().over(pair.orderBy(value)) + (ties - 1) / 2

    ranked = long.select("factor", "outcome", *(F.when(both, F.col(c)).alias(c) for c in "xy"),
                         *(F.when(both, mean_rank(c)).alias(f"{c}_rank") for c in "xy"))
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))

    def correlation(a: str, b: str) -> Column:
        # Spark's own corr fails on constant values in ANSI mode.
        return F.when(varied, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))

    return ranked.groupBy("factor", "outcome").agg(
        F.count("x").alias("n"), correlation("x", "y").alias("pearson"), correlation("x_rank", "y_rank").alias("spearman"))


def incidence_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily new cases per 100k, per continent.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is partial per
    partition and the rank error is at most ``n / accuracy``.
    """
    rows = fact.where(F.col("new_cases_per_100k").isNotNull())
    return (rows.groupBy("continent").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("new_cases_per_100k", [0.5, 0.9], accuracy).alias("_q"))
        .select("continent", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
