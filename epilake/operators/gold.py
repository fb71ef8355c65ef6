"""Gold layer: the daily fact, its published views and the per-location snapshots.

Plan shape of :func:`build_daily_fact`: the four silver panels come out of their
aggregations hash-partitioned on ``(iso_code, date)``, so the three left joins on that
key are sort-merge joins without extra exchanges.  The country dimension (one row per
code) joins on ``iso_code``; adaptive execution broadcasts it when its measured size is
small and keeps a shuffle join otherwise, so nothing unbounded is broadcast.  The
rolling sums share one window specification and therefore one exchange and one sort.
A location has at most one row per day of the study period, which bounds the size of
every window partition no matter how much raw data a location has.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions.columns import per_capita, percent, run_clock

FACT_COLUMNS = [
    "iso_code", "date", "country", "continent", "population",
    "new_cases", "total_cases", "new_deaths", "total_deaths",
    "new_tests", "new_tests_per_thousand", "new_tests_smoothed", "positive_rate",
    "icu_patients", "icu_patients_per_million", "hosp_patients", "hosp_patients_per_million",
    "weekly_icu_admissions", "weekly_hosp_admissions",
    "new_vaccinations", "total_vaccinations", "people_vaccinated", "people_fully_vaccinated",
    "total_boosters",
    "new_cases_7d", "new_deaths_7d", "new_tests_7d", "new_vaccinations_7d",
    "new_cases_per_100k", "new_deaths_per_100k", "new_vaccinations_per_100k",
    "vaccinated_coverage_pct", "fully_vaccinated_coverage_pct", "booster_coverage_pct",
]

TREND_COLUMNS = [
    "iso_code", "country", "date", "new_cases", "new_cases_7d", "new_cases_per_100k",
    "new_deaths", "new_deaths_7d", "new_deaths_per_100k", "positive_rate",
    "new_vaccinations", "new_vaccinations_7d", "new_vaccinations_per_100k",
]

ROLLING = {"new_cases_7d": "new_cases", "new_deaths_7d": "new_deaths",
           "new_tests_7d": "new_tests", "new_vaccinations_7d": "new_vaccinations"}

KEY = ["iso_code", "date"]


def align_panels(cases: DataFrame, tests: DataFrame, hospital: DataFrame,
                 vaccination: DataFrame) -> DataFrame:
    """Left-join tests, hospital and vaccination onto the case spine by ``(iso_code, date)``.

    Days absent from the case panel are not in the result.
    """
    spine = cases.select(*KEY, "country", "continent", "new_cases", "total_cases",
                         "new_deaths", "total_deaths")
    t = tests.select(*KEY, "new_tests", "new_tests_per_thousand", "new_tests_smoothed",
                     "positive_rate")
    h = hospital.select(*KEY, "icu_patients", "icu_patients_per_million", "hosp_patients",
                        "hosp_patients_per_million", "weekly_icu_admissions",
                        "weekly_hosp_admissions")
    v = vaccination.select(*KEY, "new_vaccinations", "total_vaccinations", "people_vaccinated",
                           "people_fully_vaccinated", "total_boosters")
    return spine.join(t, KEY, "left").join(h, KEY, "left").join(v, KEY, "left")


def attach_population(panel: DataFrame, dim: DataFrame) -> DataFrame:
    """Left-join the population of the country dimension (one row per code)."""
    return panel.join(dim.select("iso_code", "population"), "iso_code", "left")


def rolling_sums(df: DataFrame, sums: dict[str, str] | None = None, rows: int = 7,
                 key: str = "iso_code", order: str = "date") -> DataFrame:
    """Sum of the current and ``rows - 1`` previous rows per location, ordered by day.

    A row frame, not a day frame: gaps widen the span.  NULLs are skipped and an
    all-NULL frame gives NULL.  All sums share one window, so one sort serves them all.
    """
    w = Window.partitionBy(key).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    return df.withColumns({out: F.sum(src).over(w) for out, src in (sums or ROLLING).items()})


def add_rates(df: DataFrame) -> DataFrame:
    """Per-100k daily rates and vaccination coverages, exact and rounded half away from zero."""
    return df.withColumns({
        "new_cases_per_100k": per_capita("new_cases", "population"),
        "new_deaths_per_100k": per_capita("new_deaths", "population"),
        "new_vaccinations_per_100k": per_capita("new_vaccinations", "population"),
        "vaccinated_coverage_pct": percent("people_vaccinated", "population"),
        "fully_vaccinated_coverage_pct": percent("people_fully_vaccinated", "population"),
        "booster_coverage_pct": percent("total_boosters", "population"),
    })


def build_daily_fact(cases: DataFrame, tests: DataFrame, hospital: DataFrame,
                     vaccination: DataFrame, dim: DataFrame, in_ranges: bool = False) -> DataFrame:
    """The gold daily fact: one row per silver case row, 34 columns.

    ``in_ranges`` gives every partition a range of locations, for a clustered table.  The
    rolling sums need no further exchange then, and Spark samples the joined panels
    for the ranges, not the finished fact.
    """
    panel = attach_population(align_panels(cases, tests, hospital, vaccination), dim)
    if in_ranges:
        panel = panel.repartitionByRange("iso_code")
    return add_rates(rolling_sums(panel)).select(*FACT_COLUMNS)


def trend_view(fact: DataFrame) -> DataFrame:
    """Thirteen-column time-series projection of the fact used by trend charts."""
    return fact.select(*TREND_COLUMNS)


def latest_rows(df: DataFrame, key: str = "iso_code", order: str = "date") -> DataFrame:
    """Each key's row at its greatest ``order`` value (keys are unique per day).

    Written as a ``max_by`` aggregation: it combines partially on the map side, so only
    one candidate row per key and input partition crosses the shuffle.
    """
    cols = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(key).agg(F.max_by(packed, F.col(order)).alias("_row"))
            .select(key, *[F.col("_row")[c].alias(c) for c in cols])
            .select(*df.columns))


def latest_rows_with_value(df: DataFrame, value: str, key: str = "iso_code",
                           order: str = "date") -> DataFrame:
    """Each key's row at the last ``order`` where ``value`` is not NULL; keys without any drop out."""
    return latest_rows(df.where(F.col(value).isNotNull()), key, order)


def country_latest(fact: DataFrame) -> DataFrame:
    """Each location's most recent fact row."""
    return latest_rows(fact)


def country_latest_vaccinated(fact: DataFrame) -> DataFrame:
    """Each location's fact row at the last day it reported people vaccinated."""
    return latest_rows_with_value(fact, "people_vaccinated")


def enrich_countries(dim: DataFrame, metadata: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Country dimension left-joined to the feed metadata, comparing both populations."""
    m = metadata.select(
        "iso_code", F.col("country_name").alias("country_api_name"), "official_name", "region",
        "subregion", "capital", "area_km2", "population_api")
    return (dim.select("iso_code", "population").join(m, "iso_code", "left")
            .select("iso_code", "population", "country_api_name", "official_name", "region",
                    "subregion", "capital", "area_km2", "population_api",
                    (F.col("population_api") - F.col("population")).alias("population_diff"),
                    run_clock(now).alias("created_at")))
