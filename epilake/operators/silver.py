"""Silver layer: cleaning of the raw daily panels and of the two country dimensions.

Every panel build is one narrow projection (normalise, parse, cast) followed by one
aggregation on the panel key.  The aggregation both removes re-delivered rows and
resolves revisions by the per-column maximum; ``max`` is combinable, so Spark
aggregates partially on the map side before the shuffle and a location that owns a
large share of the raw rows never lands whole in one task.  After the collapse a
location has at most one row per day of the study period, which bounds every later
per-location window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.functions.columns import (
    STUDY_END,
    STUDY_START,
    is_aggregate_code,
    nan_to_null,
    normalize_code,
    normalize_text,
    plain_number,
    run_clock,
    whole_count,
    with_report_date,
)

KEY = ["iso_code", "date"]

# Panel layouts: (output column, kind, raw column).  Kinds: "text" is trimmed and
# upper-cased, "count" is a whole bigint, "double" copies the value with NaN as NULL.
CASES_COLUMNS = [
    ("continent", "text", "continent"),
    ("country", "text", "location"),
    ("total_cases", "count", "total_cases"),
    ("new_cases", "count", "new_cases"),
    ("total_deaths", "count", "total_deaths"),
    ("new_deaths", "count", "new_deaths"),
    ("total_cases_pm", "double", "total_cases_per_million"),
    ("total_deaths_pm", "double", "total_deaths_per_million"),
]
TESTS_COLUMNS = [
    ("total_tests", "count", "total_tests"),
    ("new_tests", "count", "new_tests"),
    ("new_tests_per_thousand", "double", "new_tests_per_thousand"),
    ("new_tests_smoothed", "double", "new_tests_smoothed"),
    ("positive_rate", "double", "positive_rate"),
    ("tests_units", "text", "tests_units"),
]
HOSPITAL_COLUMNS = [
    ("icu_patients", "count", "icu_patients"),
    ("icu_patients_per_million", "double", "icu_patients_per_million"),
    ("hosp_patients", "count", "hosp_patients"),
    ("hosp_patients_per_million", "double", "hosp_patients_per_million"),
    ("weekly_icu_admissions", "double", "weekly_icu_admissions"),
    ("weekly_hosp_admissions", "double", "weekly_hosp_admissions"),
]
VACCINATION_COLUMNS = [
    ("total_vaccinations", "count", "total_vaccinations"),
    ("people_vaccinated", "count", "people_vaccinated"),
    ("people_fully_vaccinated", "count", "people_fully_vaccinated"),
    ("total_boosters", "count", "total_boosters"),
    ("new_vaccinations", "count", "new_vaccinations"),
]

PANEL_COLUMNS = {
    "case_reports": CASES_COLUMNS,
    "test_reports": TESTS_COLUMNS,
    "hospital_reports": HOSPITAL_COLUMNS,
    "vaccination_reports": VACCINATION_COLUMNS,
}

_CASTS = {"text": normalize_text, "count": whole_count, "double": nan_to_null}


def _typed(kind: str, raw: str) -> Column:
    return _CASTS[kind](F.col(raw))


def panel_keys(raw: DataFrame, lo: _dt.date | None = STUDY_START,
               hi: _dt.date | None = STUDY_END) -> DataFrame:
    """Raw rows with the normalised key, the parsed day and the rejection reason.

    ``reason`` is NULL for rows the silver build keeps, else the first that applies of
    ``missing_code``, ``aggregate_code`` and ``bad_date``.
    """
    keyed = with_report_date(raw.withColumn("_code", normalize_code("iso_code")), "date", "_day",
                             lo, hi)
    reason = (
        F.when(F.col("_code").isNull(), F.lit("missing_code"))
        .when(is_aggregate_code("_code"), F.lit("aggregate_code"))
        .when(F.col("_day").isNull(), F.lit("bad_date"))
    )
    return keyed.withColumn("_reason", reason)


def keyed_rows(raw: DataFrame, columns, lo: _dt.date | None = STUDY_START,
               hi: _dt.date | None = STUDY_END) -> DataFrame:
    """Normalised key, validity flag and typed values of every raw row (nothing dropped yet)."""
    return panel_keys(raw, lo, hi).select(
        F.col("_code").alias("iso_code"), F.col("_day").alias("date"),
        F.col("_reason").isNull().alias("_valid"),
        *[_typed(kind, src).alias(out) for out, kind, src in columns])


def filter_valid_keys(raw: DataFrame, lo: _dt.date | None = STUDY_START,
                      hi: _dt.date | None = STUDY_END) -> DataFrame:
    """Keep rows with a non-empty, non-aggregate code and a parseable in-period day."""
    keyed = panel_keys(raw, lo, hi)
    return (keyed.where(F.col("_reason").isNull())
            .withColumn("iso_code", F.col("_code")).withColumn("date", F.col("_day"))
            .drop("_code", "_day", "_reason"))


def clean_panel(raw: DataFrame, columns: list[tuple[str, str, str]], now: _dt.datetime | None = None,
                lo: _dt.date | None = STUDY_START, hi: _dt.date | None = STUDY_END) -> DataFrame:
    """Clean one daily panel to one row per ``(iso_code, date)``.

    Repeated rows collapse; where a key's rows still differ, each column takes its
    maximum (text in code point order), NULLs ignored.  Validity depends only on the
    key, so rejected rows are grouped under their own keys and those groups are dropped
    after the aggregation; filtering on the aggregated flag keeps the optimiser from
    copying the date parsing into a pushed-down filter.
    """
    names = [out for out, _, _ in columns]
    rows = keyed_rows(raw, columns, lo, hi)
    return (rows.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in names],
                                   F.max("_valid").alias("_valid"))
            .where(F.col("_valid"))
            .select(*KEY, *names, run_clock(now).alias("_ingested_at")))


def clean_cases(raw: DataFrame, now: _dt.datetime | None = None, **bounds) -> DataFrame:
    """Silver case panel: codes, names, continent, four counts and two per-million rates."""
    return clean_panel(raw, CASES_COLUMNS, now, **bounds)


def clean_tests(raw: DataFrame, now: _dt.datetime | None = None, **bounds) -> DataFrame:
    """Silver testing panel."""
    return clean_panel(raw, TESTS_COLUMNS, now, **bounds)


def clean_hospital(raw: DataFrame, now: _dt.datetime | None = None, **bounds) -> DataFrame:
    """Silver hospital panel; the per-million admission columns are not carried."""
    return clean_panel(raw, HOSPITAL_COLUMNS, now, **bounds)


def clean_vaccination(raw: DataFrame, now: _dt.datetime | None = None, **bounds) -> DataFrame:
    """Silver vaccination panel: five counts."""
    return clean_panel(raw, VACCINATION_COLUMNS, now, **bounds)


def clean_country(raw: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Country dimension: one row per code of the repeating indicator extract.

    Each column is the maximum over the code's rows (NULL and NaN ignored).  Aggregate
    ``OWID_`` codes are kept.  ``gdp_per_capita`` arrives as text and is read only when
    it is a plain decimal number.
    """
    rows = raw.select(
        normalize_code("iso_code").alias("iso_code"),
        whole_count("population").alias("population"),
        nan_to_null("median_age").alias("median_age"),
        nan_to_null("hospital_beds_per_thousand").alias("hospital_beds_per_thousand"),
        nan_to_null("life_expectancy").alias("life_expectancy"),
        plain_number("gdp_per_capita").alias("gdp_per_capita"),
        nan_to_null("diabetes_prevalence").alias("diabetes_prevalence"),
        nan_to_null("human_development_index").alias("hdi"),
    ).where(F.col("iso_code").isNotNull())
    names = [c for c in rows.columns if c != "iso_code"]
    return (rows.groupBy("iso_code").agg(*[F.max(c).alias(c) for c in names])
            .select("iso_code", *names, run_clock(now).alias("_ingested_at")))


def flatten_countries(feed: DataFrame) -> DataFrame:
    """Flatten nested country objects into the twelve-column bronze country table.

    Objects without a code are dropped; repeated objects stay; no text is changed.
    Language names and currency codes are joined with ``,`` in stored entry order.
    """
    langs = F.col("languages")
    curr = F.col("currencies")
    return (
        feed.where(F.trim(F.col("cca3")) != F.lit(""))
        .select(
            F.col("cca3").alias("iso_code"),
            F.col("name.common").alias("country_name"),
            F.col("name.official").alias("official_name"),
            F.col("region"),
            F.col("subregion"),
            F.get(F.col("capital"), 0).alias("capital"),
            F.col("area").cast("double").alias("area"),
            F.get(F.col("latlng"), 0).cast("double").alias("lat"),
            F.get(F.col("latlng"), 1).cast("double").alias("lon"),
            F.when(F.size(langs) > 0, F.array_join(F.map_values(langs), ",")).alias("languages"),
            F.when(F.size(curr) > 0, F.array_join(F.map_keys(curr), ",")).alias("currencies"),
            F.col("population").cast("bigint").alias("population_api"),
        )
    )


def clean_country_metadata(flat: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    """Silver country metadata: normalised names and region, one row per code."""
    rows = flat.select(
        normalize_code("iso_code").alias("iso_code"),
        normalize_text("country_name").alias("country_name"),
        normalize_text("official_name").alias("official_name"),
        normalize_text("region").alias("region"),
        normalize_text("subregion").alias("subregion"),
        normalize_text("capital").alias("capital"),
        nan_to_null("area").alias("area_km2"),
        nan_to_null("lat").alias("lat"),
        nan_to_null("lon").alias("lon"),
        "languages",
        "currencies",
        F.col("population_api").cast("bigint").alias("population_api"),
    ).where(F.col("iso_code").isNotNull())
    names = [c for c in rows.columns if c != "iso_code"]
    return (rows.groupBy("iso_code").agg(*[F.max(c).alias(c) for c in names])
            .select("iso_code", *names, run_clock(now).alias("_ingested_at")))


def rejected_rows(raw: DataFrame, table_name: str, lo: _dt.date | None = STUDY_START,
                  hi: _dt.date | None = STUDY_END) -> DataFrame:
    """Raw rows a silver panel build drops, each with the first reason that applies."""
    return (panel_keys(raw, lo, hi).where(F.col("_reason").isNotNull())
            .select(F.lit(table_name).alias("table_name"),
                    F.col("iso_code").cast("string").alias("iso_code"),
                    F.col("date").cast("string").alias("date"),
                    F.col("_reason").alias("reason")))


def duplicate_keys(raw: DataFrame, lo: _dt.date | None = STUDY_START,
                   hi: _dt.date | None = STUDY_END) -> DataFrame:
    """Panel keys kept by the silver filters that occur more than once, with their counts."""
    return (keyed_rows(raw, [], lo, hi).groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("cnt"), F.max("_valid").alias("_valid"))
            .where(F.col("_valid") & (F.col("cnt") > 1)).select(*KEY, "cnt"))
