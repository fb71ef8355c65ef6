"""Access to the raw input tables of the warehouse.

The raw layer is a folder of Parquet tables, one per input, named after the
dataset.  Readers only declare the scan; Catalyst prunes columns and pushes
filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CASES = "case_reports"
TESTS = "test_reports"
HOSPITAL = "hospital_reports"
VACCINATION = "vaccination_reports"
INDICATORS = "country_indicators"
FEED = "country_feed"
POLICY = "policy_measures"

DAILY_TABLES = (CASES, TESTS, HOSPITAL, VACCINATION)
PROFILED_TABLES = (CASES, TESTS, HOSPITAL, VACCINATION, INDICATORS)


def table_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table; fails if it does not exist."""
    return spark.read.parquet(table_path(raw_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read staged Parquet back; fails if there is none."""
    return spark.read.parquet(path)


def _doubles(*names: str) -> str:
    return ", ".join(f"{n} double" for n in names)


# Schemas of the raw inputs, in file order (DDL strings, usable by streaming readers).
RAW_SCHEMAS = {
    CASES: "iso_code string, continent string, location string, date string, " + _doubles(
        "total_cases", "new_cases", "new_cases_smoothed", "total_deaths", "new_deaths",
        "new_deaths_smoothed", "total_cases_per_million", "new_cases_per_million",
        "new_cases_smoothed_per_million", "total_deaths_per_million", "new_deaths_per_million",
        "new_deaths_smoothed_per_million"),
    TESTS: "iso_code string, date string, " + _doubles(
        "total_tests", "new_tests", "new_tests_per_thousand", "new_tests_smoothed",
        "new_tests_smoothed_per_thousand", "positive_rate") + ", tests_units string",
    HOSPITAL: "iso_code string, date string, " + _doubles(
        "icu_patients", "icu_patients_per_million", "hosp_patients", "hosp_patients_per_million",
        "weekly_icu_admissions", "weekly_icu_admissions_per_million", "weekly_hosp_admissions",
        "weekly_hosp_admissions_per_million"),
    VACCINATION: "iso_code string, date string, " + _doubles(
        "total_vaccinations", "people_vaccinated", "people_fully_vaccinated", "total_boosters",
        "new_vaccinations", "new_vaccinations_smoothed", "total_vaccinations_per_hundred",
        "people_vaccinated_per_hundred", "people_fully_vaccinated_per_hundred",
        "total_boosters_per_hundred", "new_vaccinations_smoothed_per_million",
        "new_people_vaccinated_smoothed", "new_people_vaccinated_smoothed_per_hundred"),
    INDICATORS: "iso_code string, population_density string, " + _doubles(
        "median_age", "aged_65_older", "aged_70_older") + ", gdp_per_capita string, " + _doubles(
        "extreme_poverty", "cardiovasc_death_rate", "diabetes_prevalence", "female_smokers",
        "male_smokers", "handwashing_facilities", "hospital_beds_per_thousand", "life_expectancy",
        "human_development_index", "population"),
    FEED: ("cca3 string, name struct<common:string, official:string>, region string, "
           "subregion string, capital array<string>, area double, latlng array<double>, "
           "languages map<string,string>, currencies map<string, struct<name:string>>, "
           "population bigint"),
    POLICY: "iso_code string, date bigint, stringencyindex double, " + _doubles(
        "c1_school_closing", "c2_workplace_closing", "c3_cancel_public_events",
        "c4_restrictions_on_gatherings", "c6_stay_at_home_requirements",
        "h1_public_information_campaigns", "h2_testing_policy", "h3_contact_tracing")
    + ", ingested_at timestamp_ntz",
}


def schema_columns(name: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a flat raw table's schema, in order."""
    return [tuple(part.strip().split(" ", 1)) for part in RAW_SCHEMAS[name].split(", ")]


def read_country_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed country-feed documents (JSON arrays or one object per line) with a fixed schema.

    A declared schema avoids a schema-inference pass over the files; ``multiLine`` lets
    one file hold a whole JSON array.
    """
    return spark.read.schema(RAW_SCHEMAS[FEED]).option("multiLine", True).json(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Stage a DataFrame as Parquet in a new folder; fails if the path exists."""
    df.write.parquet(path)
