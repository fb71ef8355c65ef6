"""Situation reports: the same figures for the world, its regions, subregions and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions.columns import NO_SUBREGION, per_capita, percent

AREA = ["level", "region", "subregion", "iso_code"]


def monthly_report(fact: DataFrame, enriched: DataFrame) -> DataFrame:
    """Cases, deaths and coverage by month, for the world and each region, subregion and location.

    The fact is first reduced to one row per location and month, which every level then
    adds up, so all levels have the same total cases.  Rates cover the locations with a
    known population that have rows in the month, each counted once.  Coverage takes each
    location's last known number of fully vaccinated people, earlier months included;
    locations without one don't count.  Locations without a region form a group of their own.
    """
    months = fact.groupBy("iso_code", F.trunc("date", "month").alias("month")).agg(
        F.coalesce(F.sum("new_cases"), F.lit(0)).alias("cases"),
        F.coalesce(F.sum("new_deaths"), F.lit(0)).alias("deaths"),
        F.max(F.when(F.col("population") > 0, F.col("population"))).alias("population"),
        F.max_by("people_fully_vaccinated", F.when(F.col("people_fully_vaccinated").isNotNull(), F.col("date"))).alias("vaccinated"))
    so_far = Window.partitionBy("iso_code").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    areas = enriched.select("iso_code", "region", "subregion")
    rows = (months.withColumn("vaccinated", F.last("vaccinated", ignorenulls=True).over(so_far))
            .join(areas, "iso_code", "left").withColumn("subregion", F.coalesce("subregion", F.lit(NO_SUBREGION))))
    # The first n names of a level's area are known, the others stay NULL.
    levels = F.array(*[F.struct(F.lit(level).alias("level"), *[
        (F.col(name) if at < n else F.lit(None).cast("string")).alias(name) for at, name in enumerate(AREA[1:])])
        for n, level in enumerate(("world", "region", "subregion", "location"))])
    known = F.col("population").isNotNull()
    covered = known & F.col("vaccinated").isNotNull()
    return (rows.select(F.explode(levels).alias("area"), "month", "cases", "deaths", "population", "vaccinated")
            .select("area.*", "month", "cases", "deaths", "population", "vaccinated")
            .groupBy(*AREA, "month").agg(
                F.count("*").alias("n_locations"), F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"),
                F.sum(F.when(known, F.col("cases"))).alias("known_cases"),
                F.sum(F.when(known, F.col("deaths"))).alias("known_deaths"), F.sum("population").alias("people"),
                F.sum(F.when(covered, F.col("vaccinated"))).alias("vaccinated"),
                F.sum(F.when(covered, F.col("population"))).alias("covered_people"))
            .select(*AREA, "month", "n_locations", "cases", "deaths",
                    per_capita("known_cases", "people").alias("cases_per_100k"),
                    per_capita("known_deaths", "people").alias("deaths_per_100k"),
                    percent("vaccinated", "covered_people").alias("fully_vaccinated_pct")))
