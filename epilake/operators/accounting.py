"""Where rows went and what changed: accounting across layers and comparison of deliveries."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.functions.columns import is_aggregate_code, normalize_code, normalize_text, with_report_date
from epilake.operators.silver import CASES_COLUMNS, KEY, PANEL_COLUMNS, keyed_rows


def _varies(column: str) -> Column:
    """True if the values of a group differ; NULL equals NULL and differs from any value."""
    known = F.count(column)
    return (F.min(column) != F.max(column)) | ((known > 0) & (known < F.count("*")))


def _raw_rows(raw: DataFrame, name: str) -> DataFrame:
    """What the silver build makes of a table's raw rows, before they are collapsed."""
    columns = PANEL_COLUMNS[name]
    conflict = functools.reduce(Column.__or__, (F.coalesce(_varies(out), F.lit(False)) for out, _, _ in columns))
    keys = keyed_rows(raw, columns).groupBy(*KEY).agg(
        F.count("*").alias("n"), F.max("_valid").alias("valid"), conflict.alias("conflict"))
    valid = F.col("valid")
    return keys.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.sum(F.when(~valid, F.col("n"))), F.lit(0)).alias("rejected_rows"),
        F.coalesce(F.sum(F.when(valid, F.col("n") - 1)), F.lit(0)).alias("collapsed_rows"),
        F.count_if(valid & F.col("conflict")).alias("conflicting_keys"))


def reconcile_layers(raws: Mapping[str, DataFrame], panels: Mapping[str, DataFrame], fact: DataFrame) -> DataFrame:
    """One row per daily table: what became of its raw rows in the stored panel and the stored fact.

    Raw rows are rejected, collapsed into another row of their location and day, or
    silver rows; silver rows are in the fact or lost to it.  A layer that was stored from
    other rows shows as sums that don't add up.  ``conflicting_keys`` counts location-days
    whose rows disagree, which the collapse would hide.
    """
    days = fact.select(*KEY, F.lit(True).alias("in_fact"))
    parts = []
    for name, raw in raws.items():
        stored = panels[name].select(*KEY).join(days, KEY, "left").agg(
            F.count("*").alias("silver_rows"), F.count("in_fact").alias("fact_rows"))
        parts += [part.withColumn("table_name", F.lit(name)) for part in (_raw_rows(raw, name), stored)]
    found = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    counts = [c for c in found.columns if c != "table_name"]
    return (found.groupBy("table_name").agg(*[F.max(c).alias(c) for c in counts])
            .withColumn("lost_rows", F.col("silver_rows") - F.col("fact_rows")))


def compare_deliveries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Location-days that a full delivery of the case panel adds, removes or revises.

    Both sides are clean case panels.  ``changed_columns`` names the columns that differ;
    NULL equals NULL and differs from any value.  Equal days are left out.
    """
    columns = [out for out, _, _ in CASES_COLUMNS]
    sides = [panel.select(*KEY, F.struct(*columns).alias(side)) for panel, side in ((before, "before"), (after, "after"))]
    old, new = F.col("before"), F.col("after")
    changed = F.array_join(F.array(*[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in columns]), ",")
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").when(changed != "", "changed")
    return (sides[0].join(sides[1], KEY, "full").withColumn("change", change).where(F.col("change").isNotNull())
            .select(*KEY, "change", F.when(F.col("change") == "changed", changed).alias("changed_columns"),
                    old["new_cases"].alias("cases_before"), new["new_cases"].alias("cases_after"),
                    old["new_deaths"].alias("deaths_before"), new["new_deaths"].alias("deaths_after")))


def recover_codes(raw: DataFrame, countries: DataFrame, cases: DataFrame) -> DataFrame:
    """Raw case rows without a location code, with the code that their location name stands for.

    A name's codes are those found beside it in other case rows or in the flattened
    country feed; a name with several codes is never guessed.  ``restores_day`` marks rows
    that would give the case panel a location-day it lacks.  Repeated rows stay.  Names and
    panel days are unique on their side of the joins, so adaptive execution can split the
    rows of a very frequent name.
    """
    names = (raw.select(normalize_text("location").alias("name"), normalize_code("iso_code").alias("code"))
             .unionByName(countries.select(normalize_text("country_name").alias("name"), normalize_code("iso_code").alias("code")))
             .where((F.col("name") != "") & F.col("code").isNotNull()).distinct()
             .groupBy("name").agg(F.count("*").alias("codes"), F.min("code").alias("code")))
    lost = with_report_date(raw.where(normalize_code("iso_code").isNull()).select("location", "date"), "date", "day")
    days = cases.select(F.col("iso_code").alias("code"), F.col("date").alias("day"), F.lit(True).alias("in_panel"))
    rows = (lost.withColumn("name", normalize_text("location")).join(names, "name", "left")
            .withColumn("code", F.when(F.col("codes") == 1, F.col("code"))).join(days, ["code", "day"], "left"))
    restores = F.col("code").isNotNull() & ~is_aggregate_code("code") & F.col("day").isNotNull() & F.col("in_panel").isNull()
    return rows.select("location", "date", F.col("code").alias("iso_code"), F.coalesce("codes", F.lit(0)).alias("n_codes"),
                       F.coalesce(restores, F.lit(False)).alias("restores_day"))
