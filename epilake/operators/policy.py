"""Government policy measures: date decoding, cleaning, latest-version merge and joins.

Deliveries of the policy table arrive late and are re-ingested with revisions.  The
merge keeps, per ``(iso_code, date)``, the version with the latest ``ingested_at``.  It
is written as one combinable aggregation: for every column, ``max(struct(ingested_at,
value))`` picks the value of the newest version and, among versions ingested at the
same instant, the largest non-NULL value.  Because ``max`` is associative, commutative
and idempotent, merging batches in any order, or the same batch twice, gives the same
table, and the aggregation pre-combines on the map side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions.columns import epoch_to_date, nan_to_null, normalize_code
from epilake.operators.quantiles import exact_quantiles

KEY = ["iso_code", "date"]

LEVELS = [
    "c1_school_closing", "c2_workplace_closing", "c3_cancel_public_events",
    "c4_restrictions_on_gatherings", "c6_stay_at_home_requirements",
    "h1_public_information_campaigns", "h2_testing_policy", "h3_contact_tracing",
]
VALUES = ["stringency_index", *LEVELS]
POLICY_COLUMNS = [*KEY, *VALUES, "ingested_at"]


def decode_dates(policy: DataFrame) -> DataFrame:
    """Every distinct non-NULL numeric policy date with the calendar day it encodes."""
    return (policy.select(F.col("date").cast("bigint").alias("raw_date"))
            .where(F.col("raw_date").isNotNull()).distinct()
            .select("raw_date", epoch_to_date("raw_date").alias("policy_date")))


def clean_policy(policy: DataFrame) -> DataFrame:
    """Normalised codes, decoded days, numeric levels; every valid delivery kept (repeats too)."""
    rows = policy.select(
        normalize_code("iso_code").alias("iso_code"),
        epoch_to_date("date").alias("date"),
        nan_to_null("stringencyindex").alias("stringency_index"),
        *[nan_to_null(c).alias(c) for c in LEVELS],
        F.col("ingested_at"))
    return rows.where(F.col("iso_code").isNotNull() & F.col("date").isNotNull())


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per ``(iso_code, date)``: the newest delivery, ties resolved per column by max."""
    newest = [F.max(F.struct(F.col("ingested_at"), F.col(c).alias("v"))).alias(c) for c in VALUES]
    return (rows.groupBy(*KEY).agg(F.max("ingested_at").alias("ingested_at"), *newest)
            .select(*KEY, *[F.col(f"{c}.v").alias(c) for c in VALUES], "ingested_at"))


def merge_versions(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of cleaned deliveries into a stored latest-version table."""
    rows = batch.select(*POLICY_COLUMNS)
    if stored is not None:
        rows = stored.select(*POLICY_COLUMNS).unionByName(rows)
    return latest_versions(rows)


def late_arrivals(clean: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Per location: rows, rows ingested more than ``threshold_days`` after their day, longest delay."""
    delay = F.datediff(F.to_date("ingested_at"), F.col("date"))
    return (clean.select("iso_code", delay.alias("_delay")).groupBy("iso_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_delay") > threshold_days).cast("bigint").alias("n_late"),
        F.max("_delay").cast("int").alias("max_delay_days")))


def week_start(d) -> F.Column:
    """Monday of the week holding day ``d``."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_sub(F.next_day(d, "Mon"), 7)


def weekly_stringency_vs_cases(policy_latest: DataFrame, fact: DataFrame) -> DataFrame:
    """Per (location, week): mean stringency beside the week's new cases.

    Both sides are reduced to one row per (location, week) before the join, so the
    join moves one small row per week and side.
    """
    pol = (policy_latest.withColumn("week_start", week_start("date"))
           .groupBy("iso_code", "week_start")
           .agg(F.avg("stringency_index").alias("avg_stringency"),
                F.count(F.lit(1)).alias("policy_days")))
    cases = (fact.withColumn("week_start", week_start("date"))
             .groupBy("iso_code", "week_start")
             .agg(F.sum(F.coalesce(F.col("new_cases"), F.lit(0))).cast("bigint").alias("new_cases"),
                  F.count(F.lit(1)).alias("case_days")))
    return (pol.join(cases, ["iso_code", "week_start"], "inner")
            .select("iso_code", "week_start", "avg_stringency", "policy_days", "new_cases",
                    "case_days"))


def change_points(policy_latest: DataFrame) -> DataFrame:
    """Per location and measure: the days a policy level changed, with the level before.

    Levels are compared between consecutive reported days (days without a value for the
    measure are skipped).  The window is per (location, measure) over the latest-version
    table, which holds one row per day, so its size is bounded by the days covered.
    """
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("level"))
                         for c in VALUES])
    rows = (policy_latest.select("iso_code", "date", F.inline(measures))
            .where(F.col("level").isNotNull()))
    prev = F.lag("level").over(Window.partitionBy("iso_code", "measure").orderBy("date"))
    return (rows.withColumn("previous_level", prev)
            .where(F.col("previous_level").isNotNull() & (F.col("level") != F.col("previous_level")))
            .select("iso_code", "measure", "date", "previous_level", "level"))


def policy_effect(policy_latest: DataFrame, reproduction: DataFrame, span: int = 4) -> DataFrame:
    """Median reproduction number in the weeks around changes of each policy measure.

    One row per measure, direction ('raised' or 'lowered') and week from ``-span`` to
    ``span``, also where nothing changed.  Week ``k`` is the day ``7 * k`` days after a
    change; ``n_changes`` counts the changes whose location has a number on that day.
    """
    spark = policy_latest.sparkSession
    weeks = F.sequence(F.lit(-span), F.lit(span))
    group = ["measure", "direction", "week"]
    changes = (change_points(policy_latest).where(F.col("measure").isin(LEVELS))
               .withColumn("direction", F.when(F.col("level") > F.col("previous_level"), "raised").otherwise("lowered"))
               .select("iso_code", "measure", "direction", F.col("date").alias("changed"), F.explode(weeks).alias("week"))
               .withColumn("date", F.expr("date_add(changed, 7 * week)")))
    found = exact_quantiles(changes.join(reproduction, KEY), group, "reproduction_number", [0.5])
    rows = (spark.range(1).select(F.explode(F.lit(LEVELS)).alias("measure"), F.lit(["raised", "lowered"]).alias("direction"))
            .select("measure", F.explode("direction").alias("direction"))
            .select("measure", "direction", F.explode(weeks).alias("week")))
    return (rows.join(found, group, "left")
            .select(*group, F.coalesce("n", F.lit(0)).cast("bigint").alias("n_changes"),
                    F.col("q0").alias("median_reproduction_number")))
