"""Exact quantiles by linear interpolation, computed without gathering a group in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in one
buffer, which does not scale to a column of a very large table.  Here the values are
first reduced to ``(value, weight)`` pairs (a combinable count, so a value repeated
billions of times becomes one row before any shuffle), then range-partitioned by
``(group, value)``.  Each range partition computes running weights locally; a small
table of per-partition totals turns them into global ranks; the rows whose rank
interval holds a wanted position are picked by a join with the list of positions.
Memory per task is bounded by the range partition size, not by the group.  The ranged
pairs are checkpointed, because the totals and the ranks must see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.plans.warehouse import shared_dir


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                    partitions: int | None = None) -> DataFrame:
    """Quantiles of ``value`` per group, interpolated at position ``(n - 1) * q``.

    Returns one row per group with columns ``n`` and ``q0, q1, ...`` for ``probs`` in
    order.  NULL values are ignored; groups with no value are absent.
    """
    groups = list(groups)
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    weighted = (df.where(F.col(value).isNotNull()).groupBy(*groups, value)
                .agg(F.count(F.lit(1)).alias("_w")))
    shared_dir(spark)
    ranged = (weighted.repartitionByRange(partitions, *groups, value)
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    # Running weight within each (group, range partition); the window key includes the
    # partition id, so it is evaluated on the range partitions with bounded size.
    local = Window.partitionBy(*groups, "_part").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.withColumn("_cum_local", F.sum("_w").over(local))
    totals = ranked.groupBy(*groups, "_part").agg(F.sum("_w").alias("_pw"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("_offset", F.coalesce(F.sum("_pw").over(before), F.lit(0)))
               .withColumn("n", F.sum("_pw").over(Window.partitionBy(*groups))))
    positioned = (ranked.join(offsets.select(*groups, "_part", "_offset", "n"), [*groups, "_part"])
                  .withColumn("_hi", F.col("_offset") + F.col("_cum_local"))
                  .withColumn("_lo", F.col("_hi") - F.col("_w")))
    # Wanted 0-based positions: floor and ceil of (n - 1) * q.
    counts = offsets.select(*groups, "n").distinct()
    targets = None
    for i, q in enumerate(probs):
        pos = (F.col("n") - 1) * F.lit(float(q))
        t = counts.select(*groups, "n", F.lit(i).alias("_qi"),
                          pos.alias("_pos"), F.floor(pos).cast("bigint").alias("_k0"),
                          F.ceil(pos).cast("bigint").alias("_k1"))
        targets = t if targets is None else targets.unionByName(t)
    targets = targets.select(*groups, "_qi", "_pos", "_k0", "_k1",
                             F.explode(F.array("_k0", "_k1")).alias("_k")).distinct()
    hits = (positioned.select(*groups, value, "_lo", "_hi")
            .join(targets, groups)
            .where((F.col("_lo") <= F.col("_k")) & (F.col("_k") < F.col("_hi")))
            .select(*groups, "_qi", "_pos", "_k0", "_k1", "_k", value))
    picked = hits.groupBy(*groups, "_qi", "_pos", "_k0").agg(
        F.max(F.when(F.col("_k") == F.col("_k0"), F.col(value))).alias("_v0"),
        F.max(F.when(F.col("_k") == F.col("_k1"), F.col(value))).alias("_v1"))
    frac = F.col("_pos") - F.col("_k0")
    interp = F.when(frac == 0, F.col("_v0")).otherwise(
        F.col("_v0") + (F.col("_v1") - F.col("_v0")) * frac)
    wide = picked.groupBy(*groups).pivot("_qi", list(range(len(probs)))).agg(F.first(interp))
    return (counts.join(wide, groups, "left")
            .select(*groups, "n", *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))]))
