"""Distributed table profiling: shape, missing values, duplicates, numeric and text summaries.

Every statistic is one aggregation job per table (or one over the unpivoted long form of
its columns) that returns a small DataFrame; nothing is collected to the driver except
the schema.  Long forms are built with ``inline`` over an array of structs, a narrow
projection, so unpivoting does not shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from epilake.operators.quantiles import exact_quantiles


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def profile_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): position, type name, row count and column count."""
    parts = []
    for name, df in tables.items():
        cols = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                  F.lit(i + 1).alias("position"),
                                  F.lit(f.dataType.simpleString()).alias("data_type"))
                         for i, f in enumerate(df.schema.fields)])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), F.inline(cols), "row_count",
                             F.lit(len(df.columns)).alias("column_count")))
    return _union(parts).select("table_name", "column_name", "position", "data_type",
                                "row_count", "column_count")


def _is_missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): values that are NULL or, for doubles, NaN."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(_is_missing(df, c)).alias(f"_{i}")
                          for i, c in enumerate(df.columns)])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                   F.col(f"_{i}").cast("bigint").alias("null_count"))
                          for i, c in enumerate(df.columns)])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    return _union(parts)


def profile_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, and rows repeating an earlier row on every column.

    Grouping on all columns treats NULL as equal to NULL and NaN as equal to NaN; the
    count is combinable, so a row repeated very often is collapsed before the shuffle.
    """
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(F.sum("_n").alias("row_count"),
                                F.sum(F.col("_n") - 1).alias("duplicate_rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                             F.coalesce("duplicate_rows", F.lit(0)).cast("bigint")
                             .alias("duplicate_rows")))
    return _union(parts)


def _long_values(tables: Mapping[str, DataFrame], pick) -> DataFrame | None:
    parts = []
    for name, df in tables.items():
        cols = pick(df)
        if not cols:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                          for c in cols])
        parts.append(df.select(F.lit(name).alias("table_name"), F.inline(pairs)))
    return _union(parts) if parts else None


def _catalog(tables: Mapping[str, DataFrame], pick) -> DataFrame:
    """(table_name, column_name) of the picked columns, as a plan-local literal table."""
    spark = next(iter(tables.values())).sparkSession
    pairs = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"))
             for name, df in tables.items() for c in pick(df)]
    if not pairs:
        return spark.range(0).select(F.lit(None).cast("string").alias("table_name"),
                                     F.lit(None).cast("string").alias("column_name"))
    return spark.range(1).select(F.inline(F.array(*pairs)))


def _numeric_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _catalog(tables, _numeric_columns)


def _numeric_moments(long: DataFrame) -> DataFrame:
    return long.groupBy("table_name", "column_name").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"))


NUMERIC_COLUMNS = ["table_name", "column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max"]


def profile_numeric(tables: Mapping[str, DataFrame], approximate: bool = False,
                    accuracy: int = 10_000) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, quartiles, max.

    Values are the non-NULL, non-NaN ones.  Quartiles are exact (linear interpolation at
    ``(n - 1) * q``) by default, computed with :func:`exact_quantiles`; with
    ``approximate`` they come from a mergeable sketch whose rank error is at most
    ``n / accuracy``.  Columns without values give NULL statistics and ``n = 0``.
    """
    long = _long_values(tables, _numeric_columns)
    catalog = _numeric_catalog(tables)
    if long is None:
        return catalog.select("table_name", "column_name", F.lit(0).cast("bigint").alias("n"),
                              *[F.lit(None).cast("double").alias(c) for c in NUMERIC_COLUMNS[3:]])
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = _numeric_moments(long)
    if approximate:
        quart = long.groupBy("table_name", "column_name").agg(
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
        quart = quart.select("table_name", "column_name", F.col("_q")[0].alias("p25"),
                             F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    else:
        quart = exact_quantiles(long, ["table_name", "column_name"], "value", [0.25, 0.5, 0.75])
        quart = quart.select("table_name", "column_name", F.col("q0").alias("p25"),
                             F.col("q1").alias("p50"), F.col("q2").alias("p75"))
    keys = ["table_name", "column_name"]
    return (catalog.join(moments, keys, "left").join(quart, keys, "left")
            .select("table_name", "column_name",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    *NUMERIC_COLUMNS[3:]))


def profile_categorical(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per text column: non-NULL count, distinct count, most frequent value and its count.

    Ties for the most frequent value go to the smallest in code point order.  Values are
    counted with a combinable aggregation first, so a dominant value does not skew.
    """
    catalog = _catalog(tables, _text_columns)
    long = _long_values(tables, _text_columns)
    keys = ["table_name", "column_name"]
    if long is None:
        return catalog.select(*keys, F.lit(0).cast("bigint").alias("n"),
                              F.lit(0).cast("bigint").alias("n_distinct"),
                              F.lit(None).cast("string").alias("top"),
                              F.lit(0).cast("bigint").alias("freq"))
    counts = (long.where(F.col("value").isNotNull()).groupBy(*keys, "value")
              .agg(F.count(F.lit(1)).alias("_c")))
    # Most frequent first, then the smallest value: min of (-count, value).
    best = F.min(F.struct((-F.col("_c")).alias("_neg"), F.col("value").alias("_v")))
    summary = counts.groupBy(*keys).agg(
        F.sum("_c").alias("n"), F.count(F.lit(1)).alias("n_distinct"), best.alias("_b"))
    return (catalog.join(summary, keys, "left")
            .select(*keys,
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                    F.col("_b._v").alias("top"),
                    F.coalesce(-F.col("_b._neg"), F.lit(0)).cast("bigint").alias("freq")))


def frequent_values(tables: Mapping[str, DataFrame], share: float = 0.01) -> DataFrame:
    """Values that dominate each text column, with approximate counts.

    Every value held by at least ``share`` of a column's non-NULL rows is returned, none
    held by fewer than half of that, and counts are off by at most half of it.  Each
    column keeps a frequent-items sketch of bounded size, which tasks merge, so no value
    is shuffled and a column may have any number of them.
    """
    # The sketch of m counters errs by up to 3.5 / m of the rows: here an eighth of the share.
    counters = 1 << math.ceil(math.log2(8 * 3.5 / share))
    most = min(counters, math.ceil(2 / share))
    parts = []
    for name, df in tables.items():
        columns = _text_columns(df)
        if not columns:
            continue
        found = df.agg(*[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)],
                       *[F.expr(f"approx_top_k(`{c}`, {most}, {counters}) FILTER (WHERE `{c}` IS NOT NULL)").alias(f"top{i}")
                         for i, c in enumerate(columns)])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"top{i}").alias("top"))
                         for i, c in enumerate(columns)])
        parts.append(found.select(F.lit(name).alias("table_name"), F.inline(rows))
                     .select("table_name", "column_name", "n", F.inline("top")))
    return (_union(parts).where(F.col("count") >= 0.75 * share * F.col("n"))
            .select("table_name", "column_name", F.col("item").alias("value"), "n", F.col("count").alias("approx_rows")))


def profile_tables(tables: Mapping[str, DataFrame], approximate: bool = False) -> DataFrame:
    """One combined report: one row per (table, column) with every statistic above.

    Duplicate counts are per table and repeat on each of its rows; numeric statistics
    are NULL for text columns and text statistics NULL for numeric ones.
    """
    keys = ["table_name", "column_name"]
    shape = profile_shape(tables)
    nulls = profile_nulls(tables)
    dups = profile_duplicates(tables).select("table_name", "duplicate_rows")
    num = profile_numeric(tables, approximate).withColumnRenamed("n", "numeric_n")
    cat = (profile_categorical(tables).withColumnRenamed("n", "text_n"))
    return (shape.join(nulls, keys, "left").join(dups, "table_name", "left")
            .join(num, keys, "left").join(cat, keys, "left")
            .orderBy("table_name", "position"))


def approx_distinct_codes(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per table: estimated number of distinct normalised non-empty codes (HyperLogLog++)."""
    parts = []
    for name, df in tables.items():
        code = F.upper(F.trim(F.col("iso_code")))
        parts.append(df.select(F.when(code != F.lit(""), code).alias("_c"))
                     .agg(F.approx_count_distinct("_c", rsd).alias("n_codes"))
                     .select(F.lit(name).alias("table_name"), F.col("n_codes").cast("bigint")))
    return _union(parts)
