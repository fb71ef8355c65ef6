"""Series, comparisons and correlations on small hand-made rows, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random
from statistics import correlation, mean

import pytest
from pyspark.sql import functions as F

from epilake.operators import accounting, analytics, profiling

D0 = dt.date(2021, 1, 1)
PANEL = ("iso_code string, date date, continent string, country string, total_cases long, new_cases long, total_deaths long, "
         "new_deaths long, total_cases_pm double, total_deaths_pm double")


def _panel(spark, rows):
    """Case panel from (code, day number, total_cases, new_cases, new_deaths)."""
    return spark.createDataFrame([(c, D0 + dt.timedelta(d), "X", c, t, n, None, m, None, None) for c, d, t, n, m in rows], PANEL)


def _wave(day, phase):
    from math import sin
    return sin(day / 25 + phase)


def test_deliveries_are_compared_column_by_column(spark):
    before = _panel(spark, [("A", 0, 1, 1, 0), ("A", 1, 1, 1, 0), ("A", 2, None, 5, None), ("A", 3, 9, 9, 9)])
    after = _panel(spark, [("A", 1, 1, 1, 0), ("A", 2, 7, 6, None), ("A", 3, 9, 9, 9), ("A", 4, 2, 2, 2)])
    found = sorted(map(tuple, accounting.compare_deliveries(before, after).collect()))
    day = [D0 + dt.timedelta(i) for i in range(5)]
    assert found == [("A", day[0], "removed", None, 1, None, 0, None), ("A", day[2], "changed", "total_cases,new_cases", 5, 6, None, None),
                     ("A", day[4], "added", None, None, 2, None, 2)]


def _ranks(values):
    return [mean(i for i, v in enumerate(sorted(values), 1) if v == x) for x in values]


def test_correlations_with_ties_and_constants(spark):
    pick = random.Random(3)
    rows = [(f"C{i}", pick.choice([None, 0.0, 1.0, 2.0, 3.0]), 100 * i, i % 4, 1000, pick.choice([10.0, 20.0, 30.0]), "R" if i % 2 else "S")
            for i in range(30)]
    table = spark.createDataFrame(rows, "iso_code string, fully_vaccinated_coverage_pct double, total_cases long, total_deaths long, "
                                        "population long, median_age double, region string")
    dim = table.select("iso_code", "median_age", *(F.lit(1.0).alias(f) for f in analytics.FACTORS[2:]))
    latest = table.drop("median_age", "region")
    for region in (None, "R"):
        found = {(r.factor, r.outcome): r for r in analytics.correlate_factors(latest, dim, table, region).collect()}
        assert len(found) == 14 and found["hdi", "deaths_per_100k"].pearson is None
        pairs = [(r[1], r[3] * 100.0) for r in rows if r[1] is not None and region in (None, r[6])]
        x, y = zip(*pairs)
        got = found["fully_vaccinated_coverage_pct", "deaths_per_100k"]
        assert (got.n, got.pearson, got.spearman) == (
            len(pairs), pytest.approx(correlation(x, y)), pytest.approx(correlation(_ranks(x), _ranks(y))))


def test_frequent_values_of_a_skewed_column(spark):
    # A third of the rows hold one value, ten values lie around the limit, the rest occur once.
    values = ["most"] * 20_000 + [f"v{k}" for k in range(10) for _ in range(240 + 60 * k)] + [f"once {i}" for i in range(35_000)]
    random.Random(1).shuffle(values)
    table = spark.createDataFrame([(v, None) for v in values] + [(None, None)] * 50, "a string, b string").repartition(16)
    found = profiling.frequent_values({"t": table}, share=0.01).collect()
    n, true = len(values), {v: values.count(v) for v in {r.value for r in found} | {f"v{k}" for k in range(10)} | {"most"}}
    got = {r.value: r.approx_rows for r in found}
    assert {v for v, c in true.items() if c >= 0.01 * n} <= got.keys()
    assert all(r.n == n and true[r.value] >= 0.005 * n and abs(r.approx_rows - true[r.value]) <= 0.005 * n for r in found)
