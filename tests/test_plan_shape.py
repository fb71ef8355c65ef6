"""Physical plan checks: map-side combining, one window for the fact, no Python, no cross products."""

from __future__ import annotations

import contextlib
import io
import re

from helpers import data_dir
from pyspark.sql import functions as F

from epilake.operators import analytics as A
from epilake.operators import gold, profiling
from epilake.plans import refresh
from epilake.plans.pipeline import Layers


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def operators(p: str, name: str) -> int:
    """How many operators called ``name`` the formatted plan lists."""
    return len(re.findall(rf"^\(\d+\) {name}\b", p, re.M))


def test_silver_panels_combine_on_the_map_side(spark):
    p = plan(Layers(spark, data_dir("sf0.01")).cases)
    assert "partial_max" in p
    assert "Python" not in p


def test_fact_plan_has_one_window_and_no_cross_product(spark):
    p = plan(Layers(spark, data_dir("sf0.01")).fact)
    assert operators(p, "Window") == 1
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "Python"):
        assert bad not in p


def test_snapshots_and_rankings_avoid_sorting_everything(spark):
    L = Layers(spark, data_dir("sf0.01"))
    latest = plan(L.latest_vaccinated)
    # The snapshot adds an aggregation, not a second window, on top of the fact's one.
    assert "max_by" in latest and operators(latest, "Window") == 1
    top = plan(A.rank_incidence(L.fact, L.enriched))
    assert "TakeOrderedAndProject" in top


def test_profiles_stay_in_the_jvm(spark):
    raws = Layers(spark, data_dir("sf0.01")).profiled_raws()
    for df in (profiling.profile_numeric(raws), profiling.profile_categorical(raws),
               profiling.profile_duplicates(raws)):
        p = plan(df)
        assert "EvalPython" not in p and "PythonRDD" not in p and "CartesianProduct" not in p


def test_clustered_fact_takes_its_ranges_before_the_rolling_sums(spark):
    L = Layers(spark, data_dir("sf0.01"))
    fact = gold.build_daily_fact(L.cases, L.tests, L.hospital, L.vaccination, L.dim_country, in_ranges=True)
    p = plan(refresh.clustered(in_ranges=True)(fact))
    # The plan lists its last step first.
    assert p.index("Window") < p.index("Exchange")
    assert p.count("rangepartitioning") == 1


def test_rates_leave_the_generated_code_small_enough_to_be_compiled(spark):
    names = ["new_cases", "new_deaths", "new_vaccinations", "people_vaccinated", "people_fully_vaccinated", "total_boosters"]
    rates = gold.add_rates(spark.range(1).select("id", *[(F.col("id") + i).alias(n) for i, n in enumerate([*names, "population"])]))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        rates.explain("codegen")
    # The JVM interprets a method of more than 8,000 bytes, however often it runs.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", buf.getvalue()))) < 8000
