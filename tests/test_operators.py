"""Silver, gold, dashboard, policy and profiling operators on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from epilake.operators import analytics as A
from epilake.operators import gold, policy, profiling, quality, silver
from epilake.operators.quantiles import exact_quantiles
from epilake.sources import tables as T

D = dt.date


def raw(spark, name, rows):
    """A raw table with the given columns filled per row and every other column NULL."""
    names = [c for c, _ in T.schema_columns(name)] if name != T.FEED else None
    data = [tuple(r.get(c) for c in names) for r in rows]
    return spark.createDataFrame(data, T.RAW_SCHEMAS[name])


def empty(spark, name):
    return spark.createDataFrame([], T.RAW_SCHEMAS[name])


def case(code, date, **kw):
    return {"iso_code": code, "date": date, **kw}


def test_silver_drops_bad_keys_and_collapses_repeats(spark):
    rows = [case(" bra ", "2021-01-01", new_cases=1.0, location="Brasil"),
            case("BRA", "2021/01/01", new_cases=3.0, location=" brasil "),
            case("OWID_WRL", "2021-01-01"), case(" owid_eur", "2021-01-01"), case("OWIDX", "2021-01-01"),
            case(None, "2021-01-01"), case("BRA", "junk"), case("BRA", "2018-12-31"),
            case("", "2021-01-02")]
    out = silver.clean_cases(raw(spark, T.CASES, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.iso_code, r.date, r.new_cases, r.country) == ("BRA", D(2021, 1, 1), 3, "BRASIL")
    rejected = silver.rejected_rows(raw(spark, T.CASES, rows), T.CASES)
    reasons = sorted(r.reason for r in rejected.collect())
    assert reasons == ["aggregate_code"] * 3 + ["bad_date"] * 2 + ["missing_code"] * 2
    assert rejected.count() + 2 == len(rows)


def _panels(spark, cases, tests=(), hosp=(), vax=(), dims=()):
    return (silver.clean_cases(raw(spark, T.CASES, cases)),
            silver.clean_tests(raw(spark, T.TESTS, list(tests))),
            silver.clean_hospital(raw(spark, T.HOSPITAL, list(hosp))),
            silver.clean_vaccination(raw(spark, T.VACCINATION, list(vax))),
            silver.clean_country(raw(spark, T.INDICATORS, list(dims))))


def test_fact_rolling_sums_are_row_frames(spark):
    days = [D(2021, 1, d) for d in range(1, 8)] + [D(2021, 2, 15)]
    cases = [case("AAA", d.isoformat(), new_cases=float(i + 1)) for i, d in enumerate(days)]
    cases += [case("BBB", f"2021-01-0{d}", new_cases=v) for d, v in ((1, None), (2, None), (3, 5.0))]
    tests = [{"iso_code": "AAA", "date": "2020-12-31", "new_tests": 7.0}]
    dims = [{"iso_code": "AAA", "population": 1000.0}, {"iso_code": "AAA", "population": 1000.0},
            {"iso_code": " aaa", "population": 900.0}]
    fact = gold.build_daily_fact(*_panels(spark, cases, tests, dims=dims))
    rows = {(r.iso_code, r.date): r for r in fact.collect()}
    assert len(rows) == len(cases)
    assert [rows[("AAA", d)].new_cases_7d for d in days] == [1, 3, 6, 10, 15, 21, 28, 35]
    assert [rows[("BBB", D(2021, 1, d))].new_cases_7d for d in (1, 2, 3)] == [None, None, 5]
    assert rows[("AAA", days[0])].new_cases_per_100k == 100.0
    assert rows[("AAA", days[0])].population == 1000
    assert rows[("BBB", D(2021, 1, 3))].population is None
    assert fact.columns == gold.FACT_COLUMNS


def test_latest_and_latest_vaccinated(spark):
    cases = [case(c, f"2021-01-0{d}", new_cases=1.0) for c in ("AAA", "BBB") for d in (1, 2, 3)]
    vax = [{"iso_code": "AAA", "date": "2021-01-02", "people_vaccinated": 5.0}]
    fact = gold.build_daily_fact(*_panels(spark, cases, vax=vax))
    latest = {r.iso_code: r.date for r in gold.country_latest(fact).collect()}
    assert latest == {"AAA": D(2021, 1, 3), "BBB": D(2021, 1, 3)}
    vac = gold.country_latest_vaccinated(fact).collect()
    assert [(r.iso_code, r.date, r.people_vaccinated) for r in vac] == [("AAA", D(2021, 1, 2), 5)]
    assert gold.country_latest(fact).columns == gold.FACT_COLUMNS


def _fact_rows(spark, rows):
    schema = ", ".join(f"{c} {t}" for c, t in [
        ("iso_code", "string"), ("date", "date"), ("country", "string"), ("continent", "string"),
        ("population", "bigint"), ("new_cases", "bigint"), ("new_deaths", "bigint"),
        ("new_vaccinations", "bigint"), ("people_fully_vaccinated", "bigint")])
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def test_overview_kpis_two_levels(spark):
    fact = _fact_rows(spark, [
        {"iso_code": "A", "date": D(2021, 1, 1), "new_cases": 10, "new_deaths": 1},
        {"iso_code": "B", "date": D(2021, 1, 1), "new_cases": None},
        {"iso_code": "A", "date": D(2021, 1, 2), "new_cases": 30, "new_deaths": 0}])
    r = A.daily_kpis(fact).collect()[0]
    assert (r.new_cases, r.new_deaths, r.death_rate_pct) == (20.0, 0.5, 2.5)
    r = A.daily_kpis(fact.limit(0)).collect()[0]
    assert all(v is None for v in r)


def test_rank_mortality_ties_and_nulls(spark):
    fact = _fact_rows(spark, [
        {"iso_code": "BBB", "country": "B", "date": D(2021, 1, 1), "new_deaths": 1, "population": 1000},
        {"iso_code": "AAA", "country": "A", "date": D(2021, 1, 1), "new_deaths": 1, "population": 1000},
        {"iso_code": "CCC", "country": "C", "date": D(2021, 1, 1), "new_deaths": 9},
    ])
    enriched = spark.createDataFrame([], "iso_code string, region string")
    got = [(r.iso_code, r.deaths_per_100k_total) for r in A.rank_mortality(fact, enriched).collect()]
    assert got == [("AAA", 100.0), ("BBB", 100.0), ("CCC", None)]


def test_region_members_falls_back_to_continents(spark):
    enriched = spark.createDataFrame([("X", "EUROPE"), ("Y", None)], "iso_code string, region string")
    fact = _fact_rows(spark, [{"iso_code": "S", "continent": "South America", "date": D(2021, 1, 1)},
                              {"iso_code": "E", "continent": "Europe", "date": D(2021, 1, 1)}])
    assert [r.iso_code for r in A.region_members(enriched, fact).collect()] == ["S"]
    enriched2 = spark.createDataFrame([("X", "AMERICAS")], "iso_code string, region string")
    assert [r.iso_code for r in A.region_members(enriched2, fact).collect()] == ["X"]


def test_compare_subregions_keeps_the_mean_population_formula(spark):
    fact = _fact_rows(spark, [
        {"iso_code": "A", "date": D(2021, 1, 1), "new_cases": 10, "population": 1000},
        {"iso_code": "B", "date": D(2021, 1, 1), "new_cases": 10, "population": 1000}])
    latest = spark.createDataFrame([("A", 10.0), ("B", 20.0)],
                                   "iso_code string, fully_vaccinated_coverage_pct double")
    enriched = spark.createDataFrame([("A", "AMERICAS", None), ("B", "AMERICAS", None)],
                                     "iso_code string, region string, subregion string")
    r = A.compare_subregions(fact, latest, enriched).collect()
    assert len(r) == 1
    assert (r[0].subregion, r[0].cases_per_100k_total, r[0].vax_full_pct_avg,
            r[0].n_countries) == ("Sem sub-região", 2000.0, 15.0, 2)


def test_coverage_series_caps_but_keeps_null(spark):
    fact = _fact_rows(spark, [
        {"iso_code": "A", "country": "ALPHA", "date": D(2021, 1, 1), "people_fully_vaccinated": 1100, "population": 1000},
        {"iso_code": "A", "country": "ALPHA", "date": D(2021, 1, 2), "population": 1000},
        {"iso_code": "A", "country": "ALPHA", "date": D(2021, 1, 3), "people_fully_vaccinated": 10, "population": 1000}])
    members = spark.createDataFrame([("A",)], "iso_code string")
    got = [r.fully_vax_pct for r in A.coverage_series(fact, members, "alpha").collect()]
    assert got == [100.0, None, 1.0]


def test_flatten_countries(spark):
    feed = spark.createDataFrame([
        ("AAA", ("A", "The A"), "Europe", None, [], 10.0, [1.5], None, None, 5),
        (None, ("B", None), "Asia", None, ["X"], None, None, None, None, None),
        ("  ", None, None, None, None, None, None, None, None, None),
    ], T.RAW_SCHEMAS[T.FEED])
    # Entry order matters: build the map in place so it is stored as z, then a.
    langs = F.create_map(F.lit("z"), F.lit("Zed"), F.lit("a"), F.lit("Ay"))
    feed = feed.withColumn("languages", F.when(F.col("cca3") == "AAA", langs))
    rows = silver.flatten_countries(feed).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.capital, r.lat, r.lon, r.languages, r.currencies) == (None, 1.5, None, "Zed,Ay", None)


def test_policy_latest_version_is_order_independent(spark):
    def rows(*recs):
        return spark.createDataFrame(
            [(c, d, s, ts) for c, d, s, ts in recs],
            "iso_code string, date bigint, stringencyindex double, ingested_at timestamp_ntz")
    day = 20210105
    t1, t2 = dt.datetime(2021, 1, 6), dt.datetime(2021, 3, 1)
    full = policy.clean_policy(rows(("aaa", day, 10.0, t1), ("AAA", day, 30.0, t2),
                                    ("AAA", day, 20.0, t2), ("AAA", day, None, t2)).select(
        "*", *[F.lit(None).cast("double").alias(c) for c in policy.LEVELS]))
    newest = policy.latest_versions(full).collect()
    assert [(r.iso_code, r.date, r.stringency_index, r.ingested_at) for r in newest] == [
        ("AAA", D(2021, 1, 5), 30.0, t2)]
    older = full.where(F.col("ingested_at") == t1)
    newer = full.where(F.col("ingested_at") == t2)
    a = policy.merge_versions(policy.merge_versions(None, newer), older)
    b = policy.merge_versions(policy.merge_versions(policy.merge_versions(None, older), newer), newer)
    assert sorted(a.collect()) == sorted(b.collect()) == sorted(newest)


def test_profiles_on_small_tables(spark):
    df = spark.createDataFrame([(1.0, None, "x"), (1.0, None, "x"), (1.0, None, "x"),
                                (2.0, None, "b"), (4.0, None, "b"), (8.0, None, None),
                                (float("nan"), None, "")], "v double, w double, s string")
    dup = profiling.profile_duplicates({"t": df}).collect()[0]
    assert (dup.row_count, dup.duplicate_rows) == (7, 2)
    num = {r.column_name: r for r in profiling.profile_numeric({"t": df}).collect()}
    assert num["v"].n == 6 and num["w"].n == 0 and num["w"].p50 is None
    cat = profiling.profile_categorical({"t": df}).collect()[0]
    assert (cat.n, cat.n_distinct, cat.top, cat.freq) == (6, 3, "x", 3)
    nulls = {r.column_name: r.null_count for r in profiling.profile_nulls({"t": df}).collect()}
    assert nulls == {"v": 1, "w": 7, "s": 1}


def test_exact_quartiles_of_1_2_4_8(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 4, 8)], "g string, v double")
    r = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()[0]
    assert (r.n, r.q0, r.q1, r.q2) == (4, 1.75, 3.0, 5.0)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_exact_quantiles_match_brute_force(spark, partitions):
    rnd = random.Random(partitions)
    data = []
    for g in ("a", "b", "c"):
        n = rnd.randint(1, 400)
        # A dominant value stands for a hot key; the rest spread out.
        data += [(g, 0.0 if rnd.random() < 0.4 else round(rnd.gauss(0, 100), 2)) for _ in range(n)]
    df = spark.createDataFrame(data, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, partitions).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in data if k == g])
        want = np.percentile(vals, [p * 100 for p in probs], method="linear")
        assert got[g].n == len(vals)
        assert np.allclose([got[g][f"q{i}"] for i in range(len(probs))], want, rtol=1e-12, atol=1e-9)


def test_quality_queries(spark):
    cases = silver.clean_cases(raw(spark, T.CASES, [
        case("AAA", "2021-01-01", total_cases=1.0, new_cases=1.0),
        case("AAA", "2021-01-02", total_cases=3.0, new_cases=2.0),
        case("AAA", "2021-01-05", total_cases=5.0, new_cases=-1.0, new_deaths=-2.0),
        case("AAA", "2021-01-06", total_cases=9.0, new_cases=None)]))
    gaps = quality.reporting_gaps(cases).collect()[0]
    assert (gaps.report_days, gaps.missing_days, gaps.max_gap_days) == (4, 2, 3)
    cons = quality.cumulative_consistency(cases).collect()[0]
    assert (cons.rows, cons.checked, cons.breaks) == (4, 2, 1)
    neg = quality.negative_corrections(cases).collect()[0]
    assert (neg.neg_case_rows, neg.neg_case_sum, neg.neg_death_rows, neg.neg_death_sum) == (1, -1, 1, -2)


def test_exact_quantiles_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(300_001).selectExpr("'a' AS g", "cast(id * 7919 % 300001 AS double) AS v")
        row = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()[0]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(row) == ("a", 300_001, 75_000.0, 150_000.0, 225_000.0)


def test_many_series_keep_the_whole_matrix(spark, monkeypatch):
    from epilake.operators import analytics

    rows = [(1, "b", 2.0), (1, "a", 1.0), (1, "a", 3.0), (2, "c", 5.0), (2, "a", None)]
    trend = spark.createDataFrame(rows, "date int, country string, new_cases_7d double")
    monkeypatch.setattr(analytics, "MOST_SERIES", 2)
    found = [(r["date"], [tuple(e) for e in r["series"]]) for r in analytics.pivot_series(trend).collect()]
    assert found == [(1, [("a", 2.0), ("b", 2.0)]), (2, [("c", 5.0)])]
