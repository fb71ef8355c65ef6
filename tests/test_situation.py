"""Monthly reports, effects of policy changes and recovered codes on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from statistics import median

from epilake.operators import accounting, policy, silver, situation

D0 = dt.date(2021, 1, 4)


def _monthly(spark):
    fact = spark.createDataFrame([
        ("AAA", dt.date(2021, 1, 5), 10, 1, 1000, 100), ("AAA", dt.date(2021, 1, 9), None, None, 1000, None),
        ("AAA", dt.date(2021, 2, 1), 5, 0, 1000, None), ("BBB", dt.date(2021, 1, 7), 30, 2, 3000, None),
        ("BBB", dt.date(2021, 2, 7), -3, None, 3000, 600), ("BBB", dt.date(2021, 2, 3), 4, None, 3000, 500),
        ("CCC", dt.date(2021, 1, 1), 7, 1, 0, 9), ("DDD", dt.date(2021, 2, 2), 2, 2, None, None)],
        "iso_code string, date date, new_cases long, new_deaths long, population long, people_fully_vaccinated long")
    areas = spark.createDataFrame([("AAA", "EUROPE", "NORTH"), ("BBB", "EUROPE", None), ("CCC", "ASIA", "NORTH")],
                                  "iso_code string, region string, subregion string")
    return {(r.level, r.region, r.subregion, r.iso_code, r.month.month): tuple(r)[5:]
            for r in situation.monthly_report(fact, areas).collect()}


def test_monthly_report_adds_up_on_every_level(spark):
    found, none = _monthly(spark), "Sem sub-região"
    assert found[("world", None, None, None, 1)] == (3, 47, 4, 1000.0, 75.0, 10.0)
    # In February, AAA still counts with its people vaccinated in January.
    assert found[("world", None, None, None, 2)] == (3, 8, 2, 150.0, 0.0, 17.5)
    assert found[("region", "EUROPE", None, None, 2)] == (2, 6, 0, 150.0, 0.0, 17.5)
    assert found[("subregion", "EUROPE", none, None, 2)] == (1, 1, 0, 33.33, 0.0, 20.0)
    # No population: counts without rates; no region: a group of its own.
    assert found[("subregion", "ASIA", "NORTH", None, 1)] == (1, 7, 1, None, None, None)
    assert found[("region", None, None, None, 2)] == (1, 2, 2, None, None, None)
    assert found[("location", None, none, "DDD", 2)] == (1, 2, 2, None, None, None)
    for month, cases in ((1, 47), (2, 8)):
        for level in ("world", "region", "subregion", "location"):
            assert sum(v[1] for k, v in found.items() if k[0] == level and k[4] == month) == cases


def test_policy_effect_takes_the_median_around_each_change(spark):
    levels = {"A": [1.0, 1.0, 2.0, None, 0.0], "B": [0.0, 0.0, 3.0, 3.0, 3.0], "C": [None, None, 1.0, 1.0, 1.0]}
    rows = [(code, D0 + dt.timedelta(day), float(day), *[None] * 7, level, dt.datetime(2022, 1, 1))
            for code, own in levels.items() for day, level in enumerate(own)]
    columns = [*silver.KEY, "stringency_index", *policy.LEVELS[1:], policy.LEVELS[0], "ingested_at"]
    table = spark.createDataFrame(rows, "iso_code string, date date, " + ", ".join(
        f"{c} {'timestamp' if c == 'ingested_at' else 'double'}" for c in columns[2:]))
    numbers = {("A", 2): 1.5, ("B", 2): 1.0, ("A", 9): 0.5, ("B", 9): None, ("A", 4): 3.0, ("A", -3): 2.0}
    spread = spark.createDataFrame([(c, D0 + dt.timedelta(d), n) for (c, d), n in numbers.items()],
                                   "iso_code string, date date, reproduction_number double")
    found = {(r.measure, r.direction, r.week): (r.n_changes, r.median_reproduction_number)
             for r in policy.policy_effect(table, spread, span=1).collect()}
    assert len(found) == 8 * 2 * 3
    changes = {"raised": [("A", 2), ("B", 2)], "lowered": [("A", 4)]}
    for (measure, direction, week), values in found.items():
        known = [n for c, d in changes[direction] if (n := numbers.get((c, d + 7 * week))) is not None]
        assert values == ((len(known), median(known)) if known and measure == policy.LEVELS[0] else (0, None))


def test_codes_are_recovered_by_unambiguous_names(spark):
    raw = spark.createDataFrame([
        ("AAA", "Aland", "2021-01-05"), (" aaa ", "ALAND ", "2021-01-06"), (None, "aland", "2021-01-05"),
        ("  ", " Aland", "2021-01-08"), ("", " Aland", "2021-01-08"), (None, "Aland", "no day"), (None, "Aland", None),
        ("BBB", "Twin", "2021-01-05"), ("CCC", "twin", "2021-01-05"), (None, "Twin", "2021-01-09"),
        ("OWID_X", "World", "2021-01-05"), (None, "World", "2021-01-09"), (None, "Feedland", "2021-01-09"),
        (None, None, "2021-01-09"), (None, " ", "2021-01-09"), (None, "Nowhere", "2021-01-09")],
        "iso_code string, location string, date string")
    countries = spark.createDataFrame([("FFF", "Feedland"), ("AAA", "Aland"), ("GGG", None)], "iso_code string, country_name string")
    panel = silver.clean_panel(raw, [("country", "text", "location")])
    found = [tuple(r) for r in accounting.recover_codes(raw, countries, panel).collect()]
    assert sorted(found, key=str) == sorted([
        ("aland", "2021-01-05", "AAA", 1, False), *[(" Aland", "2021-01-08", "AAA", 1, True)] * 2,
        ("Aland", "no day", "AAA", 1, False), ("Aland", None, "AAA", 1, False), ("Twin", "2021-01-09", None, 2, False),
        ("World", "2021-01-09", "OWID_X", 1, False), ("Feedland", "2021-01-09", "FFF", 1, True),
        (None, "2021-01-09", None, 0, False), (" ", "2021-01-09", None, 0, False), ("Nowhere", "2021-01-09", None, 0, False)], key=str)
