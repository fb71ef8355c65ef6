"""Column helpers on hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

from epilake.functions import columns as C


def _one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_report_date_formats_serials_and_bounds(spark):
    texts = ["2020-01-05", "43831", "2018-12-31", "2024-12-31", "2025-01-01", "junk",
             "2021-02-30", "2021/03/04 00:00:00", "2021-03/04", " 44197 ", "0044197", "",
             "#VALUE!", "2022-04-14 00:00:00", None, "2021-1-5", "99999999999999"]
    df = _one_col(spark, texts, "string")
    got = [r[0] for r in df.select(C.report_date("v")).collect()]
    want = [dt.date(2020, 1, 5), dt.date(2020, 1, 1), None, dt.date(2024, 12, 31), None, None,
            None, dt.date(2021, 3, 4), None, dt.date(2021, 1, 1), dt.date(2021, 1, 1), None,
            None, dt.date(2022, 4, 14), None, None, None]
    assert got == want
    staged = C.with_report_date(df, "v", "d").select("d").collect()
    assert [r[0] for r in staged] == want


def test_whole_count_rounds_half_away_from_zero(spark):
    df = _one_col(spark, [2.5, -2.5, 1.0e7, float("nan"), None, 0.49999, 1e30], "double")
    assert [r[0] for r in df.select(C.whole_count("v")).collect()] == [3, -3, 10_000_000, None,
                                                                       None, 0, None]


def test_percent_is_exact_and_guards_the_divisor(spark):
    df = spark.createDataFrame([(201, 20000), (1, 0), (1, None), (-201, 20000), (2, 3)],
                               "a bigint, b bigint")
    got = [r[0] for r in df.select(C.percent("a", "b")).collect()]
    assert got == [1.01, None, None, -1.01, 66.67]


def test_per_capita(spark):
    df = spark.createDataFrame([(10, 1000), (1, 3)], "a bigint, b bigint")
    assert [r[0] for r in df.select(C.per_capita("a", "b")).collect()] == [1000.0, 33333.33]


def test_cap_keeps_null(spark):
    df = _one_col(spark, [104.2, 99.0, None], "double")
    assert [r[0] for r in df.select(C.cap("v")).collect()] == [100.0, 99.0, None]


def test_codes_and_aggregates(spark):
    df = _one_col(spark, [" bra ", "OWID_WRL", " owid_eur", "OWIDX", None, "  ", "straße"], "string")
    rows = df.select(C.normalize_code("v").alias("c")).select(
        "c", C.is_aggregate_code("c").alias("agg")).collect()
    assert [r["c"] for r in rows] == ["BRA", "OWID_WRL", "OWID_EUR", "OWIDX", None, None, "STRASSE"]
    assert [r["agg"] for r in rows][:4] == [False, True, True, True]


def test_epoch_to_date_picks_the_unit_by_size(spark):
    vals = [1577836800000000000, 1577836800000, 1577836800, 20200101, 20200230, -5, 5, None,
            1577923199999]
    got = [r[0] for r in _one_col(spark, vals, "bigint").select(C.epoch_to_date("v")).collect()]
    d = dt.date(2020, 1, 1)
    assert got == [d, d, d, d, None, None, None, None, d]


def test_number_text(spark):
    vals = ["12,345", "1.803.987", "n/a", "-", "", " 12.5 ", "+3", "-0.5", None, "1e5"]
    df = _one_col(spark, vals, "string")
    rows = df.select(C.scrub_number("v").alias("s"), C.plain_number("v").alias("p")).collect()
    assert [r["s"] for r in rows] == [12345.0, None, None, None, None, 12.5, 3.0, -0.5, None, 15.0]
    assert [r["p"] for r in rows] == [None, None, None, None, None, 12.5, 3.0, -0.5, None, None]


def test_starts_with_ci_reads_null_as_empty(spark):
    df = _one_col(spark, ["Americas", "AMERICAS ", None, "south america"], "string")
    assert [r[0] for r in df.select(C.starts_with_ci("v", "amer")).collect()] == [True, True,
                                                                                  False, False]
    assert all(r[0] for r in df.select(C.starts_with_ci("v", "")).collect())


def test_ratio_paths_agree_and_keep_zero_unsigned(spark):
    big = 10 ** 17
    df = spark.createDataFrame([(-1, 10 ** 9), (0, -5), (big + 5, 3), (-(big + 5), 3), (7, 2)],
                               "a bigint, b bigint")
    got = [r[0] for r in df.select(C.ratio_half_up("a", "b", 100_000)).collect()]
    assert [str(v) for v in got[:2]] == ["0.0", "0.0"]
    exact = (big + 5) * 100_000 / 3
    assert got[2] == float(f"{exact:.2f}") and got[3] == -got[2]
    assert got[4] == 350000.0
