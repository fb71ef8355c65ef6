"""Warehouse publishing, full refresh, resume, serving and incremental maintenance."""

from __future__ import annotations

import json
import os

import pytest

from epilake.operators import gold, silver
from epilake.plans import refresh, serving
from epilake.plans.warehouse import Warehouse, default_root, new_run_id
from epilake.sources import tables as T


def _raw_tables(spark, folder, extra_case_rows=()):
    """Write a tiny raw table set (with repeats, bad keys and revisions) as Parquet."""
    def rows(name, recs):
        names = [c for c, _ in T.schema_columns(name)]
        return spark.createDataFrame([tuple(r.get(c) for c in names) for r in recs],
                                     T.RAW_SCHEMAS[name])

    cases = [{"iso_code": c, "date": f"2021-03-{d:02d}", "location": n, "continent": "Europe",
              "new_cases": float(d), "total_cases": float(d * 10)}
             for c, n in (("AAA", "Aland"), ("BBB", "Bland")) for d in range(1, 11)]
    cases += [{"iso_code": " aaa", "date": "2021/03/02", "new_cases": 50.0},   # revision
              {"iso_code": "OWID_EU", "date": "2021-03-01"}, {"iso_code": None, "date": "x"},
              *extra_case_rows]
    tests = [{"iso_code": "AAA", "date": f"2021-03-{d:02d}", "new_tests": 100.0} for d in (2, 3)]
    vax = [{"iso_code": "BBB", "date": "2021-03-05", "people_vaccinated": 7.0,
            "people_fully_vaccinated": 3.0, "new_vaccinations": 2.0}]
    hosp = [{"iso_code": "AAA", "date": "2021-03-04", "hosp_patients": 4.0}]
    ind = [{"iso_code": "AAA", "population": 1000.0}, {"iso_code": "aaa ", "population": 1200.0},
           {"iso_code": "BBB", "population": 500.0}]
    for name, recs in ((T.CASES, cases), (T.TESTS, tests), (T.VACCINATION, vax),
                       (T.HOSPITAL, hosp), (T.INDICATORS, ind)):
        rows(name, recs).write.mode("overwrite").parquet(T.table_path(folder, name))
    feed = spark.createDataFrame(
        [("AAA", ("Aland", "Republic of Aland"), "Europe", "North", ["A"], 1.0, [1.0, 2.0],
          None, None, 990)], T.RAW_SCHEMAS[T.FEED])
    feed.write.mode("overwrite").parquet(T.table_path(folder, T.FEED))


def test_uncommitted_versions_stay_invisible(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write(spark.range(3), "silver", "t", "run1")
    spark.range(10).write.parquet(wh.version_path("silver", "t", "run2"))   # no commit
    assert Warehouse(spark, wh.root).read("silver", "t").count() == 3


def test_refresh_resume_and_serving(spark, tmp_path):
    raw = str(tmp_path / "raw")
    _raw_tables(spark, raw)
    root = str(tmp_path / "wh")
    counts = {(r.layer, r.table_name): r.row_count
              for r in refresh.refresh_all_layers(spark, raw, root).collect()}
    assert len(counts) == 17
    assert counts[("silver", "cases")] == 20 and counts[("gold", "fact_daily")] == 20
    assert counts[("bronze", T.CASES)] == 23
    fact = {(r.iso_code, r.date.day): r for r in Warehouse(spark, root).read("gold", "fact_daily").collect()}
    assert fact[("AAA", 2)].new_cases == 50 and fact[("AAA", 2)].population == 1200
    assert fact[("AAA", 3)].new_cases_7d == 1 + 50 + 3

    # A stopped run: silver cases committed, silver tests half-written.
    wh = Warehouse(spark, root)
    run = new_run_id()
    wh.mark_run(run, "started")
    refresh.refresh_all_layers(spark, raw, root, run_id=run, only={("silver", "cases")})
    spark.range(1).write.parquet(wh.version_path("silver", "tests", run))
    resumed = {(r.layer, r.table_name): r.row_count
               for r in refresh.resume_refresh(spark, raw, root).collect()}
    assert resumed == counts
    assert Warehouse(spark, root).read("silver", "tests").columns[0] == "iso_code"

    served = serving.served_layers(spark, raw, root)
    assert served.fact.count() == 20
    before = Warehouse(spark, root).current_version("gold", "fact_daily")["path"]
    # New raw rows change the fingerprint, so the next query rebuilds the stored layers.
    _raw_tables(spark, raw, extra_case_rows=[{"iso_code": "CCC", "date": "2021-03-01"}])
    assert serving.served_layers(spark, raw, root).fact.count() == 21
    assert Warehouse(spark, root).current_version("gold", "fact_daily")["path"] != before


def test_resume_after_the_inputs_changed(spark, tmp_path):
    raw, root = str(tmp_path / "raw"), str(tmp_path / "wh")
    _raw_tables(spark, raw)
    wh, run = Warehouse(spark, root), new_run_id()
    wh.mark_run(run, "started")
    refresh.refresh_all_layers(spark, raw, root, run_id=run, only={("silver", "cases")})
    _raw_tables(spark, raw, extra_case_rows=[{"iso_code": "CCC", "date": "2021-03-01"}])
    refresh.resume_refresh(spark, raw, root)
    assert Warehouse(spark, root).read("gold", "fact_daily").count() == 21
    # A rebuild of some tables is no interrupted refresh.
    refresh.refresh_all_layers(spark, raw, root, only={("silver", "tests")})
    assert Warehouse(spark, root).unfinished_run() is None


def test_roots_of_remote_inputs_do_not_depend_on_the_working_folder(spark, tmp_path, monkeypatch):
    before = default_root(spark, "s3a://bucket/raw")
    monkeypatch.chdir(tmp_path)
    assert default_root(spark, "s3a://bucket/raw/") == before


def test_clustered_fact_files_hold_narrow_key_ranges(spark, tmp_path):
    import glob

    import pyarrow.parquet as pq

    from epilake.plans.pipeline import Layers
    from helpers import data_dir

    out = str(tmp_path / "fact")
    refresh.write_clustered(Layers(spark, data_dir("sf0.01")).fact, out, max_records_per_file=2000)
    ranges = []
    for f in glob.glob(os.path.join(out, "*.parquet")):
        meta = pq.ParquetFile(f).metadata
        names = [meta.schema.column(i).name for i in range(meta.num_columns)]
        code = names.index("iso_code")
        for g in range(meta.num_row_groups):
            st = meta.row_group(g).column(code).statistics
            ranges.append((st.min, st.max, f))
    ranges.sort()
    # Files never interleave: a file's code range starts at or after the previous one ends.
    for (lo1, hi1, f1), (lo2, hi2, f2) in zip(ranges, ranges[1:]):
        assert f1 == f2 or hi1 <= lo2
    assert spark.read.parquet(out).count() == Layers(spark, data_dir("sf0.01")).fact.count()
    assert not any(os.path.isdir(p) for p in glob.glob(os.path.join(out, "*=*")))


def test_only_the_tables_read_are_rebuilt(spark, tmp_path):
    raw, root = str(tmp_path / "raw"), str(tmp_path / "served")
    _raw_tables(spark, raw)
    assert serving.served_layers(spark, raw, root).cases.count() > 0
    assert Warehouse(spark, root).current_version("gold", "fact_daily") is None
    assert Warehouse(spark, root).current_version("silver", "tests") is None
    # Raw rows are not copied for it.
    assert Warehouse(spark, root).current_version("bronze", T.CASES) is None


def test_bucket_writes_compute_their_rows_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(row):
        computed.add(1)
        return row

    rows = spark.sparkContext.parallelize([(f"C{i}", i) for i in range(200)], 2).map(count)
    wh = Warehouse(spark, str(tmp_path / "buckets"))
    assert wh.write_buckets(spark.createDataFrame(rows, "iso_code string, n long"), "silver", "x", "run", sort=("iso_code",)) == 200
    assert computed.value == 200
    assert wh.read_buckets("silver", "x").agg({"n": "sum"}).first()[0] == sum(range(200))
