"""Landed files and later deliveries give the same warehouse as a full refresh from raw tables."""

from __future__ import annotations

import csv
import datetime as dt
import math
import shutil

import pytest
from pyspark.sql import functions as F

from epilake.operators import analytics
from epilake.plans import refresh, serving
from epilake.plans.warehouse import Warehouse
from epilake.sources import tables as T
from epilake.streaming import deliveries
from helpers import data_dir, write_workbook

NOW = dt.datetime(2025, 1, 1)


def _contents(wh: Warehouse) -> dict:
    """Sorted rows of every table, run-clock columns aside; NaN and maps made comparable."""
    out = {}
    for key in refresh.TABLES:
        df = wh.read(*key)
        names = sorted(c for c in df.columns if c not in ("_ingested_at", "created_at"))
        out[key] = sorted(map(str, df.select(*names).collect()))
    return out


@pytest.fixture(scope="module")
def full(spark, tmp_path_factory):
    """Contents of a warehouse refreshed from all rows of the smallest odd table set."""
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("full")))
    refresh.refresh_all_layers(spark, data_dir("odd"), wh.root, now=NOW)
    return _contents(wh)


def test_deliveries_in_any_order_equal_a_full_refresh(spark, tmp_path, full):
    parts = {name: T.read_table(spark, data_dir("odd"), name).withColumn("_part", F.monotonically_increasing_id() % 3)
             for name in refresh.BRONZE_TABLES}

    def part(i):
        return {name: df.where(F.col("_part") == i).drop("_part") for name, df in parts.items()}

    raw, wh = str(tmp_path / "raw"), Warehouse(spark, str(tmp_path / "wh"))
    for name, df in part(0).items():
        df.write.parquet(T.table_path(raw, name))
    refresh.refresh_all_layers(spark, raw, wh.root, now=NOW)
    for i in (2, 1, 2):   # out of order, and one of them twice
        counts = deliveries.apply_delivery(spark, wh, f"day-{i}", part(i), NOW)
    assert _contents(Warehouse(spark, wh.root)) == full
    assert {(r.layer, r.table_name): r.row_count for r in counts.collect()} == {k: len(v) for k, v in full.items()}
    # A dashboard query serves the delivered rows instead of rebuilding the tables without them.
    served = serving.served_layers(spark, raw, wh.root)
    assert served.fact.count() == len(full["gold", "fact_daily"])


def test_a_stopped_delivery_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    raw, wh = str(tmp_path / "raw"), Warehouse(spark, str(tmp_path / "wh"))
    shutil.copytree(data_dir("odd"), raw)
    refresh.refresh_all_layers(spark, raw, wh.root)
    row = {"date": "2021-03-20", "new_cases": 5.0}

    def late(code):
        columns = [F.lit({**row, "iso_code": code}.get(c)).cast(t).alias(c) for c, t in T.schema_columns(T.CASES)]
        return {T.CASES: spark.range(1).select(*columns)}

    before = wh.read("bronze", T.CASES).count()
    with monkeypatch.context() as broken:
        broken.setattr(deliveries, "apply_batch", lambda *a: 1 / 0)   # stops after bronze has its rows
        with pytest.raises(Exception, match="division by zero"):
            deliveries.apply_delivery(spark, wh, "one", late("QQA"))
    deliveries.apply_delivery(spark, wh, "two", late("QQB"))
    deliveries.apply_delivery(spark, wh, "one", late("QQA"))
    wh.reload()
    assert wh.read("bronze", T.CASES).count() == before + 2
    assert wh.read("gold", "fact_daily").where("iso_code LIKE 'QQ_'").count() == 2
    assert wh.read("gold", "country_latest").where("iso_code LIKE 'QQ_'").count() == 2


def _empty_to_null(df):
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def _land(spark, folder):
    """The odd tables as two workbooks, text under a workbook's name, ';' text, comma text and JSON."""
    def field(value):
        return None if value is None or value == "" or isinstance(value, float) and math.isnan(value) else value

    for name in refresh.BRONZE_TABLES[:-1]:
        df = T.read_table(spark, data_dir("odd"), name)
        rows = [df.columns, *([field(v) for v in r] for r in df.collect())]
        if name in (T.CASES, T.HOSPITAL):
            write_workbook(folder / f"{name}.xlsx", rows)
            continue
        with open(folder / f"{name}.{'xlsx' if name == T.TESTS else 'csv'}", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, delimiter=";" if name == T.INDICATORS else ",").writerows(rows)
    # Written by Spark, which keeps the order of map entries.
    feed = T.read_table(spark, data_dir("odd"), T.FEED).select(F.to_json(F.struct("*"))).collect()
    (folder / f"{T.FEED}.json").write_text(f"[{','.join(r[0] for r in feed)}]".replace('"NaN"', "null"))


def test_landed_files_reach_the_dashboard(spark, tmp_path):
    land, raw = tmp_path / "land", str(tmp_path / "raw")
    land.mkdir()
    _land(spark, land)
    for name in refresh.BRONZE_TABLES:
        _empty_to_null(T.read_table(spark, data_dir("odd"), name)).write.parquet(T.table_path(raw, name))
    files, tables = (Warehouse(spark, str(tmp_path / name)) for name in ("files", "tables"))
    refresh.refresh_all_layers(spark, raw, tables.root, now=NOW)
    refresh.refresh_from_files(spark, str(land), files.root, now=NOW)
    got, want = _contents(files), _contents(tables)
    for key in refresh.TABLES:
        if key[0] != "bronze":
            assert got[key] == want[key], key
        assert len(got[key]) == len(want[key]), key
    ranks = [analytics.rank_incidence(wh.read("gold", "fact_daily"), wh.read("gold", "country_enriched")).collect()
             for wh in (files, tables)]
    assert ranks[0] == ranks[1] != []


@pytest.mark.parametrize("damage", ["missing", "empty", "unreadable"])
def test_nothing_is_published_from_an_incomplete_folder(spark, tmp_path, damage):
    _land(spark, tmp_path)
    files = {"missing": (f"{T.INDICATORS}.csv", None), "empty": (f"{T.INDICATORS}.csv", b"iso_code;population\n"),
             "unreadable": (f"{T.CASES}.xlsx", b"PK\x03\x04 cut off")}
    name, content = files[damage]
    if content is None:
        (tmp_path / name).unlink()
    else:
        (tmp_path / name).write_bytes(content)
    root = str(tmp_path / "wh")
    with pytest.raises(ValueError):
        refresh.refresh_from_files(spark, str(tmp_path), root)
    assert Warehouse(spark, root).current_version("bronze", T.CASES) is None
