"""Deliveries of new raw rows, each applied once to every table of a refreshed warehouse.

A delivery first lands: its rows are written to the shared folder, and one record names
them.  The records are a stream.  Applying deliveries runs that stream over all records not
applied yet and merges their rows into the bronze, silver and gold tables.  Spark's streaming
checkpoint remembers what was applied, so a delivery is neither lost nor added twice when
a run stops half-way, and it lets only one run at a time go on: of two writers that
overlap, one fails or waits, and the next run applies what both have landed.
"""

from __future__ import annotations

import datetime as _dt
import functools
import json
import threading
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.operators import silver
from epilake.plans.incremental import apply_batch
from epilake.plans.refresh import TABLES
from epilake.plans.warehouse import Warehouse
from epilake.sources import tables as T
from epilake.streaming.feeds import run_stream

RECORD = "delivery string, table_name string, path string, row_count bigint"
_ONE_RUN = threading.Lock()


def _folder(wh: Warehouse, name: str) -> str:
    return f"{wh.root}/deliveries/{name}"


def land(spark: SparkSession, wh: Warehouse, delivery: str, rows: Mapping[str, DataFrame]) -> None:
    """Store the raw rows of a delivery, by table name, unless a delivery of that name has landed."""
    known = wh.log("deliveries/arrived", RECORD)
    if known is not None and not known.where(F.col("delivery") == delivery).isEmpty():
        return
    records = []
    for name, raw in rows.items():
        path = _folder(wh, f"rows/{name}-{uuid.uuid4().hex}")
        (silver.flatten_countries(raw) if name == T.FEED else raw).write.parquet(path)
        records.append((delivery, name, path, spark.read.parquet(path).count()))
    # One file holds all records of a delivery, so it arrives whole or not at all.
    spark.createDataFrame(records, RECORD).coalesce(1).write.mode("append").json(_folder(wh, "arrived"))


def _add_to_bronze(wh: Warehouse, table: str, delivery: str, path: str, rows: int, run_id: str) -> None:
    """Publish the delivered rows as a further part of a bronze table, once."""
    current = wh.current_version("bronze", table)
    parts = json.loads(current["layout"]) if current["layout"] else {
        "paths": {"refresh": current["path"]}, "schema": wh.read("bronze", table).schema.json()}
    if delivery not in parts["paths"]:
        parts["paths"][delivery] = path
        wh.commit("bronze", table, path, current["row_count"] + rows, run_id, current["source"], json.dumps(parts))


def apply_landed(spark: SparkSession, wh: Warehouse, now: _dt.datetime | None = None) -> None:
    """Merge every delivery that has landed and isn't applied yet into all tables."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        records, run_id = batch.orderBy("delivery", "table_name", "path").collect(), f"deliveries-{batch_id}"
        wh.reload()
        for r in records:
            _add_to_bronze(wh, r["table_name"], r["delivery"], r["path"], r["row_count"], run_id)
        names = {r["table_name"] for r in records if r["row_count"]}
        apply_batch(spark, wh, {name: spark.read.parquet(*(r["path"] for r in records if r["table_name"] == name))
                                for name in names}, run_id, now)

    arrived = spark.readStream.schema(RECORD).json(_folder(wh, "arrived"))
    with _ONE_RUN:
        run_stream(arrived, _folder(wh, "checkpoint"), handle)


def row_counts(wh: Warehouse) -> DataFrame:
    """Rows of every table that the warehouse holds: layer, table_name, row_count."""
    wh.load_current()
    counts = [wh.read(*key).agg(F.count("*").alias("row_count")).select(
        F.lit(key[0]).alias("layer"), F.lit(key[1]).alias("table_name"), "row_count")
        for key in TABLES if wh.current_version(*key)]
    return functools.reduce(DataFrame.unionByName, counts)


def apply_delivery(spark: SparkSession, wh: Warehouse, delivery: str, rows: Mapping[str, DataFrame],
                   now: _dt.datetime | None = None) -> DataFrame:
    """Land a delivery and bring every table up to date; returns the rows of each table.

    ``delivery`` names it: a delivery that comes again under its name adds nothing, and
    repeated rows inside it stay repeated in bronze.  The warehouse then holds what a full
    refresh from all raw rows would give.  It needs one full refresh to start from.
    """
    if wh.current_version("bronze", T.CASES) is None:
        raise ValueError(f"no refreshed warehouse under {wh.root}")
    land(spark, wh, delivery, rows)
    apply_landed(spark, wh, now)
    return row_counts(wh)
