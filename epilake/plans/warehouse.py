"""Layered table storage with atomic table replacement.

A table is a folder of Parquet versions, ``<root>/<layer>/<table>/v-<run id>``.  A
version becomes visible only when a commit record naming it is appended to the table's
log, ``<root>/_commits/<layer>/<table>``; readers resolve each table to its newest
committed version.  A run that stops half-way therefore never exposes a half-written
version, and a resumed run with the same run id skips the tables it already committed.  Tables kept up to date by small
batches are stored in location-hash buckets; their versions hold only the buckets a
batch changed, and the commit record maps every bucket to the folder holding it.

Everything goes through Spark readers and writers, so the root may be any Hadoop file
system URI.  By default the root lives under the session's ``spark.checkpoint.dir``,
the shared folder a cluster names for durable intermediate data.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import os
import posixpath
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = ("layer string, table_name string, path string, row_count bigint, "
                 "run_id string, seq bigint, committed_at timestamp, source string, "
                 "layout string")
RUN_SCHEMA = "run_id string, status string, seq bigint"
BUCKETS = 64


def bucket_of(code) -> "F.Column":
    """Storage bucket of a location code (stable hash), used by incrementally kept tables."""
    return F.pmod(F.xxhash64(code), F.lit(BUCKETS)).cast("int")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for durable intermediate data.

    Reads ``spark.checkpoint.dir``, else the folder given to ``setCheckpointDir``, in which
    Spark makes a new subfolder for every session.  Only in local mode, when it is unset, a fresh
    temporary folder is taken and set as the checkpoint directory; on a cluster an
    unset value is an error, because a machine-local folder is not shared.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d and spark.sparkContext.getCheckpointDir():
        d = posixpath.dirname(spark.sparkContext.getCheckpointDir().rstrip("/"))
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    d = tempfile.mkdtemp(prefix="epilake-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def default_root(spark: SparkSession, raw_dir: str) -> str:
    """Warehouse root for one raw input folder, under the shared folder."""
    where = raw_dir.rstrip("/") if ":/" in raw_dir else os.path.abspath(raw_dir)
    tag = hashlib.sha1(where.encode()).hexdigest()[:10]
    base = os.path.basename(raw_dir.rstrip("/")) or "raw"
    return f"{shared_dir(spark)}/epilake/{base}-{tag}"


def new_run_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


class ConcurrentUpdate(RuntimeError):
    """Another writer published the table since this one read it; apply the batch again."""


class Warehouse:
    """Versioned Parquet tables under one root, published through per-table commit logs.

    The commit records of a table live in ``<root>/_commits/<layer>/<table>``, so
    resolving a table reads only its own small log.  Resolved versions are cached in
    the object and updated by its own commits; :meth:`reload` forgets them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[tuple[str, str], dict | None] = {}

    def reload(self) -> None:
        """Resolve every table anew, so that the commits of other writers are seen."""
        self._current.clear()

    def log(self, name: str, schema: str) -> DataFrame | None:
        """Records appended below the root under a name, or None if there are none."""
        try:
            return self.spark.read.schema(schema).json(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def _append(self, name: str, row: tuple, schema: str) -> None:
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").json(
            f"{self.root}/{name}")

    def version_path(self, layer: str, table: str, run_id: str) -> str:
        """A new folder for a version of a table; no two calls give the same one."""
        return f"{self.root}/{layer}/{table}/v-{run_id}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, layer: str, table: str, run_id: str,
              prepare=None, source: str | None = None) -> int:
        """Write ``df`` as the run's version of a table, then publish it; returns its rows.

        ``prepare`` may lay the data out (for example range-cluster it) before writing.
        ``source`` records a fingerprint of the inputs the version was built from.  The
        row count is observed during the write, without a second pass.
        """
        path = self.version_path(layer, table, run_id)
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        # Observe after the layout step: a range repartition samples its input in a
        # separate job, which would otherwise count the rows twice.
        laid_out = prepare(df) if prepare is not None else df
        writer = laid_out.observe(obs, F.count(F.lit(1)).alias("rows")).write
        per_file = getattr(prepare, "max_records_per_file", None)
        if per_file:
            writer = writer.option("maxRecordsPerFile", per_file)
        writer.parquet(path)
        rows = int(obs.get["rows"])
        self.commit(layer, table, path, rows, run_id, source)
        return rows

    def commit(self, layer: str, table: str, path: str, rows: int, run_id: str,
               source: str | None = None, layout: str | None = None) -> None:
        seq = time.time_ns()
        row = (layer, table, path, rows, run_id, seq,
               _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), source, layout)
        self._append(f"_commits/{layer}/{table}", row, COMMIT_SCHEMA)
        self._current[(layer, table)] = {"seq": seq, "path": path, "row_count": rows,
                                         "run_id": run_id, "source": source, "layout": layout}

    def _table_log(self, layer: str, table: str) -> DataFrame | None:
        return self.log(f"_commits/{layer}/{table}", COMMIT_SCHEMA)

    def current_version(self, layer: str, table: str) -> dict | None:
        """Newest commit of one table (path, row count, run id, source), or None."""
        key = (layer, table)
        if key not in self._current:
            log = self._table_log(layer, table)
            rows = [] if log is None else (
                log.agg(F.max(F.struct("seq", "path", "row_count", "run_id", "source", "layout"))
                     .alias("c")).select("c.*").collect())
            self._current[key] = rows[0].asDict() if rows and rows[0]["path"] else None
        return self._current[key]

    def load_current(self) -> None:
        """Resolve the newest version of every table with one read of all commit logs."""
        log = self.log("_commits/*/*", COMMIT_SCHEMA)
        if log is None:
            return
        rows = (log.groupBy("layer", "table_name")
                .agg(F.max(F.struct("seq", "path", "row_count", "run_id", "source", "layout"))
                     .alias("c"))
                .select("layer", "table_name", "c.*").collect())
        for r in rows:
            d = r.asDict()
            self._current[(d.pop("layer"), d.pop("table_name"))] = d

    def committed_in_run(self, run_id: str, tables, source: str) -> dict[tuple[str, str], dict]:
        """Commits a run made from the inputs ``source``, among the given (layer, table) pairs."""
        out = {}
        for layer, table in tables:
            log = self._table_log(layer, table)
            if log is None:
                continue
            rows = (log.where((F.col("run_id") == run_id) & (F.col("source") == source))
                    .agg(F.max(F.struct("seq", "path", "row_count")).alias("c"))
                    .select("c.*").collect())
            if rows and rows[0]["path"]:
                out[(layer, table)] = rows[0].asDict()
        return out

    def read(self, layer: str, table: str) -> DataFrame:
        cur = self.current_version(layer, table)
        if cur is None:
            raise FileNotFoundError(f"no committed version of {layer}.{table} under {self.root}")
        if cur.get("layout"):
            return self.read_buckets(layer, table)
        return self.spark.read.parquet(cur["path"])

    # Bucketed tables: versions hold only the buckets they changed -----------------------

    def write_buckets(self, df: DataFrame, layer: str, table: str, run_id: str,
                      touched: list[int] | None = None, sort: tuple[str, ...] = ()) -> int:
        """Write the rows of some buckets of a table and publish them; returns rows written.

        ``df`` holds the complete new content of the ``touched`` buckets (all buckets
        when None); the other buckets keep their current files.  Rows are sorted by
        ``sort`` inside each file of a bucket.  Raises
        :class:`ConcurrentUpdate` if the table is no longer the version that was read.
        """
        cur = self.current_version(layer, table)
        path = self.version_path(layer, table, run_id)
        out = df.withColumn("_bucket", bucket_of(F.col("iso_code")))
        # Few files per bucket: a task writes whole buckets, and Spark splits a large one.
        # Ranges would take a sample first, for which Spark computes all rows once more.
        out = out.hint("rebalance", "_bucket")
        if sort:
            out = out.sortWithinPartitions("_bucket", *sort)
        obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:6]}")
        (out.observe(obs, F.count(F.lit(1)).alias("rows"),
                     F.collect_set("_bucket").alias("buckets"))
         .write.partitionBy("_bucket").parquet(path))
        rows = int(obs.get["rows"])
        written = {int(b) for b in (obs.get["buckets"] or [])}
        self._current.pop((layer, table))
        newest = self.current_version(layer, table)
        if newest and newest["seq"] != (cur or {}).get("seq"):
            raise ConcurrentUpdate(f"{layer}.{table} was published by another writer")
        paths = dict(json.loads(cur["layout"])["paths"]) if cur and cur.get("layout") else {}
        for b in (range(BUCKETS) if touched is None else touched):
            paths.pop(str(b), None)
        for b in written:
            paths[str(b)] = f"{path}/_bucket={b}"
        layout = json.dumps({"buckets": BUCKETS, "paths": paths, "schema": df.schema.json()})
        self.commit(layer, table, path, rows, run_id, (cur or {}).get("source"), layout)
        return rows

    def read_buckets(self, layer: str, table: str, buckets: list[int] | None = None) -> DataFrame:
        """Rows of a bucketed table, optionally only of some buckets (their files only)."""
        from pyspark.sql.types import StructType

        cur = self.current_version(layer, table)
        if cur is None or not cur.get("layout"):
            raise FileNotFoundError(f"no bucketed version of {layer}.{table} under {self.root}")
        layout = json.loads(cur["layout"])
        schema = StructType.fromJson(json.loads(layout["schema"]))
        wanted = layout["paths"] if buckets is None else {
            str(b): layout["paths"][str(b)] for b in buckets if str(b) in layout["paths"]}
        if not wanted:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("recursiveFileLookup", "true")
                .parquet(*sorted(wanted.values())))

    # Run bookkeeping for restartable refreshes.
    def mark_run(self, run_id: str, status: str) -> None:
        self._append("_runs", (run_id, status, time.time_ns()), RUN_SCHEMA)

    def unfinished_run(self) -> str | None:
        """The newest run that started and never finished, if any."""
        log = self.log("_runs", RUN_SCHEMA)
        if log is None:
            return None
        runs = (log.groupBy("run_id")
                .agg(F.max("seq").alias("seq"),
                     F.max(F.when(F.col("status") == "finished", 1).otherwise(0)).alias("done"))
                .orderBy(F.col("seq").desc()).limit(1).collect())
        if runs and not runs[0]["done"]:
            return runs[0]["run_id"]
        return None
