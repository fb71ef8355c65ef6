"""Full refresh of the warehouse: raw inputs → bronze → silver → gold, restartable.

Bronze holds the raw rows as delivered, either copied from Parquet tables or read from a
folder of landed workbooks, text files and country objects.  Silver builds read the
committed bronze tables, gold builds the committed silver and gold ones, so the lineage of
every job is cut at a durable table in the shared folder and a lost executor only
recomputes the current table.  Independent tables are written concurrently in dependency
waves.  The fact is written range-clustered by ``(iso_code, date)`` so that reads of a
location or a date range skip unrelated row groups through Parquet min/max statistics.
"""

from __future__ import annotations

import datetime as _dt
import functools
import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.operators import gold, silver
from epilake.plans.warehouse import Warehouse, default_root, new_run_id
from epilake.sources import tables as T
from epilake.sources.formats import read_reports, widen_types

BRONZE_TABLES = (T.CASES, T.TESTS, T.HOSPITAL, T.VACCINATION, T.INDICATORS, T.FEED)

# Published names of the gold views.
VIEWS = {"trend": "v_trend_country", "country_latest": "v_country_latest",
         "country_latest_vaccinated": "v_country_latest_vaccinated",
         "country_enriched": "v_dim_country_enriched"}


def clustered(keys: tuple[str, ...] = ("iso_code", "date"), max_records_per_file: int = 5_000_000,
              in_ranges: bool = False):
    """Layout step for :meth:`Warehouse.write`: range-partition and sort by ``keys``.

    With ``in_ranges`` the rows already are in ranges and are only sorted.

    Range partitioning gives each output file a narrow, non-overlapping key range, so
    file and row-group statistics prune location and date-range reads.  Keys are unique
    in the fact, so a location with many days is split across files rather than skewed.
    """
    def prepare(df: DataFrame) -> DataFrame:
        return (df if in_ranges else df.repartitionByRange(*keys)).sortWithinPartitions(*keys)

    prepare.max_records_per_file = max_records_per_file
    return prepare


def write_clustered(df: DataFrame, path: str, keys: tuple[str, ...] = ("iso_code", "date"),
                    max_records_per_file: int = 5_000_000) -> None:
    """Write ``df`` to a new folder, range-clustered and sorted by ``keys``; no folder per key value."""
    (clustered(keys)(df).write
     .option("maxRecordsPerFile", max_records_per_file).parquet(path))


def check_inputs(spark: SparkSession, raw_dir: str, names=BRONZE_TABLES) -> dict[str, DataFrame]:
    """Open every raw Parquet table and fail before anything is written if one is missing or empty."""
    return not_empty({name: T.read_table(spark, raw_dir, name) for name in names})


def not_empty(inputs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The same tables; fails if one has no rows."""
    if empty := [name for name, df in inputs.items() if df.isEmpty()]:
        raise ValueError(f"input tables without rows: {', '.join(empty)}")
    return inputs


def landed_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The same inputs from a folder of landed files.

    Every report table is one file, ``<table>.xlsx`` or ``<table>.csv``, whatever its
    content says it is; the country objects are ``country_feed.json``.  Fails if a file is
    missing, empty or unreadable.
    """
    schemas = {name: T.schema_columns(name) for name in BRONZE_TABLES if name != T.FEED}
    found = read_reports(spark, folder, schemas)
    if missing := [name for name in schemas if name not in found]:
        raise ValueError(f"no file for {', '.join(missing)} in {folder}")
    feed = T.read_country_json(spark, f"{folder.rstrip('/')}/{T.FEED}.json")
    return not_empty({name: widen_types(found[name]) for name in schemas} | {T.FEED: feed})


#: Raise it when a change of the builds changes what the stored layers hold.
LAYERS_VERSION = 2


def raw_fingerprint(spark: SparkSession, raw_dir: str, names=BRONZE_TABLES) -> str:
    """Fingerprint of the raw inputs and of the version of the layers' builds.

    The inputs are summarised by one aggregation over their file listing (path, size and
    time of every file; contents are not read), so stored layers can tell whether they
    were built from the current inputs.
    """
    return files_fingerprint(spark, [T.table_path(raw_dir, n) for n in names])


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Fingerprint of the files at or below some paths, from their listing."""
    row = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
           .agg(F.count(F.lit(1)).alias("n"),
                F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("files"))
           .collect()[0])
    text = f"{row.n}:{row.files}:{LAYERS_VERSION}"
    return hashlib.sha1(text.encode()).hexdigest()[:16]


PANELS = {T.CASES: "cases", T.TESTS: "tests", T.HOSPITAL: "hospital", T.VACCINATION: "vaccination"}

#: Every table of the warehouse with the tables it is built from.
SOURCES = {
    **{("bronze", name): [] for name in BRONZE_TABLES},
    **{("silver", table): [("bronze", name)] for name, table in PANELS.items()},
    ("silver", "dim_country"): [("bronze", T.INDICATORS)],
    ("silver", "dim_country_metadata"): [("bronze", T.FEED)],
    ("gold", "fact_daily"): [*(("silver", table) for table in PANELS.values()), ("silver", "dim_country")],
    ("gold", "trend"): [("gold", "fact_daily")],
    ("gold", "country_latest"): [("gold", "fact_daily")],
    ("gold", "country_latest_vaccinated"): [("gold", "fact_daily")],
    ("gold", "country_enriched"): [("silver", "dim_country"), ("silver", "dim_country_metadata")],
}
TABLES = list(SOURCES)


def waves(tables) -> list[list[tuple[str, str]]]:
    """The tables in groups that depend only on earlier groups, so that a group is written at once."""
    left, done, out = list(tables), set(), []
    while left:
        ready = [t for t in left if not any(s in left for s in SOURCES[t])]
        out.append(ready)
        done.update(ready)
        left = [t for t in left if t not in done]
    return out


def build_table(wh: Warehouse, key: tuple[str, str], inputs: dict[str, DataFrame],
                now: _dt.datetime | None = None, source: str | None = None) -> DataFrame:
    """The plan of one table, over the raw inputs or the committed tables it is built from.

    A bronze table that was copied from other inputs than ``source`` is not read.
    """
    layer, table = key
    if layer == "bronze":
        return silver.flatten_countries(inputs[table]) if table == T.FEED else inputs[table]

    def is_current(parent: tuple[str, str]) -> bool:
        version = wh.current_version(*parent)
        return bool(version) and (parent[0] != "bronze" or bool(version["layout"]) or version["source"] == source)

    # A partial refresh may find no bronze table yet, or an old one.
    parents = [wh.read(*parent) if is_current(parent) else build_table(wh, parent, inputs, now, source)
               for parent in SOURCES[key]]
    builders = {
        **{panel: lambda raw, name=name: silver.clean_panel(raw, silver.PANEL_COLUMNS[name], now)
           for name, panel in PANELS.items()},
        "dim_country": lambda raw: silver.clean_country(raw, now),
        "dim_country_metadata": lambda flat: silver.clean_country_metadata(flat, now),
        "fact_daily": functools.partial(gold.build_daily_fact, in_ranges=True),
        "trend": gold.trend_view,
        "country_latest": gold.country_latest,
        "country_latest_vaccinated": gold.country_latest_vaccinated,
        "country_enriched": lambda dim, metadata: gold.enrich_countries(dim, metadata, now),
    }
    return builders[table](*parents)


def refresh_all_layers(spark: SparkSession, raw_dir: str, root: str | None = None,
                       run_id: str | None = None, now: _dt.datetime | None = None,
                       only: set[tuple[str, str]] | None = None,
                       parallel_jobs: int = 4) -> DataFrame:
    """Full refresh from raw Parquet tables; one row per written table: layer, table_name, row_count.

    With the ``run_id`` of a stopped run, tables that run already committed from the same
    inputs are kept and only the others are rebuilt.  ``only`` limits the run to some
    tables; such a run is never resumed.  Every version records the fingerprint of the
    raw inputs it was built from.
    """
    wh = Warehouse(spark, root or default_root(spark, raw_dir))
    inputs = check_inputs(spark, raw_dir)
    return write_layers(wh, inputs, raw_fingerprint(spark, raw_dir), run_id, now, only, parallel_jobs)


def refresh_from_files(spark: SparkSession, folder: str, root: str | None = None,
                       now: _dt.datetime | None = None) -> DataFrame:
    """Full refresh from a folder of landed workbooks, text files and country objects.

    The result and the tables are those of :func:`refresh_all_layers` over the same rows.
    Nothing is published if a file is missing, empty or unreadable.
    """
    wh = Warehouse(spark, root or default_root(spark, folder))
    inputs = landed_inputs(spark, folder)
    return write_layers(wh, inputs, files_fingerprint(spark, [folder]), now=now)


def write_layers(wh: Warehouse, inputs: dict[str, DataFrame], source: str, run_id: str | None = None,
                 now: _dt.datetime | None = None, only: set[tuple[str, str]] | None = None,
                 parallel_jobs: int = 4) -> DataFrame:
    """Write every table from its inputs, wave by wave, up to ``parallel_jobs`` Spark jobs at a time.

    Gold views are published as temporary views once the whole run has finished.
    """
    done = wh.committed_in_run(run_id, TABLES, source) if run_id else {}
    run_id = run_id or new_run_id()
    if only is None:
        wh.mark_run(run_id, "started")
    counts = {key: int(commit["row_count"]) for key, commit in done.items() if only is None or key in only}

    def run(key):
        layout = clustered(in_ranges=True) if key == ("gold", "fact_daily") else None
        return key, wh.write(build_table(wh, key, inputs, now, source), *key, run_id, prepare=layout, source=source)

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        for wave in waves(t for t in (TABLES if only is None else only) if t not in done):
            counts.update(pool.map(run, wave))
    if only is None:
        wh.mark_run(run_id, "finished")
        publish_views(wh)
    results = [(*key, counts[key]) for key in TABLES if key in counts]
    return wh.spark.createDataFrame(results, "layer string, table_name string, row_count bigint")


def resume_refresh(spark: SparkSession, raw_dir: str, root: str | None = None,
                   now: _dt.datetime | None = None) -> DataFrame:
    """Finish the newest unfinished refresh (or run a fresh one if none is pending)."""
    wh = Warehouse(spark, root or default_root(spark, raw_dir))
    return refresh_all_layers(spark, raw_dir, wh.root, run_id=wh.unfinished_run(), now=now)


def publish_views(wh: Warehouse) -> None:
    """Expose the gold tables to SQL users under their view names."""
    for table, view in VIEWS.items():
        wh.read("gold", table).createOrReplaceTempView(view)
    wh.read("gold", "fact_daily").createOrReplaceTempView("fact_covid_daily")
