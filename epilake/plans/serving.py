"""Serving layer: dashboard and monitoring queries read the stored silver and gold tables.

As in any warehouse, the gold tables are computed once per change of the inputs and
then queried many times.  :func:`served_layers` checks, with one listing aggregation,
whether the stored versions were built from the current raw inputs (their recorded
fingerprint); stale or missing tables are rebuilt through the refresh, and the queries
read the committed versions.  A query therefore scans the compact, range-clustered
fact instead of re-cleaning and re-joining every raw extract.

Tables that deliveries have been merged into hold rows that the raw inputs may lack.  A
query never replaces them; only a full refresh does.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from epilake.plans.refresh import SOURCES, raw_fingerprint, refresh_all_layers
from epilake.plans.warehouse import Warehouse, default_root

#: What the daily fact is built from.
PANELS = [("silver", "cases"), ("silver", "tests"), ("silver", "hospital"),
          ("silver", "vaccination"), ("silver", "dim_country")]


@dataclass
class ServedLayers:
    """Stored silver and gold tables that are current with respect to the raw inputs."""

    warehouse: Warehouse
    #: Rebuilds those of some tables that are missing or stale.
    bring_up_to_date: Callable[[Sequence[tuple[str, str]]], None]
    _cache: dict = field(default_factory=dict)

    def _get(self, layer: str, table: str) -> DataFrame:
        if (layer, table) not in self._cache:
            self.bring_up_to_date([(layer, table)])
            self._cache[(layer, table)] = self.warehouse.read(layer, table)
        return self._cache[(layer, table)]

    @property
    def cases(self) -> DataFrame:
        return self._get("silver", "cases")

    @property
    def tests(self) -> DataFrame:
        return self._get("silver", "tests")

    @property
    def hospital(self) -> DataFrame:
        return self._get("silver", "hospital")

    @property
    def vaccination(self) -> DataFrame:
        return self._get("silver", "vaccination")

    @property
    def dim_country(self) -> DataFrame:
        return self._get("silver", "dim_country")

    @property
    def dim_country_metadata(self) -> DataFrame:
        return self._get("silver", "dim_country_metadata")

    @property
    def fact(self) -> DataFrame:
        return self._get("gold", "fact_daily")

    @property
    def trend(self) -> DataFrame:
        return self._get("gold", "trend")

    @property
    def latest(self) -> DataFrame:
        return self._get("gold", "country_latest")

    @property
    def latest_vaccinated(self) -> DataFrame:
        return self._get("gold", "country_latest_vaccinated")

    @property
    def enriched(self) -> DataFrame:
        return self._get("gold", "country_enriched")


def served_layers(spark: SparkSession, raw_dir: str, root: str | None = None,
                  check_freshness: bool = True,
                  tables: Sequence[tuple[str, str]] | None = None) -> ServedLayers:
    """The stored layers for ``raw_dir``; a table that is missing or stale is rebuilt when it is first read.

    The silver and gold tables that it is built from are rebuilt with it, others are left alone.  Those named
    in ``tables`` are rebuilt at once, together.  Freshness is judged by the
    fingerprint of the raw file listing.  Listing a very large raw folder costs time on every query; a deployment whose
    refresh runs on every delivery can pass ``check_freshness=False`` to serve whatever
    was published last (missing tables are still built).
    """
    wh = Warehouse(spark, root or default_root(spark, raw_dir))
    source = raw_fingerprint(spark, raw_dir) if check_freshness else None
    wh.load_current()

    def outdated(table: tuple[str, str]) -> bool:
        current = wh.current_version(*table)
        if current is None:
            return True
        return check_freshness and not current.get("layout") and current.get("source") != source

    def bring_up_to_date(wanted: Sequence[tuple[str, str]]) -> None:
        if stale := to_rebuild(wanted, outdated):
            refresh_all_layers(spark, raw_dir, wh.root, only=stale)
            wh.reload()
            wh.load_current()

    bring_up_to_date(tables or ())
    return ServedLayers(wh, bring_up_to_date)


def to_rebuild(wanted: Sequence[tuple[str, str]], outdated) -> set[tuple[str, str]]:
    """The outdated ones of the wanted tables, with the outdated tables that these are built from.

    Bronze tables hold the raw rows as they are, so the others are built from the raw rows instead.
    """
    found, todo = set(), list(wanted)
    while todo:
        table = todo.pop()
        if table not in found and outdated(table):
            found.add(table)
            todo += [source for source in SOURCES[table] if source[0] != "bronze"]
    return found
