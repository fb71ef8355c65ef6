"""The bronze → silver → gold chain as lazy DataFrames over a folder of raw tables.

:class:`Layers` declares every table of the warehouse from the raw inputs without
running anything; Catalyst plans each table when it is written or queried.  Shared
subplans (a silver panel feeding the fact and a monitoring query) are re-planned per
action, which keeps each job independent and restartable; persisting is left to the
caller.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from epilake.operators import gold, policy, silver
from epilake.sources import tables as T


@dataclass
class Layers:
    """All tables of the warehouse, derived lazily from ``raw_dir``.

    ``now`` fixes the audit clock (``_ingested_at``, ``created_at``); by default each
    query stamps its own current time.
    """

    spark: SparkSession
    raw_dir: str
    now: _dt.datetime | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def raw(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return T.read_table(self.spark, self.raw_dir, name)

    # Bronze
    @cached_property
    def feed_flat(self) -> DataFrame:
        return silver.flatten_countries(self.raw(T.FEED))

    # Silver
    @cached_property
    def cases(self) -> DataFrame:
        return silver.clean_cases(self.raw(T.CASES), self.now)

    @cached_property
    def tests(self) -> DataFrame:
        return silver.clean_tests(self.raw(T.TESTS), self.now)

    @cached_property
    def hospital(self) -> DataFrame:
        return silver.clean_hospital(self.raw(T.HOSPITAL), self.now)

    @cached_property
    def vaccination(self) -> DataFrame:
        return silver.clean_vaccination(self.raw(T.VACCINATION), self.now)

    @cached_property
    def dim_country(self) -> DataFrame:
        return silver.clean_country(self.raw(T.INDICATORS), self.now)

    @cached_property
    def dim_country_metadata(self) -> DataFrame:
        return silver.clean_country_metadata(self.feed_flat, self.now)

    @cached_property
    def policy_clean(self) -> DataFrame:
        return policy.clean_policy(self.raw(T.POLICY))

    # Gold
    @cached_property
    def fact(self) -> DataFrame:
        return gold.build_daily_fact(self.cases, self.tests, self.hospital, self.vaccination,
                                     self.dim_country)

    @cached_property
    def trend(self) -> DataFrame:
        return gold.trend_view(self.fact)

    @cached_property
    def latest(self) -> DataFrame:
        return gold.country_latest(self.fact)

    @cached_property
    def latest_vaccinated(self) -> DataFrame:
        return gold.country_latest_vaccinated(self.fact)

    @cached_property
    def enriched(self) -> DataFrame:
        return gold.enrich_countries(self.dim_country, self.dim_country_metadata, self.now)

    @cached_property
    def policy_latest(self) -> DataFrame:
        return policy.latest_versions(self.policy_clean)

    def daily_raws(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in T.DAILY_TABLES}

    def profiled_raws(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in T.PROFILED_TABLES}
