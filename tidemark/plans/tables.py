"""The current tables of a landing: replayed raw state and cleaned state, per table."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import EASTERN
from tidemark.operators.changes import parse_period_list, replay, select_periods
from tidemark.operators.cleaning import clean_table, coerce_ratings, instants
from tidemark.sources.landed import Landing

log = logging.getLogger("tidemark")


class CurrentTables:
    """Lazy current state of every table of a landing.

    ``periods`` limits the replay to a list of periods (not cumulative: an
    unlisted earlier period is never applied); ``up_to`` limits it to periods
    at or before a given one.  Listed periods without any change file are
    skipped with one warning each.
    """

    def __init__(self, landing: Landing, periods: str | Iterable[str] | None = None,
                 up_to: str | None = None, zone: str = EASTERN):
        self.landing = landing
        self.zone = zone
        self.up_to = up_to
        self.periods = None if periods is None else parse_period_list(periods)
        self._raw: dict[str, DataFrame] = {}
        self._clean: dict[str, DataFrame] = {}
        if self.periods is not None:
            available = set(landing.periods)
            for p in self.periods:
                if p not in available:
                    log.warning("No change files found for %s, skipping", p)

    def feed(self, table: str) -> DataFrame:
        feed = self.landing.feed(table)
        if self.periods is not None or self.up_to is not None:
            # Selecting periods is selecting files: a pushed-down filter on source_file.
            paths = self.landing.paths_of(table, self.periods, up_to=self.up_to)
            feed = feed.where(F.col("source_file").isin(*paths))
        return select_periods(feed, self.periods, up_to=self.up_to)

    def key(self, table: str) -> str:
        return self.landing.key(table)

    def raw(self, table: str) -> DataFrame:
        """Replayed state with values as given (text times, text ratings)."""
        if table not in self._raw:
            snapshot = self.landing.snapshots[table]
            if self.landing.has_changes(table):
                self._raw[table] = replay(snapshot, self.feed(table), self.key(table))
            else:
                self._raw[table] = snapshot
        return self._raw[table]

    def clean(self, table: str) -> DataFrame:
        """Replayed state with local times and numeric ratings."""
        if table not in self._clean:
            self._clean[table] = clean_table(self.raw(table), table, self.zone)
        return self._clean[table]

    def all_clean(self) -> dict[str, DataFrame]:
        return {t: self.clean(t) for t in self.landing.tables}

    @cached_property
    def interactions(self) -> DataFrame:
        return self.clean("interactions")

    @cached_property
    def interactions_raw(self) -> DataFrame:
        return self.raw("interactions")

    @cached_property
    def interactions_instants(self) -> DataFrame:
        """Raw state with times as instants and ratings as numbers."""
        return coerce_ratings(instants(self.raw("interactions")))

    @cached_property
    def contact_centers(self) -> DataFrame:
        return self.clean("contact_centers")

    @cached_property
    def service_categories(self) -> DataFrame:
        return self.clean("service_categories")

