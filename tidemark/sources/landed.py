"""Landed tables: snapshots, change rows and the landing listing, as Parquet tables.

A landing folder as the job receives it holds CSV snapshots in ``initial/``
and monthly change files in ``delta/``.  Once landed into a table store, each
file's rows are a table: a snapshot table per snapshot file, one change table
per target table (rows tagged with their ``source_file``), and the listing of
the landing folders with every file's header.  :class:`Landing` gathers them.

The listing is file metadata, one row per file (as Spark's own file index
keeps on the driver), so it is read once per landing; the tables themselves
are read lazily, only when a job uses them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import change_feed
from tidemark.sources.listing import (
    CHANGE_FOLDER,
    SNAPSHOT_FOLDER,
    change_period_of,
    change_table_of,
    listed_period_of,
    route_change_files,
    snapshot_table_of,
)

log = logging.getLogger("tidemark")

# Landed change tables and the snapshot table their rows apply to.
CHANGE_TABLES = {"interactions": "interaction_changes", "contact_centers": "center_changes"}
LISTING_TABLE = "landing_files"


@dataclass(frozen=True)
class ListedFile:
    """One listed file: its header, the snapshot table or change table it names, its period."""

    path: str
    header: tuple[str, ...] | None
    snapshot_of: str | None = None
    table: str | None = None
    period: str | None = None
    any_period: str | None = None


def list_files(listing: DataFrame, snapshot_folder: str = SNAPSHOT_FOLDER,
               change_folder: str = CHANGE_FOLDER) -> list[ListedFile]:
    """The listing's files with their routing, in one small collect (one row per file)."""
    path = F.col("path")
    rows = listing.select(
        "path",
        "header",
        snapshot_table_of(path, snapshot_folder).alias("snapshot_of"),
        change_table_of(path, change_folder).alias("table"),
        change_period_of(path, change_folder).alias("period"),
        listed_period_of(path, change_folder).alias("any_period"),
    ).collect()
    return [
        ListedFile(r.path, tuple(r.header) if r.header is not None else None, r.snapshot_of, r.table, r.period,
                   r.any_period)
        for r in rows
    ]


class LazyTables(Mapping):
    """Table name -> DataFrame, each read on first use."""

    def __init__(self, names: list[str], load: Callable[[str], DataFrame]):
        self._names = list(names)
        self._load = load
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = self._load(name)
        return self._cache[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


@dataclass
class Landing:
    """Everything one job run reads: snapshots, raw change rows and the listing."""

    spark: SparkSession
    listing: DataFrame
    snapshots: Mapping[str, DataFrame]
    change_rows: Mapping[str, DataFrame]
    snapshot_folder: str = SNAPSHOT_FOLDER
    change_folder: str = CHANGE_FOLDER
    listed: list[ListedFile] | None = None
    _feeds: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @property
    def tables(self) -> list[str]:
        return list(self.snapshots)

    def key(self, table: str) -> str:
        """A table's key is its snapshot's first column."""
        return self.snapshots[table].columns[0]

    @property
    def files(self) -> list[ListedFile]:
        """The listed files with their routing, collected once."""
        if self.listed is None:
            self.listed = list_files(self.listing, self.snapshot_folder, self.change_folder)
        return self.listed

    @cached_property
    def routes(self) -> DataFrame:
        return route_change_files(self.listing, self.tables, self.change_folder)

    @cached_property
    def periods(self) -> list[str]:
        """Periods with change files of any table, ascending (a short list of months)."""
        return sorted({f.any_period for f in self.files if f.any_period is not None})

    def change_files(self, table: str) -> list[ListedFile]:
        return sorted((f for f in self.files if f.table == table), key=lambda f: (f.period, f.path))

    def paths_of(self, table: str, periods=None, up_to: str | None = None, after: str | None = None) -> list[str]:
        """Change-file paths of ``table`` for the listed periods, periods ``<= up_to`` or ``> after``."""
        return [
            f.path for f in self.change_files(table)
            if (periods is None or f.period in periods)
            and (up_to is None or f.period <= up_to)
            and (after is None or f.period > after)
        ]

    def periods_of(self, table: str) -> DataFrame:
        """Periods with a change file for ``table``, header-only files included."""
        periods = sorted({f.period for f in self.change_files(table)})
        return self.spark.createDataFrame([(p,) for p in periods], "period string")

    def has_changes(self, table: str) -> bool:
        return table in self.change_rows

    def feed(self, table: str) -> DataFrame:
        """The table's change rows, routed, aligned by header, with period and action."""
        if table not in self._feeds:
            files = self.change_files(table)
            for f in files:
                if f.header is not None and "action" not in f.header:
                    raise ValueError(f"change file {f.path} has no 'action' column")
            headers = {f.path: list(f.header) if f.header is not None else None for f in files}
            self._feeds[table] = change_feed(
                self.change_rows[table], table, headers, self.change_folder, [f.path for f in files]
            )
        return self._feeds[table]


def read_landed_tables(
    spark: SparkSession,
    root: str,
    change_tables: dict[str, str] | None = None,
    snapshot_folder: str = SNAPSHOT_FOLDER,
    change_folder: str = CHANGE_FOLDER,
) -> Landing:
    """Read a folder of landed Parquet tables (``<root>/<name>.parquet``).

    Snapshot tables are those the listing shows directly in the snapshot
    folder; each is read from the table named after its file stem.
    """
    change_tables = CHANGE_TABLES if change_tables is None else change_tables
    root = root.rstrip("/")
    listing = spark.read.parquet(f"{root}/{LISTING_TABLE}.parquet")
    files = list_files(listing, snapshot_folder, change_folder)
    names = [f.snapshot_of for f in files if f.snapshot_of is not None]
    snapshots = LazyTables(names, lambda n: spark.read.parquet(f"{root}/{n}.parquet"))
    changed = [t for t in change_tables if t in names]
    changes = LazyTables(changed, lambda t: spark.read.parquet(f"{root}/{change_tables[t]}.parquet"))
    return Landing(spark, listing, snapshots, changes, snapshot_folder, change_folder, files)
