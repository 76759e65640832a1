"""Cleaning after replay: local wall-clock times, numeric ratings, key order."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import coerce_number
from tidemark.functions.time import EASTERN, local_wall_clock, parse_instant, wall_clock_at

# The interaction time columns, written as UTC text by the source system.
TIME_COLUMNS = ("timestamp", "interaction_start", "agent_resolution_timestamp", "interaction_end")
# The typed survey answer, turned into a number wherever it appears.
RATING_COLUMN = "satisfaction_rating"
# Tables whose time columns are converted to local time, and which columns.
LOCALIZED_TABLES = {"interactions": TIME_COLUMNS}


def localize_times(df: DataFrame, columns: Iterable[str] = TIME_COLUMNS, zone: str = EASTERN) -> DataFrame:
    """Convert the listed time columns that exist to wall-clock ``timestamp_ntz`` in ``zone``.

    Text and instants (``timestamp``) are converted.  Columns already holding
    ``timestamp_ntz`` are taken as converted, so the conversion happens exactly once.
    """
    convert = {"string": local_wall_clock, "timestamp": wall_clock_at}
    present = {c: df.schema[c].dataType.typeName() for c in columns if c in df.columns}
    converted = {c: convert[kind](F.col(c), zone) for c, kind in present.items() if kind in convert}
    return df.withColumns(converted) if converted else df


def instants(df: DataFrame, columns: Iterable[str] = TIME_COLUMNS) -> DataFrame:
    """Parse the listed time-text columns that exist into instants (``timestamp``)."""
    present = [c for c in columns if c in df.columns and df.schema[c].dataType.typeName() == "string"]
    return df.withColumns({c: parse_instant(F.col(c)) for c in present}) if present else df


def coerce_ratings(df: DataFrame, column: str = RATING_COLUMN) -> DataFrame:
    """Turn the rating column, when present, into a double; junk becomes null and doubles stay as they are."""
    if column not in df.columns or df.schema[column].dataType.typeName() == "double":
        return df
    return df.withColumn(column, coerce_number(F.col(column)))


def clean_table(df: DataFrame, name: str, zone: str = EASTERN,
                localized: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """The cleaned form of a replayed table: local times (where configured) and numeric ratings."""
    localized = LOCALIZED_TABLES if localized is None else localized
    if name in localized:
        df = localize_times(df, localized[name], zone)
    return coerce_ratings(df)


def sort_by_key(df: DataFrame, key: str | None = None) -> DataFrame:
    """Order by the key ascending, missing keys last.

    Rows sharing a key are further ordered by a hash of the whole row.  The
    tie order carries no meaning, but it lets the range partitioner split a
    hot key over several partitions instead of sending it to one task.
    """
    key = key or df.columns[0]
    return df.orderBy(F.asc_nulls_last(key), F.xxhash64(*[F.col(c) for c in df.columns]))
