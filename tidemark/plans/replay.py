"""Runnable replay jobs over a folder of landed tables.

Each function takes a session and the folder holding the landed Parquet
tables and returns a lazy DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes as ch
from tidemark.operators import quality as q
from tidemark.plans.tables import CurrentTables
from tidemark.sources.landed import Landing, read_landed_tables

log = logging.getLogger("tidemark")

INTERACTIONS = "interactions"
CENTERS = "contact_centers"
VALIDATION = "table_name string, period string, row_count bigint, null_keys bigint, duplicate_keys bigint"


def _landing(spark: SparkSession, tables_dir: str) -> Landing:
    return read_landed_tables(spark, tables_dir)


def replay_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current raw interactions: every change file applied to the snapshot in period order."""
    return CurrentTables(_landing(spark, tables_dir)).raw(INTERACTIONS)


def apply_deletes_one_period(spark: SparkSession, tables_dir: str, period: str = "202502") -> DataFrame:
    """The snapshot without the keys one period's file deletes (its upserts are not applied)."""
    landing = _landing(spark, tables_dir)
    return ch.apply_deletes(landing.snapshots[INTERACTIONS], landing.feed(INTERACTIONS), landing.key(INTERACTIONS), period)


def apply_upserts_one_period(spark: SparkSession, tables_dir: str, period: str = "202502") -> DataFrame:
    """The snapshot with one period's add and update rows replacing or inserting whole rows."""
    landing = _landing(spark, tables_dir)
    return ch.apply_upserts(landing.snapshots[INTERACTIONS], landing.feed(INTERACTIONS), landing.key(INTERACTIONS), period)


def apply_period(spark: SparkSession, tables_dir: str, period: str = "202502") -> DataFrame:
    """The snapshot with one period's file applied: deletes, then upserts."""
    landing = _landing(spark, tables_dir)
    return ch.apply_period(landing.snapshots[INTERACTIONS], landing.feed(INTERACTIONS), landing.key(INTERACTIONS), period)


def replay_selected_periods(spark: SparkSession, tables_dir: str,
                            periods: str = " 202503, 202505 ,202503,202507") -> DataFrame:
    """Raw interactions with only the listed periods applied (not cumulative)."""
    return CurrentTables(_landing(spark, tables_dir), periods=periods).raw(INTERACTIONS)


def state_as_of_period(spark: SparkSession, tables_dir: str, period: str = "202504") -> DataFrame:
    """Raw interactions as they stood after ``period``'s change file was applied."""
    return CurrentTables(_landing(spark, tables_dir), up_to=period).raw(INTERACTIONS)


def replay_contact_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contact centres: the centre change files applied by the same rule."""
    return CurrentTables(_landing(spark, tables_dir)).raw(CENTERS)


def replay_table_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot table replayed independently (or passed through), with its size."""
    landing = _landing(spark, tables_dir)
    current = CurrentTables(landing)
    parts = [
        q.table_size(current.raw(t), landing.key(t)).select(F.lit(t).alias("table_name"), "*")
        for t in landing.tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_report(landing: Landing, periods=None) -> DataFrame:
    """Per table with change files and per applied period: row count, null keys, repeated keys.

    ``periods`` is an already parsed list (or None for every period); missing
    periods are reported where the list is parsed, not here.
    """
    parts = []
    for t in landing.tables:
        if not landing.has_changes(t):
            continue
        listed = landing.periods_of(t)
        feed = landing.feed(t)
        if periods is not None:
            listed = listed.where(F.col("period").isin(*periods))
            feed = ch.select_periods(feed, periods)
        report = q.replay_validation(landing.snapshots[t], feed, landing.key(t), listed)
        parts.append(report.select(F.lit(t).alias("table_name"), "*"))
    out = landing.spark.createDataFrame([], VALIDATION)
    for p in parts:
        out = out.unionByName(p)
    return out


def validate_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, null keys and repeated keys after each applied change file; logs a warning where keys are bad."""
    report = validation_report(_landing(spark, tables_dir))
    rows = report.collect()  # one for each change file
    q.warn_findings(rows)
    return spark.createDataFrame(rows, report.schema)


def key_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each period did to each interaction key it touched."""
    landing = _landing(spark, tables_dir)
    return q.key_change_log(landing.snapshots[INTERACTIONS], landing.feed(INTERACTIONS), landing.key(INTERACTIONS))
