"""Runnable audit jobs: listings, change-file checks, key checks, time and rating checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import coerce_number
from tidemark.functions.time import local_wall_clock, month_start, parse_instant, utc_wall_clock
from tidemark.operators import quality as q
from tidemark.operators.changes import ACTION, PERIOD, SOURCE_FILE
from tidemark.operators.cleaning import TIME_COLUMNS
from tidemark.plans.tables import CurrentTables
from tidemark.sources import listing as ls
from tidemark.session import work_dir
from tidemark.sources.landed import Landing, read_landed_tables

log = logging.getLogger("tidemark")

INTERACTIONS = "interactions"
KEY = "interaction_id"


def _landing(spark: SparkSession, tables_dir: str) -> Landing:
    return read_landed_tables(spark, tables_dir)


# Landing folder -------------------------------------------------------------

def load_snapshot_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot file with its table name, header and the table's row count."""
    landing = _landing(spark, tables_dir)
    counts = None
    for name, df in landing.snapshots.items():
        part = df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    files = ls.snapshot_files(landing.listing, landing.snapshot_folder)
    out = files.join(counts, "table_name", "left").select("table_name", "path", "columns", "row_count")
    for r in out.select("table_name", "row_count").collect():
        log.info("Loaded %s (%s rows)", r.table_name, r.row_count)
    return out


def discover_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = _landing(spark, tables_dir)
    return ls.discover_periods(landing.listing, landing.change_folder)


def route_change_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landing(spark, tables_dir).routes.select("path", "table_name", "period", "known")


def change_file_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = _landing(spark, tables_dir)
    return ls.change_file_columns(landing.listing, landing.tables, ACTION, landing.snapshot_folder, landing.change_folder)


def file_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ls.file_arrival_order(_landing(spark, tables_dir).routes)


def scan_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All interactions change rows aligned by column name, with period and normalised action."""
    landing = _landing(spark, tables_dir)
    feed = landing.feed(INTERACTIONS)
    snapshot_cols = landing.snapshots[INTERACTIONS].columns
    extra = [c for c in feed.columns if c not in snapshot_cols and c not in (SOURCE_FILE, PERIOD, ACTION)]
    return feed.select(*snapshot_cols, *extra, PERIOD, ACTION)


# Change rows ------------------------------------------------------------------

def normalize_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.normalized_actions(_landing(spark, tables_dir).change_rows[INTERACTIONS], KEY)


def quarantine_ignored_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ignored change rows, written to a folder of their own and read back from it."""
    path = work_dir(spark, "quarantine")
    q.quarantined_changes(_landing(spark, tables_dir).change_rows[INTERACTIONS], KEY).write.parquet(path)
    return spark.read.parquet(path)


def change_activity_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.change_activity(_landing(spark, tables_dir).feed(INTERACTIONS), KEY)


def same_period_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _landing(spark, tables_dir).feed(INTERACTIONS)
    return q.same_period_conflicts(feed, KEY).select(PERIOD, KEY, "upserts", "deletes", "resolution")


def changes_to_closed_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.changes_to_closed_months(_landing(spark, tables_dir).feed(INTERACTIONS), KEY)


def change_latency_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from contact start to the landing of its change file, per period and kind of action."""
    landing = _landing(spark, tables_dir)
    return q.change_latency(landing.feed(INTERACTIONS), landing.routes)


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rows repeated within the snapshot or within one change file."""
    landing = _landing(spark, tables_dir)
    snap = landing.snapshots[INTERACTIONS]
    changes = landing.change_rows[INTERACTIONS]
    in_snapshot = q.exact_duplicate_rows(snap, F.lit("snapshot"), KEY, snap.columns)
    compare = [c for c in changes.columns if c != SOURCE_FILE]
    in_files = q.exact_duplicate_rows(changes, F.col(SOURCE_FILE), KEY, compare)
    return in_snapshot.unionByName(in_files)


# Keys -------------------------------------------------------------------------

def validate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, null keys and repeated keys of every snapshot, before any change."""
    landing = _landing(spark, tables_dir)
    keys = {t: landing.key(t) for t in landing.tables}
    out = q.table_profiles(landing.snapshots, keys)
    rows = out.collect()  # one for each table
    for r in rows:
        if r.null_keys or r.duplicate_keys:
            log.warning("[%s] snapshot: %d null keys, %d repeated keys", r.table_name, r.null_keys, r.duplicate_keys)
    return spark.createDataFrame(rows, out.schema)


def check_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    landing = _landing(spark, tables_dir)
    current = CurrentTables(landing)
    parts = [
        q.null_key_rows(current.raw(t), landing.key(t)).select(F.lit(t).alias("table_name"), "null_key_rows")
        for t in landing.tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("any_null", F.col("null_key_rows") > 0)


def check_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.duplicate_keys(CurrentTables(_landing(spark, tables_dir)).interactions_raw, KEY)


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = CurrentTables(_landing(spark, tables_dir))
    return q.orphan_facts(current.interactions_raw, current.raw("contact_centers"), current.raw("service_categories"))


def centers_without_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = CurrentTables(_landing(spark, tables_dir))
    return q.centers_without_interactions(current.raw("contact_centers"), current.interactions_raw)


def dimension_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.dimension_name_collisions(CurrentTables(_landing(spark, tables_dir)).raw("contact_centers"))


def nonstandard_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.nonstandard_channels(CurrentTables(_landing(spark, tables_dir)).interactions_raw)


def time_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.time_order_violations(CurrentTables(_landing(spark, tables_dir)).interactions_instants)


def duration_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.duration_mismatch(CurrentTables(_landing(spark, tables_dir)).interactions_instants)


# Times and ratings of the snapshot ----------------------------------------------

def localize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = _landing(spark, tables_dir).snapshots[INTERACTIONS]
    return snap.select(KEY, *[local_wall_clock(F.col(c)).alias(c) for c in TIME_COLUMNS])


def parse_utc_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = _landing(spark, tables_dir).snapshots[INTERACTIONS]
    return snap.select(KEY, *[parse_instant(F.col(c)).alias(c) for c in TIME_COLUMNS])


def coerce_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = _landing(spark, tables_dir).snapshots[INTERACTIONS]
    return snap.select(
        KEY,
        F.col("satisfaction_rating").alias("rating_text"),
        coerce_number(F.col("satisfaction_rating")).alias("satisfaction_rating"),
    )


def month_shift_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows whose start falls in another month in Eastern time than in UTC."""
    snap = _landing(spark, tables_dir).snapshots[INTERACTIONS].where(F.col("interaction_start").isNotNull())
    rows = snap.select(
        KEY,
        month_start(utc_wall_clock(F.col("interaction_start"))).alias("utc_month"),
        month_start(local_wall_clock(F.col("interaction_start"))).alias("eastern_month"),
    )
    return rows.where(F.col("utc_month") != F.col("eastern_month"))
