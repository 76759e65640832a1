"""Runnable jobs over the versions of the interactions, and over what a run is about to publish."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history as hi
from tidemark.operators import reports as rp
from tidemark.operators import revisions as rv
from tidemark.operators.changes import select_periods, valid_changes
from tidemark.operators.cleaning import clean_table
from tidemark.operators.key_filters import KeyFilter
from tidemark.operators.staffing import peak_open_calls
from tidemark.plans.tables import CurrentTables
from tidemark.session import database_dir, work_dir
from tidemark.sinks.catalog import ensure_database, only_run, save_table
from tidemark.sinks.files import read_table, write_table
from tidemark.sources.landed import Landing, read_landed_tables
from tidemark.sources.listing import CHANGE_FOLDER

log = logging.getLogger("tidemark")

INTERACTIONS, CENTERS = "interactions", "contact_centers"


def _versions(landing: Landing, table: str) -> DataFrame:
    return hi.version_history(landing.snapshots[table], landing.feed(table), landing.key(table))


def _history(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    landing = read_landed_tables(spark, tables_dir)
    periods = sorted(r.period for r in landing.periods_of(INTERACTIONS).collect())  # one for each change file
    return _versions(landing, INTERACTIONS), periods


def build_interaction_history(spark: SparkSession, tables_dir: str, db: str = "interaction_versions") -> DataFrame:
    """Every interaction row that was ever current and the periods between which it held, stored as ``<db>.history``."""
    history, _ = _history(spark, tables_dir)
    ensure_database(spark, db, database_dir(spark, db))
    with only_run(spark, db):
        return spark.table(save_table(history, db, "history"))


def state_size_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct keys and missing keys per centre after each period's change file."""
    history, periods = _history(spark, tables_dir)
    return hi.size_by_period(history, "interaction_id", "contact_center_id", periods)


def _named_after(landing: Landing, period: str) -> KeyFilter:
    """The interactions that a change file after ``period`` names: no others can differ from the state of that period."""
    later = select_periods(landing.feed(INTERACTIONS), after=period)
    return KeyFilter(valid_changes(later), landing.key(INTERACTIONS), later)


def compare_with_previous_run(spark: SparkSession, tables_dir: str, last_period: str = "202505") -> DataFrame:
    """Interactions that appeared, vanished or changed since the run that ended with ``last_period``."""
    landing = read_landed_tables(spark, tables_dir)
    key, named = landing.key(INTERACTIONS), _named_after(landing, last_period)
    previous, new = (named.candidates(t.interactions, key) for t in (CurrentTables(landing, up_to=last_period), CurrentTables(landing)))
    return hi.compare_states(previous, new, key)


def publish_unique_interactions(spark: SparkSession, tables_dir: str, db: str = "unique_interactions") -> DataFrame:
    """Current interactions with a true key as ``<db>.interactions``; all others, with the reason, as ``<db>.set_aside``."""
    landing = read_landed_tables(spark, tables_dir)
    path = work_dir(spark, "current-interactions")
    CurrentTables(landing).interactions.write.parquet(path)  # read several times below
    unique, set_aside = hi.split_by_unique_key(spark.read.parquet(path), landing.key(INTERACTIONS))
    ensure_database(spark, db, database_dir(spark, db))
    with only_run(spark, db):
        kept_apart = spark.table(save_table(set_aside, db, "set_aside"))
        for r in kept_apart.groupBy("reason").agg(F.count("*").alias("n")).collect():
            log.warning("%d interactions set aside: %s", r.n, r.reason)
        return spark.table(save_table(unique, db, INTERACTIONS))


def peak_concurrent_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most phone calls that agents of a centre handled at once on each Eastern day, next to its seats."""
    current = CurrentTables(read_landed_tables(spark, tables_dir))
    calls = current.interactions_instants.where(F.col("channel") == "phone")
    peaks = peak_open_calls(calls, "contact_center_id", "interaction_start", "agent_resolution_timestamp")
    seats = current.raw(CENTERS).groupBy("contact_center_id").agg(F.max("seats").alias("seats"))
    return peaks.join(seats, "contact_center_id", "left")


def derive_change_file(spark: SparkSession, tables_dir: str, last_period: str = "202504") -> DataFrame:
    """The change file that turns the interactions of the run that ended with ``last_period`` into the current ones.

    It is written as ``delta/interactions_delta_<newest period>.csv`` below a new
    work folder, for systems that keep their own copy by replaying changes, and
    read back from there.  Only keys that a later file names can differ, so the
    states are compared for those alone.
    """
    landing = read_landed_tables(spark, tables_dir)
    key, named = landing.key(INTERACTIONS), _named_after(landing, last_period)
    root = work_dir(spark, "derived-changes")
    sides = {"previous": CurrentTables(landing, up_to=last_period), "new": CurrentTables(landing)}
    for side, tables in sides.items():  # each is read twice below
        named.candidates(tables.interactions_raw, key).write.parquet(f"{root}/{side}")
    changes = hi.changes_between(*(spark.read.parquet(f"{root}/{side}") for side in sides), key)
    newest = max([last_period, *landing.periods])
    path = f"{root}/{CHANGE_FOLDER}/{INTERACTIONS}_delta_{newest}.csv"
    write_table(changes, path, "csv")
    log.info("Wrote the changes since %s to %s", last_period, path)
    return read_table(spark, path, "csv", changes.schema)


def point_in_time_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly support summary under each centre's name at the time of the contact."""
    landing = read_landed_tables(spark, tables_dir)
    current = CurrentTables(landing)
    facts = rv.attach_centers_of_the_time(current.interactions, _versions(landing, CENTERS))
    return rp.support_summary(rp.attach_departments(facts, current.service_categories))


def summary_revision_ledger(spark: SparkSession, tables_dir: str, db: str = "summary_revisions") -> DataFrame:
    """How each period's change files revised the support summary, stored as ``<db>.ledger``.

    ``<db>.opening_report`` holds the summary of the snapshots alone.  With the
    changes of all periods up to any one added, it gives the report of that period.
    """
    landing = read_landed_tables(spark, tables_dir)
    categories = CurrentTables(landing).service_categories
    snapshots = [clean_table(landing.snapshots[t], t) for t in (INTERACTIONS, CENTERS)]
    opening = rp.support_summary(rp.star_join(*snapshots, categories))
    facts = clean_table(_versions(landing, INTERACTIONS), INTERACTIONS)
    ledger = rv.summary_revisions(rv.star_join_over_time(facts, _versions(landing, CENTERS), categories))
    ensure_database(spark, db, database_dir(spark, db))
    with only_run(spark, db):
        save_table(opening, db, "opening_report")
        return spark.table(save_table(ledger, db, "ledger"))
