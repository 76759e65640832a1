"""The landing-folder listing: which files are snapshots, which are change files.

A listing has one row per file: ``path`` relative to the landing root,
``size_bytes``, ``modified_at`` and ``header`` (the CSV column names in file
order, null for files that are not CSV).  Snapshots lie directly in the
snapshot folder and change files directly in the change folder; both must end
in exactly ``.csv``.  A change file is named ``<table>_delta_<YYYYMM>.csv``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SNAPSHOT_FOLDER = "initial"
CHANGE_FOLDER = "delta"


def _direct_csv(folder: str) -> str:
    return "^" + re.escape(folder) + r"/([^/]*)\.csv$"


def _change_file(folder: str) -> str:
    # Greedy ``[^/]*`` ends the table name at the last "_delta_".
    return "^" + re.escape(folder) + r"/([^/]*)_delta_([0-9]{6})\.csv$"


def snapshot_table_of(path: Column, folder: str = SNAPSHOT_FOLDER) -> Column:
    """Table name of a snapshot path, null for any other path."""
    pattern = _direct_csv(folder)
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 1))


def change_table_of(path: Column, folder: str = CHANGE_FOLDER) -> Column:
    """Target table of a change-file path, null when the path is not a change file."""
    pattern = _change_file(folder)
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 1))


def change_period_of(path: Column, folder: str = CHANGE_FOLDER) -> Column:
    """Period (six digits) of a change-file path, null when the path is not a change file."""
    pattern = _change_file(folder)
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 2))


def snapshot_files(listing: DataFrame, folder: str = SNAPSHOT_FOLDER) -> DataFrame:
    """Snapshot files: ``table_name``, ``path``, ``columns`` (the header in order)."""
    return (
        listing.select(snapshot_table_of(F.col("path"), folder).alias("table_name"), "path", F.col("header").alias("columns"))
        .where(F.col("table_name").isNotNull())
    )


def listed_period_of(path: Column, folder: str = CHANGE_FOLDER) -> Column:
    """Period of any file directly in the change folder whose stem ends in six digits, else null."""
    stem = F.regexp_extract(path, _direct_csv(folder), 1)
    period = F.regexp_extract(stem, r"([0-9]{6})$", 1)
    return F.when(path.rlike(_direct_csv(folder)) & (period != ""), period)


def discover_periods(listing: DataFrame, folder: str = CHANGE_FOLDER) -> DataFrame:
    """Distinct periods of the change folder, from files of any table, known or not.

    A file counts when it lies directly in the folder, ends in exactly
    ``.csv`` and its stem ends in six digits.
    """
    return (
        listing.select(listed_period_of(F.col("path"), folder).alias("period"))
        .where(F.col("period").isNotNull())
        .distinct()
    )


def route_change_files(listing: DataFrame, known_tables: list[str], folder: str = CHANGE_FOLDER) -> DataFrame:
    """Change files with their target table and period; ``known`` when a snapshot exists.

    Files of unknown tables are listed with ``known`` false and never applied.
    """
    path = F.col("path")
    return (
        listing.select(
            "path",
            change_table_of(path, folder).alias("table_name"),
            change_period_of(path, folder).alias("period"),
            "modified_at",
            "header",
        )
        .where(F.col("table_name").isNotNull())
        .withColumn("known", F.col("table_name").isin(*known_tables) if known_tables else F.lit(False))
    )


def file_arrival_order(routes: DataFrame) -> DataFrame:
    """Change files that landed after a later period's file of the same table.

    For each such file F, ``later_period`` is the smallest period among files
    G of the same table with a greater period and an earlier ``modified_at``.
    The routes of one table are few (one per period), so the self-join is small.
    """
    f = routes.where("known").select("table_name", "path", "period", "modified_at")
    g = f.select(
        F.col("table_name").alias("g_table"),
        F.col("period").alias("g_period"),
        F.col("modified_at").alias("g_modified"),
    )
    joined = f.join(
        g,
        (f["table_name"] == g["g_table"]) & (g["g_period"] > f["period"]) & (g["g_modified"] < f["modified_at"]),
        "inner",
    )
    return joined.groupBy("table_name", "path", "period", "modified_at").agg(F.min("g_period").alias("later_period"))


def change_file_columns(listing: DataFrame, known_tables: list[str], action_column: str = "action",
                        snapshot_folder: str = SNAPSHOT_FOLDER, change_folder: str = CHANGE_FOLDER) -> DataFrame:
    """Schema drift: per known table and column, whether the snapshot has it and how many change files do."""
    snaps = snapshot_files(listing, snapshot_folder).where(F.col("table_name").isin(*known_tables))
    routes = route_change_files(listing, known_tables, change_folder).where("known")
    files = routes.groupBy("table_name").agg(F.count("*").alias("files"))
    snap_cols = snaps.select("table_name", F.explode("columns").alias("column_name")).withColumn("in_snapshot", F.lit(True))
    change_cols = (
        routes.select("table_name", "path", F.explode("header").alias("column_name"))
        .groupBy("table_name", "column_name")
        .agg(F.countDistinct("path").alias("files_with_column"))
    )
    names = snap_cols.select("table_name", "column_name").unionByName(change_cols.select("table_name", "column_name")).distinct()
    return (
        names.where(F.col("column_name") != action_column)
        .join(snap_cols.dropDuplicates(["table_name", "column_name"]), ["table_name", "column_name"], "left")
        .join(change_cols, ["table_name", "column_name"], "left")
        .join(snaps.select("table_name"), ["table_name"], "inner")
        .join(files, ["table_name"], "left")
        .select(
            "table_name",
            "column_name",
            F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot"),
            F.coalesce("files_with_column", F.lit(0)).cast("bigint").alias("files_with_column"),
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        )
    )
