"""Catalog sinks: databases, tables and the persistent report view."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.reports import (
    CATEGORY_KEY, CENTER_KEY, SUMMARY_FIGURES, SUMMARY_LABELS, SUMMARY_MONTH, UNKNOWN_DEPARTMENT,
)

log = logging.getLogger("tidemark")


def ensure_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create the database when missing, optionally at a given location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")


@contextmanager
def one_run_at(spark: SparkSession, folder: str) -> Iterator[None]:
    """Refuses a second run on a folder while one is active.

    The run holds a file there, which only one of several runs can create.  A
    run that was killed leaves it behind; the error names it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_running")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        fs.create(path, False).close()
    except Py4JJavaError as e:
        if not fs.exists(path):
            raise
        raise RuntimeError(f"another run on {folder} is active; if none is, remove {path.toString()}") from e
    try:
        yield
    finally:
        fs.delete(path, False)


def only_run(spark: SparkSession, db: str) -> AbstractContextManager[None]:
    """Refuses a second run on a database while one is active."""
    return one_run_at(spark, spark.catalog.getDatabase(db).locationUri)


def save_table(df: DataFrame, db: str, name: str, mode: str = "overwrite") -> str:
    table = f"{db}.{name}"
    df.write.mode(mode).saveAsTable(table)
    log.info("%s holds %d columns, mode %s", table, len(df.columns), mode)
    return table


def create_report_view(spark: SparkSession, db: str, view: str = "support_summary") -> str:
    """Create or replace the persistent monthly summary view over ``db``'s tables."""
    figures = ", ".join(f"{figure} AS {name}" for name, figure in SUMMARY_FIGURES.items())
    labels = ", ".join(SUMMARY_LABELS)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {db}.{view} AS
        WITH names AS (SELECT {CENTER_KEY}, contact_center_name FROM {db}.contact_centers),
             departments AS (SELECT {CATEGORY_KEY}, department AS known FROM {db}.service_categories),
             star AS (SELECT *, ifnull(known, '{UNKNOWN_DEPARTMENT}') AS department
                      FROM {db}.interactions LEFT JOIN names USING ({CENTER_KEY}) LEFT JOIN departments USING ({CATEGORY_KEY}))
        SELECT {SUMMARY_MONTH} AS month, {labels}, {figures} FROM star GROUP BY {SUMMARY_MONTH}, {labels}""")
    return f"{db}.{view}"
