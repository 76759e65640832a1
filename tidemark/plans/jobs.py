"""The whole job: replay, validate, clean, sort, write files, publish to a catalog.

:func:`run_job` is what a scheduled run calls.  It always rebuilds from the
snapshots, never from earlier output, and overwrites every output, so a rerun
after a stopped attempt leaves the outputs exactly as one uninterrupted run.

The functions taking ``(spark, tables_dir)`` run the job over a folder of
landed tables, writing below a fresh folder under the session's shared
checkpoint root, and return what they wrote, read back.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import quality as q
from tidemark.operators.changes import replay, select_periods
from tidemark.operators.cleaning import sort_by_key
from tidemark.operators import reports as rp
from tidemark.plans.maintained import MaintainedState
from tidemark.plans.replay import validation_report
from tidemark.plans.tables import CurrentTables
from tidemark.session import database_dir, work_dir
from tidemark.sinks.catalog import create_report_view, ensure_database, only_run, save_table
from tidemark.sinks.published import PublishedTables
from tidemark.sinks.files import check_format, read_table, table_path, write_table
from tidemark.sources.landed import Landing, read_landed_tables

log = logging.getLogger("tidemark")

DEFAULT_DATABASE = "support"
REPORT_DATABASE = "support_reports"


@dataclass
class JobRun:
    """What one run produced: cleaned tables, validation rows and output locations."""

    tables: dict[str, DataFrame]
    validation: list
    periods: list[str] | None
    files: dict[str, str] = field(default_factory=dict)
    catalog_tables: dict[str, str] = field(default_factory=dict)


def run_job(
    landing: Landing,
    out_dir: str | None = None,
    fmt: str = "csv",
    periods=None,
    catalog_db: str | None = None,
    mode: str = "overwrite",
    catalog_location: str | None = None,
) -> JobRun:
    """Rebuild every table from its snapshot and change files, then write and publish.

    ``periods`` (a comma-separated text or list) applies only those periods;
    by default every discovered period is applied.  Validation figures are
    logged per applied change file and never stop the run.
    """
    check_format(fmt)
    current = CurrentTables(landing, periods=periods)
    validation = validation_report(landing, current.periods).collect()
    q.warn_findings(validation)
    tables = {t: sort_by_key(current.clean(t), landing.key(t)) for t in landing.tables}
    run = JobRun(tables, validation, current.periods)
    if catalog_db:
        ensure_database(landing.spark, catalog_db, catalog_location)
        for name, df in tables.items():
            run.catalog_tables[name] = save_table(df, catalog_db, name, mode)
        # Files are written from the stored tables instead of replaying again, unless those hold earlier runs' rows too.
        if mode == "overwrite":
            tables = {t: sort_by_key(landing.spark.table(n), landing.key(t)) for t, n in run.catalog_tables.items()}
    if out_dir:
        for name, df in tables.items():
            path = table_path(out_dir, name, fmt)
            write_table(df, path, fmt)
            run.files[name] = path
            log.info("Saved %s -> %s", name, path)
        for name in landing.tables:
            if landing.has_changes(name):
                applied = landing.change_rows[name]
                if current.periods is not None:
                    applied = applied.where(F.col("source_file").isin(landing.paths_of(name, current.periods)))
                ignored = q.quarantined_changes(applied, landing.key(name))
                write_table(ignored, f"{out_dir.rstrip('/')}/_quarantine/{name}.parquet", "parquet")
    return run


def _read_back(spark: SparkSession, run: JobRun, table: str, fmt: str) -> DataFrame:
    return read_table(spark, run.files[table], fmt, run.tables[table].schema)


def _export(spark: SparkSession, tables_dir: str, fmt: str, periods=None) -> DataFrame:
    out = work_dir(spark, f"export-{fmt}")
    run = run_job(read_landed_tables(spark, tables_dir), out, fmt, periods=periods)
    return _read_back(spark, run, "interactions", fmt)


def etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned current interactions after a full run over every discovered period."""
    return _export(spark, tables_dir, "parquet")


def etl_run_selected_periods(spark: SparkSession, tables_dir: str,
                             periods: str = " 202503, 202505 ,202503,202507") -> DataFrame:
    """The whole job for a given list of periods only."""
    return _export(spark, tables_dir, "parquet", periods=periods)


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "csv")


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "json")


def export_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _export(spark, tables_dir, "parquet")


def _catalog_run(spark: SparkSession, tables_dir: str, db: str, mode: str = "overwrite") -> JobRun:
    """One run into the warehouse.  A second run on the same database is refused until the first one ends."""
    ensure_database(spark, db, database_dir(spark, db))
    with only_run(spark, db):
        return run_job(read_landed_tables(spark, tables_dir), catalog_db=db, mode=mode)


def publish_to_catalog(spark: SparkSession, tables_dir: str, db: str = DEFAULT_DATABASE,
                       mode: str = "overwrite") -> DataFrame:
    """Save every cleaned table as ``<db>.<table>``; returns ``<db>.interactions``."""
    run = _catalog_run(spark, tables_dir, db, mode)
    return spark.table(run.catalog_tables["interactions"])


def catalog_refresh_job(spark: SparkSession, tables_dir: str, db: str = DEFAULT_DATABASE) -> DataFrame:
    """Rebuild and overwrite every catalog table, one run at a time; one row per stored table with its size."""
    run = _catalog_run(spark, tables_dir, db)
    parts = []
    for name, table in run.catalog_tables.items():
        stored = spark.table(table)
        parts.append(
            stored.agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(stored.columns)).alias("column_count")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class ReportAnswers:
    view: str
    quarter_volume: list
    month_ranking: list
    duration_ranking: list
    wrapup_path: str


def answer_report_questions(spark: SparkSession, db: str, out_dir: str) -> ReportAnswers:
    """Publish the summary view over ``db`` and answer the report questions from it."""
    view = create_report_view(spark, db)
    summary = spark.table(view)
    answers = ReportAnswers(
        view,
        rp.quarter_volume_by_center(summary).collect(),
        rp.rank_months(summary).collect(),
        rp.rank_call_duration(summary).collect(),
        f"{out_dir.rstrip('/')}/call_wrapup_detail.parquet",
    )
    write_table(rp.call_wrapup_detail(spark.table(f"{db}.interactions")), answers.wrapup_path, "parquet")
    for r in answers.quarter_volume:
        log.info("%s %s: %s interactions", r.quarter, r.contact_center_name, r.total_interactions)
    if answers.month_ranking:
        top = answers.month_ranking[0]
        log.info("Busiest month %s with %s interactions", top.month, top.total_interactions)
    if answers.duration_ranking:
        top = answers.duration_ranking[0]
        log.info("Longest average call: %s at %s minutes", top.contact_center_name, top.avg_call_duration)
    return answers


def support_report_job(spark: SparkSession, tables_dir: str, db: str = DEFAULT_DATABASE) -> DataFrame:
    """Store the tables, publish the report view, answer the questions; returns the view rows."""
    _catalog_run(spark, tables_dir, db)
    answers = answer_report_questions(spark, db, work_dir(spark, "report"))
    return spark.table(answers.view)


def published_support_summary(spark: SparkSession, tables_dir: str, db: str = REPORT_DATABASE) -> DataFrame:
    """Publish the current tables together, with the summary view over them; returns the view's rows.

    The view reads whatever run is published last, so it follows every later run by itself.
    """
    ensure_database(spark, db, database_dir(spark, db))
    tables = CurrentTables(read_landed_tables(spark, tables_dir)).all_clean()
    PublishedTables(spark, spark.catalog.getDatabase(db).locationUri, db).publish(tables)
    return spark.table(create_report_view(spark, db))


# Incremental apply --------------------------------------------------------------

class PathStateStore:
    """Raw states as Parquet folders ``state/upto=<period>`` plus an append-only record of applied periods.

    A period is recorded only after its state is written, so a stop in
    between leaves the previous record in force and a rerun redoes the write.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def last_applied(self) -> str | None:
        try:
            applied = self.spark.read.parquet(f"{self.root}/_applied")
        except AnalysisException:
            return None  # a new store
        return applied.agg(F.max("period").alias("p")).first().p

    def read(self, period: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/state/upto={period}")

    def write(self, df: DataFrame, period: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.root}/state/upto={period}")
        self.spark.createDataFrame([(period,)], "period string").write.mode("append").parquet(f"{self.root}/_applied")
        return self.read(period)


class CatalogStateStore(PathStateStore):
    """Raw states as catalog tables ``<db>.<table>_upto_<period>``, optionally bucketed by key.

    With ``buckets``, the next replay joins the stored state on its key without
    shuffling it; only the new change rows move.  Bucketing pins each key to
    one bucket, so leave it off when one key can hold a large share of the
    rows: the shuffle join then lets adaptive execution split that key.
    """

    def __init__(self, spark: SparkSession, db: str, table: str, key: str, buckets: int | None = None,
                 location: str | None = None):
        super().__init__(spark, "")
        self.db, self.table, self.key, self.buckets = db, table, key, buckets
        ensure_database(spark, db, location)

    def _name(self, period: str) -> str:
        return f"{self.db}.{self.table}_upto_{period}"

    def last_applied(self) -> str | None:
        if not self.spark.catalog.tableExists(f"{self.db}.{self.table}_applied"):
            return None
        return self.spark.table(f"{self.db}.{self.table}_applied").agg(F.max("period").alias("p")).collect()[0].p

    def read(self, period: str) -> DataFrame:
        return self.spark.table(self._name(period))

    def write(self, df: DataFrame, period: str) -> DataFrame:
        writer = df.write.mode("overwrite")
        if self.buckets:
            writer = writer.bucketBy(self.buckets, self.key)
        writer.saveAsTable(self._name(period))
        self.spark.createDataFrame([(period,)], "period string").write.mode("append").saveAsTable(
            f"{self.db}.{self.table}_applied")
        return self.read(period)


def store_state(df: DataFrame, store_dir: str, period: str) -> DataFrame:
    """Write a raw state as applied up to ``period`` into a folder store."""
    return PathStateStore(df.sparkSession, store_dir).write(df, period)


def apply_new_periods(landing: Landing, store, table: str = "interactions") -> DataFrame:
    """Apply only change files newer than the store's last applied period.

    ``store`` is a folder (a :class:`PathStateStore` root) or a state store.
    Replacement is total, so replaying the newer periods on the stored state
    equals replaying every period on the snapshot.  With nothing newer the
    stored state is returned unchanged.  A new store starts from the snapshot.
    """
    spark = landing.spark
    if isinstance(store, str):
        store = PathStateStore(spark, store)
    last = store.last_applied()
    stored = landing.snapshots[table] if last is None else store.read(last)
    newer = sorted(r.period for r in landing.periods_of(table).collect() if last is None or r.period > last)
    if not newer:
        log.info("[%s] nothing newer than %s", table, last)
        return stored
    bucketed = last is not None and bool(getattr(store, "buckets", None))
    state = replay(stored, select_periods(landing.feed(table), after=last), landing.key(table), co_partitioned=bucketed)
    return store.write(state, newer[-1])


def apply_change_files(landing: Landing, store: MaintainedState, table: str = "interactions", periods=None) -> DataFrame:
    """Apply the change files that a maintained state lacks, whatever their order, and return the current rows.

    A file for an already passed period repairs the state: keys that a later period touched keep their later outcome.
    Only the stored state and the new files are read.  The snapshot is read once, to start a new state.
    """
    store.start(landing.snapshots[table])
    done = store.applied()
    missing = sorted({f.period for f in landing.change_files(table)
                      if f.period not in done and (periods is None or f.period in periods)})
    if missing:
        files = landing.paths_of(table, missing)
        store.apply(landing.feed(table).where(F.col("source_file").isin(files)), dict.fromkeys(missing, 0))
    return store.read()


def apply_late_period(spark: SparkSession, tables_dir: str, late: str = "202503") -> DataFrame:
    """Build the state without one period's file, then apply that file when it arrives after all others."""
    landing = read_landed_tables(spark, tables_dir)
    store = MaintainedState(spark, work_dir(spark, "late-period"), landing.key("interactions"), buckets=16)
    apply_change_files(landing, store, periods=[p for p in landing.periods if p != late])
    return apply_change_files(landing, store)


def incremental_apply_new_periods(spark: SparkSession, tables_dir: str, seed_periods: str = "202502,202503") -> DataFrame:
    """Seed a store with the state over ``seed_periods``, then apply every newer period."""
    landing = read_landed_tables(spark, tables_dir)
    store = work_dir(spark, "state-store")
    seeded = CurrentTables(landing, periods=seed_periods)
    store_state(seeded.raw("interactions"), store, max(seeded.periods))
    return apply_new_periods(landing, store)
