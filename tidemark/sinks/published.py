"""Tables that are published together, so that readers see one run's tables or another's, never a mixture.

Below ``root`` every table has a folder per run, ``<table>/run=<n>``.  A run
writes all of its tables first.  Then it adds its number to ``_published``, one
row in one file: from that moment on it is the run that readers get.  A run
that stops before leaves nothing visible.

With a database, the folders are catalog tables ``<table>_runs`` and readers
query the views ``<table>``, which pick the run with the greatest published
number.  Views over these views follow every new run by themselves.  All tables
that one query reads come from one run.
"""

from __future__ import annotations

import logging
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sinks.catalog import ensure_database, one_run_at
from tidemark.sinks.files import write_table

log = logging.getLogger("tidemark")

RUN = "run"
_PUBLISHED = "_published"
_RUN_LIST = "published_runs"


class PublishedTables:
    """Publishes sets of tables below ``root``, optionally also as views in the database ``db``."""

    def __init__(self, spark: SparkSession, root: str, db: str | None = None):
        self.spark, self.root, self.db = spark, root.rstrip("/"), db

    def current_run(self) -> int | None:
        """The run that readers get, or None before the first."""
        try:
            runs = self.spark.read.schema(f"{RUN} bigint").parquet(f"{self.root}/{_PUBLISHED}")
        except AnalysisException:
            return None  # nothing is published yet
        return runs.agg(F.max(RUN)).first()[0]

    def read(self, table: str, run: int | None = None) -> DataFrame:
        """A published table; pass one ``run`` to read several tables of the same run."""
        run = self.current_run() if run is None else run
        if run is None:
            raise LookupError(f"nothing is published below {self.root}")
        return self.spark.read.parquet(f"{self.root}/{table}/{RUN}={run}")

    def publish(self, tables: dict[str, DataFrame]) -> int:
        """Writes every table, then makes them visible at once.  A second run at the same time is refused."""
        with one_run_at(self.spark, self.root):
            run = max(time.time_ns() // 1_000_000, (self.current_run() or 0) + 1)
            for name, rows in tables.items():
                write_table(rows, f"{self.root}/{name}/{RUN}={run}", "parquet")
            if self.db:
                self._prepare_views(tables)
            self.spark.range(1).select(F.lit(run).alias(RUN)).coalesce(1).write.mode("append").parquet(f"{self.root}/{_PUBLISHED}")
            if self.db:
                self._register(_RUN_LIST, f"{self.root}/{_PUBLISHED}", f"{RUN} BIGINT")
                for name, rows in tables.items():
                    columns = ", ".join(f"`{c}`" for c in rows.columns)
                    self.spark.sql(f"CREATE OR REPLACE VIEW {self.db}.{name} AS SELECT {columns} FROM {self.db}.{name}_runs"
                                   f" WHERE {RUN} = (SELECT max({RUN}) FROM {self.db}.{_RUN_LIST})")
        log.info("Published run %d: %s", run, ", ".join(tables))
        return run

    def _register(self, table: str, location: str, columns: str, partitioned: str = "") -> None:
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.db}.{table} ({columns}) USING parquet {partitioned} LOCATION '{location}'")
        self.spark.catalog.refreshTable(f"{self.db}.{table}")

    def _prepare_views(self, tables: dict[str, DataFrame]) -> None:
        """Makes the new run's folders known to the catalog.  Views still show the run before."""
        ensure_database(self.spark, self.db)
        for name, rows in tables.items():
            types = {f.name: f.dataType.simpleString() for f in rows.schema}
            table = f"{self.db}.{name}_runs"
            columns = ", ".join(f"`{c}` {t}" for c, t in types.items())
            self._register(f"{name}_runs", f"{self.root}/{name}", f"{columns}, {RUN} BIGINT", f"PARTITIONED BY ({RUN})")
            new = [f"`{c}` {t}" for c, t in types.items() if c not in self.spark.table(table).columns]
            if new:
                self.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")
            self.spark.sql(f"MSCK REPAIR TABLE {table}")
