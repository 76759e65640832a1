"""Structured Streaming over arriving change files.

Change files land as Parquet files (each holding one change file's rows with
their ``source_file``) in a watched folder.  A file stream reads them, one or
a few files per micro-batch, and ``foreachBatch`` applies each batch.

Results survive restarts and lost executors:

* the stream's checkpoint records which files were read, so a restart resumes
  after the last completed batch and never skips a file;
* a batch is applied with its number, or overwrites a partition of its own, so
  one that is repeated after a stop counts once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.functions.text import action_kind
from tidemark.operators import quality as q
from tidemark.operators import revisions as rv
from tidemark.operators.changes import ACTION, PERIOD, change_feed
from tidemark.plans.maintained import MaintainedState
from tidemark.sinks.commits import CommitLog

log = logging.getLogger("tidemark")

_BATCH = "batch"


def change_file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of change rows from Parquet files landing in ``folder`` (glob patterns allowed)."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _store_batch(rows: DataFrame, batch_id: int, folder: str) -> None:
    """Write a micro-batch's rows as its own partition, which a repeated batch overwrites."""
    (rows.withColumn(_BATCH, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(_BATCH).parquet(folder))


class StreamingReplay:
    """Keeps a table's replayed state current as its change files stream in.

    After every batch the store holds the current rows, ready to read.  A batch
    rewrites the key buckets it touches; a file that arrives after a later
    period's file never overrides it.  One checkpoint belongs to one store: its
    batch numbers tell which batches are applied.
    """

    def __init__(self, base: DataFrame, table: str, key: str, store_root: str, buckets: int = 64):
        self.base = base
        self.table = table
        self.store = MaintainedState(base.sparkSession, store_root, key, buckets)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.store.start(self.base)
        self.store.apply(change_feed(batch, self.table), {"stream": batch_id})
        log.info("[%s] batch %d applied", self.table, batch_id)

    def state(self) -> DataFrame:
        return self.store.read() if self.store.started() else self.base

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


class StreamingSummary(StreamingReplay):
    """Keeps the monthly summary current beside the replayed interactions.

    ``star`` joins interactions with their centres and departments.  An
    interaction's rows all lie in one key bucket, so the figures of the buckets that
    a batch replaced are taken off the totals and those of their new rows added.
    No other row is read, and groups that lose rows to deletes shrink or go.

    Totals are stored once for every commit of the state, under the same number.
    A run that stops in between makes up for them when its batch is repeated.
    """

    def __init__(self, base: DataFrame, table: str, key: str, store_root: str, star: Callable[[DataFrame], DataFrame], buckets: int = 64):
        super().__init__(base, table, key, store_root, buckets)
        self.star = star
        self.folder = f"{store_root.rstrip('/')}/summary"
        self.log = CommitLog(base.sparkSession, f"{self.folder}/commits")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._follow()  # a commit must be counted before the next one
        super().apply_batch(batch, batch_id)
        self._follow()

    def _follow(self) -> None:
        for number in self.store.log.numbers()[len(self.log.numbers()):]:
            before, after = self.store.exchanged(number)
            totals = rv.summary_totals(self.star(before), -1).unionByName(rv.summary_totals(self.star(after)))
            if number:
                totals = totals.unionByName(self._totals())
            name = f"totals-{number:08d}"
            rv.add_totals(totals).write.mode("overwrite").parquet(f"{self.folder}/{name}")  # a stopped attempt is replaced
            self.log.add({"totals": name})

    def _totals(self) -> DataFrame:
        return self.base.sparkSession.read.parquet(f"{self.folder}/{self.log.last()['totals']}")

    def summary(self) -> DataFrame:
        """The summary of the current state, read from the totals alone."""
        return rv.summary_of_totals(self._totals() if self.log.numbers() else rv.summary_totals(self.star(self.base)))


def start_quarantine(stream: DataFrame, key: str, out_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append ignored change rows to their own Parquet sink, exactly once across restarts."""
    rows = q.quarantined_changes(stream, key)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("append").start()


class ChangeActivitySink:
    """Partial counts of change rows per micro-batch, so a repeated batch is counted once.

    The stream reads every file in one batch only, whatever number of files a
    month's rows come in.  A batch stores rows per (period, kind, key).  The
    final counts aggregate those partials, which keeps distinct keys exact.
    """

    def __init__(self, spark: SparkSession, table: str, key: str, out_dir: str):
        self.spark = spark
        self.table = table
        self.key = key
        self.out_dir = out_dir.rstrip("/")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        feed = change_feed(batch, self.table)
        kind = action_kind(F.col(ACTION))
        partial = feed.groupBy(PERIOD, kind.alias("kind"), F.col(self.key)).agg(F.count("*").alias("rows"))
        _store_batch(partial, batch_id, self.out_dir)

    def counts(self) -> DataFrame:
        partial = self.spark.read.parquet(self.out_dir)
        return partial.groupBy(PERIOD, "kind").agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.count_distinct(self.key).alias("distinct_keys"),
            F.coalesce(F.sum(F.when(F.col(self.key).isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        )

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return (stream.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())
