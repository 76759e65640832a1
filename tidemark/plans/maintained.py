"""A replayed table kept current on storage, change rows arriving in any order.

The state lies in key buckets.  Beside its columns every row carries the period
that it comes from, and a deleted key leaves a marker with the period of its
delete.  That is all a later change needs to know: for each key the rows of its
greatest period win, so a file for an already passed period never brings back
what a later one replaced, and no earlier file or snapshot is read again.

Applying change rows rewrites the buckets of the keys they name and no others.
A commit record then names the current folder of every bucket and what has been
applied.  A run that stops before the record leaves the previous state in
force; applying the same again after the record changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.text import DELETE
from tidemark.operators.changes import FEED_COLUMNS, PERIOD, valid_changes
from tidemark.operators.key_filters import KeyFilter
from tidemark.sinks.commits import CommitLog
from tidemark.sources.csv import list_folder

log = logging.getLogger("tidemark")

_SINCE = "_since_period"  # 0 for a row of the snapshot
_GONE = "_deleted"
_BUCKET = "_bucket"
_TASKS_A_BUCKET = 4  # every task writes a file to each bucket that it has rows of


def _current(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col(_GONE)).drop(_SINCE, _GONE)


class MaintainedState:
    """The current rows of one table below ``root``, in ``buckets`` key buckets.

    Change the number of buckets by starting anew.  The folders that a commit
    replaced stay until the next one by the same object, so readers can finish;
    those of earlier runs stay until someone removes them.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets
        self.log = CommitLog(spark, f"{self.root}/commits")
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def started(self) -> bool:
        return bool(self.log.numbers())

    def start(self, base: DataFrame) -> None:
        """Stores the snapshot.  A state that has begun stays as it is."""
        if not self.started():
            rows = base.withColumns({_SINCE: F.lit(0), _GONE: F.lit(False)})
            self._commit(rows, {"folders": {}, "applied": {}, "buckets": self.buckets}, range(self.buckets))

    def applied(self) -> dict[str, int]:
        """The last number applied from each source."""
        return self.log.last()["applied"]

    def read(self) -> DataFrame:
        """The current rows."""
        return _current(self._rows(self.log.last()))

    def exchanged(self, number: int) -> tuple[DataFrame, DataFrame]:
        """The current rows of the keys that a commit changed, before and after it, and all rows of a few other keys.

        A changed key has rows or a marker of one of the commit's periods afterwards.
        To be asked for before the next commit, which may remove the earlier folders.
        """
        after = self.log.read(number)
        before = self.log.read(number - 1) if number else after | {"folders": {}}
        folders = before["folders"], after["folders"]
        touched = [int(b) for b in {**folders[0], **folders[1]} if folders[0].get(b) != folders[1].get(b)]
        sides = [self._rows(before, touched), self._rows(after, touched)]
        if "periods" in after:
            changed = KeyFilter(sides[1].where(F.col(_SINCE).isin(after["periods"])), self.key)
            sides = [changed.candidates(rows, self.key) for rows in sides]
        return _current(sides[0]), _current(sides[1])

    def apply(self, feed: DataFrame, deliveries: dict[str, int]) -> bool:
        """Merges change rows of any periods; returns whether anything was new.

        ``deliveries`` names the sources that the rows come from, each with the number
        of its delivery.  If all were applied before, nothing changes.
        """
        record = self.log.last()
        if all(record["applied"].get(source, -1) >= number for source, number in deliveries.items()):
            log.info("%s: applied already", deliveries)
            return False
        record["applied"] |= deliveries
        valid = valid_changes(feed)
        gone = F.col("kind") == DELETE
        changes = valid.select(
            *[F.when(~gone, F.col(c)).alias(c) if c != self.key else F.col(c) for c in feed.columns if c not in FEED_COLUMNS],
            F.col(PERIOD).cast("int").alias(_SINCE), gone.alias(_GONE))
        places = changes.select(self._bucket(record), _SINCE).distinct().collect()  # one row for each bucket and period
        touched = sorted({r[0] for r in places})
        if not touched:
            self.log.add(record)
            return False
        record["periods"] = sorted({r[1] for r in places})
        stored, named = self._rows(record, touched), KeyFilter(changes, self.key, feed)
        rows = named.candidates(stored, self.key).unionByName(changes, allowMissingColumns=True)
        last = rows.groupBy(F.col(self.key).alias("_key")).agg(F.max(_SINCE).alias("_last"))
        # Joined on key and period, so both sides are dealt anew and a hot key's rows can be split.
        kept = rows.join(last, F.col(self.key).eqNullSafe(F.col("_key")) & (F.col(_SINCE) == F.col("_last")), "left_semi")
        self._commit(kept.unionByName(named.others(stored, self.key), allowMissingColumns=True), record, touched)
        return True

    def _bucket(self, record: dict) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(record["buckets"])).cast("int").alias(_BUCKET)

    def _rows(self, record: dict, buckets: list[int] | None = None) -> DataFrame:
        schema = StructType.fromJson(record["schema"])
        paths = [f"{self.root}/{folder}" for b, folder in record["folders"].items() if buckets is None or int(b) in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _commit(self, rows: DataFrame, record: dict, touched) -> None:
        """Writes whole buckets and puts the record that names them in force.

        Tasks write to the buckets from where the rows lie, which saves a shuffle of the whole
        state.  Their number is bounded, or small files would make more tasks with every commit.
        """
        version = f"rows-{(self.log.numbers() or [-1])[-1] + 1:08d}"
        placed = rows.withColumn(_BUCKET, self._bucket(record)).coalesce(_TASKS_A_BUCKET * record["buckets"])
        # A stopped attempt at the same commit is replaced.
        placed.write.mode("overwrite").partitionBy(_BUCKET).parquet(f"{self.root}/{version}")
        filled = {e.name.partition("=")[2]: f"{version}/{e.name}" for e in list_folder(self.spark, f"{self.root}/{version}") if e.is_dir}
        before = record["folders"]
        record["folders"] = {b: f for b, f in before.items() if int(b) not in set(touched)} | filled
        record["schema"] = rows.schema.jsonValue()
        self.log.add(record)
        self._drop_replaced([f for b, f in before.items() if record["folders"].get(b) != f])
        self._written.update(filled.values())
        log.info("Committed %s with %d of %d buckets", version, len(filled), record["buckets"])

    def _drop_replaced(self, replaced: list[str]) -> None:
        """Removes what this object wrote and the commit before the last replaced."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for folder in self._replaced:
            if folder in self._written:
                place = path(f"{self.root}/{folder}")
                place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        self._replaced = replaced
