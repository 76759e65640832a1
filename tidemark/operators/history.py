"""Versions of a table over its periods: validity spans, sizes per period, comparison of two states, the changes between them.

A key's rows are replaced as a whole in every period that has a valid change
for it.  So a row holds from its own period to the key's next touched one, and
all rows of a key that are current at the same time share one span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import UPSERT
from tidemark.operators.changes import ACTION, FEED_COLUMNS, PERIOD, valid_changes
from tidemark.operators.key_filters import KeyFilter

VALID_FROM, VALID_TO = "valid_from", "valid_to"
_K, _P = "_history_key", "_history_period"


def version_history(base: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Every row that was ever current, with the period it came in (null: the snapshot) and the one that ended it.

    A null key is a key like any other.  Repeated rows stay.  Touched periods
    are counted per key first, so the window holds one row for each period.
    """
    valid = valid_changes(feed)
    touched = valid.groupBy(F.col(key).alias(_K), F.col(PERIOD).alias(_P)).agg(F.count("*").alias("_n"))
    spans = touched.withColumn(VALID_TO, F.lead(_P).over(Window.partitionBy(_K).orderBy(_P))).drop("_n")
    first = valid.groupBy(F.col(key).alias(_K)).agg(F.min(PERIOD).alias(VALID_TO))

    extra = [c for c in feed.columns if c not in base.columns and c not in FEED_COLUMNS]
    started = base.withColumns({c: F.lit(None).cast(feed.schema[c].dataType) for c in extra})
    started = started.join(first, started[key].eqNullSafe(first[_K]), "left").withColumn(VALID_FROM, F.lit(None).cast("string"))
    upserts = valid.where(F.col("kind") == UPSERT)
    came = upserts.join(spans, upserts[key].eqNullSafe(spans[_K]) & (upserts[PERIOD] == spans[_P])).withColumn(
        VALID_FROM, F.col(PERIOD))
    columns = [*base.columns, *extra, VALID_FROM, VALID_TO]
    return started.select(columns).unionByName(came.select(columns), allowMissingColumns=True)


def size_by_period(history: DataFrame, key: str, group: str, periods: list[str]) -> DataFrame:
    """Rows, distinct keys and missing keys of the state after each period, per value of ``group``.

    Rows are counted per span before they are repeated for the periods in it, so
    what is repeated grows with the groups and periods, not with the rows.
    """
    per_key = history.groupBy(group, VALID_FROM, VALID_TO, key).agg(F.count("*").alias("n"))
    per_span = per_key.groupBy(group, VALID_FROM, VALID_TO).agg(
        F.sum("n").alias("row_count"), F.count(key).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"))
    listed = F.array(*[F.lit(p) for p in periods]).cast("array<string>")
    held = F.filter(listed, lambda p: (F.col(VALID_FROM).isNull() | (F.col(VALID_FROM) <= p))
                    & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > p)))
    return per_span.withColumn(PERIOD, F.explode(held)).groupBy(PERIOD, group).agg(
        *[F.sum(c).alias(c) for c in ("row_count", "distinct_keys", "null_keys")])


def with_absences(history: DataFrame, key: str) -> DataFrame:
    """The history with one more row, null but for its key and span, for every span in which a key has no rows.

    The spans of each key then cover all periods without a gap.
    """
    begins = history.select(key, VALID_FROM).unionByName(
        history.where(F.col(VALID_TO).isNotNull()).select(key, F.col(VALID_TO).alias(VALID_FROM))).unionByName(
        history.select(key, F.lit(None).cast("string").alias(VALID_FROM))).distinct()
    ends = F.lead(VALID_FROM).over(Window.partitionBy(key).orderBy(F.asc_nulls_first(VALID_FROM)))
    spans = begins.select(F.col(key).alias(_K), F.col(VALID_FROM).alias(_P), ends.alias("_history_end"))
    joined = spans.join(history, F.col(key).eqNullSafe(F.col(_K)) & F.col(VALID_FROM).eqNullSafe(F.col(_P)), "left")
    renamed = {key: _K, VALID_FROM: _P, VALID_TO: "_history_end"}
    return joined.select(*[F.col(renamed.get(c, c)).alias(c) for c in history.columns])


def _counted_rows(previous: DataFrame, new: DataFrame) -> DataFrame:
    """Every distinct row of two states, with how often each holds it (``_old``, ``_new``)."""
    columns = new.columns
    sides = previous.select(*columns, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(*columns, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    return sides.groupBy(columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))


def _differing_keys(rows: DataFrame, key: str) -> DataFrame:
    """The keys whose counted rows differ, with the number of rows on each side."""
    return rows.groupBy(F.col(key).alias(_K)).agg(
        F.sum("_old").alias("previous_rows"), F.sum("_new").alias("new_rows"),
        F.max(F.col("_old") != F.col("_new")).alias("differs")).where("differs").drop("differs")


def changes_between(previous: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The change rows that turn one state into another when they are applied as a single period.

    A key whose rows differ brings all its new rows, repeats included, as
    ``update`` if it was there before and as ``add`` if not.  A key that is gone
    brings one ``delete`` row, null but for the key.  A null key is a key like
    any other.  Equal states give no rows.
    """
    keys = _differing_keys(_counted_rows(previous, new), key)
    others = [c for c in new.columns if c != key]
    action = F.when(F.col("previous_rows") > 0, "update").otherwise("add").alias(ACTION)
    came = new.join(keys.where("new_rows > 0"), F.col(key).eqNullSafe(F.col(_K))).select(key, action, *others)
    gone = keys.where("new_rows = 0").select(
        F.col(_K).alias(key), F.lit("delete").alias(ACTION), *[F.lit(None).cast(new.schema[c].dataType).alias(c) for c in others])
    return came.unionByName(gone)


def compare_states(previous: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between two states with the same columns, and the columns whose values differ.

    Equal rows are counted together first.  Only rows of differing keys are then
    spread out by column, and their values meet by key, column and value, so no
    task gathers all the rows of a key.
    """
    columns = new.columns
    rows = _counted_rows(previous, new)
    keys = _differing_keys(rows, key)

    changed = keys.where("previous_rows > 0 and new_rows > 0").select(F.col(_K).alias("_changed"))
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns if c != key]))
    values = rows.join(changed, rows[key].eqNullSafe(changed["_changed"]), "left_semi").select(
        F.col(key).alias("_cell_key"), cells.alias("cell"), "_old", "_new").groupBy("_cell_key", "cell.column", "cell.value").agg(
        F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    differing = values.where("(_old > 0) <> (_new > 0)").groupBy("_cell_key").agg(F.collect_set("column").alias("found"))

    kind = F.when(F.col("previous_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    in_order = F.filter(F.array(*[F.lit(c) for c in columns]), lambda c: F.array_contains("found", c))
    return keys.join(differing, keys[_K].eqNullSafe(differing["_cell_key"]), "left").select(
        F.col(_K).alias(key), kind.alias("kind"), "previous_rows", "new_rows",
        F.coalesce(in_order, F.array().cast("array<string>")).alias("changed_columns"))


def split_by_unique_key(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """One row for each key whose rows are all equal, and all other rows with the ``reason`` why they have no such key."""
    keyed = rows.where(F.col(key).isNotNull())
    repeated = KeyFilter(keyed.groupBy(F.col(key).alias(_K)).agg(F.count("*").alias("_n")).where("_n > 1"), _K)
    several = repeated.candidates(keyed, key)  # all others are the only row of their key
    versions = several.distinct()
    unclear = versions.groupBy(F.col(key).alias(_K)).agg(F.count("*").alias("_n")).where("_n > 1").select(_K)
    unique = repeated.others(keyed, key).unionByName(versions.join(unclear, versions[key] == unclear[_K], "left_anti"))
    missing = rows.where(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))
    conflicting = several.join(unclear, several[key] == unclear[_K], "left_semi").withColumn("reason", F.lit("conflicting_rows"))
    return unique, missing.unionByName(conflicting)
