"""Splitting rows by keys: nothing is lost, and rows without one of the keys are not shuffled."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.operators.changes import change_feed, replay
from tidemark.operators.history import split_by_unique_key
from tidemark.operators.key_filters import KeyFilter
from tidemark.sources.csv import landing_from_csv


@pytest.fixture
def large_joins(spark):
    """Joins as for tables that are too large to broadcast."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    yield
    for n, value in before.items():
        spark.conf.unset(n) if value is None else spark.conf.set(n, value)


def base_rows(spark):
    """8000 rows in four partitions; ``home`` tells which one a row lies in."""
    return spark.range(0, 8000, 1, 4).select(F.col("id").alias("k"), F.floor(F.col("id") / 2000).alias("home"))


def moved_rows(df) -> int:
    """Rows that ended in a partition together with rows of another home."""
    placed = df.select(F.spark_partition_id().alias("at"), "home").groupBy("at").agg(
        F.count("*").alias("n"), F.count_distinct("home").alias("homes"))
    return placed.where("homes > 1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def test_split_keeps_every_row_once(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 100 > 0, F.col("id")).alias("k"), F.col("id").alias("n"))
    keys = rows.where("k is null or k % 7 = 0").select("k").distinct()
    named = KeyFilter(keys, "k")
    near, others = named.candidates(rows, "k"), named.others(rows, "k")
    assert near.columns == others.columns == rows.columns
    assert near.unionByName(others).exceptAll(rows).isEmpty() and near.count() + others.count() == 20_000
    assert others.where("k is null or k % 7 = 0").isEmpty()
    assert near.where("k % 7 > 0").count() < 2_500


def test_no_keys_find_no_rows(spark):
    rows = spark.range(10)
    none = KeyFilter(rows.where("id < 0"), "id")
    assert none.candidates(rows, "id").isEmpty() and none.others(rows, "id").count() == 10


def test_replay_leaves_untouched_rows_where_they_lie(spark, large_joins):
    changes = spark.range(0, 8000, 80).select(
        F.col("id").alias("k"), F.lit("delete").alias("action"), F.lit(None).cast("bigint").alias("home"),
        F.lit("delta/t_delta_202502.csv").alias("source_file"))
    state = replay(base_rows(spark), change_feed(changes, "t"), "k")
    assert state.count() == 7900 and state.where("k % 80 = 0").isEmpty()
    assert moved_rows(state) < 1000


def test_single_rows_are_published_from_where_they_lie(spark, large_joins):
    rows = base_rows(spark)
    unique, set_aside = split_by_unique_key(rows.unionByName(rows.where("k < 50")).unionByName(rows.where("k = 7").withColumn("home", F.lit(9))), "k")
    assert unique.count() == 7999 and [r.k for r in set_aside.collect()] == [7, 7, 7]
    assert moved_rows(unique) < 1000


def test_csv_landing_is_parsed_once(spark, tmp_path):
    (tmp_path / "in/initial").mkdir(parents=True)
    (tmp_path / "in/delta").mkdir()
    (tmp_path / "in/initial/t.csv").write_text("k,v\n1,a\n2,b\n")
    (tmp_path / "in/delta/t_delta_202502.csv").write_text("action,k,v\nupdate,2,c\n")
    landing = landing_from_csv(spark, str(tmp_path / "in"), store_dir=str(tmp_path / "typed"))
    state = replay(landing.snapshots["t"], landing.feed("t"), "k")
    assert sorted(tuple(r) for r in state.collect()) == [(1, "a"), (2, "c")]
    assert all("/typed/" in f for f in state.inputFiles())
