"""Tables published together, states repaired by late files, and distinct counts that add up."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tidemark.operators.rollups import monthly_sketches, roll_up_distinct
from tidemark.plans.jobs import apply_change_files
from tidemark.plans.maintained import MaintainedState
from tidemark.plans.tables import CurrentTables
from tidemark.session import database_dir
from tidemark.sinks.catalog import ensure_database
from tidemark.sinks.published import PublishedTables
from tidemark.sources.landed import read_landed_tables


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_readers_see_whole_runs_only(spark):
    db = "tidemark_test_published"
    ensure_database(spark, db, database_dir(spark, db))
    published = PublishedTables(spark, spark.catalog.getDatabase(db).locationUri, db)
    assert published.current_run() is None
    with pytest.raises(LookupError):
        published.read("a")
    one = spark.range(2)
    published.publish({"a": one, "b": one})
    spark.sql(f"CREATE VIEW {db}.both_tables AS SELECT a.id, b.id AS other FROM {db}.a a JOIN {db}.b b ON a.id = b.id")

    def visible() -> tuple:
        return published.read("a").count(), published.read("b").count(), spark.table(f"{db}.a").count(), spark.table(f"{db}.both_tables").count()

    assert visible() == (2, 2, 2, 2)
    more = spark.range(5)
    with pytest.raises(Exception, match="stopped on purpose"):
        published.publish({"a": more, "b": more.withColumn("id", F.raise_error(F.lit("stopped on purpose")).cast("bigint"))})
    assert visible() == (2, 2, 2, 2)
    # The next run brings a new column, and the view over both tables follows it.
    published.publish({"a": more.withColumn("extra", F.lit("x")), "b": more})
    assert visible() == (5, 5, 5, 5)
    assert spark.table(f"{db}.a").columns == ["id", "extra"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_late_file_repairs_the_state(spark, folder):
    landing = read_landed_tables(spark, tables_dir(folder))
    want = bag(CurrentTables(landing).raw("interactions"))
    for late in landing.periods[1::2]:
        store = MaintainedState(spark, tempfile.mkdtemp(prefix="tidemark-late-"), "interaction_id", buckets=4)
        others = [p for p in landing.periods if p != late]
        before = bag(apply_change_files(landing, store, periods=others))
        assert before == bag(CurrentTables(landing, periods=others).raw("interactions"))
        assert bag(apply_change_files(landing, store)) == want
        commits = len(store.log.numbers())
        assert bag(apply_change_files(landing, store)) == want and len(store.log.numbers()) == commits


def test_stored_sketches_estimate_every_roll_up(spark):
    current = CurrentTables(read_landed_tables(spark, tables_dir("sf0.01"))).interactions
    exact = defaultdict(set)
    for r in current.select("interaction_id", "contact_center_id", "interaction_start").collect():
        if r.interaction_id is not None and r.interaction_start is not None:
            for group in (("year", r.interaction_start.year, None), ("center", None, r.contact_center_id), ("all", None, None)):
                exact[group].add(r.interaction_id)
    sketches = monthly_sketches(current.union(current))
    found = {tuple(r)[:3]: r.distinct_estimate for r in roll_up_distinct(sketches).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[g] - len(ids)) <= 0.05 * len(ids) for g, ids in exact.items())
    assert roll_up_distinct(sketches.limit(0)).count() == 0
