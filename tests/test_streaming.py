"""Streaming replay and audits over change files arriving out of order, with restarts."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tidemark.operators import changes as ch
from tidemark.operators import quality as q
from tidemark.operators import reports as rp
from tidemark.streaming.changes import ChangeActivitySink, StreamingReplay, StreamingSummary, change_file_stream, start_quarantine

# Keys, values and change files below are made up for the test.
SCHEMA = "k string, action string, v string, source_file string"
BASE = [("A", "a0"), ("B", "b0"), ("B", "b1"), ("C", "c0"), (None, "n0")]
# Rows of three monthly change files for table t; the 202503 file lands before 202502.
FILES = {
    "202503": [("A", "update", "a3"), ("B", "delete", None), ("D", "add", "d3")],
    "202502": [("A", "delete", None), ("B", "update", "b2"), ("C", "add", "c2"), ("C", "add", "c2"),
               (None, "delete", None), ("E", "noop", "e2")],
    "202504": [("C", "delete", None), ("C", "add", "c4"), ("D", " Delete ", None), ("F", None, "f4")],
}
ARRIVAL = [["202503", "202502"], ["202504"]]


def path(period: str) -> str:
    return f"delta/t_delta_{period}.csv"


def land(spark, folder: str, period: str) -> None:
    rows = [(k, a, v, path(period)) for k, a, v in FILES[period]]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/t_delta_{period}")


def batch_state(spark):
    base = spark.createDataFrame(BASE, "k string, v string")
    rows = [(k, a, v, path(p)) for p, file_rows in FILES.items() for k, a, v in file_rows]
    return ch.replay(base, ch.change_feed(spark.createDataFrame(rows, SCHEMA), "t"), "k")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def run_waves(spark, start):
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    files = f"{root}/landing"
    schema = spark.createDataFrame([], SCHEMA).schema
    for wave in ARRIVAL:
        for period in wave:
            land(spark, files, period)
        start(change_file_stream(spark, f"{files}/*", schema), f"{root}/checkpoint", root).awaitTermination()
    return root


def test_streaming_replay_equals_batch_replay_after_a_restart(spark):
    base = spark.createDataFrame(BASE, "k string, v string")
    holder = {}

    def start(stream, checkpoint, root):
        holder.setdefault("replay", StreamingReplay(base, "t", "k", f"{root}/state"))
        return holder["replay"].start(stream, checkpoint)

    run_waves(spark, start)
    assert bag(holder["replay"].state()) == bag(batch_state(spark))


def test_a_late_earlier_period_never_overrides_a_later_one(spark):
    base = spark.createDataFrame(BASE, "k string, v string")
    holder = {}

    def start(stream, checkpoint, root):
        holder.setdefault("replay", StreamingReplay(base, "t", "k", f"{root}/state"))
        return holder["replay"].start(stream, checkpoint)

    run_waves(spark, start)
    state = bag(holder["replay"].state())
    # 202503 deleted B after 202502 had updated it; 202502 arrived later and must not bring it back.
    assert not any(k == "B" for k, _ in state)
    assert state[("A", "a3")] == 1


def test_streaming_quarantine_writes_each_row_once(spark):
    out = tempfile.mkdtemp(prefix="tidemark-quarantine-")

    def start(stream, checkpoint, root):
        return start_quarantine(stream, "k", out, checkpoint)

    run_waves(spark, start)
    got = Counter((r.k, r.action_raw, r.reason) for r in spark.read.parquet(out).collect())
    assert got == Counter({("E", "noop", "unknown_action"): 1, ("F", None, "missing_action"): 1})


def test_streaming_activity_equals_batch_counts(spark):
    out = tempfile.mkdtemp(prefix="tidemark-activity-")
    sink = ChangeActivitySink(spark, "t", "k", out)

    def start(stream, checkpoint, root):
        return sink.start(stream, checkpoint)

    run_waves(spark, start)
    rows = [(k, a, v, path(p)) for p, file_rows in FILES.items() for k, a, v in file_rows]
    batch = q.change_activity(ch.change_feed(spark.createDataFrame(rows, SCHEMA), "t"), "k")
    assert bag(sink.counts().select(*batch.columns)) == bag(batch)


def test_streaming_activity_counts_every_part_of_a_file(spark):
    sink = ChangeActivitySink(spark, "t", "k", tempfile.mkdtemp(prefix="tidemark-activity-parts-"))
    rows = [(k, a, v, path("202504")) for k, a, v in FILES["202504"]]
    for batch_id, part in [(0, rows[:1]), (1, rows[1:]), (1, rows[1:])]:  # the second batch is repeated after a stop
        sink.apply_batch(spark.createDataFrame(part, SCHEMA), batch_id)
    batch = q.change_activity(ch.change_feed(spark.createDataFrame(rows, SCHEMA), "t"), "k")
    assert bag(sink.counts().select(*batch.columns)) == bag(batch)


def change_rows(spark, period: str, rows=None):
    return spark.createDataFrame([(k, a, v, path(period)) for k, a, v in rows or FILES[period]], SCHEMA)


def test_a_repeated_batch_is_applied_once(spark):
    base = spark.createDataFrame(BASE, "k string, v string")
    replayer = StreamingReplay(base, "t", "k", tempfile.mkdtemp(prefix="tidemark-replayed-"))
    assert bag(replayer.state()) == bag(base)
    replayer.apply_batch(change_rows(spark, "202502"), 0)
    once = bag(replayer.state())
    replayer.apply_batch(change_rows(spark, "202502"), 0)
    assert bag(replayer.state()) == once
    assert bag(replayer.state().where(F.col("k") == "C")) == Counter({("C", "c2"): 2})


def test_the_state_is_current_after_every_batch(spark):
    base = spark.createDataFrame(BASE, "k string, v string")
    root = tempfile.mkdtemp(prefix="tidemark-batches-")
    arrived = []
    # One row a batch, from the last period to the first, each by a new object as after a restart.
    for number, (period, row) in enumerate((p, r) for p in sorted(FILES, reverse=True) for r in FILES[p]):
        StreamingReplay(base, "t", "k", root, buckets=4).apply_batch(change_rows(spark, period, [row]), number)
        arrived.append((*row, path(period)))
        current = StreamingReplay(base, "t", "k", root).state()
        feed = ch.change_feed(spark.createDataFrame(arrived, SCHEMA), "t")
        assert bag(current) == bag(ch.replay(base, feed, "k"))


def test_only_touched_buckets_are_rewritten(spark):
    base = spark.range(1000).selectExpr("cast(id as string) k", "'v' v")
    replayer = StreamingReplay(base, "t", "k", tempfile.mkdtemp(prefix="tidemark-buckets-"), buckets=16)
    replayer.apply_batch(change_rows(spark, "202502", [("1", "update", "new"), ("2", "upsert", "ignored")]), 0)
    first = replayer.store.log.read(0)["folders"]
    assert sum(folder != first[b] for b, folder in replayer.store.log.last()["folders"].items()) == 1
    for number in (1, 2, 3):  # folders that nobody can be reading go
        replayer.apply_batch(change_rows(spark, "202503", [("1", "update", str(number))]), number)
    assert bag(replayer.state().where("k in ('1', '2')")) == Counter({("1", "1"): 1, ("1", "2"): 1, ("1", "3"): 1, ("2", "v"): 1})


def test_the_summary_follows_every_batch_without_reading_other_rows(spark):
    schema = "interaction_id bigint, channel string, contact_center_name string, department string, " \
             "interaction_start timestamp_ntz, call_duration_minutes bigint"

    def rows(*found):
        texts = spark.createDataFrame(found, schema.replace("timestamp_ntz", "string"))
        return texts.withColumn("interaction_start", F.col("interaction_start").cast("timestamp_ntz"))

    def changes(period, *found):
        return rows(*(r[1:] for r in found)).join(spark.createDataFrame([(r[1], r[0]) for r in found], "id bigint, action string"),
                                                F.col("interaction_id").eqNullSafe(F.col("id"))).drop("id").withColumn(
            "source_file", F.lit(path(period)))

    may, june = "2024-05-03 10:00:00", "2024-06-03 10:00:00"
    base = rows((1, "phone", "A", "x", may, 5), (1, "phone", "A", "x", may, 6), (2, "phone", "A", "x", may, None),
                (3, "mail", "A", "x", may, None), (None, "phone", None, "x", None, 2))
    batches = [
        changes("202502", ("delete", 1, None, None, None, None, None), ("add", 4, "mail", "B", "y", june, 7)),
        changes("202503", ("update", 3, "phone", "A", "x", may, 9), ("delete", None, None, None, None, None, None)),
        changes("202501", ("add", 4, "phone", "B", "y", june, 1), ("noop", 2, "phone", "A", "x", may, 1)),  # lands late
    ]
    root = tempfile.mkdtemp(prefix="tidemark-summary-")
    read = []
    for number, batch in enumerate(batches):
        follower = StreamingSummary(base, "t", "interaction_id", root, lambda part: read.append(part) or part, buckets=16)
        if number == 1:  # stopped after the state was written and before the summary was
            StreamingReplay(base, "t", "interaction_id", root, buckets=16).apply_batch(batch, number)
        for _ in range(2):  # a repeated batch counts once
            follower.apply_batch(batch, number)
        assert bag(follower.summary()) == bag(rp.support_summary(follower.state()))
    assert {r.contact_center_name: r.total_call_duration for r in follower.summary().collect()} == {"A": 9, "B": 7}
    assert read[-1].count() <= 2


def test_the_summary_reads_only_changed_keys_of_a_large_bucket(spark):
    base = spark.range(4000).selectExpr("cast(id as string) k", "'v' v")
    replayer = StreamingReplay(base, "t", "k", tempfile.mkdtemp(prefix="tidemark-exchanged-"), buckets=2)
    replayer.apply_batch(change_rows(spark, "202503", [("1", "update", "new"), ("2", "delete", None), ("x", "add", "new")]), 0)
    before, after = (bag(rows) for rows in replayer.store.exchanged(1))
    assert before - after == Counter({("1", "v"): 1, ("2", "v"): 1}) and after - before == Counter({("1", "new"): 1, ("x", "new"): 1})
    assert before.total() < 50
    replayer.apply_batch(change_rows(spark, "202502", [("1", "delete", None), ("3", "delete", None)]), 1)  # late for key 1
    before, after = (bag(rows) for rows in replayer.store.exchanged(2))
    assert before - after == Counter({("3", "v"): 1}) and not after - before


def test_a_state_is_stored_from_where_its_rows_lie(spark):
    base = spark.range(0, 4000, 1, 4).selectExpr("cast(id as string) k", "cast(floor(id / 1000) as string) v")
    replayer = StreamingReplay(base, "t", "k", tempfile.mkdtemp(prefix="tidemark-stored-"), buckets=2)
    replayer.store.start(base)
    files = replayer.state().groupBy(F.input_file_name()).agg(F.count_distinct("v").alias("homes")).collect()
    assert len(files) == 8 and all(r.homes == 1 for r in files)
    for number in range(3):  # the number of files stays bounded
        replayer.apply_batch(change_rows(spark, "202502", [(str(k), "update", "new") for k in range(20)]), number)
    assert len(replayer.state().inputFiles()) <= 2 * 8
