"""Replay rules on small hand-built change files, and the one-pass replay against a fold.

The fold applies periods one at a time exactly as the rule states: deletes,
then upserts, each period on the previous state.  The one-pass replay must
give the same multiset of rows for any input.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.operators import changes as ch
from tidemark.operators import quality as q

SCHEMA = "k string, v string"
CHANGE_SCHEMA = "k string, action string, v string, source_file string"


def path(period: str) -> str:
    return f"delta/t_delta_{period}.csv"


def feed_of(spark, rows):
    """rows: (period, k, v, action)"""
    data = [(k, a, v, path(p)) for p, k, v, a in rows]
    return ch.change_feed(spark.createDataFrame(data, CHANGE_SCHEMA), "t")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


BASE = [("A", "a0"), ("B", "b0"), ("C", "c0"), ("D", "d0"), ("E", "e0"), ("F", "f0"), ("F", "f1"), ("G", "g0"), (None, "n0")]
CHANGES = [
    ("202502", "A", None, " Delete "),
    ("202502", "B", None, "UPDATE"),
    ("202502", "C", "c1", "add"),
    ("202502", "C", None, "delete"),
    ("202502", "D", "d1", "update"),
    ("202502", "D", "d2", "update"),
    ("202502", "E", "e1", "noop"),
    ("202502", "H", "h1", "update"),
    ("202502", "Z", None, "delete"),
    ("202503", "A", "a2", "add"),
    ("202503", "H", None, "delete"),
    ("202503", "F", "f2", "update"),
    ("202503", "G", "g2", None),
    ("202503", None, None, "delete"),
]


@pytest.mark.parametrize(
    "periods,expected",
    [
        (["202502"], [("B", None), ("C", "c1"), ("D", "d1"), ("D", "d2"), ("E", "e0"), ("F", "f0"), ("F", "f1"),
                      ("G", "g0"), ("H", "h1"), (None, "n0")]),
        (["202502", "202503"], [("A", "a2"), ("B", None), ("C", "c1"), ("D", "d1"), ("D", "d2"), ("E", "e0"),
                                ("F", "f2"), ("G", "g0")]),
        (["202503"], [("A", "a2"), ("B", "b0"), ("C", "c0"), ("D", "d0"), ("E", "e0"), ("F", "f2"), ("G", "g0")]),
    ],
)
def test_golden_replay(spark, periods, expected):
    base = spark.createDataFrame(BASE, SCHEMA)
    feed = ch.select_periods(feed_of(spark, CHANGES), periods)
    assert bag(ch.replay(base, feed, "k")) == Counter(expected)


def test_golden_validation_counts(spark):
    base = spark.createDataFrame(BASE, SCHEMA)
    feed = feed_of(spark, CHANGES)
    periods = spark.createDataFrame([("202502",), ("202503",)], "period string")
    rows = {r.period: (r.row_count, r.null_keys, r.duplicate_keys)
            for r in q.replay_validation(base, feed, "k", periods).collect()}
    assert rows == {"202502": (10, 1, 2), "202503": (8, 0, 1)}


def test_change_file_without_action_column_is_rejected(spark):
    rows = spark.createDataFrame([("A", "x", path("202502"))], "k string, v string, source_file string")
    with pytest.raises(ValueError):
        ch.change_feed(rows, "t")


def test_action_normalization_keeps_inner_text(spark):
    # Made-up action texts with tabs, line breaks and mixed case.
    df = spark.createDataFrame([(" \tADD\n",), ("up date",), (None,), ("",), ("Delete ",)], "action string")
    got = [tuple(r) for r in df.select(ch.normalize_action(F.col("action")), ch.action_kind(ch.normalize_action(F.col("action")))).collect()]
    assert got == [("add", "upsert"), ("up date", "ignored"), (None, "ignored"), ("", "ignored"), ("delete", "delete")]


def test_deletes_only_and_upserts_only(spark):
    base = spark.createDataFrame(BASE, SCHEMA)
    feed = feed_of(spark, CHANGES)
    deleted = bag(ch.apply_deletes(base, feed, "k", "202502"))
    assert deleted == Counter([("B", "b0"), ("D", "d0"), ("E", "e0"), ("F", "f0"), ("F", "f1"), ("G", "g0"), (None, "n0")])
    upserted = bag(ch.apply_upserts(base, feed, "k", "202502"))
    assert upserted == Counter([("A", "a0"), ("B", None), ("C", "c1"), ("D", "d1"), ("D", "d2"), ("E", "e0"),
                                ("F", "f0"), ("F", "f1"), ("G", "g0"), ("H", "h1"), (None, "n0")])


def test_unlisted_files_and_other_tables_are_not_applied(spark):
    base = spark.createDataFrame([("A", "a0")], SCHEMA)
    rows = spark.createDataFrame(
        [("A", "delete", None, "delta/other_delta_202502.csv"),
         ("A", "delete", None, "delta/archive/t_delta_202502.csv"),
         ("A", "delete", None, "delta/t_delta_202502.csv.tmp")],
        CHANGE_SCHEMA,
    )
    assert bag(ch.replay(base, ch.change_feed(rows, "t"), "k")) == Counter([("A", "a0")])


def fold(base_rows, changes, periods):
    """Period-by-period application of the rule on Python lists."""
    state = list(base_rows)
    for p in sorted(periods):
        rows = [(k, v, a.strip().lower() if a is not None else None) for pp, k, v, a in changes if pp == p]
        valid = [(k, v, a) for k, v, a in rows if a in ("add", "update", "delete")]
        touched = {k for k, _, _ in valid}
        state = [r for r in state if r[0] not in touched] + [(k, v) for k, v, a in valid if a in ("add", "update")]
    return Counter(state)


def random_case(rng: random.Random):
    keys = ["A", "B", "C", "D", None]
    base = [(rng.choice(keys), f"b{i}") for i in range(rng.randint(0, 8))]
    actions = ["add", "update", "delete", " DELETE ", "Add\t", "noop", None, ""]
    periods = ["202502", "202503", "202504"]
    changes = [(rng.choice(periods), rng.choice(keys + ["E"]), f"c{i}", rng.choice(actions)) for i in range(rng.randint(0, 12))]
    return base, changes


@pytest.mark.parametrize("seed", range(12))
def test_one_pass_replay_equals_fold(spark, seed):
    rng = random.Random(seed)
    base_rows, changes = random_case(rng)
    base = spark.createDataFrame(base_rows, SCHEMA)
    feed = feed_of(spark, changes)
    periods = sorted({p for p, *_ in changes}) or ["202502"]
    assert bag(ch.replay(base, feed, "k")) == fold(base_rows, changes, periods)
    # Validation after each period equals counting the folded state.
    listed = spark.createDataFrame([(p,) for p in periods], "period string")
    got = {r.period: (r.row_count, r.null_keys, r.duplicate_keys) for r in q.replay_validation(base, feed, "k", listed).collect()}
    for i, p in enumerate(periods):
        state = fold(base_rows, changes, periods[: i + 1])
        keys = Counter()
        for (k, _v), n in state.items():
            keys[k] += n
        want = (sum(state.values()), keys.get(None, 0), sum(1 for n in keys.values() if n > 1))
        assert got[p] == want, (p, got[p], want)


@pytest.mark.parametrize("seed", range(4))
def test_replaying_a_period_twice_changes_nothing(spark, seed):
    rng = random.Random(100 + seed)
    base_rows, changes = random_case(rng)
    base = spark.createDataFrame(base_rows, SCHEMA)
    feed = feed_of(spark, changes)
    once = ch.replay(base, feed, "k")
    twice = ch.replay(once, feed, "k")
    assert bag(once) == bag(twice)


def test_result_does_not_depend_on_partitioning(spark):
    rng = random.Random(7)
    base_rows, changes = random_case(rng)
    base = spark.createDataFrame(base_rows, SCHEMA)
    feed = feed_of(spark, changes)
    a = bag(ch.replay(base.repartition(1), feed.repartition(1), "k"))
    b = bag(ch.replay(base.repartition(5), feed.repartition(3), "k"))
    assert a == b


def test_replay_plan_scans_the_base_once_and_has_no_python(spark):
    base = spark.createDataFrame(BASE, SCHEMA)
    feed = feed_of(spark, CHANGES)
    ch.replay(base, feed, "k").createOrReplaceTempView("replayed")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM replayed").collect()[0][0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_key_change_log_outcomes(spark):
    base = spark.createDataFrame(BASE, SCHEMA)
    feed = feed_of(spark, CHANGES)
    got = {(r.k, r.period): (r.upserts, r.deletes, r.outcome) for r in q.key_change_log(base, feed, "k").collect()}
    assert got[("A", "202502")] == (0, 1, "deleted")
    assert got[("A", "202503")] == (1, 0, "inserted")
    assert got[("C", "202502")] == (1, 1, "replaced")
    assert got[("H", "202503")] == (0, 1, "deleted")
    assert got[("Z", "202502")] == (0, 1, "no_op")
    assert got[(None, "202503")] == (0, 1, "deleted")
    assert ("E", "202502") not in got


def test_hot_key_replay_with_skew_splitting(spark):
    import contextlib
    import io

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rng = random.Random(3)
        # A third of the base rows share key H, and many rows have no key.
        base_rows = [("H", f"h{i}") for i in range(400)] + [(None, f"n{i}") for i in range(200)]
        base_rows += [(f"K{i}", f"v{i}") for i in range(600)]
        changes = [("202502", "H", f"u{i}", "update") for i in range(50)]
        changes += [("202503", rng.choice(["K1", "K2", None, "Z"]), f"c{i}", rng.choice(["add", "delete", "noop"]))
                    for i in range(60)]
        base = spark.createDataFrame(base_rows, SCHEMA).repartition(8)
        feed = feed_of(spark, changes)
        out = ch.replay(base, feed, "k")
        assert bag(out) == fold(base_rows, changes, ["202502", "202503"])
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            out.explain()
        assert "SortMergeJoin(skew=true)" in plan.getvalue()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
