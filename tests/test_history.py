"""Set-aside rows and state comparison on small made-up tables."""

from __future__ import annotations

from collections import Counter

from tidemark.operators.history import compare_states, split_by_unique_key

SCHEMA = "k bigint, a string, b double"
ROWS = [(1, "x", 1.0), (1, "x", 1.0), (2, "x", None), (2, None, 1.0), (2, None, 1.0), (3, None, None), (None, "x", 1.0), (None, "x", 1.0)]


def test_every_row_is_published_or_set_aside(spark):
    unique, set_aside = split_by_unique_key(spark.createDataFrame(ROWS, SCHEMA), "k")
    assert Counter(map(tuple, unique.collect())) == Counter([(1, "x", 1.0), (3, None, None)])
    want = [(*r, "null_key" if r[0] is None else "conflicting_rows") for r in ROWS if r[0] in (2, None)]
    assert Counter(map(tuple, set_aside.collect())) == Counter(want)


def test_comparison_of_states(spark):
    old = spark.createDataFrame(ROWS, SCHEMA)
    # Key 1 loses a repeat, key 2 swaps its values, key 3 goes, key 4 comes, the missing key gets another text.
    new = spark.createDataFrame(
        [(1, "x", 1.0), (2, "x", 1.0), (2, None, None), (4, "y", 2.0), (None, "x", 1.0), (None, "y", 1.0)], SCHEMA)
    found = {r.k: tuple(r)[1:] for r in compare_states(old, new, "k").collect()}
    assert found == {
        1: ("changed", 2, 1, []), 2: ("changed", 3, 2, []), 3: ("removed", 1, 0, []), 4: ("added", 0, 1, []),
        None: ("changed", 2, 2, ["a"]),
    }
    assert compare_states(old, old, "k").count() == 0
    back = {r.k: r.kind for r in compare_states(new, old, "k").collect()}
    assert (back[3], back[4]) == ("added", "removed")
