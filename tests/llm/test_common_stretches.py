"""Longest common extensions and shared stretches against plain comparison.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tidemark.llm.fingerprints import HashedTexts, common_extensions, compare_texts, shared_bytes


def test_extension_from_any_two_positions():
    draw = random.Random(5)
    texts = ["".join(draw.choices("ab", k=draw.randint(1, 60))) * draw.randint(1, 3) for _ in range(20)] + ["é" * 9, "a" * 300]
    for a in texts:
        b = draw.choice(texts)
        x, y = a.encode(), b.encode()
        pairs = [(i, j) for i in range(len(x) + 1) for j in range(len(y) + 1)]
        pairs = draw.sample(pairs, min(300, len(pairs)))
        i, j = np.array(pairs).T
        one, two = (HashedTexts(pa.array([t])).spans for t in (a, b))
        on = common_extensions(one, i, two, j, np.minimum(len(x) - i, len(y) - j))
        back = common_extensions(one, i, two, j, np.minimum(i, j), back=True)
        for (p, q), forth, behind in zip(pairs, on.tolist(), back.tolist()):
            assert forth == next((n for n, (c, d) in enumerate(zip(x[p:], y[q:])) if c != d), min(len(x) - p, len(y) - q))
            assert behind == next((n for n, (c, d) in enumerate(zip(x[:p][::-1], y[:q][::-1])) if c != d), min(p, q))


def test_shared_stretches_are_found_wherever_they_stand():
    draw = random.Random(6)

    def made_up(n: int, letters: str = "abcdefghijklmnopqrstuvwxyz ") -> str:
        return "".join(draw.choices(letters, k=n))

    passage = made_up(600)
    rows = [
        (made_up(50_000) + "1" + passage + "2" + made_up(9_000), made_up(700) + "3" + passage + "4" + made_up(80_000), 600),
        (passage, passage, 600),
        (passage + "1" + passage, "2" + passage + "3", 1200),
        (passage[:300] + "1" + made_up(400, "xyz"), passage[:300] + "2" + made_up(400, "uvw"), 300),
        ("short", "short", 5), ("short", "shore", 0), ("", passage, 0), (None, None, 0), (passage, "", 0),
        ("a" * 100_000, "b" + "a" * 100_000, 100_000),
    ]
    a, b = (HashedTexts(pa.array([r[i] for r in rows], pa.string())) for i in (0, 1))
    assert shared_bytes(a, b).tolist() == [r[2] for r in rows]
    for one, other, n in rows:  # alone as among others
        assert shared_bytes(HashedTexts(pa.array([one], pa.string())), HashedTexts(pa.array([other], pa.string()))).tolist() == [n]


def test_texts_of_a_table_are_compared(spark):
    texts = spark.createDataFrame([(1, "the same words here", "the same words here"), (2, None, "a"), (3, None, None)], "id int, a string, b string")
    found = {r.id: r for r in compare_texts(texts, "a", ["b"], ["id"]).collect()}
    assert [(found[i].near_b, found[i].shared_b) for i in (1, 2, 3)] == [(1, 19), (0, 0), (1, 0)]
    assert found[1].a_fingerprint == found[1].b_fingerprint
    assert compare_texts(texts.limit(0), "a", ["b"], ["id"]).count() == 0
