"""Nearest neighbours against distances to all vectors."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.neighbours import CODE_BITS, Encoder, MultiIndex, nearest_neighbours

ROWS = "vec_id bigint, embedding array<float>, key string"


def found_and_true(spark, vectors: list, **options) -> tuple[dict, dict]:
    rows = [(i, [float(x) for x in v], "k") for i, v in enumerate(vectors)]
    found = defaultdict(list)
    for r in sorted(nearest_neighbours(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0, k=5, **options).collect()):
        assert r.rank == len(found[r.query_id]) + 1
        found[r.query_id].append(r.vec_id)
    matrix = np.array(vectors, np.float32).astype(float)
    true = {}
    for q in range(0, len(vectors), 10):
        distance = np.sqrt(((matrix - matrix[q]) ** 2).sum(axis=1))
        true[q] = [i for i in np.lexsort((np.arange(len(vectors)), distance)).tolist() if i != q][:5]
    return found, true


def test_index_retrieves_every_code_within_a_radius():
    random = np.random.default_rng(1)
    codes = random.integers(0, 2**63, 3000, dtype=np.uint64)
    codes[1:1500] = codes[0] ^ (np.uint64(1) << random.integers(0, 63, 1499).astype(np.uint64))
    index = MultiIndex(codes)
    for radius in (0, 1, 2, 3, 5, 22, 30, CODE_BITS):
        for code in codes[[0, 7, 2000]]:
            assert index.within(code, radius).tolist() == np.flatnonzero(np.bitwise_count(codes ^ code) <= radius).tolist()


def test_recall_on_clustered_and_on_even_vectors(spark):
    random = np.random.default_rng(2)
    clustered = random.normal(size=(40, 32))[random.integers(0, 40, 1500)] + random.normal(size=(1500, 32)) / 5
    for vectors in (clustered, random.normal(size=(1500, 24))):
        found, true = found_and_true(spark, vectors.tolist(), block_bytes=8_000)
        assert sum(len(set(found[q]) & set(near)) for q, near in true.items()) >= 0.9 * 5 * len(true)


def test_clustered_vectors_have_a_small_radius():
    random = np.random.default_rng(3)
    clustered = random.normal(size=(40, 64))[random.integers(0, 40, 2000)] + random.normal(size=(2000, 64)) / 20
    assert Encoder.learn(clustered, 5).radius < Encoder.learn(random.normal(size=(2000, 64)), 5).radius / 2


def test_copies_are_ranked_by_id(spark):
    found, true = found_and_true(spark, [[1, 2]] * 40 + [[2, 1]] * 3)
    assert dict(found) == true


def test_vectors_that_cannot_be_compared_take_no_part(spark):
    rows = [(0, [1.0, 0.0], ""), (0, [1.0, 0.5], ""), (1, None, ""), (2, [0.0, 0.0], ""), (3, [1.0, None], ""), (4, [float("nan"), 1.0], ""),
            (5, [float("inf"), 1.0], ""), (6, [1.0], ""), (7, [1.0, 2.0], ""), (None, [1.0, 0.0], ""), (10, [], ""), (20, None, "")]
    found = nearest_neighbours(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0)
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found.collect()) == [(0, 1, 7, 1.5), (0, 1, 7, 2.0)]
    assert nearest_neighbours(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0
    assert nearest_neighbours(spark.createDataFrame(rows[:1], ROWS), F.lit(True)).count() == 0
