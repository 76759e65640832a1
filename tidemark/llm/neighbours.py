"""Nearest neighbours of vectors by multi-index hashing.

A rotation learned from a sample turns vectors into binary codes.  A code is cut
into substrings and every substring has its own index.  If two codes differ in
at most so many bits, some substring differs in at most its share of them, so
looking up the few nearby values of each substring retrieves every code within
that radius.  What is retrieved is ranked by its true distance.

The radius is learned too: it is the least one within which the sample's true
neighbours lie.  Real embeddings have near neighbours and a small radius;
vectors spread evenly over a sphere have none, and their radius takes in a
large share of all codes.  Queries with too few codes in reach are asked again
without a limit.

Equal vectors are indexed once, with the ids that an answer can need.  The index
is dealt over all tasks.  Queries come in blocks of a fixed size, each sent to
every task once.

Defined results: vectors that are null, all zero or hold a null or an infinite
or undefined component take no part, nor do those of another length than most;
rows that repeat an id are candidates of their own, but never for a query of that
id; equal distances are ranked by id; an empty table gives no rows; other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import stored

SAMPLE_ROWS = 16_384  # vectors that the rotation and the radius are learned from
SAMPLE_QUERIES = 512
SAMPLE_RECALL = 0.97  # share of the sample's neighbours within the radius
CODE_BITS, SUBSTRING_BITS = 64, 16
BLOCK_BYTES = 16 << 20  # query vectors that every task gets at once
INDEX_BYTES = 32 << 20  # vectors that a task indexes at once

_VALUES = np.arange(1 << SUBSTRING_BITS, dtype=np.uint64)
_BY_WEIGHT = np.argsort(np.bitwise_count(_VALUES), kind="stable").astype(np.int64)
_WEIGHTS = np.searchsorted(np.bitwise_count(_VALUES)[_BY_WEIGHT], np.arange(SUBSTRING_BITS + 2))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and the ``vector``, in double precision, of all rows that can be compared."""
    vectors = embeddings.where("vec_id is not null").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    # A null component makes the test null, which leaves the row out as well.
    vectors = vectors.where(F.forall("vector", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    length = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return vectors.where(F.size("vector") == (length.size if length else 0))


@dataclass
class Encoder:
    """Signs of rotated vectors as 64-bit codes, and the radius that holds their neighbours."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        bits = np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1, bitorder="little")
        return np.ascontiguousarray(bits).view(np.uint64)[:, 0]

    @classmethod
    def learn(cls, sample: np.ndarray, neighbours: int, recall: float = SAMPLE_RECALL, rounds: int = 30) -> Encoder:
        """Turns the sample so that its vectors lie close to the corners that their signs name."""
        random = np.random.default_rng(7)
        mean = sample.mean(axis=0)
        centred, size = sample - mean, sample.shape[1]
        # More bits than components, or fewer: rows or columns of a larger rotation.
        turn = np.linalg.qr(random.normal(size=(max(size, CODE_BITS),) * 2))[0][:size, :CODE_BITS]
        for _ in range(rounds if len(sample) > 1 else 0):
            left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ turn), full_matrices=False)
            turn = left @ right
        found = cls(mean, turn, CODE_BITS)
        codes = found.codes(sample)
        asked = random.permutation(len(sample))[:SAMPLE_QUERIES]
        distance = (sample**2).sum(axis=1) - 2 * sample[asked] @ sample.T
        distance[np.arange(len(asked)), asked] = np.inf
        count = min(neighbours, len(sample) - 1)
        if count:
            nearest = np.argpartition(distance, count - 1, axis=1)[:, :count]
            bits = np.sort(np.bitwise_count(codes[asked][:, None] ^ codes[nearest]), axis=None)
            found.radius = int(bits[min(len(bits) - 1, int(recall * len(bits)))])
        return found


class MultiIndex:
    """Codes listed by the value of each of their substrings."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.tables = []
        for at in range(0, CODE_BITS, SUBSTRING_BITS):
            part = (codes >> np.uint64(at)) & np.uint64((1 << SUBSTRING_BITS) - 1)
            order = np.argsort(part, kind="stable")
            self.tables.append((order, np.searchsorted(part[order], np.arange((1 << SUBSTRING_BITS) + 1, dtype=np.uint64))))

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Positions of all codes that differ from this one in at most ``radius`` bits."""
        share, more = divmod(radius, len(self.tables))
        reached = np.zeros(len(self.codes), bool)
        for number, (order, start) in enumerate(self.tables):
            # If the first ones differ in over their share, and the others in as much, the codes differ in over the radius.
            reach = min(share if number <= more else share - 1, SUBSTRING_BITS)
            if reach < 0:
                continue
            value = int(code >> np.uint64(number * SUBSTRING_BITS)) & ((1 << SUBSTRING_BITS) - 1)
            values = _BY_WEIGHT[: _WEIGHTS[reach + 1]] ^ value
            begin, count = start[values], start[values + 1] - start[values]
            begin, count = begin[count > 0], count[count > 0]
            reached[order[np.arange(count.sum()) + np.repeat(begin - (np.cumsum(count) - count), count)]] = True
        found = np.flatnonzero(reached)
        return found[np.bitwise_count(self.codes[found] ^ code) <= radius]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest(index: DataFrame, queries: DataFrame, encoder: Encoder, radius: int, k: int) -> DataFrame:
    """For one block of distinct query vectors, each index part's nearest ids within the radius."""
    asked = queries.select("query", "vector").toArrow().combine_chunks()
    names, vectors = asked["query"].to_numpy(), _matrix(asked["vector"].combine_chunks())
    sent = queries.sparkSession.sparkContext.broadcast((names, vectors, encoder.codes(vectors), encoder))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, vectors, codes, encoder = sent.value
        best: list[list[tuple[float, int]]] = [[] for _ in names]

        def look_up(part: pa.Table) -> None:
            ids, own = part["ids"].to_pylist(), _matrix(part["vector"].combine_chunks())
            codes_index = MultiIndex(encoder.codes(own))
            for number, (vector, code) in enumerate(zip(vectors, codes)):
                found = codes_index.within(code, radius)
                if not len(found):
                    continue
                distance = np.sqrt(((own[found] - vector) ** 2).sum(axis=1))
                if len(found) > k:
                    # All that are as near as the last one stay, as ids settle ties.
                    kept = distance <= np.partition(distance, k - 1)[k - 1]
                    found, distance = found[kept], distance[kept]
                near = [(d, i) for d, at in zip(distance.tolist(), found.tolist()) for i in ids[at]]
                best[number] = sorted(best[number] + near)[:k]

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size >= INDEX_BYTES:
                look_up(pa.Table.from_batches(waiting))
                waiting, size = [], 0
        if size:
            look_up(pa.Table.from_batches(waiting))
        owner = [q for q, near in zip(names.tolist(), best) for _ in near]
        yield pa.record_batch([pa.array(owner, pa.int64()), pa.array([d for near in best for d, _ in near], pa.float64()),
                               pa.array([i for near in best for _, i in near], pa.int64())], ["query", "score", "vec_id"])

    return index.select("vector", "ids").mapInArrow(search, "query bigint, score double, vec_id bigint")


def nearest_neighbours(embeddings: DataFrame, is_query, k: int = 10, sample_rows: int = SAMPLE_ROWS,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and Euclidean ``score`` of the ``k`` rows nearest to each row for which ``is_query`` holds."""
    spark = embeddings.sparkSession
    vectors = stored(usable_vectors(embeddings), "vectors").withColumn("key", F.xxhash64("vector"))
    # An answer never needs more of a vector's ids than these, one of which may be the query's own.
    first_ids = F.row_number().over(Window.partitionBy("key", "vector").orderBy("vec_id")) <= k + 1
    distinct = vectors.select("*", first_ids.alias("kept")).where("kept").groupBy("key", "vector").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids"))
    index = stored(distinct.select("vector", "ids"), "index")
    rows = index.count()
    if not rows:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    drawn = index.where(F.pmod(F.xxhash64("vector", F.lit(1)), F.lit(1 << 30)) < (1 << 30) * sample_rows / rows).limit(2 * sample_rows)
    sample = (drawn if rows > 1 else index).select("vector").toArrow()
    encoder = Encoder.learn(_matrix((sample if len(sample) else index.limit(1).select("vector").toArrow())["vector"].combine_chunks()), k)

    asking = vectors.where(is_query)
    # Stored, as these numbers would be dealt anew each time.
    numbered = stored(asking.select("key", "vector").distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    waiting = numbered.select("query", "vector")
    found = None
    for radius in sorted({encoder.radius, CODE_BITS}):
        blocks = -(-waiting.count() * 8 * len(encoder.mean) // block_bytes)
        for block in range(blocks):
            asked = waiting.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block)
            part = _nearest(index, asked, encoder, radius, k + 1)
            ranked = part.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
            part = stored(ranked.select("query", F.slice("near", 1, k + 1).alias("near")), "near")
            found = part if found is None else found.unionByName(part)
        if found is None or radius == CODE_BITS:
            break
        complete = found.where(F.size("near") > k)
        waiting, found = stored(waiting.join(complete.select("query"), "query", "left_anti"), "queries"), complete
    if found is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    named = asking.select("key", "vector", F.col("vec_id").alias("query_id")).join(numbered, ["key", "vector"]).join(found, "query")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return named.select("query_id", F.posexplode(others).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")


def hundredth_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by id."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
