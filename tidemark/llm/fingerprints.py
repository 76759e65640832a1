"""Document fingerprints from prefix polynomial hashes.

With the modular prefix sums of a text, the hash of any span takes two array
reads.  A fingerprint keeps two selections of such hashes:

* the hashes of the text's beginnings at lengths that grow by a quarter octave.
  Equality of beginnings is monotone, so a binary search finds the longest
  beginning that two texts share;
* the smallest hashes of all spans of 16 bytes, a uniform sample of the text's
  spans, from which the share of common text follows wherever it stands.

Two fingerprints are compared without the texts.  Where both texts are at hand,
their prefix sums also give the longest common extension from any two positions,
by binary search; extended both ways from spans that the texts share, it tells
exactly how much of one text stands in the other, a short passage in a long text
included.  Equal texts have equal fingerprints.  Null texts count as empty; two empty texts are wholly alike, an
empty and a non-empty one not at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import SpanHashes, byte_values, slices, text_bytes

SPAN_BYTES = 16
SAMPLE = 48
ONE_SEED_IN = np.uint32(32)  # share of the spans from which common stretches are sought
HASHED_BYTES = 1 << 20  # texts hashed at once; a longer text is hashed alone
# Lengths of the hashed beginnings, up to 2**40 bytes.
LENGTHS = np.unique(np.round(2 ** (np.arange(161) / 4)).astype(np.int64))


class Fingerprint(NamedTuple):
    """Length in bytes, hashes of the beginnings, and the smallest span hashes in order."""

    size: int
    beginnings: np.ndarray
    sample: np.ndarray

    def __str__(self) -> str:
        return f"{self.size:x}.{self.beginnings.astype('>u4').tobytes().hex()}.{self.sample.astype('>u4').tobytes().hex()}"


def parse_fingerprint(text: str) -> Fingerprint:
    size, *parts = text.split(".")
    return Fingerprint(int(size, 16), *(np.frombuffer(bytes.fromhex(p), ">u4").astype(np.uint32) for p in parts))


class HashedTexts:
    """A column of texts under one array of prefix hashes.  ``every`` holds the hash of the span at each byte."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = text_bytes(texts)
        self.start, self.end = offsets[:-1], offsets[1:]
        self.spans = SpanHashes(byte_values(data))
        self.every = np.empty(max(0, len(data) - SPAN_BYTES + 1), np.uint32)
        for a in range(0, len(self.every), HASHED_BYTES):  # in steps, so a long text needs little more than its arrays
            at = np.arange(a, min(len(self.every), a + HASHED_BYTES))
            self.every[at] = self.short_hashes(at, at + SPAN_BYTES)

    def short_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.spans.span(start, end) >> np.uint64(32)).astype(np.uint32)

    def fingerprints(self) -> list[Fingerprint]:
        steps = np.searchsorted(LENGTHS, self.end - self.start, "right")
        text = np.repeat(np.arange(len(steps)), steps)
        number = np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)
        beginnings = self.short_hashes(self.start[text], self.start[text] + LENGTHS[number])
        out, to = [], 0
        for a, b, n in zip(self.start.tolist(), self.end.tolist(), steps.tolist()):
            own = self.every[a : max(a, b - SPAN_BYTES + 1)]
            if not len(own) and b > a:
                own = self.short_hashes(np.array([a]), np.array([b]))
            low = own
            if len(own) > 8 * SAMPLE:
                low = own[own <= np.partition(own, 4 * SAMPLE)[4 * SAMPLE]]
            low = np.unique(low)
            if len(low) < SAMPLE and len(own) > 8 * SAMPLE:
                low = np.unique(own)
            out.append(Fingerprint(b - a, beginnings[to : to + n], low[:SAMPLE]))
            to += n
        return out

    def seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the sampled spans, and keys that tell apart their texts and hashes.

        A span like the one a byte before it is left out: a run of one character needs one seed.
        """
        chosen = self.every % ONE_SEED_IN == 0
        chosen[1:] &= self.every[1:] != self.every[:-1]
        at = np.flatnonzero(chosen)
        text = np.searchsorted(self.end, at, "right")
        within = at + SPAN_BYTES <= self.end[text]
        at, text = at[within], text[within]
        return at, (text.astype(np.uint64) << np.uint64(32)) | self.every[at]


def fingerprints(texts: pa.Array) -> list[Fingerprint]:
    return HashedTexts(texts).fingerprints()


def common_extensions(a: SpanHashes, at: np.ndarray, b: SpanHashes, other: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
    """For each pair of positions, how many values from there on (or back) both sequences share, ``most`` at the most."""
    low, high = np.zeros_like(most), most.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        before, after = (middle, 0) if back else (0, middle)
        same = a.span(at - before, at + after) == b.span(other - before, other + after)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def shared_bytes(a: HashedTexts, b: HashedTexts) -> np.ndarray:
    """For each text of ``a``, how many of its bytes stand in stretches that the text of ``b`` in the same row holds too.

    Stretches are sought from the two beginnings, the two ends and the sampled spans that both texts hold, and extended
    both ways as far as they go.  Those under 16 bytes count only if they are the whole text.  A stretch of 300 bytes is
    missed once in 10,000 times.  An empty text shares nothing.
    """
    at, keys = a.seeds()
    other, other_keys = b.seeds()
    other_keys, first = np.unique(other_keys, return_index=True)
    place = np.searchsorted(other_keys, keys)
    met = place < len(other_keys)
    met[met] = other_keys[place[met]] == keys[met]
    at, other, text = at[met], other[first[place[met]]], (keys[met] >> np.uint64(32)).astype(np.int64)
    # Of the seeds in one stretch, the first is enough.
    ahead = (text[1:] == text[:-1]) & (at[1:] - at[:-1] == other[1:] - other[:-1])
    ahead[ahead] = a.spans.span(at[:-1][ahead], at[1:][ahead]) == b.spans.span(other[:-1][ahead], other[1:][ahead])
    new = np.flatnonzero(np.r_[True, ~ahead][: len(at)])
    rows = np.arange(len(a.start))
    text = np.concatenate([rows, rows, text[new]])
    at = np.concatenate([a.start, a.end, at[new]])
    other = np.concatenate([b.start, b.end, other[new]])
    on = common_extensions(a.spans, at, b.spans, other, np.minimum(a.end[text] - at, b.end[text] - other))
    back = common_extensions(a.spans, at, b.spans, other, np.minimum(at - a.start[text], other - b.start[text]), back=True)
    long = on + back >= np.minimum(SPAN_BYTES, np.maximum(1, a.end[text] - a.start[text]))
    begin, end, text = (at - back)[long], (at + on)[long], text[long]
    order = np.argsort(begin, kind="stable")
    begin, end, text = begin[order], end[order], text[order]
    reached = np.maximum.accumulate(np.r_[0, end])[:-1]  # texts follow one another, so no stretch reaches into the next one
    return np.bincount(text, np.maximum(0, end - np.maximum(begin, reached)), len(rows)).astype(np.int64)


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """About the share of text that two documents have in common, from 0 to 1."""
    if not a.size or not b.size:
        return float(a.size == b.size)
    low, high = 0, min(len(a.beginnings), len(b.beginnings))
    if high == len(a.beginnings) == len(b.beginnings) and a.size == b.size and np.array_equal(a.beginnings, b.beginnings) \
            and np.array_equal(a.sample, b.sample):
        return 1.0
    while low < high:
        middle = (low + high + 1) // 2
        if a.beginnings[middle - 1] == b.beginnings[middle - 1]:
            low = middle
        else:
            high = middle - 1
    begun = LENGTHS[low - 1] / max(a.size, b.size) if low else 0.0
    both = np.concatenate([a.sample, b.sample])
    both.sort()
    twice = both[1:] == both[:-1]
    distinct = np.r_[True, ~twice]
    least = min(SAMPLE, int(distinct.sum())) if min(len(a.sample), len(b.sample)) == SAMPLE else int(distinct.sum())
    edge = both[distinct][least - 1]
    shared = int((both[1:][twice] <= edge).sum()) / least
    return float(min(1.0, max(begun, 2 * shared / (1 + shared))))


def with_next_document(documents: DataFrame) -> DataFrame:
    """Documents dealt into ranges of ``doc_id``, each range followed by a copy of the next one's first document.

    After the last range comes the very first document.  Columns: ``part``,
    ``copy`` (true for the copies), ``place``, ``doc_id``, ``text``; sorted, with
    every range in one partition.  Documents without an id come first.
    """
    spark = documents.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = documents.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("place"), F.col("doc_id").cast("bigint").alias("doc_id"),
        "text")
    cuts = docs.agg(F.percentile_approx("place", [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    cuts = F.lit(np.unique(np.array(cuts, np.int64)).tolist()) if cuts else F.array().cast("array<bigint>")
    docs = docs.withColumn("part", F.size(F.filter(cuts, lambda c: c <= F.col("place"))))
    # One row for each range: bounded by the number of partitions.
    heads = docs.groupBy("part").agg(F.min("place").alias("head")).orderBy("part").collect()
    before = [(heads[i].head, heads[i - 1].part) for i in range(len(heads))]
    before = spark.createDataFrame(before, "head bigint, before int")
    both = docs.join(F.broadcast(before), F.col("place") == F.col("head"), "left")
    dealt = both.withColumn("to", F.explode(F.array_compact(F.array(
        F.struct(F.col("part"), F.lit(False).alias("copy")),
        F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("part"), F.lit(True).alias("copy")))))))
    return dealt.select("to.part", "to.copy", "place", "doc_id", "text").repartition("part").sortWithinPartitions(
        "part", "copy", "place", "text")


def compare_texts(rows: DataFrame, text: str, others: list[str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns, the fingerprints of ``text`` and ``others``, and how ``text`` compares with each of the others.

    ``near_<other>`` tells from the fingerprints how alike they are, ``shared_<other>`` from the texts how many bytes of
    ``text`` stand in the other one.
    """
    columns = [text, *others]
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema]
    schema = ", ".join([*kept, *(f"{c}_fingerprint string" for c in columns), *(f"near_{c} double" for c in others),
                        *(f"shared_{c} bigint" for c in others)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, HASHED_BYTES):
                hashed = HashedTexts(part[text])
                prints, shared = [hashed.fingerprints()], []
                for c in others:
                    other = HashedTexts(part[c])
                    prints.append(other.fingerprints())
                    shared.append(shared_bytes(hashed, other))
                    del other  # before the next column is hashed
                yield pa.record_batch(
                    [*(part[c] for c in keep), *(pa.array(map(str, p), pa.string()) for p in prints),
                     *(pa.array(map(likeness, prints[0], p), pa.float64()) for p in prints[1:]), *map(pa.array, shared)],
                    [*keep, *(f"{c}_fingerprint" for c in columns), *(f"near_{c}" for c in others), *(f"shared_{c}" for c in others)])

    return rows.select(*keep, *columns).mapInArrow(compare, schema)
