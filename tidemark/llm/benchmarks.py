"""Search for benchmark passages in a corpus with Wu-Manber multi-pattern matching over words.

The patterns are all runs of ``window`` consecutive words of the benchmark
items (an item with fewer words is one pattern).  The search works on word
hashes: a table of shifts, looked up by the last two words of the current
position, says how far a text can be skipped; where it says zero, the patterns
filed under those two words are compared word by word.

Nothing of the corpus texts is shuffled.  The index that the executors hold has at
most ``most_words`` patterns, about 100 bytes each.  A larger benchmark is dealt
into parts of whole items, and the corpus is searched for one part after another;
what each pass found is written next to the texts, so the result is the same.

Defined results: null and empty texts, and texts without words, have no words
and no hits; null or wordless items match nothing; an item given twice counts
once; words of an item without an id are hits, though no item is named; an empty benchmark matches nothing; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import stored
from tidemark.llm.words import LETTERS_DIGITS, Words, slices

WINDOW = 10
MOST_WORDS = 2_000_000  # of the benchmark, searched for in one pass
SHIFT_SLOTS = 1 << 18
LANE = 512


class PatternsOfOneLength:
    """Shift table and suffix buckets of the patterns with ``length`` words.

    Pattern ``i`` comes from the ``items`` between ``bounds[i]`` and ``bounds[i + 1]``.
    """

    def __init__(self, rows: np.ndarray, items: np.ndarray, bounds: np.ndarray) -> None:
        self.length = rows.shape[1]
        self.tail = min(2, self.length)
        self.shift = np.full(SHIFT_SLOTS, self.length - self.tail + 1, np.int32)
        for last in range(self.tail - 1, self.length):
            slots = self._block(rows[:, last - self.tail + 1], rows[:, last]) % np.uint64(SHIFT_SLOTS)
            np.minimum.at(self.shift, slots.astype(np.int64), self.length - 1 - last)
        suffix = self._block(rows[:, -self.tail], rows[:, -1])
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.rows, self.number = suffix[order], rows[order], order
        self.items, self.bounds = items, bounds

    def _block(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return last if self.tail == 1 else first * np.uint64(0x9E3779B97F4A7C15) ^ last

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Last word and pattern number of every occurrence."""
        ends, found = [], []
        h = words.hashes
        for at in self._candidates(words):
            suffix = self._block(h[at - self.tail + 1], h[at])
            low, high = np.searchsorted(self.suffix, suffix), np.searchsorted(self.suffix, suffix, "right")
            while len(at := at[keep := low < high]):
                low, high = low[keep], high[keep]
                same = np.ones(len(at), bool)
                for back in range(self.length):
                    same &= h[at - back] == self.rows[low, -1 - back]
                ends.append(at[same])
                found.append(self.number[low[same]])
                low = low + 1
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *ends]), np.concatenate([none, *found])

    def _candidates(self, words: Words) -> Iterator[np.ndarray]:
        """Positions that the shift table cannot skip.  Texts are swept in lanes of equal length, all at once."""
        h = words.hashes
        first, stop = words.bounds[:-1] + self.length - 1, words.bounds[1:]
        lanes = np.maximum(0, -(-(stop - first) // LANE))
        text = np.repeat(np.arange(len(lanes)), lanes)
        number = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = first[text] + number * LANE
        end = np.minimum(at + LANE, stop[text])
        while len(at):
            slots = self._block(h[at - self.tail + 1], h[at]) % np.uint64(SHIFT_SLOTS)
            shift = self.shift[slots.astype(np.int64)]
            if len(stay := at[shift == 0]):
                yield stay
            at = at + np.maximum(shift, 1)
            inside = at < end
            at, end = at[inside], end[inside]


class BenchmarkIndex:
    """All patterns of a benchmark, by length."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, window: int = WINDOW) -> None:
        words = Words(texts, LETTERS_DIGITS, lower=True)
        self.names = sorted({i for i in item_ids if i is not None})
        codes = {name: code for code, name in enumerate(self.names)}
        code = np.array([codes.get(i, len(codes)) for i in item_ids], np.uint64)
        count = np.diff(words.bounds)
        length = np.minimum(window, count)
        self.groups = []
        for size in np.unique(length[length > 0]).tolist():
            own = np.flatnonzero(length == size)
            runs = count[own] - size + 1
            first = np.arange(runs.sum()) + np.repeat(words.bounds[own] - (np.cumsum(runs) - runs), runs)
            rows = np.column_stack([words.hashes[first[:, None] + np.arange(size)], np.repeat(code[own], runs)])
            rows = np.unique(rows, axis=0)
            new = np.flatnonzero(np.r_[True, (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)])
            self.groups.append(PatternsOfOneLength(
                np.ascontiguousarray(rows[new, :-1]), rows[:, -1].astype(np.int32), np.r_[new, len(rows)]))

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
        """Where each text's words begin and end, which words lie in an occurrence, and the items found in each text."""
        words = Words(texts, LETTERS_DIGITS, lower=True)
        change = np.zeros(len(words) + 1, np.int64)
        items: list[set[int]] = [set() for _ in range(len(texts))]
        for group in self.groups:
            end, pattern = group.find(words)
            np.add.at(change, end - group.length + 1, 1)
            np.add.at(change, end + 1, -1)
            text = np.searchsorted(words.bounds, end, "right") - 1
            for t, p in set(zip(text.tolist(), pattern.tolist())):
                items[t].update(group.items[group.bounds[p] : group.bounds[p + 1]].tolist())
        nameless = len(self.names)
        return words.bounds, np.cumsum(change[:-1]) > 0, [[self.names[i] for i in sorted(x - {nameless})] for x in items]


def benchmark_parts(benchmark: DataFrame, most_words: int = MOST_WORDS) -> list[DataFrame]:
    """The items with a text, dealt by hash into parts of about half of ``most_words`` if they hold more than that."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("body")).dropna(subset="body")
    words = items.agg(F.sum(F.regexp_count("body", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    if words <= most_words:
        return [items]
    parts = -(-2 * words // most_words)
    return [items.where(F.pmod(F.xxhash64("item", "body"), F.lit(parts)) == part) for part in range(parts)]


def build_index(items: DataFrame, window: int = WINDOW) -> BenchmarkIndex:
    """The search index of one part of a benchmark."""
    rows = items.toArrow()
    return BenchmarkIndex(rows["item"].to_pylist(), rows["body"].combine_chunks(), window)


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_words: int = MOST_WORDS) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside benchmark passages, and the ``items`` they come from."""
    context = documents.sparkSession.sparkContext

    def search(rows: DataFrame, part: DataFrame, last: bool) -> DataFrame:
        index = context.broadcast(build_index(part, window))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in slices(batch, "text"):
                    bounds, hit, items = index.value.search(texts["text"])
                    earlier = zip(texts["hit"].to_pylist(), texts["items"].to_pylist())
                    for i, (bits, names) in enumerate(earlier):
                        if bits is not None:
                            own = hit[bounds[i] : bounds[i + 1]]
                            own |= np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own)).view(bool)
                            items[i] = sorted({*items[i], *names})
                    items = pa.array(items, pa.list_(pa.string()))
                    if last:
                        hits = np.diff(np.r_[0, np.cumsum(hit)][bounds])
                        yield pa.record_batch([texts["doc_id"], np.diff(bounds), hits, items], ["doc_id", "n_words", "n_hit", "items"])
                    else:
                        bits = [np.packbits(hit[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                        yield pa.record_batch(
                            [texts["doc_id"], texts["text"], pa.array(bits, pa.binary()), items], ["doc_id", "text", "hit", "items"])

        return rows.mapInArrow(find, "doc_id bigint, n_words bigint, n_hit bigint, items array<string>" if last else rows.schema)

    rows = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text",
        F.lit(None).cast("binary").alias("hit"), F.lit(None).cast("array<string>").alias("items"))
    *parts, last = benchmark_parts(benchmark, most_words)
    for part in parts:
        rows = stored(search(rows, part, last=False), "searched")
    return search(rows, last, last=True)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_words: int = MOST_WORDS) -> DataFrame:
    """The documents, all columns as they are, without those that hold a benchmark passage."""

    def clean(rows: DataFrame, part: DataFrame) -> DataFrame:
        index = rows.sparkSession.sparkContext.broadcast(build_index(part, window))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in slices(batch, "text"):
                    bounds, hit, _ = index.value.search(texts["text"])
                    yield texts.filter(pa.array(np.diff(np.r_[0, np.cumsum(hit)][bounds]) == 0))

        return rows.mapInArrow(search, rows.schema)

    *parts, last = benchmark_parts(benchmark, most_words)
    for part in parts:
        documents = stored(clean(documents, part), "searched")
    return clean(documents, last)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many of their words, and from which items."""
    found = find_benchmark_passages(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
