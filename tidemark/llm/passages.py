"""Removal of passages that repeat anywhere in a corpus, found by seed and extend.

Every run of ``window`` words is reduced to its anchor: the smallest hash of
the shorter word runs inside it.  Equal windows have equal anchors and
neighbouring windows mostly share theirs, so one row per anchor stands for a
whole stretch of text.  Rows meet on their anchor (the seed); each carries the
fingerprints of the windows on both sides of it, and a match extends as far as
fingerprints agree.  Matched windows that touch merge into maximal repeats, and
their words are removed.

Only anchors are shuffled, and a passage that a task has already seen is not
sent again, so a passage shared by a third of all texts costs each task one set
of rows.  Windows are told apart by 64 bits of anchor and 40 bits of
fingerprint.

Defined results: null, empty and short texts lose nothing; of equal texts all
lose the same words; both places of a repeat inside one text count; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.grouped import whole_groups
from tidemark.llm.words import Words, joined_words, mix, signed, slices

WINDOW = 35
ANCHOR_WORDS = 12
MARK_BYTES = 5

_ANCHORS = "anchor bigint, doc_id bigint, first int, size int, marks binary"
_SPANS = "doc_id bigint, first int, size int"


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """For each position the smallest of the next ``width`` values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _stretches(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of true flags; a stretch never crosses a position in ``breaks``."""
    edge = np.zeros(len(flags) + 1, bool)
    edge[breaks] = True
    edge[[0, -1]] = True
    before, after = np.r_[False, flags], np.r_[flags, False]
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def _anchor_rows(part: pa.RecordBatch, window: int, anchor_words: int) -> pa.RecordBatch:
    """A slice's anchors with their windows' fingerprints, and the repeats known from the slice alone."""
    words = Words(part["text"])
    start, prints = words.runs(window)
    runs, run_hash = words.runs(anchor_words)
    at_word = np.full(len(words) + 1, np.iinfo(np.uint64).max, np.uint64)
    at_word[runs] = run_hash
    ids = part["doc_id"].to_numpy(zero_copy_only=False)
    if not len(start):
        return pa.RecordBatch.from_pylist([], pa.schema(
            [("anchor", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int32()), ("size", pa.int32()), ("marks", pa.binary())]))
    anchor = _smallest_ahead(at_word, window - anchor_words + 1)[start]
    text = np.searchsorted(words.bounds, start, "right") - 1
    place = start - words.bounds[text]

    order = np.argsort(prints, kind="stable")
    same = prints[order][1:] == prints[order][:-1]
    later = np.zeros(len(start), bool)
    later[order[1:][same]] = True
    known = later.copy()
    known[order[:-1][same]] = True

    new_text = np.r_[True, text[1:] != text[:-1]]
    begin = np.flatnonzero(new_text | np.r_[True, anchor[1:] != anchor[:-1]])
    sent = ~np.logical_and.reduceat(later, begin)
    size = np.diff(np.r_[begin, len(start)])
    marks = prints.view(np.uint8).reshape(-1, 8)[:, :MARK_BYTES][np.repeat(sent, size)]
    begin, size = begin[sent], size[sent]
    offsets = np.r_[0, np.cumsum(size * MARK_BYTES)].astype(np.int32)
    low, high = _stretches(known, np.flatnonzero(new_text))
    # Known repeats need no partner: they travel under a key of their own and without fingerprints.
    own = mix(ids[text[low]].astype(np.int64).view(np.uint64) + low.astype(np.uint64))
    return pa.record_batch(
        [
            signed(np.r_[anchor[begin], own]),
            np.r_[ids[text[begin]], ids[text[low]]],
            np.r_[place[begin], place[low]].astype(np.int32),
            np.r_[size, high - low].astype(np.int32),
            pa.concat_arrays([
                pa.BinaryArray.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(marks))]),
                pa.nulls(len(low), pa.binary()),
            ]),
        ],
        ["anchor", "doc_id", "first", "size", "marks"],
    )


def _matched_spans(rows: pa.Table) -> pa.RecordBatch:
    """The windows that another row with the same anchor has too.  All rows of an anchor are here."""
    anchor = rows["anchor"].to_numpy()
    doc_id, first, size = (rows[c].to_numpy() for c in ("doc_id", "first", "size"))
    marks = rows["marks"].combine_chunks()
    known = np.asarray(marks.is_null())
    same = anchor[1:] == anchor[:-1]
    paired = np.flatnonzero((np.r_[False, same] | np.r_[same, False]) & ~known)
    marks = marks.take(pa.array(paired))
    data = np.frombuffer(marks.buffers()[2] or b"", np.uint8)[: int(size[paired].sum()) * MARK_BYTES].reshape(-1, MARK_BYTES)
    prints = np.zeros((len(data), 8), np.uint8)
    prints[:, :MARK_BYTES] = data
    key = mix(prints.view(np.uint64).ravel() ^ mix(np.repeat(anchor[paired].view(np.uint64), size[paired])))
    order = np.argsort(key)
    equal = key[order][1:] == key[order][:-1]
    repeated = np.zeros(len(key), bool)
    repeated[order[1:][equal]] = True
    repeated[order[:-1][equal]] = True
    begin = np.cumsum(size[paired]) - size[paired]
    low, high = _stretches(repeated, begin)
    row = np.searchsorted(begin, low, "right") - 1
    return pa.record_batch(
        [
            np.r_[doc_id[known], doc_id[paired][row]],
            np.r_[first[known], first[paired][row] + (low - begin[row])].astype(np.int32),
            np.r_[size[known], high - low].astype(np.int32),
        ],
        ["doc_id", "first", "size"],
    )


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_matched_spans, whole_groups(batches, "anchor"))


def repeated_windows(documents: DataFrame, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Stretches of repeated windows: ``doc_id``, ``first`` word of the first window, ``size`` in windows."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _anchor_rows(part, window, anchor_words)

    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(anchors, _ANCHORS)
    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_match, _SPANS)


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``doc_id``, its ``text`` of kept words joined by spaces, ``n_words`` and ``n_removed``."""
    spans = repeated_windows(documents, window).groupBy("doc_id").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("size").alias("sizes"))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(spans, "doc_id", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part["text"])
                change = np.zeros(len(words) + 1, np.int64)
                firsts, sizes = part["firsts"], part["sizes"]
                count = firsts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                begin = np.repeat(words.bounds[:-1], count) + firsts.flatten().to_numpy()
                np.add.at(change, begin, 1)
                np.add.at(change, begin + sizes.flatten().to_numpy() + window - 1, -1)
                keep = np.cumsum(change[:-1]) == 0
                total = np.diff(words.bounds)
                kept = np.diff(np.r_[0, np.cumsum(keep)][words.bounds])
                yield pa.record_batch([part["doc_id"], joined_words(words, keep), total, total - kept],
                                      ["doc_id", "text", "n_words", "n_removed"])

    return texts.mapInArrow(remove, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words and more that occur elsewhere."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
