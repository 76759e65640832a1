"""Best-fit packing of tokenised documents into sequences of a fixed capacity.

Documents are sorted by length and sequences by the gap they have left.  From
the longest length down, every length is swept over the gaps: its documents go
to the smallest gap that holds them, one to a sequence, in the order of their
rank; the gaps are updated and the sweep repeats for those left over, and new
sequences open where no gap is wide enough.

Documents of one length are interchangeable, and a length never exceeds the
capacity.  The sweeps therefore run on counts per length, a table with at most
``capacity`` rows whatever the corpus; each document then finds its sequence
from its length and its rank among the documents of that length.  Ranks come
from the counts of each task, so no length is gathered in one place.

Defined results: null and empty texts have only the closing id; longer
documents than a sequence are cut into full pieces after a first piece with the
rest; repeated documents are packed each on its own; without documents there is
no sequence.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.session import work_dir

CAPACITY = 2048
CLOSING_ID = 0

# Splits text into the pieces that byte-pair merges never cross.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE tokenizer file, whose ids follow the order of its merges."""
    parts = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
    # Printable Latin-1 characters stand for their own byte, the others for code points from 256 on.
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in own}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(own)))}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in parts["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


LONG_BLANK = 100_000  # the faster encoder fails on white space of several times this length


def document_ids(text: str, encoding: tiktoken.Encoding, tokenizer_json: str) -> list[int]:
    """The tokenizer file's ids of a whole text."""
    if len(text) >= LONG_BLANK and re.search(rf"\s{{{LONG_BLANK}}}", text):
        return Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    return encoding.encode(text, allowed_special="all")


def cut(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, np.ndarray]]:
    """Start and ids of each piece; only the first may be shorter than the capacity."""
    first = (len(ids) - 1) % capacity + 1
    yield 0, ids[:first]
    for at in range(first, len(ids), capacity):
        yield at, ids[at : at + capacity]


_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, place bigint"


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document, numbered within their task among pieces of the same length."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(shared.value)
        task = TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        names = [c.split()[0] for c in _PIECES.split(", ")]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*document_ids(text.as_py() or "", encoding, shared.value), CLOSING_ID], "<u4")
                for piece, (start, part) in enumerate(cut(ids, capacity)):
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), task, seen[len(part)]))
                    seen[len(part)] += 1
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else
                                  [pa.array([], k) for k in kinds], names)

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(pieces, _PIECES)


class Placement(NamedTuple):
    """The pieces of one length with ranks from ``rank`` on go to the sequences from ``sequence`` on, all at ``offset``."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Placements of ``counts[length]`` pieces of every length."""
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by gap: first sequence and number of them
    open_gaps = np.zeros(capacity + 1, bool)
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            left = counts[length] - rank
            gap = length + int(np.argmax(open_gaps[length:]))
            if not open_gaps[gap]:
                number = -(-left // (capacity // length))
                gaps[gap := capacity].append((opened, number))
                opened += number
            first, number = gaps[gap].pop()
            # As many as are needed if each sequence takes all it can hold.
            taken = min(number, -(-left // (gap // length)))
            if taken < number:
                gaps[gap].append((first + taken, number - taken))
            open_gaps[gap] = bool(gaps[gap])
            placed.append(Placement(length, rank, taken, first, capacity - gap))
            gaps[gap - length].append((first, taken))
            open_gaps[gap - length] = gap > length
            rank += taken
    return placed


def pack_documents(documents: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """Per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``."""
    spark = documents.sparkSession
    path = work_dir(spark, "token-pieces")
    token_pieces(documents, tokenizer_json, capacity).write.parquet(path)
    pieces = spark.read.parquet(path)
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(best_fit(counts, capacity)), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(plan)

    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    ranked = pieces.join(by_task.select("length", "task", F.coalesce(earlier, F.lit(0)).alias("before")), ["length", "task"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, _, sequence, offset = shared.value.T
        # A piece belongs to the last placement of its length that starts at or before its rank.
        starts = (length << 48) + rank
        for batch in batches:
            number = batch["rank"].to_numpy()
            at = np.searchsorted(starts, (batch["length"].to_numpy() << 48) + number, "right") - 1
            columns = {n: batch[n] for n in batch.schema.names if n != "rank"}
            yield pa.record_batch(columns | {"sequence_id": sequence[at] + number - rank[at], "offset": offset[at]})

    return ranked.select(
        F.col("doc_id"), "piece", "start", "length", "ids_crc32", (F.col("place") + F.col("before")).alias("rank"),
    ).mapInArrow(place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file's text.  The folder defaults to the one in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_tokenizer())
