"""Removal of lines that are nearly alike to an earlier one, by an exact set-similarity join.

A line is the set of its lower-case words.  Words are ordered by rarity, and a
line is known by the first few of them: two lines alike share at least one.
Lines that meet on such a word are compared by length, by the word's position
and by a parity sketch of their words, which has 64, 128 or 256 bits by length.
All of these only ever rule out pairs that cannot be alike.  What passes forms small groups, whose lines are
gathered and compared exactly.  A line goes if one before it, by ``doc_id`` and
place in the document, is alike, whether or not that one stays.

Rarity is counted over all lines in a table of fixed size, in which words may
share a cell.  So a word can seem more frequent than it is, never rarer: any
order that all lines agree on gives the same pairs, and a word that seems to
occur once does, and can lead to no other line.

Defined results: null texts stay null; lines without words stay; equal lines
are alike; rows without an id stay whole; ids are taken to name one text, which
may be repeated as a row; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, stored
from tidemark.llm.grouped import in_block_pairs, small_side, whole_groups
from tidemark.llm.similarity import connecting_links, later_matches, least_common, possible_pairs
from tidemark.llm.words import Words, mix, signed, slices

CELL_BITS = 22  # of the table of word counts
BLOCK_CELLS = 4096
COUNTED_BYTES = 1 << 20  # of text at once while words are counted
MOST_TOKENS = 1_000_000

# Sketches grow at these sizes, or the bits of unlike long lines would be as close as those of like ones.
HALVES, QUARTERS = 56, 112

# Two kinds of rows share these columns.  A prefix word, known by 32 bits, has its line's sketch: ``parity`` folds all bits to
# 64, ``half`` and two quarters let longer ones be rebuilt.  ``extent`` holds the line's size and the word's place.
# A line has its document's id instead of the sketch and, below zero, its own number there.
_ROWS = "token int, key bigint, parity bigint, half bigint, first bigint, second bigint, extent bigint"


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All lines of a slice of texts, with the text and the place in it that each comes from."""
    split = pc.split_pattern(texts.fill_null(""), "\n")
    count = split.value_lengths().to_numpy()
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(np.arange(len(count)), count), place, split.flatten()


def word_rarity(documents: DataFrame) -> np.ndarray:
    """How often words occur, on a scale of four steps an octave: 1 for once, and one byte for each cell of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in batches:
            for part in slices(batch, "text", COUNTED_BYTES):
                np.add.at(cells, _cells(Words(part["text"], lower=True).hashes), np.uint32(1))
        yield packed(np.flatnonzero(cells.reshape(-1, BLOCK_CELLS).any(axis=1)), cells.reshape(-1, BLOCK_CELLS))

    def packed(blocks: np.ndarray, cells: np.ndarray) -> pa.RecordBatch:
        pack = zstandard.ZstdCompressor(1).compress
        return pa.record_batch([pa.array(blocks, pa.int32()), pa.array([pack(cells[b].tobytes()) for b in blocks], pa.binary())], ["block", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        total = np.zeros(BLOCK_CELLS, np.int64)
        for counts in parts["counts"]:
            total += np.frombuffer(unpack(counts.as_py()), np.uint32)
        level = np.minimum(255, 1 + 4 * np.log2(np.maximum(total, 1))).astype(np.uint8)
        return pa.table({"block": parts["block"][:1], "level": pa.array([level.tobytes()], pa.binary())})

    counted = documents.select("text").mapInArrow(count, "block int, counts binary").groupBy("block").applyInArrow(add, "block int, level binary")
    table = np.ones((1 << CELL_BITS) // BLOCK_CELLS * BLOCK_CELLS, np.uint8).reshape(-1, BLOCK_CELLS)
    for row in counted.toArrow().to_pylist():  # a fixed number of blocks
        table[row["block"]] = np.frombuffer(row["level"], np.uint8)
    return table.reshape(-1)


def _cells(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - CELL_BITS)).astype(np.int64)


class LineSets:
    """The distinct words of lines, rarest first if their rarity is given."""

    def __init__(self, lines: pa.Array, rarity: np.ndarray | None = None) -> None:
        words = Words(lines, lower=True)
        rank = mix(words.hashes) >> np.uint64(8)
        if rarity is not None:
            rank |= rarity[_cells(words.hashes)].astype(np.uint64) << np.uint64(56)
        owner = words.text_of()
        order = np.lexsort((rank, owner))
        owner, token = owner[order], words.hashes[order]
        new = np.r_[True, (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])][: len(token)]
        self.owner, self.token = owner[new], token[new]
        self.start = np.searchsorted(self.owner, np.arange(len(lines) + 1))
        self.size = np.diff(self.start)

    def folded(self, values: np.ndarray, by: np.ufunc) -> np.ndarray:
        """One value for each line from those of its words; 0 without words."""
        out = np.zeros(len(self.size), np.uint64)
        full = np.flatnonzero(self.size)
        if len(full):
            out[full] = by.reduceat(values, self.start[full])
        return out

    def keys(self) -> np.ndarray:
        """A hash that lines with equal words share."""
        return signed(mix(self.folded(mix(self.token ^ np.uint64(0x2545F491)), np.add) + self.size.astype(np.uint64)))


def _prefix_rows(part: pa.RecordBatch, rarity: np.ndarray, percent: int) -> pa.RecordBatch:
    """The prefix words of a slice's distinct lines, and a row without a word for every line."""
    text, line, lines = _lines(part["text"])
    sets = LineSets(lines, rarity)
    keys = sets.keys()
    bits = mix(sets.token)
    quarter, bit = bits >> np.uint64(6) & np.uint64(3), np.uint64(1) << (bits & np.uint64(63))

    def sketch(chosen, least: int) -> np.ndarray:
        return signed(sets.folded(np.where(chosen, bit, np.uint64(0)), np.bitwise_xor) * (sets.size > least).astype(np.uint64))

    sketches = sketch(True, 0), sketch(quarter & np.uint64(1) == 0, HALVES), sketch(quarter == 0, QUARTERS), sketch(quarter == 1, QUARTERS)
    worded = np.flatnonzero(sets.size)
    chosen = np.zeros(len(keys), bool)
    chosen[worded[np.unique(keys[worded], return_index=True)[1]]] = True
    place = np.arange(len(sets.token)) - sets.start[sets.owner]
    length = sets.size - least_common(sets.size, percent) + 1
    sent = np.flatnonzero(chosen[sets.owner] & (place < length[sets.owner]))
    sent = sent[rarity[_cells(sets.token[sent])] > 1]
    owner = sets.owner[sent]
    ids = part["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    worded = worded[ids[text[worded]]]
    doc_id = part["doc_id"].fill_null(0).to_numpy()[text[worded]]
    # Rows of lines only pass through, spread by document.
    token = np.r_[sets.token[sent], mix(doc_id.view(np.uint64))].astype(np.uint32).view(np.int32)
    none = np.zeros(len(worded), np.int64)
    return pa.record_batch(
        [token, np.r_[keys[owner], keys[worded]], np.r_[sketches[0][owner], doc_id], *(np.r_[s[owner], none] for s in sketches[1:]),
         np.r_[sets.size[owner] << 32 | place[sent], -1 - line[worded]]],
        [c.split()[0] for c in _ROWS.split(", ")],
    )


def _differing_bits(parity: np.ndarray, half: np.ndarray, first: np.ndarray, second: np.ndarray, least: int) -> np.ndarray:
    """Bits that differ between the longer sketches that lines over ``least`` words have."""
    parts = [half, parity ^ half] if least == HALVES else [first, half ^ first, second, parity ^ half ^ second]
    return sum(np.bitwise_count(p).astype(np.int64) for p in parts)


def _lines_and_pairs(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """The rows of lines, and links between lines that share a prefix word and pass the filters."""
    token, key, value, half, first, second, extent = (rows[c.split()[0]].to_numpy() for c in _ROWS.split(", "))
    lines, words = np.flatnonzero(extent < 0), np.flatnonzero(extent >= 0)
    size, place = extent[words] >> 32, extent[words] & 0xFFFFFFFF
    parity, half, first, second = (c[words].view(np.uint64) for c in (value, half, first, second))

    def passes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        # What rules out most pairs comes first, for all of them at once.
        both = size[a] + size[b]
        found = np.bitwise_count(parity[a] ^ parity[b]) * np.int64(100 + percent) <= (100 - percent) * both
        at = np.nonzero(found)
        a, b = (np.broadcast_to(rows, found.shape)[at] for rows in (a, b))
        both, least, most = size[a] + size[b], np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
        shared = 1 + np.minimum(size[a] - place[a] - 1, size[b] - place[b] - 1) + np.minimum(place[a], place[b])
        right = (100 * least >= percent * most) & (shared * (100 + percent) >= percent * both)
        for longer in (HALVES, QUARTERS):
            left = np.flatnonzero(right & (least > longer))
            differ = _differing_bits(*(c[a[left]] ^ c[b[left]] for c in (parity, half, first, second)), longer)
            right[left] = differ * (100 + percent) <= (100 - percent) * both[left]
        found[at] = right
        return found

    pairs = connecting_links(possible_pairs(token[words], key[words], passes))
    none = pa.nulls(len(lines), pa.int64()), pa.nulls(len(pairs), pa.int64())
    return pa.record_batch(
        [np.r_[key[lines], pairs[:, 0]], pa.concat_arrays([none[0], pa.array(np.ascontiguousarray(pairs[:, 1]))]),
         pa.concat_arrays([pa.array(value[lines]), none[1]]),
         pa.concat_arrays([pa.array((-1 - extent[lines]).astype(np.int32)), none[1].cast(pa.int32())])],
        ["a", "b", "doc_id", "line"])


def repeated_lines(documents: DataFrame, percent: int = 80, most_tokens: int = MOST_TOKENS) -> DataFrame:
    """``doc_id`` and ``line`` (from 0) of every line that an earlier one is alike to."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rarity = spark.sparkContext.broadcast(word_rarity(texts))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _prefix_rows(part, rarity.value, percent)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "token"):
            yield _lines_and_pairs(rows, percent)

    rows = texts.mapInArrow(prefixes, _ROWS).repartition("token").sortWithinPartitions("token")
    met = rows.mapInArrow(pairs, "a bigint, b bigint, doc_id bigint, line int")
    met = stored(met, "lines")
    lines = met.where("b is null").select("doc_id", "line", F.col("a").alias("key"))
    firsts = lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    groups = connected_components(met.where("b is not null").select("a", "b")).withColumnRenamed("id", "key")

    named = stored(firsts.join(groups, "key").select("key", "component", "first.*"), "candidates")
    wanted = named.groupBy("doc_id").agg(F.collect_list(F.struct("line", "key", "component")).alias("wanted"))
    wanted = small_side(stored(wanted, "wanted"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids, found, bodies = [], [], []
                for doc_id, text, own in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), part["wanted"].to_pylist()):
                    own_lines = (text or "").split("\n")
                    for w in own:
                        if w["line"] < len(own_lines):
                            ids.append(doc_id)
                            found.append(w)
                            bodies.append(own_lines[w["line"]])
                line_sets = LineSets(pa.array(bodies, pa.string()))
                right = line_sets.keys() == np.array([w["key"] for w in found], np.int64)
                tokens = [line_sets.token[a:b].tobytes() for a, b in zip(line_sets.start[:-1], line_sets.start[1:])]
                yield pa.record_batch(
                    [pa.array([w["component"] for w in found], pa.int64()), pa.array([w["key"] for w in found], pa.int64()),
                     pa.array(ids, pa.int64()), pa.array([w["line"] for w in found], pa.int32()), pa.array(tokens, pa.binary())],
                    ["component", "key", "doc_id", "line", "tokens"]).filter(pa.array(right, pa.bool_()))

    gathered = texts.join(wanted, "doc_id").mapInArrow(
        sets, "component bigint, key bigint, doc_id bigint, line int, tokens binary")
    blocks = named.groupBy("component").agg(F.ceil(F.count("*") * 64 / most_tokens).cast("int").alias("blocks"))
    gathered = in_block_pairs(gathered.join(blocks, "component"), "key")

    def match(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("line", "ascending")])
        keys = table["key"].to_numpy()
        order = np.sort(np.unique(keys, return_index=True)[1])
        tokens = [np.frombuffer(t, np.uint64) for t in table["tokens"].take(pa.array(order)).to_pylist()]
        return pa.table({"key": keys[order][later_matches(tokens, percent)]})

    matched = gathered.groupBy("component", "low", "high").applyInArrow(match, "key bigint").distinct()
    known = firsts.join(matched.withColumn("matched", F.lit(True)), "key", "left")
    return lines.join(known, "key").where("matched or struct(doc_id, line) <> first").select("doc_id", "line").distinct()


def remove_repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents, all columns as they are, without repeated lines in ``text``; ``_gone`` tells how many went."""
    gone = repeated_lines(documents, percent).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_lines"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_lines", i))
    joined = documents.join(gone, F.col("doc_id") == F.col("_id"), "left")
    return joined.withColumns({
        "text": F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        "_gone": F.coalesce(F.size("_lines"), F.lit(0)),
    }).select(*documents.columns, "_gone")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines left that no earlier line is alike to, and how many went."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(documents).select("doc_id", "text", F.col("_gone").cast("bigint").alias("n_removed"))
