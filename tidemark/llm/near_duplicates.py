"""Near-duplicate documents by an exact Jaccard join of their word shingles.

1. Documents become sets of shingle hashes.  Equal sets are one class from here
   on, known by a hash of the set.
2. Of each set only a prefix in hash order is shuffled, long enough that two
   similar sets share several prefix tokens.  Classes that share too few with
   others are done.  What is left are sets made of repeated text.
3. Classes that share a prefix token are linked if their sizes and their parity
   sketches allow them to be alike: the cells in which two sketches differ are
   never more than the tokens in which the sets do.  Linked classes form small
   groups, whose texts are gathered and compared.  A pair is compared only if it shares prefix tokens
   under every one of several token orders, as rare tokens decide.
4. Connected components of the found links give each document its group.

Rows are told apart by a number that is stored with them first, so ids may be
missing or repeated.

A token that one task sees in many documents is sent once.  A group beyond
``most_tokens`` is dealt into blocks and every two blocks meet in a task of
their own, so no task holds more than two blocks, and no pair is left out.

Defined results: null, empty and wordless texts have no shingles and belong to
themselves; equal texts belong together; a text shorter than a shingle is one
shingle; documents without an id link others and are linked, but a group is named
by them only if none of it has an id, and then by null; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, stored
from tidemark.llm.grouped import in_block_pairs, small_side, whole_groups
from tidemark.llm.similarity import least_common, possible_pairs, spanning_links
from tidemark.llm.words import Words, mix, signed, slices

ALONE, PAIRED, FOLLOWER, DOCUMENT = range(4)
MOST_TOKENS = 2_000_000
SKETCH_BYTES = 64
SPARE = 7  # one more shared prefix token is asked for with every so many tokens of a set


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted.  A shorter text is one shingle."""
    words = Words(texts, lower=True)
    first, hashes = words.runs(width)
    bounds = np.searchsorted(first, words.bounds)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    count = np.diff(words.bounds)
    for size in range(1, width):
        if len(short := np.flatnonzero(count == size)):
            at, whole = words.runs(size)
            for text, h in zip(short, whole[np.searchsorted(at, words.bounds[short])]):
                sets[text] = np.array([h])
    return sets


def set_key(tokens: np.ndarray) -> int:
    """A hash that equal sets share."""
    total = np.add.reduce(mix(tokens ^ np.uint64(0x51ED270B)), initial=np.uint64(len(tokens)))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def parity_sketch(tokens: np.ndarray) -> bytes:
    """For each of 512 cells whether an odd number of tokens falls in it."""
    cells = np.bincount((mix(tokens) % np.uint64(8 * SKETCH_BYTES)).astype(np.int64), minlength=8 * SKETCH_BYTES)
    return np.packbits((cells & 1).astype(bool)).tobytes()


def _prefix_rows(part: pa.RecordBatch, width: int, percent: int) -> pa.RecordBatch:
    """Prefix tokens of a slice's sets, and a row for each document."""
    sets = shingle_sets(part["text"], width)
    keys = np.array([set_key(s) for s in sets], np.int64)
    sizes = np.array([len(s) for s in sets], np.int32)
    distinct = np.unique(keys, return_index=True)[1]
    distinct = distinct[sizes[distinct] > 0]
    prefixes = [sets[i][: len(sets[i]) - least_common(len(sets[i]), percent) + max(1, len(sets[i]) // SPARE)] for i in distinct]
    token = np.concatenate([np.zeros(0, np.uint64), *prefixes])
    owner = np.repeat(distinct, [len(p) for p in prefixes])
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    same = token[1:] == token[:-1]
    before, after = np.r_[False, same][: len(token)], np.r_[same, False][: len(token)]
    kind = np.where(before, FOLLOWER, np.where(after, PAIRED, ALONE)).astype(np.int32)
    return pa.record_batch(
        [
            pa.concat_arrays([pa.array(signed(token)), part["_row"]]),
            pa.concat_arrays([pa.nulls(len(token), pa.int64()), part["doc_id"]]),
            np.r_[keys[owner], keys], np.r_[sizes[owner], sizes],
            np.r_[kind, np.full(len(keys), DOCUMENT, np.int32)],
            pa.concat_arrays([pa.nulls(len(token), pa.binary()), pa.array(map(parity_sketch, sets), pa.binary())]),
        ],
        ["token", "doc_id", "key", "size", "kind", "sketch"],
    )


def _candidate_groups(shared: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``component`` of classes that may be alike, from the prefix tokens that classes share."""
    needed = F.greatest(F.lit(1), F.floor(F.ceil(F.col("size") * percent / 100) / SPARE))
    likely = shared.groupBy("key", "size").agg(F.count("*").alias("n")).where(F.col("n") >= needed).select("key")
    likely = sketches.join(likely, "key").groupBy("key").agg(F.first("sketch").alias("sketch"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "token"):
            size = rows["size"].to_numpy().astype(np.int64)
            sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(-1, SKETCH_BYTES // 8)

            def passes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                differ = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=-1, dtype=np.int64)
                return (100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])) & (
                    differ * (100 + percent) <= (100 - percent) * (size[a] + size[b]))

            found = possible_pairs(rows["token"].to_numpy(), rows["key"].to_numpy(), passes)
            yield pa.record_batch([np.ascontiguousarray(found[:, 0]), np.ascontiguousarray(found[:, 1])], ["a", "b"])

    tokens = shared.join(likely, "key").select("token", "key", "size", "sketch")
    return connected_components(tokens.repartition("token").sortWithinPartitions("token").mapInArrow(pairs, "a bigint, b bigint"))


def _numbered(documents: DataFrame) -> DataFrame:
    """The documents with a unique number ``_row``, stored so that every later read finds the same one."""
    return stored(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def _labelled(numbered: DataFrame, width: int, percent: int, most_tokens: int) -> DataFrame:
    """``row``, ``doc_id`` and ``n_shingles`` of every numbered document, and the ``label`` that its group shares."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _prefix_rows(part, width, percent)

    texts = numbered.select("_row", F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = texts.mapInArrow(prefixes, "token bigint, doc_id bigint, key bigint, size int, kind int, sketch binary")
    # Rows that need no partner are kept off their token's group, which then holds one row for each slice of texts at most.
    rows = rows.withColumn("route", F.when(F.col("kind") >= FOLLOWER, F.col("key")))
    group = Window.partitionBy("token", "route")
    met = rows.withColumn("met", F.min("key").over(group) != F.max("key").over(group)).where(f"met or kind <> {ALONE}")
    met = stored(met.select("token", "doc_id", "key", "size", "kind", "sketch"), "shared-tokens")

    classed = met.where(F.col("kind") == DOCUMENT).select(F.col("token").alias("row"), "doc_id", "key", "size")
    groups = _candidate_groups(met.where(F.col("kind") != DOCUMENT).select("token", "key", "size").distinct(),
                               met.where(F.col("kind") == DOCUMENT).select("key", "sketch"), percent)

    # One document stands for each class; its text gives the set again.
    named = classed.join(groups.withColumnRenamed("id", "key"), "key").groupBy("key", "component", "size").agg(
        F.min("row").alias("_row"))
    blocks = named.groupBy("component").agg(F.ceil(F.sum("size") / most_tokens).cast("int").alias("blocks"))
    named = small_side(stored(named.join(blocks, "component").select("_row", "key", "component", "blocks"), "candidates"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                tokens = pa.array([s.tobytes() for s in shingle_sets(part["text"], width)], pa.binary())
                yield pa.record_batch([part["component"], part["blocks"], part["key"], tokens],
                                      ["component", "blocks", "key", "tokens"])

    gathered = texts.join(named, "_row").select(
        "component", "blocks", "key", "text").mapInArrow(sets, "component bigint, blocks int, key bigint, tokens binary")
    gathered = in_block_pairs(gathered, "key")

    def link(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        order = np.unique(keys, return_index=True)[1]
        tokens = [np.frombuffer(table["tokens"][i].as_py(), np.uint64) for i in order.tolist()]
        pairs = np.array(list(spanning_links(tokens, percent)), np.int64).reshape(-1, 2)
        return pa.table({"a": keys[order][pairs[:, 0]], "b": keys[order][pairs[:, 1]]})

    links = gathered.groupBy("component", "low", "high").applyInArrow(link, "a bigint, b bigint")
    alike = connected_components(links)

    return classed.join(alike.withColumnRenamed("id", "key"), "key", "left").select(
        "row", "doc_id", F.col("size").cast("bigint").alias("n_shingles"), F.coalesce("component", "key").alias("label"))


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80, most_tokens: int = MOST_TOKENS) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of its group."""
    labelled = _labelled(_numbered(documents.select("doc_id", "text")), width, percent, most_tokens)
    smallest = labelled.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "label").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns as they are, with one row of each group of near-duplicates: the first with its smallest id."""
    numbered = _numbered(documents)
    labelled = _labelled(numbered, width, percent, MOST_TOKENS).where("n_shingles > 0")
    kept = labelled.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("kept"))
    away = labelled.join(kept, "label").where("row <> kept").select(F.col("row").alias("_row"))
    return numbered.join(away, "_row", "left_anti").drop("_row")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are alike to 85 percent."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=4, percent=85)
