"""Prefix trie over conversations, built as a burst trie.

A conversation is a path of turn ids, 16 bytes each.  Copies are merged first,
so a conversation that a third of all rows repeat is one path.  All paths then
begin in one container under the root.  A container that holds too many turns
bursts: the turns that all of its paths share become trie heads, and its paths
move to new containers by their next turn.  The containers that are left are
sorted by path and swept once, which gives their nodes; sums over them complete
the heads.

Defined results: turns without a conversation id are left out; a null role or
text is empty; turns with an equal number are ordered by role, then text;
repeated rows are turns of their own; other columns are ignored; an empty table
gives no nodes, not even a root.  One conversation's turn ids fit in one row (40
bytes a turn), and its texts are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import stored

MOST_TURNS = 16_384  # a container with more turns bursts
ID_BYTES = 16
MOST_IDS = 1_000  # ids of equal conversations that travel in one row

NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,"
        " saved_tokens bigint, ends_sha256 string")
# A container's uppermost node also tells where it belongs: the path down to it, and the depths of the heads above.
_SWEPT = f"{NODE}, box binary, heads array<int>"


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each with an ``id`` that equal turns share and the ``bytes`` of its text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.select(
        "conv_id", F.row_number().over(order).alias("place"),
        F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")).alias("id"),
        F.octet_length("text").cast("bigint").alias("bytes"))
    gathered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "id", "bytes"))).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["bytes"].alias("bytes"))).alias("turns"))


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by path and id: those of one path become one row for every so many ids."""
    path, sizes, ids = None, None, []

    def merged() -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array([path], pa.binary()), pa.array([sizes], pa.list_(pa.int64())), pa.array([ids[0]], pa.int64()),
             pa.array([len(ids)], pa.int64()), pa.array([",".join(map(str, ids))])], ["path", "bytes", "first", "n", "ids"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        for conv_id, own_path, own_sizes in zip(batch["conv_id"].to_pylist(), batch["path"].to_pylist(), batch["bytes"].to_pylist()):
            if ids and (own_path != path or len(ids) == MOST_IDS):
                waiting.append(merged())
                ids = []
            path, sizes = own_path, own_sizes
            ids.append(conv_id)
        if waiting:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting = []
    if ids:
        yield merged()


def _burst(paths: DataFrame, most_turns: int) -> tuple[DataFrame, DataFrame | None]:
    """The paths, each with its final container, and the bursts that led there."""
    box = F.expr(f"substring(path, 1, {ID_BYTES} * top)")
    moving = paths.select("*", F.lit(0).alias("top"), F.lit(None).cast("bigint").alias("above"),
                          F.array().cast("array<int>").alias("heads")).withColumn("box", box)
    settled, bursts = [], []
    while True:
        full = (
            moving.groupBy("box").agg(
                F.sum(F.size("bytes") + 1).alias("turns"), F.min("path").alias("low"), F.max("path").alias("high"),
                F.first("bytes").alias("sizes"), F.first("top").alias("top"), F.first("above").alias("above"),
                F.first("heads").alias("heads"), F.sum("n").alias("n_convs"), F.min("first").alias("conv_id"))
            .where((F.col("turns") > most_turns) & (F.col("low") != F.col("high")))
        )

        def ids(path: str):
            return F.expr(f"transform(sequence(0, greatest(length({path}), length(low), length(high)) div {ID_BYTES}),"
                          f" i -> substring({path}, {ID_BYTES} * i + 1, {ID_BYTES}))")

        # Paths in order: what the first and the last share, all share.
        shared = F.array_position(F.zip_with(ids("low"), ids("high"), lambda a, b: a == b), False).cast("int") - 1
        full = stored(full.withColumn("depth", shared).select(
            "box", "top", "depth", "above", "heads", "n_convs", "conv_id", F.expr(f"substring(low, 1, {ID_BYTES} * depth)").alias("head"),
            # The root has no text.
            F.expr("slice(concat(array(0L), sizes), top + 1, depth - top + 1)").alias("sizes")), "bursts")
        if full.isEmpty():
            break
        bursts.append(full)
        next_place = full.select("box", F.col("depth").alias("_depth"), F.col("conv_id").alias("_above"))
        moved = stored(moving.join(next_place, "box", "left"), "containers")
        settled.append(moved.where("_depth is null").select(moving.columns))
        moving = moved.where("_depth is not null").withColumns({
            "top": F.col("_depth") + 1, "above": F.col("_above"), "heads": F.concat("heads", F.array("_depth"))})
        moving = moving.drop("_depth", "_above").withColumn("box", box)
    settled.append(moving)
    paths, heads = settled[0], bursts[0] if bursts else None
    for more in settled[1:]:
        paths = paths.unionByName(more)
    for more in bursts[1:]:
        heads = heads.unionByName(more)
    return paths, heads


def _shared_turns(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b)) // ID_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * ID_BYTES : middle * ID_BYTES] == b[low * ID_BYTES : middle * ID_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


class _Node:
    __slots__ = ("depth", "size", "conv_id", "n", "leaves", "saved", "ends", "children")

    def __init__(self, depth: int, size: int) -> None:
        self.depth, self.size = depth, size
        self.conv_id, self.n, self.leaves, self.saved = None, 0, 0, 0
        self.ends = hashlib.sha256()
        self.children: list[list] = []

    def add(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(conv_id, self.conv_id)
        self.n += n


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of every container, from paths sorted by container, path and first id.

    Open nodes are those of the current path.  A node is closed when a path leaves it, and
    its children's rows are given out then, as only then its smallest member is known.
    """
    schema = pa.schema([
        *((name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
        ("ends_sha256", pa.string()), ("box", pa.binary()), ("heads", pa.list_(pa.int32()))])
    box = last = place = ended = None
    nodes: list[_Node] = []
    out: list[list] = []

    def close(depth: int) -> None:
        """Closes the open nodes below a depth."""
        while nodes and nodes[-1].depth > depth:
            node = nodes.pop()
            node.leaves = node.leaves or 1
            node.saved += (node.n - 1) * node.size
            for child in node.children:
                child[2] = node.conv_id
            out.extend(node.children)
            row = [node.conv_id, node.depth, None, node.n, len(node.children), node.leaves, node.saved, node.ends.hexdigest(), None, None]
            if nodes:
                nodes[-1].children.append(row)
                nodes[-1].add(node.conv_id, node.n)
                nodes[-1].leaves += node.leaves
                nodes[-1].saved += node.saved
            else:
                row[2], row[8], row[9] = place[1], box, place[2]
                out.append(row)

    def close_container() -> None:
        close(-1)
        if ended:
            # Conversations that end at the head above: no node, only their ids.
            out.append([None, place[0] - 1, None, 0, 0, 0, 0, ended.hexdigest(), box, place[2]])

    def given() -> pa.RecordBatch:
        columns = list(zip(*out)) if out else [[]] * len(schema)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("box", "path", "bytes", "first", "n", "ids", "top", "above", "heads"))
        for own, path, sizes, first, n, ids, top, above, heads in zip(*columns):
            if own != box:
                close_container()
                box, last, place, ended = own, None, (top, above, heads), None
            depth = len(path) // ID_BYTES
            if depth < top:
                again, ended = ended is not None, ended or hashlib.sha256()
                ended.update((("," if again else "") + ids).encode())
                continue
            if path != last:
                shared = top - 1 if last is None else _shared_turns(last, path)
                close(shared)
                nodes.extend(_Node(d, sizes[d - 1] if d else 0) for d in range(max(shared + 1, top), depth + 1))
                nodes[-1].ends.update(ids.encode())
            else:
                nodes[-1].ends.update(("," + ids).encode())
            nodes[-1].add(first, n)
            last = path
        yield given()
        out = []
    if box is not None:
        close_container()
        yield given()


def _head_nodes(swept: DataFrame, bursts: DataFrame) -> DataFrame:
    """Nodes of the trie heads, whose sums run over all containers below them."""
    nothing = F.lit(None).cast("string")
    own = (F.col("n_convs") - 1) * F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)
    parts = swept.where("box is not null").select(
        "box", "heads", "n_leaves", "saved_tokens", F.col("conv_id").isNotNull().cast("bigint").alias("nodes"),
        F.when(F.col("conv_id").isNull(), F.col("ends_sha256")).alias("ended"))
    parts = parts.union(bursts.select(F.col("head").alias("box"), "heads", F.lit(0).cast("bigint"), own, F.lit(1).cast("bigint"), nothing))
    nearest = F.col("above_depth") == F.element_at("heads", -1)
    below = parts.withColumn("above_depth", F.explode("heads")).groupBy(
        F.expr(f"substring(box, 1, {ID_BYTES} * above_depth)").alias("head")
    ).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"),
          F.sum(F.when(nearest, F.col("nodes")).otherwise(0)).alias("children"), F.max(F.when(nearest, F.col("ended"))).alias("ended"))
    chain = bursts.join(below, "head").select("*", F.posexplode("sizes").alias("place", "size"))
    down = Window.partitionBy("head").orderBy(F.desc("place"))
    last = F.col("place") == F.col("depth") - F.col("top")
    return chain.select(
        "conv_id", (F.col("top") + F.col("place")).cast("bigint").alias("depth"),
        F.when(F.col("place") == 0, F.col("above")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.when(last, F.col("children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("below") + F.sum((F.col("n_convs") - 1) * F.col("size")).over(down)).alias("saved_tokens"),
        F.coalesce(F.when(last, F.col("ended")), F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def prefix_trie(sequences: DataFrame, most_turns: int = MOST_TURNS) -> DataFrame:
    """One row for every distinct beginning of the sequences that :func:`turn_sequences` gives, one row for each id.

    A node is named by its smallest member ``conv_id`` and its ``depth``.  ``n_convs`` counts its members,
    ``n_children`` and ``n_leaves`` the nodes under it; ``saved_tokens`` is the text that members need not repeat,
    in bytes, in its whole subtree; ``ends_sha256`` tells which conversations end here.
    """
    paths = sequences.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.unhex(F.array_join("turns.id", "")).alias("path"), F.col("turns.bytes").alias("bytes"))
    merged = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        _merge_copies, "path binary, bytes array<bigint>, first bigint, n bigint, ids string")
    placed, bursts = _burst(stored(merged, "paths"), most_turns)
    swept = stored(placed.repartition("box").sortWithinPartitions("box", "path", "first").mapInArrow(_sweep, _SWEPT), "nodes")
    nodes = swept.where("conv_id is not null").select([c.split()[0] for c in NODE.split(", ")])
    return nodes if bursts is None else nodes.unionByName(_head_nodes(swept, bursts))


def conversation_trie(conversations: DataFrame, most_turns: int = MOST_TURNS) -> DataFrame:
    """The trie of all conversations, given as rows of ``conv_id``, ``turn``, ``role`` and ``text``."""
    return prefix_trie(turn_sequences(conversations), most_turns)
