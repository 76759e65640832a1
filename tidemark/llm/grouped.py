"""Rows grouped by a key: whole groups from a sorted stream, and large groups dealt into blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that hold all rows of each of their keys, from batches sorted by that key.

    The last key of a batch waits for the next one.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or waiting and waiting[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)]).combine_chunks()
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def in_block_pairs(rows: DataFrame, key: str) -> DataFrame:
    """Rows of a group with ``blocks`` over 1, each dealt to a block and repeated for every other one.

    ``low`` and ``high`` name the two blocks that meet.  Any two rows of a group
    meet in at least one pair of blocks, and no pair holds more than two blocks.
    """
    own = F.pmod(F.xxhash64(key), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != own) | (F.col("blocks") == 1))
    paired = rows.withColumn("other", F.explode(others))
    return paired.withColumns({"low": F.least(own, "other"), "high": F.greatest(own, "other")}).drop("blocks", "other")


def small_side(rows: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Stored rows of a few numbers each, marked for broadcast if their count allows; beyond it a join shuffles both sides."""
    return F.broadcast(rows) if rows.count() <= most_rows else rows
