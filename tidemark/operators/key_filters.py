"""Splitting rows by a set of keys before a join, so that only rows that may match are shuffled.

The keys become a bitmap of their hashes, about two bytes for each key, which
is small enough to reach every task.  A row whose bit is not set certainly has
none of the keys.  A set bit may be another key's, so the rows found need an
exact join afterwards.  A null key is a key like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_A_KEY = 16
_FEWEST_BITS, _MOST_BITS = 2**15, 2**30  # beyond that many, more rows are found than needed

_BIT, _PAGE, _BITMAP = "_filter_bit", "_filter_page", "_filter_bitmap"


class KeyFilter:
    """Tells which rows may have one of the values of ``column`` in ``keys``.

    ``source`` has at least as many rows as ``keys`` and is cheaper to count; the bitmap's size follows from it.
    """

    def __init__(self, keys: DataFrame, column: str, source: DataFrame | None = None):
        wanted = (keys if source is None else source).agg(F.count("*") * _BITS_A_KEY).scalar()
        self._size = F.greatest(F.lit(_FEWEST_BITS), F.least(F.lit(_MOST_BITS), wanted))
        bits = keys.select(self._bit(column)).select(_BIT, F.bitmap_bucket_number(_BIT).alias(_PAGE))
        # Dealt by page first, so that a page is built once and not in every task.
        self._pages = bits.repartition(_PAGE).groupBy(_PAGE).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(_BIT)).alias(_BITMAP))

    def _bit(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), self._size).alias(_BIT)

    def _marked(self, rows: DataFrame, key: str, found: bool) -> DataFrame:
        marked = rows.withColumn(_BIT, self._bit(key)).withColumn("_row_page", F.bitmap_bucket_number(_BIT))
        joined = marked.join(F.broadcast(self._pages), F.col("_row_page") == F.col(_PAGE), "left")
        place = F.bitmap_bit_position(_BIT)
        byte = F.conv(F.hex(F.substring(_BITMAP, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        is_set = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
        return joined.where(is_set if found else ~is_set).select(*[F.col(f"`{c}`") for c in rows.columns])

    def candidates(self, rows: DataFrame, key: str) -> DataFrame:
        """All rows that have one of the keys, and a few others."""
        return self._marked(rows, key, True)

    def others(self, rows: DataFrame, key: str) -> DataFrame:
        """The rows that :meth:`candidates` leaves out; none of them has one of the keys."""
        return self._marked(rows, key, False)
