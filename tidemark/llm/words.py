"""Words of Arrow text columns as 64-bit hashes, computed with numpy for a whole slice of texts at once.

Texts are handled as UTF-8 bytes.  A word is a run of bytes of one class, so no
text is decoded and no Python loop runs over words.  Hashes are polynomial:
with prefix sums over powers of an odd base modulo 2**64, the hash of any span
follows from two array reads, whether the span is a word, a run of words or a
piece of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C1B)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)

# Byte classes.  Bytes from 0x80 up belong to multi-byte UTF-8 characters.
SPACE_SEPARATED = np.ones(256, bool)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            steps = np.full(size, _BASE)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps = np.full(size, inverse)
            steps[0] = 1
            self.down = np.multiply.accumulate(steps)
        return self.up, self.down


_POWERS = _Powers()


class SpanHashes:
    """Prefix hashes of a sequence of 64-bit values; any span's hash in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        up, self.down = _POWERS.upto(len(values) + 1)
        self.prefix = np.empty(len(values) + 1, np.uint64)
        self.prefix[0] = 0
        np.cumsum(values * up[: len(values)], out=self.prefix[1:])

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.prefix[end] - self.prefix[start]) * self.down[start])


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with at most ``most`` bytes of text each, or a single longer text."""
    ends = text_bytes(batch.column(column))[1][1:]
    at = 0
    while at < batch.num_rows:
        begun = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, begun + most, "right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text starts and the last one ends.  Nulls are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_values(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte, to hash spans of bytes by."""
    return _BYTE_VALUES[data]


class Words:
    """The words of a slice of texts.

    ``start`` and ``end`` are byte positions in ``data``; the words of text ``i``
    are those from ``bounds[i]`` to ``bounds[i + 1]``; ``hashes`` tells words apart.
    """

    def __init__(self, texts: pa.Array, kind: np.ndarray = SPACE_SEPARATED, lower: bool = False) -> None:
        data, offsets = text_bytes(texts)
        self.data = _LOWER[data] if lower else data
        inside = kind[self.data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = inside
        # A word starts where its class begins or a text does, and ends likewise.
        self.start = np.flatnonzero(after & (~before | edge))
        self.end = np.flatnonzero(before & (~after | edge))
        self.bounds = np.searchsorted(self.start, offsets)
        self.hashes = SpanHashes(byte_values(self.data)).span(self.start, self.end)

    def __len__(self) -> int:
        return len(self.start)

    def text_of(self) -> np.ndarray:
        """Each word's text, as a row number."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` words inside one text."""
        last = np.repeat(self.bounds[1:], np.diff(self.bounds)) - length
        first = np.flatnonzero(np.arange(len(self)) <= last)
        return first, SpanHashes(self.hashes).span(first, first + length)


def signed(h: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's ``bigint``."""
    return h.view(np.int64)


def joined_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one space."""
    texts = len(words.bounds) - 1
    kept = np.flatnonzero(keep)
    owner = words.text_of()[kept]
    size = words.end[kept] - words.start[kept]
    if len(kept):
        size[:-1] += owner[:-1] == owner[1:]  # room for the space after every word but a text's last
    to = np.concatenate([[0], np.cumsum(size)])
    take = np.arange(to[-1]) + np.repeat(words.start[kept] - to[:-1], size)
    out = words.data[np.minimum(take, len(words.data) - 1)] if len(kept) else np.zeros(0, np.uint8)
    spaced = np.flatnonzero(size > words.end[kept] - words.start[kept])
    out[to[spaced + 1] - 1] = 0x20
    offsets = to[np.searchsorted(owner, np.arange(texts + 1))]
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())
