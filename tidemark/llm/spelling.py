"""Groups of spelling variants, found with a bit-sliced position index.

Words are near when one inserted, deleted or replaced code point turns one into
the other.  One edit leaves the first or the last part of a word whole, so words
meet on such parts.  Where they meet, every pair of position and letter has a
bitset over the words there, most frequent word first.  A word is looked up
letter by letter: one pass over these bitsets keeps the set of words without an
error so far and the sets of words with one, whose positions are shifted by an
insertion or a deletion.  The first bit that is left is the word's most frequent
near word; no pairs are listed.

Where very many words share a part, they are dealt into blocks, and every block
is looked up in every other one.

Defined results: null and empty texts have no words; equal texts count as often as they occur; very long texts are
read whole; an empty table gives no words; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH = 7
LEAST_COUNT = 2
DOMINANCE = 10  # a form is at least so many times as frequent
MOST_COUNTED = 500_000  # distinct words that a task counts before it passes them on
BLOCK_WORDS = 20_000


def word_counts(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` of every run of letters in ``text`` that is long and frequent enough.  A-Z count as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            words = [w for w in counted if len(w) >= least_length]
            batch = pa.record_batch([pa.array(words, pa.string()), pa.array([counted[w] for w in words], pa.int64())], ["word", "n"])
            counted.clear()
            return batch

        for batch in batches:
            for text in pc.ascii_lower(batch["text"]):
                if text.is_valid:
                    counted.update(LETTERS.findall(text.as_py()))
                    if len(counted) > MOST_COUNTED:
                        yield passed_on()
        yield passed_on()

    words = documents.select("text").mapInArrow(count, "word string, n bigint")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class PositionIndex:
    """Bitsets of the words that have a letter at a position; bit 0 is the first word."""

    def __init__(self, words: list[str]) -> None:
        self.all = (1 << len(words)) - 1
        self.having: dict[tuple[int, str], int] = defaultdict(int)
        columns: dict[tuple[int, str], list[int]] = defaultdict(list)
        for bit, word in enumerate(words):
            for at in enumerate(word):
                columns[at].append(bit)
        for at, bits in columns.items():
            if len(bits) < 64:
                self.having[at] = sum(1 << b for b in bits)
            else:
                row = bytearray(len(words) // 8 + 1)
                for b in bits:
                    row[b >> 3] |= 1 << (b & 7)
                self.having[at] = int.from_bytes(row, "little")

    def near(self, word: str, longer: int, whole: int = 0) -> int:
        """Words one edit away, among words ``longer`` (-1, 0 or 1) by so many letters than this one.

        Words that have the first ``whole`` letters in common with it are left out.
        """
        having = self.having.get
        same, changed = self.all, 0  # without an error so far, and with one
        out = 0
        for i, letter in enumerate(word):
            if whole and i == whole:
                out = same
            here = same & having((i, letter), 0)
            if longer == 0:
                changed = changed & having((i, letter), 0) | same ^ here
            elif longer > 0:  # the other word has a letter more, here or before
                changed = (changed | same) & having((i + 1, letter), 0)
            else:  # this letter is the one that the other word lacks, or one before was
                changed = changed & having((i - 1, letter), 0) | same
            same = here
            if not same and not changed:
                return 0
        if longer > 0:
            changed |= same  # the letter more is the last one
        return changed & ~out


def _meeting_places(words: DataFrame) -> DataFrame:
    """A row for each part that a word can share with near ones: ``at`` names the part and the shorter word's length."""
    length = F.length("word")

    def parts(base, skipped: int):
        """Parts for pairs whose shorter word has ``base`` letters; this word has ``skipped`` more."""
        half = F.floor(base / 2).cast("int")
        return [F.struct(F.lit(side).alias("last"), base.alias("base"), part.alias("part"))
                for side, part in ((False, F.substring("word", F.lit(1), half)), (True, F.substring("word", half + 1 + skipped, length)))]

    places = F.explode(F.array(*parts(length, 0), *parts(length - 1, 1)))
    return words.select("word", "n", places.alias("at")).select("word", "n", F.xxhash64("at").alias("place"), "at.last", "at.base")


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """For every ``word`` with near ones: their number ``n_near`` and the most frequent, ``best``, with its count ``best_n``.

    Of equally frequent words the first in code-point order is taken.
    """
    places = stored(_meeting_places(words), "parts")
    crowded = places.groupBy("place").agg(F.ceil(F.count("*") / block_words).cast("int").alias("blocks")).where("blocks > 1")
    dealt = places.join(stored(crowded, "crowded"), "place", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    # A word is looked up in every block and found in its own.
    blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    cells = F.array_union(F.transform(blocks, lambda b: F.struct(b.alias("found_in"), own.alias("asks"))),
                          F.transform(blocks, lambda b: F.struct(own.alias("found_in"), b.alias("asks"))))
    rows = dealt.select("*", own.alias("own"), F.explode(cells).alias("cell")).select(
        F.xxhash64("place", "cell").alias("cell"), "last", "base", "word", "n",
        (F.col("cell.found_in") == F.col("own")).alias("found"), (F.col("cell.asks") == F.col("own")).alias("asks"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            answers = _looked_up(group)
            if answers:
                yield pa.record_batch([pa.array(c) for c in zip(*answers)], ["word", "n_near", "best", "best_n"])

    found = rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        search, "word string, n_near bigint, best string, best_n bigint")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("top")).select(
        "word", "n_near", F.col("top.best").alias("best"), (-F.col("top.less")).alias("best_n"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of each cell, from batches sorted by it."""
    cell, rows = None, []
    for batch in batches:
        for own, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if own != cell:
                if len(rows) > 1:
                    yield rows
                cell, rows = own, []
            rows.append(row)
    if len(rows) > 1:
        yield rows


def _looked_up(group: list[tuple]) -> list[tuple[str, int, str, int]]:
    """What each asking word of a cell finds among the others there."""
    last, base = group[0][:2]
    sides = []
    for length in (base, base + 1):
        members = sorted((-n, word) for _, _, word, n, found, _ in group if found and len(word) == length)
        sides.append((members, PositionIndex([word for _, word in members]) if members else None))
    answers = []
    for _, _, word, _, _, asks in group:
        if not asks:
            continue
        number, best = 0, None
        # Two words of the longer length meet where their own length is the base.
        for (members, index), longer in zip(sides, (0, 1) if len(word) == base else (-1, None)):
            if index is None or longer is None:
                continue
            near = index.near(word, longer, base // 2 if last else 0)
            if near:
                number += near.bit_count()
                first = members[(near & -near).bit_length() - 1]
                best = first if best is None else min(best, first)
        if best:
            answers.append((word, number, best[1], -best[0]))
    return answers


def spelling_forms(words: DataFrame, dominance: int = DOMINANCE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each of the ``word`` rows with the ``form`` it is a variant of, if any, and the ``root`` that forms lead to.

    A form is the most frequent near word, if it occurs ``dominance`` times as often.
    """
    words = stored(words.select("word", "n"), "words")
    near = words.join(near_words(words, block_words), "word", "left")
    formed = F.when(F.col("best_n") >= dominance * F.col("n"), F.struct(F.col("best").alias("form"), F.col("best_n").alias("form_n")))
    found = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), formed.alias("to")).select(
        "word", "n", "n_near", "to.form", "to.form_n"), "forms")
    # Every step multiplies the count, so chains are short; each round doubles how far they are followed.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = followed.select("word", "root")
        if followed.where("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
