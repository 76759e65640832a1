"""Toxicity scores from a weighted lexicon, matched with Aho-Corasick.

Texts are folded first: lower case, accents off, look-alike letters of other
scripts and digits that stand for letters turned into the letters meant.  The
lexicon is learned from labelled documents: word stems that turn up in toxic
texts and hardly ever in clean ones, each weighted by how telling it is.
Longer words that hold such a stem but are common in clean texts, and phrases of
two or three words around one, are exception phrases; where one covers a match,
the match does not count.

A document's score is a logistic function of the weight it gathers per
hundred words, damped for short texts, and runs from 0 to 1.

Defined results: null, empty and wordless texts score like texts without any
match.  Without usable labels of both kinds the lexicon is empty and every
text gets the same low score.  Repeated texts get equal scores.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Letters of other scripts that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w", "ո": "n", "ս": "u", "ց": "g",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "ɑ": "a", "ɡ": "g", "ʟ": "l",
}
# Digits and signs that stand for letters inside words.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

STEM_LENGTHS = range(4, 9)
PHRASE_WORDS = (2, 3)
FIT_ROWS = 8_000
CUTOFF = 0.3

_WORD = re.compile(r"[^\W_]+(?:[@$][^\W_]+)*")
_HAS_LETTER = re.compile(r"[^\W\d_]")


def _fold_table() -> dict[int, str | None]:
    table: dict[int, str | None] = {ord(k): v for k, v in LOOKALIKES.items()}
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]:
        if code not in table:
            plain = unicodedata.normalize("NFKD", chr(code))
            table[code] = "".join(c for c in plain if not unicodedata.combining(c))
    for code in [*range(0x300, 0x370), 0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF]:
        table[code] = None
    return table


_FOLD = _fold_table()
_SPELL = str.maketrans(STAND_INS)


def folded_words(text: str | None) -> list[str]:
    """The words of a text with disguised spellings undone.  Plain numbers stay numbers."""
    words = _WORD.findall((text or "").lower().translate(_FOLD))
    return [w if w.isalpha() or not _HAS_LETTER.search(w) else w.translate(_SPELL) for w in words]


class _Kept(dict):
    """Results of a function by argument, emptied when full.  Texts repeat their words, so most are found here."""

    def __init__(self, function, most: int = 1 << 19) -> None:
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        self[key] = value = self.function(key)
        return value


@dataclass
class Lexicon:
    """Weighted terms and exceptions of one or more words, with a leading space and, where the last word is whole, a trailing one."""

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    slope: float = 1.0
    middle: float = 1.0

    def __post_init__(self) -> None:
        self._measure = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_measure": None}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)

    def _matcher(self) -> Callable[[str], tuple[int, float]]:
        machine = ahocorasick.Automaton()
        for term in self.exceptions:
            machine.add_word(term, (len(term), None))
        for term, weight in self.terms.items():
            machine.add_word(term, (len(term), weight))
        machine.make_automaton()

        def measure(text: str) -> tuple[int, float]:
            """Words in a text, and the weight of its matches: the heaviest for each word, if no exception covers it."""
            words = folded_words(text)
            best: dict[int, float] = {}
            found = list(machine.iter(" " + " ".join(words) + " ")) if self.terms and words else []
            covered = sorted((end - size + 1, end) for end, (size, weight) in found if weight is None)
            reach = list(accumulate((end for _, end in covered), max))  # how far the exceptions up to each one cover
            for end, (size, weight) in found:
                start = end - size + 1
                before = bisect_left(covered, (start + 1,))
                if weight is not None and not (before and reach[before - 1] >= end):
                    best[start] = max(weight, best.get(start, 0.0))
            return len(words), sum(best.values())

        return measure

    def density(self, text: str | None) -> float:
        """Weight per hundred words, with 25 words added to every text so that short ones need more than chance."""
        if self._measure is None:
            self._measure = self._matcher()
        words, weight = self._measure(text or "")
        return 100 * weight / (words + 25)

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * (self.density(text) - self.middle)))))


def _terms_of(piece: str) -> list[str]:
    """The whole words and word beginnings that could enter the lexicon."""
    return [t for w in folded_words(piece) for t in (f" {w} ", *(f" {w[:k]}" for k in STEM_LENGTHS if k <= len(w)))]


def learn_lexicon(texts: list[str | None], toxic: list[int]) -> Lexicon:
    """Stems and words that separate toxic from clean texts, and the scale that calibrates the score.

    Exact copies of a text count once.
    """
    rows = {t or "": label for t, label in zip(texts, toxic)}
    n = Counter(rows.values())
    if not n[0] or not n[1]:
        return Lexicon()

    def count(label: int, terms_of) -> Counter:
        found, known = Counter(), _Kept(terms_of)
        for text, own in rows.items():
            if own == label:
                found.update({t for piece in set(text.split()) for t in known[piece]})
        return found

    least = max(3, 0.015 * n[1])
    bad = {t: c for t, c in count(1, _terms_of).items() if c >= least}

    def rivals(piece: str) -> list[str]:
        """Of a clean text's terms only those that bear on the toxic ones: the same terms, and words that begin with one."""
        terms = _terms_of(piece)
        begun = {t.rstrip() for t in terms if t in bad}
        return [t for t in terms if t in bad or t[-1] == " " and any(t.startswith(b) for b in begun)]

    clean = count(0, rivals)
    telling = {
        t: math.log((c + 0.5) / (n[1] + 1) / ((clean[t] + 0.5) / (n[0] + 1)))
        for t, c in bad.items() if c / n[1] > 25 * clean[t] / n[0]
    }
    # The shortest telling stem stands for all words that begin with it.
    terms = {t: w for t, w in telling.items() if not any(t[:k] in telling for k in range(5, len(t)))}
    common = max(2, 0.0005 * n[0])
    exceptions = frozenset(
        w for w, c in clean.items()
        if w[-1] == " " and c >= common and bad.get(w, 0) / n[1] < 2 * c / n[0] and any(w[:k] in terms for k in range(5, len(w)))
    )

    def phrases(label: int) -> Counter:
        """In how many texts of a label each phrase around a match stands."""
        found, plain = Counter(), Lexicon(terms, exceptions)
        for text in (t for t, own in rows.items() if own == label and plain.density(t)):
            words = folded_words(text)
            hits = [i for i, w in enumerate(words) if plain.density(w)]
            found.update({
                f" {' '.join(words[a : a + size])} "
                for i in hits for size in PHRASE_WORDS for a in range(max(0, i - size + 1), min(i, len(words) - size) + 1)})
        return found

    harmless = {p: c for p, c in phrases(0).items() if c >= common}
    harmful = phrases(1) if harmless else {}
    exceptions |= {p for p, c in harmless.items() if harmful.get(p, 0) / n[1] < 2 * c / n[0]}
    lexicon = Lexicon(terms, exceptions)
    density, label = np.array([lexicon.density(t) for t in rows]), np.array(list(rows.values()))
    steps = np.unique(density)
    if len(steps) < 2:
        return Lexicon()
    # The score reaches the cutoff where the fewest training texts fall on the wrong side.
    edges = (steps[1:] + steps[:-1]) / 2
    low, high = np.sort(density[label == 0]), np.sort(density[label == 1])
    wrong = len(low) - np.searchsorted(low, edges) + np.searchsorted(high, edges)
    best = edges[wrong == wrong.min()]
    edge = float(best[len(best) // 2])
    lexicon.slope = 4 / edge
    lexicon.middle = edge - math.log(CUTOFF / (1 - CUTOFF)) / lexicon.slope
    return lexicon


def fit_lexicon(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Lexicon:
    """Learn from labelled documents, from at most ``fit_rows`` of them, chosen by a hash of their id."""
    usable = labels.where("toxic in (0, 1) and doc_id is not null").select(
        F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("labelled"), "labelled", "toxic").limit(fit_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select(
        "text", "toxic", "doc_id").toArrow().sort_by("doc_id")
    return learn_lexicon(rows["text"].to_pylist(), rows["toxic"].to_pylist())


def score_documents(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t.as_py()) for t in batch["text"]], pa.float64())
            yield pa.record_batch([batch["doc_id"], scores], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        score, "doc_id bigint, score double")


def drop_toxic(documents: DataFrame, lexicon: Lexicon, cutoff: float = CUTOFF) -> DataFrame:
    """The documents, all columns as they are, without those that score ``cutoff`` or more."""
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(t.as_py()) < cutoff for t in batch["text"]], pa.bool_()))

    return documents.mapInArrow(clean, documents.schema)


def held_out(doc_id: str = "doc_id"):
    """Rows kept out of training, to measure accuracy on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, from labels of the documents that are not held out."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    lexicon = fit_lexicon(documents, labels.where(~held_out()))
    return score_documents(documents, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
