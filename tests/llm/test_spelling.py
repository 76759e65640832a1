"""Spelling variants against edits tried one by one."""

from __future__ import annotations

import itertools
import random

from tidemark.llm.spelling import PositionIndex, spelling_forms, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def compared(counts: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    return sorted((w, forms.get(w) or "", root(w), n, len(near[w]), counts.get(forms.get(w), 0)) for w, n in counts.items())


def test_index_finds_every_word_one_edit_away():
    words = ["".join(w) for size in range(1, 6) for w in itertools.product("aé", repeat=size)]
    for longer in (-1, 0, 1):
        for word in words:
            others = [w for w in words if len(w) == len(word) + longer]
            found = PositionIndex(others).near(word, longer)
            assert [w for bit, w in enumerate(others) if found >> bit & 1] == [w for w in others if one_edit(w, word)]


def test_forms_equal_those_of_pairwise_comparison(spark):
    draw = random.Random(5)
    counts = {"".join(draw.choices("abß", k=draw.randint(7, 9))): draw.choice([2, 3, 30, 400, 5000]) for _ in range(700)}
    given = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    for block_words in (20_000, 5):  # with 5, all common parts are dealt into blocks
        found = spelling_forms(given, block_words=block_words).collect()
        assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found) == compared(counts)


def test_words_are_runs_of_letters(spark):
    texts = [("ÀB-seventh Seventh2SEVENTH_sevent÷h ÀÉseventh",), ("ÀÉSEVENTH aéseventh",), (None,), ("",), ("short short " + "longword" * 9000,)]
    found = word_counts(spark.createDataFrame(texts, "text string")).collect()
    assert {r.word: r.n for r in found} == {"seventh": 3, "ÀÉseventh": 2}


def test_no_documents_have_no_words(spark):
    assert spelling_forms(word_counts(spark.createDataFrame([], "text string"))).count() == 0
