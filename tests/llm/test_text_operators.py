"""Corpus operators against plain Python versions, on small made-up texts with odd rows among them."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidemark.llm.benchmarks import benchmark_parts, drop_contaminated, find_benchmark_passages
from tidemark.llm.lines import remove_repeated_lines
from tidemark.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tidemark.llm.passages import remove_repeated_passages
from tidemark.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_documents

SCHEMA = "doc_id bigint, text string, key string, n_words int"  # the last two clash with names used inside
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random words with shared passages, near copies, equal texts, and nulls, blanks and a long text."""
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "é", "Zug"]) if rng.random() < 0.3 else f"w{rng.randrange(4000)}"
    texts = [[word() for _ in range(rng.randrange(5, 120))] for _ in range(60)]
    passage = [word() for _ in range(50)]
    for t in texts[:12]:
        at = rng.randrange(len(t))
        t[at:at] = passage
    for i in range(12, 30):
        copy = list(texts[i % 4 + 40] * 2)
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(copy)
    lines = [" ".join(w + ("\n" if rng.random() < 0.08 else "") for w in t) for t in texts]
    long = " ".join(f"w{rng.randrange(10**6)}" for _ in range(30_000))
    return [*lines, lines[0], lines[0], None, "", " \n\t ", "one", "one", "two words", long]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "k", 1) for i, t in texts.items()], SCHEMA).repartition(3)


def lowered(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_repeated_passages(documents, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    want = {}
    for doc, w in words.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want[doc] = (" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(documents).collect()}
    assert got == want and any(w[2] for w in want.values())


@pytest.mark.parametrize("most_tokens", [10**6, 150])
def test_near_duplicate_groups(documents, texts, most_tokens):
    """Also with groups so large that they are dealt into blocks."""
    sets = {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if (w := lowered(t)) else set() for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents, most_tokens=most_tokens).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets} and len(set(group.values())) < len(group)
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == set(group.values())


def test_one_row_of_each_group_stays_whatever_its_ids(spark):
    words = [f"w{i}" for i in range(60)]
    # Each text is alike to the next one only, and the middle one has no id.
    chain = [" ".join(words[i : i + 54]) for i in (0, 3, 6)]
    rows = [(1, chain[0]), (None, chain[1]), (2, chain[2]), (7, "a b c d e f"), (7, "a b c d e f"), (7, "another text with this id"),
            (None, "no id at all here"), (None, "no id at all here"), (None, None), (None, None)]
    documents = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], SCHEMA).repartition(3)
    groups = near_duplicate_groups(documents).where("n_shingles = 50").collect()
    assert sorted(((r.doc_id or 0), r.component_id) for r in groups) == [(0, 1), (1, 1), (2, 1)]
    kept = sorted(((r.doc_id or 0), r.text or "") for r in drop_near_duplicates(documents).collect())
    assert kept == [(0, ""), (0, ""), (0, "no id at all here"), (1, chain[0]), (7, "a b c d e f"), (7, "another text with this id")]


def test_repeated_lines(documents, texts):
    before, want = [], {}
    for doc, text in texts.items():
        kept = []
        for line in (text or "").split("\n"):
            s = set(lowered(line))
            if not any(100 * len(s & b) >= 80 * len(s | b) for b in before if s):
                kept.append(line)
            before.append(s)
        want[doc] = None if text is None else "\n".join(kept)
    got = remove_repeated_lines(documents)
    assert got.columns == [*documents.columns, "_gone"]
    assert {r.doc_id: r.text for r in got.collect()} == want and any(want[i] != t for i, t in texts.items())


def test_benchmark_passages(spark, documents, texts):
    items = [("a", " ".join((texts[0] or "").split()[:14])), ("b", "Two words"), ("b", "Two words"), ("c", None), (None, "one"), ("d", "!?")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in find_benchmark_passages(documents, benchmark).collect()}
    short = next(i for i, t in texts.items() if t == "two words")
    assert (found[short].n_words, found[short].n_hit, found[short].items) == (2, 2, ["b"])
    assert found[0].items == ["a"] and found[0].n_hit == 14
    hit = {i for i, r in found.items() if r.n_hit}
    assert {r.doc_id for r in drop_contaminated(documents, benchmark).collect()} == set(texts) - hit
    nameless = [i for i, t in texts.items() if t == "one"]
    assert nameless and all((found[i].n_hit, found[i].items) == (1, []) for i in nameless)
    assert not any(r.n_hit for r in find_benchmark_passages(documents, benchmark.limit(0)).collect())


@pytest.mark.parametrize("most_words", [10**6, 300])
def test_benchmark_passages_equal_a_plain_search(spark, documents, texts, most_words):
    """Also with a benchmark that is searched for in several passes."""
    known = [t.split() for t in texts.values() if t and len(t.split()) > 30]
    items = {f"i{i}": " ".join(known[i][i % 7 : i % 7 + 3 + 2 * i]) for i in range(20)} | {"short": "two, Words", "again": " ".join(known[3][:25])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    assert (len(benchmark_parts(benchmark, most_words)) > 1) == (most_words == 300)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    windows: dict[tuple, set[str]] = {}
    for item, text in items.items():
        w = split(text)
        for i in range(max(1, len(w) - 9)):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    want = {}
    for doc, text in texts.items():
        w, hit, named = split(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if found := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    named |= found
        want[doc] = (len(w), len(hit), sorted(named))
    got = find_benchmark_passages(documents, benchmark, most_words=most_words).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want and sum(w[1] > 0 for w in want.values()) > 20
    kept = drop_contaminated(documents, benchmark, most_words=most_words)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[1]}


def test_toxicity_lexicon(spark, documents, texts):
    # Made up: "grubbish" is the insult, "grubber" a harmless word that begins like it.
    rng = random.Random(1)
    plain = lambda: [f"w{rng.randrange(300)}" for _ in range(40)]
    bad, good = [], []
    for i in range(60):
        bad.append(" ".join([*plain(), "grubbish", *plain(), "Grubbish!"]))
        good.append(" ".join([*plain(), "grubber" if i % 3 == 0 else "", *plain()]))
    lexicon = learn_lexicon([*bad, *good], [1] * 60 + [0] * 60)
    assert all(lexicon.score(t) >= 0.3 for t in bad) and all(lexicon.score(t) < 0.3 for t in good)
    disguised = " ".join([*plain(), "gruввi5h", "GRUBB1SH", *plain()])
    assert lexicon.score(disguised) >= 0.3
    scores = {r.doc_id: r.score for r in score_documents(documents, lexicon).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert drop_toxic(documents, lexicon).count() == len(texts)
    assert learn_lexicon([], []) == Lexicon()


def test_toxicity_phrases():
    # Made up: "grubbish" is the insult, a "grubbish kettle" a harmless thing.
    rng = random.Random(1)
    plain = lambda: " ".join(f"w{rng.randrange(300)}" for _ in range(40))
    bad = [f"{plain()} grubbish {plain()}" for _ in range(100)]
    good = [f"{plain()} {'Grubbish, kettle' if i < 6 else ''} {plain()}" for i in range(600)]
    lexicon = learn_lexicon([*bad, *good], [1] * 100 + [0] * 600)
    assert " grubbish kettle " in lexicon.exceptions
    assert all(lexicon.score(t) >= 0.3 for t in bad) and all(lexicon.score(t) < 0.3 for t in good)
    given = Lexicon({" grub off ": 2.0, " grub": 1.0}, frozenset({" a grub "}))
    assert [given.density(t) * (len(t.split()) + 25) / 100 for t in ("so grub\noff", "grub on", "a grub", "a grub off")] == [2, 1, 0, 2]


@pytest.mark.parametrize("work", [
    remove_repeated_passages, near_duplicate_groups, remove_repeated_lines, drop_near_duplicates])
def test_empty_tables_and_missing_values(spark, work):
    assert work(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = spark.createDataFrame([(None, "a b c", None, None), (3, None, None, None), (3, None, None, None)], SCHEMA)
    assert work(odd).count() in (1, 2, 3)
