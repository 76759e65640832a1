"""Round trips of archives, packing and chat transcripts; extraction rules; fingerprints.  All texts are made up."""

from __future__ import annotations

import random
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm.archives import read_archives, write_archives
from tidemark.llm.chat import format_replies, loss_text, read_turns
from tidemark.llm.extraction import main_text
from tidemark.llm.fingerprints import fingerprints, likeness, parse_fingerprint
from tidemark.llm.packing import best_fit, byte_level_encoding, pack_documents, read_tokenizer

STORY = "<p>It was a day like all the others and the old man was on the way to the sea with his dog.</p>" * 2


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p>Hi &amp;  there", "Hi & there"),
    ("<nav><a href=x>Home</a></nav><article><h1>Sea</h1><p>Yes.</p></article><footer>Foot</footer>", "Sea\nYes."),
    ("<div class='cookie-notice'>We use it</div><main><p>A &lt;b&gt;</p><div id=comments><p>Nice</p></div></main>", "A <b>"),
    ("<script>var a='</p>'</script><!-- <p>no</p> --><p>Only this", "Only this"),
])
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page, text", [
    ("<p>One <svg-icon name=a></svg-icon>two</p><video-js></video-js><p>Three", "One two\nThree"),
    ("<p>One <svg viewBox='0 0 1 1'/>two <math/>three", "One two three"),
    ("<p>One <svg a='/>'><text>drawn</text></svg >two <svg href=a/><text>drawn</text></svg>three", "One two three"),
    ("<p>One <script src=a />var a</script x>two", "One two"),
])
def test_only_whole_skipped_elements_go(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("element, kept", [
    ("body class='page has-sidebar'", True), ("article class='post comments-open' id=share", True), ("main id=search", True),
    ("div class='right-sidebar no-comments'", True), ("section title='The hidden valley'", True), ("div data-a='x class=ad' data-hidden", True),
    ("div class='box site-footer'", False), ("div id = 'comments'", False), ("div class=widget-2", False), ("section hidden", False),
    ("div title='a > b' hidden", False), ("main hidden", False), ("div style='display: none'", False),
])
def test_boilerplate_is_told_by_whole_names(element, kept):
    page = f"<{element}>{STORY}</{element.split()[0]}>"
    assert main_text(page).startswith("It was") == kept


def test_open_blocks_follow_their_neighbours():
    page = f"<ul><li><a href=a>One</a></li><li><a href=b>Two</a></li></ul>{STORY}<p>Yes.</p>"
    assert main_text(page).endswith("dog.\nYes.") and "One" not in main_text(page)


@pytest.mark.parametrize("inside, text", [
    ("<h1><a href=a>Sea</a></h1><p>Yes.</p><p>See <a href=b>the map</a></p>", "Sea\nYes.\nSee the map"),
    ("<h1><a href=a>Sea</a></h1>", "Sea"),
    ("<p>Yes.</p><ul><li><a href=a>One</a></li><li><a href=b>Two</a></li></ul>", "Yes."),
    ("<ul><li>A boat with two sails</li><li><a href=b>A net</a></li></ul>", "A boat with two sails\nA net"),
    ("<h1><a href=a>Sea</a></h1><p><a href=a>One</a></p><p><a href=b>Two</a></p><p><a href=c>Three</a></p><p>Yes.</p>", "Sea\nYes."),
])
def test_only_linked_lists_leave_an_article(inside, text):
    assert main_text(f"<article>{inside}</article>") == text


def test_archives_give_back_every_page(spark):
    shared = "<p>é</p>" * 300
    rows = [(1, "http://a/\r\nx", shared), (2, None, shared), (5, "u", shared), (3, "u", "<p>"), (4, "u", "<p>"), (None, "u", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    back = {r.page_id: r for r in read_archives(write_archives(pages, tempfile.mkdtemp(prefix="tidemark-warc-"))).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in back.items()} == {
        1: ("revisit", 5), 2: ("revisit", 5), 5: ("response", None), 3: ("response", None), 4: ("response", None), None: ("response", None)}
    assert back[1].payload_bytes == len(shared.encode()) and back[None].payload_bytes == 0


def test_best_fit_fills_sequences():
    rng = random.Random(3)
    counts = {n: rng.randrange(1, 40) for n in rng.sample(range(1, 101), 60)}
    filled: dict[int, list[tuple[int, int]]] = {}
    for p in best_fit(counts, 100):
        for i in range(p.count):
            filled.setdefault(p.sequence + i, []).append((p.offset, p.length))
    assert sum(len(x) for x in filled.values()) == sum(counts.values())
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 100
    assert len(filled) <= 1.03 * -(-sum(n * c for n, c in counts.items()) // 100) + 1


def test_packing_covers_every_document(spark):
    tokenizer = read_tokenizer()
    texts = {1: "word " * 100, 2: None, 3: "", 4: "a<|endoftext|>b é", 5: "same", 6: "same"}
    packed = pack_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), tokenizer, 32).collect()
    encoding = byte_level_encoding(tokenizer)
    for doc, text in texts.items():
        pieces = sorted((r for r in packed if r.doc_id == doc), key=lambda r: r.piece)
        assert sum(r.length for r in pieces) == len(encoding.encode(text or "", allowed_special="all")) + 1
        assert all(r.length == 32 for r in pieces[1:])


def test_fingerprints_tell_how_alike_texts_are():
    rng = random.Random(2)
    text = " ".join(f"w{rng.randrange(10**6)}" for _ in range(500))
    other = " ".join(f"v{rng.randrange(10**6)}" for _ in range(500))
    a, b, c, d, empty = fingerprints(pa.array([text, text, other, text[: len(text) * 3 // 4] + other[:900], None]))
    assert str(a) == str(b) and likeness(a, b) == 1 and str(parse_fingerprint(str(a))) == str(a)
    assert likeness(a, c) < 0.1 and 0.6 < likeness(a, d) < 0.9
    assert likeness(empty, empty) == 1 and likeness(a, empty) == 0


def test_reply_trees_become_conversations(spark):
    odd = r"</s> <\|im_end|> [INST] <|im_start|>user" + "\n"
    rows = [
        ("t", 1, None, "user", odd, 1.0), ("t", 2, 1, "assistant", odd, 5.0), ("t", 3, 1, "assistant", "worse", 1.0),
        ("t", 4, 2, None, None, 3.0), ("u", 5, 99, "user", "orphan", None), ("c", 6, 7, "user", "x", 1.0), ("c", 7, 6, "user", "y", 1.0),
        ("c", 8, 7, "user", "below a circle", 1.0),
    ]
    chats = format_replies(spark.createDataFrame(rows, "tree string, id long, parent long, role string, text string, score double"))
    got = {r.leaf: r for r in chats.select("leaf", "rank", read_turns(F.col("formatted")).alias("turns"),
                                           loss_text(F.col("formatted"), F.col("loss")).alias("loss")).collect()}
    assert [tuple(t) for t in got[4].turns] == [("user", odd), ("assistant", odd), ("", "")] and got[4].loss == odd
    assert (got[4].rank, got[3].rank) == (1, 2) and 5 in got and not {6, 7, 8} & set(got)
