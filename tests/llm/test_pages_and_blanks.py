"""Pages in any language with boilerplate in single blocks, and texts with very long white space."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.extraction import main_text
from tidemark.llm.packing import byte_level_encoding, document_ids, read_tokenizer, token_pieces

# Made-up paragraphs.
POLISH = "Wczoraj wieczorem mieszkańcy miasteczka zebrali się przed ratuszem, żeby wspólnie świętować zakończenie żniw. " * 3
JAPANESE = "昨日の夕方、町の人々は役場の前に集まり、収穫の終わりを一緒に祝いました。" * 8
ENGLISH = "It was the first time in years that the people of the town had come together for this, and they were glad of it. " * 3
CODE = "for row in table: total = total + row.amount; print(total); if total > limit: raise ValueError(total) " * 3


@pytest.mark.parametrize("text", [POLISH, JAPANESE])
def test_pages_in_other_languages_keep_their_text(text):
    page = f'<body><ul><li><a href="/">Start</a></li><li><a href="/a">Archiwum i inne</a></li></ul><p>{text}</p><p>{text}</p></body>'
    assert main_text(page) == f"{text.strip()}\n{text.strip()}"


def test_code_and_foreign_paragraphs_stay_in_an_english_page():
    parts = [ENGLISH, CODE, POLISH, ENGLISH]
    assert main_text("".join(f"<p>{p}</p>" for p in parts)) == "\n".join(p.strip() for p in parts)


def test_boilerplate_of_single_blocks_goes():
    page = (f'<article><h1>Title</h1><p>{ENGLISH}</p><p class="advertisement">Buy <b>now</b></p><p>{ENGLISH}</p><button>Send</button>'
            f'<h3 class="comments">Comments</h3><div class="post-comments"><p>{ENGLISH}</p></div><div class="ad-container">Cheap</div></article>')
    assert main_text(page) == f"Title\n{ENGLISH.strip()}\n{ENGLISH.strip()}"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_two_million_spaces_have_the_ids_of_the_tokenizer_file(spark):
    text, tokenizer = "a" + " " * 2_000_000 + "b", read_tokenizer()
    whole = np.array([*Tokenizer.from_str(tokenizer).encode(text, add_special_tokens=False).ids, 0], "<u4")
    pieces = sorted(token_pieces(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), tokenizer).collect(), key=lambda r: r.piece)
    assert [r.ids_crc32 for r in pieces] == [zlib.crc32(whole[r.start : r.start + r.length].tobytes()) for r in pieces]
    assert sum(r.length for r in pieces) == len(whole)
    short = "It's  a\n\n test 123 é<|x|>"
    assert document_ids(short, byte_level_encoding(tokenizer), tokenizer) == Tokenizer.from_str(tokenizer).encode(short, add_special_tokens=False).ids
