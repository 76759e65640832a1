"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags.  Blocks inside menus,
footers, sidebars, forms, adverts, notices or comments are out, as their tags,
roles or class names say.  The first pass decides the others by their density
of stop words, their length and their share of linked text; what is too short
or too plain to tell stays open.  The second pass gives open blocks the label of
the nearest decided block in the same region, so short lines of an article stay
and stray captions go.  Where a page marks its article, text outside it is out,
and inside it only linked lists are: the linked entries of a list that is mostly
links, and several linked blocks of a kind in a row.

Defined results: null and empty pages, and pages without text, give an empty
text; unclosed tags end with the element around them; a page without any
decided block keeps its open ones; other columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LONG, SHORT = 200, 70  # characters
MANY_STOP_WORDS, SOME_STOP_WORDS = 0.3, 0.15
LISTED_LANGUAGE = 0.1  # share of stop words in a page of one of the languages below
MOSTLY_LINKS = 0.4
LINKED_RUN = 3  # so many linked blocks of a kind in a row are a list

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has have he her his i in is it its not of on or she so that the their they this to
was we were which will with you
aber als auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nicht noch oder sich sie sind
und von war wie wird zu zum zur
au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas pour qui que sa se son sur un
une vous
al como con del el ella en entre era es esta este fue ha la las lo los más no para pero por que se sin su sus un una y ya
""".split())

# The inside of a tag after its name.  Quotes hold a value only after an equals sign; an unquoted value may end in a slash.
_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)"""
_INSIDE = rf"(?:[^>=]++|{_VALUE}|=)*+"
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?:svg|math)(?=[\s/])(?:[^>=]|{_VALUE})*?/>"
    r"|<(script|style|template|noscript|textarea|button|title|svg|math|select|iframe|object|canvas|audio|video)(?=[\s/>])"
    rf"{_INSIDE}>.*?(?:</\1(?=[\s/>])[^>]*+>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_INSIDE})>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(rf"([^\s/>=]++)(?:\s*+({_VALUE}))?+")
_NAME = re.compile(r"[a-z]+")

# Elements that nest and hold blocks; others that end a block.
CONTAINERS = frozenset("""
address article aside body blockquote details dialog div dl fieldset figure footer form header main menu nav ol section table ul
""".split())
BREAKS = CONTAINERS | frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr html li p pre summary tr".split())
LISTS = frozenset("dl ol ul".split())
OUT_TAGS = frozenset("aside dialog footer form menu nav".split())
OUT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
OUT_NAMES = frozenset("""
ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
gdpr login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted
recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
# Words that may stand beside those in a name, as in site-footer.  Any other makes it another name: has-sidebar, right-sidebar.
BESIDE_OUT_NAMES = frozenset("""
area bar block bottom box button buttons container form icons inner links list post posts reader section site top user wrapper
""".split())
# The text itself lies in these, so their class names, which often tell of other parts of the page, do not count.
TEXT_TAGS = frozenset("article body main".split())


@dataclass
class Block:
    text: str
    linked: float  # share of the characters inside links
    region: int  # 0 for the page, else the number of the marked article
    tag: str  # the block-level tag before it
    in_list: int  # 0 outside lists, else the number of the innermost one
    good: bool | None = None


def _is_out_name(name: str) -> bool:
    """Whether a whole class name or id means boilerplate."""
    words = set(_NAME.findall(name))
    return not words.isdisjoint(OUT_NAMES) and words <= OUT_NAMES | BESIDE_OUT_NAMES


def _is_out(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is boilerplate, and whether it marks the article."""
    out, article = tag in OUT_TAGS or tag == "header" and not in_article, tag in ("article", "main")
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.lstrip("= \t\r\n\f").strip("\"'").lower()
        if name == "role":
            out, article = out or value in OUT_ROLES, article or value in ("main", "article")
        elif name == "itemprop":
            article = article or value == "articlebody"
        elif name in ("class", "id"):
            out = out or tag not in TEXT_TAGS and any(map(_is_out_name, value.split()))
        elif name == "style":
            out = out or "display:none" in value.replace(" ", "")
        elif name in ("hidden", "aria-hidden"):
            out = out or value != "false"
    return out, article


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page that no boilerplate element holds, in page order."""
    blocks: list[Block] = []
    open_elements: list[tuple[str, bool, int, int]] = []  # tag, and what held around it: boilerplate, region, list
    out, region, regions, link, in_list, lists, last_tag = False, 0, 0, 0, 0, 0, ""
    skipped = False  # inside a paragraph, heading or the like that is boilerplate by itself; the next block ends it
    pieces: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, linked / len(text), region, last_tag, in_list))
        pieces.clear()
        linked = 0

    at = 0
    for match in _TAG.finditer(page):
        if not out and not skipped and match.start() > at:
            pieces.append(piece := page[at : match.start()])
            if link:
                linked += len(piece)
        at = match.end()
        closing, tag = match[2], (match[3] or "").lower()
        if tag == "a":
            link = 0 if closing else 1
        elif tag in BREAKS:
            end_block()
            last_tag, skipped = tag, False
            if tag not in CONTAINERS:
                skipped = not closing and tag not in ("html", "hr") and _is_out(tag, match[4], region > 0)[0]
                continue
            if not closing:
                open_elements.append((tag, out, region, in_list))
                away, article = _is_out(tag, match[4], region > 0)
                out = out or away
                if article and not region and not out:
                    region = regions = regions + 1
                    in_list = 0
                if tag in LISTS:
                    in_list = lists = lists + 1
            elif any(x[0] == tag for x in open_elements):
                while (last := open_elements.pop())[0] != tag:
                    pass
                out, region, in_list, link = *last[1:], 0
        elif tag in ("br", "td", "th"):
            pieces.append(" ")
    if not out and not skipped:
        pieces.append(page[at:])
    end_block()
    return blocks


def stop_word_density(text: str) -> float:
    words = re.findall(r"\w+", text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def first_pass(block: Block, density: float, listed: bool) -> bool | None:
    """Good, bad, or open.

    Stop words only tell about pages in a language that is ``listed``.  On others, and in
    long texts without links, such as code or a passage in another language, their absence means nothing.
    """
    if block.linked > MOSTLY_LINKS and not block.region:
        return False
    if len(block.text) >= LONG and density >= SOME_STOP_WORDS or len(block.text) >= SHORT and density >= MANY_STOP_WORDS:
        return True
    if block.region or len(block.text) < SHORT or density >= SOME_STOP_WORDS:
        return None
    if not listed or len(block.text) >= LONG and not block.linked:
        return None
    return False


def reject_linked_lists(blocks: list[Block]) -> None:
    """Linked blocks of an article are bad where they make up a list; a linked heading or paragraph stays as it is."""
    size, links = Counter(), Counter()
    for b in blocks:
        size[b.in_list] += len(b.text)
        links[b.in_list] += b.linked * len(b.text)
    for (region, in_list, _, linked), run in groupby(blocks, lambda b: (b.region, b.in_list, b.tag, b.linked > MOSTLY_LINKS)):
        run = list(run)
        if region and linked and (links[in_list] > MOSTLY_LINKS * size[in_list] if in_list else len(run) >= LINKED_RUN):
            for b in run:
                b.good = False


def second_pass(blocks: list[Block]) -> None:
    """Open blocks take the label of the nearest decided one in their region, the good one of two as near."""
    for region in {b.region for b in blocks}:
        own = [b for b in blocks if b.region == region]
        decided = [i for i, b in enumerate(own) if b.good is not None]
        if region or not any(own[i].good for i in decided):
            decided = [i for i in decided if own[i].good]
        labels = {i: own[i].good for i in decided}
        before = after = None
        distance: list[tuple[float, bool]] = [(float("inf"), True)] * len(own)
        for i in range(len(own)):
            before = i if i in labels else before
            if before is not None:
                distance[i] = (i - before, labels[before])
        for i in reversed(range(len(own))):
            after = i if i in labels else after
            if after is not None and (after - i, not labels[after]) < (distance[i][0], not distance[i][1]):
                distance[i] = (after - i, labels[after])
        for b, (_, label) in zip(own, distance):
            if b.good is None:
                b.good = label


def main_text(page: str | None) -> str:
    """The main text of an HTML page, one block to a line."""
    blocks = blocks_of(page or "")
    if any(b.region for b in blocks):
        blocks = [b for b in blocks if b.region]
    listed = stop_word_density(" ".join(b.text for b in blocks if b.linked <= MOSTLY_LINKS)) >= LISTED_LANGUAGE
    for block in blocks:
        block.good = first_pass(block, stop_word_density(block.text), listed)
    reject_linked_lists(blocks)
    second_pass(blocks)
    return "\n".join(b.text for b in blocks if b.good)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch["html"]], pa.string())
            yield pa.record_batch([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").mapInArrow(
        extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))
