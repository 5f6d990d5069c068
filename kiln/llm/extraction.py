"""Extract the main text of web pages with two-pass block rules.

A page is cut into blocks at its block-level tags.  The first pass decides blocks by their place
(menus, footers, forms, adverts and comments are named by tag, class, id or role), by the share of
their text inside links, and by length and stop-word density: running prose holds many stop words.
Short blocks stay open.  In the second pass an open block takes the label of the nearest decided
blocks, first within its own section, so a one-word paragraph inside an article is kept.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.records import as_records
from kiln.tables import read_table

#: Tags whose content is never text.
SILENT = "annotation-xml|annotation|script|style|noscript|template|svg|iframe|object|canvas|textarea|select|title"
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<({SILENT})\b(?:"[^"]*"|'[^']*'|[^'">])*>.*?(?:</\1\s*>|\Z)"""
                   r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?/][^>]*>|<[a-zA-Z/!?][^>]*\Z""", re.S | re.I)
#: Tags that run inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "math mi mn mo ms mtext mrow mfrac msqrt mroot mstyle merror mpadded mphantom menclose msub msup msubsup munder mover "
                   "munderover mmultiscripts mprescripts mtable mtr mtd mspace semantics "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that open a section of their own.
SECTIONS = frozenset("article main section aside nav header footer form div td body blockquote dialog menu".split())
ARTICLE = frozenset(["article", "main"])
BOILERPLATE = frozenset("nav footer aside form dialog menu button head".split())
#: Never boilerplate by their own class, id or role.
NEVER_NAMED = frozenset("body html article main h1 h2 h3 h4 h5 h6".split())
#: Parts of a class, id or role that name what is not the article, as in ``site-footer`` or ``commentList``.
BOILERPLATE_PART = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|comments?|respond|replies|disqus|nav\w*|menus?|"
    r"breadcrumbs?|sidebar|footer|masthead|related|share|sharing|social|newsletter|subscribe|subscription|signup|login|popup|modal|"
    r"widget|toolbar|pagination|pager|complementary|contentinfo|search|copyright|disclaimer|tags", re.I)
#: Names of two parts that say the same together.
BOILERPLATE_PAIR = re.compile(r"(?:^|[\s_-])(?:side[_-]bar|(?:site|page)[_-]?header)(?:$|[\s_-])", re.I)
#: Names with these parts describe a frame, as in ``layout with-sidebar``, or say something else.
DESCRIBING = frozenset("with has no without how to".split())
COMMENT_PART = re.compile(r"comments?|respond|replies|disqus", re.I)
PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
#: Tags that may stand in a page's head; any other ends it.
HEAD = frozenset("head meta link base".split())
#: Items end where the next of their kind begins, unless a list or table of its own stands between.
ITEMS = {tag: (frozenset(kin.split()), frozenset(lists.split())) for tag, kin, lists in [
    ("li", "li", "ul ol menu"), ("dt", "dt dd", "dl"), ("dd", "dt dd", "dl"), ("tr", "tr td th", "table"),
    ("td", "td th", "tr table"), ("th", "td th", "tr table")]}
LISTS = frozenset("ul ol menu dl table tr".split())
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this "
    "to was we were which with you "
    "aber als am auch auf aus bei das dem den der des die ein eine einen er es für ich im ist mit nicht sich sie sind und "
    "von war wie wir zu zum "
    "au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous ou par pas plus pour qui que sa se "
    "son sont sur un une vous "
    "al como con del el ella es esta este fue la las lo los más no para pero por que se sin su sus un una y".split())
WORD = re.compile(r"[^\W\d_]+")
LONG_BLOCK = 10
MIN_STOP_DENSITY = 0.15
MAX_LINK_DENSITY = 0.5


@dataclass
class Section:
    """An open element that text stands in."""

    tag: str
    number: int
    boilerplate: bool
    article: int
    #: What its own name calls it: "" for nothing bad, "comment", or "frame"; a frame can turn out to hold the article.
    named: str = ""
    #: The named sections it stands in, itself included.
    within: tuple[Section, ...] = ()


@dataclass
class Block:
    section: int
    boilerplate: bool
    article: int
    within: tuple[Section, ...] = ()
    text: list[str] = field(default_factory=list)
    linked: int = 0
    good: bool | None = None


def _name(attributes: dict[str, str]) -> str:
    """What an element's class, id and role call it (see :class:`Section`)."""
    found = ""
    for name in " ".join(attributes.get(x, "") for x in ("class", "id", "role")).split():
        parts = PART.findall(name)
        if DESCRIBING.isdisjoint(x.lower() for x in parts):
            if any(COMMENT_PART.fullmatch(x) for x in parts):
                return "comment"
            if BOILERPLATE_PAIR.search(name) or any(BOILERPLATE_PART.fullmatch(x) for x in parts):
                found = "frame"
    return found


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(text)} if text else {}


def _is_hidden(attributes: dict[str, str]) -> bool:
    return ("hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true"
            or "display:none" in attributes.get("style", "").replace(" ", "").lower())


def _close_implied(stack: list[Section], tag: str) -> None:
    """End the elements that a start tag ends without an end tag, as HTML allows."""
    if stack[-1].tag == "head" and tag not in HEAD or stack[-1].tag == "p" and tag not in VOID:
        stack.pop()
    if tag in ITEMS:
        kin, lists = ITEMS[tag]
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in kin:
                del stack[depth:]
                return
            if stack[depth].tag in lists:
                return


def _blocks(html: str) -> list[Block]:
    """Text blocks in page order, with what they stand in."""
    stack = [Section("", 0, False, 0)]
    blocks = [Block(0, False, 0)]
    links = sections = at = 0

    def add(raw: str) -> None:
        if raw:
            if stack[-1].tag == "head" and not raw.isspace():
                stack.pop()
                blocks.append(Block(stack[-1].number, stack[-1].boilerplate, stack[-1].article, stack[-1].within))
            block = blocks[-1]
            block.text.append(unescape(raw) if "&" in raw else raw)
            block.linked += len(raw) if links else 0

    for token in TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        closing, tag, written = token.group(2, 3, 4)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            links = 0 if closing else 1
        if tag in INLINE:
            continue
        if tag == "br":
            add(" ")
            continue
        if closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), None)
            if depth:
                del stack[depth:]
            links = 0
        else:
            _close_implied(stack, tag)
            attributes = _attributes(written)
            if tag in SECTIONS or tag in BOILERPLATE or tag in LISTS or attributes and tag not in VOID:
                above = stack[-1]
                named = "" if tag in NEVER_NAMED else _name(attributes)
                page_header = tag == "header" and not above.article
                sections += 1
                article = sections if tag in ARTICLE and not above.article else above.article
                boilerplate = above.boilerplate or tag in BOILERPLATE or page_header or _is_hidden(attributes)
                if tag in ARTICLE:
                    for section in above.within:
                        section.named = section.named if section.named == "comment" else ""
                own = tag in SECTIONS or boilerplate or bool(named) or bool(above.within)
                stack.append(Section(tag, sections if own else above.number, boilerplate, article, named, above.within))
                if named:
                    stack[-1].within += (stack[-1],)
        inside = stack[-1]
        blocks.append(Block(inside.number, inside.boilerplate, inside.article, inside.within))
    add(html[at:])
    return blocks


def _decide(block: Block, text: str) -> bool | None:
    """First pass: True for running text, False for boilerplate, None for what its neighbours decide."""
    if block.boilerplate or block.linked > MAX_LINK_DENSITY * len(text):
        return False
    words = WORD.findall(text.lower())
    if len(words) >= LONG_BLOCK and sum(w in STOP_WORDS for w in words) >= MIN_STOP_DENSITY * len(words):
        return True
    return None


def _drop_named(blocks: list[Block], texts: list[str], labels: list[bool | None]) -> None:
    """Turn down what stands in elements with a boilerplate name, but for frames around four fifths of the page's text."""
    prose: dict[int, int] = {}
    total = 0
    for block, text, label in zip(blocks, texts, labels):
        if label is not False and not any(section.named == "comment" for section in block.within):
            total += len(text)
            for section in block.within:
                prose[id(section)] = prose.get(id(section), 0) + len(text)
    for k, block in enumerate(blocks):
        if any(section.named == "comment" or section.named and 5 * prose.get(id(section), 0) <= 4 * total for section in block.within):
            block.boilerplate, labels[k] = True, False


def _nearest(labels: list[bool | None], voters: list[int], k: int) -> bool | None:
    """Label of the voter nearest to block k (voters ascend); of two as near, article text wins."""
    after = bisect_left(voters, k)
    around = voters[max(after - 1, 0):after + 1]
    if not around:
        return None
    distance = min(abs(v - k) for v in around)
    return any(labels[v] for v in around if abs(v - k) == distance)


def main_text(html: str | None) -> str:
    """Article text of one page, blocks joined by a space; empty for a null or empty page."""
    blocks, texts = [], []
    for block in _blocks(html or ""):
        text = " ".join("".join(block.text).split())
        if text:
            blocks.append(block)
            texts.append(text)
    labels = [_decide(block, text) for block, text in zip(blocks, texts)]
    _drop_named(blocks, texts, labels)
    amount = lambda inside: sum(len(text) for block, text, label in zip(blocks, texts, labels)
                                if label is not False and bool(block.article) == inside)
    marked = amount(True) > 0 and amount(True) >= amount(False)
    if marked:  # article elements hold the article, so what stands outside is not part of it
        labels = [label if block.article else False for block, label in zip(blocks, labels)]
    by_section: dict[int, list[int]] = {}
    for k, (block, label) in enumerate(zip(blocks, labels)):
        if label is not None and not block.boilerplate:
            by_section.setdefault(block.section, []).append(k)
    anywhere = any(labels)
    final = []
    for k, (block, label) in enumerate(zip(blocks, labels)):
        if label is None:
            label = _nearest(labels, by_section.get(block.section, []), k)
        if label is None:  # nothing decided beside it: article elements hold articles, and so does a page of short blocks
            label = marked or not anywhere
        final.append(label)
    return " ".join(text for text, label in zip(texts, final) if label)


def extract_text(html: str | Column) -> Column:
    """Column of :func:`main_text`."""
    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(x.as_py()) for x in pages), pa.string())
    return of(html)


def extract_pages(df: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every page as ``into`` (replaced if there), keeping all other columns."""
    return as_records(df, into).select("record.*", extract_text(F.col(f"record.{html}")).alias(into))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = extract_pages(read_table(spark, data_dir, "pages", "page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
