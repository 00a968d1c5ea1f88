"""Main text of web pages by removing what a site repeats.

Every element subtree outside an article is hashed, together with its place: the
tags and names of the elements around it. Spark counts on how many pages of
different text on a host each one occurs. Subtrees that recur on most pages with
an element at that place are the site's template and are deleted; a heading that
a few pages share is not. Elements that a page itself marks as menus, notices,
adverts and the like go too, which also cleans hosts seen only once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsight.llm.store import read, stage
from callsight.llm.urls import host_and_path

# A subtree is template if it is on at least so many pages of different text of its
# host, and on more than this share of those with an element at the same place.
MIN_PAGES = 3
MIN_SHARE = 0.5

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+[^>]*)>""", re.S)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b button bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr img".split())
RAW = frozenset("script style title textarea noscript iframe template svg select".split())
CONTENT = frozenset(("article", "main"))
NOT_TEXT = frozenset("head nav footer aside form dialog menu".split()) | RAW
# Whole class names, ids and roles that mark an element as not part of the text,
# unless it is or contains an article or main.
NOT_TEXT_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comments consent cookie footer menu modal nav navbar "
    "navigation newsletter notice popup promo related share sidebar social sponsored".split())
# Longer names of the same kind, and names that mark reader comments.
NOT_TEXT_FORMS = re.compile(
    r"(?:cookies?|consent|gdpr|privacy)[-_](?:notice|banner|bar|consent|popup|message|overlay)|"
    r"(?:ads?|advert|sponsored)[-_](?:slot|box|banner|unit|container|wrapper|block|label)")
COMMENT_FORMS = re.compile(
    r"(?:comments?|discussion)[-_](?:list|area|section|body|content|text|thread|wrapper|container|form|item)|"
    r"comments?|(?:reader|user)[-_]comments?|respond|disqus[-_]thread")
# A form with one of these inside is wrapped around the page.
PAGE_PARTS = frozenset("article main header nav footer".split())
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# An opening tag of the key closes an open element of the value.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
PRIME, BASE = (1 << 61) - 1, 1_000_003


@dataclass
class Element:
    tag: str
    first: int
    content: bool
    unwanted: bool
    named: bool
    comments: bool
    place: int
    last: int = -1


@dataclass
class Page:
    """Text blocks in page order, and the elements as ranges of blocks."""

    blocks: list[str] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)

    def subtree_hashes(self) -> list[tuple[int, Element]]:
        """A hash of place and text for every element that has text and neither is content nor goes anyway."""
        prefix, power = [0], [1]
        for block in self.blocks:
            prefix.append((prefix[-1] * BASE + _hash(block) + 1) % PRIME)
            power.append(power[-1] * BASE % PRIME)
        found, gone = [], 0
        for e in self.elements:
            if e.unwanted or e.named:
                gone = max(gone, e.last)
            if e.last > max(e.first, gone) and not e.content and e.tag not in ("html", "body"):
                found.append(((prefix[e.last] - prefix[e.first] * power[e.last - e.first] + e.place) % PRIME, e))
        return found

    def text(self, template: set[int]) -> str:
        drop = bytearray(len(self.blocks))
        for e in self.elements:
            if e.unwanted or e.named:
                drop[e.first:e.last] = b"\1" * (e.last - e.first)
        if template:
            for value, e in self.subtree_hashes():
                if value in template:
                    drop[e.first:e.last] = b"\1" * (e.last - e.first)
        return "\n\n".join(b for b, gone in zip(self.blocks, drop, strict=True) if not gone)


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=7).digest())


def parse(html: str) -> Page:
    """Split a page into text blocks; unclosed and misnested tags are tolerated."""
    page, parts, stack, at = Page(), [], [], 0
    # Open inline elements: tag, depth of the element around them, and where hidden text begins in ``parts``.
    inline: list[tuple[str, int, int | None]] = []
    # Marked elements around an article or main, and whether there is one outside any.
    holders: list[Element] = []
    free_content = False

    def hide(opened: int) -> None:
        starts = [start for _, _, start in inline[opened:] if start is not None]
        if starts:
            del parts[min(starts):]

    def flush() -> None:
        hide(0)
        inline[:] = [(tag, depth, None if start is None else 0) for tag, depth, start in inline]
        block = " ".join("".join(parts).split())
        parts.clear()
        if block:
            page.blocks.append(block)

    def close(depth: int) -> None:
        while len(stack) > depth:
            stack.pop().last = len(page.blocks)
        while inline and inline[-1][1] > depth:
            inline.pop()

    while found := TAG.search(html, at):
        if found.start() > at:
            parts.append(unescape(html[at:found.start()]))
        at, (end, tag, attributes) = found.end(), found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        elif tag in VOID:
            if tag == "hr":
                flush()
        elif tag in RAW:
            closing = None if end else re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = at if end else closing.end() if closing else len(html)
        elif tag in INLINE:
            if not end:
                hidden = tag == "button" or any(_not_text(name) for name in _names(attributes))
                inline.append((tag, len(stack), len(parts) if hidden else None))
                continue
            opened = next((k for k in range(len(inline) - 1, -1, -1) if inline[k][0] == tag), None)
            if opened is not None:
                hide(opened)
                del inline[opened:]
        elif end:
            flush()
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth].tag == tag:
                    close(depth)
                    break
        else:
            flush()
            if stack and stack[-1].tag == "p":
                close(len(stack) - 1)
            while stack and stack[-1].tag in CLOSES.get(tag, ()):
                close(len(stack) - 1)
            names = _names(attributes)
            outer = stack[-1] if stack else None
            whole = tag in ("html", "body", "main")
            comments = not whole and (outer is not None and outer.comments or any(map(COMMENT_FORMS.fullmatch, names)))
            content = tag in CONTENT and not comments
            inside = outer is not None and outer.content
            unwanted = tag in NOT_TEXT or tag == "header" and not inside
            named = comments or not content and not whole and any(map(_not_text, names))
            if tag in PAGE_PARTS:
                for e in stack:
                    e.unwanted = e.unwanted and e.tag != "form"
            if content:
                marked = [e for e in stack if e.unwanted or e.named]
                holders += marked
                free_content = free_content or not marked
            place = _hash(f"{outer.place if outer else 0} {tag} {' '.join(sorted(names))}")
            element = Element(tag, len(page.blocks), inside and not comments or content, unwanted, named, comments, place)
            page.elements.append(element)
            stack.append(element)
    parts.append(unescape(html[at:]))
    flush()
    close(0)
    if not free_content:
        for e in holders:
            e.unwanted = e.named = False
    return page


def _names(attributes: str) -> set[str]:
    """Class names, ids and roles of a tag."""
    return {w for m in NAMES.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()}


def _not_text(name: str) -> bool:
    return name in NOT_TEXT_NAMES or NOT_TEXT_FORMS.fullmatch(name) is not None


def subtrees(pages: pa.Array) -> pa.Array:
    """A hash of each page's text, template included, and its distinct subtree hashes with their places."""
    out = []
    for html in pages:
        page = parse(html.as_py() or "")
        text = blake2b(page.text(set()).encode("utf-8", "replace"), digest_size=8).digest()
        out.append({"text": int.from_bytes(text, signed=True), "hashes": [
            {"hash": value, "place": place} for value, place in {value: e.place for value, e in page.subtree_hashes()}.items()]})
    return pa.array(out, pa.struct([("text", pa.int64()), ("hashes", pa.list_(
        pa.struct([("hash", pa.int64()), ("place", pa.int64())])))]))


def main_text(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([parse(html.as_py() or "").text(set(template.as_py() or ()))
                     for html, template in zip(pages, templates, strict=True)], pa.string())


def page_templates(pages: DataFrame) -> DataFrame:
    """(page, template): the subtree hashes of each page that recur on its host.

    Pages of equal text count once, whatever else differs in their html.
    """
    found = F.arrow_udf(subtrees, "struct<text: bigint, hashes: array<struct<hash: bigint, place: bigint>>>")("html")
    seen = stage(pages.select("page", "host", found.alias("found")).select(
        "page", "host", "found.text", F.inline("found.hashes")), "subtrees")
    at_place = seen.select("host", "place", "text").distinct().groupBy("host", "place").agg(F.count("*").alias("n_place"))
    repeated = (seen.select("host", "place", "hash", "text").distinct().groupBy("host", "place", "hash")
                .agg(F.count("*").alias("n")).where(F.col("n") >= MIN_PAGES))
    recurring = stage(repeated.join(at_place, ["host", "place"]).where(F.col("n") > MIN_SHARE * F.col("n_place"))
                      .select("host", "hash"), "site-templates")
    return (seen.join(recurring, ["host", "hash"]).select("page", "hash").distinct()
            .groupBy("page").agg(F.collect_list("hash").alias("template")))


def extract_text(pages: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and the main ``text`` of every row of ``pages`` (url, html).

    Blocks are joined by an empty line. A null or empty html gives an empty
    text; a null url is a host of its own; paragraphs inside an article stay
    even if the site repeats them.
    """
    host = host_and_path(F.col("url"))[0]
    named = pages.select(*keep, host.alias("_host"), F.xxhash64(host, "html").alias("_page"), "html")
    templates = stage(page_templates(named.select(F.col("_page").alias("page"), F.col("_host").alias("host"), "html")), "page-templates")
    return named.join(templates.withColumnRenamed("page", "_page"), "_page", "left").select(
        *keep, F.arrow_udf(main_text, "string")("html", "template").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, folder, "pages"), "page_id", "url").withColumn(
        "n_chars", F.char_length("text").cast("long"))
