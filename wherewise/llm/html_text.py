"""Main texts of web pages, from containers that the pages of a host agree on.

Each page is cut into blocks of text, and every block counts for the containers
around it. A container is named by the path of tags and classes to it, with
digits generalised so that all pages of a template share it. A page votes for
the innermost container around all of its article text: its headings, paragraphs
and sentences, and longer text of other kinds, but not lists of links or
copyright lines. The path with most votes wins its host, and every page of the
host is extracted again from that path. Where two thirds of a host's votes agree,
the path also overrules headings, paragraphs and sentences elsewhere on a page,
unless these make up most of it or belong to the same article or main element.
Otherwise a page with such text outside keeps its own choice.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments never count and are left out, by tag or by a word of a class or
id. A form, or an element left out for its name, stays if it holds most of the
page's text, as names also tell of layout. Reader comments never do, nor
does text beside an article or main element.
Character references are decoded, white space inside a block becomes one space
and blocks are joined by one space. Null, empty and textless pages give an
empty text. Pages without a readable address share one host.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved

# Text outside paragraphs and without sentences is article text from this many characters in one container.
LONG_TEXT = 40
# Winning paths are broadcast for up to this many hosts (about 100 bytes each)
# and joined by a shuffle beyond.
BROADCAST_HOSTS = 200_000
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title svg iframe".split())
LEFT_OUT = frozenset("head nav header footer aside form button select dialog menu".split()) | RAW
PLAIN = frozenset("p li ul ol dl dt dd h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption table tbody thead tr td th".split())
# Any word of a name counts, as in site-footer or main-menu; headers only as those of the page.
UNWANTED = re.compile(
    r"(?:^|[\s-])(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|login|masthead|menu|modal|"
    r"nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|share|sidebar|signup|social|sponsor\w*|subscribe|"
    r"widget)(?![a-z])|(?:^|\s)((site|page|main|top|global)-)?header(?!\S)", re.I)
COMMENTS = re.compile(r"(?:^|\s)(?!(?:has|no|with|without)-)([a-z0-9]+-)*comments?(-(area|list|section|thread))?(?!\S)", re.I)
SENTENCE = re.compile(r"[.!?\u2026]['\")\u2019\u201d]*(\s|$)|[\u3002\uff01\uff1f]")
RIGHTS = re.compile(r"\u00a9|\bcopyright\b|\ball rights reserved\b", re.I)
TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>|"""
                 r"""(/?)([a-zA-Z][^\s/>]*)([^>]*)>)""", re.S)
NAMES = re.compile(r"""\b(class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Block:
    """A piece of text and the paths of the containers around it, outermost first.

    ``linked`` tells that most of it is link text, ``prose`` that it is a heading, paragraph or sentence.
    """

    text: str
    containers: tuple[str, ...]
    linked: bool = False
    prose: bool = False


def blocks(html: str) -> list[Block]:
    """The wanted blocks of a page in order."""
    found, text, at = [], [], 0
    # Open elements that are containers or unwanted: tag, path, whether unwanted, and a number if that depends on its text.
    stack: list[tuple[str, str, bool, int]] = []
    # For each block the doubtful elements around it, and for each of those the length of its text.
    around: list[list[int]] = []
    held: list[int] = []
    # Those with text in an article or main element; -1 if any text of the page is in one.
    in_article: set[int] = set()
    in_link, link_chars, in_paragraph = False, 0, False

    def close_block():
        nonlocal link_chars
        plain = " ".join(unescape("".join(text)).split())
        text.clear()
        if plain:
            linked = 2 * link_chars > len(plain)
            found.append(Block(plain, tuple(x[1] for x in stack if x[1]), linked, not linked and not RIGHTS.search(plain)
                               and (in_paragraph or bool(SENTENCE.search(plain)))))
            around.append([x[3] for x in stack if x[3] >= 0])
            for k in around[-1]:
                held[k] += len(plain)
            if any(x[0] in ("article", "main") for x in stack):
                in_article.update([-1, *around[-1]])
        link_chars = 0

    unwanted = 0
    while True:
        m = TAG.search(html, at)
        if not unwanted:
            text.append(html[at:m.start() if m else len(html)])
            if in_link:
                link_chars += len(text[-1])
        if not m:
            break
        at = m.end()
        closing, tag, rest = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE and not unwanted:
            close_block()
        if tag == "a":
            in_link = not closing
        elif tag not in INLINE and tag not in VOID:
            in_paragraph = tag in PLAIN and not closing
        if closing:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    if not unwanted:
                        close_block()
                    unwanted -= sum(x[2] for x in stack[k:])
                    del stack[k:]
                    break
            continue
        if tag in VOID or rest.endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        names = {k.lower(): a or b or c for k, a, b, c in NAMES.findall(rest)} if rest else {}
        named = " ".join(names.values()).replace("_", "-") if tag not in ("html", "body", "article", "main") else ""
        drop = tag in LEFT_OUT and tag != "form" or bool(COMMENTS.search(named))
        doubtful = not drop and not unwanted and (tag == "form" or bool(UNWANTED.search(named)))
        if (drop or doubtful) and not unwanted and tag in INLINE:
            close_block()
        if drop or doubtful or tag not in INLINE and tag not in PLAIN:
            above = next((x[1] for x in reversed(stack) if x[1]), "")
            classes = ".".join(re.sub(r"\d+", "0", c) for c in sorted(names.get("class", "").split()))
            stack.append((tag, "" if drop else f"{above}/{tag}{'.' * bool(classes)}{classes}", drop,
                          len(held) if doubtful else -1))
            held += [0] * doubtful
            unwanted += drop
    if not unwanted:
        close_block()
    total = sum(len(b.text) for b in found)
    stays = [2 * n > total and (k in in_article or -1 not in in_article) for k, n in enumerate(held)]
    return [b for b, doubts in zip(found, around) if all(stays[k] for k in doubts)]


def article_of(containers: tuple[str, ...]) -> str:
    """The outermost article or main element among the containers, if any."""
    return next((c for c in containers if re.match(r"(article|main)(\.|$)", c.rpartition("/")[2])), "")


def own_choice(page: list[Block]) -> str:
    """The innermost container path around all article text of a page."""
    other: dict[tuple[str, ...], int] = defaultdict(int)
    for b in page:
        if not b.prose and not b.linked and not RIGHTS.search(b.text):
            # In an article, text of any length belongs to it.
            other[b.containers] += max(len(b.text), LONG_TEXT * bool(article_of(b.containers)))
    article = {b.containers for b in page if b.prose} | {c for c, n in other.items() if n >= LONG_TEXT}
    shared = os.path.commonprefix(list(article or {b.containers for b in page}))
    return shared[-1] if shared else ""


def chosen_path(page: list[Block], path: str | None, agreed: bool) -> str:
    """The container to extract a page from, given its host's winning path and whether most pages agree on that."""
    within = [b.containers for b in page if path in b.containers]
    if not path or not within:
        return own_choice(page)
    stray = [b for b in page if b.prose and path not in b.containers]
    article = article_of(within[0])
    if not stray:
        return path
    if agreed and not (article and any(article in b.containers for b in stray)):
        if sum(len(b.text) for b in stray) <= sum(len(b.text) for b in page if b.prose and path in b.containers):
            return path
    return own_choice(page)


def main_text(page: list[Block], path: str | None, agreed: bool = False) -> str:
    path = chosen_path(page, path, agreed)
    return " ".join(b.text for b in page if not path or path in b.containers)


def hosts(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.lower(F.coalesce(F.col("url").cast("string"), F.lit(""))), r"^[a-z]+://([^/?#:]+)", 1)
    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        host.alias("host"), F.col("html").cast("string").alias("html"))


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning container path of each host, and whether at least two thirds of its votes ``agreed``."""
    def vote(batches):
        for b in batches:
            paths = [own_choice(blocks(h)) if h else "" for h in b.column("html").to_pylist()]
            yield pa.record_batch([b.column("host"), pa.array(paths, pa.string())], ["host", "path"])

    votes = hosts(pages).select("host", "html").mapInArrow(vote, "host string, path string").where("path != ''")
    return (votes.groupBy("host", "path").agg(F.count("*").alias("n"))
            .groupBy("host").agg(F.max_by("path", F.struct("n", "path")).alias("path"), (3 * F.max("n") >= 2 * F.sum("n")).alias("agreed")))


def main_texts(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and its length ``n_chars``."""
    winners = saved(host_paths(pages))
    if winners.count() <= BROADCAST_HOSTS:
        winners = F.broadcast(winners)

    def extract(batches):
        for b in batches:
            texts = [main_text(blocks(h), p, bool(a)) if h else "" for h, p, a in
                     zip(*(b.column(c).to_pylist() for c in ("html", "path", "agreed")))]
            yield pa.record_batch([b.column("page_id"), b.column("url"), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return hosts(pages).join(winners, "host", "left").select("page_id", "url", "html", "path", "agreed").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
