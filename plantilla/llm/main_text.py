"""Main text of web pages, by the consensus of each host's pages.

First every page scores its containers by the text in them.  The scores are
votes for the containers' generalised paths (tags and classes, with numbers
blanked), which Spark adds up per host.  Then every page is read again, and its
text is taken from the container at its host's winning path, or from its own best
one where the page lacks that path, with the article text around it.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out, by tag, role or name.  A header inside an article
belongs to it, and an element around the article stays whatever its name.  Character references are decoded, white space in a block
becomes one space, and blocks are joined by an empty line.  Null, empty and
broken pages never fail: what has no text gives an empty string.  Pages without a
host vote together.  Repeated pages each vote and each get their text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantilla.llm.work import join_hot, prepare, written
from plantilla.sources.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
CONTAINERS = {"article", "div", "main", "section", "td"}
ARTICLES = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: What these hold is never text of the page.
NO_TEXT = {
    "audio", "button", "canvas", "iframe", "noscript", "object", "script", "select", "style", "svg", "template", "textarea",
    "title", "video",
}
BESIDE = {"aside", "footer", "menu", "nav"}
DROPPED = BESIDE | {"dialog", "form", "header"}
DROPPED_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "menu", "menubar", "navigation", "search"}
#: Names of reader comments, and all names of what is not part of an article.
COMMENT_NAMES = {"comment", "comments", "disqus"}
DROPPED_NAMES = COMMENT_NAMES | {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies",
    "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup",
    "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget", "widgets",
}
NOT_THE_THING = ("cat-", "category-", "has-", "no-", "tag-", "topic-", "with-", "without-")
#: Words after a name that leave its meaning: a comment-list is comments, but comments-open is not.
PARTS = {
    "area", "bar", "block", "body", "box", "buttons", "container", "content", "form", "group", "icons", "inner", "items", "left",
    "links", "list", "right", "section", "slot", "top", "unit", "wrap", "wrapper", "",
}
#: How much of a block's score its containers get, from the innermost out, and how much more some tags count.
FADE, TAG_WEIGHT = 0.7, {"article": 3.0, "main": 2.0, "body": 0.5}


def general_path(parent: str, tag: str, classes: str) -> str:
    """A digest, so that paths in deeply nested pages stay short."""
    names = sorted(re.sub(r"\d+", "#", c) for c in classes.lower().split())
    path = f"{parent}>{'.'.join([tag, *names])}"
    return blake2b(path.encode("utf-8", "surrogatepass"), digest_size=12).hexdigest()


def own_names(given: dict[str, str | None], anchor: bool = False) -> set[str]:
    """The listed words that name an element by its classes and id.  The id of an
    ``anchor`` is made from a title, so it only counts when it names comments."""
    found, by_id = set(), own_names({"class": given["id"]}) if given.get("id") else set()
    for name in (given.get("class") or "").lower().split():
        parts = re.split(r"[^a-z]+", name)
        while len(parts) > 1 and parts[-1] in PARTS:
            parts.pop()
        if parts[-1] in DROPPED_NAMES and not name.startswith(NOT_THE_THING):
            found.add(parts[-1])
    return found | (by_id & COMMENT_NAMES if anchor else by_id)


class Element(NamedTuple):
    parent: int
    tag: str
    path: str
    marked: bool = False  # by its tag, role or name no part of an article
    in_article: bool = False
    in_comments: bool = False


class Block(NamedTuple):
    element: int
    text: str
    unlinked: int  # characters outside links
    title: bool = False


class PageReader(HTMLParser):
    """Cuts a page into blocks of text, each with the elements around it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, element, without text
        self.n_open: dict[str, int] = defaultdict(int)
        self.elements = [Element(-1, "body", general_path("", "body", ""))]  # its tags may be left out
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked, self.in_link, self.in_title = 0, False, False

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(self.open[-1][1] if self.open else 0, text, max(0, len(text) - self.linked), self.in_title))
            self.parts = []
        self.linked = 0

    def _push(self, tag: str, element: int, no_text: bool) -> None:
        self.open.append((tag, element, no_text))
        self.n_open[tag] += 1

    def _close(self, k: int) -> None:
        for tag, _, _ in self.open[k:]:
            self.n_open[tag] -= 1
        del self.open[k:]

    def _element(self, around: int, tag: str, given: dict[str, str | None]) -> Element | None:
        """The element, if it holds text of its own or may have to go."""
        outer = self.elements[around]
        anchor = tag in HEADINGS or tag == "section" and outer.in_article
        names = own_names(given, anchor) if given and tag != "html" else set()
        marked = tag in DROPPED or "hidden" in given or given.get("role") in DROPPED_ROLES or bool(names)
        if tag in ARTICLES and not self.n_open["article"] or tag == "header" and outer.in_article:
            marked = False
        if not marked and tag not in CONTAINERS:
            return None
        comments = bool(names & COMMENT_NAMES) or (outer.in_comments and (tag not in ARTICLES or self.n_open["article"] > 0))
        path = general_path(outer.path, tag, given.get("class") or "")
        return Element(around, tag, path, marked, outer.in_article or tag in ARTICLES, comments)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            self.in_title = tag == "h1"
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True
        if tag in VOID:
            return
        if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
            self._close(len(self.open) - 1)  # its end tag may be left out
        _, around, no_text = self.open[-1] if self.open else ("", 0, False)
        if tag == "body":
            return
        if not no_text and tag in NO_TEXT:
            self.end_block()
            self._push(tag, around, True)
            return
        new = None
        if not no_text and (attrs or tag in CONTAINERS or tag in DROPPED):
            new = self._element(around, tag, dict(attrs))
        if new:
            self.end_block()
            self.elements.append(new)
            self._push(tag, len(self.elements) - 1, False)
        elif self.n_open[tag]:
            self._push(tag, around, no_text)  # or its end tag would close the outer one

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in NO_TEXT:  # or all that follows would be silent
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
            self.in_title = False
        elif tag == "a":
            self.in_link = False
        if self.n_open[tag]:
            k = next(k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag)
            if self.open[k][1] != (self.open[k - 1][1] if k else 0):
                self.end_block()
            self._close(k)

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)

    def held(self, counts: Callable[[Element], bool]) -> list[int]:
        """Characters outside links in each element, of the blocks whose element counts."""
        sums = [0] * len(self.elements)
        for block in self.blocks:
            if counts(self.elements[block.element]):
                sums[block.element] += block.unlinked
        for i in range(len(sums) - 1, 0, -1):
            sums[self.elements[i].parent] += sums[i]
        return sums

    def drop_marked(self) -> None:
        """Drop the blocks in marked elements, but not in those around the article.

        These hold, with others at their path, most of the text in article and main
        elements.  Where there is no such text, and for forms, most of all text
        counts, reader comments aside."""
        articles = self.held(lambda e: e.in_article and not e.in_comments)
        whole = self.held(lambda e: not e.in_comments)
        if not whole[0]:
            whole = self.held(lambda e: True)
        in_articles, in_all = defaultdict(int), defaultdict(int)
        for i, e in enumerate(self.elements):
            if e.marked:
                in_articles[e.path] += articles[i]
                in_all[e.path] += whole[i]
        dropped = [False]
        for e in self.elements[1:]:
            around = 2 * in_articles[e.path] > articles[0] if e.marked else True
            if not around and (e.tag == "form" or not articles[0] and e.tag not in BESIDE):
                around = 2 * in_all[e.path] > whole[0]
            dropped.append(dropped[e.parent] or not around)
        self.blocks = [b for b in self.blocks if not dropped[b.element]]


def read_page(html: str | None) -> PageReader:
    page = PageReader()
    page.feed(html or "")
    page.close()
    page.end_block()
    page.drop_marked()
    return page


def path_scores(page: PageReader) -> dict[str, float]:
    """What each container path of a page holds of its text."""
    held = [0.0] * len(page.elements)
    for block in page.blocks:
        held[block.element] += block.unlinked
    scores: dict[str, float] = defaultdict(float)
    for i in range(len(held) - 1, -1, -1):
        parent, tag, path = page.elements[i][:3]
        if held[i]:
            scores[path] += held[i] * TAG_WEIGHT.get(tag, 1.0)
        if i:
            held[parent] += FADE * held[i]
    return scores


def text_at(page: PageReader, path: str | None) -> str:
    """The article text in and around the containers at ``path``; around the page's
    best ones if it has none there.

    A title, lead or closing paragraph often stands outside the container of the
    long text.  So the text is taken from the outermost element around it that adds
    mostly unlinked text, some of it its own and not that of other containers.  An
    article or main element is left only for a title that it lacks."""
    at = next((i for i, e in enumerate(page.elements) if e.path == path), None)
    if at is None:
        scores = path_scores(page)
        path = max(scores, key=lambda p: (scores[p], p)) if scores else page.elements[0].path
        at = next(i for i, e in enumerate(page.elements) if e.path == path)
    around = [page.elements[at]]
    while around[-1].parent >= 0:
        around.append(page.elements[around[-1].parent])
    level = {e.path: k for k, e in enumerate(around)}
    # how far out from ``path`` each element is first enclosed
    first = [len(around) - 1]
    for e in page.elements[1:]:
        first.append(min(first[e.parent], level.get(e.path, len(around))))
    added: list[list[Block]] = [[] for _ in around]
    for block in page.blocks:
        added[first[block.element]].append(block)
    article = max((k for k, e in enumerate(around) if e.tag in ARTICLES), default=len(around))
    widest, titled = 0, any(b.title for b in added[0])
    length = unlinked = 0
    own = title = False
    for k in range(1, len(around)):
        length += sum(len(b.text) for b in added[k])
        unlinked += sum(b.unlinked for b in added[k])
        title |= any(b.title and b.unlinked for b in added[k])
        own |= k <= article and any(page.elements[b.element].path == around[k].path for b in added[k])
        if 2 * unlinked > length and (own or title and not titled):
            widest, titled = k, titled or title
            length = unlinked = 0
            own = title = False
    return "\n\n".join(b.text for b in page.blocks if first[b.element] <= widest)


def host_of(url: str | Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def host_paths(pages: DataFrame, url: str, html: str) -> DataFrame:
    """``host, path``: the container path with the most votes on each host."""

    @F.pandas_udf("array<struct<path: string, score: double>>")
    def votes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"path": p, "score": s} for p, s in path_scores(read_page(text)).items()])

    cast = pages.select(host_of(url).alias("host"), F.inline(votes(F.coalesce(html, F.lit("")))))
    added = cast.groupBy("host", "path").agg(F.sum("score").alias("score"))
    return added.groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path"))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the main text of each page, replacing a column of that name."""
    prepare(pages.sparkSession)
    winners = written(host_paths(pages, url, html), "host-paths").select(F.col("host").alias("_host"), F.col("path").alias("_path"))

    @F.pandas_udf("string")
    def main_text(texts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([text_at(read_page(t), p) for t, p in zip(texts, paths)], dtype=object)

    placed = join_hot(pages.withColumn("_host", host_of(url)), winners, "_host", "left")
    return placed.withColumn(out, main_text(F.coalesce(html, F.lit("")), "_path")).drop("_host", "_path")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
