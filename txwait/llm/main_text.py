"""Main text of web pages, without the parts that a site repeats on its pages.

Every element outside running text is a subtree that could be a site's
template: a menu, a notice, a footer. The subtrees are hashed, Spark counts how
many different texts of a host's pages surround each one, and those within many
are deleted. Copies of a page surround a subtree alike, so they count once and
their own content is no template.
Elements whose name or class says that they aren't content are deleted as well,
which also covers hosts with few pages. Where a page marks its article, only
that is read, and within it running text is never taken for a template: an
article may quote what others quote. A list or box within an article is one only
if at least half of the host's pages have it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwait.llm.tables import written
from txwait.llm.url_filter import split_url
from txwait.sources.tables import read_table

#: Elements without readable text of the page's own.
_NEVER = frozenset("head script style noscript template svg math iframe object canvas nav footer aside button select textarea dialog".split())
#: Elements that say where the main text is.
_MAIN = frozenset(("article", "main"))
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements within a line of text; any other begins and ends a block.
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements of running text, which aren't deleted as templates within an article.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt blockquote pre td th tr tbody figcaption".split())
#: An open element of the first kind ends where one of the second begins.
_CLOSED_BY = {"p": frozenset("p div ul ol dl table section article h1 h2 h3 h4 h5 h6 blockquote pre hr form nav aside footer header main figure".split()),
              "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")), "tr": frozenset(("tr",)),
              "td": frozenset(("td", "th", "tr")), "th": frozenset(("td", "th", "tr")), "option": frozenset(("option",))}
#: Words in a class, id or role that mark something other than content.
_NOT_CONTENT = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|footer|menu|navbar|nav|navigation|newsletter|notice"
    r"|popup|promo|related|share|sharing|sidebar|social|sponsored|subscribe|widget)(?:$|[\s_-])", re.I)
#: Parts of a class that say how a page is laid out, such as has-sidebar or content-sidebar-wrap.
_LAYOUT = re.compile(r"(?:^|\s)(?:(?:has|with|without|no)-\S+|\S+-(?:wrap|wrapper|container|layout|open|closed))(?=\s|$)", re.I)
_COMMENT = re.compile(r"(?:^|[\s_-])comments?(?:$|[\s_-])", re.I)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_TAG = re.compile(
    r"""<!--.*?(?:-->|$)|<(?P<raw>script|style|textarea|title|noscript|iframe)\b(?:.*?</(?P=raw)\s*>|.*$)"""
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<labels>(?:[^>"']|"[^"]*"|'[^']*')*)>|<[a-z/!?][^>]*(?:>|$)""", re.I | re.S)


#: For hashes of markup: a prime below 2**63, and a base.
_PRIME, _BASE = 2**61 - 1, 0x1B873593CC9E2D51


def _kind(name: str, attributes: str) -> str | None:
    """Whether an element's name or labels mark it as a form, a comment or other than content."""
    if name == "form":
        return "form"
    labels = _LAYOUT.sub(" ", " ".join(filter(None, (x for found in _LABELS.findall(attributes) for x in found)))) if attributes else ""
    if not labels or not _NOT_CONTENT.search(labels):
        return None
    return "comment" if _COMMENT.search(labels) else "label"


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _covered(size: int, spans: Iterable[tuple[int, int]]) -> list[bool]:
    """Which of ``size`` pieces lie in any of the spans."""
    steps = [0] * (size + 1)
    for first, end in spans:
        steps[first] += 1
        steps[end] -= 1
    return [depth > 0 for depth in accumulate(steps[:-1])]


class _Element(NamedTuple):
    name: str
    token: int  # tags and texts before it
    piece: int
    kind: str | None  # what its labels say it is, if that isn't content


class Page:
    """The pieces of text of a page, and the subtrees they lie in.

    An element's markup is hashed through sums over its tags and texts, and all
    that is asked of the open elements is counted as they open and close, so the
    time grows with the page's length only, however deep or broken its markup.
    """

    def __init__(self, html: str):
        self.pieces: list[str] = []
        self.subtrees: list[tuple[int, int, int, bool]] = []  # hash, first piece, end piece, within an article
        self._never: list[tuple[int, int]] = []
        self._labelled: list[tuple[str, int, int]] = []
        self._articles: list[tuple[bool, int, int]] = []
        self._open: list[_Element] = []
        self._blocks: list[int] = []  # places in _open of elements that aren't inline
        self._count: Counter[str] = Counter()
        self._sums, self._powers = [0], [1]
        at = 0
        for tag in _TAG.finditer(html):
            if tag.start() > at:
                self._token(html[at:tag.start()])
                self.pieces.append(unescape(html[at:tag.start()]))
            at = tag.end()
            if tag["name"]:
                self._tag(tag["name"].lower(), bool(tag["end"]), tag)
            else:
                self._token(tag[0])
        if at < len(html):
            self._token(html[at:])
            self.pieces.append(unescape(html[at:]))
        while self._open:
            self._close()
        self._kept = self._main_text()

    def _token(self, text: str) -> None:
        self._sums.append((self._sums[-1] * _BASE + _hash(text)) % _PRIME)
        self._powers.append(self._powers[-1] * _BASE % _PRIME)

    def _tag(self, name: str, ends: bool, tag: re.Match) -> None:
        if ends:
            closes = self._count[name] > 0
            while closes and self._open[-1].name != name:
                self._close()
            self._token(tag[0])
            if closes:
                self._close()
        else:
            if self._blocks and name in _CLOSED_BY.get(self._open[self._blocks[-1]].name, ()):
                block = self._blocks[-1]
                while len(self._open) > block:
                    self._close()
            if name not in _VOID:
                if name not in _INLINE:
                    self._blocks.append(len(self._open))
                self._open.append(_Element(name, len(self._sums) - 1, len(self.pieces), _kind(name, tag["labels"])))
                self._count[name] += 1
            self._token(tag[0])
        if name not in _INLINE:
            self.pieces.append(" ")

    def _close(self) -> None:
        name, token, first, kind = self._open.pop()
        self._count[name] -= 1
        if name not in _INLINE:
            self._blocks.pop()
        end = len(self.pieces)
        inside = any(self._count[x] for x in _MAIN)
        if name in _NEVER or name == "header" and not inside:
            self._never.append((first, end))
        elif name in _MAIN:
            self._articles.append((kind == "comment", first, end))
        elif kind and name not in ("html", "body"):
            self._labelled.append((kind, first, end))
        elif name not in _INLINE and name not in ("html", "body", "form") and not (inside and name in _PROSE):
            markup = (self._sums[-1] - self._sums[token] * self._powers[len(self._sums) - 1 - token]) % _PRIME
            self.subtrees.append((markup, first, end, inside))

    def _main_text(self) -> list[bool]:
        """Which pieces are main text as far as the page itself tells."""
        size = len(self.pieces)
        articles = [(first, end) for comment, first, end in self._articles if not comment]
        comments = [(first, end) for comment, first, end in self._articles if comment] if articles else []
        never = _covered(size, self._never + comments)
        kept = [m and not n for m, n in zip(_covered(size, articles) if articles else [True] * size, never, strict=True)]
        before = list(accumulate((len(p.strip()) if k else 0 for p, k in zip(self.pieces, kept, strict=True)), initial=0))
        dropped = []
        for kind, first, end in self._labelled:
            held, total = before[end] - before[first], before[-1]
            # an element around the marked article, or a form around the whole page, is its frame
            frame = held == total if kind in ("comment", "form") or not articles else 2 * held > total
            if not (frame and total and (articles or kind == "form")):
                dropped.append((first, end))
        return [k and not d for k, d in zip(kept, _covered(size, dropped), strict=True)]

    def surrounded(self) -> set[tuple[int, int, bool]]:
        """The hash of each subtree with one of the main text around it, whatever the order of its pieces, and if it is within an article."""
        words = (" ".join(p.split()) if k else "" for p, k in zip(self.pieces, self._kept, strict=True))
        before = list(accumulate((_hash(w) if w else 0 for w in words), initial=0))
        around = ((h, before[-1] - before[end] + before[first], inside) for h, first, end, inside in self.subtrees)
        return {(h, (x + 2**63) % 2**64 - 2**63, inside) for h, x, inside in around}

    def text(self, templates: frozenset[int]) -> str:
        """The main text without the subtrees whose hash is in ``templates``; white space counts as one space."""
        gone = _covered(len(self.pieces), ((first, end) for h, first, end, _ in self.subtrees if h in templates))
        return " ".join("".join(p if k and not g else " " for p, k, g in zip(self.pieces, self._kept, gone, strict=True)).split())


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages, found = [], []
        for i, html in enumerate(batch.column("html")):
            found += Page(html.as_py()).surrounded()
            pages += [i] * (len(found) - len(pages))
        at = pa.array(pages, pa.int64())
        yield pa.RecordBatch.from_arrays([
            batch.column("host").take(at), batch.column("page").take(at), *(pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)),
            pa.array([x[2] for x in found], pa.bool_())], ["host", "page", "subtree", "around", "inside"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(html.as_py()).text(frozenset(templates.as_py() or ()))
                 for html, templates in zip(batch.column("html"), batch.column("templates"), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, min_pages: int = 10, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """One row per input row: page_id, url and text (empty if the page has none).

    A subtree is a template when it is on at least ``min_pages`` pages of its
    host that differ in the main text around it, however large the host is.
    Within an article, it must also be on half of the host's different pages.
    Each page is joined with the templates on it alone, so a host may have any
    number of them. Pages without a host are treated as one host. Null html is
    an empty page. Repeated rows each give a row; other columns are ignored.
    """
    host, _ = split_url(F.col(url_col).cast("string"))
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        html.alias("html"), host.alias("host"), F.xxhash64(html).alias("page"))
    found = written(rows.select("host", "page", "html").mapInArrow(_subtrees, "host string, page long, subtree long, around long, inside boolean"), "subtrees")
    pages_of = found.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    often = found.groupBy("host", "subtree", "around").agg(F.every("inside").alias("inside")).groupBy("host", "subtree").agg(
        F.count("*").alias("seen"), F.every("inside").alias("inside")).filter(F.col("seen") >= min_pages)
    templates = written(often.join(pages_of, "host").filter(~F.col("inside") | (2 * F.col("seen") >= F.col("pages"))).select("host", "subtree"), "templates")
    on_pages = written(found.join(templates, ["host", "subtree"]).groupBy("host", "page").agg(
        F.collect_set("subtree").alias("templates")), "page-templates")
    return rows.join(on_pages, ["host", "page"], "left").select("page_id", "url", "html", "templates").mapInArrow(
        _texts, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
