"""The main text of web pages, found by comparing pages of one site.

A page is read into lines, one per block of text. Elements that by name never
hold an article's text (menus, forms, scripts, adverts, comments ...) are left
out, but for an article inside of them: a layout element may be named after a part
of it ("with-sidebar"). Where several articles stand in such elements, as teasers
and comments also do, those within the fewest are the page's. Pages of one host with the same lines count as one. Each is then laid beside
the other page of the host whose URL path is nearest; lines that both have, in the
same order, are the site's template and go from every copy.
Lines of an element that declares itself the article are kept: two articles that
quote the same passage are not a template."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.neighbours import with_neighbours
from fleetlens.llm.tables import read, stored

#: Elements without any text to read.
SILENT = frozenset("head script style noscript template svg math iframe object canvas audio video select textarea button".split())
#: Elements without text of the page itself, unless they hold its article.
SKIPPED = SILENT | frozenset("nav header footer aside form menu dialog".split())
#: Words in a class, id or role that mark menus, notices, adverts and comments.
MARKS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "disqus footer gdpr header menu modal nav navbar navigation newsletter notice popup promo promoted related "
                  "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: What a name inside an article may hold beside such a word and still mark a part
#: that isn't text: "ad-slot" does, "ad-hoc" and "related-work" don't.
BOXES = frozenset("area articles bar block box button buttons container form inner item items links list post posts section slot "
                  "thread unit wrapper".split())
#: Elements that run within a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an open element of these kinds ends when another of its group begins.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ARTICLE = frozenset(("article", "main"))


#: A comment, declaration or tag; anything else is text. A tag without an end stops
#: before the next one or before a quote without a partner, so no place is read twice.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>?""", re.S)
_MARKED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
#: Elements whose content is not markup, and where it ends.
RAW = {t: re.compile(f"</{t}", re.I) for t in ("script", "style", "textarea", "title")}


class _Lines:
    """Collects (text, whether in an article, how many skipped elements are around it) by block."""

    def __init__(self) -> None:
        self.lines: list[tuple[str, bool, int]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, int, int, int]] = []  # elements, and the three counts before each
        self.names: Counter[str] = Counter()  # of the open elements
        self.skipped = self.articles = self.around = 0

    def feed(self, html: str) -> None:
        at = 0
        while tag := _TAG.search(html, at):
            if not self.skipped and tag.start() > at:
                self.text.append(unescape(html[at:tag.start()]))
            at = tag.end()
            if name := (tag[2] or "").lower():
                if tag[1]:
                    self.end(name)
                else:
                    self.begin(name, tag[3])
                    if name in RAW:
                        close = RAW[name].search(html, at)
                        at = close.start() if close else len(html)
        if not self.skipped:
            self.text.append(unescape(html[at:]))
        self.end_line()

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self.articles > 0, self.around))
        self.text = []

    def begin(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if self.open and self.open[-1][0] in CLOSED_BY.get(tag, ()):
            self.leave()
        marked = bool(attributes) and any(_marks(n, self.articles > 0) for v in _MARKED.findall(attributes) for n in v.lower().split())
        inside = tag == "header" and self.articles > 0  # an article's own heading
        skip = (tag in SKIPPED and not inside) or (tag not in ARTICLE and tag not in ("html", "body") and marked)
        silent = self.skipped and tag in ARTICLE and any(t in SILENT for t, *_ in self.open)
        self.open.append((tag, self.skipped, self.articles, self.around))
        self.names[tag] += 1
        if tag in ARTICLE and self.skipped and not self.articles and not silent:
            self.around += self.skipped + marked
            self.skipped = 0
        elif tag == "form" and not self.skipped and not self.articles:  # perhaps around the whole page
            self.around += 1
        else:
            self.skipped += skip
        self.articles += tag in ARTICLE

    def leave(self) -> None:
        tag, self.skipped, self.articles, self.around = self.open.pop()
        self.names[tag] -= 1

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        if self.names[tag]:
            while self.open[-1][0] != tag:
                self.leave()
            self.leave()


def _marks(name: str, in_article: bool) -> bool:
    """Whether an element's name says that it holds no text of the page itself.

    Within an article all of the name must say so, and a header is the article's own."""
    words = set(re.findall("[a-z]+", name))
    if in_article:
        return bool(words & MARKS - {"header"}) and words <= MARKS | BOXES
    return bool(words & MARKS)


def page_lines(html: str) -> list[tuple[str, bool]]:
    """The page's own lines, each with whether an article holds it.

    A form's lines count where no article is found and the form holds most of the text."""
    parser = _Lines()
    parser.feed(html)
    fewest = min((around for _, article, around in parser.lines if article), default=None)
    if fewest is None:
        inside, outside = (sum(len(t) for t, _, around in parser.lines if (around > 0) == form) for form in (True, False))
        return [(t, False) for t, _, around in parser.lines if not around or inside > outside]
    return [(t, article) for t, article, around in parser.lines if not around or (article and around == fewest)]


#: Most bits that comparing two pages keeps at a time (32 MB).
TABLE_BITS = 1 << 28


def shared_lines(a: list, b: list) -> set[int]:
    """Indexes in ``a`` of a longest common subsequence with ``b``.

    Each line of ``a`` gives a row of bits, clear where one more line of ``b``
    makes the common subsequence longer. Where all rows together are too large,
    ``a`` is halved, and ``b`` cut where both halves share most."""
    if not a or not b:
        return set()
    if len(a) * len(b) > TABLE_BITS and len(a) > 1:
        half = len(a) // 2
        left, right = (_lengths(x, y) for x, y in ((a[:half], b), (a[half:][::-1], b[::-1])))
        cut = int(np.argmax(left + right[::-1]))
        return shared_lines(a[:half], b[:cut]) | {half + i for i in shared_lines(a[half:], b[cut:])}
    rows = list(_rows(a, b))
    found, i, j = set(), len(a) - 1, len(b) - 1
    while i >= 0 and j >= 0:
        if a[i] == b[j]:
            found.add(i)
            i, j = i - 1, j - 1
        elif rows[i] >> j & 1:
            j -= 1
        else:
            i -= 1
    return found


def _rows(a: list, b: list) -> Iterator[int]:
    places: dict[object, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    row = every = (1 << len(b)) - 1
    for line in a:
        same = row & places.get(line, 0)
        row = (row + same | row - same) & every
        yield row


def _lengths(a: list, b: list) -> np.ndarray:
    """What ``a`` shares with the first 0, 1, ... lines of ``b``."""
    for row in _rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(b)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``.

    Blocks are joined by one space, in page order. The text is empty for null or
    empty pages and where nothing but template is found. Pages without a valid
    URL are compared among themselves."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    parsed = (rows.mapInArrow(_parsed, f"page_id {kind}, url string, host string, path string, lines array<string>, article array<boolean>")
              .withColumn("version", F.xxhash64("lines")))
    # Lines are compared by their hashes, so the texts themselves need not be dealt out.
    distinct = (parsed.filter(F.size("lines") > 0)
                .select("host", "version", "path", F.transform("lines", lambda line: F.xxhash64(line)).alias("lines"))
                .groupBy("host", "version").agg(F.min(F.struct("path", "lines")).alias("first"))
                .select("host", "first.path", "version", F.struct("host", "first.path", "first.lines").alias("page")))
    templates = stored(with_neighbours(stored(distinct, "pages"), ["host", "path", "version"], "page")
                       .select("host", "version", "page", "previous", "next")
                       .mapInArrow(_templates, "host string, version long, template array<int>"), "templates")
    return (parsed.join(templates, ["host", "version"], "left").select("page_id", "url", "lines", "article", "template")
            .mapInArrow(_extracted, f"page_id {kind}, url string, text string, n_chars long"))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            hosts, paths, texts, articles = [], [], [], []
            for url, html in zip(part.column("url").to_pylist(), part.column("html").to_pylist()):
                try:
                    parts = urlsplit(url or "")
                except ValueError:
                    parts = urlsplit("")
                lines = page_lines(html)
                hosts.append(parts.netloc.lower())
                paths.append(parts.path)
                texts.append([t for t, _ in lines])
                articles.append([a for _, a in lines])
            yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(hosts, pa.string()), pa.array(paths, pa.string()),
                                   pa.array(texts, pa.list_(pa.string())), pa.array(articles, pa.list_(pa.bool_()))],
                                  ["page_id", "url", "host", "path", "lines", "article"])


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which lines of each page are template, for the pages that have any."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            found = [_template(*p) for p in zip(*(part.column(c).to_pylist() for c in ("page", "previous", "next")))]
            yield pa.record_batch([part.column("host"), part.column("version"), pa.array(found, pa.list_(pa.int32()))],
                                  ["host", "version", "template"]).filter(pa.array(map(bool, found), pa.bool_()))


def _template(page: dict, *others: dict | None) -> list[int]:
    near = [o for o in others if o and o["host"] == page["host"]]
    if not near:
        return []
    nearest = max(near, key=lambda o: len(commonprefix([o["path"], page["path"]])))
    return sorted(shared_lines(page["lines"], nearest["lines"]))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            texts = [_text(*p) for p in zip(*(part.column(c).to_pylist() for c in ("lines", "article", "template")))]
            yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def _text(lines: list[str], article: list[bool], template: list[int] | None) -> str:
    gone = set(template or ())
    return " ".join(t for i, (t, own) in enumerate(zip(lines, article)) if own or i not in gone)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read(spark, folder, "pages"))
