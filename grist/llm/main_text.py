"""The main text of web pages, found by composite text density.

Every block element of a page gets a density: its characters outside links per
tag. The element whose children's densities sum to most holds the main text.
The least density on the path from the page's body down to it is the
threshold: other parts at least as dense belong to the text as well, and so do
headings beside that path.
What a page says about itself (menus, forms, adverts, comments...) is left
out before, by element, role or class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm import wordhash

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)"
    r"|<[/!?][^>]*(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""(class|id|role|style|hidden|aria-hidden)\b\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content isn't markup; it runs up to their end tag.
_RAW = {"script", "style", "title", "textarea", "iframe", "noscript", "noembed", "noframes", "xmp"}
_EMPTY = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand inside a line of text.
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr",
}
#: Elements that are never part of the text.
_ASIDE = {"nav", "footer", "aside", "form", "button", "select", "label", "dialog", "menu", "template", "svg", "math", "canvas", "audio", "video", "object"}
_ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
#: Words in a class or id that mark such parts.
_ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "commentlist",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
}
#: Elements that hold the page or its text, whatever their class says.
_KEPT = {"html", "body", "main", "article"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that a start tag ends if they are open, and those that it looks no further than.
_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _KEPT:
        return False
    if tag in _ASIDE or tag == "header" and not in_article:
        return True
    for name, value in _ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id"):
            words = {w.lower() for w in _WORD.findall(value)}
            if words & _ASIDE_WORDS or "header" in words and not in_article and tag not in ("h1", "h2"):
                return True
        elif name == "role" and value.lower() in _ASIDE_ROLES or name == "hidden":
            return True
        elif name == "aria-hidden" and value.lower() == "true" or name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
    return False


class _Page:
    """A page's elements in page order, each after its parent, and its pieces of text."""

    def __init__(self, html: str):
        self.parents, self.tags, self.aside = [-1], ["body"], [False]
        #: Element, block and text of each piece, and whether it stands in a link.
        self.pieces: list[tuple[int, int, str, bool]] = []
        self._open, self._block = [0], 0
        link, at, counts = None, 0, {}
        while at < len(html):
            found = _TOKEN.search(html, at)
            begin = found.start() if found else len(html)
            if begin > at:
                self.pieces.append((self._open[-1], self._block, unescape(html[at:begin]), link is not None))
            if not found:
                break
            at = found.end()
            tag = (found["tag"] or "").lower()
            if not tag or tag in ("html", "head", "body"):
                continue
            if tag == "br":
                self.pieces.append((self._open[-1], self._block, " ", False))
            if found["end"]:
                if tag == "a":
                    link = None
                if counts.get(tag):
                    link = self._close({tag}, counts, link)
                continue
            if tag in _RAW:
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
                continue
            if tag == "a":
                link = self._open[-1]
            aside = _is_aside(tag, found["attributes"], bool(counts.get("article")))
            if tag in _EMPTY or tag in _INLINE and not aside:
                self._block += tag == "hr"
                continue
            if tag not in _INLINE:
                self._block += 1
                if counts.get("p") and "p" in (self.tags[self._open[-1]], self.tags[self.parents[self._open[-1]]]):
                    link = self._close({"p"}, counts, link)
                ended, within = _ENDS.get(tag, ((), ()))
                if any(counts.get(t) for t in ended):
                    for element in reversed(self._open):
                        if self.tags[element] in ended:
                            link = self._close({self.tags[element]}, counts, link)
                        if self.tags[element] in ended or self.tags[element] in within:
                            break
            self.parents.append(self._open[-1])
            self.tags.append(tag)
            self.aside.append(aside)
            self._open.append(len(self.tags) - 1)
            counts[tag] = counts.get(tag, 0) + 1

    def _close(self, tags: set[str], counts: dict[str, int], link: int | None) -> int | None:
        """Close open elements up to the last one of ``tags``; returns the link that is still open."""
        while len(self._open) > 1:
            element = self._open.pop()
            tag = self.tags[element]
            counts[tag] -= 1
            self._block += tag not in _INLINE
            link = None if link == element else link
            if tag in tags:
                break
        return link


def main_text(html: str) -> str:
    """The page's main text: its blocks in page order, one on each line; empty if there is none.

    White space inside a block becomes one space. Unclosed elements end as in
    a browser; a page that breaks off gives what is there.
    """
    page = _Page(html)
    n = len(page.tags)
    sizes = [len(text) - text.count(" ") for _, _, text, _ in page.pieces]
    held = [0] * n
    for (element, *_), size in zip(page.pieces, sizes, strict=True):
        held[element] += size
    for element in range(n - 1, 0, -1):
        held[page.parents[element]] += held[element]
    # Some pages stand in one form as a whole.
    out = [page.aside[e] and not (page.tags[e] == "form" and 2 * held[e] > held[0]) for e in range(n)]
    for element in range(1, n):
        out[element] = out[element] or out[page.parents[element]]

    chars, sums, tags = [0] * n, [0.0] * n, [1] * n
    for (element, _, _, linked), size in zip(page.pieces, sizes, strict=True):
        if not linked and not out[element]:
            chars[element] += size
            sums[element] += size
    density = [0.0] * n
    for element in range(n - 1, -1, -1):
        density[element] = chars[element] / tags[element]
        parent = page.parents[element]
        if parent >= 0 and not out[element]:
            chars[parent] += chars[element]
            tags[parent] += tags[element]
            sums[parent] += density[element]
    best = max(range(n), key=sums.__getitem__)
    path, element = set(), best
    while element >= 0:
        path.add(element)
        element = page.parents[element]
    threshold = min(density[e] for e in path)
    inside = [False] * n
    for element, parent in enumerate(page.parents):
        if not out[element]:
            # A part off the path is taken whole if it and what holds it are dense enough; headings beside the path are short.
            dense = element not in path and sums[element] > 0 and min(density[element], density[parent]) >= threshold
            heading = page.tags[element] in _HEADINGS and parent in path
            inside[element] = element == best or dense or heading or parent >= 0 and inside[parent]

    blocks: dict[int, list[str]] = {}
    for element, block, text, _ in page.pieces:
        if inside[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each row of ``pages``: ``page_id``, ``url``, ``text``, ``n_chars`` (code points).

    A null or empty html gives an empty text. Repeated rows are kept, other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in wordhash.in_slices(batches, "html"):
            texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema=_SCHEMA)

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), *[F.col(c).cast("string").alias(c) for c in ("url", "html")])
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def pages_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
