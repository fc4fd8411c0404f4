"""Extract the main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.shared import texts

_TAG = re.compile(r"""</?([a-zA-Z][^\s/>]*)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+)>|</?([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""")
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title".split())
_SKIPPED = frozenset("noscript template iframe svg math select button object".split())  # left out if they are closed
_NESTED = frozenset("template svg math object".split())  # those that may hold their like
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split())
_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPE = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
_MAIN = frozenset(("article", "main"))
_ASIDE = frozenset("nav footer aside form dialog menu".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Names that sites give to what surrounds an article, and the endings that they add to them.
_SURROUNDING = (
    r"ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|overlay|side-?bar|menu|nav|navbar|navigation|"
    r"breadcrumbs?|pagination|pager|footer|site-header|page-header|masthead|topbar|comments?|disqus\w*|replies|respond|share|sharing|social|related|"
    r"recommended|newsletter|subscribe|signup|login|search|widget|skip-link|complementary|contentinfo|alert")
_ENDING = (
    r"area|articles?|banner|bar|bars|block|box|buttons?|consent|container|content|footer|form|header|icons?|inner|items?|left|links?|list|media|menu|notice|"
    r"outer|panel|popup|posts?|right|section|share|signup|slot|stories|thread|top|unit|widget|wrap|wrapper|\d+")
# A class or id that is such a name is left out. One that only begins like it leaves the decision to the text's density.
_ASIDE_NAME = re.compile(rf"(?:^|\s)(?:{_SURROUNDING})(?:[-_]+(?:{_ENDING}))*(?=\s|$)", re.I)
_DOUBTFUL_NAME = re.compile(rf"(?:^|\s)(?:{_SURROUNDING})[-_]", re.I)


def _closed(html: str, name: str) -> dict[int, int]:
    """Where each element of this name that has an end tag starts, and where it ends."""
    out: dict[int, int] = {}
    unclosed: list[int] = []
    for m in re.finditer(rf"<(/?){name}(?=[\s/>])", html, re.I):
        tag = _TAG.match(html, m.start())
        if not tag:
            break
        if m[1]:
            if unclosed:
                out[unclosed.pop()] = tag.end()
        elif html[tag.end() - 2] != "/":
            if name not in _NESTED:
                unclosed.clear()
            unclosed.append(m.start())
    return out


class Page:
    """The elements of a page in document order: for each its tag, parent, and the text directly before, in and after its children."""

    def __init__(self, html: str):
        self.tag, self.parent, self.aside = ["body"], [0], [False]
        self.doubtful: list[int] = []
        self.open: Counter[str] = Counter()
        self.forms: list[int] = []  # those that are shown
        self.parts: list[tuple[int, str]] = []  # (element, text); a block's edge is a text of one space
        stack, at, end = [0], 0, len(html)
        closed: dict[str, dict[int, int]] = {}
        while at < end:
            start = html.find("<", at)
            if start < 0:
                start = end
            if start > at:
                self.parts.append((stack[-1], unescape(html[at:start])))
            if start == end:
                break
            if html.startswith("<!--", start):
                close = html.find("-->", start + 4)
                at = end if close < 0 else close + 3
                continue
            m = _TAG.match(html, start)
            if not m:
                letter = html[start + 1 : start + 2]
                if letter.isascii() and letter.isalpha() or letter in ("/", "!"):  # a tag cut off by the end of the page
                    break
                self.parts.append((stack[-1], "<"))
                at = start + 1
                continue
            at = m.end()
            name = (m[1] or m[3] or "").lower()
            if not name:
                continue
            if html[start + 1] == "/":
                self._close(stack, name)
            elif name in _RAW:
                close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
                at = close.end() if close else end
            elif name in _SKIPPED:
                if name not in closed:
                    closed[name] = _closed(html, name)
                at = closed[name].get(start, at)
            elif name in ("html", "body", "head"):
                continue
            else:
                self._open(stack, name, m[2] or m[4] or "")

    def _open(self, stack: list[int], name: str, attributes: str) -> None:
        if name not in _INLINE:
            self._imply(stack, {"p"}, frozenset(("td", "th", "li", "blockquote", "div", "section", "article", "main")))
            if name in _SAME:
                self._imply(stack, _SAME[name], _SCOPE[name])
            self.parts.append((stack[-1], " "))
        if name in _VOID:
            return
        found = {a[1].lower(): a[2] or a[3] or a[4] or "" for a in _ATTRIBUTE.finditer(attributes)} if attributes else {}
        names = f"{found.get('class', '')} {found.get('id', '')} {found.get('role', '')}"
        hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "").lower()
        outside = name == "header" and not any(self.open[m] for m in _MAIN)
        named = name not in _MAIN and name not in _HEADINGS
        self.tag.append(name)
        self.parent.append(stack[-1])
        self.aside.append(hidden or outside or name in _ASIDE or (named and bool(_ASIDE_NAME.search(names))))
        stack.append(len(self.tag) - 1)
        self.open[name] += 1
        if named and _DOUBTFUL_NAME.search(names):
            self.doubtful.append(stack[-1])
        if name == "form" and not hidden:
            self.forms.append(stack[-1])

    def _imply(self, stack: list[int], names: set[str], scope: frozenset[str] | set[str]) -> None:
        """Close an open element that the next one ends without a tag."""
        if not any(self.open[name] for name in names):
            return
        for k in range(len(stack) - 1, 0, -1):
            tag = self.tag[stack[k]]
            if tag in names:
                self.parts.append((stack[k], " "))
                self._leave(stack, k)
                return
            if tag in scope:
                return

    def _leave(self, stack: list[int], k: int) -> None:
        self.open.subtract(self.tag[e] for e in stack[k:])
        del stack[k:]

    def _close(self, stack: list[int], name: str) -> None:
        if not self.open[name]:
            return
        for k in range(len(stack) - 1, 0, -1):
            tag = self.tag[stack[k]]
            if tag == name:
                if name not in _INLINE:
                    self.parts.append((stack[k], " "))
                self._leave(stack, k)
                return
            if name in _INLINE and tag not in _INLINE:
                return

    def drop_asides(self) -> None:
        """Mark everything in menus, adverts, comments and the like, but never what holds an article.

        Some sites put the whole page into a form. Where no element is named
        as the article, a form with most of the page's text holds it.
        """
        for k in range(len(self.tag) - 1, 0, -1):
            if self.tag[k] in _MAIN:
                up = self.parent[k]
                while up and (self.tag[up] not in _ASIDE or self.tag[up] == "form"):
                    self.aside[up] = False
                    up = self.parent[up]
        if self.forms and _MAIN.isdisjoint(self.tag):
            for k in self.forms:
                self.aside[k] = False
            chars = [0] * len(self.tag)
            for k, text in self.parts:
                chars[k] += len(text.strip())
            for k in range(len(self.tag) - 1, 0, -1):
                if not self.aside[k]:
                    chars[self.parent[k]] += chars[k]
            for k in self.forms:
                self.aside[k] = 2 * chars[k] <= chars[0]
        for k in range(1, len(self.tag)):
            self.aside[k] = self.aside[k] or self.aside[self.parent[k]]

    def densities(self) -> tuple[list[float], list[float]]:
        """Each element's composite text density, and the sum of its children's."""
        n = len(self.tag)
        chars, links, tags, anchors = [0] * n, [0] * n, [1] * n, [0] * n
        linked = [False] * n
        for k in range(1, n):
            linked[k] = linked[self.parent[k]] or self.tag[k] == "a"
            anchors[k] = self.tag[k] == "a"
        for k, text in self.parts:
            if not self.aside[k]:
                size = len(text.strip())
                chars[k] += size
                links[k] += size * linked[k]
        for k in range(n - 1, 0, -1):
            if not self.aside[k]:
                for counts in (chars, links, tags, anchors):
                    counts[self.parent[k]] += counts[k]
        share = links[0] / max(1, chars[0])
        density, sums = [0.0] * n, [0.0] * n
        for k in range(n):
            c, lc = chars[k], links[k]
            if c and not self.aside[k]:
                base = math.log(c / max(1, c - lc) * lc + share * c + math.e)
                density[k] = c / tags[k] * math.log(max(1.0, c / max(1, lc) * tags[k] / max(1, anchors[k])) + 1e-9) / max(1e-9, math.log(base + 1))
            if k:
                sums[self.parent[k]] += density[k]
        return density, sums


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, with single spaces.

    Every element has a density, its characters per tag adjusted for the share
    of links; the element whose children's densities have the largest sum is
    the core. The smallest density on the way from there to the body is the
    threshold by which its neighbours along that way still belong to the text.
    A core inside an ``article`` or ``main`` element stands for that whole element.

    Elements with the name of a menu, an advert or the like are left out, headings
    excepted. One whose name only begins so (``related-work``) is left out if
    it has less than half the core's density.
    """
    if not html:
        return ""
    page = Page(html)
    page.drop_asides()
    density, sums = page.densities()
    core = max(range(len(sums)), key=lambda k: (sums[k], density[k], -k))
    path, whole = [core], None
    while path[-1]:
        path.append(page.parent[path[-1]])
    if page.doubtful:
        poor = {k for k in page.doubtful if 2 * density[k] < density[core]}.difference(path)
        for k in range(1, len(sums)):
            page.aside[k] = page.aside[k] or k in poor or page.aside[page.parent[k]]
    for k in path:
        if page.tag[k] in _MAIN:
            whole = k
            break
    kept = [False] * len(sums)
    if whole is not None:
        kept[whole] = True
    else:
        threshold, way = min(density[k] for k in path), set(path[1:])
        kept[core] = True
        for k in range(1, len(kept)):
            if page.parent[k] in way and k not in way:
                kept[k] = kept[k] or density[k] >= threshold or page.tag[k] in ("h1", "h2", "p")
        for k in path[1:]:
            kept[k] = False
    out = []
    for k in range(1, len(kept)):
        kept[k] = kept[k] or (kept[page.parent[k]])
    direct = set(path) if whole is None else set()  # text that stands beside the core, in no element of its own
    for k, text in page.parts:
        if text == " " or ((kept[k] or k in direct) and not page.aside[k]):
            out.append(text)
    return " ".join("".join(out).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each page (``page_id``, ``url``, ``html``): ``page_id``, ``url``, ``text``, ``n_chars``.

    Menus, headers, footers, side bars, notices, adverts, forms, scripts and
    comments are left out; nothing of the article is cut. Null, empty and
    text-free pages give an empty text. Rows are returned one for one, and a
    page cut off within a tag ends there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, column in texts(batches, "html"):
            found = [main_text(t.decode("utf-8", "replace") if t else None) for t in column]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
