"""Visible text of web pages, laid out as a browser would show it.

Each page is read once. Open elements stand on a stack that supplies the end
tags HTML lets authors leave out; hidden elements are skipped whole; blocks,
list items and table rows start new lines, and table cells are aligned.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import text_bytes

# Quotes hold a value together only right after its equals sign.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>=]++|=[ \t\n\f\r]*+(?:\"[^\"]*+\"|'[^']*+'|))*+)>"
    r"|[^<]++|<", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_INVISIBLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))\b", re.I)
_SPACE = re.compile(r"[ \t\n\f\r]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset("head script style template title iframe noembed noframes noscript datalist audio video canvas svg object".split())
LINE = frozenset("""address article aside body center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup html legend li main menu nav ol optgroup option search section summary tr ul caption table""".split())
# Blocks with an empty line before and after.
PARAGRAPH = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre hr table ul ol dl".split())
_CELLS, _ROWS = frozenset(["td", "th"]), frozenset(["td", "th", "tr"])
_SECTIONS = _ROWS | {"thead", "tbody", "tfoot", "caption"}
# What may stand in a head; any other start tag, or text, ends one that is still open.
IN_HEAD = frozenset("html head base basefont bgsound link meta title style script noscript noframes template".split())
# Start tags that end open elements: which ones, and the elements they stay within.
IMPLIED_ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])), "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "td": (_CELLS, frozenset(["tr", "table"])), "th": (_CELLS, frozenset(["tr", "table"])),
    "tr": (_ROWS, frozenset(["table"])),
    **{t: (_SECTIONS, frozenset(["table"])) for t in ("thead", "tbody", "tfoot")},
    "option": (frozenset(["option"]), frozenset(["select"])), "optgroup": (frozenset(["option", "optgroup"]), frozenset(["select"])),
    "body": (frozenset(["head"]), frozenset()),
}
_ENDS_PARAGRAPH = (LINE | PARAGRAPH) - {"tr", "caption", "option", "optgroup", "body", "html"}
_KEEPS_PARAGRAPH = frozenset(["td", "th", "table", "button", "caption"])


class Layout:
    """Collects inline text and line breaks."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0  # line ends wanted before the next text
        self.space = False
        self.fresh = True  # at the start of a line

    def text(self, value: str, keep_space: bool = False) -> None:
        if not keep_space:
            value = _SPACE.sub(" ", value)
            if value[:1] == " ":
                self.space, value = True, value[1:]
        if not value:
            return
        if self.breaks and self.parts:
            self.parts.append("\n" * self.breaks)
            self.fresh = True
        if self.space and not self.fresh:
            self.parts.append(" ")
        self.breaks, self.space, self.fresh = 0, False, False
        if not keep_space and value[-1] == " ":
            self.space, value = True, value[:-1]
        self.parts.append(value)

    def line(self, empty: bool = False) -> None:
        self.breaks, self.space = max(self.breaks, 2 if empty else 1), False

    def result(self) -> str:
        return "".join(self.parts)


@dataclass
class Element:
    tag: str
    hidden: bool = False
    count: int = 0  # items of an ordered list so far
    outer: Layout | None = None  # what a table or cell goes back to
    rows: list[list[str]] = field(default_factory=list)


class Page:
    """Lays out one page; ``render`` gives its text."""

    def __init__(self) -> None:
        self.out = Layout()
        self.open: list[Element] = []
        self.hidden = self.lists = self.pre = 0
        self.tables: list[Element] = []
        self.count: Counter[str] = Counter()  # open elements by tag

    def render(self, html: str) -> str:
        at = 0
        while match := _TOKEN.match(html, at):
            at = match.end()
            tag = match["tag"]
            if tag is None:
                if match[0][0] != "<" or match[0] == "<":
                    text = unescape(match[0])
                    if text.strip(" \t\n\f\r"):
                        self.end_head()
                    self.visible(text)
                continue
            tag = tag.lower()
            if match["end"]:
                self.end(tag)
                continue
            self.start(tag, match["attrs"])
            if tag in RAW:
                close = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.I).search(html, at)
                stop = close.start() if close else len(html)
                self.visible(unescape(html[at:stop]) if tag == "textarea" else html[at:stop])
                at = stop
        self.close(0)
        return self.out.result()

    def visible(self, text: str) -> None:
        if not self.hidden:
            self.out.text(text, self.pre > 0)

    def end_head(self) -> None:
        while self.open and self.open[-1].tag == "head":
            self.close(len(self.open) - 1)

    def start(self, tag: str, attrs: str) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in IMPLIED_ENDS:
            self.close_open(*IMPLIED_ENDS[tag])
        if tag in _ENDS_PARAGRAPH:
            self.close_open(frozenset(["p"]), _KEEPS_PARAGRAPH)
        values = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attrs)} if attrs.strip(" /") else {}
        hidden = tag in HIDDEN or "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))
        if tag in VOID:
            if not (self.hidden or hidden):
                self.void(tag, values)
            return
        element = Element(tag, hidden)
        self.open.append(element)
        self.count[tag] += 1
        self.hidden += hidden
        if self.hidden:
            return
        if tag in LINE or tag in PARAGRAPH:
            self.out.line(tag in PARAGRAPH and not (self.lists and tag in ("ul", "ol")))
        if tag in ("ul", "ol", "menu"):
            self.lists += 1
        elif tag == "pre":
            self.pre += 1
        elif tag == "li":
            self.item()
        elif tag == "table":
            element.outer, self.out = self.out, Layout()
            self.tables.append(element)
        elif tag == "tr" and self.tables:
            self.tables[-1].rows.append([])
        elif tag in _CELLS and self.tables:
            element.outer, self.out = self.out, Layout()

    def item(self) -> None:
        parent = next((e for e in reversed(self.open) if e.tag in ("ul", "ol", "menu")), None)
        mark = "- "
        if parent is not None and parent.tag == "ol":
            parent.count += 1
            mark = f"{parent.count}. "
        self.out.text("  " * max(self.lists - 1, 0) + mark, keep_space=True)
        self.out.fresh = True  # no space between the mark and the text

    def void(self, tag: str, values: dict[str, str]) -> None:
        if tag == "br":
            self.out.breaks, self.out.space = min(self.out.breaks + 1, 2), False
        elif tag == "hr":
            self.out.line(empty=True)
        elif tag == "img" and values.get("alt"):
            self.visible(unescape(values["alt"]))
        elif tag == "input" and values.get("type", "text").lower() in ("submit", "button", "reset", "text"):
            self.visible(unescape(values.get("value") or ""))

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br", "")
            return
        within = frozenset() if tag in _SECTIONS or tag == "table" else _CELLS
        self.close_open(frozenset([tag]), within - {tag})

    def close_open(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """End the outermost open element of ``tags`` that lies inside the nearest of ``within``."""
        found = None
        if not any(self.count[t] for t in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag in tags:
                found = i
                if len(tags) == 1:
                    break
            elif self.open[i].tag in within:
                break
        if found is not None:
            self.close(found)

    def close(self, down_to: int) -> None:
        while len(self.open) > down_to:
            element = self.open.pop()
            self.count[element.tag] -= 1
            tag, shown = element.tag, not self.hidden
            self.hidden -= element.hidden
            if not shown:
                continue
            if tag in ("ul", "ol", "menu"):
                self.lists -= 1
            elif tag == "pre":
                self.pre -= 1
            elif tag in _CELLS and element.outer is not None:
                cell, self.out = " ".join(self.out.result().split("\n")).strip(), element.outer
                rows = self.tables[-1].rows
                if not rows:
                    rows.append([])
                rows[-1].append(cell)
            elif tag == "table":
                loose, self.out = self.out.result(), element.outer or Layout()
                self.tables.remove(element)
                self.table(loose, element.rows)
            if tag in LINE or tag in PARAGRAPH:
                self.out.line(tag in PARAGRAPH and not (self.lists and tag in ("ul", "ol")))

    def table(self, loose: str, rows: list[list[str]]) -> None:
        """Captions and stray text first, then the rows with their columns aligned."""
        if loose:
            self.out.text(loose, keep_space=True)
            self.out.line()
        widths: list[int] = []
        for row in rows:
            widths += [0] * (len(row) - len(widths))
            for i, cell in enumerate(row):
                widths[i] = max(widths[i], len(cell))
        for row in rows:
            if any(row):
                self.out.text("  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip(), keep_space=True)
                self.out.line()


def visible_text(html: Column) -> Column:
    """The visible text of a page; an empty string for null or empty HTML."""

    @F.arrow_udf("string")
    def render(column: pa.Array) -> pa.Array:
        return pa.array([Page().render(t.decode("utf-8", "replace")) for t in text_bytes(column)], pa.string())

    return render(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Pages do not depend on each other, so there is no shuffle; copies of a page
    give equal texts, and markup that never closes is read to the page's end.
    """
    return pages.select("page_id", "url", visible_text(F.col("html")).alias("text"))
