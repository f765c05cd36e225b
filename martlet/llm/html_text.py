"""Turn HTML pages into the text a reader sees, with its layout.

The markup is read into a stack of open elements, which adds the end tags that
HTML lets authors leave out. Elements that are never shown, or are hidden by
attribute or inline style, give no text. Blocks stand on lines of their own,
paragraphs and headings have blank lines around them, list items get a marker
and an indent, and the cells of a table are padded to common column widths. A table
with a long cell serves the layout of its page; its cells are blocks of their own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from martlet.plans.tables import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Any other start tag ends an open head, whose own end tag may be left out.
IN_HEAD = set("head base basefont bgsound link meta title noscript noframes script style template".split())
UNSEEN = set("head script style template noscript title datalist iframe object audio video canvas svg".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
BLOCK = SPACED | set("html body div article section header footer nav main aside address form fieldset li dt dd tr hr details summary figcaption caption".split())
# A start tag on the left ends an open element on the right, unless a container stands between them.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}, "thead": {"tr", "td", "th"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"},
          "body": {"head", "title"}, **{t: {"p"} for t in BLOCK - {"html", "body", "li", "dt", "dd", "tr", "caption"}}}
CONTAINERS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, **{t: {"table"} for t in ("tr", "td", "th", "thead", "tbody", "tfoot")}}
HIDDEN_STYLE = re.compile(r"(?i)(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))")

LONGEST_CELL = 60  # characters, in a table whose columns are aligned


class _Page:
    """Lines under construction: of the page, or of one table cell."""

    def __init__(self):
        self.lines: list[str] = []
        self.line = ""
        self.gap = False
        self.marker = ""

    def end_line(self, indent: str = "") -> None:
        if self.line.strip():
            if self.gap and self.lines:
                self.lines.append("")
            self.lines.append((indent[2:] + self.marker if self.marker else indent) + self.line.rstrip())
            self.gap, self.marker = False, ""
        self.line = ""


class _Renderer(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []
        self.count: Counter[str] = Counter()
        self.hidden = self.pre = 0
        self.lists: list[int | None] = []
        self.pages = [_Page()]
        self.tables: list[list[list[list[str]]]] = []

    def indent(self) -> str:
        return "  " * len(self.lists) if len(self.pages) == 1 else ""

    def leave_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.end_element()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.leave_head()
        ends, walls = CLOSES.get(tag, ()), CONTAINERS.get(tag, {"table", "td", "th"})
        for at in range(len(self.open) - 1, -1, -1) if any(self.count[t] for t in ends) else ():
            if self.open[at][0] in walls:
                break
            if self.open[at][0] in ends:
                while len(self.open) > at:
                    self.end_element()
        if tag not in VOID:
            given = dict(attrs)
            unseen = tag in UNSEEN or "hidden" in given or bool(HIDDEN_STYLE.search(given.get("style") or ""))
            self.open.append((tag, unseen))
            self.count[tag] += 1
            self.hidden += unseen
        if self.hidden:
            return
        page = self.pages[-1]
        if tag == "br":
            page.end_line(self.indent())
        elif tag in BLOCK:
            page.end_line(self.indent())
            page.gap |= tag in SPACED and not (tag in ("ul", "ol") and self.lists)
        if tag in ("ul", "ol"):
            self.lists.append(0 if tag == "ol" else None)
        elif tag == "li":
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
            page.marker = f"{self.lists[-1]}. " if self.lists and self.lists[-1] is not None else "- "
        elif tag == "pre":
            self.pre += 1
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.pages.append(_Page())

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag]:
            wall = tag not in ("table", "body", "html")
            for name, _ in reversed(self.open):
                if name == tag:
                    break
                if wall and name in ("td", "th", "table"):
                    return  # a stray end tag does not leave its cell
            while self.end_element() != tag:
                pass

    def end_element(self) -> str:
        tag, unseen = self.open.pop()
        self.count[tag] -= 1
        if self.hidden:
            self.hidden -= unseen
            return tag
        page = self.pages[-1]
        if tag in ("td", "th") and self.tables:
            page.end_line()
            self.pages.pop()
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.tables[-1][-1].append([x.strip() for x in page.lines if x])
            return tag
        if tag in BLOCK:
            page.end_line(self.indent())
            page.gap |= tag in SPACED and not (tag in ("ul", "ol") and len(self.lists) > 1)
        if tag in ("ul", "ol"):
            self.lists.pop()
        elif tag == "pre":
            self.pre -= 1
        elif tag == "table":
            table = self.tables.pop()
            rows = [[" ".join(cell) for cell in row] for row in table if any(row)]
            if any(len(cell) > LONGEST_CELL for row in rows for cell in row):
                for line in (line for row in table for cell in row for line in cell):
                    page.line = line
                    page.end_line(self.indent())
                page.gap = True
                return tag
            width = [max(len(r[c]) for r in rows if c < len(r)) for c in range(max(map(len, rows), default=0))]
            page.gap = True
            for row in rows:
                page.line = "  ".join(cell.ljust(width[c]) for c, cell in enumerate(row))
                page.end_line(self.indent())
            page.gap = True
        return tag

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self.leave_head()
        if self.hidden:
            return
        page = self.pages[-1]
        if self.pre:
            first, *more = data.split("\n")
            page.line += first
            for line in more:
                page.end_line(self.indent())
                page.line = line
        else:
            text = re.sub(r"[ \t\n\r\f]+", " ", data)
            page.line += text.lstrip(" ") if not page.line or page.line.endswith(" ") else text


def render(html: str | None) -> str:
    """The visible text of a page; empty for a null or empty page. Broken markup never fails."""
    renderer = _Renderer()
    renderer.feed(html or "")
    renderer.close()
    while renderer.open:
        renderer.end_element()
    renderer.pages[0].end_line()
    return "\n".join(renderer.pages[0].lines)


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the visible text; all other columns and rows stay as they are."""
    rest = [c for c in pages.columns if c not in ("html", "text")]

    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[rest].assign(text=[render(x) for x in batch["html"]])

    schema = pages.select(*rest).schema.add("text", "string")
    return pages.select(*rest, "html").mapInPandas(rendered, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
