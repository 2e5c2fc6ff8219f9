"""Visible text of web pages, laid out as a reader sees it.

The page is read into open elements with the end tags that HTML allows to be left out (a list item
ends at the next one, a paragraph at the next block, a cell at the next cell or row). Hidden parts
are skipped: scripts, styles, templates, the head, the ``hidden`` attribute, ``display: none`` and
``visibility: hidden`` in an element's own style or in a simple rule of the page's style sheet; an
element that is made visible again inside an invisible one is shown.
Everything else is written out: blank lines between paragraphs, bullets and numbers before list
items, line breaks and preformatted text as they are, and table cells lined up in columns, also below
cells that span several. A table within a cell is written as part of that cell.

Edge cases: a null page gives null and a page without visible text an empty string. Broken markup
never fails: unknown end tags are ignored and a page that ends early is closed. Nesting of any depth
is handled without recursion. Time and output grow in proportion to the page: columns are padded to
``WIDEST`` characters at most, longer cells are written whole and push the rest of their line on, and
a cell spans at most ``MOST_SPANNED`` columns. Cells that span rows do not shift the rows below. An
empty table of pages gives no rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import partial
from html import unescape

import pandas as pd
from pyspark.sql import Column, functions as F

#: Comments, declarations and tags; each form runs to the end of the page if it is never closed, so
#: that no part of a page is read twice.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
GONE_STYLE = re.compile(r"display\s*:\s*none", re.I)
SEEN_STYLE = re.compile(r"visibility\s*:\s*(?:(visible)|hidden|collapse)", re.I)
SPAN = re.compile(r"\s*([0-9]{1,9})")
WHITE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template title noscript iframe noembed noframes datalist".split())
#: Elements with a blank line around them, and those that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure hr fieldset".split())
LINED = frozenset("address article aside body caption dd details dialog div dt figcaption footer form header html legend li "
                  "main menu nav option section summary tbody td tfoot th thead tr".split())
BLOCKS = SPACED | LINED
#: Open elements that a new start tag ends, and the elements that such ending never crosses.
ENDED_BY = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
            "td": ("td th", "table tr"), "th": ("td th", "table tr"), "tr": ("tr", "table"), "tbody": ("thead tbody tfoot", "table"),
            "thead": ("thead tbody tfoot", "table"), "tfoot": ("thead tbody tfoot", "table"), "body": ("head", "")}
ENDED_BY = {k: (frozenset(a.split()), frozenset(b.split())) for k, (a, b) in ENDED_BY.items()}
WIDEST = 60
MOST_SPANNED = 20
KEEPS_PARAGRAPH = frozenset("td th table button caption".split())


class Flow:
    """Text of one page or table cell, with white space collapsed and line breaks owed to the next text."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0
        self.space = False

    def line(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def put(self, text: str) -> None:
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and self.space:
            self.parts.append(" ")
        self.breaks, self.space = 0, False
        self.parts.append(text)

    def flow(self, text: str) -> None:
        words = WHITE.sub(" ", text)
        shown = words.strip(" ")
        self.space |= words.startswith(" ") and not self.breaks
        if shown:
            self.put(shown)
            self.space = words.endswith(" ")

    def text(self) -> str:
        return "".join(self.parts)


def aligned(rows: list[list[tuple[str, int]]]) -> str:
    """Rows of cells (text and number of columns) as lines with columns of equal width."""
    widths: dict[int, int] = defaultdict(int)
    lines = []
    for row in rows:
        column, line = 0, []
        for cell, span in row:
            text = WHITE.sub(" ", cell).strip()
            line.append((column, text))
            if span == 1:
                widths[column] = max(widths[column], min(len(text), WIDEST))
            column += span
        lines.append(line)
    starts, start = {}, 0
    for column in range(max((line[-1][0] for line in lines if line), default=-1) + 1):
        starts[column] = start
        start += widths[column] + 2 if column in widths else 0
    return "\n".join(map(partial(_spaced, starts), lines))


def _spaced(starts: dict[int, int], line: list[tuple[int, str]]) -> str:
    """One line of a table, each cell at the start of its column or, after a long cell, two spaces on."""
    parts, length = [], 0
    for column, text in line:
        if text:
            gap = max(starts[column] - length, 2 if parts else 0)
            parts += [" " * gap, text]
            length += gap + len(text)
    return "".join(parts)


def made_visible(style: str) -> bool | None:
    """Whether a style makes its element visible or invisible; none if it says neither."""
    found = SEEN_STYLE.search(style)
    return bool(found[1]) if found else None


class Page:
    """Open elements of a page while its text is written."""

    def __init__(self) -> None:
        self.gone_rules: set[str] = set()
        self.seen_rules: dict[str, bool] = {}
        #: Open elements: tag, whether it takes no part in the layout, and whether the text around it is visible.
        self.open: list[tuple[str, bool, bool]] = []
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.gone = 0
        self.visible = True
        self.preformatted = 0
        self.flows = [Flow()]
        self.rows: list[list[tuple[str, int]]] = []
        self.tables = 0
        self.spans: list[int] = []
        self.lists: list[int | None] = []

    def add_rules(self, sheet: str) -> None:
        """Take over what a style sheet says of plain tags, classes and ids."""
        for block in sheet.split("}")[:-1]:
            before, _, rule = block.rpartition("{")
            selectors = before.rpartition("{")[2]
            gone, seen = bool(GONE_STYLE.search(rule)), made_visible(rule)
            if gone or seen is not None:
                plain = {s.strip().lower() for s in selectors.split(",") if re.fullmatch(r"\s*[.#]?[\w-]+\s*", s)}
                if gone:
                    self.gone_rules |= plain
                if seen is not None:
                    self.seen_rules |= dict.fromkeys(plain, seen)

    def shown_as(self, tag: str, given: dict[str, str]) -> tuple[bool, bool]:
        """Whether an element takes no part in the layout, and whether its text is visible."""
        marks = [tag, *("." + c.lower() for c in given.get("class", "").split()), "#" + given.get("id", "").lower()]
        style = given.get("style", "")
        gone = (tag in UNSEEN or "hidden" in given or bool(GONE_STYLE.search(style)) or not self.gone_rules.isdisjoint(marks))
        said = [self.seen_rules.get(m) for m in marks] + [made_visible(style)]
        return gone, next((seen for seen in reversed(said) if seen is not None), self.visible)

    def start(self, tag: str, rest: str) -> None:
        if tag in BLOCKS:
            self.end_within(frozenset(["p"]), KEEPS_PARAGRAPH)
        if tag in ENDED_BY:
            self.end_within(*ENDED_BY[tag])
        if tag in VOID:
            if not self.gone and self.visible and tag in ("br", "hr"):
                flow = self.flows[-1]
                flow.line(2 if tag == "hr" else min(2, flow.breaks + 1))
            return
        given = {}
        if rest.strip(" /"):
            given = {m[1].lower(): next((g for g in m.groups()[1:] if g is not None), "") for m in ATTRIBUTE.finditer(rest)}
        gone, visible = self.shown_as(tag, given)
        self.depths[tag].append(len(self.open))
        self.open.append((tag, gone, self.visible))
        self.gone += gone
        self.visible = visible
        if self.gone:
            return
        if tag == "table":
            self.tables += 1
            self.flows[-1].line(2)
        elif tag == "tr" and self.tables == 1:
            self.rows.append([])
        elif tag in ("td", "th") and self.tables == 1:
            self.flows.append(Flow())
            span = SPAN.match(given.get("colspan", ""))
            self.spans.append(min(max(int(span[1]), 1), MOST_SPANNED) if span else 1)
        elif tag in ("ul", "ol", "menu"):
            self.flows[-1].line(1 if self.lists else 2)
            self.lists.append(0 if tag == "ol" else None)
        elif tag in BLOCKS:
            self.flows[-1].line(2 if tag in SPACED else 1)
        if tag == "li":
            number = self.lists[-1] if self.lists else None
            if number is not None:
                self.lists[-1] = number = number + 1
            if visible:
                self.flows[-1].put("  " * max(0, len(self.lists) - 1) + ("- " if number is None else f"{number}. "))
        self.preformatted += tag == "pre"

    def end_within(self, tags: frozenset[str], limits: frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``limits`` is nearer."""
        depth = max((self.depths[t][-1] for t in tags if self.depths.get(t)), default=-1)
        if depth > max((self.depths[t][-1] for t in limits if self.depths.get(t)), default=-1):
            while len(self.open) > depth:
                self.close()

    def close(self) -> None:
        tag, gone, visible = self.open.pop()
        self.depths[tag].pop()
        shown = not self.gone
        self.gone -= gone
        self.visible = visible
        if not shown:
            return
        self.preformatted -= tag == "pre"
        if tag in ("td", "th") and self.tables == 1:
            if not self.rows:
                self.rows.append([])
            self.rows[-1].append((self.flows.pop().text(), self.spans.pop()))
        elif tag == "table":
            self.tables -= 1
            self.flows[-1].line(2)
            if not self.tables:
                grid = aligned([r for r in self.rows if r])
                self.rows = []
                if grid.strip():
                    self.flows[-1].put(grid)
                self.flows[-1].line(2)
        elif tag in ("ul", "ol", "menu"):
            self.lists.pop()
            self.flows[-1].line(1 if self.lists else 2)
        elif tag in BLOCKS:
            self.flows[-1].line(2 if tag in SPACED else 1)

    def text(self, raw: str) -> None:
        if self.gone or not self.visible or not raw:
            return
        text = unescape(raw)
        if self.preformatted:
            self.flows[-1].put(text.strip("\n"))
        else:
            self.flows[-1].flow(text)


def visible_text(page: str) -> str:
    """All visible text of an HTML page, laid out with spacing, lists and aligned tables."""
    out = Page()
    at = 0
    while match := MARKUP.search(page, at):
        out.text(page[at : match.start()])
        at = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if match["end"]:
            out.end_within(frozenset([tag]), frozenset() if tag in BLOCKS else frozenset(["td", "th", "table"]) - {tag})
            continue
        out.start(tag, match["rest"])
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
            inside = page[at : end.start() if end else len(page)]
            if tag == "style":
                out.add_rules(inside)
            out.text(inside)
            at = end.end() if end else len(page)
            out.close()
    out.text(page[at:])
    while out.open:
        out.close()
    *lines, last = out.flows[0].text().split("\n")
    return "\n".join([*(line.rstrip(" \t") for line in lines), last]).strip("\n")


def page_text(html: str | Column = "html") -> Column:
    """Visible text of a column of HTML pages; null stays null."""

    @F.pandas_udf("string")
    def shown(pages: pd.Series) -> pd.Series:
        return pd.Series([visible_text(p) if isinstance(p, str) else None for p in pages], dtype=object)

    return shown(html)
