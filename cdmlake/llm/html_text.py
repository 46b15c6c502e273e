"""Visible text of web pages, laid out as a reader sees it.

Tags open and close elements on a stack, with the end tags that HTML implies. Elements
that are not shown hide all they hold. Blocks start on lines of their own, paragraphs
keep a blank line around them, list items carry a bullet or number and their depth, and
the cells of a table are aligned in columns. A drop-down list shows the option it stands at.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

from pyspark.sql import DataFrame

from cdmlake.llm.rows import add_columns

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|$)|'[^']*(?:'|$))*)>?|<[!?][^>]*>?|([^<]+|<)", re.S)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
HIDDEN = {"script", "style", "title", "noscript", "template", "iframe", "head", "object", "datalist", "audio", "video", "canvas",
          "annotation", "annotation-xml", "defs", "desc", "metadata"}
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s"'>][^\s>]*)))?""")
HIDING = re.compile(r"(?<![\w-])display\s*:\s*none(?![\w-])", re.I)
VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|hidden|collapse)(?![\w-])", re.I)
NUMBER = re.compile(r"\s*([+-]?\d{1,9})(?!\d)")
# Characters that a cell can widen its column to, and that a table's columns can take together; text is never cut.
CELL_WIDTH, TABLE_WIDTH = 40, 240
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure"}
BLOCKS = SPACED | {"html", "body", "div", "article", "section", "nav", "header", "footer", "main", "aside", "address", "form",
                   "fieldset", "li", "dt", "dd", "tr", "caption", "figcaption", "details", "summary", "option"}
LINES = BLOCKS | {"text"}  # a label in a drawing stands by itself too
APART = {"mfrac", "mtr", "mtable"}  # the parts of these do not touch
# An opening tag closes the open elements named here, unless one of the limits lies between.
IMPLIED = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
           "optgroup": ({"option", "optgroup"}, {"select"}), "select": ({"select"}, set()),
           "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
           "tbody": ({"thead", "tbody", "tr", "td", "th"}, {"table"}), "tfoot": ({"tbody", "tr", "td", "th"}, {"table"}),
           "body": ({"head"}, set())}


class Lines:
    """Text under layout: lines of words with the blank lines that blocks ask for."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = self.space = False
        self.mark = ""

    def words(self, text: str) -> None:
        parts = text.split()
        if parts:
            if self.line and (self.space or text[0].isspace()):
                self.line.append(" ")
            self.line.append(" ".join(parts))
        self.space = bool(self.line) and (text[-1].isspace() or self.space and not parts)

    def end(self, spaced: bool = False) -> None:
        """End the line; with ``spaced``, leave a blank one before what follows."""
        if self.line:
            self.put([self.mark + "".join(self.line)])
            self.mark = " " * len(self.mark)
            self.line, self.space = [], False
        self.gap |= spaced and bool(self.lines)

    def put(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines


def number(text: str | None, default: int) -> int:
    found = NUMBER.match(text or "")
    return int(found[1]) if found else default


def aligned(rows: list[list[tuple[str, int, int]]]) -> list[str]:
    """Table rows with their columns aligned; a cell is its text and the columns and rows that it spans.

    A longer text than CELL_WIDTH pushes the rest of its own row aside, not the column. Tables wider than TABLE_WIDTH
    are not aligned, so no page grows by more than that a row.
    """
    plain = [line for row in rows if (line := "  ".join(text for text, _, _ in row if text))]
    placed: list[list[tuple[int, str]]] = []
    widths: dict[int, int] = {}
    spanned: dict[int, int] = {}  # rows that each column is still taken for by a cell above
    for row in rows:
        at, cells, below = 0, [], {c: n - 1 for c, n in spanned.items() if n > 1}
        for text, across, down in row:
            while at in spanned:
                at += 1
            across = min(across, TABLE_WIDTH)
            if at + across > TABLE_WIDTH:
                return plain
            if across == 1:
                widths[at] = max(widths.get(at, 0), min(len(text), CELL_WIDTH))
            if down > 1:
                below |= dict.fromkeys(range(at, at + across), down - 1)
            cells.append((at, text))
            at += across
        placed.append(cells)
        spanned = below
    starts, start = [], 0
    for column in range(TABLE_WIDTH):
        starts.append(start)
        start += widths[column] + 2 if widths.get(column) else 0
    if start > TABLE_WIDTH:
        return plain
    lines = []
    for cells in placed:
        line = ""
        for at, text in cells:
            if text:
                line = (line + "  " if line else "").ljust(starts[at]) + text
        if line:
            lines.append(line)
    return lines


def named(attributes: str) -> dict[str, str]:
    """Values by lower-case attribute name; of repeated names the first counts."""
    values: dict[str, str] = {}
    for m in ATTRIBUTE.finditer(attributes):
        values.setdefault(m[1].lower(), html.unescape(m[2] or m[3] or m[4] or ""))
    return values


def visible_text(page: str | None) -> str:
    """All text of a page that is shown, line by line."""
    out, stack, hidden, at = Lines(), [], 0, 0
    outer: list[tuple[Lines, list[list[tuple[str, int, int]]]]] = []  # what surrounds each open table, and its rows
    sight = ["visible"]  # of each open element: visible, hidden (what it holds can be visible) or folded away
    menus: list[str | None] = []  # what each open drop-down list shows
    places: dict[str, list[int]] = defaultdict(list)  # where in the stack each tag is open
    page = page or ""

    def nested(tag: str) -> bool:
        return tag in ("ul", "ol") and bool(places["li"])

    def last(tags: set[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=-1)

    def close() -> None:
        nonlocal out, hidden
        tag, hides, state = stack.pop()
        places[tag].pop()
        sight.pop()
        hidden -= hides
        if hidden or hides:
            return
        if tag == "option" and len(state) > 1:
            out.end()
            text, (_, out, selected, disabled) = " ".join(line.strip() for line in out.lines if line), state
            if selected or menus[-1] is None and not disabled:
                menus[-1] = text
            return
        if tag == "select" and len(state) > 1:
            out.words(f" {menus.pop() or ''} ")
            return
        if stack and stack[-1][0] in APART:
            out.words(" ")
        if tag in LINES:
            out.end(tag in SPACED and not nested(tag))
        if tag in ("td", "th") and outer and outer[-1][1]:
            out.end()
            outer[-1][1][-1].append((" ".join(line.strip() for line in out.lines if line), *(state[1:] or (1, 1))))
            out = Lines()
        elif tag == "table" and outer:
            rest, (out, rows) = out, outer.pop()
            out.put([line for line in rest.lines if line] + aligned(rows))
            out.gap = True
        elif tag == "li":
            out.mark = out.mark[:-2] if out.mark.isspace() else ""

    while at < len(page):
        m = TOKEN.match(page, at)
        at = m.end()
        if m[4]:
            if not hidden and sight[-1] == "visible":
                if places["pre"]:
                    for i, line in enumerate(html.unescape(m[4]).split("\n")):
                        if i:
                            out.end()
                        out.line.append(line)
                else:
                    out.words(html.unescape(m[4]))
            continue
        if not m[2]:
            continue
        tag, attributes = m[2].lower(), m[3]
        if m[1]:
            depth = last({tag})
            while len(stack) > depth >= 0:
                close()
            continue
        closes, limits = IMPLIED.get(tag, ({"p"}, {"td", "th", "table", "li", "div"}) if tag in BLOCKS else (set(), set()))
        if (depth := last(closes)) >= 0:
            limit = last(limits)
            while depth > limit:
                while len(stack) > depth:
                    close()
                depth = last(closes)
        if tag in VOID:
            if not hidden and tag in ("br", "hr"):
                out.end()
            continue
        values = named(attributes) if attributes else {}
        if attributes.endswith("/") and len(places["svg"]) + len(places["math"]) > len(places["foreignobject"]):
            continue  # only drawings and formulas have elements that end themselves
        state: list = [0]
        style = values.get("style", "")
        hides = tag in HIDDEN or "hidden" in values or bool(HIDING.search(style)) or tag == "dialog" and "open" not in values
        seen = sight[-1]
        if tag == "summary" and stack and stack[-1][0] == "details":
            seen = stack[-1][2][0]
        if seen != "folded" and (asked := VISIBILITY.search(style)):
            seen = "visible" if asked[1].lower() == "visible" else "hidden"
        if tag == "option" and menus:
            hides = False  # it is missing from the opened list only
        if not hidden and not hides:
            if tag == "option" and menus:
                group = last({"optgroup"})
                state = [0, out, "selected" in values, "disabled" in values or group >= 0 and stack[group][2][0]]
                out = Lines()
            elif tag == "optgroup":
                state = ["disabled" in values]
            elif tag == "select" and "multiple" not in values and values.get("size", "").strip() in ("", "0", "1"):
                menus.append(None)
                state = [0, True]
            elif tag in LINES:
                out.end(tag in SPACED and not nested(tag))
            if tag == "details":
                state = [seen]
                seen = seen if "open" in values else "folded"
            elif tag == "ol":
                state = [number(values.get("start"), 1) - 1]
            if tag == "table":
                outer.append((out, []))
                out = Lines()
            elif tag in ("td", "th") and outer:
                if not outer[-1][1]:
                    outer[-1][1].append([])
                out.end()
                outer[-1][0].put(out.lines)  # text that stood between cells
                out = Lines()
                state = [0, max(1, number(values.get("colspan"), 1)), max(1, number(values.get("rowspan"), 1))]
            elif tag == "tr" and outer:
                outer[-1][1].append([])
            elif tag == "li":
                own = stack[at_list] if (at_list := last({"ul", "ol"})) >= 0 else ("", 0, [0])
                own[2][0] = number(values.get("value"), own[2][0] + 1)
                out.mark = "  " * (len(places["ul"]) + len(places["ol"]) - 1) + (f"{own[2][0]}. " if own[0] == "ol" else "- ")
        places[tag].append(len(stack))
        sight.append(seen)
        stack.append((tag, hides, state))
        hidden += hides
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}", re.I).search(page, at)
            if not hidden and seen == "visible":
                out.words(html.unescape(page[at:end.start() if end else len(page)]))
            at = end.start() if end else len(page)
    while stack:
        close()
    out.end()
    return "\n".join(out.lines)


def extract(pages: DataFrame) -> DataFrame:
    """Add text, the visible text of ``html``; a null or empty page has an empty one."""
    return add_columns(pages, ["html"], "text string", lambda: lambda page: (visible_text(page),))
