"""The text of a web page as a reader sees it laid out.

Elements are closed where HTML implies it and leave out what a browser hides.
Blocks are set apart by line breaks, list items get a bullet or number, and
the cells of a table are aligned in columns.  Formulas and the labels of drawings
count as text, and so does what the fields of a form show.
"""
from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Never shown, whatever their style.
UNSEEN = frozenset("head script style template noscript title datalist object iframe canvas "
                   "audio video".split())
# Parts of drawings (svg) and formulas (math) that aren't shown, and those that hold HTML again.
UNDRAWN = frozenset("defs desc metadata symbol clippath mask pattern marker annotation annotation-xml mphantom".split())
HOLDS_HTML = frozenset("foreignobject desc title mi mo mn ms mtext".split())
# These tags end a drawing or formula that was left open.
ENDS_DRAWING = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li "
                         "listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul "
                         "var".split())
# All that a head can hold; anything else ends it, as pages may leave out its end tag.
IN_HEAD = frozenset("base link meta title style script noscript noframes template head".split())
# Blocks with a blank line around them, and those that only start on a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr fieldset".split())
LINED = frozenset("address article aside body caption center dd details dialog div dt figcaption footer form "
                  "header html legend li main nav option section summary tr thead tbody tfoot".split())
# An opening tag ends these open elements, looked for no further out than the given ones.
_ENDS: dict[str, tuple[frozenset[str], frozenset[str]]] = {
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    "td": (frozenset({"td", "th"}), frozenset({"table", "tr"})),
    "th": (frozenset({"td", "th"}), frozenset({"table", "tr"})),
    "tbody": (frozenset({"thead", "tbody", "tfoot"}), frozenset({"table"})),
    "tfoot": (frozenset({"thead", "tbody", "tfoot"}), frozenset({"table"})),
    "body": (frozenset({"head"}), frozenset({"html"})),
    "option": (frozenset({"option"}), frozenset()),
    "optgroup": (frozenset({"option", "optgroup"}), frozenset()),
    "select": (frozenset({"select"}), frozenset()),
}
_ENDS_PARAGRAPH = (frozenset({"p"}), frozenset({"table", "td", "th", "li", "dd", "button", "foreignobject"}))
# Cells wider than this push the next column aside instead of widening it everywhere.
WIDEST_COLUMN = 40
LINE, BLANK = 1, 2

# Kinds of input that show no text of their own.
UNWRITTEN = frozenset({"hidden", "password", "checkbox", "radio", "file", "range", "color", "image"})
# Columns that a cell can take at most, as in browsers.
WIDEST_SPAN = 1000
_hidden_style = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)
_spaces = re.compile(r"[ \t\n\r\f\v]+")
_tag = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>""")
_attribute = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_raw_ends = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE)
             for tag in ("script", "style", "textarea", "title", "iframe", "noscript")}


def tokens(page: str, in_drawing: Callable[[], bool]) -> Iterator[tuple[str, str, str]]:
    """Parts of a page as (kind, name or text, attributes); kind is text, start or end.

    A tag, comment or script that never ends takes in the rest of the page, as
    in a browser, so each character is looked at only a few times.  In a drawing
    or formula, scripts and titles are elements like others.
    """
    position, size = 0, len(page)
    while position < size:
        start = page.find("<", position)
        if start < 0:
            start = size
        if start > position:
            yield "text", page[position:start], ""
        if start == size:
            return
        following = page[start + 1:start + 3]
        if following[:1].isalpha() and following.isascii() or following[:1] == "/" and following[1:].isalpha():
            tag = _tag.match(page, start)
            if tag is None:
                return
            name = tag[2].lower()
            raw = not tag[1] and name in _raw_ends and not in_drawing()
            yield ("end" if tag[1] else "start"), name, tag[3]
            position = tag.end()
            if raw:
                end = _raw_ends[name].search(page, position)
                start, position = position, end.start() if end else size
                if name == "textarea":
                    yield "text", page[start:position].strip("\r\n"), ""
        elif page.startswith("<![CDATA[", start) and in_drawing():
            end = page.find("]]>", start)
            position = end + 3 if end >= 0 else size
            yield "text", html.escape(page[start + 9:end if end >= 0 else size]), ""
        elif following[:1] in ("!", "?", "/"):
            comment = page.startswith("<!--", start)
            end = page.find("-->" if comment else ">", start + 2)
            position = end + (3 if comment else 1) if end >= 0 else size
        else:
            yield "text", "<", ""
            position = start + 1


def whole_number(value: str | None, otherwise: int) -> int:
    """The number that an attribute gives, if it is one of at most nine digits."""
    return int(value) if value and re.fullmatch(r"\s*-?[0-9]{1,9}\s*", value) else otherwise


class Kept(str):
    """Text whose white space stays as it is."""


class Element:
    """An open element: its tag and the flow of text that it writes to."""
    __slots__ = ("tag", "flow", "outer", "hidden", "given", "drawing", "mute", "lined", "rows", "taken", "count",
                 "options")

    def __init__(self, tag: str, flow: list, outer: list, hidden: bool, given: dict[str, str]):
        self.tag, self.flow, self.outer, self.hidden, self.given = tag, flow, outer, hidden, given
        self.drawing = False  # whether its content belongs to a drawing or formula
        self.mute = False  # whether only elements inside it can show text
        self.lined = False  # whether it stands apart within a drawing or formula
        self.rows: list[list[str]] = [[]]  # of a table
        self.taken: dict[int, int] = {}  # column of a table: last row that a cell from above reaches
        self.count = 0  # of items in a list
        self.options: list[tuple[str, dict[str, str]]] = []  # of a select: text and attributes


    def place_cell(self, cell: str, given: dict[str, str]) -> None:
        """Add a cell to the table's last row, right of what reaches into it from above."""
        row, number = self.rows[-1], len(self.rows) - 1
        while self.taken.get(len(row), -1) >= number:
            row.append("")
        start = len(row)
        row += [cell, *[""] * (min(whole_number(given.get("colspan"), 1), WIDEST_SPAN) - 1)]
        down = whole_number(given.get("rowspan"), 1)
        if down > 1:
            self.taken.update(dict.fromkeys(range(start, len(row)), number + down - 1))


class PageLayout:
    """Keeps the open elements of a page and lays out the text of cells and tables as they close.

    A flow is a list of texts and of breaks, which are numbers: 1 for a new
    line and 2 for a blank one.
    """

    def __init__(self):
        self.flow: list = []
        self.open: list[Element] = [Element("", self.flow, self.flow, False, {})]
        self.open_tags: dict[str, list[int]] = {}  # where the open elements of each tag stand
        self.lists: list[Element] = []
        self.tables: list[Element] = []
        self.selects: list[Element] = []

    def text(self, page: str) -> str:
        for kind, value, attributes in tokens(page, lambda: self.open[-1].drawing):
            if kind == "start":
                self._start(value, attributes)
            elif kind == "end":
                self._end_tag(value)
            else:
                shown = html.unescape(value)
                while self.open[-1].tag == "head" and shown.strip(" \t\n\r\f"):
                    self._end()
                if self.open[-1].hidden or self.open[-1].mute:
                    continue
                kept = self.open_tags.get("pre") or self.open_tags.get("textarea")
                self.open[-1].flow.append(Kept(shown) if kept else _spaces.sub(" ", shown))
        while len(self.open) > 1:
            self._end()
        return lay_out(self.flow)

    def _start(self, tag: str, attributes: str) -> None:
        while self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._end()
        while self.open[-1].drawing and tag in ENDS_DRAWING:
            self._end()
        if tag in _ENDS:
            self._end_nearest(*_ENDS[tag])
        elif tag in SPACED or tag in LINED:
            self._end_nearest(*_ENDS_PARAGRAPH)
        top = self.open[-1]
        given = {name.lower(): html.unescape(a or b or c) for name, a, b, c in _attribute.findall(attributes)}
        unseen = (tag in UNSEEN or "hidden" in given
                  or bool(_hidden_style.search(given.get("style", "")))
                  or top.drawing and (tag in UNDRAWN or given.get("display") == "none" or given.get("visibility") == "hidden"))
        option = tag == "option" and bool(self.selects)
        if option:
            if unseen:  # it can still be the chosen one
                given["hidden"] = ""
            if top.tag == "optgroup" and "disabled" in top.given:
                given["disabled"] = ""
        elif tag == "optgroup" and self.selects and not unseen:
            self.selects[-1].options.append((given.get("label", ""), {"disabled": ""}))
        hidden = top.hidden or unseen and not option
        lined = (tag == "math" and given.get("display") == "block" or top.drawing and (
            tag in ("text", "foreignobject", "mtr") or tag == "tspan" and ("x" in given or "y" in given)))
        if not hidden:
            self._break(top.flow, tag)
            if tag == "br":
                top.flow.append(Kept("\n"))
            elif tag == "img":
                top.flow.append(given.get("alt", ""))
            elif tag == "input" and given.get("type", "").lower() not in UNWRITTEN:
                top.flow.extend([" ", given.get("value", ""), " "])
            elif tag == "li":
                top.flow.append(self._bullet(given))
            elif lined:
                top.flow.append(LINE)
            elif tag == "textarea" or top.drawing and (tag in ("mtd", "mspace") or top.tag == "mfrac"):
                top.flow.append(" ")
        if tag not in VOID:
            own = tag in ("td", "th", "table", "select") or option
            element = Element(tag, [] if own else top.flow, top.flow, hidden, given)
            drawn = top.drawing or tag in ("svg", "math")
            element.drawing = drawn and tag not in HOLDS_HTML and not (
                tag == "annotation-xml" and "html" in given.get("encoding", "").lower())
            element.mute = tag == "svg" or top.mute and tag not in ("text", "foreignobject")
            element.lined = lined
            self.open.append(element)
            self.open_tags.setdefault(tag, []).append(len(self.open) - 1)
            if tag in ("ul", "ol"):
                element.count = whole_number(given.get("start"), 1) - 1
                self.lists.append(element)
            elif tag == "table":
                self.tables.append(element)
            elif tag == "select":
                self.selects.append(element)
            if drawn and attributes.endswith("/"):
                self._end()

    def _end_tag(self, tag: str) -> None:
        if self.open_tags.get(tag):
            # an end tag in a cell doesn't reach the elements around its table
            self._end_nearest(frozenset({tag}), frozenset() if tag in ("table", "tr", "td", "th", "body", "html")
                              else frozenset({"td", "th"}))

    def _bullet(self, given: dict[str, str]) -> Kept:
        if not self.lists:
            return Kept("- ")
        self.lists[-1].count = whole_number(given.get("value"), self.lists[-1].count + 1)
        # more than a few levels are not told apart by eye
        indent = "  " * min(len(self.lists) - 1, 8)
        return Kept(indent + (f"{self.lists[-1].count}. " if self.lists[-1].tag == "ol" else "- "))

    def _break(self, flow: list, tag: str) -> None:
        if tag in SPACED and not (tag in ("ul", "ol") and self.open_tags.get("li")):
            flow.append(BLANK)
        elif tag in LINED or tag in SPACED:
            flow.append(LINE)

    def _end_nearest(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """Close the innermost open element of the given tags and all inside it."""
        place, border = (max((self.open_tags[t][-1] for t in some if self.open_tags.get(t)), default=0) for some in (tags, within))
        if place and place >= border:
            while len(self.open) > place:
                self._end()

    def _end(self) -> None:
        element = self.open.pop()
        tag = element.tag
        self.open_tags[tag].pop()
        if tag in ("ul", "ol"):
            self.lists.pop()
        elif tag == "table":
            self.tables.pop()
        elif tag == "select":
            self.selects.pop()
        if element.hidden:
            return
        if tag in ("td", "th"):
            cell = _spaces.sub(" ", lay_out(element.flow))
            if self.tables:
                self.tables[-1].place_cell(cell, element.given)
            else:
                element.outer.extend([" ", cell, " "])
        elif tag == "tr" and self.tables:
            self.tables[-1].rows.append([])
        elif tag == "table":
            element.outer.extend([BLANK, *element.flow, LINE, Kept(align(element.rows)), BLANK])
        elif tag == "option" and self.selects:
            text = element.given.get("label") or lay_out(element.flow)
            self.selects[-1].options.append((_spaces.sub(" ", text).strip(" "), element.given))
        elif tag == "select":
            element.outer.extend(shown_options(element))
        elif element.lined:
            element.flow.append(LINE)
        elif tag == "textarea":
            element.flow.append(" ")
        else:
            self._break(element.flow, tag)


def shown_options(select: Element) -> list:
    """The chosen option of a select that drops down, or every line of one that stands open."""
    size = select.given.get("size", "").strip().lstrip("0")
    if "multiple" in select.given or size.isdecimal() and size != "1":
        return [x for text, given in select.options if "hidden" not in given for x in (LINE, text)] + [LINE]
    chosen = ([text for text, given in select.options if "selected" in given][-1:]
              or [text for text, given in select.options if "disabled" not in given][:1])
    return [" ", *chosen, " "]


def align(rows: list[list[str]]) -> str:
    """Rows of cells as lines with their columns under one another."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], min(len(cell), WIDEST_COLUMN))
    return "\n".join("  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip() for row in rows if any(row))


def lay_out(flow: list) -> str:
    """Join a flow: one break between two texts, the strongest asked for, and none at either end."""
    parts: list[str] = []
    wanted = 0
    for item in flow:
        if isinstance(item, int):
            wanted = max(wanted, item)
            continue
        if not isinstance(item, Kept) and (wanted or not parts or parts[-1].endswith((" ", "\n"))):
            item = item.lstrip(" ")
        if not item or wanted and item == "\n":
            continue
        if wanted and parts:
            while len(parts) > 1 and parts[-1] == "\n":  # a line break at the end of a block shows nothing
                parts.pop()
            parts[-1] = parts[-1].rstrip(" ")
            parts.append("\n" * wanted)
        wanted = 0
        parts.append(item)
    return "".join(parts).strip("\n").rstrip()


def text_of_page(page: str | None) -> str:
    """Visible text of a page; a null or empty page has none."""
    return PageLayout().text(page) if page else ""


def page_text(page: Column) -> Column:
    """Column with the laid-out text of each whole page."""
    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([text_of_page(h.as_py()) for h in column], pa.string())

    return extract(page)
