"""The visible text of web pages, laid out as a browser would.

Markup becomes a tree in which missing end tags are supplied.  Walking the
visible part of the tree yields lines: block elements start a new one,
paragraphs and headings keep a blank line around them, list items are
indented behind a bullet or number, and table cells stand in aligned columns.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stationflow.llm.common import small_batches
from stationflow.session import read_table

#: Elements nested deeper than this are treated as siblings, as browsers do.
MAX_DEPTH = 512
#: Cells wider than this don't widen their column, so that one long text doesn't
#: push the rest of its table far to the right.
MAX_COLUMN = 40
#: Columns and rows that a cell may span, as the HTML standard has it.
MAX_COLSPAN, MAX_ROWSPAN = 1000, 65534

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>""",
    re.DOTALL,
)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
_SHOWN = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([a-z-]+)\s*(!\s*important)?", re.I)
_DIGITS = re.compile(r"\s*(\d{1,9})")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
INVISIBLE = frozenset("head script style template title iframe noembed noframes datalist object audio video canvas".split())
#: Parts of a drawing whose text is not shown where it stands.
UNDRAWN = INVISIBLE | frozenset("defs symbol clippath mask pattern marker desc metadata".split())
#: Start tags that end a drawing left open.
ENDS_DRAWING = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li menu meta ol p pre ruby s small"
    " span strong strike sub sup table tt u ul var".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr fieldset".split())
BLOCK = SPACED | frozenset(
    "html body div section article nav aside header footer main address form li dt dd tr td th caption thead tbody tfoot"
    " figcaption details summary legend center dialog menu option optgroup search".split()
)
_CELL, _GROUP = {"td", "th"}, {"thead", "tbody", "tfoot", "caption", "colgroup"}
#: By start tag: the open elements it ends, and the ones beyond which it ends none.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
    **dict.fromkeys(_CELL, (_CELL, {"table"})),
    "tr": (_CELL | {"tr"}, {"table"}),
    **dict.fromkeys(_GROUP, (_CELL | {"tr"} | _GROUP, {"table"})),
}
_WALLS = _CELL | {"table", "caption"}


class Element:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, {}, []
        if attributes and not attributes.isspace():
            for name, *values in _ATTRIBUTE.findall(attributes):
                self.attributes.setdefault(name.lower(), "".join(values))

    def number(self, name: str, default: int = 1) -> int:
        found = _DIGITS.match(self.attributes.get(name, ""))
        return int(found[1]) if found else default

    def shown(self, inherited: bool) -> bool | None:
        """Whether the element's own text is visible, given whether its parent's is;
        None if nothing in the element can be."""
        if "hidden" in self.attributes:
            return None
        if "style" not in self.attributes:
            return inherited
        shown = {}
        for name, value, important in _SHOWN.findall(unescape(self.attributes["style"])):
            if important or not shown.get(name.lower(), ("", ""))[1]:
                shown[name.lower()] = value.lower(), important
        if shown.get("display", ("",))[0] == "none":
            return None
        own = shown.get("visibility", ("inherit",))[0]
        return own == "visible" if own in ("visible", "hidden", "collapse") else inherited


def drop_hidden(element: Element, visible: bool = True) -> bool:
    """Take out what attributes hide below ``element``; whether anything is left.

    An element without ``display`` goes with all it holds.  Visibility passes down,
    and an element inside a hidden one may be visible again.  Rules in style sheets
    aren't known and don't count.
    """
    kept = []
    for child in element.children:
        if isinstance(child, str):
            if visible:
                kept.append(child)
        else:
            shown = child.shown(visible)
            if shown is not None and (drop_hidden(child, shown) or shown):
                kept.append(child)
    element.children = kept
    return bool(kept)


def build_tree(html: str) -> Element:
    """The element tree of a page.  Unclosed comments and scripts reach to the
    end; end tags without a start tag are passed over."""
    root = Element("html")
    stack, names, at, last = [root], Counter(), 0, html.rfind(">")

    def end(tags: set[str], walls: set[str]) -> None:
        """Close the outermost open element of ``tags`` this side of ``walls``."""
        if not any(names[t] for t in tags):
            return
        found = 0
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                found = depth
            elif stack[depth].tag in walls:
                break
        if found:
            names.subtract(element.tag for element in stack[found:])
            del stack[found:]

    while at <= last and (token := _MARKUP.search(html, at)):
        if token.start() > at:
            stack[-1].children.append(unescape(html[at : token.start()]))
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            if tag == "p" and not names[tag]:
                stack[-1].children.append(Element(tag))  # a stray one still breaks the line
            if names[tag]:
                inner = next((d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag or stack[d].tag in _WALLS and tag not in ENDS and tag not in _WALLS), 0)
                if inner and stack[inner].tag == tag:
                    names.subtract(element.tag for element in stack[inner:])
                    del stack[inner:]
            continue
        drawing = names["svg"] > names["foreignobject"]
        if drawing and tag in ENDS_DRAWING:
            end({"svg"}, {"foreignobject", "desc"})
            drawing = False
        if tag in BLOCK:
            end({"p"}, _WALLS | {"button"})
        if tag in ENDS:
            end(*ENDS[tag])
        element = Element(tag, token[3])
        stack[-1].children.append(element)
        if (drawing or tag == "svg") and token[3].endswith("/"):
            continue  # only in drawings does the slash end an element
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).search(html, at)
            element.children.append(unescape(html[at : close.start() if close else len(html)]))
            at = close.end() if close else len(html)
        elif tag not in VOID and len(stack) < MAX_DEPTH:
            stack.append(element)
            names[tag] += 1
    if at < len(html):
        stack[-1].children.append(unescape(html[at:]))
    return root


class Page:
    """Lines of laid-out text."""

    def __init__(self):
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.indent, self.bullet, self.gap = 0, "", False

    def end_line(self, gap: bool = False) -> None:
        text = _SPACE.sub(" ", "".join(self.inline)).strip(" ")
        self.inline = []
        if text:
            self.add(text)
        self.gap |= gap

    def add(self, text: str) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        lead = " " * (self.indent - len(self.bullet)) + self.bullet
        self.lines.append((lead + text).rstrip())
        self.gap, self.bullet = False, ""


def lay_out(element: Element, page: Page) -> None:
    """Add an element's visible text to ``page``."""
    number = element.number("start") if element.tag == "ol" else 0
    for child in element.children:
        if isinstance(child, str):
            page.inline.append(child)
            continue
        tag = child.tag
        if tag in INVISIBLE:
            continue
        if tag == "svg":
            for text in drawn_texts(child):
                page.inline.append(" ")
                lay_out(text, page)
                page.inline.append(" ")
        elif tag == "br":
            if not "".join(page.inline).strip():
                page.gap = page.gap or bool(page.lines)
            page.end_line()
        elif tag not in BLOCK:
            lay_out(child, page)
        else:
            nested = tag in ("ul", "ol") and page.indent > 0
            page.end_line(tag in SPACED and not nested)
            if tag == "pre":
                for line in _plain(child).strip("\n").split("\n"):
                    page.add(line.rstrip())
            elif tag == "table":
                for line in table_lines(child):
                    page.add(line)
            elif tag == "li" or tag in ("dd", "blockquote"):
                bullet = "" if tag != "li" else f"{number}. " if element.tag == "ol" else "* "
                number += 1
                before = page.indent
                page.indent, page.bullet = min(before, 40) + max(2, len(bullet)), bullet
                lay_out(child, page)
                page.end_line()
                page.indent, page.bullet = before, ""
            else:
                lay_out(child, page)
            page.end_line(tag in SPACED and not nested)


def drawn_texts(element: Element) -> Iterator[Element]:
    """The shown elements of a drawing that hold text or markup.  Pieces of a
    text that have a place of their own are set apart by a blank."""
    for child in element.children:
        if isinstance(child, str) or child.tag in UNDRAWN:
            continue
        if child.tag == "foreignobject":
            yield child
        elif child.tag == "text":
            yield _placed(child)
        else:
            yield from drawn_texts(child)


def _placed(element: Element) -> Element:
    """A text of a drawing without its descriptions."""
    copy = Element(element.tag)
    for child in element.children:
        if isinstance(child, str):
            copy.children.append(child)
        elif child.tag not in UNDRAWN:
            copy.children += [" ", _placed(child)] if child.attributes.keys() & {"x", "y"} else [_placed(child)]
    return copy


def _plain(element: Element) -> str:
    """Text with its line breaks, for preformatted elements."""
    parts = []
    for child in element.children:
        if isinstance(child, str):
            parts.append(child)
        elif child.tag == "br":
            parts.append("\n")
        elif child.tag == "svg":
            parts += [f" {_plain(text)} " for text in drawn_texts(child)]
        elif child.tag not in INVISIBLE:
            parts.append(_plain(child))
    return "".join(parts)


def _rows(element: Element) -> Iterator[Element]:
    """Rows of a table; whatever else stands in it is a row of its own."""
    for child in element.children:
        if isinstance(child, str):
            if not child.strip():
                continue
        elif child.tag in INVISIBLE:
            continue
        elif child.tag in ("thead", "tbody", "tfoot"):
            yield from _rows(child)
            continue
        elif child.tag == "tr":
            yield child
            continue
        other = Element("tr")
        other.children = [child]
        yield other


def table_lines(table: Element) -> list[str]:
    """A table's rows with cells in aligned columns, two spaces apart."""
    grid: list[list[tuple[int, int, list[str]]]] = []
    widths: Counter = Counter()
    filled: dict[int, int] = {}
    for row in _rows(table):
        cells, column = [], 0
        for child in row.children:
            cell = child if isinstance(child, Element) else Element("td")
            if cell is not child:
                if not child.strip():
                    continue
                cell.children = [child]
            while filled.get(column, 0):
                column += 1
            page = Page()
            holder = cell if cell.tag in _CELL else Element("td")
            if holder is not cell:
                holder.children = [cell]
            lay_out(holder, page)
            page.end_line()
            span = min(max(1, cell.number("colspan")), MAX_COLSPAN)
            cells.append((column, span, page.lines))
            if span == 1:
                widths[column] = max([widths[column], *(n for n in map(len, page.lines) if n <= MAX_COLUMN)])
            for spanned in range(column, column + span):
                filled[spanned] = min(max(1, cell.number("rowspan")), MAX_ROWSPAN)
            column += span
        filled = {c: n - 1 for c, n in filled.items() if n > 1}
        grid.append(cells)
    starts, total = {}, 0
    for column in range(max(widths, default=-1) + 1):
        starts[column] = total
        total += widths[column] + 2 if column in widths else 0
    lines = []
    for cells in grid:
        for k in range(max((len(own) for _, _, own in cells), default=0)):
            line = ""
            for column, _, own in cells:
                if k < len(own) and own[k]:
                    line = (line + "  " if line else line).ljust(starts.get(column, total)) + own[k]
            lines.append(line)
    return lines


def visible_text(html: str | None) -> str:
    """All visible text of a page; empty for a null or empty one."""
    if not html:
        return ""
    # One level of nesting takes at most three calls.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * MAX_DEPTH))
    page, tree = Page(), build_tree(html)
    drop_hidden(tree)
    lay_out(tree, page)
    page.end_line()
    return "\n".join(page.lines)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the visible text in ``text_col`` in place of the markup
    and of any column of that name."""
    small_batches(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (html_col, text_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([visible_text(html) for html in batch[html_col].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), texts], [*kept, text_col])

    return pages.select(*kept, html_col).mapInArrow(extract, pages.select(*kept).schema.add(text_col, "string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
