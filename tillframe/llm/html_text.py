"""Extract the visible text of web pages with browser-like layout: paragraphs, indented lists and aligned tables."""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, repeat
from string import ascii_lowercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillframe.llm.batches import make_text_udf
from tillframe.llm.html_style import apply_styles
from tillframe.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)

HIDDEN_TAGS = frozenset(
    """audio canvas colgroup datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
# Block elements with a blank line above and below. Other block elements only get a line break on each side.
MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
PREFORMATTED_TAGS = frozenset(["listing", "pre", "textarea", "xmp"])
INDENTED_TAGS = frozenset(["blockquote", "dd"])
INDENT = "    "
# Input types whose value is rendered as text.
VISIBLE_INPUT_TYPES = frozenset(
    "button email number reset search submit tel text url".split()
)

CELL_GAP = 2
# Columns are padded up to this width. A wider cell is not truncated and shifts the rest of its line to the right.
MAX_COLUMN_WIDTH = 80
MAX_SPAN = 1000

# Matches only whitespace that needs replacing: runs, and single characters other than a space.
COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r" [ \t\n\f]+|[\t\n\f][ \t\n\f]*")

# Ordered list styles, keyed by the corresponding `type` attribute.
LIST_STYLE_BY_TYPE = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)


class _RenderContext(NamedTuple):
    """Rendering state inherited from ancestors. `markers` generates the item markers of the enclosing list."""

    visible: bool = True
    preformatted: bool = False
    markers: "_Markers | None" = None


class _TableCell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]
    right_aligned: bool


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _children(element: Element, *tags: str) -> list[Element]:
    return [
        child
        for child in element.children
        if isinstance(child, Element) and child.tag in tags
    ]


def _display_width(line: str) -> int:
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


def _get_child_context(
    element: Element, context: _RenderContext
) -> _RenderContext | None:
    """Return the context for an element's children, or None if the element is not rendered."""
    tag = element.tag
    attributes = element.attributes
    style = element.style
    if (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or (tag == "dialog" and "open" not in attributes)
    ):
        return None
    if tag in PREFORMATTED_TAGS:
        context = context._replace(preformatted=True)
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=style["visibility"] == "visible")
    if "white-space" in style:
        context = context._replace(
            preformatted=style["white-space"].startswith(("pre", "break-spaces"))
        )
    return None if style.get("display") == "none" else context


def _format_list_number(number: int, list_style: str) -> str:
    """Format a number in a `LIST_STYLE_BY_TYPE` style, falling back to decimal if the style cannot represent it."""
    formatted = ""
    if list_style.endswith("alpha"):
        while number > 0:
            number, letter_index = divmod(number - 1, len(ascii_lowercase))
            formatted = ascii_lowercase[letter_index] + formatted
    elif list_style.endswith("roman") and 0 < number < 4000:
        for numeral, value in ROMAN_NUMERALS.items():
            repeats, number = divmod(number, value)
            formatted += numeral * repeats
    return (formatted.upper() if list_style.startswith("upper") else formatted) or str(
        number
    )


def _get_list_style(element: Element, default: str) -> str:
    return element.style.get("list-style") or LIST_STYLE_BY_TYPE.get(
        element.attributes.get("type"), default
    )


class _Markers:
    """Generates the bullets or numbers for the items of one list."""

    def __init__(self, element: Element):
        self._style = _get_list_style(
            element, "decimal" if element.tag == "ol" else "disc"
        )
        self._step = -1 if "reversed" in element.attributes else 1
        self._upcoming = _get_int_attribute(
            element, "start", len(_children(element, "li")) if self._step < 0 else 1
        )

    def take(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self._upcoming)
        style = _get_list_style(item, self._style)
        self._upcoming = number + self._step
        if style in LIST_STYLE_BY_TYPE.values():
            return f"{_format_list_number(number, style)}. "
        return "" if style == "none" else "- "


class _TextBuilder:
    """Accumulates rendered text. Line breaks and spaces are deferred until more text follows, so that they collapse."""

    def __init__(self):
        self._parts: list[str] = []
        self._breaks = 0
        self._space = False

    def text(self) -> str:
        return "".join(self._parts)

    def _write(self, text: str) -> None:
        if text:
            if self._parts:
                self._parts.append("\n" * self._breaks or " " * self._space)
            self._parts.append(text)
            self._breaks, self._space = 0, False

    def _add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            self._write(text.rstrip("\n"))
            self._breaks += len(text) - len(text.rstrip("\n"))
        elif text := COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", text):
            self._space |= text[0] == " "
            self._write(text.strip(" "))
            self._space = text[-1] == " "

    def _add_indented(
        self, element: Element, context: _RenderContext, marker: str
    ) -> None:
        lines = _render_lines(element.children, context)
        prefixes = chain([marker], repeat(" " * len(marker)))
        self._write(
            "\n".join(
                line and prefix + line
                for prefix, line in zip(prefixes, lines, strict=False)
            )
        )

    def _add_content(self, element: Element, context: _RenderContext) -> None:
        tag, children = element.tag, element.children
        if tag == "br":
            self._breaks += 1
        elif tag == "table":
            self._write("\n".join(_render_table(element, context)))
        elif tag == "li":
            self._add_indented(
                element,
                context,
                context.markers.take(element) if context.markers else "- ",
            )
        elif tag in INDENTED_TAGS:
            self._add_indented(element, context, INDENT)
        elif tag in LIST_TAGS:
            self.add(children, context._replace(markers=_Markers(element)))
        elif tag == "details" and "open" not in element.attributes:
            self.add(_children(element, "summary")[:1], context)
        elif tag == "input":
            if element.attributes.get("type", "text").lower() in VISIBLE_INPUT_TYPES:
                self.add([f" {element.attributes.get('value', '')} "], context)
        elif tag in PREFORMATTED_TAGS and children and isinstance(children[0], str):
            self.add([children[0].removeprefix("\n"), *children[1:]], context)
        else:
            self.add(children, context)

    def add(self, nodes: list, context: _RenderContext) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._add_text(
                    node if context.visible else " ",
                    context.visible and context.preformatted,
                )
            elif child_context := _get_child_context(node, context):
                margin = _get_margin(node, context)
                self._breaks = max(self._breaks, margin)
                self._add_content(node, child_context)
                self._breaks = max(self._breaks, margin)


def _get_margin(element: Element, context: _RenderContext) -> int:
    """Return the number of line breaks before and after an element."""
    display = element.style.get("display", "")
    if display.startswith("inline"):
        return 0
    if element.tag in MARGIN_TAGS:
        return 1 if element.tag in LIST_TAGS and context.markers else 2
    return int(
        element.tag in BLOCK_TAGS
        or element.tag in ("option", "textarea")
        or display in ("block", "flex", "grid")
    )


def _render_lines(nodes: list, context: _RenderContext) -> list[str]:
    builder = _TextBuilder()
    builder.add(nodes, context)
    return text.split("\n") if (text := builder.text()) else []


def _iter_visible_children(
    parent: Element, context: _RenderContext, tags: frozenset[str], hoisted_nodes: list
) -> Iterator[tuple[Element, _RenderContext]]:
    """Yield the rendered children matching `tags`, each with its context.

    Non-matching children are appended to `hoisted_nodes`, to be rendered above the table.
    """
    for child in parent.children:
        if isinstance(child, str) or child.tag not in tags:
            hoisted_nodes.append(child)
        elif child_context := _get_child_context(child, context):
            yield child, child_context


def _iter_table_rows(
    table: Element, context: _RenderContext, hoisted_nodes: list
) -> Iterator[list[_TableCell]]:
    groups = _iter_visible_children(table, context, ROW_GROUP_TAGS, hoisted_nodes)
    for group in sorted(
        groups, key=lambda entry: ["thead", "tbody", "tfoot"].index(entry[0].tag)
    ):
        occupied_until: dict[int, float] = {}
        for row_number, row in enumerate(
            _iter_visible_children(*group, frozenset(["tr"]), hoisted_nodes)
        ):
            cells, column = [], 0
            for cell, cell_context in _iter_visible_children(
                *row, CELL_TAGS, hoisted_nodes
            ):
                column = next(
                    index
                    for index in count(column)
                    if occupied_until.get(index, 0) <= row_number
                )
                end = column + min(
                    max(_get_int_attribute(cell, "colspan", 1), 1), MAX_SPAN
                )
                if (rowspan := _get_int_attribute(cell, "rowspan", 1) or math.inf) > 1:
                    occupied_until.update(
                        dict.fromkeys(range(column, end), row_number + rowspan)
                    )
                alignment = cell.style.get(
                    "text-align", cell.attributes.get("align", "").lower()
                )
                cells.append(
                    _TableCell(
                        column,
                        end,
                        _render_lines(cell.children, cell_context),
                        alignment == "right",
                    )
                )
                column = end
            yield [cell for cell in cells if cell.lines]


def _compute_column_offsets(cells: list[_TableCell]) -> dict[int, int]:
    """Return the character offset of each column boundary where a cell starts or ends, spaced to fit every cell."""
    spans_by_end = defaultdict(list)
    for cell in cells:
        spans_by_end[cell.end_column].append(
            (
                cell.first_column,
                min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH),
            )
        )
    offsets, position = {}, 0
    for column in sorted({cell.first_column for cell in cells}.union(spans_by_end)):
        position = max(
            [
                position,
                *(
                    offsets[start] + width + CELL_GAP
                    for start, width in spans_by_end[column]
                ),
            ]
        )
        offsets[column] = position
    return offsets


def _render_table(table: Element, context: _RenderContext) -> list[str]:
    hoisted_nodes: list = []
    rows = [
        row
        for row in _iter_table_rows(
            table, context._replace(markers=None), hoisted_nodes
        )
        if row
    ]
    offsets = _compute_column_offsets([cell for row in rows for cell in row])
    lines = _render_lines(hoisted_nodes, context)
    for row in rows:
        height = max(len(cell.lines) for cell in row)
        line_parts, line_widths = [[] for _ in range(height)], [0] * height
        for cell in row:
            for i, line in enumerate(cell.lines):
                width = _display_width(line)
                start = (
                    offsets[cell.end_column] - CELL_GAP - width
                    if cell.right_aligned
                    else offsets[cell.first_column]
                )
                padding = max(start - line_widths[i], CELL_GAP if line_widths[i] else 0)
                line_parts[i].append(" " * padding + line)
                line_widths[i] += padding + width
        lines += ["".join(parts).rstrip(" ") for parts in line_parts]
    return lines


def render_html(html: str) -> str:
    """Return all visible text of a page, including navigation and footers.

    Excludes the head, scripts, comments, templates, closed dialogs and details, and anything hidden by the `hidden`
    attribute, an inline style or an embedded stylesheet.
    """
    root = parse_html(html)
    apply_styles(root)
    return "\n".join(_render_lines(root.children, _RenderContext()))


def visible_text(html: Column | str) -> Column:
    """Apply `render_html` to a column. Nulls become empty strings."""
    return make_text_udf(
        lambda pages: pa.array(map(render_html, pages.to_pylist()), pa.string()),
        "string",
    )(html)


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with a `text` column holding each page's visible text, overwriting any existing `text` column.

    Null, empty and fully hidden pages produce an empty string. Malformed markup is repaired and duplicates are kept.
    """
    return pages.withColumn("text", visible_text("html")).drop("html")
