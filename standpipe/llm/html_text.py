"""Extract the visible text of HTML pages, preserving their layout.

All visible text is kept, including menus and footers; `boilerplate` removes those by frequency.
Block elements start new lines, paragraphs and headings are separated by a blank line, list items
are prefixed with a bullet or number, and table cells are padded into aligned columns.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from standpipe.llm.html_layout import Cell, Flow, layout_table
from standpipe.llm.html_styles import SelectorMatches, StyleSheet
from standpipe.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)
from standpipe.llm.rows import pack_rows, unpack_rows

# Tags grouped by their default browser styling.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video".split()
)
_PARAGRAPH_BREAK_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "listing",
    "p",
    "pre",
    "table",
    "xmp",
}
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "textarea", "tr"}
_PREFORMATTED_TAGS = frozenset(("listing", "pre", "textarea", "xmp"))
_INDENTED_TAGS = frozenset(("blockquote", "dd"))
_SECTION_TAGS = HEADING_TAGS | {
    "article",
    "aside",
    "footer",
    "header",
    "main",
    "nav",
    "section",
}
# The HTML standard's limit on `colspan`.
_MAX_COLSPAN = 1000

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)
_PAGE_TYPE = pa.struct({"title": pa.string(), "text": pa.string()})

# A trampolined layout task. Instead of recursing, it yields subtasks and resumes once they finish,
# so deeply nested pages cannot overflow the call stack.
_Work = Iterator["_Work"]


def extract_text(pages: DataFrame) -> DataFrame:
    """Add `title` and visible `text` columns extracted from each page's `html`.

    Excludes scripts, comments, closed dialogs, and content hidden by the `hidden` attribute, by an
    inline style, or unambiguously by an embedded style sheet. External style sheets are not fetched.
    Malformed markup is repaired and never raises, and nesting depth is unlimited. Long cells wrap
    within their columns, and layout tables are rendered one cell after another.

    Each row is rendered independently and in full, so duplicate rows are preserved and empty input
    gives empty output. `text` is null for null HTML and empty for a page with no visible content;
    `title` is null if the page has none. Other columns pass through, except that existing `title`
    and `text` columns are overwritten.
    """
    page = arrow_udf(_render_batch, from_arrow_type(_PAGE_TYPE))(
        col("html").cast("binary")
    )
    return unpack_rows(
        pack_rows(pages, page=page), title=col("page.title"), text=col("page.text")
    )


def _render_batch(pages: pa.Array) -> pa.Array:
    raw_pages = (page.as_py() for page in pages)
    rendered = (
        None if html is None else render_html(html.decode(errors="replace"))
        for html in raw_pages
    )
    return pa.array(rendered, _PAGE_TYPE, size=len(pages))


def render_html(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    root, title, css = parse(
        html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    )
    flow = Flow()
    stack = [_layout_nodes([root], _InheritedStyle(StyleSheet(css)), flow)]
    while stack:
        if subtask := next(stack[-1], None):
            stack.append(subtask)
        else:
            stack.pop()
    flow.end_line()
    return title, flow.text()


class _InheritedStyle(NamedTuple):
    """Style state that an element inherits from its parent."""

    sheet: StyleSheet
    matches: SelectorMatches = SelectorMatches()
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _TablePart(NamedTuple):
    """A visible table row or cell, with the style its children inherit."""

    parent: Element
    element: Element
    style: _InheritedStyle


def _layout_nodes(
    nodes: list[Element | str],
    style: _InheritedStyle,
    flow: Flow,
    item_numbers: dict[Element, int] | None = None,
) -> _Work:
    for node in nodes:
        if isinstance(node, str):
            if style.visible:
                flow.write(node, style.preformatted)
            continue
        display, node_style = _compute_style(node, style)
        if display == "none":
            continue
        if node.tag == "br":
            flow.end_line(even_if_empty=True)
        elif display.startswith(("inline", "contents")) and node.tag != "table":
            yield _layout_nodes(node.children, node_style, flow)
        else:
            needs_blank_line = node.tag in _PARAGRAPH_BREAK_TAGS or (
                node.tag in LIST_TAGS and not style.in_list
            )
            flow.has_sections |= node.tag in _SECTION_TAGS
            flow.end_line(needs_blank_line)
            yield _layout_block(
                node, node_style, flow, item_numbers.get(node) if item_numbers else None
            )
            flow.end_line(needs_blank_line)


def _layout_block(
    block: Element, style: _InheritedStyle, flow: Flow, item_number: int | None
) -> _Work:
    tag, children = block.tag, block.children
    if tag == "li" or tag in _INDENTED_TAGS:
        flow.open_item(
            "  " if tag != "li" else "- " if item_number is None else f"{item_number}. "
        )
        yield _layout_nodes(children, style, flow)
        flow.close_item()
    elif tag in LIST_TAGS:
        item_numbers = _number_list_items(block, style) if tag == "ol" else None
        yield _layout_nodes(children, style._replace(in_list=True), flow, item_numbers)
    elif tag == "table":
        yield _layout_table(block, style, flow)
    elif tag == "details" and block.attribute("open") is None:
        yield _layout_nodes(_find_children(block, "summary")[:1], style, flow)
    else:
        yield _layout_nodes(children, style, flow)


def _compute_style(
    element: Element, style: _InheritedStyle
) -> tuple[str, _InheritedStyle]:
    """Return an element's `display` value and the style its children inherit."""
    tag, declarations = element.tag, []
    if tag in _NON_RENDERED_TAGS or (
        tag == "dialog" and element.attribute("open") is None
    ):
        return "none", style
    display = "block" if tag in _LINE_BREAK_TAGS else "inline"
    if tag in _PREFORMATTED_TAGS:
        style = style._replace(preformatted=True)
    if style.sheet.hides_any:
        sheet_declarations, matches = style.sheet.apply(element, style.matches)
        style = style._replace(matches=matches)
        display = (
            "none" if sheet_declarations.pop("display", None) == "none" else display
        )
        declarations += sheet_declarations.items()
    if element.written:
        display = display if element.attribute("hidden") is None else "none"
        declarations += _DECLARATION.findall((element.attribute("style") or "").lower())
    for name, value in declarations:
        if name == "display":
            display = value
        elif name == "white-space":
            style = style._replace(
                preformatted=value.startswith(("pre", "break-spaces"))
            )
        elif value in ("visible", "hidden", "collapse"):
            style = style._replace(visible=value == "visible")
    return display, style


def _find_children(parent: Element, tag: str) -> list[Element]:
    return [
        child
        for child in parent.children
        if not isinstance(child, str) and child.tag == tag
    ]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attribute(attribute) or "")
    return int(match[1]) if match else default


def _number_list_items(
    ordered_list: Element, style: _InheritedStyle
) -> dict[Element, int]:
    items = [
        item
        for item in _find_children(ordered_list, "li")
        if _compute_style(item, style)[0] != "none"
    ]
    step = 1 if ordered_list.attribute("reversed") is None else -1
    item_numbers = {}
    next_number = _parse_int_attribute(
        ordered_list, "start", 1 if step > 0 else len(items)
    )
    for item in items:
        item_numbers[item] = _parse_int_attribute(item, "value", next_number)
        next_number = item_numbers[item] + step
    return item_numbers


def _layout_table(table: Element, style: _InheritedStyle, flow: Flow) -> _Work:
    rows = []
    row_groups = []
    cell_flows = []
    has_headers = False
    yield _collect_table_parts(table, style, {"tr"}, flow, rows)
    for _, group in groupby(rows, lambda row: row.parent):
        row_groups.append([])
        for row in group:
            cell_parts, cells = [], []
            yield _collect_table_parts(
                row.element, row.style, CELL_TAGS, flow, cell_parts
            )
            for _, element, cell_style in cell_parts:
                cell_flow = Flow()
                yield _layout_nodes(element.children, cell_style, cell_flow)
                cell_flow.end_line()
                cells.append(_build_cell(element, cell_flow))
                cell_flows.append(cell_flow)
                has_headers |= element.tag == "th"
            row_groups[-1].append(cells)

    flow.has_sections |= any(cell_flow.has_sections for cell_flow in cell_flows)
    # Paragraphs under headings, or in a single-row table, indicate a layout table, not a data table.
    looks_like_layout = any(
        cell.has_gaps and (cell.has_sections or len(rows) == 1) for cell in cell_flows
    )
    if table.attribute("role") in ("presentation", "none") or (
        looks_like_layout and not has_headers
    ):
        for cell_flow in cell_flows:
            flow.end_line(gap=True)
            flow.add_box(cell_flow.box())
    else:
        flow.add_box(layout_table(row_groups))


def _collect_table_parts(
    parent: Element,
    style: _InheritedStyle,
    tags: set[str],
    flow: Flow,
    parts: list[_TablePart],
) -> _Work:
    """Append visible rows or cells to `parts`. Render captions and other content above the table."""
    for node in parent.children:
        if isinstance(node, str) or not (
            node.tag in tags or _wraps_table_parts(node, tags)
        ):
            yield _layout_nodes([node], style, flow)
            continue
        display, node_style = _compute_style(node, style)
        if display == "none":
            continue
        if node.tag in tags:
            parts.append(_TablePart(parent, node, node_style))
        else:
            yield _collect_table_parts(node, node_style, tags, flow, parts)
    flow.end_line()


def _wraps_table_parts(element: Element, tags: set[str]) -> bool:
    return element.tag in ROW_GROUP_TAGS or any(
        _find_children(element, tag) for tag in tags
    )


def _build_cell(element: Element, content: Flow) -> Cell:
    colspan, rowspan = (
        _parse_int_attribute(element, name, 1) for name in ("colspan", "rowspan")
    )
    return Cell(
        content, min(max(colspan, 1), _MAX_COLSPAN), rowspan if rowspan >= 0 else 1
    )
