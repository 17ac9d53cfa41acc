"""Monospace text layout for lines, indented list items and tables.

A table is laid out as a box whose children store only relative positions. No text is copied until
the whole page is rendered, so layout takes linear time at any nesting depth.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Text that has a column to its right is wrapped at this width.
_WRAP_WIDTH = 60
_COLUMN_GAP = 2
# An unbreakable token is one East Asian character, or a word of up to four times the wrap width.
_EAST_ASIAN_RANGES = "\u2e80-\ud7af\uf900-\ufaff\uff00-\uff60"
_WRAP_TOKEN_PATTERN = re.compile(
    f"( *+)([{_EAST_ASIAN_RANGES}]|[^ {_EAST_ASIAN_RANGES}]{{1,{4 * _WRAP_WIDTH}}})"
)


class Box(NamedTuple):
    """A rectangle whose `parts` are (line, column, content) tuples of text or nested boxes."""

    parts: list[tuple[int, int, "str | Box"]]
    height: int
    width: int


class Cell(NamedTuple):
    """A table cell with a colspan (`across`) and a rowspan (`down`; 0 spans all remaining rows)."""

    flow: "Flow"
    across: int
    down: int


class Flow:
    """A line buffer that drops leading and trailing blank lines, overall and within each item."""

    def __init__(self):
        self.has_gaps = self.has_sections = False
        # Per line: (preceding blank lines, indent, list markers within the indent, content).
        self._lines: list[tuple[int, int, str, str | Box]] = []
        self._line: list[str] = []
        self._markers: list[str] = []
        self._indent = self._n_shown = self._n_blanks = 0
        self._wants_gap = False

    def write(self, text: str, preformatted: bool) -> None:
        """Append text to the current line, collapsing whitespace unless it is `preformatted`."""
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self.end_line(even_if_empty=True)
        else:
            if (
                "  " in text
                or "\n" in text
                or "\t" in text
                or "\r" in text
                or "\f" in text
            ):
                text = re.sub(r"[ \t\n\r\f]+", " ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._line.append(text)

    def end_line(self, gap: bool = False, even_if_empty: bool = False) -> None:
        """Start a new line, preceded by a blank line if `gap` is set."""
        if self._line or even_if_empty:
            text, self._line = "".join(self._line).replace("\xa0", " ").rstrip(" "), []
            if text:
                self._add(text)
            elif self._has_begun() and not self._wants_gap:
                self._n_blanks += 1
        self._wants_gap |= gap and self._has_begun()

    def add_box(self, box: Box) -> None:
        """Append a box on its own lines."""
        if box.height:
            self._add(box)

    def open_item(self, marker: str) -> None:
        """Start an indented item, with `marker` prefixed to its first line."""
        self._markers.append(marker)
        self._indent += len(marker)

    def close_item(self) -> None:
        """Close the innermost item. The marker of an empty item is omitted."""
        self.end_line()
        if self._has_begun():
            self._n_shown, self._n_blanks, self._wants_gap = self._n_shown - 1, 0, False
        self._indent -= len(self._markers.pop())

    def box(self, wrap: bool = False) -> Box:
        """Lay out the lines as a box."""
        parts, height = self._parts(wrap)
        right_edges = (
            column + (_display_width(p) if isinstance(p, str) else p.width)
            for _, column, p in parts
        )
        return Box(parts, height, max(right_edges, default=0))

    def text(self) -> str:
        """Render the lines and all nested boxes to a string."""
        stack, height = self._parts(wrap=False)
        lines = [[] for _ in range(height)]
        while stack:
            line, column, part = stack.pop()
            if isinstance(part, str):
                lines[line].append((column, part))
            else:
                stack += ((line + dy, column + dx, p) for dy, dx, p in part.parts)
        return "\n".join(map(_render_positioned_texts, lines))

    def _has_begun(self) -> bool:
        return bool(self._lines) and self._n_shown == len(self._markers)

    def _add(self, content: str | Box) -> None:
        n_blanks = max(self._n_blanks, self._wants_gap)
        markers = self._markers[self._n_shown :]
        self._lines.append((n_blanks, self._indent, "".join(markers), content))
        self.has_gaps |= n_blanks > 0
        self._n_shown, self._n_blanks, self._wants_gap = len(self._markers), 0, False

    def _parts(self, wrap: bool) -> tuple[list[tuple[int, int, str | Box]], int]:
        parts, height = [], 0
        for n_blanks, indent, markers, content in self._lines:
            height += n_blanks
            if markers:
                parts.append((height, indent - len(markers), markers))
            for part in (
                _wrap_text(content) if wrap and isinstance(content, str) else [content]
            ):
                parts.append((height, indent, part))
                height += 1 if isinstance(part, str) else part.height
        return parts, height


def layout_table(row_groups: list[list[list[Cell]]]) -> Box:
    """Lay out the cells in aligned columns. Rowspans are clipped to their row group."""
    placements = list(_place_cells(row_groups))
    n_columns = max((columns.stop for _, columns, _ in placements), default=0)
    cells = [
        (rows, columns, flow.box(columns.stop < n_columns))
        for rows, columns, flow in placements
    ]
    row_offsets = _compute_grid_offsets(
        [(rows, box.height) for rows, _, box in cells], 1
    )
    col_offsets = _compute_grid_offsets(
        [(columns, box.width + _COLUMN_GAP) for _, columns, box in cells], _COLUMN_GAP
    )
    parts = [
        (row_offsets[rows.start], col_offsets[columns.start], box)
        for rows, columns, box in cells
    ]
    return Box(
        parts,
        max(row_offsets.values(), default=0),
        col_offsets.get(n_columns, 0) - _COLUMN_GAP,
    )


def _place_cells(
    row_groups: list[list[list[Cell]]],
) -> Iterator[tuple[range, range, Flow]]:
    """Yield the row range, column range and content of each cell."""
    group_end = 0
    for group in row_groups:
        first_row = group_end
        group_end = group_end + len(group)
        # (start column, end column, end row) of the cells that extend into later rows.
        active_spans: list[tuple[int, int, int]] = []
        for row, cells in enumerate(group, first_row):
            if not cells:
                continue
            active_spans = sorted(
                (span for span in active_spans if span[2] > row), reverse=True
            )
            pending_spans, column = active_spans.copy(), 0
            for flow, colspan, rowspan in cells:
                while pending_spans and pending_spans[-1][0] <= column:
                    column = max(column, pending_spans.pop()[1])
                end_column = (
                    min(column + colspan, pending_spans[-1][0])
                    if pending_spans
                    else column + colspan
                )
                end_row = min(row + rowspan, group_end) if rowspan else group_end
                active_spans.append((column, end_column, end_row))
                yield range(row, end_row), range(column, end_column), flow
                column = end_column


def _compute_grid_offsets(
    extents: Iterable[tuple[range, int]], min_size: int
) -> dict[int, int]:
    """Compute the smallest row or column start offsets that fit the size of every span.

    A row or column in which only longer spans start still gets `min_size` to keep them apart.
    """
    spans_by_end = defaultdict(list)
    for span, size in extents:
        spans_by_end.setdefault(span.start, [])
        spans_by_end[span.start + 1].append((span.start, min(size, min_size)))
        spans_by_end[span.stop].append((span.start, size))
    offsets, offset = {}, 0
    for edge in sorted(spans_by_end):
        offset = offsets[edge] = max(
            [offset, *(offsets[start] + size for start, size in spans_by_end[edge])]
        )
    return offsets


def _wrap_text(text: str) -> list[str]:
    lines, line_width = [""], 0
    for space, word in _WRAP_TOKEN_PATTERN.findall(text):
        word_width = _display_width(word)
        if line_width and line_width + len(space) + word_width > _WRAP_WIDTH:
            lines.append("")
            space, line_width = "", 0
        lines[-1] += space + word
        line_width += len(space) + word_width
    return lines


def _render_positioned_texts(texts: list[tuple[int, str]]) -> str:
    pieces, prev_column, prev_text = [], 0, ""
    for column, text in sorted(texts):
        pieces += " " * (column - prev_column - _display_width(prev_text)), text
        prev_column, prev_text = column, text
    return "".join(pieces)


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in ("W", "F")) for char in base_chars
    )
