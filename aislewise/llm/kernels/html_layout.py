"""Render a tree of displayed HTML elements as plain text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase
from unicodedata import combining, east_asian_width

from aislewise.llm.kernels.html_tree import (
    CELL_TAGS,
    LIST_TAGS,
    PREFORMATTED_TAGS,
    ROW_GROUP_TAGS,
    SPACED_BLOCK_TAGS,
    Element,
)

COLUMN_GAP = 2
# Wider cells and tables are written in full, but other rows aren't padded to match them.
MAX_ALIGNED_CELL_WIDTH = 80
MAX_ALIGNED_ROW_WIDTH = 400

_INDENTED_TAGS = ("blockquote", "dd")
_MAX_CELL_SPAN = 64
_WHITESPACE_PATTERN = re.compile(r"[\t\n\f ]{2,}|[\t\n\f]")
_INTEGER_PATTERN = re.compile(r"\s*([+-]?[0-9]{1,9})")
# Roman numerals for 0 to 9, and tables that translate i, v and x for each decimal place, from thousands to ones.
_ROMAN_DIGITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")
_ROMAN_PLACES = [
    str.maketrans("ivx", letters) for letters in ("mmm", "cdm", "xlc", "ivx")
]


def render(root: Element) -> str:
    """Render the tree as text, representing blocks with line breaks, blank lines and indentation."""
    return "\n".join(_render_lines(root))


def _render_lines(root: Element) -> list[str]:
    writer = _TextWriter()
    writer.flow(root)
    text = "\n".join("".join(parts).rstrip(" ") for parts in writer.lines).strip("\n")
    return text.split("\n") if text else []


class _TextWriter:
    """Accumulates lines of text, deferring line breaks, spaces and list markers until more text is written."""

    def __init__(self) -> None:
        self.lines: list[list[str]] = []
        self._breaks = 1
        self._needs_blank = False
        self._margins: list[str] = []
        self._lists: list[_ListNumbering | None] = []

    def flow(self, parent: Element) -> None:
        for index, child in enumerate(parent.children):
            if isinstance(child, Element):
                self._element(child)
            elif parent.keeps_spaces:
                self._verbatim(
                    child.removeprefix("\n")
                    if index == 0 and parent.tag in PREFORMATTED_TAGS
                    else child
                )
            elif parent.white_space == "pre-line":
                for line_index, line in enumerate(child.split("\n")):
                    self._breaks += line_index > 0
                    self._collapsed(line)
            else:
                self._collapsed(child)

    def _element(self, element: Element) -> None:
        if element.tag == "br":
            self._breaks += 1
        elif element.tag == "table":
            self._table(element)
        elif element.is_block or element.tag in CELL_TAGS:
            self._block(element)
        else:
            self.flow(element)

    def _block(self, element: Element) -> None:
        is_list = element.tag in LIST_TAGS
        spacing = (
            2
            if element.tag in SPACED_BLOCK_TAGS and not (is_list and self._lists)
            else 1
        )
        self._separate(spacing)
        self._margins.append(
            self._marker(element)
            if element.tag == "li"
            else "  " * (element.tag in _INDENTED_TAGS)
        )
        if is_list:
            self._lists.append(_ListNumbering(element) if element.tag == "ol" else None)
        self.flow(element)
        if is_list:
            self._lists.pop()
        self._margins.pop()
        self._separate(spacing)

    def _marker(self, item: Element) -> str:
        return (
            f"{self._lists[-1].label(item)}. "
            if self._lists and self._lists[-1]
            else "* "
        )

    def _table(self, table: Element) -> None:
        self._separate(2)
        rows = list(self._rows(table))
        self._separate(1)
        self._verbatim("\n".join(_render_table_lines(_build_table_grid(rows))))
        self._separate(2)

    def _rows(self, parent: Element) -> Iterator[list[Element]]:
        """Yield the cells of each row. Captions and other content outside cells are written above the table."""
        cells = []
        for child in parent.children:
            if isinstance(child, str):
                self._collapsed(child)
            elif child.tag in CELL_TAGS:
                cells.append(child)
            elif child.tag in ROW_GROUP_TAGS or child.tag == "tr":
                yield from self._rows(child)
            else:
                self._element(child)
        if cells:
            yield cells

    def _collapsed(self, text: str) -> None:
        text = _WHITESPACE_PATTERN.sub(" ", text)
        self._needs_blank |= text.startswith(" ")
        self._write(text.strip(" "))
        self._needs_blank |= text.endswith(" ")

    def _verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            self._breaks += index > 0
            self._write(line)

    def _separate(self, min_breaks: int) -> None:
        """Ensure at least ``min_breaks`` line breaks are pending. Adjacent breaks collapse, like CSS margins."""
        self._breaks = max(self._breaks, min_breaks)

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._breaks:
            self.lines += [[] for _ in range(self._breaks - 1)] + [list(self._margins)]
            self._margins = [" " * len(margin) for margin in self._margins]
        elif self._needs_blank:
            self.lines[-1].append(" ")
        self.lines[-1].append(text)
        self._breaks, self._needs_blank = 0, False


class _ListNumbering:
    """Generates item labels for an ordered list from its ``start``, ``reversed`` and ``type`` attributes."""

    def __init__(self, ordered: Element):
        self._kind = ordered.attributes.get("type", "1")
        self._step = -1 if "reversed" in ordered.attributes else 1
        item_count = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in ordered.children
        )
        self._next = _get_int_attribute(
            ordered, "start", item_count if self._step < 0 else 1
        )

    def label(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self._next)
        self._next, label = number + self._step, str(number)
        if self._kind in ("i", "I") and 0 < number < 4000:
            digits = (_ROMAN_DIGITS[int(digit)] for digit in label.zfill(4))
            label = "".join(map(str.translate, digits, _ROMAN_PLACES))
        elif self._kind in ("a", "A") and number > 0:
            label = ""
            while number:
                number, letter_index = divmod(number - 1, len(ascii_lowercase))
                label = ascii_lowercase[letter_index] + label
        return label.upper() if self._kind.isupper() else label


@dataclass(frozen=True)
class _Cell:
    first_column: int
    end_column: int
    lines: list[str]
    is_right_aligned: bool

    @property
    def aligned_width(self) -> int:
        return min(max(map(_display_width, self.lines)), MAX_ALIGNED_CELL_WIDTH)


def _build_table_grid(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Place each cell at the next column in its row that isn't occupied by a ``rowspan`` from an earlier row."""
    next_free_row: dict[int, int] = defaultdict(int)
    grid = []
    for row_index, row in enumerate(rows):
        column, cells = 0, []
        for element in row:
            while column < MAX_ALIGNED_ROW_WIDTH and next_free_row[column] > row_index:
                column += 1
            end = column + min(
                max(_get_int_attribute(element, "colspan", 1), 1), _MAX_CELL_SPAN
            )
            rowspan = _get_int_attribute(element, "rowspan", 1) or len(rows)
            next_free_row.update(dict.fromkeys(range(column, end), row_index + rowspan))
            cells.append(
                _Cell(column, end, _render_lines(element), element.is_right_aligned)
            )
            column = end
        grid.append([cell for cell in cells if cell.lines])
    return grid


def _render_table_lines(grid: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, starting each column just to the right of all cells that end before it."""
    cells_by_end_column = defaultdict(list)
    for cell in (cell for row in grid for cell in row):
        cells_by_end_column[cell.end_column].append(cell)
    column_offsets = [0]
    for column in range(1, max(cells_by_end_column, default=0) + 1):
        right_edges = (
            column_offsets[cell.first_column] + cell.aligned_width
            for cell in cells_by_end_column[column]
        )
        column_offsets.append(
            min(
                max([column_offsets[-1], *(edge + COLUMN_GAP for edge in right_edges)]),
                MAX_ALIGNED_ROW_WIDTH,
            )
        )
    for cells in grid:
        line_index = 0
        while cells:
            parts, line_width = [], 0
            for cell in cells:
                offset = column_offsets[cell.first_column]
                text_width = _display_width(cell.lines[line_index])
                if cell.is_right_aligned:
                    offset = max(
                        offset,
                        column_offsets[cell.end_column] - COLUMN_GAP - text_width,
                    )
                padding = max(offset - line_width, COLUMN_GAP if parts else 0)
                parts += [" " * padding, cell.lines[line_index]]
                line_width += padding + text_width
            yield "".join(parts)
            line_index += 1
            cells = [cell for cell in cells if line_index < len(cell.lines)]


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        0 if combining(char) else 2 if east_asian_width(char) in ("W", "F") else 1
        for char in line
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
