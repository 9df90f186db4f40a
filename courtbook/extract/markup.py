"""Parse HTML into text, bold spans, links and tables. This is the only step that runs in Python.

The parser is site-agnostic. This module is pickled by value for the executors, so it must not
import anything from this package.
"""

import re
from dataclasses import dataclass, field
from html import unescape

_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII | re.VERBOSE
_MARKUP_PATTERN = re.compile(
    r"""
    <(?:
        # Most of a page is cells of bare text with the very same tags between them. Such a run is
        # one token, which ends with the start tag of a further cell.
        (?P<start> t[dh] (?:\s[^<>"']*+)? > )
        (?P<cells> [^<]*+ (?P<between> (?:</t[dh]>\s*+)? <(?P=start) )
                   (?-i: [^<]*+ (?P=between) )*+ )
      | (?P<code> script|style ) [\s/>] .*? (?: </(?P=code)[^>]*+> | \Z )
        # Any other tag. End tags that the next row implies anyway are skipped with it.
      | (?: /t[dh]>\s*+</tr>\s*+<(?=tr[\s>]) )?
        (?P<tag> /?[a-z][^\s/>]*+ )
        (?P<attributes> (?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+ ) >
      | !-- .*? (?: --> | \Z )
        # A declaration, or a tag that is cut off.
      | [!?/a-z] [^>]*+ >?
    )\s*+
    """,
    _FLAGS,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)

# Named entities in attributes require a semicolon; otherwise "?a=1&copy=2" would be corrupted.
_ATTRIBUTE_ENTITY_PATTERN = re.compile(r"&(?:#\w+;?|\w+;)")

# Truncate to eight digits, already out of Unicode range, to avoid Python's int parsing digit limit.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def _decoded(text: str) -> str:
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text) if "&#" in text else text)


@dataclass(slots=True)
class _OpenTable:
    """Parser state for an open table, including its current row and current cell's start index."""

    rows: list = field(default_factory=list)
    row: dict | None = None
    cell_start: int | None = None
    outer_bolds: int = 0


class Page:
    """A parsed HTML page.

    `pieces` holds the trimmed, non-empty text fragments between tags; an element's text is its
    fragments joined by spaces. `tables` holds one list of rows per table, in start tag order, and
    a nested table's rows also appear in every enclosing table. A row has its direct `cells` and
    all descendant `links`. An unclosed cell or row is closed implicitly by the next one in its
    table, the end of its enclosing element, or the end of the page.
    """

    def __init__(self, html: str):
        self.pieces: list[str] = []
        self.bolds: list[str] = []
        self.links: list[str] = []
        self.tables: list[list[dict]] = []
        self._rows: list[dict] = []
        self._open_tables: list[_OpenTable] = []
        self._open_bolds: list[tuple[int, int]] = []

        tokens = iter(_MARKUP_PATTERN.split(html))
        self._add_text(next(tokens))
        for _, cells, separator, _, tag, attributes, text in zip(
            *[tokens] * (_MARKUP_PATTERN.groups + 1)
        ):
            if cells:
                self._add_plain_cells(cells.split(separator)[:-1], "&" in cells)
            elif tag:
                self._handle_tag(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open_tables:
            self._end_cell(self._open_tables.pop())
        self._end_bolds(0)

    @property
    def text(self) -> str:
        return " ".join(self.pieces)

    @property
    def text_lines(self) -> str:
        return "\n".join(self.pieces)

    @property
    def n_pieces(self) -> int:
        return len(self.pieces)

    @property
    def n_tables(self) -> int:
        return len(self.tables)

    @property
    def cells(self) -> list[str]:
        """The text of every cell, listed once regardless of table nesting."""
        return [cell for row in self._rows for cell in row["cells"]]

    def _add_text(self, text: str) -> None:
        if piece := (_decoded(text) if "&" in text else text).strip():
            self.pieces.append(piece)

    def _add_plain_cells(self, texts: list[str], has_entities: bool) -> None:
        """Append consecutive complete plain-text cells, then open the next cell."""
        cells = list(map(str.strip, map(_decoded, texts) if has_entities else texts))
        table = self._open_tables[-1] if self._open_tables else None
        if table and table.row:
            self._end_cell(table)
            table.row["cells"] += cells
            self.pieces += filter(None, cells)
            self._start_cell(table)
        else:
            self.pieces += filter(None, cells)

    def _handle_tag(self, tag: str, attributes: str) -> None:
        table = self._open_tables[-1] if self._open_tables else None
        match tag:
            case "tr" if table:
                self._end_cell(table)
                table.row = {"cells": [], "links": []}
                self._rows.append(table.row)
                for enclosing in self._open_tables:
                    enclosing.rows.append(table.row)
            case "/tr" | "/thead" | "/tbody" | "/tfoot" if table:
                self._end_cell(table)
                table.row = None
            case "td" | "th" if table and table.row:
                self._end_cell(table)
                self._start_cell(table)
            case "/td" | "/th" if table:
                self._end_cell(table)
            case "table":
                self._open_tables.append(_OpenTable())
                self.tables.append(self._open_tables[-1].rows)
            case "/table" if table:
                self._end_cell(self._open_tables.pop())
            case "a":
                self._add_link(attributes)
            case "b":
                self._open_bolds.append((len(self.bolds), len(self.pieces)))
                self.bolds.append("")
            case "/b" if self._open_bolds:
                self._end_bolds(len(self._open_bolds) - 1)

    def _add_link(self, attributes: str) -> None:
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
            if name.lower() == "href":
                href = _ATTRIBUTE_ENTITY_PATTERN.sub(
                    lambda entity: _decoded(entity[0]), "".join(value_groups)
                )
                self.links.append(href)
                for table in self._open_tables:
                    if table.row:
                        cell_idx = (
                            None
                            if table.cell_start is None
                            else len(table.row["cells"])
                        )
                        table.row["links"].append({"cell": cell_idx, "href": href})
                return

    def _start_cell(self, table: _OpenTable) -> None:
        table.cell_start, table.outer_bolds = len(self.pieces), len(self._open_bolds)

    def _end_cell(self, table: _OpenTable) -> None:
        if table.cell_start is not None:
            table.row["cells"].append(" ".join(self.pieces[table.cell_start :]))
            table.cell_start = None
            self._end_bolds(table.outer_bolds)

    def _end_bolds(self, target_depth: int) -> None:
        while len(self._open_bolds) > target_depth:
            index, start = self._open_bolds.pop()
            self.bolds[index] = " ".join(self.pieces[start:])
