"""Table rows of landed HTML pages.

A listing page is tokenized by one regular-expression pass over its markup,
run on executors through ``mapInArrow`` so pages move between the JVM and
Python as Arrow batches.  The tokenizer is lenient the way browsers and lxml are:
a new cell closes the open cell, a new row closes the open row, and elements
left open end with the document.  Tables, rows and cells are collected among
*all* descendants, so a row inside a nested table belongs to every table that
encloses it, and a cell's text is all the text below it, entities decoded.

Each page becomes one output row carrying an array of its table rows
``(table_idx, row_idx, cells, has_class)``; everything after that is done by
Spark expressions over the array.
"""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Iterator
import re
from functools import lru_cache
from html import unescape as html_unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meldkamer.session import filesystem_for, fresh_folder

ROW_TYPE = "struct<table_idx:int,row_idx:int,cells:array<string>,has_class:boolean>"
PAGE_ROWS_SCHEMA = (
    "run_id bigint, page_no int, fetched_at timestamp_ntz, http_status int, "
    f"rows array<{ROW_TYPE}>"
)

_ROW_FIELDS = ["table_idx", "row_idx", "cells", "has_class"]

_CELL_TAGS = ("td", "th")
_STRUCTURE = frozenset({"table", "tr", "td", "th"})

# One pass over the markup: comments, declarations and processing
# instructions are skipped; script and style bodies are raw text; any other
# '<' followed by a letter opens or closes a tag.  Attribute values may be
# quoted and contain '>'.  Attributes never backtrack, so a tag that is cut off
# costs no more than its length.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <!\[CDATA\[.*?(?:\]\]>|\Z)
      | <[!?][^>]*>?
      | <(?P<raw>script|style)\b(?:[^'">]++|"[^"]*+"|'[^']*+')*+>(?P<rawtext>.*?)(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/)?(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^'">]++|"[^"]*+"|'[^']*+')*+)>
    """,
    re.S | re.I | re.X,
)
# A whole row of plain cells, closed in order, with no table inside: most rows are
# like this.  ``_PLAIN_CELL`` gives the attributes and the content of each cell.
_ATTRS = r"""(?=[\s>])(?:[^'">/]++|"[^"]*+"|'[^']*+')*+"""
_INLINE_TAG = r"""</?(?!(?:table|tr|td|th|script|style)\b)[a-z][^\s/>]*+(?:[^'">]++|"[^"]*+"|'[^']*+')*+>"""
_CONTENT = rf"(?:[^<]++|{_INLINE_TAG})*+"
_PLAIN_ROW = rf"<tr{_ATTRS}>(?:[^<]*+<td{_ATTRS}>{_CONTENT}</td>)*+[^<]*+</tr>"
_PLAIN_CELL = re.compile(rf"<td({_ATTRS})>({_CONTENT})</td>", re.I)
_ROW_OR_TOKEN = re.compile(rf"(?P<row>{_PLAIN_ROW})|{_TOKEN.pattern}", re.S | re.I | re.X)
_INLINE_TAGS = re.compile(_INLINE_TAG, re.I)
# Every tag of such a row.
_TAGS = re.compile(r"""</?[a-z][^\s/>]*+(?:[^'">]++|"[^"]*+"|'[^']*+')*+>""", re.I)
# One attribute with its value; a quoted value is taken whole, whatever it holds.
_ATTRIBUTE = re.compile(r"""([^\s=/>"']++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")


@lru_cache(maxsize=256)
def _has_class(attrs: str) -> bool:
    for m in _ATTRIBUTE.finditer(attrs):
        name, *values = m.groups()
        if name.lower() == "class":
            value = next((v for v in values if v is not None), None)
            return bool(value and html_unescape(value))
    return False


def _cell_text(content: str) -> str:
    if "<" in content:
        return "".join(map(html_unescape, _INLINE_TAGS.split(content)))
    return html_unescape(content)


class _TableRows:
    """Collects every table's ``tr`` descendants and their ``td`` descendants."""

    def __init__(self) -> None:
        # Open table-structure elements, outermost first: (tag, payload).
        self.stack: list[tuple[str, object]] = []
        self.tables: list[list[dict]] = []
        # Text buffers of the open td elements, kept in step with the stack.
        self.open_cells: list[list[str]] = []

    def _refresh_cells(self) -> None:
        self.open_cells = [payload for kind, payload in self.stack if kind == "td"]

    def _table_floor(self) -> int:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == "table":
                return i
        return -1

    def _close_from(self, tags: tuple[str, ...]) -> None:
        """Close the outermost open element of ``tags`` in the current table and all inside it."""
        floor = self._table_floor()
        for i in range(floor + 1, len(self.stack)):
            if self.stack[i][0] in tags:
                del self.stack[i:]
                self._refresh_cells()
                return

    def _close_innermost(self, tags: tuple[str, ...]) -> None:
        floor = self._table_floor() if "table" not in tags else -1
        for i in range(len(self.stack) - 1, floor, -1):
            if self.stack[i][0] in tags:
                del self.stack[i:]
                self._refresh_cells()
                return

    def start(self, tag: str, attrs: str) -> None:
        if tag == "table":
            rows: list[dict] = []
            self.tables.append(rows)
            self.stack.append(("table", rows))
        elif tag == "tr":
            self._close_from(("tr",) + _CELL_TAGS)
            row = {"cells": [], "has_class": False}
            for kind, payload in self.stack:
                if kind == "table":
                    payload.append(row)
            self.stack.append(("tr", row))
        elif tag in _CELL_TAGS:
            self._close_from(_CELL_TAGS)
            cell: list[str] = []
            if tag == "td":
                classed = _has_class(attrs)
                for kind, payload in self.stack:
                    if kind == "tr":
                        payload["cells"].append(cell)
                        payload["has_class"] = payload["has_class"] or classed
            self.stack.append((tag, cell))
            if tag == "td":
                self.open_cells.append(cell)

    def end(self, tag: str) -> None:
        if tag == "table":
            self._close_innermost(("table",))
        elif tag == "tr":
            self._close_innermost(("tr",))
        elif tag in _CELL_TAGS:
            self._close_innermost(_CELL_TAGS)

    def data(self, text: str) -> None:
        if text:
            for cell in self.open_cells:
                cell.append(text)

    def plain_row(self, markup: str) -> None:
        """A row that stands directly in a table, which may itself stand in the cell of another one."""
        cells = _PLAIN_CELL.findall(markup)
        texts = [_cell_text(content) for _, content in cells]
        row = {"cells": texts, "has_class": any(_has_class(attrs) for attrs, _ in cells)}
        for kind, payload in self.stack:
            if kind == "table":
                payload.append(row)
            elif kind == "tr":
                payload["cells"] += texts
                payload["has_class"] = payload["has_class"] or row["has_class"]
        if self.open_cells:
            self.data("".join(map(html_unescape, _TAGS.split(markup))) if "&" in markup else _TAGS.sub("", markup))

    def feed(self, markup: str) -> None:
        pos = 0
        for m in _ROW_OR_TOKEN.finditer(markup):
            begin = m.start()
            if begin > pos and self.open_cells:
                self.data(html_unescape(markup[pos:begin]))
            pos = m.end()
            row = m["row"]
            if row is None:
                self.token(m)
            elif self.stack and self.stack[-1][0] == "table":
                self.plain_row(row)
            else:
                self.tokens(row)
        if pos < len(markup) and self.open_cells:
            self.data(html_unescape(markup[pos:]))

    def tokens(self, markup: str) -> None:
        pos = 0
        for m in _TOKEN.finditer(markup):
            if m.start() > pos and self.open_cells:
                self.data(html_unescape(markup[pos : m.start()]))
            pos = m.end()
            self.token(m)

    def token(self, m: re.Match) -> None:
        raw, rawtext, closing, tag, attrs = m.group("raw", "rawtext", "end", "tag", "attrs")
        if raw:
            if self.open_cells:
                self.data(rawtext)
            return
        if tag is None:
            return
        tag = tag.lower()
        if tag not in _STRUCTURE:
            return
        if closing:
            self.end(tag)
            return
        self.start(tag, attrs)
        if attrs.rstrip().endswith("/"):
            self.end(tag)


def _numbered_rows(html: str | None) -> Iterator[tuple[int, int, list[str], bool]]:
    if not html:
        return
    collector = _TableRows()
    collector.feed(html)
    for t_idx, rows in enumerate(collector.tables):
        for r_idx, row in enumerate(rows):
            # Cells are whole texts, or the pieces between their tags.
            yield t_idx, r_idx, [c if isinstance(c, str) else "".join(c) for c in row["cells"]], row["has_class"]


def table_rows(html: str | None) -> list[dict]:
    """All ``(table, tr)`` rows of one page, in table order then document order."""
    return [dict(zip(_ROW_FIELDS, row)) for row in _numbered_rows(html)]


def _rows_of_pages(pages: list[str | None]) -> pa.Array:
    """``table_rows`` of each page, gathered in flat columns: they take less room than one record per row."""
    tables, places, cells, classed = [], [], [], []
    page_ends, row_ends = [0], [0]
    for html in pages:
        for t_idx, r_idx, texts, has_class in _numbered_rows(html):
            tables.append(t_idx)
            places.append(r_idx)
            cells += texts
            row_ends.append(len(cells))
            classed.append(has_class)
        page_ends.append(len(tables))
    texts = pa.ListArray.from_arrays(pa.array(row_ends, pa.int32()), pa.array(cells, pa.string()))
    columns = [pa.array(tables, pa.int32()), pa.array(places, pa.int32()), texts, pa.array(classed, pa.bool_())]
    return pa.ListArray.from_arrays(pa.array(page_ends, pa.int32()), pa.StructArray.from_arrays(columns, _ROW_FIELDS))


# Pages tokenized per output batch: keeps worker memory bounded whatever the
# Arrow batch size, since a page's rows take more room than its markup.
PAGES_PER_SLICE = 64


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, PAGES_PER_SLICE):
            batch = whole.slice(start, PAGES_PER_SLICE)
            rows = _rows_of_pages(batch.column("html").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("run_id"),
                    batch.column("page_no"),
                    batch.column("fetched_at"),
                    batch.column("http_status"),
                    rows,
                ],
                names=["run_id", "page_no", "fetched_at", "http_status", "rows"],
            )


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Deployments that submit the package with ``--py-files`` already have it on
    the workers; this covers sessions started from a source checkout.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(pkg_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    # Staged in the shared checkpoint folder, which every node can read.
    archive = f"{fresh_folder(spark, 'python-package')}/meldkamer.zip"
    filesystem, path = filesystem_for(archive)
    filesystem.create_dir(os.path.dirname(path), recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def _spread(pages: DataFrame) -> DataFrame:
    """Spread pages over all cores when the scan yields fewer splits than cores.

    Tokenizing costs far more than reading, so a small landed file (one
    Parquet row group is one split) would otherwise be parsed by one task.
    Large inputs already have many splits and are left as they are.
    """
    if pages.isStreaming:
        return pages
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() >= cores:
        return pages
    return pages.repartition(cores)


def page_rows(pages: DataFrame) -> DataFrame:
    """One row per page with the array of its table rows (raw cell text)."""
    ship_package(pages.sparkSession)
    columns = pages.select("run_id", "page_no", "fetched_at", "http_status", "html")
    return _spread(columns).mapInArrow(_tokenize_batches, PAGE_ROWS_SCHEMA)
