"""The table-row tokenizer restated on the standard library's HTML parser.

The production tokenizer is a single regular-expression pass; this slower
restatement on ``html.parser`` is what it must agree with.
"""

import tracemalloc
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meldkamer.sources.html_rows import _TableRows, _tokenize_batches, table_rows

_CELL_TAGS = ("td", "th")


class _StdlibRows(HTMLParser):
    """Collects every table's ``tr`` descendants and their ``td`` descendants."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open table-structure elements, outermost first: (tag, payload).
        self.stack: list[tuple[str, object]] = []
        self.tables: list[list[dict]] = []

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
                return

    def _close_innermost(self, tags: tuple[str, ...]) -> None:
        floor = self._table_floor() if "table" not in tags else -1
        for i in range(len(self.stack) - 1, floor, -1):
            if self.stack[i][0] in tags:
                del self.stack[i:]
                return

    def handle_starttag(self, tag, attrs):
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
                classed = any(name == "class" and value for name, value in attrs)
                for kind, payload in self.stack:
                    if kind == "tr":
                        payload["cells"].append(cell)
                        payload["has_class"] = payload["has_class"] or classed
            self.stack.append((tag, cell))

    def handle_endtag(self, tag):
        if tag == "table":
            self._close_innermost(("table",))
        elif tag == "tr":
            self._close_innermost(("tr",))
        elif tag in _CELL_TAGS:
            self._close_innermost(_CELL_TAGS)

    def handle_data(self, data):
        for kind, payload in self.stack:
            if kind == "td":
                payload.append(data)


def stdlib_table_rows(html: str | None) -> list[dict]:
    """All ``(table, tr)`` rows of one page, in table order then document order."""
    if not html:
        return []
    parser = _StdlibRows()
    parser.feed(html)
    parser.close()
    out = []
    for t_idx, rows in enumerate(parser.tables):
        for r_idx, row in enumerate(rows):
            out.append(
                {
                    "table_idx": t_idx,
                    "row_idx": r_idx,
                    "cells": ["".join(c) for c in row["cells"]],
                    "has_class": row["has_class"],
                }
            )
    return out



EDGE_CASES = [
    "<table><!-- <table><tr><td class=x>hidden</td></tr></table> --><tr><td>a</td></tr></table>",
    "<table><tr><td><script>var s = '<td class=\"x\">';</script>b</td></tr></table>",
    '<TABLE><TR><TD CLASS="Big">x</TD><td title="a>b" class="">y</td></TR></TABLE>',
    "<table><tr><td class=a/><td>z</td></tr></table>",
    "<table><tr><td class='&#32;'>s</td><td class>t</td></tr></table>",
    "<table><tr><td>1 &lt; 2 &amp;&amp; 3 &gt; 2&nbsp;</td></tr></table><!-- never closed <table>",
    "<table><tr><td>a<table><tr><td>b</td></tr></table>c</td><td>d</tr></table>",
    "<table><tr><td>x</td></tr></table></table></tr></td><table><td>orphan cell</td><tr><td>y",
    "<p>no tables here</p>",
    "<table><tr><td>2 < 3 and 4 <5</td></tr></table>",
]


@pytest.mark.parametrize("markup", EDGE_CASES)
def test_tokenizer_agrees_with_stdlib_parser_on_edge_cases(markup):
    assert table_rows(markup) == stdlib_table_rows(markup)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tokenizer_agrees_with_stdlib_parser_on_landed_pages(data_root, folder):
    rows = pq.read_table(f"{data_root}/{folder}/listing_pages.parquet", columns=["html"]).to_pylist()
    pages = [r["html"] for r in rows if r["html"]]
    assert pages
    for markup in pages:
        assert table_rows(markup) == stdlib_table_rows(markup)


def test_plain_rows_read_as_tag_by_tag():
    plain = '<tr><td class="a">x &lt;<b>y</b></td> z <td></td></tr>'
    # A space in the closing tags makes the same rows take the way of irregular ones.
    irregular = plain.replace("</td>", "</td >")
    for page in ("<table>%s%s</table>", "<table><tr><td>%s%s</table>", "%s<table><tr>%s", "<table><tr/>%s<td>%s"):
        assert table_rows(page % (plain, plain)) == table_rows(page % (irregular, irregular))


def test_plain_rows_of_a_table_in_a_cell_are_read_whole(monkeypatch):
    row = '<tr><td class="a">x &lt;<b>y</b></td> z <td></td></tr>'
    page = f"<table><tr><td>before<table>{row} {row}</table>after</td></tr></table>"
    # Reading them tag by tag gives the same rows in four times the time.
    monkeypatch.setattr(_TableRows, "tokens", None)
    assert table_rows(page) == stdlib_table_rows(page)


def test_a_batch_takes_little_more_room_than_its_pages():
    page = "<table>" + '<tr><td class="a">text of a cell</td><td></td><td></td><td>more</td></tr>' * 80 + "</table>"
    numbers = pa.array([1] * 600)
    names = ["run_id", "page_no", "fetched_at", "http_status", "html"]
    batch = pa.RecordBatch.from_arrays([*[numbers] * 4, pa.array([page] * 600)], names=names)
    tracemalloc.start()
    assert sum(out.num_rows for out in _tokenize_batches(iter([batch]))) == 600
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < batch.nbytes
