import datetime as dt

from meldkamer.operators import pages as PG
from meldkamer.sources.html_rows import table_rows

from tests.pages import pages_frame, render_page, ts

# A hand-written page with the quirks the grammar must handle: a navigation
# table before the list, an orphan detail line at the top, a blank detail row,
# a spanning separator row, an impossible date, entities and markup in cells,
# and a later table that must be ignored.
AWKWARD = """<table><tr><td>menu</td></tr></table>
<table>
<tr><td></td><td></td><td>orphan at top</td></tr>
<tr><td class="t">15-01-2024 08:05:09</td><td>Ambulance</td><td>Utrecht</td><td> A1 <b>Dorpsstraat</b> </td></tr>
<tr><td>&nbsp;</td><td></td><td></td><td>Eenheid 1</td></tr>
<tr><td></td><td></td><td></td></tr>
<tr><td></td><td></td><td>Eenheid 2</td></tr>
<tr><td colspan="4"></td></tr>
<tr><td></td><td></td><td>orphan after break</td></tr>
<tr><td>31-02-2024 08:00:00</td><td>Politie</td><td>Twente</td><td>bad date</td></tr>
<tr><td>5-1-2024 8:5:9</td><td>Brandweer</td><td>Frysl&acirc;n</td><td>Brand &amp; rook</td></tr>
</table>
<table><tr><td class="t">15-01-2024 09:00:00</td><td>Politie</td><td>Twente</td><td>later table</td></tr></table>
"""

FETCHED = dt.datetime(2024, 1, 15, 9, 30, 0)


def _parsed(spark, html, page_no=1, run_id=7):
    return PG.parse_pages(pages_frame(spark, [(run_id, page_no, FETCHED, 200, html)]))


def test_table_rows_are_found_among_descendants():
    rows = table_rows("<table><tr><td><table><tr><td class='x'>a</td><td>b</td></tr></table></td></tr></table>")
    assert [(r["table_idx"], r["row_idx"], r["cells"], r["has_class"]) for r in rows] == [
        (0, 0, ["ab", "a", "b"], True),
        (0, 1, ["a", "b"], True),
        (1, 0, ["a", "b"], True),
    ]


def test_unclosed_cells_and_rows_close_leniently():
    rows = table_rows("<table><tr><td>a<td class=''>b<tr><td>c</td><th>h</th><td>d &amp; e")
    assert [(r["cells"], r["has_class"]) for r in rows] == [(["a", "b"], False), (["c", "d & e"], False)]


def test_page_without_tables_gives_no_rows():
    assert table_rows("<html><body><p>Geen meldingen</p></body></html>") == []
    assert table_rows(None) == []


def test_awkward_page_rows_kinds_and_incidents(spark):
    parsed = _parsed(spark, AWKWARD).cache()
    main = PG.select_main_table(parsed).orderBy("row_idx").collect()
    assert {r["table_idx"] for r in main} == {1}
    kinds = [r["kind"] for r in PG.classify_rows(parsed).orderBy("row_idx").collect()]
    assert kinds == ["detail", "header", "detail", "detail", "detail", "other", "detail", "other", "header"]
    got = [
        (r["timestamp"], r["service_type"], r["region"], r["message"], list(r["details"]), r["raw_timestamp"])
        for r in PG.assemble_incidents(parsed).orderBy("row_idx").collect()
    ]
    assert got == [
        (ts("2024-01-15 08:05:09"), "Ambulance", "Utrecht", "A1 Dorpsstraat", ["Eenheid 1", "Eenheid 2"], "15-01-2024 08:05:09"),
        (ts("2024-01-05 08:05:09"), "Brandweer", "Fryslân", "Brand & rook", [], "5-1-2024 8:5:9"),
    ]
    lost = [(r["row_idx"], r["line"]) for r in PG.lost_detail_rows(parsed).orderBy("row_idx").collect()]
    assert lost == [(0, "orphan at top"), (6, "orphan after break")]
    rejected = [(r["time_text"], r["message"]) for r in PG.rejected_header_rows(parsed).collect()]
    assert rejected == [("31-02-2024 08:00:00", "bad date")]
    assert [(r["n_incidents"], r["problem"]) for r in PG.short_pages(parsed).collect()] == [(2, "short_first_page")]


def test_outer_layout_table_gives_the_same_incidents(spark):
    inner = AWKWARD.split("\n", 1)[1].rsplit("<table>", 1)[0]
    wrapped = f"<table><tr><td>{inner}</td></tr></table>"
    a = [tuple(r) for r in PG.assemble_incidents(_parsed(spark, AWKWARD)).drop("row_idx").collect()]
    b = [tuple(r) for r in PG.assemble_incidents(_parsed(spark, wrapped)).drop("row_idx").collect()]
    assert sorted(a) == sorted(b) and len(a) == 2


def test_page_without_classes_gives_no_incidents(spark):
    plain = AWKWARD.replace(' class="t"', "")
    parsed = _parsed(spark, plain)
    assert PG.assemble_incidents(parsed).count() == 0
    assert [r["problem"] for r in PG.short_pages(parsed).collect()] == ["no_table"]


def test_classed_navigation_table_wins_and_yields_nothing(spark):
    nav = '<table><tr><td class="a">x</td><td>y</td><td>z</td><td>w</td></tr></table>'
    incidents = [{"timestamp": ts("2024-01-15 10:00:00"), "service_type": "Politie", "region": "A", "message": "m"}]
    parsed = _parsed(spark, nav + render_page(incidents))
    assert PG.assemble_incidents(parsed).count() == 0
    assert PG.rejected_header_rows(parsed).count() == 1


def test_copies_of_a_page_count_once_and_failed_fetches_are_skipped(spark):
    html = render_page([{"timestamp": ts("2024-01-15 10:00:00"), "service_type": "Politie", "region": "A", "message": "m"}])
    pages = pages_frame(
        spark,
        [
            (1, 1, FETCHED, 200, html),
            (1, 1, FETCHED, 200, html),
            (1, 2, FETCHED, 500, html),
            (1, 3, FETCHED, None, None),
            (1, 4, FETCHED, 404, "<html></html>"),
        ],
    )
    parsed = PG.parse_pages(pages)
    assert PG.assemble_incidents(parsed).count() == 1
    assert PG.extract_table_rows(pages).count() == 2


def test_rendered_page_round_trip(spark):
    incidents = [
        {"timestamp": ts("2024-01-15 10:00:00"), "service_type": "Politie", "region": "Sint Aldegonde", "message": "P 1 a  b & c", "details": ["x", "y"]},
        {"timestamp": ts("2024-01-15 09:00:00"), "service_type": "Ambulance", "region": "", "message": "A1 <b>", "details": []},
    ]
    got = PG.assemble_incidents(_parsed(spark, render_page(incidents, wrap=True))).orderBy("row_idx").collect()
    assert [(r["timestamp"], r["region"], r["message"], list(r["details"])) for r in got] == [
        (ts("2024-01-15 10:00:00"), "Sint Aldegonde", "P 1 a  b & c", ["x", "y"]),
        (ts("2024-01-15 09:00:00"), "", "A1 <b>", []),
    ]


def test_pages_landed_as_files(spark, tmp_path):
    from meldkamer.sources.page_files import read_page_files

    incidents = [{"timestamp": ts("2024-01-15 10:00:00"), "service_type": "Politie", "region": "A", "message": "m"}]
    for run, page in [(5, 1), (5, 2), (6, 1)]:
        folder = tmp_path / f"run={run}"
        folder.mkdir(exist_ok=True)
        (folder / f"page={page}.html").write_text(render_page(incidents), encoding="utf-8")
    pages = read_page_files(spark, str(tmp_path))
    assert sorted((r["run_id"], r["page_no"], r["http_status"]) for r in pages.collect()) == [(5, 1, 200), (5, 2, 200), (6, 1, 200)]
    assert PG.assemble_incidents(PG.parse_pages(pages)).count() == 3
