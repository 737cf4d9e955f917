"""The page grammar against a plain-Python restatement, on every landed page."""

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from meldkamer.operators import pages as PG
from meldkamer.plans import ingest as ingest_jobs
from meldkamer.sources.html_rows import table_rows

TIME = re.compile(r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")


def parse_time(text):
    m = TIME.fullmatch(text)
    if not m:
        return None
    d, mo, y, h, mi, s = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def grammar(html):
    """Main-table rows with kinds, incidents and orphan detail lines, by the definitions."""
    rows = table_rows(html)
    candidates = [r["table_idx"] for r in rows if len(r["cells"]) == 4 and r["has_class"]]
    if not candidates:
        return [], [], []
    main_idx = min(candidates)
    main = [dict(r, cells=[c.strip() for c in r["cells"]]) for r in rows if r["table_idx"] == main_idx]
    kinds = []
    for r in main:
        cells = r["cells"]
        if len(cells) == 4 and parse_time(cells[0]) is not None:
            kinds.append("header")
        elif len(cells) in (3, 4) and all(c == "" for c in cells[:-1]):
            kinds.append("detail")
        else:
            kinds.append("other")
    incidents, orphans = [], []
    current = None
    for r, kind in zip(main, kinds):
        if kind == "header":
            c = r["cells"]
            current = (r["row_idx"], c[0], parse_time(c[0]), c[1], c[2], c[3], [])
            incidents.append(current)
        elif kind == "detail":
            line = r["cells"][-1]
            if line:
                if current is not None:
                    current[6].append(line)
                else:
                    orphans.append((r["row_idx"], line))
        else:
            current = None
    classified = [(r["row_idx"], r["cells"], k) for r, k in zip(main, kinds)]
    return classified, incidents, orphans


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_grammar_matches_restatement(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    pages = {}
    for r in pq.read_table(f"{path}/listing_pages.parquet").to_pylist():
        if r["http_status"] == 200 and r["html"] is not None:
            pages[(r["run_id"], r["page_no"])] = r["html"]
    want_rows, want_incs, want_orphans = set(), set(), set()
    for (run, page), html in pages.items():
        classified, incidents, orphans = grammar(html)
        want_rows |= {(run, page, i, tuple(c), k) for i, c, k in classified}
        want_incs |= {(run, page, i, raw, t, s, reg, msg, tuple(d)) for i, raw, t, s, reg, msg, d in incidents}
        want_orphans |= {(run, page, i, line) for i, line in orphans}

    parsed = ingest_jobs._parsed(spark, path).cache()
    got_rows = {(r[0], r[1], r[2], tuple(r[3]), r[4]) for r in PG.classify_rows(parsed).collect()}
    got_incs = {
        (r["run_id"], r["page_no"], r["row_idx"], r["raw_timestamp"], r["timestamp"], r["service_type"], r["region"], r["message"], tuple(r["details"]))
        for r in PG.assemble_incidents(parsed).collect()
    }
    got_orphans = {tuple(r) for r in PG.lost_detail_rows(parsed).collect()}
    assert got_rows == want_rows
    assert got_incs == want_incs
    assert got_orphans == want_orphans
    assert len(want_incs) > 1000
