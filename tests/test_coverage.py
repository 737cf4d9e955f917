"""Covered stretches equal those found by sorting all spans in one list."""

import datetime as dt
import random

from meldkamer.operators.coverage import collection_coverage, page_spans
from meldkamer.operators.pages import parse_pages
from tests.pages import pages_frame, render_page, ts


def merged(spans):
    out = []
    for run, _, start, end in sorted(spans, key=lambda s: s[2:]):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
            out[-1][2] += 1
            out[-1][3].add(run)
        else:
            out.append([start, end, 1, {run}])
    nexts = [s[0] for s in out[1:]] + [None]
    return [(a, b, n, len(runs), after) for (a, b, n, runs), after in zip(out, nexts)]


def test_equals_sorted_spans(spark):
    rng = random.Random(3)
    first = ts("2025-03-01 00:00:00")
    for length, count in ((2, 300), (60, 120), (5000, 40)):
        spans = []
        for i in range(count):
            start = first + dt.timedelta(minutes=rng.randrange(20_000))
            spans.append((i % 17, i, start, start + dt.timedelta(minutes=rng.randrange(length))))
        frame = spark.createDataFrame(spans, "run_id long, page_no int, start timestamp_ntz, end timestamp_ntz")
        assert sorted(map(tuple, collection_coverage(frame).collect())) == merged(spans)


def test_what_a_page_covers(spark):
    def page(*times):
        return render_page([{"timestamp": ts(f"2025-03-01 {t}"), "service_type": "Politie", "region": "", "message": "m"} for t in times])

    fetched = ts("2025-03-01 12:00:00")
    pages = pages_frame(spark, [
        (1, 1, fetched, 200, page("11:00:00", "10:00:00")),
        (1, 2, fetched, 200, page("09:30:00", "09:00:00")),
        (1, 2, fetched, 200, page("09:30:00", "09:00:00")),
        (1, 3, fetched, 500, "<p>error</p>"),
        (1, 4, fetched, 200, page("07:00:00", "06:00:00")),
        (2, 1, fetched, 200, "<table></table>"),
    ])
    got = {(r.page_no, r.start.hour, r.end.hour) for r in page_spans(parse_pages(pages)).collect()}
    # Page 4 follows one that failed, so it covers no more than its own incidents.
    assert got == {(1, 10, 12), (2, 9, 10), (4, 6, 7)}


def test_pages_are_parsed_once(spark):
    pages = pages_frame(spark, [(1, 1, ts("2025-03-01 12:00:00"), 200, "<table></table>")])
    plan = page_spans(parse_pages(pages))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
