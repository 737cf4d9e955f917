import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from meldkamer.operators.common import KEY
from meldkamer.streaming import alerts, counts, dedupe
from meldkamer.streaming.sources import stream_incidents, stream_listing_pages

from tests.pages import render_page, ts

DRAIN = {"availableNow": True}
PAGE_ARROW = pa.schema(
    [("run_id", pa.int64()), ("page_no", pa.int32()), ("fetched_at", pa.timestamp("us")), ("http_status", pa.int32()), ("html", pa.string())]
)


def _inc(letter, hhmm):
    return {"timestamp": ts(f"2024-01-15 {hhmm}:00"), "service_type": "Politie", "region": "Twente", "message": f"melding {letter}", "details": [f"unit {letter}"]}


# Four polls: A; B; B again with C; and E, much older than everything seen.
BATCHES = [
    [_inc("A", "10:00")],
    [_inc("B", "12:00")],
    [_inc("B", "12:00"), _inc("C", "12:01")],
    [_inc("E", "09:00")],
]


def _land_page(folder, n, incidents, copies=1):
    fetched = dt.datetime(2024, 1, 15, 12, 30) + dt.timedelta(minutes=n)
    rows = [(100 + n, 1, fetched, 200, render_page(incidents))] * copies
    table = pa.Table.from_pylist([dict(zip(PAGE_ARROW.names, r)) for r in rows], schema=PAGE_ARROW)
    pq.write_table(table, f"{folder}/poll-{n:03d}.parquet")


def _run_each_batch(tmp_path, start):
    """Land one poll at a time and restart the query from its checkpoint in between."""
    landing = tmp_path / "landing"
    landing.mkdir()
    for n, incidents in enumerate(BATCHES):
        _land_page(str(landing), n, incidents)
        start(str(landing)).awaitTermination()


def _drain_dedupe(spark, tmp_path, make):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def start(landing):
        incidents = dedupe.parsed_incident_stream(stream_listing_pages(spark, landing))
        return dedupe.start_parquet_sink(make(incidents), out, ckpt, DRAIN)

    _run_each_batch(tmp_path, start)
    return sorted(r["message"] for r in spark.read.parquet(out).collect())


def test_stream_dedupe_without_horizon_keeps_late_keys(spark, tmp_path):
    assert _drain_dedupe(spark, tmp_path, dedupe.dedupe_stream) == ["melding A", "melding B", "melding C", "melding E"]


def test_stream_dedupe_with_horizon_drops_too_late_keys(spark, tmp_path):
    got = _drain_dedupe(spark, tmp_path, lambda s: dedupe.dedupe_stream_within(s, "30 minutes"))
    assert got == ["melding A", "melding B", "melding C"]


def test_live_hourly_counts_equal_a_batch_count(spark, tmp_path):
    landing = tmp_path / "incidents"
    landing.mkdir()
    log = counts.UpdateLog(str(tmp_path / "updates"), ["window_start", "service_type", "region"])
    arrow = pa.schema(
        [("id", pa.int64()), ("timestamp", pa.timestamp("us")), ("service_type", pa.string()), ("region", pa.string()),
         ("message", pa.string()), ("details", pa.string()), ("raw_timestamp", pa.string())]
    )
    seen = set()
    i = 0
    for n, batch in enumerate(BATCHES):
        rows = []
        for inc in batch:
            key = tuple(inc[k] for k in KEY)
            if key in seen:
                continue
            seen.add(key)
            i += 1
            rows.append({"id": i, "timestamp": inc["timestamp"], "service_type": inc["service_type"], "region": inc["region"],
                         "message": inc["message"], "details": "", "raw_timestamp": ""})
        pq.write_table(pa.Table.from_pylist(rows, schema=arrow), f"{landing}/part-{n}.parquet")
        live = counts.hourly_counts(stream_incidents(spark, str(landing)))
        counts.start_live_counts(live, log, str(tmp_path / "ckpt"), DRAIN).awaitTermination()
    got = {r["window_start"].strftime("%H:%M"): r["count"] for r in log.current(spark).collect()}
    assert got == {"09:00": 1, "10:00": 1, "12:00": 2}


def test_short_page_alerts_report_each_page_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for n in range(2):
        _land_page(str(landing), 0, BATCHES[0], copies=2)
        if n == 0:
            q = dedupe.start_parquet_sink(alerts.short_page_alerts(stream_listing_pages(spark, str(landing))), out, ckpt, DRAIN)
            q.awaitTermination()
    _land_page(str(landing), 5, BATCHES[2])
    q = dedupe.start_parquet_sink(alerts.short_page_alerts(stream_listing_pages(spark, str(landing))), out, ckpt, DRAIN)
    q.awaitTermination()
    got = sorted((r["run_id"], r["page_no"], r["n_incidents"], r["problem"]) for r in spark.read.parquet(out).collect())
    assert got == [(100, 1, 1, "short_first_page"), (105, 1, 2, "short_first_page")]


def test_scheduled_ingest_processes_only_new_files(spark, tmp_path):
    from meldkamer.plans.ingest import scheduled_ingest
    from meldkamer.sources.tables import CRAWL_RUNS_SCHEMA

    landing = tmp_path / "landing"
    landing.mkdir()
    runs = [(100 + n, dt.datetime(2024, 1, 15, 12, 30), "days", 30, None) for n in range(4)]
    spark.createDataFrame(runs, CRAWL_RUNS_SCHEMA).write.parquet(str(landing / "crawl_runs.parquet"))
    args = (str(landing), str(tmp_path / "tables"), str(tmp_path / "appended"), str(tmp_path / "work"))
    for n in range(2):
        table = pa.Table.from_pylist(
            [dict(zip(PAGE_ARROW.names, (100 + n, 1, dt.datetime(2024, 1, 15, 12, 30 + n), 200, render_page(BATCHES[n]))))],
            schema=PAGE_ARROW,
        )
        pq.write_table(table, str(landing / f"listing_pages-{n}.parquet"))
        counts = scheduled_ingest(spark, *args).collect()
        assert [(r["processed"], r["new"]) for r in counts][-1] == (1, 1)
        assert len(counts) == n + 1
    stored = spark.read.parquet(str(tmp_path / "appended")).collect()
    assert sorted(r["message"] for r in stored) == ["melding A", "melding B"]


def test_update_log_compaction_keeps_the_current_view(spark, tmp_path):
    log = counts.UpdateLog(str(tmp_path / "log"), ["k"], compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7)], [("a", 9)]]
    for batch_id, rows in enumerate(batches):
        log.publish(spark.createDataFrame(rows, "k string, count bigint"), batch_id)
    assert (tmp_path / "log" / "snapshots" / "upto=3").exists()
    got = {r["k"]: r["count"] for r in log.current(spark).collect()}
    assert got == {"a": 9, "b": 7, "c": 5}
