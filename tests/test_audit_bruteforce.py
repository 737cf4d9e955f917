"""Per-key audits of the landed pages against a plain-Python restatement."""

import pyarrow.parquet as pq
import pytest

from meldkamer.plans import ingest as ingest_jobs

from tests.test_pages_bruteforce import grammar


def _sightings(path):
    pages = {}
    for r in pq.read_table(f"{path}/listing_pages.parquet").to_pylist():
        if r["http_status"] == 200 and r["html"] is not None:
            pages[(r["run_id"], r["page_no"])] = r
    out = []
    for (run, page), p in pages.items():
        for row_idx, raw, ts, svc, region, msg, details in grammar(p["html"])[1]:
            out.append(((ts, svc, region, msg), (p["fetched_at"], run, page, row_idx), details, raw))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_per_key_audits_match_restatement(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    sightings = _sightings(path)
    stored = {
        (r["timestamp"], r["service_type"], r["region"], r["message"])
        for r in pq.read_table(f"{path}/incidents.parquet").to_pylist()
    }
    per_key = {}
    for key, order, details, raw in sightings:
        per_key.setdefault(key, []).append((order, details, raw))

    want_dedupe, want_overlap, want_latency, want_lost = {}, {}, {}, {}
    for key, seen in per_key.items():
        order, details, raw = min(seen, key=lambda s: s[0])
        want_dedupe[key] = (tuple(details), raw, order[1], order[2], order[0], len(seen))
        pages = {(o[1], o[2]) for o, _, _ in seen}
        fetched = [o[0] for o, _, _ in seen]
        want_overlap[key] = (len(pages), len({o[1] for o, _, _ in seen}), min(fetched), max(fetched))
        want_latency[key] = (min(fetched) - key[0]).total_seconds()
        most = max(len(d) for _, d, _ in seen)
        if most > len(details):
            want_lost[key] = (len(details), most, len(seen))

    got = {
        tuple(r[c] for c in ("timestamp", "service_type", "region", "message")): (
            tuple(r["details"]), r["raw_timestamp"], r["run_id"], r["page_no"], r["fetched_at"], r["sightings"]
        )
        for r in ingest_jobs.dedupe_parsed_incidents(spark, path).collect()
    }
    assert got == want_dedupe

    new = {tuple(r[:4]) for r in ingest_jobs.new_incidents_vs_store(spark, path).collect()}
    assert new == {k for k in per_key if k not in stored}

    overlap = {tuple(r[:4]): tuple(r[4:]) for r in ingest_jobs.fetch_overlap(spark, path).collect()}
    assert overlap == want_overlap

    late = {tuple(r[:4]): (r["latency_s"], r["stored"]) for r in ingest_jobs.late_arrivals(spark, path).collect()}
    assert late == {k: (v, k in stored) for k, v in want_latency.items() if v > 1800}

    lost = {tuple(r[:4]): (r["first_lines"], r["max_lines"], r["sightings"]) for r in ingest_jobs.lost_detail_updates(spark, path).collect()}
    assert lost == want_lost

    groups = {}
    for key, latency in want_latency.items():
        groups.setdefault((key[0].date(), key[1]), []).append(latency)
    feed = {(r["day"], r["service_type"]): r for r in ingest_jobs.feed_latency(spark, path).collect()}
    assert set(feed) == set(groups)
    for g, values in groups.items():
        r = feed[g]
        assert (r["incidents"], r["min_latency_s"], r["max_latency_s"], r["late"]) == (
            len(values), min(values), max(values), sum(v > 1800 for v in values)
        )
        assert abs(r["mean_latency_s"] - sum(values) / len(values)) < 1e-6
