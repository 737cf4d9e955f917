import bisect
import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from meldkamer.operators import analyses as A
from meldkamer.operators import approx as X
from meldkamer.operators import profiles as P
from meldkamer.operators import quality as Q
from meldkamer.operators import reporting as R
from meldkamer.plans import reports as report_jobs

from tests.pages import incidents_frame, ts

D = dt.date(2024, 1, 15)

# Boundaries, gaps and ties around 2024-01-15.
EDGE_ROWS = [
    {"timestamp": ts("2024-01-07 23:59:59"), "service_type": "Ambulance", "region": "Utrecht"},
    {"timestamp": ts("2024-01-08 00:00:00"), "service_type": "Ambulance", "region": "Utrecht"},
    {"timestamp": ts("2024-01-15 00:00:00"), "service_type": "Ambulance", "region": "Utrecht"},
    {"timestamp": ts("2024-01-15 12:00:00"), "service_type": "Overig", "region": "Twente"},
    {"timestamp": ts("2024-01-15 23:59:59"), "service_type": "Politie", "region": "Drenthe"},
    {"timestamp": ts("2024-01-16 00:00:00"), "service_type": "Brandweer", "region": "Utrecht"},
]


@pytest.fixture
def edge(spark):
    return incidents_frame(spark, EDGE_ROWS)


def test_day_totals_and_trends(spark, edge):
    totals = {r["day"]: r["total_incidents"] for r in R.daily_totals(edge).collect()}
    assert totals[D] == 3
    trend = {r["service_type"]: (r["count"], r["trend"]) for r in R.service_trend(edge).where(F.col("day") == D).collect()}
    assert trend == {"Ambulance": (1, "+600%"), "Politie": (1, "Stable"), "Brandweer": (0, "-100%")}


def test_timeline_is_dense(spark, edge):
    cells = R.hourly_timeline(edge).where(F.col("day") == D).collect()
    assert len(cells) == 72
    nonzero = {(r["service_type"], r["hour_label"]): r["count"] for r in cells if r["count"]}
    assert nonzero == {("Ambulance", "00:00"): 1, ("Politie", "23:00"): 1}


def test_hotspots_break_ties_by_name(spark, edge):
    got = [(r["rank"], r["location"], r["incidents"]) for r in R.hotspots(edge).where(F.col("day") == D).orderBy("rank").collect()]
    assert got == [(1, "Drenthe", 1), (2, "Twente", 1), (3, "Utrecht", 1)]
    one = R.hotspots(edge, region="Twente").where(F.col("day") == D).collect()
    assert [(r["rank"], r["location"]) for r in one] == [(1, "Twente")]


def test_eight_point_series(spark, edge):
    got = {r["date"]: (r["count"], r["ambulance_count"], r["police_count"], r["fire_count"]) for r in R.daily_series(edge).where(F.col("day") == D).collect()}
    assert len(got) == 8
    assert got[dt.date(2024, 1, 8)] == (1, 1, 0, 0)
    for d in range(9, 15):
        assert got[dt.date(2024, 1, d)] == (0, None, None, None)
    assert got[D] == (3, 1, 1, 0)


def test_empty_days_and_gaps(spark, edge):
    got = {r["day"]: r["gap_days"] for r in R.empty_days(edge).collect()}
    assert got == {dt.date(2024, 1, d): 6 for d in range(9, 15)}


def test_detail_lines_round_trip(spark):
    rows = incidents_frame(
        spark,
        [
            {"timestamp": ts("2024-01-15 10:00:00"), "service_type": "P", "region": "A", "details": "a\n\n b \n"},
            {"timestamp": ts("2024-01-15 10:00:01"), "service_type": "P", "region": "A", "details": ""},
            {"timestamp": ts("2024-01-15 10:00:02"), "service_type": "P", "region": "A", "details": None},
        ],
    )
    got = {r["id"]: (r["lines"], r["n_lines"]) for r in Q.incident_detail_lines(rows).collect()}
    assert got == {1: (["a", "", " b ", ""], 4), 2: ([], 0), 3: (None, None)}


def test_store_validation(spark):
    # Made-up rows breaking each rule once.
    rows = incidents_frame(
        spark,
        [
            {"id": 1, "timestamp": ts("2024-01-15 10:00:00"), "service_type": "P", "region": "", "message": "m", "raw_timestamp": "15-01-2024 10:00:01"},
            {"id": 2, "timestamp": ts("2024-01-15 10:00:00"), "service_type": "P", "region": "", "message": "m", "details": None},
            {"id": 2, "timestamp": ts("2024-01-15 11:00:00"), "service_type": "P", "region": "B", "message": "n"},
        ],
    )
    got = sorted((r["id"], r["problem"]) for r in Q.store_validation(rows).collect())
    assert got == sorted(
        [
            (1, "raw_timestamp_mismatch"), (1, "empty_region"), (1, "duplicate_key"),
            (2, "empty_region"), (2, "null_details"), (2, "duplicate_key"), (2, "duplicate_id"), (2, "duplicate_id"),
        ]
    )


def test_profiles(spark, edge):
    peaks = {(r["day"], r["service_type"]): r["peak_hours"] for r in P.peak_hours(edge).collect()}
    assert peaks[(D, "Ambulance")] == [0]
    clusters = P.service_clusters(edge).where(F.col("day") == D).collect()
    assert sum(r["incident_count"] for r in clusters) == 3
    assert all(len(r["samples"]) == r["incident_count"] for r in clusters)


def test_real_data_laws(spark, data_root):
    incidents = report_jobs._incidents(spark, f"{data_root}/sf0.01")
    totals = R.daily_totals(incidents)
    breakdown = R.category_breakdown(incidents).groupBy("day").agg(F.sum("count").alias("s"))
    assert totals.join(breakdown, "day").where(F.col("total_incidents") != F.col("s")).count() == 0
    timeline = R.hourly_timeline(incidents).groupBy("day", "service_type").agg(F.sum("count").alias("s"))
    trend = R.service_trend(incidents)
    assert timeline.join(trend, ["day", "service_type"]).where(F.col("s") != F.col("count")).count() == 0
    one_day = R.hotspots(incidents.where(F.to_date("timestamp") == F.lit("2025-04-20").cast("date")))
    assert sorted(map(tuple, one_day.collect())) == sorted(
        map(tuple, R.hotspots(incidents).where(F.col("day") == F.lit("2025-04-20").cast("date")).collect())
    )
    regional = R.regional_service_trend(incidents).groupBy("day", "service_type").agg(F.sum("count").alias("s"))
    assert regional.join(trend, ["day", "service_type"]).where(F.col("s") != F.col("count")).count() == 0


def test_approximations_within_bounds(spark, data_root):
    incidents = report_jobs._incidents(spark, f"{data_root}/sf0.01")
    exact = {r["day"]: r["unique_regions"] for r in P.day_stats(incidents).collect()}
    for r in X.approx_daily_unique_regions(incidents).collect():
        assert abs(r["approx_regions"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]
    counts = sorted((r["count"] for r in incidents.groupBy("region").count().collect()), reverse=True)
    n = incidents.count()
    top = X.approx_top_regions(incidents).collect()
    assert len(top) == min(10, len(counts))
    assert min(r["approx_count"] for r in top) >= counts[min(9, len(counts) - 1)] - 0.002 * n


def _duck(data_dir):
    con = duckdb.connect()
    for t in ["incidents", "listing_pages", "crawl_runs", "incident_analysis", "incident_highlights", "incident_trends"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def test_dashboard_row(spark, edge):
    from meldkamer.operators.analyses import STORED_ANALYSIS_SCHEMA
    from meldkamer.operators.dashboard import dashboard

    empty = spark.createDataFrame([], STORED_ANALYSIS_SCHEMA)
    row = dashboard(edge, empty).where(F.col("day") == D).first()
    assert row["total_incidents"] == 3
    assert (row["ambulance"]["count"], row["ambulance"]["trend"]) == (1, "+600%")
    assert (row["fire"]["count"], row["fire"]["trend"]) == (0, "-100%")
    assert sum(sum(h.values()) for h in row["timeline"].values()) == 2
    assert len(row["timeline"]["Politie"]) == 24
    assert row["category_breakdown"] == {"Ambulance": 1, "Overig": 1, "Politie": 1}
    assert [h["location"] for h in row["hotspots"]] == ["Drenthe", "Twente", "Utrecht"]
    assert [p["date"] for p in row["trend_data"]][0] == "2024-01-08" and len(row["trend_data"]) == 8
    assert row["analysis"] is None
    assert dashboard(edge, empty).count() == R.daily_totals(edge).agg(F.datediff(F.max("day"), F.min("day"))).first()[0] + 1


@pytest.mark.parametrize(
    "report",
    [R.daily_totals, R.category_breakdown, R.service_trend, R.hourly_timeline, R.daily_series, R.hotspots],
    ids=lambda f: f.__name__,
)
@pytest.mark.parametrize("region", [None, "Middenmeer-Haven"])
def test_reports_read_the_hourly_cube_alike(spark, data_root, report, region):
    incidents = report_jobs._incidents(spark, f"{data_root}/sf0.01")
    raw = report(incidents, region)
    cube = report(R.hourly_cube(incidents), region)
    assert raw.exceptAll(cube).count() == 0 and cube.exceptAll(raw).count() == 0


def test_span_reports_read_the_hourly_cube_alike(spark, data_root):
    incidents = report_jobs._incidents(spark, f"{data_root}/sf0.01")
    cube = R.hourly_cube(incidents)
    for report in (R.span_totals, R.span_hourly_profile):
        a = report(incidents, "2025-04-01", "2025-04-30")
        b = report(cube, "2025-04-01", "2025-04-30")
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def _rank_ok(values, got, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, got)
    hi = bisect.bisect_right(values, got) - 1
    target = q * n
    return hi >= lo and (lo - tol * n - 1) <= target <= (hi + tol * n + 1)


def test_hourly_quantiles_within_rank_tolerance(spark, data_root):
    incidents = report_jobs._incidents(spark, f"{data_root}/sf0.01")
    rows = incidents.select("timestamp", "service_type").collect()
    days = sorted({r["timestamp"].date() for r in rows})
    first = dt.datetime.combine(days[0], dt.time())
    hours = (days[-1] - days[0]).days * 24 + 24
    got = {r["service_type"]: (r["p50"], r["p95"]) for r in X.approx_hourly_quantiles(incidents).collect()}
    for service in ("Ambulance", "Politie", "Brandweer"):
        counts = [0] * hours
        for r in rows:
            if r["service_type"] == service:
                counts[int((r["timestamp"] - first).total_seconds() // 3600)] += 1
        assert _rank_ok(counts, got[service][0], 0.5) and _rank_ok(counts, got[service][1], 0.95)


@pytest.mark.parametrize("term", ["brand", "50%", "code_rood", "café", "kade 3\\4", "CAFÉ", "a_ r"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_terms_match_sql(spark, data_root, folder, term):
    path = f"{data_root}/{folder}"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    sql = f"""
        SELECT id FROM incidents
        WHERE coalesce(translate(message, '{upper}', '{lower}') LIKE '%' || translate(?, '{upper}', '{lower}') || '%', false)
           OR coalesce(translate(details, '{upper}', '{lower}') LIKE '%' || translate(?, '{upper}', '{lower}') || '%', false)
    """
    want = {r[0] for r in _duck(path).execute(sql, [term, term]).fetchall()}
    got = {r["id"] for r in report_jobs.search_incidents(spark, path, term=term).collect()}
    assert got == want


def test_region_day_report_equals_filtered_dashboards(spark, data_root):
    from meldkamer.operators.dashboard import dashboard, region_day_report

    path = f"{data_root}/sf0.01"
    incidents = report_jobs._incidents(spark, path)
    stored = report_jobs.read_stored_analyses(spark, path)
    report = region_day_report(incidents, stored).cache()
    regions = {r["region"] for r in report.select("region").distinct().collect()}
    assert "" in regions and "Middenmeer-Haven" in regions
    for region in ("Middenmeer-Haven", sorted(regions)[3]):
        want = {r["day"]: r.asDict(recursive=True) for r in dashboard(incidents, stored, region).collect()}
        got = {r["day"]: r.asDict(recursive=True) for r in report.where(F.col("region") == region).drop("region").collect()}
        assert got.keys() == want.keys()
        for day in want:
            assert got[day] == want[day], (region, day)
    # '' is a region of its own here, whereas a '' filter on the dashboard means no filter.
    blank = {r["day"]: r["n"] for r in incidents.where(F.col("region") == "").groupBy(F.to_date("timestamp").alias("day")).agg(F.count("*").alias("n")).collect()}
    got_blank = {r["day"]: r["total_incidents"] for r in report.where((F.col("region") == "") & (F.col("total_incidents") > 0)).collect()}
    assert got_blank == blank


def test_store_problem_counts_sum_the_violations(spark, data_root):
    path = f"{data_root}/odd"
    counts = {r["problem"]: r["rows"] for r in report_jobs.store_problem_counts(spark, path).collect()}
    assert sum(counts.values()) == report_jobs.store_validation(spark, path).count() > 0
