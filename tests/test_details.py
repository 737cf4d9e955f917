"""Cut-short details are completed, and nothing else in the table changes."""

import datetime as dt

from pyspark.sql import functions as F

from meldkamer.operators import ingest as IN
from meldkamer.plans.ingest import complete_details
from meldkamer.sources import tables as S
from tests.pages import incidents_frame, pages_frame, render_page, runs_frame, ts


def _inc(letter, *details):
    return {"timestamp": ts("2025-03-01 10:00:00"), "service_type": "Politie", "region": "x", "message": letter, "details": list(details)}


def test_takes_the_fullest_sighting(spark, tmp_path):
    fetched = ts("2025-03-01 12:00:00")
    pages = pages_frame(spark, [
        (1, 1, fetched, 200, render_page([_inc("a", "1"), _inc("b", "1"), _inc("c")])),
        (2, 1, fetched + dt.timedelta(minutes=2), 200, render_page([_inc("a", "later", "2"), _inc("b")])),
        (3, 1, fetched + dt.timedelta(minutes=1), 200, render_page([_inc("a", "1", "2"), _inc("d", "1")])),
        (4, 1, fetched, 500, render_page([_inc("a", "1", "2", "3")])),
    ])
    stored = [_inc("a") | {"details": "1"}, _inc("b") | {"details": "1\n\n"}, _inc("c") | {"details": None}, _inc("d") | {"details": None}, _inc("d") | {"details": ""}]
    # Incidents of days that no page lists, and one without a time.
    stored += [_inc("a") | {"timestamp": ts("2025-02-28 10:00:00"), "details": "1"}, _inc("a") | {"details": None}]
    tables, again = str(tmp_path / "tables"), str(tmp_path / "again")
    runs_frame(spark, [(1, fetched, "days", 1, None)]).write.parquet(S.table_path(tables, "crawl_runs"))
    timed = F.when(F.col("id") != len(stored), F.col("timestamp"))
    incidents_frame(spark, stored).withColumn("timestamp", timed).write.parquet(S.table_path(tables, "incidents"))
    for folder in (tables, again):
        # Every page landed twice.
        pages.union(pages).repartition(3).write.parquet(S.table_path(folder, "listing_pages"))

    got = {tuple(r) for r in complete_details(spark, tables, again).collect()}
    assert got == {(1, "1\n2", 1, 2), (4, "1", 0, 1), (5, "1", 0, 1)}
    before, after = ({r.id: r.asDict() for r in S.read_incidents(spark, folder).collect()} for folder in (tables, again))
    new = {i: details for i, details, _, _ in got}
    assert after == {i: r | {"details": new.get(i, r["details"])} for i, r in before.items()}
    assert complete_details(spark, again).count() == 0


def test_days_without_details_join_no_shuffle(spark):
    stored = incidents_frame(spark, [_inc("a"), _inc("b") | {"timestamp": ts("2025-03-02 00:00:00")}, _inc("c") | {"timestamp": ts("2025-02-28 23:59:59")}]).drop("details")
    fullest = spark.createDataFrame(
        [(ts("2025-03-01 23:00:00"), ["1"]), (ts("2025-03-01 22:00:00"), ["1"]), (ts("2025-03-02 00:00:00"), []), (None, ["1"])],
        "timestamp timestamp_ntz, fullest array<string>",
    )
    listed, others = IN.split_by_listed_day(stored, fullest)
    assert [r.id for r in listed.collect()] == [1]
    assert sorted(r.id for r in others.collect()) == [2, 3]
    for part in (listed, others):
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
