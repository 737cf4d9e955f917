import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from meldkamer.operators.analyses import AnalysisStore, flatten_analyses
from meldkamer.operators.insights import RuleAnalyzer, refresh_daily_insights

from tests.pages import incidents_frame, ts


class CountingAnalyzer:
    """Rule analyzer that logs each call to a file; tweaks make it misbehave on purpose."""

    def __init__(self, log_dir, fail_day=None, no_highlights=False, wrong_figures=False):
        self.log_dir = log_dir
        self.fail_day = fail_day
        self.no_highlights = no_highlights
        self.wrong_figures = wrong_figures

    def __call__(self, level, record):
        day = str(record.get("day") or record.get("date"))
        with open(os.path.join(self.log_dir, f"{level}-{uuid.uuid4().hex}"), "w") as f:
            f.write(day)
        if self.fail_day and day == self.fail_day:
            raise RuntimeError("model unavailable")
        answer = RuleAnalyzer()(level, record)
        if level == "day" and self.no_highlights:
            answer["highlights"] = []
        if level == "day" and self.wrong_figures:
            answer.update({"date": "1999-01-01", "total_incidents": 999})
        return answer


def _calls(log_dir):
    names = os.listdir(log_dir)
    return sum(n.startswith("cluster-") for n in names), sum(n.startswith("day-") for n in names)


def _rows(day, services, n=1):
    out = []
    for s in services:
        for i in range(n):
            out.append({"timestamp": ts(f"{day} 1{i % 10}:00:0{i % 10}"), "service_type": s, "region": f"R{i % 3}", "message": f"{s} {i}"})
    return out


def test_refresh_calls_once_and_reuses_the_store(spark, tmp_path):
    rows = _rows("2024-01-15", ["Ambulance", "Politie", "Brandweer"], n=110) + _rows("2024-01-16", ["Politie"], n=2)
    for i, r in enumerate(rows, start=1):
        r["id"] = i
    incidents = incidents_frame(spark, rows)
    store = AnalysisStore(spark, str(tmp_path / "store"))
    logs = tmp_path / "calls"
    logs.mkdir()

    first = refresh_daily_insights(incidents, store, CountingAnalyzer(str(logs), wrong_figures=True))
    got = {r["date"]: r for r in first.collect()}
    assert set(got) == {dt.date(2024, 1, 15), dt.date(2024, 1, 16)}
    assert got[dt.date(2024, 1, 15)]["total_incidents"] == 330
    assert len(got[dt.date(2024, 1, 15)]["highlights"]) == 3
    assert _calls(logs) == (4, 2)

    again = refresh_daily_insights(incidents, store, CountingAnalyzer(str(logs)))
    assert again.count() == 0
    assert _calls(logs) == (4, 2)
    assert store.read().count() == 2

    forced = refresh_daily_insights(incidents, store, CountingAnalyzer(str(logs), no_highlights=True), force=True, days=["2024-01-15"])
    assert forced.count() == 1
    stored = {r["date"]: r for r in store.read().collect()}
    assert stored[dt.date(2024, 1, 15)]["highlights"] == []
    assert stored[dt.date(2024, 1, 16)]["summary"] == got[dt.date(2024, 1, 16)]["summary"]
    flat = flatten_analyses(store.read()).where(F.col("kind") == "highlight").count()
    assert flat == 0


def test_failed_day_stays_pending(spark, tmp_path):
    rows = _rows("2024-02-01", ["Ambulance"]) + _rows("2024-02-02", ["Politie"])
    incidents = incidents_frame(spark, rows)
    store = AnalysisStore(spark, str(tmp_path / "store"))
    logs = tmp_path / "calls"
    logs.mkdir()
    out = refresh_daily_insights(incidents, store, CountingAnalyzer(str(logs), fail_day="2024-02-01"))
    assert [r["date"] for r in out.collect()] == [dt.date(2024, 2, 2)]
    retry = refresh_daily_insights(incidents, store, CountingAnalyzer(str(logs)))
    assert [r["date"] for r in retry.collect()] == [dt.date(2024, 2, 1)]
    assert store.read().count() == 2


def test_days_without_incidents_get_no_call(spark, tmp_path):
    incidents = incidents_frame(spark, _rows("2024-03-01", ["Politie"]))
    store = AnalysisStore(spark, str(tmp_path / "store"))
    logs = tmp_path / "calls"
    logs.mkdir()
    refresh_daily_insights(incidents, store, CountingAnalyzer(str(logs)), days=["2024-03-05"])
    assert _calls(logs) == (0, 0)
    assert store.read().count() == 0


def test_stored_analyses_from_flat_tables(spark, data_root):
    from meldkamer.plans import reports

    nested = reports.read_stored_analyses(spark, f"{data_root}/sf0.01")
    flat = reports.analysis_children(spark, f"{data_root}/sf0.01")
    per_date = {r["date"]: (len(r["highlights"]), len(r["trends"])) for r in nested.collect()}
    counts = {}
    for r in flat.collect():
        h, t = counts.get(r["date"], (0, 0))
        counts[r["date"]] = (h + (r["kind"] == "highlight"), t + (r["kind"] == "trend"))
    assert all(per_date[d] == c for d, c in counts.items())
    assert all(v == (0, 0) for d, v in per_date.items() if d not in counts)
    assert nested.where(F.col("highlights").isNull() | F.col("trends").isNull()).count() == 0


def test_command_line_analyze(spark, tmp_path, capsys):
    from meldkamer.__main__ import load_analyzer, main

    assert isinstance(load_analyzer(None), RuleAnalyzer)
    assert isinstance(load_analyzer("meldkamer.operators.insights:RuleAnalyzer"), RuleAnalyzer)
    tables = tmp_path / "tables"
    incidents_frame(spark, _rows("2024-04-01", ["Politie", "Ambulance"], n=2)).write.parquet(str(tables / "incidents.parquet"))
    args = ["analyze", "--tables", str(tables), "--store", str(tmp_path / "store"), "--day", "2024-04-01"]
    main(args)
    assert "2024-04-01" in capsys.readouterr().out
    store = AnalysisStore(spark, str(tmp_path / "store"))
    first = store.read().first()["created_at"]
    main(args)
    assert "2024-04-01" not in capsys.readouterr().out
    main(args + ["--force"])
    assert "2024-04-01" in capsys.readouterr().out
    assert store.read().count() == 1 and store.read().first()["created_at"] >= first


def test_journaled_answers_are_not_requested_again(tmp_path):
    from meldkamer.operators.insights import CallJournal, _call

    calls = []

    def analyzer(level, record):
        calls.append((level, record["day"]))
        if record["day"] == "bad":
            raise ValueError("no answer")
        return {"severity_assessment": "Low", "key_patterns": []}

    journal = CallJournal(f"file:{tmp_path}/journal")
    first, error = _call(analyzer, journal, "cluster", "k1", {"day": "d1"})
    again, _ = _call(analyzer, journal, "cluster", "k1", {"day": "d1"})
    assert first == again and error is None and calls == [("cluster", "d1")]
    failed, error = _call(analyzer, journal, "cluster", "k2", {"day": "bad"})
    retried, _ = _call(analyzer, journal, "cluster", "k2", {"day": "bad"})
    assert failed is None and retried is None and error.startswith("ValueError")
    assert calls.count(("cluster", "bad")) == 1
