"""What the analyzer is told, and the listing of a day."""
from meldkamer.operators.insights import RuleAnalyzer, cluster_prompts, day_prompts, enrich_clusters
from meldkamer.operators.profiles import day_stats, service_clusters
from tests.pages import incidents_frame, ts

ROWS = [
    {"timestamp": ts("2025-03-02 09:05:00"), "service_type": "Politie", "region": "Twente", "message": "P1 Kade", "details": "unit 1\nunit 2"},
    {"timestamp": ts("2025-03-02 09:50:00"), "service_type": "Politie", "region": "", "message": "P2 Plein", "details": None},
    {"timestamp": ts("2025-03-02 23:59:59"), "service_type": "Ambulance", "region": "Twente", "message": "A1"},
    {"timestamp": ts("2025-03-03 00:00:00"), "service_type": "Ambulance", "region": "Twente", "message": "A2"},
    {"timestamp": ts("2025-03-02 09:05:00"), "service_type": "Ambulance", "region": "Twente", "message": "A3"},
]


def test_prompts_hold_the_days_facts(spark):
    incidents = incidents_frame(spark, ROWS)
    clusters = cluster_prompts(service_clusters(incidents))
    prompts = {(str(r.day), r.service_type): r.prompt for r in clusters.collect()}
    assert len(prompts) == 3
    text = prompts["2025-03-02", "Politie"]
    assert "Assess 2 Politie incidents of 2025-03-02." in text and "Busiest hours: 09:00\n" in text
    assert "1. 09:05, Twente: P1 Kade [unit 1; unit 2]\n2. 09:50, unknown region: P2 Plein\n" in text

    days = day_prompts(enrich_clusters(clusters, RuleAnalyzer()), day_stats(incidents))
    texts = {str(r.day): r.prompt for r in days.collect()}
    assert "Totals: 4 incidents, 2 regions, 2 services." in texts["2025-03-02"]
    assert all(f"- {s}: 2 incidents, severity " in texts["2025-03-02"] for s in ("Ambulance", "Politie"))
    assert "Totals: 1 incidents, 1 regions, 1 services." in texts["2025-03-03"]
