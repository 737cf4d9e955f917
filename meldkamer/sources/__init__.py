"""Readers for the stored tables and landed pages."""

from meldkamer.sources.tables import (
    ANALYSIS_SCHEMA,
    CRAWL_RUNS_SCHEMA,
    HIGHLIGHTS_SCHEMA,
    INCIDENTS_SCHEMA,
    LISTING_PAGES_SCHEMA,
    TRENDS_SCHEMA,
    read_crawl_runs,
    read_incident_analysis,
    read_incident_highlights,
    read_incident_trends,
    read_incidents,
    read_listing_pages,
    table_path,
)

__all__ = [
    "ANALYSIS_SCHEMA",
    "CRAWL_RUNS_SCHEMA",
    "HIGHLIGHTS_SCHEMA",
    "INCIDENTS_SCHEMA",
    "LISTING_PAGES_SCHEMA",
    "TRENDS_SCHEMA",
    "read_crawl_runs",
    "read_incident_analysis",
    "read_incident_highlights",
    "read_incident_trends",
    "read_incidents",
    "read_listing_pages",
    "table_path",
]
