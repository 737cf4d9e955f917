"""Builders for small listing pages and incident rows used by the tests.

Every page, incident and message built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import html

from pyspark.sql import DataFrame, SparkSession

from meldkamer.sources.tables import CRAWL_RUNS_SCHEMA, INCIDENTS_SCHEMA, LISTING_PAGES_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def render_page(incidents: list[dict], wrap: bool = False) -> str:
    """A listing page in the collector's layout: header row, then one row per detail line."""
    rows = []
    for inc in incidents:
        when = inc["timestamp"].strftime("%d-%m-%Y %H:%M:%S") if "raw" not in inc else inc["raw"]
        rows.append(
            f'<tr><td class="dt">{html.escape(when)}</td><td class="sv">{html.escape(inc["service_type"])}</td>'
            f'<td class="rg">{html.escape(inc["region"])}</td><td class="md">{html.escape(inc["message"])}</td></tr>'
        )
        for line in inc.get("details") or []:
            rows.append(f'<tr><td>&nbsp;</td><td></td><td></td><td class="oms">{html.escape(line)}</td></tr>')
    table = '<table class="list">' + "\n".join(rows) + "</table>"
    if wrap:
        table = f"<table><tr><td>{table}</td></tr></table>"
    nav = '<table class="top"><tr><td><a href="/">Start</a></td><td>Regio</td></tr></table>'
    return f"<html><body>{nav}\n{table}</body></html>"


def pages_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``rows`` are (run_id, page_no, fetched_at, http_status, html)."""
    return spark.createDataFrame(rows, LISTING_PAGES_SCHEMA)


def runs_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``rows`` are (run_id, started_at, mode, amount, from_date)."""
    return spark.createDataFrame(rows, CRAWL_RUNS_SCHEMA)


def incidents_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    out = []
    for i, r in enumerate(rows, start=1):
        out.append(
            (
                r.get("id", i),
                r["timestamp"],
                r["service_type"],
                r["region"],
                r.get("message", f"melding {i}"),
                r.get("details", ""),
                r.get("raw_timestamp", r["timestamp"].strftime("%d-%m-%Y %H:%M:%S")),
            )
        )
    return spark.createDataFrame(out, INCIDENTS_SCHEMA)
