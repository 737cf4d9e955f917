"""Streamed alerts on collector or site problems: pages without a table, short first pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meldkamer.operators import pages as PG


def short_page_alerts(pages: DataFrame) -> DataFrame:
    """Flagged pages of a page stream, each reported once even if landed twice."""
    flagged = PG.short_pages(PG.parse_pages(pages, drop_copies=False))
    return flagged.dropDuplicates(["run_id", "page_no"])
