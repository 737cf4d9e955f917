"""The whole daily cycle as one restartable job: ingest, analysis, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meldkamer.operators import insights as I
from meldkamer.operators import reporting as R
from meldkamer.operators.common import with_day
from meldkamer.operators.dashboard import SERVICE_FIELDS
from meldkamer.plans.ingest import ingest_pages
from meldkamer.plans.insights import seeded_store
from meldkamer.plans.store import IncidentStore
from meldkamer.session import configure, fresh_folder
from meldkamer.sources import tables as S


def cycle_report(incidents: DataFrame, appended: DataFrame, analyses: DataFrame) -> DataFrame:
    """One row per day with incidents: totals, trends, busiest region and stored analysis."""
    cube = R.hourly_cube(incidents).checkpoint()
    trends = R.service_trend(cube).groupBy("day").agg(
        *(F.max(F.when(F.col("service_type") == service, F.col("trend"))).alias(f"{name}_trend") for service, name in SERVICE_FIELDS.items())
    )
    new = with_day(appended).groupBy("day").agg(F.count(F.lit(1)).alias("new_incidents"))
    busiest = R.hotspots(cube).where("rank = 1").select("day", F.col("location").alias("hotspot"))
    stored = analyses.select(F.col("date").alias("day"), F.col("total_incidents").alias("analysis_total"), "summary")
    return (
        with_day(incidents).groupBy("day").agg(F.count(F.lit(1)).alias("total_incidents"))
        .join(new, "day", "left")
        .join(trends, "day", "left")
        .join(busiest, "day", "left")
        .join(stored, "day", "left")
        .select(
            "day", "total_incidents", F.coalesce("new_incidents", F.lit(0)).alias("new_incidents"),
            *(f"{name}_trend" for name in SERVICE_FIELDS.values()), "hotspot", "analysis_total", "summary",
        )
    )


def daily_cycle(
    spark: SparkSession, tables_dir: str, analyzer: I.Analyzer | None = None, store_dir: str | None = None
) -> DataFrame:
    """Store new incidents of the landed pages, analyse days without an analysis, and report every day.

    New rows and analyses go to ``store_dir``, a new folder by default.  With
    ``store_dir`` equal to ``tables_dir`` every other report includes them.  A run
    that was stopped can start again at any point: it stores no incident and asks the
    analyzer nothing twice.
    """
    configure(spark)
    home = store_dir or fresh_folder(spark, "daily-cycle")
    store = IncidentStore(spark, tables_dir, S.appended_path(home))
    added = ingest_pages(S.read_listing_pages(spark, tables_dir), S.read_crawl_runs(spark, tables_dir), store).appended
    analyses = seeded_store(spark, tables_dir, S.analyses_path(home))
    I.refresh_daily_insights(store.read(), analyses, analyzer or I.RuleAnalyzer())
    return cycle_report(store.read(), added, analyses.read())
