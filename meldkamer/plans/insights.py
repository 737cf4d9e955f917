"""Daily-insight jobs: prompts, analyzer calls, and the refresh of stored analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meldkamer.operators import analyses as A
from meldkamer.operators import insights as I
from meldkamer.operators import profiles as P
from meldkamer.session import configure, fresh_folder
from meldkamer.sources import tables as S


def _incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return S.read_incidents(spark, tables_dir)


def seeded_store(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> A.AnalysisStore:
    """A per-date analysis store; a new one starts with the folder's stored analyses."""
    path = store_path or fresh_folder(spark, "analysis-store")
    store = A.AnalysisStore(spark, path)
    if store.is_filled():
        return store
    flat = (
        S.read_incident_analysis(spark, tables_dir),
        S.read_incident_highlights(spark, tables_dir),
        S.read_incident_trends(spark, tables_dir),
    )
    store.fill(A.read_stored_analyses(*flat))
    return store


def cluster_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.cluster_prompts(P.service_clusters(_incidents(spark, tables_dir)))


def enrich_clusters(spark: SparkSession, tables_dir: str, analyzer: I.Analyzer | None = None) -> DataFrame:
    prompts = cluster_prompts(spark, tables_dir)
    return I.enrich_clusters(prompts, analyzer or I.RuleAnalyzer())


def day_prompts(spark: SparkSession, tables_dir: str, analyzer: I.Analyzer | None = None) -> DataFrame:
    incidents = _incidents(spark, tables_dir)
    assessed = enrich_clusters(spark, tables_dir, analyzer)
    return I.day_prompts(assessed, P.day_stats(incidents))


def enrich_days(spark: SparkSession, tables_dir: str, analyzer: I.Analyzer | None = None) -> DataFrame:
    return I.enrich_days(day_prompts(spark, tables_dir, analyzer), analyzer or I.RuleAnalyzer())


def refresh_daily_insights(
    spark: SparkSession,
    tables_dir: str,
    analyzer: I.Analyzer | None = None,
    force: bool = False,
    store_path: str | None = None,
) -> DataFrame:
    """Analyse the pending days of the folder's history and store them by date."""
    store = seeded_store(spark, tables_dir, store_path)
    return I.refresh_daily_insights(_incidents(spark, tables_dir), store, analyzer or I.RuleAnalyzer(), force)


def upsert_analysis(
    spark: SparkSession, tables_dir: str, analyzer: I.Analyzer | None = None, store_path: str | None = None
) -> DataFrame:
    """Store fresh analyses of the pending days next to the existing ones; return the store."""
    store = seeded_store(spark, tables_dir, store_path)
    I.refresh_daily_insights(_incidents(spark, tables_dir), store, analyzer or I.RuleAnalyzer())
    return store.read()


def scheduled_daily_analysis(
    spark: SparkSession,
    tables_dir: str,
    store_path: str,
    analyzer: I.Analyzer,
    days: list[str] | None = None,
    force: bool = False,
) -> DataFrame:
    """Entry point for a daily scheduler: analyse pending (or given) days into the store."""
    configure(spark)
    store = seeded_store(spark, tables_dir, store_path)
    return I.refresh_daily_insights(_incidents(spark, tables_dir), store, analyzer, force, days)
