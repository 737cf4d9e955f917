"""Reporting, profile and analysis jobs over a folder of tables.

Each job takes ``(spark, tables_dir, ...)`` and returns a lazy DataFrame.
Parameters default to a representative value so the job can run unattended;
callers pass their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meldkamer.operators import analyses as A
from meldkamer.operators import approx as X
from meldkamer.operators import claims as C
from meldkamer.operators import dashboard as D
from meldkamer.operators import filters as FL
from meldkamer.operators import forecast as FC
from meldkamer.operators import linking as L
from meldkamer.operators import profiles as P
from meldkamer.operators import quality as Q
from meldkamer.operators import repeats as RC
from meldkamer.operators import reporting as R
from meldkamer.operators import surges as SU
from meldkamer.session import configure, fresh_folder
from meldkamer.sources import tables as S

# A representative day of the feed: the busiest day of the bundled history.
DEFAULT_DAY = "2025-04-20"
DEFAULT_TERM = "brand"
DEFAULT_SERVICE = "Brandweer"
DEFAULT_REGION = "Middenmeer-Haven"
DEFAULT_SPAN = ("2025-04-01", "2025-04-30")
DEFAULT_LAST_DAY = "2025-05-13"
DEFAULT_PROFILE_SPAN = ("2025-03-01", "2025-05-31")


def _incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return S.read_incidents(spark, tables_dir)


def daily_totals(spark: SparkSession, tables_dir: str, region: str | None = None) -> DataFrame:
    return R.daily_totals(_incidents(spark, tables_dir), region)


def category_breakdown(spark: SparkSession, tables_dir: str, region: str | None = None) -> DataFrame:
    return R.category_breakdown(_incidents(spark, tables_dir), region)


def service_trend(spark: SparkSession, tables_dir: str, region: str | None = None) -> DataFrame:
    return R.service_trend(_incidents(spark, tables_dir), region)


def regional_service_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.regional_service_trend(_incidents(spark, tables_dir))


def hourly_timeline(spark: SparkSession, tables_dir: str, region: str | None = None) -> DataFrame:
    return R.hourly_timeline(_incidents(spark, tables_dir), region)


def daily_series(spark: SparkSession, tables_dir: str, region: str | None = None) -> DataFrame:
    return R.daily_series(_incidents(spark, tables_dir), region)


def hotspots(spark: SparkSession, tables_dir: str, region: str | None = None) -> DataFrame:
    return R.hotspots(_incidents(spark, tables_dir), region)


def span_totals(
    spark: SparkSession,
    tables_dir: str,
    first: str = DEFAULT_SPAN[0],
    last: str = DEFAULT_SPAN[1],
    region: str | None = None,
) -> DataFrame:
    return R.span_totals(_incidents(spark, tables_dir), first, last, region)


def span_hourly_profile(
    spark: SparkSession,
    tables_dir: str,
    first: str = DEFAULT_PROFILE_SPAN[0],
    last: str = DEFAULT_PROFILE_SPAN[1],
    region: str | None = None,
) -> DataFrame:
    return R.span_hourly_profile(_incidents(spark, tables_dir), first, last, region)


def empty_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.empty_days(_incidents(spark, tables_dir))


def region_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.region_list(_incidents(spark, tables_dir))


def time_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.time_labels(_incidents(spark, tables_dir))


def incidents_on_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return FL.incidents_on_day(_incidents(spark, tables_dir), day)


def filter_service_region(
    spark: SparkSession,
    tables_dir: str,
    service: str | None = DEFAULT_SERVICE,
    region: str | None = DEFAULT_REGION,
) -> DataFrame:
    return FL.filter_service_region(_incidents(spark, tables_dir), service, region)


def search_incidents(spark: SparkSession, tables_dir: str, term: str | None = DEFAULT_TERM) -> DataFrame:
    return FL.search_incidents(_incidents(spark, tables_dir), term)


def incident_feed(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_DAY,
    service: str | None = None,
    region: str | None = None,
    term: str | None = None,
) -> DataFrame:
    return FL.incident_feed(_incidents(spark, tables_dir), day, service, region, term)


def day_incident_listing(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_DAY,
    region: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    return FL.day_incident_listing(_incidents(spark, tables_dir), day, region, limit)


def export_incidents_json(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_DAY,
    service: str | None = None,
    region: str | None = None,
    term: str | None = None,
    out_path: str | None = None,
) -> DataFrame:
    """Write the feed as JSON lines and return the lines as written."""
    feed = FL.incident_feed(_incidents(spark, tables_dir), day, service, region, term)
    path = out_path or fresh_folder(spark, "incident-feed-json")
    FL.write_feed_json(feed, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def incident_detail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.incident_detail_lines(_incidents(spark, tables_dir))


def parse_incident_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.parse_incident_timestamps(_incidents(spark, tables_dir))


def store_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.store_validation(_incidents(spark, tables_dir))


def day_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.day_stats(_incidents(spark, tables_dir))


def service_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.service_regions(_incidents(spark, tables_dir))


def hourly_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.hourly_distribution(_incidents(spark, tables_dir))


def regional_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.regional_distribution(_incidents(spark, tables_dir))


def sample_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.sample_incidents(_incidents(spark, tables_dir))


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.peak_hours(_incidents(spark, tables_dir))


def service_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.service_clusters(_incidents(spark, tables_dir))


def samples_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.samples_json(_incidents(spark, tables_dir))


def approx_daily_unique_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_daily_unique_regions(_incidents(spark, tables_dir))


def approx_top_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_top_regions(_incidents(spark, tables_dir))


def approx_hourly_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.approx_hourly_quantiles(_incidents(spark, tables_dir))


def demand_forecast(spark: SparkSession, tables_dir: str, last_day: str = DEFAULT_LAST_DAY) -> DataFrame:
    """Expected incidents per region, main service and hour of the week after ``last_day``."""
    return FC.demand_forecast(_incidents(spark, tables_dir), last_day)


def repeat_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same kind of call recurring in one region."""
    return RC.repeat_calls(_incidents(spark, tables_dir))


def surge_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and where far more calls came in than usual."""
    return SU.surge_episodes(_incidents(spark, tables_dir))


def linked_alert_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.linked_alert_groups(_incidents(spark, tables_dir))


def _stored_flat(spark: SparkSession, tables_dir: str):
    configure(spark)
    return (
        S.read_incident_analysis(spark, tables_dir),
        S.read_incident_highlights(spark, tables_dir),
        S.read_incident_trends(spark, tables_dir),
    )


def _analysis_store(spark: SparkSession, tables_dir: str) -> A.AnalysisStore | None:
    """The folder's analysis store once the daily analysis has made one; it includes the flat tables' rows."""
    configure(spark)
    store = A.AnalysisStore(spark, S.analyses_path(tables_dir))
    return store if store.is_filled() else None


def _analysis_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _analysis_store(spark, tables_dir)
    if store is None:
        return S.read_incident_analysis(spark, tables_dir)
    return store.read().withColumn("date", F.col("date").cast("string"))


def read_stored_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _analysis_store(spark, tables_dir)
    return A.read_stored_analyses(*_stored_flat(spark, tables_dir)) if store is None else store.read()


def analysis_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _analysis_store(spark, tables_dir)
    if store is not None:
        return A.flatten_analyses(store.read())
    return A.analysis_children(*_stored_flat(spark, tables_dir))


def pending_analysis_days(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    incidents = _incidents(spark, tables_dir)
    return A.pending_analysis_days(incidents, _analysis_totals(spark, tables_dir), force)


def analysis_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    incidents = _incidents(spark, tables_dir)
    return A.analysis_staleness(incidents, _analysis_totals(spark, tables_dir))


def check_analysis_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions that each stored analysis names, with the incidents they really had that day."""
    return C.check_analysis_regions(_incidents(spark, tables_dir), read_stored_analyses(spark, tables_dir))


def dashboard(spark: SparkSession, tables_dir: str, region: str | None = None) -> DataFrame:
    """The dashboard row of every day (filter on ``day`` for one day's view)."""
    return D.dashboard(_incidents(spark, tables_dir), read_stored_analyses(spark, tables_dir), region)


def region_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard row of every region and day at once."""
    return D.region_day_report(_incidents(spark, tables_dir), read_stored_analyses(spark, tables_dir))


def store_problem_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored rows break each rule of ``store_validation``."""
    return Q.problem_counts(Q.store_validation(_incidents(spark, tables_dir)))
