"""Streaming jobs over a folder of tables, drained once and read back.

Each job starts its stream with ``availableNow`` (process what has landed,
then stop), so a scheduler can run it as a batch; the same functions with a
processing-time trigger run continuously.  State, sinks and checkpoints live
below the checkpoint root unless the caller names other folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meldkamer.operators.common import KEY
from meldkamer.plans.store import IncidentStore
from meldkamer.session import configure, fresh_folder
from meldkamer.sources import tables as S
from meldkamer.streaming import alerts, board, counts, dedupe
from meldkamer.streaming import ingest as stream_ingest
from meldkamer.streaming.sources import stream_incidents, stream_listing_pages

DRAIN = {"availableNow": True}


def _table(tables_dir: str, name: str) -> str:
    """A table's path as a pattern, which Spark streams from a file as well as from a folder."""
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return stream_listing_pages(spark, _table(tables_dir, "listing_pages"))


def _incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored incidents and those that ingest appends beside them, as one stream."""
    configure(spark)
    return stream_incidents(spark, f"{tables_dir.rstrip('/')}/{{incidents[.]parquet,incidents_appended/day=*}}")


def stream_ingest_pages(spark: SparkSession, tables_dir: str, work_path: str | None = None) -> DataFrame:
    """Ingest the folder's pages as a stream; return every row the stream appended."""
    work = work_path or fresh_folder(spark, "stream-ingest")
    store = IncidentStore(spark, tables_dir, f"{work}/store")
    job = stream_ingest.StreamIngest(store, lambda: S.read_crawl_runs(spark, tables_dir), f"{work}/state")
    query = stream_ingest.start_stream_ingest(_pages(spark, tables_dir), job, f"{work}/checkpoint", DRAIN)
    query.awaitTermination()
    job.finish(spark)
    return store.appended().select(*KEY, "details", "raw_timestamp", "day")


def live_region_board(spark: SparkSession, tables_dir: str, work_path: str | None = None) -> DataFrame:
    """Ingest the folder's pages as a stream; return the figures of every day and region after it."""
    work = work_path or fresh_folder(spark, "region-board")
    store = IncidentStore(spark, tables_dir, f"{work}/store")
    ingest = stream_ingest.StreamIngest(store, lambda: S.read_crawl_runs(spark, tables_dir), f"{work}/state")
    live = board.RegionBoard(ingest, f"{work}/board")
    board.start_region_board(_pages(spark, tables_dir), live, f"{work}/checkpoint", DRAIN).awaitTermination()
    live.finish(spark)
    return live.figures.current(spark)


def _drain_to_parquet(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    work = fresh_folder(spark, purpose)
    query = dedupe.start_parquet_sink(stream, f"{work}/out", f"{work}/checkpoint", DRAIN)
    query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{work}/out")


def stream_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    incidents = dedupe.parsed_incident_stream(_pages(spark, tables_dir))
    return _drain_to_parquet(spark, dedupe.dedupe_stream(incidents), "stream-dedupe")


def stream_dedupe_horizon(spark: SparkSession, tables_dir: str, horizon: str = "30 minutes") -> DataFrame:
    incidents = dedupe.parsed_incident_stream(_pages(spark, tables_dir))
    return _drain_to_parquet(spark, dedupe.dedupe_stream_within(incidents, horizon), "stream-dedupe-horizon")


def stream_short_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drain_to_parquet(spark, alerts.short_page_alerts(_pages(spark, tables_dir)), "stream-short-pages")


def _drain_counts(spark: SparkSession, live: DataFrame, keys: list[str], purpose: str) -> DataFrame:
    work = fresh_folder(spark, purpose)
    log = counts.UpdateLog(f"{work}/updates", keys)
    counts.start_live_counts(live, log, f"{work}/checkpoint", DRAIN).awaitTermination()
    return log.current(spark)


def stream_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = counts.hourly_counts(_incidents(spark, tables_dir))
    current = _drain_counts(spark, live, ["window_start", "service_type", "region"], "stream-hourly-counts")
    return current.select("window_start", "window_end", "service_type", "region", "count")


def stream_service_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    live = counts.service_day_counts(_incidents(spark, tables_dir))
    current = _drain_counts(spark, live, ["day", "service_type"], "stream-service-day-counts")
    return current.select("day", "service_type", "count")
