"""Page parsing, ingest and collector-audit jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meldkamer.operators import audit as AU
from meldkamer.operators import coverage as CV
from meldkamer.operators import ingest as IN
from meldkamer.operators import pages as PG
from meldkamer.operators.common import KEY
from meldkamer.plans.store import IncidentStore, stored_near
from meldkamer.session import configure, fresh_folder
from meldkamer.sources import tables as S
from meldkamer.streaming.ingest import StreamIngest, start_stream_ingest
from meldkamer.streaming.sources import stream_listing_pages


def _write(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the checkpoint root and read it back."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return S.read_listing_pages(spark, tables_dir)


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.parse_pages(_pages(spark, tables_dir))


def extract_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.extract_table_rows(_pages(spark, tables_dir))


def clean_cell_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.clean_cell_text(_pages(spark, tables_dir))


def select_main_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.select_main_table(_parsed(spark, tables_dir))


def classify_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.classify_rows(_parsed(spark, tables_dir))


def assemble_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.assemble_incidents(_parsed(spark, tables_dir))


def rejected_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.rejected_header_rows(_parsed(spark, tables_dir))


def lost_detail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.lost_detail_rows(_parsed(spark, tables_dir))


def short_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PG.short_pages(_parsed(spark, tables_dir))


def parse_run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return IN.parse_run_dates(S.read_crawl_runs(spark, tables_dir))


def run_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return IN.run_cutoffs(S.read_crawl_runs(spark, tables_dir))


def filter_lookback_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = _pages(spark, tables_dir)
    parsed = PG.parse_pages(pages, drop_copies=False)
    return IN.filter_lookback_pages(pages, parsed, S.read_crawl_runs(spark, tables_dir))


def dedupe_parsed_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Copies of pages are dropped once incidents are assembled: those are smaller than all table rows.
    parsed = PG.parse_pages(_pages(spark, tables_dir), drop_copies=False).select(*PG.PAGE_COLUMNS, "incidents")
    return IN.dedupe_parsed_incidents(parsed.dropDuplicates(["run_id", "page_no"]))


def _stored_near(spark: SparkSession, tables_dir: str, parsed: DataFrame) -> DataFrame:
    """The folder's stored incidents on the days that the parsed pages list."""
    store = IncidentStore(spark, tables_dir, S.appended_path(tables_dir))
    return stored_near(store, PG.assemble_incidents(parsed))


def new_incidents_vs_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _parsed_table(spark, tables_dir)
    return IN.new_incidents_vs_store(parsed, _stored_near(spark, tables_dir, parsed))


def fetch_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.fetch_overlap(_parsed(spark, tables_dir))


def feed_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.feed_latency(_parsed(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = _parsed_table(spark, tables_dir)
    return AU.late_arrivals(parsed, _stored_near(spark, tables_dir, parsed))


def lost_detail_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.lost_detail_updates(_parsed(spark, tables_dir))


def approx_feed_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AU.approx_feed_latency_quantiles(_parsed(spark, tables_dir))


def _parsed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed pages written once below the checkpoint root, for jobs that read them often.

    Jobs that combine several views of the same pages (per-page counts, run
    stop pages, first arrivals) read this table instead of re-deriving the
    page grammar in every branch of their plan.
    """
    return _write(
        _parsed(spark, tables_dir).select(*PG.PAGE_COLUMNS, "http_status", "has_table", "incidents"),
        "parsed-pages",
    )


def _planned_appends(spark: SparkSession, tables_dir: str):
    parsed = _parsed_table(spark, tables_dir)
    runs = S.read_crawl_runs(spark, tables_dir)
    appended = IN.new_incidents(parsed, runs, _stored_near(spark, tables_dir, parsed))
    return parsed, runs, appended


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed, runs, appended = _planned_appends(spark, tables_dir)
    return IN.ingest_summary(parsed, runs, appended)


def crawl_stop_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed, runs, appended = _planned_appends(spark, tables_dir)
    return AU.crawl_stop_audit(_pages(spark, tables_dir), parsed, runs, appended)


class IngestResult:
    """What one ingest run appended, and its per-page counts."""

    def __init__(self, appended: DataFrame, summary: DataFrame) -> None:
        self.appended = appended
        self.summary = summary

    def run_totals(self) -> DataFrame:
        return IN.run_totals(self.summary)


def ingest_pages(
    listing_pages: DataFrame, crawl_runs: DataFrame, store: IncidentStore
) -> IngestResult:
    """Parse landed pages, keep lookbacks and first arrivals, append unseen keys.

    Parsed pages and the new rows are written to the checkpoint folder before
    the append, so the per-page counts are computed from the same rows that
    were appended, and a task retry never re-tokenizes pages.  Replaying the
    same pages appends nothing: the dedupe join reads the store as it is.
    """
    spark = listing_pages.sparkSession
    configure(spark)
    parsed = _write(
        PG.parse_pages(listing_pages).select(*PG.PAGE_COLUMNS, "http_status", "has_table", "incidents"),
        "parsed-pages",
    )
    incidents = PG.assemble_incidents(parsed)
    stored = stored_near(store, incidents)
    appended = _write(IN.new_incidents(parsed, crawl_runs, stored), "new-incidents")
    # Both inputs of the per-page counts are written tables, so the counts
    # stay the same whenever they are computed.
    summary = IN.ingest_summary(parsed, crawl_runs, appended)
    store.append(appended)
    return IngestResult(appended, summary)


def ingest_listing_pages(spark: SparkSession, tables_dir: str, append_path: str | None = None) -> DataFrame:
    """Run one ingest of the folder's pages into a store and return the appended rows.

    The folder's own ``incidents`` table is the store's existing content; new
    rows go to ``append_path`` (a fresh folder by default).
    """
    configure(spark)
    store = IncidentStore(spark, tables_dir, append_path or fresh_folder(spark, "incident-store"))
    result = ingest_pages(S.read_listing_pages(spark, tables_dir), S.read_crawl_runs(spark, tables_dir), store)
    return result.appended.select(*KEY, "details", "raw_timestamp", "day")


def scheduled_ingest(
    spark: SparkSession, landing_dir: str, tables_dir: str, append_path: str, work_path: str
) -> DataFrame:
    """Entry point for a scheduler: ingest the pages landed since the last run.

    ``landing_dir`` receives landed ``listing_pages`` files and holds
    ``crawl_runs``; ``tables_dir`` the stored incidents; ``append_path`` the
    folder that receives new rows; ``work_path`` the checkpoint and state of
    this ingest.  The run drains the page stream once (``availableNow``), so
    the checkpoint remembers which page files were done and a stopped run
    resumes where it left off.  A page waits up to an hour for earlier pages of its
    run.  Returns the incidents processed and stored per
    micro-batch of this run.
    """
    configure(spark)
    store = IncidentStore(spark, tables_dir, append_path)
    job = StreamIngest(store, lambda: S.read_crawl_runs(spark, landing_dir), f"{work_path}/state", patience="1 hour")
    pages = stream_listing_pages(spark, f"{landing_dir.rstrip('/')}/listing_pages*.parquet")
    query = start_stream_ingest(pages, job, f"{work_path}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    return job.batch_counts(spark).orderBy(F.col("batch_id"))


def collector_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: collector runs started, pages by outcome, incidents listed."""
    pages = _pages(spark, tables_dir)
    return AU.collector_health(pages, PG.parse_pages(pages), S.read_crawl_runs(spark, tables_dir))


def collection_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of time that the fetched pages cover without a gap."""
    return CV.collection_coverage(_write(CV.page_spans(_parsed(spark, tables_dir)), "page-spans"))


def fullest_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most detail lines that any fetched page lists for each incident key.

    Copies of a page list the same lines, so they change no fullest sighting and
    stay in: dropping them would shuffle every page.
    """
    parsed = PG.parse_pages(_pages(spark, tables_dir), drop_copies=False)
    return IN.fullest_sightings(PG.assemble_incidents(parsed))


def complete_details(spark: SparkSession, tables_dir: str, corrected_dir: str | None = None) -> DataFrame:
    """Give stored incidents the detail lines of their fullest sighting; return the corrected rows.

    The whole corrected table is written as ``incidents.parquet`` in
    ``corrected_dir``, a new folder by default, and the old one stays as it is: a stop
    loses nothing.  Point the jobs at the new table once this returns.
    """
    fullest = _write(fullest_sightings(spark, tables_dir), "fullest-sightings")
    listed, others = IN.split_by_listed_day(S.read_incidents(spark, tables_dir), fullest)
    changes = _write(IN.detail_corrections(listed, fullest), "detail-corrections")
    corrected = IN.with_corrections(listed, changes).unionByName(others)
    corrected.write.parquet(S.table_path(corrected_dir or fresh_folder(spark, "corrected"), "incidents"))
    return changes
