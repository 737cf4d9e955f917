"""Ingest: parsed pages to newly stored incidents.

The collector lands overlapping listing pages; the same incident shows up on
many pages and runs.  Ingest keeps each run's pages up to its lookback
cutoff, keeps the first arrival of every incident key, drops keys already
stored, and appends the rest.  Every step is a DataFrame plan:

* the run cutoffs are a per-run projection of ``crawl_runs``;
* a run's stop page is a ``min`` aggregate over its pages;
* first arrival is ``min_by`` over ``(fetched_at, run_id, page_no, row_idx)``
  in one aggregate keyed by the incident key (map-side partial aggregation
  keeps a hot key from reaching one task whole);
* "not stored yet" is a left anti join with the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meldkamer.functions.timeparse import parse_run_date
from meldkamer.operators.common import KEY
from meldkamer.operators.pages import assemble_incidents, page_summary

ARRIVAL_ORDER = ("fetched_at", "run_id", "page_no", "row_idx")


def parse_run_dates(crawl_runs: DataFrame) -> DataFrame:
    """Each run's start-date argument read under the accepted formats."""
    return crawl_runs.select("run_id", "from_date", parse_run_date(F.col("from_date")).alias("from_day"))


def run_cutoffs(crawl_runs: DataFrame) -> DataFrame:
    """The time before which a run's listed incidents are out of range."""
    amount = F.col("amount")
    started = F.col("started_at")
    mode = F.col("mode")
    cutoff = (
        F.when(mode == "minutes", started - F.make_dt_interval(F.lit(0), F.lit(0), amount))
        .when(mode == "hours", started - F.make_dt_interval(F.lit(0), amount))
        .when(mode == "days", started - F.make_dt_interval(amount))
        .when(mode == "date", parse_run_date(F.col("from_date")).cast("timestamp_ntz"))
    )
    return crawl_runs.select("run_id", "mode", cutoff.cast("timestamp_ntz").alias("cutoff"))


def run_stop_pages(summary: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per run, the first page listing an incident strictly before the cutoff."""
    cutoffs = run_cutoffs(crawl_runs).select("run_id", "cutoff")
    return (
        summary.join(cutoffs, "run_id")
        .where(F.col("oldest") < F.col("cutoff"))
        .groupBy("run_id")
        .agg(F.min("page_no").alias("stop_page"))
    )


def _within_lookback(pages: DataFrame, stops: DataFrame) -> DataFrame:
    return (
        pages.join(stops, "run_id", "left")
        .where(F.col("stop_page").isNull() | (F.col("page_no") <= F.col("stop_page")))
        .drop("stop_page")
    )


def filter_lookback_pages(listing_pages: DataFrame, parsed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Every distinct landed page of a run up to and including its stop page.

    Pages of any status count; a run with no stop page, a null cutoff or no
    entry in ``crawl_runs`` keeps all its pages.  ``parsed`` may still hold copies
    of pages: they are dropped from the page summaries, which are far smaller.
    """
    landed = listing_pages.select("run_id", "page_no", "fetched_at", "http_status").dropDuplicates(
        ["run_id", "page_no"]
    )
    summary = page_summary(parsed).dropDuplicates(["run_id", "page_no"])
    return _within_lookback(landed, run_stop_pages(summary, crawl_runs))


def kept_parsed_pages(parsed: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Parsed input pages that fall inside their run's lookback."""
    return _within_lookback(parsed, run_stop_pages(page_summary(parsed), crawl_runs))


def first_arrivals(incidents: DataFrame) -> DataFrame:
    """One row per incident key with the values of its first arrival.

    ``incidents`` are rows of ``assemble_incidents``.  ``sightings`` counts the
    rows carrying the key.
    """
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    first = F.struct(
        F.col("details"), F.col("raw_timestamp"), F.col("run_id"), F.col("page_no"), F.col("fetched_at")
    )
    return (
        incidents.groupBy(*KEY)
        .agg(F.min_by(first, arrival).alias("f"), F.count(F.lit(1)).alias("sightings"))
        .select(*KEY, "f.details", "f.raw_timestamp", "f.run_id", "f.page_no", "f.fetched_at", "sightings")
    )


def dedupe_parsed_incidents(parsed: DataFrame) -> DataFrame:
    """First arrival of every key over all input pages, with no lookback filter."""
    return first_arrivals(assemble_incidents(parsed))


def not_stored(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidate rows whose key matches no stored row exactly."""
    return candidates.join(stored.select(*KEY), list(KEY), "left_anti")


def new_incidents_vs_store(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicated parsed incidents whose key is not in the store yet."""
    return not_stored(dedupe_parsed_incidents(parsed), stored).drop("sightings")


def new_incidents(parsed: DataFrame, crawl_runs: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows an ingest appends, with the page of their first arrival.

    Columns: the key, ``details`` joined by newlines ('' when none),
    ``raw_timestamp``, ``day``, and ``run_id``/``page_no`` of the first arrival.
    """
    kept = assemble_incidents(kept_parsed_pages(parsed, crawl_runs))
    fresh = not_stored(first_arrivals(kept), stored)
    return fresh.select(
        *KEY,
        F.array_join("details", "\n").alias("details"),
        "raw_timestamp",
        F.to_date("timestamp").alias("day"),
        "run_id",
        "page_no",
    )


def ingest_summary(parsed: DataFrame, crawl_runs: DataFrame, appended: DataFrame) -> DataFrame:
    """Incidents seen and newly stored on each kept input page (true counts)."""
    kept = page_summary(kept_parsed_pages(parsed, crawl_runs)).select("run_id", "page_no", "n_incidents")
    new_per_page = appended.groupBy("run_id", "page_no").agg(F.count(F.lit(1)).alias("new"))
    return kept.join(new_per_page, ["run_id", "page_no"], "left").select(
        "run_id",
        "page_no",
        F.col("n_incidents").cast("bigint").alias("processed"),
        F.coalesce(F.col("new"), F.lit(0)).cast("bigint").alias("new"),
    )


def run_totals(summary: DataFrame) -> DataFrame:
    """Per collector run: incidents processed and newly stored."""
    return summary.groupBy("run_id").agg(
        F.sum("processed").alias("processed"), F.sum("new").alias("new")
    )


def fullest_sightings(incidents: DataFrame) -> DataFrame:
    """The most detail lines that any page lists for each incident key; the earliest such page counts."""
    order = F.struct((-F.size("details")).alias("fewest"), *ARRIVAL_ORDER)
    return incidents.groupBy(*KEY).agg(F.min_by("details", order).alias("fullest"))


def split_by_listed_day(stored: DataFrame, fullest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored incidents of the days on which a sighting has detail lines, and all others.

    Only the first can need corrections, so the rest of a long history takes part in no
    shuffle.  The days are broadcast: the calendar bounds them, not the number of incidents.
    """
    day = F.to_date("timestamp").alias("listed_day")
    days = F.broadcast(fullest.where(F.size("fullest") > 0).select(day).distinct())
    listed = F.to_date(stored["timestamp"]) == days["listed_day"]
    return stored.join(days, listed, "left_semi"), stored.join(days, listed, "left_anti")


def detail_corrections(stored: DataFrame, fullest: DataFrame) -> DataFrame:
    """Stored incidents whose fullest sighting has more detail lines than they have."""
    before = F.size(F.filter(F.split(F.coalesce("details", F.lit("")), "\n", -1), lambda line: line != ""))
    return (
        stored.select("id", *KEY, before.alias("lines_before"))
        .join(fullest.where(F.size("fullest") > 0), list(KEY))
        .select("id", F.array_join("fullest", "\n").alias("details"), "lines_before", F.size("fullest").alias("lines_after"))
        .where("lines_after > lines_before")
    )


def with_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """All stored incidents, the corrected ones with their new details."""
    new = corrections.select("id", F.col("details").alias("new_details"))
    details = F.coalesce("new_details", "details").alias("details")
    joined = stored.join(new, "id", "left")
    return joined.select(*(details if c == "details" else c for c in stored.columns))


PARSE_RUN_DATES_SQL = """
SELECT run_id, from_date, CAST(COALESCE(
  CASE WHEN regexp_full_match(from_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(from_date, '%Y-%m-%d') END,
  CASE WHEN regexp_full_match(from_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(from_date, '%d-%m-%Y') END,
  CASE WHEN regexp_full_match(from_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(from_date, '%Y/%m/%d') END,
  CASE WHEN regexp_full_match(from_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(from_date, '%d/%m/%Y') END
) AS DATE) AS from_day
FROM crawl_runs
"""

RUN_CUTOFFS_SQL = """
SELECT run_id, mode, CASE
  WHEN mode = 'minutes' THEN started_at - to_minutes(CAST(amount AS BIGINT))
  WHEN mode = 'hours' THEN started_at - to_hours(CAST(amount AS BIGINT))
  WHEN mode = 'days' THEN started_at - to_hours(CAST(amount AS BIGINT) * 24)
  WHEN mode = 'date' THEN CAST(CAST(COALESCE(
    CASE WHEN regexp_full_match(from_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(from_date, '%Y-%m-%d') END,
    CASE WHEN regexp_full_match(from_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(from_date, '%d-%m-%Y') END,
    CASE WHEN regexp_full_match(from_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(from_date, '%Y/%m/%d') END,
    CASE WHEN regexp_full_match(from_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(from_date, '%d/%m/%Y') END
  ) AS DATE) AS TIMESTAMP)
END AS cutoff
FROM crawl_runs
"""
