"""Continuous ingest of landed pages into the incident store.

Each micro-batch runs the batch ingest steps inside ``foreachBatch``: parse,
per-run lookback, first arrival, anti join against everything already
stored, append.  The store itself is the dedupe state, so a key is never
stored twice however late it arrives, and replaying a batch after a crash
appends nothing new.

Where a run's lookback ends shows only on the pages themselves, and pages do not
always land in their order.  A page therefore waits until all earlier pages of
its run have landed; what is stored then equals one batch over all pages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meldkamer.operators import ingest as IN
from meldkamer.operators import pages as PG
from meldkamer.plans.store import IncidentStore, stored_near
from meldkamer.session import configure, fresh_folder
from meldkamer.sources.tables import path_exists
from meldkamer.streaming.counts import UpdateLog


PARSED_COLUMNS = (*PG.PAGE_COLUMNS, "http_status", "has_table", "incidents")


class StreamIngest:
    """State and side tables of one continuous ingest, all below ``work_path``.

    ``crawl_runs`` may be a function: it is called for every batch, so runs
    started after the stream have their cutoffs too.  A page whose run misses an
    earlier one is stored when it is older than the newest page by ``patience``
    (such as ``1 hour``), or by ``finish``; without either it goes on waiting.
    """

    def __init__(
        self,
        store: IncidentStore,
        crawl_runs: DataFrame | Callable[[], DataFrame],
        work_path: str,
        patience: str | None = None,
    ) -> None:
        self.store = store
        self.crawl_runs = crawl_runs
        self.work_path = work_path.rstrip("/")
        self.patience = patience

    @property
    def runs(self) -> UpdateLog:
        """Per run: ``landed``, the page up to which all have landed, and ``stop_page``, if it is known."""
        return UpdateLog(f"{self.work_path}/runs", ["run_id"])

    @property
    def counts_path(self) -> str:
        return f"{self.work_path}/batch_counts"

    def _waiting_path(self, batch_id: int) -> str:
        return f"{self.work_path}/batches/{batch_id}/waiting"

    def _landed(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """This batch's pages and those that wait; a page that holds nothing to parse has no incidents."""
        parsed = PG.parse_pages(batch).select(*PARSED_COLUMNS)
        others = batch.where("http_status is null or http_status != 200 or html is null").select(
            *PG.PAGE_COLUMNS, "http_status", F.lit(False).alias("has_table"), F.lit(None).cast(parsed.schema["incidents"].dataType).alias("incidents")
        )
        path = f"{self.work_path}/batches/{batch_id}/parsed"
        parsed.unionByName(others.dropDuplicates(["run_id", "page_no"])).write.mode("overwrite").parquet(path)
        landed = batch.sparkSession.read.parquet(path)
        before = self._waiting_path(batch_id - 1)
        return landed.unionByName(batch.sparkSession.read.parquet(before)) if path_exists(batch.sparkSession, before) else landed

    def _in_order(self, landed: DataFrame, known: DataFrame | None) -> DataFrame:
        """Per run of ``landed``, the page up to which all have landed by now."""
        pages = landed.select("run_id", "page_no").distinct()
        pages = pages.withColumn("before", F.lit(0)) if known is None else pages.join(
            known.select("run_id", F.col("landed").alias("before")), "run_id", "left"
        ).fillna(0, ["before"])
        place = F.row_number().over(Window.partitionBy("run_id").orderBy("page_no"))
        later = pages.where("page_no > before").withColumn("next", F.col("before") + place).where("page_no = next")
        reached = later.groupBy("run_id").agg(F.max("page_no").alias("reached"))
        return pages.select("run_id", "before").distinct().join(reached, "run_id", "left").select(
            "run_id", F.coalesce("reached", "before").alias("landed")
        )

    def _stops(self, ready: DataFrame, known: DataFrame | None) -> DataFrame:
        crawl_runs = self.crawl_runs() if callable(self.crawl_runs) else self.crawl_runs
        found = IN.run_stop_pages(PG.page_summary(ready), crawl_runs)
        if known is not None:
            found = found.unionByName(known.where("stop_page is not null").select("run_id", "stop_page"))
        return found.groupBy("run_id").agg(F.min("stop_page").alias("stop_page"))

    def _fresh(self, incidents: DataFrame, stored: DataFrame) -> DataFrame:
        return IN.not_stored(IN.first_arrivals(incidents), stored).select(
            *IN.KEY,
            F.array_join("details", "\n").alias("details"),
            "raw_timestamp",
            F.to_date("timestamp").alias("day"),
        )

    def finish(self, spark: SparkSession) -> bool:
        """Stores the pages that still wait, if any; call it when no earlier page of their runs will land any more."""
        last = self.batch_counts(spark).select(F.max("batch_id")).first()[0]
        waiting = spark.read.parquet(self._waiting_path(last))
        if waiting.isEmpty():
            return False
        stops = self._stops(waiting, self.runs.current(spark))
        kept = waiting.join(stops, "run_id", "left").where("stop_page is null or page_no <= stop_page")
        incidents = PG.assemble_incidents(kept)
        path = fresh_folder(spark, "waited")
        self._fresh(incidents, stored_near(self.store, incidents)).write.parquet(path)
        self.store.append(spark.read.parquet(path))
        return True

    def process(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Stores what the batch and the pages that waited for it add, and returns these rows."""
        spark = batch.sparkSession
        configure(spark)
        landed = self._landed(batch, batch_id)
        # A replayed batch never reads what it published itself.
        known = self.runs.current(spark, upto=batch_id - 1)
        in_order = self._in_order(landed, known)
        due = F.col("page_no") <= F.col("landed")
        if self.patience:
            newest = landed.select(F.max("fetched_at")).scalar()
            due = due | (F.col("fetched_at") < newest - F.expr(f"interval {self.patience}"))
        split = landed.join(in_order, "run_id").withColumn("due", due)
        split.where("not due").select(*PARSED_COLUMNS).write.mode("overwrite").parquet(self._waiting_path(batch_id))
        ready = split.where("due").select(*PARSED_COLUMNS)

        stops = self._stops(ready, known)
        self.runs.publish(in_order.join(stops, "run_id", "left"), batch_id)
        state = spark.read.parquet(f"{self.runs.path}/updates/batch_id={batch_id}").select("run_id", "stop_page")

        kept = ready.join(state, "run_id").where("stop_page is null or page_no <= stop_page").drop("stop_page")
        incidents = PG.assemble_incidents(kept)
        stored = stored_near(self.store, incidents)
        fresh = self._fresh(incidents, stored)
        new_path = f"{self.work_path}/batches/{batch_id}/new"
        # A replayed batch keeps the rows it found at first, so its counts stay
        # true, and appends those that the stopped attempt did not.
        replayed = path_exists(spark, f"{new_path}/_SUCCESS")
        if not replayed:
            fresh.write.mode("overwrite").parquet(new_path)
        new = spark.read.parquet(new_path)
        if replayed:
            missing_path = f"{self.work_path}/batches/{batch_id}/missing"
            IN.not_stored(new, stored).write.mode("overwrite").parquet(missing_path)
            self.store.append(spark.read.parquet(missing_path))
        else:
            self.store.append(new)
        counts = spark.createDataFrame(
            [(batch_id,)], "batch_id bigint"
        ).select(
            "batch_id",
            F.lit(incidents.count()).cast("bigint").alias("processed"),
            F.lit(new.count()).cast("bigint").alias("new"),
        )
        counts.write.mode("overwrite").parquet(f"{self.counts_path}/batch_id={batch_id}")
        return new

    def batch_counts(self, spark: SparkSession) -> DataFrame:
        """Incidents processed and newly stored per micro-batch."""
        return spark.read.parquet(self.counts_path)


def start_stream_ingest(
    pages: DataFrame,
    job,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start continuous ingest of a page stream (default trigger: every minute).

    ``job`` is a ``StreamIngest``, or anything that processes batches around one.
    """
    writer = pages.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "1 minute"}))
    return writer.start()
