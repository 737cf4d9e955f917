"""Live figures per day and region while landed pages are ingested.

After every micro-batch, the figures of the days it touched are counted again from
the stored incidents and published.  Nothing is added up across batches, so neither
the size of the batches nor a restart changes the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meldkamer.plans.store import IncidentStore, stored_near
from meldkamer.sources.tables import path_exists
from meldkamer.streaming.counts import UpdateLog
from meldkamer.streaming.ingest import StreamIngest, start_stream_ingest

SERVICE_COUNTS = {"Ambulance": "ambulance_count", "Politie": "police_count", "Brandweer": "fire_count"}


def region_figures(incidents: DataFrame) -> DataFrame:
    """Totals per day and region; ``is_new`` tells incidents that the stream added."""
    return incidents.groupBy(F.to_date("timestamp").alias("day"), "region").agg(
        F.count(F.lit(1)).alias("total_incidents"),
        *(F.count_if(F.col("service_type") == service).alias(name) for service, name in SERVICE_COUNTS.items()),
        F.count_if("is_new").alias("new_incidents"),
        F.max("timestamp").alias("last_incident"),
    )


class RegionBoard:
    """An ingest that keeps the figures of every day and region current, below ``work_path``."""

    def __init__(self, ingest: StreamIngest, work_path: str) -> None:
        self.ingest = ingest
        self.work_path = work_path.rstrip("/")
        self.figures = UpdateLog(f"{self.work_path}/figures", ["day", "region"])

    @property
    def store(self) -> IncidentStore:
        return self.ingest.store

    def _first_id(self, spark: SparkSession) -> int:
        """The smallest id the stream can have given out, noted before it stores anything."""
        path = f"{self.work_path}/first_id"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            first = self.store.read().select((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id"))
            first.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).first()[0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first_id = self._first_id(spark)
        new = self.ingest.process(batch, batch_id)
        # The first batch publishes the days stored before the stream, too.
        self._publish(self.store.read() if batch_id == 0 else self._whole_days(new), first_id, batch_id)

    def _whole_days(self, rows: DataFrame) -> DataFrame:
        days = rows.select("day").distinct()
        ends = [F.col("day").cast("timestamp_ntz"), F.col("day").cast("timestamp_ntz") + F.expr("interval 1 day - interval 1 microsecond")]
        return stored_near(self.store, reduce(DataFrame.unionByName, [days.select(end.alias("timestamp")) for end in ends]))

    def _publish(self, incidents: DataFrame, first_id: int, batch_id: int) -> None:
        self.figures.publish(region_figures(incidents.withColumn("is_new", F.col("id") >= first_id)), batch_id)

    def finish(self, spark: SparkSession) -> None:
        """Stores the pages that still wait for earlier ones, and publishes all figures again."""
        if self.ingest.finish(spark):
            last = self.ingest.batch_counts(spark).select(F.max("batch_id")).first()[0]
            self._publish(self.store.read(), self._first_id(spark), last)


def start_region_board(pages: DataFrame, board: RegionBoard, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ingest and board on a stream of pages (default trigger: every minute)."""
    return start_stream_ingest(pages, board, checkpoint, trigger)
