"""Streaming dedupe of parsed incidents for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meldkamer.operators import pages as PG
from meldkamer.operators.common import KEY

OUTPUT_COLUMNS = (*KEY, "details", "raw_timestamp", "fetched_at")


def parsed_incident_stream(pages: DataFrame) -> DataFrame:
    """Incidents of a page stream, one row per sighting (copies of pages included)."""
    return PG.assemble_incidents(PG.parse_pages(pages, drop_copies=False))


def dedupe_stream(incidents: DataFrame) -> DataFrame:
    """Each key once over the whole stream, with no lateness limit.

    The state holds every key seen, across restarts (it lives in the
    checkpoint), which is what "however late it arrives" costs.
    """
    return incidents.dropDuplicates(list(KEY)).select(*OUTPUT_COLUMNS)


def dedupe_stream_within(incidents: DataFrame, horizon: str = "30 minutes") -> DataFrame:
    """Each key once, keeping state only for keys newer than the watermark.

    The watermark trails the newest incident time by ``horizon``; an unseen
    key older than that is dropped, and state for older keys is evicted.
    """
    event = F.col("timestamp").cast("timestamp")
    return (
        incidents.withColumn("event_time", event)
        .withWatermark("event_time", horizon)
        .dropDuplicates(["event_time", "service_type", "region", "message"])
        .select(*OUTPUT_COLUMNS)
    )


def start_parquet_sink(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to Parquet files with exactly-once file commits."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()
