"""Live counts behind the dashboard, kept current as stored incidents arrive.

A stateful streaming aggregate emits the changed counts of each micro-batch
(update mode).  ``foreachBatch`` writes them as that batch's partition of an
update log; the current table is the latest row per key.  A replayed batch
overwrites its own partition, so the log never double counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meldkamer.sources.tables import path_exists


def hourly_counts(incidents: DataFrame) -> DataFrame:
    """Tumbling one-hour windows per service and region (no lateness limit)."""
    return (
        incidents.groupBy(F.window("timestamp", "1 hour"), "service_type", "region")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "service_type",
            "region",
            "count",
        )
    )


def service_day_counts(incidents: DataFrame) -> DataFrame:
    """Per-day, per-service counts (no lateness limit)."""
    return incidents.groupBy(F.to_date("timestamp").alias("day"), "service_type").agg(
        F.count(F.lit(1)).alias("count")
    )


class UpdateLog:
    """A table kept current from update-mode micro-batches.

    Batch N lands in ``updates/batch_id=N``.  Every ``compact_every`` batches the
    current table is written as ``snapshots/upto=N``.  Reads take the latest
    snapshot and the few later batches by their names, so no read lists or opens
    older ones, however long the stream runs.  Every batch has to be published.
    """

    def __init__(self, path: str, keys: list[str], compact_every: int = 50) -> None:
        self.path = path.rstrip("/")
        self.keys = keys
        self.compact_every = compact_every

    def _batch(self, batch_id: int) -> str:
        return f"{self.path}/updates/batch_id={batch_id}"

    def _snapshot(self, number: int) -> str:
        return f"{self.path}/snapshots/upto={(number + 1) * self.compact_every - 1}"

    def publish(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(self._batch(batch_id))
        if (batch_id + 1) % self.compact_every == 0:
            current = self.current(updates.sparkSession, upto=batch_id)
            current.write.mode("overwrite").parquet(self._snapshot(batch_id // self.compact_every))

    def _snapshots(self, spark: SparkSession, most: int | None) -> int:
        """How many whole snapshots there are (at most ``most``), found by halving."""

        def there(number: int) -> bool:
            return path_exists(spark, f"{self._snapshot(number)}/_SUCCESS")

        if most is None:
            most = 1
            while there(most - 1):
                most *= 2
        low, high = 0, most
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if there(middle) else (low, middle)
        return low

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        """The latest published row of every key (as of batch ``upto`` when given); None before the first batch."""
        # The snapshot that ends with ``upto`` itself may be in the making.
        whole = self._snapshots(spark, None if upto is None else max(upto, 0) // self.compact_every)
        batch = whole * self.compact_every
        paths = []
        while (upto is None or batch <= upto) and path_exists(spark, f"{self._batch(batch)}/_SUCCESS"):
            paths.append((batch, self._batch(batch)))
            batch += 1
        if whole:
            paths.append((-1, self._snapshot(whole - 1)))
        if not paths:
            return None
        parts = [spark.read.parquet(path).withColumn("batch_id", F.lit(number)) for number, path in paths]
        latest = Window.partitionBy(*self.keys).orderBy(F.desc("batch_id"))
        ranked = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(latest))
        return ranked.where("rank = 1").drop("rank", "batch_id")


def start_live_counts(
    counts: DataFrame, log: UpdateLog, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(log.publish)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()
