"""Per-day, per-service profiles: the statistics an analyzer reads.

All profiles cover every day at once and take no region filter.  They are
aggregates keyed by ``(day, service_type)``; joins between them happen on the
already-aggregated frames, which Spark co-partitions on the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meldkamer.operators.common import with_day

SAMPLE_SIZE = 5
PEAK_HOURS = 3


def day_stats(incidents: DataFrame) -> DataFrame:
    """Per day: incident count and exact distinct region and service counts."""
    return (
        with_day(incidents)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("total_incidents"),
            F.count_distinct("region").alias("unique_regions"),
            F.count_distinct("service_type").alias("unique_services"),
        )
    )


DAY_STATS_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, COUNT(*) AS total_incidents,
       COUNT(DISTINCT region) AS unique_regions, COUNT(DISTINCT service_type) AS unique_services
FROM incidents GROUP BY 1
"""


def service_regions(incidents: DataFrame) -> DataFrame:
    """Per day and service: count and the sorted distinct regions touched."""
    return (
        with_day(incidents)
        .groupBy("day", "service_type")
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            F.array_sort(F.collect_set("region")).alias("regions"),
        )
    )


SERVICE_REGIONS_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, service_type, COUNT(*) AS incident_count,
       list_sort(list_distinct(list(region))) AS regions
FROM incidents GROUP BY 1, 2
"""


def hourly_distribution(incidents: DataFrame) -> DataFrame:
    """Sparse counts per day, service type and clock hour, busiest hours first."""
    return (
        with_day(incidents)
        .groupBy("day", "service_type", F.hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("day", "service_type", F.desc("count"), "hour")
    )


HOURLY_DISTRIBUTION_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, service_type, CAST(hour("timestamp") AS INTEGER) AS hour,
       COUNT(*) AS count
FROM incidents GROUP BY 1, 2, 3
"""


def regional_distribution(incidents: DataFrame) -> DataFrame:
    """Counts per day, service type and region, busiest regions first."""
    return (
        with_day(incidents)
        .groupBy("day", "service_type", "region")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("day", "service_type", F.desc("count"), "region")
    )


REGIONAL_DISTRIBUTION_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, service_type, region, COUNT(*) AS count
FROM incidents GROUP BY 1, 2, 3
"""


def sample_incidents(incidents: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """The ``n`` earliest incidents of each service on each day (not random).

    ``rn <= n`` with a literal bound becomes a window group limit: each map task
    keeps at most ``n`` rows per group before the shuffle, so even a service
    holding most of a day's rows sends only ``n`` rows per task.
    """
    order = Window.partitionBy("day", "service_type").orderBy(
        "timestamp", "service_type", "region", "message", "id"
    )
    return (
        with_day(incidents)
        .withColumn("rn", F.row_number().over(order))
        .where(F.col("rn") <= n)
        .select(
            "day",
            "service_type",
            F.col("rn").cast("int"),
            "id",
            "timestamp",
            "region",
            "message",
            "details",
        )
    )


SAMPLE_INCIDENTS_SQL = """
SELECT day, service_type, CAST(rn AS INTEGER) AS rn, id, "timestamp", region, message, details FROM (
  SELECT CAST("timestamp" AS DATE) AS day, *,
         row_number() OVER (PARTITION BY CAST("timestamp" AS DATE), service_type
                            ORDER BY "timestamp", service_type, region, message, id) AS rn
  FROM incidents) WHERE rn <= 5
"""


def peak_hours(incidents: DataFrame, k: int = PEAK_HOURS) -> DataFrame:
    """Up to ``k`` busiest clock hours per day and service, busiest first."""
    hourly = (
        with_day(incidents)
        .groupBy("day", "service_type", F.hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    rank = Window.partitionBy("day", "service_type").orderBy(F.desc("count"), F.asc("hour"))
    top = hourly.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
    return top.groupBy("day", "service_type").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "hour"))), lambda s: s["hour"]
        ).alias("peak_hours")
    )


PEAK_HOURS_SQL = """
SELECT day, service_type, list(hour ORDER BY rank) AS peak_hours FROM (
  SELECT day, service_type, hour,
         row_number() OVER (PARTITION BY day, service_type ORDER BY count DESC, hour) AS rank
  FROM (SELECT CAST("timestamp" AS DATE) AS day, service_type, CAST(hour("timestamp") AS INTEGER) AS hour,
               COUNT(*) AS count FROM incidents GROUP BY 1, 2, 3))
WHERE rank <= 3 GROUP BY 1, 2
"""


def _samples_by_service(incidents: DataFrame) -> DataFrame:
    samples = sample_incidents(incidents)
    sample = F.struct(
        F.col("timestamp"),
        F.col("service_type"),
        F.col("region"),
        F.col("message"),
        F.col("details"),
    )
    return samples.groupBy("day", "service_type").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("rn"), sample.alias("s")))),
            lambda x: x["s"],
        ).alias("samples")
    )


def service_clusters(incidents: DataFrame) -> DataFrame:
    """One profile per day and service: count, regions, earliest samples, peak hours."""
    regions = service_regions(incidents)
    return (
        regions.join(_samples_by_service(incidents), ["day", "service_type"], "left")
        .join(peak_hours(incidents), ["day", "service_type"], "left")
        .select("day", "service_type", "incident_count", "regions", "samples", "peak_hours")
    )


def samples_json(incidents: DataFrame) -> DataFrame:
    """Each day and service's samples as JSON text of five-field objects, in order."""
    packed = _samples_by_service(incidents).select(
        "day",
        "service_type",
        F.transform(
            "samples",
            lambda s: F.struct(
                F.date_format(s["timestamp"], "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
                s["service_type"].alias("service_type"),
                s["region"].alias("region"),
                s["message"].alias("message"),
                s["details"].alias("details"),
            ),
        ).alias("samples"),
    )
    return packed.select(
        "day", "service_type", F.to_json("samples", {"ignoreNullFields": "false"}).alias("samples")
    )
