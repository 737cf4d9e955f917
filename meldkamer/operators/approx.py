"""Cheap estimates over the whole history, in bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meldkamer.operators.common import MAIN_SERVICES, services_column, with_day


def approx_daily_unique_regions(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct regions per day from HyperLogLog++ sketches merged across tasks."""
    return (
        with_day(incidents)
        .groupBy("day")
        .agg(F.approx_count_distinct("region", rsd).cast("double").alias("approx_regions"))
    )


def approx_top_regions(incidents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest regions of the whole history.

    Region counts are partial-aggregated map-side, so each task holds one
    counter per region it saw and the shuffle carries one row per region and
    task; the top ``k`` is taken with a bounded per-partition heap.  The counts
    are exact, which is within any allowed error.
    """
    counts = incidents.groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.orderBy(F.desc("n"), F.asc("region"))
        .limit(k)
        .select("region", F.col("n").cast("double").alias("approx_count"))
    )


def approx_hourly_quantiles(incidents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of hourly counts per main service, zero hours included.

    The hour grid spans the table's first to last day and is generated from a
    one-row aggregate, so its size follows the calendar, not the data.
    """
    days = F.to_date(F.col("timestamp"))
    grid = (
        incidents.agg(F.min(days).alias("lo"), F.max(days).alias("hi"))
        .select(
            F.explode(
                F.sequence(
                    F.col("lo").cast("timestamp_ntz"),
                    F.date_add(F.col("hi"), 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 HOUR"),
                    F.expr("INTERVAL 1 HOUR"),
                )
            ).alias("hour_start")
        )
        .select("hour_start", F.explode(services_column()).alias("service_type"))
    )
    counts = (
        incidents.where(F.col("service_type").isin(*MAIN_SERVICES))
        .groupBy(F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour_start"), "service_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dense = grid.join(counts, ["hour_start", "service_type"], "left").select(
        "service_type", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.95], accuracy)
    return dense.groupBy("service_type").agg(q.alias("q")).select(
        "service_type", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95")
    )


APPROX_DAILY_UNIQUE_REGIONS_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, CAST(COUNT(DISTINCT region) AS DOUBLE) AS approx_regions
FROM incidents GROUP BY 1
"""

APPROX_TOP_REGIONS_SQL = """
SELECT region, CAST(n AS DOUBLE) AS approx_count FROM (
  SELECT region, COUNT(*) AS n FROM incidents GROUP BY 1 ORDER BY n DESC, region LIMIT 10)
"""
