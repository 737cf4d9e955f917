"""The dashboard: one nested row per day, combining every report of that day.

Each part is computed for all days at once by its own report, reduced to
one row per day, and joined on ``day``; all joined frames hold one row per
calendar day, so the joins stay small whatever the data volume.  Every
report reads one hourly count cube of the incidents, checkpointed once, so
the table is scanned and shuffled once whatever filters the reports push
down.  The stored
analysis is the national one (it is keyed by date alone), and is null when
none is stored: building the dashboard never calls the analyzer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meldkamer.operators import reporting as R
from meldkamer.operators.common import day_spine

SERVICE_FIELDS = {"Ambulance": "ambulance", "Politie": "police", "Brandweer": "fire"}


def dashboard(incidents: DataFrame, stored_analyses: DataFrame, region: str | None = None) -> DataFrame:
    """One row per spine day: totals, trends, timeline, breakdown, hotspots, series, analysis."""
    incidents = R.hourly_cube(incidents).checkpoint()
    spine = day_spine(incidents)
    totals = R.daily_totals(incidents, region)
    trend = R.service_trend(incidents, region).groupBy("day").agg(
        *[
            F.first(
                F.when(F.col("service_type") == svc, F.struct("count", "trend")), ignorenulls=True
            ).alias(field)
            for svc, field in SERVICE_FIELDS.items()
        ]
    )
    per_service = (
        R.hourly_timeline(incidents, region)
        .groupBy("day", "service_type")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("hour_label", "count")))).alias("hours"))
    )
    timeline = per_service.groupBy("day").agg(
        F.map_from_entries(F.collect_list(F.struct("service_type", "hours"))).alias("timeline")
    )
    breakdown = R.category_breakdown(incidents, region).groupBy("day").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("service_type", "count")))).alias(
            "category_breakdown"
        )
    )
    hot = R.hotspots(incidents, region).groupBy("day").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "location", "incidents"))),
            lambda h: F.struct(h["location"].alias("location"), h["incidents"].alias("incidents")),
        ).alias("hotspots")
    )
    series = R.daily_series(incidents, region).groupBy("day").agg(
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.struct("date", "count", "ambulance_count", "police_count", "fire_count")
                )
            ),
            lambda p: F.struct(
                F.date_format(p["date"], "yyyy-MM-dd").alias("date"),
                p["count"].alias("count"),
                p["ambulance_count"].alias("ambulance_count"),
                p["police_count"].alias("police_count"),
                p["fire_count"].alias("fire_count"),
            ),
        ).alias("trend_data")
    )
    analysis = stored_analyses.select(
        F.col("date").alias("day"),
        F.struct(
            "date", "total_incidents", "summary", "recommendations", "highlights", "trends"
        ).alias("analysis"),
    )
    return (
        spine.join(totals, "day", "left")
        .join(trend, "day", "left")
        .join(timeline, "day", "left")
        .join(breakdown, "day", "left")
        .join(hot, "day", "left")
        .join(series, "day", "left")
        .join(analysis, "day", "left")
        .select(
            "day",
            F.coalesce(F.col("total_incidents"), F.lit(0)).cast("bigint").alias("total_incidents"),
            "ambulance",
            "police",
            "fire",
            "timeline",
            F.coalesce(F.col("category_breakdown"), F.create_map().cast("map<string,bigint>")).alias(
                "category_breakdown"
            ),
            F.coalesce(
                F.col("hotspots"), F.array().cast("array<struct<location:string,incidents:bigint>>")
            ).alias("hotspots"),
            "trend_data",
            "analysis",
        )
    )


def region_day_report(incidents: DataFrame, stored_analyses: DataFrame) -> DataFrame:
    """The dashboard of every region at once: one row per (spine day, region).

    Each row equals ``dashboard`` under that region's filter.  All parts come
    from one checkpointed hourly count cube and are keyed by ``(day, region)``;
    the (day, region) grid is generated per region from the table's day
    bounds, so regions are never joined with the calendar.
    """
    cube = R.hourly_cube(incidents).checkpoint()
    days = F.to_date(F.col("timestamp"))
    lo = cube.select(F.min(days)).scalar()
    hi = cube.select(F.max(days)).scalar()
    grid = cube.select("region").distinct().select("region", F.explode(F.sequence(lo, hi)).alias("day"))
    dated = cube.withColumn("day", days)
    n = F.col(R.WEIGHT)

    totals = dated.groupBy("day", "region").agg(F.sum(n).cast("bigint").alias("total_incidents"))
    trend = R.regional_service_trend(cube).groupBy("day", "region").agg(
        *[
            F.first(F.when(F.col("service_type") == svc, F.struct("count", "trend")), ignorenulls=True).alias(field)
            for svc, field in SERVICE_FIELDS.items()
        ]
    )
    hourly = (
        dated.where(F.col("service_type").isin(*SERVICE_FIELDS))
        .groupBy("day", "region", "service_type", F.hour("timestamp").alias("hour"))
        .agg(F.sum(n).alias("n"))
    )
    cells = (
        grid.select("day", "region", F.explode(F.array(*[F.lit(s) for s in SERVICE_FIELDS])).alias("service_type"))
        .select("day", "region", "service_type", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
        .join(hourly, ["day", "region", "service_type", "hour"], "left")
        .select(
            "day",
            "region",
            "service_type",
            F.format_string("%02d:00", F.col("hour")).alias("hour_label"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
        )
    )
    timeline = (
        cells.groupBy("day", "region", "service_type")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("hour_label", "count")))).alias("hours"))
        .groupBy("day", "region")
        .agg(F.map_from_entries(F.collect_list(F.struct("service_type", "hours"))).alias("timeline"))
    )
    breakdown = (
        dated.groupBy("day", "region", "service_type")
        .agg(F.sum(n).cast("bigint").alias("count"))
        .groupBy("day", "region")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("service_type", "count")))).alias("category_breakdown"))
    )
    per_day = dated.groupBy("day", "region").agg(
        F.sum(n).cast("bigint").alias("count"),
        *[
            F.sum(F.when(F.col("service_type") == svc, n).otherwise(0)).cast("bigint").alias(f"{field}_count")
            for svc, field in (("Ambulance", "ambulance"), ("Politie", "police"), ("Brandweer", "fire"))
        ],
    ).withColumnRenamed("day", "date")
    points = (
        grid.select("day", "region", F.explode(F.sequence(F.lit(7), F.lit(0), F.lit(-1))).alias("back"))
        .select("day", "region", F.date_sub(F.col("day"), F.col("back")).alias("date"))
        .join(per_day, ["date", "region"], "left")
    )
    series = points.groupBy("day", "region").agg(
        F.transform(
            F.array_sort(
                F.collect_list(F.struct("date", "count", "ambulance_count", "police_count", "fire_count"))
            ),
            lambda p: F.struct(
                F.date_format(p["date"], "yyyy-MM-dd").alias("date"),
                F.coalesce(p["count"], F.lit(0)).cast("bigint").alias("count"),
                p["ambulance_count"].alias("ambulance_count"),
                p["police_count"].alias("police_count"),
                p["fire_count"].alias("fire_count"),
            ),
        ).alias("trend_data")
    )
    analysis = stored_analyses.select(
        F.col("date").alias("day"),
        F.struct("date", "total_incidents", "summary", "recommendations", "highlights", "trends").alias("analysis"),
    )
    keys = ["day", "region"]
    total = F.coalesce(F.col("total_incidents"), F.lit(0)).cast("bigint")
    return (
        grid.join(totals, keys, "left")
        .join(trend, keys, "left")
        .join(timeline, keys, "left")
        .join(breakdown, keys, "left")
        .join(series, keys, "left")
        .join(analysis, "day", "left")
        .select(
            "day",
            "region",
            total.alias("total_incidents"),
            "ambulance",
            "police",
            "fire",
            "timeline",
            F.coalesce(F.col("category_breakdown"), F.create_map().cast("map<string,bigint>")).alias(
                "category_breakdown"
            ),
            F.when(total > 0, F.array(F.struct(F.col("region").alias("location"), total.alias("incidents"))))
            .otherwise(F.array().cast("array<struct<location:string,incidents:bigint>>"))
            .alias("hotspots"),
            "trend_data",
            "analysis",
        )
    )
