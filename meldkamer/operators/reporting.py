"""Dashboard reports over the incident table, computed for every day at once.

Each report takes the whole incident table and an optional region and returns
rows for all days; a single day's dashboard is a filter on ``day``.  Counts are
aggregated first (partial aggregation happens map-side), and only the small
aggregated frames are joined to dense spines of days, services and hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meldkamer.functions.trend import trend_label
from meldkamer.operators.common import (
    MAIN_SERVICES,
    day_spine,
    in_days,
    in_region,
    running_totals,
    services_column,
    with_day,
)


WEIGHT = "n"


def _rows(df: DataFrame):
    """Number of incidents a group stands for: rows, or the sum of ``n`` on a count cube."""
    if WEIGHT in df.columns:
        return F.sum(WEIGHT).cast("bigint")
    return F.count(F.lit(1))


def _weight(df: DataFrame):
    return F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1)


def hourly_cube(incidents: DataFrame) -> DataFrame:
    """Incident counts per clock hour, service type and region.

    Every day-level report can read this cube instead of the incidents: its
    ``timestamp`` is the hour start and ``n`` the number of incidents.  It is a
    single aggregate with map-side partial counts, far smaller than the table,
    and a plan that feeds several reports from it scans the incidents once.
    """
    return incidents.groupBy(
        F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("timestamp"), "service_type", "region"
    ).agg(F.count(F.lit(1)).alias(WEIGHT))


def daily_totals(incidents: DataFrame, region: str | None = None) -> DataFrame:
    """Incidents of every service per day, optionally for one region."""
    return (
        with_day(in_region(incidents, region))
        .groupBy("day")
        .agg(_rows(incidents).alias("total_incidents"))
    )


DAILY_TOTALS_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, COUNT(*) AS total_incidents
FROM incidents GROUP BY 1
"""


def category_breakdown(incidents: DataFrame, region: str | None = None) -> DataFrame:
    """Incidents per day and service type, services outside the main three included."""
    return (
        with_day(in_region(incidents, region))
        .groupBy("day", "service_type")
        .agg(_rows(incidents).alias("count"))
    )


CATEGORY_BREAKDOWN_SQL = """
SELECT CAST("timestamp" AS DATE) AS day, service_type, COUNT(*) AS count
FROM incidents GROUP BY 1, 2
"""


def _main_service_counts(incidents: DataFrame, region: str | None, extra=()) -> DataFrame:
    scoped = in_region(incidents, region).where(F.col("service_type").isin(*MAIN_SERVICES))
    return (
        with_day(scoped)
        .groupBy("day", *extra, "service_type")
        .agg(_rows(incidents).alias("count"))
    )


def _previous_week(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per day and ``keys``: the sum of counts over the seven days before it.

    Each day's count is copied to the seven days that follow it and summed
    there: a plain aggregate over seven times the (already aggregated) counts,
    with no window and no ordering.
    """
    shifted = counts.select(
        "day", *keys, "count", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("shift")
    ).select(F.date_add("day", F.col("shift")).alias("day"), *keys, "count")
    return shifted.groupBy("day", *keys).agg(F.sum("count").alias("previous_count"))


def _with_trend(dense: DataFrame, counts: DataFrame, keys: list[str]) -> DataFrame:
    previous = _previous_week(counts, keys)
    return (
        dense.join(previous, ["day", *keys], "left")
        .withColumn("previous_count", F.coalesce(F.col("previous_count"), F.lit(0)).cast("bigint"))
        .withColumn("trend", trend_label(F.col("count"), F.col("previous_count")))
    )


def service_trend(incidents: DataFrame, region: str | None = None) -> DataFrame:
    """Each main service's count per day and its change against the previous week.

    The spine runs over the whole table's days (before the region filter).  The
    7-day sum comes from shifting each day's counts forward (``_previous_week``).
    """
    grid = day_spine(incidents).select("day", F.explode(services_column()).alias("service_type"))
    counts = _main_service_counts(incidents, region)
    dense = grid.join(counts, ["day", "service_type"], "left").select(
        "day", "service_type", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )
    return _with_trend(dense, counts, ["service_type"]).select(
        "day", "service_type", "count", "previous_count", "trend"
    )


def regional_service_trend(incidents: DataFrame) -> DataFrame:
    """The service trend of every region at once, '' included.

    One row per (spine day, region, main service).  The grid is generated per
    region from the table's day bounds (a scalar subquery), so no join of the
    regions with the calendar is needed.
    """
    days = F.to_date(F.col("timestamp"))
    lo = incidents.select(F.min(days)).scalar()
    hi = incidents.select(F.max(days)).scalar()
    grid = (
        incidents.select("region")
        .distinct()
        .select("region", F.explode(F.sequence(lo, hi)).alias("day"))
        .select("day", "region", F.explode(services_column()).alias("service_type"))
    )
    counts = _main_service_counts(incidents, None, extra=("region",))
    dense = grid.join(counts, ["day", "region", "service_type"], "left").select(
        "day",
        "region",
        "service_type",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
    return _with_trend(dense, counts, ["region", "service_type"]).select(
        "day", "region", "service_type", "count", "previous_count", "trend"
    )


def hourly_timeline(incidents: DataFrame, region: str | None = None) -> DataFrame:
    """Zero-filled counts per spine day, main service and clock hour: 72 rows a day."""
    grid = (
        day_spine(incidents)
        .select("day", F.explode(services_column()).alias("service_type"))
        .select("day", "service_type", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    )
    counts = _main_service_counts(
        incidents.withColumn("hour", F.hour("timestamp")), region, extra=("hour",)
    )
    return grid.join(counts, ["day", "hour", "service_type"], "left").select(
        "day",
        "service_type",
        F.format_string("%02d:00", F.col("hour")).alias("hour_label"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def daily_series(incidents: DataFrame, region: str | None = None) -> DataFrame:
    """For each spine day D, eight points E = D-7 .. D with totals and service sums.

    ``count`` is 0 on an empty day, while the three service sums are null there;
    on a day with incidents a missing service counts 0.
    """
    w = _weight(incidents)
    per_day = (
        with_day(in_region(incidents, region))
        .groupBy("day")
        .agg(
            _rows(incidents).alias("count"),
            F.sum(F.when(F.col("service_type") == "Ambulance", w).otherwise(0)).cast("bigint").alias("ambulance_count"),
            F.sum(F.when(F.col("service_type") == "Politie", w).otherwise(0)).cast("bigint").alias("police_count"),
            F.sum(F.when(F.col("service_type") == "Brandweer", w).otherwise(0)).cast("bigint").alias("fire_count"),
        )
        .withColumnRenamed("day", "date")
    )
    points = day_spine(incidents).select(
        "day", F.explode(F.sequence(F.lit(7), F.lit(0), F.lit(-1))).alias("back")
    ).select("day", F.date_sub(F.col("day"), F.col("back")).alias("date"))
    return points.join(per_day, "date", "left").select(
        "day",
        "date",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "ambulance_count",
        "police_count",
        "fire_count",
    )


def hotspots(incidents: DataFrame, region: str | None = None, k: int | None = 5) -> DataFrame:
    """The ``k`` busiest regions of each day (all for None), ties by region name (code point order).

    The rank filter is a literal bound, so Spark plans it as a window group
    limit and drops losing rows before they are sorted.
    """
    counts = (
        with_day(in_region(incidents, region))
        .groupBy("day", "region")
        .agg(_rows(incidents).alias("incidents"))
    )
    rank = Window.partitionBy("day").orderBy(F.desc("incidents"), F.asc("region"))
    return (
        counts.withColumn("rank", F.row_number().over(rank))
        .where(F.lit(True) if k is None else F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), F.col("region").alias("location"), "incidents")
    )


HOTSPOTS_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, region AS location, incidents FROM (
  SELECT day, region, incidents,
         row_number() OVER (PARTITION BY day ORDER BY incidents DESC, region ASC) AS rank
  FROM (SELECT CAST("timestamp" AS DATE) AS day, region, COUNT(*) AS incidents
        FROM incidents GROUP BY 1, 2)
) WHERE rank <= 5
"""


def span_totals(
    incidents: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    region: str | None = None,
) -> DataFrame:
    """Count per service type over a span of days, with each service's share."""
    counts = (
        in_region(in_days(incidents, first, last), region)
        .groupBy("service_type")
        .agg(_rows(incidents).alias("count"))
    )
    # The denominator is a scalar subquery over the per-service counts.
    total = counts.select(F.sum("count")).scalar()
    return counts.select(
        "service_type",
        "count",
        (F.col("count").cast("double") / total.cast("double")).alias("share"),
    )


SPAN_TOTALS_SQL = """
SELECT service_type, count, CAST(count AS DOUBLE) / SUM(count) OVER () AS share FROM (
  SELECT service_type, COUNT(*) AS count FROM incidents
  WHERE "timestamp" >= TIMESTAMP '2025-04-01 00:00:00' AND "timestamp" < TIMESTAMP '2025-05-01 00:00:00'
  GROUP BY 1)
"""


def span_hourly_profile(
    incidents: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    region: str | None = None,
) -> DataFrame:
    """Counts per service type and clock hour over a span of days (sparse)."""
    return (
        in_region(in_days(incidents, first, last), region)
        .groupBy("service_type", F.hour("timestamp").alias("hour"))
        .agg(_rows(incidents).alias("count"))
    )


SPAN_HOURLY_PROFILE_SQL = """
SELECT service_type, CAST(hour("timestamp") AS INTEGER) AS hour, COUNT(*) AS count
FROM incidents
WHERE "timestamp" >= TIMESTAMP '2025-03-01 00:00:00' AND "timestamp" < TIMESTAMP '2025-06-01 00:00:00'
GROUP BY 1, 2
"""


def empty_days(incidents: DataFrame) -> DataFrame:
    """Days inside the history with no stored incident, and the length of each gap.

    Each spine day learns the last day with incidents at or before it and the
    first one at or after it, as running maxima in both directions (computed
    in blocks, see ``running_totals``); an empty day's gap is the distance
    between the two, minus one.
    """
    seen = with_day(incidents).select("day").distinct().withColumn("seen", F.lit(True))
    spine = day_spine(incidents).join(seen, "day", "left").select(
        "day",
        F.unix_date("day").alias("ord"),
        (-F.unix_date("day")).alias("rev"),
        F.coalesce(F.col("seen"), F.lit(False)).alias("seen"),
    )
    marked = spine.withColumn("seen_ord", F.when(F.col("seen"), F.col("ord"))).withColumn(
        "seen_rev", F.when(F.col("seen"), F.col("rev"))
    )
    walked = running_totals(marked, [], "ord", {"prev": ("seen_ord", "max")})
    walked = running_totals(walked, [], "rev", {"next_rev": ("seen_rev", "max")})
    return walked.where(~F.col("seen")).select(
        "day", (-F.col("next_rev") - F.col("prev") - 1).cast("int").alias("gap_days")
    )


EMPTY_DAYS_SQL = """
WITH d AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM incidents),
spine AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS day),
e AS (SELECT day FROM spine WHERE day NOT IN (SELECT day FROM d)),
g AS (SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS grp FROM e)
SELECT day, CAST(COUNT(*) OVER (PARTITION BY grp) AS INTEGER) AS gap_days FROM g
"""


def region_list(incidents: DataFrame) -> DataFrame:
    """Every region name in the history, '' included, in code point order."""
    return incidents.select("region").distinct().orderBy("region")


REGION_LIST_SQL = "SELECT DISTINCT region FROM incidents ORDER BY region"


def time_labels(incidents: DataFrame) -> DataFrame:
    """Day key, clock hour, ``HH:00`` label and long English date of each incident."""
    ts = F.col("timestamp")
    return incidents.select(
        "id",
        F.to_date(ts).alias("day"),
        F.hour(ts).alias("hour"),
        F.date_format(ts, "HH:00").alias("hour_label"),
        F.date_format(ts, "MMMM dd, yyyy").alias("long_date"),
    )


TIME_LABELS_SQL = """
SELECT id, CAST("timestamp" AS DATE) AS day, CAST(hour("timestamp") AS INTEGER) AS hour,
       strftime("timestamp", '%H:00') AS hour_label, strftime("timestamp", '%B %d, %Y') AS long_date
FROM incidents
"""


_SPINE_SQL = """
d AS (SELECT CAST("timestamp" AS DATE) AS day, * FROM incidents),
spine AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS day),
svc AS (SELECT unnest(['Ambulance', 'Politie', 'Brandweer']) AS service_type)"""

SERVICE_TREND_SQL = f"""
WITH {_SPINE_SQL},
c AS (SELECT day, service_type, COUNT(*) AS n FROM d GROUP BY 1, 2),
g AS (
  SELECT s.day, v.service_type, COALESCE(c.n, 0) AS count,
         COALESCE((SELECT SUM(c2.n) FROM c c2 WHERE c2.service_type = v.service_type
                   AND c2.day >= s.day - 7 AND c2.day < s.day), 0) AS previous_count
  FROM spine s CROSS JOIN svc v LEFT JOIN c ON c.day = s.day AND c.service_type = v.service_type),
p AS (SELECT *, (CAST(count AS DOUBLE) - base) / base * 100.0 AS pct
      FROM (SELECT *, CASE WHEN previous_count > 0 THEN CAST(previous_count AS DOUBLE) / 7.0 ELSE 1.0 END AS base FROM g))
SELECT day, service_type, CAST(count AS BIGINT) AS count, CAST(previous_count AS BIGINT) AS previous_count,
       CASE WHEN pct = 0 THEN 'Stable'
            WHEN pct > 0 THEN '+' || CAST(CAST(round_even(abs(pct), 0) AS BIGINT) AS VARCHAR) || '%'
            ELSE '-' || CAST(CAST(round_even(abs(pct), 0) AS BIGINT) AS VARCHAR) || '%' END AS trend
FROM p
"""

HOURLY_TIMELINE_SQL = f"""
WITH {_SPINE_SQL},
h AS (SELECT unnest(range(0, 24)) AS hour),
c AS (SELECT day, service_type, hour("timestamp") AS hour, COUNT(*) AS n FROM d GROUP BY 1, 2, 3)
SELECT s.day, v.service_type, lpad(CAST(h.hour AS VARCHAR), 2, '0') || ':00' AS hour_label,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS count
FROM spine s CROSS JOIN svc v CROSS JOIN h
LEFT JOIN c ON c.day = s.day AND c.service_type = v.service_type AND c.hour = h.hour
"""

DAILY_SERIES_SQL = f"""
WITH {_SPINE_SQL},
k AS (SELECT unnest(range(0, 8)) AS back),
a AS (SELECT day, COUNT(*) AS n,
             SUM(CASE WHEN service_type = 'Ambulance' THEN 1 ELSE 0 END) AS amb,
             SUM(CASE WHEN service_type = 'Politie' THEN 1 ELSE 0 END) AS pol,
             SUM(CASE WHEN service_type = 'Brandweer' THEN 1 ELSE 0 END) AS fire
      FROM d GROUP BY 1)
SELECT s.day, CAST(s.day - CAST(k.back AS INTEGER) AS DATE) AS date, CAST(COALESCE(a.n, 0) AS BIGINT) AS count,
       CAST(a.amb AS BIGINT) AS ambulance_count, CAST(a.pol AS BIGINT) AS police_count,
       CAST(a.fire AS BIGINT) AS fire_count
FROM spine s CROSS JOIN k LEFT JOIN a ON a.day = s.day - CAST(k.back AS INTEGER)
"""

REGIONAL_SERVICE_TREND_SQL = f"""
WITH {_SPINE_SQL},
r AS (SELECT DISTINCT region FROM incidents),
c AS (SELECT day, region, service_type, COUNT(*) AS n FROM d GROUP BY 1, 2, 3),
g AS (
  SELECT s.day, r.region, v.service_type, COALESCE(c.n, 0) AS count,
         COALESCE((SELECT SUM(c2.n) FROM c c2 WHERE c2.region = r.region AND c2.service_type = v.service_type
                   AND c2.day >= s.day - 7 AND c2.day < s.day), 0) AS previous_count
  FROM spine s CROSS JOIN r CROSS JOIN svc v
  LEFT JOIN c ON c.day = s.day AND c.region = r.region AND c.service_type = v.service_type),
p AS (SELECT *, (CAST(count AS DOUBLE) - base) / base * 100.0 AS pct
      FROM (SELECT *, CASE WHEN previous_count > 0 THEN CAST(previous_count AS DOUBLE) / 7.0 ELSE 1.0 END AS base FROM g))
SELECT day, region, service_type, CAST(count AS BIGINT) AS count, CAST(previous_count AS BIGINT) AS previous_count,
       CASE WHEN pct = 0 THEN 'Stable'
            WHEN pct > 0 THEN '+' || CAST(CAST(round_even(abs(pct), 0) AS BIGINT) AS VARCHAR) || '%'
            ELSE '-' || CAST(CAST(round_even(abs(pct), 0) AS BIGINT) AS VARCHAR) || '%' END AS trend
FROM p
"""
