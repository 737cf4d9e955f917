"""Which stretches of time the fetched listing pages cover without a gap.

A page lists incidents newest first, so it covers the time between its oldest
incident and the page before it, and a run's first page everything up to its
fetch.  Overlapping times are joined with running maxima, taken within each day
and then over the days before it, so no task sorts all pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _beyond(df: DataFrame, value: str, out: str, later: bool = False) -> DataFrame:
    """Adds the largest ``value`` of all rows that start earlier, or the smallest of those that start later."""
    day = F.to_date("start")
    pick, best = (F.min, F.least) if later else (F.max, F.greatest)
    rows = (1, Window.unboundedFollowing) if later else (Window.unboundedPreceding, -1)
    inside = pick(value).over(Window.partitionBy("_day").orderBy("start").rowsBetween(*rows))
    # One row per day of the calendar.
    days = df.groupBy(day.alias("_day")).agg(pick(value).alias("_of_day"))
    days = days.select("_day", pick("_of_day").over(Window.orderBy("_day").rowsBetween(*rows)).alias("_other_days"))
    staged = df.withColumn("_day", day).withColumn("_inside", inside).join(days, "_day")
    return staged.withColumn(out, best("_inside", "_other_days")).drop("_day", "_inside", "_other_days")


def page_spans(parsed: DataFrame) -> DataFrame:
    """The time that each page with incidents covers, from ``start`` to ``end``."""
    times = F.transform("incidents", lambda i: i["timestamp"])
    pages = parsed.select("run_id", "page_no", "fetched_at", F.array_min(times).alias("start"), F.array_max(times).alias("newest"))
    fetched = F.when(F.col("page_no") == 1, F.col("fetched_at"))
    own = F.struct("page_no", "start", F.greatest("newest", fetched).alias("end"))
    # Each page tells the next one where it starts; joining pages with themselves would parse all of them twice.
    following = F.struct((F.col("page_no") + 1).alias("page_no"), F.lit(None).cast("timestamp_ntz").alias("start"), F.col("start").alias("end"))
    return (
        pages.select("run_id", F.explode_outer(F.array(own, following)).alias("p"))
        .groupBy("run_id", "p.page_no")
        .agg(F.max("p.start").alias("start"), F.max("p.end").alias("end"))
        .where("start is not null")
    )


def collection_coverage(spans: DataFrame) -> DataFrame:
    """Stretches of covered time, with the pages and runs in each and the start of the next one.

    ``spans`` are those of ``page_spans``.  What overlaps or touches is one stretch.
    """
    starts = spans.groupBy("start").agg(F.max("end").alias("end"))
    reached = _beyond(starts, "end", "reached")
    first = reached.where("reached is null or start > reached").select("start")
    next_from = _beyond(first, "start", "next_from", later=True)
    # Each page belongs to the last stretch that starts at or before it.
    marked = starts.join(first.withColumn("first", F.col("start")), "start", "left")
    owner = _beyond(marked, "first", "earlier").select("start", F.coalesce("first", "earlier").alias("covered_from"))
    return (
        spans.join(owner, "start")
        .groupBy("covered_from")
        .agg(F.max("end").alias("covered_to"), F.count(F.lit(1)).alias("pages"), F.count_distinct("run_id").alias("runs"))
        .join(next_from.withColumnRenamed("start", "covered_from"), "covered_from")
        .select("covered_from", "covered_to", "pages", "runs", "next_from")
    )
