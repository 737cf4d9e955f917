"""Small helpers shared by the operators: scope filters and the day spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The three services the dashboard reports, as stored in the feed.
MAIN_SERVICES = ("Ambulance", "Politie", "Brandweer")

# The identity of an incident: no two stored rows share it.
KEY = ("timestamp", "service_type", "region", "message")

# Listing order of incidents: oldest first, ties by the rest of the key, then id.
LISTING_ORDER = ("timestamp", "service_type", "region", "message", "id")


def as_date(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def day_start(value: str | dt.date) -> Column:
    """Midnight at the start of a day, as ``timestamp_ntz``."""
    return as_date(value).cast("timestamp_ntz")


def with_day(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumn("day", F.to_date(F.col(ts)))


def in_region(df: DataFrame, region: str | None) -> DataFrame:
    """Exact, case-sensitive region filter; ``None`` or ``''`` means no filter."""
    if region is None or region == "":
        return df
    return df.where(F.col("region") == F.lit(region))


def in_service(df: DataFrame, service: str | None) -> DataFrame:
    if service is None or service == "":
        return df
    return df.where(F.col("service_type") == F.lit(service))


def in_days(df: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Rows with ``first 00:00 <= timestamp < last + 1 day 00:00``.

    A range on the timestamp itself reaches the Parquet scan as pushed
    filters, so row groups outside the span are skipped.
    """
    lo = day_start(first)
    hi = F.date_add(as_date(last), 1).cast("timestamp_ntz")
    return df.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))


def day_spine(incidents: DataFrame) -> DataFrame:
    """Every date from the table's first to last day, one row each (column ``day``).

    The spine is generated from a one-row aggregate, so its size is bounded by
    the calendar span, not by the number of incidents.
    """
    days = F.to_date(F.col("timestamp"))
    return incidents.agg(F.min(days).alias("lo"), F.max(days).alias("hi")).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("day")
    )


def services_column() -> Column:
    return F.array(*[F.lit(s) for s in MAIN_SERVICES])


def running_totals(
    df: DataFrame, keys: list[str], order: str, totals: dict[str, tuple[str, str]], block: int = 4096
) -> DataFrame:
    """Running sums or maxima per ``keys`` in ``order`` (an integer column).

    ``totals`` maps each output column to ``(value column, "sum" or "max")``.
    Computed in two levels so no window holds more than ``block`` rows: a
    running total within fixed blocks of ``order``, plus the total of all
    earlier blocks, taken from a small per-block aggregate.  A key with a
    huge number of rows is thus spread over many tasks.
    """
    fns = {"sum": F.sum, "max": F.max}
    staged = df.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    inside = Window.partitionBy(*keys, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    for out, (value, how) in totals.items():
        staged = staged.withColumn(f"_in_{out}", fns[how](value).over(inside))
    offsets = staged.groupBy(*keys, "_block").agg(
        *[fns[how](value).alias(f"_blk_{out}") for out, (value, how) in totals.items()]
    )
    for out, (_, how) in totals.items():
        offsets = offsets.withColumn(f"_pre_{out}", fns[how](f"_blk_{out}").over(earlier))
    offsets = offsets.select(*keys, "_block", *[f"_pre_{out}" for out in totals])
    joined = staged.join(offsets, [*keys, "_block"], "left")
    for out, (_, how) in totals.items():
        inner, before = F.col(f"_in_{out}"), F.col(f"_pre_{out}")
        value = inner + F.coalesce(before, F.lit(0)) if how == "sum" else F.greatest(inner, F.coalesce(before, inner))
        joined = joined.withColumn(out, value)
    return joined.drop("_block", *[f"_in_{o}" for o in totals], *[f"_pre_{o}" for o in totals])


def running_total(
    df: DataFrame, keys: list[str], order: str, value: str, out: str, how: str = "sum", block: int = 4096
) -> DataFrame:
    """One running sum or maximum; see ``running_totals``."""
    return running_totals(df, keys, order, {out: (value, how)}, block)
