"""Forecast of the coming week's incidents, for planning crews.

Most regions see less than one incident of a service in an hour, so a cell's own
history says little.  Each service has a pattern of regions and one of hours; a
cell starts from the product of the two, and its own count moves it away from
there as far as the cells of that service really differ.  How far that is, is
estimated from all of them (a gamma prior on Poisson counts).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meldkamer.operators.common import MAIN_SERVICES, as_date, day_start, in_days, services_column

# Days that the forecast learns from, and days that it covers.
HISTORY_DAYS, FORECAST_DAYS = 56, 7
# A service's days with less than half or more than twice its median count say nothing
# about usual demand: outages of the collection, storms, large events.
UNUSUAL = 2.0


def usual_days(counts: DataFrame) -> DataFrame:
    """The days of each service whose total lies near the service's median."""
    totals = counts.groupBy("day", "service_type").agg(F.sum("n").alias("total"))
    median = totals.groupBy("service_type").agg(F.percentile_approx("total", 0.5).alias("median"))
    near = F.col("total").between(F.col("median") / UNUSUAL, F.col("median") * UNUSUAL)
    return totals.join(median, "service_type").where(near).select("day", "service_type")


def demand_forecast(incidents: DataFrame, last_day: str | dt.date, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Expected incidents per day, main service, region and hour of the week after ``last_day``.

    Later rows have no influence.  Every region known by then has all its hours;
    where nothing of a service happened on usual days, 0 is expected.
    """
    known = incidents.where(F.col("timestamp") < F.date_add(as_date(last_day), 1).cast("timestamp_ntz"))
    first = F.date_sub(as_date(last_day), history_days - 1).cast("timestamp_ntz")
    counts = (
        known.where((F.col("timestamp") >= first) & F.col("service_type").isin(*MAIN_SERVICES))
        .groupBy(F.to_date("timestamp").alias("day"), "service_type", "region", F.hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    usual = usual_days(counts)
    cells = counts.join(usual, ["day", "service_type"]).groupBy("service_type", "region", "hour").agg(F.sum("n").alias("n"))
    days = usual.groupBy("service_type").agg(F.count(F.lit(1)).alias("days"))
    totals = cells.groupBy("service_type").agg(F.sum("n").alias("of_service")).join(days, "service_type")

    grid = (
        known.select("region").distinct()
        .select("region", F.explode(services_column()).alias("service_type"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    )
    dense = (
        grid.join(totals, "service_type", "left")
        .join(cells.groupBy("service_type", "region").agg(F.sum("n").alias("of_region")), ["service_type", "region"], "left")
        .join(cells.groupBy("service_type", "hour").agg(F.sum("n").alias("of_hour")), ["service_type", "hour"], "left")
        .join(cells, ["service_type", "region", "hour"], "left")
        .fillna(0, ["n", "of_region", "of_hour"])
        .withColumn("pattern", F.coalesce(F.col("of_region") * F.col("of_hour") / F.col("of_service"), F.lit(0.0)))
    )
    # What the counts vary beyond chance, as a share of the pattern's square.
    n, pattern = F.col("n"), F.col("pattern")
    beyond = F.sum((n - pattern) * (n - pattern) - pattern) / F.nullif(F.sum(pattern * pattern), F.lit(0.0))
    spread = dense.groupBy("service_type").agg(F.greatest(F.coalesce(beyond, F.lit(0.0)), F.lit(1e-6)).alias("spread"))
    rate = pattern * (1 + F.col("spread") * n) / (1 + F.col("spread") * pattern)
    ahead = F.sequence(F.date_add(as_date(last_day), 1), F.date_add(as_date(last_day), FORECAST_DAYS))
    return dense.join(spread, "service_type").select(
        F.explode(ahead).alias("day"),
        "service_type",
        "region",
        "hour",
        # Rounded, so that the order in which tasks end leaves no trace.
        F.round(F.coalesce(rate / F.col("days"), F.lit(0.0)), 9).alias("expected"),
    )


def forecast_errors(forecast: DataFrame, incidents: DataFrame, last_day: str | dt.date) -> DataFrame:
    """Mean squared error per main service, of the forecast and of last week's average.

    Compares with what happened by now; use it once the forecast week is over.
    """
    cell = ["service_type", "region", "hour"]
    by_hour = incidents.select("timestamp", "service_type", "region", F.hour("timestamp").alias("hour"))
    ahead = F.date_add(day_start(last_day).cast("date"), FORECAST_DAYS)
    actual = (
        by_hour.where((F.col("timestamp") >= F.date_add(as_date(last_day), 1).cast("timestamp_ntz")) & (F.to_date("timestamp") <= ahead))
        .groupBy(F.to_date("timestamp").alias("day"), *cell).agg(F.count(F.lit(1)).alias("actual"))
    )
    before = in_days(by_hour, str(dt.date.fromisoformat(str(last_day)) - dt.timedelta(6)), last_day)
    average = before.groupBy(*cell).agg((F.count(F.lit(1)) / 7).alias("average"))
    compared = forecast.join(actual, ["day", *cell], "left").join(average, cell, "left").fillna(0, ["actual", "average"])
    return compared.groupBy("service_type").agg(
        F.avg(F.pow(F.col("expected") - F.col("actual"), 2)).alias("forecast_error"),
        F.avg(F.pow(F.col("average") - F.col("actual"), 2)).alias("average_error"),
    )
