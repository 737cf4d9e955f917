"""Episodes with far more calls than usual, such as storms or riots.

An hour is compared with the same clock hour of the week before it and of the week
after it, so a slow change of demand is no surge.  Incidents are counted per hour
once; all further steps work on these counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A surge hour has at least this many incidents, and three times the daily average of
# the busier neighbouring week at 7 * incidents >= 3 * week.
LEAST_INCIDENTS, TIMES_USUAL = 5, 3


def hourly_area_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per service and clock hour (counted from 1970), for each region and, as null, the whole country."""
    hour = F.unix_date(F.to_date("timestamp")) * 24 + F.hour("timestamp")
    by_region = incidents.groupBy("region", "service_type", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    country = by_region.groupBy("service_type", "hour").agg(F.sum("n").alias("n"))
    return by_region.unionByName(country.withColumn("region", F.lit(None).cast("string")))


def surge_episodes(incidents: DataFrame) -> DataFrame:
    """Unbroken runs of surge hours per area and service; ``usual`` is what those hours bring otherwise."""
    # Never null, so that the country joins like a region.
    area = F.concat(F.when(F.col("region").isNull(), "").otherwise("="), F.coalesce("region", F.lit("")))
    counts = hourly_area_counts(incidents).select(area.alias("area"), "service_type", "hour", "n")
    days = F.explode(F.array_except(F.sequence(F.lit(-7), F.lit(7)), F.array(F.lit(0))))
    shifted = counts.select("area", "service_type", "hour", "n", days.alias("days"))
    weeks = shifted.groupBy("area", "service_type", (F.col("hour") + 24 * F.col("days")).alias("hour")).agg(
        F.greatest(*(F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)) for side in (F.col("days") > 0, F.col("days") < 0))).alias("week")
    )
    candidates = counts.where(F.col("n") >= LEAST_INCIDENTS).join(weeks, ["area", "service_type", "hour"], "left").fillna(0, ["week"])
    surges = candidates.where(7 * F.col("n") >= TIMES_USUAL * F.col("week"))
    # Hours in a row keep their distance to their place in the list.
    place = F.row_number().over(Window.partitionBy("area", "service_type").orderBy("hour"))

    def time(hour):
        return (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour)).cast("timestamp_ntz")

    return (
        surges.withColumn("run", F.col("hour") - place)
        .groupBy("area", "service_type", "run")
        .agg(F.min("hour").alias("first"), F.max("hour").alias("last"), F.sum("n").alias("incidents"), (F.sum("week") / 7).alias("usual"))
        .select(
            F.when(F.col("area") != "", F.substr("area", F.lit(2))).alias("region"),
            "service_type",
            time(F.col("first")).alias("start_time"),
            time(F.col("last") + 1).alias("end_time"),
            "incidents",
            "usual",
        )
    )
