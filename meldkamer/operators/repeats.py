"""The same kind of call at the same place, over the whole history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every Unicode white-space character, and the information separators.
_GAPS = r"(?U)[\s\x{1c}-\x{1f}]+"


def message_pattern(message: Column) -> Column:
    """A message's words in lower case, without those that hold a digit.

    Ride numbers, priorities and unit codes differ between calls of one kind.
    """
    words = F.filter(F.split(F.lower(message), _GAPS, -1), lambda w: (w != "") & ~w.rlike("[0-9]"))
    return F.array_join(words, " ")


def repeat_calls(incidents: DataFrame) -> DataFrame:
    """Message patterns that occur twice or more in one region and service."""
    return (
        incidents.withColumn("pattern", message_pattern(F.col("message")))
        .where("pattern != ''")
        .groupBy("region", "service_type", "pattern")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_distinct(F.to_date("timestamp")).alias("days"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .where("incidents >= 2")
    )
