"""String lists as columns: to and from JSON text, and joined for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("timestamp", T.StringType()),
            T.StructField("service_type", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("message", T.StringType()),
            T.StructField("details", T.StringType()),
        ]
    )
)


def list_to_json(items: Column) -> Column:
    """A string list as JSON array text (null stays null)."""
    return F.to_json(items)


def list_from_json(text: Column) -> Column:
    """JSON array text as a string list; escapes are decoded, invalid text gives null."""
    return F.from_json(text, T.ArrayType(T.StringType()))


def join_lines(items: Column) -> Column:
    """Detail lines joined by newlines, as stored ('' for an empty list)."""
    return F.array_join(items, "\n")


def join_names(items: Column) -> Column:
    """Names joined by ``", "`` for display."""
    return F.array_join(items, ", ")


def unpack_samples(text: Column) -> Column:
    """Sample JSON text back to a list of five-field records with a naive timestamp."""
    parsed = F.from_json(text, SAMPLE_TYPE)
    return F.transform(
        parsed,
        lambda s: F.struct(
            F.to_timestamp_ntz(s["timestamp"], F.lit("yyyy-MM-dd HH:mm:ss")).alias("timestamp"),
            s["service_type"].alias("service_type"),
            s["region"].alias("region"),
            s["message"].alias("message"),
            s["details"].alias("details"),
        ),
    )
