"""Checks and per-row derivations over the stored incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meldkamer.functions.text import detail_lines
from meldkamer.functions.timeparse import parse_dayfirst_timestamp
from meldkamer.operators.common import KEY


def incident_detail_lines(incidents: DataFrame) -> DataFrame:
    """Details text split into its lines; '' gives [], null gives null."""
    lines = detail_lines(F.col("details"))
    return incidents.select(
        "id",
        lines.alias("lines"),
        F.when(lines.isNotNull(), F.size(lines)).cast("int").alias("n_lines"),
    )


def parse_incident_timestamps(incidents: DataFrame) -> DataFrame:
    """Re-parse each row's raw time text; stored rows should give their timestamp."""
    return incidents.select(
        "id", "raw_timestamp", parse_dayfirst_timestamp(F.col("raw_timestamp")).alias("parsed")
    )


def _repeated(incidents: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose ``cols`` values occur more than once.

    The repeated values are found with an aggregate (partial counts are merged
    map-side, so a hot value never reaches one task whole) and then
    semi-joined back; adaptive execution broadcasts the usually tiny set of
    repeated values or splits a skewed one.
    """
    repeated = (
        incidents.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .drop("n")
    )
    cond = [incidents[c].eqNullSafe(repeated[c]) for c in cols]
    return incidents.join(repeated, cond, "left_semi")


def store_validation(incidents: DataFrame) -> DataFrame:
    """One row per (incident, broken rule); the table itself is never changed."""
    parsed = parse_dayfirst_timestamp(F.col("raw_timestamp"))
    per_row = incidents.select(
        "id",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(
                        parsed.isNull() | (parsed != F.col("timestamp")) | F.col("timestamp").isNull(),
                        F.lit("raw_timestamp_mismatch"),
                    ),
                    F.when(F.col("region") == "", F.lit("empty_region")),
                    F.when(F.col("details").isNull(), F.lit("null_details")),
                )
            )
        ).alias("problem"),
    )
    dup_key = _repeated(incidents, list(KEY)).select("id", F.lit("duplicate_key").alias("problem"))
    dup_id = _repeated(incidents, ["id"]).select("id", F.lit("duplicate_id").alias("problem"))
    return per_row.unionByName(dup_key).unionByName(dup_id)


def problem_counts(violations: DataFrame) -> DataFrame:
    """How many rows break each rule."""
    return violations.groupBy("problem").agg(F.count(F.lit(1)).alias("rows"))


INCIDENT_DETAIL_LINES_SQL = """
SELECT id,
       CASE WHEN details IS NULL THEN NULL WHEN details = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(details, chr(10)) END AS lines,
       CAST(CASE WHEN details IS NULL THEN NULL WHEN details = '' THEN 0
            ELSE len(string_split(details, chr(10))) END AS INTEGER) AS n_lines
FROM incidents
"""

STORE_VALIDATION_SQL = r"""
WITH t AS (
  SELECT *, regexp_replace(raw_timestamp, '^[\s\x{a0}\x{1c}-\x{1f}]+|[\s\x{a0}\x{1c}-\x{1f}]+$', '', 'g') AS stripped
  FROM incidents),
p AS (
  SELECT *, CASE WHEN regexp_full_match(stripped, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
            THEN try_strptime(regexp_replace(stripped, '\s+', ' ', 'g'), '%d-%m-%Y %H:%M:%S') END AS parsed
  FROM t)
SELECT id, 'raw_timestamp_mismatch' AS problem FROM p WHERE parsed IS NULL OR parsed <> "timestamp"
UNION ALL SELECT id, 'empty_region' FROM incidents WHERE region = ''
UNION ALL SELECT id, 'null_details' FROM incidents WHERE details IS NULL
UNION ALL SELECT i.id, 'duplicate_key' FROM incidents i JOIN (
  SELECT "timestamp", service_type, region, message FROM incidents GROUP BY ALL HAVING COUNT(*) > 1) d
  USING ("timestamp", service_type, region, message)
UNION ALL SELECT i.id, 'duplicate_id' FROM incidents i
  JOIN (SELECT id FROM incidents GROUP BY id HAVING COUNT(*) > 1) d USING (id)
"""
