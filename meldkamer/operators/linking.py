"""Chains of linked alerts: one event alerting several units.

Two incidents are linked when they are in the same region, share a detail
line, and lie at most thirty minutes apart; groups are the connected
components of that relation.

No pairs are enumerated within a group.  Within one ``(region, line)`` it is
enough to link each incident to the next one in time: any linked pair is then
joined by a chain of such steps, each no longer than the pair's gap.
Incidents at the very same time are tied to their smallest id by an
aggregate, and the time-ordered steps run per ``(region, line, hour bucket)``
with rows near a bucket's start copied to the bucket before, so a hot
``(region, line)`` is split across many tasks.  Components are then found
with alternating large-star and small-star rounds (Kiveris et al., 2014),
each a handful of aggregates and joins, written to the shared checkpoint
folder between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meldkamer.session import fresh_folder

LINK_WINDOW_SECONDS = 30 * 60
BUCKET_SECONDS = 60 * 60


def alert_links(
    incidents: DataFrame, window_s: int = LINK_WINDOW_SECONDS, bucket_s: int = BUCKET_SECONDS
) -> DataFrame:
    """Edges ``(a, b)`` whose connected components equal the link relation's."""
    if bucket_s <= window_s:
        raise ValueError("bucket_s must exceed window_s")
    lines = incidents.where(F.col("details").isNotNull()).select(
        "id",
        "region",
        "timestamp",
        F.explode(F.array_distinct(F.filter(F.split("details", "\n", -1), lambda x: x != ""))).alias("line"),
    )
    reps = lines.groupBy("region", "line", "timestamp").agg(F.min("id").alias("rep"))
    same_time = (
        lines.join(reps, ["region", "line", "timestamp"])
        .where(F.col("id") != F.col("rep"))
        .select(F.col("id").alias("a"), F.col("rep").alias("b"))
    )
    sec = F.unix_seconds(F.col("timestamp").cast("timestamp"))
    bucket = F.floor(sec / F.lit(bucket_s))
    copies = reps.select(
        "region",
        "line",
        "timestamp",
        "rep",
        sec.alias("sec"),
        F.explode(
            F.when(sec - bucket * F.lit(bucket_s) <= window_s, F.array(bucket, bucket - 1)).otherwise(
                F.array(bucket)
            )
        ).alias("bucket"),
    )
    step = Window.partitionBy("region", "line", "bucket").orderBy("sec")
    chained = (
        copies.withColumn("prev_rep", F.lag("rep").over(step))
        .withColumn("prev_sec", F.lag("sec").over(step))
        .where(F.col("sec") - F.col("prev_sec") <= window_s)
        .select(F.col("rep").alias("a"), F.col("prev_rep").alias("b"))
    )
    return same_time.unionByName(chained)


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    mins = sym.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (
        sym.where(F.col("v") > F.col("u"))
        .join(mins, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    ).where(F.col("hi") != F.col("lo"))
    mins = oriented.groupBy("hi").agg(F.min("lo").alias("m"))
    to_min = (
        oriented.join(mins, "hi")
        .where(F.col("lo") != F.col("m"))
        .select(F.col("lo").alias("a"), F.col("m").alias("b"))
    )
    return to_min.unionByName(mins.select(F.col("hi").alias("a"), F.col("m").alias("b"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Every node points to one root, and no root points anywhere."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("root"))
    )
    roles = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("root").alias("root"))
    return roles.where(F.col("out") + F.col("root") > 1).isEmpty()


def _written(edges: DataFrame) -> DataFrame:
    """``edges`` as a table in the shared checkpoint folder, so no round recomputes an earlier one."""
    spark = edges.sparkSession
    path = fresh_folder(spark, "components")
    edges.write.parquet(path)
    return spark.read.schema(edges.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges``; ``root`` is its component's smallest node."""
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = _written(pairs.where(F.col("a") != F.col("b")).distinct())
    while not _is_star_forest(current):
        current = _written(_small_star(_large_star(current)))
    roots = current.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def linked_alert_groups(incidents: DataFrame) -> DataFrame:
    """Incidents in a linked group of two or more, with the group's smallest id and size."""
    members = connected_components(alert_links(incidents))
    size = members.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(size, "root").select(
        F.col("node").alias("id"), F.col("root").alias("group_id"), "group_size"
    )
