"""Regions that stored daily analyses name, held against the incidents of their day.

A language model may name places where nothing happened.  A row without
incidents, or with a low rank, shows a claim to look into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meldkamer.operators.reporting import hotspots

_WORD = r"[\p{L}\p{Nd}]+"


def _texts(analyses: DataFrame) -> DataFrame:
    """Every text of each day's analysis, with the number of times it occurs."""
    none = F.array().cast("array<string>")

    def listed(items: Column) -> Column:
        return F.coalesce(items, none)

    highlights = F.transform("highlights", lambda h: F.concat(F.array(h["title"], h["description"]), listed(h["affected_areas"])))
    trends = F.transform("trends", lambda t: F.concat(F.array(t["name"], t["description"]), listed(t["evidence"])))
    texts = F.concat(F.array("summary"), listed(F.col("recommendations")), F.flatten(highlights), F.flatten(trends))
    return (
        analyses.select("date", F.explode(texts).alias("text"))
        .where("date is not null and text is not null")
        .groupBy("date", "text")
        .agg(F.count(F.lit(1)).alias("times"))
    )


def _names(counts: DataFrame, analyses: DataFrame) -> DataFrame:
    """All names of regions, from incidents and from the analyses' own lists."""
    areas = analyses.select(F.explode("highlights").alias("h")).select(F.explode("h.affected_areas").alias("region"))
    return counts.select("region").unionByName(areas).where("region != ''").distinct()


def check_analysis_regions(incidents: DataFrame, analyses: DataFrame) -> DataFrame:
    """One row for each day and region that the day's analysis names.

    ``texts`` counts the texts that name the region: as written, with no letter
    or digit next to it.  ``incidents`` is the day's number of incidents there,
    and ``rank`` the region's place among all regions of the day (null without
    incidents).  ``analyses`` has nested rows, as ``read_stored_analyses`` returns them.

    Texts meet only the names whose first word they hold; names without letters
    or digits meet all texts.
    """
    counts = hotspots(incidents, k=None).select(F.col("day").alias("date"), F.col("location").alias("region"), "incidents", "rank")
    names = _names(counts, analyses).withColumn("word", F.regexp_extract("region", _WORD, 0))
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all("text", F.lit(_WORD), F.lit(0))))
    quoted = F.concat(F.lit(r"\Q"), F.replace("region", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = F.concat(F.lit(r"(?<![\p{L}\p{Nd}])"), quoted, F.lit(r"(?![\p{L}\p{Nd}])"))
    named = (
        _texts(analyses)
        .withColumn("word", F.explode(words))
        .join(names, "word")
        .where(F.regexp_like("text", alone))
        .groupBy("date", "region")
        .agg(F.sum("times").alias("texts"))
    )
    return named.join(counts, ["date", "region"], "left").select(
        "date", "region", "texts", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"), "rank"
    )
