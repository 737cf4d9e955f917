"""Stored daily analyses: reading, flattening, staleness and the per-date store.

The legacy layout keeps a parent row per date and two child tables whose
lists are JSON text.  This package stores one nested row per date instead,
partitioned by ``date``: re-analysing a day overwrites that one partition,
which replaces the parent and all its children together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meldkamer.sources.tables import leave_mark, path_exists

HIGHLIGHT_TYPE = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("affected_areas", T.ArrayType(T.StringType())),
    ]
)
TREND_TYPE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("evidence", T.ArrayType(T.StringType())),
    ]
)
ANALYSIS_FIELDS = [
    T.StructField("date", T.DateType()),
    T.StructField("total_incidents", T.LongType()),
    T.StructField("summary", T.StringType()),
    T.StructField("recommendations", T.ArrayType(T.StringType())),
    T.StructField("highlights", T.ArrayType(HIGHLIGHT_TYPE)),
    T.StructField("trends", T.ArrayType(TREND_TYPE)),
]
STORED_ANALYSIS_SCHEMA = T.StructType(ANALYSIS_FIELDS + [T.StructField("created_at", T.TimestampType())])

_STRINGS = T.ArrayType(T.StringType())


def _date_of(text: str):
    return F.try_to_date(F.col(text), "yyyy-MM-dd")


def _children(children: DataFrame, parents: DataFrame, payload, name: str) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct(F.col("id"), payload.alias("c"))))
    return (
        children.join(parents.select("date"), "date", "left_semi")
        .groupBy("date")
        .agg(F.transform(ordered, lambda x: x["c"]).alias(name))
    )


def read_stored_analyses(analysis: DataFrame, highlights: DataFrame, trends: DataFrame) -> DataFrame:
    """Each stored analysis as one nested row: ordered highlights and trends, lists parsed."""
    h = _children(
        highlights,
        analysis,
        F.struct(
            F.col("title"),
            F.col("description"),
            F.col("severity"),
            F.from_json("affected_areas", _STRINGS).alias("affected_areas"),
        ),
        "highlights",
    )
    t = _children(
        trends,
        analysis,
        F.struct(
            F.col("trend_name").alias("name"),
            F.col("description"),
            F.from_json("supporting_evidence", _STRINGS).alias("evidence"),
        ),
        "trends",
    )
    empty_h = F.array().cast(T.ArrayType(HIGHLIGHT_TYPE))
    empty_t = F.array().cast(T.ArrayType(TREND_TYPE))
    return (
        analysis.join(h, "date", "left")
        .join(t, "date", "left")
        .select(
            _date_of("date").alias("date"),
            "total_incidents",
            "summary",
            F.from_json("recommendations", _STRINGS).alias("recommendations"),
            F.coalesce(F.col("highlights"), empty_h).alias("highlights"),
            F.coalesce(F.col("trends"), empty_t).alias("trends"),
            "created_at",
        )
    )


def analysis_children(analysis: DataFrame, highlights: DataFrame, trends: DataFrame) -> DataFrame:
    """Flat highlight and trend rows with their 0-based position within each date."""
    h = highlights.select(
        F.lit("highlight").alias("kind"),
        "id",
        "date",
        "title",
        "description",
        "severity",
        F.from_json("affected_areas", _STRINGS).alias("items"),
    )
    t = trends.select(
        F.lit("trend").alias("kind"),
        "id",
        "date",
        F.col("trend_name").alias("title"),
        "description",
        F.lit(None).cast("string").alias("severity"),
        F.from_json("supporting_evidence", _STRINGS).alias("items"),
    )
    pos = Window.partitionBy("kind", "date").orderBy("id")
    return (
        h.unionByName(t)
        .join(analysis.select("date"), "date", "left_semi")
        .select(
            "kind",
            _date_of("date").alias("date"),
            (F.row_number().over(pos) - 1).cast("int").alias("pos"),
            "title",
            "description",
            "severity",
            "items",
        )
    )


def flatten_analyses(stored: DataFrame) -> DataFrame:
    """Flat children of nested analyses, with the array position as ``pos``."""
    h = stored.select(
        F.lit("highlight").alias("kind"), "date", F.posexplode("highlights").alias("pos", "c")
    ).select(
        "kind", "date", F.col("pos").cast("int"), "c.title", "c.description", "c.severity",
        F.col("c.affected_areas").alias("items"),
    )
    t = stored.select(F.lit("trend").alias("kind"), "date", F.posexplode("trends").alias("pos", "c")).select(
        "kind", "date", F.col("pos").cast("int"), F.col("c.name").alias("title"), "c.description",
        F.lit(None).cast("string").alias("severity"), F.col("c.evidence").alias("items"),
    )
    return h.unionByName(t)


def pending_analysis_days(incidents: DataFrame, stored_dates: DataFrame, force: bool = False) -> DataFrame:
    """Days with incidents and no stored analysis; with ``force``, every day with incidents.

    ``stored_dates`` has a ``date`` column, as text (``yyyy-MM-dd``) or date.
    """
    days = incidents.select(F.to_date("timestamp").alias("day")).distinct()
    if force:
        return days
    stored = stored_dates.select(F.col("date").cast("string").alias("stored"))
    return days.join(stored, F.date_format("day", "yyyy-MM-dd") == F.col("stored"), "left_anti")


PENDING_ANALYSIS_DAYS_SQL = """
SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM incidents
WHERE strftime(CAST("timestamp" AS DATE), '%Y-%m-%d') NOT IN (SELECT date FROM incident_analysis WHERE date IS NOT NULL)
"""


def analysis_staleness(incidents: DataFrame, analysis: DataFrame) -> DataFrame:
    """Stored totals against the current count of each analysed date."""
    actual = incidents.groupBy(F.to_date("timestamp").alias("d")).agg(F.count(F.lit(1)).alias("actual"))
    return (
        analysis.select(_date_of("date").alias("date"), F.col("total_incidents").alias("stored_total"))
        .join(actual, F.col("date") == F.col("d"), "left")
        .select(
            "date",
            "stored_total",
            F.coalesce(F.col("actual"), F.lit(0)).cast("bigint").alias("actual_total"),
            (F.coalesce(F.col("actual"), F.lit(0)) - F.col("stored_total")).cast("bigint").alias("difference"),
        )
    )


ANALYSIS_STALENESS_SQL = """
SELECT CAST(a.date AS DATE) AS date, a.total_incidents AS stored_total,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS actual_total,
       CAST(COALESCE(c.n, 0) - a.total_incidents AS BIGINT) AS difference
FROM incident_analysis a
LEFT JOIN (SELECT CAST("timestamp" AS DATE) AS d, COUNT(*) AS n FROM incidents GROUP BY 1) c
  ON CAST(a.date AS DATE) = c.d
"""


class AnalysisStore:
    """Daily analyses kept as one nested row per date, partitioned by ``date``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        """Every stored analysis; a store that does not exist yet reads as empty."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], STORED_ANALYSIS_SCHEMA)
        df = self.spark.read.schema(STORED_ANALYSIS_SCHEMA).parquet(self.path)
        return df.select(*STORED_ANALYSIS_SCHEMA.fieldNames())

    def is_filled(self) -> bool:
        """Whether the analyses it starts with are all in it; until then it is no source for reports."""
        return path_exists(self.spark, f"{self.path}/_filled")

    def fill(self, analyses: DataFrame) -> None:
        """Take over earlier analyses, except for dates that are stored already.

        The mark comes last: a run that stops before it fills the store again.
        """
        missing = analyses.where("date is not null").join(self.stored_dates(), "date", "left_anti")
        self.upsert(missing, stamp_now=False)
        leave_mark(self.spark, f"{self.path}/_filled")

    def upsert(self, analyses: DataFrame, stamp_now: bool = True) -> None:
        """Replace the analysis of each date in ``analyses``; other dates stay.

        A fresh ``created_at`` is set unless ``stamp_now`` is false and the
        frame carries its own.  Only the partitions of the given dates are
        overwritten.
        """
        rows = analyses.select(*[f.name for f in ANALYSIS_FIELDS], *(
            [] if stamp_now else ["created_at"]
        ))
        if stamp_now:
            rows = rows.withColumn("created_at", F.current_timestamp())
        (
            rows.repartition("date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(self.path)
        )

    def stored_dates(self) -> DataFrame:
        return self.read().select("date")


ANALYSIS_CHILDREN_SQL = """
SELECT kind, CAST(date AS DATE) AS date,
       CAST(row_number() OVER (PARTITION BY kind, date ORDER BY id) - 1 AS INTEGER) AS pos,
       title, description, severity, items
FROM (
  SELECT 'highlight' AS kind, id, date, title, description, severity,
         from_json(affected_areas, '["VARCHAR"]') AS items FROM incident_highlights
  UNION ALL
  SELECT 'trend' AS kind, id, date, trend_name, description, CAST(NULL AS VARCHAR),
         from_json(supporting_evidence, '["VARCHAR"]') FROM incident_trends)
WHERE date IN (SELECT date FROM incident_analysis)
"""
