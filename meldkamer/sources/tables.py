"""Fixed-schema readers for the tables of the dispatch feed.

Every table is read with a declared schema, never inferred, so a job sees the
same columns whatever files happen to be present.  Readers return lazy
DataFrames: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INCIDENTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("service_type", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("raw_timestamp", T.StringType()),
    ]
)

LISTING_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

CRAWL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("mode", T.StringType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("from_date", T.StringType()),
    ]
)

ANALYSIS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("total_incidents", T.LongType()),
        T.StructField("summary", T.StringType()),
        T.StructField("recommendations", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

HIGHLIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("affected_areas", T.StringType()),
    ]
)

TRENDS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("trend_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("supporting_evidence", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds ``path``; without a scheme that is on the default file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def leave_mark(spark: SparkSession, path: str) -> None:
    """Create an empty file; one whose name starts with ``_`` is no data to Spark."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(jpath, True).close()


def _read(spark: SparkSession, schema: T.StructType, paths: Sequence[str]) -> DataFrame:
    present = [p for p in paths if path_exists(spark, p)]
    if not present:
        return spark.createDataFrame([], schema)
    parts = [spark.read.schema(schema).parquet(path).select(*schema.fieldNames()) for path in present]
    return reduce(DataFrame.unionByName, parts)


def appended_path(tables_dir: str) -> str:
    """Where ingest appends new incidents so that the reports on ``tables_dir`` include them."""
    return f"{tables_dir.rstrip('/')}/incidents_appended"


def analyses_path(tables_dir: str) -> str:
    """Where the daily analysis stores its results so that the reports on ``tables_dir`` include them."""
    return f"{tables_dir.rstrip('/')}/analyses"


def read_first_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incident table without rows appended by ingest; one that does not exist yet is empty."""
    return _read(spark, INCIDENTS_SCHEMA, [table_path(tables_dir, "incidents")])


def read_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored incidents: the table and the rows ingest appended beside it."""
    return _read(spark, INCIDENTS_SCHEMA, [table_path(tables_dir, "incidents"), appended_path(tables_dir)])


def read_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(LISTING_PAGES_SCHEMA).parquet(table_path(tables_dir, "listing_pages"))


def read_crawl_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(CRAWL_RUNS_SCHEMA).parquet(table_path(tables_dir, "crawl_runs"))


def read_incident_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, ANALYSIS_SCHEMA, [table_path(tables_dir, "incident_analysis")])


def read_incident_highlights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, HIGHLIGHTS_SCHEMA, [table_path(tables_dir, "incident_highlights")])


def read_incident_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, TRENDS_SCHEMA, [table_path(tables_dir, "incident_trends")])
