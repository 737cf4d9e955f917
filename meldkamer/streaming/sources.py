"""Streaming readers with fixed schemas; a path may be a file, a folder or a pattern of either."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meldkamer.sources.tables import INCIDENTS_SCHEMA, LISTING_PAGES_SCHEMA


def _stream(spark: SparkSession, schema, path: str, glob: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_listing_pages(
    spark: SparkSession, path: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Landed listing pages as a stream, in landing (file) order."""
    return _stream(spark, LISTING_PAGES_SCHEMA, path, glob, max_files)


def stream_incidents(
    spark: SparkSession, path: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stored incidents as a stream of newly written files."""
    return _stream(spark, INCIDENTS_SCHEMA, path, glob, max_files)
