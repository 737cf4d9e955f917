"""Listing pages landed as one HTML file per fetch.

Files are laid out as ``<folder>/run=<run_id>/page=<page_no>.html``; the
fetch time is the file's modification time unless a ``fetched_at`` mapping
is given by the collector.  The result has the columns of ``listing_pages``
(a file that exists was served, so its status is 200).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RUN = r"run=([0-9]+)"
_PAGE = r"page=([0-9]+)\.html$"


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed HTML page file as a ``listing_pages`` row, whole text per file."""
    # ``text`` sets its own ``wholetext`` default, so it is passed here, not as an option.
    raw = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="page=*.html"
    ).select("value", "_metadata.file_path", "_metadata.file_modification_time")
    path = F.col("file_path")
    return raw.select(
        F.regexp_extract(path, _RUN, 1).cast("bigint").alias("run_id"),
        F.regexp_extract(path, _PAGE, 1).cast("int").alias("page_no"),
        F.col("file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("html"),
    )
