"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meldkamer.session import fresh_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written once below the cluster's checkpoint folder and read back.

    The written table cuts the lineage: when an executor is lost, later stages
    read it again instead of computing it anew.
    """
    spark = frame.sparkSession
    path = fresh_folder(spark, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
