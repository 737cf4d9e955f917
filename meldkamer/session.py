"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Incident times are naive wall-clock values.  Pinning the session zone keeps
# every conversion between text, dates and timestamps free of daylight-saving
# shifts.
SESSION_ZONE = "UTC"
# Python workers hold a few copies of the batch they work on, one worker per core.
BATCH_BYTES = "4m"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job in this package relies on."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_ZONE)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Jobs that must cut lineage or land intermediate tables write below this
    folder, so every executor can read what another one wrote.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return qualified(spark, root).rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system Spark resolves it to.

    A path without a scheme means the cluster's default file system to
    Spark; spelling the scheme out lets Python code on executors open the
    same folder.
    """
    if "://" in path or path.startswith("file:"):
        return path
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(jpath).toString()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/meldkamer/{purpose}-{uuid.uuid4().hex[:12]}"


def filesystem_for(path: str):
    """A ``pyarrow`` filesystem and in-filesystem path for a local or remote folder."""
    from pyarrow import fs as pafs

    if "://" in path and not path.startswith("file:"):
        # Hadoop's names for the S3 connector are unknown to pyarrow.
        for scheme in ("s3a://", "s3n://"):
            path = path.replace(scheme, "s3://", 1) if path.startswith(scheme) else path
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")
