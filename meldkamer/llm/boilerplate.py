"""Removal of lines that many sites share, such as menus and licence notes.

Every line is counted by the number of distinct sites it occurs on.  A
HyperLogLog sketch per line, merged by aggregation, gives that number in a few
bytes whatever the line's frequency.  Where a sketch is too close to the limit
to tell, the line's distinct sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meldkamer.llm.near_copies import near_copy_groups
from meldkamer.llm.storage import read_table, stored

# A line on this many distinct sites is boilerplate.
LEAST_SITES = 10
# Sketches of 2**10 registers are within this share of the true count, at four standard errors.
SKETCH_BITS = 10
SKETCH_ERROR = 0.13


def _lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_key(line: Column) -> Column:
    """What makes two lines the same: a hash of the line without outer white space."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\f\v")))


def shared_lines(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """Keys of the lines on at least ``least_sites`` distinct sites."""
    lines = docs.select(
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.explode(F.array_distinct(F.transform(_lines("text"), _line_key))).alias("line"),
    ).where(F.col("line") != F.xxhash64(F.lit("")))
    spread = lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("times"), F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites")
    )
    # Kept for reuse: lines that cannot be near the limit leave here.
    low, high = least_sites * (1 - SKETCH_ERROR), least_sites * (1 + SKETCH_ERROR)
    spread = stored(spread.where((F.col("times") >= least_sites) & (F.col("sites") >= F.floor(F.lit(low)))), "line-spread")
    near = spread.where(F.col("sites") <= F.ceil(F.lit(high)))
    exact = (
        lines.join(near.select("line"), "line", "left_semi")
        .distinct()
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("sites"))
        .where(F.col("sites") >= least_sites)
    )
    return spread.where(F.col("sites") > F.ceil(F.lit(high))).select("line").unionByName(exact.select("line"))


def _near_copied(docs: DataFrame) -> DataFrame:
    """``doc_id`` of the documents that have a near-copy."""
    copies = stored(near_copy_groups(docs).where("not kept").select("doc_id", "component_id"), "copies")
    return copies.select("doc_id").unionByName(copies.select(F.col("component_id").alias("doc_id"))).distinct()


def without_shared_lines(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """``docs`` with the lines that many sites share taken out of ``text``.

    Adds ``n_removed``, the number of lines taken out of each text (a column of
    that name is replaced); all other columns and all rows stay.  Lines are
    compared without outer white space; blank lines always stay.

    A text that would lose half of its characters or more stays whole if another
    document is its near-copy: its lines are shared because the whole text is,
    which is for a comparison of documents to judge.  Rows without a site count
    as one site.  Rows without an id stay as they are.  A null text stays null.
    """
    shared = stored(shared_lines(docs, site, least_sites), "shared-lines")
    each = docs.select("doc_id", F.explode(F.array_distinct(F.transform(_lines("text"), _line_key))).alias("line"))
    found = each.join(shared, "line").groupBy("doc_id").agg(F.collect_set("line").alias("shared_lines_found"))
    found = found.join(_near_copied(docs).withColumn("has_near_copy", F.lit(True)), "doc_id", "left")
    # The documents' columns stay in one of their own, so that none clashes with those added here.
    kept = [c for c in docs.columns if c.lower() != "n_removed"]
    joined = docs.select("doc_id", F.struct(*(F.col(f"`{c}`") for c in kept)).alias("doc")).join(found, "doc_id", "left")

    # Columns of their own, so that each is computed once.
    found = F.col("shared_lines_found")
    stays = F.filter(_lines("doc.text"), lambda line: ~F.array_contains(found, _line_key(line)))
    joined = joined.withColumn("lines_that_stay", F.when(found.isNotNull(), stays))
    joined = joined.withColumn("shorter_text", F.array_join("lines_that_stay", "\n"))
    text = F.col("doc.text")
    keeps_most = F.length("shorter_text") * 2 > F.length(text)
    changes = F.coalesce(found.isNotNull() & (keeps_most | F.col("has_near_copy").isNull()), F.lit(False))
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1
    removed = F.when(changes, n_lines - F.size("lines_that_stay")).otherwise(0).cast("long")
    columns = [F.when(changes, F.col("shorter_text")).otherwise(text) if c == "text" else F.col("doc").getField(c) for c in kept]
    return joined.select(*(column.alias(c) for column, c in zip(columns, kept)), removed.alias("n_removed"))


def boilerplate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return without_shared_lines(docs)
