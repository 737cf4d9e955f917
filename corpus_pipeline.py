"""From raw documents to training order, in five steps.

Each step takes the documents that the one before it kept, as a table of the
same columns, and its result is written to the cluster's checkpoint folder
before the next one reads it.  ``run`` does all of them::

    import corpus_pipeline
    ordered = corpus_pipeline.run(spark, "/data/corpus")

The last step returns each document as often as training uses it, with its
``position`` between 0 and 1, in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meldkamer.llm.boilerplate import without_shared_lines
from meldkamer.llm.curriculum import training_mix, training_order
from meldkamer.llm.decontamination import find_benchmark_items
from meldkamer.llm.language import identify_languages
from meldkamer.llm.near_copies import near_copy_groups
from meldkamer.llm.storage import read_table, stored


def _own_id(columns: list[str]) -> str:
    """A name for the documents' own ids that none of their columns has."""
    return "own_id" + "_" * max((len(c) for c in columns if c.lower().startswith("own_id")), default=0)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of the whole row for ``doc_id``, and the id in a column of its own.

    It tells rows apart that have no id, or the same one with different texts.
    """
    return docs.withColumn(_own_id(docs.columns), F.col("doc_id")).withColumn("doc_id", F.xxhash64(*docs.columns))


def _unkeyed(keyed: DataFrame, columns: list[str]) -> DataFrame:
    return keyed.withColumn("doc_id", F.col(_own_id(columns))).select(columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language, with ``lang`` as declared."""
    keyed = _keyed(docs)
    rejected = identify_languages(keyed).where(~F.col("accepted")).select("doc_id").distinct()
    return _unkeyed(keyed.join(rejected, "doc_id", "left_anti"), docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sources share."""
    cleaned = _unkeyed(without_shared_lines(_keyed(docs)), docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies; a row logged twice stays once."""
    keyed = _keyed(docs)
    groups = near_copy_groups(keyed).select("doc_id", "component_id").distinct()
    own_id = _own_id(docs.columns)
    first = F.min(F.struct(F.col(own_id).isNull().alias("no_id"), own_id, "doc_id")).alias("first")
    kept = groups.join(keyed.select("doc_id", own_id).distinct(), "doc_id").groupBy("component_id").agg(first)
    return _unkeyed(keyed.join(kept.select("first.doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), docs.columns)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = _keyed(docs)
    leaks = find_benchmark_items(keyed, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return _unkeyed(keyed.join(leaks, "doc_id", "left_anti"), docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, each source by its weight."""
    return training_order(training_mix(docs))


STAGES = [
    ("language", known_languages),
    ("shared lines", own_lines),
    ("near-copies", one_of_each_group),
    ("benchmarks", unseen_benchmarks),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
