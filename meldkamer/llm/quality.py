"""Quality and toxicity of texts, from the text and from the rest of its site.

A text is judged by its words, by the way they end (capitals, digits, signs) and
by how often a word follows itself.  Logistic regression weighs the features
whose shares among good and bad labelled texts differ most; its penalty drops
those that others explain.

The site helps where a text says little.  Estimates form a hierarchy: a path
takes its prior from its site, and a site from the whole corpus, each shrunk
towards it the more, the fewer texts it has.  All of them are grouped sums over
the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meldkamer.llm.joins import join_groups
from meldkamer.llm.storage import read_table, stored
from meldkamer.llm.words import PIECE_BYTES, hash_words, mix
from meldkamer.sources.html_rows import ship_package

# Labelled texts that the weights are learned from, picked by a hash of their id,
# and features that take part.
MOST_LABELLED = 20_000
MOST_FEATURES = 4096
PENALTY = 0.0003
# Texts' worth of evidence that a site takes from the corpus and a path from its site.
PRIOR_TEXTS = 50.0
# Weight of the path's estimate beside the text's own.
SITE_WEIGHT = 0.5

_SLOTS = 1 << 20
_FORMS = bytes(
    ord("0") if chr(b).isdigit() and b < 128 else ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b >= 128 else b
    for b in range(256)
)
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_LABELS = ("quality", "toxic")
# Share of all words from which a form counts as frequent.
_OFTEN = 0.1


def _features(text: bytes) -> np.ndarray:
    """Slots of a text's distinct words, of their endings' forms, and of its share of repetitions."""
    words, forms, repeated = [], [], 0
    for start in range(0, len(text), PIECE_BYTES):
        part = text[start : start + PIECE_BYTES]
        hashes, _ = hash_words(part.lower().translate(_LETTERS))
        words.append(hashes)
        repeated += int((hashes[1:] == hashes[:-1]).sum())
        shape = np.frombuffer(b"   " + part.translate(_FORMS) + b" ", dtype=np.uint8).astype(np.uint64)
        ends = np.flatnonzero((shape[3:-1] > 32) & (shape[4:] <= 32)) + 3
        forms.append((shape[ends - 2] << np.uint64(16)) | (shape[ends - 1] << np.uint64(8)) | shape[ends])
    if not words:
        return np.zeros(0, dtype=np.int64)
    words = np.concatenate(words)
    kinds, times = np.unique(np.concatenate(forms), return_counts=True)
    often = kinds[times >= _OFTEN * len(words)] + np.uint64(1 << 24)
    level = np.array([(1 << 25) + 10 * repeated // max(len(words), 1)], dtype=np.uint64)
    shapes = mix(np.concatenate((kinds, often, level)))
    half = np.uint64(_SLOTS // 2)
    return np.unique(np.concatenate((words % half, shapes % half + half))).astype(np.int64)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def _labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels and feature slots of a bounded number of labelled texts."""
    known = labels.select("doc_id", *((F.col(c) > 0).cast("int").alias(c) for c in _LABELS)).dropna()
    known = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = pa.array([_features(text) for text in _texts(batch)], type=pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _LABELS), slots], names=[*_LABELS, "slots"])

    # Narrow rows, MOST_LABELLED at most, whatever the size of the tables.
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", *_LABELS)
    return stored(texts.mapInArrow(read, "quality int, toxic int, slots array<long>"), "labelled-features")


def _telling_features(labelled: DataFrame) -> list[int]:
    """The features whose shares among texts of either label differ most, in standard errors."""
    n, *yes = labelled.agg(F.count(F.lit(1)), *(F.coalesce(F.sum(c), F.lit(0)) for c in _LABELS)).first()
    each = labelled.select(F.explode("slots").alias("slot"), *_LABELS)
    counts = each.groupBy("slot").agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in _LABELS))
    differences = []
    for label, total in zip(_LABELS, yes, strict=True):
        share = total / max(n, 1)
        differences.append(F.abs(F.col(label) - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1e-9))
    best = counts.where("n >= 5").orderBy(F.greatest(*differences).desc(), "slot").limit(MOST_FEATURES)
    return sorted(r.slot for r in best.select("slot").collect())


def feature_weights(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log odds that each feature adds to good quality and to toxicity; the last row is the base."""
    weights = np.zeros((_SLOTS + 1, 2))
    labelled = _labelled_features(docs, labels)
    slots = _telling_features(labelled)
    place = {slot: i for i, slot in enumerate(slots)}

    @F.udf(VectorUDT())
    def vector(found: list[int]) -> SparseVector:
        return Vectors.sparse(len(place), sorted((place[s], 1.0) for s in found if s in place))

    for column, label in enumerate(_LABELS):
        rows = labelled.select(F.col(label).alias("label"), vector("slots").alias("features"))
        if rows.select("label").distinct().count() < 2:
            continue  # no labels, or one kind only: nothing to tell apart
        model = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, standardization=False, maxIter=60).fit(rows)
        weights[slots, column] = model.coefficients.toArray()
        weights[_SLOTS, column] = model.intercept
    return weights


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def judge_texts(docs: DataFrame, labels: DataFrame, site: str = "source", path: str = "lang") -> DataFrame:
    """Quality and toxicity of each text, one row for each row of ``docs``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (1 or 0) for some
    documents; rows with a null are left out.  ``site`` and ``path`` name the
    columns that say where a text was found; nulls form a group of their own.

    Returns ``doc_id``, ``quality`` and ``toxicity`` (chances between 0 and 1)
    and ``kept``: whether the text is more likely good than not, and more likely
    harmless than not.  A null or empty text is judged by its site alone.
    Without labels of both kinds nothing can be told apart, and all chances are
    one half.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    weights = spark.sparkContext.broadcast(feature_weights(docs, labels).astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([weights.value[np.append(_features(text), _SLOTS)].sum(axis=0) for text in _texts(batch)])
            sums = np.clip(sums.reshape(-1, 2).astype(float), -20, 20)
            others = [batch.column(c) for c in ("doc_id", "site", "path")]
            yield pa.RecordBatch.from_arrays([*others, pa.array(sums[:, 0]), pa.array(sums[:, 1])], names=["doc_id", "site", "path", *_LABELS])

    rows = docs.select(F.col("doc_id").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((site, "site"), (path, "path"))), "text")
    read = stored(rows.mapInArrow(score, "doc_id long, site string, path string, quality double, toxic double"), "text-scores")

    paths = read.groupBy("site", "path").agg(F.count(F.lit(1)).alias("n"), *(F.sum(_chance(F.col(c))).alias(c) for c in _LABELS))
    sites = paths.groupBy("site").agg(F.sum("n").alias("site_n"), *(F.sum(c).alias(f"site_{c}") for c in _LABELS))
    corpus = sites.agg(F.sum("site_n").alias("all_n"), *(F.sum(f"site_{c}").alias(f"all_{c}") for c in _LABELS)).first()
    priors = paths.join(sites, "site")
    for c in _LABELS:
        overall = F.lit((corpus[f"all_{c}"] or 0.5) / (corpus.all_n or 1))
        of_site = (F.col(f"site_{c}") + PRIOR_TEXTS * overall) / (F.col("site_n") + PRIOR_TEXTS)
        of_path = (F.col(c) + PRIOR_TEXTS * of_site) / (F.col("n") + PRIOR_TEXTS)
        priors = priors.withColumn(f"path_{c}", SITE_WEIGHT * (_log_odds(of_path) - _log_odds(overall)))
    priors = priors.select("site", "path", "path_quality", "path_toxic", "n")
    fused = join_groups(read, priors, ["site", "path"], "n", corpus.all_n or 0)
    quality, toxicity = (_chance(F.col(c) + F.col(f"path_{c}")) for c in _LABELS)
    return fused.select("doc_id", quality.alias("quality"), toxicity.alias("toxicity")).withColumn(
        "kept", (F.col("quality") >= 0.5) & (F.col("toxicity") <= 0.5)
    )


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and toxicity of all documents."""
    return judge_texts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
