"""Language of each text, from the text itself and from where it was found.

Four kinds of evidence meet in Bayes' rule:

* the text: likelihood of its letter triples under each language, with triples
  counted over all texts that declare one;
* the declared language of the markup; the corpus knows the languages that it declares;
* the suffix of the site's address, and the site: how its other texts read.
  Sites take their prior from their suffix, and suffixes from the whole corpus,
  so a site with few texts says little of its own.

A text fitting no language better than random letters belongs to none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meldkamer.llm.joins import join_groups
from meldkamer.llm.storage import read_table, stored
from meldkamer.sources.html_rows import ship_package

# Texts that must declare a language for the corpus to know it.
LEAST_DECLARED = 10
# Chance that a declared language is the text's own.
DECLARED_RIGHT = 0.9
# Texts' worth of evidence that a suffix takes from the corpus and a site from its suffix.
PRIOR_TEXTS = 20.0
LEAST_CHANCE = 0.5

_SLOTS = 1 << 16
_PIECE = 1 << 18
# Overlapping triples repeat each other: three of them count as one observation.
_TRIPLE_WEIGHT = 1 / 3
# Weight of a text among its language's counts, in triples; all of a longer text's triples share it.
MOST_TRIPLES = 1000
# Digits, signs and white space say nothing about the language.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _triples(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of all letter triples, with the number of the text each belongs to, in bounded pieces."""
    row, parts, rows, size = 0, [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, max(len(text), 1), _PIECE):
            part = b" " + text[start : start + _PIECE].lower().translate(_LETTERS) + b" "
            parts.append(part)
            rows.append(row)
            size += len(part)
            if size >= _PIECE:
                yield _slots(parts, rows)
                parts, rows, size = [], [], 0
    if parts:
        yield _slots(parts, rows)


def _slots(parts: list[bytes], rows: list[int]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.uint32)
    triple = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    slots = (triple * np.uint32(2654435769)) >> np.uint32(16)
    owner = np.repeat(rows, [len(p) for p in parts])
    return slots, owner[1:-1]


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def _code(declared: str) -> Column:
    """The two-letter language code that a declaration such as ``en-GB`` begins with, or an empty text."""
    return F.regexp_extract(F.lower(F.col(declared).cast("string")), "^([a-z]{2})(?![a-z])", 1)


def _number(declared: str, languages: tuple[str, ...]) -> Column:
    return F.array_position(F.array(*map(F.lit, languages)), _code(declared)) - 1


def declared_languages(docs: DataFrame, declared: str = "lang") -> tuple[str, ...]:
    """Codes of the languages that at least ``LEAST_DECLARED`` texts declare."""
    counts = docs.where("text is not null").groupBy(_code(declared).alias("code")).agg(F.count(F.lit(1)).alias("n"))
    return tuple(sorted(r.code for r in counts.where((F.col("n") >= LEAST_DECLARED) & (F.col("code") != "")).collect()))


def triple_counts(docs: DataFrame, declared: str, languages: tuple[str, ...]) -> np.ndarray:
    """Letter triples of all texts that declare each language: one row of counts per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), _SLOTS))
        for batch in batches:
            spoken, texts = np.array(batch.column("language").to_pylist(), dtype=np.int64), _texts(batch)
            # Long texts weigh no more than others, so one with a wrong declaration does little harm.
            weight = np.array([min(1.0, MOST_TRIPLES / (len(text) + 1)) for text in texts])
            for slots, owner in _triples(texts):
                flat = spoken[owner] * _SLOTS + slots
                totals += np.bincount(flat, weight[owner], totals.size).reshape(totals.shape)
        language, slot = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language), pa.array(slot), pa.array(totals[language, slot])], names=["language", "slot", "n"]
        )

    labelled = docs.select(_number(declared, languages).alias("language"), "text").where("language >= 0 and text is not null")
    counts = labelled.mapInArrow(count, "language long, slot long, n double")
    # At most one row for each language and slot comes back.
    found = counts.groupBy("language", "slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((len(languages), _SLOTS))
    table[found.column("language").to_numpy(), found.column("slot").to_numpy()] = found.column("n").to_numpy()
    return table


def _log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Log chance of each triple by language; a last column has random letters."""
    smooth = counts + 0.5
    logs = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    return np.vstack((logs, np.full((1, _SLOTS), -np.log(_SLOTS)))).T.astype(np.float32) * _TRIPLE_WEIGHT


def text_evidence(docs: DataFrame, columns: list[Column], counts: np.ndarray) -> DataFrame:
    """``columns`` with ``evidence``: each text's log likelihood by language, and last for none."""
    logs = docs.sparkSession.sparkContext.broadcast(_log_likelihoods(counts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((batch.num_rows, logs.value.shape[1]))
            for slots, owner in _triples(_texts(batch)):
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                sums[owner[first]] += np.add.reduceat(logs.value[slots], first, axis=0)
            evidence = pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), sums.shape[1]).cast(pa.list_(pa.float64()))
            others = [batch.column(c) for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*others, evidence], names=[*(c for c in batch.schema.names if c != "text"), "evidence"])

    rows = docs.select(*columns, "text")
    schema = rows.drop("text").schema.add("evidence", T.ArrayType(T.DoubleType()))
    return rows.mapInArrow(score, schema)


def _shares(logs: Column) -> Column:
    """Log chances turned into chances that add up to one."""
    parts = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(parts, lambda x: x / F.aggregate(parts, F.lit(0.0), lambda a, b: a + b))


def _sums(column: str, size: int) -> Column:
    return F.array(*(F.coalesce(F.sum(F.get(column, F.lit(i))), F.lit(0.0)) for i in range(size)))


def _smoothed(own: str, n: str, wider: Column) -> Column:
    return F.zip_with(own, wider, lambda x, w: (x + PRIOR_TEXTS * w) / (F.col(n) + PRIOR_TEXTS))


def identify_languages(
    docs: DataFrame,
    declared: str = "lang",
    site: str = "source",
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """The most likely language of each text, one row for each row of ``docs``.

    Returns ``doc_id``, ``language`` (null when the text reads like none of
    ``languages``), ``chance`` (of that outcome) and ``accepted`` (a language
    with a chance of ``LEAST_CHANCE`` or more).  ``declared`` names the column
    with the markup's language, as a two-letter code that a region may follow,
    and ``site`` the one with the host name.  Without ``languages``, those of
    ``declared_languages`` are told apart; if there are none, no text is accepted.

    A text without letters has no language and is not accepted.  A missing or
    unknown declared language is no evidence.  Rows without a site share one.
    Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    languages = declared_languages(docs, declared) if languages is None else languages
    if not languages:
        unknown = F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("chance")
        return docs.select("doc_id", *unknown, F.lit(False).alias("accepted"))
    options = len(languages) + 1
    columns = [
        F.col("doc_id"),
        _number(declared, languages).alias("declared"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_text"),
    ]
    read = text_evidence(docs, columns, triple_counts(docs, declared, languages))
    read = stored(read, "language-evidence")

    suffix = F.regexp_extract("site", r"\.([^.]+)$", 1)
    sites = (
        read.withColumn("shares", F.when(F.col("has_text"), _shares(F.col("evidence"))))
        .groupBy("site")
        .agg(_sums("shares", options).alias("sums"), F.count("shares").alias("n"), F.count(F.lit(1)).alias("site_rows"))
        .withColumn("suffix", suffix)
    )
    suffixes = sites.groupBy("suffix").agg(_sums("sums", options).alias("sums"), F.sum("n").alias("n"), F.sum("site_rows").alias("site_rows"))
    corpus = suffixes.agg(_sums("sums", options).alias("all_sums"), F.sum("n").alias("all_n"), F.sum("site_rows").alias("all_rows")).first()
    overall = F.array(*(F.lit(((x or 0.0) + 1) / ((corpus.all_n or 0) + options)) for x in corpus.all_sums))
    suffixes = suffixes.select("suffix", _smoothed("sums", "n", overall).alias("wider"))
    priors = sites.join(suffixes, "suffix").select("site", _smoothed("sums", "n", F.col("wider")).alias("prior"), "site_rows")

    wrong = (1 - DECLARED_RIGHT) / (options - 1)
    markup = F.transform(
        F.sequence(F.lit(0), F.lit(options - 1)),
        lambda i: F.log(F.when(F.col("declared") == i, DECLARED_RIGHT).when(F.col("declared").isNull() | (F.col("declared") < 0), 1.0).otherwise(wrong)),
    )
    beliefs = F.zip_with(F.zip_with("evidence", markup, lambda a, b: a + b), F.transform("prior", lambda p: F.log(p)), lambda a, b: a + b)
    judged = (
        join_groups(read, priors, ["site"], "site_rows", corpus.all_rows or 0)
        .withColumn("beliefs", F.when(F.col("has_text"), beliefs))
        .withColumn("shares", _shares(F.col("beliefs")))
        .withColumn("chance", F.array_max("shares"))
    )
    best = F.array_position("shares", F.col("chance")).cast("int") - 1
    language = F.get(F.array(*map(F.lit, languages)), best)
    accepted = F.coalesce(language.isNotNull() & (F.col("chance") >= LEAST_CHANCE), F.lit(False))
    return judged.select("doc_id", language.alias("language"), "chance", accepted.alias("accepted"))


def page_languages(pages: DataFrame) -> DataFrame:
    """Languages of web pages, with ``page_id`` for ``doc_id``: the markup declares one, the address has the site."""
    seen = pages.select(
        F.col("page_id").alias("doc_id"),
        F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1).alias("lang"),
        F.regexp_extract("url", r"^[a-z]+://(?:www\.)?([^/:?#]+)", 1).alias("source"),
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("text"),
    )
    return identify_languages(seen).withColumnRenamed("doc_id", "page_id")


def language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents."""
    return identify_languages(read_table(spark, tables_dir, "documents"))


def page_language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all web pages."""
    return page_languages(read_table(spark, tables_dir, "pages"))
