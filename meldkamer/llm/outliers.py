"""Texts whose statistics do not fit those of their language and source.

Each text gets counts of its words, symbols and repetitions.  Within a group of
one language and source, most texts resemble each other; the minimum covariance
determinant finds the centre and spread of the most compact three quarters of
them, which no outlier can shift.  A text is rejected when its Mahalanobis
distance from that centre is too large.

The estimate starts from the medians and from all texts.  Each step measures all
distances, and estimates anew from the closest three quarters.  That never
increases the determinant of the covariance; the start that ends with the smaller
one counts.  All steps are aggregates by group, so a large source is summed up in
parts, and only DataFrame functions touch the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meldkamer.llm.storage import read_table, stored

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words

# The share of a group that the estimate rests on, and the steps until it settles.
CORE, STEPS = 0.75, 4
# Smaller groups are judged together: sources by language, then all of them.
LEAST_TEXTS = 200
# A statistic and the smallest spread that it is taken to have.
STATISTICS = {
    "length": ("ln(n_words)", 0.5),
    "word_length": ("word_chars / n_words", 0.5),
    "symbols": ("sqrt(n_symbols / n_words)", 0.1),
    "duplicates": ("ln(1 + n_dup_lines)", 0.5),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.1),
}
# Squared distances beyond this are outliers (chi-squared, five degrees of freedom: one text in 10 million).
MOST_DISTANCE = 41.0
CHI_SQUARED_MEDIAN = 4.351

_NAMES = list(STATISTICS)
_PAIRS = [(a, b) for i, a in enumerate(_NAMES) for b in _NAMES[: i + 1]]


def _shifted_hash(hashes: str, by: int) -> Column:
    """Every hash combined with the one ``by`` places further on."""
    return F.zip_with(hashes, F.slice(hashes, by + 1, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of each text's words, symbols and repetitions.

    Every step is a column of its own, so that it is computed once.
    """
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    frame = (
        docs.withColumn("n_symbols", F.regexp_count("text", F.lit(f"[{SYMBOLS}]")))
        .withColumn("lines", lines)
        .withColumn("n_dup_lines", F.size("lines") - F.size(F.array_distinct("lines")))
        .withColumn("trimmed", trimmed)
        .withColumn("words", F.split("trimmed", r"[ \t-\r]+", -1))
        .withColumn("n_words", F.when(F.col("trimmed") == "", 0).otherwise(F.size("words")))
        .withColumn("word_chars", F.length(F.array_join("words", "")))
        .drop("lines", "trimmed")
        # A hash for every window: pairs of words, pairs of pairs, and pairs of those.
        .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("hashes", _shifted_hash("hashes", 1))
        .withColumn("hashes", _shifted_hash("hashes", 2))
        .withColumn("hashes", _shifted_hash("hashes", 4))
        .withColumn("hashes", F.slice("hashes", 1, F.greatest(F.col("n_words") - WINDOW + 1, F.lit(0))))
        .withColumn("repeats", F.size("hashes") > F.size(F.array_distinct("hashes")))
    )
    numbered = F.arrays_zip(F.col("hashes").alias("hash"), F.sequence(F.lit(1), F.size("hashes")).alias("place"))
    neighbours = F.zip_with(
        "sorted", F.slice("sorted", 2, F.size("sorted")), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"]))
    )
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(neighbours, lambda p: p.isNotNull()))))
    # Each repeated window adds its words up to the start of the next one.
    new_words = F.zip_with("places", F.slice("places", 2, F.size("places")), lambda a, b: F.least(b - a, F.lit(WINDOW)))
    frame = (
        frame.withColumn("sorted", F.when(F.col("repeats"), F.sort_array(numbered)))
        .withColumn("places", F.when(F.col("repeats"), places))
        .withColumn("n_repeat_words", F.when(F.col("repeats"), F.aggregate(new_words, F.lit(0), lambda total, n: total + n)).otherwise(0))
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return frame.select(*docs.drop(*counts, "text").columns, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts))


def _grouped(stats: DataFrame) -> DataFrame:
    """``stats`` with the ``group`` that judges each text: its source, its language's small sources, or all small ones."""
    sizes = stored(stats.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n")), "source-sizes")
    small = sizes.where(F.col("n") < LEAST_TEXTS).groupBy("lang").agg(F.sum("n").alias("rest"))
    by_source, by_language = F.xxhash64("lang", "source"), F.xxhash64("lang")
    group = F.when(F.col("n") >= LEAST_TEXTS, by_source).when(F.col("rest") >= LEAST_TEXTS, by_language).otherwise(0)
    return stats.join(sizes.join(small, "lang", "left").select("lang", "source", group.alias("group")), ["lang", "source"])


def _factors(estimates: DataFrame) -> DataFrame:
    """Adds the Cholesky factor ``f_a_b`` of each group's covariance, and its determinant's logarithm."""
    for i, a in enumerate(_NAMES):
        for j, b in enumerate(_NAMES[: i + 1]):
            rest = F.col(f"cov_{a}_{b}") - sum((F.col(f"f_{a}_{c}") * F.col(f"f_{b}_{c}") for c in _NAMES[:j]), F.lit(0.0))
            least = STATISTICS[a][1] ** 2
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + least) if a == b else rest / F.col(f"f_{b}_{b}")
            estimates = estimates.withColumn(f"f_{a}_{b}", value)
    size = sum((F.ln(f"f_{a}_{a}") for a in _NAMES), F.lit(0.0))
    return estimates.withColumn("size", size).drop(*(f"cov_{a}_{b}" for a, b in _PAIRS))


def _moments(frame: DataFrame) -> DataFrame:
    spread = [F.covar_pop(a, b).alias(f"cov_{a}_{b}") for a, b in _PAIRS]
    return frame.groupBy("group", "start").agg(*(F.avg(a).alias(f"mean_{a}") for a in _NAMES), *spread)


def _distances(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """``points`` with their squared Mahalanobis ``distance`` from each estimate of their group."""
    frame = points.join(estimates, "group")
    for i, a in enumerate(_NAMES):
        known = sum((F.col(f"f_{a}_{b}") * F.col(f"z_{b}") for b in _NAMES[:i]), F.lit(0.0))
        frame = frame.withColumn(f"z_{a}", (F.col(a) - F.col(f"mean_{a}") - known) / F.col(f"f_{a}_{a}"))
    distance = sum((F.col(f"z_{a}") * F.col(f"z_{a}") for a in _NAMES), F.lit(0.0))
    return frame.select(*points.columns, "start", distance.alias("distance"))


def _median_start(points: DataFrame) -> DataFrame:
    """Medians as the centre, and the median deviations from them as the spread."""
    medians = points.groupBy("group").agg(*(F.percentile_approx(a, 0.5).alias(f"mean_{a}") for a in _NAMES))
    away = points.join(medians, "group").select("group", *(F.abs(F.col(a) - F.col(f"mean_{a}")).alias(a) for a in _NAMES))
    spread = away.groupBy("group").agg(*(F.pow(1.4826 * F.percentile_approx(a, 0.5), 2).alias(f"cov_{a}_{a}") for a in _NAMES))
    none = [F.lit(0.0).alias(f"cov_{a}_{b}") for a, b in _PAIRS if a != b]
    return medians.join(spread, "group").select("*", F.lit("medians").alias("start"), *none)


def group_estimates(points: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of each ``group`` of ``points``, from its most compact part.

    ``scale`` is what the group's squared distances have to be divided by to be
    those of a normal distribution.
    """
    classic = _moments(points.withColumn("start", F.lit("all texts")))
    estimates = stored(_factors(classic.unionByName(_median_start(points))), "estimates")
    for _ in range(STEPS):
        measured = _distances(points, estimates)
        limits = measured.groupBy("group", "start").agg(F.percentile_approx("distance", CORE).alias("limit"))
        core = measured.join(limits, ["group", "start"]).where("distance <= limit")
        estimates = stored(_factors(_moments(core)), "estimates")
    best = estimates.groupBy("group").agg(F.min(F.struct("size", "start")).alias("best")).select("group", "best.start")
    estimates = estimates.join(best, ["group", "start"])
    middle = _distances(points, estimates).groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("distance", 0.5).alias("middle")
    )
    scale = F.greatest(F.col("middle") / CHI_SQUARED_MEDIAN, F.lit(1.0))
    return estimates.join(middle.where(F.col("n") >= LEAST_TEXTS).select("group", scale.alias("scale")), "group")


def judge_by_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every text and whether it is ``kept``.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words``
    (words in runs of eight that occur twice or more in the text), ``base_failed``
    (fewer than 20 words, or more than 30 percent of them repeated), ``kept`` and
    ``distance``, the squared Mahalanobis distance from the texts of the same
    language and source.

    Missing texts, languages and sources read as empty.  Where fewer than ``LEAST_TEXTS`` texts can be compared at all, ``distance`` is
    null and no text is an outlier.  Repeated rows are judged alike and each row stays.
    An empty table gives no rows.  Other columns are ignored.
    """
    own = docs.select("doc_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    stats = stored(text_counts(own).withColumn("base_failed", failed), "text-counts")
    measures = [F.expr(how).cast("double").alias(name) for name, (how, _) in STATISTICS.items()]
    points = stored(_grouped(stats.where("not base_failed")).select("*", *measures), "text-statistics")
    estimates = stored(group_estimates(points.select("group", *_NAMES)), "estimates")
    scales = estimates.select("group", "scale")
    judged = _distances(points, estimates.drop("scale")).join(scales, "group").withColumn("distance", F.col("distance") / F.col("scale"))
    unjudged = points.join(scales, "group", "left_anti").withColumn("distance", F.lit(None).cast("double"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rows = [frame.select(*columns, "distance") for frame in (judged, unjudged)]
    rows.append(stats.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance")))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MOST_DISTANCE)
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).select(*columns, kept.alias("kept"), "distance")


def outliers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of all documents, and which of them fit their language and source."""
    return judge_by_statistics(read_table(spark, tables_dir, "documents"))
