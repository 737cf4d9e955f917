"""Credentials in texts, judged by how many owners in the corpus hold the same value.

Three base patterns find assignments (``token = "..."``), cloud access keys
and long hexadecimal strings.  What they find always stays in the result.  A
fourth, looser pattern finds long mixed strings without any keyword nearby;
most of those are identifiers or samples, so one is reported only when the
corpus shows it to belong to few owners.

Ownership is counted over the whole corpus: every value is reduced to a hash,
and distinct repositories and owners are counted for each hash.  Values that
many of them hold are copied examples from manuals or licences; values of one
owner in a few repositories look like live credentials.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meldkamer.llm.joins import join_groups
from meldkamer.llm.storage import read_table, stored

KINDS = ("assign", "access", "hex", "opaque")

ASSIGN = (
    r"(?i:password|passwd|secret|token|api_?key)"
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# A run of capitals and digits, or of hexadecimal digits, is always matched
# whole, so its least length can stand in the pattern.
ACCESS = r"(AKIA[A-Z0-9]{16,})"
HEX = r"(?<![0-9a-f])([0-9a-f]{24,})"
OPAQUE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]{0,40}[0-9])(?=[a-z0-9+/_=-]{0,40}[A-Z])(?=[A-Z0-9+/_=-]{0,40}[a-z])"
    r"([A-Za-z0-9+/_=-]{32,})"
)
PATTERNS = dict(zip(KINDS, (ASSIGN, ACCESS, HEX, OPAQUE), strict=True))
SHORTEST_ASSIGNED = 6
# A value that this many owners hold, or that stands in this many repositories of any owner, is a copied example.
COPIED_OWNERS = 3
COPIED_REPOSITORIES = 20

_MATCHES = "array<struct<kind:int,place:int,gap:int,length:int,value:long,long_enough:boolean>>"


def _matches(text: Column, kind: str) -> Column:
    """A pattern's matches in order, with their lengths and those of the gaps before them.

    The gaps come from splitting the text at the matches.  Each match ends where
    all lengths up to it add up to, which ``_spans`` computes.
    """
    pattern = F.lit(PATTERNS[kind])
    parts = F.arrays_zip(
        F.split(text, PATTERNS[kind], -1).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("hit"),
        F.regexp_extract_all(text, pattern, 1).alias("value"),
    )

    def match(part: Column, place: Column) -> Column:
        least = SHORTEST_ASSIGNED if kind == "assign" else 1
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            place.alias("place"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["hit"]).alias("length"),
            F.xxhash64(part["value"]).alias("value"),
            (F.length(part["value"]) >= least).alias("long_enough"),
        )

    return F.when(text.rlike(PATTERNS[kind]), F.transform(parts, match)).otherwise(F.array().cast(_MATCHES))


def _spans(found: DataFrame) -> DataFrame:
    """One row for each match, with its ``span`` in code points, the end exclusive."""
    each = found.select("row", "owner", "repository", F.inline("matches")).where("length is not null")
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("place")).cast("int")
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "kind", "end")
    return each.withColumn("end", end).where("long_enough").select("row", "owner", "repository", "value", span.alias("span"))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    parts = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.array_join(parts, ",")


def _count(spans: str, test: Callable[[Column], Column]) -> Column:
    return F.when(F.col(spans).isNull(), 0).otherwise(F.size(F.filter(spans, test))).cast("long")


def _of_kind(number: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == number


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "source") -> DataFrame:
    """Secrets of every text, one row for each row of ``docs``.

    Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the base
    matches; ``base_spans`` and ``spans``, text of the form
    ``kind:start:end,...`` in order of start and kind, without and with the
    spans that ownership adds; ``n_live`` and ``n_copied``, how many spans hold
    a value that looks live, or copied.

    ``owner`` and ``repository`` name the columns that say where a text comes
    from; repositories of different owners are different ones.  A null text
    reads as empty and has no spans.  Rows without an owner count as one owner,
    and an owner's rows without a repository as one repository; repeated rows count once for ownership and each get a result.
    Other columns of ``docs`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.concat(*(_matches(text, kind) for kind in KINDS)).alias("matches"),
    )
    # Written once: the row numbers stay the same when a later task is retried.
    found = stored(found, "secret-matches")
    each = stored(_spans(found), "secret-spans")
    holders = (
        each.groupBy("value", "owner", "repository")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value", "owner")
        .agg(F.count(F.lit(1)).alias("repositories"), F.sum("n").alias("n"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"), F.sum("n").alias("n"))
    )
    copied = (F.col("owners") >= COPIED_OWNERS) | (F.col("repositories") >= COPIED_REPOSITORIES)
    holders = stored(holders.select("value", copied.alias("copied"), "n"), "secret-holders")
    total = holders.agg(F.sum("n")).first()[0] or 0

    # Of the base spans, those before a loose one reach furthest to its right, and the next one starts first.
    opaque = KINDS.index("opaque")
    order = "(PARTITION BY row ORDER BY span.start, span.kind)"
    judged = join_groups(each, holders, ["value"], "n", total).withColumns(
        {
            "last_end": F.expr(f"max(IF(span.kind < {opaque}, span.end, NULL)) OVER {order}"),
            "next_start": F.expr(f"lead(IF(span.kind < {opaque}, span.start, NULL)) IGNORE NULLS OVER {order}"),
        }
    )
    covered = (F.col("last_end") > F.col("span.start")) | (F.col("next_start") < F.col("span.end"))
    stays = (F.col("span.kind") < opaque) | ~(F.col("copied") | F.coalesce(covered, F.lit(False)))
    judged = (
        judged.where(stays)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("span.start", "span.kind", "span.end", "copied"))).alias("spans"))
        .withColumn("base", F.filter("spans", lambda s: s["kind"] < opaque))
    )
    return (
        found.select("row", "doc_id")
        .join(judged, "row", "left")
        .select(
            "doc_id",
            *(
                _count("base", _of_kind(number)).alias(f"n_{KINDS[number]}")
                for number in range(opaque)
            ),
            F.coalesce(_joined(F.col("base")), F.lit("")).alias("base_spans"),
            F.coalesce(_joined(F.col("spans")), F.lit("")).alias("spans"),
            _count("spans", lambda s: ~s["copied"]).alias("n_live"),
            _count("spans", lambda s: s["copied"]).alias("n_copied"),
        )
    )


def secrets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents, with the base spans as a digest."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    digest = F.sha2("base_spans", 256).alias("base_sha256")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", digest, "spans", "n_live", "n_copied")
