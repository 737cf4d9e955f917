"""Near-copies of documents, found through an inverted join on MinHash coordinates.

Documents are compared as sets of word shingles.  Every distinct set gets a
MinHash signature, and is posted under its (coordinate, value) pairs.  Two
sets with Jaccard similarity J agree on each coordinate with probability J, so
a pair agreeing on fewer than ``MATCHES`` of ``COORDINATES`` is not worth
comparing.  That threshold prunes the postings without losing a pair:

* skipping: a set with fewer than ``MATCHES`` values that any other set has
  cannot reach the threshold and leaves the join;
* prefixes: two sets that agree on ``MATCHES`` coordinates also agree on one
  of the ``COORDINATES - MATCHES + 1`` rarest of either, so only those are
  joined.  Values that many documents share are hardly ever among them.

Pairs that reach the threshold are confirmed on their full shingle sets.

Only connected groups are asked for, so no group's pairs are listed.  First
each posting list is compared with its most central member, which ties a large
group of copies together in as many comparisons as it has members.  Lists that
still span several groups are then compared in blocks of bounded size, one pair
of blocks to a task, and only the links that join two groups leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meldkamer.llm.storage import read_table, stored
from meldkamer.llm.words import hashed_texts, mix, shingles
from meldkamer.operators.linking import connected_components
from meldkamer.sources.html_rows import ship_package

COORDINATES = 24
# At similarity 0.8, fewer than 10 of 24 coordinates agree once in a million pairs.
MATCHES = 10

_FACTORS = np.random.Generator(np.random.PCG64(17)).integers(
    0, 2**63, size=COORDINATES, dtype=np.uint64
) * np.uint64(2) + np.uint64(1)
_ROWS_AT_ONCE = 4096
# Shingles held by one block of sets in a block comparison.
BLOCK_SHINGLES = 200_000

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, tokens array<long>"
SET_SCHEMA = "node long, shingles array<long>"


def _signature(found: np.ndarray) -> np.ndarray:
    """One token for each coordinate: a hash of the coordinate and its smallest value."""
    smallest = np.full(COORDINATES, 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(found), _ROWS_AT_ONCE):
        values = found[None, start : start + _ROWS_AT_ONCE] * _FACTORS[:, None]
        np.minimum(smallest, values.min(axis=1), out=smallest)
    return mix(smallest + np.arange(COORDINATES, dtype=np.uint64))


def _distinct_shingles(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for piece in hashed_texts(batch.column("text")):
        for row, words in piece.texts():
            yield row, np.unique(shingles(words, size))


def _arrays(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Each document's shingle count, a 128-bit hash of its shingle set, and its MinHash tokens."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sets, tokens = [], [], []
            for _, found in _distinct_shingles(batch, words):
                counts.append(len(found))
                sets.append((mix(found).sum(dtype=np.uint64), np.bitwise_xor.reduce(found)))
                tokens.append(_signature(found) if len(found) else found)
            both = np.array(sets, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(both[:, 0]), pa.array(both[:, 1]), _arrays(tokens)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(sign, SIGNATURE_SCHEMA)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """The distinct shingles of each document, as hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found for _, found in _distinct_shingles(batch, words)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _arrays(sets)], names=["node", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(collect, SET_SCHEMA)


def _posted(nodes: DataFrame) -> DataFrame:
    """Sets that can reach the match threshold, with their shared tokens, rarest first."""
    each = nodes.select("node", "n_shingles", F.explode("tokens").alias("token"))
    shared = each.groupBy("token").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return (
        each.join(shared, "token")
        .groupBy("node", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "token"))).alias("found"),
            F.sum("size").alias("centrality"),
        )
        .where(F.size("found") >= MATCHES)
        .select(
            "node",
            "n_shingles",
            "centrality",
            F.col("found.token").alias("tokens"),
            F.slice(F.col("found.token"), F.lit(1), F.size("found") - F.lit(MATCHES - 1)).alias("prefix"),
        )
    )


def _near_in_size(percent: int) -> Column:
    """Whether two sets' sizes allow the similarity at all."""
    smaller, larger = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
    return smaller * 100 >= larger * percent


def _hubs(lists: DataFrame) -> DataFrame:
    """The most central member of each posting list."""
    best = F.max_by(F.struct("node", "n_shingles"), F.struct("centrality", F.negative("node")))
    return lists.groupBy("token").agg(best.alias("hub")).select("token", F.col("hub.node").alias("hub"), "hub.n_shingles")


def _hub_pairs(lists: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Each posting with the hub of its list."""
    return (
        lists.alias("a")
        .join(hubs.alias("b"), "token")
        .where((F.col("node") != F.col("hub")) & _near_in_size(percent))
        .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
        .distinct()
    )


def _confirmed(pairs: DataFrame, posted: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that agree on enough coordinates and are near on their full sets."""
    tokens = posted.select("node", "tokens")
    matching = (
        pairs.join(tokens.select(F.col("node").alias("a"), F.col("tokens").alias("tokens_a")), "a")
        .join(tokens.select(F.col("node").alias("b"), F.col("tokens").alias("tokens_b")), "b")
        .where(F.size(F.array_intersect("tokens_a", "tokens_b")) >= MATCHES)
        .select("a", "b")
    )
    both = matching.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b"
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return both.where(common * 100 >= union * percent).select("a", "b")


def _block_links(percent: int):
    """Compares the two blocks of sets in a table and returns links between their groups."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes, groups, blocks = (table.column(c).to_numpy() for c in ("node", "group", "block"))
        sets = table.column("shingles").combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        owner = np.repeat(np.arange(len(nodes)), sizes)
        _, shingle, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = times[shingle] > 1
        owner, shingle = owner[shared], np.cumsum(times > 1)[shingle[shared]] - 1
        order = np.argsort(shingle, kind="stable")
        owner, shingle = owner[order], shingle[order]
        left = np.flatnonzero(blocks == blocks.min())
        right = np.flatnonzero(blocks == blocks.max())
        common = np.zeros((len(left), len(right)), dtype=np.float32)
        for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, _ROWS_AT_ONCE):
            low, high = np.searchsorted(shingle, (start, start + _ROWS_AT_ONCE))
            holds = np.zeros((len(nodes), _ROWS_AT_ONCE), dtype=np.float32)
            holds[owner[low:high], shingle[low:high] - start] = 1
            common += holds[left] @ holds[right].T
        union = sizes[left][:, None] + sizes[right][None, :] - common
        near = (common * 100 >= union * percent) & (groups[left][:, None] != groups[right][None, :])
        i, j = np.nonzero(near)
        # One link from a set to each other group is enough to join them.
        _, first = np.unique(np.stack((left[i], groups[right[j]])), axis=1, return_index=True)
        return pa.table({"a": nodes[left[i[first]]], "b": nodes[right[j[first]]]})

    return compare


def _joining_links(posted: DataFrame, hubs: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different groups, from comparing all members of the lists that span several."""
    members = (
        posted.select("node", "n_shingles", F.explode("prefix").alias("token"))
        .join(hubs.select("token", "hub"), "token")
        .select("hub", "node", "n_shingles")
        .distinct()
        .join(groups, "node", "left")
        .select("hub", "node", "n_shingles", F.coalesce("root", "node").alias("group"))
    )
    spans = (
        members.groupBy("hub")
        .agg(
            F.min("group").alias("low"),
            F.max("group").alias("high"),
            F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"),
        )
        .where("low < high")
        .select("hub", "blocks")
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.join(spans, "hub").withColumn("block", block)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        placed.withColumn("other", other)
        .select(
            "hub", "node", "group", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
        )
        .join(sets, "node")
        .groupBy("hub", "low", "high")
        .applyInArrow(_block_links(percent), "a long, b long")
    )


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's group of near-copies.

    Returns ``doc_id``, ``n_shingles`` (size of the shingle set),
    ``component_id`` (smallest ``doc_id`` reachable over links) and ``kept``
    (whether the document is that one), one row for each row of ``docs``.
    Documents are linked when ``100 * intersection >= percent * union``.

    A text shorter than ``words`` is one shingle; a null or empty text has
    none and is linked with nothing.  Rows without an id are linked with
    nothing, have no component and are kept.  Rows that repeat an id count as
    one document.  Other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    signed = stored(signatures(docs, words), "signatures")
    key = ["n_shingles", "set_a", "set_b"]
    nodes = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*key)
        .agg(F.min_by("tokens", "doc_id").alias("tokens"), F.min("doc_id").alias("node"))
    )
    posted = stored(_posted(nodes), "postings")
    wanted = docs.join(posted.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    sets = stored(shingle_sets(wanted, words), "shingle-sets")

    lists = posted.select("node", "n_shingles", "centrality", F.explode("prefix").alias("token"))
    hubs = stored(_hubs(lists), "hubs")
    links = stored(_confirmed(_hub_pairs(lists, hubs, percent), posted, sets, percent), "links")
    joining = _joining_links(posted, hubs, connected_components(links), sets, percent)
    links = links.unionByName(joining)
    groups = connected_components(links)

    copies = nodes.select(*key, "node").join(groups, "node", "left")
    smallest = F.coalesce("root", "node", "doc_id")
    return (
        signed.join(copies, key, "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), smallest))
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def near_copies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy groups of all documents, compared on four-word shingles."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"), words=4)
