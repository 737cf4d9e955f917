"""Nearest neighbours by Euclidean distance, abandoning far candidates after a few dimensions.

Vectors are sorted into lists around centres, and a query looks at the lists
whose centres are nearest.  Within a list all vectors are rotated at random,
which spreads their differences evenly over the dimensions: the distance over
the first columns then estimates the whole distance, with a known error.  After
each block of columns, candidates whose estimate is beyond the query's tenth
distance by more than that error are dropped, so most cost a fraction of a full
comparison.  The survivors' distances are computed exactly, on the original
vectors in double precision.

Lists are dealt to shards of about ``BLOCK`` vectors, so a query is sent once to
each shard that holds some of its lists rather than once to each list.  Shards and
queries are split into blocks, so a list that holds much of the table is searched
by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meldkamer.llm.storage import read_table, stored
from meldkamer.sources.html_rows import ship_package

# Vectors that the centres are fitted on, picked by a hash of their id.
FIT_VECTORS = 20_000
MOST_LISTS = 4096
FIT_ROUNDS = 8
# Share of the lists that a query looks at.  Neighbours of vectors that hardly
# cluster lie in many lists: a quarter of the lists holds only two thirds of them.
PROBED = 0.8
# Vectors, and queries, that one task compares.
BLOCK = 4096
COLUMNS = 16
# Error, in units of 1 / sqrt(columns seen), at which a candidate is abandoned.
CONFIDENCE = 2.1
# Error of a squared distance, as a share of the squared lengths.
ROUNDING = 1e-12
# The lists that a query looks at hold this many vectors for each neighbour it wants, if there are as many.
LEAST_SEEN = 100

RESULT_SCHEMA = "query_id long, vec_id long, score double"


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.Generator(np.random.PCG64(11)).standard_normal((size, size)))[0]


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length, without nulls, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1)[None, :] - 2 * points @ centres.T


def fit_centres(vectors: DataFrame, count: int) -> np.ndarray:
    """Centres of about as many lists as the square root of ``count``, from a bounded sample."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS).select("vector").toArrow()
    points = _matrix(sample.column("vector").combine_chunks())
    lists = min(MOST_LISTS, max(1, int(np.sqrt(count))), len(points))
    centres = points[np.random.Generator(np.random.PCG64(12)).permutation(len(points))[:lists]]
    for _ in range(FIT_ROUNDS):
        nearest = _squared(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=lists)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _assigned(vectors: DataFrame, centres: np.ndarray, sizes: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """``vectors`` with the number of their nearest centre.

    With the ``sizes`` of the lists: the numbers of as many of the nearest ones as
    make up ``PROBED`` of them and hold ``least`` vectors.
    """
    known = vectors.sparkSession.sparkContext.broadcast(centres)

    def nearest(distances: np.ndarray) -> list[np.ndarray]:
        if sizes is None:
            return list(distances.argmin(axis=1).astype(np.int32)[:, None])
        order = distances.argsort(axis=1).astype(np.int32)
        enough = (np.cumsum(sizes[order], axis=1) < least).sum(axis=1) + 1
        return [row[: max(n, round(PROBED * len(sizes)))] for row, n in zip(order, enough)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(start, BLOCK)
                lists = nearest(_squared(_matrix(batch.column("vector")), known.value))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int32()))], names=["vec_id", "vector", "lists"])

    return vectors.mapInArrow(assign, "vec_id long, vector array<double>, lists array<int>")


def _scan(
    queries: np.ndarray, query_ids: np.ndarray, probed: list, vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, k: int
) -> Iterator[tuple]:
    """The nearest vectors of one block to each query, from the lists that it probes."""
    size = vectors.shape[1]
    rotation = _rotation(size)
    columns = np.ascontiguousarray((vectors @ rotation).T)
    longest = (vectors**2).sum(axis=1).max()
    for query, turned, query_id, own in zip(queries, queries @ rotation, query_ids, probed, strict=True):
        left = np.flatnonzero(np.isin(lists, own) & (ids != query_id))
        # The first candidates, compared in full, give the distance to beat.
        first = left[: 4 * k]
        limit = np.partition(((vectors[first] - query) ** 2).sum(axis=1), min(k, len(first)) - 1)[min(k, len(first)) - 1] if len(first) >= k else np.inf
        partial = np.zeros(len(left))
        # Rounding in the turned columns, which counts where the distance to beat is near 0.
        rounding = ROUNDING * (longest + (query**2).sum())
        for seen in range(0, size, COLUMNS):
            block = slice(seen, min(seen + COLUMNS, size))
            partial += ((columns[block, left] - turned[block, None]) ** 2).sum(axis=0)
            share = block.stop / size
            slack = 1e-9 if share == 1 else CONFIDENCE / np.sqrt(block.stop)
            stays = partial <= limit * share * (1 + slack) ** 2 + rounding
            left, partial = left[stays], partial[stays]
        exact = np.sqrt(((vectors[left] - query) ** 2).sum(axis=1))
        for at in np.lexsort((ids[left], exact))[:k]:
            yield int(query_id), int(ids[left[at]]), float(exact[at])


def _search(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows = []
        if queries.num_rows and vectors.num_rows:
            points, others = (_matrix(t.column("vector").combine_chunks()) for t in (queries, vectors))
            asked = points, queries.column("vec_id").to_numpy(), queries.column("lists").to_pylist()
            rows = list(_scan(*asked, others, vectors.column("vec_id").to_numpy(), vectors.column("list").to_numpy(), k))
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=["query_id", "vec_id", "score"])

    return search


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def _each_block(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _own_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(blocks)).cast("int")


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared: finite, not null, not all zero."""
    vector = F.col("embedding").cast("array<double>")
    rows = table.select(F.col("vec_id").cast("long"), vector.alias("vector")).where("vec_id is not null and size(vector) > 0")
    return rows.where(F.forall("vector", _finite) & F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query, other than the query itself.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance; equal
    distances go by ``vec_id``.  Vectors that are null, all zero or hold null or
    non-finite components take no part; of rows that repeat an id one counts.
    All vectors must have the same length.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    table = stored(usable_vectors(vectors), "vectors")
    count = table.count()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centres = fit_centres(table, count)
    shards = min(len(centres), -(-count // BLOCK))

    def shard(number: Column) -> Column:
        return F.pmod(number, F.lit(shards))

    listed = _assigned(table, centres).select("vec_id", "vector", F.get("lists", F.lit(0)).alias("list"))
    listed = stored(listed.withColumn("shard", shard(F.col("list"))), "listed")
    sizes = np.zeros(len(centres), dtype=np.int64)
    for row in listed.groupBy("list").count().collect():  # MOST_LISTS at most
        sizes[row["list"]] = row["count"]
    asked = _assigned(usable_vectors(queries), centres, sizes, LEAST_SEEN * k)
    asked = asked.withColumn("shard", F.explode(F.array_distinct(F.transform("lists", shard))))
    asked = stored(asked.withColumn("lists", F.filter("lists", lambda number: shard(number) == F.col("shard"))), "asked")

    blocks = listed.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("v_blocks"))
    rounds = asked.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("q_blocks"))
    # One row for each shard, MOST_LISTS at most.
    shares = F.broadcast(blocks.join(rounds, "shard"))
    left = asked.join(shares, "shard").select("vec_id", "vector", "lists", "shard", _own_block("q_blocks").alias("q"), _each_block("v_blocks").alias("v"))
    right = listed.join(shares, "shard").select("vec_id", "vector", "list", "shard", _own_block("v_blocks").alias("v"), _each_block("q_blocks").alias("q"))
    task = ["shard", "q", "v"]
    found = left.groupBy(*task).cogroup(right.groupBy(*task)).applyInArrow(_search(k), RESULT_SCHEMA)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors to each whose id is divisible by 100, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
