import math

import numpy as np
import pytest

from meldkamer.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, queries, k=10):
    usable = {i: np.array(v, dtype=float) for i, v, _ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(usable))
    points = np.stack([usable[i] for i in ids])
    found = {}
    for q in queries:
        if q in usable:
            distances = np.sqrt(((points - usable[q]) ** 2).sum(axis=1))
            order = [j for j in np.lexsort((ids, distances)) if ids[j] != q][:k]
            found[q] = [(int(ids[j]), distances[j]) for j in order]
    return found


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(12, 24))[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 24)) * 0.6
    points[1000:1400] = points[1000]  # one very common vector
    rows = [(i, [float(np.float32(x)) for x in p], "x") for i, p in enumerate(points)]
    rows += [(5000, None, "x"), (5100, [0.0] * 24, "x"), (5200, [math.nan] * 24, "x"), (5300, [None] * 24, "x"), (None, [1.0] * 24, "x"), rows[0]]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    want = brute_force(rows, range(0, 6000, 50))
    assert got.keys() == want.keys() and all(len(g) == 10 for g in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 10 * len(want)
    values = {i: np.array(v) for i, v, _ in rows[:3000]}
    assert all(s == np.sqrt(((values[q] - values[i]) ** 2).sum()) for q, found in got.items() for i, s in found)
    assert got[1000] == want[1000]  # ties go by id


def test_recall_without_clusters(spark):
    points = np.random.default_rng(2).normal(size=(6000, 32))
    table = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points)], SCHEMA)
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    want = brute_force([(i, p, "x") for i, p in enumerate(points.tolist())], range(0, 6000, 50))
    assert sum(len(got[q] & {i for i, _ in want[q]}) for q in want) >= 0.9 * 10 * len(want)


def test_small_tables_give_every_neighbour(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (np.eye(3)[i % 3] * 100 + rng.normal(size=3)).tolist(), "x") for i in range(12)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest_neighbours(table, table).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [i for i, _ in found] for q, found in brute_force(rows, range(12)).items()}


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 3.0], "x")], SCHEMA)
    assert [tuple(r) for r in nearest_neighbours(table, table).orderBy("query_id").collect()] == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty, empty).count() == 0


@pytest.mark.parametrize("size", [64, 100])
def test_a_vector_that_half_the_table_repeats(spark, size):
    points = np.random.default_rng(size).normal(size=(300, size)) * 30
    points[::2] = points[0]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, SCHEMA)
    want = brute_force(rows, range(300))
    for queries in (table.where("vec_id = 0"), table.where("vec_id % 5 = 0")):
        got = {}
        for r in nearest_neighbours(table, queries).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append(r.vec_id)
        assert len(got) == queries.count() and all(found == [i for i, _ in want[q]] for q, found in got.items())
