import re

from pyspark.sql import functions as F

from meldkamer.llm.near_copies import near_copy_groups
from tests.llm.corpus import edited, prose

SCHEMA = "doc_id long, text string, n_shingles string"


def shingle_set(text, size):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^ \t-\r]+", lower)
    if not words:
        return set()
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, size):
    """Components by comparing every two documents."""
    sets = {i: shingle_set(t, size) for i, t, _ in rows if i is not None}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def rows_for_test():
    rows = []
    for group in range(12):
        base = prose(group, 60 + 15 * group)
        rows += [(1000 - 40 * group - k, edited(base, k, k), "x") for k in range(9)]
        rows.append((2000 + group, base.upper() if group % 2 else base.replace(" ", "\n "), "x"))
    rows += [(3000 + k, prose(500 + k, 120), None) for k in range(40)]
    rows += [
        (4000, None, "x"), (4001, "", "x"), (4002, " \t\n", "x"), (4003, "one", "x"), (4004, "One", "x"),
        (4005, "one two three", "x"), (4006, "one  two three", "x"), (4007, "one two three four", "x"),
        (4008, "É é", "x"), (4009, "é é", "x"), (4010, prose(900, 30000), "x"), (4011, prose(900, 30000) + " end", "x"),
        (4012, "q" * 400_000, "x"),
    ]
    return rows


def test_groups_equal_those_of_comparing_every_pair(spark):
    rows = rows_for_test()
    got = near_copy_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), words=4)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == brute_force(rows, 4)


def test_rows_without_id_and_repeated_rows(spark):
    text = prose(1, 50)
    rows = [(None, text, "x"), (None, text, "x"), (7, text, "x"), (7, text, "x"), (9, text, "x")]
    got = near_copy_groups(spark.createDataFrame(rows, SCHEMA))
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in got.collect()), key=str)
    assert found == [(7, 7, True), (7, 7, True), (9, 7, False), (None, None, True), (None, None, True)]


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_group_of_near_copies_is_joined_across_blocks(spark, monkeypatch):
    from meldkamer.llm import near_copies

    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 500)
    base = prose(3, 100)
    rows = [(k, edited(base, k, k % 6), "x") for k in range(120)]
    got = near_copy_groups(spark.createDataFrame(rows, SCHEMA), words=4)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == brute_force(rows, 4)
    assert got.where(F.col("kept")).count() < 60
