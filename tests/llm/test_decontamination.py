import math
import random

from meldkamer.llm.decontamination import LEAST_SIMILARITY, find_benchmark_items
from tests.llm.corpus import prose

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string"


def test_finds_items_wherever_they_stand(spark):
    items = [(k, prose(5000 + k, 7 + 2 * k)) for k in range(40)] + [(90, "tiny item"), (91, None), (92, ""), (93, "unused item text")]
    docs, want = [], {}
    for i in range(300):
        item, text = items[i % 41]
        before, after = prose(i, i % 57), prose(1000 + i, 10 + i % 23)
        if i % 3 == 0:
            docs.append((i, f"{before} {after}", "x"))
            continue
        docs.append((i, f"{before}\n{text.upper() if i % 2 else text} {after}", "x"))
        start = len(before.split())
        want[i, item] = (start, start + len(text.split()), 1.0)
    docs += [(1000, None, "x"), (1001, "", "x"), (None, items[20][1], "x"), (1002, prose(7, 40_000) + " " + items[30][1], "x")]
    want |= {(None, 20): (0, 47, 1.0), (1002, 30): (40_000, 40_067, 1.0)}
    got = find_benchmark_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id): (r.start_word, r.end_word, r.similarity) for r in got} == want


def test_finds_changed_items_and_leaves_half_items(spark):
    words = prose(1, 60).split()
    item = [(1, " ".join(words))]
    docs = [(0, " ".join([*words[:-1], "other"]), ""), (1, "changed " + " ".join(words[1:]), ""), (2, " ".join(words[:30]), "")]
    docs += [(3, " ".join([*words[:30], "new", *words[31:]]), ""), (4, " ".join(words[k] for k in range(59, -1, -1)), "")]
    got = find_benchmark_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(item, ITEMS))
    assert sorted(r.doc_id for r in got.collect()) == [0, 1, 3]


def test_finds_items_with_words_put_in_or_left_out(spark):
    items = {k: prose(300 + k, n).split() for k, n in enumerate([59, 20, 59, 600, 20])}
    texts = {
        0: [*items[0][:30], "three", "new", "words", *items[0][30:]],
        1: items[1][2:],
        2: items[2][11:],
        3: [*items[3][:200], *prose(8, 62).split(), *items[3][262:]],
        4: [*items[4][:8], *prose(9, 40).split(), *items[4][8:]],  # too much between the halves
    }
    docs = [(k, f"{prose(40 + k, 33 + k)} {' '.join(text)} {prose(50 + k, 25)}", "") for k, text in texts.items()]
    items = [(k, " ".join(words)) for k, words in items.items()]
    got = find_benchmark_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    want = {(k, k): (33 + k, 33 + k + len(texts[k])) for k in range(4)}
    assert {(r.doc_id, r.item_id): (r.start_word, r.end_word) for r in got} == want


def _shingles(words):
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_finds_the_same_as_comparing_every_passage(spark):
    rng = random.Random(3)
    opening = prose(77, 9).split()  # several items begin alike
    items = {k: (opening if k % 2 else []) + prose(600 + k, rng.randrange(12, 50)).split() for k in range(8)}
    sets = {k: _shingles(words) for k, words in items.items()}
    every = [s for own in sets.values() for s in own]
    weight = {s: 1 + math.log(len(items) / every.count(s)) for s in every}
    docs = {}
    for i in range(60):
        text = list(items[i % 8])
        for _ in range(i % 3):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(3)] = ["new"] * rng.randrange(3)
        text = text[rng.randrange(4) :]
        docs[i] = prose(i, 6).split() + text + prose(900 + i, 5).split()

    want = {}
    for i, words in docs.items():
        for k, own in sets.items():
            total = sum(weight[s] for s in own)
            for start in range(len(words) - 4):
                seen, common, union = set(), 0.0, total
                for end in range(start + 5, len(words) + 1):
                    shingle = tuple(words[end - 5 : end])
                    if shingle in own and shingle not in seen:
                        common += weight[shingle]
                    elif shingle not in seen:
                        union += weight.get(shingle, 1 + math.log(len(items)))
                    seen.add(shingle)
                    if common / union >= LEAST_SIMILARITY:
                        want[i, k] = max(want.get((i, k), 0), common / union)
    rows = spark.createDataFrame([(i, " ".join(w), "") for i, w in docs.items()], DOCS)
    known = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], ITEMS)
    got = {(r.doc_id, r.item_id): r.similarity for r in find_benchmark_items(rows, known).collect()}
    assert got.keys() == want.keys() and 20 < len(want) < 60
    assert all(abs(got[pair] - want[pair]) < 1e-4 for pair in want)


def test_several_passes_over_a_large_benchmark(spark, monkeypatch):
    from meldkamer.llm import decontamination

    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 3)
    items = [(k, prose(k, 20)) for k in range(10)]
    docs = spark.createDataFrame([(k, "some words " + text, "") for k, text in items], DOCS)
    got = find_benchmark_items(docs, spark.createDataFrame(items, ITEMS))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(k, k) for k in range(10)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert find_benchmark_items(docs, items).count() == 0
    assert find_benchmark_items(spark.createDataFrame([(1, "a b c", "")], DOCS), items).count() == 0
