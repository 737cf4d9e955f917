import random

import pytest

from meldkamer.llm.quality import judge_texts
from tests.llm.corpus import prose

SCHEMA = "doc_id long, text string, lang string, source string, quality string"
LABELS = "doc_id long, quality int, toxic int"


def text_of(i):
    """Made-up prose; every fourth text is spoiled by signs, every fifth holds a made-up insult."""
    words = prose(i, 60).split(" ")
    if i % 4 == 0:
        words = [w + "%%%" for w in words]
    if i % 5 == 0:
        words[random.Random(i).randrange(60)] = "Blorgface,"
    return " ".join(words)


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, text_of(i), "en", f"site{i % 7}", "x") for i in range(1500)]
    rows += [(5000, None, None, None, "x"), (5001, "", "en", "site1", "x"), (None, text_of(3), "en", "site1", "x"), (5002, text_of(7) * 4000, "en", "site1", "x")]
    labels = [(i, int(i % 4 != 0), int(i % 5 == 0)) for i in range(1000)] + [(None, 1, 0), (3, None, 1), (7, 1, None), (9, 1, 0), (9, 1, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return len(rows), judge_texts(docs, spark.createDataFrame(labels, LABELS)).collect()


def test_held_out_texts_are_judged_right(judged):
    size, got = judged
    assert len(got) == size
    held_out = [r for r in got if r.doc_id is not None and 1000 <= r.doc_id < 1500]
    right = [r for r in held_out if r.kept == (r.doc_id % 4 != 0 and r.doc_id % 5 != 0)]
    assert len(held_out) == 500 and len(right) >= 490


def test_odd_rows_have_chances(judged):
    odd = {r.doc_id: r for r in judged[1] if r.doc_id is None or r.doc_id >= 5000}
    assert len(odd) == 4 and all(0 <= r.quality <= 1 and 0 <= r.toxicity <= 1 for r in odd.values())
    assert odd[5002].kept and odd[None].kept


def test_without_labels_or_rows(spark):
    none = spark.createDataFrame([], LABELS)
    got = judge_texts(spark.createDataFrame([(1, "some text", "en", "a", "x")], SCHEMA), none).collect()
    assert [(r.quality, r.toxicity, r.kept) for r in got] == [(0.5, 0.5, True)]
    assert judge_texts(spark.createDataFrame([], SCHEMA), none).count() == 0
