import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from meldkamer.llm import phrases
from meldkamer.llm.phrases import PhraseTrie, fixed_phrases
from meldkamer.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, phrase int, n int"


def brute_force(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _, _ in rows:
        lang = lang or "und"
        text = "".join(c.lower() if c < "\x7f" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q[i : i + k] for q, b in candidates.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if f[q[i : i + k]] <= b}
        scored = []
        for p, a in candidates.items():
            if p not in inner:
                cuts = [(Fraction(1000 * a * totals[lang], f[p[:k]] * f[p[k:]]) // 1, k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def invented(seed):
    """Made-up texts in which some phrases return."""
    rng = random.Random(seed)
    words = ["ka", "Lo", "mi", "né", "É", "pu-1", "x"]
    fixed = ["ka lo mi né pu-1 x", "mi mi mi mi", "É é", "lo\tx  ka"]
    rows = []
    for i in range(150):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(30))]
        text = "".join(p + rng.choice([" "] * 8 + [", ", ".", "\n", "\v"]) for p in parts)
        rows.append((i, text, rng.choice(["en", "en", "nl", None, "und"]), 0, 0))
    rows += rows[:20]
    rows += [(None, None, "en", 0, 0), (900, "", None, 0, 0), (901, "ka lo mi " * 20_000, "fr", 0, 0), (902, " \t.,\n", "de", 0, 0)]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_count_of_every_phrase(spark, seed):
    rows = invented(seed)
    got = fixed_phrases(spark.createDataFrame(rows, SCHEMA), least_times=5, most=40)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 5, 40)


def test_bursting_and_spilling_lose_no_count():
    rng = random.Random(1)
    trie, expected, got = PhraseTrie(burst=3), Counter(), Counter()
    for _ in range(3000):
        phrase = b"".join(rng.randrange(1, 6).to_bytes(4, "big") for _ in range(rng.randrange(2, 6)))
        trie.add(phrase, 2)
        expected.update({phrase[:end]: 2 for end in range(8, len(phrase) + 1, 4)})
        if trie.sizes.total() > 100:
            for counts in trie.spill(50):
                got.update(counts)
    for counts in trie.spill(0):
        got.update(counts)
    assert got == expected and not trie.subtrees


def test_mistakes_of_the_bit_field_change_no_count():
    rng = random.Random(7)
    text = " ".join(rng.choice("abcdefgh") * rng.randrange(1, 9) for _ in range(5000))
    words = text.split()
    true = Counter(" ".join(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    read = phrases.Words("en", text.encode())
    keys, times = np.unique(np.concatenate([k for k, _ in read.keys()]), return_counts=True)
    field = np.random.default_rng(7).integers(0, 2**64, size=1024, dtype=np.uint64)
    places = keys[times >= 5] >> np.uint64(48)
    np.bitwise_or.at(field, places >> np.uint64(6), np.uint64(1) << (places & np.uint64(63)))
    counter = phrases.PhraseCounter("en")
    counter.read(read, field)
    got = {p: n for run in counter.runs() for p, n in zip(run["phrase"].to_pylist(), run["times"].to_pylist()) if p}
    assert all(true[p] == n or n < 5 for p, n in got.items())
    assert {p for p, n in true.items() if n >= 5} <= got.keys()


def test_reports_do_not_grow_with_the_number_of_splits(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(phrases, "stored", lambda frame, purpose: kept.setdefault(purpose, stored(frame, purpose)))
    docs = spark.createDataFrame([(i, "ka lo mi né", "en", 0, 0) for i in range(256)], SCHEMA).repartition(64)
    counts, _ = phrases.phrase_counts(docs, least_times=5)
    assert {(r.phrase, r.times) for r in counts.collect()} >= {("ka lo mi né", 256), ("mi", 256)}
    # Four words and six phrases of several, and the number of all words.
    assert kept["phrase-runs"].count() <= 11 * 2 * spark.sparkContext.defaultParallelism


def test_scores_of_very_large_counts_are_exact(spark):
    big = 10**13
    counts = spark.createDataFrame([("en", "a b", 2, big - 7), ("en", "a", 1, big), ("en", "b", 1, big - 3)], phrases.RUN_SCHEMA)
    candidates = counts.where("n_words = 2").selectExpr("lang", "phrase", "n_words", f"{9 * big}L as n", "times as a", "split(phrase, ' ') as words")
    (row,) = phrases._weakest_cuts(candidates, counts).collect()
    assert row.score == 1000 * (big - 7) * 9 * big // (big * (big - 3))


def test_empty_table(spark):
    assert fixed_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
