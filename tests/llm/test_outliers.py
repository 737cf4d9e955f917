import random
import re
from collections import Counter

from meldkamer.llm.outliers import LEAST_TEXTS, judge_by_statistics, text_counts

from tests.llm.corpus import prose

SCHEMA = "doc_id long, text string, lang string, source string, words int, n_words int"


def counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "é", "a " * 40, "a b\n\na b\n a b", "x\x1fy 𝒳|&\v<>"]
    for _ in range(300):
        words = [rng.choice("abcé#") * rng.randrange(1, 3) for _ in range(rng.randrange(30))]
        again = words[: rng.randrange(20)] + ["|"] + words
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t ", "\r\n"]) for w in again))
    texts.append(" ".join(f"w{i % 9000}" for i in range(20_000)))
    rows = [(i, t, "en", "a", 0, 0) for i, t in enumerate(texts)]
    own = spark.createDataFrame(rows, SCHEMA).select("doc_id", "text")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in text_counts(own).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_rejects_texts_unlike_their_source(spark):
    # Made-up prose, and tables full of symbols that some sources hold.
    rng = random.Random(5)
    rows = []
    for i in range(2 * LEAST_TEXTS):
        rows.append((i, prose(i, rng.randrange(40, 300)), "en", "a", 0, 0))
    for i in range(LEAST_TEXTS // 5):
        rows.append((1000 + i, prose(i, 80).replace(" ", " | "), "en", "a", 0, 0))
    # In a source of tables they are what is usual.
    for i in range(LEAST_TEXTS + 10):
        rows.append((2000 + i, prose(i, rng.randrange(40, 300)).replace(" ", " | "), "en", "b", 0, 0))
    # Small sources are judged together.
    for i in range(LEAST_TEXTS + 10):
        rows.append((3000 + i, prose(i, rng.randrange(40, 300)), None, f"s{i}", 0, 0))
    rows += [(4000, prose(1, 80).replace(" ", " | "), None, None, 0, 0), (4001, None, None, None, 0, 0), (None, "too short", "en", "a", 0, 0)]
    rows += [rows[0]] * 3
    got = judge_by_statistics(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    rejected = {r.doc_id for r in got if not r.kept}
    assert {i for i in rejected if i not in (None, 4000, 4001)} == set(range(1000, 1000 + LEAST_TEXTS // 5))
    assert {None, 4000, 4001} <= rejected


def test_few_texts_and_empty_table(spark):
    few = spark.createDataFrame([(1, prose(1, 50), "en", "a", 0, 0), (2, "|" * 50, "en", "a", 0, 0)], SCHEMA)
    assert {r.doc_id: (r.kept, r.distance) for r in judge_by_statistics(few).collect()} == {1: (True, None), 2: (False, None)}
    assert judge_by_statistics(few.limit(0)).count() == 0
