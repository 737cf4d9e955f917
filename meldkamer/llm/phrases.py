"""Fixed phrases of each language: words that stand together far more often than chance.

Phrases are counted in a HAT-trie, kept by every task for its share of the
texts: a shallow trie over word ids whose leaves are hash containers.  A
container that grows too large bursts into one more level of the trie.  When a
task holds too many phrases, it spills whole subtrees as sorted runs.  The runs
are dealt by ranges of phrases, so that each partition holds neighbouring
prefixes (a prefix that is too common spans several), and merged there.

Every part of a frequent phrase is frequent itself.  A first pass therefore
counts hashes of single words, pairs and triples, and the tries only take in
phrases whose words, pairs and triples can all be frequent.  The frequent ones are known to the tasks as
a bit field of bounded size: where it says yes by mistake, a rare phrase is
counted for nothing, but none is missed and no count changes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meldkamer.llm.storage import read_table, stored
from meldkamer.llm.words import PIECE_BYTES, hash_words, mix
from meldkamer.sources.html_rows import ship_package

LONGEST = 5
LEAST_TIMES = 100
MOST_PHRASES = 2000
NO_LANGUAGE = "und"

# A container of the trie bursts beyond this many phrases.
BURST = 4096
# A task spills subtrees when its trie or its word list holds this many entries.
MOST_HELD = 1_000_000
# Subtrees are spilled together in runs of about this many phrases.
RUN_SIZE = 100_000
# A task counts up to this many splits of the input together, if all cores stay busy.
SPLITS_PER_TASK = 16
# Phrases of up to this many words are counted by their hashes first.
LONGEST_HASHED = 3
# The bit field has 64 bits or more for each frequent hash, up to 64 MB in all.
BITS_PER_KEY, MOST_BITS = 64, 1 << 29

_TO_PIECE_END = bytes.maketrans(b".,;:!?\v\f\r\t", b"\n" * 9 + b" ")
_SPACE = re.compile(rb"[ \n]")
_ID = 4  # bytes of a word id

RUN_SCHEMA = "lang string, phrase string, n_words int, times long"


class Words:
    """The words of some texts of one language, in order, as hashes."""

    def __init__(self, lang: str, data: bytes) -> None:
        self.data = data.lower().translate(_TO_PIECE_END)
        hashes, starts, begin = [], [], 0
        while begin < len(data):
            gap = _SPACE.search(self.data, begin + PIECE_BYTES)
            end = gap.end() if gap else len(data)
            found, places = hash_words(self.data[begin:end])
            hashes.append(found)
            starts.append(places + begin)
            begin = end
        self.hashes = np.concatenate([np.zeros(0, dtype=np.uint64), *hashes])
        self.starts = np.concatenate([np.zeros(0, dtype=np.int64), *starts])
        self.letters = np.frombuffer(self.data, dtype=np.uint8)
        self.seed = np.frombuffer(blake2b(lang.encode(), digest_size=8).digest(), dtype=np.uint64)

        self.piece = np.searchsorted(np.flatnonzero(self.letters == ord("\n")), self.starts)

    def keys(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one, two and three words: a hash of the phrase at each word, and whether it stays in its piece."""
        keys = mix(self.hashes + self.seed)
        yield keys, np.ones(len(keys), dtype=bool)
        for more in range(1, LONGEST_HASHED):
            keys = mix(self.hashes[:-more] * np.uint64(3) + keys[1:])
            yield keys, self.piece[:-more] == self.piece[more:]

    def texts(self, places: np.ndarray) -> list[bytes]:
        """The words at ``places``."""
        gaps = np.append(np.flatnonzero((self.letters == ord(" ")) | (self.letters == ord("\n"))), len(self.data))
        starts = self.starts[places]
        return [self.data[a:b] for a, b in zip(starts.tolist(), gaps[np.searchsorted(gaps, starts)].tolist())]


class PhraseTrie:
    """Counts of phrases, given as their word ids in ``_ID`` bytes each.

    ``subtrees`` leads from the first word to a node.  A node is a hash
    container, from the rest of the phrase to its count, or, once burst, a
    ``Branch`` that leads from the next word to further nodes.
    """

    class Branch(dict):
        pass

    def __init__(self, burst: int = BURST) -> None:
        self.burst = burst
        self.subtrees: dict[bytes, dict] = {}
        self.sizes: Counter = Counter()

    def add(self, phrase: bytes, times: int) -> None:
        first, at = phrase[:_ID], _ID
        parent, head = self.subtrees, first
        node = parent.get(head)
        while type(node) is PhraseTrie.Branch:
            parent, head = node, phrase[at : at + _ID]
            at += _ID
            node = parent.get(head)
        if node is None:
            node = parent[head] = {}
        rest = phrase[at:]
        if rest in node:
            node[rest] += times
            return
        node[rest] = times
        self.sizes[first] += 1
        if len(node) > self.burst and at < LONGEST * _ID:
            parent[head] = self._split(node)

    def _split(self, container: dict) -> Branch:
        branch = PhraseTrie.Branch()
        for rest, times in container.items():
            branch.setdefault(rest[:_ID], {})[rest[_ID:]] = times
        return branch

    def _phrases(self, node: dict, prefix: bytes) -> Iterator[tuple[bytes, int]]:
        if type(node) is PhraseTrie.Branch:
            for head, child in node.items():
                yield from self._phrases(child, prefix + head)
        else:
            for rest, times in node.items():
                yield prefix + rest, times

    def spill(self, keep: int) -> Iterator[Counter]:
        """Takes out the largest subtrees until ``keep`` phrases are left.

        Gives the counts of each subtree's phrases, including those that only
        stand at the beginning of longer ones.
        """
        held = self.sizes.total()
        for first, size in self.sizes.most_common():
            if held <= keep:
                return
            counts: Counter = Counter()
            for phrase, times in self._phrases(self.subtrees.pop(first), first):
                for end in range(2 * _ID, len(phrase) + 1, _ID):
                    counts[phrase[:end]] += times
            del self.sizes[first]
            held -= size
            yield counts


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """Each language's words, in parts of bounded size (a single long text stays whole)."""
    for batch in batches:
        parts: dict[str, list[bytes]] = {}
        sizes: Counter = Counter()
        for lang, data in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            parts.setdefault(lang, []).append(data)
            sizes[lang] += len(data)
            if sizes[lang] >= PIECE_BYTES:
                yield lang, Words(lang, b"\n".join(parts.pop(lang)))
                del sizes[lang]
        for lang, texts in parts.items():
            yield lang, Words(lang, b"\n".join(texts))


def _key_counts(ranges: int):
    """Sorted keys of short phrases with their counts, one row for each range of keys."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, times = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        part = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        found, starts = np.unique(part, return_index=True)
        cuts = list(pairwise([*starts.tolist(), len(keys)]))
        columns = [[column[a:b].tobytes() for a, b in cuts] for column in (keys, times.astype(np.uint32))]
        return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *map(pa.array, columns)], names=["part", "keys", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for _, words in _words(batches):
            held += [keys[whole] for keys, whole in words.keys()]
            if sum(map(len, held)) >= 8 * MOST_HELD:
                yield counted(held)
        if held:
            yield counted(held)

    return run


def _frequent_in_range(least_times: int):
    def run(table: pa.Table) -> pa.Table:
        keys, times = (np.frombuffer(b"".join(table[c].to_pylist()), dtype=t) for c, t in (("keys", np.uint64), ("times", np.uint32)))
        order = np.argsort(keys)
        keys, starts = np.unique(keys[order], return_index=True)
        frequent = keys[np.add.reduceat(times[order].astype(np.int64), starts) >= least_times]
        return pa.table({"key": frequent.view(np.int64)})

    return run


def frequent_keys(texts: DataFrame, least_times: int) -> np.ndarray:
    """A bit field with the bits of all phrases of up to three words that occur ``least_times`` times or more."""
    ranges = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = texts.mapInArrow(_key_counts(ranges), "part int, keys binary, times binary")
    frequent = stored(counts.groupBy("part").applyInArrow(_frequent_in_range(least_times), "key long"), "frequent-keys")
    size = 1 << 16
    while size < min(frequent.count() * BITS_PER_KEY, MOST_BITS):
        size *= 2
    place = F.shiftrightunsigned("key", 64 - (size.bit_length() - 1))
    words = frequent.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")
    )
    field = np.zeros(size // 64, dtype=np.int64)
    table = words.toArrow()
    field[table["word"].to_numpy()] = table["bits"].to_numpy()
    return field.view(np.uint64)


def _known(field: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = keys >> np.uint64(64 - ((len(field) * 64).bit_length() - 1))
    return (field[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) > 0


def _sorted_run(lang: str, phrases: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
    phrases.sort()
    texts, lengths, times = zip(*phrases)
    columns = [pa.array([lang] * len(texts)), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(lengths, pa.int32()), pa.array(times, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "n_words", "times"])


class PhraseCounter:
    """The words and phrases of one language in a task."""

    def __init__(self, lang: str) -> None:
        self.lang = lang
        self.total = 0
        self._forget()

    def _forget(self) -> None:
        self.ids: dict[bytes, int] = {}
        self.times: Counter = Counter()
        self.trie = PhraseTrie()

    def read(self, words: Words, field: np.ndarray) -> None:
        self.total += len(words.hashes)
        frequent, *joined = (_known(field, keys) & whole for keys, whole in words.keys())

        # Ids within the task, looked up once for each different word.
        _, first, which, times = np.unique(words.hashes[frequent], return_index=True, return_inverse=True, return_counts=True)
        texts = words.texts(np.flatnonzero(frequent)[first])
        numbers = [self.ids.setdefault(text, len(self.ids)) for text in texts]
        self.times.update(dict(zip(texts, times.tolist())))
        ids = np.zeros(len(frequent), dtype=">u4")
        ids[frequent] = np.array(numbers, dtype=np.int64)[which]

        # How many further words belong to the longest phrase that starts at each word.
        more, goes_on = np.zeros(len(ids), dtype=np.int64), frequent
        for size in range(2, LONGEST + 1):
            known = joined[min(size, LONGEST_HASHED) - 2]
            # A longer phrase also needs the hashed phrase and the word at its end.
            last = known[max(size - LONGEST_HASHED, 0) :] & frequent[size - 1 :]
            goes_on = goes_on[: len(last)] & last
            more[: len(last)] += goes_on
        starts = np.flatnonzero(more)
        data = ids.tobytes()
        ends = (starts + more[starts] + 1) * _ID
        for phrase, n in Counter([data[a:b] for a, b in zip((starts * _ID).tolist(), ends.tolist())]).items():
            self.trie.add(phrase, n)

    def held(self) -> int:
        return len(self.ids) + self.trie.sizes.total()

    def runs(self, keep: int = 0) -> Iterator[pa.RecordBatch]:
        """Spills subtrees until ``keep`` phrases are left; 0 spills the words too."""
        words = list(self.ids)
        run: list[tuple[bytes, int, int]] = []
        for counts in self.trie.spill(keep):
            for phrase, times in counts.items():
                ids = unpack(f">{len(phrase) // _ID}I", phrase)
                run.append((b" ".join([words[i] for i in ids]), len(ids), times))
            if len(run) >= RUN_SIZE:
                yield _sorted_run(self.lang, run)
                run = []
        if not keep:
            # The number of all words stands in a row without a phrase.
            run += [(b"", 0, self.total), *((word, 1, n) for word, n in self.times.items())]
            self.total = 0
            self._forget()
        if run:
            yield _sorted_run(self.lang, run)


def _phrase_runs(field: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, PhraseCounter] = {}
        for lang, words in _words(batches):
            counters.setdefault(lang, PhraseCounter(lang)).read(words, field.value)
            if sum(c.held() for c in counters.values()) > MOST_HELD:
                only_words = sum(len(c.ids) for c in counters.values()) > MOST_HELD // 2
                for counter in counters.values():
                    yield from counter.runs(0 if only_words else MOST_HELD // (4 * len(counters)))
        for counter in counters.values():
            yield from counter.runs()

    return run


def _larger_shares(texts: DataFrame) -> DataFrame:
    """``texts`` in fewer partitions, at least two for each core.

    Every task reports each phrase that it has seen.  One task for each split would
    report the common ones as often as there are splits, so the reports would grow
    with the input times the number of phrases.
    """
    splits = texts.rdd.getNumPartitions()
    return texts.coalesce(max(2 * texts.sparkSession.sparkContext.defaultParallelism, splits // SPLITS_PER_TASK))


def phrase_counts(docs: DataFrame, least_times: int = LEAST_TIMES) -> tuple[DataFrame, DataFrame]:
    """Words and phrases with ``least_times`` occurrences or more, and each language's number of words."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.where(F.col("text").isNotNull()).select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    field = spark.sparkContext.broadcast(frequent_keys(texts, least_times))
    runs = stored(_larger_shares(texts).mapInArrow(_phrase_runs(field), RUN_SCHEMA), "phrase-runs")
    totals = runs.where("n_words = 0").groupBy("lang").agg(F.sum("times").alias("n"))
    merged = runs.where("n_words > 0").repartitionByRange("lang", "phrase").groupBy("lang", "phrase", "n_words").agg(F.sum("times").alias("times"))
    return stored(merged.where(F.col("times") >= least_times), "phrase-counts"), stored(totals, "language-words")


def _part(first: Column, length: Column) -> Column:
    """``length`` words of the phrase from the word ``first`` on (1 is the first)."""
    return F.array_join(F.slice("words", first, length), " ")


def _weakest_cuts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Each candidate with its lowest-scoring cut: ``k``, ``l``, ``r`` and ``score``."""
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.withColumn("first", _part(F.lit(1), F.col("k"))).withColumn("rest", _part(F.col("k") + 1, F.col("n_words")))
    part = counts.select("lang", "phrase", "times")
    left = part.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l"))
    right = part.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r"))
    cuts = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    # Products of two counts pass 64 bits; whole decimals hold 38 digits.
    big = {c: F.col(c).cast("decimal(17,0)") for c in ("a", "n", "l", "r")}
    above = big["a"] * F.lit(1000).cast("decimal(4,0)") * big["n"]
    cuts = cuts.withColumn("above", above).withColumn("below", big["l"] * big["r"]).withColumn("score", F.expr("above div below"))
    return cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "n", "cut.*"
    )


def _contained(candidates: DataFrame) -> DataFrame:
    """Phrases that stand inside longer candidates, and the most times that one of these occurs."""
    spans = [(start, size) for size in range(2, LONGEST) for start in range(1, LONGEST - size + 2)]
    inner = F.filter(
        F.array(*[F.when((F.col("n_words") > size) & (F.col("n_words") > start + size - 2), _part(F.lit(start), F.lit(size))) for start, size in spans]),
        lambda p: p.isNotNull(),
    )
    return candidates.select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def fixed_phrases(docs: DataFrame, least_times: int = LEAST_TIMES, most: int = MOST_PHRASES) -> DataFrame:
    """The phrases of two to five words whose words belong together most, per language.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences), ``l``
    and ``r`` (those of its two parts), ``n`` (all words of the language) and
    ``score``, which is 1000 times ``a * n / (l * r)``, rounded down.  A phrase is
    judged by the cut with the lowest score, the earliest of equal ones.  One that
    always stands inside the same longer phrase is left out.

    Only A to Z are lower-cased.  No phrase goes past one of ``.,;:!?`` or a line
    end.  Equal scores are ordered by occurrences, then by the phrase's bytes.  A
    missing text counts as empty, a missing language as ``und``; repeated rows
    count each time.  An empty table gives no rows.  Other columns are ignored.
    """
    counts, totals = phrase_counts(docs, least_times)
    candidates = (
        counts.where("n_words > 1")
        .join(totals, "lang")
        .select("lang", "phrase", "n_words", "n", F.col("times").alias("a"), F.split("phrase", " ").alias("words"))
    )
    free = candidates.join(_contained(candidates), ["lang", "phrase"], "left").where("longer is null or longer < a")
    scored = _weakest_cuts(free.drop("longer"), counts)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrases_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return fixed_phrases(read_table(spark, tables_dir, "documents"))
