"""Benchmark items that occur in training documents, whole or slightly changed.

Every run of words of a document is compared with the items through SimHash
fingerprints: each bit is the majority of that bit over the hashes of a window's
five-word shingles.  Windows are 1 to 16 shingles long, as the item's size
allows.  A passage similar to an item leaves some stretch of it unchanged; its
least length follows from the item's weights, and the item's windows stand close
enough for one to lie within any such stretch.

Fingerprints within ``RADIUS`` bits of each other agree in at least one of
``RADIUS`` + 1 blocks of bits, so looking up each block finds all of them.  For
the items found this way, the passage is the one whose start and end make it
most similar, by shingles weighted by their rarity among the items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meldkamer.llm.storage import read_table
from meldkamer.llm.words import Piece, hashed_texts, shingles
from meldkamer.sources.html_rows import ship_package

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
# Bits in which the fingerprints of two windows may differ.
RADIUS = 2
# Shingles in the longest window; shorter ones are halves of it.
LONGEST_WINDOW = 16
# Items that a task compares documents with at once; more take several passes.
ITEMS_AT_ONCE = 20_000
# Weights are whole numbers of this fraction, so that their sums are exact.
_WEIGHT_UNIT = 2.0**-20
_BLOCK_BITS = 64 // (RADIUS + 1)

MATCH_SCHEMA = "doc_id long, item_id long, start_word long, end_word long, similarity double"


@dataclass
class Lists:
    """Lists of whole numbers, one after the other."""

    values: np.ndarray
    bounds: np.ndarray  # list i holds values[bounds[i] : bounds[i + 1]]

    @classmethod
    def of(cls, lists: list[np.ndarray]) -> Lists:
        return cls(np.concatenate([*lists, np.zeros(0, np.int64)]).astype(np.int64), np.cumsum([0, *map(len, lists)]))

    def __getitem__(self, i: int) -> np.ndarray:
        return self.values[self.bounds[i] : self.bounds[i + 1]]

    def joined(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All values of some lists, each with the place in ``which`` of its list."""
        return _ranges(self.values, self.bounds[which], self.bounds[which + 1])


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return values[np.arange(len(owner)) + (starts - np.cumsum(sizes) + sizes)[owner]], owner


@dataclass
class Benchmark:
    """Items with the fingerprints of their windows."""

    ids: list[int]
    shingles: np.ndarray  # all distinct ones, sorted
    weights: np.ndarray  # of each shingle
    unknown: int  # weight of any other shingle
    own: Lists  # places in ``shingles`` of each item's
    totals: np.ndarray  # weight of each item
    # By words in a shingle (fewer for items shorter than that) and shingles in a window.
    windows: dict[tuple[int, int], tuple[np.ndarray, Lists]]  # distinct fingerprints, and the items with each


def _weight(items: int, holders: np.ndarray | int) -> np.ndarray:
    return np.rint((1 + np.log(items / holders)) / _WEIGHT_UNIT).astype(np.int64)


def _fingerprints(hashes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Window lengths 1, 2, 4 and so on, each with the fingerprints of all windows of that many shingles.

    How many shingles of a window have a bit set is held as a binary number
    spread over several words, so that all 64 bits are counted at once.
    """
    size, digits = 1, [hashes]
    yield size, hashes
    while size < longest and len(digits[0]) > size:
        carry, total = np.zeros(1, np.uint64), []
        for digit in digits:
            a, b = digit[:-size], digit[size:]
            either = a ^ b
            total.append(either ^ carry)
            carry = (a & b) | (either & carry)
        size, digits = size * 2, [*total, carry]
        yield size, digits[-1] | digits[-2]  # half of them or more


def _lasting_run(weights: np.ndarray, unknown: int, size: int) -> int:
    """Shingles in a row that any passage similar to an item has in common with it.

    ``weights`` are those of the item's distinct shingles.  Words changed, put in
    or left out at one place cost at least ``size`` - 1 shingles and bring as many
    unknown ones, which bounds the number of such places and so the pieces
    that the common weight falls into.
    """
    total, new = int(weights.sum()), (size - 1) * unknown
    each = LEAST_SIMILARITY * new + (size - 1) * int(weights.min())
    places = np.arange(int((1 - LEAST_SIMILARITY) * total / each) + 1 if each else 1)
    common = LEAST_SIMILARITY * (total + places * new)
    return int(np.ceil((common / (places + 1) / weights.max()).min() - 1e-9))


def _prepared(items: list[tuple[int, np.ndarray]]) -> Benchmark:
    """The index of all items' windows."""
    rows = [shingles(words, SHINGLE_WORDS) for _, words in items]
    sets = [np.unique(row) for row in rows]
    known, place, times = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
    own = Lists(place, np.cumsum([0, *map(len, sets)]))
    weights, unknown = _weight(len(items), times), int(_weight(max(len(items), 1), 1))
    found: dict[tuple[int, int], list[tuple[np.ndarray, int]]] = {}
    for i, (_, words) in enumerate(items):
        size = min(len(words), SHINGLE_WORDS)
        run = _lasting_run(weights[own[i]], unknown, size)
        *_, (window, prints) = _fingerprints(rows[i], min(LONGEST_WINDOW, 1 << (run.bit_length() - 1)))
        found.setdefault((size, window), []).append((prints[:: run - window + 1], i))
    windows = {}
    for key, each in found.items():
        prints, number = np.unique(np.concatenate([p for p, _ in each]), return_inverse=True)
        pairs = np.unique(np.stack((number, np.repeat([i for _, i in each], [len(p) for p, _ in each]))), axis=1)
        windows[key] = prints, Lists(pairs[1], np.searchsorted(pairs[0], np.arange(len(prints) + 1)))
    totals = np.array([weights[own[i]].sum() for i in range(len(items))], dtype=np.int64)
    return Benchmark([i for i, _ in items], known, weights, unknown, own, totals, windows)


class Blocks:
    """Fingerprints, found again by any of their blocks of bits."""

    def __init__(self, prints: np.ndarray) -> None:
        self.prints = prints
        self.blocks = []
        for number in range(RADIUS + 1):
            keys = self._keys(prints, number)
            order = np.argsort(keys, kind="stable")
            taken = np.zeros(1 << _BLOCK_BITS, dtype=bool)
            taken[keys] = True
            self.blocks.append((taken, keys[order], order))

    @staticmethod
    def _keys(prints: np.ndarray, number: int) -> np.ndarray:
        return ((prints >> np.uint64(number * _BLOCK_BITS)) & np.uint64((1 << _BLOCK_BITS) - 1)).astype(np.int64)

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``prints``, each with that of a known fingerprint within ``RADIUS``; some pairs repeat."""
        places, known = [], []
        for number, (taken, keys, order) in enumerate(self.blocks):
            wanted = self._keys(prints, number)
            hits = np.flatnonzero(taken[wanted])
            wanted = wanted[hits]
            same, owner = _ranges(order, np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right"))
            close = np.bitwise_count(prints[hits[owner]] ^ self.prints[same]) <= RADIUS
            places.append(hits[owner[close]])
            known.append(same[close])
        return np.concatenate(places), np.concatenate(known)


def _neighbouring_repeats(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each shingle of a text, where the same one stands before (or -1) and after (or the text's end)."""
    order = np.argsort(found, kind="stable")
    same = found[order[1:]] == found[order[:-1]]
    before, after = np.full(len(found), -1), np.full(len(found), len(found))
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    return before, after


def _best_passage(own: np.ndarray, weights: np.ndarray, repeats: tuple[np.ndarray, np.ndarray], total: int) -> tuple[float, int, int]:
    """Similarity, first and last shingle of the passage most similar to an item.

    ``own`` tells which shingles of the text are the item's.  The shortest best
    passage starts with one of them and does not hold that one again.
    """
    before, after = repeats
    rest = np.cumsum((weights * own)[::-1])[::-1]
    best = (0.0, 0, 0)
    for start in np.flatnonzero(own).tolist():
        reachable = min(rest[start] / total, 1.0)
        if reachable < LEAST_SIMILARITY or reachable <= best[0]:
            break
        size = 64
        while True:
            end = min(start + size, int(after[start]))
            new = weights[start:end] * (before[start:end] < start)
            common = np.cumsum(new * own[start:end])
            union = total + np.cumsum(new) - common
            # Once the union is too large for the item's whole weight, no longer passage will do.
            if end == after[start] or total / union[-1] < LEAST_SIMILARITY:
                break
            size *= 2
        similarity = common / union
        last = int(similarity.argmax())
        if similarity[last] > best[0]:
            best = (float(similarity[last]), start, start + last)
    return best


def _candidates(piece: Piece, known: Benchmark, blocks: dict[tuple[int, int], Blocks]) -> dict[tuple[int, int], np.ndarray]:
    """Items with a window like one of a text, by the text's number and the words in a shingle."""
    found: dict[tuple[int, int], list[np.ndarray]] = {}
    for size in sorted({size for size, _ in blocks}):
        # Windows that reach into the next text find nothing there: the items are compared with one text.
        for window, prints in _fingerprints(shingles(piece.words, size), max(w for s, w in blocks if s == size)):
            if (size, window) not in blocks:
                continue
            places, near = blocks[size, window].near(prints)
            texts = np.searchsorted(piece.bounds, places, "right") - 1
            pairs = np.unique(np.stack((texts, near)), axis=1)
            items, owner = known.windows[size, window][1].joined(pairs[1])
            for text in np.unique(pairs[0]).tolist():
                found.setdefault((text, size), []).append(items[pairs[0][owner] == text])
    return {key: np.unique(np.concatenate(items)) for key, items in found.items()}


def _matches(words: np.ndarray, size: int, items: np.ndarray, known: Benchmark) -> Iterator[tuple[int, int, int, float]]:
    """Those of ``items`` that a text holds, with the first and last word (exclusive) of the best passage."""
    if len(words) < size:
        return
    found = shingles(words, size)
    places = np.minimum(np.searchsorted(known.shingles, found), len(known.shingles) - 1)
    places[known.shingles[places] != found] = -1
    theirs, owner = known.own.joined(items)
    shared = np.bincount(owner, known.weights[theirs] * np.isin(theirs, places), len(items))
    likely = items[shared / known.totals[items] >= LEAST_SIMILARITY].tolist()
    if not likely:
        return
    repeats = _neighbouring_repeats(found)
    weights = np.where(places >= 0, known.weights[places], known.unknown)
    for item in likely:
        own = np.isin(places, known.own[item])
        similarity, first, last = _best_passage(own, weights, repeats, int(known.totals[item]))
        if similarity >= LEAST_SIMILARITY:
            yield item, first, last + size, similarity


def _item_parts(benchmark: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The items with text, in parts of bounded number."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    parts = max(1, -(-rows.count() // ITEMS_AT_ONCE))
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        texts = pa.array([r.text for r in own], type=pa.string())
        words = [w for piece in hashed_texts(texts) for _, w in piece.texts()]
        yield [(r.item_id, w) for r, w in zip(own, words, strict=True) if len(w)]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``docs`` that repeat an item of ``benchmark``.

    Returns ``doc_id``, ``item_id``, ``start_word`` and ``end_word`` (words of
    the document, end exclusive) and ``similarity``, at least
    ``LEAST_SIMILARITY``: one row for each document and item, with the best
    passage, of equal ones the first.  Similarity is that of five-word shingles, each weighted by its
    rarity among the items.  Case and white space do not matter.

    Texts that are null or empty match nothing, on either side.  Repeated
    documents each get their rows.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = spark.createDataFrame([], MATCH_SCHEMA)
    for items in _item_parts(benchmark):
        shared = spark.sparkContext.broadcast(_prepared(items))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = shared.value
            blocks = {key: Blocks(prints) for key, (prints, _) in known.windows.items()}
            for batch in batches:
                ids, rows = batch.column("doc_id"), []
                for piece in hashed_texts(batch.column("text")):
                    for (text, size), candidates in _candidates(piece, known, blocks).items():
                        words = piece.words[piece.bounds[text] : piece.bounds[text + 1]]
                        doc_id = ids[piece.first_row + text].as_py()
                        rows += [(doc_id, known.ids[i], a, b, s) for i, a, b, s in _matches(words, size, candidates, known)]
                columns = zip(*rows, strict=True) if rows else ([],) * 5
                types = (pa.int64(),) * 4 + (pa.float64(),)
                arrays = [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "item_id", "start_word", "end_word", "similarity"])

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, MATCH_SCHEMA))
    return found


def decontamination_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
