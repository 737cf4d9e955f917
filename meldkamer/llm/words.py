"""Words and word shingles of whole texts as 64-bit hashes, computed in batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; only the letters A to Z are lower-cased.  Texts are
hashed a few hundred kilobytes at a time, so memory stays bounded whatever
the size of a batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18

_IS_SPACE = bytes(byte in b" \t\n\v\f\r" for byte in range(256))
_GAP = re.compile(rb"[ \t\n\v\f\r]")
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size`` - 1, modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < size:
        factors = np.full(max(size, PIECE_BYTES * 2), base, dtype=np.uint64)
        factors[0] = 1
        known = np.cumprod(factors, dtype=np.uint64)
        if size <= PIECE_BYTES * 2:
            _POWERS[base] = known
    return known[:size]


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data``, and the byte position where each starts."""
    space = np.frombuffer(data.translate(_IS_SPACE), dtype=bool)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if data and not space[0]:
        edges = np.concatenate(([0], edges))
    if data and not space[-1]:
        edges = np.concatenate((edges, [len(data)]))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    terms = np.frombuffer(data, dtype=np.uint8) * _powers(_BASE, len(data))
    np.cumsum(terms, out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts]
    return mix(hashes), starts


@dataclass
class Piece:
    """Consecutive texts of a batch with the hashes of their words."""

    first_row: int
    words: np.ndarray  # hashes of all words, text after text
    bounds: np.ndarray  # text i holds words[bounds[i] : bounds[i + 1]]

    def texts(self) -> Iterator[tuple[int, np.ndarray]]:
        for i in range(len(self.bounds) - 1):
            yield self.first_row + i, self.words[self.bounds[i] : self.bounds[i + 1]]


def _long_text(data: bytes) -> np.ndarray:
    """Word hashes of one long text, hashed in parts that end at white space."""
    parts, start = [], 0
    while start < len(data):
        gap = _GAP.search(data, start + PIECE_BYTES)
        end = gap.end() if gap else len(data)
        parts.append(hash_words(data[start:end])[0])
        start = end
    return np.concatenate(parts)


def hashed_texts(column: pa.Array) -> Iterator[Piece]:
    """The texts of an Arrow string column in pieces of bounded size; null reads as empty."""
    texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
    row = 0
    while row < len(texts):
        if len(texts[row]) > PIECE_BYTES:
            words = _long_text(texts[row].lower())
            yield Piece(row, words, np.array([0, len(words)]))
            row += 1
            continue
        end, size = row, 0
        while end < len(texts) and size + len(texts[end]) <= PIECE_BYTES:
            size += len(texts[end]) + 1
            end += 1
        lengths = np.fromiter((len(t) + 1 for t in texts[row:end]), dtype=np.int64, count=end - row)
        words, starts = hash_words(b"\n".join(texts[row:end]).lower())
        bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
        yield Piece(row, words, bounds)
        row = end


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words; a shorter text is one shingle, no words give none."""
    if not len(words):
        return words
    size = min(size, len(words))
    weights = _powers(_BASE, size + 1)[1:]
    last = len(words) - size + 1
    total = words[:last] * weights[0]
    for i in range(1, size):
        total = total + words[i : last + i] * weights[i]
    return mix(total + np.uint64(size))
