"""The cheapest repair of damaged conversations, as one edit per turn.

Logged conversations have blank, repeated and cut-off turns, wrong roles and
missing turns.  A repaired one starts with at most one system turn and then
alternates between user and assistant, ending with the assistant.  Which edits
bring that about at the lowest cost depends only on each turn's role and fault,
so a conversation becomes a short sequence of symbols.

The sequences of a batch are compressed together by Re-Pair: the most frequent
pair of neighbouring symbols becomes a new symbol, again and again.  Every symbol
has one transfer matrix, which holds the cheapest edits from each state of the
conversation to each other one.  The matrix of a pair is the min-plus product of
its parts' matrices, computed once and shared by all conversations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meldkamer.sources.html_rows import ship_package

# Costs of the edits; a cut-off turn that is not deleted costs as much as a new role.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

SPACE = " \t\n\v\f\r"

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_TURNS = _AFTER["u"] | _AFTER["a"]  # where an inserted turn or one with a new role leads

# A pair becomes a rule while it makes up this share of a batch's symbols.
LEAST_SHARE = 1 / 128


class Audit:
    """A rope of edits, so that the audits of long sequences share their parts."""

    __slots__ = ("parts",)

    def __init__(self, *parts: str | Audit) -> None:
        self.parts = parts

    def __iter__(self) -> Iterator[str]:
        waiting = [self]
        while waiting:
            part = waiting.pop()
            if isinstance(part, str):
                yield from part
            else:
                waiting.extend(reversed(part.parts))

    def __lt__(self, other: Audit) -> bool:
        for a, b in zip(self, other):
            if a != b:
                return a < b
        return False


# From (state, state) to the cost and the audit of the cheapest edits.
Matrix = dict[tuple[int, int], tuple[int, Audit]]


def _keep_cheapest(matrix: Matrix, way: tuple[int, int], cost: int, audit: Audit) -> None:
    # Audits of equal cost are never the beginning of one another: each has one
    # letter per turn at the same cost, and every insertion comes before a turn.
    known = matrix.get(way)
    if known is None or cost < known[0] or (cost == known[0] and audit < known[1]):
        matrix[way] = (cost, audit)


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest edits of two sequences, one after the other."""
    out: Matrix = {}
    for (a, b), (cost, audit) in first.items():
        for (c, d), (more, rest) in second.items():
            if b == c:
                _keep_cheapest(out, (a, d), cost + more, Audit(audit, rest))
    return out


def _insertions() -> Matrix:
    """Inserted turns between two others; more than two never pay."""
    out = {(state, state): (0, Audit()) for state in range(4)}
    for state, after in _TURNS.items():
        _keep_cheapest(out, (state, after), INSERT, Audit("I"))
        _keep_cheapest(out, (state, _TURNS[after]), 2 * INSERT, Audit("II"))
    return out


def turn_matrix(symbol: str) -> Matrix:
    """What can become of a turn, insertions before it included.

    ``s``, ``u`` and ``a`` stand for the known roles and ``x`` for others, in
    capitals if the turn is cut off; ``-`` is a turn that has to go.
    """
    out: Matrix = {(state, state): (DELETE, Audit("D")) for state in range(4)}
    if symbol != "-":
        extra = CUT_OFF if symbol.isupper() else 0
        for state, after in _TURNS.items():
            _keep_cheapest(out, (state, after), REROLE + extra, Audit("R"))
        for state, after in _AFTER.get(symbol.lower(), {}).items():
            _keep_cheapest(out, (state, after), extra, Audit("K"))
    return product(_insertions(), out)


def re_pair(sequences: list[bytes]) -> tuple[list[list[int]], dict[int, tuple[int, int]]]:
    """The sequences with frequent pairs replaced by new symbols, and what these stand for."""
    rules: dict[int, tuple[int, int]] = {}
    text = np.frombuffer(b"".join(s + b"\0" for s in sequences), dtype=np.uint8).astype(np.int64)
    while len(text) > 1:
        pairs = text[:-1] << 32 | text[1:]
        values, counts = np.unique(pairs[(text[:-1] > 0) & (text[1:] > 0)], return_counts=True)
        if not len(values) or counts.max() < max(2, LEAST_SHARE * len(text)):
            break
        best = int(values[counts.argmax()])
        places = np.flatnonzero(pairs == best)
        if best >> 32 == best & 0xFFFFFFFF:
            # In a run of equal symbols every other place starts a pair.
            run = np.cumsum(np.diff(places, prepend=-2) > 1)
            places = places[(places - places[np.searchsorted(run, run)]) % 2 == 0]
        symbol = 256 + len(rules)
        rules[symbol] = (best >> 32, best & 0xFFFFFFFF)
        text[places] = symbol
        text = np.delete(text, places + 1)
    ends = np.flatnonzero(text == 0)
    return [text[a:b].tolist() for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist())], rules


def cheapest_edits(sequences: list[bytes]) -> list[tuple[int, str]]:
    """Cost and audit for each sequence of turn symbols."""
    different = list(dict.fromkeys(sequences))
    compressed, rules = re_pair(different)
    plain = {s for s in chain(*compressed, *rules.values()) if s < 256}
    matrices = {s: turn_matrix(chr(s)) for s in plain}
    for symbol, (first, second) in rules.items():
        matrices[symbol] = product(matrices[first], matrices[second])
    found = {}
    for sequence, symbols in zip(different, compressed):
        ways: Matrix = {(START, START): (0, Audit())}
        for symbol in symbols:
            ways = product(ways, matrices[symbol])
        ways = product(ways, _insertions())
        best: Matrix = {}
        for end in (START, ASSISTANT):
            if (START, end) in ways:
                _keep_cheapest(best, (START, START), *ways[START, end])
        cost, audit = best[START, START]
        found[sequence] = (cost, "".join(audit))
    return [found[s] for s in sequences]


def _edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edits = cheapest_edits([s.encode() for s in batch.column("symbols").to_pylist()])
        costs, audits = zip(*edits) if edits else ((), ())
        kept = [batch.column(i) for i in range(batch.num_columns - 1)]
        names = batch.schema.names[:-1] + ["cost", "audit"]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(costs, pa.int64()), pa.array(audits, pa.string())], names=names)


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def _turn_order(partition: str = "conv_id"):
    return Window.partitionBy(partition).orderBy(F.col("turn").asc_nulls_first(), "role", "text")


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's turns with their ``place`` (from 1); missing roles and texts read as empty."""
    whole = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    return whole.withColumn("place", F.row_number().over(_turn_order()))


def _faults(placed: DataFrame) -> DataFrame:
    """The first fault of every turn, if any, and whether it may follow the turn before it."""
    by_place = Window.partitionBy("conv_id").orderBy("place")
    seen = F.min("place").over(Window.partitionBy("conv_id", "role", "text")) < F.col("place")
    words = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(words == "", "blank").when(seen, "duplicate").when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    before = F.lag(_initial(F.col("role"))).over(by_place)
    return placed.select(
        "conv_id",
        "place",
        "turn",
        fault.alias("fault"),
        _initial(F.col("role")).alias("initial"),
        (~F.concat(before, _initial(F.col("role"))).isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn") != F.coalesce(F.lag("turn").over(by_place), F.col("turn") - 1)).alias("new_turn"),
    )


def repair_chats(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    Returns ``conv_id``, ``gaps`` (numbers missing between the first and the last
    turn), the number of ``blank``, ``duplicate`` and ``truncated`` turns (each
    turn counts for its first fault), ``illegal`` (neighbouring turns whose roles
    may not follow each other), ``cost``, and ``audit`` with one letter per edit:
    K keeps a turn, R gives it the role that belongs there, D deletes it, I
    inserts an empty one.  Of equally cheap repairs the first in ASCII order counts.

    Turns follow their number, those without one first; turns with the same
    number follow in order of role and text, so repeated rows are duplicates.
    Missing roles and texts read as empty.  Rows without a ``conv_id`` belong to no
    conversation.  An empty table gives no rows.  Other columns are ignored.
    """
    ship_package(turns.sparkSession)
    faults = _faults(ordered_turns(turns))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    symbol = (
        F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    )
    # One letter per turn is all that is held of a conversation at once.
    chats = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", symbol.alias("symbol")))), lambda t: t["symbol"]), "").alias("symbols"),
    )
    schema = chats.drop("symbols").schema.add("cost", "long").add("audit", "string")
    return chats.mapInArrow(_edit_batches, schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (from 1), ``role`` and ``text``.

    ``repairs`` is what ``repair_chats`` gives for the same ``turns``.
    """
    edits = repairs.select("conv_id", F.posexplode(F.split("audit", "")).alias("step", "edit")).where("edit != ''")
    order = Window.partitionBy("conv_id").orderBy("step")
    edits = edits.withColumn("source", F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(order)))
    edits = edits.where("edit != 'D'").withColumn("place", F.row_number().over(order))
    placed = ordered_turns(turns).select("conv_id", F.col("place").alias("source"), "role", "text")
    joined = edits.join(placed, ["conv_id", "source"], "left")
    # Roles alternate from the user turn that comes first or after the system turn.
    begins = F.max(F.when((F.col("place") == 1) & (F.col("edit") == "K") & (_initial(F.col("role")) == "s"), 1).otherwise(0))
    shift = begins.over(Window.partitionBy("conv_id"))
    fitting = F.when((F.col("place") - shift) % 2 == 1, "user").otherwise("assistant")
    return joined.select(
        "conv_id",
        "place",
        F.when(F.col("edit") == "K", F.col("role")).otherwise(fitting).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
