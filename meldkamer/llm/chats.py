"""Chat transcripts for training, without the snapshots that longer ones repeat.

Chat services often log a conversation again after every turn, so the log holds
each conversation together with all of its beginnings.  Every turn gets a hash
of all turns up to it; a conversation whose last hash equals a hash further
inside another conversation is a beginning of that one.  Anti-joins keep the
maximal conversations, and only those are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meldkamer.llm.storage import read_table, stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

_PREFIX = ["length", "hash_a", "hash_b"]


def _turn_text(role: Column, text: Column) -> Column:
    """One rendered turn; marks that a text itself holds are broken up, so they end no turn."""
    plain = [F.regexp_replace(part, r"<\|", "< |") for part in (role, text)]
    return F.concat(F.lit(TURN_START), plain[0], F.lit("\n"), plain[1], F.lit(TURN_END), F.lit("\n"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation and a 128-bit hash of all turns up to it."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = turns.withColumn("length", F.row_number().over(order))
    # Each hash covers the turn's place, so their running exclusive-or depends on the order.
    so_far = Window.partitionBy("conv_id").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    for name, seed in (("hash_a", "a"), ("hash_b", "b")):
        one = F.xxhash64(F.lit(seed), "length", "role", "text")
        placed = placed.withColumn(name, F.bit_xor(one).over(so_far))
    return placed


def maximal_chats(turns: DataFrame) -> DataFrame:
    """Rendered conversations that are no beginning or copy of another one.

    Returns ``conv_id``, ``n_turns`` and ``text``.  Of equal conversations the
    one with the smallest ``conv_id`` stays.  Turns follow their number; turns
    without a number come last, in order of role and text.  A turn logged twice
    (same number, role and text) counts once.  A missing role reads as
    ``user`` and a missing text as empty.  Rows without a ``conv_id`` belong to
    no conversation.  Other columns are ignored.
    """
    clean = (
        turns.where(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .distinct()
    )
    placed = stored(_prefixes(clean), "chat-prefixes")
    last = placed.groupBy("conv_id").agg(
        F.max("length").alias("length"), *(F.max_by(h, "length").alias(h) for h in _PREFIX[1:])
    )
    inner = placed.join(last.select("conv_id", F.col("length").alias("n_turns")), "conv_id").where("length < n_turns")
    maximal = (
        last.join(inner.select(*_PREFIX).distinct(), _PREFIX, "left_anti")
        .groupBy(*_PREFIX)
        .agg(F.min("conv_id").alias("conv_id"))
        .select("conv_id", F.col("length").alias("n_turns"))
    )
    rendered = F.struct("length", _turn_text(F.col("role"), F.col("text")).alias("text"))
    return (
        placed.join(maximal, "conv_id")
        .groupBy("conv_id", "n_turns")
        .agg(F.sort_array(F.collect_list(rendered)).alias("turns"))
        .select("conv_id", F.col("n_turns").cast("long"), F.array_join("turns.text", "").alias("text"))
    )


def chats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All maximal conversations, rendered."""
    return maximal_chats(read_table(spark, tables_dir, "conversations"))
