"""Chat rendering of logged conversations, without snapshots of unfinished ones.

Loggers often store a conversation again after each turn.  Every prefix of every
conversation gets a rolling hash of its turns; a conversation whose whole hash is
the hash of a proper prefix elsewhere is a snapshot and is dropped.  Of equal
conversations the least id stays.

Hashes are combined by exclusive or over (turn, role, text), first within blocks
of turns and then over blocks, so a very long conversation is not one window.
Turn numbers give the order; exact repeats of a row count once.  Null roles and
texts are rendered as empty, and rows without a conversation or turn are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanflow.sources.tables import persist_result

BLOCK = 256
START, END = "<|im_start|>", "<|im_end|>"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv``, ``turn`` and the hashes ``x``, ``y`` of all turns up to it, from ``conv``, ``turn``, ``role``, ``text``."""
    rows = turns.select("conv", "turn", F.floor(F.col("turn") / BLOCK).alias("block"),
                        *[F.xxhash64(F.lit(seed), "turn", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias(n)
                          for seed, n in enumerate("xy")]).distinct()
    blocks = rows.groupBy("conv", "block").agg(F.bit_xor("x").alias("bx"), F.bit_xor("y").alias("by"))
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv", "block", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in ("bx", "by")])
    within = Window.partitionBy("conv", "block").orderBy("turn")
    return (rows.withColumns({c: F.bit_xor(c).over(within) for c in "xy"}).join(blocks, ["conv", "block"])
            .select("conv", "turn", F.col("x").bitwiseXOR(F.col("bx")).alias("x"), F.col("y").bitwiseXOR(F.col("by")).alias("y")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv`` of the conversations that are no prefix of another one, the least of equal ones."""
    hashes = persist_result(prefix_hashes(turns), "turn-prefixes")
    ends = hashes.groupBy("conv").agg(F.max(F.struct("turn", "x", "y")).alias("end")).select("conv", "end.*")
    whole = ends.groupBy("turn", "x", "y").agg(F.min("conv").alias("conv"))
    prefixes = hashes.join(ends.select("conv", F.col("turn").alias("last")), "conv").where("turn < last")
    prefixes = prefixes.groupBy("turn", "x", "y").agg(F.count(F.lit(1)).alias("many"))
    return whole.join(prefixes, ["turn", "x", "y"], "left_anti").select("conv")


def _plain(text: str) -> Column:
    """Text whose own markers cannot end or open a turn."""
    safe = F.coalesce(F.col(text), F.lit(""))
    for marker in (START, END):
        safe = F.replace(safe, F.lit(marker), F.lit(marker.replace("<|", "< |")))
    return safe


def render(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id``, ``n_turns`` and the rendered ``text`` of every maximal conversation."""
    turns = conversations.select(F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                                 F.col(text).alias("text")).where("conv is not null and turn is not null")
    kept = persist_result(maximal_conversations(turns), "maximal-conversations")
    lines = turns.distinct().join(kept, "conv", "left_semi").select("conv", F.struct("turn", F.concat(
        F.lit(START), _plain("role"), F.lit("\n"), _plain("text"), F.lit(END + "\n")).alias("line")).alias("line"))
    joined = F.array_join(F.transform(F.array_sort("lines"), lambda x: x["line"]), "")
    return (lines.groupBy("conv").agg(F.collect_list("line").alias("lines"))
            .select(F.col("conv").alias("conv_id"), F.size("lines").cast("bigint").alias("n_turns"), joined.alias("text")))
