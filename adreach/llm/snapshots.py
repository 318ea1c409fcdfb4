"""Collapsing cumulative snapshots of conversations, then rendering what is left.

A chat that is logged after every turn leaves many conversations that begin a
longer one.  A rolling hash names every sequence of first turns.  A
conversation whose whole hash is the hash of another's proper beginning is
dropped by an anti-join, and of equal conversations the one with the smallest
id stays.  Only then are texts gathered and rendered.

Only hashes meet in the joins, each once, so a first turn that many
conversations share is one row.  A conversation is one row of the result and
must fit in memory.

Defined results: turns go by number, those without one first; exactly repeated
turns count once; a missing role or text equals only a missing one and renders
as nothing.  Each row without a conversation id is a conversation of its own, of
one turn; nothing gathers such rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adreach.llm.columns import running
from adreach.session import save


def turn_hash() -> Column:
    """A hash of the role and text of a turn."""
    part = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("-"))
    return F.md5(F.concat(F.md5(part("role")), F.md5(part("text"))))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, prefixes)``: for each conversation the rolling hashes of its first turn, first two turns, and so on."""
    ordered = F.sort_array(F.collect_set(F.struct("turn", turn_hash().alias("hash"))))
    first = lambda t: F.struct(t.turn.isNotNull().alias("numbered"), t.turn.alias("turn"), t.hash.alias("hash"))

    def roll(before, t):
        now = F.md5(F.concat(before, t.hash))
        return now, F.array(now)

    alone = turns.where("conv_id is null").select("conv_id", F.array(F.md5(turn_hash())).alias("prefixes"))
    return (turns.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", running(F.sort_array(F.transform("turns", first)), F.lit(""), "string", roll).out.alias("prefixes"))
            .unionByName(alone))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, whole, n_turns, n_copies)`` of the conversations that begin no longer one, one of each set of copies; ``whole`` is their hash."""
    rolled = save(turn_prefixes(turns), "snapshots")
    n = F.size("prefixes")
    begun = rolled.select(F.explode(F.slice("prefixes", F.lit(1), n - 1)).alias("whole")).distinct()
    distinct = rolled.groupBy(F.element_at("prefixes", -1).alias("whole"), n.alias("n_turns")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    return distinct.join(begun, "whole", "left_anti").select("conv_id", "whole", "n_turns", "n_copies")


def render_conversations(turns: DataFrame, opening: str = "<|{role}|>\n", closing: str = "\n") -> DataFrame:
    """The maximal conversations as text: ``(conv_id, n_turns, n_copies, text)``.

    ``opening`` and ``closing`` stand around the text of each turn; ``{role}`` is its role.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    before, after = opening.split("{role}")
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    said = F.concat(F.lit(before), empty("role"), F.lit(after), empty("text"), F.lit(closing))
    order = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", F.md5(F.concat_ws(" ", "role", "text")).alias("tie"), said.alias("said"))
    kept = save(maximal_conversations(turns), "snapshots").withColumn("n_turns", F.col("n_turns").cast("bigint"))
    alone = (turns.where("conv_id is null").groupBy(F.md5(turn_hash()).alias("whole")).agg(F.min(said).alias("text"))
             .join(kept.where("conv_id is null"), "whole").select("conv_id", "n_turns", "n_copies", "text"))
    return (turns.join(kept.drop("whole"), "conv_id")
            .groupBy("conv_id", "n_turns", "n_copies").agg(F.sort_array(F.collect_set(order)).alias("turns"))
            .select("conv_id", "n_turns", "n_copies", F.array_join(F.transform("turns", lambda t: t.said), "").alias("text"))
            .unionByName(alone))
