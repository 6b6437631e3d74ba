"""Rendering of logged conversations as training text, without their own earlier snapshots.

A chat log often holds a conversation several times, each time with more turns.
Every turn gets a hash of all turns up to it. A conversation whose last hash also
stands inside a longer one is a snapshot of that one and is left out; of equal
conversations the one with the smallest id stays. Only the rest is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

TURN_TEMPLATE = "<|%s|>\n%s\n"


def _turns(log: DataFrame) -> DataFrame:
    """One row per conversation with its turns in order; repeated rows count once."""
    return log.groupBy("conv_id").agg(F.sort_array(F.collect_set(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))


def maximal_conversations(log: DataFrame) -> DataFrame:
    """Conversations that no longer one continues: ``conv_id``, ``n_turns``, ``copies``.

    ``copies`` counts the conversations with the same turns. Turn numbers decide
    the order only, so a log that numbers from one matches one that numbers from zero.
    """
    each = _turns(log).select("conv_id", F.size("turns").alias("n_turns"), F.posexplode("turns").alias("place", "turn"))
    each = each.select("conv_id", "n_turns", (F.col("place") + 1).alias("length"), *(
        F.xxhash64(F.lit(salt), "place", "turn.role", "turn.text").alias(f"turn_{salt}") for salt in (1, 2)))
    # Positions are part of the hashes, so their exclusive or depends on the order of turns.
    upto = Window.partitionBy("conv_id").orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = each.select("conv_id", "n_turns", "length", *(F.bit_xor(f"turn_{salt}").over(upto).alias(f"prefix_{salt}") for salt in (1, 2)))
    key = ["length", "prefix_1", "prefix_2"]
    whole = (prefixes.where("length = n_turns").groupBy(*key)
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")))
    continued = prefixes.where("length < n_turns").select(*key).distinct()
    return whole.join(continued, key, "left_anti").select("conv_id", F.col("length").alias("n_turns"), "copies")


def render_conversations(log: DataFrame, *, template: str = TURN_TEMPLATE) -> DataFrame:
    """Render all maximal conversations: ``conv_id``, ``n_turns``, ``copies``, ``text``.

    ``template`` takes a turn's role and text. Null roles and texts count as
    empty; rows without a ``conv_id`` form one conversation of their own.
    """
    chosen = maximal_conversations(log).withColumnRenamed("conv_id", "chosen_id")
    rendered = F.array_join(F.transform("turns", lambda t: F.format_string(template, t["role"], t["text"])), "")
    turns = _turns(log)
    return (turns.join(chosen, turns.conv_id.eqNullSafe(chosen.chosen_id))
            .select("conv_id", "n_turns", "copies", rendered.alias("text")))
