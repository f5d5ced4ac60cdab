"""Preference pairs for training: one shared prompt and two completions with loss masks.

The longest common prefix of turns of a chosen and a rejected conversation is rendered once as
the prompt. What follows in each of them is its completion, where only the assistant's words
count for the loss. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def _clean(text: Column) -> Column:
    """Turn text whose own copies of the markers cannot be taken for markers."""
    out = F.coalesce(text, F.lit(""))
    for marker in (TURN_START, TURN_END):
        out = F.replace(out, F.lit(marker), F.lit(marker.replace("<|", "< |")))
    return out


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    """One row per conversation with its turns in order."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), _clean(F.col("text")).alias("text"))
    return conversations.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias(name))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_END + "\n"))), "")


def _mask(turns: Column) -> Column:
    """Character spans (start, end) of the completion that count for the loss, end markers included."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_head(turn))
        end = begin + F.length(turn["text"]) + len(TURN_END)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Prompt and masked completions of every conversation that both tables hold.

    Both tables have the columns ``conv_id``, ``turn``, ``role`` and ``text``; further columns are
    ignored. Returns ``conv_id``, ``n_prompt_turns``, ``prompt``, and for ``chosen`` and
    ``rejected`` the completion and its ``_mask``: the spans of characters, as start and end, that
    count for the loss.

    Turns are equal if role and text are. Null roles and texts count as empty. Turns with equal
    numbers are ordered by role and text, repeated rows stay, and a null turn comes first. If one
    conversation is the start of the other, its completion is empty; if they are equal, both are.
    Conversations with a null id, or on one side only, give no row. A conversation must fit in one
    row, as its rendered text does.
    """
    pairs = _turns(chosen, "a").join(_turns(rejected, "b"), "conv_id")
    shorter = F.least(F.size("a"), F.size("b"))
    equal = F.zip_with("a", "b", lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    differs = F.array_position(equal, F.lit(False)).cast("int")
    pairs = pairs.withColumn("shared", F.when(differs > 0, differs - 1).otherwise(shorter))
    rest = {name: F.slice(name, F.col("shared") + 1, F.greatest(F.size(name), F.lit(1))) for name in ("a", "b")}
    return pairs.select(
        "conv_id", F.col("shared").alias("n_prompt_turns"), _rendered(F.slice("a", F.lit(1), F.col("shared"))).alias("prompt"),
        _rendered(rest["a"]).alias("chosen"), _mask(rest["a"]).alias("chosen_mask"),
        _rendered(rest["b"]).alias("rejected"), _mask(rest["b"]).alias("rejected_mask"),
    )
