"""Training records from pairs of a chosen and a rejected conversation.

The turns that both conversations begin with are their prompt; it is rendered once.  What follows
on each side is its completion, cut into segments that say whether the model should learn them:
the assistant's words and the end of its turn are trained on, everything else is masked.

All of it is built-in DataFrame functions over one shuffle that brings a pair's turns together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TRAINED_ROLE = "assistant"


def _plain(text: Column) -> Column:
    """Text in which the marks of a turn cannot be forged."""
    text = F.coalesce(text, F.lit(""))
    for mark in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(mark), F.lit(mark.replace("<|", "< |")))
    return text


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _segments(turns: Column) -> Column:
    """A masked head and the text of each turn, the latter trained on for the assistant's turns."""

    def of(turn: Column) -> Column:
        text = F.concat(turn["text"], F.lit(TURN_END + "\n"))
        return F.array(
            F.struct(_head(turn).alias("text"), F.lit(False).alias("trained")),
            F.struct(text.alias("text"), (turn["role"] == TRAINED_ROLE).alias("trained")),
        )

    return F.flatten(F.transform(turns, of))


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One training record per pair of conversations with the same id.

    Both tables hold a turn per row: the id, ``turn`` (its place), ``role`` and ``text``.  Returns
    the id, ``n_common`` (turns shared from the start), ``prompt`` (those turns as text) and
    ``chosen`` and ``rejected`` (arrays of ``text`` and ``trained``; joined, the texts are the
    completion).

    Turns are equal if role and text are.  A null text is empty, a null role is ``user``.  Turns
    with the same place follow by role and text, and a row repeated in full is one turn.  If one
    conversation is the beginning of the other, or both are the same, a completion is empty.  An id
    that only one table has, or a null id, makes no pair.  Other columns are ignored; empty tables
    give no rows.
    """

    def side(turns: DataFrame, name: str) -> DataFrame:
        role = F.lower(F.coalesce(F.col("role"), F.lit("user")))
        turn = F.struct(F.col("turn").alias("turn"), _plain(role).alias("role"), _plain(F.col("text")).alias("text"))
        return turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.lit(name).alias("side"), turn.alias("said"))

    both = side(chosen, "chosen").unionByName(side(rejected, "rejected"))
    told = [F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("side") == s, F.col("said"))))).alias(s) for s in ("chosen", "rejected")]
    pairs = both.groupBy("id").agg(*told).where("size(chosen) > 0 AND size(rejected) > 0")
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with(
        F.slice("chosen", F.lit(1), shorter),
        F.slice("rejected", F.lit(1), shorter),
        lambda a, b: (a["role"] == b["role"]) & (a["text"] == b["text"]),
    )
    differs = F.array_position(same, F.lit(False)).cast("int")
    pairs = pairs.withColumn("n_common", F.when(differs > 0, differs - 1).otherwise(shorter))
    common = F.slice("chosen", F.lit(1), F.col("n_common"))

    def rest(turns: str) -> Column:
        return F.slice(turns, F.col("n_common") + 1, F.size(turns))

    return pairs.select(
        F.col("id").alias(id_col),
        "n_common",
        F.array_join(F.transform(common, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_END + "\n"))), "").alias("prompt"),
        _segments(rest("chosen")).alias("chosen"),
        _segments(rest("rejected")).alias("rejected"),
    )
