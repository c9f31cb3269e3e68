"""Chat training text from conversations, once from the point of view of every participant.

In each rendering one participant is the assistant, whose words are trained on; all others are
users with a name. Long conversations are rendered in blocks that follow on from each other, so
no row and no task ever holds a conversation of unbounded length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Turns per block.
BLOCK_TURNS = 64
SYSTEM = "system"


def _escaped(text: Column) -> Column:
    """A text in which nothing reads as a mark: ``<|`` becomes ``<\\|``, and one more backslash is put where there are
    some already, so that taking one away gives the text back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _segment(turn: Column, view: Column) -> Column:
    """The text of a turn, and where in it the words to train on begin (its length if nowhere)."""
    own = turn["role"] == view
    head = (F.when(own, "<|assistant|>\n").when(turn["role"] == SYSTEM, "<|system|>\n")
            .otherwise(F.concat(F.lit("<|user name="), F.regexp_replace(_escaped(turn["role"]), r"\|(\\*)>", r"|\\$1>"), F.lit("|>\n"))))
    text = F.concat(head, _escaped(turn["text"]), F.lit("<|end|>\n"))
    return F.struct(text.alias("text"), F.char_length(text).alias("n"),
                    F.when(own, F.char_length(head)).alias("begin"))


def rotate_perspectives(conversations: DataFrame) -> DataFrame:
    """``conv_id, assistant, block, n_turns, text, mask`` from rows ``conv_id, turn, role, text``.

    ``mask`` lists the character ranges of ``text`` to train on: the assistant's words and end marks. Marks that
    stand in texts or names themselves are escaped with a backslash, so no text can forge a turn. System
    turns belong to no participant. Turns go by number, then role and text; exact repeats of a turn count
    once; null roles speak as "unknown", null texts are empty, null turn numbers come first, and null
    conversation ids form one conversation. An empty table gives no rows; other columns are not read.
    """
    turns = (conversations.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                                  F.coalesce("text", F.lit("")).alias("text")).distinct()
             .withColumn("block", F.floor(F.coalesce("turn", F.lit(0)) / BLOCK_TURNS)))
    views = (conversations.select(F.col("conv_id").alias("of"), F.coalesce("role", F.lit("unknown")).alias("assistant"))
             .filter(F.col("assistant") != SYSTEM).distinct())
    blocks = turns.groupBy("conv_id", "block").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    segments = F.transform("turns", lambda t: _segment(t, F.col("assistant")))
    ends = F.aggregate(
        "segments", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("mask")),
        lambda state, s: F.struct(
            (state["at"] + s["n"]).alias("at"),
            F.when(s["begin"].isNull(), state["mask"]).otherwise(F.concat(state["mask"], F.array(F.struct(
                (state["at"] + s["begin"]).alias("begin"), (state["at"] + s["n"]).alias("end"))))).alias("mask")),
        lambda state: state["mask"])
    return (blocks.join(views, F.col("conv_id").eqNullSafe(F.col("of")))
            .select("conv_id", "assistant", "block", F.size("turns").alias("n_turns"), segments.alias("segments"))
            .select("conv_id", "assistant", "block", "n_turns",
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("text"), ends.alias("mask")))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text, once for each of its participants."""
    return rotate_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))
