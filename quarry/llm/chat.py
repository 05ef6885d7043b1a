"""Conversations as training text, built and read back with Spark expressions alone.

A block holds one speaker's adjacent turns:

    <|role|>user<|text|>first turn<|next|>second turn<|end|>

followed by a line end. ``<|`` occurs in no role or text, since it is written
``<!|`` there (and ``<!`` is written ``<!!``), so every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>\n"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` without the start of a mark in it; null becomes empty."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("<!"), F.lit("<!!"))
    return F.replace(text, F.lit("<|"), F.lit("<!|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<!|"), F.lit("<|")), F.lit("<!!"), F.lit("<!"))


def format_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``.

    ``segments`` is the formatted text cut into ``text`` and ``loss``, which is
    true for the assistant's own words only: a model learns from these. Turns
    are ordered by ``turn``, equal ones by role and text; repeated rows are
    turns of their own. Null roles and texts count as empty, rows without a
    conversation form one.
    """
    row = F.struct(F.col(turn).alias("turn"), escape(F.col(role)).alias("role"), escape(F.col(text)).alias("text"))
    collected = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def parts(held: Column, at: Column) -> Column:
        joins = (at > 0) & (F.get(held.getField("role"), at - 1) == held[at]["role"])
        start = F.concat(F.when(at > 0, END).otherwise(""), F.lit(ROLE), held[at]["role"], F.lit(TEXT))
        return F.array(
            F.struct(F.when(joins, NEXT).otherwise(start).alias("text"), F.lit(False).alias("loss")),
            F.struct(held[at]["text"].alias("text"), (held[at]["role"] == LEARNT_ROLE).alias("loss")),
        )

    held = F.col("turns")
    middle = F.flatten(F.transform(F.sequence(F.lit(0), F.size(held) - 1), lambda at: parts(held, at)))
    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    segments = collected.select("conv_id", F.concat(middle, last).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made of."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>\n", -1), lambda block: block != "")

    def turns(block: Column) -> Column:
        head = F.split(F.substring_index(block, TEXT, 1), r"<\|role\|>", -1)[1]
        texts = F.split(F.split(block, r"<\|text\|>", -1)[1], r"<\|next\|>", -1)
        return F.transform(texts, lambda text: F.struct(unescape(head).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, all taken from the formatted text and its segments.

    ``turns_sha256`` covers role, line end, text and line end of each turn,
    ``loss_sha256`` the texts a model learns from with nothing between them.
    """
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return conversations.select(
        "conv_id", turns.alias("turns"), F.array_join(learnt, "").alias("learnt"), F.length("formatted").alias("chars")
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
