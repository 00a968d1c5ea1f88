"""Chat formatting with Spark expressions only.

A conversation becomes one string. Turns next to each other with the same role
share one block:

    <s>user[ROLE]first text[NEXT]second text</s><s>assistant[ROLE]answer</s>

A control string inside a text gets a backslash after its first character (one
more if it has some already), so that the result can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings that models or this template read as control marks.
CONTROL = r"/?(?:s>|INST\]|ROLE\]|NEXT\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*{CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{CONTROL})", "$1$2")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: ``formatted`` and ``loss_spans``.

    ``turns`` has (conv_id, turn, role, text); other columns are ignored. Rows
    are ordered by turn, nulls first, then by role and text. A null role or text
    counts as empty, a null conv_id is a conversation of its own. ``loss_spans``
    holds start (from 0) and length, in characters, of every assistant text.
    """
    empty = F.lit("")
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", escape(F.coalesce("role", empty)).alias("role"),
        escape(F.coalesce("text", empty)).alias("text")))).alias("turns"))

    def piece(all_turns: Column):
        def build(t: Column, i: Column) -> Column:
            before = F.get(all_turns, i - 1)["role"]
            head = (F.when(i == 0, F.concat(F.lit("<s>"), t["role"], F.lit("[ROLE]")))
                    .when(before == t["role"], F.lit("[NEXT]"))
                    .otherwise(F.concat(F.lit("</s><s>"), t["role"], F.lit("[ROLE]"))))
            return F.struct(head.alias("head"), t["text"].alias("text"), (t["role"] == "assistant").alias("loss"))
        return build

    pieces = collected.select("conv_id", F.transform("turns", piece(F.col("turns"))).alias("pieces"))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))

    def step(done: Column, p: Column) -> Column:
        begin, length = done["at"] + F.char_length(p["head"]), F.char_length(p["text"])
        return F.struct((begin + length).alias("at"), F.when(p["loss"], F.concat(done["spans"], F.array(
            F.struct(begin.alias("start"), length.alias("length"))))).otherwise(done["spans"]).alias("spans"))

    return pieces.select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"])), ""),
                 F.lit("</s>")).alias("formatted"),
        F.aggregate("pieces", start, step, lambda done: done["spans"]).alias("loss_spans"))


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Read ``formatted`` back: adds ``turns`` (role, text) and ``loss_texts``."""
    blocks = F.filter(F.split("formatted", "</s>"), lambda b: b != "")

    def turns_of(block: Column) -> Column:
        role = F.substring_index(F.substr(block, F.lit(4)), "[ROLE]", 1)
        body = F.substr(block, F.char_length(role) + 10)
        return F.transform(F.split(body, r"\[NEXT\]"),
                           lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return formatted.select(
        "*", F.flatten(F.transform(blocks, turns_of)).alias("turns"),
        F.transform("loss_spans", lambda s: unescape(
            F.substr("formatted", s["start"] + 1, s["length"]))).alias("loss_texts"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what the formatted conversations say when read back."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return parse_conversations(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
