"""Dialogues rendered once from the perspective of every participant.

For each speaker of a conversation the same turns are written as chat markup in
which that speaker is the assistant and all others are users with a name.
System turns stay system turns.  ``trained`` lists the character spans that the
assistant has to produce: its messages and the marker that ends them.

Turns are numbered without gaps and rendered in parts of at most 256, so an
endless conversation is many rows of bounded size; ordinary ones are one row.
A turn without a role is spoken by a user without a name, a null text is empty,
turns of equal number are ordered by role and text, and repeated turns stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stubwise.llm.texts import table
from stubwise.operators.ordering import global_position

PART_TURNS = 256
END = "<|im_end|>"


def header(role: Column, speaker: Column) -> Column:
    """Opening marker of a turn as ``speaker`` sees it."""
    name = F.when(role.isNull(), "user").otherwise(F.concat(F.lit("user name="), role))
    seen = F.when(role == speaker, "assistant").when(role == "system", "system").otherwise(name)
    return F.concat(F.lit("<|im_start|>"), seen, F.lit("\n"))


def rotate(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Rows (conv_id, speaker, part, n_turns, text, trained) for a table of
    turns (conv_id, turn, role, text); ``trained`` holds structs (start, end) of
    character positions in ``text``.  Conversations in which nobody but the
    system speaks have no perspective."""
    rows = turns.select(F.struct("conv_id").alias("conv"), "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    placed = global_position(rows.withColumn("key", F.to_json("conv")), ["turn", "role", "text"], "at", ["key"])
    parts = (placed.withColumn("part", F.expr(f"int((at - 1) div {part_turns})"))
             .groupBy("key", "part").agg(F.first("conv.conv_id").alias("conv_id"),
                                         F.array_sort(F.collect_list(F.struct("at", "role", "text"))).alias("turns")))
    speakers = placed.filter("role <> 'system'").select("key", F.col("role").alias("speaker")).distinct()

    def message(t: Column) -> Column:
        return F.struct(t["role"].alias("role"), header(t["role"], F.col("speaker")).alias("head"),
                        F.concat(t["text"], F.lit(END)).alias("body"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def extend(acc: Column, m: Column) -> Column:
        begin = acc["at"] + F.length(m["head"])
        end = begin + F.length(m["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(m["role"] == F.col("speaker"), F.concat(acc["spans"], span))
                        .otherwise(acc["spans"]).alias("spans"))

    seen = parts.join(speakers, "key").withColumn("messages", F.transform("turns", message))
    return seen.select(
        "conv_id", "speaker", "part", F.size("turns").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("messages", start, extend)["spans"].alias("trained"))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from every participant's perspective."""
    return rotate(table(spark, tables_dir, "conversations"))
