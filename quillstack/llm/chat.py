"""Chat formatting of logged conversations, each logged once.

Logs often hold a conversation several times, saved after every reply. Rolling
hashes over turns identify every prefix of every conversation. A conversation
that equals a prefix of a longer one is left out, and of equal ones that with
the smallest id stays. What is left is rendered as training text.

Turns are ordered by number; equal rows count once, and turns that share a number
follow each other by role and text. A null role is rendered as ``unknown``, a
null text as an empty one. Rows without a conversation id are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstack.llm.common import read_table, staged

#: Turns rendered into one row; longer conversations continue in further parts.
PART_TURNS = 1000

_HASHES = ("h1", "h2", "h3")


def _turn_hashes() -> list[Column]:
    """120 bits per turn in three numbers that can be summed over millions of turns."""
    return [F.shiftrightunsigned(F.xxhash64(F.lit(k), "place", "role", "text"), 24).alias(h) for k, h in enumerate(_HASHES)]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) plus ``place`` (from 1) and rolling hashes
    of the conversation up to each turn."""
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select("*", *_turn_hashes()).select(
        "conv_id", "role", "text", "place", *(F.sum(h).over(so_far).alias(h) for h in _HASHES)
    )


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """(conv_id) of conversations that aren't a prefix of another one."""
    key = ["place", *_HASHES]
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("end")).select("conv_id", "end.*")
    inner = prefixes.join(ends.select("conv_id", F.col("place").alias("last")), "conv_id").where(F.col("place") < F.col("last"))
    return (
        ends.groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
        .join(inner.select(*key).distinct(), key, "left_anti").select("conv_id")
    )


def render(turns: DataFrame) -> DataFrame:
    """(conv_id, part, turns, text) from turns with their places."""
    line = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n"))
    return (
        turns.groupBy("conv_id", F.floor((F.col("place") - 1) / PART_TURNS).cast("int").alias("part"))
        .agg(F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
        .select("conv_id", "part", F.size("lines").alias("turns"), F.array_join(F.transform("lines", lambda x: x["line"]), "").alias("text"))
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All maximal conversations as training text."""
    prefixes = staged(turn_prefixes(read_table(spark, data_dir, "conversations")), "turns")
    return render(prefixes.join(maximal_conversations(prefixes), "conv_id", "left_semi"))
