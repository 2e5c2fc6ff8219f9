"""Chat logs: keep each conversation once, at its longest, and render it for training.

Chat services often log a conversation again after every turn, so that most logged conversations
are beginnings of longer ones. A running hash over the turns names every beginning of every
conversation; a conversation whose full hash occurs as a shorter beginning of another is dropped,
and of equal conversations the one with the smallest id stays. Those kept are rendered as text.

Edge cases: rows without a conversation id are left out. Turns are ordered by number, those without
a number last, and then by role and text; exactly repeated rows count once. A null role reads as
``user`` and a null text as an empty one. A conversation of blank turns is kept like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

#: How a turn is written: role and text between marks, one turn after the other.
TURN = "<|%s|>\n%s<|end|>\n"


def rendered_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                           text: str = "text") -> DataFrame:
    """Maximal conversations: ``conv_id, n_turns, rendered``."""
    rows = turns.filter(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("user")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text")).distinct()
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    placed = rows.withColumn("place", F.row_number().over(in_order))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    hashed = placed.select(
        "conv_id", "place",
        F.bit_xor(F.xxhash64("place", "role", "text")).over(so_far).alias("prefix"),
        F.bit_xor(F.xxhash64("text", "place", "role")).over(so_far).alias("second"),
        F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNull().alias("last"))
    whole = hashed.filter("last").groupBy("place", "prefix", "second").agg(F.min("conv_id").alias("conv_id"))
    beginnings = hashed.filter("not last").select("place", "prefix", "second").distinct()
    kept = whole.join(beginnings, ["place", "prefix", "second"], "left_anti").select("conv_id")
    written = placed.join(kept, "conv_id", "left_semi").select(
        "conv_id", F.struct("place", F.format_string(TURN, "role", "text").alias("shown")).alias("said"))
    return written.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id", F.size("said").alias("n_turns"), F.array_join("said.shown", "").alias("rendered"))
