"""Rendering of logged conversations, without snapshots of conversations that went on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navforge.llm.scratch import materialise

#: Turns in one rendered row; longer conversations go on in further rows.
PART_TURNS = 256


def render_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Rows (conv_id, part, n_turns, text): each conversation that no longer one continues.

    Services log a conversation again after every turn, so most logged ones are beginnings of
    others. A rolling hash over roles and texts names every beginning; a conversation whose name
    is also that of a longer one's beginning is left out, and of equal ones the smallest id stays.
    Turns are ordered by turn, role and text, nulls first; repeated rows count once. Null role or
    text renders as empty, but isn't equal to it; rows without a conversation are left out.
    """
    turns = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).cast("string").alias("role"), F.col(text_col).cast("string").alias("text")
    ).where("conv_id is not null").distinct()
    hashes = [F.xxhash64(F.lit(i), F.col("role").isNull(), "role", F.col("text").isNull(), "text") for i in (1, 2)]
    turns = turns.select("conv_id", "turn", "role", "text", *(h.alias(n) for h, n in zip(hashes, "ab", strict=True)))
    # blocks of turns: a conversation of any length is numbered and hashed in many tasks
    turns = turns.withColumn("block", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(1 << 62))))
    in_block = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    turns = materialise(turns.withColumn("place", F.row_number().over(in_block)), "turns")
    blocks = turns.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("conv_id", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    turns = turns.join(materialise(starts, "starts"), ["conv_id", "block"]).withColumn("place", F.col("start") + F.col("place"))
    # a beginning's hash is the sum of its turns' hashes, each taken with its place
    placed = turns.select("conv_id", "block", "place", *(F.xxhash64("place", c).cast("decimal(20,0)").alias(c) for c in "ab"))
    placed = materialise(placed, "placed")
    sums = placed.groupBy("conv_id", "block").agg(*(F.sum(c).alias(f"{c}_block") for c in "ab"))
    sums = sums.select("conv_id", "block", *(F.coalesce(F.sum(f"{c}_block").over(earlier), F.lit(0)).alias(f"{c}_start") for c in "ab"))
    rolling = Window.partitionBy("conv_id", "block").orderBy("place")
    begun = placed.join(materialise(sums, "sums"), ["conv_id", "block"]).select(
        "conv_id", "place", *((F.col(f"{c}_start") + F.sum(c).over(rolling)).alias(c) for c in "ab")
    )
    begun = materialise(begun, "beginnings")
    length = materialise(begun.groupBy("conv_id").agg(F.max("place").alias("n_turns")), "lengths")
    begun = begun.join(length, "conv_id")
    whole = begun.where("place = n_turns").groupBy("place", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    longer = begun.where("place < n_turns").select("place", "a", "b").distinct()
    kept = materialise(whole.join(longer, ["place", "a", "b"], "left_anti").select("conv_id"), "maximal")
    line = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit("<|im_end|>\n"))
    parts = turns.join(kept, "conv_id").select("conv_id", F.floor((F.col("place") - 1) / PART_TURNS).alias("part"), F.struct("place", line.alias("line")).alias("turn"))
    return parts.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", "part", F.size("turns").alias("n_turns"), F.array_join(F.col("turns.line"), "").alias("text")
    )
