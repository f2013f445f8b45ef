"""Turns of conversations in order, in blocks: a conversation of any length is worked on in many tasks."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns of one conversation that one task sorts at a time.
BLOCK = 256


def running(rows: DataFrame, order: list[Column], values: dict[str, Column], total: Callable = F.sum, join: Callable = add) -> DataFrame:
    """rows (with conv_id and block) and running totals of values over each conversation.

    Blocks follow each other by number, rows in a block by ``order``. ``total`` aggregates values and
    ``join`` adds one total to another. Only block totals of a conversation meet in one task.
    """
    inside = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*(total(v).alias(f"_{n}") for n, v in values.items()))
    before = blocks.select("conv_id", "block", *(F.coalesce(total(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in values))
    here = rows.select("*", *(total(v).over(inside).alias(n) for n, v in values.items()))
    return here.join(before, ["conv_id", "block"]).select(*rows.columns, *(join(F.col(n), F.col(f"_{n}")).alias(n) for n in values))


def number_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Rows (conv_id, place, turn, role, text): each conversation's turns, numbered from 1.

    Turns are ordered by number, role and text, nulls first; repeated rows all count. Null roles
    and texts become empty; rows without a conversation are left out.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))),
    ).where("conv_id is not null").withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62))))
    return running(rows, ["turn", "role", "text"], {"place": F.lit(1)}).select("conv_id", "place", "turn", "role", "text")
