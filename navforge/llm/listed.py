"""Documents whose ids are on a list, or aren't, without a shuffle of all texts.

A join by id sends every text through the shuffle, though the list may name few of them. So a
table of ``BITS`` bits, one for each hash of an id, is first joined to the documents by broadcast.
It shows for nearly every document that isn't on the list that it isn't; only the others are
shuffled, for the exact join. The size of the table doesn't depend on the list: a longer one
fills more of it, and more documents are then shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the table.
BITS = 1 << 24


def listed(docs: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The inner join of ``docs`` with ``ids`` on a column of whole numbers."""
    marked, may = _marked(docs, ids, column)
    return marked.where(may).select(docs.columns).join(ids, column)


def unlisted(docs: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``docs`` whose whole number in ``column`` isn't in ``ids``; both are read twice."""
    marked, may = _marked(docs, ids, column)
    rest = marked.where(may).select(docs.columns).join(ids, column, "left_anti")
    return marked.where(~may).select(docs.columns).union(rest.select(docs.columns))


def _marked(docs: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, Column]:
    """The documents with their part of the table, and whether they may be on the list."""
    cell = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(BITS))
    word, bit = F.shiftright(cell, 6), F.expr("shiftleft(1L, int(_cell % 64))")
    table = ids.select(cell.alias("_cell"), word.alias("_word")).groupBy("_word").agg(F.bit_or(bit).alias("_bits"))
    marked = docs.withColumns({"_cell": cell, "_word": word}).join(F.broadcast(table), "_word", "left")
    return marked, F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
