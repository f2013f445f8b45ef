"""Removal of passages that occur again, found by windows of three lines or sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.llm.scratch import materialise

#: The space between two sentences of a line. The first look back rules out most spaces cheaply.
BETWEEN = r""" (?<=[.!?…"'”’») ] )(?=[^ ])(?<=[.!?…]["'”’»)]{0,2} {1,10})"""


def _pieces(text: Column) -> Column:
    """Array of (line, piece): the sentences of each line, with the line's number from 0."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda line, i: F.transform(F.split(line, BETWEEN), lambda piece: F.struct(i.alias("line"), piece.alias("piece")))))


def _joined(kept: Column) -> Column:
    """The text of the pieces that are left."""

    def piece(x: Column, i: Column) -> Column:
        before = F.get(kept.line, i - 1)
        return F.concat(F.when(i == 0, "").when(before == x.line, " ").otherwise("\n"), x.piece)

    return F.array_join(F.transform(kept, piece), "")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 3) -> DataFrame:
    """Rows (doc_id, text, n_lines, removed): texts without the passages of repeated windows.

    Lines are cut into sentences, and every run of ``window`` of these pieces is hashed; a text with
    fewer is one run. A run that occurs more than once anywhere stays where it comes first, by id and
    position; the pieces that its later occurrences cover are removed, however these overlap each
    other. An occurrence that overlaps the first one in the same text spares the pieces of the first.
    ``removed`` lists the numbers, from 0, of lines of which nothing is left. Blank texts stay as they
    are; null text gives null, 0 lines and nothing removed. Ids are distinct; rows with a null id are
    left out.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")

    def hashes(pieces: Column) -> Column:
        def run(at: Column) -> Column:
            run = [F.get(pieces, at + i) for i in range(window)]  # null after the end, which adds nothing to a hash
            return F.struct(F.xxhash64(*run).alias("a"), F.xxhash64(F.lit(1), *run).alias("b"))

        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(pieces) - window, F.lit(0))), run)

    runs = docs.where(F.col("text").rlike(r"\S")).select("id", F.posexplode(F.transform(F.array(_pieces(F.col("text")).piece), hashes)[0]).alias("at", "run"))
    runs = materialise(runs.select("id", "at", "run.a", "run.b"), "windows")
    first = runs.groupBy("a", "b").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = runs.join(materialise(first, "repeated"), ["a", "b"]).where(F.struct("id", "at") != F.col("first"))
    start = F.when(F.col("id") == F.col("first.id"), F.greatest("at", F.col("first.at") + window)).otherwise(F.col("at"))
    end = F.col("at") + window - 1
    covered = later.select("id", start.alias("start"), end.alias("end")).where("start <= end")
    covered = covered.select("id", F.explode(F.sequence("start", "end")).alias("piece")).distinct()
    # grows with the documents, so it is never broadcast
    covered = materialise(covered.groupBy("id").agg(F.collect_list("piece").alias("covered")), "removed")
    found = docs.join(covered.hint("merge"), "id", "left")

    def left(pieces: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), "covered")
        return F.transform(places, lambda i: F.get(pieces, i))

    def result(kept: Column) -> Column:
        lines = F.sequence(F.lit(0), F.size(F.split("text", "\n")) - 1)
        return F.struct(_joined(kept).alias("text"), F.array_except(lines, kept.line).alias("removed"))

    kept = F.transform(F.array(_pieces(F.col("text"))), left)
    found = found.withColumn("left", F.when(F.col("covered").isNotNull(), F.transform(kept, result)[0]))
    return found.select(
        F.col("id").alias("doc_id"),
        F.when(F.col("covered").isNull(), F.col("text")).otherwise(F.col("left.text")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines"),
        F.coalesce("left.removed", F.array().cast("array<int>")).alias("removed"),
    )
