"""Mixing sources to target weights: whole epochs first, then a weighted draw for the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navforge.llm.scratch import materialise

#: Characters that prose has little of; a text's share of others is its default quality weight.
SYMBOLS = "#$%&*|{}<>[]=_~^\\/@+"


def text_quality(text: Column) -> Column:
    """Between 0.05 and 1: the share of characters that aren't symbols, squared."""
    kept = F.length(F.translate(text, SYMBOLS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(kept * kept, F.lit(0.0)), F.lit(0.05))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 11,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", quality: Column | None = None,
) -> DataFrame:
    """docs with size, source_size, target and taken: how many of each text's words the mix takes.

    A size is a number of words, 0 for null. Sources in code point order, null last, get the
    weights in turn, and by them ``share`` times the words of all sources; a source gets
    ``most`` times its own words at most, and what it can't take goes to the others by weight.
    Every document is taken once for each whole epoch in its source's target. For the rest, each
    document draws an exponential key divided by its quality weight (Efraimidis-Spirakis); in
    order of the keys, documents are taken until the budget is used up, the last one in part.
    Keys come from ids, so reruns agree. Rows that share an id are taken row by row. Existing
    columns of the four names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    text = F.col(text_col).cast("string")
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = docs.withColumns({
        "_source": F.coalesce(F.concat(F.lit("0"), F.col(source_col).cast("string")), F.lit("1")),
        "size": F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
        "_key": -F.log(draw) / (text_quality(text) if quality is None else quality),
    }).withColumn("_bin", F.floor(F.log2("_key") * 256))  # bins of keys: a source is sorted in many tasks
    bins = materialise(keyed.groupBy("_source", "_bin").agg(F.sum("size").alias("words")), "bins")
    so_far = Window.partitionBy("_source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("_start", F.coalesce(F.sum("words").over(so_far), F.lit(0))).drop("words").join(
        _targets(bins.groupBy("_source").agg(F.sum("words").alias("source_size")), weights, share, most), "_source"
    )
    before = Window.partitionBy("_source", "_bin").orderBy("_key", id_col, "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.round("target").cast("long") - F.col("_epochs") * F.col("source_size") - F.col("_start") - F.coalesce(F.sum("size").over(before), F.lit(0))
    placed = keyed.join(materialise(bins, "budgets"), ["_source", "_bin"]).withColumn("_left", left)
    taken = F.col("_epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", "_left"))
    return placed.select(*docs.columns, "size", "source_size", "target", taken.cast("long").alias("taken"))


def _targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: int) -> DataFrame:
    """Words to take from each source. Works on one row per source.

    Sources reach their limit in order of limit / weight. One is above it if its part of what
    those before it leave over is larger.
    """
    rank = (F.row_number().over(Window.orderBy("_source")) - 1) % len(weights)
    limit = F.col("source_size") * most
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "_source")
    before, onwards = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rate = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(onwards)
    ranked = sources.withColumns({"weight": F.element_at(F.array(*map(F.lit, map(float, weights))), rank + 1), "limit": limit}).withColumn("rate", rate)
    full = F.col("limit") <= F.col("rate") * F.col("weight")
    level = F.max(F.when(~full, F.col("rate"))).over(everything)  # the first source below its limit has the largest
    target = F.when(full, F.col("limit").cast("double")).otherwise(level * F.col("weight"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    return ranked.withColumn("target", target).withColumn("_epochs", epochs).select("_source", "source_size", "target", "_epochs")


def taken_documents(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents of a mix: a row for each time one is taken, cut after the last word taken."""
    size, taken = F.col("size"), F.col("taken")
    times = F.when(size > 0, F.ceil(taken / size)).otherwise(0).cast("int")
    copies = mixed.where("taken > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), times)))
    words = taken - (F.col("_copy") - 1) * size
    return copies.withColumn(text_col, F.when(words < size, first_words(F.col(text_col), words)).otherwise(F.col(text_col))).drop(
        "size", "source_size", "target", "taken", "_copy"
    )


def first_words(text: Column, count: Column) -> Column:
    """text up to the end of its count-th word."""
    pieces = F.split(F.translate(text, "\t\n\x0b\x0c\r", " " * 5), " ")
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("chars"))

    def step(seen: Column, piece: Column) -> Column:
        further = F.struct((seen.words + F.when(piece == "", 0).otherwise(1)).alias("words"), (seen.chars + F.length(piece) + 1).alias("chars"))
        return F.when(seen.words >= count, seen).otherwise(further)

    return F.substring(text, F.lit(1), F.aggregate(pieces, start, step).chars - 1)
