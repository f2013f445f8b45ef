"""Jobs of (spark, folder) over a corpus folder: documents, labels, pages, benchmark, conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.llm import chat, decontaminate, line_dedup, mixing, ngram_join, packing, shuffle_shards, token_shards, toxicity, url_filter

#: Sites (host and path) that are known to be wanted or not.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: A text counts as toxic from this probability on.
TOXIC = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards in training order; one row per sequence."""
    return token_shards.write_token_shards(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = table(spark, folder, "labels").where(~held_out)
    scores = toxicity.score_toxicity(table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word runs."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"), size=3, percent=90)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents, shuffled, into eight shards of equal row counts; one row per document."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_shards.write_shuffled(table(spark, folder, "documents"), shards=8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by its url."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages that another document, or the same, has before."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents"))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations as training text."""
    return chat.render_conversations(table(spark, folder, "conversations"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions found in documents."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences."""
    pieces = packing.pack_documents(table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
