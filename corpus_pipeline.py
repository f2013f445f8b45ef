"""From raw documents to token shards, in five stages that each read what the one before wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.llm.decontaminate import find_leaks
from navforge.llm.jobs import TOXIC, table
from navforge.llm.listed import unlisted
from navforge.llm.mixing import mix_sources, taken_documents
from navforge.llm.ngram_join import near_duplicates
from navforge.llm.scratch import materialise
from navforge.llm.token_shards import write_token_shards
from navforge.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose probability of being toxic is below the limit."""
    scores = score_toxicity(docs, table(spark, folder, "labels"))
    toxic = materialise(scores.where(F.col("score") >= TOXIC).select("doc_id"), "toxic")
    return unlisted(docs, toxic, "doc_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word runs."""
    copies = near_duplicates(docs, size=5, percent=80).where("component_id <> doc_id").select("doc_id")
    return unlisted(docs, materialise(copies, "copies"), "doc_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without questions of the benchmark."""
    leaks = find_leaks(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return unlisted(docs, materialise(leaks, "leaking"), "doc_id")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return taken_documents(mix_sources(docs)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token shards in training order; a row for each sequence."""
    return write_token_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a corpus folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
