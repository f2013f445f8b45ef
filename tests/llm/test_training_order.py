"""The order of token shards spreads copies and long documents. All texts are made up for the tests."""

from __future__ import annotations

from navforge.llm import token_shards


def test_copies_are_not_neighbours(spark, tmp_path):
    rows = [(i, f"text number {i}") for i in range(300)] * 2
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "docs"))
    slots = token_shards.write_token_shards(spark.read.parquet(str(tmp_path / "docs"))).orderBy("slot").collect()
    assert [r.slot for r in slots] == list(range(600))
    assert sum(a.doc_id == b.doc_id for a, b in zip(slots, slots[1:])) < 10


def test_long_documents_spread_over_all_shards(spark, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_BYTES", 100_000)
    docs = spark.createDataFrame([(i, f"word{i} " * 100_000) for i in range(3)], "doc_id long, text string")
    sizes = [r["count"] for r in token_shards.write_token_shards(docs).groupBy("shard").count().collect()]
    assert len(sizes) > 15 and max(sizes) < 2 * sum(sizes) / len(sizes)
