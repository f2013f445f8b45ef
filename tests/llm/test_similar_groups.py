"""Near-duplicate groups of texts that share passages without being similar. All texts are made up for the tests."""

from __future__ import annotations

import random

from navforge.llm import ngram_join


def test_texts_that_share_only_an_opening_are_not_compared_across_blocks(spark, monkeypatch):
    rng = random.Random(3)
    opening = "all our notes begin with these eight words"
    texts = [f"{opening} {' '.join(str(rng.randrange(10**9)) for _ in range(4))}" for _ in range(500)]
    docs = spark.createDataFrame([*enumerate(texts), (500, texts[7]), (501, texts[9])], "doc_id long, text string")
    steps, write = [], ngram_join.materialise
    monkeypatch.setattr(ngram_join, "materialise", lambda df, name: steps.append(name) or write(df, name))
    monkeypatch.setattr(ngram_join, "BLOCK", 16)

    found = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(docs, size=3, percent=90).collect()}

    assert found == {i: i for i in range(500)} | {500: 7, 501: 9}
    assert "split" not in steps  # a group of more than one block has all its blocks compared
