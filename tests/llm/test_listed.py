"""Joins of documents with lists of ids. All texts are made up for the tests."""

from __future__ import annotations

from navforge.llm import listed as lists


def test_rows_are_those_of_plain_joins(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (-3, None)], "id long, text string")
    ids = spark.createDataFrame([(1, "x"), (1, "y"), (-3, "z"), (9, "w"), (None, "v")], "id long, mark string")

    inner = sorted(map(str, lists.listed(docs, ids, "id").collect()))
    rest = sorted(map(str, lists.unlisted(docs, ids.select("id"), "id").collect()))

    assert inner == sorted(map(str, docs.join(ids, "id").collect()))
    assert rest == sorted(map(str, docs.join(ids, "id", "left_anti").collect()))
    assert len(inner) == 5 and len(rest) == 2


def test_only_texts_that_may_be_listed_are_shuffled(spark):
    docs = spark.range(20_000).selectExpr("id", "repeat(string(id), 9) as text")
    ids = spark.range(0, 20_000, 100)

    marked, may = lists._marked(docs, ids, "id")

    assert 200 <= marked.where(may).count() < 220
