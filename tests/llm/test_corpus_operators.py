"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from navforge.llm import chat, components, decontaminate, line_dedup, mixing, ngram_join, shuffle_shards, syncmers, token_shards, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, slot string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, a shared passage, and odd ones: null, empty, one word, very long."""
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(3, 120)) for _ in range(60)]
    base = prose(rng, 100).split()
    for _ in range(300):  # more than one block of near copies
        copy = list(base)
        copy[rng.randrange(100)] = prose(rng, 1)
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), None, "", "  \n ", "word", "word", prose(rng, 20_000), "émile  ça\tva"]
    return [(i * 3, t, None if i % 5 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[j : j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    least = {i: i for i in sets}

    def find(x):
        while least[x] != x:
            x = least[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                least[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs, size=size, percent=percent).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}


def test_token_shards_round_trip(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    slots = token_shards.write_token_shards(docs, path, length=64).cache()
    index = slots.orderBy("slot").collect()
    assert [r.slot for r in index] == list(range(len(index)))
    with open(path, "rb") as file:
        encoding = token_shards._encoding(file.read())
    stored = token_shards.read_sequences(slots, 0, len(index), length=64)
    found = {}
    for row, ids in zip(index, stored, strict=True):
        found.setdefault(row.doc_id, {})[row.piece] = ids[: row.n_tokens]
    for i, text, *_ in rows:
        ids = np.concatenate([found[i][p] for p in sorted(found[i])])
        assert ids[-1] == encoding.n_vocab and encoding.decode(ids[:-1].tolist()) == (text or "")
    assert (token_shards.read_sequences(slots, 7, 3, length=64) == stored[7:10]).all()


@pytest.mark.parametrize("size", [1, 2, 5, 1000])
def test_permutation_covers_its_range(size):
    places = token_shards.permute(np.arange(size), size, np.full(size, 9, np.uint64))
    assert sorted(places.tolist()) == list(range(size))


def test_shuffled_shards_hold_every_row_once(docs, rows):
    got = shuffle_shards.write_shuffled(docs, shards=4).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == sorted((i, t or "") for i, t, *_ in rows)
    sizes = Counter(r.shard for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    again = shuffle_shards.write_shuffled(docs.repartition(7), shards=4).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in got}


def test_mix_meets_its_targets(docs, rows):
    mixed = mixing.mix_sources(docs).cache()
    got, words = mixed.collect(), {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    assert all(r["size"] == words[r.doc_id] and 0 <= r.taken <= 2 * r["size"] for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(1.5 * sum(words.values()))
    copies = Counter()
    for r in mixing.taken_documents(mixed).collect():
        copies[r.doc_id] += len(WORD.findall(r.text))
    assert copies == {r.doc_id: r.taken for r in got if r.taken}


def test_repeated_windows_go_but_for_the_first(spark):
    texts = {1: "a\nb\nc\nd", 2: "x\na\nb\nc\nd\ny", 3: "q\nq\nq\nq\nq", 4: "a\nb", 5: None, 6: ""}
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == {1: "a\nb\nc\nd", 2: "x\ny", 3: "q\nq\nq", 4: "a\nb", 5: None, 6: ""}


def test_repeated_sentences_and_short_texts_go(spark):
    passage = "We sell old maps. Ask for our list! Who would not?"
    texts = {
        1: f"First of all.\n{passage}\nThat is it.",
        2: f"Another start. {passage} Its own end.\nLast line.",  # within a line
        3: f"Its own line.\n{passage}\nAnd more.",
        4: "One line only",
        5: "One line only",
        6: "Two lines.\nOf text",
        7: "Two lines.\nOf text",
        8: " ",
        9: " ",
    }
    got = {r.doc_id: (r.text, r.n_lines, r.removed) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == {i: (t, t.count("\n") + 1, []) for i, t in texts.items()} | {
        2: ("Another start. Its own end.\nLast line.", 2, []),
        3: ("Its own line.\nAnd more.", 3, [1]),
        5: ("", 1, [0]),
        7: ("", 2, [0, 1]),
    }


def test_snapshots_of_longer_conversations_go(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "bye")] * 100
    turns = [(c, i, *turn) for c, n in ((1, 1), (2, 2), (3, 400), (4, 400), (5, 399)) for i, turn in enumerate(talk[:n])]
    turns += [(6, 0, "user", "hi"), (6, 1, "user", "hello"), (6, 1, "user", "hello"), (None, 0, "user", "lost")]
    got = chat.render_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.part, r.n_turns) for r in got] == [(3, 0, 256), (3, 1, 144), (6, 0, 2)]
    assert got[2].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>user\nhello<|im_end|>\n"


def test_reparameterised_question_is_found(spark):
    item = "A train leaves at noon. On Monday Anna buys 3 kg of apples and 5 pears, then Anna eats 3 of the apples at home."
    texts = {
        1: "some words before " + item + " and after",
        2: item.replace("Anna", "Bert").replace("3", "7").replace("kg", "lbs"),
        3: item.replace("then Anna", "then Carl"),  # Anna became two people: another question
        4: "nothing of the kind",
        5: None,
    }
    benchmark = spark.createDataFrame([(9, item), (8, None)], "item_id long, text string")
    got = decontaminate.find_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), benchmark, share=0.7).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 9), (2, 9)]


def test_question_is_found_after_words_moved(spark):
    item = (
        "The farm sold a load of 1,200 apples to the shop of Anna Smith in the old town by the river last week, "
        "and the shop then gave half of them to the school on the hill for free."
    )
    texts = {
        1: item,
        2: item.replace("1,200", "950").replace("Anna Smith", "Bert"),
        3: item.replace("old town", "old and quiet town"),  # two words more in the middle
        4: item.replace("by the river ", ""),
        5: " ".join(reversed(re.split("(?<=week,) ", item))),  # out of order: only the longer part counts
        6: "Well. " + item.replace("old town", "very old town") + " " + item,
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item)], "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.find_leaks(frame, benchmark, share=0.6).collect()}
    assert set(got) == {1, 2, 3, 4, 6}
    assert got[2].windows == got[1].windows and got[1]["at"] == got[2]["at"] == 0
    assert got[6].windows == got[1].windows and got[6]["at"] == len(re.findall(r"\w+", texts[6])) - len(re.findall(r"\w+", item))


def test_urls_follow_the_longest_rule(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = {
        1: ("http://A.example.COM/en/1?q", "a.example.com", "/en/1", "example.com/en/", "block"),
        2: ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        3: ("http://notexample.com#x", "notexample.com", "", None, None),
        4: ("http://notexample.com/", "notexample.com", "/", "com/", "allow"),
        5: (None, "", "", None, None),
        6: ("example.com/en/", "", "", None, None),
    }
    pages = spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id long, url string")
    for r in url_filter.judge_urls(pages, rules).collect():
        _, host, path, rule, verdict = urls[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_fingerprints_follow_the_text(spark):
    rng = random.Random(2)
    text, other = prose(rng, 400), prose(rng, 400)
    pairs = [(text, text), (text, text[: len(text) * 3 // 4] + other[: len(text) // 4]), (text, other), (None, ""), ("one two", "one two")]
    got = syncmers.compare_texts(spark.createDataFrame(pairs, "a string, b string"), "a", {"b": "b"}).collect()
    near = [r.near_b for r in got]
    assert near[0] == near[3] == near[4] == 1 and near[2] == 0 and 0.4 < near[1] < 0.8
    hashes = got[0].anchors  # by their definition: the smallest pair is at an edge of the run
    assert 0.15 < len(hashes) / 400 < 0.45


def test_short_texts_have_fingerprints_of_their_own(spark):
    rng = random.Random(4)
    texts = [prose(rng, n) for n in range(1, 20) for _ in range(40)]
    edited = [t + " more" for t in texts]
    pairs = list(zip(texts, edited, texts[1:] + texts[:1])) + [("\n \t", "", "word")]
    rows = spark.createDataFrame(pairs, "a string, b string, c string")
    got = syncmers.compare_texts(rows, "a", {"b": "b", "c": "c"}).withColumn("print", syncmers.fingerprint(F.col("anchors"))).collect()
    *got, blank = got
    assert len({r.print for r in got}) == len(set(texts)) and all(r.print for r in got)
    assert all(r.near_b > 0 for r in got) and all(r.near_c < 1 for r in got if r.a != r.c)
    assert (blank.print, blank.near_b, blank.near_c) == ("", 1, 0)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    data = []
    for i in range(400):
        toxic, w = i % 4 == 0, prose(rng, 60).split()
        for _ in range(5 * toxic):
            w[rng.randrange(60)] = rng.choice(["idiot", "moron", "zzgrub" + prose(rng, 1)])
        data.append((i, " ".join(w), int(toxic)))
    data += [(1000, None, None), (1001, "", None)]
    frame = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame.drop("toxic"), frame.where("doc_id % 3 > 0").drop("text")).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    held_out = [(scores[i], toxic) for i, _, toxic in data[:400] if i % 3 == 0]
    assert sum((s >= 0.3) == bool(toxic) for s, toxic in held_out) >= 0.95 * len(held_out)


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert ngram_join.near_duplicates(empty).count() == 0
    assert token_shards.write_token_shards(empty).count() == 0
    assert shuffle_shards.write_shuffled(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert toxicity.score_toxicity(empty, labels).count() == 0
    assert decontaminate.find_leaks(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), {"com/": "allow"}).count() == 0
    assert chat.render_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.mark.parametrize("edges", [[(i, i + 1) for i in range(200)], [(i % 3, i) for i in range(3, 60)] + [(70, 70)]])
def test_components_of_long_paths_and_stars(spark, edges):
    random.Random(5).shuffle(edges)
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5))
    reached = {a: {a} for edge in edges for a in edge}
    for a, b in edges:
        for x in (both := reached[a] | reached[b]):
            reached[x] = both
    assert {r.node: r.component for r in found.collect()} == {a: min(x) for a, x in reached.items()}
