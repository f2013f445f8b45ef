"""Packing of documents against the tokenizer itself. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from navforge.llm import packing, word_ids
from navforge.llm.packing import cut, end_to_end, pack_documents, shares


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def texts():
    """Texts of all lengths, repeated and odd ones: null, empty, one long word, signs, special tokens, other scripts."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 9))) + rng.choice(["", "", "", ".", ",", "?!", "'s"]) for _ in range(3000)]
    out = [rng.choice([" ", "  ", " \n"]).join(rng.choices(words, k=rng.choice([1, 9, 80, 700, 3000]))) for _ in range(150)]
    odd = [None, "", " ", "\x1c a\x1cb  c\t", "x" * 5000, "<|endoftext|> a<|ENDOFTEXT|>b", "İstanbul ΣΑΣ. ǅ ﬁ", "é ́e", "1234 5.6|7", "日本語。テキスト", "don't I'll O'S"]
    return out + odd + out[:5]


def test_word_ids_are_those_of_whole_texts(tokenizer, texts, monkeypatch):
    plain = [t or "" for t in texts]
    expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in plain]
    config = tokenizer.to_str()
    assert list(word_ids.WordIds(config).encode(plain)) == expected
    monkeypatch.setattr(word_ids, "STEP", 50)
    monkeypatch.setattr(word_ids, "KNOWN", 100)
    assert list(word_ids.WordIds(config).encode(plain)) == expected


def check(pieces, ids, length, slack):
    """Every id of every document lies in one piece, sequences have no gaps and hardly any padding."""
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append((p.start, p.length, bytes(p.ids), p.doc_tokens))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert by_doc.keys() == ids.keys()
    for doc, found in by_doc.items():
        assert b"".join(p[2] for p in sorted(found)) == ids[doc]
        assert [p[0] for p in sorted(found)] == [sum(q[1] for q in sorted(found)[:i]) for i in range(len(found))]
        assert {p[3] for p in found} == {len(ids[doc]) // 4} and all(4 * p[1] == len(p[2]) for p in found)
    padding = 0
    for found in by_sequence.values():
        found.sort()
        assert [p[0] for p in found] == [sum(q[1] for q in found[:i]) for i in range(len(found))]
        used = sum(p[1] for p in found)
        assert 0 < used <= length
        if used & (used - 1):
            padding += length - used
            assert length - used <= slack * (len(found) + 1)
    return padding


@pytest.mark.parametrize("tasks", [1, 7])
def test_packing_keeps_every_id_once(spark, tokenizer, texts, tasks, monkeypatch):
    monkeypatch.setattr(packing, "MEET", 3)
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, task int").repartition(tasks, "doc_id")
    pieces = pack_documents(docs).collect()
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t in enumerate(texts)}
    padding = check(pieces, ids, 2048, 8)
    assert padding < 0.01 * sum(map(len, ids.values())) / 4


def test_packing_of_repeated_ids_and_of_nothing(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "c"), (1, "c d")], "doc_id long, text string")
    found = pack_documents(docs)
    assert sum(r.length for r in found.collect()) == 3 + 3 + 2 + 3
    assert pack_documents(docs.where("doc_id > 5")).count() == 0


def test_cuts_fit_their_classes():
    classes = shares(2048, 8)
    for tokens in range(1, 5000):
        found = list(cut(tokens, classes, 8))
        assert sum(n for n, _ in found) == tokens
        assert all(0 <= share - n <= 8 and share in classes for n, share in found)


def test_rests_lie_end_to_end():
    pieces = [packing.Piece(i, 0, n, n, bytes(4 * n), 1) for i, n in enumerate((5, 16, 1, 3))]
    found = list(end_to_end(pieces, 16, 7))
    used = {}
    for row in found:
        assert used.get(row[6], 0) == row[7]
        used[row[6]] = used.get(row[6], 0) + row[2]
    assert used == {7: 16, 8: 8, 9: 1}
