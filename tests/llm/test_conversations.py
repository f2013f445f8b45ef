"""Conversation trees and repairs against brute force. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest

from navforge.llm import turns as turns_module
from navforge.llm.conversation_repair import ASSISTANT, START, SYSTEM, USER, WHOLE, cheapest_repair, repair_conversations
from navforge.llm.conversation_trie import NODE, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, block string, place string"


def ordered(rows):
    """Each conversation's turns (role, text) in order, null ones empty."""
    found = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in found.items()}


@pytest.fixture(scope="module")
def rows():
    """Conversations that share beginnings: copies, prefixes, repeated rows, nulls, and one of 700 turns that another begins."""
    rng = random.Random(4)
    out = []
    for conv in range(120):
        for turn in range(rng.randint(1, 5)):
            out.append((conv, turn, ("user", "assistant")[turn % 2], rng.choice(["hello there", "yes.", ""]), "x", "y"))
    out += [(200 + c, t, "user", f"word {t}", "x", "y") for c, n in ((0, 700), (1, 300), (2, 700)) for t in range(n)]
    out += [(300, None, "user", "a b c", "x", "y"), (300, 1, None, None, "x", "y"), (300, 1, None, None, "x", "y"), (None, 0, "user", "no conversation", "x", "y")]
    return out


def test_trie_is_that_of_all_beginnings(spark, rows):
    convs = ordered(rows) | {999: []}
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    words = {n: (len(m) - 1) * len(n[-1][1].split()) if n else 0 for n, m in members.items()}
    leaves = dict.fromkeys(members, 0)
    saved, children = dict(leaves), dict(leaves)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += words[node]
    expected = sorted(
        (len(n), min(m), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n], tuple(sorted(c for c in m if len(convs[c]) == len(n)))) for n, m in members.items()
    )
    ids = spark.createDataFrame([(999,), (0,), (None,)], "conv_id long")
    trie = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids.union(spark.createDataFrame([(c,) for c in convs], "conv_id long")))
    ends = {}
    for row in sorted(trie.ends.collect(), key=lambda r: r.first):
        ends.setdefault(tuple(row[c] for c in NODE), []).extend(row.conv_ids)
    found = sorted(
        (n.depth, n.conv_id, -1 if n.parent_conv_id is None else n.parent_conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved_words, tuple(ends.get((n.depth, n.a, n.b), ())))
        for n in trie.nodes.collect()
    )
    assert found == expected


def test_trie_of_nothing_has_no_nodes(spark):
    trie = conversation_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == trie.ends.count() == 0


def brute_repair(roles, faults, start, ends):
    """The least (cost, audit) by trying all edits, turn by turn, with every way kept that no other beats."""
    after = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}

    def with_inserts(ways):
        for _ in range(3):
            for state, (cost, audit) in list(ways.items()):
                for role in "ua":
                    if (to := after.get((state, role))) is not None:
                        ways[to] = min(ways.get(to, (10**9, "")), (cost + 2, audit + "I"))
        return ways

    ways = with_inserts({start: (0, "")})
    for role, fault in zip(roles, faults, strict=True):
        longer = {}
        for state, (cost, audit) in ways.items():
            options = [(state, cost + 3, "D")]
            if fault != "d":
                options += [(after.get((state, role)), cost + (fault == "t"), "K"), *((after.get((state, r)), cost + 2 + (fault == "t"), "R") for r in "ua")]
            for to, price, letter in options:
                if to is not None:
                    longer[to] = min(longer.get(to, (10**9, "")), (price, audit + letter))
        ways = with_inserts(longer)
    return min((ways[e] for e in ends if e in ways), default=None)


def test_search_finds_the_cheapest_repair():
    for n in range(5):
        for turns in product(("s ", "u ", "a ", "x ", "ut", "at", "ud"), repeat=n):
            roles, faults = "".join(t[0] for t in turns), "".join(t[1] for t in turns)
            assert cheapest_repair(roles, faults) == brute_repair(roles, faults, START, WHOLE), turns
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randint(5, 60)
        roles, faults = "".join(rng.choices("suax", (1, 5, 5, 1), k=n)), "".join(rng.choices(" td", (6, 1, 1), k=n))
        start, ends = rng.randrange(4), rng.choice([WHOLE, (START,), (SYSTEM,), (USER,), (ASSISTANT,)])
        assert cheapest_repair(roles, faults, start, ends) == brute_repair(roles, faults, start, ends)


def test_repaired_conversations_are_well_formed(spark, rows):
    rng = random.Random(3)
    rows = rows + [(400 + c, t, rng.choice(["system", "user", "assistant", "tool"]), rng.choice(["Yes.", f"no {t}", f"{t}!", " "]), "x", "y") for c in range(60) for t in rng.sample(range(900), rng.choice([1, 4, 9, 700]))]
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    audits = {r.conv_id: r for r in repaired.audits.collect()}
    left = {}
    for r in sorted(repaired.turns.collect()):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    convs = ordered(rows)
    assert audits.keys() == convs.keys()
    for conv, turns in convs.items():
        marks = ["d" if not t[1].strip() or t in turns[:i] else " " if t[1].strip()[-1] in ".!?" else "t" for i, t in enumerate(turns)]
        roles = "".join(r[:1] if r[:1] and r[:1] in "sua" else "x" for r, _ in turns)
        got = audits[conv]
        assert (got.cost, got.audit) == brute_repair(roles, "".join(marks), START, WHOLE), conv
        assert (got.blank, got.truncated) == (sum(not t.strip() for _, t in turns), marks.count("t"))
        assert got.blank + got.duplicate == marks.count("d")
        assert got.illegal == sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(turns) - 1))
        numbers = [r[1] for r in rows if r[0] == conv and r[1] is not None]
        assert got.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in left.get(conv, [])))
        kept = iter(turns)
        texts = []
        for letter in got.audit:
            text = "" if letter == "I" else next(kept)[1]
            texts += [text] * (letter != "D")
        assert [t for _, t in left.get(conv, [])] == texts


def test_repair_of_nothing(spark):
    repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.audits.count() == repaired.turns.count() == 0


def test_turns_are_numbered_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(turns_module, "BLOCK", 3)
    df = spark.createDataFrame([(1, t, "user", "x", "", "") for t in (None, 0, 2, 3, 4, 10, 11)], SCHEMA)
    assert [tuple(r) for r in turns_module.number_turns(df).orderBy("place").select("place", "turn").collect()] == list(enumerate((None, 0, 2, 3, 4, 10, 11), 1))
