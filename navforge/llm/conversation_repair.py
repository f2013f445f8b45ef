"""Repair of logged conversations whose turns are blank, repeated, cut off or said by the wrong role.

A conversation is well formed if an optional system turn is followed by pairs of a user's and an
assistant's turn. Each turn can be kept, given the other role or deleted, and empty turns can be put
in. The cheapest such repair is found by a depth-first branch-and-bound search over the turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navforge.llm.scratch import materialise
from navforge.llm.turns import BLOCK, number_turns

#: What a repair costs, by its letter in the audit; keeping a cut-off turn, or giving it another role, costs more.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1
#: What the turns so far end with. A conversation can end at START and ASSISTANT.
START, SYSTEM, USER, ASSISTANT = range(4)
WHOLE = (START, ASSISTANT)
SPACE = " \t\n\x0b\x0c\r"


class Repair(NamedTuple):
    """audits: a row per conversation. turns: the repaired turns (conv_id, place, role, text)."""

    audits: DataFrame
    turns: DataFrame


def _kept(state: int, role: str) -> int | None:
    """What the turns end with after one of this role, or None if it can't stand here."""
    if role == "s":
        return SYSTEM if state == START else None
    if role == "a":
        return ASSISTANT if state == USER else None
    return USER if role == "u" and state != USER else None


def _moves(state: int, role: str, fault: str) -> Iterator[tuple[str, int, int]]:
    """Ways to deal with the next turn: (letter, cost, what the turns end with)."""
    yield "D", DELETE, state
    if fault != "d":
        cut = CUT_OFF if fault == "t" else 0
        after = _kept(state, role)
        if after is not None:
            yield "K", KEEP + cut, after
        yield "R", REROLE + cut, ASSISTANT if state == USER else USER


def suffix_bounds(roles: str, faults: str, ends: tuple[int, ...]) -> list[tuple[int, int]]:
    """Least costs of the turns from each one on, if a user (or an assistant) has to speak next.

    They are those of an easier task, in which system turns may stand before any user's turn.
    """

    def either(user: int, assistant: int) -> tuple[int, int]:
        return min(user, assistant + INSERT), min(assistant, user + INSERT)

    asked = [0 if e else inf for e in (any(e != USER for e in ends), USER in ends)]
    bounds = [either(*asked)]
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        later = bounds[-1]
        costs = [DELETE + later[0], DELETE + later[1]]
        if fault != "d":
            for i, speaker in enumerate("ua"):
                stays = later[1 - i] + (KEEP if role == speaker else REROLE)
                if role == "s" and speaker == "u":
                    stays = min(stays, later[0])
                costs[i] = min(costs[i], stays + (CUT_OFF if fault == "t" else 0))
        bounds.append(either(*costs))
    return bounds[::-1]


def _search(roles: str, faults: str, start: int, ends: tuple[int, ...], bounds: list, limit: float, dive: bool) -> tuple[int, str] | None:
    """The cheapest repair that costs at most ``limit``; of equally cheap ones the least audit.

    Branches are tried in order of their letters. So whatever reaches a turn in some state later has a
    greater audit, and is only worth following if it costs less than all before. With ``dive``, the
    most promising branches are tried first and the first repair is returned.
    """
    least, path, best = {}, [], None
    stack = [(0, start, 0, 0, "")]
    while stack:
        at, state, cost, depth, letter = stack.pop()
        if cost + bounds[at][state == USER] > limit or least.get((at, state), inf) <= cost:
            continue
        least[at, state] = cost
        path[depth:] = [letter]
        if at == len(roles) and state in ends:
            best, limit = (cost, "".join(path)), cost - 1
            if dive:
                break
        moves = [("I", INSERT, ASSISTANT if state == USER else USER, at)]
        if at < len(roles):
            moves += [(*move, at + 1) for move in _moves(state, roles[at], faults[at])]
        moves.sort(key=(lambda m: m[1] + bounds[m[3]][m[2] == USER]) if dive else (lambda m: m[0]), reverse=True)
        stack.extend((to, after, cost + price, depth + 1, letter) for letter, price, after, to in moves)
    return best


@lru_cache(maxsize=1 << 16)
def cheapest_repair(roles: str, faults: str, start: int = START, ends: tuple[int, ...] = WHOLE) -> tuple[int, str] | None:
    """(cost, audit) of the best repair that leads from ``start`` to one of ``ends``, None if there is none.

    ``roles`` has a letter per turn: s, u, a, or x for any other. ``faults`` has d for turns that must
    go, t for cut-off ones, else a space. The audit names the edits in order: K keep, R other role,
    D delete, I put in.
    """
    bounds = suffix_bounds(roles, faults, ends)
    found = _search(roles, faults, start, ends, bounds, inf, dive=True)
    return found and _search(roles, faults, start, ends, bounds, found[0], dive=False)


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best repair of each block of turns, for each state before and after it that is possible."""
    for batch in batches:
        found = []
        for roles, faults, first, last in zip(*(batch.column(c).to_pylist() for c in ("roles", "faults", "first", "last")), strict=True):
            ways = []
            for start in [START] if first else range(4):
                for ends in [WHOLE] if last else [(e,) for e in range(4)]:
                    if way := cheapest_repair(roles, faults, start, ends):
                        ways.append({"start": start, "end": ends[-1], "cost": way[0], "audit": way[1]})
            found.append(ways)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
        columns = ["conv_id", "block", "roles", "last"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(found, kind)], names=[*columns, "ways"])


def _spoken(audit: str, roles: str, state: int) -> Iterator[tuple[int | None, str | None]]:
    """The turns that an audit leaves: (which of the block's turns, new role), None for a new turn or the old role."""
    at = 0
    for letter in audit:
        if letter == "K":
            state = _kept(state, roles[at])
            yield at, None
        elif letter != "D":
            state = ASSISTANT if state == USER else USER
            yield at if letter == "R" else None, "assistant" if state == ASSISTANT else "user"
        at += letter != "I"


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best way through all blocks of each conversation; blocks come in order.

    Turns of a conversation aren't held, only the audits of its up to four open ways.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("block", pa.int64()), ("cost", pa.int64()), ("illegal", pa.int64()), ("audit", pa.string()), ("start", pa.int64()),
        ("spoken", pa.list_(pa.struct([("source", pa.int64()), ("role", pa.string())]))),
    ])
    open_ways, blocks, before = {START: (0, "", None)}, [], ""
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            pairs = before + row["roles"]
            illegal = sum(pairs[i : i + 2] not in ("su", "ua", "au") for i in range(len(pairs) - 1))
            blocks.append((row["conv_id"], row["block"], row["roles"], illegal))
            before, longer = row["roles"][-1], {}
            for way in row["ways"]:
                if way["start"] in open_ways:
                    cost, audit, _ = so_far = open_ways[way["start"]]
                    new = (cost + way["cost"], audit + way["audit"], (so_far[2], way))
                    if way["end"] not in longer or new[:2] < longer[way["end"]][:2]:
                        longer[way["end"]] = new
            open_ways = longer
            if row["last"]:
                link, ways = min(open_ways.values(), key=lambda w: w[:2])[2], []
                while link:
                    link, way = link
                    ways.append(way)
                place = 0
                for (conv_id, block, roles, illegal), way in zip(blocks, reversed(ways), strict=True):
                    spoken = [{"source": s, "role": r} for s, r in _spoken(way["audit"], roles, way["start"])]
                    rows.append({"conv_id": conv_id, "block": block, "cost": way["cost"], "illegal": illegal, "audit": way["audit"], "start": place, "spoken": spoken})
                    place += len(spoken)
                open_ways, blocks, before = {START: (0, "", None)}, [], ""
        yield pa.RecordBatch.from_pylist(rows, schema)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Repair:
    """Find what is wrong with each conversation and repair it at the least cost.

    ``audits`` has conv_id, gaps (numbers missing between the first and the last turn's), blank,
    duplicate and truncated (turns by their first fault: nothing but white space; role and text of an
    earlier turn; no sentence end), illegal (neighbours whose roles don't follow each other), cost and
    audit: the edits in order, of equally cheap repairs the least in ASCII order. Blank and duplicate
    turns are always deleted. A role counts by its first letter.

    Turns are ordered by number, role and text, nulls first; null roles and texts count as empty.
    Ids are whole numbers; rows without one are left out. A conversation may lose all its turns; then
    it has an audit, but no repaired turns.
    """
    numbered = number_turns(turns.withColumn(conv_col, F.col(conv_col).cast("long")), conv_col, turn_col, role_col, text_col)
    numbered = materialise(numbered, "turns")
    same = [F.xxhash64(F.lit(seed), "role", "text") for seed in range(2)]
    firsts = numbered.groupBy("conv_id", *same).agg(F.min("place").alias("place")).select("conv_id", "place", F.lit(True).alias("new"))
    spoken = F.rtrim(F.col("text"), F.lit(SPACE))
    fault = (
        F.when(spoken == "", "blank").when(F.col("new").isNull(), "duplicate").when(~F.right(spoken, F.lit(1)).isin(*".!?"), "truncated")
    )
    letter = F.left("role", F.lit(1))
    marked = numbered.join(firsts, ["conv_id", "place"], "left").select(
        "conv_id", "place", "turn", F.floor((F.col("place") - 1) / BLOCK).alias("block"), fault.alias("fault"), F.when(letter.isin(*"sua"), letter).otherwise("x").alias("letter")
    )
    mark = F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "d").otherwise(" ")
    faults = ("blank", "duplicate", "truncated")
    blocks = marked.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("place", "letter", mark.alias("mark")))).alias("turns"), *(F.count_if(F.col("fault") == f).alias(f) for f in faults)
    )
    by_block = Window.partitionBy("conv_id").orderBy("block")
    blocks = materialise(
        blocks.select(
            "conv_id", "block", *faults, F.array_join("turns.letter", "").alias("roles"), F.array_join("turns.mark", "").alias("faults"),
            (F.col("block") == 0).alias("first"), F.lead("block").over(by_block).isNull().alias("last"),
        ),
        "blocks",
    )
    tasks = int(numbered.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # little data, much work: not by size
    ways = blocks.select("conv_id", "block", "roles", "faults", "first", "last").repartition(tasks, "conv_id", "block").mapInArrow(
        _ways, "conv_id long, block long, roles string, last boolean, ways array<struct<start: int, end: int, cost: long, audit: string>>"
    )
    chosen = materialise(
        ways.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
            _chosen, "conv_id long, block long, cost long, illegal long, audit string, start long, spoken array<struct<source: long, role: string>>"
        ),
        "repairs",
    )
    spans = numbered.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    counts = blocks.groupBy("conv_id").agg(*(F.sum(f).alias(f) for f in faults))
    audit = F.array_join(F.col("parts.audit"), "").alias("audit")
    repairs = chosen.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.sort_array(F.collect_list(F.struct("block", "audit"))).alias("parts"))
    audits = spans.join(counts, "conv_id").join(repairs.select("conv_id", "illegal", "cost", audit), "conv_id")
    left = chosen.select("conv_id", "block", "start", F.posexplode("spoken").alias("n", "turn")).select(
        "conv_id", (F.col("start") + F.col("n") + 1).alias("out"), (F.col("block") * BLOCK + F.col("turn.source") + 1).alias("place"), F.col("turn.role").alias("new_role")
    )
    repaired = left.join(numbered, ["conv_id", "place"], "left").select(
        "conv_id", F.col("out").alias("place"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return Repair(audits, repaired)
