"""Benchmark questions inside documents, also with other numbers, names and units.

Both sides are turned into templates: numbers, names (capitalised words within a sentence) and
units after a number become placeholders, a whole number (1,200.50) and a full name (Anna Smith) one
each. Equal windows of template words are joined by hash. What fills the placeholders must then
correspond: one value of the question always became the same value of the document, and two values
never became one. Words put in or left out move the rest of a question, so windows are added up over
neighbouring offsets.

A template says little about short questions and those made of numbers. So every question of at least
``LITERAL`` words is also looked for word for word, by windows of the words themselves.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.llm.scratch import materialise
from navforge.llm.words import BASE, Words, mix, shingles, texts, words

#: Template words in a window, and how many of them must be literal.
WINDOW, LITERAL = 8, 4
#: Bits of the table by which windows that no question has are left out before the join.
TABLE_BITS = 1 << 24
UNITS = "mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl l s sec min h hr hrs hours minutes seconds days weeks months years usd eur gbp dollars euros cents percent kmh mph".split()

_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_ENDS = np.zeros(256, bool)
_ENDS[[*b".!?:\n"]] = True
#: Bytes that can stand between the parts of a name.
_WITHIN = np.zeros(256, bool)
_WITHIN[[*b" \t-'"]] = True
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))


def _continued(data: np.ndarray, found: Words, number: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Whether each word belongs to the number or name that the word before it is part of."""
    before, after = found.ends[:-1], found.starts[1:]
    point = (after == before + 1) & np.isin(data[before], [*b",."])
    others = np.concatenate([[0], np.cumsum(~_WITHIN[data])])
    out = np.zeros(len(number), bool)
    out[1:] = (number[1:] & number[:-1] & point) | (name[1:] & name[:-1] & (others[after] == others[before]))
    out[found.first[:-1][np.diff(found.first) > 0]] = False
    return out


def _templates(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, ...]]]:
    """(first text, bounds, window hashes, places, (values, slots, ends, filled, first, word)) of steps of texts.

    Places count template words; ``word`` has the place in its text where each begins. Template
    word i has the values, as hashes, from slots[i] to slots[i + 1]; literal words have none.
    """
    (_, data, offsets), = texts(pa.array([" ".join(UNITS)]))
    units = words(data, offsets, ~_PLAIN).hashes
    for at, data, offsets in texts(column):
        found = words(data, offsets, ~_PLAIN)
        n = len(found.hashes)
        if not n:
            continue
        first = data[found.starts]
        number = (first >= 48) & (first <= 57)
        ended = np.concatenate([[0], np.cumsum(_ENDS[data])])
        opens = np.ones(n, bool)
        opens[1:] = ended[found.starts[1:]] > ended[found.ends[:-1]]
        opens[found.first[:-1][np.diff(found.first) > 0]] = True
        name = (first >= 65) & (first <= 90) & ~opens
        unit = np.isin(found.hashes, units) & np.concatenate([[False], number[:-1]])
        kinds = np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], found.hashes)
        heads = np.flatnonzero(~_continued(data, found, number, name))
        # a number is one value, a name has one for each word
        sizes = np.diff(heads, append=n)
        part = np.arange(n) - np.repeat(heads, sizes)
        numbers = np.repeat(np.add.reduceat(mix(found.hashes + part.astype(np.uint64) * np.uint64(BASE)), heads), sizes)
        valued = name | unit | (number & (part == 0))
        values = np.where(number, numbers, found.hashes)[valued]
        slots = np.concatenate([[0], np.cumsum(valued)])[np.append(heads, [n] * (WINDOW + 1))]
        kinds, filled, n = kinds[heads], (number | name | unit)[heads], len(heads)
        first = np.searchsorted(heads, found.first)
        lengths = np.diff(first)
        word = heads - np.repeat(found.first[:-1], lengths)
        hashes, bounds = shingles(Words(kinds, first, found.starts[heads], found.ends[heads]), WINDOW)
        # the place of each window's first word: texts with fewer words have one window
        place = np.arange(n)
        whole = place + WINDOW <= np.repeat(first[1:], lengths)
        whole[first[:-1][(lengths > 0) & (lengths < WINDOW)]] = True
        place = place[whole]
        ends = np.repeat(first[1:], lengths)[place]
        yield at, bounds, hashes, place, (values, slots, ends, np.concatenate([[0], np.cumsum(filled)]), first, word)


def _windows(table=None):
    """Rows (id, at, word, gram, slots) of the windows with enough literal words that pass the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, bounds, hashes, place, (values, slots, ends, filled, first, word) in _templates(batch.column(1)):
                stop = np.minimum(place + WINDOW, ends)
                keep = (stop - place) - (filled[stop] - filled[place]) >= np.minimum(LITERAL, stop - place)
                if table is not None:
                    keep &= _passes(table.value, hashes)
                kept = np.flatnonzero(keep)
                text = np.searchsorted(bounds, kept, "right") - 1
                within = place[kept][:, None] + np.arange(WINDOW)
                sizes = np.where(within < ends[kept][:, None], slots[within + 1] - slots[within], 0).ravel()
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                held = values[np.repeat(slots[within].ravel() - offsets[:-1], sizes) + np.arange(offsets[-1])]
                held = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(held.view(np.int64)))
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(ids[at + text], pa.int64()),
                    "at": pa.array(place[kept] - first[text], pa.int64()),
                    "word": pa.array(word[place[kept]], pa.int64()),
                    "gram": hashes[kept].view(np.int64),
                    "slots": pa.ListArray.from_arrays(pa.array(np.arange(len(kept) + 1) * WINDOW, pa.int32()), held),
                })

    return run


def _literal_windows(table=None):
    """Rows (id, at, gram) of runs of LITERAL to WINDOW words, as they are; without a table, of the longest that a text has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, data, offsets in texts(batch.column(1)):
                found = words(data, offsets, ~_PLAIN)
                lengths, count = np.diff(found.first), len(found.hashes)
                text = np.repeat(np.arange(len(lengths)), lengths)
                padded, grams = np.concatenate([found.hashes, np.zeros(WINDOW, np.uint64)]), np.zeros(count, np.uint64)
                for size in range(1, WINDOW + 1):
                    grams = mix(grams * np.uint64(BASE) + padded[size - 1 : size - 1 + count])
                    keep = (np.arange(count) + size <= found.first[1:][text]) & (size >= LITERAL)
                    keep &= np.minimum(lengths, WINDOW)[text] == size if table is None else _passes(table.value, grams)
                    kept = np.flatnonzero(keep)
                    yield pa.RecordBatch.from_pydict({
                        "id": pa.array(ids[at + text[kept]], pa.int64()), "at": pa.array(kept - found.first[text[kept]], pa.int64()), "gram": grams[kept].view(np.int64)
                    })

    return run


def _passes(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    cell = grams & np.uint64(TABLE_BITS - 1)
    return (table[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1) == 1


def _table(items: DataFrame) -> Broadcast:
    """A bit for each cell that a window of the questions falls into."""
    cell = F.col("gram").bitwiseAND(F.lit(TABLE_BITS - 1))
    bits = items.select(cell.alias("cell")).groupBy(F.expr("cell div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(cell % 64)))").alias("bits"))
    table = np.zeros(TABLE_BITS // 64, np.int64)
    for row in bits.toLocalIterator():  # TABLE_BITS / 64 rows at most
        table[row.word] = row.bits
    return items.sparkSession.sparkContext.broadcast(table.view(np.uint64))


def find_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, windows, at): texts (id, text) that hold a question (item_id, text) word for word.

    A-Z count as a-z, and what stands between words doesn't matter. Questions with fewer than LITERAL words match nothing.
    """
    items = benchmark.mapInArrow(_literal_windows(), "id long, at long, gram long")
    items = materialise(items.select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), "gram").distinct(), "copied")
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("of"))
    found = docs.mapInArrow(_literal_windows(_table(items)), "id long, at long, gram long").join(items, "gram")
    runs = found.groupBy("id", "item_id", (F.col("at") - F.col("item_at")).alias("start")).agg(F.count_distinct("item_at").alias("windows"))
    whole = runs.join(sizes, "item_id").where("windows = of")
    return whole.groupBy(F.col("id").alias("doc_id"), "item_id").agg(F.max("windows").alias("windows"), F.min("start").alias("at"))


def _pairs(a: Column, b: Column) -> Column:
    """The values of two slots that correspond; names of different lengths do so as wholes."""

    def pair(x: Column, y: Column) -> Column:
        return F.struct(x.alias("item_slots"), y.alias("slots"))

    return F.when(F.size(a) == F.size(b), F.zip_with(a, b, pair)).otherwise(F.array(pair(F.xxhash64(a), F.xxhash64(b))))


def _add_up(runs: list[dict], of: int) -> tuple[int, int]:
    """(windows, word where the question begins) of the neighbouring runs that hold most of its ``of`` windows.

    A run has the windows at one offset. To each run others are added, the largest first, if their
    values correspond; their windows count where they keep the question's order.
    """
    by_start, reach, best = {r["start"]: r for r in runs}, max(of, WINDOW), (0, 0)
    for run in runs:
        span = range(run["start"] - reach, run["start"] + reach + 1)
        near = [by_start[s] for s in span if s in by_start] if len(span) < len(runs) else [r for r in runs if r["start"] in span]
        near.sort(key=lambda r: (r is not run, -len(r["items"]), abs(r["start"] - run["start"])))
        taken, there, back = [], {}, {}
        for r in near:
            pairs = [(p["item_slots"], p["slots"]) for p in r["pairs"]]
            if any(there.get(a, b) != b or back.get(b, a) != a for a, b in pairs):
                continue
            size = len(taken)
            for item in r["items"]:
                i, at = bisect(taken, (item, np.inf)), item + r["start"]
                if (i == 0 or (taken[i - 1][0] < item and taken[i - 1][1] < at)) and (i == len(taken) or at < taken[i][1]):
                    taken.insert(i, (item, at, r["word"]))
            if len(taken) > size:
                there.update(pairs)
                back.update((b, a) for a, b in pairs)
        best = max(best, (len(taken), -taken[0][2]))
        if best[0] == of:
            break
    return best[0], -best[1]


def _leaks(share: float):
    """Rows (doc_id, item_id, windows, at) of the candidates with enough windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(r["id"], r["item_id"], *_add_up(r["runs"], r["of"]), r["of"]) for r in batch.to_pylist()]
            rows = [r[:4] for r in rows if r[2] >= r[4] * share]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], ["doc_id", "item_id", "windows", "at"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = 0.5) -> DataFrame:
    """Rows (doc_id, item_id, windows, at): documents that hold a question of ``benchmark`` (item_id, text).

    ``windows`` of the question's template windows were found in order from word ``at`` of the
    document on, at least ``share`` of all it has, with corresponding values; or, where templates
    don't show it, all its windows of plain words. A question of fewer than LITERAL words matches
    only a text that consists of it. Null texts and ids match nothing.
    """
    schema = "id long, at long, word long, gram long, slots array<array<long>>"
    questions = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna()
    items = questions.mapInArrow(_windows(), schema)
    items = materialise(items.select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), F.col("word").alias("item_word"), "gram", F.col("slots").alias("item_slots")), "questions")
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).dropna()
    found = plain.mapInArrow(_windows(_table(items)), schema)
    pairs = F.flatten(F.zip_with("item_slots", "slots", _pairs))
    met = found.join(items, "gram").select("id", "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("start"), (F.col("word") - F.col("item_word")).alias("word"), pairs.alias("pairs"))
    runs = met.groupBy("id", "item_id", "start").agg(
        F.sort_array(F.collect_set("item_at")).alias("items"), F.min_by("word", "item_at").alias("word"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs")
    )
    fits = (F.size("pairs") == F.size(F.array_distinct("pairs.item_slots"))) & (F.size("pairs") == F.size(F.array_distinct("pairs.slots")))
    sizes = materialise(items.groupBy("item_id").agg(F.count_distinct("item_at").alias("of")), "sizes")
    # the order of runs decides between equally good ones
    near = runs.where(fits).groupBy("id", "item_id").agg(F.sort_array(F.collect_list(F.struct("start", "word", "items", F.sort_array("pairs").alias("pairs")))).alias("runs"))
    enough = F.size(F.array_distinct(F.flatten("runs.items"))) >= F.col("of") * share
    leaks = near.join(sizes, "item_id").where(enough).select("id", "item_id", "of", "runs").mapInArrow(_leaks(share), "doc_id long, item_id long, windows long, at long")
    leaks = materialise(leaks, "leaks")
    return leaks.union(find_copies(plain, questions).join(leaks, ["doc_id", "item_id"], "left_anti").select(leaks.columns))
