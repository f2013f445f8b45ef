"""Exact near-duplicate groups: a Jaccard join of word n-gram sets through prefix trees.

1. Every set is cut into parts by n-gram hash, so many that two sets with the wanted similarity
   must agree in several whole parts. The most frequent parts (by a table of fixed size that
   counts them over all documents) can then be left out, and similar sets still share
   ``AGREE`` of the rest. Documents that do, directly or over others, form a candidate group;
   most documents don't and are done. A part that more than ``FEW`` documents have counts as
   enough by itself, so that its documents need no comparison with each other. Parts of sets of
   about one size meet in as few tasks as can hold them: such a task sees most of what two
   documents share, and passes on one link per document in place of all pairs.
   Documents without similar ones can still meet by passages that many texts have, and the
   more documents there are, the larger such groups get. Groups of more than ``BLOCK`` sets are
   therefore cut into other parts and grouped again: similar sets stay together every time,
   others only by chance.
2. The sets of a candidate group are stored in a prefix tree in one common order. A document
   walks the tree once: sets with a common beginning share that part of the overlap, and a
   branch is left as soon as the n-grams missed so far rule out the similarity for whatever
   remains. Branches that hold only documents already linked are skipped.
3. A group of more than ``BLOCK`` sets is split. Every block also gets a few common members, so
   that copies of one text end up linked across blocks; the documents that are then not
   linked to the largest part are compared with all blocks. No pair that could join two
   parts is left out, and pairs within a part need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.llm.components import connected_components, smallest_reachable
from navforge.llm.listed import listed
from navforge.llm.scratch import materialise
from navforge.llm.words import mix, shingles, texts, words

#: Cells of the table of part frequencies; its size doesn't depend on the corpus.
CELLS = 1 << 20
#: Sets that one task holds in a tree, and members of a split group that all its blocks get.
BLOCK, COMMON = 256, 16
#: Parts that similar sets of some size must share, and documents with a part that are paired.
AGREE, FEW = 3, 16
#: Large candidate groups are cut into other parts once more if the last time left at most this share of their members.
SHRINK = 0.75
#: Parts that one task compares.
PARTS_PER_TASK = 1 << 20

_CELL_ROWS = 64
#: Bits of a posted key below its size class, and classes that the bits above can tell apart.
_CLASS_AT, _CLASSES = np.uint64(55), 512


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one per id.

    Two documents link when 100 * |A and B| >= percent * |A or B| for their sets of distinct
    runs of ``size`` words (A-Z as a-z). component_id is the smallest id reachable by links. A
    text with fewer words is one run; null and texts without words have an empty set and link
    with nothing. An id on several rows follows the largest of their sets; null ids are left out.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    names = materialise(docs.mapInArrow(_names(size, percent), "id long, n long, size_class int, set_a long, set_b long"), "names")
    equal = names.where("n > 0").groupBy("set_a", "set_b", "n").agg(F.min("id").alias("same"))
    names = materialise(names.join(materialise(equal, "equal"), ["set_a", "set_b", "n"], "left"), "classes")

    groups = _candidate_groups(docs, names, size, percent)
    parts = materialise(connected_components(_links(docs, groups, size, percent)).withColumnRenamed("node", "same"), "parts")
    least = names.groupBy("id").agg(F.max(F.struct("n", "same")).alias("kept")).select("id", "kept.*")
    return least.join(parts, "same", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "same", "id").alias("component_id")
    )


def _candidate_groups(docs: DataFrame, names: DataFrame, size: int, percent: int) -> DataFrame:
    """Rows (id, component) of one document per set: similar sets are in one component.

    Large components are looked at again, with sets cut into other parts, until that takes few members away.
    """
    candidates = connected_components(_candidates(docs, names, size, percent)).withColumnRenamed("node", "id")
    groups = materialise(candidates.join(names.where("id = same").select("id").distinct(), "id"), "groups")
    seed, before = 0, None
    while True:
        large = materialise(groups.groupBy("component").count().where(f"count > {BLOCK}"), "large")
        members = large.agg(F.sum("count")).first()[0] or 0
        if not members or before and members > before * SHRINK:
            return groups
        seed, before = seed + 1, members
        again = materialise(groups.join(large, "component").select("id"), "again")
        found = _candidates(listed(docs, again, "id"), names.join(again, "id", "left_semi"), size, percent, seed)
        found = connected_components(found).select(F.col("node").alias("id"), "component")
        groups = materialise(groups.join(large, "component", "left_anti").select("id", "component").union(found), "groups")


def _grams(column: pa.Array, size: int, seed: int = 0) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; every seed has hashes of its own."""
    for _, data, offsets in texts(column):
        runs, bounds = shingles(words(data, offsets), size)
        for i in range(len(offsets) - 1):
            grams = runs[bounds[i] : bounds[i + 1]]
            yield np.unique(mix(grams ^ np.uint64(seed)) if seed else grams)


def _names(size: int, percent: int):
    """Per document: set size, its class and a 128-bit name of the set."""
    limits = _size_limits(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (len(x), mix(x).sum(dtype=np.uint64).view(np.int64), mix(x ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).view(np.int64))
                for x in _grams(batch.column(1), size)
            ]
            n, a, b = np.array(rows, np.int64).reshape(-1, 3).T
            classes = np.searchsorted(limits, n).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"id": batch.column(0), "n": n, "size_class": classes, "set_a": a, "set_b": b})

    return run


@cache
def _size_limits(percent: int) -> np.ndarray:
    """Largest set of each size class; similar sets are in one class or in neighbouring ones."""
    limits = [0, 1]
    while limits[-1] < 1 << 40:
        limits.append(max(limits[-1] + 1, limits[-1] * 100 // percent))
    return np.array(limits)


def _parts(grams: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """Hashes of the set's parts, how many of them similar sets must share, and the size class.

    Two similar sets whose larger one has at most n members differ in at most
    2 n (100 - percent) / (100 + percent) of them, and each spoils one part.
    """
    if not len(grams):
        return
    limits = _size_limits(percent)
    own = int(np.searchsorted(limits, len(grams)))
    for c in (own, own + 1):
        differ = 2 * int(limits[c]) * (100 - percent) // (100 + percent)
        shared = (AGREE if differ >= 10 else 1) + differ // 2
        count = differ + shared
        part = (grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        first = np.flatnonzero(np.diff(part, prepend=np.uint64(count)))
        sums = np.zeros(count, np.uint64)
        sums[part[first]] = np.add.reduceat(mix(grams), first)
        yield mix(sums + (np.arange(count, dtype=np.uint64) + np.uint64(c << 40)) * np.uint64(0x9E3779B97F4A7C15)), shared, c


def _frequencies(docs: DataFrame, size: int, percent: int, seed: int) -> np.ndarray:
    """A byte per cell: the larger, the more documents have parts of that cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int32)
        for batch in batches:
            for grams in _grams(batch.column(0), size, seed):
                for parts, _, _ in _parts(grams, percent):
                    np.add.at(cells, (parts >> np.uint64(8)) & np.uint64(CELLS - 1), 1)
        rows = cells.reshape(_CELL_ROWS, -1)
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(_CELL_ROWS), pa.int32()), "cells": [x.tobytes() for x in rows]})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS // _CELL_ROWS, np.int64)
        for batch in batches:
            for x in batch.column("cells"):
                total += np.frombuffer(x.as_buffer(), np.int32)
        classes = np.minimum(8 * np.log2(1 + total), 255).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "cells": [classes.tobytes()]})

    rows = docs.select("text").mapInArrow(count, "part int, cells binary").groupBy("part").applyInArrow(add, "part int, cells binary")
    cells = np.zeros((_CELL_ROWS, CELLS // _CELL_ROWS), np.uint8)
    for row in rows.collect():  # CELLS bytes, whatever the corpus
        cells[row.part] = np.frombuffer(row.cells, np.uint8)
    return cells.ravel()


def _candidates(docs: DataFrame, names: DataFrame, size: int, percent: int, seed: int = 0) -> DataFrame:
    """Edges (a, b) whose connected components hold all similar pairs.

    A posted key starts with its size class; its lowest bit is set if sharing this one part is enough.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, size, percent, seed))
    each = _tasks(names, percent)
    start = np.cumsum(each) - each

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for member, grams in zip(batch.column(0).to_numpy(), _grams(batch.column(1), size, seed), strict=True):
                for parts, shared, c in _parts(grams, percent):
                    agree = AGREE if len(parts) - shared >= 10 else 1
                    often = frequency.value[(parts >> np.uint64(8)) & np.uint64(CELLS - 1)].astype(np.uint64)
                    keys = np.sort(often << np.uint64(56) | parts >> np.uint64(8))[: len(parts) - shared + agree]
                    found.append(np.uint64(c % _CLASSES) << _CLASS_AT | keys << np.uint64(10) >> np.uint64(9) | np.uint64(agree == 1))
                    owners.append(np.full(len(keys), member))
            keys, ids, first, sizes, _ = _by_key(np.concatenate(found), np.concatenate(owners))
            many = np.repeat(sizes > FEW, sizes)
            least = np.repeat(ids[first], sizes)
            a, b = np.unique(np.stack([ids, least])[:, many & (ids != least)], axis=1)
            head = np.zeros(len(keys), bool)
            head[first] = True
            keys, ids = (keys | many.astype(np.uint64))[head | ~many], ids[head | ~many]
            kind = keys >> _CLASS_AT
            task = start[kind] + ((mix(keys >> np.uint64(1)) >> np.uint64(32)) * each[kind] >> np.uint64(32))
            order = np.argsort(task, kind="stable")
            spans = np.split(order, np.flatnonzero(np.diff(task[order])) + 1) if len(order) else []
            yield pa.RecordBatch.from_pydict({
                "task": pa.array([*(int(task[x[0]]) for x in spans), int(a[0]) % int(each.sum()) if len(a) else 0], pa.int64()),
                "linked": [False] * len(spans) + [True],
                "keys": pa.array([*(keys[x].tobytes() for x in spans), a.tobytes()], pa.binary()),
                "ids": pa.array([*(ids[x].tobytes() for x in spans), b.tobytes()], pa.binary()),
            })

    def meet(table: pa.Table) -> pa.Table:
        rows = {False: ([b""], [b""]), True: ([b""], [b""])}
        for linked, keys, ids in zip(*(table.column(c).to_pylist() for c in ("linked", "keys", "ids")), strict=True):
            rows[linked][0].append(keys)
            rows[linked][1].append(ids)
        keys, ids, first, sizes, enough = _by_key(*(np.frombuffer(b"".join(x), kind) for x, kind in zip(rows[False], (np.uint64, np.int64), strict=True)))
        elsewhere = len(keys) > 0 and each[keys[0] >> _CLASS_AT] > 1
        enough = np.repeat(enough | (sizes > FEW), sizes)
        star = np.stack([ids, np.repeat(ids[first], sizes)])[:, enough]
        linked = np.stack([np.frombuffer(b"".join(x), np.int64) for x in rows[True]])
        keys, ids = keys[~enough] >> np.uint64(1), ids[~enough]
        nodes, at = np.unique(ids, return_inverse=True)
        near = [(at[i:] * len(nodes) + at[:-i])[keys[i:] == keys[:-i]] for i in range(1, min(FEW, len(ids)))]
        near, shared = np.unique(np.concatenate([np.zeros(0, np.int64), *near]), return_counts=True)
        near = nodes[np.stack(np.divmod(near, max(len(nodes), 1)))]
        members, least = smallest_reachable(np.concatenate([star, linked, near[:, shared >= AGREE], np.stack([nodes, nodes])], axis=1))
        # Too few common parts here; other tasks may hold more of them if the size class has several.
        open_ = (shared < AGREE) & elsewhere
        near, shared = near[:, open_], shared[open_]
        apart = np.not_equal(*least[np.searchsorted(members, near)])
        return pa.table({
            "a": np.concatenate([members, near[0, apart]]),
            "b": np.concatenate([least, near[1, apart]]),
            "shared": np.concatenate([np.full(len(members), AGREE), shared[apart]]).astype(np.int64),
        }).filter(pc.field("a") != pc.field("b"))

    posted = docs.mapInArrow(post, "task long, linked boolean, keys binary, ids binary")
    met = posted.groupBy("task").applyInArrow(meet, "a long, b long, shared long")
    return materialise(met.groupBy("a", "b").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= AGREE).select("a", "b"), "candidates")


def _tasks(names: DataFrame, percent: int) -> np.ndarray:
    """How many tasks compare the parts of each size class."""
    members = np.zeros(_CLASSES, np.int64)
    for row in names.groupBy("size_class").agg(F.sum("n").alias("n")).collect():  # a few hundred classes at most
        members[[row.size_class % _CLASSES, (row.size_class + 1) % _CLASSES]] += row.n
    return (1 + members * 5 * (100 - percent) // (2 * (100 + percent)) // PARTS_PER_TASK).astype(np.uint64)


def _by_key(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """keys and ids in order; the first place and size of each key's group, and its lowest bits joined."""
    order = np.lexsort((ids, keys >> np.uint64(1)))
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.diff(keys >> np.uint64(1), prepend=~keys[:1] >> np.uint64(1)))
    enough = np.maximum.reduceat(keys & np.uint64(1), first) == 1 if len(keys) else np.zeros(0, bool)
    return keys, ids, first, np.diff(np.append(first, len(keys))), enough


def _links(docs: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect every two members of a candidate group that are connected."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([x.tobytes() for x in _grams(batch.column("text"), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "grp", "members")), found], names=["id", "grp", "members", "grams"])

    sized = materialise(groups.groupBy("component").agg(F.count("*").alias("members")).where("members > 1"), "sizes")
    groups = groups.join(sized, "component").select("id", F.col("component").alias("grp"), "members")
    members = materialise(listed(docs, materialise(groups, "members"), "id").mapInArrow(sets, "id long, grp long, members long, grams binary"), "sets")
    members = members.withColumns({
        "blocks": F.ceil(F.col("members") / BLOCK).cast("long"),
        "block": F.expr(f"pmod(xxhash64(id), ceil(members / {BLOCK}))"),
        "part": F.col("id"),
    })
    common = F.expr(f"blocks > 1 and pmod(xxhash64(id, 1), members) < {COMMON}")
    placed = members.withColumn("block", F.explode(F.when(common, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))))
    columns = ["grp", "block", "id", "part", "grams"]
    join = _tree_join(percent)
    first = materialise(placed.select(*columns).groupBy("grp", "block").applyInArrow(join, "a long, b long"), "links")

    split = members.where("blocks > 1")
    if split.isEmpty():
        return first
    parts = materialise(connected_components(first).withColumnRenamed("node", "id"), "parts")
    split = materialise(split.drop("part").join(parts.withColumnRenamed("component", "part"), "id"), "split")
    largest = split.groupBy("grp", "part").count().groupBy("grp").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
    split = split.join(materialise(largest, "largest"), "grp")
    rest = materialise(split.where("part <> largest"), "rest")
    chunks = rest.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("chunks"))
    rest = rest.join(materialise(chunks, "chunks"), "grp").withColumn("chunk", F.expr("pmod(xxhash64(id, 2), chunks)"))
    against = split.join(chunks, "grp").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    rest = rest.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    both = against.select(*columns, "chunk").union(rest.select(*columns, "chunk"))
    return first.union(both.groupBy("grp", "block", "chunk").applyInArrow(join, "a long, b long"))


def _tree_join(percent: int):
    """Links among the sets of one block; rows of one part count as linked already."""

    def run(table: pa.Table) -> pa.Table:
        tree, links = PrefixTree(percent), []
        for member, part, grams in sorted(zip(*(table.column(c).to_pylist() for c in ("id", "part", "grams")), strict=True), key=lambda x: x[:2]):
            links += [(member, member), *((member, other) for other in tree.add(member, part, np.frombuffer(grams, np.uint64)))]
        a, b = zip(*links, strict=True)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


class _Node:
    __slots__ = ("below", "grams", "member", "part")

    def __init__(self, grams: np.ndarray, part, member=None):
        self.grams, self.part, self.member, self.below = grams, part, member, []


class PrefixTree:
    """Ordered sets; a node holds the run of members that all sets below it continue with."""

    def __init__(self, percent: int):
        self.percent, self.root, self.over = percent, _Node(np.zeros(0, np.uint64), None), {}

    def find(self, part):
        """The part that this one has been joined with."""
        while (up := self.over.setdefault(part, part)) != part:
            self.over[part] = part = self.over[up]
        return part

    def add(self, member, part, grams: np.ndarray) -> list:
        """Store a set; return one similar stored member of each part it was not yet linked with."""
        found, todo = [], [(node, 0, 0, 0) for node in self.root.below]
        while todo:
            node, at, missed, extra = todo.pop()
            if node.part is not None and self.find(node.part) == self.find(part):
                continue
            if len(node.grams):
                to = int(np.searchsorted(grams, node.grams[-1], "right"))
                ahead = grams[at:to]
                common = np.count_nonzero(ahead[np.minimum(np.searchsorted(ahead, node.grams), len(ahead) - 1)] == node.grams) if len(ahead) else 0
                at, missed, extra = to, missed + len(ahead) - common, extra + len(node.grams) - common
            rest = len(grams) - at if node.member is not None else 0
            if 100 * (len(grams) - missed - rest) < self.percent * (len(grams) + extra):
                continue
            if node.member is not None:
                found.append(node.member)
                self.over[self.find(node.part)] = self.find(part)
            todo += [(x, at, missed, extra) for x in node.below]
        self._store(member, part, grams)
        return found

    def _store(self, member, part, grams: np.ndarray) -> None:
        node = self.root
        while True:
            next_ = next((x for x in node.below if len(x.grams) and len(grams) and x.grams[0] == grams[0]), None)
            if next_ is None:
                node.below.append(_Node(grams, part, member))
                return
            n = min(len(next_.grams), len(grams))
            same = next_.grams[:n] == grams[:n]
            n = n if same.all() else int(same.argmin())
            if n < len(next_.grams) or next_.member is not None:
                tail = _Node(next_.grams[n:], next_.part, next_.member)
                tail.below = next_.below
                next_.grams, next_.member, next_.below = next_.grams[:n], None, [tail]
            if next_.part is not None and self.find(next_.part) != self.find(part):
                next_.part = None
            node, grams = next_, grams[n:]
