"""Connected components of a graph that is held as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.llm.scratch import materialise

#: Edges that a task connects in memory at once.
EDGES = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of edges (a, b): the smallest node it can reach.

    Tasks first connect the edges they read, which leaves one link per node and task. If no node
    has been linked to two others by that, these are the components. Otherwise every node links
    its larger neighbours, then its smaller ones, to the smallest of them, and tasks connect
    what they read again. That shortens paths by more than half each time, and no node's neighbours
    are ever gathered in one place. Loops (a = b) make a node of its own.
    """
    pairs = _connect(edges)
    while True:
        found = materialise(pairs.groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most")), "components")
        if found.where("least <> most").isEmpty():
            return found.select(F.col("a").alias("node"), F.coalesce("least", "a").alias("component"))
        links, alone = pairs.where("a <> b"), pairs.where("b is null")
        larger = _to_smallest(links.union(links.select("b", "a"))).where("b > a")
        larger = materialise(larger.select(F.col("b").alias("a"), F.col("smallest").alias("b")).distinct(), "edges")
        smaller = _to_smallest(larger)
        pairs = _connect(smaller.select("b", "smallest").union(smaller.select("a", "smallest")).union(alone).toDF("a", "b"))


def _connect(edges: DataFrame) -> DataFrame:
    """Rows (a, b): each node with the smallest one that it reaches by the edges of one task.

    b is null for a node that a task has seen without neighbours.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(np.stack([column.to_numpy() for column in batch.columns]))
            n += len(batch)
            if n >= EDGES:
                yield _least(np.concatenate(held, axis=1))
                held, n = [], 0
        if n:
            yield _least(np.concatenate(held, axis=1))

    return materialise(edges.select("a", F.coalesce("b", "a")).mapInArrow(run, "a long, b long"), "edges")


def smallest_reachable(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of edges held in memory, in order, and the smallest node that each can reach."""
    nodes, ends = np.unique(edges, return_inverse=True)
    a, b = ends.reshape(edges.shape)
    up = np.arange(len(nodes))
    while (apart := up[a] != up[b]).any():
        a, b = up[a[apart]], up[b[apart]]
        np.minimum.at(up, np.maximum(a, b), np.minimum(a, b))
        while (up != (further := up[up])).any():
            up = further
    return nodes, nodes[up]


def _least(edges: np.ndarray) -> pa.RecordBatch:
    nodes, least = smallest_reachable(edges)
    _, at, size = np.unique(least, return_inverse=True, return_counts=True)
    return pa.RecordBatch.from_pydict({"a": nodes, "b": pa.array(least, mask=size[at] == 1)})


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each pair with the smallest of a and all of a's neighbours."""
    smallest = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("smallest"))
    return pairs.join(materialise(smallest, "smallest"), "a")
