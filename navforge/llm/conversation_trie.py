"""The tree of beginnings that logged conversations share, with what sharing them saves.

Training on every conversation repeats the beginnings they have in common. In the tree each distinct
beginning is one node, so that it can be computed once for all conversations below it.

Equal conversations collapse into one sequence with a weight and a list of those that end there.
Only sequences are expanded into beginnings. Those that no longer sequence begins with are the
leaves; a node's figures are weighted sums over the sequences that pass through it, so that they
combine within tasks even for a first turn that most conversations share.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.llm.scratch import materialise
from navforge.llm.turns import BLOCK, number_turns, running

#: A node: its depth, and a hash of its turns.
NODE = ["depth", "a", "b"]
#: Tasks that the children of one node are spread over.
SPREAD = 256


class ConversationTrie(NamedTuple):
    """nodes: one row per distinct beginning. ends: lists of the conversations that end at a node.

    turns: the numbered turns; a node's last turn is that of its conv_id at place = depth.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame


def conversation_trie(
    turns: DataFrame, ids: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> ConversationTrie:
    """Collapse conversations into a tree of their beginnings.

    ``nodes`` has depth, a and b (the node's key), conv_id (its smallest member), parent_conv_id
    (null for the root), n_convs (conversations that begin with it), n_children, n_leaves (childless
    nodes in its subtree) and saved_words: summed over its subtree, the words of each node's last
    turn times the members that needn't repeat them. ``ends`` has the key and conv_ids, in lists that
    together ascend by ``first``. The root has depth 0 and begins every conversation, also one of
    ``ids`` (a column conv_col) without turns.

    Turns are ordered by number, role and text, nulls first; null roles and texts count as empty, and
    repeated rows as further turns. Rows without a conversation are left out. Without any
    conversation there are no nodes.
    """
    numbered = materialise(number_turns(turns, conv_col, turn_col, role_col, text_col), "turns")
    own = {n: F.xxhash64(F.lit(seed), "place", "role", "text") for seed, n in enumerate(("own_a", "own_b"))}
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    hashed = numbered.select("conv_id", F.col("place").alias("depth"), F.floor(F.col("place") / BLOCK).alias("block"), words.alias("words"), *(h.alias(n) for n, h in own.items()))
    begun = materialise(running(hashed, ["depth"], {"a": F.col("own_a"), "b": F.col("own_b")}, F.bit_xor, Column.bitwiseXOR), "beginnings")

    whole = begun.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    if ids is not None:
        ids = ids.select(F.col(conv_col).alias("conv_id")).where("conv_id is not null").distinct()
        whole = ids.join(whole, "conv_id", "left").select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in NODE))
    whole = materialise(whole, "conversations")
    sequences = materialise(whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")), "sequences")
    proper = _paths(begun, sequences.withColumn("leaf", F.lit(0))).where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(proper, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    sequences = sequences.join(leaves, "conv_id", "left").withColumn("leaf", F.coalesce("leaf", F.lit(0)))
    paths = materialise(_paths(begun, sequences), "paths")

    nodes = materialise(
        paths.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
            F.max("words").alias("words"), F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"),
        ),
        "nodes",
    )
    return ConversationTrie(_with_parents(nodes).join(_saved(paths, nodes), NODE), _ends(whole), numbered)


def _paths(begun: DataFrame, sequences: DataFrame) -> DataFrame:
    """All beginnings of each sequence, the empty one too, read from the conversation that stands for it."""
    blocks = sequences.select("conv_id", F.col("depth").alias("length"), "weight", "leaf", F.explode(F.sequence(F.lit(0), F.floor(F.col("depth") / BLOCK))).alias("block"))
    parents = (F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"parent_{c}") for c in "ab")
    turns = begun.join(blocks, ["conv_id", "block"]).select("conv_id", *NODE, "block", "words", *parents, "length", "weight", "leaf")
    nothing = (F.lit(0).cast("long").alias(c) for c in (*NODE, "block", "words"))
    none = (F.lit(None).cast("long").alias(f"parent_{c}") for c in "ab")
    return turns.union(sequences.select("conv_id", *nothing, *none, F.col("depth").alias("length"), "weight", "leaf"))


def _saved(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """saved_words by node. Each node's own words count on one path through it, which all nodes above share."""
    here = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("here"))
    owned = paths.join(here, ["conv_id", "depth"], "left").select("conv_id", *NODE, (-F.col("block")).alias("block"), F.coalesce("here", F.lit(0)).alias("here"))
    below = running(materialise(owned, "owned"), [F.desc("depth")], {"below": F.col("here")})
    return below.groupBy(*NODE).agg(F.sum("below").alias("saved_words"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """nodes with parent_conv_id and n_children. Children meet their parent in groups, by a hash of their own."""
    up = ["parent_depth", "parent_a", "parent_b"]
    nodes = nodes.withColumns({"parent_depth": F.col("depth") - 1, "part": F.pmod(F.xxhash64("a"), F.lit(SPREAD))})
    groups = materialise(nodes.where("depth > 0").groupBy(*up, "part").agg(F.count("*").alias("n_children")), "children")
    parents = nodes.select(*(F.col(c).alias(p) for c, p in zip(NODE, up, strict=True)), F.col("conv_id").alias("parent_conv_id"))
    counts = groups.groupBy(*(F.col(p).alias(c) for c, p in zip(NODE, up, strict=True))).agg(F.sum("n_children").alias("n_children"))
    return nodes.join(groups.drop("n_children").join(parents, up), [*up, "part"], "left").join(counts, NODE, "left").select(
        *NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves"
    )


def _ends(whole: DataFrame) -> DataFrame:
    """Ascending lists of the conversations that end at a node; a long list is dealt to several tasks and rows."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in NODE])
            starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)]))
            ids = batch.column("conv_id")
            members = pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int32()), ids)
            yield pa.RecordBatch.from_arrays([*(pa.array(k[starts]) for k in keys), ids.take(pa.array(starts)), members], names=[*NODE, "first", "conv_ids"])

    kind = whole.schema["conv_id"].dataType.simpleString()
    order = [*NODE, "conv_id"]
    return whole.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(lists, f"depth long, a long, b long, first {kind}, conv_ids array<{kind}>")
