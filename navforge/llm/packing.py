"""Packing of documents into training sequences of one length, with hardly any padding.

Harmonic packing: a piece whose length is a k-th of a sequence shares it with k - 1 others of its
class, so each task fills sequences class by class without knowing of any other piece. Documents are
cut so that their pieces have such lengths. What a task can't fill at its end goes to a next round, in
which the rests of many tasks meet in one. The last round has less than a sequence's worth of each
class and task left and lays those pieces end to end.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.llm.scratch import materialise
from navforge.llm.word_ids import word_ids

#: Tasks whose rests meet in one task of the next round.
MEET = 64
SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, share int, sequence_id long, offset long, task long"


class Piece(NamedTuple):
    """A part of a document's ids. share: the length that its class reserves for it."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes
    share: int


def shares(length: int, slack: int) -> np.ndarray:
    """Lengths of which a whole number fills a sequence but for ``slack`` ids."""
    return np.array(sorted({length // k for k in range(1, length + 1) if length % (length // k) <= slack}))


def cut(tokens: int, classes: np.ndarray, slack: int) -> Iterator[tuple[int, int]]:
    """(length, share) of the pieces of a document: the largest share that fits, until the rest nearly fills one."""
    while tokens:
        i = np.searchsorted(classes, tokens)
        if i < len(classes) and classes[i] - tokens <= slack:
            yield tokens, int(classes[i])
            return
        yield int(classes[i - 1]), int(classes[i - 1])
        tokens -= int(classes[i - 1])


def fill(pieces: Iterable[Piece], length: int, number: int, last: bool) -> Iterator[tuple]:
    """Pieces with (sequence_id, offset), counting sequences from ``number``; None for those that wait for others.

    With ``last``, none wait.
    """
    waiting = defaultdict(list)
    for piece in pieces:
        same = waiting[piece.share]
        same.append(piece)
        if len(same) == length // piece.share:
            offset = 0
            for done in same:
                yield *done, number, offset
                offset += done.length
            number += 1
            same.clear()
    rest = [piece for share in sorted(waiting) for piece in waiting[share]]
    yield from end_to_end(rest, length, number) if last else ((*piece, None, None) for piece in rest)


def end_to_end(pieces: list[Piece], length: int, number: int) -> Iterator[tuple]:
    """Fill sequences without gaps, cutting pieces. What is less than one fills shorter ones of 2**n ids, which need no padding."""
    left, room, offset = sum(p.length for p in pieces), 0, 0
    number -= 1
    for piece in pieces:
        at = 0
        while at < piece.length:
            if not room:
                room, offset, number = length if left >= length else 1 << left.bit_length() - 1, 0, number + 1
            n = min(room, piece.length - at)
            yield piece.doc_id, piece.start + at, n, piece.doc_tokens, piece.ids[4 * at : 4 * (at + n)], piece.share, number, offset
            at, offset, room, left = at + n, offset + n, room - n, left - n


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, length: int = 2048, slack: int = 8, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rows (doc_id, start, length, doc_tokens, sequence_id, offset, ids): where each piece of a document lies.

    ``tokenizer`` is a file of the tokenizers library (default: word_bpe_49k.json in the folder that
    TOKENIZER_DIR names). A document's ids are those of its text, empty if null, and ``end_id``; ``ids``
    holds a piece's as little-endian unsigned 32-bit numbers. Every id lies in one piece, every
    sequence has at most ``length`` ids, without gaps from offset 0; all but at most log2(length) of
    them lack ``slack`` ids for each piece and as many again at most. Rows are packed one by one, also
    if they share an id or have none.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        config = docs.sparkSession.sparkContext.broadcast(file.read())
    end, classes = np.array([end_id], "<u4").tobytes(), shares(length, slack)

    def rows(found: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        task, batch, size = TaskContext.get().partitionId(), [], 0
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        types = [pa.int64()] * 4 + [pa.binary(), pa.int32()] + [pa.int64()] * 3

        def full() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*batch, strict=True), types, strict=True)], names=names)

        for row in found:
            batch.append((*row, task))
            size += len(row[4]) + 64
            if size > 1 << 22:
                yield full()
                batch, size = [], 0
        if batch:
            yield full()

    def first_number(level: int) -> int:
        return level << 56 | TaskContext.get().partitionId() << 28

    def from_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(config.value)

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(t.as_py() for t in batch.column(1)), strict=True):
                    ids, start = ids + end, 0
                    for n, share in cut(len(ids) // 4, classes, slack):
                        yield Piece(doc_id, start, n, len(ids) // 4, ids[4 * start : 4 * (start + n)], share)
                        start += n

        return rows(fill(pieces(), length, first_number(0), last=False))

    def from_rests(level: int, last: bool):
        def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces = (Piece(*row) for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in Piece._fields), strict=True))
            return rows(fill(pieces, length, first_number(level), last))

        return again

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rounds = [materialise(texts.mapInArrow(from_texts, SCHEMA), "packed")]
    tasks = (rounds[0].agg(F.max("task")).first()[0] or 0) + 1
    while len(rounds) == 1 or tasks > 1:
        tasks = -(-tasks // MEET)
        rest = rounds[-1].where("sequence_id is null").repartitionById(tasks, (F.col("task") / MEET).cast("int"))
        ordered = rest.sortWithinPartitions("task", "share", "doc_id", "start", "ids")
        rounds.append(materialise(ordered.mapInArrow(from_rests(len(rounds), tasks == 1), SCHEMA), "packed"))
    return reduce(DataFrame.union, rounds).where("sequence_id is not null").select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")
