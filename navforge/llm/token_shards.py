"""Token ids in training order, as binary shards of fixed stride.

Every document is cut into sequences of one length. A keyed Feistel permutation gives each
sequence a place in a global random order that follows from where its document stands in the input:
nothing is sorted beforehand, copies of a document lie as far apart as any others, and a task that
reads the same files again gives the same places. Ranges of places
become shards. Sequence i of a shard starts at byte i * stride, so a reader that knows the next slot
seeks there and reads on.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navforge.llm.scratch import materialise, scratch_folder
from navforge.llm.words import mix

#: Bytes of text behind one shard.
SHARD_BYTES = 16 << 20
#: Numbers that each input task has for its rows.
ROWS_PER_TASK = 1 << 33
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def permute(values: np.ndarray, size: int, keys: np.ndarray) -> np.ndarray:
    """Each of 0 to size - 1 goes to another place in that range; keys choose among permutations.

    Four Feistel rounds permute the next larger square of a power of two. What falls outside the
    range is permuted again until it is inside (cycle-walking).
    """
    half = np.uint64(max(1, (size - 1).bit_length() + 1 >> 1))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = values.astype(np.uint64), np.arange(len(values))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for i in range(4):
            left, right = right, left ^ (mix(right + mix(keys[todo] + np.uint64(i))) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= np.uint64(size)]
    return out


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def _store(path: str) -> tuple[FileSystem, str]:
    """The file system that a path or URI belongs to, and the path in it."""
    return FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_token_shards(
    docs: DataFrame, tokenizer: str | None = None, length: int = 512, seed: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write the sequences of docs; return rows (doc_id, piece, n_tokens, slot, shard, path, offset, crc32).

    ``tokenizer`` is a file of byte-pair ranks (default: byte_bpe_multi_50k.tiktoken in the folder
    that TOKENIZER_DIR names). A document's ids, and one that ends it (the number of ranks), fill
    sequences of ``length`` ids of 2 bytes, or 4 if the vocabulary needs them; the last is padded
    with the end id. ``slot`` counts all sequences in training order, without gaps from 0; ``offset``
    is the sequence's first byte in ``path``. Null texts count as empty and give the end id alone.
    Rows with a null id are left out; rows that share an id count each. ``docs`` has to come in the same
    order when it is read again, as tables and checkpoints do.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).where("id is not null")
    sizes = docs.select(F.spark_partition_id().alias("task"), F.octet_length("text").alias("size"))
    tasks, size = sizes.agg(F.max("task"), F.sum("size")).first()
    span = ((tasks or 0) + 1) * ROWS_PER_TASK
    shards = 1 + (size or 0) // SHARD_BYTES
    folder = scratch_folder(docs.sparkSession, "tokens")

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        end = encoding.n_vocab
        kind = np.uint16 if end < 1 << 16 else np.uint32
        row = TaskContext.get().partitionId() * ROWS_PER_TASK
        for batch in batches:
            ids, counts, pieces = batch.column(0).to_numpy(), [], []
            for text in batch.column(1):
                tokens = np.array([*encoding.encode_ordinary(text.as_py()), end], kind)
                counts.append(len(tokens))
                pieces.append(np.pad(tokens, (0, -len(tokens) % length), constant_values=end))
            counts = np.array(counts, np.int64)
            each = -(-counts // length)
            piece = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            place = permute(np.repeat(row + np.arange(len(ids)), each), span, mix(piece.astype(np.uint64) + np.uint64(seed << 32)))
            row += len(ids)
            tokens = np.concatenate([*pieces, np.zeros(0, kind)]).view(np.uint8)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([int(x) * shards // span for x in place], pa.int32()),
                "place": place.view(np.int64),
                "piece": piece,
                "id": np.repeat(ids, each),
                "n_tokens": np.minimum(np.repeat(counts, each) - piece * length, length),
                "tokens": pa.FixedSizeBinaryArray.from_buffers(pa.binary(length * kind().itemsize), len(piece), [None, pa.py_buffer(tokens)]).cast(pa.binary()),
            })

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path, written, part = None, None, 0, f"{os.getpid()}-{os.urandom(4).hex()}"
        for batch in batches:
            if not len(batch):
                continue
            if system is None:
                name = f"shard-{batch.column('shard')[0].as_py():06d}.bin"
                system, root = _store(folder)
                system.create_dir(root, recursive=True)
                path = f"{root}/{name}"
                stream = system.open_output_stream(f"{path}.{part}")
            tokens = [x.as_buffer() for x in batch.column("tokens")]
            for x in tokens:
                stream.write(x)
            stride = tokens[0].size
            offsets = written + np.arange(len(tokens)) * stride
            written += len(tokens) * stride
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "piece", "n_tokens", "shard")), pa.array([f"{folder}/{name}"] * len(tokens)), pa.array(offsets), pa.array([zlib.crc32(x) for x in tokens], pa.int64()), pa.array(offsets // stride)],
                names=["doc_id", "piece", "n_tokens", "shard", "path", "offset", "crc32", "index"],
            )
        if system is not None:  # a second run of the task writes the same bytes, then takes the name over
            stream.close()
            system.move(f"{path}.{part}", path)

    rows = docs.mapInArrow(sequences, "shard int, place long, piece long, id long, n_tokens long, tokens binary")
    ordered = rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("place", "piece", "id", "n_tokens")
    written = materialise(ordered.mapInArrow(write, "doc_id long, piece long, n_tokens long, shard int, path string, offset long, crc32 long, index long"), "slots")
    counts = written.groupBy("shard").count()
    starts = counts.select("shard", (F.sum("count").over(Window.orderBy("shard")) - F.col("count")).alias("start"))  # one row per shard
    return written.join(materialise(starts, "starts"), "shard").select(
        "doc_id", "piece", "n_tokens", (F.col("start") + F.col("index")).alias("slot"), "shard", "path", "offset", "crc32"
    )


def read_sequences(slots: DataFrame, first: int, count: int, length: int = 512, kind: str = "<u2") -> np.ndarray:
    """The ids of ``count`` sequences from slot ``first`` on, as a training job reads them after a restart."""
    rows = slots.where(F.col("slot").between(first, first + count - 1)).groupBy("shard", "path").agg(F.min("offset").alias("offset"), F.count("*").alias("n"))
    out = [np.zeros((0, length), kind)]
    for row in rows.orderBy("shard").collect():  # one row per shard that is read
        system, path = _store(row.path)
        with system.open_input_file(path) as file:
            data = file.read_at(row.n * length * np.dtype(kind).itemsize, row.offset)
        out.append(np.frombuffer(data, kind).reshape(-1, length))
    return np.concatenate(out)
