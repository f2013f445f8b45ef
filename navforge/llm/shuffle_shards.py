"""Global random order of a dataset that is larger than memory, cut into shards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navforge.llm.scratch import materialise, scratch_folder

#: Bytes of text that one task shuffles in memory.
BUCKET_BYTES = 32 << 20


def write_shuffled(docs: DataFrame, shards: int = 8, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write docs in random order as shard=0, shard=1, ... and return what was written.

    First every row is scattered to one of many buckets by a seeded hash of its id; a bucket
    fits into a task's memory. Then each bucket is put into random order by a Fisher-Yates
    shuffle with a seed of its own. The buckets laid end to end are the global order, of which
    each shard gets an equal stretch: row counts differ by one at most. ``slot`` is a row's place
    in its shard, without gaps from 0. The same ids and seed give the same order, whatever the
    partitioning or the retries. Existing columns named shard or slot are replaced; rows with a
    null id are kept, and rows that share an id share a bucket.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 + size // BUCKET_BYTES))
    counts = docs.select(bucket.alias("_bucket")).groupBy("_bucket").count()
    end = F.sum("count").over(Window.orderBy("_bucket"))  # one row per bucket
    starts = materialise(counts.select("_bucket", (end - F.col("count")).alias("_start")), "buckets")
    rows = counts.agg(F.sum("count")).first()[0] or 0

    def shuffle(key: tuple, table: pa.Table) -> pa.Table:
        order = np.random.default_rng([seed, key[0].as_py()]).permutation(len(table))  # Fisher-Yates
        table = table.take(pc.sort_indices(table, [(id_col, "ascending"), (text_col, "ascending")])).take(pa.array(order))
        place = pc.add(table.column("_start"), pa.array(np.arange(len(table))))
        return table.drop_columns(["_bucket", "_start"]).append_column("_place", place)

    scattered = docs.withColumn("_bucket", bucket).join(starts, "_bucket")
    schema = docs.withColumn("_place", F.lit(0).cast("long")).schema
    placed = scattered.groupBy("_bucket").applyInArrow(shuffle, schema)
    shard = F.expr(f"_place * {shards} div {max(rows, 1)}")
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")
    path = scratch_folder(docs.sparkSession, "shards")
    placed = placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - first).drop("_place")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
