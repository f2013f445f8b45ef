"""Where jobs write their tables.

Jobs persist clean ledgers, NAV tables, dimensions and check failures as
Parquet datasets under one root folder. On a cluster that root must be shared
storage that every executor and a restarted driver can reach, so by default it
is taken from the session's ``spark.checkpoint.dir`` setting, the folder the
cluster already names for lineage cuts. A job never invents a machine-local
folder; if the setting is missing, the caller passes a root explicitly.

Every write goes to a new folder. A log of table versions then names it, in one
small file, so readers see the old table until the new one is whole, and a write
that stops half-way changes nothing. Several tables can switch together. Older
folders stay until you delete them.

A table can also be kept in parts, by a hash of a key. An update then writes only
the parts that hold changed keys, and the others keep their files.

Files are compressed with Zstandard: most of a result table is hex keys, which it
halves and Spark's default codec leaves as they are.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException, PySparkNotImplementedError
from pyspark.sql.types import IntegerType, StructField, StructType

# Sub-folder of the shared root that holds navforge tables.
TABLES_FOLDER = "navforge_tables"
# Log of table versions: a row per part of a table that a write replaced; WHOLE for a table without parts.
VERSIONS = "table_versions"
VERSIONS_SCHEMA = "version string, name string, part int, parts int, folder string, schema string"
WHOLE = -1
COMPRESSION = "zstd"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without that setting, the session's warehouse folder is used: it is the
    other location a cluster configures for tables every node can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except (AttributeError, PySparkNotImplementedError):
            root = None
    if not root and spark.conf.get("spark.master", "").startswith("local"):
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder or pass a TableStore root"
        )
    return root


@dataclass(frozen=True)
class Staged:
    """A new version of a table, or of some of its parts: what was written, and all folders with it."""

    name: str
    version: str
    parts: int
    written: dict[int, str | None]
    folders: dict[int, str | None]
    schema: StructType


def _new_version() -> str:
    """A name that sorts after those given earlier."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def part_of(key: Column | str, parts: int) -> Column:
    """The part of a table that holds a key."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


@dataclass(frozen=True)
class TableStore:
    """A folder of named Parquet tables."""

    spark: SparkSession
    root: str

    @classmethod
    def for_session(cls, spark: SparkSession, namespace: str = "default") -> "TableStore":
        """Tables under ``<spark.checkpoint.dir>/navforge_tables/<namespace>``."""
        return cls(spark, os.path.join(shared_root(spark), TABLES_FOLDER, namespace))

    def child(self, name: str) -> "TableStore":
        """A store for one job's own tables, inside this one."""
        return TableStore(self.spark, os.path.join(self.root, name))

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def write(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the written table."""
        staged = self.stage(df, name, partition_by)
        self.publish(staged)
        return self._read(staged.folders, df.schema)

    def stage(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> Staged:
        """Write a new version of table ``name`` that isn't read before it is published."""
        version = _new_version()
        folder = f"{self.path(name)}/{version}"
        if partition_by:  # files by the size of each partition, not by the number of tasks
            df = df.hint("rebalance", *partition_by)
        df.write.partitionBy(*partition_by).parquet(folder, compression=COMPRESSION)
        return Staged(name, version, 0, {WHOLE: folder}, {WHOLE: folder}, df.schema)

    def stage_parts(self, df: DataFrame, name: str, key: str, parts: int, touched: list[int]) -> Staged:
        """Write a new version of the ``touched`` parts of a table, all of whose rows ``df`` holds."""
        version, part = _new_version(), "_part"
        folder = f"{self.path(name)}/{version}"
        df.withColumn(part, part_of(key, parts)).hint("rebalance", part).write.partitionBy(part).parquet(folder, compression=COMPRESSION)
        filled = self.spark.read.schema(StructType([*df.schema, StructField(part, IntegerType())])).parquet(folder).select(part).distinct().collect()  # parts at most
        new = dict.fromkeys(touched) | {row[0]: f"{folder}/{part}={row[0]}" for row in filled}
        kept = self._folders(name)
        return Staged(name, version, parts, new, (kept[0] if kept else {}) | new, df.schema)

    def publish(self, *staged: Staged) -> None:
        """Switch to the new versions, all at once."""
        version = max(s.version for s in staged)
        rows = [(version, s.name, part, s.parts, folder, s.schema.json()) for s in staged for part, folder in s.written.items()]
        values = F.array(*(F.struct(*map(F.lit, row)) for row in rows)).cast(f"array<struct<{VERSIONS_SCHEMA.replace(' ', ':').replace(',:', ',')}>>")
        self.spark.range(1).coalesce(1).select(F.inline(values)).write.mode("append").parquet(self.path(VERSIONS))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read table ``name``, or the files appended under its path; an empty table needs ``schema`` only in the latter case."""
        found = self._folders(name)
        if found is None:
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.parquet(self.path(name))
        return self._read(*found)

    def read_parts(self, name: str, parts: list[int]) -> DataFrame | None:
        """The rows of some parts of a table; None if there is no such table."""
        if (found := self._folders(name)) is None:
            return None
        return self._read({p: found[0].get(p) for p in parts}, found[1])

    def parts(self, name: str) -> int:
        """How many parts a table has."""
        return self._log(name).orderBy(F.desc("version")).first().parts

    def read_staged(self, staged: Staged) -> DataFrame:
        """The table as it reads once ``staged`` is published."""
        return self._read(staged.folders, staged.schema)

    def _read(self, folders: dict[int, str | None], schema: StructType) -> DataFrame:
        paths = [f for f in folders.values() if f]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _log(self, name: str) -> DataFrame:
        return self.spark.read.schema(VERSIONS_SCHEMA).parquet(self.path(VERSIONS)).where(F.col("name") == name)

    def _folders(self, name: str) -> tuple[dict[int, str | None], StructType] | None:
        """The newest folder of each part of a table, and its schema; None if no version was published."""
        try:
            log = self._log(name)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        rows = log.groupBy("part").agg(F.max(F.struct("version", "parts", "folder", "schema")).alias("v")).select("part", "v.*").collect()  # one row per part
        if not rows:
            return None
        newest = max(rows, key=lambda r: r.version)
        return {r.part: r.folder for r in rows if r.parts == newest.parts}, StructType.fromJson(json.loads(newest.schema))

    def exists(self, name: str) -> bool:
        """Whether table ``name`` was written; what a failed write left doesn't count."""
        return self._folders(name) is not None

    def has_files(self, name: str) -> bool:
        """Whether rows were appended under the path of ``name``."""
        try:
            self.spark.read.parquet(self.path(name))
        except AnalysisException as exc:
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise
        return True

    def checkpoint(self, df: DataFrame, name: str) -> DataFrame:
        """Cut lineage by writing ``df`` to a folder of its own and reading it back."""
        return self.read_staged(self.stage(df, name))
