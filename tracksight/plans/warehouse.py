"""A warehouse folder of ordinary Parquet tables that change together.

``<root>/tables/<name>`` is a table that any Parquet reader can open.  A table written
with a key has a partition column ``_part``, a hash of that key, so merging a batch
reads and overwrites only the parts that its keys fall in.

A step first writes its results under ``<root>/steps``.  Once all of them are there,
``publish`` notes that step in ``<root>/_publishing``, moves new tables into their place,
overwrites those that were there from it, and empties the note.  A step that fails before changes no table.  One that is cut off
while publishing is finished by whoever opens the warehouse next: overwriting the same
parts again changes nothing, and what was moved is not there to be moved again.  One job at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART = "_part"
# Ids of rows are digests, which only a codec with entropy coding makes smaller.
COMPRESSION = "zstd"


class Change(NamedTuple):
    """What a step has written for one table: all of it, or the content of some parts, of which ``empty`` have no rows."""

    name: str
    path: str
    columns: str
    in_parts: bool
    empty: list[str]


CHANGE_DDL = "name string, path string, columns string, in_parts boolean, empty array<string>"


class Warehouse:
    """``parts`` is the number of parts of every keyed table: choose it once, so that one stays near a gigabyte."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 16):
        self.spark, self.root, self.parts = spark, root.rstrip("/"), parts
        self._staged: dict[str, Change] = {}
        self._written: list[str] = []
        self._opened = False

    # -- reading ----------------------------------------------------------
    def _filesystem(self, path: str):
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path

    def _folders(self, path: str) -> list[str]:
        fs, folder = self._filesystem(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()) if fs.exists(folder) else []

    def location(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def names(self) -> list[str]:
        self._open()
        return self._folders(f"{self.root}/tables")

    def is_in_parts(self, name: str) -> bool:
        return any(folder.startswith(PART + "=") for folder in self._folders(self.location(name)))

    def read(self, name: str, parts: set[int] | None = None, key: str | None = None) -> DataFrame | None:
        """The current table, or only the given parts of its ``key``; ``None`` if it was never written."""
        if name not in self.names():
            return None
        in_parts = self.is_in_parts(name)
        # Parts written at different times may have different columns.
        table = self.spark.read.option("mergeSchema", in_parts).parquet(self.location(name))
        if parts is not None:
            table = table.where((F.col(PART) if in_parts else self.part(key)).isin(parts))
        return table.drop(PART)

    def part(self, key: str) -> Column:
        """The part of a keyed table that a row belongs to."""
        return F.pmod(F.hash(F.col(key)), F.lit(self.parts))

    def parts_of(self, rows: DataFrame, key: str) -> set[int]:
        """The parts that the keys of ``rows`` fall in."""
        return {r[0] for r in rows.select(self.part(key)).distinct().collect()}

    # -- writing ----------------------------------------------------------
    def _folder(self, name: str) -> str:
        self._written.append(f"{self.root}/steps/{uuid.uuid4().hex[:12]}/{name}")
        return self._written[-1]

    def stash(self, df: DataFrame, by: str | None = None) -> DataFrame:
        """Write rows that one step reads several times, in folders by a column if given; they never become a table."""
        path = self._folder("stash")
        df.write.parquet(path, partitionBy=by, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(path)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the whole new content of ``name`` (current after ``publish``); return it read back, to use until then."""
        path = self._folder(name)
        df.write.parquet(path, compression=COMPRESSION)
        self._staged[name] = Change(name, path, df.schema.toDDL(), False, [])
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """``write`` several tables at the same time, so that small ones don't wait for each other."""
        with ThreadPoolExecutor(len(tables)) as pool:
            return dict(zip(tables, pool.map(self.write, tables.keys(), tables.values())))

    def _write_parts(self, name: str, df: DataFrame, part: Column, parts: Iterable, order: list[str], kept: DataFrame | None = None,
                     gather: bool = True) -> DataFrame:
        path = self._folder(name)
        rows = df.withColumn(PART, part)
        if gather:
            rows = rows.hint("rebalance", PART)
        if kept is not None:
            df = kept.unionByName(df, allowMissingColumns=True)
            rows = kept.withColumn(PART, part).unionByName(rows, allowMissingColumns=True).select(*df.columns, PART)
        rows.sortWithinPartitions(PART, *order).write.partitionBy(PART).parquet(path, compression=COMPRESSION)
        filled = {folder.split("=")[1] for folder in self._folders(path) if folder.startswith(PART + "=")}
        empty = {str(p) for p in parts} - filled
        if not filled and not empty and name not in self.names():
            empty = {"0"}
        self._staged[name] = Change(name, path, df.schema.toDDL(), True, sorted(empty))
        return self.spark.read.schema(df.schema).parquet(path).drop(PART) if filled else self.spark.createDataFrame([], df.schema)

    def write_parts(self, name: str, df: DataFrame, key: str, parts: set[int], order: list[str] | None = None,
                    kept: DataFrame | None = None, gather: bool = True) -> DataFrame:
        """Write ``df`` as the new content of the given parts of ``name`` (current after ``publish``); return it read back, to use until then.

        All other parts stay as they are.  Columns may be added; older rows read null there.  Files are sorted by ``order``.
        ``kept`` are rows read from those parts that stay in the table.  They lie by part already, so they are not shuffled.
        ``gather`` shuffles ``df`` to bring each part's rows together.  Without it every task writes a file to each part it has
        rows of: more files, but large tables are not moved once more.
        """
        if name in self.names() and not self.is_in_parts(name):
            others = self.read(name).where(~self.part(key).isin(parts))
            df, parts = df.unionByName(others, allowMissingColumns=True), set(range(self.parts))
        return self._write_parts(name, df, self.part(key), parts, order or [], kept, gather)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a further part of a table without a key (current after ``publish``); return it read back."""
        part = f"added-{uuid.uuid4().hex[:12]}"
        return self._write_parts(name, df, F.lit(part), [part], [])

    # -- switching --------------------------------------------------------
    def _note(self, changes: list[Change]) -> None:
        self.spark.createDataFrame(changes, CHANGE_DDL).coalesce(1).write.mode("overwrite").json(f"{self.root}/_publishing")

    def _open(self) -> None:
        """Finish what an earlier job was publishing when it was cut off."""
        if not self._opened:
            self._opened = True
            try:
                noted = self.spark.read.schema(CHANGE_DDL).json(f"{self.root}/_publishing").collect()
            except AnalysisException:
                return
            if noted:
                self._overwrite_all([Change(*row) for row in noted])

    def _move(self, change: Change) -> bool:
        """Put a table that is not there yet in its place; whether that is or was done."""
        fs, table = self._filesystem(self.location(change.name))
        _, written = self._filesystem(change.path)
        if not fs.exists(written):
            return True
        if fs.exists(table) or change.in_parts and not self._folders(change.path):
            return False
        fs.mkdirs(table.getParent())
        if not fs.rename(written, table):
            raise OSError(f"could not move {change.path} to {self.location(change.name)}")
        return True

    def _overwrite(self, change: Change) -> None:
        rows, table = self.spark.read.schema(change.columns), self.location(change.name)
        moved = self._move(change)
        if not change.in_parts:
            if moved:
                return
            rows.parquet(change.path).write.mode("overwrite").parquet(table, compression=COMPRESSION)
            return
        fs, folder = self._filesystem(table)
        was_whole = fs.exists(folder) and not self.is_in_parts(change.name)
        if not moved and self._folders(change.path):
            rows = self.spark.read.schema(f"{change.columns}, {PART} string").parquet(change.path)
            mode = "static" if was_whole else "dynamic"
            rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(PART).parquet(table, compression=COMPRESSION)
        for part in change.empty:
            self.spark.createDataFrame([], change.columns).write.mode("overwrite").parquet(f"{table}/{PART}={part}")

    def _overwrite_all(self, changes: list[Change]) -> None:
        with ThreadPoolExecutor(len(changes)) as pool:
            list(pool.map(self._overwrite, changes))
        self._note([])

    def publish(self) -> None:
        """Make everything written since the last publish current."""
        self._open()
        if self._staged:
            changes = list(self._staged.values())
            self._note(changes)
            self._overwrite_all(changes)
            self.discard()

    def discard(self) -> None:
        """Forget what was written since the last publish; the current tables stay."""
        self._staged = {}

    def remove_steps(self) -> int:
        """Delete the intermediate tables that this object wrote, once nothing reads them any more; return how many."""
        kept = {change.path for change in self._staged.values()}
        removed = 0
        for folder in self._written:
            if folder not in kept:
                fs, path = self._filesystem(folder)
                removed += fs.delete(path, True)
        self._written = [path for path in self._written if path in kept]
        return removed
