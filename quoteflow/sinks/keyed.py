"""A table with one row per key, kept current by merging batches into it."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.session import materialize

BLOCK = "_block"
LISTING = "block string, folder string, batch_id long"
Combine = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable:
    """Parquet rows in blocks by key, each block in a folder of its own.

    A merge reads the blocks that its batch touches, writes their new content
    to new folders, and then saves which folder now holds which block. Readers
    follow the newest such list: they see a merge whole or not at all, and one
    that dies halfway leaves only folders that nobody reads. A table has one
    writer at a time.

    ``block_by`` names the columns whose hash chooses the block (default: the
    keys), of which there are ``blocks``; give ``block`` instead to place rows
    by an expression of your own, such as a range of offsets. Where blocks
    cannot outgrow a bound, say with ``parts`` by how many tasks one is merged:
    the rows of a merge are then shuffled once.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], blocks: int = 8,
                 block_by: Sequence[str] = (), block: Column | None = None, parts: int | None = None) -> None:
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)
        self.parts = parts
        by = [F.col(c) for c in block_by or keys]
        self.block = (F.pmod(F.xxhash64(*by), F.lit(blocks)) if block is None else block).cast("string")
        self._made: set[str] = set()   # block folders written by this object
        self._superseded: set[str] = set()   # those of them that the last merge replaced

    # -- folders ---------------------------------------------------------
    def _fs(self, path: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _names(self, pattern: str) -> list[str]:
        fs, path = self._fs(pattern)
        return [found.getPath().getParent().getName() if pattern.endswith("_SUCCESS") else found.getPath().getName()
                for found in fs.globStatus(path) or []]

    def _state(self) -> tuple[int, dict[str, str], int]:
        """Number of the newest merge, the folder of every block, and the last batch id (-1: none)."""
        merges = [int(n) for n in self._names(f"{self.root}/merges/*/_SUCCESS")]
        if not merges:
            return 0, {}, -1
        rows = self.spark.read.schema(LISTING).parquet(f"{self.root}/merges/{max(merges)}").collect()
        return max(merges), {r["block"]: r["folder"] for r in rows}, rows[0]["batch_id"]

    def _read(self, folders: Iterable[str], schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[f"{self.root}/{f}" for f in sorted(folders)])

    # -- reading ---------------------------------------------------------
    def current(self) -> DataFrame | None:
        """The whole table; None before the first row arrives."""
        folders = self._state()[1]
        return self._read(folders.values()) if folders else None

    def rows(self, schema: str) -> DataFrame:
        """The columns of ``schema``; no rows before the first merge."""
        empty = self.spark.createDataFrame([], schema)
        now = self.current()
        return empty if now is None else now.select(*empty.columns)

    def matching(self, wanted: DataFrame, columns: Sequence[str]) -> DataFrame | None:
        """Rows that agree with a row of ``wanted`` in ``columns``, read from the blocks of ``wanted`` alone.

        ``columns`` must hold all that blocks are chosen by. None if there can be no such row.
        """
        folders = self._state()[1]
        blocks = [r[0] for r in wanted.select(self.block.alias(BLOCK)).distinct().collect()]
        touched = [folders[b] for b in blocks if b in folders]
        return self._read(touched).join(wanted.select(*columns).distinct(), list(columns), "left_semi") if touched else None

    # -- writing ---------------------------------------------------------
    def merge(self, batch: DataFrame, combine: Combine | None = None, batch_id: int | None = None,
              saved: bool = False, blocks: Collection[str] | None = None) -> None:
        """Merge ``batch``; ``combine(old, new)`` makes the new rows from the touched blocks and the batch.

        By default a row of the batch replaces the table's row with the same
        key, and of several such rows in a batch one stays. A batch whose
        ``batch_id`` is not above the last one merged was merged before and is
        left out, so that a stream can repeat a batch after a failure. A batch
        is saved before it is merged, unless it is ``saved``: read from files that stay as they are.
        The batch is searched for the blocks it touches, unless ``blocks`` names them; it may name more, but none may be missing.
        """
        number, folders, last_id = self._state()
        if batch_id is not None and batch_id <= last_id:
            return
        fresh = batch.withColumn(BLOCK, self.block)
        fresh = fresh if saved else materialize(fresh, "merge")
        if blocks is None:
            blocks = [r[0] for r in fresh.select(BLOCK).distinct().collect()]
        if not blocks:
            return
        old = [folders[b] for b in blocks if b in folders]
        fresh = fresh.drop(BLOCK)
        before = self._read(old, fresh.schema) if old else self.spark.createDataFrame([], fresh.schema)
        if self.parts and combine is None:
            merged = self._replace_by_block(before, fresh)
        else:
            # A block is written by one task, or by several if it is a large one.
            merged = (combine or self._replace)(before, fresh).withColumn(BLOCK, self.block).hint("rebalance", BLOCK)
        written = f"blocks/{uuid.uuid4().hex[:12]}"
        (merged.write.partitionBy(BLOCK).parquet(f"{self.root}/{written}"))
        made = {name.removeprefix(f"{BLOCK}="): f"{written}/{name}" for name in self._names(f"{self.root}/{written}/{BLOCK}=*")}
        now = {b: f for b, f in folders.items() if b not in blocks} | made
        listing = [(b, f, last_id if batch_id is None else batch_id) for b, f in now.items()]
        (self.spark.createDataFrame(listing, LISTING)
         .coalesce(1).write.parquet(f"{self.root}/merges/{number + 1}"))
        self._drop_superseded(old, made.values())

    def add(self, batch: DataFrame) -> DataFrame:
        """Insert the rows of ``batch`` whose key the table lacks, each key once, and return them."""
        fresh = batch.dropDuplicates(self.keys)
        known = self.matching(fresh, self.keys)
        if known is not None:
            fresh = fresh.join(known.select(*self.keys), self.keys, "left_anti").select(*batch.columns)
        fresh = materialize(fresh, "added")
        self.merge(fresh)
        return fresh

    def _replace(self, old: DataFrame, new: DataFrame) -> DataFrame:
        new = new.dropDuplicates(self.keys)
        same = [old[k].eqNullSafe(new[k]) for k in self.keys]
        return old.join(new, same, "left_anti").unionByName(new)

    def _replace_by_block(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """What ``_replace`` returns, with its blocks, each in the tasks that write it."""
        rows = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
        rows = rows.withColumn(BLOCK, self.block).withColumn("_part", F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)))
        same = Window.partitionBy(BLOCK, "_part", *self.keys).orderBy(F.desc("_new"))
        return (rows.repartition(BLOCK, "_part").withColumn("_rank", F.row_number().over(same))
                .where("_rank = 1").drop("_new", "_part", "_rank"))

    def _drop_superseded(self, old: Iterable[str], made: Iterable[str]) -> None:
        """Delete block folders that this object wrote and replaced a merge ago; a reader may still use the latest ones."""
        for folder in self._superseded:
            fs, path = self._fs(f"{self.root}/{folder}")
            fs.delete(path, True)
        self._superseded = self._made.intersection(old)
        self._made |= set(made)


def position_table(spark: SparkSession, root: str, block_size: int = 1_000_000) -> KeyedTable:
    """A table of one row per source record, in blocks by topic partition and range of offsets:
    a batch of new records touches the last block of each partition."""
    block = F.concat_ws("-", "kafka_partition", F.floor(F.col("kafka_offset") / block_size).cast("string"))
    return KeyedTable(spark, root, ["kafka_partition", "kafka_offset"], block=block, parts=4)
