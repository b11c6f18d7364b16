"""Resharding a stored table by minimum-cost flow: near-equal shards for the fewest bytes moved."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import Workspace, read_documents

FILE = "_metadata.file_path"


def min_cost_flow(supply: list[int], demand: list[int], cost: np.ndarray) -> np.ndarray:
    """Units sent from each source to each sink at the least total cost; total supply must equal total demand.

    Successive shortest paths: each round finds the cheapest way, through
    earlier flows if need be, from a source with units left to a sink with room.
    """
    supply, demand = np.array(supply, np.int64), np.array(demand, np.int64)
    flow = np.zeros(cost.shape, np.int64)
    while supply.any():
        out, into_cost = np.where(supply > 0, 0.0, np.inf), np.full(len(demand), np.inf)
        back, into = np.full(len(supply), -1), np.full(len(demand), -1)
        while True:  # steps are kept only where they shorten a path, so no path runs in a circle
            reach = out[:, None] + cost
            nearer = reach.min(axis=0) < into_cost
            into, into_cost = np.where(nearer, reach.argmin(axis=0), into), np.where(nearer, reach.min(axis=0), into_cost)
            undo = np.where(flow > 0, into_cost[None, :] - cost, np.inf)
            shorter = undo.min(axis=1) < out
            if not shorter.any():
                break
            out, back = np.where(shorter, undo.min(axis=1), out), np.where(shorter, undo.argmin(axis=1), back)
        sink = int(np.where(demand > 0, into_cost, np.inf).argmin())
        path, j = [], sink
        while True:
            i = int(into[j])
            path.append((i, j, 1))
            if back[i] < 0:
                break
            j = int(back[i])
            path.append((i, j, -1))
        units = min([supply[i], demand[sink], *(flow[a, b] for a, b, sign in path if sign < 0)])
        for a, b, sign in path:
            flow[a, b] += sign * units
        supply[i] -= units
        demand[sink] -= units
    return flow


def choose_blocks(blocks: dict[int, list[tuple[str, int, int]]], capacities: list[int]) -> dict[tuple[str, int], int]:
    """New shard of each block that has to move, given old shards' blocks (file, block, size).

    A flow is filled file by file, longest block first, so that few files are
    touched; what no remaining block fits is left where it is.
    """
    olds, total = max([*blocks, len(capacities) - 1]) + 1, sum(capacities)
    sizes = [sum(size for _, _, size in blocks.get(i, ())) for i in range(olds)]
    assert sum(sizes) == total, "capacities must add up to the table's size"
    flow = min_cost_flow(sizes, capacities, (np.arange(olds)[:, None] != np.arange(len(capacities))).astype(float))
    moves: dict[tuple[str, int], int] = {}
    for i, own in blocks.items():
        own = sorted(own, key=lambda b: (b[0], -b[2], b[1]))
        for j in np.flatnonzero(flow[i]).tolist():
            if i == j:
                continue
            room, rest = int(flow[i, j]), []
            for file, block, size in own:
                if size <= room:
                    moves[file, block] = j
                    room -= size
                else:
                    rest.append((file, block, size))
            own = rest
        if i >= len(capacities):  # an old shard that goes away keeps nothing
            moves.update({(file, block): int(flow[i].argmax()) for file, block, _ in own})
    return moves


@dataclass
class ShardedTable:
    """Where a resharded table's rows are: files left in place, and rewritten ones with a shard column."""

    kept: DataFrame
    rewritten: DataFrame
    moved_bytes: int

    def rows(self) -> DataFrame:
        return self.kept.unionByName(self.rewritten)


def reshard(ws: Workspace, table: DataFrame, size: Column, shards: int, blocks: int = 65_536) -> ShardedTable:
    """Spread a table read from files over ``shards`` shards of near-equal total ``size``.

    The old shards are the table's files in name order, grouped evenly where
    there are more files than shards. Each file is divided into hash blocks,
    about ``blocks`` altogether and at least one per file; only their sizes
    reach the driver, which plans the moves. Files that lose a block are
    written anew, others stay. Rows follow their blocks, whatever they hold;
    an empty table has no rows in any shard. A column ``shard`` of the table is
    replaced by the new one.
    """
    spark = table.sparkSession
    per_file = max(1, blocks // max(1, len(table.inputFiles())))
    row = F.struct(*[F.col(f"`{c}`") for c in table.columns if c.lower() != "shard"])
    placed = table.select(row.alias("row"), size.alias("size"), F.col(FILE).alias("_file"), F.pmod(F.xxhash64("doc_id"), F.lit(per_file)).cast("int").alias("_block"))
    sizes = placed.groupBy("_file", "_block").agg(F.sum("size").alias("size")).collect()
    names = {f: i for i, f in enumerate(sorted({r["_file"] for r in sizes}))}
    old = {f: i if len(names) <= shards else i * shards // len(names) for f, i in names.items()}
    grouped = defaultdict(list)
    for r in sizes:
        grouped[old[r["_file"]]].append((r["_file"], r["_block"], r["size"]))
    total = sum(r["size"] for r in sizes)
    moves = choose_blocks(grouped, [total // shards + (k < total % shards) for k in range(shards)])
    touched = {f for f, _ in moves}

    # Both maps hold at most one row for each block or file, a number fixed above.
    homes = spark.createDataFrame([(f, i, f in touched) for f, i in old.items()], "_file string, _home int, _touched boolean")
    targets = spark.createDataFrame([(f, b, j) for (f, b), j in moves.items()], "_file string, _block int, _target int")
    known = placed.join(F.broadcast(homes), "_file")
    kept = known.where("not _touched").select("row.*", F.col("_home").alias("shard"))
    moved = known.where("_touched").join(F.broadcast(targets), ["_file", "_block"], "left")
    moved = moved.select("row.*", F.coalesce("_target", "_home").alias("shard"))
    path = ws.path("shards")
    moved.write.partitionBy("shard").parquet(path)
    rewritten = spark.read.schema(moved.schema).parquet(path)
    return ShardedTable(kept, rewritten, sum(r["size"] for r in sizes if (r["_file"], r["_block"]) in moves))


def number_rows(rows: DataFrame, group: str, key: str, parts: int = 1024) -> DataFrame:
    """``rows`` with ``slot``: gapless numbers from 0 in each ``group``, without sorting a group in one task.

    Rows are numbered inside hash parts of the group, and each part starts
    where the one before it ended.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    counts = dealt.groupBy(group, "_part").count()
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    numbered = dealt.withColumn("_row", F.row_number().over(Window.partitionBy(group, "_part").orderBy(key)))
    return numbered.join(starts, [group, "_part"]).select(*rows.columns, (F.col("_start") + F.col("_row") - 1).alias("slot"))


def balanced_shards(spark: SparkSession, base_dir: str, shards: int = 16) -> DataFrame:
    """The shard and slot of every document after the table's files are levelled to equal bytes."""
    ws = Workspace(spark, "sharding")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    layout = reshard(ws, read_documents(spark, base_dir).select("doc_id", "text"), size, shards)
    text_crc32 = F.crc32(F.coalesce("text", F.lit("")))
    rows = ws.save(layout.rows().select("doc_id", size.alias("size"), text_crc32.alias("text_crc32"), "shard"), "placed")
    return number_rows(rows, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
