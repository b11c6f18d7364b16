"""How quality filters overlap: what each removes in every order, and its fair share of all removals.

All orders of the filters are paths through the lattice of their subsets, from
no filter applied to all. A document is removed on the edge at which the first
of its failing filters is applied, so the counts on the edges, few whatever the
number of orders, hold the answer for every order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import permutations
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import Workspace, read_documents


@dataclass(frozen=True)
class Filter:
    """A named filter; ``fails`` is true for the texts that it removes."""

    name: str
    fails: Column


def word_list(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def text_filters(text: Column, words: Column) -> list[Filter]:
    """Filters on a text alone: too short, repetitive, shouting, and full of symbols."""
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        Filter("A", F.size(words) < 100),
        Filter("B", 100 * F.size(F.array_distinct(words)) < 80 * F.size(words)),
        Filter("C", 100 * capitals > 10 * F.char_length(text)),
        Filter("D", text.rlike("[#$%&*|]")),
    ]


REPEATED = "E"  # the name of the filter that removes later copies of a text


def lattice_edges(filters: int) -> Iterator[tuple[int, int, int]]:
    """Edges (state, bit of the filter applied, orders through the edge) of the subset lattice.

    A forward pass counts the orders that reach each state, a backward pass
    those that lead from it to the end; an edge lies on the product of both.
    """
    full, bits = (1 << filters) - 1, [1 << f for f in range(filters)]
    reach, leave = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for bit in bits:
            if not state & bit:
                reach[state | bit] += reach[state]
    for state in range(full, -1, -1):
        for bit in bits:
            if not state & bit:
                leave[state] += leave[state | bit]
    return ((s, bit, reach[s] * leave[s | bit]) for s in range(full + 1) for bit in bits if not s & bit)


def failing_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, good, toxic) of every document; ``fails`` has a bit for each filter that removes it, in order of name.

    Copies are found by the texts' digests: all but those with a text's smallest
    doc_id are repeated. A row without doc_id is never a repeated one, and its text repeats no other.
    """
    ws = Workspace(docs.sparkSession, "filter-audit")
    text = F.coalesce("text", F.lit(""))
    staged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), F.inline(F.array(F.struct(text.alias("body"), word_list(text).alias("words")))))
    bits = [F.when(f.fails, 1 << i).otherwise(0) for i, f in enumerate(text_filters(F.col("body"), F.col("words")))]
    rows = ws.save(staged.select("doc_id", "part", "digest", reduce(add, bits).alias("fails")), "rows")
    # Joined on the id too, since a text shared by very many rows would meet in one task otherwise.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    repeated = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << len(bits)).otherwise(0)
    known = rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    return known.select("part", (F.col("fails") + repeated).alias("fails"), *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])


def audit_orders(failing: DataFrame, names: str) -> DataFrame:
    """Removals at each step of every order of the filters, per part.

    ``failing`` has a row per document: its part, the bits of the filters it
    fails, and whether it is good and toxic. ``names`` holds a letter per filter.
    The result has a row per part, filter_order and step, with the documents
    kept after the step, removed in it, redundant (failing its filter but
    removed before), failing its filter only, good and toxic ones removed, and
    shapley: what its filter removes, summed over all orders. An empty table
    gives no rows.
    """
    spark = failing.sparkSession
    groups = failing.groupBy("part", "fails").agg(F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # At most 2^filters groups a part from here on, however many documents there are.
    edges = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("state", "bit", "orders"), e)]) for e in lattice_edges(len(names))])
    on_edges = groups.select("*", F.inline(edges))
    fails, passed = F.col("fails").bitwiseAND(F.col("bit")) != 0, F.col("fails").bitwiseAND(F.col("state")) == 0

    def total(column: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(column)).otherwise(0))

    loads = on_edges.groupBy("part", "state", "bit", "orders").agg(
        total("docs", passed & ~fails).alias("kept"),
        total("docs", passed & fails).alias("removed"),
        total("docs", ~passed & fails).alias("redundant"),
        total("docs", F.col("fails") == F.col("bit")).alias("unique_fails"),
        total("good", passed & fails).alias("good_lost"),
        total("toxic", passed & fails).alias("toxic_lost"),
    )
    loads = loads.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "bit")))
    steps = [("".join(names[f] for f in order), step + 1, sum(1 << g for g in order[:step]), 1 << f) for order in permutations(range(len(names))) for step, f in enumerate(order)]
    paths = spark.createDataFrame(steps, "filter_order string, step int, state int, bit int")
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return loads.join(F.broadcast(paths), ["state", "bit"]).select("part", "filter_order", "step", *counts)


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in all 120 orders."""
    docs, labels = read_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet")
    return audit_orders(failing_filters(docs, labels), "ABCD" + REPEATED)
