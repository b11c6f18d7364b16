"""Distributed union-find: links to connected components, and buckets to links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import Workspace


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    sides = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
    least = sides.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return sides.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    inner = links.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return inner.union(least.select("hi", F.col("m").alias("lo"))).distinct()


def connected_components(ws: Workspace, links: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node reachable.

    Alternates large-star and small-star steps until the links stop changing,
    which takes a number of steps logarithmic in practice. Each step shuffles
    pairs of integers, aggregates before it shuffles, and is saved.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    before, step = None, 0
    while True:
        seen = Observation()
        sums = F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("sum")
        stars = _small_star(_large_star(links)) if step else links
        links = ws.save(stars.observe(seen, *sums), f"{name}-{step}")
        if step:
            ws.drop(f"{name}-{step - 1}")
        if seen.get == before or seen.get["n"] == 0:
            break
        before, step = seen.get, step + 1
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def shared_buckets(ws: Workspace, members: DataFrame) -> DataFrame:
    """The saved rows (bucket, node and others) of the buckets that hold two nodes or more.

    The rows are dealt and sorted by bucket once, for counting and for choosing.
    """
    bucket = Window.partitionBy("bucket")
    ends = members.withColumn("least", F.min("node").over(bucket)).withColumn("most", F.max("node").over(bucket))
    return ws.save(ends.where("least < most").drop("least", "most").distinct(), "shared")


def pairs_across(members: DataFrame, alike: Callable[[str, str], Column] | None = None) -> DataFrame:
    """The pairs (a, b) of ``members`` (bucket, node, part) that share a bucket, lie in different parts and may be ``alike`` by their marks."""
    marks = ["mark"] if alike else []
    left, right = (members.select("bucket", F.col("node").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("part", *marks)]) for x in "ab")
    near = alike("mark_a", "mark_b") if alike else F.lit(True)
    return left.join(right, "bucket").where((F.col("part_a") < F.col("part_b")) & near).select("a", "b")


def link_buckets(
    ws: Workspace,
    shared: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    across: Callable[[DataFrame], DataFrame] | None = None,
    pivots: int = 8,
    alike: Callable[[str, str], Column] | None = None,
    listed: int = 1_000,
) -> DataFrame:
    """(node, component) for the nodes that ``verify`` links inside ``shared_buckets``.

    ``verify`` takes candidate pairs (a, b) and keeps the true links. First
    every node of a bucket is compared with ``pivots`` of its nodes, at a cost
    linear in the bucket's size; this joins large groups of near copies. Half
    of the pivots are the nodes of least size, as a short text is often what
    the longer ones share. Then the pairs that share a bucket and still lie in
    different components are compared, so no link between components is lost,
    while the pairs inside a joined group are never listed. ``across`` may take
    the members of these buckets and list fewer pairs, if it keeps all links.

    With ``alike``, ``shared`` has a column ``mark``: most pairs that are no
    links are then told by their marks inside the bucket and never sent to
    ``verify``, and only buckets of more than ``listed`` nodes need ``across``.
    """
    marks = ["mark"] if alike else []
    bucket = Window.partitionBy("bucket")
    small = F.row_number().over(bucket.orderBy("size", "node")) > pivots // 2
    rank = F.row_number().over(bucket.orderBy("large", "node"))
    ranked = shared.withColumn("large", small).withColumn("rank", rank)
    # Every row gets its bucket's pivots where it is, so that the rows are dealt by bucket once.
    pivot = F.when(F.col("rank") <= pivots, F.struct("node", *marks))
    stars = ranked.withColumn("pivots", F.collect_list(pivot).over(bucket)).select("node", *marks, F.explode("pivots").alias("pivot"))
    near = alike("mark", "pivot.mark") if alike else F.lit(True)
    stars = stars.where((F.col("node") != F.col("pivot.node")) & near)
    stars = stars.select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b"))
    first = connected_components(ws, ws.save(verify(stars.distinct()), "stars"), "first")

    labelled = shared.join(first, "node", "left").select("bucket", "node", *marks, F.coalesce("component", "node").alias("part"))
    labelled = ws.save(labelled, "labelled")
    ws.drop("shared", "stars")
    parts = labelled.groupBy("bucket").agg(F.min("part").alias("least"), F.max("part").alias("most"), F.count("*").alias("n"))
    # Buckets of up to pivots + 1 nodes have been compared in full.
    mixed = labelled.join(parts.where(f"least < most and n > {pivots + 1}").select("bucket", "n"), "bucket")
    if alike:
        rest = pairs_across(mixed.where(F.col("n") <= listed), alike)
        large = mixed.where(F.col("n") > listed)
        if not large.isEmpty():
            rest = rest.union((across or pairs_across)(large))
    else:
        rest = (across or pairs_across)(mixed)
    rest = rest.distinct()
    more = ws.save(verify(rest).union(first.select("node", "component")), "links")
    result = connected_components(ws, more, "second")
    ws.drop("labelled", "links")
    return result
