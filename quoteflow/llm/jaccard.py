"""Exact Jaccard links between shingle sets, for ``components.link_buckets``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class JaccardSets:
    """Sets (node, set) of distinct hashes; two are linked if their Jaccard similarity reaches ``similarity``."""

    def __init__(self, sets: DataFrame, similarity: float) -> None:
        self.sets, self.similarity = sets, similarity

    def verify(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets are linked."""
        left, right = (self.sets.select(F.col("node").alias(x), F.col("set").alias(f"set_{x}")) for x in "ab")
        sizes = F.size("set_a"), F.size("set_b")
        both = pairs.join(left, "a").join(right, "b").where(F.least(*sizes) >= self.similarity * F.greatest(*sizes) - 1e-6)
        # common / (a + b - common) >= similarity, with the shared shingles counted once
        common = F.size(F.array_intersect("set_a", "set_b"))
        return both.where(common * (1 + self.similarity) >= self.similarity * (sizes[0] + sizes[1]) - 1e-6).select("a", "b")

    def across(self, members: DataFrame) -> DataFrame:
        """Pairs (a, b) of ``members`` (node, part) that lie in different parts and may be linked; no linked pair is left out.

        Texts around one common passage share buckets without being similar,
        so pairs come from rare hashes instead. With the hashes of all sets in
        one order, two linked sets share one of the first ``n - similarity * n
        + 1`` of each, n being a set's size. The order begins with hashes found
        in a single part, which make no pairs, and goes on with the rarest. Where
        the first shared hash stands bounds what two sets can still share.
        """
        sets = members.select("node", "part").distinct().join(self.sets, "node")
        hashes = sets.select("node", "part", F.size("set").alias("n"), F.explode("set").alias("hash"))
        spread = hashes.groupBy("hash").agg(F.min("part").alias("least"), F.max("part").alias("most"), F.count("*").alias("sets"))
        between = hashes.join(spread.where("least < most").select("hash", "sets"), "hash")
        rare = between.groupBy("node", "part", "n").agg(F.array_sort(F.collect_list(F.struct("sets", "hash"))).alias("rare"))
        first = F.size("rare") + 1 - F.ceil(self.similarity * F.col("n") - 1e-6).cast("int")
        dealt = rare.where(first > 0).select("node", "part", "n", F.size("rare").alias("size"), F.posexplode(F.slice("rare", F.lit(1), first)).alias("place", "at"))
        dealt = dealt.select("node", "part", "n", (F.col("size") - F.col("place")).alias("left"), F.col("at.hash").alias("hash"))
        left, right = (dealt.select("hash", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "part", "n", "left")]) for x in "ab")
        enough = F.least("left_a", "left_b") * (1 + self.similarity) >= self.similarity * (F.col("n_a") + F.col("n_b")) - 1e-6
        return left.join(right, "hash").where((F.col("part_a") < F.col("part_b")) & enough).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
