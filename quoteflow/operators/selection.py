"""Exact order statistics and frequent items without funnelling a group into one task.

``kth_smallest`` finds an exact order statistic (such as the lower median)
per group in two passes. A mergeable quantile sketch (``percentile_approx``)
brackets the wanted rank within a narrow value range; exact counts below the
range and a sort of the few values inside it then give the answer. A sort of
a whole group never happens, however large the group is.

``heavy_hitters`` finds frequent items in one pass with per-partition
Misra-Gries summaries that Spark merges by key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.session import materialize


def kth_smallest(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fraction: float,
    alias: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values) and ``alias``, the
    ceil(fraction * n)-th smallest value (the lower median for 0.5).

    Exact. Groups with no non-null value are not returned.
    """
    margin = 4.0 / accuracy
    lo_q, hi_q = max(0.0, fraction - margin), min(1.0, fraction + margin)
    # Both passes read this narrow table, so it is computed once and kept in
    # the shared checkpoint folder instead of being recomputed per pass.
    vals = materialize(df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v")))
    stats = vals.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx("_v", [lo_q, hi_q], accuracy).alias("_br"),
    ).select(
        *keys, "n",
        F.greatest(F.ceil(F.col("n") * F.lit(fraction)), F.lit(1)).cast("long").alias("_k"),
        F.col("_br")[0].alias("_lo"), F.col("_br")[1].alias("_hi"),
    )
    tagged = vals.join(stats, list(keys), "inner")
    counts = tagged.groupBy(*keys).agg(
        F.count(F.when(F.col("_v") < F.col("_lo"), 1)).alias("_below"),
        F.count(F.when((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")), 1)).alias("_inside"),
    )
    plan = stats.join(counts, list(keys), "inner").withColumn("_r", F.col("_k") - F.col("_below"))
    bracketed = plan.where((F.col("_r") >= 1) & (F.col("_r") <= F.col("_inside")))
    # Normal path: rank only the values inside the bracket.
    inside = (tagged.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
              .join(bracketed.select(*keys, "_r"), list(keys), "inner"))
    w = Window.partitionBy(*keys).orderBy("_v")
    picked = (inside.withColumn("_pos", F.row_number().over(w))
              .where(F.col("_pos") == F.col("_r"))
              .select(*keys, F.col("_v").alias(alias)))
    # Safety net: a group the sketch failed to bracket is ranked in full.
    missed = plan.where(~((F.col("_r") >= 1) & (F.col("_r") <= F.col("_inside")))).select(*keys, "_k")
    full = (vals.join(missed, list(keys), "inner")
            .withColumn("_pos", F.row_number().over(w))
            .where(F.col("_pos") == F.col("_k"))
            .select(*keys, F.col("_v").alias(alias)))
    answers = picked.unionByName(full)
    return stats.select(*keys, "n").join(answers, list(keys), "inner")


def heavy_hitters(df: DataFrame, item: str, support: float, slack: float,
                  capacity: int = 2_000) -> DataFrame:
    """Items whose count is at least ``support`` * n, with approximate counts.

    One pass over ``df``: each partition keeps at most ``capacity`` counters
    (a Misra-Gries summary; each count is under by at most n_part/(capacity+1)),
    and the summaries are merged by summing per item. Every item with a true
    count of at least ``support`` * n is returned; any item returned has a true
    count of at least (``support`` - ``slack``) * n, given capacity + 1 >= 1/slack.
    Null items are ignored. Returns (item, approx_count).
    """
    if capacity + 1 < 1.0 / slack:
        raise ValueError("capacity too small for the requested slack")
    err = 1.0 / (capacity + 1)

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            col = pdf[item].dropna()
            total += len(col)
            counts = counts.add(col.value_counts(), fill_value=0)
            if len(counts) > capacity:
                # Misra-Gries step: subtract the (capacity+1)-th largest count.
                top = counts.sort_values(ascending=False)
                kept = top.iloc[:capacity] - top.iloc[capacity]
                counts = kept[kept > 0]
        rows = pd.DataFrame({"item": counts.index.astype(str), "cnt": counts.values.astype("int64"), "n": 0})
        yield pd.concat([rows, pd.DataFrame({"item": [None], "cnt": [0], "n": [total]})], ignore_index=True)

    summaries = df.select(item).mapInPandas(summarize, "item string, cnt long, n long")
    merged = summaries.groupBy("item").agg(F.sum("cnt").alias("approx_count"), F.sum("n").alias("n"))
    # The merged summary holds at most partitions * capacity rows: a bounded
    # table, so the total is spread to its rows with an unpartitioned window.
    total = F.sum("n").over(Window.partitionBy())
    return (merged.withColumn("_total", total)
            .where(F.col("item").isNotNull() & (F.col("approx_count") >= (F.lit(support) - F.lit(err)) * F.col("_total")))
            .select(F.col("item").alias(item), F.col("approx_count").cast("long").alias("approx_count")))

