"""As-of lookup: for each probe row, the latest fact of the same key at or
before the probe time.

Spark has no as-of join, and a range join within a key would pair every probe
with every earlier fact. Instead, probes and facts are unioned and scanned in
time order: each probe takes the last fact seen. The scan runs per (key, time
slice), slices holding about equally many rows, so a hot key is spread over
many tasks. A probe whose slice has no earlier fact takes the last fact of the
nearest earlier slice from a (key, slice) summary table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.operators.sequence import SLICE, with_slices
from quoteflow.session import materialize

_KEY, _T, _KIND, _FACT = "_asof_key", "_asof_t", "_asof_kind", "_asof_fact"


def asof_lookup(
    probes: DataFrame,
    probe_key: str,
    probe_time: str,
    facts: DataFrame,
    fact_key: str,
    fact_time: str,
    fact_rank: Sequence[str],
    fact_values: Sequence[str],
    alias: str = "match",
    slices: int | None = None,
) -> DataFrame:
    """Add struct column ``alias`` to ``probes``: ``fact_time`` and ``fact_values``
    of the fact with the same key and the largest time not after the probe
    time; among facts at that time, the one with the largest ``fact_rank``.
    Null when no fact matches. Every probe row is kept, repeats included.
    """
    probe_cols = probes.columns
    fact_struct = F.struct(
        F.col(fact_time).alias("_t"),
        *[F.col(c).alias(f"_r{i}") for i, c in enumerate(fact_rank)],
        F.col(fact_time).alias(fact_time),
        *[F.col(c) for c in fact_values],
    )
    probe_struct = F.struct(*[F.col(c) for c in probe_cols])
    probe_type = probes.select(probe_struct.alias("_probe")).schema["_probe"].dataType
    fact_type = facts.select(fact_struct.alias(_FACT)).schema[_FACT].dataType
    fact_rows = facts.where(F.col(fact_key).isNotNull() & F.col(fact_time).isNotNull()).select(
        F.col(fact_key).alias(_KEY),
        F.col(fact_time).alias(_T),
        F.lit(0).alias(_KIND),
        fact_struct.alias(_FACT),
        F.lit(None).cast(probe_type).alias("_probe"),
    )
    # Each probe row travels whole in one struct, so the union has one schema.
    probe_rows = probes.select(
        F.col(probe_key).alias(_KEY),
        F.col(probe_time).alias(_T),
        F.lit(1).alias(_KIND),
        F.lit(None).cast(fact_type).alias(_FACT),
        probe_struct.alias("_probe"),
    )
    # Written once to the shared checkpoint folder: the cuts, the scan and the
    # summary all read it, so the inputs' upstream work runs once.
    both = with_slices(materialize(fact_rows.unionByName(probe_rows)), _T, slices)
    # Facts sort before probes at the same time, so a fact at the probe time matches.
    w_row = (Window.partitionBy(_KEY, SLICE).orderBy(_T, _KIND)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = both.withColumn("_in_slice", F.max(_FACT).over(w_row))
    # The per-slice summary is taken from the scan's output, already
    # partitioned by (key, slice), so the input is shuffled and read once.
    # max(struct) orders by time first, then rank: the latest fact wins.
    summary = scanned.groupBy(_KEY, SLICE).agg(F.max("_in_slice").alias("_slice_last"))
    w_s = Window.partitionBy(_KEY).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(_KEY, SLICE, F.max("_slice_last").over(w_s).alias("_before"))
    matched = (scanned.where(F.col(_KIND) == 1)
               .join(carry, [_KEY, SLICE], "left")
               .select("_probe", F.coalesce("_in_slice", "_before").alias("_m")))
    out_fields = [fact_time, *fact_values]
    return matched.select(
        *[F.col("_probe").getField(c).alias(c) for c in probe_cols],
        F.when(F.col("_m").isNotNull(), F.struct(*[F.col("_m").getField(c).alias(c) for c in out_fields])).alias(alias),
    )
