"""Ordered scans per key that stay parallel when one key is hot.

A window partitioned by the key alone sends every row of a hot key (one token
may carry a third of all quotes) to a single task. These operators cut the
order into slices of about equally many rows and run the window per (key,
slice), so that a burst of one key is spread as well. What a slice needs from
earlier slices comes from a small summary table with one row per (key, slice).
The summary is scanned per key, then joined back on (key, slice), the same
keys the row window was shuffled on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.session import materialize

SLICE = "_slice"


def with_slices(rows: DataFrame, order: str, slices: int | None = None) -> DataFrame:
    """``rows`` with the slice (``_slice``, ascending) of the numeric column ``order``; null where it is null.

    Slices hold about equally many rows each, however dense the order is in
    places; only rows with one and the same value cannot be parted. There are
    as many as shuffle partitions by default. ``rows`` are read once more to
    find the cuts, so pass a saved table.
    """
    slices = max(2, slices or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = sorted(set(rows.approxQuantile(order, [i / slices for i in range(1, slices)], 0.25 / slices)))
    if not cuts:
        return rows.withColumn(SLICE, F.lit(None).cast("int"))
    ends = [-float("inf"), *cuts, float("inf")]
    sliced = Bucketizer(splits=ends, inputCol=order, outputCol=SLICE, handleInvalid="keep").transform(rows)
    return sliced.withColumn(SLICE, F.when(F.col(order).isNotNull(), F.col(SLICE).cast("int")))


def _sliced(df: DataFrame, keys: Sequence[str], order: str, slices: int | None) -> DataFrame:
    """Rows with non-null keys and order, written once to the shared
    checkpoint folder: the cuts, the row scan and the summary all read it, so
    whatever produced ``df`` (typically a JSON decode) runs once. Pass only
    the columns the scan needs."""
    return with_slices(materialize(df.dropna(subset=[*keys, order])), order, slices)


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "prev_",
    slices: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``order`` and ``carry``: the values of
    the row just before this one in ascending ``order`` within ``keys``.

    ``order`` starts with a numeric column. The first row of a key gets nulls.
    Rows without a key or that column are left out.
    """
    cols = [*order, *carry]
    staged = _sliced(df, keys, order[0], slices)
    w_row = Window.partitionBy(*keys, SLICE).orderBy(*order)
    rec = F.struct(*[F.col(c) for c in cols])
    with_prev = staged.withColumn("_prev_in", F.lag(rec).over(w_row))
    # The summary aggregates the window's output (it reads ``_prev_in``), which
    # is already partitioned by (keys, slice): no extra shuffle of the rows.
    tagged = F.struct(rec.alias("r"), F.col("_prev_in").isNull().alias("_first"))
    summary = with_prev.groupBy(*keys, SLICE).agg(F.max(tagged).getField("r").alias("_last"))
    w_slice = Window.partitionBy(*keys).orderBy(SLICE)
    carry_in = summary.select(*keys, SLICE, F.lag("_last").over(w_slice).alias("_prev_slice"))
    joined = with_prev.join(carry_in, [*keys, SLICE], "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_slice"))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[prev.getField(c).alias(prefix + c) for c in cols],
    )


def running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    alias: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``alias``: the largest ``value`` among rows strictly before this one
    in ``order`` within ``keys`` (null for the first row). Rows must be unique
    in (keys, order), and ``order`` starts with a numeric column. Rows without a key or that column are left out.
    """
    staged = _sliced(df, keys, order[0], slices)
    w_row = Window.partitionBy(*keys, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_run = staged.withColumn("_max_in", F.max(value).over(w_row))
    # Slice maximum from the window's output (see ``previous_in_order``).
    summary = with_run.groupBy(*keys, SLICE).agg(
        F.max(F.greatest(F.col("_max_in"), F.col(value))).alias("_slice_max"))
    w_slice = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = summary.select(*keys, SLICE, F.max("_slice_max").over(w_slice).alias("_max_before"))
    joined = with_run.join(carry_in, [*keys, SLICE], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.greatest(F.col("_max_in"), F.col("_max_before")).alias(alias),
    )
