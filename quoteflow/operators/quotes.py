"""Price analytics over typed coin quotes: usable quotes, latest prices,
minute bars, grids, spreads, volatility, smoothing and jumps.

All of them start from *usable quotes*: accepted rows with a token symbol and
a finite USD price above 0, each source record (partition, offset) once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions import utc_date_of_millis, utc_floor_millis
from quoteflow.operators.sequence import SLICE, previous_in_order, with_slices
from quoteflow.session import materialize

POSITION = ("kafka_partition", "kafka_offset")
MINUTE_MS = 60_000


def finite_positive(c: Column) -> Column:
    """Finite and above 0 (NaN sorts above every number in Spark, so test it)."""
    return c.isNotNull() & ~F.isnan(c) & (c > 0) & (c < F.lit(float("inf")))


def usable_quotes(accepted: DataFrame) -> DataFrame:
    """Accepted coin rows with a token and a finite positive USD price, each
    (partition, offset) once. Filtering first keeps the dedup shuffle small."""
    return (accepted.where(F.col("token_symbol").isNotNull() & finite_positive(F.col("coin2usd")))
            .dropDuplicates(list(POSITION)))


def latest_by_key(df: DataFrame, key: str, order: list[str], payload: list[str], count_alias: str) -> DataFrame:
    """One row per ``key``: ``payload`` of the row with the largest ``order``
    tuple, plus the key's row count. A partial (map-side) aggregate, so a hot
    key costs no more than any other."""
    rec = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_p_{c}") for c in payload])
    agg = df.groupBy(key).agg(F.max(rec).alias("_m"), F.count("*").alias(count_alias))
    out = [F.col(key)]
    for c in payload:
        src = f"_p_{c}"
        out.append(F.col("_m").getField(src).alias(c))
    return agg.select(*out, count_alias)


def merge_latest(current: DataFrame, batch: DataFrame, key: str, order: list[str], count_col: str) -> DataFrame:
    """Upsert ``batch`` latest-rows into ``current`` (same columns): per key the
    row with the larger ``order`` tuple wins, and counts add up. The result does
    not depend on the order in which batches are merged."""
    cols = current.columns
    payload = [c for c in cols if c not in (key, count_col)]
    both = current.unionByName(batch)
    rec = F.struct(*[F.col(c).alias(f"_o_{c}") for c in order], *[F.col(c) for c in payload])
    merged = both.groupBy(key).agg(F.max(rec).alias("_m"), F.sum(count_col).alias(count_col))
    return merged.select(*[F.col(key) if c == key else F.col(count_col) if c == count_col
                           else F.col("_m").getField(c).alias(c) for c in cols])


def minute_bars(quotes: DataFrame) -> DataFrame:
    """OHLC bars per token and UTC minute from usable quotes.

    Open is the quote with the smallest (ts, partition, offset), close the one
    with the largest. One shuffle on (token, minute): a hot token spreads over
    its minutes, and min/max of structs aggregate map-side.
    """
    rec = F.struct("ts", *POSITION, "coin2usd")
    return (quotes.withColumn("minute", utc_floor_millis(F.col("ts"), MINUTE_MS))
            .groupBy("token_symbol", "minute")
            .agg(F.min(rec).alias("_o"), F.max("coin2usd").alias("high"), F.min("coin2usd").alias("low"),
                 F.max(rec).alias("_c"), F.count("*").alias("ticks"))
            .select("token_symbol", "minute", F.col("_o.coin2usd").alias("open"), "high", "low",
                    F.col("_c.coin2usd").alias("close"), "ticks"))


def minute_grid_ffill(bars: DataFrame) -> DataFrame:
    """One row per token and whole minute from its first to its last bar, with
    the last known close carried forward (``filled`` marks minutes without a bar).

    Each bar covers the minutes up to the token's next bar, so the grid is
    produced by expanding bars, with no join: one window per token over its
    bars (at most one per minute of the span, whatever the quote volume) gives
    the next bar's minute.
    """
    w = Window.partitionBy("token_symbol").orderBy("minute")
    nxt = F.lead("minute").over(w)
    runs = bars.select("token_symbol", "minute", "close",
                       F.coalesce(nxt - F.expr("INTERVAL 1 MINUTE"), F.col("minute")).alias("_until"))
    return runs.select(
        "token_symbol",
        F.explode(F.sequence("minute", "_until", F.expr("INTERVAL 1 MINUTE"))).alias("_m"),
        "minute", "close",
    ).select("token_symbol", F.col("_m").alias("minute"), F.col("close").alias("price"),
             (F.col("_m") != F.col("minute")).alias("filled"))


def cross_source_spread(quotes: DataFrame) -> DataFrame:
    """Per token and minute quoted by two or more sources: the spread between
    the lowest and highest per-source mean price, relative to the lowest."""
    per_source = (quotes.where(F.col("data_source").isNotNull())
                  .withColumn("minute", utc_floor_millis(F.col("ts"), MINUTE_MS))
                  .groupBy("token_symbol", "minute", "data_source")
                  .agg(F.avg("coin2usd").alias("_mean")))
    return (per_source.groupBy("token_symbol", "minute")
            .agg(F.count("*").alias("sources"), F.min("_mean").alias("low"), F.max("_mean").alias("high"))
            .where(F.col("sources") >= 2)
            .withColumn("spread", (F.col("high") - F.col("low")) / F.col("low")))


def daily_volatility(bars: DataFrame) -> DataFrame:
    """Sample standard deviation of log returns between consecutive minute
    closes of the same token and UTC day (days with two or more returns).
    The window is per (token, day): at most 1,440 bars."""
    day = utc_date_of_millis(F.unix_millis("minute"))
    w = Window.partitionBy("token_symbol", "day").orderBy("minute")
    rets = (bars.withColumn("day", day)
            .withColumn("_r", F.log(F.col("close") / F.lag("close").over(w))))
    return (rets.where(F.col("_r").isNotNull())
            .groupBy("token_symbol", "day")
            .agg(F.count("*").alias("returns"), F.stddev_samp("_r").alias("volatility"))
            .where(F.col("returns") >= 2))


def restated_closes(rows: DataFrame) -> DataFrame:
    """Per token and UTC day, the close as known at the day's end beside the final one, where late quotes changed it.

    ``rows`` are accepted quotes with their arrival as ``kafka_time``. A close
    is the quote with the largest (ts, partition, offset); the known one is
    chosen among those that had arrived by midnight. Both come from one
    aggregate, and repeated records change neither.
    """
    day = utc_date_of_millis(F.col("ts"))
    midnight = (F.unix_date(day).cast("long") + 1) * 86_400_000
    quote = F.struct("ts", *POSITION, "coin2usd")
    closes = (rows.where(F.col("token_symbol").isNotNull() & finite_positive(F.col("coin2usd")))
              .groupBy("token_symbol", day.alias("day"))
              .agg(F.max(F.when(F.unix_millis("kafka_time") < midnight, quote)).alias("known"), F.max(quote).alias("final")))
    return (closes.where(~F.col("known.coin2usd").eqNullSafe(F.col("final.coin2usd")))
            .select("token_symbol", "day", F.col("known.ts").alias("known_ts"), F.col("known.coin2usd").alias("known_usd"),
                    F.col("final.ts").alias("final_ts"), F.col("final.coin2usd").alias("final_usd"),
                    (F.col("final.coin2usd") / F.col("known.coin2usd") - 1).alias("change")))


def reference_prices(rows: DataFrame, unify: Callable[[str], Column]) -> DataFrame:
    """One price per token and minute: the lower median of the sources' latest prices in it.

    ``unify`` makes one token of the spellings of a symbol. Each source has one
    vote, however often it quotes; rows without a source are one source
    together. Among three or more sources a wild one never sets the price.
    """
    newest = F.max(F.struct("ts", "coin2usd")).alias("quote")
    spelled = (rows.where(F.col("token_symbol").isNotNull() & finite_positive(F.col("coin2usd")))
               .groupBy("token_symbol", utc_floor_millis(F.col("ts"), MINUTE_MS).alias("minute"), "data_source").agg(newest))
    votes = (spelled.select(unify("token_symbol").alias("token"), "minute", "data_source", "quote.*")
             .groupBy("token", "minute", "data_source").agg(newest).withColumn("usd", F.col("quote.coin2usd")))
    return (votes.groupBy("token", "minute")
            .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY usd)").alias("price"), F.count("*").alias("sources"),
                 F.min("usd").alias("low"), F.max("usd").alias("high")))


def price_jumps(quotes: DataFrame, factor: float = 1.5) -> DataFrame:
    """Consecutive quotes of a token whose USD price moves up or down by more
    than ``factor``. The previous quote comes from a scan in slices of the time."""
    narrow = quotes.select("token_symbol", *POSITION, "ts", "coin2usd")
    with_prev = previous_in_order(narrow, ["token_symbol"], ["ts", *POSITION], ["coin2usd"])
    ratio = F.col("coin2usd") / F.col("prev_coin2usd")
    return (with_prev.where(F.col("prev_coin2usd").isNotNull()
                            & ((F.col("coin2usd") > F.col("prev_coin2usd") * factor)
                               | (F.col("coin2usd") < F.col("prev_coin2usd") / factor)))
            .select("token_symbol", *POSITION, "ts", "prev_ts", F.col("prev_coin2usd").alias("prev_usd"),
                    "coin2usd", ratio.alias("ratio")))


def feed_gaps(rows: DataFrame, gap_ms: int = 900_000) -> DataFrame:
    """Stretches longer than ``gap_ms`` between consecutive distinct quote times of a token."""
    times = rows.where(F.col("token_symbol").isNotNull() & F.col("ts").isNotNull()).select("token_symbol", "ts").distinct()
    with_prev = previous_in_order(times, ["token_symbol"], ["ts"], [])
    return (with_prev.where(F.col("prev_ts").isNotNull() & (F.col("ts") - F.col("prev_ts") > gap_ms))
            .select("token_symbol", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    (F.col("ts") - F.col("prev_ts")).alias("gap_ms")))


def ewma(quotes: DataFrame, alpha: float = 0.1, slices: int | None = None,
         partitions: int | None = None) -> DataFrame:
    """Exponentially smoothed price per token in (ts, partition, offset) order:
    s_1 = p_1, s_k = alpha * p_k + (1 - alpha) * s_(k-1).

    The recurrence is linear, so it is split by (token, time slice). Rows are
    hash-partitioned by (token, slice), so a hot token is spread over its
    slices, and sorted; one vectorised pass per partition (``mapInPandas``)
    smooths each slice from 0 and counts its rows. A second pass over the
    small (token, slice) summary gives each slice's starting value, and
    s = local + (1 - alpha)^j * start, j being the row's index in its slice.
    """
    decay = 1.0 - alpha
    n_parts = partitions or quotes.sparkSession.sparkContext.defaultParallelism
    staged = with_slices(materialize(quotes.select("token_symbol", *POSITION, "ts", "coin2usd")), "ts", slices)
    ordered = (staged.repartition(n_parts, "token_symbol", SLICE)
               .sortWithinPartitions("token_symbol", SLICE, "ts", *POSITION))
    local_schema = ("token_symbol string, kafka_partition int, kafka_offset long, ts long, "
                    "coin2usd double, _slice int, _local double, _j long")

    def smooth(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, acc, j = None, 0.0, 0
        for pdf in batches:
            toks, bks, prices = pdf["token_symbol"].tolist(), pdf[SLICE].tolist(), pdf["coin2usd"].tolist()
            local, idx = [0.0] * len(prices), [0] * len(prices)
            for i, (t, b, p) in enumerate(zip(toks, bks, prices)):
                if (t, b) != key:
                    key, acc, j = (t, b), 0.0, 0
                acc = alpha * p + decay * acc
                j += 1
                local[i], idx[i] = acc, j
            yield pdf.assign(_local=local, _j=idx)

    # Read twice below (summary and final join): materialise once.
    local = materialize(ordered.mapInPandas(smooth, local_schema))
    summary = local.groupBy("token_symbol", SLICE).agg(
        F.max(F.struct("_j", "_local")).alias("_end"),
        F.min(F.struct("ts", *POSITION, "coin2usd")).alias("_first"))
    flat = (summary.select("token_symbol", SLICE, F.col("_end._j").alias("_n"),
                           F.col("_end._local").alias("_end_local"), F.col("_first.coin2usd").alias("_first_usd"))
            .repartition(n_parts, "token_symbol").sortWithinPartitions("token_symbol", SLICE))

    def carry(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tok, start = None, 0.0
        for pdf in batches:
            starts = []
            for t, n, end, first in zip(pdf["token_symbol"].tolist(), pdf["_n"].tolist(),
                                        pdf["_end_local"].tolist(), pdf["_first_usd"].tolist()):
                if t != tok:
                    tok, start = t, first   # s_0 = p_1 makes s_1 = p_1
                starts.append(start)
                start = end + decay ** n * start
            yield pd.DataFrame({"token_symbol": pdf["token_symbol"], SLICE: pdf[SLICE], "_start": starts})

    starts = flat.mapInPandas(carry, "token_symbol string, _slice int, _start double")
    return (local.join(starts, ["token_symbol", SLICE], "inner")
            .select("token_symbol", *POSITION, "ts", "coin2usd",
                    (F.col("_local") + F.pow(F.lit(decay), F.col("_j")) * F.col("_start")).alias("ewma")))


__all__ = ["usable_quotes", "latest_by_key", "merge_latest", "minute_bars", "minute_grid_ffill",
           "cross_source_spread", "daily_volatility", "restated_closes", "reference_prices", "price_jumps", "feed_gaps", "ewma", "finite_positive",
           "POSITION", "utc_date_of_millis"]
