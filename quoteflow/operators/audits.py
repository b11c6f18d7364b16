"""Feed-health audits: reconciliation, lateness, drift, odd text and skew."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.feeds import REJECT_REASONS, FeedSpec
from quoteflow.functions import JSON_OPTIONS, utc_date_of_millis, utc_date_of_timestamp
from quoteflow.operators.quotes import POSITION
from quoteflow.operators.selection import kth_smallest
from quoteflow.operators.sequence import running_max_before


def reconciliation(decoded: DataFrame, feed: str) -> DataFrame:
    """Per UTC day of arrival: records read, accepted, and rejected per reason."""
    reason = F.col("reject_reason")
    return (decoded.withColumn("day", utc_date_of_timestamp(F.col("kafka_time")))
            .groupBy("day")
            .agg(F.count("*").alias("records"),
                 F.count(F.when(reason.isNull(), 1)).alias("accepted"),
                 *[F.count(F.when(reason == r, 1)).alias(r) for r in REJECT_REASONS])
            .select(F.lit(feed).alias("feed"), "day", "records", "accepted", *REJECT_REASONS))


def late_rows(accepted: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per partition, in offset order: how far each row's quote time trails the
    newest quote time at smaller offsets. A topic partition can hold a large
    share of all records, so the running maximum is computed per (partition,
    offset range) and carried across ranges from a small summary."""
    rows = accepted.dropDuplicates(list(POSITION)).select(*POSITION, "ts")
    run = running_max_before(rows, ["kafka_partition"], ["kafka_offset"], "ts", "_newest_before")
    lag = F.greatest(F.coalesce(F.col("_newest_before") - F.col("ts"), F.lit(0)), F.lit(0))
    return (run.withColumn("_lag", lag)
            .groupBy("kafka_partition")
            .agg(F.count("*").alias("rows"),
                 F.count(F.when(F.col("_lag") > late_ms, 1)).alias("late_rows"),
                 F.max("_lag").cast("long").alias("max_lag_ms"))
            .withColumn("late_share", F.col("late_rows") / F.col("rows")))


def zero_price_audit(decoded: DataFrame) -> DataFrame:
    """Per token and date text: accepted rows, prices defaulted to 0.0 (key absent,
    JSON null, or a null token) and prices that were a genuine 0."""
    acc = decoded.where(F.col("reject_reason").isNull())

    def raw(name: str) -> Column:
        return F.regexp_replace(F.col("_msg").getField(name), ",", "")

    def defaulted(name: str) -> Column:
        return F.count(F.when(raw(name).isNull() | raw(name).isin("", "null", "NULL"), 1))

    def zero(name: str) -> Column:
        return F.count(F.when(~(raw(name).isNull() | raw(name).isin("", "null", "NULL")) & (F.col(name) == 0), 1))

    return (acc.groupBy("token_symbol", "date")
            .agg(F.count("*").alias("rows"),
                 defaulted("coin2usd").alias("defaulted_usd"), zero("coin2usd").alias("zero_usd"),
                 defaulted("coin2rmb").alias("defaulted_rmb"), zero("coin2rmb").alias("zero_rmb")))


def unknown_keys(decoded: DataFrame, spec: FeedSpec, feed: str, value_col: str = "value") -> DataFrame:
    """Top-level keys outside the record schema, per UTC day of arrival, in
    messages that are one JSON object; ``case_variant`` flags keys equal to a
    known field when case is ignored."""
    objects = decoded.where(F.col("reject_reason").isNull() | (F.col("reject_reason") != "malformed_json"))
    as_map = F.from_json(F.col(value_col), T.MapType(T.StringType(), T.StringType()),
                         {k: v for k, v in JSON_OPTIONS.items() if k not in ("columnNameOfCorruptRecord",)})
    known = [F.lit(k) for k in spec.fields]
    lowered = [F.lit(k.lower()) for k in spec.fields]
    keys = (objects.select(utc_date_of_timestamp(F.col("kafka_time")).alias("day"),
                           F.explode(F.array_distinct(F.map_keys(as_map))).alias("key_name"))
            .where(~F.col("key_name").isin(*known)))
    return (keys.groupBy("day", "key_name").agg(F.count("*").alias("messages"))
            .select(F.lit(feed).alias("feed"), "day", "key_name", "messages",
                    F.lower("key_name").isin(*lowered).alias("case_variant")))


def regular_time_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of epoch milliseconds in UTC, session-independent."""
    ms_of_day = F.pmod(ts, F.lit(86_400_000))
    hh = F.lpad(F.floor(ms_of_day / 3_600_000).cast("string"), 2, "0")
    mi = F.lpad(F.floor(F.pmod(ms_of_day, F.lit(3_600_000)) / 60_000).cast("string"), 2, "0")
    ss = F.lpad(F.floor(F.pmod(ms_of_day, F.lit(60_000)) / 1_000).cast("string"), 2, "0")
    return F.concat(F.date_format(utc_date_of_millis(ts), "yyyy-MM-dd"), F.lit(" "), hh, F.lit(":"), mi, F.lit(":"), ss)


def time_text_anomalies(accepted: DataFrame) -> DataFrame:
    """Accepted rows whose quote-time text needed leniency (not exactly a real
    ``yyyy-MM-dd HH:mm:ss``) or whose date text differs from the UTC date of ts."""
    utc_day = F.date_format(utc_date_of_millis(F.col("ts")), "yyyy-MM-dd")
    mismatch = ~F.col("date").eqNullSafe(utc_day)
    irregular = ~F.col("web_time").eqNullSafe(regular_time_text(F.col("ts")))
    return (accepted.where(mismatch | irregular)
            .select(*POSITION, "web_time", "date", "ts",
                    F.when(mismatch, F.lit("date_mismatch")).otherwise(F.lit("irregular_text")).alias("kind")))


@F.pandas_udf(T.StringType())
def canonical_symbol(symbols: pd.Series) -> pd.Series:
    """NFKC-normalised, trimmed, upper-cased symbol (vectorised over a batch)."""
    return symbols.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).strip().upper())


def symbol_variants(accepted: DataFrame, max_len: int = 32) -> DataFrame:
    """Token spellings that collapse to one canonical form. The Python step
    runs only on the distinct spellings (after a map-side count), never per row."""
    spellings = accepted.where(F.col("token_symbol").isNotNull()).groupBy("token_symbol").count()
    canon = spellings.withColumn("canonical", canonical_symbol("token_symbol"))
    return (canon.where(F.length("canonical") <= max_len)
            .groupBy("canonical")
            .agg(F.array_sort(F.collect_list("token_symbol")).alias("variants"), F.sum("count").alias("rows"))
            .where(F.size("variants") >= 2)
            .withColumn("rows", F.col("rows").cast("long")))


def key_mismatch(decoded_accepted: DataFrame) -> DataFrame:
    """Accepted records whose Kafka key differs from the token symbol inside."""
    return (decoded_accepted.where(F.col("msg_key").isNotNull()
                                   & (F.col("token_symbol").isNull() | (F.col("msg_key") != F.col("token_symbol"))))
            .select(*POSITION, "msg_key", "token_symbol"))


def partition_skew(records: DataFrame) -> DataFrame:
    """Per topic partition: records, null keys, distinct keys and the hottest key."""
    per_key = records.groupBy("kafka_partition", "msg_key").agg(F.count("*").alias("_n"))
    nonnull = F.col("msg_key").isNotNull()
    top = F.min(F.when(nonnull, F.struct((-F.col("_n")).alias("_neg"), F.col("msg_key").alias("k"))))
    return (per_key.groupBy("kafka_partition")
            .agg(F.sum("_n").cast("long").alias("records"),
                 F.coalesce(F.sum(F.when(~nonnull, F.col("_n"))), F.lit(0)).cast("long").alias("null_key_records"),
                 F.count(F.when(nonnull, 1)).alias("distinct_keys"),
                 top.alias("_top"))
            .select("kafka_partition", "records", "null_key_records", "distinct_keys",
                    F.col("_top.k").alias("top_key"),
                    F.coalesce(-F.col("_top._neg"), F.lit(0)).cast("long").alias("top_key_records")))


def source_freshness(accepted: DataFrame) -> DataFrame:
    """Per data source: rows, newest quote time, newest arrival, and the exact
    lower median of arrival delay (two-pass selection, no per-group sort)."""
    rows = accepted.withColumn("_delay", F.unix_millis("kafka_time") - F.col("ts"))
    # A null source is its own group: give it a key that joins.
    keyed = rows.withColumn("_src", F.struct("data_source"))
    base = keyed.groupBy("_src").agg(F.count("*").alias("rows"), F.max("ts").alias("last_ts"),
                                     F.max("kafka_time").alias("last_arrival"))
    med = kth_smallest(keyed, ["_src"], "_delay", 0.5, "median_delay_ms")
    return (base.join(med.drop("n"), ["_src"], "left")
            .select(F.col("_src.data_source").alias("data_source"), "rows", "last_ts", "last_arrival",
                    F.col("median_delay_ms").cast("long").alias("median_delay_ms")))


def implied_fx(accepted: DataFrame) -> DataFrame:
    """Per data source and UTC day: CNY per USD implied by quotes carrying both
    finite positive prices; exact lower median, min and max of the ratio."""
    from quoteflow.operators.quotes import finite_positive
    rows = (accepted.where(finite_positive(F.col("coin2rmb")) & finite_positive(F.col("coin2usd")))
            .dropDuplicates(list(POSITION))
            .select(F.struct("data_source", utc_date_of_millis(F.col("ts")).alias("day")).alias("_g"),
                    (F.col("coin2rmb") / F.col("coin2usd")).alias("_ratio")))
    ext = rows.groupBy("_g").agg(F.min("_ratio").alias("min_ratio"), F.max("_ratio").alias("max_ratio"))
    med = kth_smallest(rows, ["_g"], "_ratio", 0.5, "median_ratio")
    return (med.join(ext, ["_g"], "inner")
            .select(F.col("_g.data_source").alias("data_source"), F.col("_g.day").alias("day"),
                    F.col("n").alias("rows"), "median_ratio", "min_ratio", "max_ratio"))
