"""Streaming jobs: ingest, dedup, bars, latest snapshots, counts and health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.feeds import COIN, COIN_REPLAY, FLOOR, FeedSpec
from quoteflow.functions import JSON_OPTIONS, utc_floor_millis
from quoteflow.operators.current import ValueBoard
from quoteflow.operators.ingest import accepted_rows, decode_feed, rejected_rows
from quoteflow.operators.quotes import POSITION, finite_positive
from quoteflow.sinks.kafka import encode_values
from quoteflow.sources.text import number_lines
from quoteflow.streaming.common import batch_folder_writer, upsert_log_writer


def zero_delay_event_time(rows: DataFrame) -> DataFrame:
    """Event time from ``ts`` with a zero-delay watermark. Only a sink follows,
    so late rows are kept; ``event_time`` is transient and not written."""
    return rows.withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", "0 seconds")


def raw_timestamp_event_time(decoded: DataFrame, delay: str = "1 minute", value_col: str = "value") -> DataFrame:
    """Event time from the message's top-level ``timestamp`` key (an integer of
    epoch milliseconds, else null), with a bounded out-of-order watermark.
    Use instead of ``zero_delay_event_time``: a stream has one watermark."""
    opts = {k: v for k, v in JSON_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    stamp = F.from_json(F.col(value_col), T.StructType([T.StructField("timestamp", T.LongType())]), opts)
    return (decoded.withColumn("event_time", F.timestamp_millis(stamp.getField("timestamp")))
            .withWatermark("event_time", delay))


def ingest_writer(records: DataFrame, spec: FeedSpec, target: str, quarantine: str, zone: str = "UTC"):
    """The feed's ingest as a stream: accepted rows to ``target`` and rejected
    messages with their reason to ``quarantine``, once per micro-batch.
    A micro-batch is kept while both are written, so it carries only their
    columns, and the text of rejected messages alone."""
    decoded = zero_delay_event_time(decode_feed(records, spec, zone))
    text = F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value")
    write = batch_folder_writer(
        {"target": lambda b: accepted_rows(b, spec),
         "quarantine": lambda b: rejected_rows(b, POSITION)},
        {"target": target, "quarantine": quarantine})
    return decoded.select(*POSITION, text, *spec.columns, "reject_reason").writeStream.foreachBatch(write)


def archive_load_writer(lines: DataFrame, target: str, quarantine: str):
    """Archived coin files as they land: good lines as price rows with absent
    prices left null, bad lines with their reason to ``quarantine``. A bad line costs no other."""
    keys = ("file_name", "line_no")
    write = batch_folder_writer(
        {"target": lambda b: accepted_rows(b, COIN_REPLAY, keys),
         "quarantine": lambda b: rejected_rows(b, keys, "line").withColumnRenamed("raw", "line")},
        {"target": target, "quarantine": quarantine})
    return lines.writeStream.foreachBatch(lambda batch, batch_id: write(decode_feed(number_lines(batch), COIN_REPLAY, value_col="line"), batch_id))


def bounded_watermark_writer(records: DataFrame, target: str, delay: str = "1 minute"):
    decoded = raw_timestamp_event_time(decode_feed(records, COIN), delay)
    write = batch_folder_writer(
        {"target": lambda b: b.where(F.col("reject_reason").isNull()).select(*COIN.columns, "event_time")},
        {"target": target})
    return decoded.writeStream.foreachBatch(write)


def dedup_writer(records: DataFrame, target: str):
    """Accepted coin rows, each (partition, offset) emitted once. Every key seen
    stays in checkpointed state, so a copy is recognised and a late record
    kept whenever it comes; use the RocksDB state store for long runs."""
    decoded = decode_feed(records, COIN)
    acc = (decoded.where(F.col("reject_reason").isNull())
           .dropDuplicates(list(POSITION))
           .select(*POSITION, *COIN.columns))
    write = batch_folder_writer({"target": lambda b: b}, {"target": target})
    return acc.writeStream.foreachBatch(write)


def _usable_stream(records: DataFrame) -> DataFrame:
    decoded = decode_feed(records, COIN)
    return (decoded.where(F.col("reject_reason").isNull() & F.col("token_symbol").isNotNull()
                          & finite_positive(F.col("coin2usd")))
            .dropDuplicates(list(POSITION)))


def _bar_aggs():
    rec = F.struct("ts", *POSITION, "coin2usd")
    return [F.min(rec).alias("_o"), F.max("coin2usd").alias("high"), F.min("coin2usd").alias("low"),
            F.max(rec).alias("_c"), F.count("*").alias("ticks")]


def minute_bars_writer(records: DataFrame, target: str):
    """Minute bars kept as aggregation state and emitted whenever a quote
    updates them (update mode), however late; the sink keeps the newest row
    per (token, minute)."""
    quotes = _usable_stream(records).withColumn("minute", utc_floor_millis(F.col("ts"), 60_000))
    bars = (quotes.groupBy("token_symbol", "minute").agg(*_bar_aggs())
            .select("token_symbol", "minute", F.col("_o.coin2usd").alias("open"), "high", "low",
                    F.col("_c.coin2usd").alias("close"), "ticks"))
    return bars.writeStream.outputMode("update").foreachBatch(upsert_log_writer(target))


def watermarked_bars_writer(records: DataFrame, target: str, delay: str = "10 minutes"):
    """Minute bars finalised once the quote-time watermark passes the minute;
    quotes arriving after that are dropped. Only final bars are written."""
    decoded = decode_feed(records, COIN)
    quotes = (decoded.where(F.col("reject_reason").isNull() & F.col("token_symbol").isNotNull()
                            & finite_positive(F.col("coin2usd")))
              .withColumn("event_time", F.timestamp_millis("ts"))
              .withWatermark("event_time", delay)
              .dropDuplicatesWithinWatermark(list(POSITION)))
    bars = (quotes.groupBy(F.window("event_time", "1 minute"), "token_symbol").agg(*_bar_aggs())
            .select("token_symbol", F.col("window.start").alias("minute"), F.col("_o.coin2usd").alias("open"),
                    "high", "low", F.col("_c.coin2usd").alias("close"), "ticks"))
    return bars.writeStream.outputMode("append").foreachBatch(batch_folder_writer({"t": lambda b: b}, {"t": target}))


def latest_snapshot_writer(records: DataFrame, spec: FeedSpec, target: str):
    """Current snapshot per collection kept as aggregation state: a late
    snapshot never displaces a newer one, since the state keeps the max."""
    decoded = decode_feed(records, spec)
    acc = decoded.where(F.col("reject_reason").isNull() & F.col("nft_slug").isNotNull())
    rec = F.struct("ts", *POSITION, "data_collection_time", "nft_name", "nft_nativepaymentasset",
                   "nft_floorprice", "nft_onedayvolume")
    latest = (acc.groupBy("nft_slug").agg(F.max(rec).alias("_m"), F.count("*").alias("snapshots"))
              .select("nft_slug", "_m.ts", "_m.data_collection_time", "_m.nft_name", "_m.nft_nativepaymentasset",
                      "_m.nft_floorprice", "_m.nft_onedayvolume", "snapshots"))
    return latest.writeStream.outputMode("update").foreachBatch(upsert_log_writer(target))


def value_board_writer(floor_records: DataFrame, coin_records: DataFrame, board: ValueBoard):
    """Both feeds as one stream of updates to the value board."""
    snapshots = decode_feed(floor_records, FLOOR).where(F.col("reject_reason").isNull() & F.col("nft_slug").isNotNull())
    quotes = decode_feed(coin_records, COIN).where(F.col("reject_reason").isNull() & F.col("token_symbol").isNotNull()
                                                   & finite_positive(F.col("coin2usd")))
    events = board.events(snapshots, quotes)
    return events.writeStream.foreachBatch(lambda batch, _: board.update(batch))


def counts_writer(records: DataFrame, target: str):
    """Running count and newest quote time per token and data source."""
    decoded = decode_feed(records, COIN)
    counts = (decoded.where(F.col("reject_reason").isNull())
              .groupBy("token_symbol", "data_source")
              .agg(F.count("*").alias("rows"), F.max("ts").alias("last_ts")))
    return counts.writeStream.outputMode("update").foreachBatch(upsert_log_writer(target))


def reject_rate_writer(feeds: dict[str, tuple[DataFrame, FeedSpec]], target: str):
    """Records read and rejected per feed and five-minute arrival window; no
    watermark, so no record is dropped for arriving late."""
    parts = []
    for feed, (records, spec) in feeds.items():
        d = decode_feed(records, spec)
        parts.append(d.select(F.lit(feed).alias("feed"),
                              utc_floor_millis(F.unix_millis("kafka_time"), 300_000).alias("window_start"),
                              F.col("reject_reason").isNotNull().cast("long").alias("_rej")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    rates = (union.groupBy("feed", "window_start")
             .agg(F.count("*").alias("records"), F.sum("_rej").alias("rejected"))
             .withColumn("reject_share", F.col("rejected") / F.col("records")))
    return rates.writeStream.outputMode("update").foreachBatch(upsert_log_writer(target))


def republish_writer(records: DataFrame, target: str, bootstrap_servers: str | None = None, topic: str | None = None):
    """Accepted coin rows published as JSON values without keys: to a Kafka
    topic when brokers are given, else to a folder of values per micro-batch."""
    decoded = decode_feed(records, COIN)
    values = encode_values(decoded.where(F.col("reject_reason").isNull()).select(*COIN.columns))
    if bootstrap_servers:
        from quoteflow.sinks.kafka import kafka_sink_options
        return values.writeStream.format("kafka").options(**kafka_sink_options(bootstrap_servers, topic or "coin_price_clean"))
    return values.writeStream.foreachBatch(batch_folder_writer({"v": lambda b: b}, {"v": target}))
