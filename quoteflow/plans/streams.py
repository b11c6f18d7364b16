"""Streaming jobs run over the landed topics until caught up, then read back.

Each call starts fresh work folders (checkpoint and sink) under the shared
root; ``run_*`` functions take explicit folders so a job can be stopped and
restarted on the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.feeds import COIN, FLOOR, FeedSpec
from quoteflow.operators.current import ValueBoard
from quoteflow.operators.quotes import POSITION
from quoteflow.session import new_work_dir
from quoteflow.sources.text import read_text_stream
from quoteflow.streaming import jobs as J
from quoteflow.streaming.common import landed_topic_stream, read_upsert_log, run_until_caught_up, topic_parts

TABLES = {"coin": "coin_msgs", "floor": "floor_msgs"}


def _records(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """The landed topic as a stream. A landed file arrives as one split, so
    each micro-batch is hash-spread on source position before the decode (a
    live Kafka source is spread with its ``minPartitions`` option instead).
    The number of tasks follows the size of the topic, so a task's share does
    not grow with it."""
    stream = landed_topic_stream(spark, base_dir, TABLES[feed])
    return stream.repartition(max(spark.sparkContext.defaultParallelism, topic_parts(spark, base_dir, TABLES[feed])), *POSITION)


def _read_folder(spark: SparkSession, root: str, columns) -> DataFrame:
    return spark.read.parquet(root).select(*columns)


def run_ingest(spark: SparkSession, base_dir: str, spec: FeedSpec, work: str) -> tuple[DataFrame, DataFrame]:
    """Run (or resume) the feed's streaming ingest in ``work``; returns the
    target and quarantine tables as written so far."""
    feed = "coin" if spec is COIN else "floor"
    writer = J.ingest_writer(_records(spark, base_dir, feed), spec, f"{work}/target", f"{work}/quarantine")
    run_until_caught_up(writer, f"{work}/checkpoint")
    target = spark.read.parquet(f"{work}/target").select(*spec.columns)
    quarantine = spark.read.parquet(f"{work}/quarantine").select(*POSITION, "raw", "reject_reason")
    return target, quarantine


def coin_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The coin ingest as a restartable stream; returns the coin_price target."""
    return run_ingest(spark, base_dir, COIN, new_work_dir(spark, "coin_stream_ingest"))[0]


def floor_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The floor ingest as a restartable stream; returns the floor_price target."""
    return run_ingest(spark, base_dir, FLOOR, new_work_dir(spark, "floor_stream_ingest"))[0]


def bounded_watermark_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coin stream with a one-minute out-of-order watermark on the raw timestamp key."""
    work = new_work_dir(spark, "bounded_watermark_stream")
    run_until_caught_up(J.bounded_watermark_writer(_records(spark, base_dir, "coin"), f"{work}/target"),
                        f"{work}/checkpoint")
    return _read_folder(spark, f"{work}/target", [*COIN.columns, "event_time"])


def run_dedup(spark: SparkSession, base_dir: str, work: str) -> DataFrame:
    run_until_caught_up(J.dedup_writer(_records(spark, base_dir, "coin"), f"{work}/target"), f"{work}/checkpoint")
    return _read_folder(spark, f"{work}/target", [*POSITION, *COIN.columns])


def coin_stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming coin ingest emitting each (partition, offset) once."""
    return run_dedup(spark, base_dir, new_work_dir(spark, "coin_stream_dedup"))


def run_minute_bars(spark: SparkSession, base_dir: str, work: str) -> DataFrame:
    run_until_caught_up(J.minute_bars_writer(_records(spark, base_dir, "coin"), f"{work}/bars"), f"{work}/checkpoint")
    cols = ["token_symbol", "minute", "open", "high", "low", "close", "ticks"]
    return read_upsert_log(spark, f"{work}/bars", ["token_symbol", "minute"], cols)


def coin_stream_minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming minute bars updated by every quote, however late."""
    return run_minute_bars(spark, base_dir, new_work_dir(spark, "coin_stream_minute_bars"))


def coin_stream_bars_watermarked(spark: SparkSession, base_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Streaming minute bars finalised by a quote-time watermark."""
    work = new_work_dir(spark, "coin_stream_bars_watermarked")
    run_until_caught_up(J.watermarked_bars_writer(_records(spark, base_dir, "coin"), f"{work}/bars", delay),
                        f"{work}/checkpoint")
    return _read_folder(spark, f"{work}/bars", ["token_symbol", "minute", "open", "high", "low", "close", "ticks"])


def floor_stream_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming current-snapshot table per collection."""
    work = new_work_dir(spark, "floor_stream_latest")
    run_until_caught_up(J.latest_snapshot_writer(_records(spark, base_dir, "floor"), FLOOR, f"{work}/latest"),
                        f"{work}/checkpoint")
    cols = ["nft_slug", "ts", "data_collection_time", "nft_name", "nft_nativepaymentasset", "nft_floorprice",
            "nft_onedayvolume", "snapshots"]
    return read_upsert_log(spark, f"{work}/latest", ["nft_slug"], cols)


def coin_stream_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of accepted quotes per token and data source."""
    work = new_work_dir(spark, "coin_stream_counts")
    run_until_caught_up(J.counts_writer(_records(spark, base_dir, "coin"), f"{work}/counts"), f"{work}/checkpoint")
    return read_upsert_log(spark, f"{work}/counts", ["token_symbol", "data_source"],
                           ["token_symbol", "data_source", "rows", "last_ts"])


def reject_rate_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records read and rejected per feed and five-minute arrival window."""
    work = new_work_dir(spark, "reject_rate_stream")
    feeds = {"coin": (_records(spark, base_dir, "coin"), COIN), "floor": (_records(spark, base_dir, "floor"), FLOOR)}
    run_until_caught_up(J.reject_rate_writer(feeds, f"{work}/rates"), f"{work}/checkpoint")
    return read_upsert_log(spark, f"{work}/rates", ["feed", "window_start"],
                           ["feed", "window_start", "records", "rejected", "reject_share"])


def coin_republish_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted coin rows republished as JSON values; returns the published values."""
    work = new_work_dir(spark, "coin_republish_stream")
    run_until_caught_up(J.republish_writer(_records(spark, base_dir, "coin"), f"{work}/topic"), f"{work}/checkpoint")
    return _read_folder(spark, f"{work}/topic", ["value"])


def run_value_board(spark: SparkSession, base_dir: str, work: str) -> DataFrame:
    """Run (or resume) the value board in ``work``; returns the board as it stands."""
    board = ValueBoard(spark, f"{work}/tables")
    run_until_caught_up(J.value_board_writer(_records(spark, base_dir, "floor"), _records(spark, base_dir, "coin"), board), f"{work}/checkpoint")
    return board.current()


def nft_value_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each collection is worth now: its latest floor at its payment asset's latest price, kept from both feeds."""
    return run_value_board(spark, base_dir, new_work_dir(spark, "nft_value_board"))


def run_archive_load(spark: SparkSession, folder: str, work: str, max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Load the archived coin files in ``folder`` that no earlier run in ``work`` has seen.

    Returns the target (file_name, line_no and the price columns) and the
    quarantined lines (file_name, line_no, line, reject_reason) as written so far.
    """
    lines = read_text_stream(spark, folder, max_files_per_trigger)
    run_until_caught_up(J.archive_load_writer(lines, f"{work}/target", f"{work}/quarantine"), f"{work}/checkpoint")
    keys = ("file_name", "line_no")
    return _read_folder(spark, f"{work}/target", [*keys, *COIN.columns]), _read_folder(spark, f"{work}/quarantine", [*keys, "line", "reject_reason"])
