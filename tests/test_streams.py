"""Streaming jobs end up with the batch jobs' rows, and restart cleanly."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quoteflow.feeds import COIN
from quoteflow.plans import analytics, floor, positions, streams
from quoteflow.plans.common import coin_accepted
from quoteflow.streaming import jobs
from quoteflow.streaming.common import landed_topic_stream, read_upsert_log, upsert_log_writer
from quoteflow.streaming.jobs import counts_writer, ingest_writer
from tests.brute import ohlc, usable
from tests.frames import assert_same_rows


def test_ingest_keeps_only_what_it_writes(spark, tmp_path, monkeypatch):
    """Messages made up for the test: a good one, its copy, and three bad ones, one without text."""
    good, bad = '{"web_time": "2026-03-01 10:00:00", "token_symbol": "AAA", "coin2usd": "2.5"}', '{"web_time": "soon"}'
    rows = [(0, 1, "k", good), (0, 1, "k", good), (0, 2, None, bad), (1, 1, "k", None), (1, 2, "k", "cut {")]
    spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, msg_key string, value string").write.parquet(f"{tmp_path}/coin_msgs.parquet")
    batches, make = [], jobs.batch_folder_writer

    def seen(*outputs):
        write = make(*outputs)
        return lambda batch, batch_id: batches.append((batch.columns, [r["value"] for r in batch.collect()])) or write(batch, batch_id)

    monkeypatch.setattr(jobs, "batch_folder_writer", seen)
    target, quarantine = streams.run_ingest(spark, str(tmp_path), COIN, f"{tmp_path}/work")
    (columns, texts), = batches
    assert columns == ["kafka_partition", "kafka_offset", "value", *COIN.columns, "reject_reason"]
    assert sorted(texts, key=str) == sorted([None, None, None, bad, "cut {"], key=str)
    assert [(r["token_symbol"], r["coin2rmb"], r["coin2usd"]) for r in target.collect()] == [("AAA", 0.0, 2.5)] * 2
    assert sorted(map(tuple, quarantine.collect())) == [(0, 2, bad, "bad_time"), (1, 1, None, "malformed_json"), (1, 2, "cut {", "malformed_json")]


@pytest.fixture()
def split_topic(spark, sf001):
    """The coin topic split into three landed files by arrival time, copied one by one."""
    src = spark.read.parquet(f"{sf001}/coin_msgs.parquet")
    stage = Path(tempfile.mkdtemp(prefix="run-"))
    cuts = src.select(F.percentile_approx(F.unix_millis("kafka_time"), [0.33, 0.66]).alias("c")).first()["c"]
    parts = [src.where(F.unix_millis("kafka_time") < cuts[0]),
             src.where((F.unix_millis("kafka_time") >= cuts[0]) & (F.unix_millis("kafka_time") < cuts[1])),
             src.where(F.unix_millis("kafka_time") >= cuts[1])]
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(str(stage / f"part{i}"))
    yield stage, len(parts)
    shutil.rmtree(stage)


def _land(stage: Path, i: int, folder: Path):
    f = next((stage / f"part{i}").glob("*.parquet"))
    shutil.copy(f, folder / f"coin_msgs-{i}.parquet")


def test_stream_dedup_equals_offset_dedup(spark, sf001):
    assert_same_rows(streams.coin_stream_dedup(spark, sf001).toPandas(),
                     positions.coin_offset_dedup(spark, sf001).toPandas())


def test_stream_bars_equal_batch_bars(spark, sf001):
    assert_same_rows(streams.coin_stream_minute_bars(spark, sf001).toPandas(),
                     analytics.coin_ohlc_minute(spark, sf001).toPandas())


def test_upsert_log_is_shuffled_only_if_batches_can_replace_each_other(spark, tmp_path):
    write, keys = upsert_log_writer(str(tmp_path / "log")), ["token", "minute"]
    rows = lambda *rows: spark.createDataFrame(rows, "token string, minute int, ticks long")
    read = lambda: read_upsert_log(spark, str(tmp_path / "log"), keys, [*keys, "ticks"])
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange")
    write(rows(("a", 1, 1), (None, 1, 2), (None, None, 3)), 0)
    assert shuffles(read()) == 0 and sorted(map(tuple, read().collect()), key=str) == [("a", 1, 1), (None, 1, 2), (None, None, 3)]
    write(rows(("a", 1, 5), (None, 1, 6), ("b", 1, 7)), 1)
    assert shuffles(read()) == 1
    assert sorted(map(tuple, read().collect()), key=str) == [("a", 1, 5), ("b", 1, 7), (None, 1, 6), (None, None, 3)]


def test_stream_latest_equals_batch_latest(spark, sf001):
    assert_same_rows(streams.floor_stream_latest(spark, sf001).toPandas(),
                     floor.floor_latest_snapshot(spark, sf001).toPandas())


def test_landed_topic_reads_as_stream(spark, sf001):
    assert landed_topic_stream(spark, sf001, "coin_msgs").isStreaming


def test_final_bars_equal_a_plain_computation(spark, sf001):
    quotes = coin_accepted(spark, sf001).toPandas()
    bars = ohlc(quotes)
    # Read in one batch, no quote is late; minutes within ten minutes of the newest quote aren't final yet.
    newest = pd.Timestamp(usable(quotes).ts.max(), unit="ms")
    final = bars[pd.to_datetime(bars.minute) + pd.Timedelta(minutes=1) <= newest - pd.Timedelta(minutes=10)]
    assert 0 < len(final) < len(bars)
    assert_same_rows(streams.coin_stream_bars_watermarked(spark, sf001), final)
