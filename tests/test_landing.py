"""Tables that arrive in parts, and tables and files that are opened again; all records are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from quoteflow.sinks.keyed import position_table
from quoteflow.sources.text import read_text_lines
from quoteflow.streaming.common import landed_topic_stream, read_upsert_log, run_until_caught_up, topic_parts
from quoteflow.streaming.jobs import dedup_writer, minute_bars_writer

SCHEMA = "kafka_partition int, kafka_offset long, kafka_time timestamp, msg_key string, value string"


def record(offset, day):
    text = f'{{"web_time": "2026-02-{day:02} 10:00:{offset % 60:02}", "token_symbol": "ABC", "coin2usd": "{offset + 1}"}}'
    return 0, offset, dt.datetime(2026, 2, day, 10), "ABC", text


def land(spark, folder, *parts):
    """One part file after another; the second holds the oldest records and a repeat."""
    for part in parts:
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/coin_msgs.parquet")


def test_streams_read_folder_tables_and_keep_late_records(spark, tmp_path):
    folder = str(tmp_path)
    parts = [record(5, 20), record(6, 20)], [record(1, 3), record(5, 20)], [record(9, 21)]
    land(spark, folder, *parts)
    records = landed_topic_stream(spark, folder, "coin_msgs", max_files_per_trigger=1)
    query = run_until_caught_up(dedup_writer(records, f"{folder}/rows"), f"{folder}/state")
    assert len([p for p in query.recentProgress if p.numInputRows]) == 3
    assert sorted(r[0] for r in spark.read.parquet(f"{folder}/rows").select("kafka_offset").collect()) == [1, 5, 6, 9]

    run_until_caught_up(minute_bars_writer(records, f"{folder}/bars"), f"{folder}/bar-state")
    bars = read_upsert_log(spark, f"{folder}/bars", ["token_symbol", "minute"], ["minute", "ticks", "high"])
    assert [(r["ticks"], r["high"]) for r in bars.orderBy("minute").collect()] == [(1, 2.0), (2, 7.0), (1, 10.0)]


def test_reopened_table_keeps_its_rows(spark, tmp_path):
    rows = lambda low, high, v: spark.range(low, high).select(F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"), F.lit(v).alias("v"))
    root = f"{tmp_path}/table"
    position_table(spark, root, block_size=1).merge(rows(0, 300, "old"))
    position_table(spark, root, block_size=1).merge(rows(250, 350, "new"))
    found = position_table(spark, root).current()
    assert {r["kafka_offset"]: r["v"] for r in found.collect()} == {i: "old" if i < 250 else "new" for i in range(350)}


def test_last_blank_line_stays(spark, tmp_path):
    (tmp_path / "feed.txt").write_text("a\n\nb\n\n")
    lines = read_text_lines(spark, str(tmp_path / "feed.txt")).orderBy("line_no").collect()
    assert [(r["line_no"], r["line"]) for r in lines] == [(1, "a"), (2, ""), (3, "b"), (4, "")]


def test_large_topics_are_dealt_to_more_tasks(spark, tmp_path):
    rows = spark.range(3000).selectExpr("sha2(cast(id as string), 256) as value")
    for n in (1, 4):
        for _ in range(n):
            rows.coalesce(1).write.mode("append").parquet(str(tmp_path / f"{n}/topic.parquet"))
    few, many = (topic_parts(spark, str(tmp_path / str(n)), "topic", part_bytes=10_000) for n in (1, 4))
    assert few > 1 and 4 * few - 4 <= many <= 4 * few
    assert topic_parts(spark, str(tmp_path / "4"), "topic") == 1
