"""Sink shaping and connectors: positions, transient columns, values, folders, JDBC."""

from __future__ import annotations

import uuid

import pytest
from quoteflow.session import new_work_dir
from quoteflow.sinks.files import read_partitioned, write_partitioned
from quoteflow.sinks.kafka import kafka_sink_options
from quoteflow.sources.kafka import kafka_source_options
from tests.frames import assert_same_rows


def test_kafka_options():
    opts = kafka_source_options("b1:9092,b2:9092", "coin_price", "dwd_coin_price")
    assert opts["startingOffsets"] == "latest"
    assert opts["kafka.fetch.max.bytes"] == opts["kafka.max.partition.fetch.bytes"] == "524288000"
    with pytest.raises(ValueError):
        kafka_sink_options("", "t")
    with pytest.raises(ValueError):
        kafka_source_options("b", "t", "g", start="middle")


def test_partitioned_write_round_trip_with_null_and_empty(spark):
    # Made-up rows: a null date, an empty date, and dates needing escapes.
    rows = spark.createDataFrame(
        [(1, None), (2, ""), (3, "2024-03-05"), (4, "~x"), (5, "~"), (6, "2024-3-5"), (7, "2024-03-05T06:07:08")],
        "id int, date string")
    path = new_work_dir(spark, "t_partitioned")
    write_partitioned(rows, path, "date")
    back = read_partitioned(spark, path, rows.schema, "date")
    assert_same_rows(back.toPandas(), rows.toPandas())
    only = read_partitioned(spark, path, rows.schema, "date", "", only=True).collect()
    assert [r["id"] for r in only] == [2]
    write_partitioned(rows.limit(2), path, "date")
    assert read_partitioned(spark, path, rows.schema, "date").count() == 2
