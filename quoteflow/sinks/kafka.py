"""Kafka sink: typed rows encoded as JSON message values, without keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encode_values(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``value`` per row: a JSON object of the columns, numbers as JSON
    numbers, null fields omitted. Decoding it with the record schema gives
    the row back."""
    cols = list(columns or rows.columns)
    return rows.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "true"}).alias("value"))


def kafka_sink_options(bootstrap_servers: str | None, topic: str) -> dict[str, str]:
    """Writer options for a fixed topic; the brokers must be set."""
    if not bootstrap_servers:
        raise ValueError("Kafka bootstrap servers must be set before publishing")
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def publish(values: DataFrame, bootstrap_servers: str | None, topic: str) -> None:
    """Batch-publish a ``value`` column to ``topic`` (no key column is sent)."""
    opts = kafka_sink_options(bootstrap_servers, topic)
    values.select("value").write.format("kafka").options(**opts).save()
