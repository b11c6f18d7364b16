"""Kafka topic source: message text plus source position.

The reader subscribes to one topic with a consumer group and large fetch
limits (500 MiB per request and per partition). It starts at the latest
offset on a first start; afterwards the query's checkpoint decides where to
resume. Keys and headers are discarded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FETCH_LIMIT_BYTES = 524_288_000


def kafka_source_options(bootstrap_servers: str, topic: str, group_id: str,
                         start: str = "latest", min_partitions: int | None = None,
                         max_offsets_per_trigger: int = 20_000_000) -> dict[str, str]:
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "kafka.group.id": group_id,
        "startingOffsets": start,
        "kafka.fetch.max.bytes": str(FETCH_LIMIT_BYTES),
        "kafka.max.partition.fetch.bytes": str(FETCH_LIMIT_BYTES),
    }
    # A backlog after an outage is taken in bounded micro-batches.
    opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def as_records(kafka_df: DataFrame) -> DataFrame:
    """Kafka rows (binary value, partition, offset, timestamp) as landed records."""
    return kafka_df.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_time"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, group_id: str,
                      start: str = "latest", min_partitions: int | None = None) -> DataFrame:
    """Streaming records of a live topic (needs Spark's Kafka connector)."""
    opts = kafka_source_options(bootstrap_servers, topic, group_id, start, min_partitions)
    return as_records(spark.readStream.format("kafka").options(**opts).load())


def landed_records(landed: DataFrame, start: str = "latest", first_start: bool = True) -> DataFrame:
    """Records of a landed topic table as the topic reader yields them.

    With ``latest`` on a first start only records produced after the start
    are read, so an existing table yields nothing.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    recs = landed.select("kafka_partition", "kafka_offset", "kafka_time", "value")
    if start == "latest" and first_start:
        return recs.where(F.lit(False))
    return recs
