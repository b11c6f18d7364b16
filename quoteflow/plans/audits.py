"""Feed-health audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.feeds import COIN, FLOOR
from quoteflow.operators import audits as A
from quoteflow.operators.ingest import accepted_rows, decode_feed
from quoteflow.operators.offsets import backlog, commit_gaps
from quoteflow.operators.quotes import POSITION
from quoteflow.plans.common import coin_accepted, coin_decoded, floor_decoded, topic_records
from quoteflow.sources.tables import read_table


def ingest_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and arrival day: records in, accepted, and rejected per reason."""
    return A.reconciliation(coin_decoded(spark, base_dir), "coin").unionByName(
        A.reconciliation(floor_decoded(spark, base_dir), "floor"))


def late_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: accepted rows whose quote time trails the newest one before them."""
    return A.late_rows(coin_accepted(spark, base_dir)).select(
        "kafka_partition", "rows", "late_rows", "max_lag_ms", "late_share")


def zero_price_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genuine zero prices versus prices defaulted to 0.0, per token and date."""
    decoded = decode_feed(topic_records(spark, base_dir, "coin"), COIN, keep_message=True)
    return A.zero_price_audit(decoded)


def schema_drift_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-level message keys the fixed record schema ignores, per feed and day."""
    return A.unknown_keys(coin_decoded(spark, base_dir), COIN, "coin").unionByName(
        A.unknown_keys(floor_decoded(spark, base_dir), FLOOR, "floor"))


def time_text_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted rows whose quote-time text needed leniency or disagrees with ts."""
    return A.time_text_anomalies(coin_accepted(spark, base_dir))


def coin_symbol_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token spellings differing only in case, surrounding space or Unicode width."""
    return A.symbol_variants(coin_accepted(spark, base_dir, keep=())).select("canonical", "variants", "rows")


def kafka_key_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted messages whose Kafka key differs from the token symbol inside."""
    return A.key_mismatch(accepted_rows(coin_decoded(spark, base_dir), COIN, (*POSITION, "msg_key")))


def partition_skew_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How coin records spread over partitions and keys."""
    return A.partition_skew(read_table(spark, base_dir, "coin_msgs"))


def source_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per data source: last heard by quote and arrival time, and median delay."""
    return A.source_freshness(coin_accepted(spark, base_dir, keep=("kafka_time",)))


def restart_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job and partition, how far committed offsets trail the topic."""
    log = read_table(spark, base_dir, "commit_log")
    coin = backlog(read_table(spark, base_dir, "coin_msgs"), log, "coin_ingest")
    floor = backlog(read_table(spark, base_dir, "floor_msgs"), log, "floor_ingest")
    return coin.unionByName(floor)


def commit_log_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset ranges below the resume point that no commit covers."""
    return commit_gaps(read_table(spark, base_dir, "commit_log"))






# Reference SQL (DuckDB dialect, tables as views under their own names).

PARTITION_SKEW_SQL = """
WITH k AS (
  SELECT kafka_partition, msg_key, count(*) AS n FROM coin_msgs GROUP BY kafka_partition, msg_key
), p AS (
  SELECT kafka_partition, sum(n) AS records,
         coalesce(sum(n) FILTER (WHERE msg_key IS NULL), 0) AS null_key_records,
         count(msg_key) AS distinct_keys
  FROM k GROUP BY kafka_partition
), t AS (
  SELECT kafka_partition, msg_key AS top_key, n AS top_key_records,
         row_number() OVER (PARTITION BY kafka_partition ORDER BY n DESC, msg_key) AS rk
  FROM k WHERE msg_key IS NOT NULL
)
SELECT p.kafka_partition, p.records, p.null_key_records, p.distinct_keys, t.top_key,
       coalesce(t.top_key_records, 0) AS top_key_records
FROM p LEFT JOIN t ON p.kafka_partition = t.kafka_partition AND t.rk = 1
"""

COMMIT_GAPS_SQL = """
WITH r AS (SELECT DISTINCT job, kafka_partition, start_offset, end_offset FROM commit_log),
c AS (
  SELECT *, max(end_offset) OVER (PARTITION BY job, kafka_partition ORDER BY start_offset, end_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM r
)
SELECT job, kafka_partition, reach AS gap_start, start_offset AS gap_end, start_offset - reach AS gap_size
FROM c WHERE reach IS NOT NULL AND start_offset > reach
"""

RESTART_BACKLOG_SQL = """
WITH topic AS (
  SELECT 'coin_ingest' AS job, kafka_partition, kafka_offset FROM coin_msgs
  UNION ALL
  SELECT 'floor_ingest' AS job, kafka_partition, kafka_offset FROM floor_msgs
), log AS (
  SELECT job, kafka_partition, max(end_offset) AS resume_offset, max(committed_at) AS last_commit
  FROM commit_log GROUP BY job, kafka_partition
)
SELECT t.job, t.kafka_partition, any_value(l.resume_offset) AS resume_offset,
       max(t.kafka_offset) AS last_offset,
       count(DISTINCT t.kafka_offset) FILTER (WHERE l.resume_offset IS NULL OR t.kafka_offset >= l.resume_offset) AS pending,
       any_value(l.last_commit) AS last_commit
FROM topic t LEFT JOIN log l ON t.job = l.job AND t.kafka_partition = l.kafka_partition
GROUP BY t.job, t.kafka_partition
"""
