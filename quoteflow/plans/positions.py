"""Jobs keyed by source position: dedup, idempotent merge and restart."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.feeds import COIN, FLOOR, FeedSpec
from quoteflow.operators.ingest import accepted_rows, decode_feed
from quoteflow.operators.offsets import new_commits, resume_offsets, uncommitted
from quoteflow.operators.quotes import POSITION
from quoteflow.plans.common import TOPIC_TABLES, coin_accepted, topic_records
from quoteflow.session import materialize, new_work_dir, spread
from quoteflow.sinks.keyed import position_table
from quoteflow.sources.tables import read_table


def coin_offset_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coin ingest writing each source record (partition, offset) once."""
    return coin_accepted(spark, base_dir).dropDuplicates(list(POSITION))


def coin_retry_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct accepted message text, at its first position."""
    acc = accepted_rows(decode_feed(topic_records(spark, base_dir, "coin"), COIN), COIN, (*POSITION, "value"))
    first = acc.groupBy("value").agg(F.min(F.struct(*POSITION, *COIN.columns)).alias("_f"))
    return first.select(*[F.col(f"_f.{c}").alias(c) for c in (*POSITION, *COIN.columns)])


def merge_batches(spark: SparkSession, rows: DataFrame, root: str, batches: int = 2, passes: int = 2) -> DataFrame:
    """Merge ``rows`` into a target keyed by (partition, offset), in ``batches``
    arrival-time slices, ``passes`` times over; returns the final target.
    Each merge rewrites only the offset blocks its batch touches."""
    table = position_table(spark, root)
    rows = materialize(rows, "merge-input")
    # One pass finds the arrival times of every block; they tell which blocks a batch touches.
    arrival = F.unix_micros("kafka_time")
    spans = (rows.where(F.col("kafka_time").isNotNull()).groupBy(table.block.alias("block"))
             .agg(F.min(arrival).alias("first"), F.max(arrival).alias("last")).collect())
    lo, hi = min((s["first"] for s in spans), default=0), max((s["last"] for s in spans), default=0)
    cuts = [lo + (hi - lo) * i // batches for i in range(batches)] + [hi + 1]
    for _ in range(passes):
        for start, end in zip(cuts, cuts[1:]):
            arrived = (F.col("kafka_time") >= F.timestamp_micros(F.lit(start))) & (F.col("kafka_time") < F.timestamp_micros(F.lit(end)))
            touched = [s["block"] for s in spans if s["first"] < end and s["last"] >= start]
            table.merge(rows.where(arrived).drop("kafka_time"), saved=True, blocks=touched)
    out = table.current()
    return rows.drop("kafka_time").limit(0) if out is None else out


def coin_idempotent_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted coin rows upserted by source position, batch by batch, twice over."""
    rows = coin_accepted(spark, base_dir, keep=(*POSITION, "kafka_time"))
    return merge_batches(spark, rows, new_work_dir(spark, "coin_price_by_position")).select(*POSITION, *COIN.columns)


def resume_feed(records: DataFrame, log: DataFrame, spec: FeedSpec, job: str) -> tuple[DataFrame, DataFrame]:
    """Rows the restarted ingest loads (records at or above each partition's
    resume offset) and the commit-log rows that record them."""
    resume = resume_offsets(log, job)
    todo = spread(uncommitted(records, resume), POSITION)
    rows = accepted_rows(decode_feed(todo, spec), spec, POSITION)
    return rows, new_commits(todo, job, resume)


def restart_ingest(spark: SparkSession, records: DataFrame, log: DataFrame, spec: FeedSpec, job: str,
                   target: str, commits_dir: str) -> DataFrame:
    """Resume a stopped ingest: load records not yet committed, append their
    rows to ``target``, then record the new commits in ``commits_dir`` (read
    together with ``log`` on the next run, so a rerun loads nothing).
    Returns the rows appended in this run."""
    try:
        own = spark.read.parquet(commits_dir)
        log = log.unionByName(own.select(*log.columns))
    except Exception as missing:
        if "PATH_NOT_FOUND" not in str(missing) and "does not exist" not in str(missing):
            raise
    rows, commits = resume_feed(records, log, spec, job)
    rows = rows.persist()
    run_id = uuid.uuid4().hex[:12]
    rows.write.mode("overwrite").parquet(f"{target}/run={run_id}")
    # Commits are recorded only after the rows are durably written.
    commits.write.mode("append").parquet(commits_dir)
    rows.unpersist()
    return spark.read.parquet(f"{target}/run={run_id}").select(*POSITION, *spec.columns)


def _restart(spark: SparkSession, base_dir: str, feed: str, spec: FeedSpec) -> DataFrame:
    work = new_work_dir(spark, f"{feed}_restart")
    # The raw table, not a spread copy: the resume filter must reach the scan.
    records = read_table(spark, base_dir, TOPIC_TABLES[feed])
    return restart_ingest(spark, records, read_table(spark, base_dir, "commit_log"),
                          spec, f"{feed}_ingest", f"{work}/{spec.table}", f"{work}/commits")


def coin_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coin rows not yet committed by the stopped ingest."""
    return _restart(spark, base_dir, "coin", COIN)


def floor_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Floor rows not yet committed by the stopped ingest."""
    return _restart(spark, base_dir, "floor", FLOOR)
