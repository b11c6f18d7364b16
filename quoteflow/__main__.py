"""Command-line entry points for the live jobs.

    python -m quoteflow coin-ingest --bootstrap-servers b1:9092 --checkpoint-root hdfs:///ckpt \\
        --jdbc-url jdbc:clickhouse://host:8123/db --jdbc-driver com.clickhouse.jdbc.ClickHouseDriver --jdbc-user default
    python -m quoteflow floor-ingest ... (same options)
    python -m quoteflow coin-replay archive/2026-02-16-00.txt archive/2026-02-16-01.txt [--output folder]

The ingest commands run until stopped; restarting with the same checkpoint
root continues after the last committed micro-batch.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from quoteflow.feeds import FEEDS
from quoteflow.plans.archive import replay_lines
from quoteflow.sinks.console import print_rows
from quoteflow.sinks.jdbc import append_batch, jdbc_properties
from quoteflow.sources.kafka import read_topic_stream
from quoteflow.sources.text import read_text_lines
from quoteflow.streaming.common import batch_folder_writer
from quoteflow.streaming.jobs import zero_delay_event_time
from quoteflow.operators.ingest import accepted_rows, decode_feed, rejected_rows
from quoteflow.operators.quotes import POSITION


def start_ingest(spark: SparkSession, feed: str, bootstrap_servers: str, checkpoint_root: str,
                 topic: str | None = None, group_id: str | None = None, zone: str = "UTC",
                 jdbc_url: str | None = None, jdbc_driver: str | None = None, jdbc_user: str | None = None,
                 target_dir: str | None = None, trigger: str = "200 milliseconds"):
    """Start the feed's streaming ingest from Kafka: accepted rows to the JDBC
    target (bound by position, 1,000-row batches, 5 retries) or to
    ``target_dir``; rejected messages to ``<checkpoint_root>/<job>/quarantine``.
    Returns the running query."""
    spec = FEEDS[feed]
    job_root = f"{checkpoint_root.rstrip('/')}/{feed}_ingest"
    records = read_topic_stream(spark, bootstrap_servers, topic or spec.topic, group_id or spec.group_id)
    decoded = zero_delay_event_time(decode_feed(records, spec, zone))
    if jdbc_url:
        to_target = append_batch(jdbc_url, spec.table, jdbc_properties(jdbc_driver or "", jdbc_user))
    else:
        def to_target(batch, batch_id):
            batch.write.mode("overwrite").parquet(f"{target_dir or job_root + '/target'}/_batch_id={batch_id}")
    quarantine = batch_folder_writer({"q": lambda b: rejected_rows(b, POSITION)}, {"q": f"{job_root}/quarantine"})

    def write(batch, batch_id):
        batch.persist()
        try:
            to_target(accepted_rows(batch, spec), batch_id)
            quarantine(batch, batch_id)
        finally:
            batch.unpersist()

    return (decoded.writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{job_root}/checkpoint")
            .trigger(processingTime=trigger).start())


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="quoteflow")
    sub = ap.add_subparsers(dest="cmd", required=True)
    for name in ("coin-ingest", "floor-ingest"):
        p = sub.add_parser(name)
        p.add_argument("--bootstrap-servers", required=True)
        p.add_argument("--checkpoint-root", required=True)
        p.add_argument("--topic")
        p.add_argument("--group-id")
        p.add_argument("--zone", default="UTC")
        p.add_argument("--jdbc-url")
        p.add_argument("--jdbc-driver")
        p.add_argument("--jdbc-user")
        p.add_argument("--target-dir")
    r = sub.add_parser("coin-replay")
    r.add_argument("paths", nargs="+")
    r.add_argument("--output")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"quoteflow-{args.cmd}").getOrCreate()
    if args.cmd == "coin-replay":
        rows = replay_lines(read_text_lines(spark, args.paths))
        if args.output:
            rows.write.mode("overwrite").parquet(args.output)
        else:
            print_rows(rows)
        return
    q = start_ingest(spark, args.cmd.split("-")[0], args.bootstrap_servers, args.checkpoint_root, args.topic,
                     args.group_id, args.zone, args.jdbc_url, args.jdbc_driver, args.jdbc_user, args.target_dir)
    q.awaitTermination()


if __name__ == "__main__":
    main()
