"""Catching up after a stop: everything pending in both feeds is loaded in bounded batches."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.feeds import COIN, FLOOR, FeedSpec
from quoteflow.operators.ingest import accepted_rows, decode_feed, rejected_rows
from quoteflow.operators.offsets import any_of, cut_backlog, resume_offsets, resume_points, resume_predicate
from quoteflow.operators.projection import bind_by_position, drop_transient, target_column_names
from quoteflow.operators.quotes import POSITION
from quoteflow.plans.common import TOPIC_TABLES
from quoteflow.session import materialize, new_work_dir, spread
from quoteflow.sources.tables import read_table

LOG = "job string, kafka_partition int, start_offset long, end_offset long, committed_at timestamp"
COMMIT = f"{LOG}, records long, accepted long, rejected long, run string, load string"


class FeedTarget:
    """A feed's target and quarantine tables and the log of what was loaded into them.

    Every batch is written to folders of its own and becomes part of the tables
    with its entry in the log. A batch cut off before that is loaded again, and
    its first folders are never read.
    """

    def __init__(self, spark: SparkSession, root: str, spec: FeedSpec, job: str) -> None:
        self.spark, self.root, self.spec, self.job = spark, f"{root.rstrip('/')}/{spec.table}", spec, job

    def log(self) -> DataFrame:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/log")
        if path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.read.schema(COMMIT).parquet(f"{self.root}/log")
        return self.spark.createDataFrame([], COMMIT)

    def rows(self, table: str = "rows") -> DataFrame | None:
        """Everything loaded so far; ``table`` is ``rows`` or ``quarantine``. None before the first load."""
        loads = [r["load"] for r in self.log().select("load").distinct().collect()]
        return self.spark.read.parquet(*[f"{self.root}/{table}/{load}" for load in loads]) if loads else None

    def load(self, records: DataFrame, earlier: DataFrame, names: Sequence[str], max_records: int, transient: Sequence[str]) -> DataFrame:
        """Load all records that neither ``earlier`` commits nor the own log cover; returns the new log entries."""
        run = uuid.uuid4().hex[:12]
        known = earlier.select("job", "kafka_partition", "end_offset", "committed_at").unionByName(self.log().select("job", "kafka_partition", "end_offset", "committed_at"))
        resume = resume_points(resume_offsets(known, self.job))
        for ranges in cut_backlog(records.where(resume_predicate(resume)), resume, max_records):
            batch = spread(records.where(any_of([r.holds() for r in ranges])), POSITION)
            decoded = materialize(decode_feed(batch, self.spec), "catch-up")
            load = uuid.uuid4().hex[:12]
            rows = drop_transient(accepted_rows(decoded, self.spec), transient)
            bind_by_position(rows, names[:len(rows.columns)]).write.parquet(f"{self.root}/rows/{load}")
            rejected_rows(decoded).write.parquet(f"{self.root}/quarantine/{load}")
            counts = {r["kafka_partition"]: r for r in decoded.groupBy("kafka_partition").agg(
                F.count("*").alias("records"), F.count("reject_reason").alias("rejected")).collect()}
            entries = [(self.job, r.partition, r.start, r.end, n["records"], n["records"] - n["rejected"], n["rejected"], run, load)
                       for r in ranges for n in [counts[r.partition]]]
            log = self.spark.createDataFrame(entries, COMMIT.replace(", committed_at timestamp", ""))
            (log.withColumn("committed_at", F.current_timestamp()).select(*self.log().columns)
             .coalesce(1).write.mode("append").parquet(f"{self.root}/log"))
        return self.log().where(F.col("run") == run)


def run_catch_up(spark: SparkSession, base_dir: str, work: str, max_records: int = 100_000_000, transient: Sequence[str] = ()) -> DataFrame:
    """Load what is pending in both feeds into the tables in ``work``; a second run with the same folder finds nothing."""
    if unknown := set(transient) - set(COIN.columns) - set(FLOOR.columns):
        raise ValueError(f"transient columns in neither feed: {sorted(unknown)}")
    commits = []
    for feed, spec in (("coin", COIN), ("floor", FLOOR)):
        names = target_column_names(read_table(spark, base_dir, "sink_columns"), spec.table, len(spec.fields) + 2)
        target = FeedTarget(spark, work, spec, f"{feed}_ingest")
        hidden = [c for c in transient if c in spec.columns]
        commits.append(target.load(read_table(spark, base_dir, TOPIC_TABLES[feed]), read_table(spark, base_dir, "commit_log"), names, max_records, hidden))
    both = commits[0].unionByName(commits[1])
    return (both.groupBy("job", "kafka_partition")
            .agg(F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset"),
                 *[F.sum(c).alias(c) for c in ("records", "accepted", "rejected")]))


def feeds_catch_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """New commits of both ingests, with their counts, after loading everything that their commit log leaves pending."""
    return run_catch_up(spark, base_dir, new_work_dir(spark, "feeds_catch_up"))
