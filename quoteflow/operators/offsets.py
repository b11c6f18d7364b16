"""Source positions: resume offsets from a commit log, backlogs and log gaps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def resume_offsets(commit_log: DataFrame, job: str) -> DataFrame:
    """Per partition, the offset to resume at: the largest committed end offset
    (exclusive). Gaps, overlaps and repeated log rows do not change it."""
    return (commit_log.where(F.col("job") == job)
            .groupBy("kafka_partition")
            .agg(F.max("end_offset").alias("resume_offset"), F.max("committed_at").alias("last_commit")))


def resume_points(resume: DataFrame) -> dict[int, int]:
    """The resume table as {partition: offset}. It has one row per topic
    partition (metadata, not data), so it is read to the driver."""
    return {r["kafka_partition"]: r["resume_offset"] for r in resume.select("kafka_partition", "resume_offset").collect()}


def resume_predicate(points: dict[int, int]) -> Column:
    """True for records at or above their partition's resume offset; partitions
    absent from the log are read whole. As a plain column predicate it reaches
    the Parquet scan, where row-group offset statistics skip committed ranges."""
    part, off = F.col("kafka_partition"), F.col("kafka_offset")
    ranges = [(part == F.lit(p)) & (off >= F.lit(o)) for p, o in sorted(points.items())]
    return any_of([~part.isin(*points), *ranges]) if points else F.lit(True)


def any_of(conditions: Sequence[Column]) -> Column:
    """The conditions joined by OR in pairs, so that thousands of them stay a shallow expression."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    half = len(conditions) // 2
    return any_of(conditions[:half]) | any_of(conditions[half:])


@dataclass
class OffsetRange:
    """Offsets [start, end) of a topic partition."""

    partition: int
    start: int
    end: int

    def holds(self) -> Column:
        return (F.col("kafka_partition") == F.lit(self.partition)) & (F.col("kafka_offset") >= F.lit(self.start)) & (F.col("kafka_offset") < F.lit(self.end))


def cut_backlog(pending: DataFrame, start: dict[int, int], max_records: int) -> list[list[OffsetRange]]:
    """Batches of offset ranges that cover ``pending``, each with at most ``max_records`` rows.

    ``start`` says where a partition resumes; without an entry it starts at its
    first pending offset. The ranges of a partition follow each other without a
    gap. Copies of a record share an offset and can't be parted, so a batch holds more only if one
    offset does. The plan is made from row counts of offset blocks, about eight
    to a batch, and of single offsets only where a block is too full.
    """
    step = max(1, max_records // 8)

    def counts(rows: DataFrame, step: int) -> list:
        block = F.floor(F.col("kafka_offset") / F.lit(step)).cast("long").alias("block")
        return (rows.groupBy("kafka_partition", block)
                .agg(F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last"), F.count("*").alias("records")).collect())

    blocks = counts(pending, step)
    if full := [b for b in blocks if b["records"] > max_records and b["first"] < b["last"]]:
        crowded = any_of([OffsetRange(b["kafka_partition"], b["first"], b["last"] + 1).holds() for b in full])
        blocks = [b for b in blocks if b not in full] + counts(pending.where(crowded), 1)
    batches: list[list[OffsetRange]] = []
    room, reached = 0, dict(start)
    for b in sorted(blocks, key=lambda b: (b["kafka_partition"], b["first"])):
        partition, end = b["kafka_partition"], b["last"] + 1
        if not batches or b["records"] > room:
            batches.append([])
            room = max_records
        room -= b["records"]
        ranges = batches[-1]
        if ranges and ranges[-1].partition == partition:
            ranges[-1].end = end
        else:
            ranges.append(OffsetRange(partition, reached.get(partition, b["first"]), end))
        reached[partition] = end
    return batches


def kafka_starting_offsets(topic: str, points: dict[int, int]) -> str:
    """The same resume points as a Kafka ``startingOffsets`` option value."""
    import json
    return json.dumps({topic: {str(p): int(o) for p, o in points.items()}})


def uncommitted(records: DataFrame, resume: DataFrame) -> DataFrame:
    """Records at or above their partition's resume offset; a partition absent
    from the log is read from its start."""
    return records.where(resume_predicate(resume_points(resume)))


def new_commits(loaded_records: DataFrame, job: str, resume: DataFrame) -> DataFrame:
    """Commit-log rows recording that ``loaded_records`` were processed: per
    partition, from the resume offset (or the first loaded one) to one past
    the last loaded offset."""
    span = loaded_records.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("_lo"),
                                                          F.max("kafka_offset").alias("_hi"))
    return (span.join(resume.select("kafka_partition", "resume_offset"), ["kafka_partition"], "left")
            .select(F.lit(job).alias("job"), "kafka_partition",
                    F.coalesce("resume_offset", "_lo").alias("start_offset"),
                    (F.col("_hi") + 1).alias("end_offset"),
                    F.current_timestamp().alias("committed_at")))


def backlog(records: DataFrame, commit_log: DataFrame, job: str) -> DataFrame:
    """Per partition present in the topic: resume offset, last offset, distinct
    offsets still pending, and the last commit time."""
    resume = resume_offsets(commit_log, job)
    tagged = records.select("kafka_partition", "kafka_offset").join(resume, ["kafka_partition"], "left")
    pending = F.col("resume_offset").isNull() | (F.col("kafka_offset") >= F.col("resume_offset"))
    return (tagged.groupBy("kafka_partition")
            .agg(F.first("resume_offset").alias("resume_offset"),
                 F.max("kafka_offset").alias("last_offset"),
                 F.count_distinct(F.when(pending, F.col("kafka_offset"))).alias("pending"),
                 F.first("last_commit").alias("last_commit"))
            .select(F.lit(job).alias("job"), "kafka_partition", "resume_offset", "last_offset",
                    F.col("pending").cast("long"), "last_commit"))


def commit_gaps(commit_log: DataFrame) -> DataFrame:
    """Maximal offset runs between the first start and the last end of each
    (job, partition) that no committed [start, end) range covers."""
    ranges = commit_log.select("job", "kafka_partition", "start_offset", "end_offset").distinct()
    w = (Window.partitionBy("job", "kafka_partition").orderBy("start_offset", "end_offset")
         .rowsBetween(Window.unboundedPreceding, -1))
    covered = ranges.withColumn("_reach", F.max("end_offset").over(w))
    return (covered.where(F.col("_reach").isNotNull() & (F.col("start_offset") > F.col("_reach")))
            .select("job", "kafka_partition", F.col("_reach").alias("gap_start"),
                    F.col("start_offset").alias("gap_end"),
                    (F.col("start_offset") - F.col("_reach")).alias("gap_size")))
