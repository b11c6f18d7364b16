"""Stream sources, runners and idempotent micro-batch sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "_batch_id"


def landed_topic_stream(spark: SparkSession, folder: str, table: str,
                        max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int = 8 * 2**30) -> DataFrame:
    """A landed topic table, ``<table>.parquet`` in ``folder``, as a stream.

    The table is one file or a folder of part files; parts that land later are
    picked up by later triggers, and the checkpoint remembers those already
    read. A backlog is taken in micro-batches of about ``max_bytes_per_trigger``,
    or of ``max_files_per_trigger`` files where that is given.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    # A stream takes a plain path for a folder; a pattern may match a single file as well.
    return reader.parquet(path.removesuffix("t") + "[t]")


def topic_parts(spark: SparkSession, folder: str, table: str, part_bytes: int = 32 * 2**20) -> int:
    """How many parts of ``part_bytes`` the files of a landed topic make. Messages take several times that once they are unpacked."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}.parquet")
    size = path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    return max(1, -(-size // part_bytes))


def run_until_caught_up(writer, checkpoint: str, trigger_available_now: bool = True) -> StreamingQuery:
    """Start ``writer`` with its checkpoint, process everything available, stop."""
    w = writer.option("checkpointLocation", checkpoint)
    if trigger_available_now:
        w = w.trigger(availableNow=True)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def batch_folder_writer(outputs: dict[str, Callable[[DataFrame], DataFrame]], roots: dict[str, str]):
    """``foreachBatch`` function writing each named output of a micro-batch to
    ``<root>/_batch_id=<id>``, replacing that folder. A batch replayed after a
    failure therefore replaces its earlier, possibly partial, output."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, make in outputs.items():
                make(batch).write.mode("overwrite").parquet(f"{roots[name]}/{BATCH_COL}={batch_id}")
        finally:
            batch.unpersist()
    return write


def read_batches(spark: SparkSession, root: str, columns: Sequence[str], schema=None) -> DataFrame:
    """All micro-batch outputs under ``root`` as one table of ``columns``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema.add(BATCH_COL, "long") if BATCH_COL not in schema.fieldNames() else schema)
    try:
        df = reader.parquet(root)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema).select(*columns)
    return df.select(*columns)


def upsert_log_writer(root: str):
    """``foreachBatch`` function for update-mode aggregates: each micro-batch's
    updated rows go to their own folder; readers keep the newest row per key."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/{BATCH_COL}={batch_id}")
    return write


def read_upsert_log(spark: SparkSession, root: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current table of an upsert log: per key, the row of the latest batch.
    Null key values are a key of their own. A batch holds a key once, so a log
    of one batch is read as it is, without a shuffle."""
    df = spark.read.parquet(root)
    batches = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{BATCH_COL}=*")
    if len(batches.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(batches)) == 1:
        return df.select(*columns)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return (df.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).select(*columns))
