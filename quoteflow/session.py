"""Session-level helpers: the shared work folder and input spreading."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

INPUT_TASKS = "quoteflow.inputTasks"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sink folders and merge targets of the jobs live
    under it. On a cluster it must be set to shared storage; only a local
    session without one gets a fresh temporary folder (as tests do).
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running quoteflow jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared root, unique to this call."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A batch input dealt to as many tasks as the session setting ``quoteflow.inputTasks`` says; as it is without one.

    JSON decoding is CPU-bound, and a table that was landed as one row group
    is read, and so decoded, by a single task. Set it for such inputs only:
    all raw rows are shuffled then. They are hash-partitioned on ``keys`` (their source position),
    which gives the same parts when a task is repeated.
    """
    tasks = df.sparkSession.conf.get(INPUT_TASKS, None)
    return df if df.isStreaming or not tasks else df.repartition(int(tasks), *keys)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    For a narrow intermediate that later steps read several times: it is
    computed once, in one job (the upstream JSON decode is not repeated), the
    lineage is cut, and a lost executor costs a re-read, not a recomputation
    from the raw feed. Parquet keeps the copy columnar and compressed.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
