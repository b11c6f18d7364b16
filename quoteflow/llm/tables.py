"""Intermediate tables of one run, kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.session import new_work_dir


class Workspace:
    """Parquet tables of one operator run.

    A saved table is computed once and read by several later steps; losing an
    executor costs a re-read. ``drop`` deletes tables that nothing reads any
    more. Tables that a returned DataFrame still reads stay in the folder.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.root = new_work_dir(spark, label)
        self._made: dict[str, str] = {}

    def path(self, name: str) -> str:
        """A path in this run's folder, for a table that the caller writes."""
        self._made[name] = f"{self.root}/{len(self._made)}-{name}"
        return self._made[name]

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._made[name])
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def free_name(name: str, df: DataFrame) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")
