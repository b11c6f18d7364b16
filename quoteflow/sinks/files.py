"""File sinks: date-partitioned folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Folder values for text that a plain partition path cannot keep apart:
# Spark writes both null and "" to its default partition, so "" is stored as
# EMPTY_MARK and a value that starts with ESCAPE gets one more ESCAPE in front.
ESCAPE = "~"
EMPTY_MARK = "~"


def encode_partition_text(c: Column) -> Column:
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c == "", F.lit(EMPTY_MARK))
            .when(c.startswith(ESCAPE), F.concat(F.lit(ESCAPE), c))
            .otherwise(c))


def decode_partition_text(c: Column) -> Column:
    return (F.when(c == EMPTY_MARK, F.lit(""))
            .when(c.startswith(ESCAPE), F.substr(c, F.lit(2)))
            .otherwise(c))


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` under one subfolder per distinct text of ``column``,
    replacing the folder's content. Rows are rebalanced by the partition value
    first, so each value is written by few tasks (adaptive execution splits a
    hot value across several)."""
    encoded = df.withColumn(column, encode_partition_text(F.col(column)))
    (encoded.hint("rebalance", column)
     .write.mode("overwrite").partitionBy(column).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, column: str,
                     value: str | None = None, only: bool = False) -> DataFrame:
    """Read a folder written by ``write_partitioned`` with ``column`` as text,
    columns in ``schema`` order. With ``only``, just the partition of ``value``
    is read (the filter prunes folders)."""
    raw = (spark.read.schema(schema).option("basePath", path).parquet(path)
           .withColumn(column, F.col(column).cast("string")))
    if only:
        enc = encode_partition_text(F.lit(value).cast("string"))
        raw = raw.where(F.col(column).eqNullSafe(enc))
    return raw.withColumn(column, decode_partition_text(F.col(column))).select(*schema.fieldNames())
