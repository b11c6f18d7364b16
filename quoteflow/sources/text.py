"""Archived feed files as text lines (file name, line number, line).

A large file is read by many tasks, each of which knows only its own part of
it. The lines of all parts are counted first, which tells each part how many
lines stand before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILE, PART = "file_name", "_part"


def _lines(files: DataFrame) -> DataFrame:
    """Lines with their file and the position at which their part of it starts. Local files are named ``file:///...`` by every reader."""
    name = F.regexp_replace("_metadata.file_path", "^file:/(?!/)", "file:///")
    return files.select(name.alias(FILE), F.col("_metadata.file_block_start").alias(PART), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from lines with the start of their file part, as read.

    One task reads a part from start to end, so rows numbered as they are read
    stand in line order within it. The lines are read twice and not shuffled for sorting; should the second
    reading deal them out otherwise than the first, the job fails.
    """
    rows = lines.withColumn("_row", F.monotonically_increasing_id())
    parts = rows.groupBy(FILE, PART).agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy(FILE).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("_before", F.coalesce(before, F.lit(0)))
    within = F.col("_row") - F.col("_first")
    checked = F.when(within.between(0, F.col("_lines") - 1), within).otherwise(F.raise_error(F.lit("a file changed while it was read")))
    return (rows.join(parts, [FILE, PART])
            .select(FILE, (F.col("_before") + checked + 1).cast("long").alias("line_no"), "line"))


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of each file, with its 1-based line number.

    Lines end with a line feed. Empty lines stay empty strings, and a final
    line feed does not start another line.
    """
    return number_lines(_lines(spark.read.option("lineSep", "\n").text(paths)))


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines of files arriving in ``folder``, not numbered yet: apply ``number_lines`` to each micro-batch.

    Each new file is read once, whole, by one micro-batch; the query's
    checkpoint remembers which files were seen, whatever their names say.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _lines(reader.text(folder))
