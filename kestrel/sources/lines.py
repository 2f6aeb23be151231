"""The hourly page-view dump as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored dump, one row per stored line: ``line_id``, ``source_file``,
    ``line``. A chunk read twice appears twice with the same ``line_id``."""
    return read_table(spark, data_dir, "pageview_lines").select("line_id", "source_file", "line")


def read_text_dump(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read raw dump files (plain or compressed text) into the same shape.

    Only a line feed ends a line, so a carriage return stays part of its text.
    ``source_file`` is the file name; a file that is listed twice is read once.
    ``line_id`` is unique within one reading. Together with ``file_path`` and
    ``block_start``, where the piece of the file that one task reads begins, it
    places the line: ids grow within a piece (see :func:`number_lines`)."""
    files = spark.read.format("binaryFile").load(paths).select("path").distinct().collect()
    lines = spark.read.option("lineSep", "\n").text([f["path"] for f in files])
    return lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def number_lines(stored: DataFrame) -> DataFrame:
    """Add ``line_number``, from 1 in each file, to rows of :func:`read_text_dump`.

    The lines of each piece are counted, and the counts carried forward over the
    file's pieces; lines are neither sorted nor shuffled by file. All lines must
    be there, and stored: reading the files again may cut them differently."""
    piece = ["file_path", "block_start"]
    pieces = stored.groupBy(*piece).agg(F.min("line_id").alias("first_id"), F.count("*").alias("lines"))
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(*piece, (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first_id") + 1).alias("shift"))
    return stored.join(starts, piece).withColumn("line_number", F.col("line_id") + F.col("shift")).drop("shift")
