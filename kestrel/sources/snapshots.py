"""The training export of match snapshots (a headed CSV, or Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_snapshot_export(spark: SparkSession, path: str, *, fmt: str = "csv") -> DataFrame:
    """Read the export with its own column names.

    CSV is read with its header and every column as text: the columns are
    bound to the snapshot schema by name afterwards
    (:func:`kestrel.operators.matches.conform_schema`), so column order in the
    file does not matter and no inference pass over the data is needed."""
    if fmt == "csv":
        return (spark.read.option("header", True).option("inferSchema", False)
                .option("mode", "PERMISSIVE").csv(path))
    return spark.read.format(fmt).load(path)


def write_snapshot_export(snapshots: DataFrame, path: str, *, mode: str = "overwrite") -> None:
    """Write snapshots as a headed CSV export (null cells stay empty)."""
    snapshots.write.mode(mode).option("header", True).csv(path)
