"""Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kestrel.schemas import BROKER_MESSAGE, PAGEVIEW_LINES, PREDICTION_LOG
from kestrel.session import table_path

# Raw tables whose layout is fixed. Reading them with the known schema skips
# the job that would otherwise open file footers to infer it. The snapshot
# export is read with its own columns, which are then bound by name.
KNOWN_SCHEMAS: dict[str, StructType] = {
    "pageview_lines": PAGEVIEW_LINES,
    "keyed_messages": BROKER_MESSAGE,
    "match_messages": BROKER_MESSAGE,
    "prediction_log": PREDICTION_LOG,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; projections and filters applied
    later reach the Parquet scan."""
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
