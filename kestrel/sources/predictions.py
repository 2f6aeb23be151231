"""The prediction store: one row per write, columns stored as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.schemas import PREDICTION_LOG
from kestrel.sources.messages import DEFAULT_MAX_FILES_PER_TRIGGER


def read_prediction_log(spark: SparkSession, path: str, *, fmt: str = "parquet",
                        options: dict[str, str] | None = None) -> DataFrame:
    """Batch read of every stored write (``fmt`` may name any table source,
    for example a Cassandra connector, with its ``options``)."""
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(path) if path else reader.load()
    return df.select(*PREDICTION_LOG.fieldNames())


def read_prediction_log_stream(spark: SparkSession, path: str, *,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of writes as they land in a folder of the store."""
    reader = (spark.readStream.schema(PREDICTION_LOG).format("parquet")
              .option("maxFilesPerTrigger", str(max_files_per_trigger or DEFAULT_MAX_FILES_PER_TRIGGER)))
    return reader.load(path)
