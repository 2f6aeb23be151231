"""Batch jobs over the stored value topic (``keyed_messages.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import averages as av
from kestrel.sources.messages import read_messages as _distinct_messages
from kestrel.sources.tables import read_table


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_messages")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message once, with all broker columns and no parsing."""
    return _distinct_messages(messages(spark, data_dir))


def parse_keyed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return av.parse_keyed_values(messages(spark, data_dir))


def keyed_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return av.keyed_message_quarantine(messages(spark, data_dir))


def key_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return av.key_value_stats(av.parse_keyed_values(messages(spark, data_dir)))


def running_average(spark: SparkSession, data_dir: str,
                    block_width: int = av.DEFAULT_BLOCK_WIDTH) -> DataFrame:
    return av.running_average(av.keyed_values(messages(spark, data_dir)), block_width)


def late_messages(spark: SparkSession, data_dir: str, topic: str = "keyed_messages",
                  block_width: int = av.DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Late broker times per partition of a stored topic."""
    return av.late_messages(read_table(spark, data_dir, topic), block_width)
