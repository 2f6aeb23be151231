"""Drop redelivered broker records from a live stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.schemas import BROKER_MESSAGE, MESSAGE_COLUMNS
from kestrel.session import stream_source, work_path
from kestrel.sources.messages import read_topic_stream
from kestrel.streaming import runner


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """Pass each ``msg_id`` once. The ids already seen are kept in the
    checkpointed state store (RocksDB by default), so a copy is dropped however
    late it arrives."""
    return messages.dropDuplicates(["msg_id"]).select(*MESSAGE_COLUMNS)


def start_dedupe(messages: DataFrame, output: str, checkpoint: str, *,
                 trigger: str | float | None = "available-now"):
    """Append the deduplicated stream to the table at ``output``."""
    return runner.append_to_table(dedupe_messages(messages), output, checkpoint, trigger=trigger)


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored value topic as a stream into a table and return it."""
    output = work_path(spark, "deduped-messages")
    checkpoint = work_path(spark, "deduped-messages-checkpoint")
    source, pattern = stream_source(data_dir, "keyed_messages")
    messages = read_topic_stream(spark, source, file_glob=pattern)
    runner.finish(start_dedupe(messages, output, checkpoint))
    return runner.read_output(spark, output, BROKER_MESSAGE)
