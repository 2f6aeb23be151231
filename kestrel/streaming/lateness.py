"""Late broker times, reported per broker partition while a topic streams in.

A message is late when its broker time is earlier than the broker time of
some earlier offset of the same partition. The stream keeps each record's
partition, offset and time; the report applies the batch rules of
:mod:`kestrel.operators.averages` to what has arrived, in whatever order and
however often it was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.averages import late_messages
from kestrel.session import stream_source, work_path
from kestrel.sources.messages import read_topic_stream
from kestrel.streaming import runner

RECORD_TIMES = "kafka_partition int, kafka_offset bigint, broker_ts timestamp"


def start_late_message_report(messages: DataFrame, output: str, checkpoint: str, *,
                              trigger: str | float | None = "available-now"):
    """Keep the times of a stream of broker records in a table at ``output``."""
    times = messages.select("kafka_partition", "kafka_offset", "broker_ts")
    return runner.append_to_table(times, output, checkpoint, trigger=trigger)


def current_report(spark: SparkSession, output: str) -> DataFrame:
    """The report over all records that have arrived."""
    return late_messages(runner.read_output(spark, output, RECORD_TIMES))


def stream_late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live report over the stored value topic and return each
    partition's final counts."""
    output = work_path(spark, "late-report")
    checkpoint = work_path(spark, "late-report-checkpoint")
    source, pattern = stream_source(data_dir, "keyed_messages")
    runner.finish(start_late_message_report(read_topic_stream(spark, source, file_glob=pattern),
                                            output, checkpoint))
    return current_report(spark, output)
