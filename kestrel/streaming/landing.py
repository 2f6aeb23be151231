"""Streams that take broker records as delivered, in any order and more than once.

Each micro-batch writes one folder per output and the offset ranges received so
far, so a batch replayed after a failure rewrites the same folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.averages import keyed_values
from kestrel.operators.offsets import RECEIVED, first_deliveries, merge_ranges, offset_ranges
from kestrel.streaming import runner
from kestrel.streaming.averages import TOPIC, topic_stream

TOPICS = ("keyed_messages", "match_messages")
LANDED = "topic string, kafka_partition int, kafka_offset bigint, msg_key string, payload string, broker_ts timestamp"
LANDED_COLUMNS = [field.split()[0] for field in LANDED.split(", ")]
MINUTES = "minute_start timestamp, key string, total bigint, messages bigint, hour bigint"


def records_of(topics: dict[str, DataFrame]) -> DataFrame:
    """The records of several topics as one stream, each with its ``topic``."""
    named = [stream.withColumn("topic", F.lit(name)) for name, stream in topics.items()]
    records = named[0]
    for stream in named[1:]:
        records = records.unionByName(stream)
    return records


def _received_path(checkpoint: str, epoch_id: int) -> str:
    return f"{checkpoint}/received/epoch={epoch_id}"


def start_receiving(records: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None] | None = None, *,
                    trigger: str | float | None = "available-now") -> StreamingQuery:
    """Keep the received offset ranges under ``checkpoint`` and give ``handle``
    each batch's new records, each once however often it was delivered."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        received = runner.read_output(batch.sparkSession, _received_path(checkpoint, epoch_id - 1), RECEIVED)
        if handle:
            handle(first_deliveries(batch, received), epoch_id)
        merge_ranges(received.unionByName(offset_ranges(batch))).write.mode("overwrite").parquet(_received_path(checkpoint, epoch_id))
        batch.unpersist()

    writer = records.writeStream.option("checkpointLocation", f"{checkpoint}/stream").foreachBatch(write)
    return runner.with_trigger(writer, trigger).start()


def received_offsets(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The ranges of offsets that have arrived, and how many records came again."""
    ranges = runner.latest_epoch(spark, f"{checkpoint}/received", RECEIVED)
    again = F.col("deliveries") - (F.col("last_offset") - F.col("first_offset") + 1)
    return ranges.select("topic", "kafka_partition", "first_offset", "last_offset", again.alias("redelivered"))


def start_landing(topics: dict[str, DataFrame], output: str, checkpoint: str, *,
                  trigger: str | float | None = "available-now") -> StreamingQuery:
    """Append every record of the topics to one table, keys and payloads as text.

    Records are known by topic, partition and offset. Read the table with
    :func:`landed_records`; :func:`received_offsets` shows what is missing."""
    def land(fresh: DataFrame, epoch_id: int) -> None:
        fresh.select(*LANDED_COLUMNS).write.mode("overwrite").parquet(f"{output}/epoch={epoch_id}")

    return start_receiving(records_of(topics), checkpoint, land, trigger=trigger)


def landed_records(spark: SparkSession, output: str) -> DataFrame:
    return runner.read_epochs(spark, output, LANDED).select(*LANDED_COLUMNS)


def start_minute_averages(messages: DataFrame, output: str, checkpoint: str, *,
                          trigger: str | float | None = "available-now") -> StreamingQuery:
    """Keep each key's mean per minute of broker time.

    A message counts in its own minute however late it comes. Each batch writes
    the new totals of the minutes that it changes, and reads earlier ones only
    of the hours that these lie in."""
    def update(fresh: DataFrame, epoch_id: int) -> None:
        minute = F.date_trunc("minute", "broker_ts").alias("minute_start")
        values = keyed_values(fresh, keep=["broker_ts"]).select(minute, "key", F.col("value").cast("bigint").alias("value"))
        added = values.groupBy("minute_start", "key").agg(F.sum("value").alias("total"), F.count("*").alias("messages"))
        added = added.withColumn("hour", F.floor(F.unix_seconds("minute_start") / 3600)).persist()
        hours = [row["hour"] for row in added.select("hour").distinct().collect()]
        stored = runner.read_epochs(fresh.sparkSession, output, MINUTES)
        before = _latest_minutes(stored.where((F.col("epoch") < epoch_id) & F.col("hour").isin(hours)))
        now = before.join(added.select("minute_start", "key"), ["minute_start", "key"], "left_semi").unionByName(added)
        (now.groupBy("minute_start", "key", "hour").agg(F.sum("total").alias("total"), F.sum("messages").alias("messages"))
         .write.mode("overwrite").partitionBy("hour").parquet(f"{output}/epoch={epoch_id}"))
        added.unpersist()

    return start_receiving(records_of({TOPIC: messages}), checkpoint, update, trigger=trigger)


def _latest_minutes(stored: DataFrame) -> DataFrame:
    last = stored.groupBy("minute_start", "key", "hour").agg(F.max_by(F.struct("total", "messages"), "epoch").alias("now"))
    return last.select("minute_start", "key", "hour", "now.total", "now.messages")


def minute_averages(spark: SparkSession, output: str) -> DataFrame:
    """Each minute and key with its messages and their mean, as last updated."""
    stored = _latest_minutes(runner.read_epochs(spark, output, MINUTES))
    return stored.select("minute_start", "key", "messages", (F.col("total").cast("double") / F.col("messages")).alias("average"))


# --------------------------------------------------------------------------
# Whole jobs over a data folder; the same ``folder`` resumes where a run stopped
# --------------------------------------------------------------------------

def _topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: topic_stream(spark, data_dir, name) for name in TOPICS}


def land_topics(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Land both stored topics in one table, every record once."""
    output, checkpoint = runner.run_dirs(spark, "landing", folder)
    runner.finish(start_landing(_topics(spark, data_dir), output, checkpoint))
    return landed_records(spark, output)


def stream_received_offsets(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The ranges of offsets received from both topics."""
    _, checkpoint = runner.run_dirs(spark, "received-offsets", folder)
    runner.finish(start_receiving(records_of(_topics(spark, data_dir)), checkpoint))
    return received_offsets(spark, checkpoint)


def stream_minute_averages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each key's mean per minute of the value topic."""
    output, checkpoint = runner.run_dirs(spark, "minute-averages", folder)
    runner.finish(start_minute_averages(topic_stream(spark, data_dir), output, checkpoint))
    return minute_averages(spark, output)
