"""Which broker offsets have arrived, kept as ranges.

A range is an unbroken run of offsets of one ``topic`` and ``kafka_partition``
with its ``deliveries``, copies included. The table grows with the gaps between
ranges, not with the messages, and tells a redelivered record from a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SOURCE = ["topic", "kafka_partition"]
RECEIVED = "topic string, kafka_partition int, first_offset bigint, last_offset bigint, deliveries bigint"

# Offsets that one task puts in order, so that a busy partition spreads over tasks.
BLOCK_OFFSETS = 1 << 20


def offset_ranges(records: DataFrame) -> DataFrame:
    """The ranges of a set of records."""
    offset = F.col("kafka_offset")
    counted = records.groupBy(*SOURCE, offset).agg(F.count("*").alias("deliveries"))
    inside = Window.partitionBy(*SOURCE, "block").orderBy("kafka_offset")
    runs = (counted.withColumn("block", F.floor(offset / BLOCK_OFFSETS))
            .withColumn("run", offset - F.row_number().over(inside)))
    return merge_ranges(runs.groupBy(*SOURCE, "block", "run").agg(
        F.min(offset).alias("first_offset"), F.max(offset).alias("last_offset"),
        F.sum("deliveries").alias("deliveries")))


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges that overlap or touch; their deliveries add up."""
    order = Window.partitionBy(*SOURCE).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int")
    numbered = ranges.withColumn("starts", starts).withColumn(
        "range", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*SOURCE, "range").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("deliveries").alias("deliveries")).drop("range")


def first_deliveries(records: DataFrame, received: DataFrame) -> DataFrame:
    """Each record once, without those that ``received`` holds already.

    Only ranges between the smallest and largest new offset are looked at: in a
    topic read in order there are none, and with late or repeated records there
    are as many as gaps near them."""
    once = records.dropDuplicates([*SOURCE, "kafka_offset"])
    spans = records.groupBy(*SOURCE).agg(F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high"))
    near = (received.join(spans, SOURCE).where("last_offset >= low and first_offset <= high")
            .groupBy(*SOURCE).agg(F.collect_list(F.struct("first_offset", "last_offset")).alias("held")))
    known = F.exists("held", lambda r: F.col("kafka_offset").between(r["first_offset"], r["last_offset"]))
    return once.join(near, SOURCE, "left").where(~F.coalesce(known, F.lit(False))).drop("held")
