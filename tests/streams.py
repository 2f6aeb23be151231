"""Stage micro-batches as files in a landing folder, in arrival order."""

from __future__ import annotations

import glob
import os
import time

from pyspark.sql import SparkSession

from tests.tables import SCHEMAS

_clock = [time.time()]


def stage(spark: SparkSession, landing: str, name: str, rows: list[tuple]) -> None:
    """Append one file holding ``rows``; its modification time is later than
    every file staged before, so the stream reads files in staging order."""
    before = set(glob.glob(os.path.join(landing, "*.parquet")))
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(landing)
    _clock[0] = max(_clock[0] + 2, time.time())
    for path in set(glob.glob(os.path.join(landing, "*.parquet"))) - before:
        os.utime(path, (_clock[0], _clock[0]))
