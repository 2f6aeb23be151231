"""Write small hand-built tables in the layout of the raw inputs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from kestrel.schemas import BROKER_MESSAGE, MATCH_SNAPSHOT, PAGEVIEW_LINES, PREDICTION_LOG

SCHEMAS = {
    "pageview_lines": PAGEVIEW_LINES,
    "keyed_messages": BROKER_MESSAGE,
    "match_messages": BROKER_MESSAGE,
    "match_snapshots": MATCH_SNAPSHOT,
    "prediction_log": PREDICTION_LOG,
}

T0 = dt.datetime(2026, 11, 4, 14, 0, 0)


def write_table(spark: SparkSession, folder: str, name: str, rows: list[tuple]) -> str:
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def lines_table(spark: SparkSession, folder: str, lines: list[str], copies: tuple[int, ...] = ()) -> str:
    """Lines numbered from 0; the listed positions are stored twice."""
    rows = []
    for i, line in enumerate(lines):
        rows.append((i, "pagecounts-test-00000", line))
        if i in copies:
            rows.append((i, "pagecounts-test-00000", line))
    return write_table(spark, folder, "pageview_lines", rows)


def messages(payloads: list[str | None], copies: tuple[int, ...] = (), key=None) -> list[tuple]:
    """Broker records numbered from 0 in arrival order; listed ones are
    delivered a second time at the end."""
    rows = [(i, i % 3, i // 3, key(p) if key else None, p, T0 + dt.timedelta(seconds=i))
            for i, p in enumerate(payloads)]
    return rows + [rows[i] for i in copies]
