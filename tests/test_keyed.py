"""Keyed values: parsing rules, statistics, running means in batch and as a
stream across micro-batches, restarts and redeliveries."""

from __future__ import annotations

import os

import pytest
from kestrel.plans import keyed as jobs
from tests.oracle import assert_matches_sql
from tests.tables import messages


def values_df(spark, payloads, copies=()):
    from tests.tables import SCHEMAS
    return spark.createDataFrame(messages(payloads, copies), SCHEMAS["keyed_messages"])


BATCH_1 = ["a,1", "b,10", "a,2"]
BATCH_2 = ["a,6", "c,0"]


def _two_batches():
    rows = messages(BATCH_1 + BATCH_2)
    return rows[:3], rows[3:]


def test_late_messages_split_partitions_into_blocks(spark, odd_dir):
    from kestrel.plans.keyed_sql import LATE_MESSAGES_SQL
    assert_matches_sql(jobs.late_messages(spark, odd_dir, block_width=3), LATE_MESSAGES_SQL, odd_dir)


def test_running_average_shuffles_the_rows_once(spark, mid_dir):
    df = jobs.running_average(spark, mid_dir)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    final = text.split("== Initial Plan ==")[0]
    assert final.count("REPARTITION_BY_COL") == 2 and "ReusedExchange" in final
