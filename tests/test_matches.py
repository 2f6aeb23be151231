"""Match parsing, binding by name, validation, features and the message
format (an exact round trip)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kestrel.operators import matches as mt
from kestrel.plans import matches as jobs
from kestrel.schemas import BROKER_MESSAGE, SNAPSHOT_COLUMNS
from kestrel.sources.snapshots import read_snapshot_export, write_snapshot_export
from tests.tables import messages, write_table

ROW = "4000000001,1,25000,350,80,9.5,23000,330,90,9.0,12,1,2,3,8,0,5,4"
HEADER = ",".join(["matchId", "blue_win", "blueGold"] + ["x"] * 15)


def _messages(spark, payloads, copies=()):
    return spark.createDataFrame(messages(payloads, copies, key=lambda p: p.split(",")[0] if p else None),
                                 BROKER_MESSAGE)


def test_parse_and_quarantine(spark):
    # Payloads made up for the test: a valid line and every damaged shape.
    fields = ROW.split(",")
    payloads = [
        HEADER,
        ROW,
        ",".join(fields[:17]),
        ROW + ",99",
        ",".join(fields[:3] + ["NA"] + fields[4:]),
        ",".join(fields[:5] + ["9,5"] + fields[6:]),
        ROW + "\r",
        " " + ROW,
        None,
        ",".join(fields[:2] + [""] + fields[3:]),
        ",".join(fields[:1] + ["-1"] + fields[2:]),
    ]
    df = _messages(spark, payloads, copies=(1,))
    good = {r.msg_id: r for r in mt.parse_matches(df).collect()}
    bad = {r.msg_id: (r.reason, r.bad_position) for r in mt.match_message_quarantine(df).collect()}
    assert sorted(good) == [1, 3, 10]
    assert good[1].blue_avg_level == 9.5 and good[1].match_id == 4000000001
    assert good[10].blue_win == -1
    assert bad == {0: ("bad_field", 1), 2: ("too_few_fields", None), 4: ("bad_field", 4),
                   5: ("bad_field", 11), 6: ("bad_field", 18), 7: ("bad_field", 1),
                   8: ("null_payload", None), 9: ("bad_field", 3)}


def test_features_follow_the_definition(spark):
    df = _messages(spark, [ROW])
    f = mt.match_features(mt.parse_matches(df)).first()
    assert (f.delta_average_level, f.delta_gold, f.delta_minions_killed,
            f.delta_jungle_minions_killed) == (0.5, 2000, 20, -10)
    assert (f.blue_towers_destroyed, f.red_towers_destroyed, f.blue_herald_kills,
            f.red_herald_kills, f.blue_dragon_kills, f.red_dragon_kills) == (3, 4, 1, 0, 2, 5)
    assert "blue_champ_kills" not in f.asDict()


def test_binding_by_name(spark, mid_dir, scratch):
    table = jobs.snapshots(spark, mid_dir)
    shuffled = table.select(*reversed(table.columns)).withColumn("extra", table.match_id)
    write_snapshot_export(shuffled, os.path.join(scratch, "export"))
    bound = mt.conform_schema(read_snapshot_export(spark, os.path.join(scratch, "export")))
    assert bound.columns == SNAPSHOT_COLUMNS
    expected = mt.conform_schema(table)
    assert sorted(map(tuple, bound.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    with pytest.raises(ValueError, match="blue_gold"):
        mt.conform_schema(table.drop("blue_gold"))


def test_validation(spark, tmp_path):
    good = tuple([4000000001, 1] + [1] * 16)
    zero = tuple([4000000002, 0] + [0] * 16)
    rows = [good, good, zero,
            tuple([4000000003, 2] + [1] * 16),
            tuple([4000000004, 1, None] + [1] * 15),
            tuple([4000000005, 1, 5, -1] + [1] * 14),
            tuple([4000000001, 1, 7] + [1] * 15)]
    folder = str(tmp_path)
    write_table(spark, folder, "match_snapshots", [
        tuple(float(v) if isinstance(v, int) and i in (5, 9) else v for i, v in enumerate(r)) for r in rows])
    clean = jobs.load_match_snapshots(spark, folder, output=os.path.join(folder, "out"))
    assert sorted(r.match_id for r in clean.collect()) == [4000000001, 4000000001, 4000000002]
    quarantine = {r.match_id: r.failed_column
                  for r in jobs.read_snapshot_quarantine(spark, os.path.join(folder, "out")).collect()}
    assert quarantine == {4000000003: "blue_win", 4000000004: "blue_gold",
                          4000000005: "blue_minions_killed"}


def test_publish_then_parse_round_trip(spark, mid_dir):
    from pyspark.sql import functions as F
    original = mt.conform_schema(jobs.snapshots(spark, mid_dir))
    published = mt.snapshot_messages(original)
    topic = published.select(
        F.monotonically_increasing_id().alias("msg_id"), F.lit(0).alias("kafka_partition"),
        F.lit(0).cast("bigint").alias("kafka_offset"), F.col("key").alias("msg_key"),
        F.col("value").alias("payload"), F.current_timestamp().alias("broker_ts"))
    parsed = mt.parse_matches(topic).drop("msg_id")
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, original.dropna().distinct().collect()))
    # A row with an empty cell is published but cannot be parsed back.
    assert published.count() == original.distinct().count()


def test_parsed_and_quarantined_partition_the_messages(spark, odd_dir):
    table = jobs.match_messages(spark, odd_dir)
    good = {r.msg_id for r in mt.parse_matches(table).select("msg_id").collect()}
    bad = {r.msg_id for r in mt.match_message_quarantine(table).select("msg_id").collect()}
    every = {r.msg_id for r in table.select("msg_id").distinct().collect()}
    assert not good & bad and good | bad == every


def test_null_cell_publishes_empty_and_is_quarantined_at_its_position(spark):
    from kestrel.schemas import MATCH_SNAPSHOT
    row = [4000000001, 1, 25000, 350, 80, 9.5, 23000, 330, 90, 9.0, 12, 1, 2, 3, 8, 0, 5, 4]
    with_null = list(row)
    with_null[6] = None
    snapshots = spark.createDataFrame([tuple(row), tuple(with_null)], MATCH_SNAPSHOT)
    published = {r.value for r in mt.snapshot_messages(snapshots).collect()}
    assert ROW in published
    empty = next(v for v in published if v != ROW)
    assert empty.split(",")[6] == "" and len(empty.split(",")) == 18
    topic = _messages(spark, [ROW, empty])
    bad = {r.msg_id: (r.reason, r.bad_position) for r in mt.match_message_quarantine(topic).collect()}
    assert bad == {1: ("bad_field", 7)}


def test_gold_lead_bucket_edges(spark):
    from kestrel.schemas import MATCH_SNAPSHOT

    def snapshot(match_id, blue_gold, red_gold, win):
        return (match_id, win, blue_gold, 1, 1, 7.0, red_gold, 1, 1, 7.0, 0, 0, 0, 0, 0, 0, 0, 0)

    rows = [snapshot(1, 999, 1000, 0), snapshot(2, 1000, 1000, 1), snapshot(3, 1999, 1000, 1),
            snapshot(4, 2000, 1000, 0), snapshot(5, 0, 1000, 0), snapshot(6, 0, 1001, 1)]
    buckets = {r.gold_lead_bucket: (r.matches, r.blue_wins)
               for r in mt.win_rate_by_gold_lead(spark.createDataFrame(rows, MATCH_SNAPSHOT)).collect()}
    assert buckets == {-1000: (2, 0), 0: (2, 2), 1000: (1, 0), -2000: (1, 1)}


def test_extreme_gold_leads_do_not_stop_a_job(spark):
    """A lead beyond 32 bits is kept."""
    kinds = {"match_id": "bigint", "blue_avg_level": "double", "red_avg_level": "double"}
    row = spark.range(1).select(*(F.lit({"blue_gold": 2147483647, "red_gold": -5}.get(c, 1)).cast(kinds.get(c, "int")).alias(c) for c in SNAPSHOT_COLUMNS))
    assert mt.match_features(row).first().delta_gold == 2147483652
    assert mt.win_rate_by_gold_lead(row).first().gold_lead_bucket == 2147483000
