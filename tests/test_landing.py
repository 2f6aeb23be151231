"""Landing, received offsets and minute averages, with records late, repeated and out of order."""

from __future__ import annotations

import os
import random

from kestrel.operators.offsets import RECEIVED, first_deliveries, merge_ranges, offset_ranges


def _ranges(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.select("kafka_partition", "first_offset", "last_offset", "deliveries").collect())


def test_ranges_join_over_blocks_and_gaps(spark, monkeypatch):
    monkeypatch.setattr("kestrel.operators.offsets.BLOCK_OFFSETS", 10)
    chance = random.Random(3)
    offsets = [o for o in range(200) if o % 37 and o % 41] + [5, 5, 100]
    chance.shuffle(offsets)
    frame = lambda some: spark.createDataFrame([("t", 0, o) for o in some], "topic string, kafka_partition int, kafka_offset long")
    whole = offset_ranges(frame(offsets))
    gaps = [-1, *[o for o in range(200) if not (o % 37 and o % 41)], 200]
    assert [(first, last) for _, first, last, _ in _ranges(whole)] == [(a + 1, b - 1) for a, b in zip(gaps, gaps[1:]) if b > a + 1]
    pieces = spark.createDataFrame([], RECEIVED)
    seen: set[int] = set()
    for start in range(0, len(offsets), 60):
        batch = frame(offsets[start : start + 60])
        fresh = sorted(r.kafka_offset for r in first_deliveries(batch, pieces).collect())
        assert fresh == sorted(set(offsets[start : start + 60]) - seen)
        seen |= set(fresh)
        pieces = spark.createDataFrame(merge_ranges(pieces.unionByName(offset_ranges(batch))).select(*pieces.columns).collect(), RECEIVED)
    assert _ranges(pieces) == _ranges(whole)
