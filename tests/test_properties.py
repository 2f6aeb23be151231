"""Property tests: exact round trips and batching-independent results."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from kestrel.operators import matches as mt
from kestrel.schemas import BROKER_MESSAGE, MATCH_SNAPSHOT
from tests.tables import messages

INT = st.integers(-2**31, 2**31 - 1)
LEVEL = st.integers(0, 180).map(lambda tenths: tenths / 10)
SNAPSHOT = st.tuples(st.integers(0, 2**63 - 1), st.integers(0, 1), INT, INT, INT, LEVEL, INT, INT, INT,
                     LEVEL, INT, INT, INT, INT, INT, INT, INT, INT)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(SNAPSHOT, min_size=1, max_size=20))
def test_publish_then_parse_is_exact(spark, rows):
    snapshots = spark.createDataFrame(rows, MATCH_SNAPSHOT)
    published = mt.snapshot_messages(snapshots).collect()
    topic = spark.createDataFrame(messages([r.value for r in published]), BROKER_MESSAGE)
    parsed = mt.parse_matches(topic).drop("msg_id")
    assert sorted(map(tuple, parsed.collect())) == sorted(set(rows))


WRITE = st.tuples(st.sampled_from(["7", "007", "8", "x8", "9", "09"]), st.sampled_from(["0", "1", "2x"]),
                  st.sampled_from(["0.25", "0.5", "1.0E-4", "bad", None]), st.integers(0, 3))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(writes=st.lists(WRITE, max_size=25))
def test_current_prediction_is_the_latest_write(spark, writes):
    import datetime as dt
    from kestrel.operators import predictions as pr
    from kestrel.schemas import PREDICTION_LOG
    t0 = dt.datetime(2026, 11, 4, 14, 0, 0)
    rows = [(i, mid, win, score, t0 + dt.timedelta(seconds=sec))
            for i, (mid, win, score, sec) in enumerate(writes)]
    got = {r.match_id: (r.blue_win, r.win_probability, r.written_at)
           for r in pr.current_predictions(spark.createDataFrame(rows, PREDICTION_LOG)).collect()}
    latest = {}
    for write_id, mid, win, score, at in rows:
        if not mid.isdigit():
            continue
        key = int(mid)
        if key not in latest or (at, write_id) > latest[key][0]:
            latest[key] = ((at, write_id), win, score)
    expect = {}
    for key, ((at, _), win, score) in latest.items():
        try:
            value = float(score) if score is not None else None
        except ValueError:
            value = None
        expect[key] = (int(win) if win.lstrip("-").isdigit() else None, value, at)
    assert got == expect
