"""Prediction store: current rows, reports on known rows, upserts in batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kestrel.operators import predictions as pr
from kestrel.plans import predictions as jobs
from kestrel.plans.prediction_sql import READ_PREDICTIONS_SQL
from tests.oracle import assert_matches_sql
from tests.tables import SCHEMAS, write_table

T0 = dt.datetime(2026, 11, 4, 14, 0, 0)


def log(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["prediction_log"])


KNOWN = [(0, "1", "1", "0.875", T0), (1, "2", "0", "0.5", T0), (2, "3", "0", "0.25", T0),
         (3, "4", "0", "0.75", T0)]


def test_reports_on_known_rows(spark):
    current = pr.current_predictions(log(spark, KNOWN))
    acc = pr.prediction_accuracy(current).first()
    assert (acc.scored, acc.correct, acc.accuracy) == (4, 3, 0.75)
    assert pr.prediction_mae(current).first().mae == 0.40625
    confusion = {(r.blue_win, r.predicted_win): r.matches for r in pr.prediction_confusion(current).collect()}
    assert confusion == {(1, 1): 1, (0, 0): 2, (0, 1): 1}
    bands = {r.band: r.matches for r in pr.prediction_calibration(current).collect()}
    assert bands == {8: 1, 5: 1, 2: 1, 7: 1}


def test_latest_write_wins(spark):
    rows = [(0, "7", "1", "0.2", T0), (1, "7", "1", "0.9", T0 + dt.timedelta(seconds=5)),
            (2, "8", "0", "0.1", T0), (3, "8", "0", "0.3", T0),
            (4, "0009", "1", "1.0E-4", T0), (5, "x9", "1", "0.5", T0), (6, "10", "1", None, T0)]
    current = {r.match_id: r for r in pr.current_predictions(log(spark, rows)).collect()}
    assert sorted(current) == [7, 8, 9, 10]
    assert current[7].win_probability == 0.9
    assert current[8].win_probability == 0.3
    assert current[9].win_probability == 1.0e-4
    assert current[10].win_probability is None
    exists = pr.prediction_exists(pr.current_predictions(log(spark, rows)), 10).first()
    assert exists.found is True
    assert pr.prediction_exists(pr.current_predictions(log(spark, rows)), 11).first().found is False
    assert pr.lookup_prediction(pr.current_predictions(log(spark, rows)), 9).first().match_id == 9


def test_empty_store(spark):
    current = pr.current_predictions(log(spark, []))
    assert pr.prediction_accuracy(current).first().accuracy is None
    assert pr.prediction_mae(current).first().mae is None
    assert pr.random_prediction(current, 1).count() == 0


def test_random_pick_is_a_current_row_and_repeatable(spark, mid_dir):
    current = jobs.read_predictions(spark, mid_dir)
    first = pr.random_prediction(current, 5).collect()
    assert first == pr.random_prediction(current, 5).collect()
    assert len(first) == 1
    assert current.where(current.match_id == first[0].match_id).collect() == first
    picks = {pr.random_prediction(current, s).first().match_id for s in range(8)}
    assert len(picks) > 1


def test_stringify_round_trips(spark, mid_dir):
    current = jobs.read_predictions(spark, mid_dir)
    text = {r.match_id: r for r in pr.stringify_rows(current).collect()}
    for row in current.collect():
        t = text[str(row.match_id)]
        assert (float(t.win_probability) if t.win_probability is not None else None) == row.win_probability
        assert t.blue_win == (str(row.blue_win) if row.blue_win is not None else None)


@pytest.mark.parametrize("cuts", [[], [500], [300, 1200, 2000]])
def test_merge_in_batches(spark, mid_dir, scratch, cuts):
    from pyspark.sql import functions as F
    writes = jobs.log(spark, mid_dir)
    edges = [None, *cuts, None]
    store = os.path.join(scratch, "store")
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("write_id") >= lo)
        if hi is not None:
            cond = cond & (F.col("write_id") < hi)
        pr.merge_predictions(spark, writes.where(cond), store)
    pr.merge_predictions(spark, writes.where(F.col("write_id") < (cuts[0] if cuts else 10**9)), store)
    final = pr.read_store(spark, store).select(*pr.PREDICTION_COLUMNS)
    assert_matches_sql(final, READ_PREDICTIONS_SQL, mid_dir)


def test_jobs_over_a_folder(spark, tmp_path):
    folder = str(tmp_path)
    write_table(spark, folder, "prediction_log", KNOWN)
    assert jobs.prediction_accuracy(spark, folder).first().accuracy == 0.75
    dupes = jobs.duplicate_prediction_writes(spark, folder).collect()
    assert dupes == []


def test_calibration_band_edges(spark):
    rows = [(0, "1", "1", "1.0", T0), (1, "2", "0", "0.0", T0), (2, "3", "1", "0.1", T0),
            (3, "4", "0", "0.0999", T0)]
    bands = {r.band: (r.matches, r.win_rate)
             for r in pr.prediction_calibration(pr.current_predictions(log(spark, rows))).collect()}
    assert bands == {9: (1, 1.0), 0: (2, 0.0), 1: (1, 1.0)}


def test_scores_are_decimal_or_null(spark):
    """Made-up score texts that only look like numbers to a cast."""
    from kestrel.operators.predictions import current_predictions
    texts = ["0.5", "1.0E-4", ".25", "NaN", "Infinity", "0.5d", "0x1p-1", " 0.5", "", "0.5\n"]
    log = spark.createDataFrame([(i, str(i), "1", t) for i, t in enumerate(texts)],
                                "write_id long, match_id string, blue_win string, win_probability string")
    log = log.withColumn("written_at", F.timestamp_seconds("write_id"))
    got = [r.win_probability for r in current_predictions(log).orderBy("match_id").collect()]
    assert got == [0.5, 1.0e-4, 0.25] + [None] * 7


def test_an_unfinished_merge_loses_nothing(spark, scratch):
    """A version folder that a cut-off write left behind is neither read nor built upon."""
    from kestrel.operators.predictions import STORE_COLUMNS, merge_predictions, read_store
    schema = "write_id long, match_id string, blue_win string, win_probability string, written_at timestamp"
    writes = lambda ids: spark.createDataFrame([(i, str(i), "1", "0.5", None) for i in ids], schema).withColumn("written_at", F.timestamp_seconds("write_id"))
    store = f"{scratch}/store"
    assert merge_predictions(spark, writes(range(20)), store) == 1
    read_store(spark, store).limit(3).select(*STORE_COLUMNS).write.parquet(f"{store}/version=2")
    assert read_store(spark, store).count() == 20
    assert merge_predictions(spark, writes(range(15, 25)), store) == 2
    assert read_store(spark, store).count() == 25
