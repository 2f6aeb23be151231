"""Model selection, retraining, backfill and the lookup store."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from kestrel.operators import matches as mt
from kestrel.operators import model as ml
from kestrel.operators import predictions as pr
from kestrel.plans import backfill, matches, predictions, selection
from kestrel.plans.prediction_sql import PREDICTION_SQL
from kestrel.schemas import MATCH_SNAPSHOT, SNAPSHOT_COLUMNS
from tests.oracle import assert_matches_sql
from tests.tables import write_table


def _snapshots(count: int, first: int = 1, upside_down: bool = False, seed: int = 1) -> list[tuple]:
    """Made-up matches that the team with more gold wins, or loses if ``upside_down``."""
    chance, rows = random.Random(seed), []
    for i in range(count):
        row = {f.name: 0.0 if f.dataType.typeName() == "double" else chance.randint(0, 1) for f in MATCH_SNAPSHOT}
        row |= {"match_id": first + i, "blue_gold": chance.randint(10_000, 20_000), "red_gold": 15_000}
        row["blue_win"] = int((row["blue_gold"] > 15_000) != upside_down)
        rows.append(tuple(row[f.name] for f in MATCH_SNAPSHOT))
    return rows


def test_each_row_is_held_out_once_and_the_best_forest_saved(spark, scratch):
    write_table(spark, scratch, "match_snapshots", _snapshots(300) + _snapshots(20, seed=2))
    path = os.path.join(scratch, "forest")
    rows = selection.tune_forest(spark, scratch, path).collect()
    assert sorted((r.trees, r.max_depth) for r in rows) == sorted(selection.SETTINGS)
    assert {r.held_out_rows for r in rows} == {matches.training_rows(spark, scratch).count()}
    assert all(r.mae <= 0.4 and r.accuracy >= 0.75 for r in rows)
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].mae == min(r.mae for r in rows)
    saved = ml.model_summary(ml.load_model(path))
    assert (saved["trees"], saved["max_depth"]) == (chosen[0].trees, chosen[0].max_depth)


def test_a_model_is_replaced_only_by_a_better_one(spark, scratch):
    """First the world has changed and the new matches help; then the saved model already knows it."""
    frame = lambda rows: spark.createDataFrame(rows, MATCH_SNAPSHOT)
    export = frame(_snapshots(60))
    new = frame(_snapshots(400, first=1000, upside_down=True, seed=3) + _snapshots(5, seed=4)).withColumn("msg_id", F.monotonically_increasing_id())
    path = os.path.join(scratch, "forest")
    ml.save_model(ml.train_model(mt.match_features(export)), path)
    first = selection.replace_if_better(export, new, path)
    assert first["replaced"] and first["candidate_mae"] < first["current_mae"]
    assert (first["current_rows"], first["candidate_rows"], first["holdout_matches"]) == (60, 380, 80)
    ml.save_model(ml.train_model(mt.match_features(new.select(*SNAPSHOT_COLUMNS))), path)
    before = [r.win_probability for r in ml.score(ml.load_model(path), mt.match_features(export)).orderBy("match_id").collect()]
    assert not selection.replace_if_better(export, new, path)["replaced"]
    assert before == [r.win_probability for r in ml.score(ml.load_model(path), mt.match_features(export)).orderBy("match_id").collect()]


def test_one_seed_gives_one_forest_and_a_new_export_another(spark, scratch):
    rows = _snapshots(400)
    features = mt.match_features(spark.createDataFrame(rows, MATCH_SNAPSHOT))
    scores = [[r.win_probability for r in ml.score(ml.train_model(f), features).orderBy("match_id").collect()]
              for f in (features.coalesce(1), features.orderBy("blue_win").repartition(7))]
    assert scores[0] == scores[1]
    write_table(spark, scratch, "match_snapshots", rows)
    first = matches.model_path(spark, scratch)
    assert matches.model_path(spark, scratch) == first
    write_table(spark, scratch, "match_snapshots", _snapshots(300, upside_down=True))
    assert matches.model_path(spark, scratch) != first


def test_backfill_fills_every_gap_once(spark, mid_dir, scratch):
    store = os.path.join(scratch, "log")
    predictions.log(spark, mid_dir).write.parquet(store)
    before = {r.match_id: tuple(r) for r in pr.current_predictions(spark.read.parquet(store)).collect()}
    found = {r.match_id: r for r in backfill.backfill_predictions(spark, mid_dir, store).collect()}
    sent = {r.match_id for r in matches.parse_matches(spark, mid_dir).select("match_id").collect()}
    gaps = {m for m in sent if m not in before or before[m][2] is None}
    assert found.keys() == gaps and gaps
    assert all(r.reason == ("null_score" if m in before else "missing") and 0 <= r.win_probability <= 1 for m, r in found.items())
    after = {r.match_id: tuple(r) for r in pr.current_predictions(spark.read.parquet(store)).collect()}
    assert all(after[m][1:3] == (r.blue_win, r.win_probability) for m, r in found.items())
    assert {m: row for m, row in after.items() if m not in gaps} == {m: row for m, row in before.items() if m not in gaps}
    assert backfill.backfill_predictions(spark, mid_dir, store).count() == 0
    writes = spark.read.parquet(store)
    assert writes.select("write_id").distinct().count() == writes.count()


def test_lookups_read_one_file(spark, mid_dir, scratch):
    path = os.path.join(scratch, "store")
    for _ in range(2):
        store = predictions.build_lookup_store(spark, mid_dir, path, rows_per_file=300)
    assert_matches_sql(store.drop("store_file"), PREDICTION_SQL["read_predictions"], mid_dir)
    files = sorted(tuple(r) for r in store.groupBy("store_file").agg(F.min("match_id"), F.max("match_id"), F.count("*")).select(
        "min(match_id)", "max(match_id)", "count(1)").collect())
    assert all(a[1] < b[0] for a, b in zip(files, files[1:])) and max(f[2] for f in files) <= 300
    assert len(files) <= 4 * -(-store.count() // 300)
    wanted = files[1][0]
    one = pr.lookup_prediction(store, wanted)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PushedFilters: \[.*EqualTo\(match_id,{wanted}\)", plan)
    assert one.count() == 1 and pr.lookup_prediction(store, -5).count() == 0
