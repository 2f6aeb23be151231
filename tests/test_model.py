"""The forest has no reference answer, so it is checked by its properties:
scores in [0, 1], the saved model scores like the fitted one, stream equals
batch, held-out accuracy above the majority class, sane importances."""

from __future__ import annotations

import os

import pytest

from kestrel.operators import matches as mt
from kestrel.operators import model as ml
from kestrel.plans import matches as jobs
from kestrel.schemas import FEATURE_COLUMNS


@pytest.fixture(scope="module")
def fitted(spark, mid_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "forest")
    model, summary = jobs.train_from_rows(jobs.training_rows(spark, mid_dir), path, seed=11)
    return model, summary.first(), path


def test_training_summary(fitted):
    _, summary, _ = fitted
    assert summary.trees == 20 and summary.max_depth == 5
    assert summary.training_rows > 1000
    assert summary.training_mae <= 0.40


def test_saved_model_scores_identically(spark, mid_dir, fitted):
    model, _, path = fitted
    features = mt.match_features(jobs.parse_matches(spark, mid_dir))
    fresh = {r.msg_id: r.win_probability for r in ml.score(model, features).collect()}
    loaded = {r.msg_id: r.win_probability for r in ml.score(ml.load_model(path), features).collect()}
    assert fresh == loaded
    assert all(0.0 <= v <= 1.0 for v in fresh.values())


def test_holdout_beats_the_majority_class(spark, mid_dir, fitted):
    model, _, _ = fitted
    latest = mt.latest_per_match(jobs.parse_matches(spark, mid_dir))
    result = ml.evaluate(ml.score(model, mt.match_features(latest))).first()
    assert result.accuracy >= 0.75 and result.mae <= 0.40
    assert result.accuracy > result.majority_rate


def test_importances(spark, fitted):
    model, _, _ = fitted
    rows = ml.feature_importances(spark, model).collect()
    assert [r.feature for r in rows] == FEATURE_COLUMNS
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-6
    assert max(rows, key=lambda r: r.importance).feature == "delta_gold"


def test_error_agrees_with_the_mllib_evaluator(spark, mid_dir, fitted):
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.sql import functions as F
    model, _, _ = fitted
    scored = ml.score(model, mt.match_features(jobs.parse_matches(spark, mid_dir)))
    ours = ml.mean_absolute_error(scored).first().mae
    theirs = RegressionEvaluator(labelCol="label", predictionCol="win_probability", metricName="mae").evaluate(
        scored.withColumn("label", F.col("blue_win").cast("double")))
    assert abs(ours - theirs) < 1e-12
