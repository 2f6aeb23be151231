"""Choosing a forest: settings by cross-validation, and a new model against the current one."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import matches as mt
from kestrel.operators import model as ml
from kestrel.plans.matches import match_messages, model_path, training_rows
from kestrel.session import work_path

# Settings compared: trees and their greatest depth.
SETTINGS = [(trees, depth) for trees in (20, 50) for depth in (5, 8)]
FOLDS = 3
# Forests fitted at the same time, so that small stages share the cluster. Each
# fit keeps its binned rows in memory, so large ones take turns.
PARALLEL_FITS, PARALLEL_TASKS = 4, 32


def _errors(scored: DataFrame) -> list:
    """Aggregates of scored rows: how many, mean absolute error, share of right outcomes."""
    right = (F.col("win_probability") > 0.5) == (F.col("blue_win") == 1)
    return [F.count("*").alias("held_out_rows"), F.avg(F.abs(F.col("win_probability") - F.col("blue_win"))).alias("mae"),
            F.avg(right.cast("double")).alias("accuracy")]


def cross_validate(features: DataFrame, settings: list[tuple[int, int]] = SETTINGS, folds: int = FOLDS,
                   seed: int = ml.DEFAULT_SEED) -> list[dict]:
    """Score every row with a forest that has not seen its match, for each
    setting; the best comes first.

    A match's rows share a fold, given by a hash of its id and the seed, so all
    settings are judged on the same folds. Smallest error wins, then fewer
    trees, then less depth. Rows are dealt to tasks once, for all fits."""
    rows = ml.deal_rows(features).withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "match_id"), F.lit(folds))).persist()

    def judge(setting: tuple[int, int]) -> dict:
        trees, depth = setting
        held_out = [ml.score(ml.fit_forest(rows.where(F.col("fold") != fold), seed, trees, depth), rows.where(F.col("fold") == fold))
                    for fold in range(folds)]
        scored = reduce(DataFrame.unionByName, held_out)
        return {"trees": trees, "max_depth": depth, **scored.agg(*_errors(scored)).first().asDict()}

    with ThreadPool(max(1, min(PARALLEL_FITS, PARALLEL_TASKS // rows.rdd.getNumPartitions()))) as pool:
        judged = pool.map(judge, settings)
    rows.unpersist()
    return sorted(judged, key=lambda s: (s["mae"] if s["mae"] is not None else float("inf"), s["trees"], s["max_depth"]))


def tune_forest(spark: SparkSession, data_dir: str, model_dir: str | None = None, seed: int = ml.DEFAULT_SEED) -> DataFrame:
    """Compare the settings on the training export, fit the best one on all
    rows and save it to ``model_dir``; returns one row per setting."""
    features = mt.match_features(training_rows(spark, data_dir))
    judged = cross_validate(features, seed=seed)
    best = judged[0]
    ml.save_model(ml.train_model(features, seed, best["trees"], best["max_depth"]), model_dir or work_path(spark, "tuned-forest"))
    rows = [(s["trees"], s["max_depth"], s["held_out_rows"], s["mae"], s["accuracy"], s is best) for s in judged]
    return spark.createDataFrame(rows, "trees int, max_depth int, held_out_rows bigint, mae double, accuracy double, chosen boolean")


def replace_if_better(export: DataFrame, replayed: DataFrame, model_dir: str, seed: int = ml.DEFAULT_SEED, held_out_part: int = 5) -> dict:
    """Fit a candidate on the export and the new matches, and let it replace the
    model at ``model_dir`` if it errs less on matches that neither has seen.

    ``replayed`` may repeat matches: those of the export are left out, and of
    the others the last valid row counts. Ids divisible by ``held_out_part``
    are held out."""
    valid = replayed.where(mt.snapshot_failure(replayed).isNull())
    new = mt.latest_per_match(valid.join(export.select("match_id"), "match_id", "left_anti")).select(*export.columns).persist()
    held_out = F.col("match_id") % held_out_part == 0
    rows = export.unionByName(new.where(~held_out))
    candidate = ml.train_model(mt.match_features(rows), seed)
    held = mt.match_features(new.where(held_out))
    current, better = (ml.score(model, held).agg(*_errors(held)).first() for model in (ml.load_model(model_dir), candidate))
    replaced = better.mae is not None and better.mae < current.mae
    if replaced:
        ml.save_model(candidate, model_dir)
    found = {"current_rows": export.count(), "candidate_rows": rows.count(), "holdout_matches": current.held_out_rows,
             "current_mae": current.mae, "candidate_mae": better.mae, "replaced": replaced}
    new.unpersist()
    return found


def retrain_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, seed: int = ml.DEFAULT_SEED) -> DataFrame:
    """Retrain with the replayed matches; without ``model_dir`` a copy of the
    export's forest is the current model."""
    if model_dir is None:
        model_dir = ml.save_model(ml.load_model(model_path(spark, data_dir, seed)), work_path(spark, "current-forest"))
    replayed = mt.parse_matches(match_messages(spark, data_dir))
    found = replace_if_better(training_rows(spark, data_dir), replayed, model_dir, seed)
    return spark.createDataFrame([tuple(found.values())], "current_rows bigint, candidate_rows bigint, holdout_matches bigint, "
                                 "current_mae double, candidate_mae double, replaced boolean")
