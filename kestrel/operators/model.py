"""The match outcome model: a feature assembler and a random-forest regressor
of the 0/1 blue-win label, whose prediction is read as a win probability."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.schemas import FEATURE_COLUMNS

# Forest settings of the training job: 20 trees of depth 5 (MLlib's defaults).
NUM_TREES = 20
MAX_DEPTH = 5
DEFAULT_SEED = 7
# Each task of a fit sends statistics of every tree node, so beyond a few tasks
# their number grows with the root of the rows only.
ROWS_PER_TASK, FEW_TASKS = 20_000, 4


def feature_assembler() -> VectorAssembler:
    """The ten features, unscaled, in fixed order, as one vector."""
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="error")


def assemble_features(features: DataFrame) -> DataFrame:
    """``match_id``, ``blue_win`` and the feature vector as ``array<double>``."""
    assembled = feature_assembler().transform(features)
    return assembled.select("match_id", "blue_win",
                            vector_to_array("features").alias("features"))


def forest_pipeline(seed: int = DEFAULT_SEED, num_trees: int = NUM_TREES,
                    max_depth: int = MAX_DEPTH) -> Pipeline:
    forest = RandomForestRegressor(featuresCol="features", labelCol="label",
                                   predictionCol="win_probability",
                                   numTrees=num_trees, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[feature_assembler(), forest])


def deal_rows(features: DataFrame) -> DataFrame:
    """The rows dealt by match id and put in order, as each task of a fit draws
    its own samples: one seed then gives one forest, however the input was stored."""
    tasks = 1 + features.count() // ROWS_PER_TASK
    dealt = features.repartition(min(tasks, math.ceil((FEW_TASKS * tasks) ** 0.5)), "match_id")
    return dealt.sortWithinPartitions(*features.columns)


def fit_forest(dealt: DataFrame, seed: int = DEFAULT_SEED, num_trees: int = NUM_TREES,
               max_depth: int = MAX_DEPTH) -> PipelineModel:
    """Fit assembler and forest on rows of :func:`deal_rows`, or on some of them.

    Tree growth is distributed: each task bins its rows and sends split
    statistics, never the rows, to the driver."""
    return forest_pipeline(seed, num_trees, max_depth).fit(dealt.withColumn("label", F.col("blue_win").cast("double")))


def train_model(features: DataFrame, seed: int = DEFAULT_SEED, num_trees: int = NUM_TREES,
                max_depth: int = MAX_DEPTH) -> PipelineModel:
    """Fit assembler and forest on rows of :func:`kestrel.operators.matches.match_features`."""
    return fit_forest(deal_rows(features), seed, num_trees, max_depth)


def save_model(model: PipelineModel, path: str) -> str:
    """Write the fitted pipeline, replacing any model already at ``path``."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Append ``win_probability``; the label column is not needed, so
    unlabelled matches score too. Works on batch and streaming rows."""
    scored = model.transform(features)
    return scored.drop("features")


def mean_absolute_error(scored: DataFrame) -> DataFrame:
    return scored.agg(F.avg(F.abs(F.col("win_probability") - F.col("blue_win"))).alias("mae"))


def evaluate(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows scored, accuracy at ``threshold`` (strictly above predicts a
    win), mean absolute error and the share of the more frequent label."""
    predicted = (F.col("win_probability") > threshold).cast("int")
    stats = scored.agg(
        F.count("*").alias("scored_matches"),
        F.avg((predicted == F.col("blue_win")).cast("double")).alias("accuracy"),
        F.avg(F.abs(F.col("win_probability") - F.col("blue_win"))).alias("mae"),
        F.avg(F.col("blue_win").cast("double")).alias("_rate"),
    )
    return stats.select("scored_matches", "accuracy", "mae",
                        F.greatest(F.col("_rate"), 1 - F.col("_rate")).alias("majority_rate"))


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Each feature's share of the forest's impurity reduction (sums to 1).

    The ten numbers are model metadata held by the driver, not data."""
    weights = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(i, name, float(w)) for i, (name, w) in enumerate(zip(FEATURE_COLUMNS, weights))]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def model_summary(model: PipelineModel) -> dict:
    forest = model.stages[-1]
    return {"trees": forest.getNumTrees, "max_depth": forest.getOrDefault("maxDepth"),
            "num_features": forest.numFeatures}
