"""Stored scores against what happened: by situation, in past matches, and calibrated."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.matches import match_features
from kestrel.operators.predictions import predicted_label, scored_rows
from kestrel.schemas import FEATURE_COLUMNS

OBJECTIVES = [f"{team}_{what}" for team in ("blue", "red") for what in ("towers_destroyed", "herald_kills", "dragon_kills")]


def prediction_error_slices(current: DataFrame, matches: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Accuracy, mean score and win rate of the stored predictions for each
    feature and slice: who leads (-1, 0, 1) for leads, else the count itself.

    ``matches`` holds one snapshot per match; predictions without one are left
    out. The stored label counts, not the snapshot's."""
    features = match_features(matches).drop("blue_win")
    joined = scored_rows(current).join(features, "match_id")
    values = [F.struct(F.lit(name).alias("feature"),
                       (F.signum(name) if name.startswith("delta_") else F.col(name)).cast("int").alias("slice"))
              for name in FEATURE_COLUMNS]
    rows = joined.select("blue_win", "win_probability", F.inline(F.array(*values)))
    return rows.groupBy("feature", "slice").agg(
        F.count("*").alias("matches"),
        F.avg((predicted_label(threshold) == F.col("blue_win")).cast("double")).alias("accuracy"),
        F.avg("win_probability").alias("mean_score"),
        F.avg((F.col("blue_win") == 1).cast("double")).alias("win_rate"))


def comparable_matches(matches: DataFrame, past: DataFrame, current: DataFrame, reach: int = 500) -> DataFrame:
    """For each of ``matches``, how many ``past`` ones had the same objectives and
    a gold lead within ``reach``, how often blue won these, and the stored score.

    Both sides are first counted by situation, so that a common one is compared
    once. Leads meet in bands as wide as the range that is looked up, which
    therefore touches two of them at most."""
    lead = (F.col("blue_gold").cast("bigint") - F.col("red_gold")).alias("lead")
    width = 2 * reach + 1

    def band(value):
        return F.floor(value / width)

    known = (past.select(*OBJECTIVES, lead, "blue_win").groupBy(*OBJECTIVES, "lead")
             .agg(F.count("*").alias("n"), F.count_if(F.col("blue_win") == 1).alias("wins"))
             .select(*OBJECTIVES, F.col("lead").alias("past_lead"), band(F.col("lead")).alias("band"), "n", "wins"))
    situated = matches.select("match_id", *OBJECTIVES, lead)
    bands = F.array_distinct(F.array(band(F.col("lead") - reach), band(F.col("lead") + reach)))
    asked = situated.select(*OBJECTIVES, "lead").distinct().withColumn("band", F.explode(bands))
    found = (asked.join(known, [*OBJECTIVES, "band"]).where(F.abs(F.col("lead") - F.col("past_lead")) <= reach)
             .groupBy(*OBJECTIVES, "lead").agg(F.sum("n").alias("comparable"), F.sum("wins").alias("wins")))
    return (situated.join(found, [*OBJECTIVES, "lead"], "left")
            .join(current.select("match_id", "win_probability"), "match_id", "left")
            .select("match_id", F.coalesce("comparable", F.lit(0)).alias("comparable"),
                    (F.col("wins") / F.col("comparable")).alias("win_rate"), "win_probability"))


def labelled_scores(current: DataFrame) -> DataFrame:
    """Predictions with a score and a label of 0 or 1."""
    return scored_rows(current).where(F.col("blue_win").isin(0, 1)).select("match_id", "blue_win", "win_probability")


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel | None:
    """The non-decreasing function of the score closest to the observed results;
    None without any rows. Equal scores are counted together first.

    Adding 0.0 makes a negative zero equal to zero."""
    shares = scored.groupBy((F.col("win_probability") + F.lit(0.0)).alias("score")).agg(
        F.avg(F.col("blue_win").cast("double")).alias("share"), F.count("*").cast("double").alias("n"))
    if shares.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n",
                              predictionCol="calibrated_probability").fit(shares)


def apply_calibration(model: IsotonicRegressionModel, scored: DataFrame) -> DataFrame:
    """The rows with their ``calibrated_probability``; works on scores stored later, too."""
    return model.transform(scored.withColumn("score", F.col("win_probability") + F.lit(0.0))).drop("score")
