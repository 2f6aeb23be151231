"""Jobs that hold the stored scores of a data folder against its matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import outcomes as oc
from kestrel.operators.matches import latest_per_match
from kestrel.plans.matches import parse_matches, training_rows
from kestrel.plans.predictions import read_predictions
from kestrel.session import work_path


def prediction_error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return oc.prediction_error_slices(read_predictions(spark, data_dir), latest_per_match(parse_matches(spark, data_dir)))


def comparable_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each replayed match, as last sent, against the training export."""
    return oc.comparable_matches(latest_per_match(parse_matches(spark, data_dir)), training_rows(spark, data_dir),
                                 read_predictions(spark, data_dir))


def calibrate_predictions(spark: SparkSession, data_dir: str, model_dir: str | None = None, output: str | None = None) -> DataFrame:
    """Fit the calibration on the stored scores, save it to ``model_dir`` for later
    ones, write the calibrated predictions to ``output`` and return them."""
    scored = oc.labelled_scores(read_predictions(spark, data_dir))
    output = output or work_path(spark, "calibrated-predictions")
    model = oc.fit_calibration(scored)
    if model is None:
        calibrated = scored.withColumn("calibrated_probability", F.lit(None).cast("double"))
    else:
        model.write().overwrite().save(model_dir or work_path(spark, "calibration"))
        calibrated = oc.apply_calibration(model, scored)
    calibrated.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
