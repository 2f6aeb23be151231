"""Prediction store jobs over ``prediction_log.parquet`` of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import predictions as pr
from kestrel.session import work_path
from kestrel.sources.tables import read_table

# Match looked up by the lookup and existence jobs when none is given: the
# first id of the replayed match range.
DEFAULT_MATCH_ID = 2500000000024
DEFAULT_SEED = 42


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.current_predictions(log(spark, data_dir))


def lookup_prediction(spark: SparkSession, data_dir: str, match_id: int = DEFAULT_MATCH_ID) -> DataFrame:
    return pr.lookup_prediction(read_predictions(spark, data_dir), match_id)


def prediction_exists(spark: SparkSession, data_dir: str, match_id: int = DEFAULT_MATCH_ID) -> DataFrame:
    return pr.prediction_exists(read_predictions(spark, data_dir), match_id)


def random_prediction(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return pr.random_prediction(read_predictions(spark, data_dir), seed)


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.prediction_accuracy(read_predictions(spark, data_dir))


def prediction_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.prediction_mae(read_predictions(spark, data_dir))


def prediction_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.prediction_confusion(read_predictions(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.prediction_calibration(read_predictions(spark, data_dir))


def duplicate_prediction_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.duplicate_prediction_writes(log(spark, data_dir))


def stringify_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.stringify_rows(read_predictions(spark, data_dir))


def merge_prediction_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the whole write log into a fresh current-state table, apply it
    a second time (which must change nothing), and return the table."""
    store = store or work_path(spark, "prediction-store")
    writes = log(spark, data_dir)
    pr.merge_predictions(spark, writes, store)
    pr.merge_predictions(spark, writes, store)
    return pr.read_store(spark, store).select(*pr.PREDICTION_COLUMNS)


def build_lookup_store(spark: SparkSession, data_dir: str, store: str | None = None, rows_per_file: int = 10_000) -> DataFrame:
    """Turn the write log into a typed table ordered by match id, for lookups that read one file."""
    return pr.write_lookup_store(read_predictions(spark, data_dir), store or work_path(spark, "lookup-store"), rows_per_file)
