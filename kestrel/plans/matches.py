"""Match jobs: ingest the training export, train and save the forest, parse
and score replayed matches, and the label reports.

Jobs over a data folder read ``match_snapshots.parquet`` (the export, bound by
column name) and ``match_messages.parquet`` (the stored match topic).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kestrel.operators import matches as mt
from kestrel.operators import model as ml
from kestrel.operators.averages import late_messages
from kestrel.schemas import MATCH_SNAPSHOT, SNAPSHOT_COLUMNS
from kestrel.session import table_path, work_path
from kestrel.sources.messages import publish_messages as publish
from kestrel.sources.snapshots import read_snapshot_export
from kestrel.sources.tables import read_table


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_snapshots")


def match_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_messages")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, distinct snapshots of the export, bound by name."""
    return mt.valid_snapshots(mt.conform_schema(snapshots(spark, data_dir)))


# --------------------------------------------------------------------------
# Ingest of the export
# --------------------------------------------------------------------------

def ingest_snapshot_export(spark: SparkSession, export: str, output: str, *,
                           fmt: str = "csv") -> DataFrame:
    """Read the export (headed CSV by default), bind its columns by name
    (failing when one is missing), and write it once, partitioned by status:
    ``<output>/status=training`` holds the distinct valid rows and
    ``<output>/status=quarantine`` the invalid ones with ``failed_column``,
    the first failing column. The export is parsed once for both. Returns
    the training table."""
    bound = mt.conform_schema(read_snapshot_export(spark, export, fmt=fmt))
    failed = mt.snapshot_failure(bound)
    classified = bound.select(
        "*", failed.alias("failed_column"),
        F.when(failed.isNull(), F.lit("training")).otherwise(F.lit("quarantine")).alias("status"))
    classified.distinct().write.mode("overwrite").partitionBy("status").parquet(output)
    return read_training_table(spark, output)


# Layout of the table written by :func:`ingest_snapshot_export`.
STORED_SNAPSHOTS = StructType(MATCH_SNAPSHOT.fields + [StructField("failed_column", StringType()),
                                                       StructField("status", StringType())])


def read_training_table(spark: SparkSession, output: str) -> DataFrame:
    return (spark.read.schema(STORED_SNAPSHOTS).parquet(output)
            .where(F.col("status") == "training").select(*SNAPSHOT_COLUMNS))


def read_snapshot_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return (spark.read.schema(STORED_SNAPSHOTS).parquet(output)
            .where(F.col("status") == "quarantine").select(*SNAPSHOT_COLUMNS, "failed_column"))


def load_match_snapshots(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ingest the export table of a data folder (Parquet, bound by name)."""
    output = output or work_path(spark, "match-snapshots")
    return ingest_snapshot_export(spark, f"{data_dir.rstrip('/')}/match_snapshots.parquet",
                                  output, fmt="parquet")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.conform_schema(snapshots(spark, data_dir))


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = mt.match_features(mt.conform_schema(snapshots(spark, data_dir)))
    leads = [f.name for f in features.schema if f.name.startswith("delta_") and f.dataType.typeName() == "long"]
    return features.withColumns({c: F.col(c).try_cast("int") for c in leads})


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.assemble_features(mt.match_features(training_rows(spark, data_dir)))


def blue_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.blue_win_rate(training_rows(spark, data_dir))


def win_rate_by_gold_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.win_rate_by_gold_lead(training_rows(spark, data_dir))


def publish_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write every distinct export row as a match-topic message to a folder
    of message files (or a broker, see :func:`kestrel.sources.publish_messages`)."""
    target = target or work_path(spark, "match-topic")
    publish(mt.snapshot_messages(conform_schema(spark, data_dir)), target)
    return spark.read.parquet(target)


# --------------------------------------------------------------------------
# Model
# --------------------------------------------------------------------------

def train_from_rows(rows: DataFrame, model_dir: str, seed: int = ml.DEFAULT_SEED) -> tuple[PipelineModel, DataFrame]:
    """Fit the forest on valid snapshots, save it to ``model_dir`` (replacing
    any earlier model) and return it with a one-row training summary."""
    features = mt.match_features(rows)
    model = ml.train_model(features, seed=seed)
    ml.save_model(model, model_dir)
    spark = rows.sparkSession
    scored = ml.score(model, features)
    summary = scored.agg(
        F.count("*").alias("training_rows"),
        F.lit(ml.NUM_TREES).alias("trees"),
        F.lit(ml.MAX_DEPTH).alias("max_depth"),
        F.avg(F.abs(F.col("win_probability") - F.col("blue_win"))).alias("training_mae"))
    summary = spark.createDataFrame(summary.collect(), summary.schema)
    return model, summary


def train_model_job(spark: SparkSession, export: str, model_dir: str, *, fmt: str = "csv",
                    seed: int = ml.DEFAULT_SEED) -> DataFrame:
    """Whole training job: read the export bound by name, keep valid rows,
    derive features, fit, save; return the training summary."""
    rows = mt.valid_snapshots(mt.conform_schema(read_snapshot_export(spark, export, fmt=fmt)))
    return train_from_rows(rows, model_dir, seed)[1]


_MODELS: dict[tuple[str, str, int, int], str] = {}


def _model_key(spark: SparkSession, data_dir: str, seed: int) -> tuple[str, str, int, int]:
    """The application, and the export's files with their sizes and times: another export gets another forest."""
    files = spark.read.format("binaryFile").load(table_path(data_dir, "match_snapshots"))
    state = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]
    return spark.sparkContext.applicationId, data_dir.rstrip("/"), state, seed


def model_path(spark: SparkSession, data_dir: str, seed: int = ml.DEFAULT_SEED) -> str:
    """Directory of the forest trained on a data folder's export, trained and
    saved on first use within the application, and again once the export changes."""
    key = _model_key(spark, data_dir, seed)
    if key not in _MODELS:
        path = work_path(spark, "forest")
        train_from_rows(training_rows(spark, data_dir), path, seed)
        _MODELS[key] = path
    return _MODELS[key]


def train_model(spark: SparkSession, data_dir: str, seed: int = ml.DEFAULT_SEED) -> DataFrame:
    path = work_path(spark, "forest")
    summary = train_from_rows(training_rows(spark, data_dir), path, seed)[1]
    _MODELS[_model_key(spark, data_dir, seed)] = path
    return summary


def _model_row(spark: SparkSession, path: str, model: PipelineModel) -> DataFrame:
    info = ml.model_summary(model)
    return spark.createDataFrame([(path, info["trees"], info["max_depth"], info["num_features"])],
                                 "model_path string, trees int, max_depth int, num_features int")


def save_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Persist the fitted forest of a data folder to ``path`` (replacing any
    model there) and describe what was saved. The forest is fitted once per
    application and reused."""
    model = ml.load_model(model_path(spark, data_dir))
    path = path or work_path(spark, "forest-copy")
    ml.save_model(model, path)
    return _model_row(spark, path, ml.load_model(path))


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved model of a data folder and describe it."""
    path = model_path(spark, data_dir)
    return _model_row(spark, path, ml.load_model(path))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.feature_importances(spark, ml.load_model(model_path(spark, data_dir)))


# --------------------------------------------------------------------------
# Replayed matches
# --------------------------------------------------------------------------

def parse_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.parse_matches(match_messages(spark, data_dir))


def match_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.match_message_quarantine(match_messages(spark, data_dir))


def match_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late broker times per partition of the stored match topic."""
    return late_messages(match_messages(spark, data_dir))


def score_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid match message with the saved forest."""
    model = ml.load_model(model_path(spark, data_dir))
    parsed = mt.parse_matches(match_messages(spark, data_dir))
    scored = ml.score(model, mt.match_features(parsed))
    return scored.select("msg_id", "match_id", "blue_win", "win_probability")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the replayed matches, each once as last sent,
    is from the training export, to see when the forest no longer fits."""
    latest = mt.latest_per_match(mt.parse_matches(match_messages(spark, data_dir)))
    return mt.feature_drift(mt.match_features(training_rows(spark, data_dir)), mt.match_features(latest))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and error on the replayed matches, each match once as last sent."""
    model = ml.load_model(model_path(spark, data_dir))
    latest = mt.latest_per_match(mt.parse_matches(match_messages(spark, data_dir)))
    return ml.evaluate(ml.score(model, mt.match_features(latest)))
